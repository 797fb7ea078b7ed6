"""Tests for the Bloom filter language model, using exact in-memory n-gram counts as the reference."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import Doc, make_edge_case_docs, split_words
from tests.support.compare import assert_same_rows, to_tuples
from touchline.llm import language_model, ngram_counts
from touchline.llm.arrays import deserialize_lists, serialize_lists, sort_hashes
from touchline.llm.bloom import LogFrequencyFilter, build_shard, quantise
from touchline.llm.language_model import score_documents
from touchline.llm.ngram_counts import train_model
from touchline.llm.queries import language_model_scores

END, BEFORE = " end", " before"


def get_trigrams(text: str | None) -> list[tuple]:
    tokens = [BEFORE, END, *split_words(text), END]
    return list(zip(tokens, tokens[1:], tokens[2:]))


def quantise_count(count: float) -> float:
    lower_bound = 2 ** (round(count).bit_length() - 1)
    return math.sqrt(lower_bound * (2 * lower_bound - 1))


def compute_reference_scores(train_docs: list[Doc], docs: list[Doc]) -> list[tuple]:
    """Return (id, token count, known token count, unigram score, trigram score on quantised counts) per document."""
    counts = Counter(
        ngram[start:]
        for doc in train_docs
        for ngram in get_trigrams(doc.text)
        for start in range(3)
    )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    prior = 0.5 * (len(unigram_counts) + 1)
    exact_total = sum(unigram_counts) + prior
    quantised_total = round(sum(map(quantise_count, unigram_counts))) + prior
    repeat_counts = Counter()
    distinct_successors = Counter()
    for ngram, count in counts.items():
        repeat_counts[ngram[:-1]] += quantise_count(count - 1)
        distinct_successors[ngram[:-1]] += 1

    def estimate_probability(ngram: tuple) -> float:
        if len(ngram) == 1:
            return (quantise_count(counts[ngram]) + 0.5) / quantised_total
        repeats = quantise_count(repeat_counts[ngram[:-1]])
        successors = quantise_count(distinct_successors[ngram[:-1]])
        if ngram[0] == BEFORE or not successors:
            return estimate_probability(ngram[1:])
        discounted = quantise_count(counts[ngram] - 1) + 0.25 if counts[ngram] else 0
        return (discounted + 0.75 * successors * estimate_probability(ngram[1:])) / (
            repeats + successors
        )

    return [
        (
            doc.doc_id,
            len(trigrams),
            sum(counts[ngram[2:]] > 0 for ngram in trigrams),
            sum(
                math.log10((counts[ngram[2:]] + 0.5) / exact_total)
                for ngram in trigrams
            ),
            sum(math.log10(estimate_probability(ngram)) for ngram in trigrams),
        )
        for doc, trigrams in ((doc, get_trigrams(doc.text)) for doc in docs)
    ]


def test_filter_never_undercounts_and_rarely_overcounts():
    rng = np.random.default_rng(0)
    keys, absent_keys = rng.integers(0, 2**64, (2, 50_000), dtype=np.uint64)
    levels = quantise(rng.zipf(2.0, (1, len(keys))))
    words = build_shard(keys, levels, 16)
    bloom = LogFrequencyFilter(words, np.array([0, len(words)]))
    assert (bloom.levels(keys, 1) >= levels).all() and (
        bloom.levels(keys, 1) > levels
    ).mean() < 0.007
    assert (bloom.levels(absent_keys, 1) > 0).mean() < 0.007
    assert quantise(np.array([0, 1, 2, 3, 4, 2**40])).tolist() == [0, 1, 2, 2, 3, 41]


def test_large_filter_matches_reference_scores(
    stored, sample_docs, monkeypatch, configure
):
    monkeypatch.setattr(language_model, "MAX_COMMON_TOKENS", 500)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    train_docs = sample_docs[:100] + make_edge_case_docs()
    docs = sample_docs[80:130] + make_edge_case_docs()
    model = train_model(stored(train_docs), bits_per_entry=4096, shard_bytes=200_000)
    assert model.shard_count > 1
    result_df = score_documents(stored(docs), model).drop("perplexity")
    assert_same_rows(
        result_df, compute_reference_scores(train_docs, docs), tolerance=1e-5
    )


@pytest.mark.parametrize(
    ("order", "seen", "unseen"), [(2, "a b", "a d"), (3, "e x f", "e x h")]
)
def test_singleton_ngram_scores_higher_than_unseen_ngram(stored, order, seen, unseen):
    train_docs = [Doc(*row) for row in enumerate(["a b", "c d", "e x f", "g x h"])]
    model = train_model(stored(train_docs), order, bits_per_entry=4096)
    scores = dict(
        to_tuples(
            score_documents(stored([Doc(1, seen), Doc(2, unseen)]), model).select(
                "doc_id", "score"
            )
        )
    )
    assert scores[1] > scores[2] + 0.1


def test_shard_probing_matches_broadcast_scoring(stored, sample_docs):
    docs_df = stored(sample_docs[:60] + make_edge_case_docs())
    model = train_model(docs_df, shard_bytes=100_000)
    assert_same_rows(
        score_documents(docs_df, model, broadcast_bytes=0),
        score_documents(docs_df, model),
    )


def test_shard_probing_does_not_rescan_text_and_reads_only_required_filters(
    stored, written_plans
):
    docs_df = stored(
        [Doc(1, "a b c a b"), Doc(2, " ".join(map(str, range(70_000)))), Doc(3, None)]
    )
    model = train_model(docs_df, shard_bytes=150_000)
    result_df = score_documents(docs_df, model, broadcast_bytes=0)
    scans = [
        re.findall(r"ReadSchema: (.*)", plan)
        for plan in written_plans
        if "levels" in plan
    ]
    assert scans and not any(
        "text" in schema for schemas in scans for schema in schemas
    )
    assert max(sum("bits" in schema for schema in schemas) for schemas in scans) == 1
    assert_same_rows(result_df, score_documents(docs_df, model))


def test_sorts_hashes_differing_only_in_low_bits():
    rng = np.random.default_rng(1)
    hashes = rng.integers(0, 2**64, 50, dtype=np.uint64).repeat(20) ^ rng.integers(
        0, 9, 1000, dtype=np.uint64
    )
    sorted_hashes, indices = sort_hashes(hashes)
    assert (indices == np.argsort(hashes, kind="stable")).all() and (
        sorted_hashes == np.sort(hashes)
    ).all()


def test_list_serialization_round_trip():
    serialized = serialize_lists(
        pa.array([[9], [1, -2], [], [3]], pa.list_(pa.int64())).slice(1)
    )
    assert deserialize_lists(serialized.slice(1), np.int64).to_pylist() == [[], [3]]
    with_null = pa.concat_arrays([pa.nulls(1, pa.binary()), serialized])
    assert deserialize_lists(with_null, np.int64).to_pylist() == [[], [1, -2], [], [3]]


def test_skips_broadcast_when_replicated_filters_exceed_text_size(
    spark, stored, monkeypatch
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    model = train_model(stored([Doc(1, "a b c")]), order=1)
    filter_bytes = sum(len(row.bits) for row in model.shards.collect())
    assert not language_model._should_broadcast(
        stored([Doc(1, "a")]), model, filter_bytes
    )
    assert language_model._should_broadcast(
        stored([Doc(1, "a" * 4 * filter_bytes)]), model, filter_bytes
    )
    assert language_model._should_broadcast(
        stored([Doc(1, "a")]), model, 4 * filter_bytes
    )


def test_batches_all_lookups_for_a_shard_into_one_probe(monkeypatch):
    words = build_shard(
        np.arange(500, dtype=np.uint64), np.tile(np.uint8([[3], [2], [1]]), 500), 4096
    )
    columns = {
        "order": [1] * 501,
        "shard": [0] * 501,
        "bits": [words.tobytes()] + [None] * 500,
    }
    columns |= {
        "bundle": [None, *range(500)],
        "keys": [None, *([key, key + 500] for key in range(500))],
    }
    calls = []
    original_levels = LogFrequencyFilter.levels
    monkeypatch.setattr(
        LogFrequencyFilter,
        "levels",
        lambda *args: calls.append(args) or original_levels(*args),
    )
    results = pa.Table.from_batches(
        language_model._probe_shards([pa.record_batch(columns)])
    )
    assert (
        results["levels"].to_pylist() == [bytes([3, 2, 1, 0, 0, 0])] * 500
        and len(calls) == 1
    )


def test_singleton_ngrams_emit_no_context_records(stored, monkeypatch):
    tables, original_stage = [], ngram_counts.stage
    monkeypatch.setattr(
        ngram_counts,
        "stage",
        lambda *args, **_: tables.append(original_stage(*args)) or tables[-1],
    )
    train_model(stored([Doc(1, "a b c d e f"), Doc(2, "x b c d y")]))
    assert [table.selectExpr("explode(key)").count() for table in tables] == [1, 2, 9]


def test_query_holds_out_one_fifth_and_scores_original_text_above_shuffled(
    spark, corpus_dir, sample_docs
):
    held_out = [
        doc for doc in sample_docs if zlib.crc32(str(doc.doc_id).encode()) % 5 == 1
    ]
    new_ids = (
        doc_id
        for doc_id in range(5000, 9000)
        if zlib.crc32(str(doc_id).encode()) % 5 == 1
    )
    shuffled = {
        doc.doc_id: Doc(
            next(new_ids),
            " ".join(random.Random(1).sample(doc.text.split(), len(doc.text.split()))),
        )
        for doc in held_out
    }
    train_docs = [doc for doc in sample_docs if doc not in held_out]
    input_dir = corpus_dir([*sample_docs, *shuffled.values()])
    actual = {
        row.doc_id: row for row in language_model_scores(spark, input_dir).collect()
    }
    assert sum(row.held_out for row in actual.values()) == 2 * len(held_out)
    assert {row.train_tokens for row in actual.values()} == {
        sum(len(get_trigrams(doc.text)) for doc in train_docs)
    }
    for doc_id, n_tokens, n_known, base_score, _ in compute_reference_scores(
        train_docs, held_out
    ):
        assert (actual[doc_id].n_tokens, actual[doc_id].n_known) == (n_tokens, n_known)
        assert actual[doc_id].base_score == pytest.approx(base_score)
    assert (
        np.mean(
            [actual[doc_id].score > actual[doc_id].base_score for doc_id in shuffled]
        )
        > 0.8
    )
    assert (
        np.mean(
            [
                actual[doc_id].score > actual[copy.doc_id].score
                for doc_id, copy in shuffled.items()
            ]
        )
        > 0.8
    )


def test_handles_empty_input(stored):
    model = train_model(stored([]), order=2)
    assert to_tuples(score_documents(stored([]), model)) == []
    assert to_tuples(score_documents(stored([Doc(1, "a b")]), model)) == [
        (1, 3, 0, 0.0, 0.0, 1.0)
    ]
