"""End-to-end tests for the five pipeline stages, using sample documents plus synthetic cases."""

from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpora import Doc, make_edge_case_docs, replace_random_words
from tests.support.compare import to_tuples
from touchline.llm.packing import default_tokenizer_file
from touchline.llm.queries import read_documents
from touchline.llm.staging import stage


def test_each_stage_processes_previous_stage_output(spark, corpus_dir, sample_docs):
    """The synthetic texts are sample words in reverse order, plus edited copies of those texts."""
    words = " ".join(doc.text for doc in sample_docs if doc.lang == "en").split()[::-1]
    original = " ".join(words[:300])
    unique_line = " ".join(words[300:340])
    rewrapped = "\n".join(
        " ".join(words[start : start + 30]) for start in range(0, 300, 30)
    )
    synthetic_docs = [
        Doc(5000, original),
        Doc(5001, original),
        Doc(5002, f"{replace_random_words(original, 1)}\n{unique_line}"),
    ]
    synthetic_docs += [Doc(5003, rewrapped), Doc(5004, "καλημέρα κόσμε " * 20, None)]
    synthetic_docs += [Doc(5005, " ".join(words[400:450]))] * 2
    synthetic_docs += [
        Doc(None, " ".join(words[500:550]), None, None),
        Doc(5006, " ".join(words[600:40_000])),
    ]
    data_dir = corpus_dir([*sample_docs[:300], *synthetic_docs, *make_edge_case_docs()])

    docs_df = read_documents(spark, data_dir)
    outputs = []
    for name, transform in corpus_pipeline.STAGES:
        assert docs_df.columns == read_documents(spark, data_dir).columns
        docs_df = stage(transform(spark, docs_df, data_dir), name)
        outputs.append(docs_df.collect())
    *filtered, pieces = outputs
    identified, line_deduped, near_deduped, mixed = (
        Counter(row.doc_id for row in rows) for rows in filtered
    )
    assert mixed < near_deduped < line_deduped < identified
    assert all(identified[doc.doc_id] for doc in sample_docs[:300]) and not {
        5004,
        9000,
        9001,
        9007,
    } & set(identified)
    assert 5001 not in line_deduped
    assert (5002, unique_line, len(unique_line)) in {
        (row.doc_id, row.text, row.n_chars) for row in filtered[1]
    }
    assert (
        line_deduped[5003],
        near_deduped[5003],
        near_deduped[5000],
        line_deduped[5005],
        near_deduped[5005],
    ) == (1, 0, 1, 2, 1)

    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    expected = Counter(
        token for row in filtered[-1] for token in [*tokenizer.encode(row.text).ids, 1]
    )
    assert (
        Counter(np.frombuffer(b"".join(piece.ids for piece in pieces), "<u4").tolist())
        == expected
    )


@pytest.mark.parametrize(
    ("name", "rows_per_id"),
    [
        ("language_id", {9000: 0, 9001: 0, 9002: 0, 9004: 1, 9005: 2, 9007: 0}),
        ("line_dedup", {None: 3, 9000: 1, 9001: 1, 9002: 1, 9004: 1, 9005: 2, 9006: 2}),
        (
            "near_duplicates",
            {None: 3, 9000: 1, 9001: 1, 9002: 1, 9004: 1, 9005: 1, 9006: 2},
        ),
        ("mix_sources", {9000: 0, 9001: 0, 9002: 0, 9003: 1}),
        ("packing", {9000: 1, 9001: 1}),
    ],
)
def test_each_stage_handles_edge_cases_in_isolation(spark, stored, name, rows_per_id):
    docs_df = stored(make_edge_case_docs())
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, "")
    row_counts = Counter(row.doc_id for row in result_df.collect())
    assert {doc_id: row_counts[doc_id] for doc_id in rows_per_id} == rows_per_id
    assert name == "packing" or result_df.dtypes == docs_df.dtypes


def test_empty_corpus_produces_empty_output(spark, corpus_dir):
    assert to_tuples(corpus_pipeline.run(spark, corpus_dir([]))) == []


def test_language_id_keeps_text_documents_in_unlabelled_corpus(spark, stored):
    result_df = corpus_pipeline.identify_languages(
        spark, stored([Doc(1, "word", None), Doc(2, "42", None)]), ""
    )
    assert to_tuples(result_df.select("doc_id")) == [(1,)]
