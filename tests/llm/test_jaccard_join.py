"""Tests for the MinHash join, using brute-force pairwise Jaccard similarity as the reference."""

from collections import Counter
from itertools import combinations

import pytest

from tests.llm.corpora import (
    Doc,
    reference_connected_components,
    make_edge_case_docs,
    generate_text,
    replace_random_words,
    split_words,
)
from tests.support.compare import assert_same_rows, to_tuples
from touchline.llm.jaccard_join import (
    JaccardSettings,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from touchline.llm.queries import near_duplicate_classes
from touchline.llm.staging import BROADCAST_BYTES_SETTING


def brute_force_clusters(docs: list[Doc]) -> list[tuple]:
    docs = sorted(docs, key=lambda doc: (doc.doc_id is None, doc.doc_id or 0))
    doc_words = [split_words(doc.text) for doc in docs]
    ngrams = [
        {" ".join(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {""}
        for words in doc_words
    ]
    edges = [
        (a, b)
        for a, b in combinations(range(len(docs)), 2)
        if (overlap := len(ngrams[a] & ngrams[b]))
        and 5 * overlap >= 4 * (len(ngrams[a]) + len(ngrams[b]) - overlap)
    ]
    degrees = Counter(node for edge in edges for node in edge)
    roots = reference_connected_components(range(len(docs)), edges)
    return [
        (doc.doc_id, degrees[i], docs[roots[i]].doc_id) for i, doc in enumerate(docs)
    ]


@pytest.mark.parametrize(
    ("threshold", "recall"), [(0.8, 0.9999), (0.8, 0.9), (0.5, 0.99), (1.0, 0.99)]
)
def test_banding_meets_target_recall(threshold, recall):
    bands, rows = JaccardSettings(threshold, recall=recall).banding()
    assert bands * rows <= 192 and 1 - (1 - threshold**rows) ** bands >= recall
    assert 1 - (1 - threshold ** (rows + 1)) ** (192 // (rows + 1)) < recall


def test_counts_each_edge_once_when_group_spans_many_tiles(stored, configure):
    configure({BROADCAST_BYTES_SETTING: 0})
    original = generate_text("hot", 120)
    chain = [generate_text("chain", 100)]
    borderline = generate_text("edge", 14)
    long_text = generate_text("long", 30_000)
    for step in range(12):
        chain.append(replace_random_words(chain[-1], step))
    texts = (
        [replace_random_words(original, seed, seed % 4) for seed in range(120)]
        + chain[::-1]
        + [long_text, replace_random_words(long_text, 1, 200)]
    )
    # The three prefixes have pairwise n-gram Jaccard similarities of exactly 8/10, 7/10 and 7/8.
    texts += [" ".join(borderline.split()[:n]) for n in (14, 12, 11)] + [
        "Two Words",
        "two \n words",
        "two",
        "",
        "",
    ]
    docs = [
        *(Doc(*row) for row in enumerate(texts)),
        Doc(None, original),
        *make_edge_case_docs(),
    ]
    actual = to_tuples(
        cluster_near_duplicates(stored(docs), JaccardSettings(block_texts=16))
    )
    assert_same_rows([row[:3] for row in actual], brute_force_clusters(docs))
    assert all(
        is_kept == (doc_id == cluster_id) for doc_id, _, cluster_id, is_kept in actual
    )


def test_query_matches_brute_force_on_sample_docs(spark, data_root, sample_docs):
    result_df = near_duplicate_classes(spark, str(data_root / "sf0.01")).drop("kept")
    assert_same_rows(result_df, brute_force_clusters(sample_docs))


def test_keeps_one_document_per_cluster_and_preserves_columns(stored):
    text = generate_text(1, 200)
    other = generate_text(2, 200)
    docs = [
        Doc(5, text),
        Doc(5, replace_random_words(text, 1)),
        Doc(6, text),
        Doc(None, text),
        Doc(7, other),
        Doc(7, other),
    ]
    docs = stored([*docs, Doc(8, None), Doc(9, None), Doc(10, "")])
    result_df = drop_near_duplicates(docs)
    assert result_df.columns == docs.columns
    assert_same_rows(
        result_df.select("doc_id", "key"),
        [(doc_id, "extra") for doc_id in (5, 7, 8, 9, 10)],
    )


def test_handles_empty_input(stored):
    assert to_tuples(cluster_near_duplicates(stored([]))) == []
