"""Tests for threshold-scaled sketches, using full shingle sets as the reference."""

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import Doc, make_edge_case_docs, generate_text, split_words
from tests.support.compare import to_tuples
from tests.support.plans import get_plan_operators
from touchline.llm import fingerprints
from touchline.llm.fingerprints import (
    containment,
    merge_sketches_by_key,
    merge_sketches,
    downsample_sketch,
    jaccard_similarity,
    sketch,
    with_sketches,
)


def get_shingles(text: str | None) -> set[tuple]:
    words = split_words(text)
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, min(len(words), 1)))
    }


def test_sketch_contains_all_hashes_below_threshold(stored):
    docs = [
        *make_edge_case_docs(),
        Doc(1, "One two"),
        Doc(2, "one \n TWO "),
        Doc(3, "a b c d e " * 50),
    ]
    sketches_df = with_sketches(stored(docs))
    assert set(get_plan_operators(sketches_df)) <= {"Scan", "ColumnarToRow", "Project"}
    full_sketch = sketch(F.col("text"), fraction=1)
    rows = to_tuples(
        sketches_df.select(
            "doc_id",
            "text",
            "sketch",
            full_sketch,
            downsample_sketch(full_sketch, 0.125),
        )
    )
    assert len(rows) == len(docs)
    for _, text, doc_sketch, all_hashes, downsampled in rows:
        assert len(all_hashes) == len(get_shingles(text))
        assert (
            doc_sketch
            == downsampled
            == sorted(value for value in all_hashes if value < 2**60)
        )
    assert (
        len(
            {
                tuple(all_hashes)
                for doc_id, _, _, all_hashes, _ in rows
                if doc_id in (1, 2)
            }
        )
        == 1
    )


def test_containment_detects_passage_in_much_longer_text(spark):
    passage = generate_text(1, 1500)
    other = generate_text(2, 1500)
    book = generate_text(3, 60_000)
    texts = {
        "passage": passage,
        "mixed": f"{passage} {other}",
        "book": f"{book} {passage}",
        "other": other,
        "none": "",
    }
    sketches_df = spark.createDataFrame([texts]).select(
        *(sketch(F.col(name)).alias(name) for name in texts)
    )
    passage, mixed, book, other, empty = map(F.col, texts)
    full, half, disjoint, undefined, merged, jaccard, hex_length, size = (
        sketches_df.select(
            containment(passage, book),
            containment(mixed, book),
            containment(other, book),
            containment(empty, book),
            containment(mixed, merge_sketches(book, other)),
            jaccard_similarity(passage, book),
            F.length(fingerprints.sketch_to_hex(book)),
            F.size(book),
        ).first()
    )
    assert (
        (full, disjoint, undefined) == (1, 0, None)
        and half == pytest.approx(0.5, abs=0.08)
        and merged > 0.99
    )
    assert jaccard == pytest.approx(1500 / 61_500, rel=0.2) and hex_length == 16 * size
    assert size == pytest.approx(61_500 / 8, rel=0.05)


def test_merge_by_key_returns_union_of_sketches(stored):
    sketches_df = with_sketches(stored(make_edge_case_docs()))
    expected = {
        (source, h)
        for source, hashes in to_tuples(sketches_df.select("source", "sketch"))
        for h in hashes
    }
    actual = to_tuples(merge_sketches_by_key(sketches_df, ["source"]))
    assert set(actual) == expected and len(actual) == len(expected)


def test_containment_in_collection_uses_union_of_all_texts(stored):
    first, second, unrelated = (generate_text(seed, 1500) for seed in range(3))
    docs_df = with_sketches(
        stored(
            [
                Doc(1, f"{first} {second}"),
                Doc(2, unrelated),
                Doc(3, None),
                Doc(None, first),
            ]
        )
    )
    collection_df = with_sketches(
        stored([Doc(7, first), Doc(7, first), Doc(8, second), *make_edge_case_docs()])
    )
    actual = dict(
        to_tuples(fingerprints.containment_in_collection(docs_df, collection_df))
    )
    assert actual == {1: pytest.approx(1, abs=0.01), 2: 0, 3: None, None: 1}


def test_handles_empty_input_and_rejects_invalid_fraction(stored):
    assert with_sketches(stored([])).isEmpty()
    with pytest.raises(ValueError, match="fraction"):
        with_sketches(stored([]), fraction=0)
