"""Tests for hash-threshold source mixing, using a per-source sort by rank as the reference."""

import re
from collections import defaultdict

import pytest

from tests.llm.corpora import Doc, make_edge_case_docs, split_words
from tests.support.compare import assert_same_rows, to_tuples
from tests.support.plans import get_plan
from touchline.llm.mixing import plan_mixes
from touchline.llm.queries import source_mix
from touchline.llm.staging import BROADCAST_BYTES_SETTING


def compute_reference_targets(
    sizes: dict, weights: dict, budget: float, epochs: int
) -> dict:
    targets = {}
    while remaining := {
        source: weights[source] for source in sizes if source not in targets
    }:
        scale = (budget - sum(targets.values())) / sum(remaining.values())
        capped = {
            name: epochs * sizes[name]
            for name in remaining
            if scale * weights[name] > epochs * sizes[name]
        }
        targets |= capped or {
            source: scale * weight for source, weight in remaining.items()
        }
    return targets


def test_query_meets_capped_targets_without_splitting_documents(
    spark, corpus_dir, sample_docs
):
    docs = [
        *sample_docs,
        *make_edge_case_docs(),
        Doc(8000, "", source="blank"),
        Doc(8001, "a b", source="\N{LION FACE}"),
    ]
    docs.append(Doc(8002, "a b c", source="\N{FULLWIDTH LATIN CAPITAL LETTER A}"))
    sizes = defaultdict(int)
    for doc in docs:
        sizes[doc.source] += len(split_words(doc.text))
    sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    targets = compute_reference_targets(
        sizes, dict(zip(sources, [3, 1, 2] * len(sizes))), 1.5 * sum(sizes.values()), 2
    )

    mix_df = source_mix(spark, corpus_dir(docs))
    assert not re.search("Python|Arrow|Sort", get_plan(mix_df))
    rows = mix_df.collect()
    expected = [
        (
            doc.doc_id,
            len(split_words(doc.text)),
            sizes[doc.source],
            float(targets[doc.source]),
        )
        for doc in docs
    ]
    assert_same_rows([row[:4] for row in rows], expected, tolerance=1e-6)
    assert all(row.taken in (0, row.size, 2 * row.size) for row in rows)
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )


def test_thresholds_match_sorted_selection_and_smaller_mix_is_subset_of_larger(
    stored, configure
):
    configure({BROADCAST_BYTES_SETTING: 0})
    sources = ["hot"] * 7 + ["side", None, "unwanted"]
    docs_df = stored(
        [
            Doc(doc_id, "w " * (doc_id % 9), source=sources[doc_id % 10])
            for doc_id in range(30_000)
        ]
    )
    plan = plan_mixes(docs_df, {"hot": 5, "side": 1, None: 2}, [0.3, 1.2], max_epochs=3)
    ranked = sorted(plan.ranked.filter("size > 0").collect(), key=lambda row: row.rank)
    copies = {}
    for share in plan.shares:
        decisions = plan.decisions(share).collect()
        copies[share] = {row.doc_id: row.copies for row in decisions}
        budgets = {row.source: row.target for row in decisions}
        expected = dict.fromkeys(copies[share], 0)
        assert (
            budgets["hot"] == pytest.approx(5 * budgets["side"])
            and budgets["unwanted"] == 0
        )
        for row in ranked * 3:
            expected[row.doc_id] += 2 * budgets[row.source] >= row.size
            budgets[row.source] -= row.size
        assert copies[share] == expected
    assert all(
        num_copies <= copies[1.2][doc_id] for doc_id, num_copies in copies[0.3].items()
    )

    mix_df = plan.mix(docs_df, 1.2)
    assert mix_df.columns == docs_df.columns
    assert dict(to_tuples(mix_df.groupBy("doc_id").count())) == {
        doc_id: n for doc_id, n in copies[1.2].items() if n
    }


def test_budget_above_all_caps_selects_every_document_for_max_epochs(stored):
    plan = plan_mixes(
        stored([Doc(1, "a b"), Doc(2, "c", source=None)]), [1], [9.0], max_epochs=2
    )
    assert_same_rows(
        plan.decisions(9.0).select("doc_id", "target", "copies"),
        [(1, 4.0, 2), (2, 2.0, 2)],
    )
    with pytest.raises(ValueError, match="shares"):
        plan.decisions(1.0)


def test_handles_empty_input(spark, corpus_dir):
    assert to_tuples(source_mix(spark, corpus_dir([]))) == []
