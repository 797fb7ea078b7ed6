"""Tests that approximate queries stay within their documented error bounds."""

import math
from collections import Counter, defaultdict

from tests.support import by_hand
from tests.support.compare import to_tuples
from touchline.queries import audit
from touchline.sources.catalog import STATS


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    groups = defaultdict(list, all=by_hand.table(data_dir, "match_log"))
    for row in groups["all"]:
        groups[str(row["season"])].append(row)
    results = to_tuples(audit.approx_distinct_counts(spark, data_dir))
    assert sorted(label for label, *_ in results) == sorted(groups)
    for label, row_count, *estimates in results:
        assert row_count == len(groups[label])
        for estimate, columns in zip(
            estimates, [["team"], ["opponent"], ["team", "date"]], strict=True
        ):
            exact = sum(
                None not in values
                for values in {tuple(map(row.get, columns)) for row in groups[label]}
            )
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_quantile_ranks_are_within_one_percent(spark, data_dir):
    groups = defaultdict(list)
    for row in by_hand.table(data_dir, "match_log"):
        for stat in STATS:
            if row[stat] is not None and math.isfinite(row[stat]):
                groups[row["season"], stat].append(row[stat])
    results = to_tuples(audit.approx_stat_quantiles(spark, data_dir))
    assert sorted(row[:3] for row in results) == sorted(
        (*key, pct) for key in groups for pct in (5, 25, 50, 75, 95)
    )
    for season, stat, pct, value_count, estimate in results:
        values = groups[season, stat]
        assert value_count == len(values) and estimate in values
        assert 100 * sum(value < estimate for value in values) <= (pct + 1) * len(
            values
        )
        assert 100 * sum(value <= estimate for value in values) >= (pct - 1) * len(
            values
        )


def test_frequent_values_are_complete_and_within_error_bounds(spark, data_dir):
    log = by_hand.table(data_dir, "match_log")
    counts = Counter(
        (name, row[name])
        for row in log
        for name in ("team", "opponent", "round", "time")
    )
    results = {
        (name, label): count
        for name, label, count in to_tuples(
            audit.approx_frequent_values(spark, data_dir)
        )
    }
    assert {
        key
        for key, count in counts.items()
        if key[1] is not None and count >= 0.01 * len(log)
    } <= set(results)
    for key, estimate in results.items():
        assert key[1] is not None and counts[key] >= 0.005 * len(log)
        assert abs(estimate - counts[key]) <= 0.005 * len(log)
