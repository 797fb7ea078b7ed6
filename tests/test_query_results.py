"""Compare every query that has an exact result with its reference SQL or brute-force implementation."""

import datetime
import random
from collections import defaultdict

import numpy as np
import pytest

from tests.support import by_hand
from tests.support.awkward_tables import write_tables
from tests.support.compare import assert_same_rows, run_sql
from touchline.queries.registry import QUERIES, get_reference_sql


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(spark, data_dir, name):
    result_df = QUERIES[name](spark, data_dir)
    expected = run_sql(data_dir, get_reference_sql(name))
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("name", [name for name in QUERIES if hasattr(by_hand, name)])
def test_query_matches_brute_force(spark, data_dir, name):
    assert_same_rows(QUERIES[name](spark, data_dir), getattr(by_hand, name)(data_dir))


@pytest.mark.parametrize(
    "name", ["infer_team_aliases", "match_side_check", "agreement_outcomes"]
)
def test_aggregated_counts_match_pairwise_counts(spark, tmp_path, name):
    """Use thousands of synthetic three-team leagues, with many ties and rows where a team is its own opponent."""
    rng = random.Random(5)
    log = [
        {
            "team": f"{league}{rng.choice('abc')}",
            "opponent": f"{league}{rng.choice('abc')}",
        }
        | {
            "date": datetime.date(2022, 1, rng.choice([1, 1, 2])),
            "result": rng.choice("WL"),
        }
        | {"gf": rng.randrange(2), "ga": rng.randrange(2)}
        for league in range(3000)
        for _ in range(rng.randint(2, 9))
    ]
    tables = {
        "match_log": [row | {"row_id": row_id} for row_id, row in enumerate(log)],
        "team_aliases": [
            {"team": f"{league}a", "short_name": f"{league}b"} for league in range(500)
        ],
        "tipster_calls": [
            {"tipster": "ada", "row_id": id_, "pick": rng.randrange(2)}
            for id_ in range(len(log))
        ],
    }
    input_dir = write_tables(tmp_path, tables)
    assert_same_rows(
        QUERIES[name](spark, input_dir), run_sql(input_dir, get_reference_sql(name))
    )


def test_ratings_match_linear_system_solution(spark, data_dir):
    short_names = {
        alias["team"]: alias["short_name"]
        for alias in by_hand.table(data_dir, "team_aliases")
    }
    points = {"W": 1, "D": 0.5, "L": 0}
    matches = defaultdict(list)
    for row in by_hand.table(data_dir, "match_log"):
        if (
            row["team"] is not None
            and row["opponent"] is not None
            and row["result"] in points
        ):
            matches[short_names.get(row["team"], row["team"])].append(row)

    index = {team: position for position, team in enumerate(matches)}
    coefficients = np.eye(len(index))
    constants = np.zeros(len(index))
    for team, rows in matches.items():
        for row in rows:
            constants[index[team]] += (
                points[row["result"]] + 0.5 * (row["opponent"] not in index)
            ) / len(rows)
            if row["opponent"] in index:
                coefficients[index[team], index[row["opponent"]]] -= 0.5 / len(rows)
    expected = zip(
        matches,
        map(len, matches.values()),
        np.linalg.solve(coefficients, constants).tolist(),
    )
    assert_same_rows(
        QUERIES["opponent_adjusted_ratings"](spark, data_dir), expected, tolerance=1e-5
    )
