"""Exponentially smoothed goal averages and win streaks. Also an example of how to write a per-team transform.

Unlike a rolling mean, these depend on a team's full history. Each block of matches reduces to a small, mergeable
summary, so a very long history can still be processed in parallel.
"""

from itertools import accumulate
from math import isfinite, isnan, nan

import pandas as pd

from touchline.operators.grouped import GroupTransform
from touchline.sources.catalog import GOAL_STATS


def _compute_smoothed_levels(goals: pd.Series, initial: float) -> list[float]:
    """Return the smoothed level before each match and after the last. NaN means the level is uninitialised."""

    def update_level(level: float, value: float) -> float:
        if not isfinite(value):
            return level
        return value if isnan(level) else (level + value) / 2

    return list(accumulate(goals.tolist(), update_level, initial=initial))


def _compute_win_streaks(results: pd.Series, initial: int) -> list[int]:
    """Return the win streak before each match and after the last."""
    return list(
        accumulate(
            results.tolist(),
            lambda streak, result: streak + 1 if result == "W" else 0,
            initial=initial,
        )
    )


def _compute_momentum(matches: pd.DataFrame, earlier: dict | None) -> pd.DataFrame:
    columns = {
        "row_id": matches["row_id"].to_numpy(),
        "team": matches["team"].to_numpy(),
    }
    for stat in GOAL_STATS:
        columns[f"{stat}_level"] = _compute_smoothed_levels(
            matches[stat], earlier[stat]["level"] if earlier else nan
        )[:-1]
    columns["win_streak"] = _compute_win_streaks(
        matches["result"], earlier["streak"] if earlier else 0
    )[:-1]
    return pd.DataFrame(columns)


def _summarise_block(matches: pd.DataFrame) -> dict:
    """Summarise a block. Its final level is `kept * x + added` for an initial level x, or `level` if there is none."""
    streak = _compute_win_streaks(matches["result"], 0)[-1]
    summary = {"streak": streak, "unbroken": streak == len(matches)}
    for stat in GOAL_STATS:
        goals = matches[stat]
        decay = 0.5 ** sum(map(isfinite, goals))
        summary[stat] = {
            "kept": decay,
            "added": _compute_smoothed_levels(goals, 0.0)[-1],
            "level": _compute_smoothed_levels(goals, nan)[-1],
        }
    return summary


def _combine_summaries(first: dict, second: dict) -> dict:
    streak = second["streak"] + (first["streak"] if second["unbroken"] else 0)
    summary = {"streak": streak, "unbroken": first["unbroken"] and second["unbroken"]}
    for stat in GOAL_STATS:
        left, right = first[stat], second[stat]
        summary[stat] = {
            "kept": left["kept"] * right["kept"],
            "added": right["kept"] * left["added"] + right["added"],
            "level": (
                right["level"]
                if isnan(left["level"])
                else right["kept"] * left["level"] + right["added"]
            ),
        }
    return summary


MOMENTUM = GroupTransform(
    schema="row_id bigint, team string, gf_level double, ga_level double, win_streak int",
    run=_compute_momentum,
    summarise=_summarise_block,
    combine=_combine_summaries,
    reads=("row_id", "result", *GOAL_STATS),
)
