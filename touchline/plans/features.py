"""Feature engineering: the win label, the predictors and the time-based train/test split."""

import datetime
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from touchline.functions.dates import day_of_week, hour_from_text
from touchline.functions.values import binary_label, finite_or_null
from touchline.models.forest import assemble_features
from touchline.operators.categories import CategoryCodes
from touchline.operators.joins import join_aggregates
from touchline.operators.layout import limit_task_rows
from touchline.operators.numbering import with_row_number
from touchline.plans.form import (
    FORM_COLUMNS,
    FORM_SUFFIX,
    MATCH_ORDER,
    compute_rolling_form,
)
from touchline.plans.names import with_short_names
from touchline.sources.scratch import materialize

CUTOFF = datetime.date(2022, 1, 1)
CODE_COLUMNS = {"venue": "venue_code", "opponent": "opp_code"}
BASE_PREDICTORS = ("venue_code", "opp_code", "hour", "day_code")
ALL_PREDICTORS = BASE_PREDICTORS + FORM_COLUMNS
OPPONENT_PREFIX = "rival_"
BOTH_SIDES_PREDICTORS = ALL_PREDICTORS + tuple(
    OPPONENT_PREFIX + name for name in FORM_COLUMNS
)

_CONTEXT_COLUMNS = ("row_id", "date", "comp", "team", "opponent", "result")


def fit_category_codes(log: DataFrame) -> CategoryCodes:
    """Fit the venue and opponent category encodings on the full log."""
    return CategoryCodes.learn(log, list(CODE_COLUMNS))


def with_target(rows: DataFrame) -> DataFrame:
    """Add `target`: 1 for a win, and 0 for a draw, a loss or a match without a result."""
    return rows.withColumn("target", binary_label(F.col("result"), "W"))


def with_base_predictors(rows: DataFrame, codes: CategoryCodes) -> DataFrame:
    """Add `BASE_PREDICTORS`, using -1 for missing values, unparseable values and unseen categories."""
    df = rows.withColumns(
        {"hour": hour_from_text(F.col("time")), "day_code": day_of_week(F.col("date"))}
    )
    return codes.encode(df, CODE_COLUMNS).select(*rows.columns, *BASE_PREDICTORS)


def encode_log(log: DataFrame) -> DataFrame:
    """Add the label and base predictors to the log, and drop `comp` and `notes`."""
    return with_base_predictors(
        with_target(log.drop("comp", "notes")), fit_category_codes(log)
    )


def build_labelled_rows(
    log: DataFrame, predictors: Sequence[str], codes: CategoryCodes | None = None
) -> DataFrame:
    """Build model-ready rows with context columns, `target` and the predictors.

    A predictor is a base predictor, a numeric log column, or its rolling mean, `<column>_rolling`. If any rolling
    means are requested, rows without them are dropped. Raw columns are used as is, so one that is measured during
    the match, such as `gf`, causes target leakage.
    """
    raw_predictors = [
        name
        for name in predictors
        if name in log.columns and name not in BASE_PREDICTORS
    ]
    stats = [
        name.removesuffix(FORM_SUFFIX)
        for name in predictors
        if name not in (*BASE_PREDICTORS, *raw_predictors)
    ]
    require_numeric(log, raw_predictors + stats)
    rows = log.select(
        *dict.fromkeys([*_CONTEXT_COLUMNS, "time", "venue", *raw_predictors, *stats])
    )
    if stats:
        rows = compute_rolling_form(rows, stats=stats)
    rows = with_base_predictors(with_target(rows), codes or fit_category_codes(log))
    return filter_complete_rows(
        rows.select(*_CONTEXT_COLUMNS, "target", *predictors), raw_predictors
    )


def require_numeric(rows: DataFrame, columns: Sequence[str]) -> None:
    """Raise `ValueError` if any of `columns` is missing or not numeric."""
    numeric_columns = [
        field.name for field in rows.schema if isinstance(field.dataType, NumericType)
    ]
    if invalid_columns := sorted(set(columns) - set(numeric_columns)):
        raise ValueError(
            f"unknown predictors {invalid_columns}; the numeric columns are {numeric_columns}"
        )


def filter_complete_rows(rows: DataFrame, predictors: Sequence[str]) -> DataFrame:
    """Keep the rows in which every predictor is finite."""
    return reduce(
        lambda df, name: df.filter(finite_or_null(F.col(name)).isNotNull()),
        predictors,
        rows,
    )


def with_opponent_columns(
    features: DataFrame, log: DataFrame, aliases: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add `rival_row_id` and each `rival_<column>` from the opponent's feature row, dropping unmatched rows.

    The opponent's row is the first log row on that date whose short team name equals `opponent`, whether or not it
    has features.
    """
    team_rows = with_short_names(log.select("row_id", "date", "team"), aliases)
    opponent_ids = team_rows.groupBy("date", F.col("new_team").alias("opponent")).agg(
        F.min("row_id").alias("rival_row_id")
    )
    opponent_features = features.select(
        *(F.col(name).alias(OPPONENT_PREFIX + name) for name in ("row_id", *columns))
    )
    return join_aggregates(
        features,
        opponent_ids.join(opponent_features, "rival_row_id"),
        ["date", "opponent"],
        "inner",
    )


def build_training_table(
    log: DataFrame, predictors: Sequence[str], codes: CategoryCodes | None = None
) -> DataFrame:
    """Materialize `build_labelled_rows` to avoid recomputing it on each fitting and scoring pass."""
    with limit_task_rows(log):
        return materialize(build_labelled_rows(log, predictors, codes), "training")


def build_feature_matrix(log: DataFrame) -> DataFrame:
    """Return rows with form, numbered from 0 by team and date, with all predictors as columns and in `features`."""
    rows = build_labelled_rows(log, ALL_PREDICTORS).select(
        "team", *MATCH_ORDER, "target", *ALL_PREDICTORS
    )
    numbered = with_row_number(rows, ["team", *MATCH_ORDER], "row_no")
    return assemble_features(
        numbered.select("row_id", "row_no", "target", *ALL_PREDICTORS), ALL_PREDICTORS
    )


def split_at_cutoff(
    rows: DataFrame, cutoff: datetime.date = CUTOFF
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those before and after `cutoff`. Rows on the cutoff date or with a null date are excluded."""
    return rows.filter(F.col("date") < cutoff), rows.filter(F.col("date") > cutoff)
