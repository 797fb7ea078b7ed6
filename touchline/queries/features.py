"""Feature engineering queries for matches and upcoming fixtures."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators.joins import union_by_name
from touchline.plans import features, forecast
from touchline.plans.features import BASE_PREDICTORS, CUTOFF
from touchline.queries.sql_parts import (
    BASE_PREDICTOR_LIST,
    CODES,
    FORM,
    FORM_COLUMN_LIST,
    JOIN_CODES,
    WIN,
)
from touchline.sources.catalog import read_table, read_tables
from touchline.sources.scratch import new_scratch_folder
from touchline.sources.tables import overwrite_table, overwrite_tables

ENCODE_MATCH_FEATURES_SQL = f"""
with {CODES} select row_id, {WIN} as target, {BASE_PREDICTOR_LIST} from match_log {JOIN_CODES}
"""


def encode_match_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the match log with its win label and the four base predictors.

    Returns one row per log row. Venue and opponent are ordinal-encoded in sorted order. Missing or unparseable
    values are encoded as -1.
    """
    encoded = features.encode_log(read_table(spark, data_dir, "match_log"))
    return overwrite_table(
        encoded, output_dir or new_scratch_folder(spark, "encoded")
    ).select("row_id", "target", *BASE_PREDICTORS)


ENCODE_UPCOMING_FIXTURES_SQL = f"""
with {CODES} select fixture_id, {BASE_PREDICTOR_LIST} from upcoming_fixtures {JOIN_CODES}
"""


def encode_upcoming_fixtures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the match log's category codes and use the saved mappings to encode upcoming fixtures.

    Returns one row per fixture. Unseen categories are encoded as -1, keeping the codes stable for trained models.
    """
    match_log, fixtures = read_tables(spark, data_dir, "match_log", "upcoming_fixtures")
    output_dir = output_dir or new_scratch_folder(spark, "codes")
    forecast.save_codes(match_log, output_dir)
    category_codes = forecast.load_codes(spark, output_dir)
    return features.with_base_predictors(fixtures, category_codes).select(
        "fixture_id", *BASE_PREDICTORS
    )


TIME_SPLIT_SQL = f"""
select row_id, case when date < '2022-01-01' then 'train' else 'test' end as split_name, date, team, {WIN} as target
from match_log where date <> '2022-01-01'
"""


def time_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime.date = CUTOFF,
) -> DataFrame:
    """Write labelled rows before the cutoff date to the `train` table and rows after it to `test`.

    Returns the union of both, tagged with `split_name`. Rows on the cutoff date or with a null date are excluded.
    """
    train, test = features.split_at_cutoff(
        features.with_target(read_table(spark, data_dir, "match_log")), cutoff
    )
    splits = overwrite_tables(
        {"train": train, "test": test}, output_dir or new_scratch_folder(spark, "split")
    )
    return union_by_name(
        split_df.select(
            "row_id", F.lit(split_name).alias("split_name"), "date", "team", "target"
        )
        for split_name, split_df in splits.items()
    )


FORM_FEATURE_MATRIX_SQL = f"""
with {CODES}, {FORM}
select row_id, row_number() over (order by team, date nulls last, row_id) - 1 as row_no, {WIN} as target,
    {BASE_PREDICTOR_LIST}, {FORM_COLUMN_LIST}
from form {JOIN_CODES}
"""


def form_feature_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the training matrix with row numbers, the label, all twelve predictors and their feature vector.

    Returns one row per log row that has form features. `row_no` is a zero-based index ordered by team and date.
    """
    feature_matrix = features.build_feature_matrix(
        read_table(spark, data_dir, "match_log")
    )
    return overwrite_table(
        feature_matrix, output_dir or new_scratch_folder(spark, "matrix")
    ).drop("features")
