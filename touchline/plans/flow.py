"""End-to-end pipelines: ingest pages or CSVs, compute form, train a random forest and evaluate agreed predictions."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.cells import parse_number
from touchline.models.forest import ForestSettings
from touchline.operators.numbering import with_row_number
from touchline.plans.backtest import (
    Agreement,
    backtest,
    compare_sides,
    count_agreements,
)
from touchline.plans.crawl import CSV_COLUMNS, DEFAULT_SEASONS, build_log, read_log_csv
from touchline.plans.features import ALL_PREDICTORS, CUTOFF
from touchline.plans.match_files import load_files
from touchline.plans.site import SiteConfig


def run_agreement_pipeline(
    files: DataFrame | str,
    aliases: DataFrame,
    output_dir: str,
    predictors: Sequence[str] = ALL_PREDICTORS,
    cutoff: datetime.date = CUTOFF,
    settings: ForestSettings = ForestSettings(),
) -> Agreement:
    """Load standard match CSVs from a DataFrame of files or a directory, run a backtest and count the agreed pairs.

    `row_id` numbers the valid records from 0, ordered by `file_id` (by path for a directory), then by file position.
    """
    matches = load_files(aliases.sparkSession, files, output_dir).matches.drop("notes")
    log = with_row_number(
        matches,
        ["file_name" if isinstance(files, str) else "file_id", "record_no"],
        "row_id",
    )
    predictions = backtest(
        log, output_dir, predictors, cutoff, settings
    ).predictions.drop("result")
    return count_agreements(
        log.select("row_id", "file_id").join(predictions, "row_id"), aliases, output_dir
    )


def run_end_to_end_pipeline(
    leagues: DataFrame,
    fetches: DataFrame,
    aliases: DataFrame,
    output_dir: str,
    seasons: Sequence[int] = DEFAULT_SEASONS,
    cutoff: datetime.date = CUTOFF,
    site: SiteConfig = SiteConfig(),
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Run the crawl and prediction stages. Their only interface is the CSV at `<output_dir>/matches`."""
    build_log(leagues, fetches, output_dir, seasons, site)
    return run_prediction_stage(
        f"{output_dir}/matches", aliases, output_dir, cutoff, settings
    )


def read_crawled_log(
    spark: SparkSession, csv_path: str, numeric_columns: Sequence[str] = ()
) -> DataFrame:
    """Read the log published by a crawl and assign `row_id` in crawl order.

    Extra columns in `numeric_columns` are parsed as numbers. Unparseable values and missing columns become null.
    """
    df = read_log_csv(spark, csv_path)
    raw_columns = {
        name: F.col(f"`{name}`") if name in df.columns else F.lit("")
        for name in numeric_columns
    }
    extra_columns = [
        parse_number(text).alias(name)
        for name, text in raw_columns.items()
        if name not in CSV_COLUMNS
    ]
    sort_keys = [
        "league_id",
        F.desc("season"),
        "link_pos",
        "fixture_pos",
        "shooting_pos",
    ]
    return with_row_number(df.select(*CSV_COLUMNS, *extra_columns), sort_keys, "row_id")


def run_prediction_stage(
    csv_path: str,
    aliases: DataFrame,
    output_dir: str,
    cutoff: datetime.date = CUTOFF,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Run the prediction stage on a crawl's CSV and return one summary row of per-step counts and win precision."""
    log = read_crawled_log(aliases.sparkSession, csv_path)
    result = backtest(log, output_dir, cutoff=cutoff, settings=settings)
    is_agreed = F.col("agreed")
    actual_win = F.col("actual_x") == 1
    pair_counts = compare_sides(result.predictions, aliases, output_dir).pairs.agg(
        F.struct(
            F.count("*").alias("pairs"),
            F.count_if(is_agreed & actual_win).alias("agreed_wins"),
            F.count_if(is_agreed & ~actual_win).alias("agreed_non_wins"),
        )
    )
    summary = result.scores.withColumns(
        {"log_rows": log.agg(F.count("*")).scalar(), "paired": pair_counts.scalar()}
    )
    return summary.select(
        "log_rows", "train_rows", "test_rows", "paired.*", "win_precision"
    )
