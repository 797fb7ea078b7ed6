"""The input tables and their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

GOAL_STATS = ("gf", "ga")
SHOOTING_STATS = ("sh", "sot", "dist", "fk", "pk", "pkatt")
STATS = GOAL_STATS + SHOOTING_STATS

# Columns shared by the match log, its updates and its CSV files. Each row describes one match for one team.
MATCH_TYPES = {
    "date": "date",
    "time": "string",
    "comp": "string",
    "round": "string",
    "venue": "string",
    "result": "string",
    **dict.fromkeys(GOAL_STATS, "double"),
    "opponent": "string",
    "notes": "string",
    **dict.fromkeys(SHOOTING_STATS, "double"),
    "season": "int",
    "team": "string",
}
MATCH_COLUMNS = tuple(MATCH_TYPES)
MATCH_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in MATCH_TYPES.items()
)
MATCH_KEY = ("team", "date", "opponent")

SCHEMAS = {
    "leagues": "league_id bigint, comp string, squads int, start_url string",
    "site_pages": "page_id bigint, url string, fetched_at timestamp, status int, html string",
    "fixture_rows": (
        "batch_id bigint, row_pos int, league_id bigint, season int, team string, date string, time string, "
        "comp string, round string, venue string, result string, gf string, ga string, opponent string, "
        "attendance string, notes string"
    ),
    "shooting_rows": (
        "batch_id bigint, row_pos int, date string, sh string, sot string, dist string, fk string, pk string, "
        "pkatt string"
    ),
    "match_files": "file_id bigint, file_name string, csv_text string",
    "match_log": f"row_id bigint, src_index bigint, {MATCH_SCHEMA}",
    "match_updates": f"update_id bigint, scraped_at timestamp, {MATCH_SCHEMA}",
    "upcoming_fixtures": (
        "fixture_id bigint, date date, time string, comp string, round string, venue string, opponent string, "
        "season int, team string"
    ),
    "team_aliases": "team string, short_name string",
    "tipster_calls": "call_id bigint, tipster string, row_id bigint, issued_at timestamp, pick int, confidence double",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` (a file or directory) with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple input tables in the given order."""
    return [read_table(spark, data_dir, name) for name in names]
