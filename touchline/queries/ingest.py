"""Queries that build, load, publish and update the match log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.plans import crawl, match_files, staged, updates
from touchline.queries.sql_parts import HAS_MATCH_KEY, MATCH_COLUMN_LIST
from touchline.sources.catalog import STATS, read_table, read_tables
from touchline.sources.scratch import new_scratch_folder


def build_match_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seasons: Sequence[int] = crawl.DEFAULT_SEASONS,
) -> DataFrame:
    """Build every league's match log for the given seasons from the stored pages, and publish it as CSV.

    Returns one row per team and league match, joining fixture and shooting rows on date. Team seasons with a
    missing page, table or column are recorded under `batches` and skipped.
    """
    leagues_df, pages_df = read_tables(spark, data_dir, "leagues", "site_pages")
    return crawl.build_log(
        leagues_df, pages_df, output_dir or new_scratch_folder(spark, "crawl"), seasons
    ).matches


def crawl_batch_report(
    spark: SparkSession, data_dir: str, seasons: Sequence[int] = crawl.DEFAULT_SEASONS
) -> DataFrame:
    """Report the ingestion status or skip reason for each team season found by the crawl.

    Returns one row per team link in a season's standings. `outcome` is 'ingested' or the first failed check:
    'no_team_page', 'no_fixtures_table', 'no_shooting_link', 'no_shooting_page', 'no_shooting_table',
    'missing_column' or 'no_dates'.
    """
    leagues_df, pages_df = read_tables(spark, data_dir, "leagues", "site_pages")
    return crawl.crawl_site(leagues_df, pages_df, seasons).batches.select(
        *crawl.REPORT_COLUMNS
    )


def resume_match_log_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build one season of the match log table, resume with the rest, and aggregate by team season.

    The aggregates are computed from the stored table. Seasons already in `output_dir` are skipped.
    """
    leagues_df, pages_df = read_tables(spark, data_dir, "leagues", "site_pages")
    output_dir = output_dir or new_scratch_folder(spark, "crawl")
    crawl.build_log_by_season(leagues_df, pages_df, output_dir, stop_after=1)
    log_df = crawl.build_log_by_season(leagues_df, pages_df, output_dir)
    return log_df.groupBy("league_id", "season", "team").agg(
        F.count("*").alias("match_rows"),
        F.count_if(F.col("result") == "W").alias("wins"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


_NUMBER_CELLS = ", ".join(
    rf"case when regexp_full_match({name}, '-?(\d+|\d{{1,3}}(,\d{{3}})+)(\.\d+)?') "
    f"then replace({name}, ',', '')::double end as {name}"
    for name in (*STATS, "attendance")
)
JOIN_FIXTURES_SHOOTING_SQL = rf"""
with fixtures as (select distinct * from fixture_rows qualify count(date) over (partition by batch_id) > 0),
shooting as (select distinct * from shooting_rows qualify count(date) over (partition by batch_id) > 0),
joined as (
    select f.*, f.row_pos as fixture_pos, s.row_pos as shooting_pos, s.* exclude (batch_id, row_pos, date)
    from fixtures f join leagues using (league_id, comp)
    join shooting s on f.batch_id = s.batch_id and f.date is not distinct from s.date
),
typed as (
    select * replace (
        case when regexp_full_match(date, '\d{{4}}-\d\d-\d\d') then try_cast(date as date) end as date, {_NUMBER_CELLS}
    ) from joined
)
select batch_id, fixture_pos, shooting_pos, league_id, {MATCH_COLUMN_LIST}, attendance from typed
"""


def join_fixtures_shooting(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join each team season's staged fixtures to its shooting statistics, keeping only league matches.

    The join key is the batch and raw date string, so duplicate dates fan out into one row per matching pair.
    """
    tables = read_tables(spark, data_dir, "fixture_rows", "shooting_rows", "leagues")
    return staged.ingest_staged_rows(
        *tables, output_dir or new_scratch_folder(spark, "staged")
    ).matches


LOST_FIXTURE_ROWS_SQL = """
select distinct batch_id, row_pos, season, team, date as date_text, opponent, result
from fixture_rows f join leagues using (league_id, comp)
where result in ('W', 'D', 'L')
    and not exists (from shooting_rows s where s.batch_id = f.batch_id and s.date is not distinct from f.date)
"""


def lost_fixture_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List played league matches that are dropped from the log because they have no matching shooting row.

    Returns one row per unmatched staged fixture. These gaps also affect form, so their pages are worth refetching.
    """
    return staged.find_unmatched_fixtures(
        *read_tables(spark, data_dir, "fixture_rows", "shooting_rows", "leagues")
    )


def load_match_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Load CSV files from other crawls into a typed table, and quarantine malformed records.

    Returns one row per valid record. Columns are resolved from each file's header. A record is malformed if it has
    the wrong field count or a field does not parse as the expected date, integer or plain decimal. Files are read
    from `csv_dir` if given, otherwise from the `match_files` table.
    """
    csv_source = csv_dir or read_table(spark, data_dir, "match_files")
    result = match_files.load_files(
        spark, csv_source, output_dir or new_scratch_folder(spark, "load")
    )
    return result.matches.drop("file_name", "record_no")


def infer_csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV file's column types; multiple rows for a column indicate a type conflict between files.

    `inferred_type` is the narrowest of 'empty', 'integer', 'decimal' and 'text' that fits all of the column's
    values in a file.
    """
    return match_files.infer_column_types(read_table(spark, data_dir, "match_files"))


_BLANKS_AS_NULL = ", ".join(
    [f"if(isnan({name}), null, {name}) as {name}" for name in STATS]
    + [
        f"nullif({name}, '') as {name}"
        for name in "time comp round venue result opponent notes team".split()
    ]
)
EXPORT_MATCH_CSV_SQL = (
    f"select * exclude (row_id) replace ({_BLANKS_AS_NULL}) from match_log"
)


def export_match_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the match log as CSV, and return the data read back from the files.

    `src_index` is the unnamed first column, and `row_id` is omitted. NaN and empty strings are read back as null;
    all other values round-trip unchanged. The directory containing the new files is logged.
    """
    output_dir = output_dir or new_scratch_folder(spark, "export")
    match_files.export_log(read_table(spark, data_dir, "match_log"), output_dir)
    return match_files.read_exported_log(spark, output_dir)


UPSERT_MATCH_LOG_SQL = f"""
with versions as (
    select *, 'log' as origin, row_id as origin_id from match_log
    union all by name select *, 'update' as origin, update_id as origin_id from match_updates
)
select {MATCH_COLUMN_LIST}, origin, origin_id from versions where {HAS_MATCH_KEY}
qualify row_number() over (partition by team, date, opponent order by origin desc, scraped_at desc, origin_id desc) = 1
"""


def upsert_match_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the deduplicated match log, then upsert the nightly updates into it.

    Returns one row per team, date and opponent: the latest update if there is one, otherwise the last log row.
    `origin` and `origin_id` identify the source record. Rows with a null key column are quarantined.
    """
    store = updates.MatchStore(
        spark, output_dir or new_scratch_folder(spark, "matches")
    )
    store.load(read_table(spark, data_dir, "match_log"))
    store.merge(read_table(spark, data_dir, "match_updates"))
    return store.matches.read().drop("scraped_at")


MATCH_CALENDAR_SQL = f"""
select origin, origin_id, src_index, scraped_at, {MATCH_COLUMN_LIST} from (
    select 'log' as origin, row_id as origin_id, * from match_log
    union all by name select 'update' as origin, update_id as origin_id, * from match_updates
    union all by name select 'upcoming' as origin, fixture_id as origin_id, * from upcoming_fixtures
)
"""


def match_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the match log, updates and upcoming fixtures into one calendar.

    Keeps every row of the three tables, with `origin` set to 'log', 'update' or 'upcoming'.
    """
    return updates.build_calendar(
        *read_tables(spark, data_dir, "match_log", "match_updates", "upcoming_fixtures")
    )
