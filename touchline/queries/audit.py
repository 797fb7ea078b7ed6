"""Profiling and data quality queries for the match log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import profile, sketches
from touchline.operators.numbering import with_row_number
from touchline.plans import audit
from touchline.plans.form import MATCH_ORDER
from touchline.queries.sql_parts import ALL_STATS_FINITE, HAS_MATCH_KEY, HOUR, NAMED_LOG
from touchline.sources.catalog import MATCH_TYPES, STATS, read_table, read_tables
from touchline.sources.scratch import new_scratch_folder

MATCH_LOG_PREVIEW_SQL = "select * from match_log order by row_id limit 5"


def match_log_preview(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """Return the first rows of the match log in load order."""
    return read_table(spark, data_dir, "match_log").orderBy("row_id").limit(rows)


_LOG_TYPES = {"row_id": "bigint", "src_index": "bigint", **MATCH_TYPES}
MATCH_LOG_PROFILE_SQL = " union all ".join(f"""
    select '{name}' as column_name, {position} as column_pos, '{data_type}' as data_type, count(*) as row_count,
        {len(_LOG_TYPES)} as column_count, count(*) - count(cell) as missing_values,
        count(distinct cell) as distinct_values
    from (select {f"if(isnan({name}), null, {name})" if data_type == "double" else name} as cell from match_log)
    """ for position, (name, data_type) in enumerate(_LOG_TYPES.items()))


def match_log_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the match log's shape and each column's data type, missing count and distinct count.

    Returns one row per column. Null and NaN count as missing; empty strings do not. All counts are exact.
    """
    return profile.profile_columns(read_table(spark, data_dir, "match_log"))


TEAM_AND_ROUND_COUNTS_SQL = """
select column_name, label, count(*) as row_count,
    row_number() over (partition by column_name order by count(*) desc, label) as count_rank
from (select 'team' as column_name, team as label from match_log union all select 'round', round from match_log)
where label is not null group by column_name, label
"""


def team_and_round_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ranked row counts per team and per matchweek label.

    Returns one row per column and non-null value. A low team count suggests missing data; a high one suggests a
    name collision.
    """
    return profile.ranked_value_counts(
        read_table(spark, data_dir, "match_log"), ["team", "round"]
    )


TEAM_HISTORY_SQL = """
select row_id, row_number() over (order by date nulls last, row_id) as match_no,
    date, season, comp, venue, opponent, result, gf, ga
from match_log where team = 'Reserves'
"""


def team_history(
    spark: SparkSession, data_dir: str, team: str = "Reserves"
) -> DataFrame:
    """List one team's matches, numbered in date order. The result is empty for an unknown team."""
    detail_columns = [
        "date",
        "season",
        "comp",
        "venue",
        "opponent",
        "result",
        "gf",
        "ga",
    ]
    matches = (
        read_table(spark, data_dir, "match_log")
        .filter(F.col("team") == team)
        .select("row_id", *detail_columns)
    )
    return with_row_number(matches, MATCH_ORDER, "match_no", start=1).select(
        "row_id", "match_no", *detail_columns
    )


COMPLETENESS_AUDIT_SQL = """
with sized as (
    select *, count(*) over (partition by league_id, season, team) as team_rows,
        count(*) over (partition by league_id, season, round) as round_rows
    from leagues join match_log using (comp)
)
select league_id, season, squads::bigint * 2 * (squads - 1) as expected_rows, count(*) as log_rows,
    expected_rows - log_rows as missing_rows, count(distinct team) as teams,
    count(distinct team) filter (team_rows < 2 * (squads - 1)) as short_teams,
    count(distinct round) filter (round_rows < squads) as short_rounds
from sized group by league_id, season, squads
"""


def completeness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual and expected row counts for each league season.

    Returns one row per league and season present in the log. `missing_rows` is negative when there are extra rows.
    Expected counts are not adjusted for seasons still in progress.
    """
    return audit.check_completeness(
        *read_tables(spark, data_dir, "match_log", "leagues")
    )


_FINITE_STATS = ", ".join(
    f"case when isfinite({stat}) then {stat} end as {stat}" for stat in STATS
)
VALIDATE_MATCH_LOG_SQL = f"""
with checked as (select * replace ({_FINITE_STATS}) from match_log)
select row_id, 'missing_key' as problem from checked where not ({HAS_MATCH_KEY})
union all select row_id, 'bad_time' from checked where {HOUR} not between 0 and 23
union all select row_id, 'bad_result' from checked where result is null or result not in ('W', 'D', 'L')
union all select row_id, 'result_conflict' from checked
    where (result = 'W' and gf <= ga) or (result = 'D' and gf <> ga) or (result = 'L' and gf >= ga)
union all select row_id, 'missing_stat' from checked where ({ALL_STATS_FINITE}) is not true
union all select row_id, 'impossible_stat' from checked where least({", ".join(STATS)}) < 0 or sot > sh or pk > pkatt
"""


def validate_match_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the match log into valid and quarantined rows, and list the validation failures.

    Returns one row per log row and `problem`: 'missing_key', 'bad_time', 'bad_result', 'result_conflict' (result
    contradicts the score), 'missing_stat' or 'impossible_stat' (negative value, `sot > sh` or `pk > pkatt`).
    """
    match_log = read_table(spark, data_dir, "match_log")
    validation = audit.validate_log(
        match_log, output_dir or new_scratch_folder(spark, "validation")
    )
    return validation.quarantine.select(
        "row_id", F.explode("problems").alias("problem")
    )


REPEATED_MATCH_KEYS_SQL = """
select team, date, count(*) as row_count, count(distinct opponent) as opponents,
    min(row_id) as first_row_id, max(row_id) as last_row_id
from match_log where team is not null and date is not null group by team, date having count(*) > 1
"""


def repeated_match_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (team, date) keys in the match log.

    Returns one row per duplicate key. The distinct `opponents` count separates duplicate loads from name collisions.
    """
    return audit.find_duplicate_keys(read_table(spark, data_dir, "match_log"))


MATCH_SIDE_CHECK_SQL = f"""
with {NAMED_LOG}
select x.row_id, x.new_team, count(y.row_id) as partners,
    count(*) filter (y.gf = x.ga and y.ga = x.gf and not isnan(x.gf) and not isnan(x.ga)) as mirrored,
    case when partners = 0 then 'alone' when mirrored = partners then 'confirmed' else 'unconfirmed' end as verdict
from named_log x left join match_log y on x.date = y.date and x.new_team = y.opponent and x.row_id <> y.row_id
where x.team is not null and x.date is not null group by x.row_id, x.new_team
"""


def match_side_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each row has a matching opponent row and that both report the same score.

    Returns one row per log row with a non-null team and date. `verdict` is 'alone' if there are no opponent rows,
    'confirmed' if all of them agree with its score, and 'unconfirmed' otherwise.
    """
    return audit.check_opponent_consistency(
        *read_tables(spark, data_dir, "match_log", "team_aliases")
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of teams, opponents and (team, date) pairs, per season and overall.

    Returns one row per season plus a total labelled 'all'. `row_count` is exact; the estimates are within 5%.
    """
    columns_by_metric = {
        "teams": ["team"],
        "opponents": ["opponent"],
        "team_dates": ["team", "date"],
    }
    estimates = sketches.estimate_distinct(
        read_table(spark, data_dir, "match_log"), "season", columns_by_metric, "all"
    )
    return estimates.withColumnRenamed("label", "season_label")


def approx_stat_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of each statistic per season to reveal drift between training and test periods.

    Returns one row per season, statistic and percentile. The rank error is below 1%.
    """
    match_log = read_table(spark, data_dir, "match_log")
    return sketches.estimate_quantiles(
        match_log, ["season"], STATS, percents=[5, 25, 50, 75, 95]
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the teams, opponents, matchweek labels and kick-off times that appear in at least 1% of log rows.

    Returns one row per column and value. These are the hot keys that can cause skew in other jobs.
    """
    match_log = read_table(spark, data_dir, "match_log")
    return sketches.estimate_frequent(
        match_log, ["team", "opponent", "round", "time"], min_share=0.01
    )
