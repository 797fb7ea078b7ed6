"""DuckDB SQL fragments shared by the reference queries."""

from touchline.sources.catalog import MATCH_COLUMNS, STATS

MATCH_COLUMN_LIST = ", ".join(MATCH_COLUMNS)
FORM_COLUMN_LIST = ", ".join(f"{stat}_rolling" for stat in STATS)
ALL_STATS_FINITE = " and ".join(f"isfinite({stat})" for stat in STATS)
HAS_MATCH_KEY = "team is not null and date is not null and opponent is not null"

WIN = "coalesce(result = 'W', false)::int"
HOUR = "coalesce(try_cast(regexp_extract(time, '(?s)^ *([0-9]{1,2})(:.+)?$', 1) as int), -1)"
DAY_CODE = "coalesce(isodow(date) - 1, -1)::int"

NAMED_LOG = """
named_log as (
    select match_log.*, coalesce(short_name, team) as new_team, short_name is not null as has_alias
    from match_log left join team_aliases using (team)
)"""

CODES = """
venue_codes as (
    select venue, (row_number() over (order by venue) - 1)::int as venue_code
    from match_log where venue is not null group by venue
),
opponent_codes as (
    select opponent, (row_number() over (order by opponent) - 1)::int as opp_code
    from match_log where opponent is not null group by opponent
)"""
JOIN_CODES = (
    "left join venue_codes using (venue) left join opponent_codes using (opponent)"
)
BASE_PREDICTOR_LIST = (
    "coalesce(venue_code, -1) as venue_code, coalesce(opp_code, -1) as opp_code, "
    f"{HOUR} as hour, {DAY_CODE} as day_code"
)

ROLLING_MEANS = ", ".join(
    f"avg({stat}) over previous as {stat}_rolling" for stat in STATS
)
HAS_FORM = f"count(*) filter ({ALL_STATS_FINITE}) over previous = 3"
FORM = f"""
form as (
    select *, {ROLLING_MEANS}
    from match_log where team is not null
    window previous as (partition by team order by date nulls last, row_id rows between 3 preceding and 1 preceding)
    qualify {HAS_FORM}
)"""
FORM_AGGREGATES = ", ".join(
    f"case when count(*) filter ({ALL_STATS_FINITE}) = 3 then avg({stat}) end as {stat}_rolling"
    for stat in STATS
)

VALID_CALLS = f"""{NAMED_LOG},
counted as (
    select call_id, tipster, issued_at, pick as predicted, {WIN} as actual, named_log.*
    from tipster_calls join named_log using (row_id) where pick in (0, 1)
)"""
CALL_PAIRS = "counted x join counted y on x.tipster = y.tipster and x.date = y.date and x.new_team = y.opponent"
METRICS = """
    count(*) filter (predicted = 1) as called_wins,
    count(*) filter (predicted = 1 and actual = 1) as true_wins,
    avg((predicted = actual)::int) as accuracy,
    coalesce(avg(actual) filter (predicted = 1), 0) as win_precision"""
