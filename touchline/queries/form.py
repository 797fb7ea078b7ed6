"""Queries for team form (rolling averages over recent matches)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from touchline.operators.grouped import GroupTransform, apply_to_ordered_groups
from touchline.operators.layout import limit_task_rows
from touchline.plans import crawl, flow, form, standings, updates
from touchline.plans.form_store import FormStore
from touchline.plans.momentum import MOMENTUM
from touchline.queries.sql_parts import (
    FORM,
    FORM_COLUMN_LIST,
    HAS_FORM,
    HAS_MATCH_KEY,
    FORM_AGGREGATES,
    ROLLING_MEANS,
)
from touchline.sources.catalog import read_table, read_tables
from touchline.sources.scratch import new_scratch_folder

TEAM_FORM_SQL = f"with {FORM} select row_id, team, date, {FORM_COLUMN_LIST} from form"


def team_form(
    spark: SparkSession, data_dir: str, matches: int = form.FORM_WINDOW_SIZE
) -> DataFrame:
    """Compute each team's pre-match form: rolling averages over its previous matches (three by default).

    Returns one row per log row whose preceding window is full and has all eight statistics. This excludes a team's
    first rows and those following missing values. The current row is never included in its own averages.
    """
    form_df = form.compute_rolling_form(
        read_table(spark, data_dir, "match_log").select(*form.HISTORY_COLUMNS),
        matches=matches,
    )
    return form_df.select("row_id", "team", "date", *form.FORM_COLUMNS)


FORM_WINDOW_LENGTHS_SQL = "select row_id, {means} from match_log where team is not null window {windows}".format(
    means=", ".join(
        f"case when count(*) filter (isfinite({stat})) over last_{length} = {length} "
        f"then avg({stat}) over last_{length} end as {stat}_{length}"
        for stat in ("gf", "ga", "sot")
        for length in (3, 5, 10)
    ),
    windows=", ".join(
        f"last_{length} as (partition by team order by date nulls last, row_id "
        f"rows between {length} preceding and 1 preceding)"
        for length in (3, 5, 10)
    ),
)


def form_window_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute form over 3, 5 and 10 matches to help choose a window size.

    Returns one row per log row with a non-null team. An average is null unless the window is full and every match
    in it has that statistic.
    """
    return form.compute_form_by_window(read_table(spark, data_dir, "match_log"))


VENUE_AND_RIVAL_FORM_SQL = "select row_id, {means} from match_log where team is not null window {windows}".format(
    means=", ".join(
        f"case when {column} is not null and count(*) filter (isfinite({stat})) over same_{column} = 3 "
        f"then avg({stat}) over same_{column} end as {prefix}_{stat}"
        for prefix, column in (("venue", "venue"), ("rival", "opponent"))
        for stat in ("gf", "ga")
    ),
    windows=", ".join(
        f"same_{column} as (partition by team, {column} order by date nulls last, row_id "
        "rows between 3 preceding and 1 preceding)"
        for column in ("venue", "opponent")
    ),
)


def venue_and_rival_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's rolling goal averages by venue type and by opponent.

    Returns one row per log row with a non-null team. An average is null unless the group has three preceding
    matches and all of them have that goal count.
    """
    return form.compute_form_by_venue_and_opponent(
        read_table(spark, data_dir, "match_log")
    )


FORM_AGAINST_OPPONENT_SQL = f"""
with {FORM}
select x.row_id as row_id_x, y.row_id as row_id_y, x.date,
    {", ".join(f"{side}.{name} as {name}_{side}" for side in "xy" for name in form.FORM_COLUMNS)}
from form x left join team_aliases using (team)
join form y on x.date = y.date and coalesce(short_name, x.team) = y.opponent
"""


def form_against_opponent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each team's pre-match form to its opponent's form for the same match.

    Returns one row per ordered pair of rows with form, so a match appears once for each team whose name resolves.
    """
    return form.join_opponent_form(
        *read_tables(spark, data_dir, "match_log", "team_aliases")
    )


UPCOMING_FIXTURE_FORM_SQL = f"""
with history as (
    select fixture_id, played.*
    from upcoming_fixtures fixture
    left join match_log played on played.team = fixture.team and played.date < fixture.date
    qualify row_number() over (partition by fixture_id order by played.date desc, row_id desc) <= 3
)
select fixture_id, count(row_id)::int as matches_used, max(date) as last_played, {FORM_AGGREGATES}
from history group by fixture_id
"""


def upcoming_fixture_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute team form as of each upcoming fixture's date.

    Returns one row per fixture, using only log rows with an earlier date. The averages are null unless the latest
    three exist and have all statistics.
    """
    fixtures_df = form.with_form_as_of(
        *read_tables(spark, data_dir, "upcoming_fixtures", "match_log")
    )
    return fixtures_df.select(
        "fixture_id", "matches_used", "last_played", *form.FORM_COLUMNS
    )


def chosen_stats_form(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stats: Sequence[str] = ("sot", "poss", "attendance"),
    names: Sequence[str] = (),
) -> DataFrame:
    """Compute form from the stored pages for the given statistics, which may include extra fixture columns.

    Returns one row per crawled match whose team's previous three matches have all `stats`. The averages are named
    by `names`, defaulting to `<stat>_rolling`. `row_id` is a zero-based index over all crawled rows in crawl order.
    """
    output_dir = output_dir or new_scratch_folder(spark, "crawl")
    crawl.build_log(*read_tables(spark, data_dir, "leagues", "site_pages"), output_dir)
    id_columns = ["row_id", "league_id", "season", "team", "date"]
    stat_columns = [stat for stat in dict.fromkeys(stats) if stat not in id_columns]
    log_df = flow.read_crawled_log(spark, f"{output_dir}/matches", stats).select(
        *id_columns, *map("`{}`".format, stat_columns)
    )
    return form.compute_rolling_form(log_df, stats=stats, names=names).drop(
        *(set(stat_columns) - set(names))
    )


LEAGUE_STANDING_BEFORE_MATCH_SQL = f"""
with matches as (
    from match_log where comp is not null and {HAS_MATCH_KEY}
    qualify row_id = max(row_id) over (partition by comp, team, date, opponent)
),
standings as (
    select days.comp, days.season, days.date, teams.team, count(result)::int as played,
        (3 * count(*) filter (result = 'W') + count(*) filter (result = 'D'))::int as points,
        coalesce(sum(gf - ga) filter (isfinite(gf) and isfinite(ga)), 0) as goal_diff
    from (select distinct comp, season, date from matches) days
    join (select distinct comp, season, team from matches) teams using (comp, season)
    left join matches m on (m.comp, m.season, m.team) = (days.comp, days.season, teams.team)
        and m.date < days.date and result in ('W', 'D', 'L')
    group by all
),
ranked as (
    select *, rank() over (partition by comp, season, date order by points desc, goal_diff desc)::int as table_position
    from standings
)
select row_id, comp, season, team, date, played, points, goal_diff, table_position
from matches join ranked using (comp, season, team, date)
"""


def league_standing_before_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's pre-match points and league position as season-to-date predictors.

    Deduplicates by competition, team, date and opponent, keeping the last row loaded. Standings use the season's
    earlier dates and rank by points, then goal difference. Tied teams share a position.
    """
    return standings.compute_pre_match_standings(
        read_table(spark, data_dir, "match_log")
    )


def custom_team_form(
    spark: SparkSession, data_dir: str, calculation: GroupTransform = MOMENTUM
) -> DataFrame:
    """Apply a custom transform to each team's ordered match history.

    The default returns one row per log row with a non-null team, holding the pre-match win streak and exponentially
    weighted goal averages (smoothing factor 0.5).
    """
    return apply_to_ordered_groups(
        read_table(spark, data_dir, "match_log"),
        ["team"],
        form.MATCH_ORDER,
        calculation,
    )


REFRESH_TEAM_FORM_SQL = f"""
with versions as (
    select unnest(['before', 'after']) as state, row_id as id, * from match_log
    union all by name select 'after' as state, update_id as id, * from match_updates
),
matches as (
    select * from versions where {HAS_MATCH_KEY}
    window newest as (partition by state, team, date, opponent order by scraped_at desc nulls last, id desc)
    qualify row_number() over newest = 1
),
form as (
    select state, team, date, opponent, {ROLLING_MEANS} from matches
    window previous as (partition by state, team order by date, opponent rows between 3 preceding and 1 preceding)
    qualify {HAS_FORM}
)
select team, date, opponent,
    case when was.state is null then 'added' when now.state is null then 'removed' else 'changed' end as change_kind,
    {", ".join(f"now.{name}" for name in form.FORM_COLUMNS)}
from (from form where state = 'before') was full join (from form where state = 'after') now using (team, date, opponent)
where was.state is null or now.state is null
    or {" or ".join(f"abs(now.{name} - was.{name}) > 1e-9" for name in form.FORM_COLUMNS)}
"""


def refresh_team_form(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the form table from the match log, refresh it with the nightly updates, and return the changes.

    Returns one row per match whose form was 'added', 'changed' or 'removed'. A late-arriving match also changes the
    form of subsequent matches.
    """
    log_df, updates_df = read_tables(spark, data_dir, "match_log", "match_updates")
    log_versions_df = updates.log_to_versions(log_df)
    store = FormStore(spark, output_dir or new_scratch_folder(spark, "form"))
    with limit_task_rows(log_df):
        store.rebuild(updates.get_latest_match_versions(log_versions_df))
        return store.refresh(
            updates.get_latest_match_versions(
                log_versions_df.unionByName(updates.updates_to_versions(updates_df))
            ),
            updates_df,
        )
