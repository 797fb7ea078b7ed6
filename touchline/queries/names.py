"""Queries for team names, alias mappings and team ratings."""

from pyspark.sql import DataFrame, SparkSession

from touchline.plans import names, ratings
from touchline.queries.sql_parts import NAMED_LOG
from touchline.sources.catalog import read_table, read_tables

TEAM_NAME_COVERAGE_SQL = f"""
with {NAMED_LOG}
select team, new_team, has_alias, count(*) as team_rows,
    (select count(*) from match_log other where other.opponent = named_log.new_team) as opponent_rows
from named_log where team is not null group by team, new_team, has_alias
"""


def team_name_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map full team names to short names, and report which teams cannot be joined to their opponents' rows.

    Returns one row per team. `opponent_rows` counts the rows that list it as the opponent; 0 means it needs an alias.
    """
    return names.name_coverage(
        *read_tables(spark, data_dir, "match_log", "team_aliases")
    )


MISSING_TEAM_SEASONS_SQL = f"""
with {NAMED_LOG}
select comp, season, opponent, count(*) as times_named, count(distinct team) as named_by
from match_log naming
where comp is not null and opponent is not null and not exists (
    from named_log own where own.comp = naming.comp and own.season = naming.season and own.new_team = naming.opponent
)
group by comp, season, opponent
"""


def missing_team_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find teams that appear as opponents in a league season but have no rows of their own under that name.

    Returns one row per competition, season and opponent. A name that appears once or twice is usually a misspelling.
    """
    return names.absent_opponents(
        *read_tables(spark, data_dir, "match_log", "team_aliases")
    )


INFER_TEAM_ALIASES_SQL = f"""
with {NAMED_LOG},
tally as (
    select x.team, y.opponent as short_name, count(*) as votes,
        (sum(count(*)) over (partition by x.team))::bigint as all_votes
    from named_log x join named_log y on x.date = y.date and x.opponent = y.new_team and x.row_id <> y.row_id
    where x.team is not null and not x.has_alias and y.opponent is not null
    group by x.team, y.opponent
)
select * from tally where 2 * votes > all_votes and short_name <> team
"""


def infer_team_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer missing aliases by majority vote over the names used for each team in its opponents' rows.

    Returns one row per team with no alias for which a different name has more than half of `all_votes`.
    """
    return names.proposed_aliases(
        *read_tables(spark, data_dir, "match_log", "team_aliases")
    )


RESOLVE_ALIAS_CHAINS_SQL = """
with recursive renames as (select * from team_aliases where team <> short_name),
walk as (
    select team, team as name, [team] as path from team_aliases
    union all
    select walk.team, short_name, list_append(path, short_name)
    from walk join renames on renames.team = walk.name where not list_contains(path, short_name)
),
ends as (select * from walk where name not in (select team from renames))
select team, name as final_name, (len(path) - 1)::int as hops, name is null as circular
from team_aliases left join ends using (team)
"""


def resolve_alias_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve aliases transitively so that a single lookup maps any former name to the current short name.

    Returns one row per alias, with its `final_name` and the `hops` to reach it. Both are null if the chain has a cycle.
    """
    return names.flattened_aliases(read_table(spark, data_dir, "team_aliases"))


def opponent_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute team ratings from match results, adjusted for opponent strength.

    Returns one row per short name. A win scores 1 and a draw 0.5. Opponents with no rows default to a rating of 1.
    """
    return ratings.compute_team_ratings(
        *read_tables(spark, data_dir, "match_log", "team_aliases")
    )
