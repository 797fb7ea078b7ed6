"""A materialized form table, refreshed incrementally for late-arriving matches and corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.dates import quarter_number
from touchline.operators.blocks import block_rows
from touchline.operators.layout import limit_task_rows
from touchline.plans.form import FORM_COLUMNS, compute_rolling_form
from touchline.sources.catalog import MATCH_KEY, STATS
from touchline.sources.scratch import materialize
from touchline.sources.tables import Table

# Differences within this tolerance are floating-point noise: the new mean is stored, but not reported as a change.
FLOAT_TOLERANCE = 1e-9

_SCHEMA = "team string, date date, opponent string, " + ", ".join(
    f"{name} double" for name in FORM_COLUMNS
)


class FormStore:
    """Form table keyed by team, date and opponent, and partitioned by quarter. Input must be unique on that key."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path, _SCHEMA, quarter_number(F.col("date")))

    def rebuild(self, matches: DataFrame) -> None:
        """Recompute and overwrite the entire table."""
        self.table.replace(_compute_match_form(matches))

    def refresh(self, matches: DataFrame, updates: DataFrame) -> DataFrame:
        """Refresh the table from `matches`, which must already include `updates`, and return the changed rows.

        If the set of updated teams is small enough to broadcast, only those teams are recomputed; filtering on a
        larger set would add more shuffles than it saves. Only quarter partitions with changes are rewritten.
        `change_kind` is 'added', 'changed' or 'removed', and the means are the new values. The refresh is idempotent.
        """
        updated_teams = materialize(
            updates.select(*MATCH_KEY).dropna().select("team").distinct(), "teams"
        )
        can_broadcast = updated_teams.count() <= block_rows(updated_teams.sparkSession)
        old_form = self.table.read()
        if can_broadcast:
            old_form, matches = (
                df.join(F.broadcast(updated_teams), "team", "left_semi")
                for df in (old_form, matches)
            )
        diff = materialize(
            _diff_form(old_form, _compute_match_form(matches)), "form-changes"
        )

        changed_partitions = self.table.partitions_of(diff.filter("differs"))
        if changed_partitions:
            new_form = (
                diff.drop("differs", "change_kind")
                .dropna()
                .filter(quarter_number(F.col("date")).isin(changed_partitions))
            )
            if can_broadcast:
                new_form = new_form.unionByName(
                    self.table.read(changed_partitions).join(
                        F.broadcast(updated_teams), "team", "left_anti"
                    )
                )
            self.table.replace(new_form, changed_partitions)
        return diff.dropna(subset="change_kind").drop("differs")


def _compute_match_form(matches: DataFrame) -> DataFrame:
    history = materialize(matches.select(*MATCH_KEY, *STATS), "matches")
    return compute_rolling_form(history, order=["date", "opponent"]).select(
        *MATCH_KEY, *FORM_COLUMNS
    )


def _diff_form(old_form: DataFrame, new_form: DataFrame) -> DataFrame:
    """Full-outer-join the old and new form, returning each match's `differs` flag, `change_kind` and new means."""
    old, new = F.col("old"), F.col("new")
    joined = old_form.select(*MATCH_KEY, F.struct(*FORM_COLUMNS).alias("old")).join(
        new_form.select(*MATCH_KEY, F.struct(*FORM_COLUMNS).alias("new")),
        list(MATCH_KEY),
        "full",
    )
    max_delta = F.greatest(*(F.abs(new[name] - old[name]) for name in FORM_COLUMNS))
    kind = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(max_delta > FLOAT_TOLERANCE, "changed")
    )
    return joined.select(
        *MATCH_KEY,
        (~old.eqNullSafe(new)).alias("differs"),
        kind.alias("change_kind"),
        "new.*",
    )
