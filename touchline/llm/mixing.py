"""Weighted source mixing by hash-threshold sampling, implemented with built-in Spark functions.

Each document has a deterministic pseudo-random rank. A source is repeated for as many full epochs as fit its target,
and documents below a rank threshold are included once more. The threshold is found without sorting documents: a
histogram sums word counts by source and rank prefix, and only the bucket that exhausts the budget is refined further.

Ranks don't depend on the budget, so the mixes in a plan are nested: a larger mix is a superset of a smaller one.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.columns import document_key, words
from touchline.llm.staging import broadcast_if_small, stage
from touchline.operators.joins import union_by_name
from touchline.operators.numbering import with_row_number

# Either a mapping of source name to weight (unlisted sources get 0), or a sequence of weights cycled over the sources
# in code point order, with the null source last.
Weights = Mapping[str | None, float] | Sequence[float]

_RANK_BITS = 60
_BUCKET_BITS = 12


@dataclass(frozen=True)
class MixPlan:
    """Sampling `thresholds` per source and budget share, with the `ranked` document sizes used to compute them."""

    ranked: DataFrame
    thresholds: DataFrame
    shares: Sequence[float]
    seed: int

    def decisions(self, share: float) -> DataFrame:
        """Return `doc_id`, `source`, `size`, `source_size`, `target` and sampled `copies` for each row in the plan."""
        copies = F.when(F.col("size") > 0, F.col("copies")).otherwise(0).alias("copies")
        return self._with_copies(self.ranked, share).select(
            "doc_id", "source", "size", "source_size", "target", copies
        )

    def mix(self, docs: DataFrame, share: float) -> DataFrame:
        """Return the sampled documents with all their columns, one row per copy."""
        rows = docs.filter(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
        rows = rows.select("source", _rank(self.seed), F.struct("*").alias("row"))
        repeated = self._with_copies(rows, share).select(
            "row", F.explode(F.array_repeat(F.lit(0), "copies"))
        )
        return repeated.select("row.*")

    def _with_copies(self, rows: DataFrame, share: float) -> DataFrame:
        if share not in self.shares:
            raise ValueError(f"the plan holds the shares {self.shares}, not {share}")
        thresholds = self.thresholds.filter(F.col("share") == share).withColumnRenamed(
            "source", "planned"
        )
        joined = rows.join(
            broadcast_if_small(thresholds), F.col("source").eqNullSafe(F.col("planned"))
        )
        return joined.withColumn(
            "copies", F.col("epochs") + (F.col("rank") < F.col("threshold")).cast("int")
        )


def plan_mixes(
    docs: DataFrame,
    weights: Weights,
    shares: Sequence[float],
    max_epochs: int = 1,
    seed: int = 0,
) -> MixPlan:
    """Plan one mix per value in `shares`, allocating that fraction of the total word count across sources by weight.

    Each target is capped at `max_epochs` times the source size, and the excess is redistributed to the other sources.
    Documents are never split, so a source misses its target by at most half the size of the document at its threshold.

    A document's size is its word count, with no length limit; null and blank texts have size 0 and are never sampled.
    Null is treated as a regular source, and ids may be null. Rows with the same id and text have the same rank and are
    sampled together as one document. Other columns are ignored, and empty input produces an empty plan.
    """
    size = F.size(words(F.col("text"))).cast("bigint").alias("size")
    ranked = stage(docs.select("doc_id", "source", size, _rank(seed)), "ranked")
    sources = stage(
        ranked.groupBy("source").agg(F.sum("size").alias("source_size")), "sources"
    )
    sources = _with_weights(sources, weights).withColumn(
        "most", F.col("source_size") * float(max_epochs)
    )
    targets = union_by_name(
        _with_targets(sources, share) for share in dict.fromkeys(shares)
    )
    epochs = F.zeroifnull(F.floor(F.try_divide("target", "source_size"))).cast("int")
    targets = targets.select(
        "source", "share", "source_size", "target", epochs.alias("epochs")
    )
    return MixPlan(ranked, _with_thresholds(targets, ranked), tuple(shares), seed)


def _rank(seed: int) -> Column:
    return F.shiftrightunsigned(document_key(seed), 64 - _RANK_BITS).alias("rank")


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("give at least one weight, and no negative one")
    weights_col = F.lit([float(value) for value in values])
    if isinstance(weights, Mapping):
        position = F.array_position(
            F.transform(
                F.lit(list(weights)), lambda name: name.eqNullSafe(F.col("source"))
            ),
            True,
        )
        return sources.withColumn(
            "weight", F.coalesce(F.get(weights_col, position - 1), F.lit(0.0))
        )
    return with_row_number(sources, ["source"], "place").withColumn(
        "weight", weights_col[F.col("place") % len(values)]
    )


def _with_targets(sources: DataFrame, share: float) -> DataFrame:
    """Add each `target` by water filling: raise the words per unit weight until uncapped sources use up the budget."""
    words_per_weight, prev_capped_count = 0.0, -1
    while True:
        is_capped = F.col("weight") * words_per_weight >= F.col("most")
        total_words, capped_words, uncapped_weight, capped_count = sources.select(
            F.sum("source_size"),
            F.sum(F.when(is_capped, F.col("most"))),
            F.sum(F.when(~is_capped, F.col("weight"))),
            F.count_if(is_capped),
        ).first()
        if capped_count <= prev_capped_count or not uncapped_weight:
            target = F.least(F.col("weight") * words_per_weight, "most")
            return sources.withColumns({"share": F.lit(float(share)), "target": target})
        words_per_weight = (share * total_words - (capped_words or 0)) / uncapped_weight
        prev_capped_count = capped_count


def _with_thresholds(targets: DataFrame, ranked: DataFrame) -> DataFrame:
    """Add the rank `threshold` below which documents fill the remainder of each target after its full epochs."""
    resolved = [targets.filter("source_size = 0").withColumn("threshold", F.lit(0))]
    remaining_words = F.col("target") - F.col("epochs") * F.col("source_size")
    pending = targets.filter("source_size > 0").withColumns(
        {"wanted": remaining_words, "prefix": F.lit(0)}
    )
    bucket_window = Window.partitionBy("source", "share").orderBy("bucket")
    for shift in range(_RANK_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        join_condition = F.expr(
            f"source <=> own and shiftright(rank, {shift + _BUCKET_BITS}) = prefix"
        )
        histogram = (
            ranked.filter("size > 0")
            .withColumnRenamed("source", "own")
            .join(broadcast_if_small(pending), join_condition)
            .groupBy(
                *targets.columns, "wanted", F.shiftright("rank", shift).alias("bucket")
            )
            .agg(
                F.sum("size").alias("words"),
                F.min("rank").alias("lowest"),
                F.max("rank").alias("highest"),
            )
        )
        remaining_at_bucket = F.col("wanted") - (
            F.sum("words").over(bucket_window) - F.col("words")
        )
        boundaries = histogram.withColumn("wanted", remaining_at_bucket).filter(
            "wanted >= 0 and wanted < words"
        )
        boundaries = stage(boundaries, "boundaries")
        threshold = F.col("lowest") + (2 * F.col("wanted") >= F.col("words")).cast(
            "int"
        )
        resolved.append(
            boundaries.filter("lowest = highest").select(
                *targets.columns, threshold.alias("threshold")
            )
        )
        pending = boundaries.filter("lowest < highest").selectExpr(
            *targets.columns, "wanted", "bucket as prefix"
        )
        if pending.isEmpty():
            break
    return union_by_name(resolved)
