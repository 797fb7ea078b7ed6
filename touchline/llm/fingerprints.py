"""Scaled MinHash (FracMinHash) document sketches, using only built-in Spark functions.

A sketch is the sorted array of all shingle hashes that fall in a fixed lowest fraction of the hash range. Unlike a
fixed-size sketch, it grows with the text, and every text samples the same shingles. The sketch of a passage is therefore
a subset of the sketch of any document containing it, and the union of sketches is the sketch of the collection.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.columns import evaluate_once, words
from touchline.operators.joins import join_aggregates

DEFAULT_FRACTION = 0.125

_MAX_HASH = (1 << 63) - 1


def sketch(
    text: Column, fraction: float = DEFAULT_FRACTION, shingle_size: int = 5
) -> Column:
    """Return the sorted, distinct hashes of lowercased word shingles in the lowest `fraction` of the hash range.

    A text shorter than `shingle_size` words is treated as one shingle. Null and blank texts produce an empty sketch,
    and short texts may as well.
    """
    threshold = _hash_threshold(fraction)

    def sample_hashes(tokens: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(tokens) - shingle_size + 1, F.lit(1))
        )
        hashes = F.transform(
            starts,
            lambda start: F.shiftrightunsigned(
                F.xxhash64(F.slice(tokens, start, shingle_size)), 1
            ),
        )
        sampled_hashes = F.filter(hashes, lambda value: value <= threshold)
        return F.when(F.size(tokens) > 0, sampled_hashes).otherwise(F.array())

    return F.sort_array(
        F.array_distinct(evaluate_once(words(F.lower(text)), sample_hashes))
    )


def with_sketches(
    docs_df: DataFrame, fraction: float = DEFAULT_FRACTION, shingle_size: int = 5
) -> DataFrame:
    """Add or replace the `sketch` column, computed from the full `text` without a shuffle.

    Rows are processed independently, so IDs may be null or duplicated and the input may be empty. Identical texts
    produce identical sketches.
    """
    return docs_df.withColumn("sketch", sketch(F.col("text"), fraction, shingle_size))


def containment(query: Column, reference: Column) -> Column:
    """Estimate the fraction of the query sketch's shingles found in the reference. Null if the query is empty."""
    return F.try_divide(F.size(F.array_intersect(query, reference)), F.size(query))


def jaccard_similarity(a: Column, b: Column) -> Column:
    """Estimate the Jaccard similarity from two sketches. Null if both are empty."""
    return F.try_divide(F.size(F.array_intersect(a, b)), F.size(F.array_union(a, b)))


def merge_sketches(a: Column, b: Column) -> Column:
    """Return the sorted union of two sketches."""
    return F.sort_array(F.array_union(a, b))


def downsample_sketch(hashes: Column, fraction: float) -> Column:
    """Downsample a sketch to a smaller `fraction`, so sketches built with different fractions can be compared."""
    threshold = _hash_threshold(fraction)
    return F.filter(hashes, lambda value: value <= threshold)


def sketch_to_hex(hashes: Column) -> Column:
    """Encode a sketch as a string with 16 hexadecimal digits per hash."""
    return F.concat_ws(
        "", F.transform(hashes, lambda value: F.lower(F.lpad(F.hex(value), 16, "0")))
    )


def merge_sketches_by_key(sketches_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge the sketches in each group. Returns one row per `hash`, since a merged sketch is unbounded in size."""
    return (
        sketches_df.select(*keys, F.explode_outer("sketch").alias("hash"))
        .dropna(subset="hash")
        .distinct()
    )


def containment_in_collection(
    sketches_df: DataFrame, collection_df: DataFrame
) -> DataFrame:
    """Compute the `containment` of each `doc_id`'s sketch in the collection's merged sketch; null for an empty sketch.

    Rows with the same ID, including null, count as one document. An empty collection matches no hashes.
    """
    collection_hashes_df = merge_sketches_by_key(collection_df, []).withColumn(
        "known", F.lit(True)
    )
    hashes_df = join_aggregates(
        sketches_df.select("doc_id", F.explode_outer("sketch").alias("hash")),
        collection_hashes_df,
        ["hash"],
    )
    return hashes_df.groupBy("doc_id").agg(
        F.try_divide(F.count("known"), F.count("hash")).alias("containment")
    )


def _hash_threshold(fraction: float) -> int:
    if not 0 < fraction <= 1:
        raise ValueError("the fraction must be above 0 and at most 1")
    return int(fraction * (_MAX_HASH + 1)) - 1
