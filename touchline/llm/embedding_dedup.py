"""Exact near-duplicate detection for embeddings by cosine similarity, using tiled comparison in PCA order.

Unit vectors are rotated onto their principal axes, so the leading dimensions account for most of each dot product.
Each tile accumulates those first. The remaining dimensions contribute at most the product of the two suffix norms,
so a pair is pruned as soon as its upper bound falls below the threshold. Pairs that are too far apart along the
first axis are skipped entirely. Neither bound produces false negatives.

Every pair of blocks is compared, so the cost is quadratic in the number of distinct vectors.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.arrays import flatten_lists
from touchline.llm.staging import broadcast_if_small, stage
from touchline.llm.tiles import (
    compute_block_count,
    build_distinct_nodes,
    link_by_block_pairs,
    with_equivalence_classes,
)

# Longer vectors are compared without rotation, which caps the broadcast rotation matrix at 64 MB.
MAX_ROTATED_DIMENSIONS = 4096

# Fractions of the dimensions after which pairs are checked against the upper bound.
_PRUNING_DIMENSION_FRACTIONS = (0.375, 0.625, 1.0)
# Bounds are computed in single precision. Pairs within this margin of the threshold are rechecked in double precision.
_MARGIN = 1e-3
_BLOCK_VALUES = 1 << 22
# Each tile is processed in patches that fit in the CPU cache.
_PATCH_ROWS, _PATCH_COLUMNS = 128, 2048
_GATHERED_VALUES = 1 << 21
# While more than this fraction of a patch's pairs remain, a dense matrix product is cheaper than gathering them.
_DENSE_THRESHOLD = 0.02


def cluster_embeddings(
    vectors_df: DataFrame, threshold: float = 0.9, block_size: int = 4096
) -> DataFrame:
    """Cluster (`vec_id`, `embedding`) rows, returning `vec_id`, `n_links`, `component_id` and `kept` for each.

    Rows are linked if their double-precision cosine similarity is at least `threshold`. A component's id is its
    smallest non-null `vec_id`, and the rows with that id are kept. Vectors that are null, empty or zero, or contain a
    null or non-finite value, are never linked, nor are vectors of different lengths. Duplicate rows are linked to each
    other. Other columns are ignored, and empty input produces an empty result.
    `block_size` sets the size of the smallest tiles, in vectors, and does not affect the result.
    """
    spark = vectors_df.sparkSession
    double_embedding = F.col("embedding").cast("array<double>")
    is_valid = F.forall(
        double_embedding, lambda value: F.abs(value) < float("inf")
    ) & F.exists(double_embedding, lambda value: value != 0)
    keyed_df = vectors_df.select(
        F.col("vec_id").cast("bigint").alias("id"),
        F.xxhash64("vec_id", "embedding").alias("key"),
        F.when(
            is_valid,
            F.array(*(F.xxhash64(F.lit(seed), "embedding") for seed in range(2))),
        ).alias("digest"),
        F.array_size("embedding").alias("group"),
        "embedding",
    )
    nodes_df = build_distinct_nodes(keyed_df, "group", "embedding")
    length_counts_df = stage(nodes_df.groupBy("group").count(), "lengths")
    largest_group = (
        length_counts_df.filter(F.col("group") <= MAX_ROTATED_DIMENSIONS)
        .orderBy(F.desc("count"), "group")
        .first()
    )
    axes_by_length = (
        {
            largest_group["group"]: _compute_principal_axes(
                nodes_df, largest_group["group"]
            )
        }
        if largest_group
        else {}
    )
    broadcast_axes = spark.sparkContext.broadcast(axes_by_length)

    size_in_blocks = F.col("count") * F.col("group") / _BLOCK_VALUES
    block_counts_df = length_counts_df.select(
        "group",
        compute_block_count(spark, F.col("count"), block_size, size_in_blocks).alias(
            "blocks"
        ),
    )
    members_df = nodes_df.select("node", "copies", "group", "embedding").join(
        broadcast_if_small(block_counts_df), "group"
    )
    links = link_by_block_pairs(
        members_df,
        lambda tile, *sides: _find_similar_pairs(
            tile, *sides, broadcast_axes.value, threshold
        ),
    )
    return with_equivalence_classes(keyed_df, nodes_df, links).select(
        F.col("id").alias("vec_id"),
        "n_links",
        F.col("class_id").alias("component_id"),
        F.col("id").eqNullSafe(F.col("class_id")).alias("kept"),
    )


def _normalise_vectors(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = flatten_lists(embeddings).astype(np.float64).reshape(len(embeddings), -1)
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
    values = np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _compute_principal_axes(nodes_df: DataFrame, length: int) -> np.ndarray:
    """Return the second-moment eigenvectors of unit vectors of this length, as columns by descending eigenvalue."""

    def compute_partial_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((length, length))
        for batch in batches:
            unit_vectors = _normalise_vectors(batch["embedding"])
            moments += unit_vectors.T @ unit_vectors
        flat_indices = np.flatnonzero(np.tril(moments))
        yield pa.record_batch(
            {"cell": flat_indices, "moment": moments.ravel()[flat_indices]}
        )

    embeddings_df = nodes_df.filter(F.col("group") == length).select("embedding")
    partial_moments_df = embeddings_df.mapInArrow(
        compute_partial_moments, "cell bigint, moment double"
    )
    total_moments = (
        partial_moments_df.groupBy("cell")
        .agg(F.sum("moment").alias("moment"))
        .toArrow()
    )
    matrix = np.zeros(length * length)
    matrix[total_moments["cell"].to_numpy()] = total_moments["moment"].to_numpy()
    return np.linalg.eigh(matrix.reshape(length, length))[1][:, ::-1].astype(np.float32)


def _find_similar_pairs(
    tile: pa.Table,
    left: np.ndarray,
    right: np.ndarray,
    axes_by_length: dict[int, np.ndarray],
    threshold: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    unit_vectors = _normalise_vectors(tile["embedding"])
    length = unit_vectors.shape[1]
    rotated = (
        unit_vectors.astype(np.float32) @ axes_by_length[length]
        if length in axes_by_length
        else unit_vectors.astype(np.float32)
    )
    stops = sorted(
        {int(np.ceil(fraction * length)) for fraction in _PRUNING_DIMENSION_FRACTIONS}
    )
    pruning_steps = [
        (
            np.ascontiguousarray(rotated[:, start:stop]),
            np.linalg.norm(rotated[:, stop:], axis=1),
        )
        for start, stop in zip([0, *stops], stops)
    ]
    min_cosine = threshold - _MARGIN
    is_same_block = np.array_equal(left, right)
    for rows, columns in _iter_candidate_blocks(
        left, right, rotated[:, 0], reach=np.sqrt(2 - 2 * min_cosine)
    ):
        left_indices, right_indices, cosines = _prune_pairs(
            rows, columns, pruning_steps, min_cosine
        )
        is_match = cosines >= threshold + _MARGIN
        is_match[~is_match] = (
            _paired_dot_products(
                unit_vectors, left_indices[~is_match], right_indices[~is_match]
            )
            >= threshold
        )
        if is_same_block:
            is_match &= left_indices < right_indices
        yield left_indices[is_match], right_indices[is_match]


def _iter_candidate_blocks(
    left: np.ndarray, right: np.ndarray, first_coords: np.ndarray, reach: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield row and column index batches covering all pairs whose first coordinates are within distance `reach`."""
    left, right = (side[np.argsort(first_coords[side])] for side in (left, right))
    right_coords = first_coords[right].astype(np.float64)
    for row_start in range(0, len(left), _PATCH_ROWS):
        rows = left[row_start : row_start + _PATCH_ROWS]
        candidates = right[
            slice(
                *np.searchsorted(
                    right_coords,
                    [first_coords[rows[0]] - reach, first_coords[rows[-1]] + reach],
                )
            )
        ]
        for column_start in range(0, len(candidates), _PATCH_COLUMNS):
            yield rows, candidates[column_start : column_start + _PATCH_COLUMNS]


def _prune_pairs(
    rows: np.ndarray,
    columns: np.ndarray,
    pruning_steps: list[tuple[np.ndarray, np.ndarray]],
    min_cosine: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the pairs in a patch that pass every upper-bound check, with their cosine similarities.

    Each pruning step contains the next slice of dimensions for all vectors and the norms of the remaining dimensions.
    """
    (prefix_values, suffix_norms), *remaining_steps = pruning_steps
    # Append the suffix norm as an extra coordinate so that one matrix product gives the first upper bound.
    upper_bounds = (
        np.column_stack([prefix_values[rows], suffix_norms[rows]])
        @ np.column_stack([prefix_values[columns], suffix_norms[columns]]).T
    )
    flat_indices = np.flatnonzero(upper_bounds >= min_cosine)
    left_indices = rows[flat_indices // len(columns)]
    right_indices = columns[flat_indices % len(columns)]
    partial_sums = (
        upper_bounds.ravel()[flat_indices]
        - suffix_norms[left_indices] * suffix_norms[right_indices]
    )
    for values, suffix_norms in remaining_steps:
        if not len(flat_indices):
            break
        if len(flat_indices) > _DENSE_THRESHOLD * upper_bounds.size:
            partial_sums += (values[rows] @ values[columns].T).ravel()[flat_indices]
        else:
            partial_sums += _paired_dot_products(values, left_indices, right_indices)
        is_candidate = (
            partial_sums + suffix_norms[left_indices] * suffix_norms[right_indices]
            >= min_cosine
        )
        flat_indices = flat_indices[is_candidate]
        left_indices = left_indices[is_candidate]
        right_indices = right_indices[is_candidate]
        partial_sums = partial_sums[is_candidate]
    return left_indices, right_indices, partial_sums


def _paired_dot_products(
    values: np.ndarray, left_indices: np.ndarray, right_indices: np.ndarray
) -> np.ndarray:
    products = np.empty(len(left_indices), values.dtype)
    chunk_size = max(1, _GATHERED_VALUES // values.shape[1])
    for start in range(0, len(left_indices), chunk_size):
        chunk = slice(start, start + chunk_size)
        products[chunk] = np.einsum(
            "ij,ij->i", values[left_indices[chunk]], values[right_indices[chunk]]
        )
    return products
