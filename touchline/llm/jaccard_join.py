"""Near-duplicate detection: a self-join on the Jaccard similarity of word n-grams, using MinHash LSH.

1. Compute each text's MinHash signature and split it into bands. Texts with identical n-gram sets share one node.
2. Shuffle only the band hashes. In each bucket with multiple nodes, the smallest node ID is the leader.
3. Group buckets by leader, so a text is shuffled once per leader rather than once per band.
4. Compare full n-gram sets within each group, in tiles of bounded size. A pair that collides under several leaders is
   verified only under the smallest one, so it is counted once.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    split_batches,
    flatten_lists,
    mix,
    lengths_to_offsets,
    find_run_starts,
    hash_words,
)
from touchline.llm.columns import document_key
from touchline.llm.staging import broadcast_if_small, limit_arrow_batches, stage
from touchline.llm.tiles import (
    compute_block_count,
    build_distinct_nodes,
    link_by_block_pairs,
    with_equivalence_classes,
)
from touchline.operators.joins import join_aggregates
from touchline.operators.latest import get_latest_rows

_BATCH_BYTES = 1 << 19
_BLOCK_TEXT_BYTES = 4 << 20
# Minimum size counted for each text, which caps the number of texts per block.
_MIN_TEXT_BYTES = 4 << 10
_NO_LEADER = np.iinfo(np.int64).max


@dataclass(frozen=True)
class JaccardSettings:
    """MinHash LSH settings. Texts match if their word n-gram sets have a Jaccard similarity of at least `threshold`.

    `ngram` is the n-gram length. A pair exactly at the threshold is found with probability `recall`, and more similar
    pairs with higher probability. `max_hashes` caps the signature length. `block_texts` controls the tile size and does
    not affect the result.
    """

    threshold: float = 0.8
    ngram: int = 5
    recall: float = 0.9999
    max_hashes: int = 192
    block_texts: int = 256

    def banding(self) -> tuple[int, int]:
        """Return the (bands, rows) meeting the target recall with the most rows per band, minimising false positives."""
        for rows in range(self.max_hashes, 0, -1):
            for bands in range(1, self.max_hashes // rows + 1):
                if 1 - (1 - self.threshold**rows) ** bands >= self.recall:
                    return bands, rows
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach recall {self.recall} at {self.threshold}"
        )


def cluster_near_duplicates(
    docs_df: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Return `doc_id`, `n_links` (number of other rows matched directly), `class_id` and `kept` for each input row.

    A cluster is a connected component of matching rows. Its `class_id` is its smallest `doc_id`, and that document is
    the one kept. Texts are split on ASCII whitespace, and only A-Z are lowercased. A text shorter than one n-gram is
    treated as a single n-gram. Null and blank texts never match. Texts are never truncated. Duplicate rows match each
    other and get identical results. Null IDs sort last, and ties on ID are broken by a hash of the text. Other columns
    are ignored, and empty input returns no rows.
    """
    is_kept = (F.col("key") == F.col("class_key")).alias("kept")
    return _build_clusters(docs_df, settings).select(
        F.col("id").alias("doc_id"), "n_links", "class_id", is_kept
    )


def drop_near_duplicates(
    docs_df: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Return the documents kept by `cluster_near_duplicates`, with all columns, deduplicated on ID and text."""
    key_counts_df = (
        _build_clusters(docs_df, settings)
        .groupBy("key", F.expr("key = class_key as kept"))
        .count()
    )
    affected_keys_df = stage(key_counts_df.where("not kept or count > 1"), "touched")
    keyed_df = docs_df.select(document_key().alias("key"), F.struct("*").alias("row"))
    unaffected_df = keyed_df.join(
        broadcast_if_small(affected_keys_df.select("key")), "key", "left_anti"
    )
    duplicate_keys_df = affected_keys_df.where("kept").select("key")
    return (
        unaffected_df
        if duplicate_keys_df.isEmpty()
        else unaffected_df.union(_select_one_per_key(keyed_df, duplicate_keys_df))
    ).select("row.*")


def _select_one_per_key(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one row for each key in the materialised `keys_df`."""
    return get_latest_rows(
        rows.join(broadcast_if_small(keys_df), "key", "left_semi"), ["key"], ["key"]
    )


def _build_clusters(docs_df: DataFrame, settings: JaccardSettings) -> DataFrame:
    limit_arrow_batches(docs_df.sparkSession)
    bands, rows = settings.banding()
    texts_df = docs_df.select(
        F.col("doc_id").cast("bigint").alias("id"), document_key().alias("key"), "text"
    )
    compute_signatures = partial(
        _compute_signatures, ngram=settings.ngram, bands=bands, rows=rows
    )
    signatures_df = texts_df.mapInArrow(
        lambda batches: map(compute_signatures, split_batches(batches, _BATCH_BYTES)),
        "id bigint, key bigint, digest binary, bytes bigint, buckets array<bigint>",
    )
    signatures_df = stage(signatures_df, "signatures")
    nodes_df = build_distinct_nodes(signatures_df, "bytes", "buckets")
    candidates_df = _find_lsh_candidates(nodes_df)
    size_in_blocks = (
        F.sum(F.greatest("bytes", F.lit(_MIN_TEXT_BYTES))) / _BLOCK_TEXT_BYTES
    )
    block_count = compute_block_count(
        docs_df.sparkSession, F.count("*"), settings.block_texts, size_in_blocks
    )
    groups_df = candidates_df.groupBy("group").agg(block_count.alias("blocks"))
    candidate_texts_df = _select_one_per_key(
        texts_df.drop("id"), candidates_df.select("key")
    )
    members_df = (
        join_aggregates(candidates_df, groups_df, ["group"])
        .join(candidate_texts_df.hint("merge"), "key")
        .drop("key", "bytes")
    )
    edges_df = link_by_block_pairs(
        members_df,
        lambda tile, left, right: _verify_candidate_pairs(
            tile, left, right, bands, settings
        ),
    )
    return with_equivalence_classes(signatures_df, nodes_df, edges_df)


def _find_lsh_candidates(nodes_df: DataFrame) -> DataFrame:
    """Materialise one row per node and `group` where it has a candidate, with its colliding `bands` and their `leaders`."""
    buckets_df = nodes_df.select(
        "node", F.posexplode("buckets").alias("band", "bucket")
    )
    leaders_df = buckets_df.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.count("*").alias("size")
    )
    collisions_df = buckets_df.join(
        broadcast_if_small(stage(leaders_df.where("size > 1").drop("size"), "leaders")),
        "bucket",
    )
    collisions_df = collisions_df.groupBy("node").agg(
        F.collect_list(F.struct("band", "leader")).alias("seats")
    )
    members_df = collisions_df.join(nodes_df, "node").select(
        "node",
        "copies",
        "bytes",
        "first.key",
        F.col("seats.band").alias("bands"),
        F.col("seats.leader").alias("leaders"),
        F.explode(F.array_distinct("seats.leader")).alias("group"),
    )
    return stage(members_df, "candidates")


def _ngram_sets(texts: pa.Array | pa.ChunkedArray, length: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit n-gram hashes of each text."""
    word_hashes, offsets = hash_words(texts)
    words_remaining = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(
        len(word_hashes)
    )
    ngram_hashes = word_hashes
    for shift in range(1, length):
        ngram_hashes = ngram_hashes * GOLDEN_GAMMA + np.roll(word_hashes, -shift) * (
            words_remaining > shift
        )
    ngram_hashes = mix(ngram_hashes)
    stops = np.minimum(np.maximum(offsets[1:] - length, offsets[:-1]) + 1, offsets[1:])
    sorted_hashes = (
        np.sort(ngram_hashes[start:stop]) for start, stop in zip(offsets, stops)
    )
    return [values[find_run_starts(values)] for values in sorted_hashes]


def _compute_signatures(
    batch: pa.RecordBatch, ngram: int, bands: int, rows: int
) -> pa.RecordBatch:
    """Replace each text with a digest of its n-gram set and one bucket hash per band."""
    ngram_sets = _ngram_sets(batch["text"], ngram)
    sizes = np.array([len(hashes) for hashes in ngram_sets])
    hashes32 = (np.concatenate(ngram_sets) >> 32).astype(np.uint32)
    starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
    permutations = (
        mix(np.arange(1, bands * rows + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    buckets = np.zeros((len(ngram_sets), bands), np.uint64)
    for band, multipliers in enumerate(permutations.reshape(bands, rows)):
        bucket = np.full(len(starts), band << 32, np.uint64)
        for multiplier in multipliers:
            bucket = mix(bucket + np.minimum.reduceat(hashes32 * multiplier, starts))
        buckets[sizes > 0, band] = bucket
    digests = [
        blake2b(hashes, digest_size=16).digest() if len(hashes) else None
        for hashes in ngram_sets
    ]
    return pa.record_batch(
        {
            "id": batch["id"],
            "key": batch["key"],
            "digest": pa.array(digests, pa.binary()),
            "bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
            "buckets": to_list_array(
                buckets.ravel().view(np.int64), np.arange(len(ngram_sets) + 1) * bands
            ),
        }
    )


def _verify_candidate_pairs(
    tile: pa.Table,
    left: np.ndarray,
    right: np.ndarray,
    bands: int,
    settings: JaccardSettings,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the candidate pairs assigned to the tile's group whose exact Jaccard similarity meets the threshold."""
    group = tile["group"][0].as_py()
    same_block = np.array_equal(left, right)
    leaders = np.full((bands, len(tile)), _NO_LEADER)
    leaders[
        flatten_lists(tile["bands"]), pc.list_parent_indices(tile["bands"]).to_numpy()
    ] = flatten_lists(tile["leaders"])
    sizes, bits = _to_bitsets(_ngram_sets(tile["text"], settings.ngram))
    right_leaders, right_sizes, right_bits = (
        values.take(right, axis=-1) for values in (leaders, sizes, bits)
    )
    for left_idx in left:
        left_leaders = leaders[:, left_idx]
        same_leader = right_leaders == left_leaders[:, None]
        is_candidate = same_leader[left_leaders == group].any(axis=0) & ~same_leader[
            left_leaders < group
        ].any(axis=0)
        if same_block:
            is_candidate &= right > left_idx
        if is_candidate.any():
            nonzero_idx = np.flatnonzero(bits[:, left_idx])
            intersection = np.bitwise_count(
                right_bits[nonzero_idx] & bits[nonzero_idx, left_idx, None]
            ).sum(axis=0, dtype=np.int64)
            matches = right[
                is_candidate
                & (
                    intersection / (sizes[left_idx] + right_sizes - intersection)
                    >= settings.threshold
                )
            ]
            yield np.full(len(matches), left_idx), matches


def _to_bitsets(ngram_sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the set sizes and bitsets: one uint64 column per set, with a bit for each n-gram found in multiple sets."""
    sizes = np.array([len(hashes) for hashes in ngram_sets])
    codes = pd.factorize(np.concatenate(ngram_sets))[0]
    is_shared_code = np.bincount(codes) > 1
    shared_mask = is_shared_code[codes]
    bit_idx = (np.cumsum(is_shared_code) - 1)[codes[shared_mask]]
    set_idx = np.repeat(np.arange(len(ngram_sets)), sizes)[shared_mask]
    bits = np.zeros(
        (np.count_nonzero(is_shared_code) // 64 + 1, len(ngram_sets)), np.uint64
    )
    np.add.at(
        bits.ravel(),
        (bit_idx >> 6) * len(ngram_sets) + set_idx,
        np.uint64(1) << (bit_idx & 63).astype(np.uint64),
    )
    return sizes, bits
