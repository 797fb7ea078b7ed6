"""The log-frequency Bloom filter of Talbot and Osborne (2007).

A count c is quantised to the level 1 + floor(log2 c) and encoded in unary: the key is inserted once for every level
up to its own. A lookup probes successive levels until one is missing. The level is never underestimated, and each
level of overestimation requires another false positive.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from touchline.llm.arrays import GOLDEN_GAMMA, mix, scale_hash

MAX_LEVEL = 62

# All bits of an entry are stored in one 64-bit word, so a probe takes one memory access.
# Each of the five bit positions comes from six bits of the hash, and the lookup table sets two of them at once.
_ONE_BIT_MASKS = np.uint64(1) << np.arange(64, dtype=np.uint64)
_TWO_BIT_MASKS = (_ONE_BIT_MASKS[:, None] | _ONE_BIT_MASKS).ravel()
# Hash keys in chunks to keep temporary arrays small.
_CHUNK_SIZE = 1 << 13


def quantise(counts: np.ndarray) -> np.ndarray:
    """Convert counts to log-scale levels: 0 for 0, 1 for 1, 2 for 2 and 3, and so on."""
    levels = (counts > 0.5).astype(np.uint8, order="C")
    above_one_indices = np.flatnonzero(counts > 1)
    levels.ravel()[above_one_indices] = np.frexp(
        np.rint(counts.take(above_one_indices))
    )[1]
    return levels


def dequantise(levels: np.ndarray) -> np.ndarray:
    """Estimate the count for each level as the geometric mean of the level's minimum and maximum counts."""
    min_counts = np.exp2(np.arange(MAX_LEVEL + 1) - 1)
    return np.sqrt(min_counts * (2 * min_counts - 1)).take(levels)


def build_shard(
    keys: np.ndarray, levels: np.ndarray, bits_per_entry: int
) -> np.ndarray:
    """Build the 64-bit words of a filter shard with several count fields per key; `levels` has one row per field.

    The filter is sized by its entry count, so the false positive rate is the same for any corpus: 0.5% at 16 bits.
    """
    words = np.zeros(
        int(levels.sum(dtype=np.int64)) * bits_per_entry // 64 + 1, np.uint64
    )
    for field, field_levels in enumerate(levels):
        active_keys = keys
        for level in range(field_levels.max(initial=0)):
            active_indices = np.flatnonzero(field_levels > level)
            if len(active_indices) < len(field_levels):
                active_keys = active_keys.take(active_indices)
                field_levels = field_levels.take(active_indices)
            for chunk in _iter_chunk_slices(len(active_keys)):
                hashes = _hash_entries(active_keys[chunk], field, level)
                _set_bits(words, scale_hash(hashes, len(words)), _bit_masks(hashes))
    return words


@dataclass(frozen=True)
class LogFrequencyFilter:
    """A filter whose shards are concatenated in `words` at `offsets`. A key's leading bits select its shard."""

    words: np.ndarray
    offsets: np.ndarray

    def levels(self, keys: np.ndarray, num_fields: int) -> np.ndarray:
        """Look up the keys' levels, one row per field. A field is probed only for keys found in the previous field."""
        levels = np.zeros((num_fields, len(keys)), np.uint8)
        candidates = np.arange(len(keys)), keys
        for field, field_levels in enumerate(levels):
            active_indices, active_keys = candidates
            for level in range(MAX_LEVEL):
                hits = np.flatnonzero(self._holds(active_keys, field, level))
                active_indices = active_indices.take(hits)
                active_keys = active_keys.take(hits)
                if level == 0:
                    candidates = active_indices, active_keys
                if not len(hits):
                    break
                field_levels[active_indices] = level + 1
        return levels

    def _holds(self, keys: np.ndarray, field: int, level: int) -> np.ndarray:
        is_present = np.empty(len(keys), bool)
        shard_sizes = np.diff(self.offsets)
        for chunk in _iter_chunk_slices(len(keys)):
            shard_ids = (
                scale_hash(keys[chunk], len(shard_sizes)) if len(shard_sizes) > 1 else 0
            )
            hashes = _hash_entries(keys[chunk], field, level)
            masks = _bit_masks(hashes)
            is_present[chunk] = (
                self.words.take(
                    self.offsets[shard_ids] + scale_hash(hashes, shard_sizes[shard_ids])
                )
                & masks
                == masks
            )
        return is_present


def _iter_chunk_slices(count: int) -> Iterator[slice]:
    return (slice(start, start + _CHUNK_SIZE) for start in range(0, count, _CHUNK_SIZE))


def _hash_entries(keys: np.ndarray, field: int, level: int) -> np.ndarray:
    return mix(
        keys
        + np.uint64((level + field * MAX_LEVEL + 1) * int(GOLDEN_GAMMA) % (1 << 64))
    )


def _bit_masks(hashes: np.ndarray) -> np.ndarray:
    bits = hashes.view(np.int64)
    masks = _TWO_BIT_MASKS.take(bits & 4095)
    for shift in (12, 18):
        masks |= _TWO_BIT_MASKS.take((bits >> shift) & 4095)
    return masks


def _set_bits(words: np.ndarray, indices: np.ndarray, masks: np.ndarray) -> None:
    """OR masks into `words`. Assignment keeps one mask per word; only the few others need the slow `bitwise_or.at`."""
    words[indices] = words.take(indices) | masks
    overwritten = np.flatnonzero(words.take(indices) & masks != masks)
    np.bitwise_or.at(words, indices[overwritten], masks[overwritten])
