"""Array helpers for executor-side code that processes one Arrow batch at a time."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries so that each has at most `max_bytes` of `text`, excluding its last row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, stop in pairwise(
            [*find_run_starts(lengths_to_offsets(sizes)[:-1] // max_bytes), len(batch)]
        ):
            yield batch.slice(start, stop - start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_in_segments(lengths: np.ndarray) -> np.ndarray:
    """Return each element's index within its segment, given the lengths of consecutive segments."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([[len(values) > 0], values[1:] != values[:-1]])
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array with one list per pair of consecutive offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Concatenate the elements of all lists into one NumPy array."""
    return pc.list_flatten(lists).to_numpy()


def serialize_lists(lists: pa.ListArray) -> pa.BinaryArray:
    """Pack each numeric list into a binary value. Spark copies binary in bulk but converts lists element by element."""
    values = lists.values.to_numpy()
    offsets = pc.multiply_checked(
        lists.offsets, pa.scalar(values.itemsize, pa.int32())
    ).to_numpy()
    return pa.Array.from_buffers(
        pa.binary(), len(lists), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )


def deserialize_lists(packed: pa.BinaryArray, dtype: np.dtype) -> pa.ListArray:
    """Unpack the output of `serialize_lists`. Nulls become empty lists."""
    packed = packed.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = packed.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(packed) + 1, 8 * packed.offset)
    values = np.frombuffer(data[offsets[0] : offsets[-1]], dtype)
    return to_list_array(values, (offsets - offsets[0]) // values.itemsize)


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort unsigned 64-bit hashes in ascending order and return them with their original indices.

    Sorting values is several times faster than `argsort`, so the indices are packed into the low bits. The few hashes
    that differ only in those bits are then reordered by a second sort, which is linear on nearly sorted input.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed = hashes & ~index_mask
    packed |= np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    packed &= index_mask
    indices = packed.view(np.int64)
    sorted_hashes = hashes.take(indices)
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        corrected_order = np.argsort(sorted_hashes, kind="stable")
        return sorted_hashes.take(corrected_order), indices.take(corrected_order)
    return sorted_hashes, indices


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def scale_hash(hashes: np.ndarray, size: int | np.ndarray) -> np.ndarray:
    """Map hashes uniformly to the range [0, size), preserving their order."""
    return (((hashes >> 32) * np.uint64(size)) >> 32).view(np.int64)


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte span, reading eight bytes at a time."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    lengths = ends - starts
    hashes = mix(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    tail_chunk_counts = (lengths[long_spans] - 1) >> 3
    chunk_indices = positions_in_segments(tail_chunk_counts) + 1
    chunk_starts = np.repeat(starts[long_spans], tail_chunk_counts) + 8 * chunk_indices
    tail_chunks = (
        uint64_view[chunk_starts]
        & _LOW_BYTE_MASKS[
            np.minimum(np.repeat(ends[long_spans], tail_chunk_counts) - chunk_starts, 8)
        ]
    )
    hashes[long_spans] += np.add.reduceat(
        mix(tail_chunks + chunk_indices.view(np.uint64) * GOLDEN_GAMMA),
        lengths_to_offsets(tail_chunk_counts)[:-1],
    )
    return mix(hashes + lengths.view(np.uint64))


def encode_texts(
    texts: pa.Array | pa.ChunkedArray, terminator: bytes = b""
) -> tuple[bytes, np.ndarray]:
    """Return one UTF-8 buffer of all texts, each followed by `terminator`, and their offsets. Nulls count as empty."""
    encoded = texts.cast(pa.large_binary()).fill_null(b"")
    lengths = pc.binary_length(encoded).to_numpy() + len(terminator)
    return terminator.join([*encoded.to_pylist(), b""]), lengths_to_offsets(lengths)


def hash_words(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words, after ASCII lowercasing, and each text's offset into the hash array.

    Words are delimited by ASCII whitespace.
    """
    data, offsets = encode_texts(texts, b" ")
    byte_values = np.frombuffer(data, np.uint8)
    in_word = (byte_values != ord(" ")) & (
        (byte_values < ord("\t")) | (byte_values > ord("\r"))
    )
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = boundaries[::2].copy()
    ends = boundaries[1::2].copy()
    return hash_spans(data.lower(), starts, ends), np.searchsorted(starts, offsets)
