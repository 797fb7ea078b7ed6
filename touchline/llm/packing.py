"""Pack documents into fixed-length training sequences that each match the target source mixture.

Each source is a token queue with its documents in a deterministic pseudo-random order. Queues are scheduled by deficit
round robin: each cycle adds a quantum to a queue's deficit, emits as many whole tokens as the deficit covers, and
carries over the remainder. Sequences are consecutive windows of the resulting stream, so all but the last are full.

After c cycles a queue has received exactly c quanta, so a partition can compute its initial deficits without waiting
for the previous one. Partitions therefore run in parallel and still produce the same stream as a serial pass.
Scheduling uses only lengths; the token ids are shuffled once, when they are joined to their assigned positions.
"""

import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.arrays import (
    to_list_array,
    split_batches,
    lengths_to_offsets,
    positions_in_segments,
    find_run_starts,
)
from touchline.llm.columns import document_key
from touchline.llm.staging import broadcast_object, limit_arrow_batches, stage
from touchline.llm.tokenizing import BatchTokenizer

ID_BYTES = 4

# Quanta and deficits are fixed-point token counts with this many fractional bits.
_FRACTION_BITS = 16
_BATCH_BYTES = 2 << 20
# Long documents are split into rows of at most this many tokens, which stay consecutive in their queue.
_CHUNK_TOKENS = 8192
_BUCKET_BITS = 12


def default_tokenizer_file() -> str:
    """Return the path of the byte-level BPE tokenizer under the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    length: int = 2048,
    eos_id: int = 1,
    weights: Mapping[str | None, float] | None = None,
    windows_per_cycle: int = 1,
    partition_cycles: int = 1024,
) -> DataFrame:
    """Tokenize each document, append `eos_id`, and split the ids into pieces that fill sequences of `length` tokens.

    Returns one row per piece: `doc_id`, `source`, `start` (token offset in the document), `length`, `doc_tokens`,
    `sequence_id`, `offset` and `ids` (little-endian unsigned 32-bit integers). Every token is in exactly one piece.

    Each window mixes sources in proportion to their `weights` (1 for unlisted sources). When a source is exhausted,
    its share goes to the others. Without weights, sources keep their corpus proportions, so none runs out early.
    A larger `windows_per_cycle` gives longer pieces, and the mixture then holds over that many windows.
    `partition_cycles` controls the partition size and does not affect token positions.

    A null or empty text yields only `eos_id`, and a long text spans multiple sequences. A null source is treated as a
    source of its own. Document ids may be null, and duplicate rows are each packed. Other columns are ignored, and
    empty input returns no rows.
    """
    if weights and min(weights.values()) <= 0:
        raise ValueError("every document is packed, so weights must be positive")
    chunks = _tokenize_documents(docs, tokenizer_file, eos_id)
    segments = _split_by_partition(
        _assign_queues(chunks, weights, length * windows_per_cycle), partition_cycles
    )
    sizes = segments.groupBy("partition").agg(F.sum("size").alias("size"))
    sizes = sizes.withColumns(
        {"queue": F.lit(0), "bucket": F.shiftright("partition", _BUCKET_BITS)}
    )
    partition_offsets = _with_running_total(
        sizes, _bucket_totals(sizes), ["partition"]
    ).select("partition", "before")
    placements = (
        segments.groupBy("partition")
        .cogroup(stage(partition_offsets, "origins").groupBy("partition"))
        .applyInArrow(
            lambda group, offset: _schedule_partition(
                group, offset["before"][0].as_py(), length, partition_cycles
            ),
            "chunk bigint, skip array<int>, length array<int>, position array<bigint>",
        )
    )
    pieces = chunks.drop("size").join(placements.hint("shuffle_hash"), "chunk")
    pieces = pieces.select(
        "doc_id",
        "source",
        "doc_tokens",
        "start",
        "ids",
        F.inline(F.arrays_zip("skip", "length", "position")),
    )
    return pieces.select(
        "doc_id",
        "source",
        (F.col("start") + F.col("skip")).alias("start"),
        F.col("length").cast("bigint"),
        "doc_tokens",
        F.expr(f"position div {length}").alias("sequence_id"),
        (F.col("position") % length).alias("offset"),
        F.substring(
            "ids", F.col("skip") * ID_BYTES + 1, F.col("length") * ID_BYTES
        ).alias("ids"),
    )


def assemble_sequences(
    pieces: DataFrame, length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per `sequence_id` with its `tokens` count, piece `offsets`, and `ids` padded to `length`."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("tokens"), sorted_pieces.alias("pieces")
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    padded = F.rpad(ids, length * ID_BYTES, F.lit(pad_id.to_bytes(ID_BYTES, "little")))
    return sequences.select(
        "sequence_id",
        "tokens",
        F.col("pieces.offset").alias("offsets"),
        padded.alias("ids"),
    )


def _tokenize_documents(docs: DataFrame, tokenizer_file: str, eos_id: int) -> DataFrame:
    """Tokenize the documents and materialize their token ids as uniquely numbered chunks of bounded `size`."""
    limit_arrow_batches(docs.sparkSession)
    tokenizer = broadcast_object(
        docs.sparkSession, BatchTokenizer(Path(tokenizer_file).read_text("utf-8"))
    )

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BATCH_BYTES):
            ids, offsets = tokenizer.value.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], eos_id).astype("<u4", copy=False)
            doc_tokens = np.diff(offsets) + 1
            counts = -(-doc_tokens // _CHUNK_TOKENS)
            doc_idx, starts = (
                np.repeat(np.arange(len(batch)), counts),
                positions_in_segments(counts) * _CHUNK_TOKENS,
            )
            sizes = np.minimum(doc_tokens[doc_idx] - starts, _CHUNK_TOKENS)
            buffers = [
                None,
                pa.py_buffer((lengths_to_offsets(sizes) * ID_BYTES).astype(np.int32)),
                pa.py_buffer(ids),
            ]
            yield pa.record_batch(
                {
                    name: batch[name].take(doc_idx)
                    for name in ("doc_id", "source", "place")
                }
                | {"doc_tokens": doc_tokens[doc_idx], "start": starts, "size": sizes}
                | {"ids": pa.Array.from_buffers(pa.binary(), len(sizes), buffers)}
            )

    texts = docs.select(
        F.col("doc_id").cast("bigint"),
        "source",
        F.xxhash64(document_key()).alias("place"),
        "text",
    )
    schema = "doc_id bigint, source string, place bigint, doc_tokens bigint, start bigint, size bigint, ids binary"
    chunks = texts.mapInArrow(tokenize, schema).withColumn(
        "chunk", F.monotonically_increasing_id()
    )
    return stage(chunks, "tokens", codec="zstd")


def _bucket_totals(rows: DataFrame) -> DataFrame:
    """For each `queue` and `bucket`, sum `size` over the preceding buckets (`ahead`) and the whole queue (`total`)."""
    by_queue = Window.partitionBy("queue")
    buckets = rows.groupBy("queue", "bucket").agg(F.sum("size").alias("size"))
    bucket_offset = F.sum("size").over(by_queue.orderBy("bucket")) - F.col("size")
    return buckets.select(
        "queue",
        "bucket",
        bucket_offset.alias("ahead"),
        F.sum("size").over(by_queue).alias("total"),
    )


def _with_running_total(
    rows: DataFrame, buckets: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Add `before`, the exclusive running total of `size` per queue. Windowing by bucket avoids skew on hot queues."""
    window = (
        Window.partitionBy("queue", "bucket")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_total = F.col("ahead") + F.sum("size").over(window) - F.col("size")
    return rows.join(buckets.hint("merge"), ["queue", "bucket"]).withColumn(
        "before", running_total
    )


def _assign_queues(
    chunks: DataFrame, weights: Mapping[str | None, float] | None, cycle_tokens: int
) -> DataFrame:
    """Return each chunk's `queue`, its token offset in that queue (`before`), and the queue's `quantum`."""
    rows = chunks.select("chunk", "source", "place", "size").withColumn(
        "queue", F.xxhash64("source")
    )
    rows = rows.withColumn("bucket", F.shiftright("place", 64 - _BUCKET_BITS))
    if weights is None:
        weight = F.col("total")
        total_weight = rows.select(F.sum("size")).first()[0]
    else:
        weight = F.lit(1.0)
        for source, value in weights.items():
            weight = F.when(F.col("source").eqNullSafe(source), float(value)).otherwise(
                weight
            )
        total_weight = rows.select("source").distinct().select(F.sum(weight)).first()[0]
    quantum = F.ceil(weight / (total_weight or 1) * (cycle_tokens << _FRACTION_BITS))
    queued = _with_running_total(rows, _bucket_totals(rows), ["place", "chunk"])
    return queued.select("chunk", "queue", "before", "size", quantum.alias("quantum"))


def _split_by_partition(chunks: DataFrame, partition_cycles: int) -> DataFrame:
    """Split each chunk into one segment per `partition`, covering `size` tokens from chunk offset `skip`."""

    def partition_for(tokens_expr: str) -> Column:
        """Return the partition in which the queue's cumulative quanta reach the given token count."""
        return F.expr(
            f"(shiftleft({tokens_expr}, {_FRACTION_BITS}) - 1) div (quantum * {partition_cycles})"
        )

    def offset_in_chunk(partition: Column) -> Column:
        return F.shiftright(
            partition * partition_cycles * F.col("quantum"), _FRACTION_BITS
        ) - F.col("before")

    df = chunks.withColumn(
        "partition",
        F.explode(
            F.sequence(partition_for("before + 1"), partition_for("before + size"))
        ),
    )
    skip = F.greatest(offset_in_chunk(F.col("partition")), F.lit(0))
    size = F.least(offset_in_chunk(F.col("partition") + 1), "size") - skip
    df = df.select(
        "partition",
        "chunk",
        "queue",
        "quantum",
        "before",
        skip.alias("skip"),
        size.alias("size"),
    )
    return stage(df.filter("size > 0"), "segments")


def _deficit_round_robin(
    quanta: np.ndarray, backlogs: np.ndarray, first_cycle: int
) -> list[np.ndarray]:
    """Drain the queues and return each turn's queue index, token count, and token offset within that queue."""
    fraction_mask = (1 << _FRACTION_BITS) - 1
    deficits = (quanta * first_cycle) & fraction_mask
    served = np.zeros_like(backlogs)
    turns = []
    while (served < backlogs).any():
        deficits += quanta
        emitted = np.minimum(deficits >> _FRACTION_BITS, backlogs - served)
        deficits -= emitted << _FRACTION_BITS
        active_queues = np.flatnonzero(emitted)
        turns.append((active_queues, emitted[active_queues], served[active_queues]))
        served += emitted
    return [np.concatenate(column) for column in zip(*turns)]


def _schedule_partition(
    segments: pa.Table, stream_offset: int, length: int, partition_cycles: int
) -> pa.Table:
    """Split one partition's segments into pieces and assign them stream positions, starting at `stream_offset`.

    The queues are concatenated, and a new piece starts at every segment, turn or window boundary.
    """
    segments = segments.sort_by([("queue", "ascending"), ("before", "ascending")])
    queue, quantum, skip, size = (
        segments[name].to_numpy() for name in ("queue", "quantum", "skip", "size")
    )
    heads = find_run_starts(queue)
    segment_starts = lengths_to_offsets(size)
    first_cycle = segments["partition"][0].as_py() * partition_cycles
    queue_idx, emitted, queue_offsets = _deficit_round_robin(
        quantum[heads], np.add.reduceat(size, heads), first_cycle
    )

    run_starts = find_run_starts(queue_idx)
    turn_positions = stream_offset + lengths_to_offsets(emitted)[run_starts]
    turn_starts = (segment_starts[heads][queue_idx] + queue_offsets)[run_starts]
    window_positions = np.arange(
        -(-stream_offset // length) * length, stream_offset + segment_starts[-1], length
    )
    window_turns = np.searchsorted(turn_positions, window_positions, "right") - 1
    window_starts = (
        turn_starts[window_turns] + window_positions - turn_positions[window_turns]
    )

    split_points = np.unique(
        np.concatenate([segment_starts, turn_starts, window_starts])
    )
    turn_order = np.argsort(turn_starts)
    turn_idx = turn_order[
        np.searchsorted(turn_starts[turn_order], split_points[:-1], "right") - 1
    ]
    list_offsets = np.searchsorted(split_points, segment_starts)
    skips = split_points[:-1] + np.repeat(
        skip - segment_starts[:-1], np.diff(list_offsets)
    )
    return pa.table(
        {
            "chunk": segments["chunk"],
            "skip": to_list_array(skips.astype(np.int32), list_offsets),
            "length": to_list_array(
                np.diff(split_points).astype(np.int32), list_offsets
            ),
            "position": to_list_array(
                turn_positions[turn_idx] + split_points[:-1] - turn_starts[turn_idx],
                list_offsets,
            ),
        }
    )
