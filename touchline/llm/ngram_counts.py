"""Corpus n-gram counts stored in sharded log-frequency Bloom filters.

Tasks pre-aggregate their n-grams and emit one row of arrays per shard, so a frequent n-gram is shuffled once per batch.
Shards are ranges of the n-gram hash, and the shard count scales with the corpus to keep the shard size constant.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    split_batches,
    deserialize_lists,
    flatten_lists,
    serialize_lists,
    mix,
    find_run_starts,
    scale_hash,
    sort_hashes,
    hash_words,
)
from touchline.llm.bloom import build_shard, dequantise, quantise
from touchline.llm.staging import limit_arrow_batches, stage
from touchline.operators.joins import union_by_name

# Values stored in the filter for each n-gram: its own weight and, when used as a context, the total weight of the
# n-grams that extend it and the number of distinct words that follow it.
FIELDS = ("weight", "extensions", "followers")
BATCH_BYTES = 2 << 20

# Each merge re-sorts all accumulated counts. This many batches cover a typical shard in a single merge.
_BATCHES_PER_TALLY = 8
_END_OF_TEXT = np.uint64(0)
_BEFORE_TEXT = np.uint64(1)
_COUNTED_TYPES = {"context": np.int64, "word": np.int32, "count": np.int32}
_SHARD_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "bits": pa.binary(),
        "key": pa.list_(pa.int64()),
        "exact": pa.list_(pa.int64()),
        "stored": pa.list_(pa.float64()),
    }
)


@dataclass(frozen=True)
class NgramModel:
    """A trained n-gram model backed by staged tables.

    `shards` holds the filters as (`order`, `shard`, `bits`), `shard_count` per order. `vocabulary` holds the exact
    `count` for each token `key`. `stored_tokens` is the rounded sum of the quantised training token counts.
    """

    order: int
    shard_count: int
    shards: DataFrame
    vocabulary: DataFrame
    tokens: int
    distinct_tokens: int
    stored_tokens: float


def train_model(
    docs: DataFrame,
    order: int = 3,
    bits_per_entry: int = 16,
    shard_bytes: int = 8 << 20,
) -> NgramModel:
    """Count all n-grams of up to `order` tokens in each full `text`, using one shard per `shard_bytes` of text.

    Texts are tokenised on ASCII whitespace, with A-Z lower-cased and an end-of-text token appended. Null texts are
    treated as empty, duplicate rows are each counted, and other columns are ignored. Empty input produces a model with
    an empty vocabulary.

    A unigram's weight is its count. A longer n-gram's weight is its count minus 1 and is stored one quantisation level
    higher, as are a context's extensions. Every n-gram thus has an entry, and level 1 distinguishes singletons from
    unseen n-grams.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    limit_arrow_batches(docs.sparkSession)
    texts = docs.select("text")
    shard_count = (
        texts.select(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    ) // shard_bytes + 1
    filters, weight_tables = [], []
    for length in range(order, 0, -1):
        partial_counts = texts.mapInArrow(
            partial(_count_batches, length=length, shard_count=shard_count),
            "shard bigint, context binary, word binary, count binary",
        )
        shards = _build_shards(
            union_by_name([partial_counts, *weight_tables]),
            length,
            order,
            shard_count,
            bits_per_entry,
        )
        filters.append(
            shards.dropna(subset="bits").select(
                F.lit(length).alias("order"), "shard", "bits"
            )
        )
        weight_tables = [shards.filter(F.col("key").isNotNull()).drop("bits")]
    vocabulary = weight_tables[0].select(
        F.inline(F.arrays_zip("key", "exact", "stored"))
    )
    tokens, vocab_size, stored_tokens = vocabulary.select(
        F.sum("exact"), F.count("*"), F.round(F.sum("stored"))
    ).first()
    vocabulary = vocabulary.select("key", F.col("exact").alias("count"))
    return NgramModel(
        order,
        shard_count,
        union_by_name(filters),
        vocabulary,
        tokens or 0,
        vocab_size,
        stored_tokens or 0.0,
    )


def hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all tokens, including end-of-text tokens, and each text's offset into them."""
    words, offsets = hash_words(texts)
    return np.insert(words, offsets[1:], _END_OF_TEXT), offsets + np.arange(
        len(offsets)
    )


def ngrams(
    tokens: np.ndarray, offsets: np.ndarray, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the `ngram_key`, context key and last word of the n-gram ending at each token, for lengths 1 to `order`.

    The first token of a text uses the end-of-text token as its one-token context and has no longer context.
    """
    keys = mix(tokens)
    yield keys, tokens, np.zeros(len(tokens), np.uint32)
    word = tokens.astype(np.uint32)
    for length in range(2, order + 1):
        context = np.roll(keys, 1)
        if length > 2:
            context[offsets[:-1]] = _BEFORE_TEXT
        keys = ngram_key(context, word)
        yield keys, context, word


def ngram_key(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Return the 64-bit hash of an n-gram."""
    return mix(context.view(np.uint64) + word.view(np.uint32) * GOLDEN_GAMMA)


def _sum_by_key(keys: np.ndarray, *value_arrays: np.ndarray) -> list[np.ndarray]:
    """Return one index per distinct key, in key order, followed by the per-key sums of each value array."""
    sorted_keys, sort_indices = sort_hashes(keys.view(np.uint64))
    starts = find_run_starts(sorted_keys)
    return [
        sort_indices.take(starts),
        *(
            np.add.reduceat(values.take(sort_indices), starts)
            for values in value_arrays
        ),
    ]


def group_by_shard(
    keys: np.ndarray, shard_count: int, /, **columns: np.ndarray
) -> dict[str, pa.Array]:
    """Group columns aligned with the sorted `keys` into one row of lists per `shard`."""
    shards = scale_hash(keys.view(np.uint64), shard_count)
    starts = find_run_starts(shards)
    offsets = np.append(starts, len(keys))
    return {
        "shard": pa.array(shards[starts]),
        **{name: to_list_array(values, offsets) for name, values in columns.items()},
    }


def serialize_by_shard(
    keys: np.ndarray, shard_count: int, /, **columns: np.ndarray
) -> dict[str, pa.Array]:
    """Apply `group_by_shard` and serialize each list to one binary value, for columns Spark only passes through."""
    rows = group_by_shard(keys, shard_count, **columns)
    return rows | {name: serialize_lists(rows[name]) for name in columns}


def deserialize_columns(batch: pa.RecordBatch, /, **dtypes: np.dtype) -> pa.RecordBatch:
    """Deserialize the named columns produced by `serialize_by_shard` into lists of the given dtypes."""
    columns = dict(zip(batch.column_names, batch.columns))
    return pa.record_batch(
        columns
        | {
            name: deserialize_lists(columns[name], dtype)
            for name, dtype in dtypes.items()
        }
    )


def _count_batches(
    batches: Iterable[pa.RecordBatch], length: int, shard_count: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, BATCH_BYTES):
        *_, (keys, context, word) = ngrams(*hash_tokens(batch["text"]), length)
        keys, sort_indices = sort_hashes(keys)
        starts = find_run_starts(keys)
        indices = sort_indices.take(starts)
        count = np.diff(starts, append=len(keys)).astype(np.int32)
        yield pa.record_batch(
            serialize_by_shard(
                keys.take(starts),
                shard_count,
                context=context.take(indices),
                word=word.take(indices),
                count=count,
            )
        )


def _build_shards(
    counts: DataFrame, length: int, order: int, shard_count: int, bits_per_entry: int
) -> DataFrame:
    """Aggregate each shard's counts and stage its Bloom filter as a row with `bits`.

    Additional rows hold the `exact` and quantised (`stored`) weights by `key`. These are summed by context and routed
    to the context's shard as input for the next lower order; unigram weights are emitted as is. Most n-grams are
    singletons with weight 0. They need no such row, because below the maximum `order` every n-gram is a context unless
    it ends a text.
    """

    def aggregate_shard(
        group_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        context = np.zeros(0, np.int64)
        word = np.zeros(0, np.int32)
        count = np.zeros(0, np.int64)
        context_keys = np.zeros(0, np.int64)
        exact = np.zeros(0, np.int64)
        stored = np.zeros(0)
        while chunk := [
            deserialize_columns(batch, **_COUNTED_TYPES)
            for batch in islice(batches, _BATCHES_PER_TALLY)
        ]:
            batch = pa.Table.from_batches(chunk)
            context, word, count = _append_batch_columns(
                batch, context=context, word=word, count=count
            )
            context_keys, exact, stored = _append_batch_columns(
                batch, key=context_keys, exact=exact, stored=stored
            )
            del chunk, batch
            indices, count = _sum_by_key(ngram_key(context, word), count)
            context = context.take(indices)
            word = word.take(indices)
            indices, exact, stored = _sum_by_key(context_keys, exact, stored)
            context_keys = context_keys[indices]

        keys = ngram_key(context, word)
        weight = count - (length > 1)
        fields = np.zeros((len(FIELDS), len(keys)))
        _, key_indices, context_indices = np.intersect1d(
            keys, context_keys.view(np.uint64), assume_unique=True, return_indices=True
        )
        is_context = ((word != _END_OF_TEXT) | (length == 1)) & (length < order)
        is_context[key_indices] = True
        fields[0], fields[1, key_indices], fields[2] = (
            weight,
            stored[context_indices],
            count * is_context,
        )
        fields[2, key_indices] -= exact[context_indices]
        levels = quantise(fields)
        stored = dequantise(levels[0])
        levels[0] += length > 1
        levels[1] += is_context
        bits = build_shard(keys, levels, bits_per_entry).tobytes()
        yield pa.RecordBatch.from_pylist(
            [{"shard": group_key[0].as_py(), "bits": bits}], _SHARD_SCHEMA
        )

        nonzero_indices = np.flatnonzero(weight)
        output_keys = (context if length > 1 else keys.view(np.int64))[nonzero_indices]
        indices, exact, stored = _sum_by_key(
            output_keys, weight[nonzero_indices], stored[nonzero_indices]
        )
        rows = group_by_shard(
            output_keys[indices],
            shard_count,
            key=output_keys[indices],
            exact=exact,
            stored=stored,
        )
        yield pa.RecordBatch.from_pydict(
            {**rows, "bits": pa.nulls(len(rows["shard"]), pa.binary())}, _SHARD_SCHEMA
        )

    schema = "shard bigint, bits binary, key array<bigint>, exact array<bigint>, stored array<double>"
    return stage(
        counts.groupBy("shard").applyInArrow(aggregate_shard, schema),
        "ngrams",
        tasks=shard_count,
    )


def _append_batch_columns(
    batch: pa.Table, **accumulated: np.ndarray
) -> list[np.ndarray]:
    """Return each array extended with the flattened values of the batch column of the same name, if present."""
    return [
        (
            np.concatenate([values, flatten_lists(batch[name])])
            if name in batch.column_names
            else values
        )
        for name, values in accumulated.items()
    ]
