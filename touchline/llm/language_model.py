"""Document scoring with an n-gram language model whose counts are stored in log-frequency Bloom filters.

Smoothing uses interpolated absolute discounting, with every term obtained from Bloom filter lookups:

    P(word | context) = (max(count(context word) - D, 0) + D * followers(context) * P(word | shorter context))
                        / (extensions(context) + followers(context))

The discount D is below 1, so an n-gram seen once scores higher than an unseen one.
The base case is the unigram count plus 0.5. Probabilities sum to 1, up to quantisation error.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain, islice, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.arrays import (
    to_list_array,
    split_batches,
    flatten_lists,
    mix,
    lengths_to_offsets,
    find_run_starts,
    sort_hashes,
)
from touchline.llm.bloom import LogFrequencyFilter, dequantise
from touchline.llm.ngram_counts import (
    BATCH_BYTES,
    FIELDS,
    NgramModel,
    ngrams,
    serialize_by_shard,
    hash_tokens,
    deserialize_columns,
)
from touchline.llm.staging import limit_arrow_batches, stage
from touchline.operators.joins import union_by_name
from touchline.sources.scratch import temporary_table

# A token is common if its relative frequency in training is at least 1 / MAX_COMMON_TOKENS. At most this many tokens
# can qualify, so their exact counts are broadcast; counts for all other tokens are fetched with a join.
MAX_COMMON_TOKENS = 1 << 22

# Takes an n-gram length and keys. Returns their quantised count levels, one row per field.
Probe = Callable[[int, np.ndarray], np.ndarray]
# Dictionary-encoded texts: distinct token hashes, each token's index into them, and each text's token offset.
EncodedTexts = tuple[np.ndarray, np.ndarray, np.ndarray]
Scorer = Callable[[pa.Array, EncodedTexts, Probe], pa.RecordBatch]

_PRIOR = 0.5
_DISCOUNT = 0.75
# A text's lookup keys are several times its size, and the filters are about as large as the training data. To limit
# disk usage per step, texts are processed in sequential waves, and each wave looks up one n-gram length at a time.
_WAVES = 4
_BUNDLE = "doc_id array<bigint>, words binary, codes binary, offsets binary"
_SCORED = "doc_id bigint, n_tokens bigint, score double, common_logs double, rare array<bigint>"


def score_documents(
    docs_df: DataFrame, model: NgramModel, broadcast_bytes: int = 256 << 20
) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `base_score`, `score` and `perplexity` for each input row.

    `score` is the model's log10 probability of the full text. `base_score` is a baseline from a unigram model with
    exact counts, and `n_known` is the number of tokens seen in training. A null or empty text is scored as just the
    end-of-text token. Rows are scored independently, so IDs may be null or duplicated. Other columns are ignored, and
    empty input returns no rows.

    Filters totalling at most `broadcast_bytes` are broadcast, unless one copy per core would exceed both that limit and
    the total text size. Otherwise the lookup keys are shuffled to the filter shards. Both strategies give the same scores.
    """
    limit_arrow_batches(docs_df.sparkSession)
    texts = docs_df.select(F.col("doc_id").cast("bigint"), "text")
    scorer = _make_scorer(model)
    score_fn = (
        _score_by_broadcast
        if _should_broadcast(texts, model, broadcast_bytes)
        else _score_by_shuffle
    )
    scored_df = score_fn(texts, model, scorer)

    rare_df = scored_df.select("row", F.explode("rare").alias("key")).join(
        model.vocabulary.hint("merge"), "key"
    )
    log_ratio_sum = F.sum(F.log10(F.col("count") / _PRIOR + 1))
    rare_df = rare_df.groupBy("row").agg(
        F.count("*").alias("rare_known"), log_ratio_sum.alias("rare_logs")
    )
    oov_log_prob = float(
        np.log10(_PRIOR / (model.tokens + _PRIOR * (model.distinct_tokens + 1)))
    )
    scored_df = scored_df.withColumn("common", F.col("n_tokens") - F.size("rare"))
    return scored_df.join(rare_df.hint("merge"), "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("common") + F.zeroifnull("rare_known")).alias("n_known"),
        (
            F.col("n_tokens") * oov_log_prob
            + F.col("common_logs")
            + F.zeroifnull("rare_logs")
        ).alias("base_score"),
        "score",
        F.pow(10.0, -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )


def _should_broadcast(
    texts: DataFrame, model: NgramModel, broadcast_bytes: int
) -> bool:
    """Return whether the filters are small enough to broadcast.

    Each executor stores a broadcast on disk, and each Python worker holds its own copy in memory.
    """
    filter_bytes = model.shards.select(F.sum(F.octet_length("bits"))).first()[0] or 0
    if filter_bytes > broadcast_bytes:
        return False
    replicated_bytes = filter_bytes * texts.sparkSession.sparkContext.defaultParallelism
    return replicated_bytes <= broadcast_bytes or replicated_bytes <= (
        texts.select(F.sum(F.octet_length("text"))).first()[0] or 0
    )


def _make_scorer(model: NgramModel) -> Scorer:
    """Build a batch scoring function that also sums the base score terms of common tokens and lists the rare tokens."""
    common_tokens = model.vocabulary.where(
        F.col("count") >= model.tokens / MAX_COMMON_TOKENS
    ).toArrow()
    log_ratios = pd.Series(
        np.log10(common_tokens["count"].to_numpy() / _PRIOR + 1),
        common_tokens["key"].to_numpy(),
    )
    broadcast_log_ratios = model.vocabulary.sparkSession.sparkContext.broadcast(
        log_ratios
    )
    order = model.order
    total = model.stored_tokens + _PRIOR * (model.distinct_tokens + 1)

    def score_batch(
        doc_ids: pa.Array, texts: EncodedTexts, probe: Probe
    ) -> pa.RecordBatch:
        words, codes, offsets = texts
        keys = mix(words)
        higher_order_ngrams = islice(ngrams(words.take(codes), offsets, order), 1, None)
        levels = (
            probe(length, ngram_keys)
            for length, (ngram_keys, _, _) in enumerate(higher_order_ngrams, 2)
        )
        probabilities = _smoothed_probabilities(
            chain([probe(1, keys).take(codes, axis=1)], levels), offsets, total
        )
        common_idx = broadcast_log_ratios.value.index.get_indexer(keys.view(np.int64))
        rare_positions = np.flatnonzero((common_idx < 0).take(codes))
        return pa.record_batch(
            {
                "doc_id": doc_ids,
                "n_tokens": np.diff(offsets),
                "score": np.add.reduceat(np.log10(probabilities), offsets[:-1]),
                "common_logs": np.add.reduceat(
                    np.append(broadcast_log_ratios.value, 0.0)[common_idx].take(codes),
                    offsets[:-1],
                ),
                "rare": to_list_array(
                    keys.view(np.int64).take(codes[rare_positions]),
                    np.searchsorted(rare_positions, offsets),
                ),
            }
        )

    return score_batch


def _dictionary_encode(texts: pa.Array) -> EncodedTexts:
    tokens, offsets = hash_tokens(texts)
    codes, words = pd.factorize(tokens)
    return words, codes.astype(np.min_scalar_type(len(words))), offsets


def _deserialize_bundle(row: pa.StructScalar) -> EncodedTexts:
    words, codes, offsets = (
        row[name].as_py() for name in ("words", "codes", "offsets")
    )
    words = np.frombuffer(words, np.uint64)
    return (
        words,
        np.frombuffer(codes, np.min_scalar_type(len(words))),
        np.frombuffer(offsets, np.int64),
    )


def _distinct_keys(texts: EncodedTexts, length: int) -> np.ndarray:
    """Return the sorted, distinct keys of all n-grams of the given length."""
    words, codes, offsets = texts
    if length == 1:
        return np.sort(mix(words))
    *_, (keys, _, _) = ngrams(words.take(codes), offsets, length)
    keys.sort()
    return keys.take(find_run_starts(keys))


def _smoothed_probabilities(
    levels_by_length: Iterator[np.ndarray], offsets: np.ndarray, total: float
) -> np.ndarray:
    """Compute each token's smoothed probability from the levels of the n-grams ending at it, given shortest first."""
    prev_levels = next(levels_by_length)
    probabilities = (dequantise(prev_levels[0]) + _PRIOR) / total
    for length, levels in enumerate(levels_by_length, 2):
        _, extensions, followers = np.roll(prev_levels, 1, axis=1)
        if length > 2:
            followers[offsets[:-1]] = 0
        seen_context_idx = np.flatnonzero(followers)
        # An n-gram's weight cannot exceed that of its suffix or context, so capping it removes most false positives.
        # All weights except unigram weights are stored with a level offset of 1.
        suffix_levels = (
            prev_levels[0] if length > 2 else prev_levels[0] + (prev_levels[0] > 0)
        )
        capped_levels = np.minimum(levels[0], np.minimum(suffix_levels, extensions))[
            seen_context_idx
        ]
        discounted_counts = np.where(
            capped_levels > 0,
            dequantise(np.maximum(capped_levels, 1) - 1) + 1 - _DISCOUNT,
            0,
        )
        distinct_followers = dequantise(followers[seen_context_idx])
        context_counts = (
            dequantise(extensions[seen_context_idx] - 1) + distinct_followers
        )
        probabilities[seen_context_idx] = (
            discounted_counts
            + _DISCOUNT * distinct_followers * probabilities[seen_context_idx]
        ) / context_counts
        prev_levels = levels
    return probabilities


def _score_by_broadcast(
    texts: DataFrame, model: NgramModel, scorer: Scorer
) -> DataFrame:
    filters = [_broadcast_filter(model, length) for length in range(1, model.order + 1)]

    def probe(length: int, keys: np.ndarray) -> np.ndarray:
        codes, unique_keys = pd.factorize(keys)
        return (
            LogFrequencyFilter(*filters[length - 1].value)
            .levels(unique_keys, len(FIELDS))
            .take(codes, axis=1)
        )

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, BATCH_BYTES):
            yield scorer(batch["doc_id"], _dictionary_encode(batch["text"]), probe)

    return _materialize_scores(texts.mapInArrow(score_partition, _SCORED))


def _materialize_scores(
    scored_df: DataFrame, wave: int = 0, tasks: int = 1
) -> DataFrame:
    """Materialise the scores with a `row` ID that is unique across waves."""
    return stage(
        scored_df.withColumn("row", F.monotonically_increasing_id() * _WAVES + wave),
        "scored",
        tasks=tasks,
    )


def _broadcast_filter(model: NgramModel, length: int) -> Broadcast:
    shards = [np.zeros(1, np.uint64)] * model.shard_count
    for row in model.shards.where(F.col("order") == length).toLocalIterator():
        shards[row["shard"]] = np.frombuffer(row["bits"], np.uint64)
    filter_data = np.concatenate(shards), lengths_to_offsets(
        [len(words) for words in shards]
    )
    return model.shards.sparkSession.sparkContext.broadcast(filter_data)


def _score_by_shuffle(texts: DataFrame, model: NgramModel, scorer: Scorer) -> DataFrame:
    """Pack texts into bundles, shuffle each bundle's distinct keys to their shards, and score from the lookup results.

    Bundles store encoded tokens, so each text is tokenised only once. Only one wave's bundles and the lookups for one
    n-gram length are on disk at a time.
    """
    order = model.order
    shard_count = model.shard_count

    def encode_bundles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, BATCH_BYTES):
            words, codes, offsets = (
                pa.array([part.tobytes()], pa.binary())
                for part in _dictionary_encode(batch["text"])
            )
            doc_ids = to_list_array(batch["doc_id"], [0, len(batch)])
            yield pa.record_batch(
                {"doc_id": doc_ids, "words": words, "codes": codes, "offsets": offsets}
            )

    def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
        return (row for batch in batches for row in batch.to_struct_array())

    def build_requests(
        batches: Iterable[pa.RecordBatch], length: int
    ) -> Iterator[pa.RecordBatch]:
        for row in iter_rows(batches):
            keys = _distinct_keys(_deserialize_bundle(row), length)
            requests = serialize_by_shard(keys, shard_count, keys=keys)
            metadata = {"bundle": row["bundle"], "order": pa.scalar(length, pa.int32())}
            yield pa.record_batch(
                {
                    name: pa.repeat(value, len(requests["shard"]))
                    for name, value in metadata.items()
                }
                | requests
            )

    def process_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _probe_shards(
            (deserialize_columns(batch, keys=np.int64) for batch in batches), order
        )

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in iter_rows(batches):
            yield scorer(
                row["doc_id"].values,
                _deserialize_bundle(row),
                _make_probe_from_results(row["answers"].values),
            )

    def lookup_ngrams(bundles_df: DataFrame, length: int) -> DataFrame:
        schema = "bundle bigint, order int, shard bigint, keys binary"
        requests_df = bundles_df.mapInArrow(
            partial(build_requests, length=length), schema
        )
        results_df = (
            union_by_name([model.shards.where(F.col("order") == length), requests_df])
            .repartition("order", "shard")
            .sortWithinPartitions("order", "shard", F.asc_nulls_first("bundle"))
            .mapInArrow(
                process_requests,
                "bundle bigint, order int, shard bigint, levels binary",
            )
        )
        return stage(results_df, "answers", tasks=shard_count // _WAVES)

    def score_wave(wave: int) -> DataFrame:
        wave_df = texts.where(
            F.pmod(F.xxhash64("doc_id", "text"), F.lit(_WAVES)) == wave
        )
        encoded_df = wave_df.mapInArrow(encode_bundles, _BUNDLE)
        with temporary_table(
            encoded_df.withColumn("bundle", F.monotonically_increasing_id()), "bundles"
        ) as bundles_df:
            results_df = union_by_name(
                lookup_ngrams(bundles_df, length) for length in range(1, order + 1)
            )
            sorted_results = F.sort_array(
                F.collect_list(F.struct("order", "shard", "levels"))
            )
            results_df = results_df.groupBy("bundle").agg(
                sorted_results.alias("answers")
            )
            scored_df = bundles_df.join(results_df.hint("merge"), "bundle").mapInArrow(
                score_partition, _SCORED
            )
            return _materialize_scores(scored_df, wave, shard_count // _WAVES)

    return union_by_name(map(score_wave, range(_WAVES)))


def _probe_shards(
    batches: Iterable[pa.RecordBatch], max_order: int | None = None
) -> Iterator[pa.RecordBatch]:
    """Run lookups on rows sorted so each shard's bits precede its requests. A shard without bits is treated as empty.

    There is one row per bundle and shard, so each shard's requests are probed in bulk rather than row by row.
    N-grams of order `max_order` are never used as contexts, so only their weights are read.
    """
    shard_cache = {}
    for batch in batches:
        orders = batch["order"].to_numpy()
        shards = batch["shard"].to_numpy()
        for start, stop in pairwise(
            [*np.union1d(find_run_starts(orders), find_run_starts(shards)), len(batch)]
        ):
            rows = batch.slice(start, stop - start)
            shard_key = (orders[start], shards[start])
            if rows["bits"][0].is_valid:
                shard_cache = {
                    shard_key: np.frombuffer(rows["bits"][0].as_py(), np.uint64)
                }
                rows = rows.slice(1)
            if len(rows):
                fields = 1 if orders[start] == max_order else len(FIELDS)
                levels = _lookup_levels(
                    shard_cache.get(shard_key, np.zeros(1, np.uint64)),
                    rows["keys"],
                    fields,
                )
                yield rows.select(["bundle", "order", "shard"]).append_column(
                    "levels", levels
                )


def _lookup_levels(
    words: np.ndarray, keys: pa.ListArray, fields: int
) -> pa.BinaryArray:
    """Look up each list of keys in one shard and return their levels, packed as one byte per key and field."""
    codes, unique_keys = _dense_rank_keys(flatten_lists(keys).view(np.uint64))
    levels = (
        LogFrequencyFilter(words, lengths_to_offsets([len(words)]))
        .levels(unique_keys, fields)
        .take(codes, axis=1)
    )
    offsets = lengths_to_offsets(pc.list_value_length(keys).to_numpy() * fields).astype(
        np.int32
    )
    return pa.Array.from_buffers(
        pa.binary(),
        len(keys),
        [None, *map(pa.py_buffer, (offsets, np.stack(levels, 1)))],
    )


def _dense_rank_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's zero-based dense rank, and the sorted distinct keys."""
    sorted_keys, sort_idx = sort_hashes(keys)
    is_new = np.ones(len(keys), bool)
    is_new[1:] = sorted_keys[1:] != sorted_keys[:-1]
    ranks = np.empty(len(keys), np.int64)
    ranks[sort_idx] = np.cumsum(is_new) - 1
    return ranks, sorted_keys.compress(is_new)


def _make_probe_from_results(results: pa.StructArray) -> Probe:
    """Build a probe function backed by precomputed lookup results.

    Shards are range-partitioned by key, so results in shard order align with the sorted distinct keys.
    """

    def probe(length: int, keys: np.ndarray) -> np.ndarray:
        level_buffers = results.field("levels").filter(
            pc.equal(results.field("order"), length)
        )
        levels = np.frombuffer(b"".join(level_buffers.to_pylist()), np.uint8)
        ranks, unique_keys = _dense_rank_keys(keys)
        return np.ascontiguousarray(levels.reshape(len(unique_keys), -1).T).take(
            ranks, axis=1
        )

    return probe
