"""Document-level and span-level language identification.

Each word's candidate languages are limited to those written in its script, then scored with Naive Bayes over character
n-grams. Viterbi decoding finds the best language sequence for the whole text, with a penalty for each language switch.
An additional state, `und`, covers words that fit none of the trained languages.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.arrays import (
    to_list_array,
    split_batches,
    lengths_to_offsets,
    positions_in_segments,
    find_run_starts,
)
from touchline.llm.scripts import (
    FEATURE_BITS,
    MAX_NGRAM_LENGTH,
    SCRIPT_COUNT,
    CodePointLookup,
    TokenizedWords,
)
from touchline.llm.staging import broadcast_object, limit_arrow_batches

UNDETERMINED = "und"
# Each language adds 1 MB to the broadcast model.
MAX_LANGUAGES = 512

_FEATURE_SLOTS = 1 << FEATURE_BITS
_SMOOTHING = 0.01
_MIN_SCRIPT_SHARE = 0.01
_SLICE_BYTES = 2 << 20
# Viterbi decodes all texts in a batch at once. This caps the batch size in bytes times the number of states.
_LATTICE_BYTES = 20 << 20
_LABEL_SCHEMA = "lang_pred string, score double, spans array<struct<lang: string, start: int, end: int>>"


@dataclass(frozen=True)
class LanguageModel:
    """Feature log odds against a uniform baseline, and allowed scripts, for each state (the languages, then `und`)."""

    languages: list[str]
    weights: np.ndarray
    writes: np.ndarray
    alphabet: CodePointLookup

    def word_scores(self, words: TokenizedWords) -> np.ndarray:
        """Return one row of state scores per word, divided by the number of n-gram lengths to correct for overlap."""
        char_scores = sum(self.weights.take(slots, axis=0) for slots in words.features)
        scores = (
            np.add.reduceat(char_scores, words.feature_offsets[:-1])
            + self.weights[words.whole]
        )
        return np.where(
            self.writes[words.scripts], scores / MAX_NGRAM_LENGTH, -np.inf
        ).take(words.forms, axis=0)


def train_language_classifier(
    labelled_df: DataFrame, samples_per_language: int = 2000
) -> LanguageModel:
    """Train on `text` and `lang`, using about `samples_per_language` full texts per language, sampled by text hash.

    Languages with fewer texts use all of them. Rows with a null text, a null label or the label `und` are excluded,
    as are languages whose texts contain no letters. If no rows remain, the model has no languages.
    """
    valid_df = (
        labelled_df.select("lang", "text").dropna().where(F.col("lang") != UNDETERMINED)
    )
    text_counts = (
        valid_df.groupBy("lang")
        .agg(F.approx_count_distinct("text"))
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(text_counts) > MAX_LANGUAGES:
        raise ValueError(f"a model holds at most {MAX_LANGUAGES} languages")
    languages = sorted(lang for lang, _ in text_counts)
    alphabet = CodePointLookup()
    counts = np.zeros((_FEATURE_SLOTS + SCRIPT_COUNT, len(languages)), np.float32)
    if languages:
        text_count = F.create_map(
            *(F.lit(value) for row in text_counts for value in row)
        )[F.col("lang")]
        sample_df = valid_df.where(
            F.pmod(F.xxhash64("text"), text_count) < samples_per_language
        ).distinct()
        slot_counts = _count_features(sample_df, languages, alphabet)
        counts[slot_counts["slot"].to_numpy(), slot_counts["language"].to_numpy()] = (
            slot_counts["count"].to_numpy()
        )

    has_letters = counts.any(axis=0)
    feature_counts = counts[:_FEATURE_SLOTS, has_letters]
    script_counts = counts[_FEATURE_SLOTS:, has_letters]
    odds = (1 - _SMOOTHING) * _FEATURE_SLOTS * feature_counts / feature_counts.sum(
        axis=0, dtype=np.float64
    ) + _SMOOTHING
    return LanguageModel(
        languages=[lang for lang, include in zip(languages, has_letters) if include],
        weights=np.column_stack([np.log(odds), np.zeros(_FEATURE_SLOTS)]).astype(
            np.float32, order="C"
        ),
        writes=np.column_stack(
            [
                script_counts >= _MIN_SCRIPT_SHARE * script_counts.sum(axis=0),
                np.ones(SCRIPT_COUNT, bool),
            ]
        ),
        alphabet=alphabet,
    )


def predict_languages(
    docs_df: DataFrame, model: LanguageModel, switch_penalty: float = 20.0
) -> DataFrame:
    """Return `doc_id`, `lang_pred`, `score` and the `spans` (lang, start, end) of the full text for each input row.

    `lang_pred` is the trained language whose spans contain the most letters, with ties broken by name in sort order.
    `score` is its fraction of the letters times its probability on those words. Span offsets are in code points, and
    `end` is exclusive.

    Null texts and texts without letters get `und`, score 0 and no spans. A model with no languages labels every text
    `und`. A text written entirely in an unseen script gets one `und` span and score 0. Rows are processed independently
    without a shuffle, so IDs may be null or duplicated and the input may be empty. Other columns are ignored.
    """
    return docs_df.select(
        "doc_id", _prediction_column(docs_df, model, switch_penalty).alias("label")
    ).select("doc_id", "label.*")


def filter_by_language_score(
    docs_df: DataFrame,
    model: LanguageModel,
    min_score: float = 0.4,
    switch_penalty: float = 20.0,
) -> DataFrame:
    """Keep documents with an identified language and a score of at least `min_score`, preserving all columns.

    The default threshold keeps a text that is split evenly between two trained languages.
    """
    predictions = F.array(_prediction_column(docs_df, model, switch_penalty))
    return docs_df.where(
        F.exists(
            predictions,
            lambda pred: (pred["lang_pred"] != UNDETERMINED)
            & (pred["score"] >= min_score),
        )
    )


def viterbi_decode(
    scores: np.ndarray, word_counts: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """Return each word's state on the Viterbi path of its text. `word_counts` gives the number of words per text.

    Words are reordered by position within their text, longest text first, so each step is vectorised across all texts.
    """
    length_ranks = np.argsort(np.argsort(-word_counts, kind="stable"))
    positions = positions_in_segments(word_counts)
    step_offsets = lengths_to_offsets(np.bincount(positions))
    lattice_idx = step_offsets[positions] + np.repeat(length_ranks, word_counts)
    lattice = np.empty(scores.shape[::-1], scores.dtype)
    lattice[:, lattice_idx] = scores.T
    step_bounds = list(zip(step_offsets[:-1].tolist(), step_offsets[1:].tolist()))

    # Forward pass: replace each column with the best path score into each state, relative to the column maximum.
    path_scores = np.zeros((len(lattice), len(word_counts)), scores.dtype)
    for start, stop in step_bounds:
        incoming_scores = np.maximum(path_scores[:, : stop - start], -switch_penalty)
        path_scores = lattice[:, start:stop]
        path_scores += incoming_scores
        path_scores -= path_scores.max(axis=0)

    path = lattice.argmax(axis=0)
    next_states = np.zeros(0, np.int64)
    columns = np.arange(len(path))
    for start, stop in reversed(step_bounds):
        non_final = slice(start, start + len(next_states))
        np.copyto(
            path[non_final],
            next_states,
            where=lattice[next_states, columns[non_final]] >= -switch_penalty,
        )
        next_states = path[start:stop]
    return path[lattice_idx]


def _count_features(
    sample_df: DataFrame, languages: list[str], alphabet: CodePointLookup
) -> pa.Table:
    """Return the `count` per `slot` and `language`. Slots beyond the feature range hold letter counts per script."""
    limit_arrow_batches(sample_df.sparkSession)
    broadcast_alphabet = broadcast_object(sample_df.sparkSession, alphabet)

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _SLICE_BYTES):
            for lang, texts in batch.to_pandas().groupby("lang")["text"]:
                words = broadcast_alphabet.value.words(texts.tolist())
                word_freqs, feature_lengths = np.bincount(words.forms), np.diff(
                    words.feature_offsets
                )
                ngram_counts = sum(
                    np.bincount(
                        slots, np.repeat(word_freqs, feature_lengths), _FEATURE_SLOTS
                    )
                    for slots in words.features
                )
                letter_counts = np.bincount(
                    words.scripts, word_freqs * (feature_lengths - 1), SCRIPT_COUNT
                )
                totals = np.concatenate(
                    [
                        ngram_counts
                        + np.bincount(words.whole, word_freqs, _FEATURE_SLOTS),
                        letter_counts,
                    ]
                ).astype(np.int64)
                slots = np.flatnonzero(totals)
                language_ids = np.full(len(slots), languages.index(lang))
                yield pa.record_batch(
                    {"language": language_ids, "slot": slots, "count": totals[slots]}
                )

    partial_counts_df = sample_df.mapInArrow(
        count_partition, "language bigint, slot bigint, count bigint"
    )
    return (
        partial_counts_df.groupBy("language", "slot")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )


def _prediction_column(
    docs_df: DataFrame, model: LanguageModel, switch_penalty: float
) -> Column:
    limit_arrow_batches(docs_df.sparkSession)
    broadcast_model = broadcast_object(docs_df.sparkSession, model)
    batch_bytes = _LATTICE_BYTES // max(len(model.languages) + 1, 5)

    @F.arrow_udf(_LABEL_SCHEMA)
    def predict_udf(texts: pa.Array) -> pa.Array:
        batches = split_batches(
            [pa.record_batch({"text": texts.fill_null("")})], batch_bytes
        )
        return pa.concat_arrays(
            [
                _predict_batch(batch, broadcast_model.value, switch_penalty)
                for batch in batches
            ]
        )

    return predict_udf("text")


def _predict_batch(
    batch: pa.RecordBatch, model: LanguageModel, switch_penalty: float
) -> pa.StructArray:
    chunk_results = []
    for chunk in split_batches([batch], _SLICE_BYTES):
        texts = [
            text if any(map(str.isalpha, text)) else ""
            for text in chunk["text"].to_pylist()
        ]
        words = model.alphabet.words(texts)
        chunk_results.append(
            (words.counts, words.starts, words.ends, model.word_scores(words))
        )
    word_counts, starts, ends, scores = map(np.concatenate, zip(*chunk_results))
    states = viterbi_decode(scores, word_counts, switch_penalty)
    text_idx = np.repeat(np.arange(len(word_counts)), word_counts)

    labels = pa.array([*model.languages, UNDETERMINED])
    first_word_idx = find_run_starts(text_idx * len(labels) + states)
    last_word_idx = np.append(first_word_idx, len(states))[1:] - 1
    fields = [
        labels.take(states[first_word_idx]),
        starts[first_word_idx],
        ends[last_word_idx],
    ]
    spans = pa.StructArray.from_arrays(fields, ["lang", "start", "end"])
    span_letters = np.add.reduceat(ends - starts, first_word_idx)
    span_scores = np.add.reduceat(scores, first_word_idx)
    primary_states, confidence = _select_primary_languages(
        text_idx[first_word_idx],
        states[first_word_idx],
        span_letters,
        span_scores,
        len(word_counts),
    )
    spans = to_list_array(
        spans, np.searchsorted(first_word_idx, lengths_to_offsets(word_counts))
    )
    return pa.StructArray.from_arrays(
        [labels.take(primary_states), confidence, spans],
        ["lang_pred", "score", "spans"],
    )


def _select_primary_languages(
    text_idx: np.ndarray,
    states: np.ndarray,
    span_letters: np.ndarray,
    scores: np.ndarray,
    num_texts: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Aggregate spans by text and return each text's primary language state and confidence score."""
    und_state = scores.shape[1] - 1
    letter_counts, logits = np.zeros((2, num_texts, scores.shape[1]))
    np.add.at(letter_counts, (text_idx, states), span_letters)
    primary_states = np.where(
        letter_counts.any(axis=1),
        letter_counts[:, : max(und_state, 1)].argmax(axis=1),
        und_state,
    )
    is_primary = states == primary_states[text_idx]
    np.add.at(logits, text_idx[is_primary], scores[is_primary])
    odds = np.exp(logits - logits.max(axis=1, keepdims=True))
    confidence = (
        letter_counts
        / np.maximum(letter_counts.sum(axis=1, keepdims=True), 1)
        * odds
        / odds.sum(axis=1, keepdims=True)
    )
    return primary_states, confidence[np.arange(num_texts), primary_states] * (
        primary_states != und_state
    )
