"""Batch tokenization that encodes each distinct word only once."""

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from touchline.llm.arrays import (
    to_list_array,
    flatten_lists,
    lengths_to_offsets,
    encode_texts,
)

_REMEMBERED_WORDS = 1 << 18
_REMEMBERED_BYTES = 4 << 20
_WORDS_PER_CALL = 256
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


class BatchTokenizer:
    """Encodes texts with a `tokenizers` definition, without adding special tokens. Loaded lazily in each worker.

    A byte-level tokenizer never merges across the start of a word, so its input is split there and the token ids of
    a bounded number of words are cached. Any other tokenizer encodes the full texts.
    """

    def __init__(self, definition: str):
        self._definition = definition
        self._by_words = _splits_at_word_boundaries(json.loads(definition))
        self._tokenizer = None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offset into them. Null texts are treated as empty."""
        if self._tokenizer is None:
            self._load()
        if not self._by_words:
            encoded = self._tokenizer.encode_batch_fast(
                texts.fill_null("").to_pylist(), add_special_tokens=False
            )
            ids = pa.array(
                [encoding.ids for encoding in encoded], pa.list_(pa.uint32())
            )
            return flatten_lists(ids), ids.offsets.to_numpy().astype(np.int64)
        data, offsets = encode_texts(texts)
        bounds = _find_word_boundaries(np.frombuffer(data, np.uint8), offsets)
        ids = self._ids_of(
            pa.LargeStringArray.from_buffers(
                len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
            )
        )
        return flatten_lists(ids), ids.offsets.to_numpy()[
            np.searchsorted(bounds, offsets)
        ].astype(np.int64)

    def _load(self) -> None:
        self._tokenizer = Tokenizer.from_str(self._definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        # A byte-level vocabulary represents each byte as one character.
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._words, self._ids = pa.array([], pa.large_string()), pa.array(
            [], pa.list_(pa.uint32())
        )

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        n_cached = len(self._words)
        encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        ids = pa.concat_arrays(
            [self._ids, self._tokenize(encoded.dictionary[n_cached:])]
        )
        word_bytes = pc.binary_length(encoded.dictionary[:_REMEMBERED_WORDS]).to_numpy()
        new_cache_size = int(np.searchsorted(np.cumsum(word_bytes), _REMEMBERED_BYTES))
        self._words, self._ids = (
            encoded.dictionary[:new_cache_size],
            ids[:new_cache_size],
        )
        return ids.take(encoded.indices[n_cached:])

    def _tokenize(self, words: pa.Array) -> pa.ListArray:
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        ids = []
        for start in range(0, len(word_list), _WORDS_PER_CALL):
            batch = [word_list[start : start + _WORDS_PER_CALL]]
            ids += self._tokenizer.encode_batch_fast(
                batch, is_pretokenized=True, add_special_tokens=False
            )[0].ids
        ids = np.array(ids, np.uint32)
        word_offsets = lengths_to_offsets(pc.binary_length(words).to_numpy())
        return to_list_array(
            ids,
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), word_offsets),
        )


def _splits_at_word_boundaries(definition: dict) -> bool:
    pretok = definition["pre_tokenizer"] or {}
    byte_level = (
        pretok.get("type") == "ByteLevel"
        and pretok.get("use_regex", True)
        and not pretok["add_prefix_space"]
    )
    preserves_added_tokens = all(
        re.fullmatch(r"[\w<|>\[\]/]+", token["content"], re.ASCII)
        and not (token["lstrip"] or token["rstrip"])
        for token in definition["added_tokens"]
    )
    model = definition["model"]
    plain_bpe = not (
        model.get("end_of_word_suffix")
        or model.get("continuing_subword_prefix")
        or model.get("dropout")
    )
    return (
        byte_level
        and preserves_added_tokens
        and plain_bpe
        and definition["normalizer"] is None
    )


def _find_word_boundaries(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Find where the byte-level regex must split: at the space before a word, and between a letter and `.` or `,`."""
    is_non_space = codes > ord(" ")
    for lead_byte in _SPACE_LEAD_BYTES:
        is_non_space &= codes != lead_byte
    is_letter = ((codes | 0x20) >= ord("a")) & ((codes | 0x20) <= ord("z"))
    is_boundary = np.zeros(len(codes) + 1, bool)
    is_boundary[:-2] = (codes[:-1] == ord(" ")) & is_non_space[1:]
    is_boundary[1:-1] |= is_letter[:-1] & (
        (codes[1:] == ord(".")) | (codes[1:] == ord(","))
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
