"""Tokenize texts into single-script words and extract hashed character n-gram features."""

import sys
import unicodedata
from dataclasses import dataclass

import numpy as np
import pandas as pd

from touchline.llm.arrays import (
    GOLDEN_GAMMA,
    hash_spans,
    lengths_to_offsets,
    positions_in_segments,
    find_run_starts,
)

FEATURE_BITS = 18
MAX_NGRAM_LENGTH = 4

# The main Unicode ranges of each script. Letters outside these ranges share one fallback script.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x036F), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
# Script 0 is reserved for non-letter characters.
SCRIPT_COUNT = len(SCRIPT_RANGES) + 2


@dataclass(frozen=True)
class TokenizedWords:
    """The words in a batch of texts. Features are stored per distinct word form; `forms` maps each word to its form.

    `features` has one row of feature indices per n-gram length, with a column for each letter of each form and one for
    its end marker. `feature_offsets` holds each form's first column, and `whole` holds its whole-word feature index.
    """

    counts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    forms: np.ndarray
    scripts: np.ndarray
    whole: np.ndarray
    features: np.ndarray
    feature_offsets: np.ndarray


class CodePointLookup:
    """Lookup tables for the script and lowercase form of every code point."""

    def __init__(self):
        characters = np.arange(sys.maxunicode + 1, dtype=np.uint32)
        self._scripts = np.char.isalpha(characters.view("U1")) * np.uint8(
            SCRIPT_COUNT - 1
        )
        for script, ranges in enumerate(SCRIPT_RANGES.values(), 1):
            codes = (code for first, last in ranges for code in range(first, last + 1))
            self._scripts[
                [code for code in codes if unicodedata.category(chr(code))[0] in "LM"]
            ] = script
        upper = np.flatnonzero(np.char.isupper(characters.view("U1")))
        characters[upper] = [ord(chr(code).lower()[0]) for code in upper]
        self._lower = characters * (self._scripts > 0)

    def words(self, texts: list[str]) -> TokenizedWords:
        """Split texts into runs of same-script letters, with code point offsets relative to each text."""
        codes = np.frombuffer(" ".join([*texts, ""]).encode("utf-32-le"), np.uint32)
        scripts = self._scripts.take(codes)
        lower = self._lower.take(codes)
        boundaries = find_run_starts(scripts)
        is_word = scripts[boundaries[:-1]] > 0
        starts = boundaries[:-1][is_word]
        ends = boundaries[1:][is_word]
        forms, hashes = pd.factorize(hash_spans(lower.tobytes(), 4 * starts, 4 * ends))
        representatives = np.zeros(len(hashes), np.int64)
        representatives[forms] = np.arange(len(forms))

        column_counts = ends[representatives] - starts[representatives] + 1
        positions = positions_in_segments(column_counts)
        feature_offsets = lengths_to_offsets(column_counts)
        letters = lower[
            np.repeat(starts[representatives], column_counts) + positions
        ].astype(np.uint64)
        letters[feature_offsets[1:] - 1] = 0
        ngram_hashes = np.zeros_like(letters)
        features = []
        for shift in range(MAX_NGRAM_LENGTH):
            ngram_hashes = (
                ngram_hashes + np.roll(letters, shift) * (positions >= shift) + 1
            ) * GOLDEN_GAMMA
            features.append(_to_feature_indices(ngram_hashes))

        text_offsets = lengths_to_offsets([len(text) + 1 for text in texts])
        counts = np.diff(np.searchsorted(starts, text_offsets))
        base_offsets = np.repeat(text_offsets[:-1], counts)
        return TokenizedWords(
            counts=counts,
            starts=(starts - base_offsets).astype(np.int32),
            ends=(ends - base_offsets).astype(np.int32),
            forms=forms,
            scripts=scripts[starts[representatives]],
            whole=_to_feature_indices(hashes),
            features=np.array(features),
            feature_offsets=feature_offsets,
        )


def _to_feature_indices(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 64 - FEATURE_BITS).view(np.int64)
