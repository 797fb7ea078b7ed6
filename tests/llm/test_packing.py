"""Tests for packing, checked against the reference tokenizer and a serial deficit round robin implementation."""

import math
import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpora import Doc, make_edge_case_docs, generate_text
from tests.support.compare import to_tuples
from touchline.llm import tokenizing
from touchline.llm.packing import (
    assemble_sequences,
    default_tokenizer_file,
    pack_documents,
)
from touchline.llm.queries import packed_pieces


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def sort_and_validate_pieces(pieces, length: int) -> list:
    """Collect and sort the pieces, asserting that they fill the sequences contiguously."""
    pieces = sorted(
        pieces.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )
    position = 0
    for piece in pieces:
        assert divmod(position, length) == (piece.sequence_id, piece.offset)
        assert 0 < piece.length <= length - piece.offset
        position += piece.length
    return pieces


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_cache_does_not_change_token_ids(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_WORDS", 50)
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text("utf-8")
    reference = Tokenizer.from_str(tokenizer_json)
    batch_tokenizer = tokenizing.BatchTokenizer(tokenizer_json)
    rng = random.Random(2)
    fragments = [
        *"  \n\t.,'s1é猫\xa0\x85 　\x00\x1f\x7f",
        "the",
        "'ll",
        "...",
        "\N{LION FACE}",
        "<|endoftext|>",
    ]
    for max_fragments in (0, 1, 3, 30, 30, 30):
        texts = [
            None,
            *(
                "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))
                for _ in range(400)
            ),
        ]
        ids, offsets = batch_tokenizer.encode(pa.array(texts))
        actual = [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]
        assert actual == [
            reference.encode(text or "", add_special_tokens=False).ids for text in texts
        ]


def test_packs_each_token_once_and_preserves_source_mix_per_sequence(
    spark, corpus_dir, sample_docs, ids_of
):
    docs = sample_docs[:150] + make_edge_case_docs()
    pieces = sort_and_validate_pieces(packed_pieces(spark, corpus_dir(docs)), 2048)
    encoded = [(doc, np.array(ids_of(doc.text), "<u4")) for doc in docs]
    ids_by_doc = {(doc.doc_id, len(token_ids)): token_ids for doc, token_ids in encoded}
    unpacked = Counter(
        (doc.doc_id, len(token_ids), position)
        for doc, token_ids in encoded
        for position in range(len(token_ids))
    )
    sequence_counts = defaultdict(Counter)
    source_totals = Counter()
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            ids_by_doc[piece.doc_id, piece.doc_tokens][piece.start :][: piece.length]
        )
        unpacked.subtract(
            (piece.doc_id, piece.doc_tokens, piece.start + offset)
            for offset in range(piece.length)
        )
        sequence_counts[piece.sequence_id][piece.source] += piece.length
        source_totals[piece.source] += piece.length
    assert not any(unpacked.values())
    for counts in list(sequence_counts.values())[1:-1]:
        assert all(
            abs(counts[source] - 2048 * total / source_totals.total()) < 8
            for source, total in source_totals.items()
        )


def test_partitioned_packing_matches_serial_round_robin(stored, ids_of):
    """The rare source's quantum is under one token per cycle, so it is scheduled only as its deficit accumulates."""
    sources = ["hot"] * 12 + ["side"] * 4 + [None] * 3
    docs = [
        Doc(doc_id, generate_text(doc_id, 15), source=source)
        for doc_id, source in enumerate(sources)
    ]
    docs.append(Doc(99, "so few", source="rare"))
    weights = {"hot": 10, "side": 7, "rare": 0.1, None: 3}
    packed_df = pack_documents(
        stored(docs),
        default_tokenizer_file(),
        length=16,
        weights=weights,
        partition_cycles=3,
    )
    pieces = sort_and_validate_pieces(packed_df, 16)

    remaining = Counter()
    for doc in docs:
        remaining[doc.source] += len(ids_of(doc.text))
    source_order = [
        source
        for (source,) in to_tuples(
            stored(docs).select("source").distinct().orderBy(F.xxhash64("source"))
        )
    ]
    deficits, expected = Counter(), []
    while remaining.total():
        for source in source_order:
            deficits[source] += (
                math.ceil(weights[source] / sum(weights.values()) * 2**20) / 2**16
            )
            emitted = min(int(deficits[source]), remaining[source])
            deficits[source] -= emitted
            remaining[source] -= emitted
            expected += [source] * emitted
    assert [piece.source for piece in pieces for _ in range(piece.length)] == expected

    for doc in docs:
        token_bytes = b"".join(
            piece.ids for piece in pieces if piece.doc_id == doc.doc_id
        )
        assert np.frombuffer(token_bytes, "<u4").tolist() == ids_of(doc.text)
    stream = b"".join(
        row.ids for row in sorted(assemble_sequences(packed_df, 16, pad_id=7).collect())
    )
    assert stream == b"".join(piece.ids for piece in pieces) + bytes([7, 0, 0, 0]) * (
        -len(expected) % 16
    )


def test_accepts_empty_input_and_rejects_zero_weight(stored):
    assert to_tuples(pack_documents(stored([]), default_tokenizer_file())) == []
    with pytest.raises(ValueError, match="positive"):
        pack_documents(stored([]), default_tokenizer_file(), weights={"web": 0})
