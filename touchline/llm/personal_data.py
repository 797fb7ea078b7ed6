"""Detect and mask personal data (PII) by anchor expansion.

A single Aho-Corasick pass finds every anchor in a text: at-signs, plus signs, digits, URL schemes and keywords such as
"iban" or "password". Each anchor triggers the parsers registered for it, which expand the match to the boundaries of
the value and validate it. A parser never rescans text it has already consumed, so run time is linear in text length.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.anchor_parsers import KINDS, RULES
from touchline.llm.arrays import split_batches
from touchline.llm.staging import limit_arrow_batches

_BATCH_BYTES = 4 << 20
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)

Span = tuple[str, int, int]


class Scanner:
    """PII scanner backed by an Aho-Corasick automaton that maps each anchor to the rules it triggers."""

    def __init__(self):
        rules_by_anchor = defaultdict(list)
        for rule_id, rule in enumerate(RULES):
            for anchor in rule.anchors:
                rules_by_anchor[anchor].append(rule_id)
        self._automaton = ahocorasick.Automaton()
        for anchor, rule_ids in rules_by_anchor.items():
            self._automaton.add_word(anchor, (len(anchor), rule_ids))
        self._automaton.make_automaton()

    def spans(self, text: str) -> list[Span]:
        """Return the valid (kind, start, end) spans in code points, sorted by start and then by `KINDS` order."""
        cursors, matches = [0] * len(RULES), set()
        # Lowercasing the bytes only affects A to Z, so character offsets are preserved.
        for last, (length, rule_ids) in self._automaton.iter(
            text.encode().lower().decode()
        ):
            anchor_pos = last + 1 - length
            for rule_id in rule_ids:
                if anchor_pos >= cursors[rule_id]:
                    start, cursors[rule_id], valid = RULES[rule_id].parse(
                        text, anchor_pos, last + 1, cursors[rule_id]
                    )
                    if valid:
                        matches.add((RULES[rule_id].kind, start, cursors[rule_id]))
        return sorted(
            matches, key=lambda span: (span[1], KINDS.index(span[0]), span[2])
        )


def mask_spans(text: str, spans: Iterable[Span]) -> str:
    """Replace each span with a placeholder for its kind, such as `<EMAIL>`. Overlapping spans are merged."""
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def find_personal_data(docs: DataFrame, mask: bool = True) -> DataFrame:
    """Return each input row's `doc_id`, PII `spans` (kind, start, end) and, if `mask` is set, `masked_text`.

    Offsets are in code points, with an exclusive end. Spans of different kinds may overlap. Long texts are scanned in
    full; null and empty texts have no spans and are left unchanged. Rows are processed independently without a
    shuffle, so ids may be null or duplicated and the input may be empty. Other columns are ignored.
    """

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner()
        for batch in split_batches(batches, _BATCH_BYTES):
            texts = batch["text"].to_pylist()
            spans = [scanner.spans(text or "") for text in texts]
            columns = {"doc_id": batch["doc_id"], "spans": pa.array(spans, _SPANS_TYPE)}
            if mask:
                masked_texts = [
                    text and mask_spans(text, text_spans)
                    for text, text_spans in zip(texts, spans)
                ]
                columns["masked_text"] = pa.array(masked_texts, pa.string())
            yield pa.record_batch(columns)

    limit_arrow_batches(docs.sparkSession)
    schema = (
        "doc_id bigint, spans array<struct<kind: string, start: int, end: int>>"
        + ", masked_text string" * mask
    )
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(scan, schema)
