"""Helpers for building small test corpora. All words, texts and edits are synthetic."""

import random
import re
from collections.abc import Hashable, Iterable
from string import ascii_lowercase
from typing import NamedTuple

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row key id doc line size rank copies weight target node group digest bucket block sketch score spans label ids "
    "start length removed kept matches count"
).split()


class Doc(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None = "en"
    source: str | None = "web"


def generate_text(
    seed: Hashable, num_words: int, alphabet: str = ascii_lowercase
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: Hashable, num_edits: int = 1) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = generate_text(rng.random(), 1)
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def make_edge_case_docs() -> list[Doc]:
    """Build documents with nulls in every column, empty, blank and very long texts, duplicate rows and a reused id."""
    duplicate_doc = Doc(9005, generate_text("repeated", 30))
    return [
        Doc(None, generate_text("no id", 25)),
        Doc(None, generate_text("no id either", 25)),
        Doc(None, None, None, None),
        Doc(9000, None),
        Doc(9001, ""),
        Doc(9002, " \t\r\n "),
        Doc(9003, generate_text("no labels", 25), None, None),
        Doc(9004, generate_text("very long", 40_000)),
        duplicate_doc,
        duplicate_doc,
        Doc(9006, generate_text("one text", 25)),
        Doc(9006, generate_text("another text", 25)),
        Doc(-(2**63), "x" * 30_000),
        Doc(
            2**63 - 1,
            "İstanbul ẞ \N{NO-BREAK SPACE} \N{LION FACE}\x00 e\N{COMBINING ACUTE ACCENT}",
            source="",
        ),
        Doc(9007, "12 34 !?"),
    ]


def reference_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}
