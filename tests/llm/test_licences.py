"""Tests for licence matching, using brute-force Dice coefficients as the reference. Copyright holders are fictional."""

import random
import re
import textwrap
from itertools import pairwise

import pytest

from tests.llm.corpora import (
    Doc,
    make_edge_case_docs,
    generate_text,
    replace_random_words,
)
from tests.support.compare import assert_same_rows, to_tuples
from tests.support.plans import get_plan_operators
from touchline.llm.licence_templates import TEMPLATES, TEXTS
from touchline.llm.licences import scan_licences
from touchline.llm.queries import licence_matches


def dice(a: str, b: str) -> float:
    a, b = (set(pairwise(re.findall("[a-z0-9]+", text.lower()))) for text in (a, b))
    return 2 * len(a & b) / (len(a) + len(b))


def test_matches_every_template_standalone_and_embedded(stored):
    docs, expected = [], []
    for doc_id, (licence, template) in enumerate(TEMPLATES):
        comment = textwrap.indent(textwrap.fill(template.upper(), 150), " * ")
        embedded = f"{generate_text(doc_id, 40)}\nCopyright (c) 2020 Example Ltd\n{comment}\n{generate_text(-doc_id, 400)}"
        docs += [Doc(doc_id, template), Doc(doc_id, embedded)]
        expected += [(doc_id, licence, 1.0)] * 2
    assert_same_rows(scan_licences(stored(docs)).drop("matches"), expected)


def test_size_bounds_do_not_prune_valid_matches(stored):
    """Use synthetic templates of varying length, with copies truncated, extended and edited to near the threshold."""
    rng = random.Random(8)
    words = generate_text("template", 120).split()
    templates = [(f"L{size}", " ".join(words[:size])) for size in range(3, 120, 7)]
    texts = [" ".join(words[: rng.randint(2, 120)]) for _ in range(300)]
    texts = [
        replace_random_words(text, text, len(text) // rng.randint(40, 400))
        for text in texts
    ]
    texts = [f"{text} {generate_text(text, len(text) % 9)}" for text in texts]
    best_matches = [
        max((dice(text, template), licence) for licence, template in templates)
        for text in texts
    ]
    expected = [
        (i, name, score) if score >= 0.8 else (i, None, None)
        for i, (score, name) in enumerate(best_matches)
    ]
    assert 20 < sum(name is None for _, name, _ in expected) < 280
    actual = scan_licences(
        stored([Doc(*row) for row in enumerate(texts)]), templates
    ).collect()
    assert sorted(row.doc_id for row in actual) == list(range(len(texts)))
    for row in actual:
        text, (_, name, score) = texts[row.doc_id].strip(), expected[row.doc_id]
        expected_matches = [(name, score, text)] if name else []
        exact_matches = [
            (licence, 1.0, template)
            for licence, template in templates
            if f" {template} " in f" {text} "
        ]
        expected_matches += [
            match for match in exact_matches if match[:2] != (name, score)
        ]
        assert_same_rows(
            [(match.licence, match.dice, match.passage) for match in row.matches],
            expected_matches,
        )
        top_match = max(row.matches, default=None)
        assert (row.licence, row.dice) == (
            (top_match.licence, top_match.dice) if top_match else (None, None)
        )


def test_matches_template_inside_longer_sentence(stored):
    cases = [
        (
            licence,
            f"{generate_text(1, 30)} {template.rstrip('.')} {generate_text(2, 30)}",
        )
        for licence, template in TEMPLATES
    ]
    cases += [
        ("MIT", "This project is licensed under the MIT License."),
        ("MIT", "This software is released under the MIT License."),
        (
            "ISC",
            "Everything that you see here is licensed under\nthe ISC Licence unless a file says otherwise.",
        ),
        ("MIT", "Copyright 2020 Example Ltd, released under the MIT License"),
        (None, "We sell small rights reserved for the members of the club."),
        (None, "Please note that this work is licensed under the Example License."),
    ]
    result_df = scan_licences(
        stored([Doc(doc_id, text) for doc_id, (_, text) in enumerate(cases)])
    )
    assert_same_rows(
        result_df.drop("matches"),
        [(i, licence, licence and 1.0) for i, (licence, _) in enumerate(cases)],
    )


def test_handles_edge_cases_multiple_licences_and_ties(stored):
    dual_licensed = f"{generate_text(1, 30_000)}. Released under the MIT Licence. {generate_text(2, 9)}.\n{TEXTS['Zlib']}"
    docs = [
        *make_edge_case_docs(),
        Doc(1, dual_licensed),
        Doc(2, "Copyright 1999 Example Ltd, all rights reserved"),
    ]
    docs += [
        Doc(3, "This work is licensed under the Example License."),
        Doc(4, "Permission is hereby refused."),
    ]
    result_df = scan_licences(stored(docs))
    assert set(get_plan_operators(result_df)) <= {"Scan", "ColumnarToRow", "Project"}
    rows = to_tuples(result_df.select("doc_id", "licence", "matches.licence"))
    matched = [
        (1, "Zlib", ["Zlib", "MIT"]),
        (2, "LicenseRef-All-Rights-Reserved", ["LicenseRef-All-Rights-Reserved"]),
    ]
    assert_same_rows(
        rows,
        matched + [(doc.doc_id, None, []) for doc in docs if doc.doc_id not in (1, 2)],
    )
    tied_df = scan_licences(
        stored([Doc(1, "do as you like")]),
        [("B", "Do as you like."), ("A", "do as you like")],
    )
    assert tied_df.first().licence == "B"


def test_query_finds_sample_notices_without_false_positives(
    spark, data_root, sample_docs
):
    keyword_ids = {
        doc.doc_id
        for doc in sample_docs
        if re.search("(?i)licen[sc]e|rights", doc.text)
    }
    verbatim_ids = {
        doc.doc_id
        for doc in sample_docs
        if {text for _, text in TEMPLATES} & set(doc.text.split("\n"))
    }
    matched_ids = {
        row.doc_id
        for row in licence_matches(spark, str(data_root / "sf0.01")).collect()
        if row.licence
    }
    assert len(verbatim_ids) > 10 and verbatim_ids <= matched_ids <= keyword_ids


def test_handles_empty_input_and_rejects_template_without_bigrams(stored):
    assert to_tuples(scan_licences(stored([]))) == []
    with pytest.raises(ValueError, match="two words"):
        scan_licences(stored([]), [("A", "free")])
