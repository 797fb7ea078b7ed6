"""Tests for line deduplication, using brute-force pairwise Levenshtein distance within each bucket as the reference."""

import random
import re
from collections import defaultdict
from itertools import combinations, compress, product

import duckdb
import pyarrow as pa
import pytest
import regex
from pyspark.sql import functions as F

from tests.llm.corpora import (
    Doc,
    reference_connected_components,
    make_edge_case_docs,
    generate_text,
    replace_random_words,
)
from tests.support.compare import assert_same_rows, to_tuples
from tests.support.plans import get_plan, get_shuffled_columns, get_plan_operators
from touchline.llm import edit_distance, line_dedup
from touchline.llm.edit_distance import filter_similar_pairs
from touchline.llm.line_dedup import (
    with_block_buckets,
    dedup_lines,
    drop_repeated_lines,
    line_simhashes,
)
from touchline.llm.piece_join import find_candidate_pairs
from touchline.llm.staging import BROADCAST_BYTES_SETTING


def check_similarity_in_duckdb(pairs: list[tuple[str, str]]) -> list[bool]:
    """Return whether each pair is at least 80% similar. DuckDB compares bytes, so map non-ASCII letters 1:1 first."""
    pairs = [
        [text.translate(str.maketrans("éèж猫犬", "ABCDE")) for text in pair]
        for pair in pairs
    ]
    texts = duckdb.from_arrow(pa.table(dict(zip("ab", zip(*pairs)))))
    return [
        similar
        for (similar,) in texts.select(
            "5 * levenshtein(a, b) <= greatest(len(a), len(b))"
        ).fetchall()
    ]


def test_optimised_similarity_filter_matches_plain_levenshtein(spark):
    rng, pairs = random.Random(1), [
        ("", ""),
        ("a", ""),
        ("abcde", "abcdx"),
        ("ab " * 300, "ab " * 299 + "x"),
    ]
    repetitive = "".join(
        f"{word} " * 40 for word in generate_text("stretched", 6).split()
    )
    pairs += [
        (repetitive, repetitive.replace(repetitive[:2], "x" * size))
        for size in range(0, 16, 2)
    ]
    for seed in range(300):
        text = edited = generate_text(
            seed, rng.choice([2, 20, 150]), rng.choice(["ab", "abcdeéèж猫犬"])
        )
        for _ in range(rng.randint(0, len(text) // 9)):
            position = rng.randrange(len(edited) + 1)
            edited = (
                edited[:position]
                + "x" * rng.randrange(4)
                + edited[position + rng.randrange(5) :]
            )
        pairs += [(text, edited), (text, text[30:] + text[:30])]
    expected = check_similarity_in_duckdb(pairs)
    actual = set(
        to_tuples(
            filter_similar_pairs(
                spark.createDataFrame(pairs, "text_a string, text_b string"), 0.8
            )
        )
    )
    assert [pair in actual for pair in pairs] == expected and 0.2 < sum(expected) / len(
        pairs
    ) < 0.8


def test_very_long_pair_is_compared_in_segments(spark):
    """A full comparison of these lines would take about 10^12 steps."""
    line = generate_text("very long", 150_000)
    pairs_df = spark.createDataFrame(
        [(line, replace_random_words(line, 1, 30))], "text_a string, text_b string"
    )
    assert filter_similar_pairs(pairs_df, 0.8).count() == 1


def test_strips_common_prefix_and_suffix(spark):
    pairs = [
        ("é猫 one ж", "é猫 two ж"),
        ("aaaa", "aaaaaa"),
        ("x", "y"),
        ("", ""),
        ("ab" * 5000 + "c", "ab" * 5000),
    ]
    df = spark.createDataFrame(pairs, "text_a string, text_b string").select(
        edit_distance._strip_common_affixes()
    )
    assert [row[0] for row in df.collect()] == [
        ["one", "two"],
        ["", "aa"],
        ["x", "y"],
        ["", ""],
        ["c", ""],
    ]


def test_simhash_votes_batch_six_words_per_row_and_first_batch_sets_leading(stored):
    words = [f"{'long' * (i % 2)}w{i}" for i in range(13)]
    docs_df = stored(
        [Doc(1, " ".join(words * 2)), Doc(2, "---"), Doc(3, "\n".join(words))]
    )
    assert line_dedup._build_simhash_votes(docs_df).filter("doc_id < 3").count() == 3
    line, *word_rows = sorted(line_simhashes(docs_df).collect())
    assert (
        set(line.leading) == {word for row in word_rows[1::2] for word in row.leading}
        and len(line.leading) == 6
    )


def test_buckets_are_shuffled_as_lists_and_hot_buckets_as_counts(
    stored, crowded_docs, monkeypatch, written_plans
):
    monkeypatch.setattr(line_dedup, "_LINES_PER_SCOUT", 2)
    lines_df = line_dedup._aggregate_distinct_lines(
        line_simhashes(stored(crowded_docs))
    )
    expected = to_tuples(
        with_block_buckets(lines_df, 6).groupBy("bucket").count().filter("count > 1")
    )
    assert (
        min(size for _, size in expected) == 2
        and max(size for _, size in expected) > 60
    )
    assert_same_rows(line_dedup._find_shared_buckets(lines_df, 6, 3), expected)
    assert "partial_collect_list" in written_plans[-1]


@pytest.mark.parametrize(("words", "edits"), [(40, 1), (60, 2)])
def test_lines_within_two_word_edits_share_a_bucket_and_unrelated_lines_do_not(
    stored, words, edits
):
    lines = [generate_text(seed, words) for seed in range(200)] + [
        generate_text("longer than the lanes count", 150_000)
    ]
    docs = [
        Doc(doc_id, f"{line}\n{replace_random_words(line, doc_id, edits)}")
        for doc_id, line in enumerate(lines)
    ]
    buckets_df = (
        with_block_buckets(line_simhashes(stored(docs)), 6)
        .groupBy("bucket")
        .agg(F.collect_list("doc_id"))
    )
    shared_buckets = [
        doc_ids for _, doc_ids in to_tuples(buckets_df) if len(doc_ids) > 1
    ]
    assert all(len(set(doc_ids)) == 1 for doc_ids in shared_buckets)
    assert {doc_ids[0] for doc_ids in shared_buckets} == set(range(len(lines)))


def test_each_simhash_bit_is_majority_vote_of_words_in_its_block(stored):
    """The SimHash of a single-word line gives that word's vote for each bit."""
    words = sorted(set(generate_text("voters", 4000).split()))
    counts = (2, 7, 12, 100, len(words))
    docs = [
        Doc(1, "\n".join(words)),
        Doc(2, "\n".join(" ".join(words[:count] * 2) for count in counts)),
    ]
    rows = sorted(line_simhashes(stored(docs)).collect())
    for count, line in zip(counts, rows[len(words) :], strict=True):
        for column, bit in product(("simhash_low", "simhash_high"), range(60)):
            votes = [
                word[column] >> bit & 1
                for word in rows[:count]
                if word.voters >> bit // 10 * 10 & 1
            ]
            assert line[column] >> bit & 1 == (2 * sum(votes) > len(votes))


@pytest.fixture(scope="module")
def crowded_docs() -> list[Doc]:
    """Build a skewed corpus: a frequent line, many variants, reversed lines, an edit chain and long near duplicates."""
    banner = generate_text("banner", 24)
    edit_chain = [generate_text("drift", 20)]
    long_line = generate_text("long", 1500)
    for step in range(25):
        edit_chain.append(replace_random_words(edit_chain[-1], step))
    reversed_banner = " ".join(reversed(banner.split()))
    lines = (
        [replace_random_words(banner, seed, 1 + seed % 3) for seed in range(460)]
        + edit_chain
        + [long_line, replace_random_words(long_line, 1)]
    )
    lines += [replace_random_words(reversed_banner, -seed) for seed in range(1, 60)] + [
        "Share this!",
        "SHARE, this",
        "",
        "---",
    ] * 40
    lines += [generate_text(seed, seed % 30 + 1) for seed in range(100)]
    random.Random(5).shuffle(lines)
    docs = [
        Doc(start if start % 50 else None, "\n".join(lines[start : start + 5]))
        for start in range(0, 810, 5)
    ]
    return docs + docs[3:5] + make_edge_case_docs()


def test_keeps_first_line_of_each_connected_component(
    stored, crowded_docs, configure, monkeypatch
):
    monkeypatch.setattr(line_dedup, "_HUB_GROWTH", 16)
    configure({BROADCAST_BYTES_SETTING: 0})
    docs_df = stored(crowded_docs)
    keyed_docs = to_tuples(
        docs_df.select("doc_id", F.xxhash64(F.lit(0), "doc_id", "text"), "text")
    )
    lines_by_pos = {
        (doc_id is None, doc_id or 0, key, line_no): " ".join(words)
        for doc_id, key, text in keyed_docs
        for line_no, line in enumerate((text or "").split("\n"))
        if (words := regex.findall(r"[\p{L}\p{N}\p{M}]+", line.lower()))
    }
    buckets = defaultdict(set)
    for row in with_block_buckets(line_simhashes(docs_df), 6).collect():
        buckets[row.bucket].add(
            lines_by_pos[row.doc_id is None, row.doc_id or 0, row.doc, row.line_no]
        )
    pairs = sorted(
        {
            pair
            for members in buckets.values()
            for pair in combinations(sorted(members), 2)
        }
    )
    roots = reference_connected_components(
        lines_by_pos.values(),
        (
            pair
            for pair, similar in zip(pairs, check_similarity_in_duckdb(pairs))
            if similar
        ),
    )
    first_positions = {
        roots[line]: pos for pos, line in sorted(lines_by_pos.items(), reverse=True)
    }
    duplicates = {
        pos[2:]
        for pos, line in lines_by_pos.items()
        if first_positions[roots[line]] != pos
    }
    assert (
        max(map(len, buckets.values())) > 60
        and len(set(lines_by_pos.values())) - len(first_positions) > 280
    )

    expected = []
    for doc_id, key, text in keyed_docs:
        lines = list(enumerate((text or "").split("\n")))
        deduped_text = "\n".join(
            line for line_no, line in lines if (key, line_no) not in duplicates
        )
        removed_lines = [
            line_no for line_no, _ in lines if (key, line_no) in duplicates
        ]
        expected.append((doc_id, text and deduped_text, "extra", removed_lines))
    result_df = dedup_lines(docs_df)
    assert result_df.columns == [*docs_df.columns, "removed_lines"] and not re.search(
        "Python|Arrow|Broadcast", get_plan(result_df)
    )
    assert_same_rows(
        result_df.select("doc_id", "text", "removed", "removed_lines"), expected
    )


def add_typos(text: str, rng: random.Random, num_edits: int, alphabet: str) -> str:
    for _ in range(num_edits):
        position = rng.randrange(len(text) + 1)
        text = (
            text[:position]
            + rng.choice(["", *alphabet])
            + text[position + rng.randrange(2) :]
        )
    return " ".join(text.split()) or alphabet


def test_clustering_of_short_and_unspaced_lines_matches_brute_force(stored):
    """Use synthetic lines of 3 to 12 words with up to two word edits, and short or unspaced lines with random typos."""
    rng, lines = random.Random(3), []
    for seed in range(200):
        words = [
            rng.choice([word, word[:2]])
            for word in generate_text(seed, 3 + seed % 10).split()
        ]
        lines.append(" ".join(words))
        for index in rng.sample(range(len(words)), rng.randint(1, 2)):
            words[index] = rng.choice(
                ["", "of", f"{words[index]}s", f"{words[index]} a"]
            )
        lines.append(" ".join(" ".join(words).split()))
    for seed in range(200, 320):
        unspaced = generate_text(
            seed, rng.choice([1, 2, 5, 40]), "abcdeéèж猫犬"
        ).replace(" ", "")
        line = rng.choice([unspaced, generate_text(seed, 2 + seed % 4)])
        lines += [line, add_typos(line, rng, rng.randint(1, len(line) // 3), "aж猫")]
    rng.shuffle(lines)
    pairs = list(combinations(range(len(lines)), 2))
    similar_mask = check_similarity_in_duckdb([(lines[a], lines[b]) for a, b in pairs])
    roots = reference_connected_components(
        range(len(lines)), compress(pairs, similar_mask)
    )
    assert 200 < sum(node != root for node, root in roots.items()) < 310
    result_df = drop_repeated_lines(stored([Doc(*row) for row in enumerate(lines)]))
    assert {row.doc_id for row in result_df.collect()} == set(roots.values())


@pytest.mark.parametrize("similarity", [0.5, 0.8, 0.9])
def test_candidate_pairs_include_every_similar_pair(spark, similarity):
    """Use synthetic strings over a small alphabet so that segments repeat. One letter is a UTF-16 surrogate pair."""
    rng = random.Random(4)
    alphabet = "ab猫\N{CJK UNIFIED IDEOGRAPH-20000}"
    base_texts = ["".join(rng.choices(alphabet, k=length)) for length in range(1, 60)]
    lines = sorted(
        {
            add_typos(text, rng, edits, alphabet)
            for text in base_texts
            for edits in (0, 1, 2, 4, 8, 16)
        }
    )
    df = spark.createDataFrame(
        [(i, i, text) for i, text in enumerate(lines)],
        "line long, first long, text string",
    )
    pairs_df = df.crossJoin(df.toDF("other", "group", "b")).filter("line < other")
    pairs_df = pairs_df.filter(
        f"levenshtein(text, b) <= (1 - {similarity}) * greatest(length(text), length(b))"
    )
    expected = set(map(frozenset, to_tuples(pairs_df.select("line", "other"))))
    assert len(expected) > 100 and expected <= set(
        map(frozenset, to_tuples(find_candidate_pairs(df, similarity)))
    )
    assert find_candidate_pairs(df.withColumn("first", F.lit(0)), similarity).isEmpty()


def test_candidate_pairs_exclude_dissimilar_lines_sharing_a_segment(spark):
    """All the synthetic lines share a prefix, but only the first and last are similar."""
    rng = random.Random(6)
    lines = [
        "about " + "".join(rng.choices("abcdefghijklmnop", k=20)) for _ in range(200)
    ]
    rows = [(i, i, text) for i, text in enumerate([*lines, lines[0] + "s"])]
    df = spark.createDataFrame(rows, "line long, first long, text string")
    assert set(to_tuples(find_candidate_pairs(df, 0.8))) == {(0, 200)}


def test_non_broadcast_plan_prunes_bucket_shuffle_columns_and_avoids_sort(
    stored, configure, written_plans
):
    configure({BROADCAST_BYTES_SETTING: 0})
    line = generate_text("travelling", 40)
    result_df = dedup_lines(
        stored([Doc(1, line), Doc(2, replace_random_words(line, 1))])
    )
    bucket_plans = [
        plan
        for plan in written_plans
        if "simhash_low" in plan and "bucket" in get_shuffled_columns(plan)
    ]
    assert bucket_plans and not any(
        "first" in get_shuffled_columns(plan) for plan in bucket_plans
    )
    assert "Sort" not in get_plan_operators(result_df)
    assert_same_rows(result_df.select("doc_id", "text"), [(1, line), (2, "")])


def test_drops_only_documents_left_blank_by_deduplication(stored):
    docs_df = stored(
        [
            Doc(1, "Hello\nthere\nhello!"),
            Doc(2, "THERE\n \nhello"),
            Doc(3, ""),
            Doc(4, None),
            Doc(5, " "),
        ]
    )
    result_df = drop_repeated_lines(docs_df)
    assert result_df.columns == docs_df.columns
    assert_same_rows(
        result_df.select("doc_id", "text"),
        [(1, "Hello\nthere"), (3, ""), (4, None), (5, " ")],
    )


def test_handles_empty_input(stored):
    assert to_tuples(dedup_lines(stored([]))) == []
