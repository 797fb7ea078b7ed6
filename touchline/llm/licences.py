"""License detection using the Dice coefficient over word bigrams, implemented with built-in Spark functions.

Three kinds of passage are compared with the templates: the full text, for licence files; individual sentences, for
notices; and runs of sentences made up mostly of template bigrams, for licences embedded in longer texts.
An exact occurrence of a template also counts as a passage, regardless of the length of the surrounding sentence.

The Dice coefficient of sets of a and b bigrams is at most 2 min(a, b) / (a + b). This size bound prunes most
templates before any intersection is computed. It also limits how many template bigrams a match can be missing, so a
prefilter checks slightly more than that many and skips texts with none of them. Neither causes false negatives.
"""

import json
from collections import defaultdict
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.columns import evaluate_once, normalised_words
from touchline.llm.licence_templates import TEMPLATES

# Templates are sent to the executors as literals in the query plan, so their total length is capped.
MAX_TEMPLATE_CHARS = 8 << 20

_SENTENCE_END = r"\n|[.!?][ \t\r]"
_COPYRIGHT_HOLDER = r"^(?:copyright (?:c |\d{4})|c \d{4}).*?(?=\ball rights reserved|$)"
_UNKNOWN_WORD_MARKER = "|"


def scan_licences(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Return one row per input row with `doc_id`, the primary `licence`, its `dice` score and all `matches`.

    `templates` holds (licence name, text) pairs. Matching ignores case, punctuation, layout, the licence/license
    spelling and copyright holder names. Each passage matches its most similar template if the score meets the
    threshold; ties go to the name that sorts last. `matches` is an array of (shared, dice, licence, passage), sorted
    by `shared` bigram count descending, and its first element is the primary match. A template contained in a longer
    exact match of the same licence is not reported separately.

    Null, empty and unmatched texts get no matches and a null licence. Texts are never truncated. Rows are processed
    independently without a shuffle, so ids may be null or duplicated and the input may be empty.
    Other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    prepared = _prepare_templates(docs.sparkSession, templates)
    prefilter_words_sql = ", ".join(
        f"'{word}'"
        for word in sorted(
            {
                w
                for entry in prepared
                for w in _select_prefilter_words(entry["text"], threshold)
            }
        )
    )
    known_bigrams_sql = ", ".join(
        f"{bigram}L"
        for bigram in sorted(
            {bigram for entry in prepared for bigram in entry["bigrams"]}
        )
    )
    templates_col = F.from_json(
        F.lit(json.dumps(prepared)),
        "array<struct<licence: string, bigrams: array<bigint>>>",
    )

    # A sentence below this fraction of known bigrams cannot meet the threshold on its own, and it ends a run.
    min_overlap = min(0.5, threshold / (2 - threshold))
    known_count_sql = f"size(filter(own, bigram -> bigram in ({known_bigrams_sql})))"
    overlap_flags = F.expr(
        f"transform(bigrams, own -> {known_count_sql} >= {min_overlap}D * size(own))"
    )
    masked_sentences = F.zip_with(
        "sentences",
        overlap_flags,
        lambda sentence, overlaps: F.when(overlaps, sentence).otherwise(
            _UNKNOWN_WORD_MARKER
        ),
    )
    df = (
        docs.select(
            "doc_id",
            "text",
            normalised_words(_normalise_spelling(F.col("text"))).alias("words"),
        )
        .withColumn(
            "cued", F.expr(f"exists(words, word -> word in ({prefilter_words_sql}))")
        )
        .withColumn("sentences", _split_sentences(F.expr("if(cued, text, '')")))
        .withColumn(
            "bigrams",
            F.transform("sentences", lambda sentence: _hash_bigrams(sentence)),
        )
        .withColumn("marked", masked_sentences)
    )
    runs = F.transform(
        F.split(F.concat_ws(" ", "marked"), rf"\{_UNKNOWN_WORD_MARKER}"),
        lambda run: F.trim(run),
    )
    passages = F.concat(F.array(F.concat_ws(" ", "sentences")), F.col("marked"), runs)
    passages = F.array_distinct(
        F.filter(passages, lambda passage: passage.contains(" "))
    )
    best_matches = F.transform(
        passages, lambda passage: _find_best_template(passage, templates_col, threshold)
    )
    exact_passages = _find_exact_templates(
        F.expr("if(cued, concat_ws(' ', '', words, ''), '')"), prepared
    )
    df = df.select(
        "doc_id",
        F.filter(best_matches, lambda match: match["dice"] >= threshold).alias("close"),
        F.transform(
            exact_passages,
            lambda passage: _find_best_template(passage, templates_col, threshold),
        ).alias("quoted"),
    )
    uncovered_matches = F.filter(
        "quoted", lambda match: ~_is_covered(match, F.concat("close", "quoted"))
    )
    matches = F.sort_array(F.array_union("close", uncovered_matches), asc=False)
    top_match = F.get("matches", 0)
    df = df.select("doc_id", matches.alias("matches"))
    return df.select(
        "doc_id",
        top_match["licence"].alias("licence"),
        top_match["dice"].alias("dice"),
        "matches",
    )


def _find_exact_templates(padded_text: Column, templates: list[dict]) -> Column:
    """Return the template texts that occur verbatim in `padded_text`, which must start and end with a space.

    Many templates start with the same two words, so these prefixes are checked first.
    """
    texts_by_prefix = defaultdict(list)
    for text in sorted({entry["text"] for entry in templates}):
        texts_by_prefix[" ".join(text.split(" ")[:2])].append(f" {text} ")
    prefix_groups = json.dumps(
        [
            {"opening": f" {prefix} ", "texts": texts}
            for prefix, texts in texts_by_prefix.items()
        ]
    )
    prefix_groups = F.from_json(
        F.lit(prefix_groups), "array<struct<opening: string, texts: array<string>>>"
    )

    def find_matches(words: Column) -> Column:
        candidates = F.flatten(
            F.filter(prefix_groups, lambda group: words.contains(group["opening"]))[
                "texts"
            ]
        )
        return F.transform(
            F.filter(candidates, lambda text: words.contains(text)),
            lambda text: F.trim(text),
        )

    return evaluate_once(padded_text, find_matches)


def _is_covered(match: Column, matches: Column) -> Column:
    """Check whether the match is contained in a longer match of the same licence with an equal or higher score."""

    def covers(other: Column) -> Column:
        strictly_contains = other["passage"].contains(match["passage"]) & (
            other["passage"] != match["passage"]
        )
        return (
            strictly_contains
            & (other["licence"] == match["licence"])
            & (other["dice"] >= match["dice"])
        )

    return F.exists(matches, covers)


def _split_sentences(text: Column) -> Column:
    """Split text into non-empty sentences and lines, each normalised to words separated by single spaces."""

    def normalise_sentence(sentence: Column) -> Column:
        return F.regexp_replace(
            F.concat_ws(" ", normalised_words(sentence)), _COPYRIGHT_HOLDER, ""
        )

    return F.array_remove(
        F.transform(
            F.split(_normalise_spelling(text), _SENTENCE_END), normalise_sentence
        ),
        "",
    )


def _normalise_spelling(text: Column) -> Column:
    return F.replace(
        F.lower(F.coalesce(text, F.lit(""))), F.lit("licenc"), F.lit("licens")
    )


def _select_prefilter_words(template: str, threshold: float) -> list[str]:
    """Select words such that any match contains at least one. Each bigram uses its longer, typically rarer, word."""
    longer_words = [
        max(bigram, key=len) for bigram in sorted(set(pairwise(template.split(" "))))
    ]
    min_shared = int(len(longer_words) * threshold / (2 - threshold))
    return sorted(longer_words, key=len, reverse=True)[
        : len(longer_words) - min_shared + 1
    ]


def _hash_bigrams(passage: Column) -> Column:
    """Return the distinct word bigram hashes of a normalised passage."""

    def hash_adjacent_words(words: Column) -> Column:
        count = F.size(words) - 1
        return F.zip_with(
            F.slice(words, 1, count),
            F.slice(words, 2, count),
            lambda a, b: F.xxhash64(a, b),
        )

    return F.array_distinct(evaluate_once(F.split(passage, " "), hash_adjacent_words))


def _prepare_templates(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> list[dict]:
    """Compute each template's normalised `text` and `bigrams` with the same expressions used for documents."""
    if sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(f"the templates exceed {MAX_TEMPLATE_CHARS} characters")
    pairs = F.from_json(F.lit(json.dumps(templates)), "array<array<string>>")
    df = spark.range(1, numPartitions=1).select(F.explode(pairs).alias("pair"))
    df = df.select(
        F.col("pair")[0], F.concat_ws(" ", _split_sentences(F.col("pair")[1]))
    ).toDF("licence", "text")
    prepared = [
        row.asDict()
        for row in df.withColumn("bigrams", _hash_bigrams(F.col("text"))).collect()
    ]
    if not prepared or not all(entry["bigrams"] for entry in prepared):
        raise ValueError("give at least one template, and at least two words in each")
    return prepared


def _find_best_template(passage: Column, templates: Column, threshold: float) -> Column:
    """Return the best match among templates within the size bound, with null scores and licence if there are none."""

    def find_best_candidate(passage_bigrams: Column) -> Column:
        def dice(shared: Column, template: Column) -> Column:
            return 2 * shared / (F.size(passage_bigrams) + F.size(template["bigrams"]))

        def score_template(template: Column) -> Column:
            return evaluate_once(
                F.size(F.array_intersect(passage_bigrams, template["bigrams"])),
                lambda shared: F.struct(
                    dice(shared, template).alias("dice"),
                    template["licence"].alias("licence"),
                    shared.alias("shared"),
                ),
            )

        def can_meet_threshold(template: Column) -> Column:
            return (
                dice(
                    F.least(F.size(passage_bigrams), F.size(template["bigrams"])),
                    template,
                )
                >= threshold
            )

        return F.array_max(
            F.transform(F.filter(templates, can_meet_threshold), score_template)
        )

    def to_match_struct(best: Column) -> Column:
        return F.struct(
            *(best[name].alias(name) for name in ("shared", "dice", "licence")),
            passage.alias("passage"),
        )

    return evaluate_once(
        evaluate_once(_hash_bigrams(passage), find_best_candidate), to_match_struct
    )
