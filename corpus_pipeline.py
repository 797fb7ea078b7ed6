"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All stages except the last
preserve the input columns, including any extra ones. Every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.jaccard_join import drop_near_duplicates
from touchline.llm.language_id import (
    filter_by_language_score,
    train_language_classifier,
)
from touchline.llm.line_dedup import drop_repeated_lines
from touchline.llm.mixing import plan_mixes
from touchline.llm.packing import default_tokenizer_file, pack_documents
from touchline.llm.queries import SOURCE_WEIGHTS, read_documents
from touchline.llm.staging import stage
from touchline.operators.layout import repartition_if_small

# One epoch of a mix with a 150% word budget and a two-epoch cap: same source proportions, no repeated documents.
MIX_BUDGET_FRACTION = 0.75


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labelled documents and drop documents that match none of its languages.

    Null texts and texts with no letters are dropped. A null `lang` only excludes a row from training, and duplicate
    rows are kept or dropped together. If there are no labels to train on, every text containing a letter is kept.
    """
    model = train_language_classifier(docs)
    return (
        filter_by_language_score(docs, model)
        if model.languages
        else docs.filter(F.col("text").rlike(r"\p{L}"))
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates of earlier lines, drop documents left blank, and recompute `n_chars`.

    Null and empty texts are unchanged. Null ids sort last, and rows with the same id and text lose the same lines.
    """
    return drop_repeated_lines(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster, and one copy of any duplicate row.

    Null and blank texts never match and are always kept. Null ids sort last.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample sources that exceed their weighted share of the budget.

    Null counts as its own source. Null and blank texts are dropped, and duplicate rows are kept or dropped together.
    """
    return plan_mixes(docs, SOURCE_WEIGHTS, [MIX_BUDGET_FRACTION]).mix(
        docs, MIX_BUDGET_FRACTION
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into 2,048-token sequences, stratified by source. Return one row per segment, with its `ids`.

    A null or empty text yields one end token. Null ids and sources are kept, and duplicate rows are packed separately.
    """
    return pack_documents(docs, default_tokenizer_file()).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("mix_sources", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each result to the shared directory and reading it back."""
    docs = read_documents(spark, sf_dir)
    for name, transform in STAGES:
        docs = stage(
            transform(spark, repartition_if_small(docs, "doc_id"), sf_dir), name
        )
    return docs
