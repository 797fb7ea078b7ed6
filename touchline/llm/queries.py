"""The corpus operators bound to a data folder that holds `documents.parquet` and `embeddings.parquet`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.embedding_dedup import cluster_embeddings
from touchline.llm.jaccard_join import cluster_near_duplicates
from touchline.llm.language_id import predict_languages, train_language_classifier
from touchline.llm.language_model import score_documents
from touchline.llm.licences import scan_licences
from touchline.llm.line_dedup import dedup_lines
from touchline.llm.mixing import plan_mixes
from touchline.llm.ngram_counts import train_model
from touchline.llm.packing import default_tokenizer_file, pack_documents
from touchline.llm.personal_data import find_personal_data
from touchline.operators.layout import repartition_if_small

FOLDS = 5
SOURCE_WEIGHTS = (3, 1, 2)
COUNTED_KINDS = ("email", "ip", "card", "phone")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the document corpus with all of its columns."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _read_repartitioned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_documents(spark, data_dir), "doc_id")


def _in_fold(fold: int) -> Column:
    """Return whether `doc_id` hashes to the given fold. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % FOLDS).eqNullSafe(fold)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a trigram model trained on all but the held-out fold."""
    docs = _read_repartitioned_documents(spark, data_dir)
    held_out = _in_fold(1)
    model = train_model(docs.filter(~held_out))
    train_tokens = F.lit(model.tokens).cast("bigint").alias("train_tokens")
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences that keep the corpus's source mix, and return each piece's position."""
    pieces = pack_documents(
        _read_repartitioned_documents(spark, data_dir),
        tokenizer_file or default_tokenizer_file(),
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as kind:start:end, with counts and a digest of the four most common kinds."""

    def format_spans(spans: Column) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return find_personal_data(
        _read_repartitioned_documents(spark, data_dir), mask=False
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in COUNTED_KINDS
        ),
        F.sha2(format_spans(filter_spans(*COUNTED_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines from each document that are exact or near duplicates of an earlier line in the corpus."""
    deduplicated = dedup_lines(
        _read_repartitioned_documents(spark, data_dir).select("doc_id", "text")
    )
    return deduplicated.withColumn("n_removed", F.size("removed_lines").cast("bigint"))


def licence_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's primary licence, if any, and every passage that matches a licence."""
    return scan_licences(_read_repartitioned_documents(spark, data_dir))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count, at a Jaccard threshold of 0.8 on word 5-grams."""
    return cluster_near_duplicates(_read_repartitioned_documents(spark, data_dir))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's connected component and link count, at a cosine similarity threshold of 0.9."""
    return cluster_embeddings(spark.read.parquet(f"{data_dir}/embeddings.parquet"))


def source_mix(
    spark: SparkSession, data_dir: str, share: float = 1.5, max_epochs: int = 2
) -> DataFrame:
    """Count the words sampled per document for a `share` of the corpus (default 150%), cycling weights 3, 1, 2."""
    decisions = plan_mixes(
        _read_repartitioned_documents(spark, data_dir),
        SOURCE_WEIGHTS,
        [share],
        max_epochs,
    ).decisions(share)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return decisions.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and language spans with a classifier trained on all but the held-out fold."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(0)
    labels = predict_languages(
        repartition_if_small(docs, "doc_id"),
        train_language_classifier(docs.filter(~held_out)),
    )
    return labels.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans"
    )
