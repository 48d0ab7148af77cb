"""Queries that run each operator with production settings on the full tables in a data folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecast_lake.llm.decontamination import find_contamination
from forecast_lake.llm.expressions import assign_fold, text_or_empty
from forecast_lake.llm.jaccard_join import SimilarityConfig, group_near_duplicates
from forecast_lake.llm.language_model import score_texts, train_language_model
from forecast_lake.llm.line_dedup import drop_boilerplate
from forecast_lake.llm.piece_model import PieceModel
from forecast_lake.llm.quality_classifier import (
    classify,
    sample_labelled_documents,
    train_classifier,
)
from forecast_lake.llm.quality_rules import STATISTICS, apply_quality_rules
from forecast_lake.llm.secret_scan import DETECTORS, scan_secrets
from forecast_lake.llm.sentence_pieces import encode_texts
from forecast_lake.llm.sharding import assign_shards
from forecast_lake.llm.url_filter import filter_urls, is_junk_page

URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def read(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``pages`` or ``benchmark``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality rules."""
    result_cols = (
        "base_failed",
        "kept",
        "depleted",
        "n_lines_removed",
        "n_words_removed",
    )
    return apply_quality_rules(read(spark, data_dir)).select(
        "doc_id", *STATISTICS, *result_cols
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed by the rules, falling back to host reputation."""
    pages = read(spark, data_dir, "pages")
    is_junk = is_junk_page(text_or_empty("html"), text_or_empty("url"))
    return filter_urls(pages, is_junk, URL_RULES).drop("url")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in one of 16 contiguous shards of nearly equal byte size."""
    return assign_shards(read(spark, data_dir), n_shards=16).select(
        "doc_id",
        "size",
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "byte_offset",
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without the boilerplate lines of its source."""
    return drop_boilerplate(read(spark, data_dir)).select(
        "doc_id", "text", "n_lines_dropped"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts by kind and by live or example status."""
    base_kinds = [detector.kind for detector in DETECTORS if detector.certain]

    def filter_spans(field: str, *values: str) -> Column:
        return F.filter("secrets", lambda span: span[field].isin(*values))

    def count_spans_by(field: str, *values: str) -> list[Column]:
        return [
            F.size(filter_spans(field, value)).cast("long").alias(f"n_{value}")
            for value in values
        ]

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    return scan_secrets(read(spark, data_dir)).select(
        "doc_id",
        *count_spans_by("kind", *base_kinds),
        F.sha2(format_spans(filter_spans("kind", *base_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
        *count_spans_by("status", "live", "example"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a trigram model trained on 6/7 of the corpus."""
    docs = read(spark, data_dir)
    held_out = assign_fold("doc_id", 7).eqNullSafe(2)
    model = train_language_model(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    encoded = encode_texts(
        read(spark, data_dir).select("doc_id", "text"), PieceModel.load()
    )
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates using a Jaccard similarity threshold of 0.85 on four-word shingles."""
    groups = group_near_duplicates(
        read(spark, data_dir), SimilarityConfig(words=4, percent=85)
    )
    return groups.select("doc_id", "n_shingles", "component_id", "representative_id")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark items, and summarise the matched items."""
    return find_contamination(
        read(spark, data_dir), read(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "longest_match",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a quality classifier trained on 4/5 of the labels."""
    docs = read(spark, data_dir)
    held_out = assign_fold("doc_id", 5).eqNullSafe(0)
    labels = read(spark, data_dir, "labels").filter(~held_out)
    scored = classify(docs, train_classifier(sample_labelled_documents(docs, labels)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")
