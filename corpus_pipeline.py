"""Corpus pipeline: filter, clean, deduplicate, decontaminate and tokenize raw documents.

Each stage takes the session, the previous stage's output, and the data directory, which also
contains ``labels`` and ``benchmark``. All stages but the last preserve their input columns. See
each stage's operator for how it handles null or empty texts, null ids and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecast_lake.llm.decontamination import decontaminate
from forecast_lake.llm.expressions import trimmed
from forecast_lake.llm.jaccard_join import drop_near_duplicates
from forecast_lake.llm.line_dedup import drop_boilerplate
from forecast_lake.llm.piece_model import PieceModel
from forecast_lake.llm.quality_classifier import (
    classify,
    sample_labelled_documents,
    train_classifier,
)
from forecast_lake.llm.queries import read
from forecast_lake.llm.sentence_pieces import encode_texts
from forecast_lake.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled data in ``sf_dir``."""
    examples = sample_labelled_documents(
        read(spark, sf_dir), read(spark, sf_dir, "labels")
    )
    scored = classify(_wrap_rows(docs), train_classifier(examples))
    return scored.filter(F.col("predicted") == 1).select("row.*")


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines and drop documents that were only boilerplate."""
    cleaned = drop_boilerplate(_wrap_rows(docs, "doc_id", "source"))
    filtered = cleaned.filter(
        (F.col("n_lines_dropped") == 0) | (trimmed(F.col("text")) != "")
    )
    rows = filtered.select(F.col("row").withField("text", F.col("text")).alias("row"))
    return _refresh_char_counts(rows.select("row.*"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (Jaccard 0.8 on five-word shingles), keeping each group's lowest id."""
    return drop_near_duplicates(docs)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages and drop documents that mostly consist of them."""
    return _refresh_char_counts(decontaminate(docs, read(spark, sf_dir, "benchmark")))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids and check that they decode to the original text."""
    encoded = encode_texts(docs, PieceModel.load())
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_boilerplate),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", remove_benchmark_passages),
    ("sentence_pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each stage's output as Parquet."""
    docs = read(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _wrap_rows(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select an operator's inputs, nesting the full row in ``row`` so it is not overwritten."""
    return docs.select("text", *input_cols, F.struct("*").alias("row"))


def _refresh_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from the current text, if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")
    )
