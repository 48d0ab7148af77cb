"""Small synthetic corpora for testing the text operators."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "Two WORDS",
    "ÉCOLE école     \U0001f600\U0001f600 \x00 \x1f İ",
    "a a a a a a a a a a a a",
    "same\nsame\n same\n\n\nsame",
    "x" * 5000,
]
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "key",
    "count",
    "n",
    "row",
    "line",
    "site",
    "word",
    "words",
    "ids",
    "size",
    "shard",
    "score",
    "label",
    "host",
    "_key",
    "_found",
    "_salt",
    "_parts",
    "_part",
    "_order",
    "_row",
    "_measured",
)


def make_documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a documents DataFrame from tuples of ID, text and optional source."""
    records = [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, DOCUMENT_SCHEMA))


def make_numbered_documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Build a documents DataFrame, using each index in ``texts`` as the document ID."""
    return make_documents(spark, list(enumerate(texts)))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a placeholder column for each name in ``CONFLICTING_COLUMNS``."""
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def collect_sorted_by_id(df: DataFrame) -> list[dict]:
    """Collect all rows sorted by ``doc_id``, nulls last."""
    return df.toArrow().sort_by("doc_id").to_pylist()


def generate_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    """Generate random lowercase words without digits, with a skewed frequency distribution."""
    rng = random.Random(seed)
    word_ids = (int(vocab_size ** rng.random()) for _ in range(n_words))
    return " ".join(map(str, word_ids)).translate(
        str.maketrans("0123456789", "tenariolsu")
    )


def words(text: str | None, lower: bool = False) -> list[str]:
    """Split text on ASCII whitespace, optionally lowercasing ASCII letters."""
    text = (text or "").encode().lower().decode() if lower else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)
