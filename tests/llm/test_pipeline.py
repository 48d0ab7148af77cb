"""Tests for the pipeline on a synthetic corpus with cases targeting each stage."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from forecast_lake.llm.piece_model import PieceModel
from forecast_lake.llm.sentence_pieces import decode_ids
from forecast_lake.scratch import materialize
from tests.llm.corpus import (
    collect_sorted_by_id,
    make_documents,
    generate_text,
    with_conflicting_columns,
)

BENCHMARK_ITEM = generate_text(500, 30)
CLEAN_TEXTS = {n: generate_text(n, 120) for n in range(60)}
JUNK_TEXTS = {n: generate_text(n, 120).replace(" ", "### ") for n in range(60, 90)}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    texts = {
        n: f"home about contact\n{text}" if n < 10 else text
        for n, text in CLEAN_TEXTS.items()
    }
    stage_cases = {
        100: "home about contact",
        101: CLEAN_TEXTS[3],
        102: f"{CLEAN_TEXTS[20]} and more",
        103: f"{generate_text(103, 100)} {BENCHMARK_ITEM}",
        104: BENCHMARK_ITEM,
    }
    rows = [
        *(texts | JUNK_TEXTS | stage_cases).items(),
        (None, generate_text(105, 100)),
        (101, CLEAN_TEXTS[3]),
    ]
    labels = [(n, int(n not in JUNK_TEXTS)) for n in (*range(0, 90, 2), 100)]
    tables = {
        "documents": make_documents(spark, rows).withColumn(
            "n_chars", F.length("text").cast("long")
        ),
        "labels": spark.createDataFrame(labels, "doc_id bigint, quality int"),
        "benchmark": spark.createDataFrame(
            [(0, BENCHMARK_ITEM)], "item_id bigint, text string"
        ),
    }
    path = tmp_path_factory.mktemp("corpus")
    for name, df in tables.items():
        df.write.parquet(str(path / f"{name}.parquet"))
    return str(path)


def test_each_stage_drops_only_expected_documents(spark, folder):
    docs = with_conflicting_columns(spark.read.parquet(f"{folder}/documents.parquet"))
    input_dtypes, dropped_ids = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        input_ids = {row["doc_id"] for row in collect_sorted_by_id(docs)}
        docs = materialize(stage(spark, docs, folder))
        dropped_ids[name] = input_ids - {
            row["doc_id"] for row in collect_sorted_by_id(docs)
        }

    assert list(dropped_ids.values()) == [
        set(JUNK_TEXTS),
        {100},
        {101, 102},
        {104},
        set(),
    ]
    rows = collect_sorted_by_id(decode_ids(docs, PieceModel.load()))
    expected = CLEAN_TEXTS | {
        103: f"{generate_text(103, 100)} ",
        None: generate_text(105, 100),
    }
    assert [(row["doc_id"], row["text"]) for row in rows] == list(expected.items())
    assert all(
        row["n_chars"] == len(row["text"]) and row["score"] == "extra" for row in rows
    )


def test_empty_corpus_returns_no_rows(spark, folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        empty_df = spark.read.parquet(f"{folder}/{name}.parquet").limit(0)
        empty_df.write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
