import numpy as np
from pyspark.sql import functions as F

from forecast_lake.llm import queries
from forecast_lake.llm.quality_classifier import (
    TrainingConfig,
    classify,
    sample_labelled_documents,
    train_classifier,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    make_numbered_documents,
    generate_text,
    with_conflicting_columns,
)


def example(seed):
    """Return a (doc_id, text) row. Both classes use the same words, so only bigrams distinguish them."""
    bigram = " good day " if seed % 2 else " day good "
    return seed, bigram.join(generate_text(seed * 10 + part, 4) for part in range(8))


def make_labelled_documents(spark, seeds):
    return make_documents(spark, list(map(example, seeds))).withColumn(
        "label", F.col("doc_id") % 2
    )


def test_training_learns_word_order_and_is_independent_of_partitioning(spark):
    training_df = make_labelled_documents(spark, range(400))
    config = TrainingConfig(shard_bytes=40_000)
    weights = train_classifier(training_df, config)
    assert np.array_equal(weights, train_classifier(training_df.repartition(7), config))
    rows = classify(
        make_labelled_documents(spark, range(400, 600)), weights, threshold=0.5
    ).collect()
    assert np.mean([row.predicted == row.label for row in rows]) > 0.97


def test_edge_case_scores_depend_only_on_text(spark):
    weights = train_classifier(make_labelled_documents(spark, range(20)))
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 300_000)]
    rows = [
        *enumerate(texts),
        (None, None),
        (20, texts[5], "elsewhere"),
        (20, texts[5]),
    ]
    scored = collect_sorted_by_id(
        classify(with_conflicting_columns(make_documents(spark, rows)), weights)
    )
    assert len(scored) == len(rows)
    assert all(
        0 < row["score"] < 1 and row["predicted"] == (row["score"] >= 0.3)
        for row in scored
    )
    assert len({(row["text"] or "", row["score"]) for row in scored}) == len(texts) - 1


def test_empty_training_set_gives_score_of_one_half(spark):
    weights = train_classifier(make_labelled_documents(spark, []))
    assert (
        classify(make_numbered_documents(spark, ["anything"]), weights).first().score
        == 0.5
    )
    assert classify(make_numbered_documents(spark, []), weights).collect() == []


def test_sampling_limits_size_and_handles_null_duplicate_and_conflicting_labels(spark):
    docs = make_numbered_documents(spark, ["text"] * 200)
    edge_case_labels = [(0, 1), (0, 0), (1, None), (None, 1), (2, 1), (2, 1)]
    sample_df = sample_labelled_documents(
        docs, spark.createDataFrame(edge_case_labels, "doc_id bigint, quality int")
    )
    assert [
        (row["doc_id"], row["label"]) for row in collect_sorted_by_id(sample_df)
    ] == [(0, 0), (2, 1)]
    labels_df = docs.withColumn("quality", F.lit(1))
    assert sample_labelled_documents(docs, labels_df, max_examples=30).count() == 30


def test_classifies_held_out_documents_accurately(spark, corpus_dir):
    labels_df = queries.read(spark, corpus_dir, "labels")
    predictions_df = (
        queries.quality_scores(spark, corpus_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    positive_rates = dict(predictions_df.groupBy("quality").avg("predicted").collect())
    assert positive_rates[1] > 0.97 and positive_rates[0] < 0.2
