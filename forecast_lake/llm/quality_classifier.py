"""A quality classifier: logistic regression on hashed word n-grams, trained by FTRL-Proximal.

The examples are hash-partitioned into shards of bounded size. Each task trains on its shard with
follow-the-regularised-leader updates (McMahan et al., 2013), and Spark averages the weights. The
model is one array of fixed length, so scoring is a sparse dot product that needs no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecast_lake.llm.expressions import text_or_empty
from forecast_lake.llm.words import (
    Words,
    extend,
    mix64,
    counts_to_offsets,
    offsets_to_group_ids,
    iter_chunk_slices,
    split_words,
)
from forecast_lake.scratch import materialize
from forecast_lake.session import register_module_by_value

register_module_by_value(__name__)

FEATURE_BITS = 20

# Byte lookup for word shapes: letters and digits map to their class, symbols to themselves.
_BYTE_CLASSES = np.arange(256, dtype=np.uint64)
_BYTE_CLASSES[ord("a") : ord("z") + 1] = _BYTE_CLASSES[128:] = ord("a")
_BYTE_CLASSES[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_CLASSES[ord("0") : ord("9") + 1] = ord("0")


@dataclass(frozen=True)
class TrainingConfig:
    """FTRL settings: learning rate ``alpha``, smoothing ``beta``, penalties, epochs, shard size."""

    alpha: float = 1.0
    beta: float = 0.05
    l1: float = 0.01
    l2: float = 0.01
    epochs: int = 3
    shard_bytes: int = 8 * 2**20


@dataclass(frozen=True)
class SparseRows:
    """Feature vectors in CSR format: ``offsets`` delimits each row's ``indices`` and ``values``."""

    offsets: np.ndarray
    indices: np.ndarray
    values: np.ndarray


def sample_labelled_documents(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 50_000,
) -> DataFrame:
    """Hash-sample up to ``max_examples`` labelled ids; return ``doc_id``, ``text`` and ``label``.

    The limit keeps the labels small enough to broadcast, which avoids shuffling the corpus. Null
    labels and null ids are ignored, and an id with conflicting labels is labelled 0.
    """
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col(label_col).isin(0, 1)
    )
    fraction = min(
        1.0, 2 * max_examples / max(valid_labels.select("doc_id").distinct().count(), 1)
    )
    sample_key = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / 2.0**53
    sampled = (
        valid_labels.filter(sample_key < fraction)
        .groupBy("doc_id")
        .agg(F.min(label_col).alias("label"))
    )
    sampled = sampled.orderBy(sample_key, "doc_id").limit(max_examples)
    return docs.select("doc_id", "text").join(F.broadcast(sampled), "doc_id")


def train_classifier(
    examples: DataFrame, config: TrainingConfig = TrainingConfig()
) -> np.ndarray:
    """Train on rows of ``doc_id``, ``text`` and a 0/1 ``label``; return the weights, bias last.

    The id is only used to shard and sort the rows, so the weights do not depend on the input
    partitioning. Duplicate rows count once. With no examples, all weights are 0 and all scores 0.5.
    """
    examples = materialize(
        examples.select("doc_id", text_or_empty().alias("text"), "label")
    )
    n_bytes = examples.agg(F.sum(F.octet_length("text") + 100)).first()[0] or 0
    n_shards = n_bytes // config.shard_bytes + 1

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("draw", "ascending"), ("label", "ascending")])
        weights = _fit_ftrl(shard["text"], shard["label"].to_numpy(), config)
        nonzero = np.flatnonzero(weights)
        return pa.table({"feature": nonzero, "weight": weights[nonzero] / n_shards})

    hashed = examples.select(
        F.xxhash64("text", "doc_id").alias("draw"), "text", "label"
    )
    shards = hashed.withColumn("shard", F.pmod("draw", F.lit(n_shards)))
    shard_weights = (
        shards.repartition(n_shards, "shard")
        .distinct()
        .groupBy("shard")
        .applyInArrow(train_shard, "feature bigint, weight double")
    )
    # Sum as decimals so that the result does not depend on the aggregation order.
    weight_sum = F.sum(F.col("weight").cast("decimal(18, 12)")).cast("double")
    averaged = shard_weights.groupBy("feature").agg(weight_sum).toArrow()
    weights = np.zeros(2**FEATURE_BITS + 1)
    weights[averaged.column(0).to_numpy()] = averaged.column(1).to_numpy()
    return weights


def classify(docs: DataFrame, weights: np.ndarray, threshold: float = 0.3) -> DataFrame:
    """Add ``score``, the probability of label 1, and ``predicted``: 1 if ``score >= threshold``.

    Features come only from the full ``text``. A null or empty text is scored by the bias alone.
    """
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def predict_probability(texts: pa.Array) -> pa.Array:
        margins = np.full(len(texts), broadcast_weights.value[-1])
        for chunk in iter_chunk_slices(texts):
            features = extract_hashed_features(texts[chunk])
            products = broadcast_weights.value[features.indices] * features.values
            margins[chunk] += np.bincount(
                offsets_to_group_ids(features.offsets),
                products,
                len(features.offsets) - 1,
            )
        return pa.array(_sigmoid(margins))

    # Mark the UDF nondeterministic so that a filter on the score does not evaluate it twice.
    scored = docs.withColumn(
        "score", predict_probability.asNondeterministic()(text_or_empty())
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def extract_hashed_features(texts: pa.Array) -> SparseRows:
    """Hash the unigrams and bigrams of each text's words and word shapes into one feature space.

    Values are square roots of relative frequencies, so all vectors have about the same L2 norm.
    """
    words = split_words(texts, lower=False)
    bounds, hashes = words.bounds, words.hashes()
    text_ids = offsets_to_group_ids(bounds)
    same_text = text_ids[1:] == text_ids[:-1]

    flat_indices = []
    for unigrams in (
        hashes,
        _hash_word_shapes(words, (hashes[1:] == hashes[:-1]) & same_text),
    ):
        bigrams = extend(unigrams[:-1], unigrams[1:])[same_text]
        for ngrams, rows in ((unigrams, text_ids), (bigrams, text_ids[1:][same_text])):
            columns = (ngrams >> np.uint64(64 - FEATURE_BITS)).view(np.int64)
            flat_indices.append(rows << FEATURE_BITS | columns)
    flat_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    rows = flat_indices >> FEATURE_BITS
    return SparseRows(
        offsets=counts_to_offsets(np.bincount(rows, minlength=len(texts))),
        indices=(flat_indices & (2**FEATURE_BITS - 1)).astype(np.int32),
        values=np.sqrt(counts / (4 * np.diff(bounds)[rows]), dtype=np.float32),
    )


def _hash_word_shapes(words: Words, is_repeat: np.ndarray) -> np.ndarray:
    """Hash each word's first and last byte class, length, and whether it repeats the prior word."""
    shapes = (
        _BYTE_CLASSES[words.data[words.starts]] << 8
        | _BYTE_CLASSES[words.data[words.ends - 1]]
    )
    shapes = shapes << 8 | np.minimum((words.ends - words.starts) // 3, 7).view(
        np.uint64
    )
    shapes[1:][is_repeat] |= 8
    return mix64(shapes)


def _fit_ftrl(
    texts: pa.Array, labels: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    """Fit weights with FTRL-Proximal, making one pass over the examples per epoch."""
    bias_index = np.int32(2**FEATURE_BITS)
    examples = []
    for chunk in iter_chunk_slices(texts):
        features = extract_hashed_features(texts[chunk])
        for row in map(slice, features.offsets, features.offsets[1:]):
            values = np.append(features.values[row], np.float32(1))
            examples.append((np.append(features.indices[row], bias_index), values))

    def compute_weights(grad_sum: np.ndarray, grad_norm: np.ndarray) -> np.ndarray:
        soft_thresholded = np.sign(grad_sum) * np.maximum(
            np.abs(grad_sum) - config.l1, 0
        )
        return -soft_thresholded / (
            (config.beta + grad_norm) / config.alpha + config.l2
        )

    # Per-feature state: the adjusted gradient sum (z in the paper) and gradient L2 norm (sqrt(n)).
    grad_sums = np.zeros(bias_index + 1)
    grad_norms = np.zeros(bias_index + 1)
    for _ in range(config.epochs):
        for (indices, values), label in zip(examples, labels, strict=True):
            grad_sum, grad_norm = grad_sums[indices], grad_norms[indices]
            weights = compute_weights(grad_sum, grad_norm)
            gradient = (_sigmoid((weights * values).sum()) - label) * values
            grad_norms[indices] = new_norm = np.sqrt(grad_norm**2 + gradient**2)
            grad_sums[indices] = (
                grad_sum + gradient - (new_norm - grad_norm) / config.alpha * weights
            )
    return compute_weights(grad_sums, grad_norms)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margins, -35, 35)))
