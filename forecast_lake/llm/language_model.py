"""Distributed training and scoring for a corpus-scale n-gram language model.

The model grows with the corpus, so it is never broadcast. It is stored as a folder of Elias-Fano
tries, one per size-bounded shard (see ``ngram_layout`` and ``ngram_trie``). Scoring shuffles the
n-grams of each block of documents by shard, looks them up in the shard's memory-mapped file, and
regroups the results by block. The texts themselves are not shuffled.

Texts are tokenized on ASCII whitespace, A-Z is lowercased, and an end token is appended. Words are
identified by 64-bit hashes. Smoothing uses interpolated absolute discounting, down to add-one
unigrams in which all out-of-vocabulary words share a single entry.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecast_lake.llm.expressions import text_or_empty
from forecast_lake.llm.joins import most_frequent, shuffle_partitions
from forecast_lake.llm.ngram_layout import END, NgramLayout
from forecast_lake.llm.ngram_trie import (
    CODE_VALUES,
    build_trie,
    look_up,
    map_arrays,
    quantise,
    save_arrays,
)
from forecast_lake.llm.packets import partition_columns, pack, unpack, unpack_all
from forecast_lake.llm.stored import materialize_with_cleanup
from forecast_lake.llm.words import (
    extend,
    mix64,
    counts_to_offsets,
    split_words,
    chunk_text_batches,
)
from forecast_lake.scratch import create_scratch_folder
from forecast_lake.session import register_module_by_value
from forecast_lake.sources import folders
from forecast_lake.sources.files import chunk_by_size

register_module_by_value(__name__)

_BLOCK_BYTES = 4 * 2**20
_GRAMS_PER_RESPONSE_BATCH = 2**19
_HOT_PER_SHARD = 4
_SMALL_PACKET = 64
_ROOT_FILE = "root.arrow"
_NO_SHARD = -1

_REQUEST_SCHEMA = (
    "block bigint, shard bigint, salt bigint, n_grams bigint, packet binary"
)
_RESPONSE_SCHEMA = "block bigint, shard bigint, packet binary"
_SCORE_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: the location of its shards and their size-bounded metadata tables.

    ``filled`` flags the shards that have a file. ``hot_followers`` holds the number of distinct
    words that follow each hot prefix, across all shards.
    """

    uri: str
    layout: NgramLayout
    discount: float
    n_tokens: int
    n_types: int
    filled: np.ndarray
    hot_followers: np.ndarray

    def save(self) -> None:
        """Write the metadata next to the shards so the model can be loaded from its folder."""
        fields = vars(self.layout) | vars(self)
        del fields["uri"], fields["layout"]
        save_arrays(
            self.uri, _ROOT_FILE, {key: np.atleast_1d(v) for key, v in fields.items()}
        )


def load_language_model(spark: SparkSession, folder: str) -> LanguageModel:
    """Load the model that ``train_language_model`` saved to ``folder``."""
    uri = folders.to_uri(spark, folder)
    metadata = map_arrays(uri, _ROOT_FILE)
    layout = NgramLayout(
        metadata["order"].item(),
        metadata["n_shards"].item(),
        pd.Index(metadata["frequent"]),
        metadata["code_counts"],
        pd.Index(metadata["hot"]),
        metadata["hot_counts"],
        metadata["hot_parents"],
    )
    scalars = [metadata[key].item() for key in ("discount", "n_tokens", "n_types")]
    return LanguageModel(
        uri, layout, *scalars, metadata["filled"], metadata["hot_followers"]
    )


def train_language_model(
    docs: DataFrame,
    folder: str | None = None,
    *,
    order: int = 3,
    discount: float = 0.75,
    shard_tokens: int = 2**20,
    coded_words: int = 2**20,
) -> LanguageModel:
    """Count all n-grams in ``text`` and save the model to ``folder`` or a scratch folder.

    With a ``discount`` below 1, such as the conventional default, every observed n-gram is stored.
    At exactly 1, an n-gram seen once scores like an unseen one. ``shard_tokens`` bounds task memory
    and ``coded_words`` bounds the broadcast size; neither affects scores. Null texts are treated as
    empty, and rows are not deduplicated. A model trained on no rows assigns every token a
    probability of 1.
    """
    if order < 2 or not 0 < discount <= 1:
        raise ValueError("order must be at least 2, and discount above 0 and at most 1")
    spark = docs.sparkSession
    uri = folders.to_uri(
        spark, folder or create_scratch_folder(spark, "language-model")
    )
    texts = docs.select(text_or_empty().alias("text"))

    word_counts = _count_words(texts)
    n_docs = docs.count()
    n_words, n_types = word_counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
    ).first()
    n_tokens = n_words + n_docs
    n_shards = max(
        n_tokens // shard_tokens + 1, min(shuffle_partitions(spark), n_tokens // 2**14)
    )
    layout = _build_layout(
        texts,
        most_frequent(word_counts, coded_words),
        order,
        n_shards,
        n_docs,
        n_tokens,
    )
    layout_bc = spark.sparkContext.broadcast(vars(layout))
    routing = replace(
        layout, frequent=layout.frequent[:0], code_counts=layout.code_counts[:0]
    )

    def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        layout = NgramLayout(**layout_bc.value)
        for block in chunk_text_batches(batches, _BLOCK_BYTES):
            gram_counts = _count_distinct_grams(layout.grams(block["text"])[0])
            by_shard = partition_columns(gram_counts, layout.shards(gram_counts[:-1]))
            yield pa.RecordBatch.from_pylist(
                [{"shard": s, "grams": pack(m)} for s, m in by_shard]
            )

    def build_shard(packets: pa.Table) -> pa.Table:
        shard = packets["shard"][0].as_py()
        gram_counts = unpack_all(packets["grams"].to_pylist())
        grams = gram_counts[:-1]
        hot_ids = routing.route(gram_counts[:-1])[1]
        totals = np.append(routing.hot_counts, 0)[hot_ids]
        save_arrays(
            uri, f"{shard}.trie", build_trie(grams, gram_counts[-1], totals, discount)
        )
        prefixes, followers = _count_cold_followers(grams, hot_ids)
        return pa.table(
            {"shard": [shard], "prefixes": [prefixes], "followers": [followers]}
        )

    shard_stats = materialize_with_cleanup(
        texts.mapInArrow(count_grams, "shard bigint, grams binary")
        .withColumn("shard", F.col("shard").cast("int"))
        .repartitionById(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(
            build_shard, "shard bigint, prefixes array<bigint>, followers array<bigint>"
        )
    )
    by_prefix = shard_stats.select(
        F.inline(F.arrays_zip("prefixes", "followers"))
    ).groupBy("prefixes")
    prefixes, followers = (
        column.to_numpy() for column in by_prefix.sum("followers").toArrow().columns
    )
    hot_followers = np.bincount(layout.hot_parents + 1, minlength=len(layout.hot) + 1)[
        1:
    ]
    hot_followers[prefixes] += followers
    filled = np.bincount(
        shard_stats.select("shard").toArrow()["shard"].to_numpy(), minlength=n_shards
    )
    model = LanguageModel(
        uri, layout, discount, n_tokens, n_types + (n_docs > 0), filled, hot_followers
    )
    model.save()
    return model


def score_texts(docs: DataFrame, model: LanguageModel, waves: int = 2) -> DataFrame:
    """Return each row's integer ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    ``score`` is the log10 probability of the whole text, ``base_score`` is its unigram-only log10
    probability, and ``n_known`` counts the tokens seen in training. A null or empty text contains
    only the end token. Rows with null or duplicate ids are scored normally.

    N-grams and their lookup results take about three times the space of the stored texts. Rows are
    therefore hash-partitioned into ``waves``, each of which is materialized and frees its shuffle
    files before the next starts. Each extra wave reduces peak disk usage at the cost of another
    scan; scores are unaffected.
    """
    if waves < 1:
        raise ValueError("waves must be at least 1")
    layout_bc = docs.sparkSession.sparkContext.broadcast(vars(model.layout))
    base_model = replace(model, layout=None)
    n_shards = model.layout.n_shards

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        layout = NgramLayout(**layout_bc.value)
        return (
            _build_lookup_requests(block, layout)
            for block in chunk_text_batches(batches, _BLOCK_BYTES)
        )

    def serve_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _serve_lookup_requests(
            batches, replace(base_model, layout=NgramLayout(**layout_bc.value))
        )

    def combine_responses(packets: pa.Table) -> pa.Table:
        return _score_block(
            packets, replace(base_model, layout=NgramLayout(**layout_bc.value))
        )

    def score_wave(wave_df: DataFrame) -> DataFrame:
        partition_id = F.pmod(F.col("shard") + F.col("salt"), n_shards).cast("int")
        # Sort so that a retried task splits its rows into the same blocks.
        return materialize_with_cleanup(
            wave_df.sortWithinPartitions("doc_id", "text")
            .mapInArrow(build_requests, _REQUEST_SCHEMA)
            .repartitionById(n_shards, partition_id)
            .sortWithinPartitions("shard")
            .mapInArrow(serve_requests, _RESPONSE_SCHEMA)
            .groupBy("block")
            .applyInArrow(combine_responses, _SCORE_SCHEMA)
        )

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    wave_id = F.pmod(F.xxhash64("doc_id", "text"), waves)
    return reduce(
        DataFrame.union, (score_wave(texts.where(wave_id == i)) for i in range(waves))
    )


def _count_words(texts: DataFrame) -> DataFrame:
    def hash_words(block: pa.RecordBatch) -> np.ndarray:
        return np.concatenate(
            [
                split_words(chunk["text"]).hashes()
                for chunk in chunk_text_batches([block])
            ]
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in chunk_text_batches(batches, 4 * _BLOCK_BYTES):
            hashes, counts = np.unique(hash_words(block), return_counts=True)
            yield pa.record_batch({"hash": hashes.view(np.int64), "count": counts})

    partial_counts = texts.mapInArrow(count_partition, "hash bigint, count bigint")
    return materialize_with_cleanup(
        partial_counts.groupBy("hash").agg(F.sum("count").alias("count"))
    )


def _build_layout(
    texts: DataFrame,
    top_words: DataFrame,
    order: int,
    n_shards: int,
    n_docs: int,
    n_tokens: int,
) -> NgramLayout:
    """Assign codes to the frequent words, then find the hot prefixes one length at a time."""
    ranked = top_words.toArrow().sort_by(
        [("count", "descending"), ("hash", "ascending")]
    )
    code_counts = np.concatenate([[0, n_docs, n_docs], ranked["count"].to_numpy()])
    hot_threshold = n_tokens // (_HOT_PER_SHARD * n_shards)
    hot_codes = np.setdiff1d(np.flatnonzero(code_counts > hot_threshold), [END])
    layout = NgramLayout(
        order=order,
        n_shards=n_shards,
        frequent=pd.Index(ranked["hash"].to_numpy().view(np.uint64)),
        code_counts=code_counts,
        hot=pd.Index(mix64(hot_codes.view(np.uint64))),
        hot_counts=code_counts[hot_codes],
        hot_parents=np.full(len(hot_codes), -1),
    )
    for length in range(2, order):
        hot_prefixes = (
            _count_extended_prefixes(texts, layout, length)
            .where(F.col("count") > hot_threshold)
            .toArrow()
        )
        hashes, parents, counts = (column.to_numpy() for column in hot_prefixes.columns)
        layout = replace(
            layout,
            hot=pd.Index(np.concatenate([layout.hot, hashes.view(np.uint64)])),
            hot_counts=np.concatenate([layout.hot_counts, counts]),
            hot_parents=np.concatenate([layout.hot_parents, parents]),
        )
    return layout


def _count_extended_prefixes(
    texts: DataFrame, layout: NgramLayout, length: int
) -> DataFrame:
    """Count the contexts of ``length`` words that extend a hot prefix with a hot word."""
    layout_bc = texts.sparkSession.sparkContext.broadcast(vars(layout))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        layout = NgramLayout(**layout_bc.value)
        for block in chunk_text_batches(batches, _BLOCK_BYTES):
            grams = layout.grams(block["text"])[0][:length]
            hashes, hot_ids = layout.route(
                grams[:, layout.hot.get_indexer(mix64(grams[-1])) >= 0]
            )
            hashes = hashes[hot_ids[-1] >= 0]
            parents = hot_ids[-1, hot_ids[-1] >= 0]
            hashes, first_indices, counts = np.unique(
                hashes, return_index=True, return_counts=True
            )
            yield pa.record_batch(
                {
                    "hash": hashes.view(np.int64),
                    "parent": parents[first_indices],
                    "count": counts,
                }
            )

    partial_counts = texts.mapInArrow(
        count_partition, "hash bigint, parent int, count bigint"
    )
    return partial_counts.groupBy("hash", "parent").agg(F.sum("count").alias("count"))


def _count_distinct_grams(grams: np.ndarray) -> np.ndarray:
    """Return the distinct n-grams with an extra row of counts, sorted to improve compression."""
    gram_ids, _ = pd.factorize(reduce(extend, grams[1:], mix64(grams[0])))
    counts = np.bincount(gram_ids)
    unique_indices = np.empty(len(counts), np.int64)
    unique_indices[gram_ids] = np.arange(len(gram_ids))
    order = np.argsort(
        (grams[0, unique_indices] << np.uint64(32)) + grams[1, unique_indices]
    )
    return np.vstack(
        [grams.take(unique_indices[order], axis=1), counts[order].view(np.uint64)]
    )


def _count_cold_followers(
    grams: np.ndarray, hot_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's hot prefixes and their counts of distinct followers exclusive to it.

    A follower that forms a longer hot prefix spans many shards, so it is counted from the layout.
    """
    prefixes = []
    for level, (prefix_ids, next_words) in enumerate(
        zip(hot_ids, grams[1:], strict=True)
    ):
        is_last_hot = (prefix_ids >= 0) & (hot_ids[level + 1 : level + 2] < 0).all(
            axis=0
        )
        pairs = pd.DataFrame(
            {"prefix": prefix_ids[is_last_hot], "word": next_words[is_last_hot]}
        )
        prefixes.append(pairs.drop_duplicates()["prefix"].to_numpy(np.int64))
    return np.unique(np.concatenate(prefixes), return_counts=True)


def _build_lookup_requests(
    block: pa.RecordBatch, layout: NgramLayout
) -> pa.RecordBatch:
    """Pack a block's n-grams and positions by shard, plus one packet of document metadata.

    N-grams are grouped by first word so that both requests and responses compress better.
    Positions are delta-encoded modulo the block's token count. A skewed shard that receives N
    times its expected share of a block is salted N ways.
    """
    grams, offsets = layout.grams(block["text"])
    ids = block["doc_id"]
    has_id = ids.is_valid().to_numpy(zero_copy_only=False)
    metadata = np.vstack([ids.fill_null(0).to_numpy(), has_id, np.diff(offsets)]).view(
        np.uint64
    )
    content = np.concatenate([metadata.ravel(), grams[1]])
    block_id = int(
        extend(np.arange(len(content), dtype=np.uint64), content).sum() >> np.uint64(1)
    )

    grams_per_shard = max(offsets[-1] // layout.n_shards, _SMALL_PACKET)
    rows = [(block_id, _NO_SHARD, block_id, len(ids), pack(metadata))]
    positions = np.arange(offsets[-1], dtype=np.uint64)
    for shard, request in partition_columns(
        np.vstack([positions, grams]), layout.shards(grams)
    ):
        request = request.take(
            np.argsort((request[1] << np.uint64(32)) + request[0]), axis=1
        )
        request[0, 1:] = np.diff(request[0].view(np.int64)) % len(positions)
        salt = block_id % max(request.shape[1] // int(grams_per_shard), 1)
        rows.append((block_id, shard, salt, request.shape[1], pack(request)))
    columns = [pa.array(column) for column in zip(*rows, strict=True)]
    return pa.record_batch(columns, ["block", "shard", "salt", "n_grams", "packet"])


def _serve_lookup_requests(
    batches: Iterator[pa.RecordBatch], model: LanguageModel
) -> Iterator[pa.RecordBatch]:
    """Replace each request packet with its lookup results. Expects rows sorted by shard."""
    rows = (row for batch in batches for row in batch.drop_columns("salt").to_pylist())
    for shard, shard_rows in groupby(rows, lambda row: row["shard"]):
        has_file = shard != _NO_SHARD and model.filled[shard]
        trie = map_arrays(model.uri, f"{shard}.trie") if has_file else {}
        for _, chunk in chunk_by_size(
            shard_rows, lambda row: row["n_grams"], _GRAMS_PER_RESPONSE_BATCH
        ):
            if shard != _NO_SHARD:
                requests = unpack_all(row["packet"] for row in chunk)
                responses = np.vstack(
                    [requests[0], *_look_up_grams(trie, requests[1:], model)]
                )
                offsets = counts_to_offsets([row["n_grams"] for row in chunk])[1:-1]
                for row, response in zip(
                    chunk, np.split(responses, offsets, axis=1), strict=True
                ):
                    row["packet"] = pack(response)
            yield pa.RecordBatch.from_pylist(chunk).drop_columns("n_grams")


def _look_up_grams(
    trie: dict, grams: np.ndarray, model: LanguageModel
) -> list[np.ndarray]:
    """Look up each n-gram in its shard's trie, or in the layout for hot contexts.

    The first row describes the first word: its code if it is frequent (every task has those
    counts), otherwise its count offset by the number of codes. Backoffs and probabilities follow.
    """
    layout = model.layout
    counts, backoffs, probabilities = look_up(trie, grams)
    hot_backoffs = quantise(model.discount * model.hot_followers / layout.hot_counts)
    context_counts = np.append(layout.hot_counts, 1)[layout.hot_parents]
    hot_probabilities = quantise((layout.hot_counts - model.discount) / context_counts)
    for level, hot_ids in enumerate(layout.route(grams)[1]):
        columns = np.flatnonzero(hot_ids >= 0)
        backoffs[level, columns] = hot_backoffs[hot_ids[columns]]
        if level:
            probabilities[level - 1, columns] = hot_probabilities[hot_ids[columns]]
    n_codes = len(layout.code_counts)
    words = np.where(grams[0] < n_codes, grams[0], (n_codes + counts).view(np.uint64))
    return [words, backoffs, probabilities]


def _score_block(packets: pa.Table, model: LanguageModel) -> pa.Table:
    """Restore a block's token order, interpolate, and sum the log probabilities per document."""
    rows = packets.to_pylist()
    metadata_packets = [row["packet"] for row in rows if row["shard"] == _NO_SHARD]
    ids, has_id, lengths = unpack(metadata_packets[0]).view(np.int64)
    n_contexts = model.layout.order - 1
    code_counts = model.layout.code_counts
    words = np.zeros(lengths.sum(), np.int64)
    codes = np.zeros((2 * n_contexts, len(words)), np.uint8)
    for response in map(
        unpack, {row["packet"] for row in rows if row["shard"] != _NO_SHARD}
    ):
        positions = np.cumsum(response[0]).view(np.int64) % len(words)
        words[positions], codes[:, positions] = response[1], response[2:]

    # Each token is the first word of the next n-gram; END has the same count as the next START.
    words = np.roll(words, -1)
    rare_counts = words - len(code_counts)
    counts = np.where(
        rare_counts < 0, code_counts.take(words, mode="clip"), rare_counts
    )
    probability = unigram = (counts + 1) / (model.n_tokens + model.n_types + 1)
    for level in range(n_contexts):
        backoff, discounted = CODE_VALUES[
            np.roll(codes[level::n_contexts], level, axis=1)
        ]
        probability = discounted + backoff * probability

    starts = counts_to_offsets(lengths)[:-1]
    scores = pa.table(
        {
            "doc_id": pa.array(ids, mask=has_id == 0),
            "n_tokens": lengths,
            "n_known": np.add.reduceat(counts > 0, starts, dtype=np.int64),
            "base_score": np.add.reduceat(np.log10(unigram), starts),
            "score": np.add.reduceat(np.log10(np.minimum(probability, 1)), starts),
        }
    )
    # Blocks with identical rows share a block id, so emit the scores once per copy.
    return pa.concat_tables([scores] * len(metadata_packets))
