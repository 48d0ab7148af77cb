"""Word shingle sets and the prefixes used to find similar sets by prefix filtering."""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecast_lake.llm.joins import most_frequent
from forecast_lake.llm.words import (
    extend,
    mix64,
    counts_to_offsets,
    get_positions_in_group,
    split_words,
    chunk_text_batches,
)
from forecast_lake.scratch import materialize
from forecast_lake.session import register_module_by_value

register_module_by_value(__name__)

_MAX_COMMON_SHINGLES = 2**19
_COUNTING_BYTES = 4 * 2**20
_MIN_COMMON_FREQUENCY = 4
_BUCKET_BITS = 16
_NUM_FREQUENCY_TIERS = 64


def build_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes and the per-text offsets.

    A text with fewer than ``shingle_size`` words has one shingle; a text with no words has none.
    """
    words = split_words(texts)
    return _deduplicate_shingles(
        *_combine_shingle_values(words.hashes(), words.bounds, shingle_size, extend)
    )


def build_set_profiles(
    texts: DataFrame, shingle_size: int, threshold_pct: int
) -> DataFrame:
    """Compute each text's shingle set ``size``, ``fingerprint``, ``prefix`` and ``spare``.

    ``texts`` must have ``key`` and ``text`` columns. Shingles are ordered globally, with frequent
    ones last. Two sets with a Jaccard similarity of at least ``threshold_pct`` percent must share
    one of their first ``size - ceil(threshold_pct * size / 100) + 1`` shingles. The prefix is
    slightly longer than that, so such sets share more than ``spare`` prefix tokens.

    Shingles of rare words sort first. Shingles of common words recur by chance, so including them
    in a prefix would produce more and more false-positive candidates as the corpus grows.
    """
    broadcast_tiers = texts.sparkSession.sparkContext.broadcast(
        _estimate_frequency_tiers(texts, shingle_size)
    )

    def min_overlap(sizes: np.ndarray) -> np.ndarray:
        return -(-sizes * threshold_pct // 100)

    def extra_prefix_length(sizes: np.ndarray) -> np.ndarray:
        return np.minimum(2 + sizes // 32, min_overlap(sizes) - 1)

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common_shingles, common_tiers, word_tiers = broadcast_tiers.value
        for chunk in chunk_text_batches(batches):
            words = split_words(chunk["text"])
            hashes, bounds = words.hashes(), words.bounds
            tier_sums, _ = _combine_shingle_values(
                word_tiers[_get_bucket_ids(hashes)], bounds, shingle_size, np.add
            )
            shingles, offsets, tier_sums = _deduplicate_shingles(
                *_combine_shingle_values(hashes, bounds, shingle_size, extend),
                tier_sums,
            )
            sizes = np.diff(offsets)
            hash_sums = [
                _sum_by_group(values, offsets) for values in (shingles, mix64(shingles))
            ]

            tiers = common_tiers[common_shingles.get_indexer(shingles)]
            tokens = (shingles >> np.uint64(8)).view(np.int64)
            tokens |= (
                np.where(
                    tiers > 0, _NUM_FREQUENCY_TIERS + tiers, tier_sums // shingle_size
                )
                << 56
            )
            _sort_within_groups(tokens, offsets)
            prefix_lengths = sizes - min_overlap(sizes) + 1 + extra_prefix_length(sizes)
            prefixes = tokens[
                np.repeat(offsets[:-1], prefix_lengths)
                + get_positions_in_group(prefix_lengths)
            ]
            yield pa.record_batch(
                {
                    "key": chunk["key"],
                    "size": sizes,
                    "fingerprint": pa.StructArray.from_arrays(
                        hash_sums, ["high", "low"]
                    ),
                    "prefix": pa.ListArray.from_arrays(
                        counts_to_offsets(prefix_lengths), prefixes
                    ),
                    "spare": extra_prefix_length(min_overlap(sizes)),
                }
            )

    return texts.mapInArrow(
        profile_batches,
        f"key {dict(texts.dtypes)['key']}, size bigint,"
        " fingerprint struct<high: bigint, low: bigint>, prefix array<bigint>, spare bigint",
    )


def _estimate_frequency_tiers(
    texts: DataFrame, shingle_size: int
) -> tuple[pd.Index, np.ndarray, np.ndarray]:
    """Return the common shingles, their frequency tiers, and the tiers of word hash buckets.

    A tier is the log2 of a count. Common shingles, such as boilerplate and stock phrases, are those
    that recur within a chunk of documents. A trailing tier of 0 is the default for all other
    shingles. Both lookup tables are bounded in size and only determine shingle order, so they
    affect the number of candidate pairs but never which matches are found.
    """

    def make_count_batch(
        is_word: bool, items: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "is_word": np.full(len(items), is_word),
                "item": items.view(np.int64),
                "n": counts,
            }
        )

    def count_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        bucket_counts = np.zeros(2**_BUCKET_BITS, np.int64)
        for chunk in chunk_text_batches(batches, _COUNTING_BYTES):
            shingle_sets = []
            for subchunk in chunk_text_batches([chunk]):
                words = split_words(subchunk["text"])
                hashes = words.hashes()
                bucket_counts += np.bincount(
                    _get_bucket_ids(hashes), minlength=len(bucket_counts)
                )
                shingle_sets.append(
                    _deduplicate_shingles(
                        *_combine_shingle_values(
                            hashes, words.bounds, shingle_size, extend
                        )
                    )[0]
                )
            shingles, counts = np.unique(
                np.concatenate(shingle_sets), return_counts=True
            )
            is_common = counts >= _MIN_COMMON_FREQUENCY
            yield make_count_batch(False, shingles[is_common], counts[is_common])
        yield make_count_batch(
            True, np.flatnonzero(bucket_counts), bucket_counts[bucket_counts > 0]
        )

    counts = texts.select("text").mapInArrow(
        count_frequencies, "is_word boolean, item bigint, n bigint"
    )
    totals = materialize(
        counts.groupBy("is_word", "item").agg(F.sum("n").alias("count"))
    )
    common_shingles = most_frequent(
        totals.where(~F.col("is_word")), _MAX_COMMON_SHINGLES
    ).toArrow()
    common_tiers = np.log2(common_shingles["count"].to_numpy()).astype(np.int64)
    buckets = totals.where("is_word").toArrow()
    word_tiers = np.zeros(2**_BUCKET_BITS, np.int32)
    word_tiers[buckets["item"].to_numpy()] = np.log2(buckets["count"].to_numpy())
    return (
        pd.Index(common_shingles["item"].to_numpy().view(np.uint64)),
        np.append(common_tiers, 0),
        word_tiers,
    )


def _get_bucket_ids(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _BUCKET_BITS)).view(np.int64)


def _combine_shingle_values(
    values: np.ndarray, bounds: np.ndarray, shingle_size: int, combine: Callable
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the per-word ``values`` of each shingle; return the results and per-text offsets."""
    word_counts = np.diff(bounds)
    counts = np.maximum(word_counts - shingle_size + 1, np.minimum(word_counts, 1))

    # Zero-pad each text so that a short text still produces one full shingle.
    padded = np.insert(values, np.repeat(bounds[1:], shingle_size - 1), 0)
    shingles = padded
    for shift in range(1, shingle_size):
        shingles = combine(shingles[:-1], padded[shift:])
    starts = bounds[:-1] + np.arange(len(counts)) * (shingle_size - 1)
    return shingles[
        np.repeat(starts, counts) + get_positions_in_group(counts)
    ], counts_to_offsets(counts)


def _deduplicate_shingles(
    shingles: np.ndarray, offsets: np.ndarray, *aligned_arrays: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each text's sorted, distinct shingles, their offsets, and the aligned values."""
    _sort_within_groups(shingles, offsets, *aligned_arrays)
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    keep_mask = is_first[:-1]
    duplicate_indices = np.flatnonzero(~is_first)
    offsets = offsets - np.searchsorted(duplicate_indices, offsets)
    return (
        shingles[keep_mask],
        offsets,
        *(values[keep_mask] for values in aligned_arrays),
    )


def _sort_within_groups(
    values: np.ndarray, offsets: np.ndarray, *aligned_arrays: np.ndarray
) -> None:
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        for array in aligned_arrays:
            array[start:end] = array[start:end][values[start:end].argsort()]
        values[start:end].sort()


def _sum_by_group(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each group's values, wrapping on 64-bit overflow."""
    return np.diff(counts_to_offsets(values.view(np.int64))[offsets])
