"""Encode texts as n-grams of word codes and assign each n-gram to a model shard.

N-grams are hash-partitioned by first word, which co-locates a context with all its continuations.
A *hot* prefix is too frequent for one shard, so the next word is added to its partition key. There
can only be a few hot prefixes per shard, and their counts are available to every task.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from forecast_lake.llm.ngram_trie import PAD
from forecast_lake.llm.words import (
    extend,
    mix64,
    counts_to_offsets,
    iter_chunk_slices,
    split_words,
)
from forecast_lake.session import register_module_by_value

register_module_by_value(__name__)

START, END, FIRST_WORD = 1, 2, 3
_RARE_WORD_FLAG = np.uint64(2**63)


@dataclass(frozen=True)
class NgramLayout:
    """Size-bounded lookup tables shared by all tasks.

    Words in ``frequent`` are encoded by rank, which compresses well, and all others by hash.
    ``code_counts`` holds the count of each non-hash code. ``hot`` holds the hashes of the hot
    prefixes, ``hot_counts`` their counts, and ``hot_parents`` the index of the prefix that is one
    word shorter, or -1.
    """

    order: int
    n_shards: int
    frequent: pd.Index
    code_counts: np.ndarray
    hot: pd.Index
    hot_counts: np.ndarray
    hot_parents: np.ndarray

    def grams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return one n-gram per token, starting at the preceding token, and the text offsets."""
        codes, lengths = [], []
        for chunk_slice in iter_chunk_slices(texts):
            words = split_words(texts[chunk_slice])
            hashes = words.hashes()
            ranks = self.frequent.get_indexer(hashes)
            codes.append(
                np.where(
                    ranks < 0,
                    hashes | _RARE_WORD_FLAG,
                    (ranks + FIRST_WORD).view(np.uint64),
                )
            )
            lengths.append(np.diff(words.bounds))
        codes = np.concatenate(codes)
        lengths = np.concatenate(lengths)
        bounds = counts_to_offsets(lengths)
        offsets = counts_to_offsets(lengths + 1)

        grams = np.empty((self.order, offsets[-1]), np.uint64)
        grams[0], grams[1] = np.insert(codes, bounds[:-1], START), np.insert(
            codes, bounds[1:], END
        )
        for row in range(2, self.order):
            grams[row, :-1] = grams[row - 1, 1:]
            grams[row, offsets[1:] - 1] = PAD
        return grams, offsets

    def route(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of each n-gram's shortest non-hot prefix, and its hot context ids.

        The id matrix has one row per context length, holding indices into ``hot`` or -1 if not hot.
        """
        hashes = mix64(grams[0])
        columns = np.arange(grams.shape[1])
        hot_ids = np.full(grams[1:].shape, -1, np.int32)
        for level, next_words in enumerate(grams[1:]):
            hot_ids[level, columns] = prefix_ids = self.hot.get_indexer(hashes[columns])
            columns = columns[prefix_ids >= 0]
            hashes[columns] = extend(hashes[columns], next_words[columns])
        return hashes, hot_ids

    def shards(self, grams: np.ndarray) -> np.ndarray:
        """Return the shard id of each n-gram."""
        return (self.route(grams)[0] % np.uint64(self.n_shards)).view(np.int64)
