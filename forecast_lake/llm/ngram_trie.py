"""One shard of an n-gram model, stored as an Elias-Fano trie (Pibiri and Venturini, 2017).

Level 0 has a node for each word in the shard's sorted vocabulary, and level ``k`` has one for each
stored n-gram of ``k + 1`` words. Each level consists of flat arrays:

- ``pointers``: the non-decreasing offsets of each node's children in the next level;
- ``words``: each node's last word, offset by the last value of the previous context, so that the
  level forms one increasing sequence and a child can be found by successor search;
- ``probabilities`` and ``backoffs``: quantised to one byte each.

N-grams are passed as matrices with one column per n-gram, padded with ``PAD`` past a text's end.
"""

from collections.abc import Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs

from forecast_lake.llm.elias_fano import EliasFano, encode
from forecast_lake.llm.words import counts_to_offsets
from forecast_lake.session import register_module_by_value
from forecast_lake.sources.files import open_folder, write_file

register_module_by_value(__name__)

PAD = 0

# Quantisation codebook. Resolution is finest near 1, where most backoff weights lie.
_STEPS = 64
CERTAIN, IMPOSSIBLE = 0, 255
CODE_VALUES = np.append(10.0 ** -((np.arange(IMPOSSIBLE) / _STEPS) ** 2), 0.0)

Arrays = Mapping[str, np.ndarray]


def quantise(probabilities: np.ndarray) -> np.ndarray:
    """Return the nearest byte code for each probability."""
    codes = np.rint(
        _STEPS * np.sqrt(-np.log10(np.clip(probabilities, CODE_VALUES[-2], 1)))
    )
    return np.where(probabilities > 0, codes, IMPOSSIBLE).astype(np.uint8)


def build_trie(
    grams: np.ndarray, counts: np.ndarray, context_totals: np.ndarray, discount: float
) -> Arrays:
    """Build the trie arrays from n-grams and their counts. Duplicate n-grams are allowed.

    Smoothing uses absolute discounting: an n-gram gets ``(count - discount) / context count``, and
    the remaining probability mass is the backoff weight for the next shorter context. N-grams
    discounted to zero are pruned. ``context_totals`` holds the global count of each context that
    spans multiple shards, and 0 for contexts held entirely by this shard.
    """
    word_ids, vocabulary = pd.factorize(grams.ravel(), sort=True)
    word_ids = word_ids.reshape(grams.shape)
    vocab_size = len(vocabulary)
    columns = np.arange(grams.shape[1])
    nodes = word_ids[0]
    node_counts = word_counts = np.bincount(nodes, counts, vocab_size)

    levels = []
    for level in range(len(grams) - 1):
        context_counts = np.maximum(node_counts, 1)
        spans_shards = context_totals[level, columns] > 0
        context_counts[nodes[spans_shards]] = context_totals[
            level, columns[spans_shards]
        ]

        has_next_word = grams[level + 1, columns] != PAD
        columns = columns[has_next_word]
        contexts = nodes[has_next_word]
        keys, nodes = np.unique(
            contexts * vocab_size + word_ids[level + 1, columns], return_inverse=True
        )
        parents, words = np.divmod(keys, vocab_size)
        node_counts = np.bincount(nodes, counts[columns], len(keys))
        n_children = np.bincount(parents, minlength=len(context_counts))

        backoffs = np.where(n_children > 0, discount * n_children / context_counts, 1)
        child_mask = node_counts > discount
        probabilities = (node_counts[child_mask] - discount) / context_counts[
            parents[child_mask]
        ]
        levels.append(
            (
                backoffs,
                child_mask,
                parents[child_mask],
                words[child_mask],
                probabilities,
            )
        )

    # Prune the vocabulary to words that start an n-gram or end a stored one.
    node_mask = word_counts > 0
    for _, _, _, words, _ in levels:
        node_mask[words] = True
    new_word_ids = np.cumsum(node_mask) - 1
    cumulative_counts = counts_to_offsets(word_counts[node_mask].astype(np.int64))
    arrays = {"vocabulary": vocabulary[node_mask], "counts": encode(cumulative_counts)}

    for level, (backoffs, child_mask, parents, words, probabilities) in enumerate(
        levels
    ):
        words = new_word_ids[words]
        gaps = np.where(
            np.diff(parents, prepend=-1) > 0, words + 1, np.diff(words, prepend=0)
        )
        arrays |= {
            f"backoffs{level}": quantise(backoffs[node_mask]),
            f"pointers{level}": encode(
                counts_to_offsets(np.bincount(parents, None, len(node_mask))[node_mask])
            ),
            f"words{level + 1}": encode(counts_to_offsets(gaps)),
            f"probabilities{level + 1}": quantise(probabilities),
        }
        node_mask = child_mask
    return arrays


def look_up(
    trie: Arrays, grams: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Look up each n-gram by traversing the trie.

    Returns the count of its first word and, for each of its contexts, the quantised backoff weight
    and next-word probability. An empty mapping is treated as an empty trie.
    """
    counts = np.zeros(grams.shape[1], np.int64)
    backoffs = np.full(grams[1:].shape, CERTAIN, np.uint8)
    probabilities = np.full(grams[1:].shape, IMPOSSIBLE, np.uint8)
    if not trie:
        return counts, backoffs, probabilities

    vocabulary = pd.Index(trie["vocabulary"])
    nodes = vocabulary.get_indexer(grams[0])
    columns = np.flatnonzero(nodes >= 0)
    nodes = nodes[columns]
    inverse, uniques = pd.factorize(nodes, sort=True)
    cumulative_counts = EliasFano(trie["counts"])
    counts[columns] = (cumulative_counts[uniques + 1] - cumulative_counts[uniques])[
        inverse
    ]

    for level in range(len(grams) - 1):
        backoffs[level, columns] = trie[f"backoffs{level}"][nodes]
        words = vocabulary.get_indexer(grams[level + 1, columns])
        in_vocab = words >= 0
        keys, inverse = np.unique(
            nodes[in_vocab] * len(vocabulary) + words[in_vocab], return_inverse=True
        )
        nodes = _find_children(trie, level, *np.divmod(keys, len(vocabulary)))[inverse]
        columns = columns[in_vocab][nodes >= 0]
        nodes = nodes[nodes >= 0]
        probabilities[level, columns] = trie[f"probabilities{level + 1}"][nodes]
    return counts, backoffs, probabilities


def save_arrays(uri: str, name: str, arrays: Arrays) -> None:
    """Atomically write named arrays to a single uncompressed Arrow file."""
    batch = pa.record_batch(
        {
            key: pa.LargeListArray.from_arrays([0, len(a)], a)
            for key, a in arrays.items()
        }
    )
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, batch.schema) as writer:
        writer.write(batch)
    write_file(open_folder(uri), name, sink.getvalue())


def map_arrays(uri: str, name: str) -> Arrays:
    """Load named arrays by memory-mapping a local file or reading from remote storage."""
    root = open_folder(uri)
    is_local = isinstance(root.base_fs, fs.LocalFileSystem)
    with (
        pa.memory_map(root.base_path + name) if is_local else root.open_input_file(name)
    ) as source:
        batch = pa.ipc.open_file(source).get_batch(0)
    return {key: batch[key].values.to_numpy() for key in batch.schema.names}


def _find_children(
    trie: Arrays, level: int, parents: np.ndarray, words: np.ndarray
) -> np.ndarray:
    """Find each parent's child for a word, or -1, by successor search from the context's base."""
    pointers = EliasFano(trie[f"pointers{level}"])
    values = EliasFano(trie[f"words{level + 1}"])
    starts = pointers[parents]
    ends = pointers[parents + 1]
    targets = values[starts] + words + 1
    positions = np.minimum(values.successor(targets), ends)
    return np.where(values[positions] == targets, positions - 1, -1)
