"""Exact Jaccard self-join within a single task, using dual traversal of a signature tree."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd

from forecast_lake.llm.words import offsets_to_group_ids
from forecast_lake.session import register_module_by_value

register_module_by_value(__name__)

_BITS_PER_TOKEN = 8
_MAX_LEAF_BITS = 2**25
_PAIR_BATCH_SIZE = 1024
_SHARE_STEPS = 64


@dataclass(frozen=True)
class Level:
    """One tree level. Node ``i`` aggregates nodes ``2i`` and ``2i + 1`` of the level below.

    ``bitmaps`` have a bit set for every shared token in the node's subtree. Tokens may collide on
    a bit, and ``hidden`` is the maximum number of tokens any one set loses to collisions.
    ``smallest`` and ``largest`` are the minimum and maximum set sizes, and ``sharable`` is the
    maximum number of tokens in any one set that also occur in other sets.
    """

    bitmaps: np.ndarray
    hidden: np.ndarray
    sharable: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray

    def parents(self) -> "Level":
        """Build the parent level by merging adjacent pairs of nodes."""
        starts = np.arange(0, len(self.hidden), 2)
        return Level(
            np.bitwise_or.reduceat(self.bitmaps, starts),
            np.maximum.reduceat(self.hidden, starts),
            np.maximum.reduceat(self.sharable, starts),
            np.minimum.reduceat(self.smallest, starts),
            np.maximum.reduceat(self.largest, starts),
        )

    def may_link(self, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
        """Return whether each node pair's upper bound on similarity reaches ``percent``."""
        common_bits = np.bitwise_count(self.bitmaps[a] & self.bitmaps[b]).sum(
            axis=1, dtype=np.int64
        )
        max_overlap = np.minimum(
            common_bits + np.minimum(self.hidden[a], self.hidden[b]),
            np.minimum(self.sharable[a], self.sharable[b]),
        )
        total_size = np.maximum(self.smallest[a], max_overlap) + np.maximum(
            self.smallest[b], max_overlap
        )
        passes_size_filter = 100 * np.minimum(
            self.largest[a], self.largest[b]
        ) >= percent * np.maximum(self.smallest[a], self.smallest[b])
        return passes_size_filter & (
            100 * max_overlap >= percent * (total_size - max_overlap)
        )


def similar_sets(
    tokens: np.ndarray,
    offsets: np.ndarray,
    percent: int,
    groups: np.ndarray | None = None,
) -> Iterator[tuple[int, int, int]]:
    """Yield pairs of sets with a Jaccard similarity of at least ``percent``, with their overlap.

    Set ``i`` is ``tokens[offsets[i]:offsets[i + 1]]`` and must be sorted and non-empty. Without
    ``groups``, all matching pairs are yielded. With ``groups``, only pairs that connect two groups
    are yielded, and each one merges its groups. Node pairs within a single group are then pruned,
    so near-duplicates cost about one comparison each.
    """
    order, leaves = _build_leaves(tokens, offsets)
    levels = [leaves]
    while len(levels[-1].hidden) > 1:
        levels.append(levels[-1].parents())
    labels = np.arange(len(order)) if groups is None else groups[order]
    batch_size = max(
        1, min(_PAIR_BATCH_SIZE, _MAX_LEAF_BITS // (64 * leaves.bitmaps.shape[1]))
    )

    root = np.zeros(1, np.int64)
    stack = [(len(levels) - 1, root, root)]
    if groups is not None:
        # Compare adjacent leaves first to merge most near-duplicates, so their nodes can be pruned.
        left_indices = np.arange(len(order) - 1)
        stack += [
            (0, a, a + 1)
            for a in np.split(left_indices, left_indices[batch_size::batch_size])
        ]
    while stack:
        height, a, b = stack.pop()
        labels_differ = ~_have_same_label(labels, height, a, b)
        a, b = a[labels_differ], b[labels_differ]
        is_candidate = levels[height].may_link(a, b, percent)
        a, b = a[is_candidate], b[is_candidate]
        if height:
            a, b = _expand_child_pairs(a, b, len(levels[height - 1].hidden))
            for start in reversed(range(0, len(a), batch_size)):
                stack.append(
                    (
                        height - 1,
                        a[start : start + batch_size],
                        b[start : start + batch_size],
                    )
                )
            continue
        for x, y in zip(a.tolist(), b.tolist(), strict=True):
            if labels[x] == labels[y]:
                continue
            left, right = (
                tokens[offsets[i] : offsets[i + 1]] for i in (order[x], order[y])
            )
            overlap = np.count_nonzero(
                left.take(left.searchsorted(right), mode="clip") == right
            )
            if 100 * overlap >= percent * (len(left) + len(right) - overlap):
                yield order[x], order[y], overlap
                if groups is not None:
                    labels[labels == labels[y]] = labels[x]


def _build_leaves(tokens: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, Level]:
    """Return a sort order that clusters similar sets, and the leaf signatures in that order."""
    sizes = np.diff(offsets)
    token_ids, _ = pd.factorize(tokens)
    is_shared = np.bincount(token_ids) > 1
    keep_mask = is_shared[token_ids]
    set_ids = offsets_to_group_ids(offsets)[keep_mask]
    token_ids = (np.cumsum(is_shared) - 1)[token_ids[keep_mask]]
    shared_counts = np.bincount(set_ids, minlength=len(sizes))

    target_bits = min(
        is_shared.sum(),
        _BITS_PER_TOKEN * shared_counts.max(),
        _MAX_LEAF_BITS // len(sizes),
    )
    bits = np.zeros((len(sizes), 64 * (target_bits // 64 + 1)), bool)
    bits[set_ids, token_ids % bits.shape[1]] = True
    bitmaps = np.packbits(bits, axis=1).view(np.uint64)
    collisions = shared_counts - np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)

    # Token IDs are assigned in order of first appearance, so similar sets have similar mean IDs.
    mean_ids = np.bincount(set_ids, token_ids, len(sizes)) / np.maximum(
        shared_counts, 1
    )
    # Bitmaps saturate among variants of one text, leaving only ``sharable`` to prune whole nodes.
    # That requires sets with a high share of unique tokens to be adjacent.
    unique_share = (sizes - shared_counts) * _SHARE_STEPS // sizes
    order = np.lexsort((mean_ids, unique_share, np.log2(sizes).astype(int)))
    return order, Level(
        bitmaps[order],
        collisions[order],
        shared_counts[order],
        sizes[order],
        sizes[order],
    )


def _have_same_label(
    labels: np.ndarray, height: int, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Return, for each node pair, whether all sets in both subtrees have the same label."""
    starts = np.arange(0, len(labels), 2**height)
    min_labels = np.minimum.reduceat(labels, starts)
    max_labels = np.maximum.reduceat(labels, starts)
    return np.minimum(min_labels[a], min_labels[b]) == np.maximum(
        max_labels[a], max_labels[b]
    )


def _expand_child_pairs(
    a: np.ndarray, b: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Expand node pairs into unordered pairs of their children on a level of ``count`` nodes."""
    a = (2 * a[:, None] + [0, 0, 1, 1]).ravel()
    b = (2 * b[:, None] + [0, 1, 0, 1]).ravel()
    is_valid = (a <= b) & (b < count)
    return a[is_valid], b[is_valid]
