"""Elias-Fano encoding of non-decreasing integers, with vectorized lookups on the encoded data."""

from functools import cached_property

import numpy as np

from forecast_lake.llm.words import counts_to_offsets
from forecast_lake.session import register_module_by_value

register_module_by_value(__name__)

# Lookup table of set-bit positions for each byte value, least significant first.
_BYTE_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_SET_BITS = np.argsort(1 - _BYTE_BITS, axis=1, kind="stable").astype(np.uint8).ravel()
_HEADER_BYTES = 24


def encode(values: np.ndarray) -> np.ndarray:
    """Encode a sequence as bytes, using about ``2 + log2(last value / length)`` bits per value.

    Each value's low bits are stored verbatim. The high bits are unary-coded: a 0 starts each
    bucket of equal high bits, followed by a 1 for each value in the bucket.
    """
    count = len(values)
    max_value = int(values[-1]) if len(values) else 0
    width = min(max((max_value // max(count, 1)).bit_length() - 1, 0), 56)
    n_buckets = (max_value >> width) + 1

    low = np.empty((count, width), np.uint8)
    for bit in range(width):
        low[:, bit] = values >> bit & 1
    high = np.zeros(count + n_buckets + 2, bool)
    high[(values >> width) + np.arange(1, count + 1)] = True
    header = np.array([count, width, n_buckets], "<i8").view(np.uint8)
    packed_low, packed_high = (
        np.packbits(bits, bitorder="little") for bits in (low, high)
    )
    return np.concatenate([header, packed_low, np.zeros(8, np.uint8), packed_high])


class EliasFano:
    """A random-access view over the output of ``encode``, which may be memory-mapped."""

    def __init__(self, data: np.ndarray) -> None:
        self.count, self._width, self._n_buckets = (
            data[:_HEADER_BYTES].view("<i8").tolist()
        )
        low_bytes = -(-self.count * self._width // 8)
        self._low = np.ndarray(low_bytes + 1, "<i8", data, _HEADER_BYTES, strides=(1,))
        self._high = data[_HEADER_BYTES + low_bytes + 8 :]

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        buckets = self._ones.select(indices) - indices - 1
        return buckets << self._width | self._low_bits(indices)

    def successor(self, values: np.ndarray) -> np.ndarray:
        """Return the index of the first element >= each value, or ``count`` if there is none."""
        buckets = np.minimum(values >> self._width, self._n_buckets)
        left = self._zeros.select(buckets) - buckets
        right = self._zeros.select(buckets + 1) - buckets - 1
        target_low_bits = values & (2**self._width - 1)
        active = np.flatnonzero(left < right)
        while len(active):
            middle = (left[active] + right[active]) >> 1
            is_below = self._low_bits(middle) < target_low_bits[active]
            left[active[is_below]], right[active[~is_below]] = (
                middle[is_below] + 1,
                middle[~is_below],
            )
            active = active[left[active] < right[active]]
        return left

    def _low_bits(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self._width
        return self._low[bit_offsets >> 3] >> (bit_offsets & 7) & (2**self._width - 1)

    @cached_property
    def _ones(self) -> "_Directory":
        return _Directory(self._high)

    @cached_property
    def _zeros(self) -> "_Directory":
        return _Directory(~self._high)


class _Directory:
    """A select index that locates the n-th set bit using cumulative per-byte popcounts."""

    def __init__(self, data: np.ndarray) -> None:
        self._data = data
        self._before = counts_to_offsets(np.bitwise_count(data))

    def select(self, ranks: np.ndarray) -> np.ndarray:
        byte_indices = np.searchsorted(self._before, ranks, "right") - 1
        lookup_offsets = self._data[byte_indices].astype(np.int64) << 3
        return (byte_indices << 3) + _SET_BITS[
            lookup_offsets + ranks - self._before[byte_indices]
        ]
