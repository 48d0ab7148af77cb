"""Vectorized tokenization and word hashing inside tasks, without a Python object per word."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from forecast_lake.session import register_module_by_value

register_module_by_value(__name__)

CHUNK_BYTES = 2**20

# Lookup tables of the bytes that belong to words. Both include all bytes of non-ASCII characters.
NON_WHITESPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])
ALPHANUMERIC = np.array([byte >= 128 or bytes([byte]).isalnum() for byte in range(256)])

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, stored as byte ranges into ``data``.

    Text ``i`` begins at byte ``text_starts[i]`` and contains words ``bounds[i]:bounds[i + 1]``.
    """

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @property
    def bounds(self) -> np.ndarray:
        """The index of each text's first word, followed by the total word count."""
        return np.searchsorted(self.starts, self.text_starts)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, reading eight bytes at a time."""
        uint64_view = view_unaligned(self.data, "<u8")
        lengths = self.ends - self.starts
        first_blocks = (
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        hashes = mix64(first_blocks + lengths.view(np.uint64) * _HASH_MULTIPLIER)

        long_word_ids = np.flatnonzero(lengths > 8)
        extra_block_counts = (lengths[long_word_ids] - 1) // 8
        word_ids = np.repeat(long_word_ids, extra_block_counts)
        block_ids = get_positions_in_group(extra_block_counts) + 1
        offsets = self.starts[word_ids] + 8 * block_ids
        blocks = (
            uint64_view[offsets]
            & _LOW_BYTE_MASKS[np.minimum(self.ends[word_ids] - offsets, 8)]
        )
        np.add.at(
            hashes,
            word_ids,
            mix64(blocks - block_ids.view(np.uint64) * _HASH_MULTIPLIER),
        )
        return hashes


def split_words(
    texts: pa.Array, word_bytes: np.ndarray = NON_WHITESPACE, lower: bool = True
) -> Words:
    """Tokenize each text into runs of ``word_bytes``, lowercasing ASCII letters by default."""
    space, empty = (pa.scalar(value, pa.large_binary()) for value in (b" ", b""))
    padded = pc.binary_join_element_wise(to_binary_array(texts), empty, space)
    data, text_starts = get_buffers(padded)
    if lower:
        data = np.frombuffer(data.tobytes().lower(), np.uint8)
    is_word_byte = np.frombuffer(data.tobytes().translate(word_bytes.tobytes()), bool)
    boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
    return Words(data, text_starts, boundaries[0::2].copy(), boundaries[1::2].copy())


def to_binary_array(texts: pa.Array | pa.ChunkedArray) -> pa.LargeBinaryArray:
    """Convert texts to a UTF-8 binary array, replacing nulls with empty values."""
    encoded = texts.cast(pa.large_binary()).fill_null(b"")
    return encoded.combine_chunks() if isinstance(encoded, pa.ChunkedArray) else encoded


def get_buffers(values: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their offsets, including the end offset."""
    offsets = counts_to_offsets(pc.binary_length(values).to_numpy())
    concatenated = pc.binary_join(
        pa.LargeListArray.from_arrays([0, len(values)], values),
        pa.scalar(b"", values.type),
    )
    return np.frombuffer(concatenated[0].as_py(), np.uint8), offsets


def view_unaligned(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return the ``dtype`` value starting at each byte offset, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), dtype, padded, strides=(1,))


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Return slices of whole texts, about ``chunk_bytes`` each, to bound a task's memory usage."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    chunk_ids = counts_to_offsets(sizes)[:-1] // chunk_bytes
    boundaries = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(texts)]
    return map(slice, boundaries, boundaries[1:])


def chunk_text_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split each batch into chunks by applying ``iter_chunk_slices`` to its ``text`` column."""
    return (
        batch[chunk]
        for batch in batches
        for chunk in iter_chunk_slices(batch["text"], chunk_bytes)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def extend(hashes: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Return the hash of each sequence after appending its element from ``following``."""
    return mix64(hashes * _HASH_MULTIPLIER + following)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the last group's end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """Return each element's group ID, given the offsets of consecutive groups."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def get_positions_in_group(counts: np.ndarray) -> np.ndarray:
    """Return each element's index within its group, given the sizes of consecutive groups."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)
