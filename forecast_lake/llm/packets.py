"""Compact binary serialization of integer matrices, to reduce shuffle bytes per token."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from forecast_lake.session import register_module_by_value

register_module_by_value(__name__)

_OVERFLOW_MARKER = 2**24 - 1


def pack(matrix: np.ndarray) -> bytes:
    """Serialize and compress a matrix of mostly small unsigned integers.

    Each row is stored as up to three byte planes. Values that overflow are appended at full width.
    """
    matrix = matrix.astype(np.uint64, copy=False)
    clipped = np.minimum(matrix, _OVERFLOW_MARKER).astype("<u4", order="C")
    widths = [
        (int(row_max).bit_length() + 7) // 8
        for row_max in clipped.max(axis=1, initial=0)
    ]
    planes = clipped.view(np.uint8).reshape(*matrix.shape, 4)
    parts = [
        row[:, :width].T.tobytes() for row, width in zip(planes, widths, strict=True)
    ]
    raw = b"".join(
        [
            bytes(widths),
            *parts,
            matrix[clipped == _OVERFLOW_MARKER].astype("<u8").tobytes(),
        ]
    )
    header = np.array([len(raw), *matrix.shape], "<u4").tobytes()
    return header + pa.compress(raw, "zstd", asbytes=True)


def unpack(packet: bytes) -> np.ndarray:
    """Deserialize a matrix encoded by ``pack``."""
    size, n_rows, n_columns = np.frombuffer(packet, "<u4", 3).tolist()
    raw = np.frombuffer(
        pa.decompress(packet[12:], size, "zstd", asbytes=True), np.uint8
    )
    planes = np.zeros((n_rows, n_columns, 8), np.uint8)
    offset = n_rows
    for row, width in enumerate(raw[:n_rows].tolist()):
        for plane in range(width):
            planes[row, :, plane] = raw[offset : offset + n_columns]
            offset += n_columns
    matrix = planes.view("<u8").reshape(n_rows, n_columns)
    matrix[matrix == _OVERFLOW_MARKER] = np.frombuffer(raw[offset:].tobytes(), "<u8")
    return matrix


def unpack_all(packets: Iterable[bytes]) -> np.ndarray:
    """Unpack several matrices and concatenate their columns."""
    return np.concatenate([unpack(packet) for packet in packets], axis=1)


def partition_columns(
    matrix: np.ndarray, keys: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct partition key with its matrix columns, preserving column order."""
    order = np.argsort(keys.astype(np.min_scalar_type(keys.max())), kind="stable")
    boundaries = np.flatnonzero(np.diff(keys[order])) + 1
    for columns in np.split(order, boundaries):
        yield int(keys[columns[0]]), matrix.take(columns, axis=1)
