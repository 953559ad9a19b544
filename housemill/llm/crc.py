"""Vectorised CRC-32 over byte strings, batched into matrices of equal-length strings."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from housemill.llm.arrays import is_run_start

# The bit-reversed CRC-32 polynomial and the initial register value.
_POLYNOMIAL = np.uint32(0xEDB88320)
_ALL_ONES = np.uint32(0xFFFFFFFF)

# Longer rows are split into chunks of this width to avoid one iteration per byte on very long words.
_FOLD_BYTES = 64


def _feed_zero_bytes(registers: np.ndarray, num_bytes: int) -> np.ndarray:
    for _ in range(8 * num_bytes):
        registers = (registers >> 1) ^ (registers & 1) * _POLYNOMIAL
    return registers


_BYTE_VALUES = np.arange(256, dtype=np.uint32)
_CRC_TABLE = _feed_zero_bytes(_BYTE_VALUES, 1)
_FOLD_TABLES = {
    shift: _feed_zero_bytes(_BYTE_VALUES << shift, _FOLD_BYTES)
    for shift in (0, 8, 16, 24)
}


def _update_registers(registers: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Update each CRC register with its row of the byte matrix, one column at a time."""
    for column in np.ascontiguousarray(matrix.T):
        registers = _CRC_TABLE.take(registers.astype(np.uint8) ^ column) ^ (
            registers >> 8
        )
    return registers


def _crc32_rows(matrix: np.ndarray) -> np.ndarray:
    """Compute the CRC-32 checksum of each row.

    CRC is linear: processing a chunk is equivalent to processing as many zero bytes and XORing in
    the chunk's own remainder. All chunks can therefore be processed in one matrix, then combined.
    """
    num_rows = len(matrix)
    prefix_len = matrix.shape[1] % _FOLD_BYTES
    registers = _update_registers(np.full(num_rows, _ALL_ONES), matrix[:, :prefix_len])
    chunks = matrix[:, prefix_len:].reshape(-1, _FOLD_BYTES)
    if len(chunks):
        remainders = _update_registers(np.zeros(len(chunks), np.uint32), chunks)
        for remainder in remainders.reshape(num_rows, -1).T:
            for shift, fold_table in _FOLD_TABLES.items():
                remainder ^= fold_table[registers >> shift & 0xFF]
            registers = remainder
    return registers ^ _ALL_ONES


def batch_crc32(strings: pa.LargeBinaryArray) -> np.ndarray:
    """Compute the unsigned, zlib-compatible CRC-32 of each string."""
    _, offsets_buffer, data_buffer = strings.buffers()
    checksums = np.zeros(len(strings), np.uint32)
    if not len(strings) or not data_buffer:
        return checksums
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    data = np.frombuffer(data_buffer, np.uint8)
    lengths = np.diff(offsets)
    length_order = np.argsort(lengths)
    for indices in np.split(
        length_order, np.flatnonzero(is_run_start(lengths[length_order]))[1:]
    ):
        matrix = sliding_window_view(data, lengths[indices[0]])[offsets[indices]]
        checksums[indices] = _crc32_rows(matrix)
    return checksums
