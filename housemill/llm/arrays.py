"""NumPy helpers for processing text within a task, a few hundred kilobytes at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# At this size, arrays using eight bytes per byte of text still fit in the CPU cache.
BLOCK_BYTES = 1 << 18

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

WHITESPACE = b" \t\n\v\f\r"


def iter_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Split batches at row boundaries into blocks with about ``block_bytes`` bytes of ``body``.

    Yields each block's remaining columns and its ``body`` values.
    """
    for batch in batches:
        lengths = pc.binary_length(batch["body"]).to_numpy().astype(np.int64) + 1
        starts = np.flatnonzero(
            is_run_start(np.cumsum(lengths) // block_bytes)
        ).tolist()
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            block = batch.slice(start, end - start)
            yield block.drop_columns("body"), block["body"].to_pylist()


def append_columns(
    batch: pa.RecordBatch, **columns: pa.Array | np.ndarray
) -> pa.RecordBatch:
    """Return the batch with the given columns appended."""
    return pa.record_batch({**dict(zip(batch.schema.names, batch.columns)), **columns})


def to_fixed_bytes(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a binary column of ``width``-byte values to a NumPy array with the same sort order."""
    return np.frombuffer(b"".join(column.to_pylist()), f"S{width}")


def to_binary_column(values: np.ndarray) -> pa.Array:
    """Invert :func:`to_fixed_bytes`, preserving the trailing zero bytes NumPy strips on access."""
    buffers = [None, pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(values.itemsize), len(values), buffers).cast(
        pa.binary()
    )


def to_list_column(values: pa.Array | np.ndarray, lengths: Sequence[int]) -> pa.Array:
    """Group consecutive values into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.r_[0, np.cumsum(lengths)].astype(np.int32), values
    )


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def enumerate_items(group_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given the group sizes, return each item's group index and its position within the group."""
    group_ids = np.repeat(np.arange(len(group_sizes)), group_sizes)
    return (
        group_ids,
        np.arange(len(group_ids)) - (np.cumsum(group_sizes) - group_sizes)[group_ids],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection where each input bit affects all output bits."""
    values = (values ^ (values >> 30)) * _FIRST_MULTIPLIER
    values = (values ^ (values >> 27)) * _SECOND_MULTIPLIER
    return values ^ (values >> 31)


def reduce_windows(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by doubling. The final halves may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def ngram_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of ``width`` values."""

    def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        mixed = left * _FIRST_MULTIPLIER
        mixed ^= mixed >> 29
        mixed += right
        return mixed

    return mix64(reduce_windows(values, width, combine_hashes))


class TextBuffer:
    """Texts concatenated in ``data``, each between newlines, with offsets ``starts`` and ``ends``."""

    def __init__(self, texts: Sequence[bytes]):
        self.data = b"\n".join([b"", *texts, b""])
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self.ends = np.cumsum(lengths + 1)
        self.starts = self.ends - lengths

    def marks(self, byte_values: bytes) -> np.ndarray:
        """Return a mask of the bytes in ``data`` that occur in ``byte_values``."""
        lookup_table = np.zeros(256, np.uint8)
        lookup_table[list(byte_values)] = 1
        return np.frombuffer(self.data.translate(lookup_table.tobytes()), bool)


class ByteTokens:
    """Byte-level tokens of a text buffer, with the same interface as :class:`WordTokens`."""

    def __init__(self, buffer: TextBuffer):
        self.firsts = buffer.starts
        self.counts = buffer.ends - buffer.starts
        self.hashes = np.frombuffer(buffer.data, np.uint8).astype(np.uint64)

    def extent(
        self, start: np.ndarray, end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert token ranges to start and end byte offsets in the buffer."""
        return start, end


class WordTokens:
    """Word-level tokens of a text buffer. A word is a maximal run of bytes not in ``separators``.

    ``starts``, ``ends`` and ``hashes`` have one entry per word. ``firsts`` and ``counts`` hold
    each text's first word index and word count.
    """

    def __init__(self, buffer: TextBuffer, separators: bytes = WHITESPACE):
        is_separator = buffer.marks(separators)
        boundaries = np.flatnonzero(is_separator[1:] != is_separator[:-1]) + 1
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.firsts = np.searchsorted(self.starts, buffer.starts)
        self.counts = np.diff(self.firsts, append=len(self.starts))
        self.hashes = _hash_ranges(buffer.data, self.starts, self.ends)

    def extent(
        self, start: np.ndarray, end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert word ranges to start and end byte offsets in the buffer."""
        return self.starts[start], self.ends[end - 1]


def _hash_ranges(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte range, reading eight bytes at a time."""
    uint64_view = np.ndarray(len(data), "<u8", data + bytes(8), strides=1)

    def hash_chunks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        remaining = remaining.astype(np.uint64)
        return mix64(
            (uint64_view[offsets] << (64 - 8 * np.minimum(remaining, 8)))
            + remaining * GOLDEN_GAMMA
        )

    hashes = hash_chunks(starts, ends - starts)
    long_ranges = np.flatnonzero(ends - starts > 8)
    range_idx, chunk_idx = enumerate_items(
        (ends[long_ranges] - starts[long_ranges] - 1) // 8
    )
    range_idx = long_ranges[range_idx]
    offsets = starts[range_idx] + 8 * (chunk_idx + 1)
    np.add.at(hashes, range_idx, hash_chunks(offsets, ends[range_idx] - offsets))
    return hashes
