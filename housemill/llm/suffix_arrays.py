"""Suffix array and longest common prefix (LCP) construction for one shard, in vectorised NumPy."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from housemill.llm.arrays import is_run_start


class SuffixArray:
    """A generalised suffix array over a sequence of byte strings.

    ``symbols`` holds the concatenated strings, delimited by ``starts`` and ``ends``. Each string
    has a unique terminator, so matches cannot cross string boundaries. ``order`` lists the suffix
    offsets in lexicographic order, and ``rank`` is its inverse permutation.
    """

    def __init__(self, strings: Sequence[bytes]):
        self.data = b"\0".join([*strings, b""])
        lengths = np.fromiter(map(len, strings), np.int64, len(strings))
        self.ends = np.cumsum(lengths + 1) - 1
        self.starts = self.ends - lengths
        self.symbols = np.frombuffer(self.data, np.uint8).astype(np.int32)
        self.symbols[self.ends] = 256 + np.arange(len(strings))
        self.order, self.rank = _sort_suffixes(self.symbols)

    def common_prefixes(self) -> np.ndarray:
        """Return the LCP array: each sorted suffix's common prefix length with its predecessor.

        Kasai's algorithm visits suffixes in text order and starts each comparison at the previous
        LCP minus one. This implementation is vectorised across all strings.
        """
        predecessors = self.order[self.rank - 1]
        lcp = np.zeros(len(self.symbols), np.int64)
        pos = self.starts
        end = self.ends
        length = np.zeros_like(self.starts)
        while len(pos):
            is_match = (
                self.symbols[pos + length] == self.symbols[predecessors[pos] + length]
            )
            lcp[pos] = length
            length = np.maximum(length + 2 * is_match - 1, 0)
            pos = pos + ~is_match
            is_active = pos < end
            if not is_active.all():
                pos = pos[is_active]
                end = end[is_active]
                length = length[is_active]
        return lcp[self.order]


def _sort_suffixes(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by prefix doubling (Larsson and Sadakane, "Faster Suffix Sorting", 2007).

    The first pass sorts by as many symbols as fit in a machine word. Tied suffixes form a group,
    ranked by its first slot. Each later pass sorts only the tied groups, using the rank of the
    suffix ``depth`` symbols ahead. Returns the suffix array and its inverse.
    """
    size = len(symbols)
    bits = int(symbols.max()).bit_length()
    depth = 63 // bits
    keys = np.zeros(size, np.int64)
    for offset in range(min(depth, size)):
        keys <<= bits
        keys[: size - offset] |= symbols[offset:]

    order = np.empty(size, np.int64)
    rank = np.empty(size, np.int64)
    slots = suffixes = np.arange(size)
    while len(slots):
        key_order = np.argsort(keys)
        order[slots] = suffixes = suffixes[key_order]
        is_group_start = is_run_start(keys[key_order])
        rank[suffixes] = np.maximum.accumulate(slots * is_group_start)
        is_tied = ~(is_group_start & np.r_[is_group_start[1:], True])
        slots = slots[is_tied]
        suffixes = suffixes[is_tied]
        keys = rank[suffixes] * size + rank[suffixes + depth]
        depth *= 2
    return order, rank
