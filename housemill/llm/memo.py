"""Caches expensive per-word values, since most words in a corpus occur repeatedly."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

# A full cache uses 32 MB.
MAX_CACHED_WORDS = 1 << 21

ComputeFn = Callable[[list[bytes]], np.ndarray]


def _hash_words(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)).view(
        np.int64
    )


class WordTable:
    """A lookup table keyed by 64-bit word hash, at 16 bytes per word. ``keys`` must be sorted."""

    def __init__(self, keys: Sequence[int] = (), values: Sequence[float] = ()):
        self._hold(keys, values)

    def __len__(self) -> int:
        return len(self._keys) - 1

    def _hold(self, keys: Sequence[int], values: Sequence[float]) -> None:
        # Append a max-value sentinel so that binary search always returns a valid index.
        self._keys = np.append(np.asarray(keys, np.int64), np.iinfo(np.int64).max)
        self._values = np.append(values, 0.0)

    def _learn(
        self, positions: np.ndarray, keys: np.ndarray, values: np.ndarray
    ) -> None:
        """Hook for caching computed values. A no-op here, as the base table is read-only."""

    def values(self, words: Sequence[bytes], compute: ComputeFn) -> np.ndarray:
        """Return each word's value, passing only the words not in the table to ``compute``."""
        keys, word_idx, inverse = np.unique(
            _hash_words(words), return_index=True, return_inverse=True
        )
        positions = np.searchsorted(self._keys, keys)
        results = self._values[positions]
        is_missing = self._keys[positions] != keys
        results[is_missing] = compute([words[i] for i in word_idx[is_missing].tolist()])
        self._learn(positions[is_missing], keys[is_missing], results[is_missing])
        return results[inverse]


class WordCache(WordTable):
    """A table that caches computed values and evicts all old entries on exceeding ``max_words``."""

    def __init__(self, max_words: int = MAX_CACHED_WORDS):
        super().__init__()
        self._most_words = max_words

    def _learn(
        self, positions: np.ndarray, keys: np.ndarray, values: np.ndarray
    ) -> None:
        if len(self) + len(keys) > self._most_words:
            self._hold(keys, values)
        else:
            self._keys = np.insert(self._keys, positions, keys)
            self._values = np.insert(self._values, positions, values)


def build_word_table(words: DataFrame, compute: ComputeFn) -> WordTable:
    """Precompute values for a bounded set of distinct ``words`` once, instead of in every task."""

    def compute_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_words in (batch["word"].to_pylist() for batch in batches):
            yield pa.record_batch(
                {"key": _hash_words(batch_words), "value": compute(batch_words)}
            )

    table = (
        words.select("word")
        .mapInArrow(compute_entries, "key bigint, value double")
        .toArrow()
    )
    return WordTable(*(column.to_numpy() for column in table.sort_by("key").columns))


@lru_cache(maxsize=1)
def worker_memo(purpose: str) -> WordCache:
    """Return the cache shared by a Python worker's consecutive tasks with the same ``purpose``.

    Losing the executor or changing ``purpose`` discards it, which only affects performance.
    """
    return WordCache()
