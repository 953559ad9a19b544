"""The gap-weighted subsequence kernel between words, and its Nystroem features.

Words are similar if they share three-byte subsequences, with a decay factor applied per skipped
byte (Lodhi et al., "Text Classification using String Kernels", 2002). For example, ``stuupid`` and
``stxupid`` both stay close to ``stupid``. Gap length is unbounded.

Subsequences are never enumerated. Those centred on a byte are the outer product of its left and
right contexts, so each pair of positions with the same byte adds a product of two inner products.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np

from housemill.llm.arrays import TextBuffer

DECAY = 0.7
DEGREE = 3

_WORD_BATCH_SIZE = 256
_ENTRY_BATCH_SIZE = 1 << 18

# Sized so that a batch of position pairs fits in the CPU cache.
_PAIR_BATCH_SIZE = 12_000


def _compute_contexts(
    data: np.ndarray, alphabet: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return decay-weighted counts of ``alphabet`` bytes left and right of each interior position.

    ``data`` has one column per word. The words have equal length and include a boundary byte at
    each end. Weights are normalised so that a word's kernel with itself is 1.
    """
    length, num_words = data.shape
    gap_sizes = np.subtract.outer(np.arange(1, length - 1), np.arange(length)) - 1
    left_decay = np.where(gap_sizes < 0, 0, DECAY ** gap_sizes.clip(0))
    right_decay = left_decay[::-1, ::-1].copy()

    matches = (data[:, None] == data).astype(np.float64)
    left, right = (
        decay @ (decay @ matches.reshape(length, -1)).reshape(-1, length, num_words)
        for decay in (left_decay, right_decay)
    )
    self_kernel = np.einsum("ijw,ijw,ijw->w", matches[1:-1, 1:-1], left, right)
    scaled_one_hot = (
        (data[..., None] == alphabet) * self_kernel[:, None] ** -0.25
    ).reshape(length, -1)
    return (left_decay @ scaled_one_hot).reshape(-1, len(alphabet)), (
        right_decay @ scaled_one_hot
    ).reshape(-1, len(alphabet))


class _PositionIndex:
    """Indexes interior positions ``by_byte``, storing their word index, left and right context."""

    def __init__(self, words: Sequence[bytes], alphabet: np.ndarray | None = None):
        texts = TextBuffer(words)
        data = np.frombuffer(texts.data, np.uint8)
        lengths = texts.ends - texts.starts
        self.words = len(words)
        self.alphabet = np.unique(data) if alphabet is None else alphabet
        parts = []
        for length in np.unique(lengths).tolist():
            word_idx = np.flatnonzero(lengths == length)
            columns = data[texts.starts[word_idx] + np.arange(-1, length + 1)[:, None]]
            contexts = _compute_contexts(columns, self.alphabet)
            parts.append((columns[1:-1].ravel(), np.tile(word_idx, length), *contexts))
        byte_values, *fields = (
            parts[0] if len(parts) == 1 else map(np.concatenate, zip(*parts))
        )
        order = np.argsort(byte_values, kind="stable")
        starts = [0, *np.bincount(byte_values, minlength=256).cumsum().tolist()]
        self.by_byte = {
            value: [
                field.take(order[starts[value] : starts[value + 1]], 0)
                for field in fields
            ]
            for value in self.alphabet.tolist()
            if starts[value] < starts[value + 1]
        }

    @cached_property
    def transposed(self) -> dict[int, list[np.ndarray]]:
        """``by_byte`` with one column per position, which is faster as a matmul's right operand."""
        return {
            byte: [field.T.copy() for field in fields]
            for byte, fields in self.by_byte.items()
        }

    def cosines(self, other: _PositionIndex) -> np.ndarray:
        """Compute the normalised kernel matrix against another index with the same alphabet."""
        totals = np.zeros(self.words * other.words)
        for byte, (word_idx, left, right) in self.by_byte.items():
            other_word_idx, other_left, other_right = other.transposed[byte]
            batch_size = -(-_PAIR_BATCH_SIZE // len(other_word_idx))
            for batch in (
                slice(start, start + batch_size)
                for start in range(0, len(word_idx), batch_size)
            ):
                products = left[batch] @ other_left
                products *= right[batch] @ other_right
                flat_idx = word_idx[batch, None] * other.words + other_word_idx
                np.add.at(totals, flat_idx.ravel(), products.ravel())
        return totals.reshape(self.words, other.words)


class Landmarks:
    """Landmark sentences for the Nystroem approximation.

    A landmark consists of space-separated words. Its kernel with a word is the sum of theirs.
    """

    def __init__(self, sentences: Sequence[bytes]):
        sizes = [len(sentence.split()) for sentence in sentences]
        self.rank = len(sizes)
        self._openings = np.cumsum(sizes) - sizes
        self.sentences = list(sentences)
        self.words = b" ".join(sentences).split()

    def __reduce__(self) -> tuple:
        """Pickle only the sentences; each task rebuilds the much larger arrays locally."""
        return Landmarks, (self.sentences,)

    @cached_property
    def _places(self) -> _PositionIndex:
        return _PositionIndex(self.words)

    def kernel_rows(self, words: Sequence[bytes]) -> Iterator[np.ndarray]:
        """Yield batches of normalised kernels with each landmark word, raised to :data:`DEGREE`."""
        batch_size = min(_WORD_BATCH_SIZE, -(-_ENTRY_BATCH_SIZE // len(self.words)))
        for start in range(0, len(words), batch_size):
            index = _PositionIndex(
                words[start : start + batch_size], self._places.alphabet
            )
            cosines = index.cosines(self._places)
            powers = cosines.copy()
            for _ in range(1, DEGREE):
                powers *= cosines
            yield powers

    def per_word(self, weights: np.ndarray) -> np.ndarray:
        """Expand per-landmark weights to one weight per column of :meth:`kernel_rows`."""
        return np.repeat(weights, np.diff(self._openings, append=len(self.words)))

    def kernel(self, words: Sequence[bytes]) -> np.ndarray:
        """Compute the kernel between each word and each landmark."""
        word_to_row = {
            word: i for i, word in enumerate(sorted(dict.fromkeys(words), key=len))
        }
        batches = (
            np.add.reduceat(rows, self._openings, 1)
            for rows in self.kernel_rows(list(word_to_row))
        )
        return np.concatenate([np.empty((0, self.rank)), *batches])[
            [word_to_row[word] for word in words]
        ]

    def nystrom_map(self) -> np.ndarray:
        """Return the map from kernel rows to vectors whose dot products approximate the kernel."""
        spans = pairwise([*self._openings, len(self.words)])
        eigvals, eigvecs = np.linalg.eigh(
            [self.kernel(self.words[a:b]).sum(0) for a, b in spans]
        )
        is_positive = eigvals > 1e-6
        return eigvecs[:, is_positive] / np.sqrt(eigvals[is_positive])


class Jitter:
    """Makes the kernel invariant to inserted characters, up to each word's ``max_insertions``.

    One or two insertions disrupt most subsequences of a short word, so they are removed first
    (DeCoste and Schoelkopf, "Training Invariant Support Vector Machines", 2002).
    """

    def __init__(self, max_insertions: Mapping[bytes, int] | None = None):
        self.allowed = dict(max_insertions or {})
        self._by_ends = defaultdict(list)
        for original, limit in self.allowed.items():
            chars = original.decode(errors="replace")
            for num_inserted in range(1, limit + 1):
                self._by_ends[chars[0], chars[-1], len(chars) + num_inserted].append(
                    (original, chars)
                )

    def sources(self, word: bytes) -> Iterator[tuple[bytes, int]]:
        """Yield each original reachable by deleting interior characters, and the deletion count."""
        chars = word.decode(errors="replace")
        for original, original_chars in self._by_ends.get(
            (chars[0], chars[-1], len(chars)), ()
        ):
            remaining = iter(chars)
            if word not in self.allowed and all(
                char in remaining for char in original_chars
            ):
                yield original, len(chars) - len(original_chars)

    def undo(self, words: Sequence[bytes]) -> list[bytes]:
        """Replace each word with its first match from :meth:`sources`, if it has one."""
        endpoints = {(original[0], original[-1]) for original in self.allowed}
        return [
            next(self.sources(w), (w,))[0] if (w[0], w[-1]) in endpoints else w
            for w in words
        ]
