"""Weighted word shingles, their probability Jaccard similarity, and signatures that estimate it.

See Moulton and Jiang, "Maximally Consistent Sampling and the Jaccard Index of Probability
Distributions", 2018, and Ertl, "ProbMinHash", 2020.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from housemill.llm.arrays import (
    GOLDEN_GAMMA,
    TextBuffer,
    WordTokens,
    enumerate_items,
    ngram_hashes,
    mix64,
)

# A text's distinct shingle hashes in ascending order, and their weights, which sum to 1.
WeightedSet = tuple[np.ndarray, np.ndarray]

_SLOT_BITS = 24


def weighted_shingles(texts: Sequence[bytes], width: int) -> list[WeightedSet]:
    """Return each text's weighted shingles of ``width`` words, after ASCII lowercasing.

    Weights are proportional to ``1 + ln(count)``, so repetition matters but one repeated phrase
    cannot dominate. A text with fewer than ``width`` words, or none, yields a single shingle.
    """
    words = WordTokens(TextBuffer([text.lower() for text in texts]))
    lengths = np.maximum(words.counts, width)
    starts = np.cumsum(lengths) - lengths
    text_index, word_index = enumerate_items(words.counts)
    padded = np.zeros(lengths.sum(), np.uint64)
    padded[starts[text_index] + word_index] = words.hashes
    grams = ngram_hashes(padded, width)

    shingle_sets = []
    for start, length in zip(starts.tolist(), lengths.tolist()):
        shingles, counts = np.unique(
            grams[start : start + length - width + 1], return_counts=True
        )
        weights = 1 + np.log(counts)
        shingle_sets.append((shingles, weights / weights.sum()))
    return shingle_sets


def probability_jaccard(left: WeightedSet, right: WeightedSet) -> float:
    """Compute the probability Jaccard similarity of two weighted sets.

    This is the sum over shared ``i`` of ``1 / sum(max(x[j] / x[i], y[j] / y[i]) for all j)``. After
    sorting by ``x / y``, the maximum is the second term before ``i`` and the first from ``i`` on.
    """
    _, left_indices, right_indices = np.intersect1d(
        left[0], right[0], True, return_indices=True
    )
    x = left[1][left_indices]
    y = right[1][right_indices]
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    x_suffix_sum = 1 - (np.cumsum(x) - x)
    y_prefix_sum = 1 - y.sum() + (np.cumsum(y) - y)
    return float((1 / (x_suffix_sum / x + y_prefix_sum / y)).sum())


def minhash_signatures(
    shingle_sets: Sequence[WeightedSet], num_slots: int
) -> np.ndarray:
    """Compute a ProbMinHash signature of ``num_slots`` shingle hashes for each set.

    Two signatures match in a slot with probability equal to the similarity of their sets.

    Each shingle seeds a Poisson process with its weight as the rate. Every arrival is assigned a
    random slot, and each slot keeps the shingle that arrives first. A process stops once it has
    passed the earliest arrival in every slot of its set, so a set of n shingles costs about
    ``n + num_slots * ln(num_slots)`` arrivals. All processes advance together, in batches that
    double in size.
    """
    shingles, weights = map(np.concatenate, zip(*shingle_sets))
    set_index = np.repeat(
        np.arange(len(shingle_sets)), [len(members) for members, _ in shingle_sets]
    )
    min_arrivals = np.full(len(shingle_sets) * num_slots, np.inf)
    signatures = np.zeros(len(shingle_sets) * num_slots, np.uint64)
    last_arrival = np.zeros(len(shingles))
    num_draws = 0
    while len(shingles):
        draw_indices = np.arange(
            num_draws + 1, max(2 * num_draws, 1) + 1, dtype=np.uint64
        )
        bits = mix64(shingles + (draw_indices * GOLDEN_GAMMA)[:, None])
        uniform = ((bits >> _SLOT_BITS).view(np.int64) + 0.5) / (1 << (64 - _SLOT_BITS))
        arrivals = last_arrival - np.cumsum(np.log(uniform), axis=0) / weights
        slots = set_index * num_slots + (
            (bits.view(np.int64) & (1 << _SLOT_BITS) - 1) * num_slots >> _SLOT_BITS
        )
        np.minimum.at(min_arrivals, slots.ravel(), arrivals.ravel())
        is_earliest = arrivals == min_arrivals[slots]
        signatures[slots[is_earliest]] = np.broadcast_to(shingles, is_earliest.shape)[
            is_earliest
        ]

        is_active = arrivals[-1] < min_arrivals.reshape(-1, num_slots).max(1)[set_index]
        shingles = shingles[is_active]
        weights = weights[is_active]
        set_index = set_index[is_active]
        last_arrival = arrivals[-1][is_active]
        num_draws = int(draw_indices[-1])
    return signatures.reshape(-1, num_slots)


def band_hashes(signatures: np.ndarray, bands: int) -> np.ndarray:
    """Hash each signature band to an LSH bucket id based on its band index and slot values."""
    hashes = np.arange(bands, dtype=np.uint64) * GOLDEN_GAMMA
    for slot in np.moveaxis(signatures.reshape(len(signatures), bands, -1), 2, 0):
        hashes = mix64(hashes + slot)
    return hashes.view(np.int64)
