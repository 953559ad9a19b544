"""A text quality classifier trained with positive-unlabelled (PU) learning.

The unlabelled data mixes positives and negatives, so the negative risk is the risk on all text
minus the positive class's contribution. This estimator is unbiased, and is clamped at zero because
a model would otherwise overfit by driving it negative (Kiryo et al., "Positive-Unlabeled Learning
with Non-Negative Risk Estimator", 2017). The class prior, the fraction of high-quality text, is
estimated from the same data (Garg et al., "Mixture Proportion Estimation and PU Learning", 2021).

Features capture a text's structure and the corpus frequency of its byte n-grams, which separates
gibberish from natural language. The n-gram counts and every training step are Spark aggregations
over all documents, with no sampling.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from housemill.llm.arrays import (
    GOLDEN_GAMMA,
    TextBuffer,
    WordTokens,
    iter_blocks,
    enumerate_items,
    ngram_hashes,
    to_list_column,
    is_run_start,
    append_columns,
)
from housemill.llm.corpus import select_bodies
from housemill.llm.sums import sum_arrays
from housemill.operators.joins import salted_lookup_join
from housemill.runtime import ScratchScope, stage_for_iteration, spread, stage

# Unlisted bytes, such as lower-case letters and non-ASCII bytes, share one additional class.
_BYTE_CLASSES = (
    string.punctuation,
    ".,;:'",
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n\r",
)
_NUM_CLASS_PAIRS = (len(_BYTE_CLASSES) + 1) ** 2

# Byte 4-grams are hashed into buckets. Buckets are grouped into bands, rarest first, by their
# cumulative fraction of all 4-grams in the corpus.
_NGRAM_HASH_BITS = 17
_BAND_THRESHOLDS = 2.0 ** np.arange(-8, 0)
_NUM_BANDS = len(_BAND_THRESHOLDS) + 1

_NUM_WORD_FEATURES = 8
_NUM_FEATURES = 1 + _NUM_CLASS_PAIRS + _NUM_BANDS + _NUM_WORD_FEATURES
_FEATURE_SCHEMA = "doc_id bigint, features array<float>"

# L2 regularisation strength, before dividing by the number of positives.
_PENALTY = 0.03
_TOLERANCE = 1e-4


def _count_repeated_ngrams(
    words: WordTokens, text_idx: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's total word n-gram repeats and the repeats of its most frequent n-gram."""
    hashes = ngram_hashes(words.hashes, n)
    text_idx, end_text_idx = text_idx[: len(hashes)], text_idx[n - 1 :]
    keys = np.sort(
        ((text_idx << 40) | (hashes >> 24).view(np.int64))[text_idx == end_text_idx]
    )
    run_starts = np.flatnonzero(is_run_start(keys))
    run_text_idx = keys[run_starts] >> 40
    repeats = np.diff(run_starts, append=len(keys)) - 1
    max_repeats = np.zeros(len(words.counts), np.int64)
    np.maximum.at(max_repeats, run_text_idx, repeats)
    return np.bincount(run_text_idx, repeats, len(max_repeats)), max_repeats


def _hash_byte_ngrams(texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of each byte 4-gram, ignoring ASCII case."""
    text_idx, offsets = enumerate_items(np.maximum(texts.ends - texts.starts - 3, 0))
    ngrams = np.ndarray(
        len(texts.data), "<u4", texts.data.lower() + bytes(3), strides=1
    )
    return text_idx, (
        ngrams[texts.starts[text_idx] + offsets] * GOLDEN_GAMMA >> 64 - _NGRAM_HASH_BITS
    ).view(np.int64)


def count_byte_ngrams(raw_texts: Sequence[bytes]) -> np.ndarray:
    """Count the byte 4-grams in each hash bucket across all texts."""
    return np.bincount(
        _hash_byte_ngrams(TextBuffer(raw_texts))[1], minlength=1 << _NGRAM_HASH_BITS
    )


def rarity_bands(counts: np.ndarray) -> np.ndarray:
    """Assign each :func:`count_byte_ngrams` bucket a rarity band. Equal counts share a band."""
    values, inverse, num_buckets = np.unique(
        counts, return_inverse=True, return_counts=True
    )
    rarer_totals = np.cumsum(values * num_buckets) - values * num_buckets
    return np.searchsorted(_BAND_THRESHOLDS * counts.sum(), rarer_totals).astype(
        np.uint8
    )[inverse]


def extract_text_features(raw_texts: Sequence[bytes], bands: np.ndarray) -> np.ndarray:
    """Return one feature vector per text: an intercept and square-rooted relative frequencies.

    The frequencies need no vocabulary. They cover adjacent byte class pairs, 4-grams in each of
    the :func:`rarity_bands`, and short, long and repeated words. The last is
    ``1 / (word count + 1)``, which is 1 only for a text without words.
    """
    texts = TextBuffer(raw_texts)
    num_texts = len(raw_texts)
    class_lookup = np.zeros(256, np.uint8)
    for class_id, chars in enumerate(_BYTE_CLASSES, 1):
        class_lookup[list(chars.encode())] = class_id
    class_ids = np.frombuffer(texts.data.translate(class_lookup.tobytes()), np.uint8)
    sizes = texts.ends - texts.starts + 1
    pairs = class_ids[:-1] * (len(_BYTE_CLASSES) + 1) + class_ids[1:]
    flat_idx = np.repeat(np.arange(num_texts) * _NUM_CLASS_PAIRS, sizes) + pairs
    pair_freqs = (
        np.bincount(flat_idx, minlength=num_texts * _NUM_CLASS_PAIRS).reshape(
            num_texts, -1
        )
        / sizes[:, None]
    )
    text_idx, buckets = _hash_byte_ngrams(texts)
    band_counts = np.bincount(
        text_idx * _NUM_BANDS + bands[buckets], minlength=num_texts * _NUM_BANDS
    )
    band_freqs = band_counts.reshape(num_texts, -1) / sizes[:, None]

    words = WordTokens(texts)
    text_idx, lengths = (
        np.repeat(np.arange(num_texts), words.counts),
        words.ends - words.starts,
    )
    repeats_previous = ~(is_run_start(words.hashes) | is_run_start(text_idx))
    word_stats = [
        *(
            np.bincount(text_idx, mask, num_texts)
            for mask in (lengths < 4, lengths > 15, repeats_previous)
        ),
        *_count_repeated_ngrams(words, text_idx, 1),
        *_count_repeated_ngrams(words, text_idx, 3),
        np.ones(num_texts),
    ]
    word_freqs = np.column_stack(word_stats) / (words.counts[:, None] + 1)
    freqs = np.column_stack([np.ones(num_texts), pair_freqs, band_freqs, word_freqs])
    return np.sqrt(freqs, dtype=np.float32)


def _compute_corpus_bands(docs: DataFrame) -> np.ndarray:
    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        return (count_byte_ngrams(texts) for _, texts in iter_blocks(batches, 1 << 20))

    counts = sum_arrays(
        spread(select_bodies(docs).select("body")),
        count_ngrams,
        (1 << _NGRAM_HASH_BITS,),
    )
    return rarity_bands(counts.round())


def _featurise(docs: DataFrame, bands: np.ndarray) -> DataFrame:
    def featurise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, texts in iter_blocks(batches, 1 << 20):
            values = extract_text_features(texts, bands).ravel()
            yield append_columns(
                rows, features=to_list_column(values, [_NUM_FEATURES] * len(rows))
            )

    return spread(select_bodies(docs).select("doc_id", "body")).mapInArrow(
        featurise_batches, _FEATURE_SCHEMA
    )


def _to_feature_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return (
        batch["features"]
        .flatten()
        .to_numpy()
        .reshape(-1, _NUM_FEATURES)
        .astype(np.float64)
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


# A Statistic maps a batch's features and trusted flags to an array; an Aggregator sums the arrays.
Statistic = Callable[[np.ndarray, np.ndarray], np.ndarray]
Aggregator = Callable[[Statistic], np.ndarray]


def _sum_statistic(rows: DataFrame, statistic: Statistic) -> np.ndarray:
    def compute_batch_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        return (
            statistic(_to_feature_matrix(batch), np.asarray(batch["trusted"]))
            for batch in batches
        )

    return sum_arrays(
        rows,
        compute_batch_stats,
        statistic(np.empty((0, _NUM_FEATURES)), np.empty(0, bool)).shape,
    )


def _loss_expansions(
    weights: np.ndarray, features: np.ndarray, trusted: np.ndarray
) -> np.ndarray:
    """Expand the logistic loss for positives labelled 1, positives labelled 0 and all labelled 0.

    Each expansion is a matrix ``Q`` such that ``[1, step] Q [1, step]`` is the second-order Taylor
    approximation of the loss after a step.
    """

    def expand_loss(rows: np.ndarray) -> np.ndarray:
        margins = rows @ weights
        error_probs = _sigmoid(margins)
        half_gradient = (error_probs @ rows)[None] / 2
        half_hessian = (rows.T * (error_probs * (1 - error_probs))) @ rows / 2
        return np.block(
            [
                [np.logaddexp(0, margins).sum(), half_gradient],
                [half_gradient.T, half_hessian],
            ]
        )

    return np.stack(
        [
            expand_loss(rows)
            for rows in (-features[trusted], features[trusted], features)
        ]
    )


def _minimise_risk(
    aggregate: Aggregator, loss_coeffs: np.ndarray, penalty: float
) -> np.ndarray:
    """Find the weights that minimise the ``positive + max(0, negative)`` risk plus an L2 penalty.

    The rows of ``loss_coeffs`` combine the three losses into the two risks. The objective is convex
    but not differentiable where the negative risk is zero. Each Newton step therefore weights that
    risk just enough to bring it down to zero, and is halved until the objective decreases.
    """

    def expand_risks(weights: np.ndarray) -> np.ndarray:
        risks = np.tensordot(
            loss_coeffs, aggregate(partial(_loss_expansions, weights)), 1
        )
        affine_map = np.column_stack([weights, np.eye(_NUM_FEATURES)])
        risks[0] += penalty / 2 * affine_map.T @ affine_map
        return risks

    def evaluate_risks(risks: np.ndarray, step: np.ndarray) -> np.ndarray:
        return risks @ np.r_[1, step] @ np.r_[1, step]

    def evaluate_objective(risks: np.ndarray, step: np.ndarray) -> float:
        positive, negative = evaluate_risks(risks, step)
        return positive + max(0.0, negative)

    def newton_step(risks: np.ndarray) -> np.ndarray:
        low, high = 0.0, 1.0
        while high - low > 1e-12:
            multiplier = (low + high) / 2
            lagrangian = risks[0] + multiplier * risks[1]
            step = np.linalg.solve(lagrangian[1:, 1:], -lagrangian[0, 1:])
            low, high = (
                (multiplier, high)
                if evaluate_risks(risks, step)[1] > 0
                else (low, multiplier)
            )
        return step

    weights = zero_step = np.zeros(_NUM_FEATURES)
    risks = expand_risks(weights)
    step = newton_step(risks)
    while (
        evaluate_objective(risks, zero_step) - evaluate_objective(risks, step)
        > _TOLERANCE
    ):
        trial_risks = expand_risks(weights + step)
        if evaluate_objective(trial_risks, zero_step) < evaluate_objective(
            risks, zero_step
        ):
            weights, risks, step = weights + step, trial_risks, newton_step(trial_risks)
        else:
            step = step / 2
    return weights


def _estimate_prior(
    aggregate: Aggregator, num_positives: float, num_docs: float
) -> float:
    """Estimate the positive class prior using best-bin estimation.

    Fits a classifier to separate positives from unlabelled text. Only true positives score above
    a high enough threshold, so the ratio of the unlabelled to the positive tail fraction there is
    the prior. Uses the threshold that minimises the upper confidence bound on that ratio.
    """
    loss_coeffs = np.array([[1 / num_positives, 0, 0], [0, 0, 1 / num_docs]])
    weights = _minimise_risk(aggregate, loss_coeffs, 10 * _PENALTY / num_positives)
    thresholds = np.linspace(0, 1, 201)

    def compute_tail_fractions(features: np.ndarray, trusted: np.ndarray) -> np.ndarray:
        is_above = _sigmoid(features @ weights)[:, None] >= thresholds
        return np.stack(
            [is_above[trusted].sum(0) / num_positives, is_above.sum(0) / num_docs]
        )

    tail_fractions = aggregate(compute_tail_fractions)
    positive_tail, unlabelled_tail = tail_fractions[:, tail_fractions[0] > 0]
    margin = sum(
        math.sqrt(math.log(40) / (2 * count)) for count in (num_positives, num_docs)
    )
    best_bin = np.argmin((unlabelled_tail + margin) / positive_tail)
    return min(1.0, float(unlabelled_tail[best_bin] / positive_tail[best_bin]))


@dataclass(frozen=True)
class QualityModel:
    """A logistic model over :func:`extract_text_features`, with its bands and class prior."""

    bands: np.ndarray
    weights: np.ndarray
    prior: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and a ``score`` in [0, 1] that depends only on its text."""
        return _score_rows(self, _featurise(docs, self.bands))


def _score_rows(model: QualityModel, rows: DataFrame) -> DataFrame:
    weights = model.weights

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = _to_feature_matrix(batch)
            scores = _sigmoid((features * weights).sum(1)) * (features[:, -1] < 1)
            yield append_columns(batch.select(["doc_id"]), score=scores)

    return rows.mapInArrow(score_batches, "doc_id bigint, score double")


def _fit(aggregate: Aggregator, bands: np.ndarray, prior: float | None) -> QualityModel:
    num_positives, num_docs = aggregate(
        lambda _, trusted: np.array([trusted.sum(), len(trusted)])
    )
    if not num_positives:
        return QualityModel(bands, np.zeros(_NUM_FEATURES), prior or 0.5)
    prior = prior or _estimate_prior(aggregate, num_positives, num_docs)
    loss_coeffs = np.array(
        [[prior / num_positives, 0, 0], [0, -prior / num_positives, 1 / num_docs]]
    )
    return QualityModel(
        bands, _minimise_risk(aggregate, loss_coeffs, _PENALTY / num_positives), prior
    )


def learn_quality(
    docs: DataFrame, trusted: DataFrame, prior: float | None = None
) -> tuple[QualityModel, DataFrame]:
    """Fit a quality model on ``docs``, using the ``doc_id`` values in ``trusted`` as positives.

    All documents form the unlabelled set. ``prior`` is the positive class prior, if known. Returns
    the model and its :meth:`~QualityModel.score` output for ``docs``.

    Texts that are null, empty or have no words score 0, and long texts are not truncated. Null ids
    are never trusted. Trusted ids are deduplicated, but duplicate documents count once per
    occurrence. If no document is trusted, every text with words scores 0.5. Extra columns are
    ignored, and empty input produces empty output.
    """
    trusted_ids = trusted.select(
        col("doc_id").cast("bigint"), lit(True).alias("trusted")
    ).dropna()
    with ScratchScope(docs.sparkSession) as scope:
        bands = _compute_corpus_bands(docs)
        features_df = stage(_featurise(docs, bands))
        labelled_df = salted_lookup_join(
            features_df, trusted_ids.distinct(), ["doc_id"], ["features"]
        )
        train_df = stage_for_iteration(
            labelled_df.selectExpr("features", "trusted is true trusted")
        )
        model = _fit(partial(_sum_statistic, train_df), bands, prior)
        return model, scope.result(_score_rows(model, features_df))
