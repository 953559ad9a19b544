"""Test the quality classifier. Low-quality samples are deliberately corrupted synthetic text."""

import random
import re
import string

import numpy as np
import pytest

from housemill.llm import quality
from housemill.llm.quality import (
    learn_quality,
    rarity_bands,
    count_byte_ngrams,
    extract_text_features,
)
from tests.llm.support import (
    documents,
    collect_multiset,
    make_edge_case_rows,
    make_words,
)


def make_web_text(seed, is_good):
    words = make_words(seed, 40 + seed % 200)
    if is_good:
        sentences = (
            " ".join(words[start : start + 9]) for start in range(0, len(words), 9)
        )
        return ". ".join(map(str.capitalize, sentences))
    return [" | ".join(words), "!! ".join(words).upper(), " ".join(words[:3] * 50)][
        seed % 3
    ]


def make_mixed_corpus(good_share, size):
    """Return texts, their true quality labels and a mask of the labeled positives."""
    rng = random.Random(0)
    labels = np.array([rng.random() < good_share for _ in range(size)])
    is_labeled = labels & [rng.random() < 0.3 for _ in range(size)]
    return (
        [make_web_text(seed, is_good) for seed, is_good in enumerate(labels)],
        labels,
        is_labeled,
    )


def fitted(texts, is_labeled, prior):
    encoded = list(map(str.encode, texts))
    bands = rarity_bands(count_byte_ngrams(encoded))
    features = extract_text_features(encoded, bands).astype(float)
    return features, quality._fit(
        lambda statistic: statistic(features, is_labeled), bands, prior
    )


def test_features_cover_full_text_and_are_independent_of_batch():
    texts = [
        b"",
        b"one",
        make_web_text(1, True).encode() * 300,
        b"\xff\n\n",
        b"one one one one",
    ]
    bands = rarity_bands(count_byte_ngrams(texts))
    batch_features = extract_text_features(texts, bands)
    assert np.array_equal(
        batch_features,
        np.vstack([extract_text_features([text], bands) for text in texts]),
    )
    assert not np.array_equal(
        batch_features[2], extract_text_features([texts[2] + b"###"], bands)[0]
    )


@pytest.mark.parametrize("good_share", [0.3, 0.6, 0.9])
def test_recovers_prior_and_classes_without_negative_labels(good_share):
    texts, labels, is_labeled = make_mixed_corpus(good_share, 1500)
    features, model = fitted(texts, is_labeled, prior=None)
    assert model.prior == pytest.approx(labels.mean(), abs=0.04)
    assert ((features @ model.weights > 0) == labels)[~is_labeled].mean() > 0.97


def test_fit_minimizes_non_negative_risk():
    texts, labels, is_labeled = make_mixed_corpus(0.6, 300)
    features, model = fitted(texts, is_labeled, prior := 0.75)
    weights = model.weights

    def compute_risks(weights):
        margins = features @ weights
        penalty = quality._PENALTY / is_labeled.sum() / 2 * weights @ weights
        negative_losses = np.logaddexp(0, margins)
        negative_risk = (
            negative_losses.mean() - prior * negative_losses[is_labeled].mean()
        )
        return (
            prior * np.logaddexp(0, -margins[is_labeled]).mean() + penalty,
            negative_risk,
        )

    fitted_risk = compute_risks(weights)[0] + max(0, compute_risks(weights)[1])
    perturbations = np.random.default_rng(0).normal(0, 0.1, (300, len(weights)))
    perturbed_risks = [compute_risks(weights + delta) for delta in perturbations]
    assert all(
        positive + max(0, negative) > fitted_risk - 2e-4
        for positive, negative in perturbed_risks
    )
    # The prior is overstated, so the negative risk could fall far below zero; the fit keeps it at 0.
    assert compute_risks(10 * weights)[1] < -0.1 and compute_risks(weights)[
        1
    ] == pytest.approx(0, abs=1e-3)


def test_scoring_handles_edge_cases_and_depends_only_on_text(spark, like_a_cluster):
    texts, labels, is_labeled = make_mixed_corpus(0.7, 300)
    rows = [*enumerate(texts), *make_edge_case_rows()]
    positive_rows = [
        (doc_id, None) for doc_id in [None, *np.flatnonzero(is_labeled).tolist()] * 2
    ]
    model, scores = learn_quality(
        documents(spark, rows), documents(spark, positive_rows)
    )
    result = collect_multiset(scores, "doc_id", "score")
    assert result.total() == len(rows) and all(0 <= score <= 1 for _, score in result)
    scores_by_id = dict(result.keys())
    assert (
        np.mean(
            [
                (scores_by_id[doc_id] >= 0.5) == is_good
                for doc_id, is_good in enumerate(labels)
            ]
        )
        > 0.97
    )
    rescored = model.score(documents(spark, [(77, texts[3]), (78, "")]))
    assert dict(rescored.collect()) == pytest.approx(
        {77: scores_by_id[3], 78: scores_by_id[901]}
    )


def test_prose_like_gibberish_scores_low_and_matches_local_fit(spark):
    texts, labels, is_labeled = make_mixed_corpus(0.7, 600)
    rng = random.Random(1)
    texts = [text.replace("é", "i").replace("É", "I") for text in texts]
    for doc_id in np.flatnonzero(labels)[:40]:
        texts.append(
            re.sub("[a-z]", lambda _: rng.choice(string.ascii_lowercase), texts[doc_id])
        )
    texts += ["", " "]
    positive_docs = documents(
        spark, [(doc_id, None) for doc_id in np.flatnonzero(is_labeled).tolist()]
    )
    _, scored = learn_quality(documents(spark, list(enumerate(texts))), positive_docs)
    scores = np.array([score for _, score in sorted(scored.collect())])
    assert scores[600:].max() < 0.5 and not scores[-2:].any()
    assert ((scores[:600] >= 0.5) == labels).mean() > 0.97
    features, model = fitted(texts, np.r_[is_labeled, np.zeros(42, bool)], prior=None)
    assert scores[:-2] == pytest.approx(
        1 / (1 + np.exp(-features[:-2] @ model.weights)), abs=1e-6
    )


def test_empty_tables(spark):
    docs = documents(spark, [(1, "words")])
    empty_docs = documents(spark, [])
    assert learn_quality(docs, empty_docs)[1].collect() == [(1, 0.5)]
    assert learn_quality(empty_docs, docs)[1].collect() == []
