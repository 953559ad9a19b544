"""Test bottom-k sketches against exact shingle sets, using synthetic texts."""

from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col

from housemill.llm.fingerprints import (
    BottomK,
    fingerprint_documents,
    from_fingerprint,
    merge_fingerprints,
)
from tests.llm.support import (
    documents,
    collect_multiset,
    make_edge_case_rows,
    make_passage,
    make_words,
    sliding_windows,
)


def reference_shingles(text):
    words = tuple((text or "").lower().encode().split())
    return set(sliding_windows(words, min(5, len(words)))) if words else set()


def reference_sketch(shingles, size=128):
    def hash_shingle(words, value=42):
        for word in words:
            value = xxhash.xxh64_intdigest(word, value)
        return value >> 1

    return tuple(sorted(map(hash_shingle, shingles))[:size])


def collect_sketch_estimates(spark, pairs, bottom_k=BottomK()):
    texts = spark.createDataFrame(pairs, "one string, other string")
    left, right = col("one"), col("other")
    sketches = texts.select(
        *(bottom_k.sketch(name).alias(name) for name in texts.columns)
    )
    metrics = bottom_k.resemblance(left, right), bottom_k.containment(left, right)
    return sketches.select(*metrics, bottom_k.distinct_shingles(left)).collect()


def compute_exact_metrics(left, right):
    left = reference_shingles(left)
    right = reference_shingles(right)
    return (
        len(left & right) / len(left | right),
        len(left & right) / len(left),
        len(left),
    )


@pytest.mark.parametrize("part_shingles", [7, 4096])
def test_sketch_keeps_lowest_shingle_hashes_for_any_chunk_size(spark, part_shingles):
    rows = [
        *make_edge_case_rows(),
        (1, "Too  SHORT"),
        (2, "la " * 500),
        (3, make_passage("five", 5)),
    ]
    result = fingerprint_documents(
        documents(spark, rows), BottomK(part_shingles=part_shingles)
    )
    expected = [
        (doc_id, reference_sketch(reference_shingles(text))) for doc_id, text in rows
    ]
    assert collect_multiset(result, "doc_id", "sketch") == Counter(expected)
    assert not result.where(from_fingerprint("fingerprint") != col("sketch")).count()
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Python", "Pandas", "Arrow", "Exchange"))


def test_metrics_are_exact_until_sketch_is_full(spark):
    words = make_words("short", 160)
    pairs = [
        (" ".join(words[:100]), " ".join(words[start:][:120]))
        for start in range(0, 120, 10)
    ]
    assert collect_sketch_estimates(spark, pairs) == [
        compute_exact_metrics(*pair) for pair in pairs
    ]
    blank_pairs = [(None, " "), ("", "word"), ("word", None)]
    assert collect_sketch_estimates(spark, blank_pairs) == [
        (1, 1, 0),
        (0, 1, 0),
        (0, 0, 1),
    ]


def test_estimates_for_long_texts_have_low_bias_and_variance(spark):
    texts = (make_words(seed, 4000) for seed in range(100))
    pairs = [
        (" ".join(words[:2000]), " ".join(words[20 * i :]))
        for i, words in enumerate(texts)
    ]
    estimates = np.array(collect_sketch_estimates(spark, pairs))
    exact = np.array([compute_exact_metrics(*p) for p in pairs])
    errors = (estimates - exact) / [1, 1, 2000]
    assert (np.abs(errors.mean(axis=0)) < [0.01, 0.015, 0.025]).all()
    assert (errors.std(axis=0) < [0.045, 0.06, 0.11]).all()


def test_containment_is_null_for_much_smaller_text(spark):
    assert collect_sketch_estimates(
        spark, [(make_passage("book", 5), make_passage("book", 50_000))]
    ) == [(0, None, 1)]


def test_merged_sketches_match_sketch_of_shingle_union(spark, like_a_cluster):
    rows = [(n % 3 or None, make_passage(n % 40, 10 + n)) for n in range(120)] + [
        (7, ""),
        (8, "a b"),
    ]
    merged = merge_fingerprints(
        fingerprint_documents(documents(spark, rows)), ["doc_id"]
    )
    assert set(collect_multiset(merged, "doc_id", "sketch")) == {
        (
            key,
            reference_sketch(
                set().union(
                    *(
                        reference_shingles(text)
                        for doc_id, text in rows
                        if doc_id == key
                    )
                )
            ),
        )
        for key, _ in rows
    }


def test_empty_input_returns_no_rows(spark):
    assert (
        merge_fingerprints(
            fingerprint_documents(documents(spark, [])), ["doc_id"]
        ).count()
        == 0
    )
