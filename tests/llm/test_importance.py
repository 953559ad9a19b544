"""Test importance resampling against a reference implementation. Inline texts are synthetic."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from housemill.llm.crc import batch_crc32
from housemill.llm.importance import (
    ResamplingConfig,
    feature_buckets,
    rank_by_importance,
    resample,
)
from housemill.llm.queries import resampled_documents
from tests.llm.support import (
    documents,
    collect_multiset,
    make_edge_case_rows,
    make_passage,
    stored,
    sliding_windows,
)

RESULT_COLUMNS = ("doc_id", "n_features", "weight", "score", "rank")


def words_of(text):
    return re.findall(
        rb"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").encode().lower()
    )


def reference_hash_buckets(text, config):
    ngrams = (
        ngram
        for size in range(config.longest_run)
        for ngram in sliding_windows(words_of(text), size + 1)
    )
    return [zlib.crc32(b" ".join(ngram)) % config.buckets for ngram in ngrams]


def reference_ranks(rows, targets, config=ResamplingConfig()):
    corpus_counts, target_counts = (
        Counter(
            bucket
            for _, text in texts
            for bucket in reference_hash_buckets(text, config)
        )
        for texts in (rows, targets)
    )
    totals = (
        corpus_counts.total() + config.buckets,
        target_counts.total() + config.buckets,
    )
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * totals[0]
                / ((corpus_counts[b] + 1) * totals[1])
            )
        )
        for b in corpus_counts
    }
    too_short, eligible = [], []
    for doc_id, text in rows:
        buckets = reference_hash_buckets(text, config)
        weight = sum(map(log_ratios.get, buckets)) // max(len(buckets), 1)
        hash_key = ":".join(
            str(part) for part in (config.seed, doc_id) if part is not None
        )
        uniform = (
            int(hashlib.sha256(hash_key.encode()).hexdigest()[:8], 16) + 0.5
        ) / 2**32
        score = weight + math.floor(-1000 * math.log(-math.log(uniform)))
        group = eligible if len(words_of(text)) >= config.fewest_words else too_short
        group.append((doc_id, len(buckets), weight, score))
    eligible.sort(key=lambda row: (-row[3], row[0] is None, row[0] or 0))
    sample_size = len(eligible) * config.percent // 100
    sampled = [(*row, rank) for rank, row in enumerate(eligible[:sample_size], 1)]
    return Counter(
        sampled + [(*row, None) for row in eligible[sample_size:] + too_short]
    )


@settings(deadline=None)
@given(st.lists(st.binary(max_size=300), max_size=12))
@example([b"", b"x" * 64, b"y" * 64, b"z" * 65, bytes(range(256)) * 1000])
def test_batch_crc32_matches_zlib(strings):
    column = pa.array([b"sliced off", *strings], pa.large_binary())[1:]
    assert batch_crc32(column).tolist() == [zlib.crc32(value) for value in strings]


@settings(deadline=None)
@given(st.lists(st.text("aAb1é İ-_\n\x00", max_size=20), min_size=1), st.integers(1, 4))
def test_ngrams_respect_document_boundaries_and_count_repeats(texts, max_ngram_size):
    config = ResamplingConfig(buckets=97, longest_run=max_ngram_size)
    result = feature_buckets([text.encode() for text in texts], config)
    assert Counter(
        pair for doc_indices, buckets in result for pair in zip(doc_indices, buckets)
    ) == Counter(
        (i, bucket)
        for i, text in enumerate(texts)
        for bucket in reference_hash_buckets(text, config)
    )


def test_query_matches_reference(spark, data_dir):
    rows = stored(data_dir, "documents", "doc_id", "text")
    result = resampled_documents(spark, data_dir)
    assert result.dtypes == [(name, "bigint") for name in RESULT_COLUMNS]
    items = stored(data_dir, "benchmark", "item_id", "text")
    assert collect_multiset(result, "*") == reference_ranks(rows, items)


@pytest.mark.parametrize(
    "targets", [[], [(1, None), (1, make_passage("odd", 60)), (None, "")]]
)
def test_ranking_handles_edge_cases_ties_and_hot_key(spark, like_a_cluster, targets):
    # Identical texts under many IDs differ only in their Gumbel noise, which produces tied scores.
    rows = [(n, make_passage("same", 19 + n % 3)) for n in range(-300, 300)]
    rows += [
        *make_edge_case_rows(),
        (907, "w" * 200_000),
        *[(908, make_passage("hot", 30))] * 300,
    ]
    config = ResamplingConfig(percent=80)
    result = rank_by_importance(
        documents(spark, rows), documents(spark, targets), config
    )
    assert collect_multiset(result, *RESULT_COLUMNS) == reference_ranks(
        rows, targets, config
    )


def test_resample_returns_full_rows_similar_to_target(spark):
    similar_rows = [(n, make_passage(n, 200, vocabulary=20)) for n in range(50)]
    docs = documents(
        spark, similar_rows * 2 + [(n, make_passage(n, 200)) for n in range(50, 950)]
    )
    target = documents(spark, [(0, make_passage("target", 100_000, vocabulary=20))])
    sampled = collect_multiset(
        resample(docs, target, ResamplingConfig(percent=10)), "*"
    )
    assert sampled.total() == 100 and sampled <= collect_multiset(docs, "*")
    assert sum(count for (doc_id, *_), count in sampled.items() if doc_id < 50) > 70


def test_empty_input_returns_no_rows(spark):
    assert (
        resample(
            documents(spark, []), documents(spark, make_edge_case_rows()[:3])
        ).count()
        == 0
    )
