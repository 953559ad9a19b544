"""Tests for query prefiltering before exact search scans a shard's cells, on synthetic vectors."""

import numpy as np
import pyarrow as pa
import pytest

from housemill.retrieval import blocks, search

ASKED, HELD = np.random.default_rng(5).normal(size=(2, 500, 16))


def min_squared_distances(queries, corpus):
    return np.square(queries[:, None] - corpus).sum(axis=2).min(axis=1)


@pytest.mark.parametrize("scale, offset", [(1, 0), (1, 1e9), (1e37, 0), (1e-40, 0)])
def test_prefilter_keeps_threshold_ties_and_rejects_near_misses(scale, offset):
    queries = ASKED * scale + offset
    corpus = HELD * scale + offset
    thresholds = min_squared_distances(queries, corpus)
    assert blocks.mask_candidate_queries(queries, corpus, thresholds).all()
    assert not blocks.mask_candidate_queries(queries, corpus, thresholds * 0.999).any()


@pytest.mark.parametrize("far", [1e6, 1e21, 1e38])
def test_outlier_query_causes_no_false_negatives(far):
    queries = np.vstack([ASKED, HELD[:9], np.full(16, far)])
    assert blocks.mask_candidate_queries(
        queries, HELD, min_squared_distances(queries, HELD)
    ).all()


@pytest.mark.parametrize("home, finding", [(0, 7), (1, 0)])
def test_cell_search_runs_only_for_queries_with_a_match(monkeypatch, home, finding):
    original_floors = blocks.VectorShard.floors
    query_counts = []

    def spy_floors(shard, queries):
        query_counts.append(len(queries))
        return original_floors(shard, queries)

    monkeypatch.setattr(blocks.VectorShard, "floors", spy_floors)
    monkeypatch.setattr(
        search,
        "every_pair",
        lambda query_batch, shard, prepare, _: prepare(shard)(query_batch),
    )
    ids = np.arange(500)
    thresholds = min_squared_distances(ASKED, HELD) * np.where(ids < 7, 1, 0.9)
    query_batch = {
        "content": ids,
        "embedding": blocks.matrix_to_vectors(ASKED),
        "bar": thresholds,
        "home": [home] * 500,
    }
    shard = {
        "node": [1] * 500,
        "id": ids,
        "cell": ids % 9,
        "embedding": blocks.matrix_to_vectors(HELD),
    }
    results = search._search_other_shards(pa.table(query_batch), pa.table(shard), 5)
    assert results["content"].to_pylist() == list(range(finding))
    assert sum(query_counts) == finding
