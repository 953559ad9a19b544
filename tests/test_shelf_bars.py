"""Tests for shard search with distance thresholds from other shards, using synthetic vectors."""

import numpy as np
import pytest

from housemill.retrieval.blocks import VectorShard
from tests.test_search import brute_force_neighbours


@pytest.mark.parametrize("bar", [-1, 1, 2, np.inf])
def test_shard_search_applies_inclusive_distance_threshold(bar):
    points, queries = np.split(
        np.random.default_rng(4).normal(size=(240, 6)).round(), [200]
    )
    shard = VectorShard(np.arange(200), points, np.split(np.arange(200), 10))
    query_indices, ids, distances = shard.search(
        queries, *shard.floors(queries), 3, np.full(40, bar)
    )
    ground_truth = brute_force_neighbours(
        dict(enumerate(queries)), dict(enumerate(points)), 3
    )
    expected = [
        (query_index, *hit)
        for query_index, hits in ground_truth.items()
        for hit in hits
        if hit[0] <= bar
    ]
    assert list(zip(query_indices, distances, ids)) == expected
