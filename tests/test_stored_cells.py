"""Tests for maintenance and quantised search of a persisted cell index, against brute force."""

import re

import numpy as np
import pytest

from housemill.plans import retrieval
from housemill.retrieval import search
from housemill.retrieval.cells import IndexLayout
from housemill.schemas import CHAT_MESSAGES, LISTING_VECTORS
from tests.test_search import (
    brute_force_neighbours,
    validate_and_measure_recall,
    neighbours,
    table,
    read_valid_vectors,
)

SMALL_LAYOUT = IndexLayout(
    shelf_rows=60, cell_rows=6, fan_out=4, lane_rows=100, cell_limit=12
)


def generate_point_cluster(seed, ids, mean=0.0, std=1.0):
    points = np.random.default_rng(seed).normal(mean, std, (len(ids), 4))
    return dict(zip(ids, points.astype(np.float32).tolist()))


def test_second_search_reuses_persisted_index(spark, data_dir, tmp_path, monkeypatch):
    first_rows = retrieval.nearest_listings_exact(
        spark, data_dir, index=str(tmp_path)
    ).collect()
    monkeypatch.setattr(search, "grow_tree", None)
    second_rows = retrieval.nearest_listings_exact(
        spark, data_dir, index=str(tmp_path)
    ).collect()
    queries = read_valid_vectors(data_dir, CHAT_MESSAGES)
    corpus = read_valid_vectors(data_dir, LISTING_VECTORS)
    assert (
        validate_and_measure_recall(
            second_rows, queries, corpus, brute_force_neighbours(queries, corpus, 5)
        )
        == 1
    )
    assert (
        sorted(first_rows) == sorted(second_rows) and len(list(tmp_path.iterdir())) == 1
    )
