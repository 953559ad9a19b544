"""Tests for the data shuffled by vector search, using synthetic vectors."""

from dataclasses import replace

import numpy as np
import pytest

from housemill.retrieval import cells, search
from tests.test_search import brute_force_neighbours, neighbours, table

MULTI_SHARD_LAYOUT = cells.IndexLayout(shelf_rows=120, cell_rows=8, fan_out=8)
POINTS = dict(
    enumerate(np.random.default_rng(3).normal(size=(400, 8)).astype("float32").tolist())
)
QUERIES = {key: [-value for value in POINTS[key]] for key in range(30)}


@pytest.fixture(scope="module")
def index(spark):
    return search.CellIndex.build(table(spark, POINTS), 5, MULTI_SHARD_LAYOUT)


@pytest.mark.parametrize(
    "layout", [MULTI_SHARD_LAYOUT, cells.IndexLayout(shelf_rows=4, fan_out=2)]
)
def test_approximate_search_does_not_shuffle_cell_lists(
    spark, index, sent_to_tiles, layout
):
    queries_df = table(spark, QUERIES)
    tile_inputs = sent_to_tiles(search)
    results = replace(index, layout=layout)._approximate(
        search.deduplicate_queries(queries_df, "id"), 5, 99
    )
    results = neighbours(search.expand_to_duplicate_queries(queries_df, "id", results))
    ground_truth = brute_force_neighbours(QUERIES, POINTS, 5)
    assert (
        np.mean([hit in results[key] for key in QUERIES for hit in ground_truth[key]])
        > 0.9
    )
    assert tile_inputs and not any("cells" in columns for columns, _ in tile_inputs)


def test_exact_search_does_not_replicate_queries_per_shard(spark, index, sent_to_tiles):
    tile_inputs = sent_to_tiles(search)
    assert neighbours(
        index.nearest(table(spark, QUERIES), "id")
    ) == brute_force_neighbours(QUERIES, POINTS, 5)
    assert index.levels and max(row_count for _, row_count in tile_inputs) == len(
        QUERIES
    )
