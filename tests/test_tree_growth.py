"""Tests for the data shuffled while building the index tree, using synthetic vectors."""

from collections import Counter

import numpy as np
import pytest

from housemill.retrieval import blocks, cells
from housemill.runtime import stage
from tests.test_search import table

POINTS = np.random.default_rng(4).normal(size=(240, 4)).astype("float32")


def build_and_verify_tree(spark, points, layout):
    """Build a tree, verify it by routing each point to its nearest child, and return its levels."""
    root_df = stage(
        table(spark, dict(enumerate(points.tolist()))).selectExpr("*", "0L node")
    )
    levels, assigned_df = cells.partition_into_shards(root_df, layout)
    nodes = [0] * len(points)
    for level in (level_df.collect() for level_df in levels):
        nearest_children = [
            min(
                (np.linalg.norm(point - c.embedding), c.id)
                for c in level
                if c.node == node
            )
            for point, node in zip(points.astype(float), nodes)
        ]
        nodes = [node for _, node in nearest_children]
        assert {child.id: child.size for child in level} == Counter(nodes)
        radii = {node: distance for distance, node in sorted(nearest_children)}
        assert {child.id: child.radius for child in level} == pytest.approx(radii)
    assert sorted(assigned_df.select("id", "node").collect()) == list(enumerate(nodes))
    assert max(Counter(nodes).values()) <= layout.shelf_rows
    return levels


def test_vectors_are_assigned_to_nodes_without_shuffle(spark, sent_to_tiles):
    tile_inputs = sent_to_tiles(cells)
    assert (
        len(
            build_and_verify_tree(
                spark, POINTS, cells.IndexLayout(shelf_rows=60, fan_out=3)
            )
        )
        > 1
    )
    assert not tile_inputs


def test_assignment_uses_tiles_when_centroids_exceed_shard_size(spark, sent_to_tiles):
    tile_inputs = sent_to_tiles(cells)
    build_and_verify_tree(
        spark, POINTS[:12], cells.IndexLayout(shelf_rows=4, fan_out=2)
    )
    assert tile_inputs


@pytest.mark.parametrize("offset", [0, 1e9])
def test_nearest_centroid_is_exact_and_breaks_ties_by_lowest_index(offset):
    points, centroids = (
        matrix.round().astype(float) + offset for matrix in (POINTS, POINTS[:9])
    )
    expected = np.square(points[:, None] - centroids).sum(axis=2).argmin(axis=1)
    assert list(blocks.find_nearest_centroids_exact(points, centroids)) == list(
        expected
    )
