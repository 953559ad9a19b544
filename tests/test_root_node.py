"""Tests for root node skew: all vectors start in one node but must not end up in one task."""

import pytest
from pyspark.sql.functions import lit

from housemill.retrieval.cells import (
    IndexLayout,
    fit_centroids,
    assign_to_nearest_child,
)
from tests.test_scale import executed_plan


@pytest.mark.parametrize("step", ["fit", "assign"])
def test_vectors_are_not_partitioned_by_node_alone(spark, like_a_cluster, step):
    embedding_expr = "cast(array(id) as array<float>) embedding"
    points_df = spark.range(300).selectExpr("id div 300 node", "id", embedding_expr)
    layout = IndexLayout(shelf_rows=100, fan_out=4, lane_rows=50)
    if step == "fit":
        result_df = fit_centroids(points_df, lit(4), layout)
    else:
        children_df = spark.range(4).selectExpr(
            "id div 4 node", "id", "array(id * 80d) embedding"
        )
        result_df = assign_to_nearest_child(points_df, children_df, layout)
    plan = executed_plan(result_df)
    assert "BroadcastHashJoin" in plan and "hashpartitioning(xxhash64(node" not in plan
    assert "SortMergeJoin" not in plan
