"""Clusters vectors with hierarchical k-means so that a search only scans a few clusters.

The same algorithm is used at every scale and trains on all vectors. Tree nodes are split by
k-means with a bounded fan-out until each fits in one task. Such a node is a *shard*, and its task
partitions it into small *cells*. All centroids are stored in tables. At most one shard's worth of
them is sent to the tasks, so that vectors can be assigned to nodes without a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    least,
    lit,
    pmod,
    xxhash64,
)

from housemill.operators.joins import lookup_join
from housemill.retrieval.blocks import (
    matrix_to_vectors,
    vectors_to_matrix,
    paired_squared_distances,
    find_nearest_centroids_exact,
    fit_k_means,
    find_nearest_centroids,
    squared_norms,
)
from housemill.runtime import stage

SEED = 123

_CENTROIDS_SCHEMA = "node bigint, id bigint, embedding array<double>, weight double, wanted bigint, count bigint"


@dataclass(frozen=True)
class IndexLayout:
    """Index sizing: maximum vectors per shard, target vectors per cell and queries per task.

    At 384 dimensions, a full shard of ``shelf_rows`` vectors is 30 MB. In a stored index, no cell
    has more than ``cell_limit`` vectors unless they are all identical.
    """

    shelf_rows: int = 20_000
    cell_rows: int = 48
    fan_out: int = 64
    lane_rows: int = 2_000
    cell_limit: int = 128

    def __post_init__(self) -> None:
        if not 2 <= self.fan_out <= self.shelf_rows / 2:
            raise ValueError(
                "The fan-out must lie between 2 and half the rows of a shelf."
            )
        if self.cell_limit < 1:
            raise ValueError("A cell must be allowed a vector.")


def squared_distance(left_col: str, right_col: str) -> Column:
    """Return the squared distance between two vector columns, using the same summation as search."""

    @arrow_udf("double")
    def compute_distance(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            squared_norms(vectors_to_matrix(left) - vectors_to_matrix(right))
        )

    return compute_distance(left_col, right_col)


def in_tiles(
    probe_df: DataFrame,
    build_df: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    layout: IndexLayout = IndexLayout(),
) -> DataFrame:
    """Cogroup both DataFrames by ``node``, salting skewed nodes, and apply ``func`` to each group.

    Rows of ``probe_df`` get a salt (``lane``) from their ``id``. Rows of ``build_df``, which must
    be bounded per node, are replicated for each salt. The salt counts are broadcast because a
    shuffle by node would send all of the root's rows to one task.
    """
    salt_counts_df = probe_df.groupBy("node").agg(
        ceil(F.count("*") / layout.lane_rows).alias("lanes")
    )
    sides = (
        (probe_df, "pmod(xxhash64(id), lanes)"),
        (build_df, "explode(sequence(0, lanes - 1))"),
    )
    salted, replicated = (
        lookup_join(df, broadcast(salt_counts_df), ["node"], "inner")
        .selectExpr(*df.columns, f"{salt_expr} lane")
        .groupBy("node", "lane")
        for df, salt_expr in sides
    )
    return salted.cogroup(replicated).applyInArrow(func, schema)


def _max_node_size(sizes: DataFrame) -> int:
    return sizes.agg(F.max("count")).collect()[0][0] or 0


def fit_centroids(
    points_df: DataFrame,
    wanted: Column,
    layout: IndexLayout,
    seed: int = SEED,
    sizes: DataFrame | None = None,
    split: Callable[[pa.Table], Iterator[pa.Table]] | None = None,
) -> DataFrame:
    """Fit ``wanted`` centroids, at most the fan-out, to all points of each ``node``.

    Each task reduces a shard's worth of points to weighted centroids, which are reduced again until
    a node's centroids fit in one task (Guha et al., "Clustering Data Streams", 2000). Pass
    ``sizes`` if each node's ``count`` is already known.

    To fit several views of the same points, ``split`` turns a task's points into one table per
    view, each with its own ``node``. The points are then shuffled only once for all views.
    """

    def reduce_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("id")
        node, k, count = (tile[name][0].as_py() for name in ("node", "wanted", "count"))
        vectors = vectors_to_matrix(tile["embedding"])
        weights = tile["weight"].to_numpy()
        centroids = fit_k_means(vectors, weights, k, seed)
        weights = np.bincount(
            find_nearest_centroids(vectors, centroids), weights, len(centroids)
        )
        num_centroids = np.count_nonzero(weights)
        return pa.table(
            {
                "node": np.full(num_centroids, node),
                "id": tile["id"][:num_centroids],
                "embedding": matrix_to_vectors(centroids[weights > 0]),
                "weight": weights[weights > 0],
                "wanted": np.full(num_centroids, k),
                "count": np.full(
                    num_centroids, math.ceil(count / layout.shelf_rows) * k
                ),
            }
        )

    def reduce_views(tile: pa.Table) -> pa.Table:
        return pa.concat_tables(map(reduce_tile, split(tile)))

    sizes = points_df.groupBy("node").count() if sizes is None else sizes
    sizes = sizes.withColumn("wanted", wanted.cast("bigint"))
    weighted_df = lookup_join(
        points_df.withColumn("weight", lit(1.0)), broadcast(sizes), ["node"], "inner"
    )
    max_node_rows = _max_node_size(sizes)
    reducer = reduce_views if split else reduce_tile
    while True:
        tile_id = pmod(xxhash64("id", "count"), ceil(col("count") / layout.shelf_rows))
        weighted_df = (
            weighted_df.withColumn("tile", tile_id)
            .groupBy("node", "tile")
            .applyInArrow(reducer, _CENTROIDS_SCHEMA)
        )
        if max_node_rows <= layout.shelf_rows:
            return weighted_df.select("node", "id", "embedding")
        max_node_rows = math.ceil(max_node_rows / layout.shelf_rows) * layout.fan_out
        reducer = reduce_tile


def _assignment_schema(points_df: DataFrame) -> str:
    return f"{points_df.select('id', 'embedding').schema.toDDL()}, node bigint, radius double"


def assign_to_nearest_child(
    points_df: DataFrame, children_df: DataFrame, layout: IndexLayout
) -> DataFrame:
    """Assign each point to the nearest child of its ``node``, with the distance as ``radius``."""

    def assign(points: pa.Table, children: pa.Table) -> pa.Table:
        if not len(points):
            return pa.table({})
        children = children.sort_by("id")
        vectors = vectors_to_matrix(points["embedding"])
        centroids = vectors_to_matrix(children["embedding"])
        child_idx = find_nearest_centroids(vectors, centroids)
        assigned = points.select(["id", "embedding"]).append_column(
            "node", children["id"].take(child_idx)
        )
        return assigned.append_column(
            "radius", [np.sqrt(paired_squared_distances(vectors, centroids, child_idx))]
        )

    return in_tiles(
        points_df, children_df, assign, _assignment_schema(points_df), layout
    )


def _assign_through_levels(
    points_df: DataFrame, levels: Sequence[pa.Table]
) -> DataFrame:
    """Like :func:`assign_to_nearest_child`, but map-side, through levels that fit in one task."""

    def traverse_tree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = [
            (
                level["node"].to_numpy(),
                level["id"].to_numpy(),
                vectors_to_matrix(level["embedding"]),
            )
            for level in levels
        ]
        for batch in filter(len, batches):
            vectors = vectors_to_matrix(batch["embedding"])
            nodes = batch["node"].to_numpy()
            for parents, ids, centroids in tree:
                child_idx = np.empty(len(batch), int)
                for node in np.unique(nodes):
                    in_node = nodes == node
                    children = np.flatnonzero(parents == node)
                    child_idx[in_node] = children[
                        find_nearest_centroids_exact(
                            vectors[in_node], centroids[children]
                        )
                    ]
                nodes = ids[child_idx]
            assigned = batch.drop_columns("node").append_column("node", pa.array(nodes))
            radii = np.sqrt(paired_squared_distances(vectors, centroids, child_idx))
            yield assigned.append_column("radius", pa.array(radii))

    return points_df.select("id", "embedding", "node").mapInArrow(
        traverse_tree, _assignment_schema(points_df)
    )


def partition_into_shards(
    points_df: DataFrame, layout: IndexLayout, max_duplicates: int = 1
) -> tuple[list[DataFrame], DataFrame]:
    """Split nodes until each fits in one task, and return the tree levels and assigned points.

    ``points_df`` has a ``node``, a unique ``id`` and an ``embedding`` shared by at most
    ``max_duplicates`` rows, and should be cheap to rescan. Each level lists the children of every
    parent ``node``, with their ``id``, centroid (``embedding``), cluster ``radius`` and ``size``.
    """
    num_children = least(
        ceil(2 * col("count") / layout.shelf_rows), lit(layout.fan_out)
    )
    levels = []
    collected_levels = ()
    assigned_df = points_df
    sizes = points_df.groupBy("node").count()
    while _max_node_size(sizes) > max(layout.shelf_rows, max_duplicates):
        centroids_df = stage(
            fit_centroids(assigned_df, num_children, layout, sizes=sizes)
        )
        if sum(map(len, collected_levels)) + centroids_df.count() <= layout.shelf_rows:
            collected_levels = (*collected_levels, centroids_df.toArrow().sort_by("id"))
            assigned_df = _assign_through_levels(points_df, collected_levels)
        else:
            points_df = assigned_df = stage(
                assign_to_nearest_child(assigned_df, centroids_df, layout)
            )
            collected_levels = ()
        node_stats_df = assigned_df.groupBy(col("node").alias("id")).agg(
            F.max("radius").alias("radius"), F.count("*").alias("size")
        )
        levels.append(stage(centroids_df.join(node_stats_df, "id")))
        assigned_df = assigned_df.drop("radius")
        sizes = levels[-1].selectExpr("id node", "size count")
    return levels, assigned_df


def grow_tree(
    points_df: DataFrame, layout: IndexLayout, max_duplicates: int
) -> tuple[list[DataFrame], DataFrame]:
    """Return the tree levels from :func:`partition_into_shards` and the shards split into cells.

    Within a shard, each point is assigned a ``cell``. Rows with a null id are cell centroids.
    """
    levels, points_df = partition_into_shards(points_df, layout, max_duplicates)

    def partition_into_cells(shard: pa.Table) -> pa.Table:
        shard = shard.select(["node", "id", "embedding"]).sort_by("id")
        vectors = vectors_to_matrix(shard["embedding"])
        num_cells = math.ceil(len(shard) / layout.cell_rows)
        centroids = fit_k_means(vectors, np.ones(len(shard)), num_cells, SEED)
        nonempty_cells, first_idx, cell_idx = np.unique(
            find_nearest_centroids(vectors, centroids), True, True
        )
        # Use the lowest member id as the cell id.
        cell_ids = shard["id"].take(first_idx)
        centroid_vectors = matrix_to_vectors(centroids[nonempty_cells]).cast(
            shard["embedding"].type
        )
        node = shard["node"][: len(nonempty_cells)]
        centroid_rows = pa.table(
            {"node": node, "embedding": centroid_vectors, "cell": cell_ids}
        )
        member_rows = shard.append_column("cell", cell_ids.take(cell_idx))
        return pa.concat_tables([member_rows, centroid_rows], promote_options="default")

    vector_type = points_df.schema["embedding"].dataType.simpleString()
    schema = f"node bigint, id bigint, embedding {vector_type}, cell bigint"
    return levels, stage(
        points_df.groupBy("node").applyInArrow(partition_into_cells, schema)
    )


def _with_cell(
    vectors_df: DataFrame, centroids: np.ndarray, means: np.ndarray
) -> DataFrame:
    """Add the ``cell`` of the nearest centroid and the ``squared_distance`` to the cell's mean."""

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            matrix = vectors_to_matrix(batch["embedding"])
            cells = find_nearest_centroids(matrix, centroids)
            assigned = batch.append_column("cell", pa.array(cells, pa.int32()))
            distances = pa.array(paired_squared_distances(matrix, means, cells))
            yield assigned.append_column("squared_distance", distances)

    schema = "id bigint, embedding array<float>, cell int, squared_distance double"
    return vectors_df.select("id", "embedding").mapInArrow(assign_cells, schema)


def _lloyd_step(
    vectors_df: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, float, float]:
    """Return the cell means and the total squared distances to the centroids and to the means."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(centroids), centroids.shape[1] + 2))
        for batch in filter(len, batches):
            matrix = vectors_to_matrix(batch["embedding"])
            cells = find_nearest_centroids(matrix, centroids)
            residuals = matrix - centroids[cells]
            stats = np.column_stack(
                [np.ones(len(cells)), squared_norms(residuals), residuals]
            )
            np.add.at(totals, cells, stats)
        yield pa.record_batch(
            {"entry": np.arange(totals.size), "total": totals.ravel()}
        )

    partials_df = vectors_df.select("embedding").mapInArrow(
        compute_partial_sums, "entry bigint, total double"
    )
    sums = (
        partials_df.groupBy("entry")
        .agg(F.sum("total").alias("total"))
        .toArrow()
        .sort_by("entry")
    )
    sizes, costs, residual_sums = np.hsplit(
        sums["total"].to_numpy().reshape(len(centroids), -1), [1, 2]
    )
    shifts = residual_sums / np.maximum(sizes, 1)
    return (
        centroids + shifts,
        costs.sum(),
        costs.sum() - (sizes * np.square(shifts)).sum(),
    )


@dataclass(frozen=True)
class Clustering:
    """Each vector's ``cell`` and ``squared_distance`` to its centroid, the mean of that cell."""

    members: DataFrame
    centres: np.ndarray


def cluster_vectors(
    vectors_df: DataFrame, num_cells: int, seed: int = SEED, tolerance: float = 0.002
) -> Clustering:
    """Cluster vectors into at most ``num_cells`` cells with flat k-means.

    Lloyd iterations over all vectors refine the centroids until reassigning every vector to its
    nearest centroid would reduce the total squared distance by less than a ``tolerance`` fraction.
    """
    layout = IndexLayout(
        shelf_rows=max(IndexLayout.shelf_rows, 2 * num_cells), fan_out=max(num_cells, 2)
    )
    points_df = vectors_df.selectExpr("0L node", "id", "embedding")
    centroids_df = fit_centroids(points_df, lit(num_cells), layout, seed)
    centroids = vectors_to_matrix(centroids_df.toArrow().sort_by("id")["embedding"])
    if not len(centroids):
        return Clustering(_with_cell(vectors_df, centroids, centroids), centroids)
    means, _, cost = _lloyd_step(vectors_df, centroids)
    while True:
        next_means, reassigned_cost, next_cost = _lloyd_step(vectors_df, means)
        if reassigned_cost >= (1 - tolerance) * cost:
            return Clustering(_with_cell(vectors_df, centroids, means), means)
        centroids = means
        means = next_means
        cost = next_cost
