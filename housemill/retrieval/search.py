"""Nearest-neighbour search between two vector tables, without materialising every pair.

Queries have a bigint key and an ``embedding``; the corpus has ``id`` and ``embedding``. All vectors
must have the same dimension and no missing values. A result has the key and ``neighbours``, an
array of ``(squared_distance, id)`` sorted by ascending distance, with ties broken by lowest id.

The plan is the same for any number of queries. Each query traverses the :mod:`.cells` tree to its
nearest (home) shard, where its k-th nearest vector sets a distance threshold (``bar``). Other
shards only return hits within that threshold. Approximate search shuffles each query to a few of
them. Exact search may need any shard, so it cross joins query batches and shards via :mod:`.tiles`.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    inline,
    posexplode,
    sort_array,
    struct,
)

from housemill.functions.identity import fingerprint
from housemill.operators.joins import salted_lookup_join, union_by_name
from housemill.operators.ordering import top_per_key
from housemill.retrieval import blocks
from housemill.retrieval.cells import IndexLayout, grow_tree, in_tiles
from housemill.retrieval.tiles import every_pair, pack_query_batches, pack_by_key
from housemill.runtime import stage, run_in_parallel

NEIGHBOURS = 5

_HITS_SQL_TYPE = "array<struct<squared_distance: double, id: bigint, cell: bigint>>"
_HITS_ARROW_TYPE = pa.list_(
    pa.struct({"squared_distance": pa.float64(), "id": pa.int64(), "cell": pa.int64()})
)
_TRAVERSAL_SCHEMA = (
    "id bigint, node bigint, distance double, floor double, reach double"
)


def with_content_key(vectors: DataFrame, key: str) -> DataFrame:
    """Select ``id`` and ``embedding``, adding the root ``node`` and a ``content`` fingerprint."""
    root_df = vectors.selectExpr(f"{key} id", "embedding", "0L node")
    return root_df.withColumn("content", fingerprint(["embedding"]))


def limit_duplicate_vectors(vectors: DataFrame, count: int) -> DataFrame:
    """Keep the ``count`` lowest ids per distinct vector, as the rest always lose the tie-break."""
    return top_per_key(vectors, ["content"], ["id"], count).drop("rank")


def deduplicate_queries(queries: DataFrame, key: str) -> DataFrame:
    """Return one query per distinct vector."""
    return stage(limit_duplicate_vectors(with_content_key(queries, key), 1))


def expand_to_duplicate_queries(
    queries: DataFrame, key: str, found: DataFrame
) -> DataFrame:
    """Join the result for each distinct vector back to all queries with that vector."""
    query_keys = with_content_key(queries, key).selectExpr(f"id {key}", "content")
    return salted_lookup_join(
        query_keys, stage(found), ["content"], [key], "inner"
    ).drop("content")


def _select_probe_cells(
    queries: pa.Table, centroids: pa.Table, count: int, probes: int
) -> pa.ListArray:
    """Select the cells each query probes in a shard, fewer as the shard's ``rank`` increases."""
    centroids = centroids.sort_by("cell")
    matrices = (
        blocks.vectors_to_matrix(table["embedding"]) for table in (queries, centroids)
    )
    order = np.argsort(
        blocks.approximate_squared_distances(*matrices)[0], axis=1, kind="stable"
    )
    # Probe at least as many cells as requested neighbours, so every query has enough candidates.
    probe_counts = np.maximum(np.ceil(probes / queries["rank"].to_numpy()), count)
    mask = np.arange(len(centroids)) < probe_counts[:, None]
    return blocks.to_list_array(
        centroids["cell"].to_numpy()[order[mask]], mask.sum(axis=1)
    )


def _make_shard_searcher(
    rows: pa.Table, count: int, probes: int | None = None
) -> Callable[[pa.Table], pa.ChunkedArray]:
    """Build a function that returns each query's top hits in a shard, within its ``bar`` if set.

    It searches the query's ``cells`` if present, or the cells selected by ``probes`` from the
    centroid rows (those with a null id). Otherwise it searches all cells.
    """
    corpus, centroids = (
        rows.filter(predicate(rows["id"])) for predicate in (pc.is_valid, pc.is_null)
    )
    corpus = corpus.sort_by("id")
    ids = corpus["id"].to_numpy()
    cells = corpus["cell"].to_numpy()
    cell_ids = np.unique(cells)
    members = [np.flatnonzero(cells == cell_id) for cell_id in cell_ids]
    shard = blocks.VectorShard(
        ids, blocks.vectors_to_matrix(corpus["embedding"]), members
    )

    def search(queries: pa.Table) -> pa.ListArray:
        vectors = blocks.vectors_to_matrix(queries["embedding"])
        if probes:
            queries = queries.append_column(
                "cells", _select_probe_cells(queries, centroids, count, probes)
            )
        if "cells" in queries.column_names:
            probe_cells = queries["cells"].combine_chunks()
            lower_bounds = np.full((len(queries), len(cell_ids)), np.inf)
            lower_bounds[
                probe_cells.value_parent_indices(),
                np.searchsorted(cell_ids, probe_cells.flatten()),
            ] = 0
            nearest_cells = np.searchsorted(cell_ids, pc.list_element(probe_cells, 0))
        else:
            nearest_cells, lower_bounds = shard.floors(vectors)
        thresholds = (
            queries["bar"].to_numpy() if "bar" in queries.column_names else np.inf
        )
        query_idx, hit_ids, distances = shard.search(
            vectors, nearest_cells, lower_bounds, count, thresholds
        )
        fields = [distances, hit_ids, cells[np.searchsorted(ids, hit_ids)]]
        hits = pa.StructArray.from_arrays(fields, ["squared_distance", "id", "cell"])
        return blocks.to_list_array(
            hits, np.bincount(query_idx, minlength=len(queries))
        )

    def search_in_chunks(queries: pa.Table) -> pa.ChunkedArray:
        chunks = blocks.iter_row_slices(len(queries), len(cell_ids))
        return pa.chunked_array(
            [search(queries[chunk]) for chunk in chunks], _HITS_ARROW_TYPE
        )

    return search_in_chunks


def _explode_routes(routes: DataFrame) -> DataFrame:
    """Explode ``nodes`` to one row per query and node, with the node's ``rank`` by distance."""
    exploded = routes.selectExpr(
        "* except (nodes)", "posexplode(nodes) as (rank, node)"
    )
    return exploded.withColumn("rank", col("rank") + 1)


def _merge_top_hits(count: int, *found: DataFrame) -> DataFrame:
    """Merge per-shard results into each query's top ``count`` hits."""
    hits = union_by_name(df.select("content", inline("hits")) for df in found)
    top_hits = top_per_key(hits, ["content"], ["squared_distance", "id"], count)
    sorted_hits = sort_array(collect_list(struct("squared_distance", "id", "cell")))
    return top_hits.groupBy("content").agg(sorted_hits.alias("hits"))


def _mask_candidate_shards(
    queries: pa.Table, shard_ids: np.ndarray, centroids: np.ndarray, radii: np.ndarray
) -> np.ndarray:
    """Flag the shards, excluding ``home``, that may hold a vector within each query's threshold."""
    _, lower_bounds, _ = blocks.compute_distance_bounds(
        blocks.vectors_to_matrix(queries["embedding"]), centroids, radii
    )
    thresholds, home_shards = (
        queries[name].to_numpy()[:, None] for name in ("bar", "home")
    )
    return (lower_bounds <= thresholds) & (home_shards != shard_ids)


def _make_shard_router(nodes: pa.Table) -> Callable[[pa.Table], pa.Table]:
    """Build a function that returns the shards in ``nodes`` that a query batch must search."""
    ids = nodes["id"].to_numpy()
    radii = nodes["radius"].to_numpy()
    centroids = blocks.vectors_to_matrix(nodes["embedding"])
    return lambda batch: pa.table(
        {"node": ids[_mask_candidate_shards(batch, ids, centroids, radii).any(axis=0)]}
    )


def _search_other_shards(
    query_batches: DataFrame, shards: DataFrame, count: int
) -> DataFrame:
    """Return the ``hits`` within each query's threshold from shards other than its ``home``."""

    def make_batch_searcher(shard: pa.Table) -> Callable[[pa.Table], pa.Table]:
        search = _make_shard_searcher(shard, count)
        vectors = blocks.vectors_to_matrix(shard["embedding"])
        centroid = vectors.mean(axis=0, keepdims=True)
        radius = np.sqrt(
            sum(blocks.approximate_squared_distances(vectors, centroid)).max()
        )

        def search_batch(batch: pa.Table) -> pa.Table:
            queries = batch.filter(
                _mask_candidate_shards(
                    batch, shard["node"][0].as_py(), centroid, radius
                )[:, 0]
            )
            query_vectors = blocks.vectors_to_matrix(queries["embedding"])
            thresholds = queries["bar"].to_numpy()
            queries = queries.filter(
                blocks.mask_candidate_queries(query_vectors, vectors, thresholds)
            )
            results = queries.select(["content"]).append_column("hits", search(queries))
            return results.filter(pc.greater(pc.list_value_length(results["hits"]), 0))

        return search_batch

    return every_pair(
        query_batches,
        shards,
        make_batch_searcher,
        f"content binary, hits {_HITS_SQL_TYPE}",
    )


@dataclass(frozen=True)
class CellSearch(ABC):
    """Storage-independent base class for searching shards through a tree of ``levels``."""

    levels: Sequence[DataFrame]
    layout: IndexLayout

    @abstractmethod
    def _cell_count(self) -> int:
        """Return the total number of cells across all shards."""

    @abstractmethod
    def _centres_on(self, routed_queries: DataFrame) -> DataFrame:
        """Return centroids (``node``, ``cell``, ``embedding``) for at least the queried shards."""

    @abstractmethod
    def _contenders(self, routed_queries: DataFrame, count: int) -> DataFrame:
        """Return ``node``, ``cell``, ``id`` and ``embedding`` for all candidate neighbours."""

    def nearest(
        self, queries: DataFrame, key: str, count: int = NEIGHBOURS
    ) -> DataFrame:
        """Return the exact nearest neighbours of every query."""
        return expand_to_duplicate_queries(
            queries, key, self._exact(deduplicate_queries(queries, key), count)
        )

    def _exact(self, unique_queries: DataFrame, count: int) -> DataFrame:
        home_routes = _route_to_nearest_node(self._descend(unique_queries, count)).drop(
            "nodes"
        )
        home_hits = self._set_bars(
            home_routes, self._contenders(home_routes, count), count
        )
        if not self.levels:
            return _hits_to_neighbours(home_hits.filter("size(hits) > 0"))
        num_batches = math.ceil(home_hits.count() / self.layout.shelf_rows)
        query_batches, node_groups = run_in_parallel(
            home_hits.sparkSession,
            lambda: pack_query_batches(home_hits.drop("hits"), num_batches),
            lambda: pack_by_key(
                self.levels[-1], "node", self.levels[-1].count() // self.layout.fan_out
            ),
        )
        shard_ids = stage(
            every_pair(
                query_batches, node_groups, _make_shard_router, "node bigint"
            ).distinct()
        )
        candidates = self._contenders(shard_ids, count).join(
            broadcast(shard_ids), "node", "left_semi"
        )
        shards = pack_by_key(candidates, "node", shard_ids.count())
        return _hits_to_neighbours(
            _merge_top_hits(
                count, home_hits, _search_other_shards(query_batches, shards, count)
            )
        )

    def _approximate(
        self, unique_queries: DataFrame, count: int, probes: int | None
    ) -> DataFrame:
        """Search approximately, selecting cells within each task to avoid shuffling cell lists."""
        routes = self._descend(unique_queries, count)
        probes = self._probes(probes)
        centroids = self._centres_on(_explode_routes(routes)).select(
            "node", "cell", "embedding"
        )
        shard_rows = union_by_name(
            [self._contenders(_explode_routes(routes), count), centroids]
        )
        home_hits = self._set_bars(
            _route_to_nearest_node(routes), shard_rows, count, probes
        )
        if not self.levels:
            return _hits_to_neighbours(home_hits.filter("size(hits) > 0"))
        other_routes = _explode_routes(home_hits.drop("home", "hits")).filter(
            "rank > 1"
        )
        return _hits_to_neighbours(
            _merge_top_hits(
                count, home_hits, self._visit(other_routes, shard_rows, count, probes)
            )
        )

    def _probes(self, probes: int | None) -> int:
        return probes or math.ceil(1.25 * math.sqrt(self._cell_count()))

    def _descend(self, unique_queries: DataFrame, count: int) -> DataFrame:
        """Beam search the tree and add each query's nearest shards as ``nodes``, nearest first.

        A node is pruned if another is guaranteed to hold ``count`` nearer vectors. Each level keeps
        the nearest remaining nodes, with a beam width that grows with the level's size. The top
        levels that fit in one task together are traversed in a single pass.
        """
        level_sizes = [children.count() for children in self.levels]
        beam_widths = [max(count, size.bit_length() + 2) for size in level_sizes]
        top_depth = sum(
            total <= self.layout.shelf_rows for total in accumulate(level_sizes)
        )
        routes = unique_queries.selectExpr("* except (node)", "array(node) nodes")
        if top_depth:
            routes = stage(
                _route_queries(
                    unique_queries,
                    self.levels[:top_depth],
                    count,
                    beam_widths[:top_depth],
                    self.layout,
                )
            )
        for children, beam_width in zip(
            self.levels[top_depth:], beam_widths[top_depth:]
        ):
            steps = _route_to_children(
                _explode_routes(routes), children, count, beam_width, self.layout
            )
            threshold = F.min("reach").over(Window.partitionBy("id"))
            sorted_nodes = expr("sort_array(collect_list((distance, node))).node")
            nodes = F.slice(sorted_nodes, 1, beam_width).alias("nodes")
            beam_df = (
                steps.withColumn("reach", threshold)
                .filter("floor <= reach")
                .groupBy("id")
                .agg(nodes)
            )
            routes = stage(unique_queries.drop("node").join(beam_df, "id"))
        return routes

    def _route(
        self, unique_queries: DataFrame, count: int, probes: int | None
    ) -> tuple[DataFrame, DataFrame]:
        """Return the routed queries with their nearest ``cells``, and the cell centroids.

        Fewer cells are probed in farther shards. ``searched`` is the number of vectors in the
        selected cells, summed from their centroids' ``size``.
        """
        probes = self._probes(probes)

        def assign_cells(queries: pa.Table, centroids: pa.Table) -> pa.Table:
            if not len(queries) or not len(centroids):
                return pa.table({})
            cells = _select_probe_cells(queries, centroids, count, probes)
            sizes = (
                centroids["size"]
                .take(pc.index_in(cells.flatten(), centroids["cell"]))
                .to_numpy()
            )
            vector_counts = np.add.reduceat(sizes, cells.offsets.to_numpy()[:-1])
            with_cells = queries.drop_columns(["rank", "lane"]).append_column(
                "cells", cells
            )
            return with_cells.append_column("searched", [vector_counts])

        routed_queries = _explode_routes(self._descend(unique_queries, count))
        query_ddl = routed_queries.drop("rank").schema.toNullable().toDDL()
        schema = f"{query_ddl}, cells array<bigint>, searched bigint"
        centroids = self._centres_on(routed_queries)
        return (
            stage(
                in_tiles(routed_queries, centroids, assign_cells, schema, self.layout)
            ),
            centroids,
        )

    def _set_bars(
        self,
        home_routes: DataFrame,
        shard_rows: DataFrame,
        count: int,
        probes: int | None = None,
    ) -> DataFrame:
        """Search each query's ``home`` shard, adding its ``hits`` and the threshold ``bar``."""
        query_columns = home_routes.drop("rank").columns
        home_hits = self._visit(
            home_routes, shard_rows, count, probes, query_columns
        ).withColumnRenamed("node", "home")
        threshold_expr = (
            f"nvl(get(hits.squared_distance, {count - 1}), double('inf')) bar"
        )
        return stage(home_hits.selectExpr("*", threshold_expr))

    def _visit(
        self,
        routed_queries: DataFrame,
        shard_rows: DataFrame,
        count: int,
        probes: int | None = None,
        kept: Sequence[str] = ("content",),
        restore: Callable[[pa.Table], pa.Table] | None = None,
    ) -> DataFrame:
        """Search each routed query's shard and return its ``kept`` columns and top ``hits``."""

        def search(queries: pa.Table, rows: pa.Table) -> pa.Table:
            if not len(queries):
                return pa.table({})
            if len(rows):
                hits = _make_shard_searcher(
                    restore(rows) if restore else rows, count, probes
                )(queries)
            else:
                hits = pa.array([[]] * len(queries), _HITS_ARROW_TYPE)
            return queries.select(list(kept)).append_column("hits", hits)

        schema = f"{routed_queries.select(*kept).schema.toNullable().toDDL()}, hits {_HITS_SQL_TYPE}"
        # With batches at least as large as a shard, replicated shards are no larger than the queries.
        layout = replace(
            self.layout, lane_rows=max(self.layout.lane_rows, self.layout.shelf_rows)
        )
        return in_tiles(routed_queries, shard_rows, search, schema, layout)

    def _search(
        self,
        routed_queries: DataFrame,
        shard_rows: DataFrame,
        count: int,
        restore: Callable[[pa.Table], pa.Table] | None = None,
    ) -> DataFrame:
        """Return each query's top ``hits``. ``restore`` decodes ``shard_rows`` if encoded."""
        return _merge_top_hits(
            count, self._visit(routed_queries, shard_rows, count, restore=restore)
        )


def _route_to_nearest_node(routes: DataFrame) -> DataFrame:
    return routes.selectExpr("*", "get(nodes, 0) node", "1 rank")


def _hits_to_neighbours(found: DataFrame) -> DataFrame:
    neighbours = "transform(hits, hit -> (hit.squared_distance, hit.id)) neighbours"
    return found.selectExpr("content", neighbours)


def _compute_traversal_steps(
    vectors: np.ndarray, nodes: pa.Table, count: int, beam_width: int
) -> list[np.ndarray]:
    """Return ``_TRAVERSAL_SCHEMA`` fields for candidate ``nodes``, with query row indices as ids."""
    centroids = blocks.vectors_to_matrix(nodes["embedding"])
    radii = nodes["radius"].to_numpy()
    distances, lower_bounds, upper_bounds = blocks.compute_distance_bounds(
        vectors, centroids, radii
    )
    thresholds = np.where(nodes["size"].to_numpy() >= count, upper_bounds, np.inf).min(
        axis=1
    )
    is_candidate = lower_bounds <= thresholds[:, None]
    is_candidate &= (
        distances
        <= np.sort(np.where(is_candidate, distances, np.inf))[:, :beam_width][:, -1:]
    )
    query_idx, node_idx = np.nonzero(is_candidate)
    return [
        query_idx,
        nodes["id"].to_numpy()[node_idx],
        distances[is_candidate],
        lower_bounds[is_candidate],
        thresholds[query_idx],
    ]


def _route_queries(
    unique_queries: DataFrame,
    levels: Sequence[DataFrame],
    count: int,
    beam_widths: Sequence[int],
    layout: IndexLayout,
) -> DataFrame:
    """Add each query's nearest ``nodes`` in the last level. All ``levels`` must fit in one task."""
    query_schema = unique_queries.drop("node").schema.toNullable()

    def traverse_tree(queries: pa.Table, tree: pa.Table) -> pa.Table:
        if not len(queries) or not len(tree):
            return pa.table({})
        vectors = blocks.vectors_to_matrix(queries["embedding"])
        depths = tree["depth"].to_numpy()
        parents = tree["parent"].to_numpy()
        query_idx = np.arange(len(queries))
        nodes = queries["node"].to_numpy()
        for depth, beam_width in enumerate(beam_widths):
            steps = []
            for parent in np.intersect1d(nodes, parents[depths == depth]):
                parent_query_idx = query_idx[nodes == parent]
                children = tree.filter((depths == depth) & (parents == parent))
                local_idx, *fields = _compute_traversal_steps(
                    vectors[parent_query_idx], children, count, beam_width
                )
                steps.append((parent_query_idx[local_idx], *fields))
            query_idx, nodes, distances, lower_bounds, upper_bounds = map(
                np.concatenate, zip(*steps)
            )
            thresholds = np.full(len(queries), np.inf)
            np.minimum.at(thresholds, query_idx, upper_bounds)
            order = np.lexsort((nodes, distances, query_idx))
            order = order[(lower_bounds <= thresholds[query_idx])[order]]
            order = order[blocks.mask_first_n_per_group(query_idx[order], beam_width)]
            query_idx, nodes = query_idx[order], nodes[order]
        node_lists = blocks.to_list_array(
            nodes, np.bincount(query_idx, minlength=len(queries))
        )
        return queries.select(query_schema.names).append_column("nodes", node_lists)

    tree = union_by_name(
        children.selectExpr(
            "* except (node)", "node parent", f"{depth} depth", "0L node"
        )
        for depth, children in enumerate(levels)
    )
    return in_tiles(
        unique_queries,
        tree,
        traverse_tree,
        f"{query_schema.toDDL()}, nodes array<bigint>",
        layout,
    )


def _route_to_children(
    routed_queries: DataFrame,
    children: DataFrame,
    count: int,
    beam_width: int,
    layout: IndexLayout,
) -> DataFrame:
    """Return each query's candidate children and ``reach``, a bound covering ``count`` vectors."""

    def score_children(queries: pa.Table, nodes: pa.Table) -> pa.Table:
        if not len(queries) or not len(nodes):
            return pa.table({})
        query_idx, *fields = _compute_traversal_steps(
            blocks.vectors_to_matrix(queries["embedding"]), nodes, count, beam_width
        )
        names = ["id", "node", "distance", "floor", "reach"]
        return pa.table([queries["id"].take(query_idx), *fields], names)

    return in_tiles(
        routed_queries.select("node", "id", "embedding"),
        children,
        score_children,
        _TRAVERSAL_SCHEMA,
        layout,
    )


@dataclass(frozen=True)
class CellIndex(CellSearch):
    """A reusable index of a corpus, clustered into k-means cells and staged in scratch space."""

    centres: DataFrame
    members: DataFrame

    @classmethod
    def build(
        cls, corpus: DataFrame, count: int, layout: IndexLayout = IndexLayout()
    ) -> CellIndex:
        """Build an index for searches of up to ``count`` neighbours."""
        candidates = stage(
            limit_duplicate_vectors(with_content_key(corpus, "id"), count).drop(
                "content"
            )
        )
        levels, shards = grow_tree(candidates, layout, count)
        centroids = shards.filter("id is null").drop("id")
        members = shards.dropna(subset="id")
        return cls(levels, layout, centroids, members)

    def _cell_count(self) -> int:
        return self.centres.count()

    def _centres_on(self, routed_queries: DataFrame) -> DataFrame:
        return self.centres

    def _contenders(self, routed_queries: DataFrame, count: int) -> DataFrame:
        return self.members


def _prepare_queries_and_index(
    queries: DataFrame, key: str, corpus: DataFrame, count: int, layout: IndexLayout
) -> list[DataFrame | CellIndex]:
    return run_in_parallel(
        corpus.sparkSession,
        lambda: deduplicate_queries(queries, key),
        lambda: CellIndex.build(corpus, count, layout),
    )


def nearest(
    queries: DataFrame,
    key: str,
    corpus: DataFrame,
    count: int = NEIGHBOURS,
    layout: IndexLayout = IndexLayout(),
) -> DataFrame:
    """Return each query's exact nearest neighbours, pruning cells that cannot contain one."""
    unique_queries, index = _prepare_queries_and_index(
        queries, key, corpus, count, layout
    )
    return expand_to_duplicate_queries(
        queries, key, index._exact(unique_queries, count)
    )


def find_approximate_neighbours(
    queries: DataFrame,
    key: str,
    corpus: DataFrame,
    count: int = NEIGHBOURS,
    probes: int | None = None,
    layout: IndexLayout = IndexLayout(),
) -> DataFrame:
    """Return each query's approximate nearest neighbours by probing only its nearest cells.

    Searches ``probes`` cells in the nearest shard, half as many in the next, and so on. By
    default, ``probes`` grows with the square root of the number of cells.
    """
    unique_queries, index = _prepare_queries_and_index(
        queries, key, corpus, count, layout
    )
    return expand_to_duplicate_queries(
        queries, key, index._approximate(unique_queries, count, probes)
    )


def find_corpus_neighbours(
    corpus: DataFrame,
    count: int = NEIGHBOURS,
    probes: int | None = None,
    layout: IndexLayout = IndexLayout(),
) -> DataFrame:
    """Return the approximate nearest neighbours of every corpus vector, excluding itself."""
    results = find_approximate_neighbours(
        corpus, "id", corpus, count + 1, probes, layout
    )
    without_self = expr(
        f"slice(filter(neighbours, other -> other.id != id), 1, {count})"
    )
    return results.withColumn("neighbours", without_self)


def explode_neighbours(found: DataFrame, key: str, id_column: str = "id") -> DataFrame:
    """Explode a search result to one row per neighbour, with a 1-based ``rank``."""
    exploded = found.select(key, posexplode("neighbours").alias("at", "match"))
    return exploded.selectExpr(
        key, "at + 1 rank", f"match.id {id_column}", "match.squared_distance"
    )
