"""Exact geospatial k-nearest-neighbour search on a hierarchical grid, in Spark SQL functions only.

Locations are mapped to the unit sphere, where Euclidean distance preserves great-circle ordering
and neither the poles nor the antimeridian need special handling. Level 0 is one cube around the
sphere, and each level splits the cubes of the previous one into four along each axis. A *cell*
holds the rows of one ``kind`` within a cube.

For each query point (``place``), the enclosing cells with enough rows give an initial search radius
(``reach``), and the neighbouring cells within that radius contain all candidate points (``pin``).
Dense cells are expanded into their children while the radius shrinks, so a query far from a dense
cluster computes distances only to its near edge. Only cells outside the radius are pruned.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asin,
    col,
    collect_list,
    cos,
    explode,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    radians,
    sequence,
    sin,
    sqrt,
)

from housemill.operators.joins import salted_lookup_join, union_by_name
from housemill.operators.ordering import top_per_key
from housemill.runtime import ScratchScope, map_in_parallel, stage

EARTH_RADIUS_KM = 6371.0

# About six micrometres: well above the rounding error between Euclidean and great-circle distances.
_EPSILON = "1e-12d"

_AXES = ("x", "y", "z")
_POINT_KEYS = ["kind", "lat", "long"]
_SEARCH_COLUMNS = ["place", *_POINT_KEYS, *_AXES, "reach"]


def great_circle_km(
    lat: Column, long: Column, other_lat: Column, other_long: Column
) -> Column:
    """Return the haversine distance in kilometres between two points given in degrees."""
    lat_term, long_term = (
        sin(radians(delta) / 2) ** 2 for delta in (other_lat - lat, other_long - long)
    )
    haversine = lat_term + cos(radians(lat)) * cos(radians(other_lat)) * long_term
    return 2 * EARTH_RADIUS_KM * asin(sqrt(least(haversine, lit(1.0))))


def _with_cartesian_coordinates(df: DataFrame) -> DataFrame:
    """Add coordinates on a unit sphere centred at (1, 1, 1), so that all are non-negative."""
    lat, long = radians("lat"), radians("long")
    point = cos(lat) * cos(long), cos(lat) * sin(long), sin(lat)
    return df.withColumns({axis: value + 1 for axis, value in zip(_AXES, point)})


def _norm_sql(component: str) -> str:
    """Build SQL for a Euclidean norm from a ``component`` template with ``#`` for the axis."""
    return f"sqrt({' + '.join(f'pow({component}, 2)'.replace('#', axis) for axis in _AXES)})"


# The minimum and maximum distance from a point to the bounding box of a cell's points.
_MIN_DISTANCE_SQL = _norm_sql("greatest(low_# - #, # - high_#, 0)")
_MAX_DISTANCE_SQL = _norm_sql("greatest(# - low_#, high_# - #)")


def _cube_index_sql(coordinate: str, level: str = "level") -> str:
    return f"floor(({coordinate}) * pow(4, {level} - 1))"


def _cell_key_sql(*indices: str, level: str = "level") -> str:
    """Build SQL for a cell key. Without ``indices``, uses the cell containing the row's point."""
    indices = indices or [_cube_index_sql(axis, level) for axis in _AXES]
    fields = ", ".join(f"{index} as {axis}" for index, axis in zip(indices, _AXES))
    return f"struct(kind, {level} as level, {fields})"


@dataclass(frozen=True)
class GridConfig:
    """Grid settings: cells with more than ``leaf_pins`` points are split, down to level ``depth``.

    At the default depth a cube is 10 cm wide. Neither setting affects the result.
    """

    leaf_pins: int = 16
    depth: int = 14

    def _at_all_levels(self, points: DataFrame) -> DataFrame:
        levels = points.withColumn("level", explode(sequence(lit(0), lit(self.depth))))
        return levels.withColumn("cell", expr(_cell_key_sql()))

    def _cells(self, points: DataFrame) -> DataFrame:
        """Return each ``cell`` with its ``parent``, row count (``size``) and bounding box."""
        bounds = [f"min({axis}) low_{axis}" for axis in _AXES]
        bounds += [f"max({axis}) high_{axis}" for axis in _AXES]
        should_split = (
            f"count(*) > {self.leaf_pins} and cell.level < {self.depth} crowded"
        )
        indexed = self._at_all_levels(points).withColumn(
            "parent", expr(_cell_key_sql(level="(level - 1)"))
        )
        aggs = map(expr, ("sum(size(ids)) size", should_split, *bounds))
        return indexed.groupBy("cell", "parent").agg(*aggs)

    def _rings(self, queries: DataFrame, cells: DataFrame, k: int) -> DataFrame:
        """Return one row per query point and neighbouring ``cell``, with the initial search radius."""
        eligible = cells.filter(f"size >= {k} or cell.level = 0")
        enclosing = salted_lookup_join(
            self._at_all_levels(queries), eligible, ["cell"], ["place"], "inner"
        )
        radii = enclosing.groupBy("place").agg(
            expr(f"min({_MAX_DISTANCE_SQL}) + {_EPSILON} reach")
        )
        # Use the finest cubes at least as wide as the radius, so three cover the range on each axis.
        level = f"int(greatest(least(floor(1 - log(4, reach)), {self.depth}), 0))"
        neighbours = queries.join(radii, "place").withColumn("level", expr(level))
        for axis in _AXES:
            index_range = ", ".join(
                _cube_index_sql(f"{axis} {sign} reach") for sign in "-+"
            )
            neighbours = neighbours.withColumn(
                f"ring_{axis}", expr(f"explode(sequence({index_range}))")
            )
        return neighbours.selectExpr(
            *_SEARCH_COLUMNS,
            f"{_cell_key_sql(*(f'ring_{axis}' for axis in _AXES))} cell",
        )

    def candidates(self, queries: DataFrame, points: DataFrame, k: int) -> DataFrame:
        """Pair each query point with every point whose rows could be among its ``k`` nearest."""
        cells = stage(self._cells(points))
        neighbours = stage(self._rings(queries, cells, k))
        candidate_cells = salted_lookup_join(
            neighbours, cells, ["cell"], ["place"], "inner"
        )
        resolved = []
        while True:
            frontier = stage(_prune_distant_cells(candidate_cells, k))
            resolved.append(
                frontier.filter("not unsettled").select(*_SEARCH_COLUMNS, "cell")
            )
            to_expand = frontier.filter("crowded").selectExpr(
                *_SEARCH_COLUMNS, "cell parent"
            )
            if to_expand.isEmpty():
                break
            children = salted_lookup_join(
                to_expand, cells, ["parent"], ["place"], "inner"
            )
            candidate_cells = union_by_name(
                [frontier.filter("unsettled and not crowded"), children]
            )
        cell_points = self._at_all_levels(points).selectExpr(
            "cell", "(lat, long, ids) pin"
        )
        return salted_lookup_join(
            union_by_name(resolved), cell_points, ["cell"], ["place"], "inner"
        )


def _prune_distant_cells(candidate_cells: DataFrame, k: int) -> DataFrame:
    """Tighten each search radius to a bound guaranteed to hold ``k`` rows and drop cells beyond it."""
    cumulative_size = (
        "sum(size) over (partition by place order by far rows unbounded preceding)"
    )
    upper_bound = (
        f"min(if(so_far >= {k}, far + {_EPSILON}, null)) over (partition by place)"
    )
    return (
        candidate_cells.withColumn("far", expr(_MAX_DISTANCE_SQL))
        .filter(f"{_MIN_DISTANCE_SQL} <= reach")
        .withColumn("so_far", expr(cumulative_size))
        .withColumn("reach", expr(f"least(reach, {upper_bound})"))
        .filter(f"{_MIN_DISTANCE_SQL} <= reach")
        .withColumn("unsettled", expr("max(crowded) over (partition by place)"))
        .drop("far", "so_far", "parent")
    )


def spatial_knn_join(
    queries: DataFrame,
    key: str,
    candidates: DataFrame,
    k: int,
    grid: GridConfig = GridConfig(),
) -> DataFrame:
    """Return ``rank``, ``id`` and ``distance_km`` of the ``k`` nearest candidates for each ``key``.

    Both tables need ``lat`` and ``long`` in degrees and a ``kind``; only rows of the same kind
    match. Ties go to the lower id. Rows without a kind or valid coordinates are excluded.

    Queries are deduplicated by location, and only the ``k`` lowest candidate ids are kept per
    location, so a default map pin shared by a third of the table costs no more than any other.
    """
    is_valid = (
        "kind is not null and lat between -90 and 90 and long between -180 and 180"
    )
    # Adding zero normalizes -0.0 to 0.0.
    point_exprs = ["kind", "lat + 0d lat", "long + 0d long"]
    with ScratchScope(queries.sparkSession) as scope:
        valid_candidates = candidates.filter(is_valid).selectExpr("id", *point_exprs)
        grouped = top_per_key(valid_candidates, _POINT_KEYS, ["id"], k).groupBy(
            *_POINT_KEYS
        )
        candidate_points = _with_cartesian_coordinates(
            grouped.agg(collect_list("id").alias("ids"))
        )
        inputs = [
            queries.filter(is_valid).selectExpr(key, *point_exprs),
            candidate_points,
        ]
        queries, candidate_points = map_in_parallel(queries.sparkSession, stage, inputs)
        distinct_points = _with_cartesian_coordinates(
            queries.select(*_POINT_KEYS).distinct()
        )
        query_points = stage(
            distinct_points.withColumn("place", monotonically_increasing_id())
        )

        distance = great_circle_km(*map(col, ("lat", "long", "pin.lat", "pin.long")))
        pairs = grid.candidates(query_points, candidate_points, k).select(
            "place",
            *_POINT_KEYS,
            distance.alias("distance_km"),
            explode("pin.ids").alias("id"),
        )
        nearest = stage(top_per_key(pairs, ["place"], ["distance_km", "id"], k))
        matches = salted_lookup_join(queries, nearest, _POINT_KEYS, [key], "inner")
        return scope.result(matches.select(key, "rank", "id", "distance_km"))
