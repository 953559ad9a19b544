"""Compare comparable-listing results with a brute-force search. Inline locations are synthetic."""

import random
from math import asin, cos, radians, sin, sqrt

import pytest
from pyspark.sql.functions import col

from housemill.operators.ordering import top_per_key
from housemill.operators.spatial import GridConfig, great_circle_km, spatial_knn_join
from housemill.plans import features_sql, pricing, pricing_sql
from housemill.schemas import LAND, PRICE_REQUESTS
from tests.support import (
    assert_same_rows,
    make_listing_folder,
    query_duckdb,
    read_table_rows,
)


def reference_haversine_km(origin, target):
    lat_term, long_term = (
        sin(radians(target[axis] - origin[axis]) / 2) ** 2 for axis in ("lat", "long")
    )
    long_scale = cos(radians(origin["lat"])) * cos(radians(target["lat"]))
    return 2 * 6371 * asin(sqrt(lat_term + long_scale * long_term))


def on_the_map(row):
    lat, long = row["lat"], row["long"]
    return None not in (lat, long) and abs(lat) <= 90 and abs(long) <= 180


def test_valid_requests_get_nearest_listings_of_same_kind(spark, rough_dir):
    segments = {
        "land": ("zoned_for", query_duckdb(rough_dir, features_sql.LAND_FEATURE_ROWS)),
        "property": (
            "subcategory",
            query_duckdb(rough_dir, features_sql.PROPERTY_FEATURE_ROWS),
        ),
    }
    requests_by_id = {
        row["request_id"]: row for row in read_table_rows(rough_dir, PRICE_REQUESTS)
    }
    expected = []
    for request in filter(
        on_the_map, query_duckdb(rough_dir, pricing_sql.VALIDATED_REQUESTS)
    ):
        kind_col, listings = segments[request["form"]]
        candidates = sorted(
            (reference_haversine_km(request, row), row["id"], row["price"], row["area"])
            for row in filter(on_the_map, listings)
            if row[kind_col] == requests_by_id[request["request_id"]][kind_col]
            and (row["price"] or 0) > 0
        )
        for rank, neighbor in enumerate([] if request["error"] else candidates[:5], 1):
            fields = dict(zip(("distance_km", "id", "price", "area"), neighbor))
            expected.append(
                {"request_id": request["request_id"], "rank": rank, **fields}
            )
    assert len(expected) > 1000
    assert_same_rows(pricing.comparable_listings(spark, rough_dir), expected)


def test_search_crosses_antimeridian_and_has_no_distance_limit(spark, tmp_path):
    land_listing = {"subcategory": LAND, "zoned_for": "Farm", "price": 1, "lat": 0}
    listings = [
        land_listing | {"long": long} for long in (170, -179.5, -179.5, -0.5, 180.5)
    ]
    listings += [
        land_listing | {"long": 179.5, "price": 0},
        land_listing | {"long": 179.5, "zoned_for": "farm"},
    ]
    form = {"form": "land", "lat": "0", "long": "179.5"}
    form |= dict.fromkeys(("city", "neighborhood", "area"), "1")
    requests = [form | {"request_id": 1, "zoned_for": "Farm"}] * 2
    requests += [form | {"request_id": 2, "zoned_for": "Moon"}]
    folder = make_listing_folder(tmp_path, listings, price_requests=requests)
    actual_df = pricing.comparable_listings(spark, folder)
    assert [
        (row.id, round(row.distance_km)) for row in sorted(actual_df.collect())
    ] == [
        (2, 111),
        (3, 111),
        (1, 1056),
        (4, 20015),
    ]


def make_locations_df(spark, points, kinds="a"):
    rows = [
        (i, kinds[i % len(kinds)], *map(float, point))
        for i, point in enumerate(points, 1)
    ]
    return spark.createDataFrame(rows, "id long, kind string, lat double, long double")


def search(queries_df, listings_df, count=5, grid=GridConfig()):
    return spatial_knn_join(
        queries_df.withColumnRenamed("id", "key"), "key", listings_df, count, grid
    )


@pytest.mark.parametrize("per_pin", [10, 1000])
def test_equidistant_points_break_ties_by_lowest_id(spark, per_pin):
    west, east = (32, 34.75), (32, 35.25)
    listings_df = make_locations_df(
        spark, [west, east] * per_pin + [east, west] * per_pin, kinds="ab"
    )
    neighbors = sorted(
        search(
            make_locations_df(spark, [(32, 35)] * 2, kinds="ab"), listings_df
        ).collect()
    )
    assert [row.id for row in neighbors] == [1, 3, 5, 7, 9, 2, 4, 6, 8, 10]
    assert len({row.distance_km for row in neighbors}) == 1


@pytest.mark.parametrize(
    ("count", "grid"), [(5, GridConfig()), (23, GridConfig(leaf_pins=2, depth=4))]
)
def test_knn_join_matches_brute_force_at_poles_and_antimeridian(
    spark, written_plans, count, grid
):
    rng = random.Random(count)

    def random_point():
        lat, long = rng.choice(
            [(90, 0), (-90, 77), (0, 180), (0, -180), (32, 35), (-32, -145)]
        )
        step = rng.choice([0, 1e-9, 1e-5, 0.25, 9])
        lat, long = (coord + step * rng.randint(-4, 4) for coord in (lat, long))
        long = rng.uniform(-180, 180) if abs(lat) > 89 else (long + 180) % 360 - 180
        return max(-90, min(lat, 90)), (
            rng.choice([long, -long]) if abs(long) == 180 else long
        )

    signed_zeros = [(0.0, 0.0), (-0.0, -0.0)] * 3
    listings_df = make_locations_df(
        spark,
        [random_point() for _ in range(1500)] + signed_zeros,
        kinds="a" * 700 + "b",
    )
    queries_df = make_locations_df(
        spark, [random_point() for _ in range(200)] + signed_zeros, kinds="aaabc"
    )
    pairs_df = queries_df.toDF("key", "kind", "from_lat", "from_long").join(
        listings_df, "kind"
    )
    distance = great_circle_km(*map(col, ("from_lat", "from_long", "lat", "long")))
    distances_df = pairs_df.select("key", "id", distance.alias("distance_km"))
    actual_df = search(queries_df, listings_df, count, grid)
    expected_df = top_per_key(
        distances_df, ["key"], ["distance_km", "id"], count
    ).select(actual_df.columns)
    assert sorted(actual_df.collect()) == sorted(expected_df.collect())
    plans = "".join(written_plans.values())
    assert not any(
        node in plans for node in ("EvalPython", "InArrow", "Cartesian", "NestedLoop")
    )


def test_grid_prunes_candidates_for_queries_outside_dense_cluster(spark, monkeypatch):
    rng = random.Random(0)
    original_candidates = GridConfig.candidates
    candidate_counts = []

    def spy_candidates(*args):
        candidates_df = original_candidates(*args)
        candidate_counts.append(candidates_df.count())
        return candidates_df

    monkeypatch.setattr(GridConfig, "candidates", spy_candidates)
    listings_df = make_locations_df(
        spark, [(rng.gauss(32, 0.01), rng.gauss(35, 0.01)) for _ in range(10_000)]
    )
    queries_df = make_locations_df(
        spark, [(rng.gauss(32, 0.1), rng.gauss(35, 0.1)) for _ in range(100)]
    )
    assert (
        search(queries_df, listings_df).count() == 500
        and candidate_counts[0] < 100 * 40
    )
