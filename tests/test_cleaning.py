from collections import Counter
from datetime import date

import pytest

from housemill.operators import cleaning
from housemill.plans import cleaning as plans
from housemill.plans.cleaning_sql import EXACT_DIMENSION_GROWTH
from housemill.schemas import LAND, RAW_LISTINGS
from tests.support import (
    make_data_folder,
    make_df,
    collect_rows,
    make_raw_listing,
    query_duckdb,
)


def cleaned(spark, rows, *columns, **options):
    listings = cleaning.clean(make_df(spark, RAW_LISTINGS, rows), **options)
    return sorted(listings.select("id", *columns).collect())


@pytest.mark.parametrize(
    ("subcategory", "low", "high"),
    [
        ("Villas for Sale", 10_000, 175_000),
        (None, 10_000, 175_000),
        (LAND, 5_000, 1_000_000),
    ],
)
def test_price_band_bounds_are_inclusive(spark, subcategory, low, high):
    prices = [low - 1, low, high, high + 1]
    rows = [
        make_raw_listing(price, price=str(price), subcategory=subcategory)
        for price in prices
    ]
    assert cleaned(spark, rows) == [(low,), (high,)]


def test_keeps_all_prices_when_price_bands_are_disabled(spark):
    rows = [make_raw_listing(1, price=None), make_raw_listing(2, price="9" * 12)]
    assert cleaned(spark, rows, "price", price_bands=None) == [
        (1, 0),
        (2, 999_999_999_999),
    ]


def test_mean_imputation_runs_after_deduplication_and_before_downstream_filters(spark):
    rows = [
        make_raw_listing(1, long=10.0),
        make_raw_listing(1, long=10.0, country="differs only in an unused column"),
        make_raw_listing(2, long=20.0, price="1"),
        make_raw_listing(3, long=90.0, owner=None),
        make_raw_listing(4, long=90.0, batch_date=date(2025, 3, 2)),
        make_raw_listing(5, long=None, lat=1.0),
    ]
    assert cleaned(spark, rows, "long", "lat") == [
        (1, 10, 31.5),
        (4, 90, 31.5),
        (5, 15, 1),
    ]


def test_mean_imputation_skips_null_neighborhoods(spark):
    rows = [
        make_raw_listing(1, neighborhood=None),
        make_raw_listing(2, neighborhood=None, long=None),
    ]
    assert cleaned(spark, rows) == [(1,)]


def test_land_area_takes_precedence_even_when_non_numeric(spark):
    rows = [
        make_raw_listing(1, land_area="700"),
        make_raw_listing(2, land_area="Ask"),
        make_raw_listing(3, surface_area=None),
    ]
    assert cleaned(spark, rows, "area") == [(1, 700)]


def test_building_zoning_determines_fill_values(spark):
    rows = [
        make_raw_listing(1),
        make_raw_listing(2, zoned_for="Not a Land"),
        make_raw_listing(3, number_of_floors="Unknown"),
    ]
    assert cleaned(spark, rows, "floor", "number_of_floors") == [
        (1, "Not a Building", "Not a Building"),
        (2, "Unknown", "1 Floor"),
        (3, "Not a Building", "1 Floor"),
    ]
    with_intended_zoning = cleaned(
        spark, rows[:1], "floor", building_zoning=cleaning.NOT_A_LAND
    )
    assert with_intended_zoning == [(1, "Unknown")]


def test_quarantine_stores_full_rows_with_first_failed_rule(spark, tmp_path):
    rows = [
        make_raw_listing(None, owner=None),
        *[make_raw_listing(1, owner=None)] * 2,
        *(make_raw_listing(2, price="1", country=country) for country in "abc"),
        make_raw_listing(3, city=None, lat=None, surface_area=None),
        make_raw_listing(4, surface_area="big", price=None),
        make_raw_listing(5, price="175001"),
        make_raw_listing(6),
    ]
    folder = make_data_folder(tmp_path, raw_listings=rows)
    report = plans.quarantine_rejected_listings(spark, folder, output=folder)
    assert Counter(map(tuple, report.select("id", "reason").collect())) == {
        (None, "no_id"): 1,
        (1, "no_owner"): 2,
        (2, "repeat"): 2,
        (2, "price_too_low"): 1,
        (3, "no_coordinates"): 1,
        (4, "no_area"): 1,
        (5, "price_too_high"): 1,
    }
    rejects_df = spark.read.parquet(str(tmp_path / "rejects"))
    assert rejects_df.columns == [*RAW_LISTINGS.columns, "reason"]
    assert sorted(row.country for row in rejects_df.filter("id = 2").collect()) == list(
        "abc"
    )


def test_growth_estimates_are_close_to_exact_counts(spark, rough_dir):
    growth = collect_rows(plans.approx_dimension_growth(spark, rough_dir))
    estimates = {row["batch_date"]: row for row in growth}
    exact = query_duckdb(rough_dir, EXACT_DIMENSION_GROWTH)
    assert len(estimates) == len(exact)
    for expected in exact:
        estimate = estimates[expected["batch_date"]]
        assert estimate["scrapes"] == expected["scrapes"]
        for metric in ("listings", "owners", "locations", "instants"):
            assert estimate[metric] == pytest.approx(expected[metric], rel=0.03, abs=2)
