"""Edge cases with expected results computed by hand rather than with SQL. All rows are synthetic."""

from datetime import date, datetime

import pytest

from housemill.plans import cleaning, features, loading, pricing, reports, retrieval
from housemill.schemas import BUILDING_COLUMNS, LAND, MAP_LINK
from tests.support import make_data_folder, make_listing_folder, make_raw_listing

NOON = datetime(2025, 3, 1, 12)


def rows(df, *columns):
    return sorted(map(tuple, df.select(*columns or "*").collect()))


def test_coordinates_match_within_tolerance(spark, tmp_path):
    cases = {
        "same": ("?q=31.5,35.5&z=1.5", 31.5000009, 35.5),
        "different": ("?q=31.5,35.5", 31.5000011, 35.5),
        "swapped": ("?q=-31.5,35.5", 35.4999991, -31.5),
        "missing": ("?q=31.5,35.5", 31.5, None),
        "no_pair": ("?q=31.5,35", None, None),
        None: (None, 31.5, 35.5),
    }
    raw = [
        make_raw_listing(1, link=str(verdict), lat=lat, long=long, **{MAP_LINK: link})
        for verdict, (link, lat, long) in cases.items()
    ]
    actual = cleaning.check_map_coordinates(
        spark, make_data_folder(tmp_path, raw_listings=raw)
    )
    assert rows(actual, "link", "verdict") == sorted(
        (name, name) for name in cases if name
    )


def test_length_limits_are_inclusive_and_count_code_points(spark, tmp_path):
    at_limit = make_raw_listing(
        1, title="🏡" * 255, floor="ش" * 50, description="x" * 999
    )
    too_long = make_raw_listing(2, title="🏡" * 255 + " ", floor="x" * 51)
    folder = make_data_folder(tmp_path, raw_listings=[at_limit, too_long, too_long])
    actual = rows(
        cleaning.validate_load_limits(spark, folder).drop("batch_date", "timestamp")
    )
    assert actual == [(2, "floor", 50, 51)] * 2 + [(2, "title", 255, 256)] * 2


def test_earliest_scrape_orders_by_timestamp_then_text_with_nulls_last(spark, tmp_path):
    early = datetime(2025, 1, 1)
    late = {"batch_date": date(2025, 4, 1)}
    raw = [make_raw_listing(1, timestamp=NOON)] * 2 + [make_raw_listing(None)]
    raw += [
        make_raw_listing(1, timestamp=early, price=price, **late)
        for price in (None, "9", "10")
    ]
    actual = cleaning.earliest_scrape_per_listing(
        spark, make_data_folder(tmp_path, raw_listings=raw)
    )
    assert rows(actual) == [
        (1, early, date(2025, 4, 1), "10", "Flat", "Seller", 5, 2, NOON)
    ]


def test_profile_compares_each_batch_with_previous_batch(spark, tmp_path):
    raw = [make_raw_listing(1, title=title) for title in (None, "", " ", "Flat")]
    raw += [make_raw_listing(2, title=None, batch_date=date(2025, 3, 9))] * 2
    actual = cleaning.profile_raw_batches(
        spark, make_data_folder(tmp_path, raw_listings=raw)
    )
    assert rows(actual.filter("column_name = 'title'").drop("column_name")) == [
        (date(2025, 3, 1), 4, 1, 0.25, None),
        (date(2025, 3, 9), 2, 2, 1.0, 0.25),
    ]


def test_monthly_ratio_is_null_after_missing_month(spark, tmp_path):
    prices = {(2024, 12): (100, 300), (2025, 1): (500, 0), (2025, 3): (700,)}
    base_listing = {"city": "A", "subcategory": "Flats", "area": 10}
    listings = [
        base_listing | {"timestamp": datetime(*month, 31, 23, 59), "price": price}
        for month, month_prices in prices.items()
        for price in month_prices
    ]
    assert rows(
        reports.monthly_price_trend(spark, make_listing_folder(tmp_path, listings))
    ) == [
        ("property", "A", date(2024, 12, 1), 2, 20.0, None),
        ("property", "A", date(2025, 1, 1), 1, 50.0, 2.5),
        ("property", "A", date(2025, 3, 1), 1, 70.0, None),
    ]


def test_top_sellers_break_ties_by_account_and_shares_include_unranked_sellers(
    spark, tmp_path
):
    listings = [{"city": "A", "owner_link": link, "price": 5} for link in "zzabcdefghi"]
    listings += [{"city": "A", "owner_link": "Z"}, {"city": "A"}, {"owner_link": "z"}]
    actual = rows(
        reports.top_sellers_per_city(spark, make_listing_folder(tmp_path, listings))
    )
    assert "".join(row[2] for row in actual) == "zZabcdefgh"
    assert actual[:2] == [
        ("A", 1, "z", 2, 2 / 12, 10.0),
        ("A", 2, "Z", 1, 1 / 12, None),
    ]


def test_price_histogram_has_inclusive_lower_bounds_and_unbounded_last_bin(
    spark, tmp_path
):
    listings = [{"price": price} for price in (24_999, 25_000, 249_999, 250_000, 1e12)]
    panels = reports.dashboard_report(spark, make_listing_folder(tmp_path, listings))
    bins = dict(rows(panels.filter("panel = 'price_from'"), "category", "listings"))
    assert bins == {"0": 1, "25000": 1, "225000": 1, "250000": 2}


def test_baseline_falls_back_from_city_to_segment(spark, tmp_path):
    plots = [(10, "A", 100), (20, "B", 500), (11, "A", 200)]
    listings = [
        {"id": i, "city": city, "price": p, "subcategory": LAND} for i, city, p in plots
    ]
    listings += [{"id": 5, "price": 7, "subcategory": "Alone in its segment"}]
    actual = features.baseline_fold_metrics(
        spark, make_listing_folder(tmp_path, listings)
    )
    assert rows(actual.drop("rmse")) == [
        ("land", "0", 2, 200, 50_000, -0.25),
        ("land", "1", 1, 100, 10_000, None),
        ("land", "mean", 3, 150, 30_000, -0.25),
    ]


def test_target_encoding_uses_only_out_of_fold_prices(spark, tmp_path):
    facts = [
        (10, "N", 1_000),
        (20, "N", None),
        (1, "N", 10),
        (2, "Other", 32),
        (30, None, 4_000),
    ]
    listings = [
        {"id": key, "neighborhood": name, "price": price} for key, name, price in facts
    ]
    actual = features.target_encode_neighborhoods(
        spark, make_listing_folder(tmp_path, listings)
    )
    expected = {10: 20, 20: 20, 30: 21, 1: (1_000 + 10 * 5_032 / 3) / 11, 2: 1_670}
    assert dict(rows(actual, "id", "encoded")) == pytest.approx(expected)


def test_unseen_levels_use_exact_request_values_per_form(spark, tmp_path):
    listings = [
        {"subcategory": LAND, "city": "Landville"},
        {"subcategory": "Flats", "city": "Town", "bedrooms": "2 Bedrooms"},
    ]
    base_request = {
        "form": "property",
        "received_at": NOON,
        "bedrooms": "2",
        "floor": "",
    }
    requests = [
        *[base_request | {"request_id": 1, "city": "Landville"}] * 2,
        base_request
        | {"request_id": 2, "city": "Town", "received_at": datetime(2025, 1, 1)},
        base_request | {"request_id": 3, "city": "Landville", "form": "land"},
        base_request | {"request_id": 4, "city": "Harbour", "form": "boat"},
    ]
    folder = make_listing_folder(tmp_path, listings, price_requests=requests)
    assert rows(pricing.unseen_request_levels(spark, folder)) == [
        ("property", "bedrooms", "2", 2, datetime(2025, 1, 1)),
        ("property", "city", "Landville", 1, NOON),
    ]


def test_vector_refresh_skips_only_valid_vectors_of_existing_listings(spark, tmp_path):
    valid = [0.5] * 64
    invalid = {2: valid[1:], 3: [None, *valid[1:]], 4: [float("nan")] * 64, 5: None}
    stored = {1: valid, **invalid, 9: valid}
    vectors = [{"id": key, "embedding": vector} for key, vector in stored.items()]
    folder = make_listing_folder(tmp_path, [{}] * 6, listing_vectors=vectors)
    replaced = dict.fromkeys((2, 3, 4, 5), "replace")
    actual = dict(rows(retrieval.plan_vector_refresh(spark, folder)))
    assert actual == replaced | {6: "add", 9: "delete"}


def test_document_packing_ignores_id_gaps_and_keeps_partial_last_group(spark, tmp_path):
    listings = [{"id": key, "title": f"t{key}"} for key in (900, -4, 7, 8, 50)]
    folder = make_listing_folder(tmp_path, listings)
    actual = rows(retrieval.pack_listing_documents(spark, folder, size=2))
    assert [row[:4] for row in actual] == [
        (0, -4, 7, 2),
        (1, 8, 50, 2),
        (2, 900, 900, 1),
    ]
    assert actual[1][4] == "".join(f"t{key}{' None' * 10}\n" for key in (8, 50))


def test_labelled_documents_use_fixed_point_notation(spark, tmp_path):
    listing = {
        "price": 12_000_000.25,
        "long": -0.0078125,
        "title": "two\nlines",
        "timestamp": NOON,
    }
    (document,) = retrieval.labelled_documents(
        spark, make_listing_folder(tmp_path, [listing])
    ).collect()
    lines = document.text.split("\n")
    assert len(lines) == 38 and lines[0] == "id: 1"
    assert {"price: 12000000.3", "long: -0.007813", "lat: None"} <= set(lines)
    assert "\ntitle: two\nlines\n" in document.text
    assert "timestamp: 2025-03-01 12:00:00.000000" in lines


def test_fact_keys_resolve_to_lowest_null_safe_match(spark, tmp_path):
    details = {
        "zoned_for": "Not a land",
        **dict.fromkeys(("facade", "property_mortgaged", "payment_method"), "Unknown"),
        **dict.fromkeys(BUILDING_COLUMNS, "Not a Building"),
    }
    ad = {
        "title": "Flat",
        "link": "ad",
        "images": "No Images",
        "area": 100,
        "owner": "Seller",
    }
    location = {
        MAP_LINK: "Unavailable Link",
        "long": 35.5,
        "lat": 31.5,
        "city": "Velmora",
    }
    listing = make_raw_listing(1, link="ad", subcategory=None, neighborhood=None)
    folder = make_data_folder(
        tmp_path,
        raw_listings=[
            listing,
            listing | {"id": 2, "floor": "Top", "lat": 31.6, "timestamp": NOON},
        ],
        dim_property_details=[details | {"details_id": key} for key in (4, 3)],
        dim_property=[ad | {"property_id": 8, "details_id": 3, "nearby": "Unknown"}],
        dim_location=[location | {"location_id": key} for key in (6, 5, 7)],
        dim_date=[{"date_id": 9, "timestamp": NOON}],
    )
    actual = loading.resolve_fact_keys(spark, folder).drop(
        "batch_date", "timestamp", "price"
    )
    assert rows(actual) == [(1, 3, 8, 5, None), (2, None, None, None, 9)]
