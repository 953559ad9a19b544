"""Tests for weekly price model releases. Inline listings and requests are synthetic."""

from datetime import date, datetime

import pytest

from housemill.jobs import cycle
from housemill.plans import features_sql, loading_sql, pricing, pricing_sql
from housemill.schemas import LAND, PRICE_REQUESTS, RAW_LISTINGS
from housemill.sources.warehouse import Warehouse
from tests.support import (
    make_data_folder,
    make_df,
    make_raw_listing,
    query_duckdb,
    read_table_rows,
)


def test_weekly_model_is_released_once_and_scores_later_requests(
    spark, tmp_path, monkeypatch
):
    def make_land_listings(first_id, day, price):
        fields = {"subcategory": LAND, "batch_date": day, "price": price}
        return [make_raw_listing(i, **fields) for i in range(first_id, first_id + 4)]

    saturday = date(2025, 3, 8)
    sunday = date(2025, 3, 9)
    raw_df = make_df(
        spark,
        RAW_LISTINGS,
        make_land_listings(0, saturday, "10,000")
        + make_land_listings(4, sunday, "90,000"),
    )
    form = dict.fromkeys(
        ("long", "lat", "city", "neighborhood", "area", "zoned_for"), "33"
    )
    times = [(3, 8, 23, 59), (3, 9), (3, 15, 23, 59), (3, 16), (3, 16)]
    requests = [
        form
        | {"request_id": i, "received_at": datetime(2025, *time), "form": form_type}
        for i, (time, form_type) in enumerate(zip(times, ["land"] * 4 + ["boat"]))
    ]
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    models_dir = str(tmp_path / "models")
    warehouse.create()
    cycle_args = (
        raw_df,
        make_df(spark, PRICE_REQUESTS, requests * 2),
        warehouse,
        models_dir,
    )
    original_release = cycle._release

    def fail_before_last_release(*args):
        if args[-1] == sunday:
            raise OSError("the application was killed")
        original_release(*args)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(cycle, "_release", fail_before_last_release)
        cycle.run_cycle(*cycle_args)
    results = sorted(cycle.run_cycle(*cycle_args).collect())
    assert [row[3:5] for row in results] == [(0, 0), (1, 4), (1, 4), (2, 8), (2, None)]
    first, second, third, fourth, invalid = (row.prediction for row in results)
    assert first is invalid is None and second == third == pytest.approx(10_000)
    assert 20_000 < fourth < 90_000

    files_before = set(tmp_path.rglob("*"))
    monkeypatch.setattr(cycle, "load_batches", None)
    assert sorted(cycle.run_cycle(*cycle_args).collect()) == results
    assert set(tmp_path.rglob("*")) == files_before


def test_requests_are_scored_with_point_in_time_training_data(
    spark, data_dir, tmp_path
):
    cutoffs = [date.min, date(2025, 1, 26), date(2025, 2, 2), date(2025, 2, 9)]
    train_counts = {}
    for version, cutoff in enumerate(cutoffs):
        raw_rows = [
            row
            for row in read_table_rows(data_dir, RAW_LISTINGS)
            if row["batch_date"] < cutoff
        ]
        folder = make_data_folder(tmp_path, data_dir, raw_listings=raw_rows)
        segment_counts_sql = f"""
        SELECT if(subcategory = '{LAND}', 'land', 'property') AS form, count(price) AS size
        FROM ({loading_sql.LISTINGS_AFTER_LOAD}) WHERE subcategory IS NOT NULL GROUP BY ALL
        """
        train_counts |= {
            (version, row["form"]): row["size"]
            for row in query_duckdb(folder, segment_counts_sql)
        }

    results_pdf = (
        pricing.run_weekly_model_cycle(spark, data_dir)
        .toPandas()
        .set_index("request_id")
    )
    requests_by_id = {
        row["request_id"]: row for row in read_table_rows(data_dir, PRICE_REQUESTS)
    }
    assert sorted(results_pdf.index) == sorted(requests_by_id)
    for request in query_duckdb(data_dir, pricing_sql.VALIDATED_REQUESTS):
        row, received_at = (
            results_pdf.loc[request["request_id"]],
            requests_by_id[request["request_id"]]["received_at"],
        )
        assert row.version == sum(
            cutoff <= received_at.date() for cutoff in cutoffs[1:]
        )
        assert row.error == request["error"]
        assert (
            row[["train_rows", "prediction"]].isna().tolist() == [bool(row.error)] * 2
        )
        assert row.error or row.train_rows == train_counts[row.version, row.form]

    mean_prices = f"SELECT subcategory, avg(price) FROM ({features_sql.PROPERTY_FEATURE_ROWS}) GROUP BY 1"
    mean_prices = dict(row.values() for row in query_duckdb(data_dir, mean_prices))
    results_pdf["mean"] = [
        mean_prices.get(requests_by_id[key]["subcategory"]) for key in results_pdf.index
    ]
    property_pdf = results_pdf[results_pdf.form == "property"][
        ["prediction", "mean"]
    ].dropna()
    assert property_pdf.rank().corr().iloc[0, 1] > 0.2
