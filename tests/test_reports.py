from bisect import bisect_left, bisect_right

import pytest

from housemill.operators.market import QUANTILE_PERCENTS
from housemill.plans import reports, reports_sql
from tests.support import assert_same_rows, make_data_folder, query_duckdb


def test_quantiles_are_observed_prices_within_rank_tolerance(spark, rough_dir):
    groups = query_duckdb(rough_dir, reports_sql.SORTED_PRICES)
    prices_by_group = {
        (group["segment"], group["city"]): group["prices"] for group in groups
    }
    quantiles = reports.approx_price_quantiles(spark, rough_dir).collect()
    assert len(quantiles) == len(prices_by_group) * len(QUANTILE_PERCENTS)
    for row in quantiles:
        prices = prices_by_group[row.segment, row.city]
        tolerance = 0.005 * len(prices) + 1
        assert row.listings == len(prices) and row.price in prices
        min_rank = bisect_left(prices, row.price) + 1
        max_rank = bisect_right(prices, row.price)
        assert (
            min_rank - tolerance
            <= len(prices) * row.percent / 100
            <= max_rank + tolerance
        )


def test_market_summary_of_empty_input_has_only_grand_total(spark, tmp_path):
    summary_df = reports.market_summary(spark, make_data_folder(tmp_path))
    assert summary_df.collect() == [("all", None, None, 0, 0, None, None, None)]


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(reports.market_summary, reports_sql.MARKET_SUMMARY, id="summary"),
        pytest.param(
            reports.neighborhood_price_position, reports_sql.PEER_POSITIONS, id="peers"
        ),
    ],
)
def test_reports_do_not_depend_on_partitioning(spark, rough_dir, query, sql):
    assert_same_rows(query(spark, rough_dir), query_duckdb(rough_dir, sql))
