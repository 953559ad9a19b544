"""Test order-dependent operators against brute force when groups span many partitions."""

import random
from datetime import datetime, timedelta
from itertools import groupby
from statistics import median

import pytest
from pyspark.sql.functions import col

from housemill.operators import ordering
from housemill.operators.sightings import price_periods
from tests.support import assert_same_rows

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def test_rows_are_numbered_in_order_without_gaps(spark):
    values = [None, *random.Random(2).sample(range(10**6), 3_000)]
    df = spark.createDataFrame([(value,) for value in values], "value int")
    numbered_df = ordering.number_rows(df, "number", ["value"], after=40)
    assert dict(numbered_df.collect()) == dict(
        zip([None, *sorted(values[1:])], range(41, 10**4))
    )


def test_number_rows_handles_empty_input(spark):
    assert ordering.number_rows(spark.range(0), "number", ["id"]).count() == 0


def test_only_rows_that_meet_the_condition_are_numbered(spark):
    numbered_df, count = ordering.number_where(
        spark.range(900, numPartitions=7), "n", "id % 3 > 0"
    )
    row_numbers = dict(numbered_df.collect())
    assert count == 600
    assert all(row_numbers[i] is None for i in range(0, 900, 3))
    assert sorted(number for i, number in row_numbers.items() if i % 3) == list(
        range(1, 601)
    )


def test_first_per_key_puts_nulls_last(spark):
    df = spark.createDataFrame(
        [(1, None, "a"), (1, 5, None), (1, 5, "z"), (2, None, None)],
        "key int, x int, y string",
    )
    first_df = ordering.first_per_key(df, ["key"], ["x", "y"], ["x", "y"])
    assert sorted(first_df.collect()) == [(1, 5, "z"), (2, None, None)]


def test_skewed_key_is_split_into_balanced_partitions(spark):
    df = spark.range(40_000).selectExpr("if(id % 2 = 0, 0, id) key", "id")
    partition_sizes = dict(
        ordering.partition_by_range(df, ["key"], "id")
        .groupBy("_slice")
        .count()
        .collect()
    )
    assert max(partition_sizes.values()) < 40_000 / 5


def test_medians_are_exact(spark):
    rng = random.Random(3)
    groups = {
        "hot": [float(rng.randrange(2_000)) for _ in range(5_000)],
        "lone": [4.0],
        "even": [1.0, 2.0, 4.0, 8.0],
        None: [3.0, 3.0, 9.0],
    }
    df = spark.createDataFrame(
        [(name, value) for name, values in groups.items() for value in values],
        "g string, x double",
    )
    ranks_df = ordering.value_ranks(df.groupBy("g", "x").count(), ["g"], "x")
    medians_df = ranks_df.groupBy("g").agg(ordering.exact_median("x"))
    assert dict(medians_df.collect()) == {
        name: median(values) for name, values in groups.items()
    }
    for row in ranks_df.filter(col("x") < 10).collect():
        assert row.before == sum(value < row.x for value in groups[row.g])


@pytest.mark.parametrize("run_length", [1, 7, 1_100])
def test_price_periods_are_merged_across_partitions(spark, run_length):
    start = datetime(2025, 1, 1)
    prices_by_id = {
        1: [float(i // run_length % 3) + 1 for i in range(3_000)],
        2: [5.0, 5.0],
        3: [5.0],
    }
    observations, expected = [], []
    for listing_id, prices in prices_by_id.items():
        timestamps = [start + timedelta(seconds=i) for i in range(len(prices))]
        observations += [
            (listing_id, *observation) for observation in zip(timestamps, prices)
        ]
        run_start, previous_price = 0, None
        for version, (price, run) in enumerate(groupby(prices), 1):
            run_end = run_start + len(list(run))
            expected.append(
                {
                    "id": listing_id,
                    "version": version,
                    "price": price,
                    "previous_price": previous_price,
                    "valid_from": timestamps[run_start],
                    "valid_to": (
                        timestamps[run_end] if run_end < len(timestamps) else None
                    ),
                    "sightings": run_end - run_start,
                }
            )
            run_start, previous_price = run_end, price
    df = spark.createDataFrame(
        observations, "id long, timestamp timestamp_ntz, price double"
    )
    assert_same_rows(price_periods(df), expected)
