"""Tests for physical plan properties that matter at cluster scale but not on small data."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from housemill.operators.cleaning import coordinate_means, fill_coordinates
from housemill.operators.dimensions import resolve_surrogate_keys, identity_name
from housemill.operators.joins import lookup_join
from housemill.operators.ordering import top_per_key
from housemill.operators.pages import filter_by_crawl_date, extract_ads, extract_cards
from housemill.operators.star import flatten
from housemill.plans import cleaning, features, scraping
from housemill.schemas import FACT, LOCATION


def executed_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture
def skewed(spark, settings, like_a_cluster):
    """Return fact rows, half of which share one key, and scale the skew thresholds down to fit."""
    settings(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    return spark.range(40_000, numPartitions=8).selectExpr(
        "id", "id * (id % 2) location_id"
    )


def test_lookup_join_to_aggregate_splits_skewed_partition(skewed):
    counts_df = skewed.groupBy("location_id").count()
    assert "skew=true" not in executed_plan(
        skewed.join(counts_df, "location_id", "left")
    )
    assert "skew=true" in executed_plan(lookup_join(skewed, counts_df, ["location_id"]))


def test_star_join_splits_skewed_partition(spark, skewed):
    locations_df = spark.range(40_000).selectExpr("id location_id", "string(id) city")
    listings_df = flatten({FACT: skewed, LOCATION: locations_df}, ["id", "city"])
    assert "skew=true" in executed_plan(listings_df)


def test_top_per_key_applies_partial_limit_before_shuffle(skewed):
    plan = executed_plan(top_per_key(skewed, ["location_id"], [desc("id")], 3))
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .* Partial", plan)


def test_land_features_prune_columns_and_push_down_filter(spark, data_dir):
    plan = executed_plan(features.features_land(spark, data_dir))
    assert "description" not in plan and "date_id" not in plan
    assert "EqualTo(subcategory,Lands for Sale)" in plan


def test_cleaning_shuffles_full_rows_once(spark, data_dir):
    plan = executed_plan(cleaning.clean_listings(spark, data_dir))
    assert plan.count("Exchange hashpartitioning") == 1


@pytest.fixture
def largest_task(settings, like_a_cluster):
    """Return a function for the max-to-mean partition row ratio, under default skew settings."""
    settings({"spark.sql.shuffle.partitions": "16"})
    settings({"spark.sql.adaptive.forceOptimizeSkewedJoin": "false"})

    def measure_skew(df):
        partition_ids = df.withColumn("task", spark_partition_id()).toPandas().task
        return partition_ids.value_counts().max() * 16 / len(partition_ids)

    return measure_skew


@pytest.mark.parametrize("gaps", [2, 1000])
def test_fill_coordinates_avoids_partition_skew_on_hot_key(spark, largest_task, gaps):
    scrapes_df = spark.range(30_000).selectExpr(
        "id",
        "'ad' link",
        "timestamp_ntz '2025-03-01' timestamp",
        "'City' city",
        "string(if(id % 3 = 0, 0, id % 997)) neighborhood",
        f"if(id % {gaps} = 0, null, 35d) long",
        "31d lat",
    )
    filled_df = fill_coordinates(scrapes_df, coordinate_means(scrapes_df))
    assert filled_df.where("long = 35 and imputed").count() == 30_000 / gaps
    assert largest_task(filled_df) < 1.8


def test_surrogate_key_lookup_avoids_partition_skew_on_hot_key(spark, largest_task):
    join_key = identity_name(LOCATION)
    listings_df = spark.range(30_000).selectExpr(
        "id _row", f"if(id % 3 = 0, 0, id) {join_key}"
    )
    lookup_df = spark.range(30_000).selectExpr(f"id {join_key}", "id + 1 location_id")
    resolved_df = resolve_surrogate_keys(listings_df, {LOCATION: lookup_df})
    assert (
        resolved_df.where("location_id = if(_row % 3 = 0, 1, _row + 1)").count()
        == 30_000
    )
    assert (
        largest_task(resolved_df)
        < 1.8
        < 5
        < largest_task(lookup_join(listings_df, lookup_df, [join_key]))
    )


def test_crawl_date_filter_is_pushed_down_to_both_scans(spark, data_dir):
    day = date(2025, 2, 9)
    for extract, pages_df in zip(
        (extract_cards, extract_ads), scraping.read_stored_pages(spark, data_dir)
    ):
        plan = executed_plan(extract(filter_by_crawl_date(pages_df, day, day)))
        assert re.search(
            r"PushedFilters: .*GreaterThanOrEqual\(crawl_date,2025-02-09\)", plan
        )
