"""Tests that cleaning shuffles only the scrapes that may be duplicates."""

from collections import Counter

import pytest
from pyspark.sql.functions import xxhash64

from housemill.operators import cleaning
from housemill.plans.cleaning import clean_listings
from tests.test_scale import executed_plan


@pytest.mark.parametrize("words", [1, 1 << 19])
def test_removes_only_duplicates_despite_hash_collisions(spark, monkeypatch, words):
    monkeypatch.setattr(cleaning, "_MARK_WORDS", words)
    df = spark.range(530).selectExpr(
        "nullif(id % 500, 7) id", "nullif(id % 5, 2) owner"
    )
    hash_counts_df = df.groupBy(xxhash64("id", "owner").alias("_hash")).count()
    deduplicated_df = cleaning._deduplicate_scrapes(
        df, hash_counts_df.filter("count > 1")
    )
    assert Counter(deduplicated_df.collect()) == Counter(set(df.collect()))
    assert (
        "Exchange hashpartitioning"
        not in executed_plan(deduplicated_df).partition("LeftAnti")[0]
    )


def test_cleaning_result_is_same_with_and_without_broadcast(
    spark, rough_dir, monkeypatch
):
    expected = Counter(clean_listings(spark, rough_dir).collect())
    monkeypatch.setattr(cleaning, "will_be_broadcast", lambda df: False)
    assert Counter(clean_listings(spark, rough_dir).collect()) == expected
