"""Tests for the data shuffled while building a text index, using synthetic texts."""

from housemill.retrieval.text_index import TextIndex


def test_term_counting_and_scaling_add_no_shuffles(spark, tmp_path, written_plans):
    texts_df = spark.range(20).selectExpr("id", "'flat flat number' || id text")
    TextIndex.write(texts_df, str(tmp_path))
    (term_count_plan,) = (
        plan for plan in written_plans.values() if "regexp_extract_all" in plan
    )
    assert "Exchange" not in term_count_plan.partition("Generate")[0]
    assert not any("Window" in plan for plan in written_plans.values())
