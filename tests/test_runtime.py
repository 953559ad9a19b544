from unittest.mock import Mock

import pytest

from housemill import runtime
from housemill.sources.folders import exists


def make_fake_session(master, checkpoint_dir):
    session = Mock()
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = checkpoint_dir
    return session


def test_scratch_paths_are_unique_and_under_checkpoint_dir():
    cluster_session = make_fake_session("yarn", "hdfs://cluster/shared/")
    first, second = (
        runtime.new_scratch_path(cluster_session, "work") for _ in range(2)
    )
    assert first.startswith("hdfs://cluster/shared/housemill/work-") and first != second


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(make_fake_session(master, None))


def test_local_session_gets_default_checkpoint_dir():
    local_session = make_fake_session("local[2]", None)
    folder = runtime.get_shared_folder(local_session)
    local_session.sparkContext.setCheckpointDir.assert_called_once_with(folder)


def test_staged_rows_are_computed_once(spark):
    staged_df = runtime.stage(
        spark.range(3).selectExpr("unix_micros(current_timestamp()) moment")
    )
    assert staged_df.collect() == staged_df.select("moment").collect()


def test_only_small_inputs_are_repartitioned(spark, tmp_path, monkeypatch):
    folder = str(tmp_path / "100% odd+name")
    spark.range(100, numPartitions=1).write.parquet(folder)
    df = spark.read.parquet(folder)
    assert (
        runtime.spread(df).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )
    monkeypatch.setattr(runtime, "_TASK_BYTES", 1)
    assert runtime.spread(df) is df


def test_partition_count_scales_with_row_count(spark):
    assert runtime.choose_partition_count(spark, 0) == 1
    assert runtime.choose_partition_count(spark, 10**10) == 40_000


def test_parallel_actions_preserve_order_and_job_group(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        results = runtime.map_in_parallel(
            spark, lambda i: (i, sc.getLocalProperty("spark.jobGroup.id")), range(20)
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert results == [(i, "nightly") for i in range(20)]


def test_step_is_retried_up_to_max_attempts():
    assert runtime.with_retries(Mock(side_effect=[OSError(), "done"])) == "done"
    with pytest.raises(OSError, match="second"):
        runtime.with_retries(
            Mock(side_effect=[OSError("first"), OSError("second"), "done"])
        )


def test_scratch_scope_deletes_data_staged_in_any_thread_but_keeps_result(spark):
    def input_file_exists(df):
        return exists(spark, df.inputFiles()[0])

    with pytest.raises(OSError), runtime.ScratchScope(spark) as outer:
        with runtime.ScratchScope(spark) as inner:
            staged_dfs = runtime.map_in_parallel(
                spark, runtime.stage, [spark.range(1), spark.range(2)]
            )
            inner_result_df = inner.result(staged_dfs[1])
        assert [input_file_exists(df) for df in (*staged_dfs, inner_result_df)] == [
            False,
            False,
            True,
        ]
        outer_result_df = outer.result(inner_result_df)
        raise OSError("the job failed")
    assert not input_file_exists(inner_result_df) and outer_result_df.count() == 2


def test_cached_unpersists_on_exit_even_after_error(spark):
    df = spark.range(3)
    with pytest.raises(LookupError), runtime.cached(df):
        assert df.storageLevel.useMemory
        raise LookupError
    assert not df.storageLevel.useMemory
