import os

import pytest
from pyspark.sql import DataFrameWriter

from housemill.session import build_session
from housemill.sources.folders import join_path
from tests.support import inject_nulls_and_skew


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            # Use a time zone with daylight saving to expose time-zone-dependent results.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return join_path(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def rough_dir(data_dir, tmp_path_factory):
    """Copy the test tables, injecting nulls, duplicate rows and skewed keys."""
    return inject_nulls_and_skew(data_dir, str(tmp_path_factory.mktemp("rough")))


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def override_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def like_a_cluster(settings):
    """Disable partition coalescing and auto-broadcast joins so small data runs like large data."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture
def written_plans(monkeypatch, settings):
    """Capture the physical plan of every subsequent Parquet write, keyed by output path."""
    settings({"spark.sql.maxMetadataStringLength": "5000"})
    original_parquet = DataFrameWriter.parquet
    plans = {}

    def parquet_spy(writer, path):
        plans[path] = writer._df._jdf.queryExecution().executedPlan().toString()
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return plans


@pytest.fixture
def sent_to_tiles(monkeypatch):
    """Return a function that patches a module's ``in_tiles`` to record input columns and counts."""

    def install_spy(module):
        original_in_tiles, calls = module.in_tiles, []

        def in_tiles_spy(df, *args):
            calls.append((df.columns, df.count()))
            return original_in_tiles(df, *args)

        monkeypatch.setattr(module, "in_tiles", in_tiles_spy)
        return calls

    return install_spy
