from housemill.cli import main
from housemill.jobs import train
from housemill.pricing.regressors import BOOSTED, RIDGE
from housemill.schemas import FACT, PRICE_REQUESTS
from tests.support import read_table_rows


def run(*args):
    main([str(arg) for arg in args])


def test_query_results_are_printed_or_written(spark, data_dir, tmp_path, capsys):
    run("query", data_dir, "features_land")
    assert "zoned_for" in capsys.readouterr().out
    run("sql", data_dir, "SELECT id FROM fact_listing", "--output", tmp_path / "ids")
    assert spark.read.parquet(str(tmp_path / "ids")).count() == len(
        read_table_rows(data_dir, FACT)
    )


def test_train_command_forwards_regressors_and_folds(spark, tmp_path, monkeypatch):
    configs = []
    monkeypatch.setattr(
        train, "train", lambda _, folder, config, *args: configs.append(config)
    )
    run(
        "train",
        tmp_path,
        tmp_path / "models",
        "--regressors",
        "ridge",
        "boosted",
        "--folds",
        10,
    )
    assert [(config.regressors, config.folds) for config in configs] == [
        ([RIDGE, BOOSTED], 10)
    ] * 2


def test_pipeline_runs_end_to_end_from_empty_warehouse(spark, data_dir, tmp_path):
    warehouse, row_counts = tmp_path / "warehouse", []
    run("scrape", data_dir, tmp_path / "csv", "--shards")
    for step in (
        ("create", warehouse),
        ("full-load", tmp_path / "csv" / "listings", warehouse, "--no-index"),
        ("load", data_dir, warehouse, "--last", "2025-01-27"),
    ):
        run(*step)
        row_counts.append(len(read_table_rows(warehouse, FACT)))
    assert 0 == row_counts[0] < row_counts[1] < row_counts[2]

    run("train", warehouse, tmp_path / "models", "--retry-pause", 0)
    run("score", data_dir, tmp_path / "models", "--output", tmp_path / "answers")
    request_ids = {
        row["request_id"] for row in read_table_rows(data_dir, PRICE_REQUESTS)
    }
    responses_df = spark.read.parquet(str(tmp_path / "answers"))
    assert responses_df.dropna(subset="message").count() == len(request_ids)

    run("index", warehouse, tmp_path / "index")
    run("prompts", data_dir, tmp_path / "index", "--output", tmp_path / "prompts")
    prompts = spark.read.parquet(str(tmp_path / "prompts")).collect()
    assert prompts and all(len(row.listing_ids) == 5 for row in prompts)


def test_stored_indexes_are_built_refreshed_and_searched(
    spark, data_dir, tmp_path, capsys
):
    run("store-cells", data_dir, tmp_path / "cells", "--code-bytes", 8)
    run("refresh-cells", data_dir, data_dir, tmp_path / "cells")
    assert "removed" in capsys.readouterr().out
    run("search-cells", data_dir, tmp_path / "cells", "--method", "quantised")
    assert "measured" in capsys.readouterr().out
    run("index-words", data_dir, tmp_path / "words")
    run(
        "search-words",
        data_dir,
        tmp_path / "words",
        "--count",
        2,
        "--output",
        tmp_path / "hits",
    )
    assert {
        row.rank for row in spark.read.parquet(str(tmp_path / "hits")).collect()
    } == {1, 2}
