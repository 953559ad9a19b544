"""Test the corpus pipeline on synthetic data with toxicity, duplicates and benchmark leakage."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import (
    documents,
    collect_multiset,
    make_edge_case_rows,
    make_passage,
)

QUESTION = make_passage("question", 15)


def sentences(seed, last_word=""):
    return (
        ". ".join(make_passage(f"{seed}-{n}", 10, 900) for n in range(8))
        + f" {last_word}."
    )


ROWS = [
    *((n, sentences(n, "windbag" * (n < 10))) for n in range(60)),
    (100, sentences("unlabelled", "Windbag")),
    (101, sentences(20).replace("b", "B")),
    (102, sentences(30, "with more")),
    (103, f"{make_passage(103, 40)} {QUESTION}"),
    *make_edge_case_rows(),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": documents(spark, ROWS),
        "labels": spark.range(60).selectExpr("id doc_id", "int(id < 10) toxic"),
        "benchmark": documents(spark, [(1, QUESTION)]).withColumnRenamed(
            "doc_id", "item_id"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(path / f"{name}.parquet"))
    return str(path)


def test_each_stage_drops_expected_rows_and_preserves_the_rest(spark, folder, tmp_path):
    expected_dropped_ids = {
        "toxicity": [*range(10), 100],
        "exact_dedup": [20, 901, 905, None, None],
        "near_dedup": [102, 903],
        "decontamination": [103],
    }
    assert [name for name, _ in corpus_pipeline.STAGES] == [
        *expected_dropped_ids,
        "packing",
    ]
    docs = documents(spark, ROWS)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(str(tmp_path / name))
        before = collect_multiset(docs, "*")
        docs = spark.read.parquet(str(tmp_path / name))
        assert not collect_multiset(docs, "*") - before
        dropped = (before - collect_multiset(docs, "*")).elements()
        assert Counter(row[0] for row in dropped) == Counter(expected_dropped_ids[name])

    pieces = corpus_pipeline.packing(spark, docs, folder)
    assert collect_multiset(pieces.filter("start = 0"), "doc_id") == collect_multiset(
        docs, "doc_id"
    )
    assert collect_multiset(
        corpus_pipeline.run(spark, folder), "*"
    ) == collect_multiset(pieces, "*")


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_empty_input_returns_no_rows(spark, folder, stage):
    assert stage(spark, documents(spark, []), folder).collect() == []
