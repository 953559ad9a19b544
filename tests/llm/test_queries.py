"""Test the built-in queries on stored tables against SQL, brute force or held-out labels."""

import hashlib
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from tokenizers import Tokenizer

from housemill.llm import queries, queries_sql
from housemill.llm.personal_data import KINDS
from housemill.llm.tokens import read_tokenizer
from tests.llm.support import (
    collect_multiset,
    reference_seed_spans,
    stored,
    reference_byte_dedup,
)
from tests.support import assert_same_rows

SQL_BY_QUERY = {
    queries.copied_words: queries_sql.COPIED_WORDS,
    queries.exact_copies: queries_sql.EXACT_COPIES,
    queries.benchmark_overlap: queries_sql.BENCHMARK_OVERLAP,
}


def sha256(content):
    return hashlib.sha256(content).hexdigest()


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, data_dir, query):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        expected = connection.sql(SQL_BY_QUERY[query]).to_arrow_table()
    result = query(spark, data_dir).toArrow()
    assert result.schema.names == expected.schema.names
    assert result.schema.types == expected.schema.types
    assert_same_rows(result.to_pylist(), expected.to_pylist())


def test_repeated_bytes_match_brute_force(spark, data_dir):
    expected = reference_byte_dedup(
        stored(data_dir, "documents", "doc_id", "text"), 400
    )
    assert collect_multiset(queries.repeated_bytes(spark, data_dir), "*") == Counter(
        (doc_id, size, size - len(deduplicated), len(spans), sha256(deduplicated))
        for doc_id, size, spans, deduplicated in expected
    )


def test_packed_pieces_cover_every_document_with_little_padding(spark, data_dir):
    pieces = queries.packed_pieces(spark, data_dir).toPandas()
    pieces = pieces.sort_values(["sequence_id", "offset"])
    tokenizer = Tokenizer.from_str(read_tokenizer())
    expected = Counter()
    for doc_id, text in stored(data_dir, "documents", "doc_id", "text"):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        for start in range(0, len(ids), 1024):
            piece = ids[start : start + 1024]
            expected[doc_id, start, len(piece), zlib.crc32(piece), len(ids)] += 1
    assert Counter(piece[:5] for piece in pieces.itertuples(index=False)) == expected
    end_offsets = pieces.groupby("sequence_id").length.cumsum()
    assert (
        end_offsets == pieces.offset + pieces.length
    ).all() and end_offsets.max() == 1024
    assert pieces.length.sum() > 0.99 * 1024 * pieces.sequence_id.nunique()


def test_personal_data_matches_reference_regexes_without_python_udfs(
    spark, data_dir, monkeypatch
):
    original_parquet = DataFrameWriter.parquet
    plans = []

    def spy_parquet(writer, path):
        plans.append(writer._df._jdf.queryExecution().sparkPlan().toString())
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    rows_by_id = {
        row.doc_id: row
        for row in queries.personal_data_spans(spark, data_dir).collect()
    }
    assert plans and not any(
        node in "".join(plans) for node in ("Python", "Pandas", "Arrow")
    )
    for doc_id, text in stored(data_dir, "documents", "doc_id", "text"):
        seeds = [":".join(map(str, span)) for span in reference_seed_spans(text)]
        counts = [sum(seed.startswith(kind) for seed in seeds) for kind in KINDS]
        assert rows_by_id[doc_id][1:6] == (*counts, sha256(",".join(seeds).encode()))
        assert set(seeds) <= set(rows_by_id[doc_id].spans.split(","))


@pytest.mark.parametrize(
    ("query", "label", "folds", "fold"),
    [
        (queries.quality_scores, "quality", 3, 1),
        (queries.toxicity_scores, "toxic", 5, 0),
    ],
)
def test_classifiers_are_accurate_on_held_out_labels(
    spark, data_dir, query, label, folds, fold
):
    dataset_dir = data_dir.removesuffix("sf0.01") + "sf0.1"
    scored = query(spark, dataset_dir).toPandas().set_index("doc_id")
    assert sorted(scored.index) == sorted(
        doc_id for (doc_id,) in stored(dataset_dir, "documents", "doc_id")
    )
    fold_ids = scored.index.map(lambda doc_id: zlib.crc32(b"%d" % doc_id) % folds)
    assert (scored.held_out == (fold_ids == fold)).all()
    assert (
        scored.score.between(0, 1).all()
        and (scored.predicted == (scored.score >= 0.5)).all()
    )
    scored["label"] = dict(stored(dataset_dir, "labels", "doc_id", label))
    positive_rates = scored[scored.held_out].groupby("label").predicted.mean()
    assert positive_rates[1] - positive_rates[0] > 0.9


@pytest.mark.parametrize(
    ("query", "folds", "fold"),
    [(queries.quality_scores, 3, 1), (queries.toxicity_scores, 5, 0)],
)
def test_held_out_labels_do_not_affect_scores(
    spark, data_dir, tmp_path, query, folds, fold
):
    dataset_dir = data_dir.removesuffix("sf0.01") + "sf0.001"
    labels = pq.read_table(f"{dataset_dir}/labels.parquet")
    rows = labels.to_pylist()
    for row in rows:
        if zlib.crc32(b"%d" % row["doc_id"]) % folds == fold:
            row.update(quality=1 - row["quality"], toxic=1 - row["toxic"])
    pq.write_table(
        pa.Table.from_pylist(rows, labels.schema), tmp_path / "labels.parquet"
    )
    pq.write_table(
        pq.read_table(f"{dataset_dir}/documents.parquet"),
        tmp_path / "documents.parquet",
    )
    scored = (
        query(spark, path).select("doc_id", "score")
        for path in (dataset_dir, str(tmp_path))
    )
    before, after = (dict(scores.collect()) for scores in scored)
    assert after == pytest.approx(before, abs=1e-9)
