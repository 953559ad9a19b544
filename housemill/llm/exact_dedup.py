"""Exact deduplication using a tree merge of sorted digest runs.

Each partition sorts its digests into runs. The partitions are the nodes of a binomial tree of
radix ``fan``: in each round, nodes whose ids differ in one digit exchange runs, and each merges
the entries routed to it by the same digit of the digest. Every digest range therefore has its own
tree and root, which keeps the load balanced across nodes. Duplicates are combined at every level,
so a text reaches a node at most ``fan`` times regardless of how many copies it has.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bitwise_not,
    col,
    monotonically_increasing_id,
    spark_partition_id,
    substring,
)

from housemill.llm.arrays import (
    to_binary_column,
    iter_blocks,
    to_fixed_bytes,
    is_run_start,
    append_columns,
)
from housemill.llm.corpus import select_bodies, select_kept_rows
from housemill.operators.joins import salted_lookup_join
from housemill.runtime import ScratchScope, get_shuffle_partitions, stage

_ENTRIES_PER_NODE = 500_000
_DIGEST_BYTES = 32
_IDENTITY_BYTES = 48

# Entries sort as raw bytes: by content key, then identifier. The serial breaks any remaining ties.
_ENTRY_DTYPE = np.dtype(
    [
        ("identity", f"S{_IDENTITY_BYTES}"),
        ("no_id", "?"),
        ("identifier", ">u8"),
        ("serial", ">i8"),
        ("doc_id", "<i8"),
        ("copies", "<i8"),
    ]
)
_RUN_SCHEMA = "node bigint, run binary"
_GROUP_SCHEMA = "identity binary, keep_id bigint, keep_serial bigint, count bigint"


def _content_key(text: bytes) -> bytes:
    """Return the SHA-256 digest, plus the length and an independent hash to verify matches."""
    return (
        hashlib.sha256(text).digest()
        + len(text).to_bytes(8)
        + xxhash.xxh3_64_digest(text)
    )


def _add_content_keys(
    fold_case: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows, texts in iter_blocks(batches, 1 << 22):
        normalised = map(bytes.lower, texts) if fold_case else texts
        yield append_columns(
            rows, identity=pa.array(map(_content_key, normalised), pa.binary())
        )


def _merge_runs(entries: np.ndarray) -> np.ndarray:
    """Merge into one sorted run with the smallest identifier and total copies per content key.

    The stable sort detects the presorted runs in its input and only has to merge them.
    """
    merged = np.sort(entries.view(f"S{_ENTRY_DTYPE.itemsize}"), kind="stable").view(
        _ENTRY_DTYPE
    )
    group_starts = np.flatnonzero(is_run_start(merged["identity"]))
    run = merged[group_starts]
    run["copies"] = np.add.reduceat(merged["copies"], group_starts)
    return run


def _partition_run(run: np.ndarray, node: int, stride: int, fan: int) -> pa.RecordBatch:
    """Partition a run across nodes that differ from ``node`` only in the digit at ``stride``."""
    digest_prefixes = np.frombuffer(run["identity"].astype("S8").tobytes(), ">u8")
    digits = digest_prefixes // stride % fan
    unique_digits = np.unique(digits).tolist()
    targets = [
        node + (digit - node // stride % fan) * stride for digit in unique_digits
    ]
    return pa.record_batch(
        {"node": targets, "run": [run[digits == d].tobytes() for d in unique_digits]}
    )


def _build_initial_runs(
    stride: int, fan: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        entries = np.ones(len(batch), _ENTRY_DTYPE)
        entries["identity"] = to_fixed_bytes(batch["identity"], _IDENTITY_BYTES)
        entries["no_id"] = batch["doc_id"].is_null()
        # Flip the sign bit so that bytewise order matches numeric order.
        entries["identifier"] = batch["identifier"].fill_null(0).to_numpy().view(
            "u8"
        ) ^ (1 << 63)
        entries["serial"] = batch["serial"]
        entries["doc_id"] = batch["doc_id"].fill_null(0)
        yield _partition_run(
            _merge_runs(entries), batch["node"][0].as_py(), stride, fan
        )


def _merge_received_runs(runs: pa.Table) -> np.ndarray:
    return _merge_runs(np.frombuffer(b"".join(runs["run"].to_pylist()), _ENTRY_DTYPE))


def _shuffle_runs(runs: DataFrame, stride: int, fan: int) -> DataFrame:
    """Run one round, in which each node merges its incoming runs and repartitions the result."""

    def merge_and_partition(received: pa.Table) -> pa.Table:
        return pa.table(
            _partition_run(
                _merge_received_runs(received), received["node"][0].as_py(), stride, fan
            )
        )

    return runs.groupBy("node").applyInArrow(merge_and_partition, _RUN_SCHEMA)


def _finalize_groups(runs: pa.Table) -> pa.Table:
    run = _merge_received_runs(runs)
    return pa.table(
        {
            "identity": to_binary_column(run["identity"]),
            "keep_id": pa.array(run["doc_id"].copy(), mask=run["no_id"].copy()),
            "keep_serial": run["serial"].astype(np.int64),
            "count": run["copies"].copy(),
        }
    )


def _tree_merge(entries: DataFrame, fan: int) -> DataFrame:
    """Return one row per distinct text, using a merge tree sized for the input and the cluster."""
    num_nodes = max(
        entries.count() / _ENTRIES_PER_NODE,
        get_shuffle_partitions(entries.sparkSession),
        2,
    )
    num_rounds = math.ceil(math.log(num_nodes, fan))
    max_stride, *strides = (fan**level for level in reversed(range(num_rounds)))
    leaves = entries.withColumn("node", spark_partition_id() % (max_stride * fan))
    runs = leaves.mapInArrow(partial(_build_initial_runs, max_stride, fan), _RUN_SCHEMA)
    for stride in strides:
        runs = _shuffle_runs(runs, stride, fan)
    return runs.groupBy("node").applyInArrow(_finalize_groups, _GROUP_SCHEMA)


def find_exact_duplicates(
    docs: DataFrame, keep_largest: bool = False, fold_case: bool = False, fan: int = 32
) -> DataFrame:
    """Group rows with identical text and choose one row to keep from each group.

    For each row, returns ``doc_id``, ``row_key``, ``keep_id``, ``group_size``, ``kept`` and the
    SHA-256 ``digest``. ``fold_case`` lowercases A-Z first. The row with the smallest id is kept,
    or the one with the largest id if ``keep_largest`` is set.

    Null text is treated as empty, and long texts are hashed in full. Null ids always sort last.
    Exactly one row per group is ``kept``, even among fully identical rows. Other columns are
    ignored, and empty input produces empty output.
    """
    if fan < 2:
        raise ValueError("A merge needs a fan of at least 2.")
    with ScratchScope(docs.sparkSession) as scope:
        keyed_docs = select_bodies(docs).mapInArrow(
            partial(_add_content_keys, fold_case),
            "doc_id bigint, row_key binary, identity binary",
        )
        rows = stage(keyed_docs.withColumn("serial", monotonically_increasing_id()))
        sort_key = bitwise_not("doc_id") if keep_largest else col("doc_id")
        groups = stage(
            _tree_merge(rows.drop("row_key").withColumn("identifier", sort_key), fan)
        )
        result = salted_lookup_join(
            rows, groups, ["identity"], ["serial"], sizes=groups
        ).select(
            "doc_id",
            "row_key",
            "keep_id",
            col("count").alias("group_size"),
            (col("serial") == col("keep_serial")).alias("kept"),
            substring("identity", 1, _DIGEST_BYTES).alias("digest"),
        )
        return scope.result(result)


def drop_exact_duplicates(
    docs: DataFrame, keep_largest: bool = False, fold_case: bool = False
) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` keeps, preserving all columns."""
    return select_kept_rows(docs, find_exact_duplicates(docs, keep_largest, fold_case))
