"""Exact substring deduplication using per-shard suffix arrays.

Passages are partitioned by anchor, so most copies of a window land in the same shard and are
adjacent in its suffix array. A skewed anchor, such as one in boilerplate, is salted across several
shards. Each of those emits the anchor's distinct windows as a sorted run, and the runs are
range-partitioned and merged by binary search. Runs store each window's 128-bit digest rather than
its hundreds of bytes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, lit, pmod, xxhash64

from housemill.llm.arrays import (
    ByteTokens,
    to_binary_column,
    iter_blocks,
    to_fixed_bytes,
    is_run_start,
    append_columns,
)
from housemill.llm.corpus import select_bodies
from housemill.llm.passages import (
    SPANS_ARROW_TYPE,
    SPANS_TYPE,
    WindowConfig,
    gaps,
    maximal_spans,
    map_spans_to_occurrences,
    assign_shard,
    find_shared_passages,
    with_spans,
)
from housemill.llm.suffix_arrays import SuffixArray
from housemill.runtime import ScratchScope, stage

_DIGEST_BYTES = 16
_WINDOW_DTYPE = np.dtype(
    [
        ("content", f"S{_DIGEST_BYTES}"),
        ("passage", f"S{_DIGEST_BYTES}"),
        ("start", ">i4"),
    ]
)
_SPAN_SCHEMA = "digest binary, start bigint, end bigint"


def _spans(digests: np.ndarray, starts: np.ndarray, length: int) -> pa.Table:
    """Merge consecutive windows into spans. Input must be ordered by passage and start offset."""
    starts = starts.astype(np.int64)
    first_idx = np.flatnonzero(
        is_run_start(digests) | is_run_start(starts - np.arange(len(starts)))
    )
    window_counts = np.diff(first_idx, append=len(starts))
    return pa.table(
        {
            "digest": to_binary_column(digests[first_idx]),
            "start": starts[first_idx],
            "end": starts[first_idx] + window_counts - 1 + length,
        }
    )


def _split_run_by_range(run: np.ndarray, num_ranges: int) -> pa.Table:
    """Range-partition a sorted run at evenly spaced digests, using binary search."""
    prefixes = np.frombuffer(run["content"].astype("S8").tobytes(), ">u8").astype(
        np.uint64
    )
    split_points = np.arange(num_ranges, dtype=np.uint64) * np.uint64(
        ((1 << 64) - 1) // num_ranges
    )
    bounds = np.r_[np.searchsorted(prefixes, split_points), len(run)]
    nonempty_ranges = np.flatnonzero(np.diff(bounds))
    parts = [
        run[bounds[index] : bounds[index + 1]].tobytes() for index in nonempty_ranges
    ]
    return pa.table({"range": nonempty_ranges, "run": pa.array(parts, pa.binary())})


def _find_shard_duplicates(shard: pa.Table, length: int, num_ranges: int) -> pa.Table:
    """Return the duplicate spans within a shard, plus sorted runs for the cross-shard merge."""
    suffixes = SuffixArray(shard["body"].to_pylist())
    digests = to_fixed_bytes(shard["digest"], _DIGEST_BYTES)
    row_idx = np.repeat(np.arange(len(shard)), suffixes.ends - suffixes.starts + 1)
    is_full_window = np.arange(len(row_idx)) + length <= suffixes.ends[row_idx]

    is_group_start = suffixes.common_prefixes() < length
    window_ids = (np.cumsum(is_group_start) - 1)[suffixes.rank]
    occurrences = np.bincount(window_ids, shard["count"].to_numpy()[row_idx])
    pos = np.flatnonzero(is_full_window & (occurrences[window_ids] > 1))
    spans = _spans(digests[row_idx[pos]], pos - suffixes.starts[row_idx[pos]], length)

    pos = suffixes.order[is_group_start]
    pos = pos[(is_full_window & shard["split"].to_numpy()[row_idx])[pos]]
    run = np.empty(len(pos), _WINDOW_DTYPE)
    run["content"] = [
        xxhash.xxh3_128_digest(suffixes.data[i : i + length]) for i in pos.tolist()
    ]
    run["passage"], run["start"] = (
        digests[row_idx[pos]],
        pos - suffixes.starts[row_idx[pos]],
    )
    runs = _split_run_by_range(run[np.argsort(run["content"])], num_ranges)
    return pa.concat_tables([spans, runs], promote_options="default")


def _merge_range_runs(range_runs: pa.Table, length: int) -> pa.Table:
    """Merge one range's sorted runs and return spans for windows found in multiple shards."""
    runs = [
        np.frombuffer(part, _WINDOW_DTYPE) for part in range_runs["run"].to_pylist()
    ]
    while len(runs) > 1:
        pairs = list(pairwise(runs))[::2]
        merged = [
            np.insert(a, np.searchsorted(a["content"], b["content"]), b)
            for a, b in pairs
        ]
        runs = merged + runs[2 * len(pairs) :]
    is_group_start = is_run_start(runs[0]["content"])
    duplicates = runs[0][~(is_group_start & np.r_[is_group_start[1:], True])]
    duplicates = duplicates[np.lexsort((duplicates["start"], duplicates["passage"]))]
    return _spans(duplicates["passage"], duplicates["start"], length)


def _find_duplicate_spans(
    passages: DataFrame, length: int, shard_bytes: int, crowd: int
) -> DataFrame:
    """Return the spans of each passage that are covered by duplicate windows."""
    passages = passages.withColumn("split", col("crowd") > crowd)
    salt = pmod(xxhash64("digest"), ceil(col("crowd") / crowd))
    shard_id = assign_shard(passages, shard_bytes, "anchor", salt)
    skewed_bytes = passages.filter("split").agg(F.sum(F.length("body"))).first()[0] or 1
    num_ranges = math.ceil(_WINDOW_DTYPE.itemsize * skewed_bytes / (8 * shard_bytes))

    def search_shard(shard: pa.Table) -> pa.Table:
        return _find_shard_duplicates(shard, length, num_ranges)

    def merge_runs(range_runs: pa.Table) -> pa.Table:
        return _merge_range_runs(range_runs, length)

    sharded = passages.select(
        shard_id.alias("shard"), "digest", "count", "split", "body"
    )
    schema = f"{_SPAN_SCHEMA}, range bigint, run binary"
    shard_results = stage(sharded.groupBy("shard").applyInArrow(search_shard, schema))
    runs = shard_results.select("range", "run").dropna()
    cross_shard_spans = runs.groupBy("range").applyInArrow(merge_runs, _SPAN_SCHEMA)
    return (
        shard_results.select("digest", "start", "end")
        .dropna()
        .unionByName(cross_shard_spans)
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in iter_blocks(batches, 1 << 22):
        spans = list(map(maximal_spans, rows["spans"].to_pylist()))
        deduplicated_texts = (
            b"".join(text[gap] for gap in gaps(removed_spans, len(text)))
            for text, removed_spans in zip(texts, spans)
        )
        yield append_columns(
            rows.select(["doc_id"]),
            n_bytes=pa.array(map(len, texts), pa.int64()),
            spans=pa.array(spans, SPANS_ARROW_TYPE),
            kept=pa.array(deduplicated_texts, pa.binary()),
        )


def remove_repeated_bytes(
    docs: DataFrame, length: int = 400, shard_bytes: int = 1 << 19, crowd: int = 512
) -> DataFrame:
    """Remove every substring of ``length`` bytes that occurs more than once in the corpus.

    For each row, returns ``doc_id``, ``n_bytes``, the maximal removed ``spans`` and the ``kept``
    bytes, which may not be valid UTF-8. Substrings are matched against the original input and never
    cross document boundaries. All copies are removed, including overlapping ones within a document.
    ``shard_bytes`` and ``crowd`` (the target limit on passages per anchor in a shard) control task
    size and never affect the result.

    Null text is treated as empty, and long text is not truncated. IDs are not used for matching, so
    they may be null, and repeated rows count as duplicates. Other columns are ignored. Empty input
    produces empty output.
    """
    texts = select_bodies(docs).withColumn("rank", lit(0).cast("bigint"))
    with ScratchScope(docs.sparkSession) as scope:
        occurrences, passages = find_shared_passages(
            texts, WindowConfig.of(ByteTokens, length)
        )
        duplicates = _find_duplicate_spans(passages, length, shard_bytes, crowd)
        spans = scope.result(
            map_spans_to_occurrences(occurrences.drop("rank"), passages, duplicates)
        )
    return with_spans(texts, spans).mapInArrow(
        _remove_spans, f"doc_id bigint, n_bytes bigint, spans {SPANS_TYPE}, kept binary"
    )
