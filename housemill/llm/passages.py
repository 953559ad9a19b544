"""Co-locates all copies of a text window without shuffling every window.

A window's anchor is its short n-gram with the lowest hash, so equal windows have equal anchors
(Schleimer, Wilkerson and Aiken, "Winnowing", 2003). Consecutive windows usually share an anchor,
and together they form a passage. Passages are partitioned by anchor. A passage whose anchor occurs
nowhere else cannot contain a duplicate and is never shuffled, and identical passages are shuffled
only once. This module only generates candidates; downstream tasks do the duplicate matching.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    count,
    pmod,
    struct,
    xxhash64,
)

from housemill.llm.arrays import (
    ByteTokens,
    TextBuffer,
    WordTokens,
    iter_blocks,
    ngram_hashes,
    is_run_start,
    reduce_windows,
    append_columns,
)
from housemill.operators.joins import lookup_join, salted_lookup_join
from housemill.runtime import ScratchScope, spread, stage

Span = tuple[int, int]

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
SPANS_ARROW_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

_POSITION_MASK = np.uint64((1 << 32) - 1)
_OCCURRENCE_SCHEMA = (
    "row_key binary, rank bigint, position int, offset int, size int, "
    "anchor bigint, sightings int, digest binary"
)


@dataclass(frozen=True)
class WindowConfig:
    """Settings for windows of ``length`` tokens (bytes or words) with anchors of ``gram`` tokens."""

    units: type[ByteTokens] | type[WordTokens]
    length: int
    gram: int

    @classmethod
    def of(
        cls, units: type[ByteTokens] | type[WordTokens], length: int
    ) -> WindowConfig:
        """Create a config with quarter-window anchors, which are selective yet keep passages long."""
        if length < 1:
            raise ValueError("A window must have a positive length.")
        return cls(units, length, max(1, length // 4))


def _find_anchor_runs(
    tokens: ByteTokens | WordTokens, windows: WindowConfig
) -> tuple[np.ndarray, ...]:
    """Find runs of consecutive windows that share an anchor.

    Returns each run's text index, start and end token, anchor and anchor count. The count
    (the ``sightings`` column) tracks repeats of the anchor within a run of periodic text.
    """
    grams_per_window = windows.length - windows.gram + 1
    grams = ngram_hashes(tokens.hashes, windows.gram)
    indexed_grams = (grams & ~_POSITION_MASK) | np.arange(len(grams), dtype=np.uint64)
    window_minima = reduce_windows(indexed_grams, grams_per_window, np.minimum)

    stops = tokens.firsts + np.maximum(tokens.counts - windows.length + 1, 0)
    boundaries = np.unique(
        np.r_[np.flatnonzero(is_run_start(window_minima)), tokens.firsts, stops]
    )
    start, stop = boundaries[:-1], boundaries[1:]
    text_index = np.searchsorted(tokens.firsts, start, "right") - 1
    in_bounds = (text_index >= 0) & (start < stops[text_index])
    text_index = text_index[in_bounds]
    start = start[in_bounds]
    stop = stop[in_bounds]
    anchor = grams[window_minima[start] & _POSITION_MASK]

    segment = (start - tokens.firsts[text_index]) // grams_per_window
    run_starts = np.flatnonzero(
        is_run_start(text_index) | is_run_start(anchor) | is_run_start(segment)
    )
    anchor_counts = np.diff(run_starts, append=len(start))
    end = stop[run_starts + anchor_counts - 1] + windows.length - 1
    return (
        text_index[run_starts],
        start[run_starts],
        end,
        anchor[run_starts],
        anchor_counts,
    )


def _split_passages(
    windows: WindowConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows, bodies in iter_blocks(batches):
        texts = TextBuffer(bodies)
        tokens = windows.units(texts)
        text_index, start, end, anchor, anchor_counts = _find_anchor_runs(
            tokens, windows
        )
        byte_start, byte_end = tokens.extent(start, end)
        contents = (
            texts.data[a:b] for a, b in zip(byte_start.tolist(), byte_end.tolist())
        )
        yield append_columns(
            rows.take(text_index),
            position=(start - tokens.firsts[text_index]).astype(np.int32),
            offset=(byte_start - texts.starts[text_index]).astype(np.int32),
            size=(byte_end - byte_start).astype(np.int32),
            anchor=anchor.view(np.int64),
            sightings=anchor_counts.astype(np.int32),
            digest=pa.array(map(xxhash.xxh3_128_digest, contents), pa.binary()),
        )


def _with_bodies(passages: DataFrame, texts: DataFrame) -> DataFrame:
    """Extract each passage's ``body`` from the text referenced by its ``source``."""
    passages_by_row = passages.groupBy("source.row_key").agg(
        collect_list(struct("*")).alias("wanted")
    )
    return (
        texts.select("row_key", "body")
        .dropDuplicates(["row_key"])
        .join(passages_by_row, "row_key")
        .selectExpr(
            "inline(transform(wanted, p -> "
            "struct(p passage, substring(body, p.source.offset + 1, p.source.size) body)))"
        )
        .select("passage.*", "body")
        .drop("source")
    )


def find_shared_passages(
    texts: DataFrame, windows: WindowConfig
) -> tuple[DataFrame, DataFrame]:
    """Find passages in ``texts`` (``row_key``, ``rank``, ``body``) that may contain duplicate text.

    Returns two DataFrames. The first has one row per occurrence: ``row_key``, ``rank``,
    ``position`` and the 128-bit ``digest``. The second has one row per distinct passage:
    ``digest``, ``anchor``, ``body``, the occurrence ``count``, the ``first`` and ``last`` rank, and
    ``crowd``, the number of distinct passages with the same anchor.
    """
    texts = texts.select("row_key", "rank", "body")
    with ScratchScope(texts.sparkSession) as scope:
        all_occurrences = stage(
            spread(texts).mapInArrow(
                partial(_split_passages, windows), _OCCURRENCE_SCHEMA
            )
        )
        anchor_counts = all_occurrences.groupBy("anchor").agg(
            F.sum("sightings").alias("count")
        )
        repeated = stage(anchor_counts.filter("count > 1"))
        occurrences = scope.result(
            salted_lookup_join(
                all_occurrences,
                repeated,
                ["anchor"],
                ["row_key"],
                "left_semi",
                repeated,
            )
        )
        distinct_passages = stage(
            occurrences.groupBy("digest", "anchor").agg(
                count("*").alias("count"),
                F.min("rank").alias("first"),
                F.max("rank").alias("last"),
                F.min(struct("row_key", "offset", "size")).alias("source"),
            )
        )
        passage_counts = distinct_passages.groupBy("anchor").agg(
            count("*").alias("crowd")
        )
        with_counts = salted_lookup_join(
            distinct_passages, passage_counts, ["anchor"], ["digest"], "inner"
        )
        passages = scope.result(_with_bodies(with_counts, texts))
    return occurrences.select("row_key", "rank", "position", "digest"), passages


def assign_shard(passages: DataFrame, shard_bytes: int, *keys: Column | str) -> Column:
    """Hash ``keys`` to a shard id, targeting ``shard_bytes`` per shard and at least one per core."""
    total_bytes = passages.agg(F.sum(F.length("body"))).first()[0] or 0
    cores = passages.sparkSession.sparkContext.defaultParallelism
    return pmod(xxhash64(*keys), max(math.ceil(total_bytes / shard_bytes), cores))


def map_spans_to_occurrences(
    occurrences: DataFrame, passages: DataFrame, spans: DataFrame
) -> DataFrame:
    """Map passage-relative spans (``digest``, ``start``, ``end``) to every occurrence."""
    joined = salted_lookup_join(
        occurrences, spans, ["digest"], ["row_key"], "inner", passages
    )
    shifted = {name: col("position") + col(name) for name in ("start", "end")}
    return joined.withColumns(shifted).drop("position", "digest")


def with_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``body`` and unordered ``spans`` (null if it has none)."""
    spans_by_row = spans.groupBy("row_key").agg(
        collect_set(array("start", "end")).alias("spans")
    )
    return lookup_join(spread(texts), spans_by_row, ["row_key"]).select(
        "doc_id", "body", "spans"
    )


def maximal_spans(spans: Iterable[Span] | None) -> list[Span]:
    """Merge overlapping and adjacent spans and return them in sorted order."""
    merged: list[Span] = []
    for start, end in sorted(spans or ()):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def gaps(spans: list[Span], length: int) -> list[slice]:
    """Return the slices of a sequence not covered by the sorted, merged ``spans``."""
    boundaries = [0, *(boundary for span in spans for boundary in span), length]
    return list(map(slice, boundaries[0::2], boundaries[1::2]))
