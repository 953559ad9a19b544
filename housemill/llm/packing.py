"""Packs tokenised documents into training sequences using first-fit decreasing.

A document is split only if it exceeds the sequence capacity. Documents are randomly partitioned
into groups of a fixed expected size, so each group reflects the corpus's length distribution, and
each group is packed independently. Token ids are shuffled only once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from housemill.llm.arrays import iter_blocks, to_list_column, append_columns
from housemill.llm.corpus import select_bodies
from housemill.llm.tokens import TextEncoder, read_tokenizer
from housemill.operators.joins import salted_lookup_join
from housemill.runtime import spread, stage

_BINS_PER_GROUP = 1 << 32

# Larger batches have a lower proportion of distinct words to encode.
_ENCODED_BYTES = 12 << 20

# Approximate memory overhead per row in a group, in bytes of text. Applies to empty rows too.
_ROW_BYTES = 128

_CHUNK_SCHEMA = "doc_id bigint, group bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
_PACKED_CHUNK_SCHEMA = f"{_CHUNK_SCHEMA}, sequence_id bigint, offset bigint"


@dataclass(frozen=True)
class PackingConfig:
    """Packing settings: sequences hold ``capacity`` tokens, and documents end with ``end_id``.

    Groups average ``group_bytes`` of text, and ``seed`` controls the group assignment.
    """

    capacity: int = 1024
    end_id: int = 0
    group_bytes: int = 4 << 20
    seed: int = 0


class TournamentTree:
    """Tracks the free space of each bin in a tree whose nodes hold the maximum of their children."""

    def __init__(self, num_bins: int, capacity: int):
        self._leaves = 1 << max(num_bins - 1, 0).bit_length()
        self._capacity = capacity
        self._room = [capacity] * (2 * self._leaves)

    def place(self, size: int) -> tuple[int, int]:
        """Place an item in the first bin with enough space and return the bin index and offset."""
        free_space, node = self._room, 1
        while node < self._leaves:
            node = 2 * node + (free_space[2 * node] < size)
        placement = node - self._leaves, self._capacity - free_space[node]
        free_space[node] -= size
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
        return placement


def first_fit(sizes: Sequence[int], capacity: int) -> list[tuple[int, int]]:
    """Place items in the given order and return each item's bin index and offset."""
    return list(map(TournamentTree(len(sizes), capacity).place, sizes))


def _downcast_ids(ids: np.ndarray) -> bytes:
    """Serialise ids as uint16 when they fit, which halves the shuffle size for most vocabularies."""
    return ids.astype("<u2" if ids.max() < 1 << 16 else "<u4").tobytes()


def _upcast_ids(ids: bytes, length: int) -> bytes:
    return np.frombuffer(ids, f"<u{len(ids) // length}").astype("<u4").tobytes()


def _tokenize_and_chunk(
    tokenizer: str, packing: PackingConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = TextEncoder(tokenizer)
    for rows, texts in iter_blocks(batches, _ENCODED_BYTES):
        chunks = []
        for row_index, ids in enumerate(encoder.encode(texts)):
            ids = np.append(ids, np.uint32(packing.end_id))
            for start in range(0, len(ids), packing.capacity):
                chunk = ids[start : start + packing.capacity]
                chunks.append(
                    (row_index, start, len(chunk), len(ids), _downcast_ids(chunk))
                )
        row_indices, *columns = map(pa.array, zip(*chunks))
        names = ["start", "length", "doc_tokens", "ids"]
        yield append_columns(rows.take(row_indices), **dict(zip(names, columns)))


def _assign_groups(texts: DataFrame, packing: PackingConfig) -> DataFrame:
    """Return each row's ``doc_id``, ``body`` and ``group``, assigning duplicates independently.

    Duplicate rows are counted and then regenerated with a copy index, in batches of about one
    group's size. This keeps the assignment independent of partitioning and prevents a heavily
    duplicated row from overloading a task or group.
    """
    size = F.max(F.length("body") + _ROW_BYTES).alias("size")
    counts = stage(texts.groupBy("row_key").agg(count("*").alias("count"), size))
    total_bytes = counts.selectExpr("nvl(sum(count * size), 1)").first()[0]
    num_groups = math.ceil(total_bytes / packing.group_bytes)
    duplicate_counts = stage(counts.filter("count > 1"))
    salted = texts.withColumn("lot", monotonically_increasing_id())
    unique_rows, duplicate_rows = (
        salted_lookup_join(
            salted, duplicate_counts, ["row_key"], ["lot"], how, duplicate_counts
        ).drop("lot")
        for how in ("left_anti", "inner")
    )
    step = f"({packing.group_bytes} div size + 1)"
    numbered_copies = (
        duplicate_rows.dropDuplicates(["row_key"])
        .withColumn("first", expr(f"explode(sequence(0, count - 1, {step}))"))
        .repartition("row_key", "first")
        .selectExpr(
            *texts.columns,
            f"explode(sequence(first, least(first + {step}, count) - 1))",
        )
    )
    all_rows = unique_rows.selectExpr(*texts.columns, "0L copy").union(numbered_copies)
    group = pmod(xxhash64(lit(packing.seed), "row_key", "copy"), lit(num_groups))
    return all_rows.select("doc_id", "body", group.alias("group"))


def pack_documents(
    docs: DataFrame,
    packing: PackingConfig = PackingConfig(),
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Split each document into token chunks and assign each chunk a position in a sequence.

    Each output row has the ``doc_id``, the chunk's ``start`` and ``length`` within the document's
    ``doc_tokens`` tokens, its ``ids`` as little-endian uint32 values, and its ``sequence_id`` and
    ``offset`` in that sequence. Offsets are contiguous, but sequence ids are not.

    A null or empty text yields only the end id, and a long text spans as many sequences as needed.
    Every row is packed, including duplicates and rows with a null id. Chunks of equal length are
    ordered by id, start and content. Other columns are ignored, and empty input produces empty
    output. The result does not depend on the input partitioning.
    """
    if packing.capacity < 1:
        raise ValueError("A sequence must hold at least one id.")

    def pack_group(chunks: pa.Table) -> pa.Table:
        tiebreakers = [
            (name, "ascending") for name in ("doc_id", "start", "ids", "doc_tokens")
        ]
        chunks = chunks.sort_by([("length", "descending"), *tiebreakers])
        lengths = chunks["length"].to_pylist()
        bins, offsets = np.array(first_fit(lengths, packing.capacity)).T
        return (
            chunks.drop_columns("ids")
            .append_column(
                "ids", pa.array(map(_upcast_ids, chunks["ids"].to_pylist(), lengths))
            )
            .append_column(
                "sequence_id", [chunks["group"].to_numpy() * _BINS_PER_GROUP + bins]
            )
            .append_column("offset", [offsets])
        )

    chunk_batches = partial(
        _tokenize_and_chunk, read_tokenizer(tokenizer_path), packing
    )
    chunks = spread(_assign_groups(select_bodies(docs), packing)).mapInArrow(
        chunk_batches, _CHUNK_SCHEMA
    )
    return (
        chunks.groupBy("group")
        .applyInArrow(pack_group, _PACKED_CHUNK_SCHEMA)
        .drop("group")
    )


def build_sequences(
    chunks: DataFrame, capacity: int = PackingConfig.capacity, pad_id: int = 0
) -> DataFrame:
    """Concatenate the chunks from :func:`pack_documents` into one row per ``sequence_id``.

    ``input_ids`` is padded to ``capacity``, unless its length is already a power of two.
    ``lengths`` lists the chunk lengths, so that attention can be masked at document boundaries.
    """

    def pad_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, id_buffers in iter_blocks(batches):
            unpadded = [
                np.frombuffer(ids, "<u4").astype(np.int32) for ids in id_buffers
            ]
            sizes = [
                len(ids) if len(ids).bit_count() == 1 else capacity for ids in unpadded
            ]
            padded = [
                np.pad(ids, (0, size - len(ids)), constant_values=pad_id)
                for ids, size in zip(unpadded, sizes)
            ]
            yield append_columns(
                rows, input_ids=to_list_column(np.concatenate(padded), sizes)
            )

    sorted_chunks = sort_array(collect_list(struct("offset", "length", "ids")))
    return (
        chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "pieces.length lengths",
            "aggregate(pieces.ids, X'', (joined, ids) -> joined || ids) body",
        )
        .mapInArrow(
            pad_sequences,
            "sequence_id bigint, lengths array<bigint>, input_ids array<int>",
        )
    )
