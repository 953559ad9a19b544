"""Cross join query batches with index shards, without replicating either side in a shuffle.

An exact search may have to compare any query with any shard. Shuffling every pair would move the
product of the two sizes. Instead, each side is shuffled and written once, as one row per bounded
group, and the tasks of a cross join re-read those rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from housemill.runtime import stage

# Each group is a few megabytes, so a task can sort this many without spilling.
_GROUPS_PER_TASK = 8


def repartition_and_group(df: DataFrame, key: str, num_groups: int) -> GroupedData:
    """Group by ``key``, partitioning about ``num_groups`` bounded groups into a few per task."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        1, min(num_groups, 2 * cores), math.ceil(num_groups / _GROUPS_PER_TASK)
    )
    return df.repartition(num_partitions, key).groupBy(key)


def pack_by_key(df: DataFrame, key: str, num_groups: int) -> DataFrame:
    """Stage one row per bigint ``key``, with the group serialised as Arrow IPC in ``pack``."""

    def serialise_group(group: pa.Table) -> pa.Table:
        sink = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        with pa.ipc.new_stream(sink, group.schema, options=options) as writer:
            writer.write_table(group.combine_chunks())
        return pa.table({key: group[key][:1], "pack": [sink.getvalue().to_pybytes()]})

    return stage(
        repartition_and_group(df, key, num_groups).applyInArrow(
            serialise_group, f"{key} bigint, pack binary"
        )
    )


def pack_query_batches(queries: DataFrame, num_batches: int) -> DataFrame:
    """Hash queries into batches by ``id`` and serialise each batch with :func:`pack_by_key`."""
    batched_df = queries.selectExpr(
        "*", f"pmod(xxhash64(id), {max(num_batches, 1)}) lane"
    )
    return pack_by_key(batched_df, "lane", num_batches)


def unpack_rows(payload: pa.BinaryScalar) -> pa.Table:
    """Deserialise a ``pack`` value into an Arrow table."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(payload.as_buffer(), options=options).read_all()


def every_pair(
    query_batches: DataFrame,
    shards: DataFrame,
    make_processor: Callable[[pa.Table], Callable[[pa.Table], pa.Table]],
    schema: str,
) -> DataFrame:
    """Apply ``make_processor(shard)(query_batch)`` to all pairs from two packed tables."""

    def process_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_key = processor = None
        for batch in batches:
            for key, shard, query_batch in zip(
                batch["key"].to_pylist(), batch["part"], batch["pack"]
            ):
                if processor is None or key != current_key:
                    current_key = key
                    processor = make_processor(unpack_rows(shard))
                yield from filter(len, processor(unpack_rows(query_batch)).to_batches())

    pairs = shards.toDF("key", "part").crossJoin(
        query_batches.select("pack").hint("shuffle_replicate_nl")
    )
    return pairs.mapInArrow(process_pairs, schema)
