"""Bucketed index of natural key hashes and listing ids, stored beside the five warehouse tables.

The index lets a merge avoid reading stored text or shuffling existing data. A manifest tracks the
indexed table files. Unindexed files, such as those left by an interrupted load, are added before
use, and the index is rebuilt if a tracked file is missing. Duplicate index rows left by a crash
are harmless.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from urllib.parse import unquote

from housemill.operators.dimensions import identity_name
from housemill.operators.merge import MergePlan, StoredKeys, get_max_keys, key_rows
from housemill.runtime import map_in_parallel, get_shuffle_partitions
from housemill.schemas import (
    BIGINT,
    BYTES,
    DIMENSIONS,
    FACT,
    WAREHOUSE_TABLES,
    TableSpec,
    make_schema,
)
from housemill.sources.buckets import BucketedTable
from housemill.sources.folders import join_path
from housemill.sources.settings import read_json, write_json
from housemill.sources.versions import find_latest_version, new_version
from housemill.sources.warehouse import Tables, Warehouse, empty_tables


def _index_path(warehouse: Warehouse, *path_parts: str) -> str:
    return join_path(warehouse.location, "key_index", *path_parts)


def _list_table_files(warehouse: Warehouse, table: TableSpec) -> dict[str, str]:
    """Return the paths of a table's current data files, keyed by file name."""
    paths = map(unquote, warehouse.table(table).inputFiles())
    return {path.rpartition("/")[2]: path for path in paths}


@dataclass(frozen=True)
class KeyIndex:
    """An index ``build``, with the indexed ``files`` and ``highest`` surrogate keys by table."""

    warehouse: Warehouse
    build: str
    buckets: int
    files: Mapping[str, Sequence[str]]
    highest: Mapping[str, int]

    @classmethod
    def _blank(cls, warehouse: Warehouse, buckets: int | None = None) -> KeyIndex:
        files = {table.name: () for table in WAREHOUSE_TABLES}
        buckets = buckets or get_shuffle_partitions(warehouse.spark)
        return cls(
            warehouse, uuid.uuid4().hex, buckets, files, {t.name: 0 for t in DIMENSIONS}
        )

    @classmethod
    def last_written(cls, warehouse: Warehouse) -> KeyIndex:
        """Load the index from its latest manifest without checking whether it is stale."""
        manifest_path = find_latest_version(warehouse.spark, _index_path(warehouse))
        if not manifest_path:
            return cls._blank(warehouse)
        return cls(warehouse, **read_json(warehouse.spark, manifest_path))

    @classmethod
    def open(cls, warehouse: Warehouse) -> KeyIndex:
        """Load the index and sync it with the current table files."""
        return cls.last_written(warehouse)._caught_up()

    @classmethod
    def rebuild(cls, warehouse: Warehouse, buckets: int | None = None) -> KeyIndex:
        """Rebuild with one file per bucket, defaulting to one bucket per shuffle partition."""
        return cls._blank(warehouse, buckets)._caught_up()

    def keys(self) -> StoredKeys:
        """Return the existing keys and maximum surrogate keys needed to plan a merge."""
        keys_by_table = {table: self._table(table).read() for table in WAREHOUSE_TABLES}
        return StoredKeys(
            keys_by_table, {table: self.highest[table.name] for table in DIMENSIONS}
        )

    def record(self, merge: MergePlan) -> None:
        """Index the new keys from a merge that was just written, without reading its rows back."""
        new_keys = {
            t: merge.keys[t].filter(f"{t.key} > {self.highest[t.name]}")
            for t in DIMENSIONS
        }
        new_keys[FACT] = merge.additions[FACT]
        highest = {
            table: self.highest[table.name] + merge.counts[table]
            for table in DIMENSIONS
        }
        self._extended(
            {table: new_keys[table] for table in new_keys if merge.counts[table]},
            highest,
        )

    def _table(self, table: TableSpec) -> BucketedTable:
        hash_field = {} if table == FACT else {identity_name(table): BYTES}
        schema = make_schema(
            [*hash_field, table.key], **hash_field, **{table.key: BIGINT}
        )
        location = _index_path(self.warehouse, self.build, table.name)
        return BucketedTable(self.warehouse.spark, location, schema, self.buckets)

    def _caught_up(self) -> KeyIndex:
        spark = self.warehouse.spark
        stored_tables = self.warehouse.tables()
        unindexed_dfs = {}
        for table in WAREHOUSE_TABLES:
            files, indexed_files = _list_table_files(self.warehouse, table), set(
                self.files[table.name]
            )
            if indexed_files - files.keys():
                return self.rebuild(self.warehouse, self.buckets)
            if new_paths := [
                path for name, path in files.items() if name not in indexed_files
            ]:
                unindexed_dfs[table] = spark.read.schema(table.schema).parquet(
                    *new_paths
                )
        new_keys = {
            table: key_rows({**stored_tables, table: df}, table)
            for table, df in unindexed_dfs.items()
        }
        return self._extended(
            new_keys,
            unindexed_dfs and get_max_keys({**empty_tables(spark), **unindexed_dfs}),
        )

    def _extended(self, new_keys: Tables, highest: Mapping[TableSpec, int]) -> KeyIndex:
        """Append the keys from unindexed table files, then record those files in a new manifest."""
        if not new_keys:
            return self
        spark = self.warehouse.spark
        map_in_parallel(
            spark, lambda table: self._table(table).append(new_keys[table]), new_keys
        )
        files = {
            table.name: sorted(_list_table_files(self.warehouse, table))
            for table in new_keys
        }
        max_keys = {
            table.name: max(highest[table], self.highest[table.name])
            for table in DIMENSIONS
        }
        updates = {"files": {**self.files, **files}, "highest": max_keys}
        with new_version(spark, _index_path(self.warehouse)) as manifest_path:
            write_json(
                spark,
                {"build": self.build, "buckets": self.buckets, **updates},
                manifest_path,
            )
        return replace(self, **updates)
