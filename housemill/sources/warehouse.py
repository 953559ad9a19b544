"""The five warehouse tables, stored as Parquet in one directory."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from housemill.runtime import map_in_parallel, new_scratch_path
from housemill.schemas import WAREHOUSE_TABLES, TableSpec
from housemill.sources.folders import exists
from housemill.sources.tables import create_empty_df, read_table, table_path
from housemill.sources.versions import iter_complete_versions, new_version

Tables = Mapping[TableSpec, DataFrame]


def empty_tables(spark: SparkSession) -> Tables:
    """Return an empty DataFrame for each warehouse table."""
    return {table: create_empty_df(spark, table.schema) for table in WAREHOUSE_TABLES}


def _write_table(folder: str, table: TableSpec, df: DataFrame, mode: str) -> None:
    conformed_df = df.select(*table.columns).to(table.schema)
    conformed_df.write.mode(mode).parquet(table_path(folder, table))


@dataclass(frozen=True)
class Warehouse:
    """A warehouse location. Plain Parquet has no locks, so only one job may write at a time."""

    spark: SparkSession
    location: str

    def folder_of(self, table: TableSpec) -> str:
        """Return the latest complete version containing the table, or else the warehouse root."""
        version_paths = iter_complete_versions(self.spark, self.location)
        matching_paths = (
            path
            for path in version_paths
            if exists(self.spark, table_path(path, table))
        )
        return next(matching_paths, self.location)

    def table(self, table: TableSpec) -> DataFrame:
        """Read a table from its current set of files."""
        return read_table(self.spark, self.folder_of(table), table)

    def tables(self) -> Tables:
        """Read all warehouse tables from their current sets of files."""
        return {table: self.table(table) for table in WAREHOUSE_TABLES}

    def sql(self, query: str) -> DataFrame:
        """Register the warehouse tables as temp views and run a SQL query."""
        for table, df in self.tables().items():
            df.createOrReplaceTempView(table.name)
        return self.spark.sql(query)

    def describe(self) -> DataFrame:
        """Return one row per column of each stored Parquet schema, with the table's row count."""
        summary_dfs = []
        for table in WAREHOUSE_TABLES:
            stored_df = self.spark.read.parquet(
                table_path(self.folder_of(table), table)
            )
            column_structs = ", ".join(
                f"struct({position} position, '{name}' column_name, '{data_type}' data_type)"
                for position, (name, data_type) in enumerate(stored_df.dtypes, 1)
            )
            count_df = stored_df.selectExpr(
                f"'{table.name}' table_name", "count(*) row_count"
            )
            summary_dfs.append(
                count_df.selectExpr(
                    "table_name", f"inline(array({column_structs}))", "row_count"
                )
            )
        return reduce(lambda acc, df: acc.union(df), summary_dfs)

    def create(self) -> None:
        """Create empty warehouse tables, overwriting any existing tables and their data."""
        for table, df in empty_tables(self.spark).items():
            _write_table(self.folder_of(table), table, df, "overwrite")

    def is_blank(self) -> bool:
        """Return whether all tables exist and are empty, as they are after :meth:`create`."""
        paths = (table_path(self.folder_of(table), table) for table in WAREHOUSE_TABLES)
        all_exist = all(exists(self.spark, path) for path in paths)
        return all_exist and all(
            self.table(table).isEmpty() for table in WAREHOUSE_TABLES
        )

    def replace(self, tables: Tables) -> None:
        """Replace the given tables atomically, so a failure leaves all existing tables intact.

        They are written to a new version, parent tables first. Old files remain for active readers.
        """
        with new_version(self.spark, self.location) as version_path:
            for table in WAREHOUSE_TABLES:
                if table in tables:
                    _write_table(version_path, table, tables[table], "error")

    def append(self, table: TableSpec, df: DataFrame) -> None:
        """Append rows to a table without modifying its existing files."""
        _write_table(self.folder_of(table), table, df, "append")

    def populate(self, tables: Tables) -> None:
        """Write tables to an empty location in parallel, which is safe as it has no readers yet."""
        map_in_parallel(
            self.spark,
            lambda item: _write_table(self.location, *item, "error"),
            tables.items(),
        )

    def working_copy(self, *tables: TableSpec) -> Warehouse:
        """Copy the given tables (all by default) to a warehouse in a scratch directory."""
        scratch_warehouse = Warehouse(
            self.spark, new_scratch_path(self.spark, "warehouse")
        )
        scratch_warehouse.populate(
            {table: self.table(table) for table in tables or WAREHOUSE_TABLES}
        )
        return scratch_warehouse
