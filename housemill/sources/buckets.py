"""Parquet tables bucketed by a join key, so that joins do not have to shuffle them."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode
from pyspark.sql.types import StructType

from housemill.sources.folders import exists, qualify_path
from housemill.sources.tables import create_empty_df


@dataclass(frozen=True)
class BucketedTable:
    """A Parquet table at ``location``, bucketed by the first column of ``schema``."""

    spark: SparkSession
    location: str
    schema: StructType
    buckets: int

    @contextmanager
    def _in_catalog(self) -> Iterator[str]:
        """Temporarily register the table, as Spark reads bucketing metadata only from its catalog.

        The table is external, so dropping it leaves the files in place.
        """
        table_name = f"housemill_{uuid.uuid4().hex}"
        bucket_column = self.schema.names[0]
        path = (
            qualify_path(self.spark, self.location)
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        self.spark.sql(
            f"CREATE TABLE {table_name} ({self.schema.toDDL()}) USING parquet"
            f" CLUSTERED BY ({bucket_column}) SORTED BY ({bucket_column}) INTO {self.buckets} BUCKETS"
            f" LOCATION '{path}'"
        )
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")

    def read(self) -> DataFrame:
        """Return the table's current rows, or an empty DataFrame before the first append."""
        if not exists(self.spark, self.location):
            return create_empty_df(self.spark, self.schema)
        with self._in_catalog() as table_name:
            return self.spark.table(table_name)

    def append(self, df: DataFrame) -> None:
        """Append rows, writing one new file per bucket."""
        partitioned_df = df.select(*self.schema.names).repartition(
            self.buckets, self.schema.names[0]
        )
        with self._in_catalog() as table_name:
            partitioned_df.write.insertInto(table_name)


def semi_join_bucketed(
    stored_df: DataFrame, lookup_df: DataFrame, join_key: str
) -> DataFrame:
    """Return the rows of ``stored_df`` whose ``join_key`` also appears in ``lookup_df``.

    If ``stored_df`` is bucketed by that key, only the lookup keys are shuffled. The ``explode``
    hides the output partitioning of ``distinct``, which Spark might otherwise impose on both sides.
    """
    keys_df = (
        lookup_df.select(join_key)
        .distinct()
        .select(explode(array(join_key)).alias(join_key))
    )
    return stored_df.join(keys_df, join_key, "left_semi")
