"""Read and write small JSON documents, such as model settings, on any Spark file system."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit


def write_json(spark: SparkSession, content: Any, folder: str) -> None:
    """Overwrite a directory with a single JSON document."""
    json_df = spark.range(1, numPartitions=1).select(lit(json.dumps(content)))
    json_df.write.mode("overwrite").text(folder)


def read_json(spark: SparkSession, folder: str) -> Any:
    """Read a document written by :func:`write_json`."""
    return json.loads(spark.read.text(folder).first().value)
