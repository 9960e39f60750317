"""Reading and writing the tables of a warehouse's state folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from ..session import STORED_AS


def state_path(state: str, *parts: str) -> str:
    return os.path.join(state, *parts)


def read_table(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The stored table, or None if nothing was written yet."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException:
        return None


def write_table(df: DataFrame, path: str, *partition: str) -> None:
    """Writes ``df``, replacing only the partitions that it has rows for."""
    (df.write.mode("overwrite").options(**STORED_AS, partitionOverwriteMode="dynamic")
     .partitionBy(*partition).parquet(path))
