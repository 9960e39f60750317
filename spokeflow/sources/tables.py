"""Access to the stored tables of a warehouse folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..specs import DomainSpec


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def read_feed(spark: SparkSession, root: str, spec: DomainSpec) -> DataFrame:
    """A domain's raw feed: lineage columns plus all-text data columns."""
    return read_table(spark, root, spec.feed)


def read_feeds(spark: SparkSession, root: str, specs) -> dict[str, DataFrame]:
    return {spec.name: read_feed(spark, root, spec) for spec in specs}
