"""Surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize


def assign_surrogate_keys(df: DataFrame, name: str, order_by: list[Column | str] | None,
                          start: int = 1) -> DataFrame:
    """Adds dense keys ``start, start+1, ...``, increasing in ``order_by`` order.

    With an order the rows are range-partitioned and sorted (no
    single-partition window); without one they keep their partitioning and no
    shuffle is added.  Each partition's rows are numbered with
    ``monotonically_increasing_id`` and shifted by the sizes of the partitions
    before it.  The numbered rows are stored first so the numbering
    cannot change on recomputation.
    """
    ordered = (df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
               if order_by else df)
    tagged = materialize(ordered.withColumn("_part", F.spark_partition_id())
                         .withColumn("_row", F.monotonically_increasing_id()))
    # One row per partition: bounded by the partition count, not the data.
    sizes = sorted((r["_part"], r["n"]) for r in
                   tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, total = [0] * (sizes[-1][0] + 1 if sizes else 1), start
    for part, n in sizes:
        offsets[part] = total
        total += n
    first = F.split(F.lit(",".join(map(str, offsets))), ",").cast("array<bigint>")
    within = F.col("_row") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    return tagged.withColumn(name, F.get(first, F.col("_part")) + within).drop("_part", "_row")
