"""The delivery batches: one per load id, ordered by load time.

A batch's ``as_of`` is its latest ``_loaded_at`` over all feeds; batches are
numbered 1..N in (as_of, load id) order.  The registry has one row per
delivery, so it stays small however large the feeds grow: it is collected once
and joined to rows by broadcast.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_SCHEMA = "load_id string, as_of timestamp_ntz, seq int, snapshot_date date"
CALENDAR_SCHEMA = "d date, hi_seq int"


def collect_batches(feeds: list[DataFrame], first_seq: int = 1,
                    exclude: set[str] | None = None) -> list[tuple]:
    """(load_id, as_of, seq, snapshot_date) for every load id in the feeds."""
    ids = None
    for feed in feeds:
        part = feed.select("_load_id", "_loaded_at")
        ids = part if ids is None else ids.unionByName(part)
    rows = (ids.groupBy("_load_id").agg(F.max("_loaded_at").alias("as_of"))
            .where(F.col("_load_id").isNotNull()).collect())
    exclude = exclude or set()
    ordered = sorted(((r["as_of"], r["_load_id"]) for r in rows if r["_load_id"] not in exclude),
                     key=lambda t: (t[0], t[1]))
    return [(load_id, as_of, first_seq + i, as_of.date())
            for i, (as_of, load_id) in enumerate(ordered)]


def batches_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, BATCH_SCHEMA)


def batch_calendar(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """For each day of the batch span, how many batches have a snapshot date on
    or before it (the highest batch number whose snapshot is not later)."""
    if not rows:
        return spark.createDataFrame([], CALENDAR_SCHEMA)
    dates = sorted(r[3] for r in rows)
    out, i, day = [], 0, dates[0]
    while day <= dates[-1]:
        while i < len(dates) and dates[i] <= day:
            i += 1
        out.append((day, i))
        day += timedelta(days=1)
    return spark.createDataFrame(out, CALENDAR_SCHEMA)




def target_batches(batches: DataFrame) -> DataFrame:
    """The last batch of each snapshot date: later runs of a day replace earlier ones."""
    last = batches.groupBy("snapshot_date").agg(F.max("seq").alias("seq"))
    return batches.join(last, ["snapshot_date", "seq"], "left_semi")
