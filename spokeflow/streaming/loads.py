"""Loads delivered files into a stored warehouse, step by step.

The warehouse is a state folder (see ``pipeline``) that outlives the session.  Landed
lines are added to its raw tables first:

    raw/<domain>/   accepted lines as text columns, until they are validated
    quarantine/     malformed lines
    copies/         one COPY_INTO row per delivered file; written last, it commits the landing
    calendar/       the calendar dimension
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.calendar import build_date_dim
from ..session import checkpoint_root, materialize, scratch_path
from ..sources import landing
from ..sources.tables import read_feeds, read_table as read_source
from ..specs import ALL_DOMAINS, RENTALS, DomainSpec
from . import pipeline
from .state import read_table, state_path, write_table
from .steps import utc_now


def land_files(spark: SparkSession, state: str, lines: DataFrame, loaded_at: dt.datetime | None = None) -> int:
    """Adds the lines of files that never landed to the raw tables, as one batch; returns their number of files.

    The batch loads at ``loaded_at``, or else at 05:00 on the latest date in the files' paths.
    """
    copies = read_table(spark, state_path(state, "copies"))
    if copies is not None:
        lines = lines.join(copies.select("source_file").distinct(), "source_file", "left_anti")
    started = utc_now()
    parsed = materialize(landing.parse_lines(lines))
    known = parsed.agg(F.max(landing.loaded_at_from_path(F.col("source_file"))), F.count(F.lit(1))).first()
    if not known[1]:
        return 0
    loaded_at = loaded_at or known[0] or started.replace(microsecond=0)
    load_id = f"ld-{loaded_at:%Y-%m-%d-%H%M}"
    copy = 0 if copies is None else copies.agg(F.max("_copy")).first()[0] + 1
    fits = F.col("field_count") == F.col("expected")
    for spec in ALL_DOMAINS:
        rows = landing.bind_raw(parsed.where(fits), spec, F.lit(load_id), F.lit(loaded_at).cast("timestamp_ntz"))
        write_table(rows.withColumn("_copy", F.lit(copy)), state_path(state, "raw", spec.name), "_copy")
    write_table(parsed.where(~fits).select("source_file", "line_no", "domain", "fields", "field_count", "expected",
                                           F.lit(copy).alias("_copy")), state_path(state, "quarantine"), "_copy")
    per_file = parsed.groupBy("source_file", "domain").agg(
        F.count(F.lit(1)).alias("rows_processed"), F.count_if(fits).alias("rows_inserted"),
        F.count_if(~fits).alias("rows_skipped"))
    times = {"started_at": F.lit(started).cast("timestamp_ntz"), "finished_at": F.lit(utc_now()).cast("timestamp_ntz")}
    per_file = materialize(per_file.withColumns({
        "load_id": F.lit(load_id), "layer": F.lit("RAW"), "operation": F.lit("COPY_INTO"), "status": F.lit("SUCCESS"),
        **times, "_copy": F.lit(copy)}))
    write_table(per_file, state_path(state, "copies"), "_copy")
    return per_file.count()


def read_raw(spark: SparkSession, state: str, spec: DomainSpec) -> DataFrame:
    """A domain's raw rows that landed and were not validated yet."""
    columns = ["_load_id", "_loaded_at", "_source_file", *spec.columns]
    rows = read_table(spark, state_path(state, "raw", spec.name))
    copies = read_table(spark, state_path(state, "copies"))
    if rows is None or copies is None:
        types = ["string", "timestamp_ntz", *["string"] * (len(columns) - 2)]
        return spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in zip(columns, types)))
    landed = rows.join(copies.select("_copy").distinct(), "_copy", "left_semi").select(*columns)
    return pipeline.unpurged(landed, read_table(spark, state_path(state, "purged")), spec.name)


def load_files(spark: SparkSession, state: str, lines: DataFrame, holidays: DataFrame) -> int:
    """Takes delivered files all the way: raw, validated, dimension, fact and KPI tables.

    Returns the number of batches applied; files that were loaded before add nothing.  After
    a failure the next call takes up at the failed step.
    """
    checkpoint_root(spark)
    if read_table(spark, state_path(state, "calendar")) is None:
        build_date_dim(spark, holidays).write.mode("overwrite").parquet(state_path(state, "calendar"))
    land_files(spark, state, lines)
    feeds = {spec.name: read_raw(spark, state, spec) for spec in ALL_DOMAINS}
    return pipeline.advance(spark, state, feeds, pipeline.next_epoch(spark, state))


def loaded_rentals(spark: SparkSession, state: str) -> DataFrame:
    """The stored fact with whether each row found its dimension versions, and holidays."""
    fact = pipeline.load_state(spark, state).fact
    days = read_table(spark, state_path(state, "calendar")).select("date_sk", "is_holiday")
    found = {"has_user": "user_sk", "has_bike": "bike_sk", "has_start_station": "start_station_sk",
             "has_end_station": "end_station_sk"}
    return fact.join(days, "date_sk", "left").select(
        "rental_id", "start_time", "end_time", "channel", "plan_type", "price", "is_flagged",
        *[F.col(sk).isNotNull().alias(name) for name, sk in found.items()], "is_holiday")


def load_warehouse_from_files(spark: SparkSession, root: str) -> DataFrame:
    """First full load: every delivered file of ``root`` as one batch into a new warehouse."""
    state = scratch_path(spark, "warehouse")
    load_files(spark, state, read_source(spark, root, "landing_lines"), read_source(spark, root, "holiday_dates"))
    return loaded_rentals(spark, state)


class FailOnce:
    """Raises an error in the first try of one step."""

    def __init__(self, operation: str, domain: str):
        self.step = operation, domain

    def __call__(self, operation: str, domain: str) -> None:
        if (operation, domain) == self.step:
            self.step = None
            raise RuntimeError(f"{operation} of {domain} was made to fail")


def run_with_failure(spark: SparkSession, state: str, feeds: dict[str, DataFrame]) -> None:
    """Applies all batches; the last fact load fails in its first try and is then taken up again."""
    batches = pipeline.collect_batches(list(feeds.values()))
    seq_of = spark.createDataFrame(batches, pipeline.BATCH_SCHEMA)
    rentals = pipeline.clean_feed(feeds[RENTALS.name], RENTALS)
    last = (pipeline.kept_rows(pipeline.with_batches(rentals, seq_of), RENTALS).where("dq_passed")
            .agg(F.max("_seq")).first()[0])
    parts = [[b[0] for b in batches if keep(b[2])] for keep in (
        lambda seq: last is None or seq < last, lambda seq: seq == last, lambda seq: last is not None and seq > last)]
    fail = FailOnce("MERGE", RENTALS.name)
    for ids, before_step in zip(parts, (None, fail, None)):
        if not ids:
            continue
        part = {name: rows.where(F.col("_load_id").isin(ids)) for name, rows in feeds.items()}
        epoch = pipeline.next_epoch(spark, state)
        try:
            pipeline.advance(spark, state, part, epoch, before_step)
        except RuntimeError:
            if before_step is None:
                raise
            pipeline.advance(spark, state, part, epoch, before_step)


def retry_failed_batch(spark: SparkSession, root: str) -> DataFrame:
    """The audit log of a load whose last fact step failed once and was finished by the next run."""
    state = scratch_path(spark, "retry")
    run_with_failure(spark, state, read_feeds(spark, root, ALL_DOMAINS))
    seconds = F.floor(F.unix_micros(F.col("finished_at").cast("timestamp")) / 1e6) - F.floor(
        F.unix_micros(F.col("started_at").cast("timestamp")) / 1e6)
    return pipeline.read_audit(spark, state).select(
        "load_id", "layer", "domain", "operation", "kpi", "status", "rows_inserted", "error_message",
        "started_at", "finished_at", F.greatest(F.lit(0), seconds).cast("double").alias("duration_sec"))
