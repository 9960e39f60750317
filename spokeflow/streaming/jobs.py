"""Streaming jobs: landing delivered files and refreshing the warehouse.

Both read their input as file streams, keep consumed offsets in a checkpoint
and write through ``foreachBatch`` into epoch-partitioned tables, so a stop
and restart at any point loads every file and batch exactly once.  The
``(spark, root)`` functions run a job to completion over a folder of tables
(``availableNow``) and return its result table.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..session import materialize, scratch_path
from ..sources import landing
from ..sources.tables import table_path
from ..specs import ALL_DOMAINS
from . import pipeline

LANDED_COLUMNS = ["source_file", "line_no", "domain", "fields"]


def _start(stream: DataFrame, body, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(body).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def _table_glob(root: str, name: str) -> str:
    """A pattern for one stored table, be it a single file or a folder of part files."""
    return f"{root.rstrip('/')}/{name}[.]parquet"


# ---------------------------------------------------------------- landing

def _file_stream(spark: SparkSession, folder: str, pattern: str | None) -> DataFrame:
    """A stream of the Parquet files in ``folder`` (optionally only those
    whose name matches ``pattern``), with the schema of the files present."""
    reader = spark.read
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    schema = reader.parquet(folder).schema
    stream = spark.readStream.schema(schema)
    if pattern:
        stream = stream.option("pathGlobFilter", pattern)
    return stream.parquet(folder)


def start_landing_stream(spark: SparkSession, lines_dir: str, sink: str, checkpoint: str,
                         trigger: dict | None = None, pattern: str | None = None) -> StreamingQuery:
    """Load each newly delivered file's lines once into ``sink``.

    ``sink/landed`` holds accepted lines, ``sink/quarantine`` malformed ones
    and ``sink/files`` the consumed file names (written last: it commits the
    micro-batch).  A file name already consumed is not loaded again.
    """
    source = _file_stream(spark, lines_dir, pattern).select("*", F.col("_metadata.file_path").alias("_stored_in"))

    def body(batch: DataFrame, epoch: int) -> None:
        files = pipeline._read(spark, os.path.join(sink, "files"))
        # A file delivered twice in one micro-batch has each of its lines twice.
        once = (batch.groupBy("source_file", "line_no").agg(F.min(F.struct("_stored_in", "line")).alias("first"))
                .select("source_file", "line_no", "first.line"))
        parsed = landing.parse_lines(once)
        if files is not None:
            done = files.where(F.col("_epoch") < epoch).select("source_file").distinct()
            parsed = parsed.join(done, "source_file", "left_anti")
        parsed = parsed.withColumn("_epoch", F.lit(epoch))
        ok = F.col("field_count") == F.col("expected")
        pipeline._write(parsed.where(ok).select(*LANDED_COLUMNS, "_epoch"),
                        os.path.join(sink, "landed"))
        pipeline._write(parsed.where(~ok).select(
            "source_file", "line_no", "domain", F.col("field_count").cast("int"),
            F.col("expected").cast("int"), "_epoch"), os.path.join(sink, "quarantine"))
        pipeline._write(parsed.select("source_file", "_epoch").distinct(),
                        os.path.join(sink, "files"))

    return _start(source, body, checkpoint, trigger)


def landed_lines(spark: SparkSession, sink: str) -> DataFrame:
    """Accepted lines of committed micro-batches."""
    files = pipeline._read(spark, os.path.join(sink, "files"))
    landed = pipeline._read(spark, os.path.join(sink, "landed"))
    if files is None or landed is None:
        return spark.createDataFrame([], "source_file string, line_no bigint, domain string, "
                                         "fields array<string>")
    epochs = files.select("_epoch").distinct()
    return landed.join(F.broadcast(epochs), "_epoch", "left_semi").select(*LANDED_COLUMNS)


def stream_landing_files(spark: SparkSession, root: str) -> DataFrame:
    """Runs the landing stream over ``root``'s delivered lines; returns the landed rows."""
    sink, ckpt = scratch_path(spark, "landing"), scratch_path(spark, "landing-ckpt")
    query = start_landing_stream(spark, _table_glob(root, "landing_lines"), sink, ckpt)
    query.awaitTermination()
    return landed_lines(spark, sink)


# ---------------------------------------------------------------- refresh

def start_refresh_stream(spark: SparkSession, feed_dirs: dict[str, tuple[str, str | None]],
                         state: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Validate, curate, load facts and refresh KPIs whenever raw rows land.

    The four feeds are one union stream, so a micro-batch sees every domain's
    rows of its batches and handles stations, bikes, riders, then rentals.
    """
    streams = []
    for spec in ALL_DOMAINS:
        folder, pattern = feed_dirs[spec.name]
        streams.append(_file_stream(spark, folder, pattern).withColumn("_domain", F.lit(spec.name)))
    union = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), streams)
    columns = {spec.name: ["_load_id", "_loaded_at", "_source_file", *spec.columns]
               for spec in ALL_DOMAINS}

    def body(batch: DataFrame, epoch: int) -> None:
        # A micro-batch is read anew, all columns of all domains, by each step that uses it.
        batch = materialize(batch)
        feeds = {name: batch.where(F.col("_domain") == name).select(*cols)
                 for name, cols in columns.items()}
        pipeline.advance(spark, state, feeds, epoch)

    return _start(union, body, checkpoint, trigger)


FACT_STREAM_COLUMNS = ["rental_id", "date_sk", "start_time", "price", "is_flagged", "channel",
                       "plan_type"]


def incremental_refresh_stream(spark: SparkSession, root: str) -> DataFrame:
    """Runs the refresh stream over ``root``'s feeds; returns the rental fact."""
    state, ckpt = scratch_path(spark, "refresh"), scratch_path(spark, "refresh-ckpt")
    dirs = {spec.name: (_table_glob(root, spec.feed), None) for spec in ALL_DOMAINS}
    start_refresh_stream(spark, dirs, state, ckpt).awaitTermination()
    wh = pipeline.load_state(spark, state)
    return wh.rides.select(*FACT_STREAM_COLUMNS)


def run_all_steps(spark: SparkSession, root: str) -> DataFrame:
    """Manual run of every step over whatever has landed; returns its audit rows."""
    state = scratch_path(spark, "manual")
    feeds = {spec.name: spark.read.parquet(table_path(root, spec.feed)) for spec in ALL_DOMAINS}
    pipeline.advance(spark, state, feeds, epoch=0)
    return pipeline.read_audit(spark, state).select(
        "load_id", "batch_seq", "step_no", "layer", "domain", "operation", "kpi",
        "rows_processed", "rows_inserted", "rows_updated", "dq_failures", "status")
