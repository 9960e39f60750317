"""Audit rows: one per executed step of every batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

AUDIT_COLUMNS = ["load_id", "batch_seq", "step_no", "layer", "domain", "table_name",
                 "operation", "kpi", "rows_processed", "rows_inserted", "rows_updated",
                 "rows_skipped", "dq_failures", "status", "error_message",
                 "started_at", "finished_at"]

# KPI steps of every batch, in run order, with the domain each one reports on.
KPI_STEPS = [("kpi_flagged_share", "rentals"),
             ("kpi_station_availability", "stations"),
             ("kpi_rider_engagement", "users"),
             ("kpi_fleet_health", "bikes"),
             ("kpi_revenue_by_channel_plan", "rentals")]

DOMAIN_ORDER = ["stations", "bikes", "users", "rentals"]


def validation_counts(feed_rows: DataFrame, kept: DataFrame) -> DataFrame:
    """Per batch: delivered rows (``seq``, ``_feed``), keys kept and kept rows that fail."""
    kept_n = (kept.groupBy(F.col("_seq").alias("seq"))
              .agg(F.count(F.lit(1)).alias("_keys"), F.count_if(~F.col("dq_passed")).alias("_fail")))
    return feed_rows.join(kept_n, "seq", "left")


def curation_counts(kept: DataFrame, added: DataFrame, closes: bool) -> DataFrame:
    """Per batch with passing rows: those rows, rows added and, for dimensions, versions closed."""
    passing = kept.where("dq_passed").groupBy(F.col("_seq").alias("seq")).agg(F.count(F.lit(1)).alias("_pass"))
    counts = [F.count(F.lit(1)).alias("_added")] + ([F.count_if("_closes").alias("_closed")] if closes else [])
    return passing.join(added.groupBy(F.col("_seq").alias("seq")).agg(*counts), "seq", "left")


def step_rows(per_batch: DataFrame, layer: str, domain: str, table: str, operation: str,
              step_no: int, processed: str, inserted: str | None = None,
              updated: str | None = None, failures: str | None = None,
              kpi: str | None = None) -> DataFrame:
    """Shapes per-batch counts (columns ``seq`` and counters) as audit rows."""
    def counter(name):
        return (F.coalesce(F.col(name), F.lit(0)) if name else F.lit(0)).cast("bigint")
    return per_batch.select(
        F.col("seq").alias("batch_seq"), F.lit(step_no).alias("step_no"),
        F.lit(layer).alias("layer"), F.lit(domain).alias("domain"),
        F.lit(table).alias("table_name"), F.lit(operation).alias("operation"),
        F.lit(kpi).cast("string").alias("kpi"),
        counter(processed).alias("rows_processed"), counter(inserted).alias("rows_inserted"),
        counter(updated).alias("rows_updated"), F.lit(0).cast("bigint").alias("rows_skipped"),
        counter(failures).alias("dq_failures"))


def finish(rows: DataFrame, batches: DataFrame, started, finished, error: str | None = None) -> DataFrame:
    """Adds the batch id, the step's times and its status: FAILED with an ``error``."""
    b = F.broadcast(batches.select(F.col("seq").alias("batch_seq"), F.col("load_id")))
    return (rows.join(b, "batch_seq")
            .withColumns({"status": F.lit("FAILED" if error else "SUCCESS"),
                          "error_message": F.lit(error).cast("string"),
                          "started_at": F.lit(started).cast("timestamp_ntz"),
                          "finished_at": F.lit(finished).cast("timestamp_ntz")})
            .select(*AUDIT_COLUMNS))
