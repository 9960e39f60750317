"""Stores every dashboard report, so that readers open small tables and never wait for a query.

Each refresh writes a new version of all reports and then, last, a line that names it.
Readers take the newest named version: they see all reports of one state of the
warehouse, and an interrupted refresh leaves the version before in place.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path
from . import queries as Q

REPORTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {f.__name__: f for f in (
    Q.overview_counts, Q.daily_rentals, Q.daily_revenue, Q.station_history, Q.rider_history, Q.recent_audit_steps,
    Q.flagged_share_trend, Q.flagged_share_latest_change, Q.latest_flagged_rentals, Q.availability_latest,
    Q.availability_summary, Q.low_availability_stations, Q.engagement_trend, Q.engagement_latest, Q.rider_activity,
    Q.fleet_health_trend, Q.fleet_latest_alert, Q.bike_status_counts, Q.ebike_battery_ranking, Q.changed_bike_history,
    Q.revenue_latest, Q.revenue_totals, Q.revenue_by_channel, Q.revenue_by_plan, Q.channel_revenue_trend,
    Q.calendar_coverage, Q.rentals_by_weekday, Q.rentals_by_month, Q.weekend_split, Q.rentals_by_quarter)}


def refresh(spark: SparkSession, root: str, store: str,
            reports: dict[str, Callable[[SparkSession, str], DataFrame]] = REPORTS) -> DataFrame:
    """Computes and stores all reports over the warehouse of ``root``; returns (report, rows)."""
    version, counts = uuid.uuid4().hex, []
    for name, report in reports.items():
        path = os.path.join(store, "reports", version, name)
        report(spark, root).write.parquet(path)
        counts.append((name, spark.read.parquet(path).count()))
    rows = spark.createDataFrame(counts, "report string, rows bigint")
    (rows.withColumns({"version": F.lit(version), "refreshed_at": F.current_timestamp()})
     .coalesce(1).write.mode("append").parquet(os.path.join(store, "versions")))
    return rows


def read_report(spark: SparkSession, store: str, name: str) -> DataFrame:
    """A stored report as of the last finished refresh."""
    newest = (spark.read.parquet(os.path.join(store, "versions"))
              .agg(F.max(F.struct("refreshed_at", "version")).version).first()[0])
    return spark.read.parquet(os.path.join(store, "reports", newest, name))


def refresh_dashboard_reports(spark: SparkSession, root: str) -> DataFrame:
    return refresh(spark, root, scratch_path(spark, "dashboard"))
