"""Totals of the stored fact that each epoch's new rides are added to.

    totals/rides/       rides, flagged rides and revenue per channel, plan and batch of the epoch;
                        its first batch also holds all that came before
    totals/departures/  the epoch's rides per start station version, day and batch
    totals/riders/      the epoch's last ride day per rider version and batch

A KPI refresh reads one epoch of the first, and of the others only the snapshot dates
and the days on which a ride still counts as activity: its cost does not follow the fact's size.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import kpis
from .state import read_table, state_path, write_table

SCHEMAS = {
    "rides": "channel string, plan_type string, _seq int, _n bigint, _f bigint, _s decimal(38,10), _last_sk bigint",
    "departures": "start_station_sk bigint, date_sk int, _seq int, _k bigint",
    "riders": "user_sk bigint, _seq int, _s date",
}


def _read(spark: SparkSession, state: str, name: str, epochs: DataFrame) -> DataFrame:
    """A totals table with its ``_epoch``, limited to these epochs."""
    schema = SCHEMAS[name] + ", _epoch int"
    found = read_table(spark, state_path(state, "totals", name), schema)
    rows = spark.createDataFrame([], schema) if found is None else found
    return rows.join(F.broadcast(epochs), "_epoch", "left_semi")


def rides_before(spark: SparkSession, state: str, finished: DataFrame) -> DataFrame:
    """Ride totals at the end of the last of the ``finished`` epochs."""
    rows = _read(spark, state, "rides", finished)
    last = rows.agg(F.max("_epoch")).first()[0]
    return rows.where(F.col("_epoch") == F.lit(last)).drop("_epoch")


def add_rides(state: str, epoch: int, before: DataFrame, added: DataFrame, first_seq: int) -> None:
    """Stores the totals of an epoch that begins with batch ``first_seq`` and added these fact rows."""
    opening = before.withColumn("_seq", F.lit(first_seq))
    tables = {"rides": kpis.merged_ride_totals(opening.unionByName(kpis.ride_totals(added))),
              "departures": kpis.departure_totals(added), "riders": kpis.rider_totals(added)}
    for name, rows in tables.items():
        write_table(rows.withColumn("_epoch", F.lit(epoch)), state_path(state, "totals", name), "_epoch")


def totals_for(spark: SparkSession, state: str, epoch: int, epochs: DataFrame, first_seq: int,
               dates: list[dt.date]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Rides, departures and riders as the snapshots of an epoch's ``dates`` need them.

    Riders active before its first batch count from there on.
    """
    rides = _read(spark, state, "rides", epochs).where(F.col("_epoch") == epoch)
    days = sorted({int(f"{d:%Y%m%d}") for d in dates})
    departures = _read(spark, state, "departures", epochs).where(F.col("date_sk").isin(days))
    active = min(dates) - dt.timedelta(days=kpis.ACTIVE_DAYS)
    riders = _read(spark, state, "riders", epochs).where(F.col("_s") >= F.lit(active))
    riders = riders.withColumn("_seq", F.greatest("_seq", F.lit(first_seq)))
    return tuple(rows.drop("_epoch") for rows in (rides, departures, riders))
