"""Where bikes stand between rides, and how long stations can serve riders.

A bike stands at the end station of its latest ride from that ride's end until its next
ride starts.  Arrivals and departures are events of +1 and -1 at a station; their running sum
is the number of bikes there.  Sums per station and day come first, so a day starts
from one number, and each day of a station is swept by itself: neither long idle times
nor the events of a busy station's whole history meet in one group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY_SECONDS = 86_400


def standing_times(rides: DataFrame) -> DataFrame:
    """(bike_id, station_id, since, until): ``until`` is null for a bike that still stands there.

    ``rides`` has rental_id, bike_id, start_time, end_time and end_station_id.  Of rides that start
    together the one with the larger rental_id counts; a ride without end or end station leads nowhere.
    """
    order = Window.partitionBy("bike_id").orderBy("start_time", "rental_id")
    return (rides.withColumn("until", F.lead("start_time").over(order))
            .withColumn("since", F.greatest("start_time", "end_time"))
            .where("end_time is not null and end_station_id is not null and (until is null or since < until)")
            .select("bike_id", F.col("end_station_id").alias("station_id"), "since", "until"))


def time_available(rides: DataFrame, stations: DataFrame, dates: DataFrame) -> DataFrame:
    """Per station and date the share of the day with a bike and a free dock, and mean bikes and docks.

    ``stations`` has one row per station_id with capacity and city_zone; ``dates`` has snapshot_date.
    """
    moves = F.array(F.struct(F.col("since").alias("at"), F.lit(1).alias("change")),
                    F.struct(F.col("until").alias("at"), F.lit(-1).alias("change")))
    events = (standing_times(rides).select("station_id", F.explode(moves).alias("move")).where("move.at is not null")
              .groupBy("station_id", F.col("move.at").alias("at")).agg(F.sum("move.change").alias("change"))
              .withColumn("day", F.to_date("at")))
    shown = stations.select("station_id", "city_zone", "capacity").crossJoin(dates.select("snapshot_date").distinct())
    days = (events.groupBy("station_id", "day").agg(F.sum("change").alias("change"))
            .unionByName(shown.select("station_id", F.col("snapshot_date").alias("day"), F.lit(0).cast("bigint").alias("change")))
            .groupBy("station_id", "day").agg(F.sum("change").alias("change")))
    earlier = Window.partitionBy("station_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    opening = days.withColumn("change", F.coalesce(F.sum("change").over(earlier), F.lit(0))).select(
        "station_id", F.col("day").cast("timestamp_ntz").alias("at"), "change", "day")
    changes = (shown.select("station_id", F.col("snapshot_date").alias("day"), "city_zone", "capacity")
               .join(opening.unionByName(events), ["station_id", "day"]))
    order = Window.partitionBy("station_id", "day").orderBy("at")
    midnight = F.date_add("day", 1).cast("timestamp_ntz")
    free = F.greatest(F.col("capacity") - F.col("bikes"), F.lit(0))
    swept = (changes.withColumn("bikes", F.sum("change").over(order.rowsBetween(Window.unboundedPreceding, 0)))
             .withColumn("seconds", F.timestamp_diff("SECOND", F.col("at"), F.coalesce(F.lead("at").over(order), midnight)))
             .withColumn("free", free))
    mean = lambda value: F.sum(F.col("seconds") * value) / DAY_SECONDS
    usable = ((F.col("bikes") >= 1) & (F.col("free") >= 1)).cast("int")
    return (swept.groupBy(F.col("day").alias("snapshot_date"), "station_id", "city_zone")
            .agg((100 * mean(usable)).alias("pct_time_available"), mean(F.col("bikes")).alias("avg_bikes_available"),
                 mean(F.col("free")).alias("avg_docks_free")))
