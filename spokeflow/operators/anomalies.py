"""Anomaly score of each rental, and the rules that it hits.

A ride's track is its start, the positions that its bike's tracker reported during the ride, and
its end, in order of time.  A leg is a leap if it is longer than a bike can go in its time.  A position
is a stray one, and left out, if the legs to and from it are leaps while its neighbours lie within reach.

Rules, with the points that they add to the score (100 at most):

* ``carried`` (40): the track has a leap, so the bike went part of the way on a vehicle;
* ``overlaps_next_ride`` (30): the bike's next ride starts before this one ends;
* ``never_returned`` (20): the ride has no end, but its bike was ridden again;
* ``times_disagree`` (20): duration_sec is over a minute off the time from start to end;
* ``distance_too_short`` (15): distance_km is less than half the track, by more than half a km.

A rule whose inputs are missing is not hit.  A report belongs to the latest ride that its bike had
started by then (of rides that start together, the one with the larger rental_id), unless that ride had
ended.  Without a tracker the track is start and end alone; a ride without a known bike has no next ride.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.geo import great_circle_km

RULES = {"carried": 40, "overlaps_next_ride": 30, "never_returned": 20, "times_disagree": 20, "distance_too_short": 15}
MOST_KMH = 40.0     # faster than any rental bike
GPS_ERROR_KM = 0.1  # by which two positions may be off
CLOCK_SECONDS = 60


def ride_points(rides: DataFrame, positions: DataFrame) -> DataFrame:
    """(bike, rental_id, at, place, lat, lon): the points of each ride's track.

    A ride's start also has its ``bike_sk`` and ``next_start``, when its bike's next ride starts.
    Rides without a known bike stand alone, so that they do not meet in one group.
    Rides and reports move to their bike once, before a ride's columns become points.
    """
    bike = F.when(F.col("bike_sk").isNotNull(), F.col("bike_id")).otherwise(F.concat(F.lit("ride "), "rental_id"))
    start = F.col("kind") == 0
    starts = rides.select(
        bike.alias("bike"), F.col("start_time").alias("time"), F.lit(0).alias("kind"), F.col("start_lat").alias("lat"),
        F.col("start_lon").alias("lon"), "rental_id", "bike_sk", "end_time", "end_lat", "end_lon")
    reports = positions.where("latitude is not null and longitude is not null").select(
        F.col("bike_id").alias("bike"), F.col("reported_at").alias("time"), F.lit(1).alias("kind"),
        F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    order = Window.partitionBy("bike").orderBy("time", "kind", "rental_id")
    ride = F.last(F.when(start, F.struct("rental_id", "end_time")), ignorenulls=True).over(order)
    following = F.lead("time").over(Window.partitionBy("bike", "kind").orderBy("time", "rental_id"))
    point = lambda at, place, lat, lon: F.struct(F.col(at).alias("at"), place.alias("place"),
                                                 F.col(lat).alias("lat"), F.col(lon).alias("lon"))
    own, end = point("time", F.col("kind"), "lat", "lon"), point("end_time", F.lit(2), "end_lat", "end_lon")
    return (starts.unionByName(reports, allowMissingColumns=True).withColumn("ride", ride)
            .withColumn("next_start", F.when(start, following))
            .where("kind = 0 or (ride is not null and (ride.end_time is null or time <= ride.end_time))")
            .select("bike", "ride.rental_id", "bike_sk", "next_start",
                    F.explode(F.when(start, F.array(own, end)).otherwise(F.array(own))).alias("point"))
            .select("bike", "rental_id", "bike_sk", "next_start", "point.*"))


def measure_tracks(rides: DataFrame, positions: DataFrame) -> DataFrame:
    """Per ride: rental_id, bike_sk, next_start, track_km and leaps, stray positions left out."""
    order = Window.partitionBy("bike", "rental_id").orderBy("at", "place", "lat", "lon")
    here, known = F.struct("at", "lat", "lon"), F.expr("at is not null and lat is not null and lon is not null")
    km = lambda a, b: great_circle_km(f"{a}.lat", f"{a}.lon", f"{b}.lat", f"{b}.lon")
    hours = lambda a, b: F.timestamp_diff("SECOND", F.col(f"{a}.at"), F.col(f"{b}.at")) / 3600
    leap = lambda a, b: km(a, b) > GPS_ERROR_KM + MOST_KMH * hours(a, b)
    stray = leap("before", "here") & leap("here", "after") & ~leap("before", "after")
    # A ride's start stays even without coordinates: it carries the ride.
    points = ride_points(rides, positions).where(known | (F.col("place") == 0)).withColumn("here", here)
    repeated = (F.col("place") == 1) & (F.col("before") == F.col("here"))  # a report delivered twice
    once = points.withColumn("before", F.lag("here").over(order)).where(~F.coalesce(repeated, F.lit(False)))
    kept = (once.withColumns({"before": F.lag("here").over(order), "after": F.lead("here").over(order)})
            .where(~F.coalesce(stray, F.lit(False)))
            .withColumn("before", F.lag("here").over(order)))
    # A ride has one bike, and the points of a bike are together already.
    return kept.groupBy("bike", "rental_id").agg(
        F.max("bike_sk").alias("bike_sk"), F.max("next_start").alias("next_start"),
        F.sum(km("before", "here")).alias("track_km"), F.count_if(leap("before", "here")).alias("leaps")).drop("bike")


def score_anomalies(fact: DataFrame, positions: DataFrame) -> DataFrame:
    """``fact`` with anomaly_score (0 to 100) and anomaly_rules_hit filled in.

    ``fact`` has one row per rental_id, with the bike's id beside its key; ``positions`` has bike_id,
    reported_at, latitude and longitude, and may repeat rows.
    """
    return add_scores(fact, measure_tracks(fact, positions).drop("bike_sk")).select(*fact.columns)


def add_scores(rides: DataFrame, measured: DataFrame) -> DataFrame:
    """``rides`` with anomaly_score and anomaly_rules_hit, from what ``measure_tracks`` found."""
    hits = {
        "carried": F.col("leaps") > 0,
        "overlaps_next_ride": F.col("next_start") < F.col("end_time"),
        "never_returned": F.col("end_time").isNull() & F.col("next_start").isNotNull(),
        "times_disagree": F.abs(F.timestamp_diff("SECOND", F.col("start_time"), F.col("end_time"))
                                - F.col("duration_sec")) > CLOCK_SECONDS,
        "distance_too_short": F.col("distance_km") < F.col("track_km") / 2 - 0.5,
    }
    rules = F.array_compact(F.array(*[F.when(hit, F.lit(name)) for name, hit in hits.items()]))
    points = sum((F.when(hit, F.lit(RULES[name])).otherwise(0) for name, hit in hits.items()), F.lit(0))
    return (rides.join(measured, "rental_id", "left")
            .withColumns({"anomaly_score": F.least(points, F.lit(100)).cast("double"), "anomaly_rules_hit": rules})
            .drop("next_start", "track_km", "leaps"))
