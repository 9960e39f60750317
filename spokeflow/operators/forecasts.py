"""What comes next: departures of stations, and riders who stop riding.

Both models are fitted in Spark on days before the forecast starts, so later rides cannot
change them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Weeks of history that a station's level may rest on.
SPANS = (2, 4, 8)
WEEK = 7
MONTH = 30
# Weight of the overall rate against that of similar riders.
PRIOR_RIDERS = 10


def span_forecasts(daily: DataFrame, first: dt.date) -> DataFrame:
    """(station_id, weeks, ride_date, forecast) of the seven days from ``first`` on, for each span of history.

    A station's daily mean over the span, times how busy the weekday is in the whole city.
    """
    start = F.lit(first)
    spans = F.explode(F.array(*map(F.lit, SPANS))).alias("weeks")
    past = daily.where(F.col("ride_date") < start)
    recent = (past.select("*", spans).where(F.col("ride_date") >= F.date_sub(start, WEEK * F.col("weeks"))))
    level = recent.groupBy("station_id", "weeks").agg((F.sum("departures") / (WEEK * F.first("weeks"))).alias("level"))
    total = recent.groupBy("weeks").agg(F.sum("departures").alias("total"))
    week = (daily.sparkSession.range(WEEK).select(F.date_add(start, F.col("id").cast("int")).alias("ride_date"), spans))
    busy = (recent.groupBy("weeks", F.weekday("ride_date").alias("weekday")).agg(F.sum("departures").alias("on_day"))
            .join(total, "weeks").select("weeks", "weekday", (WEEK * F.col("on_day") / F.col("total")).alias("factor")))
    week = week.withColumn("weekday", F.weekday("ride_date")).join(busy, ["weeks", "weekday"], "left")
    return (past.select("station_id").distinct().join(week).join(level, ["station_id", "weeks"], "left")
            .select("station_id", "weeks", "ride_date", F.coalesce(F.col("level") * F.col("factor"), F.lit(0.0)).alias("forecast")))


def forecast_week(daily: DataFrame, first: dt.date) -> DataFrame:
    """(station_id, ride_date, forecast): each station uses the span that was best in the week before."""
    actual = daily.select("station_id", "ride_date", "departures")
    miss = F.abs(F.col("forecast") - F.coalesce("departures", F.lit(0)))
    best = (span_forecasts(daily, first - dt.timedelta(WEEK)).join(actual, ["station_id", "ride_date"], "left")
            .groupBy("station_id", "weeks").agg(F.sum(miss).alias("miss"))
            .groupBy("station_id").agg(F.min(F.struct("miss", "weeks")).weeks.alias("best")))
    return (span_forecasts(daily, first).join(best, "station_id", "left")
            .where(F.col("weeks") == F.coalesce("best", F.lit(SPANS[-1]))).select("station_id", "ride_date", "forecast"))


def forecast_departures(daily: DataFrame, today: dt.date) -> DataFrame:
    """Last week's forecast with the true counts, and the coming week's.

    ``daily`` has station_id, ride_date and departures; stations with departures before last week count.
    """
    last = today - dt.timedelta(WEEK)
    judged = (forecast_week(daily, last).join(daily.select("station_id", "ride_date", "departures"),
                                              ["station_id", "ride_date"], "left")
              .withColumn("departures", F.coalesce("departures", F.lit(0).cast("bigint"))))
    known = daily.where(F.col("ride_date") < F.lit(last)).select("station_id").distinct()
    coming = forecast_week(daily, today).join(known, "station_id", "left_semi")
    return judged.unionByName(coming.withColumn("departures", F.lit(None).cast("bigint")))


def habits(rides: DataFrame, day: dt.date) -> DataFrame:
    """Per rider with a ride before ``day``: how recent and how frequent the rides are, in powers of two.

    ``rides`` has user_id, ride_date and known_from, the start of the rider version that a ride names.
    """
    before = F.lit(day)
    known = F.col("known_from") < before.cast("timestamp_ntz")
    power = lambda n: F.floor(F.log2(n + 1))
    days = F.datediff(before, F.max(F.when(known, F.col("ride_date"))))
    recent = F.count_if(known & (F.col("ride_date") >= F.date_sub(before, 3 * MONTH)))
    return (rides.where(F.col("ride_date") < before).groupBy("user_id")
            .agg(F.coalesce(power(days), F.lit(-1)).alias("recency"), power(recent).alias("frequency")))


def lapsed_in_month(riders: DataFrame, rides: DataFrame, day: dt.date, seen: Column) -> DataFrame:
    """``riders`` with whether none of their ``seen`` rides starts in the thirty days from ``day`` on."""
    month = (F.col("ride_date") >= F.lit(day)) & (F.col("ride_date") < F.date_add(F.lit(day), MONTH))
    back = rides.where(month & seen).select("user_id").distinct().withColumn("_back", F.lit(True))
    return riders.join(back, "user_id", "left").withColumn("lapsed", F.col("_back").isNull()).drop("_back")


def lapse_risk(rides: DataFrame, day: dt.date) -> DataFrame:
    """(user_id, lapse_risk): the share of riders with the same habits a month earlier who then stopped."""
    seen = (F.col("known_from") < F.lit(day).cast("timestamp_ntz"))
    earlier = day - dt.timedelta(MONTH)
    past = lapsed_in_month(habits(rides.where(seen), earlier), rides, earlier, seen)
    overall = past.agg(F.coalesce(F.avg(F.col("lapsed").cast("int")), F.lit(0.5)).alias("overall"))
    rates = past.groupBy("recency", "frequency").agg(F.count_if("lapsed").alias("lapses"), F.count(F.lit(1)).alias("riders"))
    share = ((F.coalesce("lapses", F.lit(0)) + PRIOR_RIDERS * F.col("overall"))
             / (F.coalesce("riders", F.lit(0)) + PRIOR_RIDERS))
    # One row.
    return (habits(rides, day).join(rates, ["recency", "frequency"], "left").join(F.broadcast(overall))
            .select("user_id", share.alias("lapse_risk")))


def predict_lapses(rides: DataFrame, today: dt.date) -> DataFrame:
    """Each rider's risk of a month without rides: as of a month ago, with what happened, and as of today."""
    last = today - dt.timedelta(MONTH)
    judged = lapsed_in_month(lapse_risk(rides, last), rides, last, F.lit(True))
    coming = lapse_risk(rides, today).withColumn("lapsed", F.lit(None).cast("boolean"))
    return (judged.withColumn("from_date", F.lit(last)).unionByName(coming.withColumn("from_date", F.lit(today)))
            .select("user_id", "from_date", "lapse_risk", "lapsed"))
