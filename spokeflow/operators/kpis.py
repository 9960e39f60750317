"""The five KPIs, for one snapshot and as a series with one snapshot per batch.

Single snapshots read the dimensions and fact as they stand.  The series
answers "what would each KPI have been right after batch b" for every batch
at once: counts are cumulative sums of per-batch changes, and each activity
window is turned into a run of batches per rider (merged per rider, then
counted with +1/-1 events).  Every window either runs over the small batch
registry or over one key whose rows are bounded by the number of batches.
The series read the fact only through its totals per batch, which can be stored
and added to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.rounding import decimal_ratio, money, pct, round_money

ACTIVE_DAYS = 30
MIN_BATTERY = 25
SERVICE_KM = 50000

FLAGGED_COLUMNS = ["snapshot_date", "total_rentals", "flagged_rentals", "anomaly_probability",
                   "top_rules_hit"]
AVAILABILITY_COLUMNS = ["snapshot_date", "station_sk", "station_id", "city_zone",
                        "pct_time_available", "avg_bikes_available", "avg_docks_free"]
ENGAGEMENT_COLUMNS = ["snapshot_date", "total_registered", "active_last_30d", "engagement_ratio"]
FLEET_COLUMNS = ["snapshot_date", "total_bikes", "healthy_bikes", "health_index",
                 "ebikes_low_battery", "bikes_overdue_service"]
REVENUE_COLUMNS = ["snapshot_date", "channel", "plan_type", "total_rentals", "total_revenue",
                   "avg_rental_rev"]


def _flag_int(cond: Column) -> Column:
    return F.when(F.coalesce(cond, F.lit(False)), F.lit(1)).otherwise(F.lit(0))


def _day_sk(day) -> Column:
    return F.date_format(F.lit(day), "yyyyMMdd").cast("int")


# ---------------------------------------------------------------- snapshots

def flagged_share(fact: DataFrame, snapshot_date) -> DataFrame:
    agg = fact.agg(F.count(F.lit(1)).alias("total_rentals"),
                   F.sum(_flag_int(F.col("is_flagged"))).cast("bigint").alias("flagged_rentals"))
    return agg.select(F.lit(snapshot_date).cast("date").alias("snapshot_date"),
                      "total_rentals", "flagged_rentals",
                      pct("flagged_rentals", "total_rentals").alias("anomaly_probability"),
                      F.lit(None).cast("array<string>").alias("top_rules_hit"))


def _availability(stations: DataFrame, departures: DataFrame, snapshot_date) -> DataFrame:
    n = F.coalesce(F.col("_n"), F.lit(0))
    return (stations.join(departures, "_join", "left")
            .select(F.lit(snapshot_date).cast("date").alias("snapshot_date"),
                    "station_sk", "station_id", "city_zone",
                    pct(F.col("capacity") - n, F.col("capacity")).alias("pct_time_available"),
                    (F.col("capacity") - n).cast("double").alias("avg_bikes_available"),
                    n.cast("double").alias("avg_docks_free")))


def station_availability(dim_station: DataFrame, fact: DataFrame, snapshot_date,
                         across_versions: bool = False) -> DataFrame:
    """Per current station: capacity left after the day's departures.

    Departures are counted per station key before the join, so the hub
    station's rides are reduced map-side instead of shuffled row by row.
    """
    day = fact.where(F.col("date_sk") == _day_sk(snapshot_date))
    per_sk = day.groupBy("start_station_sk").agg(F.count(F.lit(1)).alias("_n"))
    current = dim_station.where(F.col("is_current"))
    if across_versions:
        ids = dim_station.select(F.col("station_sk").alias("start_station_sk"), "station_id")
        per = (per_sk.join(ids, "start_station_sk")
               .groupBy("station_id").agg(F.sum("_n").alias("_n"))
               .withColumnRenamed("station_id", "_join"))
        stations = current.withColumn("_join", F.col("station_id"))
    else:
        per = per_sk.withColumnRenamed("start_station_sk", "_join")
        stations = current.withColumn("_join", F.col("station_sk"))
    return _availability(stations, per, snapshot_date)


def rider_engagement(dim_user: DataFrame, fact: DataFrame, snapshot_date,
                     across_versions: bool = False, days: int = ACTIVE_DAYS) -> DataFrame:
    cutoff = F.date_sub(F.lit(snapshot_date).cast("date"), days).cast("timestamp_ntz")
    recent = (fact.where(F.col("start_time") >= cutoff).select("user_sk")
              .where(F.col("user_sk").isNotNull()).distinct())
    current = dim_user.where(F.col("is_current"))
    if across_versions:
        ids = dim_user.select("user_sk", "user_id")
        active = recent.join(ids, "user_sk").select("user_id").distinct()
        marked = current.join(active.withColumn("_active", F.lit(1)), "user_id", "left")
    else:
        marked = current.join(recent.withColumn("_active", F.lit(1)), "user_sk", "left")
    agg = marked.agg(F.count(F.lit(1)).alias("total_registered"),
                     F.count("_active").alias("active_last_30d"))
    return agg.select(F.lit(snapshot_date).cast("date").alias("snapshot_date"),
                      "total_registered", "active_last_30d",
                      pct("active_last_30d", "total_registered").alias("engagement_ratio"))


def _fleet_flags(df: DataFrame) -> DataFrame:
    healthy = ((F.col("status") != "maintenance")
               & ((F.col("bike_type") == "classic") | (F.col("battery_level") >= MIN_BATTERY))
               & (F.col("odometer_km") < SERVICE_KM))
    low = (F.col("bike_type") == "ebike") & (F.col("battery_level") < MIN_BATTERY)
    overdue = F.col("odometer_km") >= SERVICE_KM
    return df.withColumns({"_one": F.lit(1), "_healthy": _flag_int(healthy),
                           "_low": _flag_int(low), "_overdue": _flag_int(overdue)})


def fleet_health(dim_bike: DataFrame, snapshot_date) -> DataFrame:
    bikes = _fleet_flags(dim_bike.where(F.col("is_current")))
    agg = bikes.agg(F.count(F.lit(1)).alias("total_bikes"),
                    F.sum("_healthy").cast("bigint").alias("healthy_bikes"),
                    F.sum("_low").cast("bigint").alias("ebikes_low_battery"),
                    F.sum("_overdue").cast("bigint").alias("bikes_overdue_service"))
    return agg.select(F.lit(snapshot_date).cast("date").alias("snapshot_date"),
                      "total_bikes", "healthy_bikes",
                      pct("healthy_bikes", "total_bikes").alias("health_index"),
                      "ebikes_low_battery", "bikes_overdue_service")


def _channel_plan(fact: DataFrame) -> DataFrame:
    return fact.withColumns({"channel": F.coalesce(F.col("channel"), F.lit("unknown")),
                             "plan_type": F.coalesce(F.col("plan_type"), F.lit("unknown"))})


def _revenue_figures(count: Column, total: Column) -> list[Column]:
    return [count.cast("bigint").alias("total_rentals"),
            round_money(total).alias("total_revenue"),
            decimal_ratio(total, count, 2).alias("avg_rental_rev")]


def revenue_by_channel_plan(fact: DataFrame, snapshot_date) -> DataFrame:
    agg = (_channel_plan(fact).groupBy("channel", "plan_type")
           .agg(F.count(F.lit(1)).alias("_n"), F.sum(money("price")).alias("_s")))
    return agg.select(F.lit(snapshot_date).cast("date").alias("snapshot_date"),
                      "channel", "plan_type", *_revenue_figures(F.col("_n"), F.col("_s")))


# ------------------------------------------------------------------ series

def ride_totals(fact: DataFrame) -> DataFrame:
    """Rides, flagged rides, revenue and highest key per channel, plan and batch."""
    return (_channel_plan(fact).groupBy("channel", "plan_type", "_seq")
            .agg(F.count(F.lit(1)).alias("_n"), F.sum(_flag_int(F.col("is_flagged"))).alias("_f"),
                 F.sum(money("price")).alias("_s"), F.max("rental_sk").alias("_last_sk")))


def merged_ride_totals(totals: DataFrame) -> DataFrame:
    """One row per channel, plan and batch again, after totals were put together."""
    return (totals.groupBy("channel", "plan_type", "_seq")
            .agg(*[F.sum(c).alias(c) for c in ("_n", "_f", "_s")], F.max("_last_sk").alias("_last_sk")))


def departure_totals(fact: DataFrame) -> DataFrame:
    """Rides per start station version, day and batch."""
    return (fact.where(F.col("start_station_sk").isNotNull())
            .groupBy("start_station_sk", "date_sk", "_seq").agg(F.count(F.lit(1)).alias("_k")))


def rider_totals(fact: DataFrame) -> DataFrame:
    """Last ride day per rider version and batch."""
    return (fact.where(F.col("user_sk").isNotNull())
            .groupBy("user_sk", "_seq").agg(F.max(F.to_date("start_time")).alias("_s")))


def versions_since(dim: DataFrame, first_seq: int) -> DataFrame:
    """The versions current at batch ``first_seq`` or later, older ones as if they began there.

    Series over the batches from ``first_seq`` on come out the same as with the whole history.
    """
    return (dim.where(F.col("_end_seq").isNull() | (F.col("_end_seq") > first_seq))
            .withColumns({"_closes": F.col("_closes") & (F.col("_seq") > first_seq),
                          "_seq": F.greatest("_seq", F.lit(first_seq))}))


def _running(col: str) -> Column:
    w = Window.orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(col).over(w)


def flagged_share_series(rides: DataFrame, batches: DataFrame) -> DataFrame:
    """One row per batch: the flagged share of the fact as it stood after it."""
    per = (rides.groupBy("_seq").agg(F.sum("_n").alias("_n"), F.sum("_f").alias("_f"))
           .withColumnRenamed("_seq", "seq"))
    s = batches.join(F.broadcast(per), "seq", "left")
    total = F.coalesce(_running("_n"), F.lit(0)).cast("bigint")
    s = s.withColumn("total_rentals", total).withColumn(
        "flagged_rentals",
        F.when(F.col("total_rentals") > 0, F.coalesce(_running("_f"), F.lit(0))).cast("bigint"))
    return s.select("seq", "snapshot_date", "total_rentals", "flagged_rentals",
                    pct("flagged_rentals", "total_rentals").alias("anomaly_probability"),
                    F.lit(None).cast("array<string>").alias("top_rules_hit"))


def _events_series(events: DataFrame, batches: DataFrame, cols: list[str]) -> DataFrame:
    per = events.groupBy("seq").agg(*[F.sum(c).alias(c) for c in cols])
    s = batches.join(F.broadcast(per), "seq", "left")
    for c in cols:
        s = s.withColumn(c, F.coalesce(_running(c), F.lit(0)).cast("bigint"))
    return s


def fleet_health_series(dim_bike: DataFrame, batches: DataFrame) -> DataFrame:
    """Current-bike counts after every batch: each version adds its indicators
    from its first batch and removes them from the batch that replaces it."""
    cols = ["_one", "_healthy", "_low", "_overdue"]
    v = _fleet_flags(dim_bike)
    opened = v.select(F.col("_seq").alias("seq"), *cols)
    closed = v.where(F.col("_end_seq").isNotNull()).select(
        F.col("_end_seq").alias("seq"), *[(-F.col(c)).alias(c) for c in cols])
    s = _events_series(opened.unionByName(closed), batches, cols)
    some = F.col("_one") > 0
    return s.select("seq", "snapshot_date", F.col("_one").alias("total_bikes"),
                    F.when(some, F.col("_healthy")).alias("healthy_bikes"),
                    F.when(some, pct("_healthy", "_one")).alias("health_index"),
                    F.when(some, F.col("_low")).alias("ebikes_low_battery"),
                    F.when(some, F.col("_overdue")).alias("bikes_overdue_service"))


def _last_batch_on_or_before(day: Column, calendar: DataFrame, first_day, n_batches: int,
                             frame: DataFrame) -> DataFrame:
    """Adds ``_hi``: the highest batch whose snapshot date is on or before ``day``.

    ``calendar`` covers the days from the first to the last snapshot date;
    earlier days have no batch (0) and later days have all of them.
    """
    joined = (frame.withColumn("_day", day)
              .join(F.broadcast(calendar), F.col("_day") == F.col("d"), "left"))
    hi = (F.when(F.col("_day") < F.lit(first_day), F.lit(0))
          .otherwise(F.coalesce(F.col("hi_seq"), F.lit(n_batches))))
    return joined.withColumn("_hi", hi).drop("d", "hi_seq", "_day")


def _covered_batches(intervals: DataFrame, key: str, batches: DataFrame) -> DataFrame:
    """Per batch, how many keys have an interval [_lo, _hi] covering it.

    Intervals are merged per key (a window over one key's intervals, at most
    one per batch), then each merged run adds +1 at its start and -1 after it.
    """
    w = Window.partitionBy(key).orderBy("_lo", "_hi")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev_hi = F.max("_hi").over(before)
    starts = intervals.withColumn(
        "_new", F.when(prev_hi.isNull() | (F.col("_lo") > prev_hi), 1).otherwise(0))
    runs = (starts.withColumn("_run", F.sum("_new").over(upto))
            .groupBy(key, "_run").agg(F.min("_lo").alias("_lo"), F.max("_hi").alias("_hi")))
    events = (runs.select(F.col("_lo").alias("seq"), F.lit(1).alias("_c"))
              .unionByName(runs.select((F.col("_hi") + 1).alias("seq"), F.lit(-1).alias("_c"))))
    return _events_series(events, batches, ["_c"])


def rider_engagement_series(dim_user: DataFrame, riders: DataFrame, batches: DataFrame,
                            calendar: DataFrame, first_day, n_batches: int,
                            days: int = ACTIVE_DAYS) -> DataFrame:
    """Engagement after every batch.

    A rental loaded in batch L, bound to rider version u and starting on day s
    keeps u active from L until u is replaced or the snapshot date passes
    s + 30 days, whichever is first.
    """
    registered = (dim_user.where(~F.col("_closes")).select(F.col("_seq").alias("seq"))
                  .withColumn("_reg", F.lit(1)))
    reg = _events_series(registered, batches, ["_reg"]).select("seq", "_reg")
    ends = dim_user.select("user_sk", "_end_seq")
    spans = riders.join(ends, "user_sk")
    spans = _last_batch_on_or_before(F.date_add("_s", days), calendar, first_day, n_batches,
                                     spans)
    spans = spans.select("user_sk", F.col("_seq").alias("_lo"),
                         F.least(F.coalesce(F.col("_end_seq") - 1, F.lit(n_batches)),
                                 F.col("_hi")).alias("_hi")).where(F.col("_lo") <= F.col("_hi"))
    act = _covered_batches(spans, "user_sk", batches).select("seq", F.col("_c").alias("_act"))
    s = batches.join(reg, "seq").join(act, "seq")
    return s.select("seq", "snapshot_date", F.col("_reg").alias("total_registered"),
                    F.col("_act").alias("active_last_30d"),
                    pct("_act", "_reg").alias("engagement_ratio"))


def station_availability_series(dim_station: DataFrame, departures: DataFrame,
                                targets: DataFrame, n_batches: int) -> DataFrame:
    """Availability rows of every target batch: each station version current
    at the batch, with the departures on the batch's date loaded by then."""
    t = F.broadcast(targets.select("seq", "snapshot_date"))
    open_in = (dim_station.select("station_sk", "station_id", "city_zone", "capacity",
                                  F.explode(F.sequence(F.col("_seq"),
                                                       F.coalesce(F.col("_end_seq") - 1,
                                                                  F.lit(n_batches)))).alias("seq"))
               .join(t, "seq")
               .withColumn("_day", F.date_format("snapshot_date", "yyyyMMdd").cast("int")))
    cond = ((open_in["station_sk"] == departures["start_station_sk"])
            & (open_in["_day"] == departures["date_sk"]) & (departures["_seq"] <= open_in["seq"]))
    n = (open_in.join(departures, cond, "left")
         .groupBy("seq", "snapshot_date", "station_sk", "station_id", "city_zone", "capacity")
         .agg(F.coalesce(F.sum("_k"), F.lit(0)).alias("_n")))
    return n.select("seq", "snapshot_date", "station_sk", "station_id", "city_zone",
                    pct(F.col("capacity") - F.col("_n"), F.col("capacity")).alias("pct_time_available"),
                    (F.col("capacity") - F.col("_n")).cast("double").alias("avg_bikes_available"),
                    F.col("_n").cast("double").alias("avg_docks_free"))


def revenue_series(rides: DataFrame, targets: DataFrame, n_batches: int) -> DataFrame:
    """Revenue per channel and plan after every target batch (cumulative per
    group over the batches, from the group's first rental on)."""
    first = rides.groupBy("channel", "plan_type").agg(F.min("_seq").alias("_first"))
    grid = first.select("channel", "plan_type",
                        F.explode(F.sequence(F.col("_first"), F.lit(n_batches))).alias("_seq"))
    w = (Window.partitionBy("channel", "plan_type").orderBy("_seq")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    cum = (grid.join(rides, ["channel", "plan_type", "_seq"], "left")
           .withColumn("_cn", F.sum("_n").over(w)).withColumn("_cs", F.sum("_s").over(w)))
    t = F.broadcast(targets.select(F.col("seq").alias("_seq"), "snapshot_date"))
    return (cum.join(t, "_seq")
            .select(F.col("_seq").alias("seq"), "snapshot_date", "channel", "plan_type",
                    *_revenue_figures(F.col("_cn"), F.col("_cs"))))
