"""Report queries over the curated tables and the KPI snapshots.

Each is a lazy DataFrame.  Sorted reports state their order fully (with a
unique tie-break) so results are reproducible; top-k reports use
``orderBy().limit()``, which Spark runs as a per-partition top-k.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.rounding import decimal_ratio, money, round_half_up_ratio, round_money
from .repeats import split_repeated


def _to_text(col: str) -> Column:
    return F.coalesce(F.date_format(F.col(col), "yyyy-MM-dd"), F.lit("current"))


def overview_counts(fact: DataFrame, stations: DataFrame, bikes: DataFrame,
                    users: DataFrame) -> DataFrame:
    """All rentals and current stations, bikes and riders, in one aggregation
    over a tagged union (no join between the four inputs)."""
    def tagged(df, tag, current=True):
        rows = df.where(F.col("is_current")) if current else df
        return rows.select(F.lit(tag).alias("_t"))
    u = (tagged(fact, "r", False).unionByName(tagged(stations, "s"))
         .unionByName(tagged(bikes, "b")).unionByName(tagged(users, "u")))
    return u.agg(*[F.count(F.when(F.col("_t") == t, 1)).alias(name) for t, name in
                   (("r", "total_rentals"), ("s", "active_stations"),
                    ("b", "active_bikes"), ("u", "active_users"))])


def daily_rentals(fact: DataFrame) -> DataFrame:
    return (fact.groupBy(F.to_date("start_time").alias("d"))
            .agg(F.count(F.lit(1)).alias("rentals")).where(F.col("d").isNotNull()).orderBy("d"))


def daily_revenue(fact: DataFrame) -> DataFrame:
    return (fact.groupBy(F.to_date("start_time").alias("d"))
            .agg(round_money(F.sum(money("price"))).alias("revenue"))
            .where(F.col("d").isNotNull()).orderBy("d"))


def version_history(dim: DataFrame, key: str, columns: list[str]) -> DataFrame:
    return (dim.orderBy(key, "effective_from")
            .select(key, *columns, F.to_date("effective_from").alias("from_date"),
                    _to_text("effective_to").alias("to_date"), "is_current"))


def changed_bike_history(dim_bike: DataFrame) -> DataFrame:
    changed = (dim_bike.groupBy("bike_id").agg(F.count(F.lit(1)).alias("_v"))
               .where(F.col("_v") > 1).select("bike_id"))
    rows = dim_bike.join(changed, "bike_id", "left_semi")
    return version_history(rows, "bike_id",
                           ["bike_type", "status", "battery_level", "odometer_km"])


def recent_audit(audit: DataFrame, n: int = 15) -> DataFrame:
    order = [F.col("finished_at").desc(), F.col("batch_seq").desc(), F.col("step_no").desc()]
    return (audit.orderBy(*order).limit(n)
            .select(F.to_date("finished_at").alias("date"), "load_id", "layer", "domain",
                    "operation", "kpi", "rows_processed", "rows_inserted", "status",
                    "error_message"))


def latest_change(series: DataFrame, value: str) -> DataFrame:
    """The latest snapshot's value and its change from the previous snapshot."""
    w = Window.orderBy("snapshot_date")
    prev = F.lag(value).over(w)
    diff = (F.col(value).cast("decimal(38,2)") - prev.cast("decimal(38,2)"))
    return (series.select("snapshot_date", value)
            .withColumn("change", F.round(diff, 2).cast("double"))
            .orderBy(F.col("snapshot_date").desc()).limit(1))


def latest_flagged(fact: DataFrame, n: int = 50) -> DataFrame:
    return (fact.where(F.col("is_flagged"))
            .orderBy(F.col("start_time").desc(), F.col("rental_id").asc()).limit(n)
            .select("rental_id", F.to_date("start_time").alias("d"), "channel", "plan_type",
                    "price", "duration_sec", "distance_km", "anomaly_score"))


def availability_rows(kpi: DataFrame) -> DataFrame:
    return (kpi.orderBy(F.col("pct_time_available").asc(), F.col("station_id").asc())
            .select("station_id", "city_zone", "pct_time_available", "avg_bikes_available",
                    "avg_docks_free"))


def availability_summary(rows: DataFrame) -> DataFrame:
    total = F.sum(F.col("pct_time_available").cast("decimal(38,2)"))
    agg = rows.agg(total.alias("_s"), F.count("pct_time_available").alias("_n"),
                   F.count(F.lit(1)).alias("stations"))
    return agg.select(decimal_ratio(F.col("_s"), F.col("_n"), 1, num_scale=2)
                      .alias("mean_pct_available"), "stations")


def rider_activity(dim_user: DataFrame, fact: DataFrame, across_versions: bool = False) -> DataFrame:
    """Per current rider: rentals, last rental and total spent, busiest first.

    Rentals are aggregated per rider key before the join to the riders.
    """
    per_sk = (fact.where(F.col("user_sk").isNotNull()).groupBy("user_sk")
              .agg(F.count(F.lit(1)).alias("_n"), F.max("start_time").alias("_last"),
                   F.sum(money("price")).alias("_s")))
    current = dim_user.where(F.col("is_current")).select("user_sk", "user_id", "region")
    if across_versions:
        ids = dim_user.select("user_sk", "user_id")
        per = (per_sk.join(ids, "user_sk")
               .groupBy("user_id").agg(F.sum("_n").alias("_n"), F.max("_last").alias("_last"),
                                       F.sum("_s").alias("_s")))
        joined = current.join(per, "user_id", "left")
    else:
        joined = current.join(per_sk, "user_sk", "left")
    return (joined.select("user_id", "region",
                          F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("total_rentals"),
                          F.col("_last").alias("last_rental"),
                          round_money(F.col("_s")).alias("total_spent"))
            .orderBy(F.col("total_rentals").desc(), F.col("user_id").asc()))


def bike_status_counts(dim_bike: DataFrame) -> DataFrame:
    return (dim_bike.where(F.col("is_current")).groupBy("status")
            .agg(F.count(F.lit(1)).alias("n")))


def ebike_batteries(dim_bike: DataFrame) -> DataFrame:
    return (dim_bike.where(F.col("is_current") & (F.col("bike_type") == "ebike"))
            .orderBy(F.col("battery_level").asc_nulls_last(), F.col("bike_id").asc())
            .select("bike_id", "battery_level", "status", "odometer_km"))


def revenue_rows(kpi: DataFrame) -> DataFrame:
    return (kpi.orderBy(F.col("total_revenue").desc_nulls_last(), F.col("channel").asc(),
                        F.col("plan_type").asc())
            .select("channel", "plan_type", "total_rentals", "total_revenue", "avg_rental_rev"))


def revenue_totals(rows: DataFrame) -> DataFrame:
    agg = rows.agg(F.sum(F.col("total_revenue").cast("decimal(38,2)")).alias("_r"),
                   F.sum("total_rentals").alias("total_rentals"))
    per = decimal_ratio(F.coalesce(F.col("_r"), F.lit(0).cast("decimal(38,2)")),
                        F.greatest(F.coalesce(F.col("total_rentals"), F.lit(0)), F.lit(1)), 2,
                        num_scale=2)
    return agg.select(F.col("_r").cast("double").alias("total_revenue"),
                      F.col("total_rentals").cast("bigint").alias("total_rentals"),
                      per.alias("revenue_per_rental"))


def revenue_by(rows: DataFrame, column: str) -> DataFrame:
    return (rows.groupBy(column)
            .agg(F.sum(F.col("total_revenue").cast("decimal(38,2)")).cast("double")
                 .alias("total_revenue")))


def channel_revenue_trend(fact: DataFrame) -> DataFrame:
    """Daily revenue per channel with missing (day, channel) pairs as 0."""
    sums = (fact.groupBy(F.to_date("start_time").alias("d"),
                         F.coalesce(F.col("channel"), F.lit("unknown")).alias("channel"))
            .agg(F.sum(money("price")).alias("_s")))
    channels = sums.agg(F.collect_set("channel")).scalar()
    every = sums.select("d").distinct().select("d", F.explode(channels).alias("channel"))
    # A pair has one sum at most.
    return (sums.unionByName(every, allowMissingColumns=True).groupBy("d", "channel")
            .agg(F.coalesce(round_money(F.max("_s")), F.lit(0.0)).alias("revenue")))


def calendar_coverage(dim_date: DataFrame) -> DataFrame:
    return dim_date.agg(F.count(F.lit(1)).alias("days"), F.min("full_date").alias("first_date"),
                        F.max("full_date").alias("last_date"))


def _with_calendar(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    # The calendar has a fixed, small size (one row per day of the range).
    return fact.join(F.broadcast(dim_date), "date_sk")


def _revenue() -> Column:
    return round_money(F.sum(money("price"))).alias("revenue")


def rentals_by_weekday(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    return (_with_calendar(fact, dim_date).groupBy("day_name", "day_of_week")
            .agg(F.count(F.lit(1)).alias("rentals")).orderBy("day_of_week"))


def rentals_by_month(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    return (_with_calendar(fact, dim_date).groupBy("month_name", "month")
            .agg(F.count(F.lit(1)).alias("rentals")).orderBy("month"))


def weekend_split(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    day_type = F.when(F.col("is_weekend"), F.lit("Weekend")).otherwise(F.lit("Weekday"))
    return (_with_calendar(fact, dim_date).groupBy(day_type.alias("day_type"))
            .agg(F.count(F.lit(1)).alias("rentals"), _revenue()))


def rentals_by_quarter(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    period = F.concat(F.col("year").cast("string"), F.lit(" Q"), F.col("quarter").cast("string"))
    return (_with_calendar(fact, dim_date).groupBy("year", "quarter")
            .agg(F.count(F.lit(1)).alias("rentals"), _revenue())
            .select("year", "quarter", period.alias("period"), "rentals", "revenue")
            .orderBy("year", "quarter"))


def station_departures_daily(fact: DataFrame, dim_station: DataFrame) -> DataFrame:
    """Per station id and day: departures, flagged rides and revenue.

    Rides are reduced per (station key, day) first, so the hub station's rows
    are combined map-side; only then are keys mapped to station ids.
    """
    per = (fact.where(F.col("start_station_sk").isNotNull())
           .groupBy("start_station_sk", F.to_date("start_time").alias("ride_date"))
           .agg(F.count(F.lit(1)).alias("_n"),
                F.sum(F.when(F.col("is_flagged"), 1).otherwise(0)).alias("_f"),
                F.sum(money("price")).alias("_s"), F.count("price").alias("_p")))
    ids = dim_station.select(F.col("station_sk").alias("start_station_sk"), "station_id")
    return (per.join(ids, "start_station_sk")
            .groupBy("station_id", "ride_date")
            .agg(F.sum("_n").cast("bigint").alias("departures"),
                 F.sum("_f").cast("bigint").alias("flagged"),
                 round_money(F.sum("_s")).alias("revenue")))


def engagement_rolling_daily(fact: DataFrame, dim_user: DataFrame, days: int = 30) -> DataFrame:
    """Distinct riders and rides in the trailing ``days``-day window of every day.

    Each rider's ride days become runs of covered days (merged per rider),
    counted with +1/-1 events; rides are a running sum of daily counts.
    """
    ids = dim_user.select("user_sk", "user_id")
    rides = (fact.where(F.col("user_sk").isNotNull())
             .select("user_sk", F.to_date("start_time").alias("day"))
             .where(F.col("day").isNotNull()))
    per_sk = rides.groupBy("user_sk", "day").agg(F.count(F.lit(1)).alias("_n"))
    per_user = (per_sk.join(ids, "user_sk")
                .groupBy("user_id", "day").agg(F.sum("_n").alias("_n")))
    w = Window.partitionBy("user_id").orderBy("_lo", "_hi")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spans = per_user.select("user_id", F.col("day").alias("_lo"),
                            F.date_add("day", days - 1).alias("_hi"))
    prev_hi = F.max("_hi").over(before)
    runs = (spans.withColumn("_new", F.when(prev_hi.isNull() | (F.col("_lo") > prev_hi), 1)
                             .otherwise(0))
            .withColumn("_run", F.sum("_new").over(upto))
            .groupBy("user_id", "_run").agg(F.min("_lo").alias("_lo"),
                                             F.max("_hi").alias("_hi")))
    rider_events = (runs.select(F.col("_lo").alias("day"), F.lit(1).alias("_r"),
                                F.lit(0).alias("_k"))
                    .unionByName(runs.select(F.date_add("_hi", 1).alias("day"),
                                             F.lit(-1).alias("_r"), F.lit(0).alias("_k"))))
    daily = per_user.groupBy("day").agg(F.sum("_n").alias("_k"))
    ride_events = (daily.select("day", F.lit(0).alias("_r"), "_k")
                   .unionByName(daily.select(F.date_add("day", days).alias("day"),
                                             F.lit(0).alias("_r"), (-F.col("_k")).alias("_k"))))
    ev = rider_events.unionByName(ride_events).groupBy("day").agg(
        F.sum("_r").alias("_r"), F.sum("_k").alias("_k"))
    span = daily.agg(F.min("day").alias("_a"), F.max("day").alias("_b"))
    axis = span.select(F.explode(F.sequence("_a", "_b")).alias("day"))
    run = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = (axis.join(ev, "day", "full_outer")
               .withColumn("active_riders", F.sum(F.coalesce("_r", F.lit(0))).over(run))
               .withColumn("rides", F.sum(F.coalesce("_k", F.lit(0))).over(run)))
    return (counted.join(axis, "day", "left_semi")
            .select("day", F.col("active_riders").cast("bigint"), F.col("rides").cast("bigint"))
            .orderBy("day"))


def orphan_rentals(fact: DataFrame) -> DataFrame:
    missing = (F.col("user_sk").isNull() | F.col("bike_sk").isNull()
               | F.col("start_station_sk").isNull())
    return fact.where(missing).select(
        "rental_id", F.col("user_sk").isNull().alias("no_user"),
        F.col("bike_sk").isNull().alias("no_bike"),
        F.col("start_station_sk").isNull().alias("no_start_station"),
        F.col("end_station_sk").isNull().alias("no_end_station"))


def conflicting_resends(rentals: DataFrame, data: list[str]) -> DataFrame:
    """Per rental id delivered more than once: copies, batches, versions of the
    ``data`` fields, and whether prices or rows of one file disagree.

    Only the ids are counted over all rows; the other fields are moved and compared for
    the few ids that repeat.
    """
    _, rentals = split_repeated(rentals, "rental_id")
    repeated = (rentals.where(F.col("rental_id").isNotNull()).groupBy("rental_id")
                .agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1))
    rows = (rentals.join(repeated, "rental_id")
            .select("rental_id", "copies", "_load_id", "_source_file",
                    F.struct("price").alias("_price"), F.struct(*data).alias("_version")))
    return (rows.groupBy("rental_id", "copies")
            .agg(F.count_distinct("_load_id").alias("batches"),
                 F.count_distinct("_version").alias("versions"),
                 (F.count_distinct("_price") > 1).alias("price_changed"),
                 (F.count_distinct(F.struct("_source_file", "_version"))
                  > F.count_distinct(F.struct("_source_file"))).alias("same_file_conflict")))


def late_arrivals(cast_rows: DataFrame) -> DataFrame:
    """Per landing batch: rows, unparsed start times, and how late rides land."""
    lag = F.datediff(F.to_date("_loaded_at"), F.to_date("start_time"))
    rows = cast_rows.withColumn("_lag", lag)
    parsed = F.col("start_time").isNotNull()
    return rows.groupBy("_load_id").agg(
        F.max("_loaded_at").alias("loaded_at"), F.count(F.lit(1)).alias("rows"),
        F.count(F.when(~parsed, 1)).alias("unparsed"),
        F.count(F.when(parsed & (F.col("_lag") <= 1), 1)).alias("on_time"),
        F.count(F.when(parsed & F.col("_lag").between(2, 7), 1)).alias("late"),
        F.count(F.when(parsed & (F.col("_lag") > 7), 1)).alias("very_late"),
        F.max("_lag").cast("int").alias("max_lag_days"))


__all__ = [name for name in dir() if not name.startswith("_")]
