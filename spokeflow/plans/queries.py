"""Named jobs over a folder of delivered tables.

Every function takes ``(spark, root)``: ``root`` holds the raw feeds
(``station_feed``, ``bike_feed``, ``rider_feed``, ``rental_feed``), the
delivered ``landing_lines`` and the ``holiday_dates`` list, one Parquet table
each.  Curated results come from the warehouse built once per session from the
feeds (see ``plans.warehouse``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.casts import to_boolean, to_double, to_long_half_up, to_timestamp_ntz
from ..functions.casts import gps_part
from ..operators import anomalies, bike_places, forecasts
from ..operators import governance as gov
from ..operators import kpis, reports
from ..operators.calendar import build_date_dim as _calendar
from ..operators.fact import fact_output
from ..operators.restatement import restate
from ..operators.scd2 import dimension_output
from ..operators.validation import clean_feed
from ..session import materialize
from ..sources import landing
from ..sources.tables import read_feed, read_table
from ..specs import BIKES, RENTALS, STATIONS, USERS, domain
from .warehouse import Warehouse, audit_log, kpi_series, warehouse_for

VALIDATED_EXTRA = ["dq_passed", "dq_flags", "source_file"]


def _wh(spark: SparkSession, root: str) -> Warehouse:
    return warehouse_for(spark, root)


# ----------------------------------------------------------- landing files

def route_landing_files(spark: SparkSession, root: str) -> DataFrame:
    return landing.route_files(read_table(spark, root, "landing_lines"))


def land_csv_files(spark: SparkSession, root: str) -> DataFrame:
    return landing.land_lines(read_table(spark, root, "landing_lines"))


def quarantine_malformed_lines(spark: SparkSession, root: str) -> DataFrame:
    return landing.quarantine_lines(read_table(spark, root, "landing_lines"))


# -------------------------------------------------------------- validation

def _validated(spark, root, spec, extra=()) -> DataFrame:
    from ..operators.validation import typed_names
    table = _wh(spark, root).validated(spec.name)
    return table.select(*typed_names(spec), "dq_passed", "dq_flags",
                        *extra, F.col("_source_file").alias("source_file"))


def validate_stations(spark: SparkSession, root: str) -> DataFrame:
    return _validated(spark, root, STATIONS)


def validate_bikes(spark: SparkSession, root: str) -> DataFrame:
    return _validated(spark, root, BIKES)


def validate_riders(spark: SparkSession, root: str) -> DataFrame:
    return _validated(spark, root, USERS)


def validate_rentals(spark: SparkSession, root: str) -> DataFrame:
    return _validated(spark, root, RENTALS, ["ref_checks_passed"])


def rental_reference_check(spark: SparkSession, root: str) -> DataFrame:
    table = _wh(spark, root).validated(RENTALS.name)
    return table.select("rental_id", "user_known", "bike_known", "station_known",
                        "ref_checks_passed")


def latest_rental_per_key(spark: SparkSession, root: str) -> DataFrame:
    """The surviving delivered row per rental id, with copy and version counts.

    Rows are first reduced per distinct (data fields) tuple, then per key, so
    both counts come from partial aggregations.
    """
    cleaned = clean_feed(read_feed(spark, root, RENTALS), RENTALS)
    data = list(RENTALS.columns)
    per_tuple = cleaned.groupBy(*data).agg(
        F.count(F.lit(1)).alias("_n"),
        F.max(F.struct("_loaded_at", "_is_inc", "_source_file", *data, "_load_id")).alias("_p"))
    per_key = per_tuple.groupBy("rental_id").agg(
        F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("distinct_versions"),
        F.max("_p").alias("_p"))
    return per_key.select(
        "rental_id", F.col("_p._load_id").alias("_load_id"),
        F.col("_p._loaded_at").alias("_loaded_at"), F.col("_p._source_file").alias("_source_file"),
        *[F.col(f"_p.{c}").alias(c) for c in data if c != "rental_id"],
        F.col("copies").cast("bigint"), F.col("distinct_versions").cast("bigint"))


def split_rental_gps(spark: SparkSession, root: str) -> DataFrame:
    cleaned = clean_feed(read_feed(spark, root, RENTALS), RENTALS)
    return cleaned.select("rental_id", "_load_id", "start_gps", "end_gps",
                          gps_part("start_gps", 1).alias("start_lat"),
                          gps_part("start_gps", 2).alias("start_lon"),
                          gps_part("end_gps", 1).alias("end_lat"),
                          gps_part("end_gps", 2).alias("end_lon"))


def _cast_rentals(spark, root) -> DataFrame:
    cleaned = clean_feed(read_feed(spark, root, RENTALS), RENTALS)
    casts = {"start_time": to_timestamp_ntz, "end_time": to_timestamp_ntz,
             "duration_sec": to_long_half_up, "distance_km": to_double, "price": to_double,
             "is_flagged": to_boolean}
    typed = cleaned.select("rental_id", "_load_id", "_loaded_at",
                           *[fn(F.col(c)).alias(c) for c, fn in casts.items()],
                           *[F.col(c).alias(f"_raw_{c}") for c in casts])
    bad = sum((F.col(f"_raw_{c}").isNotNull() & F.col(c).isNull()).cast("int") for c in casts)
    return typed.withColumn("bad_fields", bad.cast("int"))


def cast_rental_fields(spark: SparkSession, root: str) -> DataFrame:
    return _cast_rentals(spark, root).select(
        "rental_id", "_load_id", "start_time", "end_time", "duration_sec", "distance_km",
        "price", "is_flagged", "bad_fields")


def late_rental_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return reports.late_arrivals(_cast_rentals(spark, root))


def conflicting_resends(spark: SparkSession, root: str) -> DataFrame:
    """Rental ids delivered more than once and whether the copies disagree."""
    return reports.conflicting_resends(clean_feed(read_feed(spark, root, RENTALS), RENTALS),
                                       list(RENTALS.columns))


def dq_failure_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per batch, domain and flag: kept rows carrying it, plus silent failures."""
    wh = _wh(spark, root)
    parts = []
    for spec in (STATIONS, BIKES, USERS, RENTALS):
        kept = wh.kept[spec.name]
        flags = kept.select("_load_id", F.explode("dq_flags").alias("flag"))
        silent = kept.where(~F.col("dq_passed") & (F.size("dq_flags") == 0)).select(
            "_load_id", F.lit("NO_FLAG_FAILED").alias("flag"))
        parts.append(flags.unionByName(silent).withColumn("domain", F.lit(spec.name)))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return rows.groupBy("_load_id", "domain", "flag").agg(F.count(F.lit(1)).alias("rows"))


def purge_consumed_raw(spark: SparkSession, root: str) -> DataFrame:
    """Rows removed from each domain's raw table per validated batch."""
    from ..streaming.pipeline import purge_counts
    return purge_counts({s.name: read_feed(spark, root, s) for s in (STATIONS, BIKES, USERS, RENTALS)})


def write_audit_log(spark: SparkSession, root: str) -> DataFrame:
    return audit_log(_wh(spark, root)).select(
        "load_id", "layer", "domain", "operation", "kpi", "rows_processed", "rows_inserted",
        "rows_updated", "dq_failures", "status", "started_at", "finished_at")


def recent_audit_steps(spark: SparkSession, root: str) -> DataFrame:
    return reports.recent_audit(audit_log(_wh(spark, root)))


# ------------------------------------------------------------- dimensions

def curate_station_dim(spark: SparkSession, root: str) -> DataFrame:
    return dimension_output(_wh(spark, root).dims["stations"], STATIONS)


def curate_bike_dim(spark: SparkSession, root: str) -> DataFrame:
    return dimension_output(_wh(spark, root).dims["bikes"], BIKES)


def curate_rider_dim(spark: SparkSession, root: str) -> DataFrame:
    return dimension_output(_wh(spark, root).dims["users"], USERS)


def load_rental_fact(spark: SparkSession, root: str) -> DataFrame:
    return fact_output(_wh(spark, root).fact)


def build_date_dim(spark: SparkSession, root: str) -> DataFrame:
    return _calendar(spark, read_table(spark, root, "holiday_dates"))


def orphan_fact_rentals(spark: SparkSession, root: str) -> DataFrame:
    return reports.orphan_rentals(_wh(spark, root).fact)


def station_history(spark: SparkSession, root: str) -> DataFrame:
    return reports.version_history(_wh(spark, root).dims["stations"], "station_id",
                                   ["capacity", "city_zone"])


def rider_history(spark: SparkSession, root: str) -> DataFrame:
    return reports.version_history(_wh(spark, root).dims["users"], "user_id",
                                   ["email", "region"])


def changed_bike_history(spark: SparkSession, root: str) -> DataFrame:
    return reports.changed_bike_history(_wh(spark, root).dims["bikes"])


# -------------------------------------------------------------- governance

RIDER_VIEW = ["user_id", "customer_name", "email", "phone", "region", "kyc_status"]


def masked_riders_analyst(spark: SparkSession, root: str) -> DataFrame:
    riders = _wh(spark, root).validated(USERS.name).select(*RIDER_VIEW)
    return gov.riders_view(riders, gov.ANALYST)


def masked_riders_operations(spark: SparkSession, root: str, role: str = "operations_north") -> DataFrame:
    riders = _wh(spark, root).validated(USERS.name).select(*RIDER_VIEW)
    return gov.riders_view(riders, role)


def masked_rentals_operations(spark: SparkSession, root: str, role: str = "operations_north") -> DataFrame:
    wh = _wh(spark, root)
    rentals = wh.validated(RENTALS.name).select("rental_id", "user_id", "start_time", "price",
                                                "start_lat", "start_lon", "end_lat", "end_lon")
    return gov.rentals_view(rentals, wh.validated(USERS.name), role)


def masked_fact_operations(spark: SparkSession, root: str, role: str = "operations_north") -> DataFrame:
    wh = _wh(spark, root)
    view = gov.fact_contacts_view(wh.fact, wh.dims["users"], role)
    return view.select("rental_id", "user_region", "start_time", "price", "email", "phone")


# -------------------------------------------------------------------- KPIs

def kpi_flagged_share(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return kpis.flagged_share(wh.rides, wh.snapshot_date)


def kpi_station_availability(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return kpis.station_availability(wh.dims["stations"], wh.rides, wh.snapshot_date)


def kpi_station_availability_by_id(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return kpis.station_availability(wh.dims["stations"], wh.rides, wh.snapshot_date,
                                     across_versions=True)


def kpi_rider_engagement(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return kpis.rider_engagement(wh.dims["users"], wh.fact, wh.snapshot_date)


def kpi_rider_engagement_by_id(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return kpis.rider_engagement(wh.dims["users"], wh.fact, wh.snapshot_date,
                                 across_versions=True)


def kpi_fleet_health(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return kpis.fleet_health(wh.dims["bikes"], wh.snapshot_date)


def kpi_revenue_by_channel_plan(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return kpis.revenue_by_channel_plan(wh.rides, wh.snapshot_date)


def refresh_kpi_snapshots(spark: SparkSession, root: str) -> DataFrame:
    s = kpi_series(_wh(spark, root))
    k1 = s["kpi_flagged_share"].select("seq", "snapshot_date", "total_rentals",
                                       "flagged_rentals", "anomaly_probability")
    k3 = s["kpi_rider_engagement"].select("seq", "total_registered", "active_last_30d",
                                          "engagement_ratio")
    k4 = s["kpi_fleet_health"].select("seq", "total_bikes", "healthy_bikes", "health_index",
                                      "ebikes_low_battery", "bikes_overdue_service")
    return (k1.join(k3, "seq").join(k4, "seq").drop("seq").orderBy("snapshot_date"))


def revenue_snapshot_history(spark: SparkSession, root: str) -> DataFrame:
    return kpi_series(_wh(spark, root))["kpi_revenue_by_channel_plan"].select(*kpis.REVENUE_COLUMNS)


def availability_snapshot_history(spark: SparkSession, root: str) -> DataFrame:
    return kpi_series(_wh(spark, root))["kpi_station_availability"].select(
        "snapshot_date", "station_id", "pct_time_available", "avg_bikes_available",
        "avg_docks_free")


def flagged_share_trend(spark: SparkSession, root: str) -> DataFrame:
    return refresh_kpi_snapshots(spark, root).select(
        "snapshot_date", "anomaly_probability", "total_rentals", "flagged_rentals")


def engagement_trend(spark: SparkSession, root: str) -> DataFrame:
    return refresh_kpi_snapshots(spark, root).select(
        "snapshot_date", "engagement_ratio", "active_last_30d", "total_registered")


def fleet_health_trend(spark: SparkSession, root: str) -> DataFrame:
    return refresh_kpi_snapshots(spark, root).select(
        "snapshot_date", "health_index", "healthy_bikes", "total_bikes")


def flagged_share_latest_change(spark: SparkSession, root: str) -> DataFrame:
    return reports.latest_change(refresh_kpi_snapshots(spark, root), "anomaly_probability")


# ----------------------------------------------------------------- reports

def overview_counts(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return reports.overview_counts(wh.fact, wh.dims["stations"], wh.dims["bikes"],
                                   wh.dims["users"])


def daily_rentals(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_rentals(_wh(spark, root).rides)


def daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_revenue(_wh(spark, root).rides)


def latest_flagged_rentals(spark: SparkSession, root: str) -> DataFrame:
    return reports.latest_flagged(_wh(spark, root).rides)


def availability_latest(spark: SparkSession, root: str) -> DataFrame:
    return reports.availability_rows(kpi_station_availability(spark, root))


def availability_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.availability_summary(availability_latest(spark, root))


def low_availability_stations(spark: SparkSession, root: str, threshold: float = 50.0) -> DataFrame:
    return availability_latest(spark, root).where(F.col("pct_time_available") < threshold)


def engagement_latest(spark: SparkSession, root: str) -> DataFrame:
    return kpi_rider_engagement(spark, root)


def rider_activity(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return reports.rider_activity(wh.dims["users"], wh.fact)


def rider_activity_by_id(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return reports.rider_activity(wh.dims["users"], wh.fact, across_versions=True)


def fleet_latest_alert(spark: SparkSession, root: str) -> DataFrame:
    return kpi_fleet_health(spark, root).withColumn(
        "service_alert", F.coalesce(F.col("bikes_overdue_service") > 0, F.lit(False)))


def bike_status_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.bike_status_counts(_wh(spark, root).dims["bikes"])


def ebike_battery_ranking(spark: SparkSession, root: str) -> DataFrame:
    return reports.ebike_batteries(_wh(spark, root).dims["bikes"])


def revenue_latest(spark: SparkSession, root: str) -> DataFrame:
    return reports.revenue_rows(kpi_revenue_by_channel_plan(spark, root))


def revenue_totals(spark: SparkSession, root: str) -> DataFrame:
    return reports.revenue_totals(revenue_latest(spark, root))


def revenue_by_channel(spark: SparkSession, root: str) -> DataFrame:
    return reports.revenue_by(revenue_latest(spark, root), "channel")


def revenue_by_plan(spark: SparkSession, root: str) -> DataFrame:
    return reports.revenue_by(revenue_latest(spark, root), "plan_type")


def channel_revenue_trend(spark: SparkSession, root: str) -> DataFrame:
    return reports.channel_revenue_trend(_wh(spark, root).rides)


def calendar_coverage(spark: SparkSession, root: str) -> DataFrame:
    return reports.calendar_coverage(build_date_dim(spark, root))


def rentals_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    return reports.rentals_by_weekday(_wh(spark, root).rides, build_date_dim(spark, root))


def rentals_by_month(spark: SparkSession, root: str) -> DataFrame:
    return reports.rentals_by_month(_wh(spark, root).rides, build_date_dim(spark, root))


def weekend_split(spark: SparkSession, root: str) -> DataFrame:
    return reports.weekend_split(_wh(spark, root).rides, build_date_dim(spark, root))


def rentals_by_quarter(spark: SparkSession, root: str) -> DataFrame:
    return reports.rentals_by_quarter(_wh(spark, root).rides, build_date_dim(spark, root))


def station_departures_daily(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return reports.station_departures_daily(wh.rides, wh.dims["stations"])


def engagement_rolling_daily(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return reports.engagement_rolling_daily(wh.fact, wh.dims["users"])


# ------------------------------------------------------- restated and derived

def restate_rental_fact(spark: SparkSession, root: str) -> DataFrame:
    """The corrected fact, stored as a table of its own; the loaded fact stays as it is."""
    wh = _wh(spark, root)
    return materialize(restate(wh.validated(RENTALS.name).where("dq_passed"), wh.dims, wh.fact))


def station_time_available(spark: SparkSession, root: str) -> DataFrame:
    """Share of each snapshot day in which a station has a bike and a free dock."""
    wh = _wh(spark, root)
    bikes = wh.validated(BIKES.name).select("bike_id").where("bike_id is not null")
    rides = wh.validated(RENTALS.name).where("dq_passed").join(bikes, "bike_id", "left_semi")
    return bike_places.time_available(rides, wh.dims["stations"].where("is_current"), wh.targets)


def score_rental_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """The rental fact with each ride's anomaly score and the rules that it hits.

    Whole rides move once: their riders' keys are found by id, and their bikes' keys come with the tracks.
    """
    wh = _wh(spark, root)
    measured = anomalies.measure_tracks(wh.fact, read_table(spark, root, "bike_positions"))
    riders = wh.fact.select("rental_id", "user_sk")
    return fact_output(anomalies.add_scores(wh.rides.join(riders, "rental_id", "left"), measured))


def forecast_station_demand(spark: SparkSession, root: str) -> DataFrame:
    """Daily departures per station: last week's forecast and the coming week's."""
    wh = _wh(spark, root)
    daily = materialize(reports.station_departures_daily(wh.rides, wh.dims["stations"]))
    return forecasts.forecast_departures(daily, wh.snapshot_date)


def predict_lapsing_riders(spark: SparkSession, root: str) -> DataFrame:
    """Each rider's risk of not riding for thirty days, as of a month ago and as of today."""
    wh = _wh(spark, root)
    versions = wh.dims["users"].select("user_sk", "user_id", F.col("effective_from").alias("known_from"))
    rides = wh.fact.select("user_sk", F.to_date("start_time").alias("ride_date")).join(versions, "user_sk").drop("user_sk")
    return forecasts.predict_lapses(materialize(rides), wh.snapshot_date)


# Reference SQL (DuckDB) for the per-row rental jobs: cleaned text, the GPS
# split, the lenient casts and the landing lag per batch.
_CLEAN = "CASE WHEN trim({c}) IN ('', 'NULL', 'null') THEN NULL ELSE trim({c}) END"
_NUM = r"[+-]?[0-9]+(\.[0-9]+)?"
_CLEANED_RENTALS = ("SELECT _load_id, _loaded_at, "
                    + ", ".join(f"{_CLEAN.format(c=c)} AS {c}" for c in RENTALS.columns)
                    + " FROM rental_feed")


def _gps_sql(c: str, part: int) -> str:
    piece = f"trim(split_part({c}, ',', {part}))"
    return f"CASE WHEN regexp_full_match({piece}, '{_NUM}') THEN TRY_CAST({piece} AS DOUBLE) END"


SPLIT_RENTAL_GPS_SQL = f"""
SELECT rental_id, _load_id, start_gps, end_gps,
       {_gps_sql('start_gps', 1)} AS start_lat, {_gps_sql('start_gps', 2)} AS start_lon,
       {_gps_sql('end_gps', 1)} AS end_lat, {_gps_sql('end_gps', 2)} AS end_lon
FROM ({_CLEANED_RENTALS})
"""

_TS = "[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}"
_CASTS_SQL = {
    "start_time": f"CASE WHEN regexp_full_match(start_time, '{_TS}') THEN TRY_CAST(replace(start_time, 'T', ' ') AS TIMESTAMP) END",
    "end_time": f"CASE WHEN regexp_full_match(end_time, '{_TS}') THEN TRY_CAST(replace(end_time, 'T', ' ') AS TIMESTAMP) END",
    "duration_sec": f"CASE WHEN regexp_full_match(duration_sec, '{_NUM}') THEN TRY_CAST(round(TRY_CAST(duration_sec AS DECIMAL(38,18)), 0) AS BIGINT) END",
    "distance_km": f"CASE WHEN regexp_full_match(distance_km, '{_NUM}') THEN TRY_CAST(distance_km AS DOUBLE) END",
    "price": f"CASE WHEN regexp_full_match(price, '{_NUM}') THEN TRY_CAST(price AS DOUBLE) END",
    "is_flagged": ("CASE WHEN lower(is_flagged) IN ('true','t','yes','y','on','1') THEN TRUE "
                   "WHEN lower(is_flagged) IN ('false','f','no','n','off','0') THEN FALSE END"),
}

CAST_RENTAL_FIELDS_SQL = (
    "SELECT rental_id, _load_id, "
    + ", ".join(f"{expr} AS {c}" for c, expr in _CASTS_SQL.items())
    + ", CAST(" + " + ".join(f"CASE WHEN {c} IS NOT NULL AND ({expr}) IS NULL THEN 1 ELSE 0 END"
                             for c, expr in _CASTS_SQL.items())
    + f" AS INTEGER) AS bad_fields FROM ({_CLEANED_RENTALS})")

LATE_RENTAL_ARRIVALS_SQL = f"""
WITH r AS (
  SELECT _load_id, _loaded_at, {_CASTS_SQL['start_time']} AS st FROM ({_CLEANED_RENTALS})
), l AS (SELECT *, date_diff('day', CAST(st AS DATE), CAST(_loaded_at AS DATE)) AS lag FROM r)
SELECT _load_id, max(_loaded_at) AS loaded_at, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE st IS NULL)::BIGINT AS unparsed,
       count(*) FILTER (WHERE st IS NOT NULL AND lag <= 1)::BIGINT AS on_time,
       count(*) FILTER (WHERE st IS NOT NULL AND lag BETWEEN 2 AND 7)::BIGINT AS late,
       count(*) FILTER (WHERE st IS NOT NULL AND lag > 7)::BIGINT AS very_late,
       CAST(max(lag) AS INTEGER) AS max_lag_days
FROM l GROUP BY _load_id
"""
