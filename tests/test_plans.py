"""Physical plans stay on the JVM: no Python UDF evaluation in any main job."""

import os

import pytest

from spokeflow.operators.fact import look_up
from spokeflow.plans import queries as Q
from spokeflow.plans.warehouse import build_warehouse
from spokeflow.sources.tables import read_feeds
from spokeflow.specs import ALL_DOMAINS

JOBS = ["validate_rentals", "curate_station_dim", "load_rental_fact", "kpi_station_availability",
        "kpi_rider_engagement", "refresh_kpi_snapshots", "station_departures_daily",
        "engagement_rolling_daily", "rider_activity", "land_csv_files", "conflicting_resends"]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_python_evaluation(spark, data_dir, name):
    df = getattr(Q, name)(spark, os.path.join(data_dir, "sf0.001"))
    text = plan_text(df)
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_departures_reduced_before_station_lookup(spark, data_dir):
    df = Q.station_departures_daily(spark, os.path.join(data_dir, "sf0.001"))
    text = df._jdf.queryExecution().optimizedPlan().toString()
    # The aggregate over rides sits below the join to the station keys.
    join_at = text.find("Join")
    assert join_at >= 0 and "Aggregate" in text[join_at:]


def test_station_validation_builds_no_other_layer(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    wh = build_warehouse(spark, read_feeds(spark, root, ALL_DOMAINS))
    wh.validated("stations").collect()
    assert set(wh.kept) == {"stations"} and not wh.dims and "fact" not in vars(wh)


def test_daily_availability_filters_the_stored_rides(spark, data_dir):
    text = plan_text(Q.kpi_station_availability(spark, os.path.join(data_dir, "sf0.001")))
    scan = next(line for line in text.splitlines() if "FileScan" in line and "start_station_sk" in line)
    assert "EqualTo(date_sk" in scan and "device_info" not in scan


def test_reports_move_rides_only_for_the_keys_that_they_read(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    assert "Join" not in plan_text(Q.kpi_revenue_by_channel_plan(spark, root))
    scans = [line for line in plan_text(Q.kpi_rider_engagement_by_id(spark, root)).splitlines() if "FileScan" in line]
    assert scans and not any("bike_id" in line or "device_info" in line for line in scans)


def test_a_ride_is_looked_up_among_the_versions_of_its_own_rider(spark):
    rides = spark.createDataFrame([("R1", "U1", 1), ("R2", "U1", 3), ("R3", "U2", 3), ("R4", "U3", 3), ("R5", "U2", 1)],
                                  "rental_id string, user_id string, _seq int")
    dim = spark.createDataFrame([("U1", 1, 1), ("U1", 3, 3), ("U2", 2, 2)], "user_id string, _seq int, user_sk bigint")
    found = look_up(rides, dim, "user_id", "user_id", "user_sk", "user_sk")
    assert {r["rental_id"]: r["user_sk"] for r in found.collect()} == {"R1": 1, "R2": 3, "R3": 2, "R4": None, "R5": None}


def test_ride_reports_build_no_riders_or_bikes_and_store_rides_once(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    wh = build_warehouse(spark, read_feeds(spark, root, ALL_DOMAINS))
    assert wh.rides.count() > 0
    assert set(wh.dims) == {"stations"} and set(wh.kept) == {"stations"}


def test_scoring_moves_whole_rides_once(spark, data_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(Q.score_rental_anomalies(spark, os.path.join(data_dir, "sf0.001")))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    scans = [line for line in text.splitlines() if "FileScan" in line and "device_info" in line]
    lookups = [line for line in text.splitlines() if "SortMergeJoin" in line or "ShuffledHashJoin" in line]
    assert len(scans) == 1 and len(lookups) == 4
    moved = [line for line in text.splitlines() if "Exchange hashpartitioning(bike#" in line]
    assert len(moved) == 1
