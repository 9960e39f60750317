"""A two-batch delivery of CSV files, read from disk, with hand-checked results.

The rows are made up for the test; each one exercises a rule (a bad capacity,
an impossible date, a malformed line, a re-sent key, a null battery, ...).
"""

import datetime as dt
import os

import pytest

from spokeflow.operators import kpis, reports
from spokeflow.operators.calendar import build_date_dim
from spokeflow.operators.scd2 import hash_diff
from spokeflow.plans.warehouse import audit_log, build_warehouse
from spokeflow.sources.landing import read_csv_files
from spokeflow.specs import ALL_DOMAINS

HEADERS = {spec.name: ",".join(spec.columns) for spec in ALL_DOMAINS}

BATCH1 = {
    "stations": ["S1,Central,17.38,78.48,10,Old Town,North,2021-01-15,active",
                 "S2,Lakeside,17.42,78.47,1,Lake,South,2021-02-30,active",
                 "S3,Depot,n/a,78.50,0,Yard,NULL,2021-03-01,closed",
                 "S4,Short,17.40"],
    "bikes": ["B1,ebike,available,2022-01-01,2024-01-01,1200.5,25,v1",
              "B2,ebike,available,2022-01-01,2024-01-01,300,24,v1",
              "B3,classic,available,2022-01-01,2024-01-01,50000,0,v1",
              "B4,classic,available,2022-01-01,2024-01-01,10,,v1",
              "B5,scooter,available,2022-01-01,2024-01-01,-5,120,v1",
              "B6,classic,maintenance,2022-01-01,2024-01-01,10,0,v1"],
    "users": ['U1,Rider One,1990-01-01,F,one@example.com,5550001234,"1 Main St, Flat 2",Alpha,AA,North,verified,2023-01-01,false,',
              "U2,Rider Two,1995-05-05,M,two@example.com,5550005678,2 Main St,Beta,BB,South,verified,2023-02-01,true,",
              "U3,Rider Three,2000-09-09,X,three@example.com,5550009012,3 Main St,Gamma,CC,East,pending,2023-03-01,false,C1",
              "U4,Rider Four,1985-12-12,F,null,5550003456,4 Main St,Delta,DD,,pending,2023-04-01,false,"],
    "rentals": ['R1,U1,B1,S1,S2,2024-03-10 08:00:00,2024-03-10 08:20:00,1200,4.5,40.00,payg,app,dev1,"17.38,78.48","17.42,78.47",false',
                'R2,U3,B2,S2,S1,2024-02-10 00:00:00,2024-02-10 00:10:00,600,2.0,25.50,payg,app,dev1,"17.42,78.47","17.38,78.48",true',
                "R3,U1,B9,S1,,2024-03-09 18:00:00,,0,0,,payg,app,dev2,17.38,,maybe",
                "R4,U2,B1,S1,S2,bad,,-60,-1,5,payg,kiosk,dev2,,,false",
                "R5,U1,B1,S1,S2,2024-03-10 09:00:00,,,1.0,5,payg,kiosk,dev2,,,false"],
}
BATCH2 = {
    "stations": ["S1,Central,17.38,78.48,20,Old Town,North,2021-01-15,active",
                 "S2,Lakeside,17.42,78.47,1,Lakefront,South,2021-02-30,active",
                 "S5,Campus,17.45,78.35,4,University,East,2024-03-11,active"],
    "bikes": ["B2,ebike,available,2022-01-01,2024-01-01,300,90,v1"],
    "users": ['U1,Rider One,1990-01-01,F,one@example.com,5550001234,"1 Main St, Flat 2",Omega,AA,North,verified,2023-01-01,false,',
              "U2,Rider Two,1995-05-05,M,new@example.com,5550005678,2 Main St,Beta,BB,South,verified,2023-02-01,true,"],
    "rentals": ['R1,U1,B1,S1,S2,2024-03-10 08:00:00,2024-03-10 08:20:00,1200,4.5,99.00,payg,app,dev1,"17.38,78.48","17.42,78.47",false',
                "R6,U2,B1,S2,S5,2024-03-11 07:00:00,2024-03-11 07:05:00,300,1.0,10,,,dev1,,,false",
                "R7,U2,B2,S2,S1,2024-03-11 08:00:00,2024-03-11 08:15:00,900,3.0,30,monthly,kiosk,dev1,,,true",
                "R7,U2,B2,S2,S1,2024-03-11 08:00:00,2024-03-11 08:15:00,900,3.0,30,monthly,kiosk,dev1,,,true"],
}


def write_batch(folder, kind, rows):
    os.makedirs(folder, exist_ok=True)
    for name, lines in rows.items():
        with open(os.path.join(folder, f"{name}_{kind}.csv"), "w") as fh:
            fh.write("\n".join([HEADERS[name], *lines]) + "\n")


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("landing"))
    write_batch(os.path.join(root, "b1"), "master", BATCH1)
    write_batch(os.path.join(root, "b2"), "inc", BATCH2)
    feeds = {}
    for spec in ALL_DOMAINS:
        one = read_csv_files(spark, os.path.join(root, "b1"), spec.name, "b1",
                             dt.datetime(2024, 3, 10, 12))
        two = read_csv_files(spark, os.path.join(root, "b2"), spec.name, "b2",
                             dt.datetime(2024, 3, 11, 12))
        feeds[spec.name] = one.unionByName(two)
    return build_warehouse(spark, feeds)


def test_malformed_line_never_lands(warehouse):
    ids = {r["station_id"] for r in warehouse.kept["stations"].collect()}
    assert "S4" not in ids and {"S1", "S2", "S3", "S5"} <= ids


def test_dimension_sizes_and_flags(warehouse):
    assert [warehouse.dims[d].count() for d in ("stations", "bikes", "users")] == [4, 5, 4]
    st = {r["station_id"]: r for r in warehouse.validated("stations").collect()}
    assert st["S3"]["dq_flags"] == ["INVALID_LATITUDE", "INVALID_CAPACITY", "MISSING_CITY_ZONE"]
    assert st["S2"]["dq_passed"] and st["S2"]["install_date"] is None
    bk = {r["bike_id"]: r for r in warehouse.validated("bikes").collect()}
    assert bk["B4"]["dq_flags"] == [] and not bk["B4"]["dq_passed"]
    assert bk["B5"]["dq_flags"] == ["INVALID_BIKE_TYPE", "BATTERY_OUT_OF_RANGE", "NEGATIVE_ODOMETER"]
    us = {r["user_id"]: r for r in warehouse.validated("users").collect()}
    assert us["U4"]["dq_flags"] == ["MISSING_REGION", "MISSING_EMAIL"]
    assert us["U2"]["email"] == "new@example.com"
    dim_u2 = [r for r in warehouse.dims["users"].collect() if r["user_id"] == "U2"]
    assert [r["email"] for r in dim_u2] == ["two@example.com"]


def test_fact_rules(warehouse):
    fact = {r["rental_id"]: r for r in warehouse.fact.collect()}
    assert sorted(fact) == ["R1", "R2", "R3", "R6", "R7"]
    assert fact["R1"]["price"] == 40.0
    assert fact["R3"]["bike_sk"] is None and fact["R3"]["end_station_sk"] is None
    assert fact["R3"]["start_lon"] is None and fact["R3"]["is_flagged"] is None
    rr = {r["rental_id"]: r for r in warehouse.validated("rentals").collect()}
    assert rr["R1"]["price"] == 99.0
    assert rr["R4"]["dq_flags"] == ["INVALID_START_TIME", "NEGATIVE_DURATION", "NEGATIVE_DISTANCE"]
    assert rr["R3"]["ref_checks_passed"] is False


def test_kpis_after_second_batch(warehouse):
    day = warehouse.snapshot_date
    fact, dims = warehouse.fact, warehouse.dims
    k1 = kpis.flagged_share(fact, day).first()
    assert (k1["total_rentals"], k1["flagged_rentals"], k1["anomaly_probability"]) == (5, 2, 40.0)
    k4 = kpis.fleet_health(dims["bikes"], day).first()
    assert tuple(k4)[1:] == (4, 2, 50.0, 0, 1)
    k3 = kpis.rider_engagement(dims["users"], fact, day).first()
    assert tuple(k3)[1:] == (3, 2, 66.67)
    k3b = kpis.rider_engagement(dims["users"], fact, day, across_versions=True).first()
    assert tuple(k3b)[1:] == (3, 3, 100.0)
    k2 = {r["station_id"]: tuple(r)[4:] for r in
          kpis.station_availability(dims["stations"], fact, day).collect()}
    assert k2 == {"S1": (100.0, 20.0, 0.0), "S2": (-100.0, -1.0, 2.0), "S5": (100.0, 4.0, 0.0)}
    k5 = {(r["channel"], r["plan_type"]): tuple(r)[3:] for r in
          kpis.revenue_by_channel_plan(fact, day).collect()}
    assert k5 == {("app", "payg"): (3, 65.5, 21.83), ("kiosk", "monthly"): (1, 30.0, 30.0),
                  ("unknown", "unknown"): (1, 10.0, 10.0)}


def values(frame, *columns):
    """Rows as plain tuples in the frame's order, dates as month-day."""
    plain = lambda v: v.strftime("%m-%d") if isinstance(v, dt.date) else v
    return [tuple(plain(v) for v in row) for row in (frame.select(*columns) if columns else frame).collect()]


def test_text_cannot_pose_as_two_tracked_values(spark):
    rows = [("a", "b"), ("a\u001fvb", None), ("a", "b\u001fn"), ("a\u001f", "b"), ("a", "\u001fb"), ("a", None), (None, "a"), ("a", "")]
    table = spark.createDataFrame(rows, "x string, y string").repartition(1)
    three = spark.createDataFrame([("a", "b", None), ("a\u001fvb", None, None), ("a", "b\u001fn", None), ("a", None, "b"),
                                   ("a", "x\u001fvb", "c"), ("a\u001fvx", "b", "c")], "x string, y string, z string")
    assert table.select(hash_diff(table, ("x", "y"))).distinct().count() == len(rows)
    assert three.select(hash_diff(three, ("x", "y", "z"))).distinct().count() == 6


def test_fact_reports(spark, warehouse):
    fact, dims = warehouse.fact, warehouse.dims
    holidays = spark.createDataFrame([], "holiday_date date, holiday_name string")
    days = build_date_dim(spark, holidays)
    assert values(reports.overview_counts(fact, dims["stations"], dims["bikes"], dims["users"])) == [(5, 3, 4, 3)]
    assert values(reports.daily_rentals(fact)) == [("02-10", 1), ("03-09", 1), ("03-10", 1), ("03-11", 2)]
    assert values(reports.daily_revenue(fact)) == [("02-10", 25.5), ("03-09", None), ("03-10", 40.0), ("03-11", 40.0)]
    assert values(reports.latest_flagged(fact)) == [("R7", "03-11", "kiosk", "monthly", 30.0, 900, 3.0, 0.0),
                                                    ("R2", "02-10", "app", "payg", 25.5, 600, 2.0, 0.0)]
    assert values(reports.latest_flagged(fact, 1), "rental_id") == [("R7",)]
    assert values(reports.orphan_rentals(fact)) == [("R3", False, True, False, True)]
    # 9 and 10 March and 10 February 2024 are weekend days.
    assert sorted(values(reports.weekend_split(fact, days))) == [("Weekday", 2, 40.0), ("Weekend", 3, 65.5)]
    assert sorted(values(reports.rentals_by_weekday(fact, days), "day_name", "rentals")) == [
        ("Monday", 2), ("Saturday", 2), ("Sunday", 1)]
    assert values(reports.rentals_by_month(fact, days), "month", "rentals") == [(2, 1), (3, 4)]
    assert values(reports.rentals_by_quarter(fact, days)) == [(2024, 1, "2024 Q1", 5, 105.5)]


def test_history_reports(warehouse):
    dims = warehouse.dims
    assert values(reports.version_history(dims["stations"], "station_id", ["capacity", "neighborhood"])) == [
        ("S1", 10, "Old Town", "03-10", "2024-03-11", False), ("S1", 20, "Old Town", "03-11", "current", True),
        ("S2", 1, "Lake", "03-10", "current", True), ("S5", 4, "University", "03-11", "current", True)]
    assert values(reports.version_history(dims["users"], "user_id", ["city"]), "user_id", "city", "is_current") == [
        ("U1", "Alpha", False), ("U1", "Omega", True), ("U2", "Beta", True), ("U3", "Gamma", True)]
    assert values(reports.changed_bike_history(dims["bikes"]), "bike_id", "battery_level", "to_date") == [
        ("B2", 24, "2024-03-11"), ("B2", 90, "current")]
    assert sorted(values(reports.bike_status_counts(dims["bikes"]))) == [("available", 3), ("maintenance", 1)]
    assert values(reports.ebike_batteries(dims["bikes"]), "bike_id", "battery_level") == [("B1", 25), ("B2", 90)]


def test_rider_activity_follows_the_current_version_or_all(warehouse):
    columns = "user_id", "total_rentals", "last_rental", "total_spent"
    found = lambda **kw: values(reports.rider_activity(warehouse.dims["users"], warehouse.fact, **kw), *columns)
    # U1's rides point to the version before the move.
    assert found() == [("U2", 2, "03-11", 40.0), ("U3", 1, "02-10", 25.5), ("U1", 0, None, None)]
    assert found(across_versions=True) == [("U1", 2, "03-10", 40.0), ("U2", 2, "03-11", 40.0), ("U3", 1, "02-10", 25.5)]


def test_snapshot_reports(warehouse):
    fact, day = warehouse.fact, warehouse.snapshot_date
    stations = reports.availability_rows(kpis.station_availability(warehouse.dims["stations"], fact, day))
    assert values(stations) == [("S2", "South", -100.0, -1.0, 2.0), ("S1", "North", 100.0, 20.0, 0.0),
                                ("S5", "East", 100.0, 4.0, 0.0)]
    assert values(reports.availability_summary(stations)) == [(33.3, 3)]
    revenue = reports.revenue_rows(kpis.revenue_by_channel_plan(fact, day))
    assert values(revenue, "channel", "total_revenue") == [("app", 65.5), ("kiosk", 30.0), ("unknown", 10.0)]
    assert values(reports.revenue_totals(revenue)) == [(105.5, 5, 21.1)]
    assert sorted(values(reports.revenue_by(revenue, "plan_type"))) == [("monthly", 30.0), ("payg", 65.5), ("unknown", 10.0)]
    assert values(reports.availability_summary(stations.where("false"))) == [(None, 0)]


def test_recent_audit_shows_the_last_steps_first(warehouse):
    rows = values(reports.recent_audit(audit_log(warehouse)), "load_id", "operation", "domain", "rows_inserted", "status")
    assert len(rows) == 15 and {r[0] for r in rows[:13]} == {"b2"} and {r[4] for r in rows} == {"SUCCESS"}
    assert [r[1] for r in rows[:9]] == ["KPI"] * 5 + ["MERGE"] + ["SCD2_MERGE"] * 3
    assert rows[5] == ("b2", "MERGE", "rentals", 2, "SUCCESS")


def test_ingest_raw_replaces_its_own_batch(spark, tmp_path):
    from spokeflow.sources.landing import ingest_raw
    folder = str(tmp_path / "b1")
    write_batch(folder, "master", BATCH1)
    raw = str(tmp_path / "raw_stations")
    assert ingest_raw(spark, folder, "stations", "b1", dt.datetime(2024, 3, 10, 12), raw) == 3
    assert ingest_raw(spark, folder, "stations", "b1", dt.datetime(2024, 3, 10, 12), raw) == 3
    assert spark.read.parquet(raw).count() == 3
    with pytest.raises(ValueError):
        ingest_raw(spark, folder, "trains", "b1", dt.datetime(2024, 3, 10, 12), raw)
