"""Loads into a stored warehouse: landing, failures, purged raw rows."""

import os

import pytest
from pyspark.sql import functions as F

from spokeflow.sources.tables import read_feeds
from spokeflow.specs import ALL_DOMAINS, BY_NAME, DIMENSION_DOMAINS
from spokeflow.streaming import loads, pipeline
from spokeflow.streaming.state import read_table, state_path


def values(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


@pytest.fixture
def files(spark):
    """Made-up delivered files: two fit, one is ignored, one line is short."""
    header = "h"
    delivered = {
        "landing/2024/03/05/a/stations_master.csv": ["S1,Hub,1.5,2.5,10,Old Town,North,2020-01-01,active"],
        "landing/2024/03/05/a/bikes_master.csv": ["B1,ebike,available,2022-01-01,2024-01-01,10.5,50,v1", "B2,classic"],
        "landing/2024/03/06/a/rentals_inc.csv": [
            "R1,U1,B1,S1,S9,2024-01-01 10:00:00,2024-01-01 10:10:00,600,1.5,2.00,payg,app,phone,\"1,2\",\"1,2\",false"],
        "landing/2024/03/06/a/notes.txt": ["anything"]}
    rows = [(name, i + 1, line) for name, lines in delivered.items() for i, line in enumerate([header, *lines])]
    return spark.createDataFrame(rows, "source_file string, line_no long, line string")


def test_files_are_loaded_once_into_tables_that_stay(spark, files, tmp_dir):
    holidays = spark.createDataFrame([("2024-01-01", "New Year")], "d string, holiday_name string").select(
        F.col("d").cast("date").alias("holiday_date"), "holiday_name")
    assert loads.load_files(spark, tmp_dir, files, holidays) == 1
    expected = [("R1", 2.0, False, True, True, False, True)]
    columns = ("rental_id", "price", "has_user", "has_bike", "has_start_station", "has_end_station", "is_holiday")
    assert values(loads.loaded_rentals(spark, tmp_dir), *columns) == expected
    copies = read_table(spark, state_path(tmp_dir, "copies"))
    assert values(copies, "domain", "rows_processed", "rows_inserted", "rows_skipped") == [
        ("bikes", 2, 1, 1), ("rentals", 1, 1, 0), ("stations", 1, 1, 0)]
    assert {r["load_id"] for r in copies.collect()} == {"ld-2024-03-06-0500"}
    assert read_table(spark, state_path(tmp_dir, "quarantine")).count() == 1
    assert all(loads.read_raw(spark, tmp_dir, spec).isEmpty() for spec in ALL_DOMAINS)
    audit = pipeline.read_audit(spark, tmp_dir).count()
    # The same files again change nothing.
    assert loads.load_files(spark, tmp_dir, files, holidays) == 0
    assert values(loads.loaded_rentals(spark, tmp_dir), *columns) == expected
    assert pipeline.read_audit(spark, tmp_dir).count() == audit


def test_load_resumes_at_the_failed_step(spark, files, tmp_dir):
    """Raw rows of validated domains are gone by then; files that land meanwhile wait."""
    loads.land_files(spark, tmp_dir, files)
    feeds = lambda: {spec.name: loads.read_raw(spark, tmp_dir, spec) for spec in ALL_DOMAINS}
    with pytest.raises(RuntimeError):
        pipeline.advance(spark, tmp_dir, feeds(), 1, loads.FailOnce("MERGE", "rentals"))
    assert pipeline.load_state(spark, tmp_dir) is None
    late = files.where("source_file like '%bikes%'").selectExpr(
        "replace(source_file, 'bikes_master', 'late_bikes_inc') AS source_file", "line_no", "replace(line, 'B1', 'B7') AS line")
    loads.land_files(spark, tmp_dir, late)
    assert values(loads.read_raw(spark, tmp_dir, BY_NAME["bikes"]), "bike_id") == [("B7",)]
    assert pipeline.next_epoch(spark, tmp_dir) == 1
    assert pipeline.advance(spark, tmp_dir, feeds(), 1) == 1
    state = pipeline.load_state(spark, tmp_dir)
    assert values(state.fact, "rental_id") == [("R1",)] and values(state.dims["bikes"], "bike_id") == [("B1",)]
    log = pipeline.read_audit(spark, tmp_dir)
    failed = log.where("status = 'FAILED'").collect()
    assert [(r["operation"], r["domain"], r["rows_inserted"]) for r in failed] == [("MERGE", "rentals", 0)]
    assert "made to fail" in failed[0]["error_message"]
    steps = log.where("status = 'SUCCESS'").groupBy("operation", "domain", "kpi").count()
    assert steps.where("count > 1").isEmpty() and steps.count() == 3 * 2 + 2 + 1 + 5
    assert pipeline.advance(spark, tmp_dir, feeds(), 2) == 1
    assert values(pipeline.load_state(spark, tmp_dir).dims["bikes"], "bike_id") == [("B1",), ("B7",)]


def test_retried_load_equals_an_undisturbed_one(spark, data_dir, tmp_dir):
    feeds = {k: v.where("_load_id < 'ld-2024-01-06'") for k, v in
             read_feeds(spark, os.path.join(data_dir, "sf0.001"), ALL_DOMAINS).items()}
    retried, plain = (os.path.join(tmp_dir, name) for name in ("retried", "plain"))
    loads.run_with_failure(spark, retried, feeds)
    pipeline.advance(spark, plain, feeds, 1)
    a, b = (pipeline.load_state(spark, state) for state in (retried, plain))
    columns = ("rental_id", "start_time", "price", "channel", "_load_id")
    assert values(a.fact, *columns) == values(b.fact, *columns)
    for spec in DIMENSION_DOMAINS:
        versions = (spec.key, "effective_from", "effective_to")
        assert values(a.dims[spec.name], *versions) == values(b.dims[spec.name], *versions)
    for name, columns in pipeline.KPI_COLUMNS.items():
        assert values(pipeline.read_kpi(spark, retried, name), *columns) == values(
            pipeline.read_kpi(spark, plain, name), *columns)
    counts = ("load_id", "operation", "domain", "kpi", "rows_processed", "rows_inserted", "rows_updated", "dq_failures")
    logs = [pipeline.read_audit(spark, state) for state in (retried, plain)]
    assert values(logs[0].where("status = 'SUCCESS'"), *counts) == values(logs[1], *counts)
    assert logs[0].where("status = 'FAILED'").count() == 1
