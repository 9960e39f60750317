"""Incremental runs equal the whole-history build, and replays change nothing."""

import os

import pytest
from pyspark.sql import functions as F

from spokeflow.plans.warehouse import build_warehouse, kpi_series
from spokeflow.sources.tables import read_feeds
from spokeflow.specs import ALL_DOMAINS, DIMENSION_DOMAINS
from spokeflow.streaming import jobs, pipeline
from spokeflow.streaming.state import read_table, state_path


def natural(dim, spec):
    return sorted((r[spec.key], r["effective_from"], r["effective_to"])
                  for r in dim.select(spec.key, "effective_from", "effective_to").collect())


def fact_rows(fact, dims):
    ids = {}
    for spec in DIMENSION_DOMAINS:
        ids[spec.sk] = {r[spec.sk]: (r[spec.key], r["effective_from"])
                        for r in dims[spec.name].collect()}
    return sorted((r["rental_id"], ids["user_sk"].get(r["user_sk"]),
                   ids["station_sk"].get(r["start_station_sk"]), r["price"])
                  for r in fact.collect())


@pytest.fixture(scope="module")
def feeds(spark, data_dir):
    return read_feeds(spark, os.path.join(data_dir, "sf0.001"), ALL_DOMAINS)


def test_three_increments_equal_whole_history(spark, feeds, tmp_dir):
    whole = build_warehouse(spark, feeds)
    order = [r[0] for r in whole.batch_rows]
    cuts = [order[:60], order[60:61], order[61:]]
    state = os.path.join(tmp_dir, "state")
    for epoch, ids in enumerate(cuts):
        part = {k: v.where(F.col("_load_id").isin(ids)) for k, v in feeds.items()}
        assert pipeline.advance(spark, state, part, epoch) == len(ids)
    # Replaying a delivery that was already applied adds nothing.
    assert pipeline.advance(spark, state, {k: v.where(F.col("_load_id").isin(cuts[1]))
                                           for k, v in feeds.items()}, 3) == 0
    inc = pipeline.load_state(spark, state)
    for spec in DIMENSION_DOMAINS:
        assert natural(inc.dims[spec.name], spec) == natural(whole.dims[spec.name], spec)
    assert fact_rows(inc.fact, inc.dims) == fact_rows(whole.fact, whole.dims)
    for name, series in kpi_series(whole).items():
        columns = [c for c in pipeline.KPI_COLUMNS[name] if not c.endswith("_sk")]
        stored = pipeline.read_kpi(spark, state, name).select(*columns)
        assert sorted(map(repr, stored.collect())) == sorted(map(repr, series.select(*columns).collect())), name


def test_retried_epoch_overwrites_its_own_output(spark, feeds, tmp_dir):
    state = os.path.join(tmp_dir, "state")
    first = {k: v.where(F.col("_load_id") == "ld-2024-01-01-0500") for k, v in feeds.items()}
    pipeline.advance(spark, state, first, 0)
    n = pipeline.load_state(spark, state).fact.count()
    # Simulate a crash after writing but before committing epoch 1, then its retry.
    second = {k: v.where(F.col("_load_id") == "ld-2024-01-02-0500") for k, v in feeds.items()}
    pipeline.advance(spark, state, second, 1)
    batches = os.path.join(state, "batches", "_epoch=1")
    assert os.path.isdir(batches)
    after = pipeline.load_state(spark, state).fact.count()
    pipeline.advance(spark, state, second, 1)
    assert pipeline.load_state(spark, state).fact.count() == after >= n


def test_landing_stream_restart_loads_each_file_once(spark, tmp_dir):
    # Made-up delivered files for the test.
    src = os.path.join(tmp_dir, "incoming")
    sink, ckpt = os.path.join(tmp_dir, "sink"), os.path.join(tmp_dir, "ckpt")
    schema = "source_file string, line_no long, line string"
    header = "bike_id,bike_type,status,purchase_date,last_service_date,odometer_km,battery_level,firmware_version"
    def deliver(name, lines, part):
        rows = [(name, i + 1, line) for i, line in enumerate([header, *lines])]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(src, part))
    deliver("d/1/bikes_master.csv", ["B1,ebike,available,2022-01-01,2024-01-01,10.5,50,v1",
                                     "B2,classic,available"], "p1")
    jobs.start_landing_stream(spark, src + "/*", sink, ckpt).awaitTermination()
    deliver("d/2/bikes_inc.csv", ["B3,ebike,available,2022-01-01,2024-01-01,1.5,5,v1"], "p2")
    deliver("d/1/bikes_master.csv", ["B9,ebike,available,2022-01-01,2024-01-01,1.5,5,v1"], "p3")
    jobs.start_landing_stream(spark, src + "/*", sink, ckpt).awaitTermination()
    got = sorted((r["source_file"], r["line_no"], r["fields"][0])
                 for r in jobs.landed_lines(spark, sink).collect())
    assert got == [("d/1/bikes_master.csv", 2, "B1"), ("d/2/bikes_inc.csv", 2, "B3")]


def test_the_fact_load_moves_ids_not_whole_rides(spark, feeds, tmp_dir):
    pipeline.advance(spark, tmp_dir, {k: v.where("_load_id < 'ld-2024-01-04'") for k, v in feeds.items()}, 1)
    state = pipeline.load_state(spark, tmp_dir)
    assert "user_sk" not in state.rides.columns
    keys = read_table(spark, state_path(tmp_dir, "ride_keys"))
    assert keys.count() == state.rides.count() == state.fact.count() > 0
    assert not state.fact.where("user_sk is not null and bike_sk is not null").isEmpty()
