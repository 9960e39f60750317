"""Deliveries that come in parts, and values far outside the usual."""

import os

import pytest
from pyspark.sql import functions as F

from spokeflow.functions.rounding import money
from spokeflow.operators.governance import rentals_view
from spokeflow.sources.landing import land_lines
from spokeflow.sources.tables import read_feeds
from spokeflow.specs import ALL_DOMAINS
from spokeflow.streaming import jobs, pipeline

BATCH = "ld-2024-01-01-0500"


@pytest.fixture(scope="module")
def batch(spark, data_dir):
    return {k: v.where(F.col("_load_id") == BATCH)
            for k, v in read_feeds(spark, os.path.join(data_dir, "sf0.001"), ALL_DOMAINS).items()}


def test_batch_in_two_parts_loses_nothing(spark, batch, tmp_dir):
    only = lambda *names: {k: v if k in names else v.limit(0) for k, v in batch.items()}
    whole, parts = os.path.join(tmp_dir, "whole"), os.path.join(tmp_dir, "parts")
    pipeline.advance(spark, whole, batch, 0)
    assert pipeline.advance(spark, parts, only("stations"), 0) == 1
    assert pipeline.advance(spark, parts, only("bikes", "users", "rentals"), 1) == 1
    assert pipeline.advance(spark, parts, batch, 2) == 0
    ids = lambda state: sorted(r[0] for r in pipeline.load_state(spark, state).fact.select("rental_id").collect())
    assert ids(parts) == ids(whole) != []
    longer = only("rentals")
    longer["rentals"] = longer["rentals"].unionByName(longer["rentals"])
    with pytest.raises(ValueError, match="was consumed with"):
        pipeline.advance(spark, parts, longer, 3)


def test_other_rows_of_a_consumed_file_are_an_error(spark, batch, tmp_dir):
    none = {k: v.limit(0) for k, v in batch.items()}
    first = F.col("station_id") == batch["stations"].agg(F.min("station_id")).first()[0]
    pipeline.advance(spark, tmp_dir, none | {"stations": batch["stations"].where(~first)}, 0)
    with pytest.raises(ValueError, match="was consumed with"):
        pipeline.advance(spark, tmp_dir, none | {"stations": batch["stations"].where(first)}, 1)


def test_long_quoted_field_lands(spark):
    long = "x, " * 40_000
    line = f'B1,"{long}",available,2022-01-01,2024-01-01,10.5,50,v1'
    rows = spark.createDataFrame([("bikes_inc.csv", 2, line)], "source_file string, line_no long, line string")
    assert [r["fields"][1] for r in land_lines(rows).collect()] == [long.strip()]


def test_huge_price_is_left_out_of_sums(spark):
    prices = spark.createDataFrame([(1e34,), (2.5,)], "price double")
    assert float(prices.agg(F.sum(money("price"))).first()[0]) == 2.5


def test_regional_view_keeps_column_order(spark):
    rentals = spark.createDataFrame([("R1", "U1", 1.0)], "rental_id string, user_id string, price double")
    riders = spark.createDataFrame([("U1", "north")], "user_id string, region string")
    assert rentals_view(rentals, riders, "operations_north").columns == rentals.columns


def test_streams_read_tables_stored_as_folders(spark, tmp_dir):
    # Made-up delivered lines, the same file twice at once.
    rows = [("d/bikes_inc.csv", n, "B1,ebike,available,2022-01-01,2024-01-01,10.5,50,v1") for n in (1, 2)]
    lines = spark.createDataFrame(rows, "source_file string, line_no long, line string")
    lines.unionByName(lines).repartition(2).write.parquet(os.path.join(tmp_dir, "landing_lines.parquet"))
    assert [r["line_no"] for r in jobs.stream_landing_files(spark, tmp_dir).collect()] == [2]
