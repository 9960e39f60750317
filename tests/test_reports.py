"""Values of report operators over small tables made up for the tests."""

import datetime as dt

from spokeflow.operators import reports


def test_conflicting_resends(spark):
    rows = [("R1", "b1", "f1", "5.00"), ("R1", "b1", "f1", "5.00"),        # exact repeat
            ("R2", "b1", "f1", "5.00"), ("R2", "b2", "f2", None),          # price lost in a later batch
            ("R3", "b1", "f1", "1.00"), ("R3", "b1", "f1", "2.00"),        # one file disagrees with itself
            ("R3", "b2", "f2", "2.00"),
            ("R4", "b1", "f1", "9.00"), (None, "b1", "f1", "1.00"), (None, "b2", "f2", "1.00")]
    df = spark.createDataFrame(rows, "rental_id string, _load_id string, _source_file string, price string")
    out = reports.conflicting_resends(df, ["rental_id", "price"])
    assert out.columns == ["rental_id", "copies", "batches", "versions", "price_changed", "same_file_conflict"]
    assert sorted(map(tuple, out.collect())) == [
        ("R1", 2, 1, 1, False, False), ("R2", 2, 2, 2, True, False), ("R3", 3, 2, 2, True, True)]


def test_channel_revenue_trend(spark):
    day = lambda n: dt.datetime(2024, 1, n, 8)
    rows = [(day(1), "app", 1.005), (day(1), "app", 2.0), (day(1), "APP", None), (day(2), None, 4.0)]
    out = reports.channel_revenue_trend(spark.createDataFrame(
        rows, "start_time timestamp_ntz, channel string, price double"))
    one, two = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    assert sorted(map(tuple, out.collect())) == [
        (one, "APP", 0.0), (one, "app", 3.01), (one, "unknown", 0.0),
        (two, "APP", 0.0), (two, "app", 0.0), (two, "unknown", 4.0)]


def test_channel_revenue_trend_without_rides(spark):
    fact = spark.createDataFrame([], "start_time timestamp_ntz, channel string, price double")
    assert reports.channel_revenue_trend(fact).collect() == []
