"""Column expressions: cleaning, lenient casts, GPS split, rounding, masks."""

import datetime as dt

from pyspark.sql import functions as F

from spokeflow.functions import casts, masking, rounding
from spokeflow.functions.text import clean_text


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_clean_text_trims_and_nulls(spark):
    got = one_col(spark, ["  a ", "", " NULL ", "null", "Null", None, " x y "], clean_text)
    assert got == ["a", None, None, None, "Null", None, "x y"]


def test_to_double_plain_decimal_only(spark):
    got = one_col(spark, ["1.5", "-2", "+3.25", "$4.50", "1,234.5", "1d", "NaN", "n/a", ".5"],
                  casts.to_double)
    assert got == [1.5, -2.0, 3.25, None, None, None, None, None, None]


def test_to_long_rounds_half_away_from_zero(spark):
    got = one_col(spark, ["57.5", "12.0", "-4", "-0.5", "840.0", "1,234", "-", "7"],
                  casts.to_long_half_up)
    assert got == [58, 12, -4, -1, 840, None, None, 7]


def test_dates_three_shapes_and_impossible_days(spark):
    got = one_col(spark, ["2021-03-08", "3/5/2021", "06-Mar-2020", "2021-02-30", "2024",
                          "03/15/2024", "bad"], casts.to_date_any)
    assert got == [dt.date(2021, 3, 8), dt.date(2021, 3, 5), dt.date(2020, 3, 6), None, None,
                   dt.date(2024, 3, 15), None]


def test_timestamps_space_or_t(spark):
    got = one_col(spark, ["2024-01-05 10:00:00", "2024-01-05T10:00:00", "01/05/2024 10:00",
                          "bad", "2024-02-30 10:00:00"], casts.to_timestamp_ntz)
    assert got == [dt.datetime(2024, 1, 5, 10), dt.datetime(2024, 1, 5, 10), None, None, None]


def test_boolean_words(spark):
    got = one_col(spark, ["true", "TRUE", "False", "yes", "1", "on", "no", "0", "off", "maybe"],
                  casts.to_boolean)
    assert got == [True, True, False, True, True, True, False, False, False, None]


def test_gps_split(spark):
    values = ["45.1 , 12.2", "17.5", "1,2,3", None, "a,b"]
    lat = one_col(spark, values, lambda c: casts.gps_part(c, 1))
    lon = one_col(spark, values, lambda c: casts.gps_part(c, 2))
    assert lat == [45.1, 17.5, 1.0, None, None]
    assert lon == [12.2, None, 2.0, None, None]


def test_pct_rounds_half_up_exactly(spark):
    df = spark.createDataFrame([(1, 3), (2, 3), (0, 0), (1, 8), (-1, 8), (5, 5)], "a long, b long")
    got = [r[0] for r in df.select(rounding.pct("a", "b")).collect()]
    assert got == [33.33, 66.67, None, 12.5, -12.5, 100.0]


def test_money_ratio_half_up(spark):
    df = spark.createDataFrame([(1.005, 1), (10.0, 3), (0.125, 1)], "p double, n long")
    got = [r[0] for r in df.select(
        rounding.decimal_ratio(rounding.money("p"), F.col("n"), 2)).collect()]
    assert got == [1.01, 3.33, 0.13]


def test_masks(spark):
    emails = one_col(spark, ["anna@example.com", "a@x", "noat", None, "x@y@z"],
                     masking.partial_email)
    assert emails == ["an***@example.com", "a@***@x", "no***@", None, "x@***@y@z"]
    phones = one_col(spark, ["5551234567", "abc", None], masking.last_four_phone)
    assert phones == ["XXXXXX4567", "XXXXXXabc", None]
