"""The calendar dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


FIRST_DAY = dt.date(2020, 1, 1)
LAST_DAY = dt.date(2030, 12, 31)

DATE_COLUMNS = ["date_sk", "full_date", "year", "quarter", "month", "month_name",
                "week_of_year", "day_of_week", "day_name", "is_weekend", "is_holiday"]


def build_date_dim(spark: SparkSession, holidays: DataFrame | None = None,
                   first: dt.date = FIRST_DAY, last: dt.date = LAST_DAY) -> DataFrame:
    """One row per day: parts, ISO week, Monday=1 weekday, weekend and holiday marks."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last))).alias("full_date"))
    d = F.col("full_date")
    cal = days.select(
        F.date_format(d, "yyyyMMdd").cast("int").alias("date_sk"), d,
        F.year(d).alias("year"), F.quarter(d).alias("quarter"), F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"), F.weekofyear(d).alias("week_of_year"),
        (F.weekday(d) + 1).alias("day_of_week"), F.date_format(d, "EEEE").alias("day_name"),
        (F.weekday(d) >= 5).alias("is_weekend"))
    if holidays is None:
        return cal.withColumn("is_holiday", F.lit(False)).select(*DATE_COLUMNS)
    marks = (holidays.select(F.col("holiday_date").alias("full_date")).distinct()
             .withColumn("_h", F.lit(True)))
    return (cal.join(marks, "full_date", "left")
            .withColumn("is_holiday", F.coalesce(F.col("_h"), F.lit(False)))
            .select(*DATE_COLUMNS))


# Reference SQL (DuckDB) of the calendar dimension and of its coverage.
DATE_DIM_SQL = """
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_sk, CAST(d AS DATE) AS full_date,
       CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
       CAST(month(d) AS INTEGER) AS month, monthname(d) AS month_name,
       CAST(weekofyear(d) AS INTEGER) AS week_of_year, CAST(isodow(d) AS INTEGER) AS day_of_week,
       dayname(d) AS day_name, isodow(d) >= 6 AS is_weekend,
       CAST(d AS DATE) IN (SELECT holiday_date FROM holiday_dates) AS is_holiday
FROM range(DATE '2020-01-01', DATE '2031-01-01', INTERVAL 1 DAY) t(d)
"""

CALENDAR_COVERAGE_SQL = """
SELECT count(*)::BIGINT AS days, min(d)::DATE AS first_date, max(d)::DATE AS last_date
FROM range(DATE '2020-01-01', DATE '2031-01-01', INTERVAL 1 DAY) t(d)
"""
