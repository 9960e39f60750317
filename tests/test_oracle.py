"""Jobs with reference SQL return the same rows as DuckDB over the same tables."""

import datetime as dt
import os
from collections import Counter

import duckdb
import pytest

from spokeflow.plans import queries as Q
from spokeflow.plans.oracle import ORACLE_SQL

TABLES = ["station_feed", "bike_feed", "rider_feed", "rental_feed", "landing_lines",
          "holiday_dates"]


def normal(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def con(folder):
    c = duckdb.connect()
    for t in TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return c


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_reference_sql(spark, con, folder, name):
    df = getattr(Q, name)(spark, folder)
    got = Counter(tuple(normal(v) for v in r) for r in df.collect())
    rel = con.execute(ORACLE_SQL[name])
    cols = [d[0] for d in rel.description]
    want = Counter(tuple(normal(v) for v in r) for r in rel.fetchall())
    assert cols == df.columns
    assert got == want
