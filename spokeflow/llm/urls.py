"""Judges urls by host and path rules with a sort-merge range join.

A host is written with its labels reversed (``org example www``), so a rule for
a host covers one interval of the sorted hosts: itself and all subdomains.  Urls
are dealt into sorted ranges of bounded size, and every range gets the rules
whose intervals reach into it.  One sweep over a range keeps a stack of the
rules that are open at the present host, the innermost on top, and compares
only their paths.  A host with very many urls spans several ranges, and if there are more
urls than the most ranges hold, every range is dealt into slices that each get its rules.

Defined results: null urls and urls without ``://`` have empty host and path and
match no rule; rows that repeat are judged alike; null ids are kept; other
columns are ignored; an empty table gives an empty result.  Of the rules that
fit, the longest (host and path together) wins, then the longer host; a url that
no rule fits gets the default verdict.
"""

from __future__ import annotations

from bisect import bisect_right

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

RULES = (("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
         ("allow", "com", "/fr/"), ("block", "com", "/de/"))
DEFAULT = "allow"
RANGE_ROWS = 50_000
MOST_RANGES = 1_000
# About so many urls, drawn at random, set the limits of the ranges; they decide about the load only.
LIMIT_ROWS = 20_000

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_key(host: str) -> str:
    """The reversed labels, each closed by a character that sorts before all others."""
    return "".join(f"{label}\0" for label in reversed(host.split(".")))


def url_parts(pages: DataFrame) -> DataFrame:
    """page_id, host, path, key (reversed host) and spread, which orders urls of one host, equal rows too."""
    part = lambda group: F.coalesce(F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return (pages.select("page_id", F.translate(part(1), UPPER, LOWER).alias("host"), part(2).alias("path"))
            .withColumn("key", F.concat(F.array_join(F.reverse(F.split("host", r"\.")), "\0"), F.lit("\0")))
            .withColumn("spread", F.xxhash64(F.monotonically_increasing_id())))


def sweep(urls: list[tuple[str, str]], rules: list[tuple[str, str, str, str]]) -> list[tuple[str, str] | None]:
    """The winning (rule, verdict) of each (key, path), both lists sorted by key.

    ``rules`` holds (key, path, rule, verdict).
    """
    out, stack, at = [], [], 0
    for key, path in urls:
        while at < len(rules) and rules[at][0] <= key:
            while stack and not rules[at][0].startswith(stack[-1][0]):
                stack.pop()
            stack.append(rules[at])
            at += 1
        while stack and not key.startswith(stack[-1][0]):
            stack.pop()
        fits = [r for r in stack if path.startswith(r[1])]
        out.append(max(fits, key=lambda r: (len(r[2]), len(r[0])))[2:] if fits else None)
    return out


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = DEFAULT, range_rows: int = RANGE_ROWS,
               most_ranges: int = MOST_RANGES) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict.  ``rules``: verdict, host, path."""
    urls = url_parts(pages)
    total = pages.count()
    ranges = min(-(-total // range_rows), most_ranges)
    slices = max(1, -(-total // (range_rows * most_ranges)))
    drawn = urls.select("key", "spread").where(F.rand(0) * total < LIMIT_ROWS)
    sample = sorted(map(tuple, drawn.collect())) if ranges > 1 else []
    limits = [sample[k * len(sample) // ranges] for k in range(1, ranges)] if sample else []

    @F.pandas_udf("int")
    def range_of(key: pd.Series, spread: pd.Series) -> pd.Series:
        return pd.Series([bisect_right(limits, at) for at in zip(key, spread)], dtype="int32")

    @F.udf("array<int>")
    def ranges_of(host: str) -> list[int]:
        key = host_key(host)
        return list(range(bisect_right(limits, (key, -1 << 63)), bisect_right(limits, (key + "\U0010ffff", 0)) + 1))

    columns = ["page_id", "host", "path"]
    schema = T.StructType([urls.schema[c] for c in columns]
                          + [T.StructField("rule", T.StringType()), T.StructField("verdict", T.StringType())])

    def run(own: pa.Table, reach: pa.Table) -> pa.Table:
        own = own.sort_by("key")
        active = sorted((host_key(h), p, h + p, v) for v, h, p in
                        zip(*(reach[c].to_pylist() for c in ("verdict", "host", "path"))))
        found = sweep(list(zip(own["key"].to_pylist(), own["path"].to_pylist())), active)
        return own.select(columns).append_column("rule", pa.array([f and f[0] for f in found], pa.string())) \
            .append_column("verdict", pa.array([f[1] if f else default for f in found], pa.string()))

    dealt = urls.withColumns({"range": range_of("key", "spread"), "slice": F.pmod("spread", F.lit(slices)).cast("int")})
    reach = (rules.select("verdict", "host", "path", F.explode(ranges_of("host")).alias("range"))
             .withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1)))))
    return dealt.groupBy("range", "slice").cogroup(reach.groupBy("range", "slice")).applyInArrow(run, schema)
