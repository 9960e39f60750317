"""Cleaning, newest-row choice, typing and quality rules of delivered rows.

The newest row per key is a ``max`` over an ordering struct, an aggregate with
a map-side partial step: a key repeated millions of times (the null key, say)
is combined inside each input task before the shuffle instead of landing
whole in one window partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.casts import cast_as, gps_part
from ..functions.text import clean_text
from ..specs import BIKES, RENTALS, STATIONS, USERS, DomainSpec


def clean_feed(feed: DataFrame, spec: DomainSpec) -> DataFrame:
    """Lineage plus every data field trimmed, with null spellings as NULL."""
    return feed.select(
        "_load_id", "_loaded_at", "_source_file",
        F.col("_source_file").endswith("_inc.csv").cast("int").alias("_is_inc"),
        *[clean_text(c).alias(c) for c in spec.columns])


def order_key(spec: DomainSpec) -> Column:
    """Newest-row order: load time, increment over master file, file name,
    then the cleaned data fields left to right with NULL lowest."""
    return F.struct(F.col("_loaded_at"), F.col("_is_inc"), F.col("_source_file"),
                    *[F.col(c) for c in spec.columns], F.col("_load_id"))


def latest_per_key(cleaned: DataFrame, spec: DomainSpec, by: list[str]) -> DataFrame:
    """The newest cleaned row per ``by`` columns (NULL keys form one group)."""
    picked = cleaned.groupBy(*by).agg(F.max(order_key(spec)).alias("_pick"))
    extra = [c for c in by if c not in spec.columns]
    return picked.select(*extra, *[F.col(f"_pick.{c}").alias(c) for c in
                           ("_load_id", "_loaded_at", "_source_file")],
                         F.col("_pick._is_inc").alias("_is_inc"),
                         *[F.col(f"_pick.{c}").alias(c) for c in spec.columns])


def typed_columns(spec: DomainSpec) -> list[Column]:
    """Cleaned text to the validated types; GPS text becomes four doubles."""
    out = []
    for c in spec.columns:
        if spec is RENTALS and c in ("start_gps", "end_gps"):
            prefix = c[: -len("_gps")]
            out += [gps_part(F.col(c), 1).alias(f"{prefix}_lat"),
                    gps_part(F.col(c), 2).alias(f"{prefix}_lon")]
        elif c in spec.types:
            out.append(cast_as(spec.types[c], F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return out


def typed_names(spec: DomainSpec) -> list[str]:
    names = []
    for c in spec.columns:
        if spec is RENTALS and c in ("start_gps", "end_gps"):
            prefix = c[: -len("_gps")]
            names += [f"{prefix}_lat", f"{prefix}_lon"]
        else:
            names.append(c)
    return names


def _rules(spec: DomainSpec) -> tuple[Column, list[tuple[str, Column]]]:
    """(pass condition, ordered (flag, condition) list) of a domain.

    The pass condition is its own expression, not "no flag": a NULL number or
    type fails without raising a flag.
    """
    c = F.col
    if spec is STATIONS:
        passed = (c("station_id").isNotNull() & c("latitude").isNotNull()
                  & c("longitude").isNotNull() & c("city_zone").isNotNull()
                  & (c("capacity") > 0))
        flags = [("MISSING_STATION_ID", c("station_id").isNull()),
                 ("INVALID_LATITUDE", c("latitude").isNull()),
                 ("INVALID_LONGITUDE", c("longitude").isNull()),
                 ("INVALID_CAPACITY", c("capacity").isNull() | (c("capacity") <= 0)),
                 ("MISSING_CITY_ZONE", c("city_zone").isNull())]
    elif spec is BIKES:
        types_ok = c("bike_type").isin("classic", "ebike")
        passed = (c("bike_id").isNotNull() & types_ok
                  & c("battery_level").between(0, 100) & (c("odometer_km") >= 0))
        flags = [("MISSING_BIKE_ID", c("bike_id").isNull()),
                 ("INVALID_BIKE_TYPE", c("bike_type").isNotNull() & ~types_ok),
                 ("BATTERY_OUT_OF_RANGE", (c("battery_level") < 0) | (c("battery_level") > 100)),
                 ("NEGATIVE_ODOMETER", c("odometer_km") < 0)]
    elif spec is USERS:
        passed = (c("user_id").isNotNull() & c("region").isNotNull() & c("email").isNotNull())
        flags = [("MISSING_USER_ID", c("user_id").isNull()),
                 ("MISSING_REGION", c("region").isNull()),
                 ("MISSING_EMAIL", c("email").isNull())]
    elif spec is RENTALS:
        passed = (c("rental_id").isNotNull() & c("user_id").isNotNull()
                  & c("bike_id").isNotNull() & c("start_station_id").isNotNull()
                  & c("start_time").isNotNull()
                  & (c("duration_sec") >= 0) & (c("distance_km") >= 0))
        flags = [("MISSING_RENTAL_ID", c("rental_id").isNull()),
                 ("MISSING_USER_ID", c("user_id").isNull()),
                 ("MISSING_BIKE_ID", c("bike_id").isNull()),
                 ("MISSING_START_STN", c("start_station_id").isNull()),
                 ("INVALID_START_TIME", c("start_time").isNull()),
                 ("NEGATIVE_DURATION", c("duration_sec") < 0),
                 ("NEGATIVE_DISTANCE", c("distance_km") < 0)]
    else:
        raise ValueError(spec.name)
    return passed, flags


def apply_quality(typed: DataFrame, spec: DomainSpec) -> DataFrame:
    """Adds ``dq_passed`` and the ordered list ``dq_flags`` ([] when clean)."""
    passed, flags = _rules(spec)
    flag_list = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in flags]))
    return typed.withColumns({"dq_passed": F.coalesce(passed, F.lit(False)),
                              "dq_flags": flag_list})


def type_and_check(rows: DataFrame, spec: DomainSpec, keep: list[str]) -> DataFrame:
    """Types a cleaned frame and applies the quality rules, keeping ``keep`` columns."""
    typed = rows.select(*[F.col(k) for k in keep], *typed_columns(spec))
    return apply_quality(typed, spec)
