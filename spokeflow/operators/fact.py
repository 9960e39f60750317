"""Loading the rental fact: each passing rental once, bound to the dimension
versions current when it loads, never updated afterwards.

Stations are few, so their keys are stored with the rides.  Riders and bikes grow with the
rides, and binding them moves every ride; their keys are looked up by whoever reads them,
with only the columns that the reader needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..specs import BIKES, STATIONS, USERS
from .keys import assign_surrogate_keys
from .repeats import split_kept

FACT_COLUMNS = ["rental_sk", "rental_id", "user_sk", "bike_sk", "start_station_sk",
                "end_station_sk", "date_sk", "plan_type", "channel", "device_info",
                "start_time", "end_time", "duration_sec", "distance_km", "price",
                "start_lat", "start_lon", "end_lat", "end_lon", "is_flagged",
                "anomaly_score", "anomaly_rules_hit"]

_PAYLOAD = ["user_id", "bike_id", "start_station_id", "end_station_id", "start_time",
            "end_time", "duration_sec", "distance_km", "price", "plan_type", "channel",
            "device_info", "start_lat", "start_lon", "end_lat", "end_lon", "is_flagged",
            "_as_of", "_load_id"]


def first_passing(kept_rentals: DataFrame, all_batches: bool = False) -> DataFrame:
    """Per rental id, the passing kept row of the earliest batch.

    Only rentals that may have several rows are compared.  A ``min`` over (batch, row) is
    a partially aggregated reduction, safe for a rental id that repeats in every batch.
    """
    columns = ["_seq", *_PAYLOAD]
    once, rest = split_kept(kept_rentals.where(F.col("dq_passed")), "rental_id", all_batches)
    first = rest.groupBy("rental_id").agg(F.min(F.struct(*columns)).alias("_r"))
    return once.select("rental_id", *columns).unionByName(
        first.select("rental_id", *[F.col(f"_r.{c}").alias(c) for c in columns]))


def bind(rows: DataFrame, dim: DataFrame, id_col: str, key: str, sk: str, out: str) -> DataFrame:
    """Adds ``out``: the key of the version of ``rows[id_col]`` current at the
    row's batch, NULL when there is none.

    Spark broadcasts a dimension whose stored size is below its limit; larger
    ones shuffle, with adaptive execution splitting hot keys.
    """
    versions = dim.select(F.col(key).alias("_k"), F.col(sk).alias(out),
                          F.col("_seq").alias("_vs"), F.col("_end_seq").alias("_ve"))
    cond = ((rows[id_col] == versions["_k"]) & (versions["_vs"] <= rows["_seq"])
            & (versions["_ve"].isNull() | (rows["_seq"] < versions["_ve"])))
    return rows.join(versions, cond, "left").drop("_k", "_vs", "_ve")


SEQ_SHIFT = 40  # a version's batch stands above its key in one number


def look_up(rows: DataFrame, dim: DataFrame, id_col: str, key: str, sk: str, out: str) -> DataFrame:
    """Adds ``out`` like ``bind``, from one row per key: Spark leaves the join out of plans that do not read ``out``.

    A version ends where the next one of its key starts, so the newest one that
    had started is the current one.  A key has at most one version per batch.
    """
    version = F.shiftleft(F.col("_seq").cast("bigint"), SEQ_SHIFT) + F.col(sk)
    versions = dim.groupBy(F.col(key).alias("_k")).agg(F.collect_list(version).alias("_versions"))
    started = F.filter("_versions", lambda v: F.shiftright(v, SEQ_SHIFT) <= F.col("_seq"))
    current = F.array_max(started).bitwiseAND(F.lit((1 << SEQ_SHIFT) - 1))
    return rows.join(versions, F.col(id_col) == F.col("_k"), "left").select(*rows.columns, current.alias(out))


def build_rides(kept_rentals: DataFrame, stations: DataFrame,
                sk_start: int = 1,
                known_ids: DataFrame | None = None, all_batches: bool = False) -> DataFrame:
    """New fact rows from the kept rentals of one or more batches, without rider and bike keys.

    ``known_ids`` holds rental ids already in the fact; those never change.
    """
    rows = first_passing(kept_rentals, all_batches)
    if known_ids is not None:
        rows = rows.join(known_ids, "rental_id", "left_anti")
    rows = bind(rows, stations, "start_station_id", STATIONS.key, STATIONS.sk, "start_station_sk")
    rows = bind(rows, stations, "end_station_id", STATIONS.key, STATIONS.sk, "end_station_sk")
    rows = rows.withColumns({
        "date_sk": F.date_format("start_time", "yyyyMMdd").cast("int"),
        "anomaly_score": F.lit(0.0).cast("double"),
        "anomaly_rules_hit": F.lit(None).cast("array<string>"),
        "_curated_at": F.col("_as_of"),
    })
    # Rental keys need only be unique: number rows where they are, no sort.
    return assign_surrogate_keys(rows, "rental_sk", None, start=sk_start)


def add_keys(rides: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """The fact: ``rides`` with the keys of their riders and bikes."""
    rides = look_up(rides, dims[USERS.name], "user_id", USERS.key, USERS.sk, "user_sk")
    return look_up(rides, dims[BIKES.name], "bike_id", BIKES.key, BIKES.sk, "bike_sk")


def fact_output(fact: DataFrame) -> DataFrame:
    return fact.select(*FACT_COLUMNS)
