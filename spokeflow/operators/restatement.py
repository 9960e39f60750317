"""The rental fact as it would be had every correction and version been known in time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..specs import BIKES, STATIONS, USERS

BOUND = [("user", "user_id", USERS), ("bike", "bike_id", BIKES),
         ("start_station", "start_station_id", STATIONS), ("end_station", "end_station_id", STATIONS)]


def bind_valid(rides: DataFrame, dim: DataFrame, spec, id_col: str, name: str) -> DataFrame:
    """Adds ``<name>_sk`` and ``<name>_from`` of the version of ``id_col`` that was valid when the ride
    started; a ride older than all versions gets the first."""
    first = dim.groupBy(spec.key).agg(F.min("effective_from").alias("_first"))
    versions = dim.join(first, spec.key).select(
        F.col(spec.key).alias("_id"), F.col(spec.sk).alias(f"{name}_sk"), F.col("effective_from").alias(f"{name}_from"),
        F.when(F.col("effective_from") > F.col("_first"), F.col("effective_from")).alias("_since"),
        F.col("effective_to").alias("_until"))
    valid = ((F.col(id_col) == F.col("_id")) & (F.col("_since").isNull() | (F.col("_since") <= F.col("start_time")))
             & (F.col("_until").isNull() | (F.col("start_time") < F.col("_until"))))
    return rides.join(versions, valid, "left").drop("_id", "_since", "_until")


def restate(rides: DataFrame, dims: dict[str, DataFrame], fact: DataFrame) -> DataFrame:
    """One row per passing validated rental with the versions valid at its start.

    ``change`` compares it with the loaded ``fact``: added, changed or same.
    """
    out = rides
    for name, id_col, spec in BOUND:
        out = bind_valid(out, dims[spec.name], spec, id_col, name)
    values = ["end_time", "price", "is_flagged", *[f"{name}_sk" for name, _, _ in BOUND]]
    loaded = fact.select("rental_id", F.lit(True).alias("_loaded"), *[F.col(c).alias(f"_old_{c}") for c in values])
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_old_{c}")) for c in values])
    change = F.when(F.col("_loaded").isNull(), "added").when(same, "same").otherwise("changed")
    return (out.join(loaded, "rental_id", "left")
            .select("rental_id", "start_time", "end_time", "price", "is_flagged",
                    *[f"{name}_from" for name, _, _ in BOUND], change.alias("change")))
