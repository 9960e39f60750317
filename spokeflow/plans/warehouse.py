"""The warehouse after a sequence of delivery batches, built set-based.

``build_warehouse`` takes the four raw feeds and returns every curated table
as it stands after the last batch, with each batch handled alone and in order
exactly as a batch-by-batch pipeline would: per-batch newest rows, quality
rules, Type 2 history, a fact load bound to the versions current at load time,
and the per-batch KPI snapshot series.  The expensive layers (validated rows,
dimensions, fact) are stored as Parquet when first needed and shared by every report.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import audit as au
from ..operators import kpis
from ..operators.batches import batch_calendar, batches_frame, collect_batches, target_batches
from ..operators.fact import add_keys, build_rides
from ..operators.repeats import split_kept, split_repeated
from ..operators.scd2 import build_dimension
from ..operators.validation import clean_feed, latest_per_key, order_key, type_and_check
from ..session import checkpoint_root, materialize
from ..sources.tables import read_feeds
from ..specs import ALL_DOMAINS, BY_NAME, DIMENSION_DOMAINS, RENTALS, STATIONS, DomainSpec

LINEAGE_KEEP = ["_seq", "_as_of", "_load_id", "_loaded_at", "_source_file", "_is_inc", "_order"]


def with_batches(cleaned: DataFrame, batches: DataFrame) -> DataFrame:
    b = F.broadcast(batches.select(F.col("load_id").alias("_load_id"),
                                   F.col("seq").alias("_seq"), F.col("as_of").alias("_as_of")))
    return cleaned.join(b, "_load_id")


def kept_rows(cleaned: DataFrame, spec: DomainSpec, all_batches: bool = False) -> DataFrame:
    """Per batch and cleaned key, the newest row, typed and quality-checked.

    ``_order`` ranks the rows of a key.  With ``all_batches`` no others will join these rows, and
    a rental delivered only once has no ``_order``: it would hold the row's texts a second time.
    """
    by = ["_seq", "_as_of", spec.key]
    if spec is not RENTALS:
        picked = latest_per_key(cleaned, spec, by).withColumn("_order", order_key(spec))
        return type_and_check(picked, spec, LINEAGE_KEEP)
    once, rest = split_repeated(cleaned, spec.key)
    once = once.withColumn("_order", F.when(F.lit(not all_batches), order_key(spec)))
    rest = latest_per_key(rest, spec, by).withColumn("_order", order_key(spec))
    return type_and_check(once, spec, LINEAGE_KEEP).unionByName(type_and_check(rest, spec, LINEAGE_KEEP))


def validated_table(kept: DataFrame, spec: DomainSpec, all_batches: bool = False) -> DataFrame:
    """One row per key over all batches: the newest kept row (upsert by key)."""
    cols = [c for c in kept.columns if c != "_order"]
    once, rest = split_kept(kept, spec.key, all_batches) if spec is RENTALS else (None, kept)
    best = rest.groupBy(spec.key).agg(F.max(F.struct("_order", *cols)).alias("_v"))
    best = best.select(*[F.col(f"_v.{c}").alias(c) for c in cols])
    return best if once is None else once.select(*cols).unionByName(best)


class Layer(dict):
    """Tables by domain name, each built when first asked for."""

    def __init__(self, build: Callable[[str], DataFrame]):
        super().__init__()
        self.build = build

    def __missing__(self, name: str) -> DataFrame:
        table = self[name] = self.build(name)
        return table


@dataclass
class Warehouse:
    spark: SparkSession
    batch_rows: list
    batches: DataFrame
    targets: DataFrame
    calendar: DataFrame
    feeds: dict
    kept: dict
    dims: dict
    load_rides: Callable[[], DataFrame]
    load_fact: Callable[[DataFrame], DataFrame]
    started: dt.datetime
    finished: dt.datetime | None = None
    all_batches: bool = False
    _cache: dict = field(default_factory=dict)

    @cached_property
    def rides(self) -> DataFrame:
        """The fact without rider and bike keys: reports on rides alone need neither dimension."""
        return self.load_rides()

    @cached_property
    def fact(self) -> DataFrame:
        return self.load_fact(self.rides)

    @property
    def n_batches(self) -> int:
        return len(self.batch_rows)

    @property
    def last_batch(self):
        return self.batch_rows[-1] if self.batch_rows else None

    @property
    def as_of(self):
        return self.last_batch[1] if self.batch_rows else None

    @property
    def snapshot_date(self):
        return self.last_batch[3] if self.batch_rows else None

    def validated(self, name: str) -> DataFrame:
        if ("validated", name) not in self._cache:
            spec = next(s for s in ALL_DOMAINS if s.name == name)
            table = validated_table(self.kept[name], spec, self.all_batches)
            if spec is RENTALS:
                table = add_reference_check(table, self.kept)
            self._cache[("validated", name)] = table
        return self._cache[("validated", name)]

    def first_day(self):
        return self.batch_rows[0][3] if self.batch_rows else None


def first_seen(kept: DataFrame, spec: DomainSpec) -> DataFrame:
    """First batch in which each cleaned id was delivered, passing or not."""
    return (kept.where(F.col(spec.key).isNotNull())
            .groupBy(spec.key).agg(F.min("_seq").alias("_first")))


def add_reference_check(rentals: DataFrame, kept: dict) -> DataFrame:
    """``ref_checks_passed``: user, bike and start station were delivered in
    the rental's batch or earlier.  The end station is not checked."""
    from ..specs import BIKES, USERS
    out = rentals
    for spec, id_col, flag in ((USERS, "user_id", "user_known"),
                               (BIKES, "bike_id", "bike_known"),
                               (STATIONS, "start_station_id", "station_known")):
        seen = first_seen(kept[spec.name], spec).select(
            F.col(spec.key).alias("_pid"), F.col("_first").alias(f"_first_{flag}"))
        out = (out.join(seen, out[id_col] == seen["_pid"], "left").drop("_pid")
               .withColumn(flag, F.coalesce(F.col(f"_first_{flag}") <= F.col("_seq"),
                                            F.lit(False)))
               .drop(f"_first_{flag}"))
    return out.withColumn("ref_checks_passed",
                          F.col("user_known") & F.col("bike_known") & F.col("station_known"))


def build_warehouse(spark: SparkSession, feeds: dict[str, DataFrame]) -> Warehouse:
    """Every curated table after all batches found in the feeds, built on demand."""
    started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    checkpoint_root(spark)
    rows = collect_batches([feeds[s.name] for s in ALL_DOMAINS])
    batches = batches_frame(spark, rows)

    def validate(name: str) -> DataFrame:
        return kept_rows(with_batches(clean_feed(feeds[name], BY_NAME[name]), batches), BY_NAME[name], all_batches=True)

    def load_rides() -> DataFrame:
        # Rides are stored with the fact; their validated rows are stored only for those who ask for them.
        rentals = kept[RENTALS.name] if RENTALS.name in kept else validate(RENTALS.name)
        return build_rides(rentals, dims[STATIONS.name], all_batches=True)

    kept = Layer(lambda name: materialize(validate(name)))
    dims = Layer(lambda name: build_dimension(kept[name], BY_NAME[name]))
    return Warehouse(spark=spark, batch_rows=rows, batches=batches,
                     targets=target_batches(batches), calendar=batch_calendar(spark, rows),
                     feeds=feeds, kept=kept, dims=dims, started=started, all_batches=True,
                     load_rides=load_rides, load_fact=lambda rides: add_keys(rides, dims))


_BUILT: dict = {}


def warehouse_for(spark: SparkSession, root: str) -> Warehouse:
    """The warehouse of the feeds stored under ``root``, built once per session and
    again when files were added or removed."""
    feeds = read_feeds(spark, root, ALL_DOMAINS)
    files = frozenset(f for feed in feeds.values() for f in feed.inputFiles())
    key = (spark.sparkContext.applicationId, root, files)
    if key not in _BUILT:
        _BUILT[key] = build_warehouse(spark, feeds)
    return _BUILT[key]


# ------------------------------------------------------------------ series

def snapshot_series(rides: DataFrame, departures: DataFrame, riders: DataFrame, dims: dict[str, DataFrame],
                    batches: DataFrame, calendar: DataFrame, first_day: dt.date | None,
                    last_seq: int) -> dict[str, DataFrame]:
    """The five KPI snapshot tables of ``batches``, one snapshot per date (its last batch).

    ``rides``, ``departures`` and ``riders`` are totals of the fact (see ``kpis``).
    """
    targets = target_batches(batches)
    semi = F.broadcast(targets.select("seq"))
    return {
        "kpi_flagged_share": kpis.flagged_share_series(rides, batches).join(semi, "seq"),
        "kpi_rider_engagement": kpis.rider_engagement_series(
            dims["users"], riders, batches, calendar, first_day, last_seq).join(semi, "seq"),
        "kpi_fleet_health": kpis.fleet_health_series(dims["bikes"], batches).join(semi, "seq"),
        "kpi_station_availability": kpis.station_availability_series(dims["stations"], departures, targets, last_seq),
        "kpi_revenue_by_channel_plan": kpis.revenue_series(rides, targets, last_seq),
    }


def kpi_series(wh: Warehouse) -> dict[str, DataFrame]:
    """The KPI snapshots of the whole history."""
    if "series" not in wh._cache:
        wh._cache["series"] = snapshot_series(
            kpis.ride_totals(wh.fact), kpis.departure_totals(wh.fact), kpis.rider_totals(wh.fact), wh.dims,
            wh.batches, wh.calendar, wh.first_day(), wh.n_batches)
    return wh._cache["series"]


def audit_log(wh: Warehouse) -> DataFrame:
    """Audit rows of every step of every batch, in run order."""
    if "audit" in wh._cache:
        return wh._cache["audit"]
    parts, step = [], 0
    for name in au.DOMAIN_ORDER:
        spec = BY_NAME[name]
        feed_n = (wh.feeds[name].groupBy("_load_id").agg(F.count(F.lit(1)).alias("_feed"))
                  .join(F.broadcast(wh.batches.select(F.col("load_id").alias("_load_id"), "seq")),
                        "_load_id"))
        per = au.validation_counts(feed_n, wh.kept[name])
        parts.append(au.step_rows(per, "VALIDATED", name, f"VALIDATED.{name.upper()}",
                                  "VALIDATE", step, "_feed", "_keys", failures="_fail"))
        parts.append(au.step_rows(per, "RAW", name, f"RAW.{name.upper()}", "TRUNCATE_RAW",
                                  step + 1, "_feed"))
        step += 2
    for spec in DIMENSION_DOMAINS:
        per = au.curation_counts(wh.kept[spec.name], wh.dims[spec.name], closes=True)
        parts.append(au.step_rows(per, "CURATED", spec.name, f"DIM_{spec.name.upper()}",
                                  "SCD2_MERGE", step, "_pass", "_added", "_closed"))
        step += 1
    parts.append(au.step_rows(au.curation_counts(wh.kept["rentals"], wh.fact, closes=False), "CURATED", "rentals",
                              "FACT_RENTAL", "MERGE", step, "_pass", "_added"))
    step += 1
    every = wh.batches.select("seq")
    for kpi, dom in au.KPI_STEPS:
        parts.append(au.step_rows(every, "ANALYTICS", dom, kpi.upper(), "KPI", step, None,
                                  kpi=kpi))
        step += 1
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    finished = wh.finished or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    out = au.finish(rows, wh.batches, wh.started, finished)
    wh._cache["audit"] = out
    return out
