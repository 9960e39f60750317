"""The incremental pipeline: apply newly landed batches to stored state.

State lives in one folder of Parquet tables, all append-only and partitioned
by ``_epoch`` (the micro-batch that wrote them):

    batches/   registry of handled batches; written last, it commits an epoch
    kept/<domain>/  per-batch newest rows, typed and quality-checked
    dims/<domain>/  version starts (validity is derived when read)
    fact/           rental fact without the keys of riders and bikes
    ride_keys/      those keys, one row per ride: finding them moves ids, not whole rides
    totals/<name>/  what the KPIs need of the fact, see ``totals``
    audit/          one row per step and batch, failed tries included
    plans/          the batches that each epoch took on
    kpi/<name>/     snapshots, partitioned by snapshot_date (a day's last run wins)
    purged/         files whose raw rows were validated and count as deleted
    files/          delivered files of each epoch, with their row counts and contents

A retried micro-batch rewrites exactly its own ``_epoch`` partitions (dynamic
partition overwrite) and readers ignore epochs that never committed, so a
crash at any point neither loses nor duplicates rows.  Several batches in one
micro-batch (a backlog) are applied together with the same set-based
operators the whole-history build uses, each batch still handled alone.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import audit as au
from ..operators import kpis
from ..operators.batches import BATCH_SCHEMA, batch_calendar, collect_batches, target_batches
from ..operators.fact import add_keys, build_rides
from ..operators.keys import assign_surrogate_keys
from ..operators.scd2 import dimension_rows, new_versions, with_validity
from ..operators.validation import clean_feed
from ..plans.warehouse import Warehouse, kept_rows, snapshot_series, with_batches
from ..session import checkpoint_root, materialize
from ..specs import ALL_DOMAINS, DIMENSION_DOMAINS, RENTALS, STATIONS, domain
from .state import read_table, state_path, write_table
from .steps import StepLog, utc_now
from .totals import add_rides, rides_before, totals_for


def purge_counts(raw: dict[str, DataFrame]) -> DataFrame:
    """Rows each batch removes from each domain's raw table (exact repeats included).

    An unknown domain name is an error.
    """
    parts = []
    for name, rows in raw.items():
        domain(name)
        parts.append(rows.groupBy("_load_id").agg(F.count(F.lit(1)).alias("rows_purged"))
                     .withColumn("domain", F.lit(name)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("_load_id", "domain", "rows_purged")


def unpurged(raw: DataFrame, purged: DataFrame | None, domain_name: str) -> DataFrame:
    """The raw rows still present: those of purged files are gone, while rows of the same
    batch that landed in another file meanwhile stay."""
    domain(domain_name)
    if purged is None:
        return raw
    gone = purged.where(F.col("domain") == domain_name).select("_load_id", "_source_file")
    return raw.join(gone, ["_load_id", "_source_file"], "left_anti").select(*raw.columns)


# ------------------------------------------------------------------ state io

_path, _read = state_path, read_table


def _write(df: DataFrame, path: str, *partition: str) -> None:
    write_table(df, path, *partition or ("_epoch",))


def committed_batches(spark: SparkSession, state: str) -> DataFrame | None:
    return _read(spark, _path(state, "batches"))


def _committed(df: DataFrame | None, epochs: DataFrame | None) -> DataFrame | None:
    if df is None or epochs is None:
        return None
    return df.join(F.broadcast(epochs), "_epoch", "left_semi").drop("_epoch")


def load_state(spark: SparkSession, state: str) -> Warehouse | None:
    """The stored warehouse, limited to committed epochs."""
    reg = committed_batches(spark, state)
    if reg is None:
        return None
    rows = sorted((tuple(r) for r in reg.select("load_id", "as_of", "seq", "snapshot_date")
                   .collect()), key=lambda t: t[2])
    epochs = reg.select("_epoch").distinct()
    batches = spark.createDataFrame(rows, BATCH_SCHEMA)
    kept = {s.name: _committed(_read(spark, _path(state, "kept", s.name)), epochs)
            for s in ALL_DOMAINS}
    dims = {}
    for s in DIMENSION_DOMAINS:
        v = _committed(_read(spark, _path(state, "dims", s.name)), epochs)
        dims[s.name] = with_validity(v.drop("_end_seq", "effective_to", "effective_from",
                                            "is_current"), s) if v is not None else None
    rides = _committed(_read(spark, _path(state, "fact")), epochs)
    keys = _committed(_read(spark, _path(state, "ride_keys")), epochs)
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return Warehouse(spark=spark, batch_rows=rows, batches=batches,
                     targets=target_batches(batches), calendar=batch_calendar(spark, rows),
                     feeds={}, kept=kept, dims=dims, load_rides=lambda: rides,
                     load_fact=lambda rides: None if rides is None else rides.join(keys, "rental_sk", "left"),
                     started=now, finished=now)


def read_kpi(spark: SparkSession, state: str, name: str) -> DataFrame | None:
    return _read(spark, _path(state, "kpi", name))


def read_audit(spark: SparkSession, state: str) -> DataFrame | None:
    """Audit rows of every step that finished or failed, of loads still under way too."""
    rows = _read(spark, _path(state, "audit"))
    return None if rows is None else rows.drop("_epoch", "_step", "_try")


def _stored(spark: SparkSession, path: str, like: DataFrame, epochs: DataFrame, epoch: int | None = None) -> DataFrame:
    """The rows of a table that ``like`` was written to, of these epochs or one of them; a table
    without rows has no files."""
    found = _read(spark, path)
    if found is not None and epoch is not None:
        found = found.where(F.col("_epoch") == epoch)
    return like.limit(0) if found is None else _committed(found, epochs)


FILE_KEY = ["domain", "_load_id", "_source_file"]
# Files recorded without their content have null there.
FILES_SCHEMA = "domain string, _load_id string, _source_file string, rows long, content decimal(38,0), _epoch int"


def content(rows: DataFrame) -> Column:
    """A sum of row hashes: equal for the same delivered rows in any order."""
    values = F.to_json(F.struct(*[c for c in rows.columns if c not in ("_load_id", "_loaded_at", "_source_file")]))
    return F.sum(F.xxhash64(values).cast("decimal(20,0)")).cast("decimal(38,0)")


def unconsumed(spark: SparkSession, state: str,
               feeds: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], DataFrame]:
    """The feeds without the delivered files that ``state`` has, and the new files' row counts and contents.

    A batch may arrive in parts: its other files are still new.  Other rows of a
    file that was consumed before would be lost or counted twice, so they are an
    error; only the same rows again are a replay.
    """
    counts = None
    for name, rows in feeds.items():
        part = (rows.groupBy("_load_id", "_source_file").agg(F.count(F.lit(1)).alias("rows"), content(rows).alias("content"))
                .withColumn("domain", F.lit(name)))
        counts = part if counts is None else counts.unionByName(part)
    counts = materialize(counts)
    registry = committed_batches(spark, state)
    done = None if registry is None else _committed(_read(spark, _path(state, "files"), FILES_SCHEMA),
                                                    registry.select("_epoch").distinct())
    if done is None:
        return feeds, counts
    before = done.select(*FILE_KEY, F.col("rows").alias("_before"), F.col("content").alias("_content"))
    other = (counts.join(before, FILE_KEY)
             .where((F.col("rows") != F.col("_before")) | (F.col("content") != F.col("_content"))).first())
    if other:
        raise ValueError(f"{other['_source_file']} of batch {other['_load_id']} was consumed with "
                         f"{other['_before']} rows and now has {other['rows']} that are not the same")
    # One row per delivered file.
    fresh = {name: rows.join(F.broadcast(done.where(F.col("domain") == name).select("_load_id", "_source_file")),
                             ["_load_id", "_source_file"], "left_anti").select(*rows.columns)
             for name, rows in feeds.items()}
    return fresh, counts.join(done, FILE_KEY, "left_anti")


# ------------------------------------------------------------------ advance

def taken_on(spark: SparkSession, state: str, epoch: int) -> tuple[list[tuple], DataFrame] | None:
    """The batches and files of an epoch whose first try has begun."""
    plan = _read(spark, _path(state, "plans"), BATCH_SCHEMA + ", _epoch int")
    rows = [] if plan is None else plan.where(F.col("_epoch") == epoch).drop("_epoch").collect()
    files = _read(spark, _path(state, "files"), FILES_SCHEMA)
    return (sorted(map(tuple, rows), key=lambda b: b[2]), files.where(F.col("_epoch") == epoch).drop("_epoch")) if rows else None


def advance(spark: SparkSession, state: str, feeds: dict[str, DataFrame], epoch: int,
            before_step: Callable[[str, str], None] | None = None) -> int:
    """Apply the delivered files in ``feeds`` that are not yet in ``state``.

    Returns the number of batches with new files.  Files already committed are
    skipped, so replaying a delivery changes nothing; the rest of a batch that
    arrives later is handled as a batch of its own after it.  If a step fails, call
    again with the same ``epoch``: finished steps are kept.
    """
    checkpoint_root(spark)
    prior = load_state(spark, state)
    earlier = prior_epochs(spark, state)
    last = earlier.agg(F.max("_epoch")).first()[0]
    finished = last is not None and epoch <= last
    plan = None if finished else taken_on(spark, state, epoch)
    if plan:
        # Files that landed since the first try wait for the next epoch.
        new_rows, files = plan
        own = {s.name: files.where(F.col("domain") == s.name).select("_load_id", "_source_file") for s in ALL_DOMAINS}
        feeds = {name: rows.join(own[name], ["_load_id", "_source_file"], "left_semi").select(*rows.columns)
                 for name, rows in feeds.items()}
    else:
        feeds, files = unconsumed(spark, state, feeds)
        if files.isEmpty():
            return 0
        if finished:
            raise ValueError(f"epoch {last} is finished; new files need a later one than {epoch}")
        first_seq = (max(r[2] for r in prior.batch_rows) + 1) if prior and prior.batch_rows else 1
        new_rows = collect_batches([feeds[s.name] for s in ALL_DOMAINS], first_seq)
        _write(files.withColumn("_epoch", F.lit(epoch)), _path(state, "files"))
        _write(spark.createDataFrame(new_rows, BATCH_SCHEMA).withColumn("_epoch", F.lit(epoch)), _path(state, "plans"))
    all_rows = (prior.batch_rows if prior else []) + new_rows
    new_batches = spark.createDataFrame(new_rows, BATCH_SCHEMA)
    log = StepLog(spark, state, epoch, new_batches, before_step)
    reg = earlier.unionByName(spark.createDataFrame([(epoch,)], "_epoch int"))
    seq_of = F.broadcast(new_batches.select(F.col("load_id").alias("_load_id"), "seq"))

    # Validation: per-batch newest rows of the new batches only; then their raw rows are purged.
    kept_new = {}
    for spec in ALL_DOMAINS:
        rows = kept_rows(with_batches(clean_feed(feeds[spec.name], spec), new_batches), spec)
        own = files.where(F.col("domain") == spec.name)
        delivered = own.join(seq_of, "_load_id").groupBy("seq").agg(F.sum("rows").alias("_feed"))

        def validate():
            _write(rows.withColumn("_epoch", F.lit(epoch)), _path(state, "kept", spec.name))
            return au.validation_counts(delivered, _stored(spark, _path(state, "kept", spec.name), rows, reg, epoch))

        def purge():
            gone = own.select("domain", "_load_id", "_source_file", F.col("rows").alias("rows_purged"))
            _write(gone.withColumns({"_epoch": F.lit(epoch), "_domain": F.lit(spec.name)}),
                   _path(state, "purged"), "_epoch", "_domain")
            return delivered

        log.run("VALIDATED", spec.name, f"VALIDATED.{spec.name.upper()}", "VALIDATE", validate,
                processed="_feed", inserted="_keys", failures="_fail")
        log.run("RAW", spec.name, f"RAW.{spec.name.upper()}", "TRUNCATE_RAW", purge, processed="_feed")
        kept_new[spec.name] = _stored(spark, _path(state, "kept", spec.name), rows, reg, epoch)

    # Dimensions: new versions seeded with each key's current version.
    dims = {}
    for spec in DIMENSION_DOMAINS:
        old = prior.dims.get(spec.name) if prior else None

        def merge():
            seed = None if old is None else old.where(F.col("is_current")).select(spec.key, "_hash", "_seq")
            start = 1 if old is None else (old.agg(F.max(spec.sk)).first()[0] or 0) + 1
            added = new_versions(dimension_rows(kept_new[spec.name], spec), spec, seed)
            added = assign_surrogate_keys(added, spec.sk, [F.col("_seq"), F.col(spec.key)], start)
            _write(added.withColumn("_epoch", F.lit(epoch)), _path(state, "dims", spec.name))
            return au.curation_counts(kept_new[spec.name], added, closes=True)

        log.run("CURATED", spec.name, f"DIM_{spec.name.upper()}", "SCD2_MERGE", merge,
                processed="_pass", inserted="_added", updated="_closed")
        like = new_versions(dimension_rows(kept_new[spec.name], spec), spec).withColumn(spec.sk, F.lit(0).cast("bigint"))
        dims[spec.name] = materialize(with_validity(_stored(spark, _path(state, "dims", spec.name), like, reg), spec))

    # Fact: passing rentals whose id is not loaded yet, bound to current versions.
    def load():
        known, before = None, rides_before(spark, state, earlier)
        if prior and prior.rides is not None:
            ids = kept_new[RENTALS.name].where(F.col("dq_passed")).select("rental_id").distinct()
            known = prior.rides.select("rental_id").join(ids, "rental_id", "left_semi")
        start = (before.agg(F.max("_last_sk")).first()[0] or 0) + 1
        rides = build_rides(kept_new[RENTALS.name], dims[STATIONS.name], start, known)
        added = add_keys(rides, dims)
        _write(rides.withColumn("_epoch", F.lit(epoch)), _path(state, "fact"))
        _write(added.select("rental_sk", "user_sk", "bike_sk", F.lit(epoch).alias("_epoch")), _path(state, "ride_keys"))
        add_rides(state, epoch, before, added, new_rows[0][2])
        return au.curation_counts(kept_new[RENTALS.name], rides, closes=False)

    log.run("CURATED", RENTALS.name, "FACT_RENTAL", "MERGE", load, processed="_pass", inserted="_added")

    # KPIs: snapshots of the new batches only, from totals that the new rides were added to.
    first_seq = new_rows[0][2]
    series = snapshot_series(
        *totals_for(spark, state, epoch, reg, first_seq, [r[3] for r in new_rows]),
        {name: kpis.versions_since(dim, first_seq) for name, dim in dims.items()},
        new_batches, batch_calendar(spark, all_rows), all_rows[0][3], all_rows[-1][2])
    for name, of_domain in au.KPI_STEPS:
        log.run("ANALYTICS", of_domain, name.upper(), "KPI", partial(write_snapshot, series[name], state, name), kpi=name)
    _write(new_batches.withColumn("_epoch", F.lit(epoch)), _path(state, "batches"))
    return len(new_rows)


def next_epoch(spark: SparkSession, state: str) -> int:
    """The epoch after the last finished one: new, or left unfinished by a failure."""
    return (prior_epochs(spark, state).agg(F.max("_epoch")).first()[0] or 0) + 1


def prior_epochs(spark: SparkSession, state: str) -> DataFrame:
    reg = committed_batches(spark, state)
    if reg is None:
        return spark.createDataFrame([], "_epoch int")
    return reg.select(F.col("_epoch").cast("int")).distinct()


KPI_COLUMNS = {"kpi_flagged_share": kpis.FLAGGED_COLUMNS,
               "kpi_station_availability": kpis.AVAILABILITY_COLUMNS,
               "kpi_rider_engagement": kpis.ENGAGEMENT_COLUMNS,
               "kpi_fleet_health": kpis.FLEET_COLUMNS,
               "kpi_revenue_by_channel_plan": kpis.REVENUE_COLUMNS}


def write_snapshot(rows: DataFrame, state: str, name: str) -> None:
    """Stores one KPI's snapshots; those of a date replace the earlier ones."""
    computed = F.lit(utc_now()).cast("timestamp_ntz")
    _write(rows.select(*KPI_COLUMNS[name]).withColumn("_computed_at", computed),
           _path(state, "kpi", name), "snapshot_date")


# Reference SQL (DuckDB) of purge_counts over the four raw feeds.
PURGE_CONSUMED_RAW_SQL = """
SELECT _load_id, 'stations' AS domain, count(*)::BIGINT AS rows_purged FROM station_feed GROUP BY 1
UNION ALL SELECT _load_id, 'bikes', count(*)::BIGINT FROM bike_feed GROUP BY 1
UNION ALL SELECT _load_id, 'users', count(*)::BIGINT FROM rider_feed GROUP BY 1
UNION ALL SELECT _load_id, 'rentals', count(*)::BIGINT FROM rental_feed GROUP BY 1
"""
