"""The set-based warehouse equals a literal batch-by-batch replay.

The replay below walks the batches one at a time in plain Python, exactly as
the rules are stated: compare each passing row with the key's current
version, close and open versions, append new rentals bound to the versions
current at that moment, then compute the day's KPIs.  Cleaning, casting and
quality rules are shared (they are tested separately); everything that
depends on batch order is recomputed here independently.
"""

import datetime as dt
import os
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from spokeflow.plans.warehouse import build_warehouse, kpi_series
from spokeflow.sources.tables import read_feeds
from spokeflow.specs import ALL_DOMAINS, BIKES, DIMENSION_DOMAINS, STATIONS, USERS


def pct(a, b):
    if a is None or not b:
        return None
    q = (Decimal(a) * 100 / Decimal(b)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return float(q)


def money_round(values):
    vals = [Decimal(repr(v)) for v in values if v is not None]
    if not vals:
        return None
    return float(sum(vals).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def tracked_values(spec, row):
    out = []
    for c in spec.tracked:
        v = row[c]
        if c == "odometer_km" and v is not None:
            v = Decimal(repr(v)).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
        out.append(v)
    return tuple(out)


def replay(wh):
    kept = {s.name: [r.asDict() for r in wh.kept[s.name].drop("_order").collect()]
            for s in ALL_DOMAINS}
    by_batch = {name: {} for name in kept}
    for name, rows in kept.items():
        for r in rows:
            by_batch[name].setdefault(r["_seq"], []).append(r)
    versions = {s.name: [] for s in DIMENSION_DOMAINS}
    current = {s.name: {} for s in DIMENSION_DOMAINS}
    fact = {}
    snaps = {}
    for load_id, as_of, seq, day in wh.batch_rows:
        for spec in DIMENSION_DOMAINS:
            for r in by_batch[spec.name].get(seq, []):
                if not r["dq_passed"]:
                    continue
                key = r[spec.key]
                tv = tracked_values(spec, r)
                cur = current[spec.name].get(key)
                if cur is not None and cur["tv"] == tv:
                    continue
                if cur is not None:
                    cur["effective_to"] = as_of
                v = dict(r, tv=tv, effective_from=as_of, effective_to=None)
                versions[spec.name].append(v)
                current[spec.name][key] = v
        for r in by_batch["rentals"].get(seq, []):
            if not r["dq_passed"] or r["rental_id"] in fact:
                continue
            def vid(spec, value):
                v = current[spec.name].get(value)
                return None if v is None else (v[spec.key], v["effective_from"])
            fact[r["rental_id"]] = dict(
                r, user=vid(USERS, r["user_id"]), bike=vid(BIKES, r["bike_id"]),
                start=vid(STATIONS, r["start_station_id"]), end=vid(STATIONS, r["end_station_id"]))
        snaps[day] = snapshot(day, fact, current)
    return versions, fact, snaps


def snapshot(day, fact, current):
    rows = list(fact.values())
    total = len(rows)
    flagged = sum(1 for r in rows if r["is_flagged"] is True) if total else None
    cutoff = dt.datetime.combine(day - dt.timedelta(days=30), dt.time())
    users = current["users"]
    active_ids = {r["user"] for r in rows if r["start_time"] >= cutoff and r["user"]}
    registered = len(users)
    active = sum(1 for k, v in users.items() if (k, v["effective_from"]) in active_ids)
    bikes = list(current["bikes"].values())
    def healthy(b):
        return (b["status"] is not None and b["status"] != "maintenance"
                and (b["bike_type"] == "classic" or (b["battery_level"] or -1) >= 25)
                and b["odometer_km"] is not None and b["odometer_km"] < 50000)
    nb = len(bikes)
    fleet = (nb, sum(map(healthy, bikes)) if nb else None,
             sum(1 for b in bikes if b["bike_type"] == "ebike" and b["battery_level"] < 25) if nb else None,
             sum(1 for b in bikes if b["odometer_km"] >= 50000) if nb else None)
    avail = {}
    for k, v in current["stations"].items():
        n = sum(1 for r in rows if r["start"] == (k, v["effective_from"])
                and r["start_time"].date() == day)
        avail[k] = (pct(v["capacity"] - n, v["capacity"]), float(v["capacity"] - n), float(n))
    groups = {}
    for r in rows:
        groups.setdefault((r["channel"] or "unknown", r["plan_type"] or "unknown"), []).append(r["price"])
    revenue = {}
    for g, prices in groups.items():
        vals = [Decimal(repr(p)) for p in prices if p is not None]
        avg = None if not vals else float((sum(vals) / len(prices)).quantize(
            Decimal("0.01"), rounding=ROUND_HALF_UP))
        revenue[g] = (len(prices), money_round(prices), avg)
    return {"k1": (total, flagged, pct(flagged, total)),
            "k3": (registered, active, pct(active, registered)),
            "k4": (fleet[0], fleet[1], pct(fleet[1], fleet[0]), fleet[2], fleet[3]),
            "k2": avail, "k5": revenue}


@pytest.fixture(scope="module")
def built(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    wh = build_warehouse(spark, read_feeds(spark, root, ALL_DOMAINS))
    return wh, replay(wh)


def test_dimensions_match_replay(built):
    wh, (versions, _, _) = built
    for spec in DIMENSION_DOMAINS:
        got = {(r[spec.key], r["effective_from"]): (r["effective_to"], r["is_current"])
               for r in wh.dims[spec.name].collect()}
        want = {(v[spec.key], v["effective_from"]): (v["effective_to"], v["effective_to"] is None)
                for v in versions[spec.name]}
        assert got == want, spec.name
        sks = [r[spec.sk] for r in wh.dims[spec.name].orderBy("_seq", spec.key).collect()]
        assert sks == sorted(sks) and len(set(sks)) == len(sks)


def test_fact_matches_replay(built):
    wh, (_, fact, _) = built
    ident = {}
    for spec, name in ((USERS, "users"), (BIKES, "bikes"), (STATIONS, "stations")):
        ident[name] = {r[spec.sk]: (r[spec.key], r["effective_from"])
                       for r in wh.dims[name].collect()}
    rows = wh.fact.collect()
    assert len(rows) == len(fact)
    assert len({r["rental_sk"] for r in rows}) == len(rows)
    for r in rows:
        want = fact[r["rental_id"]]
        assert ident["users"].get(r["user_sk"]) == want["user"]
        assert ident["bikes"].get(r["bike_sk"]) == want["bike"]
        assert ident["stations"].get(r["start_station_sk"]) == want["start"]
        assert ident["stations"].get(r["end_station_sk"]) == want["end"]
        assert r["price"] == want["price"] and r["start_time"] == want["start_time"]


def test_kpi_series_match_replay(built):
    wh, (_, _, snaps) = built
    s = kpi_series(wh)
    k1 = {r["snapshot_date"]: (r["total_rentals"], r["flagged_rentals"], r["anomaly_probability"])
          for r in s["kpi_flagged_share"].collect()}
    k3 = {r["snapshot_date"]: (r["total_registered"], r["active_last_30d"], r["engagement_ratio"])
          for r in s["kpi_rider_engagement"].collect()}
    k4 = {r["snapshot_date"]: (r["total_bikes"], r["healthy_bikes"], r["health_index"],
                               r["ebikes_low_battery"], r["bikes_overdue_service"])
          for r in s["kpi_fleet_health"].collect()}
    assert set(k1) == set(snaps)
    for day, snap in snaps.items():
        assert k1[day] == snap["k1"], day
        assert k3[day] == snap["k3"], day
        assert k4[day] == snap["k4"], day
    k2 = {}
    for r in s["kpi_station_availability"].collect():
        k2.setdefault(r["snapshot_date"], {})[r["station_id"]] = (
            r["pct_time_available"], r["avg_bikes_available"], r["avg_docks_free"])
    k5 = {}
    for r in s["kpi_revenue_by_channel_plan"].collect():
        k5.setdefault(r["snapshot_date"], {})[(r["channel"], r["plan_type"])] = (
            r["total_rentals"], r["total_revenue"], r["avg_rental_rev"])
    for day, snap in snaps.items():
        assert k2.get(day, {}) == snap["k2"], day
        assert k5.get(day, {}) == snap["k5"], day


def test_validated_one_row_per_key(built):
    wh, _ = built
    for spec in ALL_DOMAINS:
        table = wh.validated(spec.name)
        assert table.count() == table.select(spec.key).distinct().count()
        nulls = table.where(F.col(spec.key).isNull()).count()
        assert nulls <= 1
