"""Anomaly rules against plain Python, on small made-up rides and positions."""

import datetime as dt
import math
import random

from spokeflow.operators.anomalies import RULES, score_anomalies

DAY = dt.datetime(2024, 3, 1)
FACT = ("rental_id string, bike_sk long, bike_id string, start_time timestamp_ntz, end_time timestamp_ntz, duration_sec long, "
        "distance_km double, start_lat double, start_lon double, end_lat double, end_lon double, anomaly_score double, "
        "anomaly_rules_hit array<string>, kind string")
POSITIONS = "bike_id string, reported_at timestamp_ntz, latitude double, longitude double"


def km(a, b):
    la, lo, lb, lp = map(math.radians, (*a[1:], *b[1:]))
    half = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lp - lo) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(half))


def leap(a, b):
    return km(a, b) > 0.1 + 40 * (b[0] - a[0]).total_seconds() / 3600


def expected(ride, rides, positions):
    rental, sk, bike, start, end, seconds, distance, *ends = ride[:11]
    order = lambda r: (r[3], r[0])
    own = sorted((r for r in rides if r[2] == bike), key=order) if sk else [ride]
    following = next((r for r in own if order(r) > order(ride)), None)
    track = [(start, *ends[:2])]
    for at, lat, lon in sorted({p[1:] for p in positions if sk and p[0] == bike and None not in p}):
        latest = max((r for r in own if r[3] <= at), key=order, default=None)
        if latest is ride and (end is None or at <= end):
            track.append((at, lat, lon))
    track = [p for p in [*track, (end, *ends[2:])] if None not in p]
    near = [None, *track, None]
    track = [p for a, p, b in zip(near, track, near[2:]) if not (a and b and leap(a, p) and leap(p, b) and not leap(a, b))]
    legs = list(zip(track, track[1:]))
    hits = {"carried": any(leap(a, b) for a, b in legs),
            "overlaps_next_ride": bool(following and end and following[3] < end),
            "never_returned": bool(following and end is None),
            "times_disagree": bool(end and seconds is not None and abs((end - start).total_seconds() - seconds) > 60),
            "distance_too_short": bool(legs and distance is not None and distance < sum(km(a, b) for a, b in legs) / 2 - 0.5)}
    found = [name for name in RULES if hits[name]]
    return min(100, sum(RULES[name] for name in found)), found


def test_scores_equal_plain_python(spark):
    draw = random.Random(8)
    place = lambda: (round(45 + draw.random() / 50, 5), round(12 + draw.random() / 50, 5))
    rides, positions = [], []
    for i in range(300):
        bike, start = draw.randrange(12), DAY + dt.timedelta(minutes=20 * draw.randrange(600))
        length = draw.choice((600, 900, 1800))
        end = None if draw.random() < .1 else start + dt.timedelta(seconds=length)
        here, there = place(), place() if end and draw.random() < .9 else (None, None)
        rides.append((f"R{i:03}", bike or None, f"B{bike}", start, end, draw.choice((length, length, length + 90, None)),
                      draw.choice((0.2, 3.0, 3.0, None)), *here, *there, None, None, "clash"))
        for second in range(0, length + 300, 150) if bike < 6 else ():
            share, off = second / length, draw.choice((0, 0, 0, 0, 0, 0, 0, 0.05))
            lat = None if draw.random() < .05 else round(here[0] + share * ((there[0] or here[0]) - here[0]) + off, 5)
            positions.append((f"B{bike}", start + dt.timedelta(seconds=second), lat, here[1]))
    # A bike has one position a second; some are delivered twice.
    positions = list({p[:2]: p for p in positions}.values())
    found = score_anomalies(spark.createDataFrame(rides, FACT), spark.createDataFrame(positions + positions[:40], POSITIONS))
    rows = {r["rental_id"]: (r["anomaly_score"], r["anomaly_rules_hit"]) for r in found.collect()}
    assert rows == {r[0]: expected(r, rides, positions) for r in rides}
    assert {name for _, names in rows.values() for name in names} == set(RULES)


def test_a_stray_position_is_no_vehicle(spark):
    at = lambda minutes: DAY + dt.timedelta(minutes=minutes)
    ride = lambda name, sk: (name, sk, f"B{sk}", at(0), at(12), 720, 2.0, 45.0, 12.0, 45.01, 12.0, None, None, "")
    track = lambda bike, *lats: [(bike, at(3 * k + 1), lat, 12.0) for k, lat in enumerate(lats)]
    positions = track("B1", 45.001, 45.09, 45.005, 45.009) + track("B2", 45.001, 45.09, 45.092, 45.094)
    fact = spark.createDataFrame([ride("stray", 1), ride("vehicle", 2), ride("untracked", 3)], FACT)
    table = spark.createDataFrame(positions, POSITIONS)
    rows = {r["rental_id"]: r["anomaly_rules_hit"] for r in score_anomalies(fact, table).collect()}
    assert rows == {"stray": [], "vehicle": ["carried", "distance_too_short"], "untracked": []}
    assert score_anomalies(fact.where("false"), table).count() == 0
    assert score_anomalies(fact, table.where("false")).count() == 3
