"""Restated fact, station availability and forecasts against plain Python, on small made-up rows."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from spokeflow.operators import bike_places, forecasts
from spokeflow.operators.restatement import restate
from spokeflow.plans import dashboard

DAY = dt.datetime(2024, 3, 1)


def at(seconds):
    return DAY + dt.timedelta(seconds=seconds)


def test_time_available_equals_a_walk_through_every_second(spark):
    draw = random.Random(4)
    rides = []
    for i in range(150):
        start = draw.randrange(-40_000, 200_000, 500)
        end = None if draw.random() < .1 else at(start + draw.choice((-500, 0, 700, 4_000, 30_000)))
        rides.append((f"R{i:03}", f"B{draw.randrange(6)}", at(start), end, draw.choice(("S1", "S1", "S2", "S9", None))))
    stations = [("S1", "North", 3), ("S2", None, 1), ("S3", "East", 5)]
    dates = [DAY.date(), (DAY + dt.timedelta(2)).date()]
    frame = spark.createDataFrame(rides, "rental_id string, bike_id string, start_time timestamp_ntz, "
                                         "end_time timestamp_ntz, end_station_id string")
    found = {(r["snapshot_date"], r["station_id"]): (r["pct_time_available"], r["avg_bikes_available"], r["avg_docks_free"])
             for r in bike_places.time_available(
                 frame, spark.createDataFrame(stations, "station_id string, city_zone string, capacity long"),
                 spark.createDataFrame([(d,) for d in dates], "snapshot_date date")).collect()}
    by_bike = defaultdict(list)
    for ride in rides:
        by_bike[ride[1]].append(ride)
    expected, step = defaultdict(lambda: [0, 0, 0]), 100  # all times are multiples of it
    for date in dates:
        for second in range(0, 86_400, step):
            now, count = dt.datetime.combine(date, dt.time()) + dt.timedelta(seconds=second), defaultdict(int)
            for own in by_bike.values():
                last = max((r for r in own if r[2] <= now), key=lambda r: (r[2], r[0]), default=None)
                if last and last[3] and last[3] <= now:
                    count[last[4]] += 1
            for name, _, capacity in stations:
                free = max(capacity - count[name], 0)
                for k, value in enumerate((100 * (count[name] >= 1 and free >= 1), count[name], free)):
                    expected[date, name][k] += value * step / 86_400
    assert found.keys() == expected.keys()
    for key, values in expected.items():
        assert found[key] == pytest.approx(values)


def test_restated_rides_get_the_version_valid_at_their_start(spark):
    draw = random.Random(6)
    versions = {name: [(sk, f"{name}{k}", at(100 * n), at(100 * n + 100) if n < k else None)
                       for sk, (k, n) in enumerate((k, n) for k in range(3) for n in range(k + 1))] for name in "usb"}
    dims = {domain: spark.createDataFrame(
        versions[name], f"{sk} long, {key} string, effective_from timestamp_ntz, effective_to timestamp_ntz")
        for domain, name, sk, key in (("users", "u", "user_sk", "user_id"), ("bikes", "b", "bike_sk", "bike_id"),
                                      ("stations", "s", "station_sk", "station_id"))}
    ids = lambda name: draw.choice((None, f"{name}0", f"{name}1", f"{name}2", f"{name}2", f"{name.upper()}1"))
    rides = [(f"R{i}", ids("u"), ids("b"), ids("s"), ids("s"), at(draw.randrange(-50, 400, 50)), None, 1.0, None)
             for i in range(80)]

    def bound(i, start):
        own = [v for v in versions.get(i[0], []) if v[1] == i] if i else []
        return next((v for v in own if v[2] <= start and (v[3] is None or start < v[3])), own[0] if own else None)

    loaded, expected = [], {}
    for n, (rental, user, bike, start, end, time, *_) in enumerate(rides):
        found = [bound(i, time) for i in (user, bike, start, end)]
        keys = [v and v[0] for v in found]
        change = ("added", "same", "changed")[n % 3]
        if change != "added":
            loaded.append((rental, *keys, None, 1.0 if change == "same" else None, None))
        expected[rental] = (*[v and v[2] for v in found], change)
    fact = spark.createDataFrame(loaded, "rental_id string, user_sk long, bike_sk long, start_station_sk long, "
                                         "end_station_sk long, end_time timestamp_ntz, price double, is_flagged boolean")
    frame = spark.createDataFrame(rides, "rental_id string, user_id string, bike_id string, start_station_id string, "
                                  "end_station_id string, start_time timestamp_ntz, end_time timestamp_ntz, price double, "
                                  "is_flagged boolean")
    columns = ("user_from", "bike_from", "start_station_from", "end_station_from", "change")
    rows = restate(frame, dims, fact).collect()
    assert len(rows) == len(rides)
    assert {r["rental_id"]: tuple(r[c] for c in columns) for r in rows} == expected


def test_station_forecast_beats_last_week_and_sees_no_later_ride(spark):
    draw, today = random.Random(9), dt.date(2024, 6, 30)
    counts = [(f"S{s}", today - dt.timedelta(d), draw.randint(0, 4 * s + 2)) for s in range(6) for d in range(1, 90)]
    table = lambda rows: spark.createDataFrame([r for r in rows if r[2]], "station_id string, ride_date date, departures long")
    found = {(r["station_id"], r["ride_date"]): r for r in forecasts.forecast_departures(table(counts), today).collect()}
    true = {(s, d): n for s, d, n in counts}
    last = today - dt.timedelta(7)
    judged = {k: r for k, r in found.items() if k[1] < today}
    assert len(found) == 6 * 14 and all(r["forecast"] >= 0 for r in found.values())
    assert all(r["departures"] == true[k] for k, r in judged.items())
    miss = sum(abs(r["forecast"] - r["departures"]) for r in judged.values())
    assert miss <= sum(abs(true[s, d - dt.timedelta(7)] - true[s, d]) for s, d in judged)
    changed = [(s, d, n if d < last else 50) for s, d, n in counts] + [("S9", today, 3)]
    again = forecasts.forecast_departures(table(changed), today).where(f"ride_date < '{today}'").collect()
    assert {(r["station_id"], r["ride_date"]): r["forecast"] for r in again} == {k: r["forecast"] for k, r in judged.items()}


def test_lapse_risk_beats_last_month_and_sees_no_later_ride(spark):
    draw, today = random.Random(2), dt.date(2024, 6, 30)
    rides = [(f"U{u}", today - dt.timedelta(draw.randint(1, 180)), DAY - dt.timedelta(300))
             for u in range(300) for _ in range(draw.choice((1, 2, 4, 30)))]
    table = lambda rows: spark.createDataFrame(rows, "user_id string, ride_date date, known_from timestamp_ntz")
    rows = forecasts.predict_lapses(table(rides), today).collect()
    last = today - dt.timedelta(30)
    days = defaultdict(list)
    for user, day, _ in rides:
        days[user].append(day)
    judged = {r["user_id"]: r for r in rows if r["from_date"] == last}
    assert judged.keys() == {u for u, own in days.items() if min(own) < last}
    assert {r["user_id"] for r in rows if r["lapsed"] is None} == days.keys()
    assert all(0 <= r["lapse_risk"] <= 1 for r in rows)
    assert all(r["lapsed"] == (not any(last <= d for d in days[u])) for u, r in judged.items())
    repeats = {u: not any(last - dt.timedelta(30) <= d < last for d in days[u]) for u in judged}
    assert (sum((r["lapse_risk"] - r["lapsed"]) ** 2 for r in judged.values())
            < sum(repeats[u] != r["lapsed"] for u, r in judged.items()))
    earlier = forecasts.predict_lapses(table([r for r in rides if r[1] < last]), today).where(f"from_date = '{last}'")
    assert {r["user_id"]: r["lapse_risk"] for r in earlier.collect()} == pytest.approx(
        {u: r["lapse_risk"] for u, r in judged.items()})


def test_an_interrupted_refresh_leaves_the_old_reports(spark, tmp_dir):
    report = lambda n: lambda spark, root: spark.range(n)

    def broken(spark, root):
        raise RuntimeError("no report")

    refresh = lambda reports: {r["report"]: r["rows"] for r in dashboard.refresh(spark, "", tmp_dir, reports).collect()}
    assert refresh({"a": report(2), "b": report(0)}) == {"a": 2, "b": 0}
    with pytest.raises(RuntimeError):
        refresh({"a": report(5), "b": broken})
    assert dashboard.read_report(spark, tmp_dir, "a").count() == 2
    assert refresh({"a": report(5), "b": report(1)}) == {"a": 5, "b": 1}
    assert dashboard.read_report(spark, tmp_dir, "a").count() == 5
    assert len(dashboard.REPORTS) == 30
