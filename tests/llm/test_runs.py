"""Runs of repeating words against brute force, on made-up texts."""

import random

import numpy as np

from spokeflow.llm.runs import find_runs, repeated_runs, run_digests


def brute_force(words):
    n, found = len(words), set()
    for q in range(1, n // 4 + 1):
        start = 0
        while start + q < n:
            end = start
            while end + q < n and words[end] == words[end + q]:
                end += 1
            length = end - start + q
            smaller = any(words[start:start + length - r] == words[start + r:start + length] for r in range(1, q))
            if length >= max(6, 4 * q) and not smaller:
                found.add((start, length, q))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_brute_force():
    draw = random.Random(3)
    for _ in range(3000):
        n, kinds = draw.randint(0, 60), draw.choice((1, 2, 3, 5))
        words = [draw.randrange(kinds) for _ in range(n)]
        if n > 8 and draw.random() < .5:
            a = draw.randrange(n)
            p = 1 + (n - a) // draw.randint(3, 10)
            words = words[:a] + [words[a + (k - a) % p] for k in range(a, n)]
        assert [tuple(r) for r in find_runs(np.array(words, np.int64)).tolist()] == brute_force(words)


def test_texts_with_odd_rows(spark):
    rows = [(1, "x " + "a b " * 5 + "y", 3), (2, None, 3), (3, " \n", 3), (4, "go " * 40_000, 3), (4, "one", 3),
            (None, "go go go go go go", 3), (5, "go go go go go stop", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    found = {(r["doc_id"], bytes(r["collapsed"])): [tuple(x) for x in r["runs"]] for r in repeated_runs(docs).collect()}
    assert found == {(1, b"x a b y"): [(1, 10, 2)], (2, b""): [], (3, b""): [], (4, b"go"): [(0, 40_000, 1)],
                     (4, b"one"): [], (None, b"go"): [(0, 6, 1)], (5, b"go go go go go stop"): []}
    digests = {r["n_runs"]: r for r in run_digests(docs.where("doc_id in (1, 2)")).collect()}
    assert digests[0]["start"] is None and digests[0]["runs_sha256"] == digests[0]["collapsed_sha256"]
    assert [digests[1][c] for c in ("start", "length", "period", "exponent_milli")] == [1, 10, 2, 5000]
    assert run_digests(docs.limit(0)).count() == 0


def test_longest_run_prefers_the_earliest(spark):
    text = "a " * 6 + "b " * 6 + "c " * 6
    row = run_digests(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row["n_runs"], row["start"], row["length"], row["period"]) == (3, 0, 6, 1)
