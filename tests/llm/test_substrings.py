"""Removal of repeated byte strings against brute force, on made-up texts."""

import hashlib
import random

import numpy as np
import pytest

from spokeflow.llm import substrings


def made_texts():
    draw = random.Random(8)
    prose = lambda n: " ".join("".join(draw.choices("aeinrst", k=draw.randint(1, 7))) for _ in range(n))
    long, passage = prose(300), prose(25)
    near = [long[:k] + "#" + long[k + 3:] for k in range(20, 900, 97)]
    around = [prose(6) + passage + prose(5) for _ in range(20)]
    edges = [passage[k:k + n] + prose(2) for k in (0, 7) for n in (49, 50, 51)]
    return ([None, "", "short", long, long, "x" * 400, "x" * 70, "y" * 49, "ab" * 60, "é漢" * 40, prose(9) + "é漢" * 11]
            + near + around + edges + [prose(40) for _ in range(10)])


def brute_force(rows, length=50):
    """Per row: bytes, removed bytes, spans and the kept text."""
    first = {}
    for i, text in rows:
        for k in range(len(text) - length + 1 if i is not None else 0):
            first[text[k:k + length]] = min(i, first.get(text[k:k + length], i))
    found = []
    for i, text in rows:
        gone = bytearray(len(text))
        for k in range(len(text) - length + 1 if i is not None else 0):
            if first[text[k:k + length]] < i:
                gone[k:k + length] = b"\1" * length
        kept = bytes(b for b, g in zip(text, gone) if not g)
        spans = sum(g and not h for g, h in zip(gone, b"\0" + gone))
        found.append((i, len(text), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return found


def result(docs):
    columns = ("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
    return sorted((tuple(r[c] for c in columns) for r in substrings.remove_repeated_substrings(docs).collect()), key=str)


@pytest.mark.parametrize("common", [substrings.COMMON, 3])
def test_documents_equal_brute_force(spark, monkeypatch, common):
    """Also with a low limit, from which strings are dealt one by one."""
    monkeypatch.setattr(substrings, "COMMON", common)
    rows = list(enumerate(made_texts()))
    rows += [(None, rows[3][1]), (None, None), (12, rows[12][1]), (12, rows[3][1])]
    docs = spark.createDataFrame([(i, t, 0, 0) for i, t in rows], "doc_id long, text string, start int, string int")
    assert result(docs.repartition(4)) == sorted(brute_force([(i, (t or "").encode()) for i, t in rows]), key=str)


def test_long_texts_are_whole_and_empty_tables_work(spark, monkeypatch):
    monkeypatch.setattr(substrings, "PART_BYTES", 100)
    rows = [(i, (t or "").encode()) for i, t in enumerate(made_texts())]
    docs = spark.createDataFrame([(i, t.decode()) for i, t in rows], "doc_id long, text string")
    assert result(docs) == sorted(brute_force(rows), key=str)
    assert result(docs.limit(0)) == []


def test_buckets_are_those_of_sorted_suffixes():
    draw = np.random.default_rng(2)
    for length in (3, 5, 12, 50):
        for letters in (1, 2, 4):
            text = draw.integers(97, 97 + letters, 300).astype(np.uint8)
            starts, whole = np.arange(300 - length + 1), text.tobytes()
            pointer = substrings.bucket_pointers(text, starts, length).tolist()
            strings = [whole[i:i + length] for i in starts]
            assert sorted(range(len(starts)), key=lambda i: (strings[i], i)) == sorted(
                range(len(starts)), key=lambda i: (pointer[i], i))
            assert len(set(strings)) == len(set(pointer))
            some = np.flatnonzero(draw.random(len(starts)) < .2)
            pointer = substrings.bucket_pointers(text, some, length).tolist()
            assert len(set(pointer)) == len(set(zip(pointer, (strings[i] for i in some)))) == len(
                {strings[i] for i in some})
