"""Finds stretches of text that repeat themselves at once: ``a b c a b c a b c a b c``.

A run is a stretch of words in which words one period apart are equal; it is
as long as it can be, at least ``MIN_TIMES`` periods and ``MIN_LENGTH`` words.
The dictionary of basic factors finds them: every stretch of 1, 2, 4, ... words has a name
that equal stretches share, made from the names of its two halves.  Where the next
occurrence of a stretch lies within its own length, and so do those of its neighbours at the
same distance, the occurrences form an arithmetic progression and the distance is
a period.  Each period belongs to one length only, so every run is found once.
Stretches that occur once in a text cannot be part of a longer repeat and get no
further names, so the work hardly exceeds one sort of each text's words.

Defined results: null text and text without words have no runs and no text; rows that
repeat are treated alike; null ids are kept; other columns are ignored; an empty
table gives an empty result.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .common import text_bytes

MIN_LENGTH = 6
MIN_TIMES = 4


def word_names(words: list[bytes]) -> np.ndarray:
    """An integer for each word; equal words have the same one."""
    names: dict[bytes, int] = {}
    return np.fromiter((names.setdefault(w, len(names)) for w in words), np.int64, len(words))


def find_runs(names: np.ndarray) -> np.ndarray:
    """(start, length, period) of every run, by start and period."""
    n, size = len(names), 1
    at, found = np.arange(n), [np.zeros((0, 3), np.int64)]
    while len(at) and MIN_TIMES * (size // 2 + 1) <= n:
        order = np.argsort(names, kind="stable")
        place, named = at[order], names[order]
        again = named[1:] == named[:-1]
        gap = place[1:] - place[:-1]
        # Shorter distances were periods of shorter stretches.
        near = again & (gap <= size) & (2 * gap > size)
        if near.any():
            period = np.zeros(n + 1, np.int64)
            period[place[:-1][near]] = gap[near]
            edge = np.flatnonzero(np.diff(period, prepend=0))
            start, count = edge[:-1], np.diff(edge)
            p = period[start]
            length = count + size - 1 + p
            good = (p > 0) & (length >= np.maximum(MIN_LENGTH, MIN_TIMES * p))
            found.append(np.stack((start, length, p), axis=1)[good])
        # Names of stretches twice as long, where both halves occur more than once.
        twice = np.append(again, False) | np.append(False, again)
        name_at = np.full(n + size, -1)
        name_at[place[twice]] = named[twice]
        at = np.flatnonzero((name_at[:n] >= 0) & (name_at[size:] >= 0))
        names = np.unique(name_at[at] * (n + 1) + name_at[at + size], return_inverse=True)[1]
        size *= 2
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapsed(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words without those that any run repeats: of each run its first period stays."""
    start, length, period = runs.T
    edge = np.zeros(len(words) + 1, np.int64)
    np.add.at(edge, start + period, 1)
    np.add.at(edge, start + length, -1)
    return list(compress(words, (np.cumsum(edge)[:-1] == 0).tolist()))


def repeated_runs(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, runs, collapsed.

    ``runs`` lists (start, length, period) in words, by start and period; ``collapsed`` is the
    text (UTF-8 bytes) with the first period of each run alone, words joined by one space.
    """
    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType)] + T._parse_datatype_string(
        "runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed binary").fields)

    def run(batches):
        for batch in batches:
            found, texts = [], []
            for text in batch.column("text"):
                words = text.as_py().split()
                own = find_runs(word_names(words))
                found.append(own)
                texts.append(b" ".join(collapsed(words, own) if len(own) else words))
            all_runs = np.concatenate([*found, np.zeros((0, 3), np.int64)])
            ends = np.cumsum([0, *map(len, found)])
            rows = pa.StructArray.from_arrays([pa.array(c) for c in all_runs.T.copy()], ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rows),
                 pa.array(texts, pa.binary())], schema.names)

    return docs.select("doc_id", text_bytes()).mapInArrow(run, schema)


def run_digests(docs: DataFrame) -> DataFrame:
    """One row per document: the number of its runs, the longest, and digests of all and of the collapsed text.

    Of equally long runs the one with the smallest start, then period, is the longest.
    ``exponent_milli`` tells how often it repeats, in thousandths.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    lines = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return repeated_runs(docs).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), (-F.col("longest.start")).alias("start"),
        "longest.length", (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
