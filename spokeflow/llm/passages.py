"""Removes passages that an earlier document already has.

A window of 50 consecutive words is dropped where a document with a smaller id
has the same window.  Windows are compared by 64-bit hashes of their words.
Most windows are unique, so few of them need to be compared: in every window the
smallest hash of its 25-word runs is its anchor, and equal windows have equal
anchors.  Anchors that two documents share are kept in a bit map of fixed size,
and only windows around those are grouped to find the first document that has
them.  All groupings combine before the shuffle, so a passage that a third of
all documents share is no burden for one task.

Defined results: null text has no words; rows that repeat, or share a doc_id,
never remove from each other; a null id neither removes nor loses words; other
columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import WordHasher, map_text, staged, text_bytes

WINDOW = 50
MAP_BITS = 1 << 27
MAP_CHUNK = 1 << 17
BASE = np.uint64(0xC2B2AE3D27D4EB4F)


class RunHasher:
    """Hashes of all runs of ``length`` consecutive words of a text."""

    def __init__(self):
        self.words = WordHasher()
        self.powers = np.ones(0, np.uint64)

    def __call__(self, h: np.ndarray, length: int) -> np.ndarray:
        if len(h) < length:
            return h[:0]
        if len(self.powers) < len(h) + 1:
            size = 2 * len(h) + 2
            raised = lambda base: np.multiply.accumulate(np.append(np.uint64(1), np.full(size, base, np.uint64)))
            self.powers, self.inverse = raised(BASE), raised(np.uint64(pow(int(BASE), -1, 1 << 64)))
        total = np.append(np.uint64(0), np.cumsum(h * self.powers[:len(h)], dtype=np.uint64))
        runs = (total[length:] - total[:-length]) * self.inverse[:len(h) - length + 1]
        runs ^= runs >> np.uint64(31)
        return runs * BASE

    def anchors(self, h: np.ndarray, window: int) -> np.ndarray:
        """For each window, the smallest hash of its half-length runs."""
        runs = self(h, window // 2)
        width = window - window // 2 + 1
        if len(runs) < width:
            return runs[:0]
        step = 1
        while 2 * step <= width:  # minima of 1, 2, 4, ... runs in a row
            runs = np.minimum(runs[:-step], runs[step:])
            step *= 2
        rest = width - step
        return np.minimum(runs[:len(runs) - rest], runs[rest:])


def long_array(h: np.ndarray) -> np.ndarray:
    return np.unique(h).view(np.int64)


def shared_anchor_map(docs: DataFrame, window: int) -> np.ndarray:
    """Bits set for the anchors that two or more documents have."""

    def start():
        hasher = RunHasher()
        return lambda text: (long_array(hasher.anchors(hasher.words(text), window)),)

    shared = (map_text(docs, "anchors array<bigint>", start)
              .select("doc_id", F.explode("anchors").alias("anchor")).groupBy("anchor")
              .agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high"))
    bit = F.pmod("anchor", F.lit(MAP_BITS))

    def draw(batches):
        bits = np.zeros(MAP_BITS // 8, np.uint8)
        for batch in batches:
            at = batch.column("bit").to_numpy()
            np.bitwise_or.at(bits, at >> 3, (1 << (at & 7)).astype(np.uint8))
        chunks = [(i, c.tobytes()) for i, c in enumerate(bits.reshape(-1, MAP_CHUNK)) if c.any()]
        yield pa.RecordBatch.from_arrays([pa.array([i for i, _ in chunks], pa.int32()),
                                          pa.array([c for _, c in chunks], pa.binary())], ["chunk", "bits"])

    # Bits are dealt by chunk, so each chunk comes from few tasks and is at most the map's size in all.
    rows = (shared.select(bit.alias("bit")).repartition(F.floor(F.col("bit") / (8 * MAP_CHUNK)))
            .mapInArrow(draw, "chunk int, bits binary").collect())
    out = np.zeros(MAP_BITS // 8, np.uint8).reshape(-1, MAP_CHUNK)
    for r in rows:
        out[r["chunk"]] |= np.frombuffer(r["bits"], np.uint8)
    return out.reshape(-1)


def repeated_windows(docs: DataFrame, window: int) -> DataFrame:
    """(doc_id, windows): hashes of its windows that a smaller doc_id has too."""
    bits = shared_anchor_map(docs, window)

    def start():
        hasher = RunHasher()

        def work(text: bytes) -> tuple:
            h = hasher.words(text)
            at = (hasher.anchors(h, window).view(np.int64) % MAP_BITS)
            near = bits[at >> 3] >> (at & 7).astype(np.uint8) & 1
            return (long_array(hasher(h, window)[near.astype(bool)]) if near.any() else [],)

        return work

    found = staged(map_text(docs, "windows array<bigint>", start).where("size(windows) > 0"), "windows")
    found = found.select("doc_id", F.explode("windows").alias("window"))
    first = (found.groupBy("window").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
             .where("low < high").select("window", "low"))
    return (found.join(first, "window").where("low < doc_id")
            .groupBy("doc_id").agg(F.collect_list("window").alias("windows")))


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed, kept_sha256, kept_text (UTF-8 bytes)."""
    texts = docs.select("doc_id", text_bytes())
    repeats = repeated_windows(texts, window).withColumnRenamed("doc_id", "_doc_id")
    # Repeats grow with the corpus: a merge join at every size.
    joined = texts.join(repeats.hint("merge"), F.col("doc_id") == F.col("_doc_id"), "left").drop("_doc_id")

    def run(batches):
        hasher = RunHasher()
        for batch in batches:
            rows = []
            for text, windows in zip(batch.column("text"), batch.column("windows")):
                words = text.as_py().split()
                keep = np.ones(len(words), bool)
                if windows.is_valid:
                    own = hasher(hasher.words(text.as_py()), window).view(np.int64)
                    hit = np.isin(own, windows.values.to_numpy())
                    edge = np.zeros(len(words) + 1, np.int64)
                    edge[:len(hit)] += hit
                    edge[window:window + len(hit)] -= hit
                    keep = np.cumsum(edge)[:-1] == 0
                    kept = b" ".join(w for w, k in zip(words, keep.tolist()) if k)
                else:
                    kept = b" ".join(words)
                rows.append((len(words), int((~keep).sum()), hashlib.sha256(kept).hexdigest(), kept))
            columns = list(zip(*rows)) if rows else [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id")] + [pa.array(c, t) for c, t in
                                            zip(columns, (pa.int64(), pa.int64(), pa.string(), pa.binary()))],
                ["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return joined.mapInArrow(run, f"doc_id {kind}, n_words bigint, n_removed bigint, kept_sha256 string, "
                                  "kept_text binary")
