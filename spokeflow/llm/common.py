"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import STORED_AS, scratch_path

# Words are maximal runs of anything but ASCII white space.
SPACES = "\\x20\\x09-\\x0D"
WORD_PATTERN = f"[^{SPACES}]+"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` once to the shared checkpoint folder and reads it back.

    Cuts the lineage and survives lost executors.  The folder is new for each
    call; the cluster's retention of ``spark.checkpoint.dir`` clears it.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.options(**STORED_AS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_bytes(column: str = "text"):
    """The text as UTF-8 bytes, null as empty: what Python tasks split fastest."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary").alias("text")


def map_text(df: DataFrame, schema: str, start: Callable[[], Callable[[bytes], tuple]]) -> DataFrame:
    """Replaces the ``text`` column by columns computed from each text.

    ``df`` has a binary ``text`` and any key columns, which pass through
    unchanged.  ``start()`` runs once per task and returns the function of one
    text that gives the values of ``schema``.
    """
    keys = [f for f in df.schema.fields if f.name != "text"]
    made = df.sparkSession.createDataFrame([], schema).schema
    out = type(made)(keys + made.fields)
    names = made.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        types = to_arrow_schema(made)
        work = start()
        for batch in batches:
            rows = [work(text.as_py()) for text in batch.column("text")]
            columns = list(zip(*rows)) if rows else [[] for _ in names]
            arrays = [batch.column(f.name) for f in keys]
            arrays += [pa.array(c, types.field(n).type) for n, c in zip(names, columns)]
            yield pa.RecordBatch.from_arrays(arrays, [f.name for f in keys] + names)

    return df.mapInArrow(run, out)


class WordHasher:
    """64-bit hashes of the words of a text, computed for the whole text at once.

    Each byte stands for a random number; a word's hash is their polynomial,
    taken from running sums over the text.
    """

    BASE = 0x9E3779B97F4A7C15 | 5

    def __init__(self):
        self.value = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
        self.space = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))
        self.grow(1 << 16)

    def grow(self, size: int) -> None:
        powers = lambda base: np.multiply.accumulate(np.full(size, base, np.uint64))
        self.up, self.down = powers(self.BASE), powers(pow(self.BASE, -1, 1 << 64))

    def __call__(self, text: bytes) -> np.ndarray:
        if len(text) > len(self.up):
            self.grow(2 * len(text))
        data = np.frombuffer(text, np.uint8)
        edge = np.flatnonzero(np.diff(self.space[data], prepend=True, append=True))
        begin, end = edge[::2], edge[1::2]
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.value[data] * self.up[:len(data)], out=total[1:])
        h = (total[end] - total[begin]) * self.down[begin]
        return h ^ (h >> np.uint64(29))
