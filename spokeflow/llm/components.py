"""Connected components of a graph that is stored as edges."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import staged


class Forest(dict):
    """Union-find over the ids seen; the smallest id of a set is its root."""

    def root(self, x: int) -> int:
        while (up := self.setdefault(x, x)) != x:
            self[x] = x = self[up]
        return x

    def join(self, a: int, b: int) -> bool:
        a, b = self.root(a), self.root(b)
        self[max(a, b)] = min(a, b)
        return a != b


def stars(edges: DataFrame) -> DataFrame:
    """The same connections with fewer edges: each partition links its ids to one per set."""

    def run(batches):
        forest = Forest()
        for batch in batches:
            for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist()):
                forest.join(a, b)
        ids = [x for x in forest if forest[x] != x]
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()),
                                          pa.array([forest.root(x) for x in ids], pa.int64())], ["a", "b"])

    return edges.select("a", "b").mapInArrow(run, "a bigint, b bigint")


def components(edges: DataFrame) -> DataFrame:
    """(id, root) for every id in the edges (a, b); ids of one component share the root.

    Randomised contraction: every id moves to the neighbour with the smallest
    hash, itself included, and the edges follow; the number of ids falls by a
    constant factor a round.  Groupings combine before the shuffle, so an id
    with very many edges is no burden for one task.
    """
    edges, moves = staged(stars(edges), "edges"), []
    while not edges.isEmpty():
        salt = F.lit(len(moves))
        both = edges.unionByName(edges.selectExpr("b AS a", "a AS b"))
        near = F.struct(F.xxhash64(salt, "b").alias("h"), F.col("b").alias("id"))
        own = F.struct(F.xxhash64(salt, "a").alias("h"), F.col("a").alias("id"))
        move = staged(both.groupBy("a").agg(F.min(near).alias("near"))
                      .select(F.col("a").alias("id"), F.least("near", own).id.alias("root")), "moves")
        moves.append(move)
        to = lambda c: move.select(F.col("id").alias(c), F.col("root").alias(f"_{c}"))
        edges = staged(edges.join(to("a"), "a").join(to("b"), "b").where("_a <> _b")
                       .select(F.least("_a", "_b").alias("a"), F.greatest("_a", "_b").alias("b")).distinct(), "edges")
    if not moves:
        return edges.selectExpr("a AS id", "b AS root")
    found = moves.pop()
    while moves:
        last = found.selectExpr("id AS _at", "root AS _root")
        found = (moves.pop().join(last, F.col("root") == F.col("_at"), "left")
                 .select("id", F.coalesce("_root", "root").alias("root")))
    return staged(found, "components")
