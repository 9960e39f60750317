"""Mixes sources to target weights by balanced sampling.

Each source gets a target share of all words, and each of its documents the
expected number of copies target / size.  Whole copies are certain.  The cube
method decides about the fraction: inclusion probabilities move along
directions that change neither the sum of the expected words nor the expected
number of documents, until they are 0 or 1.  That runs in blocks of bounded
size in parallel; each block leaves two open documents at most, which meet in
the next level's blocks, until one block per source lands the last two.

Defined results: null text has size 0; a null source comes last and is a source
of its own; documents without words are taken with the same probability as
others and add nothing; repeated rows are decided one by one; an empty table
gives an empty result.
"""

from __future__ import annotations

import random
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import WORD_PATTERN, staged

WEIGHTS = (5.0, 2.0, 1.0)
MOST_COPIES = 3.0
BLOCK_ROWS = 20_000
SEED = 17
EPSILON = 1e-9
# Units that the last step decides about at once, and what a missing document
# counts there in mean document sizes.
LANDING_UNITS = 12
COUNT_WEIGHT = 0.02


def source_targets(sizes: dict[str | None, int], weights=WEIGHTS,
                   most: float = MOST_COPIES) -> dict[str | None, float]:
    """Words wanted from each source: all words shared out by weight, at most
    ``most`` times a source's own; what is above goes to the others by weight.

    Sources take the weights in turn, by code point, null last.
    """
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, target, open_ = float(sum(sizes.values())), dict.fromkeys(names, 0.0), set(names)
    while open_:
        unit = left / sum(weight[s] for s in sorted(open_, key=names.index))
        full = {s for s in open_ if weight[s] * unit > most * sizes[s]}
        if not full:
            target.update({s: weight[s] * unit for s in open_})
            break
        for s in full:
            target[s] = most * sizes[s]
            left -= target[s]
        open_ -= full
    return target


def cube_flight(chance: np.ndarray, size: np.ndarray, seed: str, land: bool) -> np.ndarray:
    """Moves inclusion probabilities to 0 or 1, keeping both sums.

    Three open units always leave one direction in which the expected words and
    the expected number of documents stay as they are.  The step along it is
    drawn so that every probability keeps its expectation, and closes at least
    one unit.  Units come largest first, so small ones tend to stay open.
    ``land`` holds back a few units of all sizes and closes them together with
    the last two, as near to both sums as can be.
    """
    draw = random.Random(seed).random
    p, s, open_ = chance.tolist(), size.tolist(), []
    closed = lambda i: p[i] <= EPSILON or p[i] >= 1 - EPSILON
    free = [i for i in range(len(p)) if not closed(i)]
    held = free[::-(-len(free) // LANDING_UNITS) or 1] if land else []
    for i in sorted(set(free).difference(held)):
        open_.append(i)
        while len(open_) == 3 or len(open_) == 2 and s[open_[0]] == s[open_[1]]:
            a, b, *c = open_
            way = [s[b] - s[c[0]], s[c[0]] - s[a], s[a] - s[b]] if c else [1, -1]
            if not any(way):
                way = [1, -1, 0]
            up = min(((1 - p[i]) / w if w > 0 else -p[i] / w) for i, w in zip(open_, way) if w)
            down = min((p[i] / w if w > 0 else (p[i] - 1) / w) for i, w in zip(open_, way) if w)
            step = up if draw() * (up + down) < down else -down
            for i, w in zip(open_, way):
                p[i] += step * w
            open_ = [i for i in open_ if not closed(i)]
    p = np.array(p)
    if land and (last := open_ + held):
        ways = np.arange(1 << len(last))[:, None] >> np.arange(len(last)) & 1
        words, units = ways @ size[last] - p[last] @ size[last], ways.sum(1) - p[last].sum()
        p[last] = ways[np.argmin(np.abs(words) + np.abs(units) * COUNT_WEIGHT * size.mean())]
    return np.where((p <= EPSILON) | (p >= 1 - EPSILON), np.round(p), p)


def mix(docs: DataFrame, keys: tuple[str, ...] = ("doc_id",), weights=WEIGHTS,
        most: float = MOST_COPIES) -> DataFrame:
    """The ``keys`` of every document with source, size, source_size, target and
    copies: how often the mix takes it."""
    counted = staged(docs.select(
        *keys, "source", F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN))
        .cast("bigint").alias("size")), "sizes")
    # One row per source.
    totals = counted.groupBy("source").agg(F.sum("size").alias("size"),
                                           F.count(F.lit(1)).alias("n")).collect()
    sizes = {r["source"]: r["size"] for r in totals}
    target = source_targets(sizes, weights, most)
    blocks = {r["source"]: -(-r["n"] // BLOCK_ROWS) for r in totals}
    rates = docs.sparkSession.createDataFrame(
        [(s, sizes[s], target[s], min(most, target[s] / sizes[s]) if sizes[s] else 0.0) for s in sizes],
        "_source string, source_size bigint, target double, _rate double")
    units = (counted.join(F.broadcast(rates), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
             .withColumn("copies", F.floor("_rate").cast("int"))
             .withColumn("_chance", F.col("_rate") - F.col("copies")).drop("_rate")
             .withColumn("_deal", F.xxhash64(F.lit(SEED), *keys, "size")))
    done, level = [], 0
    while True:
        number = docs.sparkSession.createDataFrame(list(blocks.items()), "_source string, _blocks int")
        last = [s for s, n in blocks.items() if n == 1]
        dealt = (units.join(F.broadcast(number), F.col("source").eqNullSafe(F.col("_source")))
                 .withColumn("_block", F.pmod("_deal", "_blocks")).drop("_source"))
        decided = staged(dealt.groupBy("source", "_block").applyInArrow(fly(level), dealt.schema)
                         .drop("_blocks", "_block"), "mix")
        is_open = (F.col("_chance") > 0) & (F.col("_chance") < 1)
        done.append(decided.where(~is_open))
        if len(last) == len(blocks):
            break
        units = decided.where(is_open).withColumn("_deal", F.xxhash64("_deal"))
        # Each block leaves two open documents at most.
        blocks = {s: -(-2 * n // BLOCK_ROWS) for s, n in blocks.items() if n > 1}
        level += 1
    return (reduce(DataFrame.unionByName, done)
            .withColumn("copies", F.col("copies") + F.col("_chance").cast("int")).drop("_chance", "_deal"))


def fly(level: int):
    """Runs the flight over one block, in an order that does not depend on the partitioning."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("size", "descending"), ("_deal", "ascending")])
        seed = f"{SEED}/{level}/{table['source'][0]}/{table['_block'][0]}"
        chance = cube_flight(table["_chance"].to_numpy(), table["size"].to_numpy(), seed,
                             land=table["_blocks"][0].as_py() == 1)
        return table.set_column(table.schema.get_field_index("_chance"), "_chance", pa.array(chance))

    return run
