"""Groups documents whose word shingles overlap: an exact Jaccard similarity join.

Documents with the same shingles form one class, so copies cost nothing more.
Hash ranges cut every set into parts, more of them than shingles in which two
similar sets can differ: similar sets have equal parts, and one of those is among
the fullest parts of both.  The fullest parts make the index.  Its lists are
sorted by set size; neighbours within the size limit are chained, which gives
candidate groups without writing out pairs.

Inside a group, set relations save work.  Index lists are ordered by size, and
a set reads only the block of positions whose sizes fit.  A set that resembles
the one before it derives its overlaps from that one's: it subtracts the lists of the
shingles that are gone and adds those that are new.  Groups above a fixed size are
split into cells by set size and hash, and each pair of cells is compared, so no
task holds an unbounded group and no pair is left out.

Defined results: null text and text without words have no shingles and link with
nothing; rows that repeat are in one component; a null id gives way to any
other as component_id; other columns are ignored; an empty table gives an
empty result.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import WordHasher, map_text, staged, text_bytes
from .components import Forest, components

WIDTH = 5
PERCENT = 80
# Ratio between the smallest sizes of neighbouring size classes.
CLASS_RATIO = 1.5
# What a task compares at most, in shingles; a set counts as LEAST_LOAD or more.
CELL_LOAD = 1 << 19
LEAST_LOAD = 256

MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def all_shingles(text: bytes, hashes: WordHasher, width: int) -> np.ndarray:
    """The 64-bit shingles of the text in order, A-Z in lower case."""
    h = hashes(text.lower())  # bytes: lowers A-Z only
    width = min(width, len(h))
    if not width:
        return h
    s = np.full(len(h) - width + 1, width, np.uint64)
    for k in range(width):
        s = (s ^ h[k:len(h) - width + 1 + k]) * MIX[0]
        s ^= s >> np.uint64(32)
    return s * MIX[1]


def shingles(text: bytes, hashes: WordHasher, width: int) -> np.ndarray:
    return np.unique(all_shingles(text, hashes, width))


def set_name(s: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(s.tobytes())


def class_starts(largest: int) -> list[int]:
    """The smallest size of each size class, up to the first above ``largest``."""
    starts = [1]
    while starts[-1] <= largest:
        starts.append(max(starts[-1] + 1, int(starts[-1] * CLASS_RATIO)))
    return starts


def index_parts(s: np.ndarray, percent: int) -> np.ndarray:
    """Names of parts of the sorted set ``s``; similar sets have one in common.

    A set of n shingles and one similar to it differ in (100 - percent) / percent * n
    at most, so of all parts that many may differ.  In any common order of parts,
    one more from the start of both sets must then include an equal one; the order
    puts full parts first, which unlike sets hardly ever share.  The number of
    parts belongs to the size class of the smaller set, so a set is cut once for
    each class whose sets can be similar to it.
    """
    n = len(s)
    if not n:
        return s
    starts, found = class_starts(n), []
    mixed = (s ^ s >> np.uint64(31)) * MIX[1]
    total = np.append(np.uint64(0), np.cumsum(mixed ^ mixed >> np.uint64(29), dtype=np.uint64))
    differ = (100 - percent) * n // percent
    for i in range(len(starts) - 2, -1, -1):
        top = 100 * (starts[i + 1] - 1) // percent
        if n > top:
            break
        parts = (100 - percent) * top // percent + top // 20 + 3
        at = ((s >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
        size = np.bincount(at, minlength=parts)
        end = np.cumsum(size)
        name = (total[end] - total[end - size]) * MIX[0] + np.arange(parts, dtype=np.uint64) * MIX[2] + np.uint64(i)
        name = (name ^ name >> np.uint64(32)) * MIX[1]
        found.append(name[np.lexsort((name, -size))[:differ + 1]])
    return np.concatenate(found)


def heads(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Per document: n_shingles, a 128-bit name of its set, and the parts that index it."""

    def start():
        hashes = WordHasher()

        def work(text: bytes) -> tuple:
            s = shingles(text, hashes, width)
            return len(s), set_name(s), index_parts(s, percent).view(np.int64)

        return work

    return map_text(docs.select("doc_id", text_bytes()),
                    "n_shingles bigint, name binary, parts array<bigint>", start)


def candidate_edges(classes: DataFrame, percent: int) -> DataFrame:
    """Chains (a, b) of classes that share an index part and are near in size.

    The index is range-partitioned by part and size, so a very common part
    is spread over tasks; what lies at the ends of partitions is chained after.
    """
    index = (classes.select(F.explode("parts").alias("part"), F.col("n_shingles").alias("n"), "id")
             .repartitionByRange("part", "n", "id").sortWithinPartitions("part", "n", "id"))

    def chain(batches):
        last = first = None
        for batch in batches:
            if not batch.num_rows:
                continue
            t, n, i = (batch.column(c).to_numpy() for c in ("part", "n", "id"))
            if last:
                t, n, i = (np.concatenate(([x], y)) for x, y in zip(last, (t, n, i)))
            first = first or (t[0], n[0], i[0])
            last = t[-1], n[-1], i[-1]
            near = (t[1:] == t[:-1]) & (100 * n[:-1] >= percent * n[1:])
            a, b = i[:-1][near], i[1:][near]
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.nulls(len(a), pa.int64()),
                                              pa.nulls(len(a), pa.int64())], ["a", "b", "part", "n"])
        if last:
            t, n, i = zip(first, last)
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (i, i, t, n)],
                                             ["a", "b", "part", "n"])

    edges = staged(index.mapInArrow(chain, "a bigint, b bigint, part bigint, n bigint"), "chains")
    # Two rows per partition.
    ends = sorted((r["part"], r["n"], r["a"]) for r in edges.where("part is not null").collect())
    across = [(x[2], y[2]) for x, y in zip(ends, ends[1:]) if x[0] == y[0] and x[2] != y[2]]
    return (edges.where("part is null").select("a", "b")
            .unionByName(edges.sparkSession.createDataFrame(across, "a bigint, b bigint")))


def similar(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect exactly the sets which similar pairs connect; (later, earlier) places.

    ``sets`` are sorted by size.  An inverted index maps each shingle to the
    ascending places of the sets that hold it.
    """
    sizes = np.array([len(s) for s in sets])
    _, codes, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    place = np.repeat(np.arange(len(sets)), sizes)[np.argsort(codes, kind="stable")]
    ends = np.cumsum(held)
    # Shingles that one set alone holds tell nothing about pairs.
    own = [c[held[c] > 1] for c in np.split(codes, np.cumsum(sizes)[:-1])]
    forest, links, marked = Forest(), [], np.zeros(len(held), bool)
    before, overlap, low = own[0][:0], np.zeros(len(sets), np.int64), 0

    def holders(some: np.ndarray) -> np.ndarray:
        """For each set from ``low`` on, how many of the shingles it holds."""
        length = held[some]
        at = np.repeat(ends[some] - np.cumsum(length), length) + np.arange(length.sum())
        hit = place[at]
        return np.bincount(hit[hit >= low], minlength=len(sets))

    for i, s in enumerate(own):
        # Sets before ``low`` are too small for this and all later ones.
        low = max(low, int(np.searchsorted(sizes, -(-percent * sizes[i] // 100))))
        new = s[~marked[s]]
        marked[before], marked[s] = False, True
        gone = before[~marked[before]]
        if len(gone) + len(new) < len(s):
            overlap += holders(new) - holders(gone)
        else:
            overlap = holders(s)
        before, both = s, overlap[low:i]
        for j in np.flatnonzero(100 * both >= percent * (sizes[i] + sizes[low:i] - both)) + low:
            if forest.join(i, int(j)):
                links.append((i, int(j)))
    return links


def group_links(members: DataFrame, width: int, percent: int) -> DataFrame:
    """Similar classes (a, b) inside each ``task``; ``members``: task, root, id, name, text."""

    def run(table: pa.Table) -> pa.Table:
        hashes, groups, links = WordHasher(), {}, []
        for root, i, name, text in zip(*(table[c] for c in ("root", "id", "name", "text"))):
            s = shingles(text.as_py(), hashes, width)
            if set_name(s) == name.as_py():  # else another text under the same doc_id
                groups.setdefault(root.as_py(), {})[i.as_py()] = s
        for own in groups.values():
            ids = sorted(own, key=lambda i: (len(own[i]), own[i][:4].tolist(), i))
            links += [(ids[a], ids[b]) for a, b in similar([own[i] for i in ids], percent)]
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()),
                         "b": pa.array([b for _, b in links], pa.int64())})

    return members.groupBy("task").applyInArrow(run, "a bigint, b bigint")


def tasks_of(groups: DataFrame, percent: int) -> DataFrame:
    """Deals (id, n_shingles, root) to tasks of bounded size: (task, id).

    Small groups share tasks.  A large group is split into cells by size class
    and hash; similar sets are in the same or in adjacent size classes, and
    every such pair of cells is a task.
    """
    size_class = F.floor(F.log(F.col("n_shingles").cast("double")) / math.log(100 / percent) + 1e-9)
    sized = groups.withColumn("class", size_class).withColumn("load", F.greatest("n_shingles", F.lit(LEAST_LOAD)))
    sized = sized.join(sized.groupBy("root").agg(F.sum("load").alias("of_group")), "root")
    small = sized.where(F.col("of_group") <= CELL_LOAD)
    bundles = (small.agg(F.sum("load")).first()[0] or 0) // CELL_LOAD + 1
    together = small.select(F.concat(F.lit("s"), F.pmod(F.xxhash64("root"), F.lit(bundles))).alias("task"), "id")
    large = sized.where(F.col("of_group") > CELL_LOAD)
    cells = (large.groupBy("root", "class")
             .agg(F.ceil(F.sum("load") / CELL_LOAD).cast("int").alias("cells")))
    next_ = lambda by, name: cells.select("root", (F.col("class") + by).alias("class"), F.col("cells").alias(name))
    split = (large.join(cells, ["root", "class"]).join(next_(-1, "above"), ["root", "class"], "left")
             .join(next_(1, "below"), ["root", "class"], "left")
             .withColumn("cell", F.pmod(F.xxhash64("id"), "cells").cast("int")))
    cell = lambda by, k: F.struct((F.col("class") + by).alias("class"), k.alias("cell"))
    others = lambda by, n: F.transform(F.sequence(F.lit(0), F.col(n) - 1), lambda k: cell(by, k))
    empty = F.array().cast("array<struct<class:bigint,cell:int>>")
    partners = F.concat(others(0, "cells"), F.coalesce(others(1, "above"), empty), F.coalesce(others(-1, "below"), empty))
    pair = (split.withColumn("own", cell(0, F.col("cell"))).withColumn("other", F.explode(partners))
            .select(F.concat_ws("/", F.lit("l"), "root", F.to_json(F.least("own", "other")),
                                F.to_json(F.greatest("own", "other"))).alias("task"), "id"))
    return together.unionByName(pair)


def near_copies(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id.

    Two documents link when 100 * common shingles >= percent * all their
    shingles; component_id is the smallest doc_id that links reach.
    """
    rows = staged(heads(docs, width, percent), "heads")
    classes = staged(rows.where("n_shingles > 0").groupBy("name", "n_shingles")
                     .agg(F.min("doc_id").alias("doc_id"), F.first("parts").alias("parts"))
                     .withColumn("id", F.monotonically_increasing_id()), "classes")
    groups = components(candidate_edges(classes, percent))
    members = staged(classes.join(groups, "id").select("id", "doc_id", "name", "n_shingles", "root"), "groups")
    dealt = tasks_of(members, percent).join(members.selectExpr("id", "doc_id AS _doc_id", "name", "root"), "id")
    # Members grow with the corpus: a merge join at every size.
    texts = docs.select("doc_id", text_bytes()).join(dealt.hint("merge"), F.col("doc_id").eqNullSafe(F.col("_doc_id")))
    links = group_links(texts, width, percent)
    linked = components(links)
    found = classes.join(linked, "id", "left").withColumn("root", F.coalesce("root", "id"))
    smallest = found.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = found.join(smallest, "root").select("name", "n_shingles", "component_id")
    return (rows.join(named, ["name", "n_shingles"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def drop_near_copies(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one document of each component, the one with the smallest doc_id."""
    kept = near_copies(docs, width, percent).where("doc_id <=> component_id").select(F.col("doc_id").alias("_kept"))
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("_kept")), "left_semi")
