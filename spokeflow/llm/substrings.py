"""Removes byte strings that an earlier document already has.

A string of 50 bytes is dropped where a document with a smaller id has the same one.
Equal strings are found by sorting suffixes with bucket-pointer refinement: the
suffixes fall into buckets by their first bytes; a bucket is then sorted by the buckets
in which the suffixes some bytes further on lie, and the finer buckets serve the next
round, until equal buckets mean 50 equal bytes.  Texts are compared, not hashes.

No task sorts the whole corpus.  The smallest hash among the 16-byte pieces of a string
is its anchor; equal strings have equal anchors.  Anchors are counted first, packed as
sorted differences, and only strings around anchors that occur twice go on.  Each
task sorts its own texts and settles what it can; of the rest, strings with the same
anchor meet in one task.  Strings around very common anchors are dealt by their own hash
instead: a task then gets each of them at most once from every part of the corpus, however many
documents share them.

Defined results: doc_id is an integer; null text is empty; rows that repeat or share
a doc_id never remove from each other; a null id neither removes nor loses bytes; other
columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import text_bytes

LENGTH = 50
# Up to twice as much text is sorted at once: positions fit in 21 bits, three of them in one number.
PART_BYTES = 1_000_000
MAP_BITS = 28
COMMON = 10_000
MOST_COMMON = 10_000_000
SHARD_BYTES = 1 << 28
TASK_BYTES = 1 << 20
MIX = np.uint64(0xC2B2AE3D27D4EB4F)


def order_of(key: np.ndarray, bits: int) -> np.ndarray:
    """The order that sorts ``key``; as one number with the position where both fit."""
    shift = len(key).bit_length()
    if bits + shift > 64:
        return np.argsort(key, kind="stable")
    mixed = np.sort(key.astype(np.uint64) << np.uint64(shift) | np.arange(len(key), dtype=np.uint64))
    return (mixed & np.uint64((1 << shift) - 1)).astype(np.int64)


def bucket_pointers(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """For each of ``starts`` its bucket in suffix order: equal where ``length`` bytes are equal.

    Each round sorts only suffixes that later rounds look at.
    """
    n = len(text)
    bits = n.bit_length()
    symbol = np.cumsum(np.bincount(text, minlength=256) > 0)
    symbol_bits = int(symbol[-1]).bit_length()
    known = min((64 - bits) // symbol_bits, length)
    steps, reach = [], known
    while reach < length:
        steps.append(min(reach, length - reach))
        reach += steps[-1]
    needed = np.zeros(n, bool)
    needed[starts] = True
    rounds = [needed]
    for step in reversed(steps):
        needed = needed.copy()
        needed[step:] |= rounds[-1][:-step]
        rounds.append(needed)

    symbols, gram = np.append(symbol[text], np.zeros(known, np.int64)), np.zeros(n, np.int64)
    for k in range(known):
        gram = gram << symbol_bits | symbols[k:n + k]
    live = np.flatnonzero(rounds.pop())
    key, old, width = gram[live], np.zeros(len(live), np.int64), known * symbol_bits
    pointer = np.full(n, n)
    for step in [*steps, 0]:
        order = order_of(key, width)
        live, key, old = live[order], key[order], old[order]
        first = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        size = np.diff(np.append(first, len(key)))
        of_old = np.flatnonzero(np.append(True, old[1:] != old[:-1]))
        place = np.arange(len(key)) - np.repeat(of_old, np.diff(np.append(of_old, len(key))))
        pointer[live] = np.repeat(old[first] + place[first], size)
        if not step:
            break
        # A suffix alone in its bucket is sorted already.
        live = live[np.repeat(size > 1, size)]
        live = live[rounds.pop()[live]]
        if not len(live):
            break
        old = pointer[live]
        key, width = old << bits | pointer[live + step], 2 * bits
    return pointer[starts]


def held_before(text: np.ndarray, starts: np.ndarray, doc: np.ndarray, length: int) -> np.ndarray:
    """For each start, whether a smaller ``doc`` has the same ``length`` bytes at one of the starts."""
    bucket = bucket_pointers(text, starts, length)
    order = order_of(bucket, len(text).bit_length())
    first = np.flatnonzero(np.append(True, np.diff(bucket[order]) != 0))
    smallest = np.minimum.reduceat(doc[order], first)
    out = np.empty(len(starts), bool)
    out[order] = np.repeat(smallest, np.diff(np.append(first, len(order)))) < doc[order]
    return out


def stretches(some: np.ndarray, *same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last place of each stretch of true values in which ``same`` do not change."""
    cut = np.append(True, some[1:] != some[:-1])
    for values in same:
        cut[1:] |= values[1:] != values[:-1]
    first = np.flatnonzero(cut)
    last = np.append(first[1:], len(some)) - 1
    return first[some[first]], last[some[first]]


class Parts:
    """Texts of a batch cut into parts of bounded size, with the anchor of every string."""

    def __init__(self, length: int, part_bytes: int):
        self.length, self.gram, self.part_bytes = length, length // 3, part_bytes
        self.value = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)
        powers = lambda base: np.multiply.accumulate(np.full(2 * (part_bytes + length), base, np.uint64))
        self.up, self.down = powers(int(MIX)), powers(pow(int(MIX), -1, 1 << 64))

    def __call__(self, texts: pa.Array) -> Iterator[tuple]:
        """(bytes, row, shift): row and shift tell which row each place is of and what to add
        to get its place in that row's text."""
        parts, size = [], 0
        for row, text in enumerate(texts):
            text = text.as_py()
            # The ends overlap, so that every string is whole in one part.
            for at in range(0, len(text) - self.length + 1, self.part_bytes):
                piece = text[at:at + self.part_bytes + self.length - 1]
                if size + len(piece) > 2 * self.part_bytes:
                    yield self.joined(parts)
                    parts, size = [], 0
                parts.append((row, at, piece))
                size += len(piece)
        if parts:
            yield self.joined(parts)

    def joined(self, parts: list[tuple]) -> tuple:
        rows, offsets, pieces = zip(*parts)
        length = np.array(list(map(len, pieces)))
        begin = np.cumsum(length) - length
        return b"".join(pieces), np.repeat(rows, length), np.repeat(np.array(offsets) - begin, length)

    def hashes(self, data: np.ndarray, length: int) -> np.ndarray:
        """A hash of the ``length`` bytes from each place on."""
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.value[data] * self.up[:len(data)], out=total[1:])
        h = (total[length:] - total[:-length]) * self.down[:len(data) - length + 1]
        return (h ^ h >> np.uint64(31)) * MIX

    def anchors(self, data: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The anchor of the string at each place, and whether the string is in one text."""
        least, step = self.hashes(data, self.gram), 1
        width = self.length - self.gram + 1
        while 2 * step <= width:
            least, step = np.minimum(least[:-step], least[step:]), 2 * step
        rest = width - step
        least = np.minimum(least[:len(least) - rest], least[rest:])
        # The smallest of many hashes is small: spread it over all numbers again.
        least = (least ^ least >> np.uint64(29)) * MIX
        return least ^ least >> np.uint64(32), row[:len(least)] == row[self.length - 1:]


def packed(sorted_numbers: np.ndarray) -> bytes:
    """Differences of sorted numbers, byte by byte: mostly zeros, which compression removes."""
    return np.diff(sorted_numbers, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel(), dtype=np.uint64)


def count_anchors(docs: DataFrame, length: int, text_size: int, digits: int) -> tuple[np.ndarray, np.ndarray]:
    """A bit map of fixed size with the anchors that occur twice, and a sorted list of the very common ones.

    Of each anchor the first ``digits`` bits count.  More than ``COMMON`` occurrences, and more than
    a ten-millionth of all text, make an anchor common, so there are at most ten million of those.
    """
    shards = min(max(0, (text_size // SHARD_BYTES).bit_length()), MAP_BITS - 3)
    limit = max(COMMON, text_size // MOST_COMMON)

    def collect(batches):
        cut, found, size = Parts(length, PART_BYTES), [], 0

        def shipped():
            numbers = np.sort(np.concatenate(found)) >> np.uint64(64 - digits)
            shard = (numbers >> np.uint64(digits - shards)).astype(np.int64)
            first = np.flatnonzero(np.diff(shard, prepend=-1))
            return pa.RecordBatch.from_arrays(
                [pa.array(shard[first], pa.int32()),
                 pa.array([packed(x) for x in np.split(numbers, first[1:])], pa.binary())],
                ["shard", "anchors"])

        for batch in batches:
            for data, row, _ in cut(batch.column("text")):
                anchor, whole = cut.anchors(np.frombuffer(data, np.uint8), row)
                found.append(anchor[stretches(whole, anchor, row[:len(anchor)])[0]])
                size += len(found[-1])
                if size > 1 << 22:
                    yield shipped()
                    found, size = [], 0
        if size:
            yield shipped()

    width = (1 << MAP_BITS - 3) >> shards

    def count(table: pa.Table) -> pa.Table:
        numbers = np.sort(np.concatenate([unpacked(x.as_py()) for x in table["anchors"]]))
        first = np.flatnonzero(np.append(True, numbers[1:] != numbers[:-1]))
        held = np.diff(np.append(first, len(numbers)))
        bits = np.zeros(8 * width, bool)
        shared = numbers[first[held > 1]] >> np.uint64(digits - MAP_BITS)
        bits[(shared & np.uint64(8 * width - 1)).astype(np.int64)] = True
        return pa.table({"shard": table["shard"][:1], "bits": pa.array([np.packbits(bits).tobytes()]),
                         "common": pa.array([numbers[first[held > limit]].view(np.int64)], pa.list_(pa.int64()))})

    found = (docs.select("text").mapInArrow(collect, "shard int, anchors binary").groupBy("shard")
             .applyInArrow(count, "shard int, bits binary, common array<bigint>").collect())
    bits = np.zeros(1 << MAP_BITS - 3, np.uint8)
    for r in found:
        bits[r["shard"] * width:(r["shard"] + 1) * width] = np.frombuffer(r["bits"], np.uint8)
    return bits, np.sort(np.array([x for r in found for x in r["common"]], np.int64).view(np.uint64))


SPANS = "doc_id bigint, text_hash int, start bigint, end bigint"


def repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """(doc_id, text_hash, start, end): stretches whose strings a smaller doc_id has; they may overlap."""
    text_size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # A few digits more than there are anchors tell them apart and pack well.
    digits = min(64, max(32, text_size.bit_length() + 4))
    bits, common = count_anchors(docs, length, text_size, digits)
    tasks = text_size // TASK_BYTES + 1

    def settle(batches):
        cut = Parts(length, PART_BYTES)
        for batch in batches:
            ids, hashes = (batch.column(c).to_numpy() for c in ("doc_id", "text_hash"))
            for part in cut(batch.column("text")):
                yield own_repeats(cut, ids, hashes, *part)

    def own_repeats(cut, ids, hashes, text, row, shift):
        data = np.frombuffer(text, np.uint8)
        anchor, near = cut.anchors(data, row)
        n, bit = len(anchor), (anchor >> np.uint64(64 - MAP_BITS)).astype(np.int64)
        near &= (bits[bit >> 3] << (bit & 7).astype(np.uint8) & 128).astype(bool)
        starts = np.flatnonzero(near)
        # Only text of these strings is sorted.
        edge = np.zeros(len(data) + 1, np.int64)
        edge[starts] += 1
        edge[starts + length] -= 1
        used = np.cumsum(edge)[:-1] > 0
        before, left = np.zeros(n, bool), near.copy()
        if len(starts):
            before[starts] = held_before(data[used], (np.cumsum(used) - 1)[starts], ids[row[starts]], length)
            left[before] = False
        key = anchor.copy()
        if len(common):
            number = anchor >> np.uint64(64 - digits)
            very = common[np.minimum(np.searchsorted(common, number), len(common) - 1)] == number
            key[very] = cut.hashes(data, length)[very]
        columns = []
        for some, of_text in ((before, False), (left, True)):
            first, last = stretches(some, row[:n], *([key] if of_text else []))
            at = first + shift[first]
            end = np.zeros_like(at) if of_text else at + last - first + length
            strings = [text[i:j] for i, j in zip(first.tolist(), (last + length).tolist())] if of_text else [None] * len(at)
            task = (key[first] >> np.uint64(20)) % np.uint64(tasks)
            columns.append((task.astype(np.int64), ids[row[first]], hashes[row[first]], at, end, strings))
        columns = [[*a, *b] if isinstance(a, list) else np.concatenate((a, b)) for a, b in zip(*columns)]
        return pa.RecordBatch.from_arrays([*map(pa.array, columns[:-1]), pa.array(columns[-1], pa.binary())],
                                          ["task", "doc_id", "text_hash", "start", "end", "string"])

    def compare(table: pa.Table) -> pa.Table:
        columns = ["doc_id", "text_hash", "start", "end"]
        strings = table.filter(table["string"].is_valid()).combine_chunks()
        settled = [table.filter(table["string"].is_null()).select(columns)]
        if not len(strings):
            return settled[0]
        # Most are equal as a whole; only the first holder of each is sorted.
        name = pc.dictionary_encode(strings["string"]).combine_chunks().indices.to_numpy()
        doc = strings["doc_id"].to_numpy()
        least = np.full(name.max() + 1, np.iinfo(np.int64).max)
        np.minimum.at(least, name, doc)
        copy = pa.array(least[name] < doc)
        copies = strings.filter(copy)
        end = pc.add(copies["start"], pc.binary_length(copies["string"]).cast(pa.int64()))
        settled.append(copies.set_column(copies.column_names.index("end"), "end", end).select(columns))
        strings = strings.filter(pc.invert(copy)).combine_chunks()
        size = pc.binary_length(strings["string"]).to_numpy().astype(np.int64)
        data = np.frombuffer(b"".join(strings["string"].to_pylist()), np.uint8)
        row = np.repeat(np.arange(len(size)), size)
        starts = np.flatnonzero(row[:len(row) - length + 1] == row[length - 1:])
        before = np.zeros(len(row), bool)
        before[starts] = held_before(data, starts, strings["doc_id"].to_numpy()[row[starts]], length)
        first, last = stretches(before, row)
        found, begin = strings.take(pa.array(row[first])), (np.cumsum(size) - size)[row[first]]
        at = found["start"].to_numpy()
        return pa.concat_tables([*settled, pa.table({
            "doc_id": found["doc_id"], "text_hash": found["text_hash"], "start": pa.array(at + first - begin),
            "end": pa.array(at + last - begin + length)})])

    rows = docs.where("doc_id is not null").selectExpr("cast(doc_id AS bigint) AS doc_id", "text_hash", "text")
    return (rows.mapInArrow(settle, f"task bigint, {SPANS}, string binary")
            .groupBy("task").applyInArrow(compare, SPANS))


def remove_repeated_substrings(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept_text (UTF-8 bytes,
    in which a character may be cut)."""
    texts = docs.select("doc_id", text_bytes()).withColumn("text_hash", F.hash("text"))
    spans = (repeated_spans(texts, length).groupBy("doc_id", "text_hash")
             .agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))
             .withColumnsRenamed({"doc_id": "_doc_id", "text_hash": "_text_hash"}))
    # Spans grow with the corpus: a merge join at every size.
    joined = texts.join(spans.hint("merge"), (F.col("doc_id") == F.col("_doc_id"))
                        & (F.col("text_hash") == F.col("_text_hash")), "left").select("doc_id", "text", "starts", "ends")

    def run(batches):
        for batch in batches:
            rows = []
            for text, starts, ends in zip(*(batch.column(c) for c in ("text", "starts", "ends"))):
                text, spans = text.as_py(), []
                for i, j in sorted(zip(starts.as_py() or (), ends.as_py() or ())):
                    if spans and i <= spans[-1][1]:
                        spans[-1][1] = max(j, spans[-1][1])
                    else:
                        spans.append([i, j])
                cuts = [0, *(x for span in spans for x in span), len(text)]
                kept = b"".join(text[i:j] for i, j in zip(cuts[::2], cuts[1::2])) if spans else text
                rows.append((len(text), len(text) - len(kept), len(spans), hashlib.sha256(kept).hexdigest(), kept))
            columns = list(zip(*rows)) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id")] + [pa.array(c, t) for c, t in zip(
                    columns, (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return joined.mapInArrow(run, f"doc_id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, "
                                  "kept_sha256 string, kept_text binary")
