"""Packs tokenised documents into as few fixed-length sequences as possible.

Minimum bin slack: for the next sequence, a subset-sum over the lengths still
available (a bitset, one bit per reachable fill) finds the fullest feasible
combination, which is then removed from the supply.  Only the number of pieces
per length matters for that, so the plan is made from a histogram with at most
``max_tokens`` entries, however large the corpus is; a combination is applied
as often as the supply allows before the next one is sought.  The pieces are
then numbered per length in parallel and look their place up in the plan.

Defined results: null text is an empty document and still takes its end token;
rows that repeat are packed once each; null ids are kept; other columns are
ignored; an empty table gives an empty result.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .common import staged, text_bytes

MAX_TOKENS = 2048
CACHED_WORDS = 400_000
GROUP_ROWS = 20_000


# A word of lower-case Latin letters with at most one sentence mark: its letters
# are one unit for the tokenizer, so its merges alone decide.
PLAIN_WORD = re.compile("([a-zß-öø-ÿ]+)([.,]?)")


def byte_letters() -> list[str]:
    """The character that stands for each byte: itself if printable, else the next from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class WordIds(dict):
    """Token ids of white-space separated words, as little-endian bytes.

    Remembers a bounded number of words.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.merge = self.tokenizer.model.tokenize
        self.letters = byte_letters()

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        text = word.decode("utf-8", "replace")
        plain = PLAIN_WORD.fullmatch(text.lower())
        if plain and plain[2]:
            value = self[plain[1].encode()] + self[plain[2].encode()]
        elif plain:
            units = plain[1] if plain[1].isascii() else "".join(self.letters[b] for b in plain[1].encode())
            value = np.array([t.id for t in self.merge(units)], "<u4").tobytes()
        else:
            value = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        self[word] = value
        return value


def token_pieces(docs: DataFrame, tokenizer_json: str, max_tokens: int = MAX_TOKENS,
                 end_id: int = 0) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32.

    ``tokenizer_json`` holds a word-wise lower-casing tokenizer that drops
    white space, so words can be encoded one by one and remembered.  Each
    document ends with ``end_id``; one longer than ``max_tokens`` is cut.
    """
    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType)]
                          + T._parse_datatype_string("piece int, start bigint, length bigint, "
                                                     "ids_crc32 bigint").fields)
    end = np.array([end_id], "<u4").tobytes()

    def run(batches):
        ids = WordIds(tokenizer_json)
        for batch in batches:
            rows = []
            for row, text in enumerate(batch.column("text")):
                encoded = b"".join(map(ids.__getitem__, text.as_py().split())) + end
                for piece, at in enumerate(range(0, len(encoded), 4 * max_tokens)):
                    part = encoded[at:at + 4 * max_tokens]
                    rows.append((row, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            index, *columns = zip(*rows) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(index, pa.int64()))]
                + [pa.array(c, t) for c, t in zip(columns, (pa.int32(), *[pa.int64()] * 3))],
                schema.names)

    return docs.select("doc_id", text_bytes()).mapInArrow(run, schema)


def fullest_combination(supply: dict[int, int], capacity: int) -> dict[int, int]:
    """How many pieces of each length give the fullest sequence.

    The longest available piece is always in; equally full combinations prefer
    long pieces, which leaves the short ones to close later gaps.
    """
    first = max(supply)
    room, reach, steps = capacity - first, 1, []
    mask = (1 << (room + 1)) - 1
    for length in sorted((n for n in supply if n <= room), reverse=True):
        left, take = min(supply[length] - (length == first), room // length), 1
        while left > 0 and not reach >> room & 1:
            take = min(take, left)
            steps.append((length, take, reach))
            reach |= reach << take * length & mask
            left -= take
            take *= 2
        if reach >> room & 1:
            break
    fill, chosen = reach.bit_length() - 1, {first: 1}
    for length, take, before in reversed(steps):
        if not before >> fill & 1:
            fill -= take * length
            chosen[length] = chosen.get(length, 0) + take
    return chosen


@dataclass
class PackingPlan:
    """Runs of equal-length pieces and the sequences that take them, by length and rank."""

    length: np.ndarray
    rank: np.ndarray      # first rank of the run
    per_bin: np.ndarray   # pieces of this length in one sequence
    first_bin: np.ndarray
    offset: np.ndarray    # place of the first such piece in its sequence
    bins: int

    def place(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = lambda a, b: (a.astype(np.int64) << 44) + b
        run = np.searchsorted(order(self.length, self.rank), order(length, rank), "right") - 1
        nth, slot = np.divmod(rank - self.rank[run], self.per_bin[run])
        return self.first_bin[run] + nth, self.offset[run] + slot * length


def plan_packing(histogram: dict[int, int], capacity: int = MAX_TOKENS) -> PackingPlan:
    supply = {n: c for n, c in histogram.items() if c}
    used, runs, bins = dict.fromkeys(supply, 0), [], 0
    while supply:
        chosen = fullest_combination(supply, capacity)
        times = min(supply[n] // k for n, k in chosen.items())
        offset = 0
        for n, k in chosen.items():
            runs.append((n, used[n], k, bins, offset))
            used[n] += times * k
            offset += n * k
            supply[n] -= times * k
            if not supply[n]:
                del supply[n]
        bins += times
    columns = np.array(sorted(runs), np.int64).reshape(-1, 5).T
    return PackingPlan(*columns, bins)


def ranked(pieces: DataFrame, total: int) -> DataFrame:
    """Numbers the pieces of each length from 0 in ``rank``.

    Pieces are dealt into groups of bounded size by a hash of their content, so
    a length that a third of all pieces share is numbered by many tasks.
    """
    groups = max(1, -(-total // GROUP_ROWS))
    key = ["length", "_group"]
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    before = (dealt.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_before", F.coalesce(F.sum("_n").over(
                  Window.partitionBy("length").orderBy("_group")
                  .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).drop("_n"))
    inside = F.row_number().over(Window.partitionBy(key).orderBy("doc_id", "piece", "ids_crc32"))
    return (dealt.withColumn("_inside", inside).join(before, key)
            .withColumn("rank", F.col("_before") + F.col("_inside") - 1)
            .drop("_group", "_before", "_inside"))


def pack(docs: DataFrame, tokenizer_json: str, max_tokens: int = MAX_TOKENS,
         end_id: int = 0) -> DataFrame:
    """Places every piece of ``docs``: adds sequence_id and offset to ``token_pieces``."""
    pieces = staged(token_pieces(docs, tokenizer_json, max_tokens, end_id), "pieces")
    # At most max_tokens rows, whatever the size of the corpus.
    histogram = {r["length"]: r["n"] for r in
                 pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    plan = plan_packing(histogram, max_tokens)
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    schema = T.StructType(pieces.schema.fields
                          + T._parse_datatype_string("sequence_id bigint, offset bigint").fields)

    def run(batches):
        for batch in batches:
            sequence, offset = plan.place(batch.column("length").to_numpy(zero_copy_only=False),
                                          batch.column("rank").to_numpy(zero_copy_only=False))
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in columns]
                                             + [pa.array(sequence), pa.array(offset)], schema.names)

    return ranked(pieces, sum(histogram.values())).select(*columns, "rank").mapInArrow(run, schema)
