"""Aligns the tokens that two tokenizers make of the same text.

Both token lists spell the same bytes, so each is an incidence matrix of tokens by
bytes, kept as compressed sparse rows (row starts, column numbers).  The product of
one with the other's transpose, built row by row after Gustavson, has an entry for
every two tokens that overlap: how many bytes they share.  Offsets where tokens of
both lists end cut the text into groups; the product of the two token-by-group
matrices links all tokens of a group.

``align`` gives each document's groups and links.  ``link_counts`` sums links over the
corpus.  Of two tokens that end together one is a suffix of the other, so there are
never more such id pairs than the bytes of both vocabularies together: their
counts fit in every task, however large the corpus is.

Defined results: a text that is null or empty, or that a tokenizer changes, has no
tokens; rows that repeat are aligned and counted once each; null ids are kept; other
columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

import json
import re
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .common import staged, text_bytes

CHUNK_BYTES = 1 << 20
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Sparse(NamedTuple):
    """A matrix of zeros and ones: the entries of row i are columns[starts[i]:starts[i + 1]]."""

    starts: np.ndarray
    columns: np.ndarray
    width: int

    def transposed(self) -> Sparse:
        rows = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))
        held = np.bincount(self.columns, minlength=self.width)
        return Sparse(np.append(0, np.cumsum(held)), rows[np.argsort(self.columns, kind="stable")], len(self.starts) - 1)

    def times(self, other: Sparse) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(row, column, value) of the product's entries, in order of rows."""
        length = np.diff(other.starts)[self.columns]
        row = np.repeat(np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts)), length)
        at = np.repeat(other.starts[self.columns] - np.cumsum(length) + length, length) + np.arange(len(row))
        cell = row * other.width + other.columns[at]
        if len(cell) and (cell[1:] < cell[:-1]).any():
            cell.sort()
        first = np.flatnonzero(np.diff(cell, prepend=-1))
        return *np.divmod(cell[first], max(other.width, 1)), np.diff(np.append(first, len(cell)))


def over_bytes(lengths: np.ndarray) -> Sparse:
    """Tokens by the bytes that they cover, for tokens of these lengths in a row."""
    total = int(lengths.sum())
    return Sparse(np.append(0, np.cumsum(lengths)), np.arange(total), total)


def over_groups(group: np.ndarray, groups: int) -> Sparse:
    return Sparse(np.arange(len(group) + 1), group, groups)


def token_groups(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The groups' ends, and the group of each token."""
    ends = np.intersect1d(a_ends, b_ends, assume_unique=True)
    return ends, np.searchsorted(ends, a_ends), np.searchsorted(ends, b_ends)


def overlap_links(a_lengths: np.ndarray, b_lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(a, b, bytes) for all tokens that share bytes."""
    return over_bytes(a_lengths).times(over_bytes(b_lengths).transposed())


def end_links(a_lengths: np.ndarray, b_lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(a, b) for overlapping tokens that end at the same byte."""
    a, b, _ = overlap_links(a_lengths, b_lengths)
    same = np.cumsum(a_lengths)[a] == np.cumsum(b_lengths)[b]
    return a[same], b[same]


def group_links(a_lengths: np.ndarray, b_lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(a, b) for all tokens of the same group."""
    ends, a_group, b_group = token_groups(np.cumsum(a_lengths), np.cumsum(b_lengths))
    return over_groups(a_group, len(ends)).times(over_groups(b_group, len(ends)).transposed())[:2]


class BytePairs:
    """A byte-level tokenizer from its JSON definition; special tokens in a text are plain text."""

    def __init__(self, definition: str):
        import tiktoken

        from .packing import byte_letters

        byte_of = {letter: b for b, letter in enumerate(byte_letters())}
        parts = json.loads(definition)
        special = {t["content"] for t in parts["added_tokens"]}
        ranks = {bytes(map(byte_of.__getitem__, t)): i for t, i in parts["model"]["vocab"].items() if t not in special}
        self.encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.tokens[i] = token

    def __call__(self, texts: list[str]) -> list[list[int]]:
        return [self.encoding.encode_ordinary(" " + text) for text in texts]


class Pieces:
    """A tokenizer of pieces with byte fallback, which puts a space before the text itself."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = self.model.id_to_piece(list(range(self.model.get_piece_size())))
        byte = re.compile("<0x([0-9A-F]{2})>")
        self.tokens = [bytes([int(m[1], 16)]) if (m := byte.fullmatch(n)) else n.replace("▁", " ").encode()
                       for n in names]

    def __call__(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


class GroupNames:
    """Writes groups as ``a1,a2|b1;a3|b2,b3``: the ids of both sides in order."""

    def __init__(self, ids: int):
        self.ids = ids
        self.signed = [f"{sign}{i}".encode() for sign in ",;|" for i in range(ids)]

    def __call__(self, a: np.ndarray, b: np.ndarray, a_group: np.ndarray, b_group: np.ndarray,
                 lengths: np.ndarray) -> list[bytes]:
        """One text for each document; ``lengths`` are the documents' numbers of tokens, both sides together."""
        first = lambda group: np.diff(group, prepend=-1) > 0
        code = np.concatenate((a + self.ids * first(a_group), b + 2 * self.ids * first(b_group)))
        code = code[np.argsort(np.concatenate((2 * a_group, 2 * b_group + 1)), kind="stable")]
        return [b"".join(map(self.signed.__getitem__, part.tolist()))[1:]
                for part in np.split(code, np.cumsum(lengths)[:-1])]


def parts_by_size(batch: pa.RecordBatch, limit: int):
    """Cuts a batch into parts with about ``limit`` bytes of text, one row at least."""
    at = np.cumsum(pc.binary_length(batch.column("text")).to_numpy()) // limit
    cuts = [0, *(np.flatnonzero(np.diff(at)) + 1).tolist(), batch.num_rows]
    return [batch.slice(i, j - i) for i, j in zip(cuts, cuts[1:]) if i < j]


def align(docs: DataFrame, byte_pairs: str, pieces: bytes) -> DataFrame:
    """One row per document: doc_id, n_a, n_b, n_groups, n_links, groups, links.

    ``byte_pairs`` and ``pieces`` are the contents of the two tokenizers' files.
    ``groups`` is written as ``GroupNames`` says.  ``links`` has each pair of ids (a, b)
    whose tokens end together, and how many ``times``.
    """
    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType)] + T._parse_datatype_string(
        "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, "
        "links array<struct<a:int,b:int,times:int>>").fields)

    def run(batches):
        sides = BytePairs(byte_pairs), Pieces(pieces)
        lengths = [np.array([len(t) for t in side.tokens]) for side in sides]
        ids = max(map(len, lengths))
        names = GroupNames(ids)
        for batch in batches:
            for part in parts_by_size(batch, CHUNK_BYTES):
                yield aligned(part, sides, lengths, names)

    def aligned(part, sides, lengths, names):
        texts = part.column("text").to_pylist()
        found = [side([t.decode("utf-8", "replace") for t in texts]) for side in sides]
        spelt = [[b"".join(map(side.tokens.__getitem__, x)) for x in own] for side, own in zip(sides, found)]
        good = [bool(t) and x == y == b" " + t for t, x, y in zip(texts, *spelt)]
        found = [[x if g else [] for x, g in zip(own, good)] for own in found]
        n_a, n_b = (np.array([len(x) for x in own], np.int64) for own in found)
        a, b = (np.fromiter(chain.from_iterable(own), np.int64, n.sum()) for own, n in zip(found, (n_a, n_b)))
        a_length, b_length = lengths[0][a], lengths[1][b]
        # All texts in a row: both sides end together where a text ends.
        ends, a_group, b_group = token_groups(np.cumsum(a_length), np.cumsum(b_length))
        row = np.repeat(np.arange(len(texts)), n_a)
        i, j = end_links(a_length, b_length)
        link, times = np.unique((row[i] * names.ids + a[i]) * names.ids + b[j], return_counts=True)
        of_row, pair = np.divmod(link, names.ids ** 2)
        fields = [pa.array(x, pa.int32()) for x in (*np.divmod(pair, names.ids), times)]
        groups_of = np.bincount(row[np.diff(a_group, prepend=-1) > 0], minlength=len(texts))
        return pa.RecordBatch.from_arrays([
            part.column("doc_id"), pa.array(n_a), pa.array(n_b), pa.array(groups_of, pa.int64()),
            pa.array(np.bincount(row[i], minlength=len(texts)), pa.int64()),
            pa.array(names(a, b, a_group, b_group, n_a + n_b), pa.binary()).cast(pa.string()),
            pa.ListArray.from_arrays(pa.array(np.searchsorted(of_row, np.arange(len(texts) + 1)), pa.int32()),
                                     pa.StructArray.from_arrays(fields, ["a", "b", "times"]))], schema.names)

    return docs.select("doc_id", text_bytes()).mapInArrow(run, schema)


def flat_links(batch: pa.RecordBatch) -> list[np.ndarray]:
    """The batch's links as columns a, b and times, and the row that each belongs to."""
    links = batch.column("links")
    values = links.flatten()
    return [values.field(k).to_numpy().astype(np.int64) for k in range(3)] + [
        np.repeat(np.arange(len(links)), pc.list_value_length(links).to_numpy())]


def link_counts(aligned: DataFrame) -> DataFrame:
    """(a, b, count): how many links of all documents join these ids."""

    def run(batches):
        for batch in batches:
            a, b, times, _ = flat_links(batch)
            pair, at = np.unique(a << 32 | b, return_inverse=True)
            total = np.bincount(at, times, len(pair)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pair >> 32), pa.array(pair & 0xFFFFFFFF), pa.array(total)],
                                             ["a", "b", "count"])

    return (aligned.select("links").mapInArrow(run, "a bigint, b bigint, count bigint")
            .groupBy("a", "b").agg(F.sum("count").alias("count")))


def score_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` with n_best and count_sum in place of its links.

    ``count_sum`` adds up the corpus-wide counts of the document's links; ``n_best`` tells
    how many of them have the highest count of their ``b``, ties included.
    """
    counts = link_counts(aligned).toArrow()
    a, b, count = (counts.column(c).to_numpy() for c in ("a", "b", "count"))
    order = np.argsort(a << 32 | b)
    pair, b, count = (a << 32 | b)[order], b[order], count[order]
    top = np.zeros(b.max(initial=0) + 1, np.int64)
    np.maximum.at(top, b, count)
    best = count == top[b]
    rest = [f for f in aligned.schema.fields if f.name != "links"]
    schema = T.StructType(rest + T._parse_datatype_string("n_best bigint, count_sum bigint").fields)

    def run(batches):
        for batch in batches:
            x, y, times, row = flat_links(batch)
            at = np.searchsorted(pair, x << 32 | y)
            total = lambda value: pa.array(np.bincount(row, value, batch.num_rows).astype(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(f.name) for f in rest]
                                             + [total(times * best[at]), total(times * count[at])], schema.names)

    return aligned.mapInArrow(run, schema)


def alignment_digests(docs: DataFrame, byte_pairs: str, pieces: bytes) -> DataFrame:
    """One row per document: its numbers of tokens, groups and links, how common the
    links are in the corpus, and the SHA-256 of its groups ('' without tokens)."""
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    found = align(docs, byte_pairs, pieces)
    return score_links(staged(found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", digest, "links"), "aligned"))
