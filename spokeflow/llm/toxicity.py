"""Scores texts for abuse, misspelled terms included.

The lexicon is learnt from labelled documents: beginnings and whole words that
toxic documents have and others hardly ever.  It is a trie; the Levenshtein
automaton of a word runs along it, so one pass over the word finds every entry
within one edit.  The joint automaton's states are made as texts need them.
A term counts by how it occurs: exactly or misspelled, and inside a quotation or
not; the labelled documents give each way its weight.

Defined results: null or empty text has no terms and scores the base rate; rows
that repeat are scored alike; null ids are kept and not learnt from; without
labels every score is 0; other columns are ignored; an empty table gives an
empty result.
"""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import map_text, staged, text_bytes
from .jaccard import near_copies

# Most labelled documents that are learnt from.
LABELLED_ROWS = 20_000
STEM = (4, 7)      # lengths of beginnings that may be lexicon entries
LEAST_DOCS = 4     # toxic documents that an entry needs
LEAST_ODDS = 3.5   # log odds of an entry, toxic against clean
LEAST_WEIGHT = 2.0  # ways to occur that tell less are ignored
MOST_MEMBERS = 500_000  # trie nodes in all remembered states of the automaton
CONTEXT = 8        # words on either side that may open and close a quotation
QUOTES = re.compile("[\"“”„«»]")
LETTERS = re.compile(r"[^\W\d_]+")
INNER = re.compile(r"[^\W_](?:.*[^\W_])?")


class FuzzyLexicon:
    """The lexicon's trie and the Levenshtein automaton for one edit, run together."""

    def __init__(self, entries: list[str]):
        self.next, self.entry = [{}], [None]
        for entry in entries:
            node = 0
            for c in entry:
                if c not in self.next[node]:
                    self.next[node][c] = len(self.next)
                    self.next.append({})
                    self.entry.append(None)
                node = self.next[node][c]
            self.entry[node] = entry
        self.forget()

    def forget(self) -> None:
        """Starts again without remembered states, which are made anew when texts need them."""
        self.size = 0
        self.states: dict[frozenset, int] = {}
        self.moves: list[dict[str, int]] = []
        self.members: list[frozenset] = []
        self.found: list[tuple[str, int] | None] = []
        self.start = self.state({0: 0})

    def state(self, nodes: dict[int, int]) -> int:
        """The number of a set of trie nodes, each with the edits spent so far."""
        for node, edits in list(nodes.items()):
            if edits == 0:  # a letter of the entry is missing in the word
                for child in self.next[node].values():
                    nodes.setdefault(child, 1)
        key = frozenset(nodes.items())
        if key not in self.states:
            self.states[key] = len(self.moves)
            self.moves.append({})
            self.members.append(key)
            self.size += len(key)
            hits = [(edits, self.entry[node]) for node, edits in nodes.items() if self.entry[node]]
            self.found.append(min(hits)[::-1] if hits else None)
        return self.states[key]

    def move(self, state: int, c: str) -> int:
        nodes: dict[int, int] = {}
        put = lambda node, edits: nodes.__setitem__(node, min(edits, nodes.get(node, edits)))
        for node, edits in self.members[state]:
            if c in self.next[node]:
                put(self.next[node][c], edits)
            if edits == 0:
                put(node, 1)  # an extra letter in the word
                for child in self.next[node].values():
                    put(child, 1)  # another letter
        self.moves[state][c] = to = self.state(nodes)
        return to

    def match(self, word: str) -> tuple[str, int] | None:
        """The entry that the word begins with and its edits, exact ones first."""
        if self.size > MOST_MEMBERS:
            self.forget()
        state, best = self.start, None
        for c in word:
            state = self.moves[state].get(c) if c in self.moves[state] else self.move(state, c)
            if not self.members[state]:
                break
            if (hit := self.found[state]) and (best is None or hit[1] <= best[1]):
                best = hit
        return best


class Terms(dict):
    """Lexicon match of each word seen, remembered up to a bounded number of words."""

    def __init__(self, entries: list[str]):
        self.lexicon = FuzzyLexicon(entries)

    def __missing__(self, word: str) -> tuple[tuple[str, int], ...]:
        """The entries in each run of letters, and in the word with the digits and signs between them."""
        if len(self) >= 300_000:
            self.clear()
        edits: dict[str, int] = {}
        for part in {*LETTERS.findall(word), *INNER.findall(word)}:
            if hit := self.lexicon.match(part):
                edits[hit[0]] = min(hit[1], edits.get(*hit))
        value = self[word] = tuple(edits.items())
        return value

    def of(self, text: bytes) -> list[str]:
        """The ways in which terms occur: ``entry/edits/quoted``."""
        words = text.decode("utf-8", "replace").lower().split()
        found = set()
        for i, hits in enumerate(map(self.__getitem__, words)):
            if hits:
                before = sum(len(QUOTES.findall(w)) for w in words[max(0, i - CONTEXT):i])
                after = any(QUOTES.search(w) for w in words[i:i + CONTEXT + 1])
                found.update(f"{entry}/{edits}/{int(before % 2 == 1 and after)}" for entry, edits in hits)
        return sorted(found)


def log_odds(toxic: int, clean: int, n_toxic: int, n_clean: int) -> float:
    return math.log((toxic + 0.5) / (n_toxic + 1)) - math.log((clean + 0.5) / (n_clean + 1))


def learn(docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> tuple[list[str], dict[str, float], float]:
    """Lexicon entries, the weight of each way they occur, and the base rate's log odds.

    ``labels``: doc_id and toxic (0 or 1).  Those with the lowest hashes, ``rows`` at most, count.
    Near copies with the same label count once; a text never gives way to one with the other label.
    """
    chosen = (labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))

    labelled = staged(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                      .select(F.monotonically_increasing_id().alias("doc_id"), "toxic", "text"), "labelled")
    # One of a group of near copies is enough to learn from, or their own words would fill the lexicon.
    shown = (near_copies(labelled).join(labelled.select("doc_id", "toxic"), "doc_id")
             .groupBy("component_id", "toxic").agg(F.min("doc_id").alias("doc_id")))
    known = staged(labelled.join(shown.select("doc_id"), "doc_id", "left_semi").select("toxic", text_bytes()), "examples")
    n = {r["toxic"]: r["n"] for r in known.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    toxic, clean = n.get(1, 0), n.get(0, 0)
    if not toxic or not clean:
        return [], {}, math.inf if toxic else -math.inf

    def stems(text: bytes) -> tuple:
        words = set(LETTERS.findall(text.decode("utf-8", "replace").lower()))
        return ([*{w[:k] for w in words for k in range(STEM[0], STEM[1] + 1) if len(w) >= k}],)

    def odds(frame: DataFrame) -> DataFrame:
        """Documents of either kind that have each feature; the frequent ones in toxic documents."""
        return (frame.select("toxic", F.explode("found").alias("f")).groupBy("f")
                .agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c")))

    counted = (odds(map_text(known, "found array<string>", lambda: stems)).where(F.col("t") >= LEAST_DOCS)
               .where(F.log((F.col("t") + 0.5) / (toxic + 1)) - F.log((F.col("c") + 0.5) / (clean + 1)) >= LEAST_ODDS)
               .collect())  # bounded by the number of labelled documents
    toxic_docs = {r["f"]: r["t"] for r in counted}
    # The shortest beginning stands for all longer ones.
    shortest = [f for f in toxic_docs if not any(f[:k] in toxic_docs for k in range(STEM[0], len(f)))]
    entries = sorted(shortest, key=lambda f: (-toxic_docs[f], f))
    ways = odds(map_text(known, "found array<string>", lambda: lambda t, terms=Terms(entries): (terms.of(t),)))
    weights = {r["f"]: log_odds(r["t"], r["c"], toxic, clean) for r in ways.collect()}
    weights = {f: w if w >= LEAST_WEIGHT else 0.0 for f, w in weights.items()}
    return entries, weights, math.log(toxic / clean)


def score(docs: DataFrame, entries: list[str], weights: dict[str, float], base: float) -> DataFrame:
    """One row per document: doc_id, score (0 to 1), predicted, terms.

    A way in which no labelled document has a term weighs as much as the mean of
    its kind: exact or misspelled, quoted or not.
    """
    kinds: Counter = Counter()
    for way, w in weights.items():
        kinds[way.partition("/")[2]] += w
    number = Counter(way.partition("/")[2] for way in weights)
    mean = {k: kinds[k] / number[k] for k in number}

    def start():
        terms = Terms(entries)

        def work(text: bytes) -> tuple:
            found = terms.of(text)
            total = base + sum(weights.get(w, mean.get(w.partition("/")[2], 0.0)) for w in found)
            value = 1 / (1 + math.exp(-max(-700.0, min(700.0, total))))
            return value, int(value >= 0.5), found

        return work

    return map_text(docs.select("doc_id", text_bytes()), "score double, predicted int, terms array<string>", start)
