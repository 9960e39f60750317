"""Rejects documents that read unlike trusted text, with built-in functions only.

Base rules count what any reader would call junk: too few words, or too many
words inside passages that the text repeats.  All other documents get a score:
the log-likelihood ratio of their hashed n-grams under two multinomials, one of
trusted documents and one of the whole corpus, divided by the number of
n-grams.  The n-grams are every three adjacent characters of the text, with one
space between words and at both ends, so each part of a word and each stray
symbol counts.  A document stays if the score reaches a fixed threshold and few
of its words repeat the word before, which so short n-grams hardly show.

Defined results: null text has no words and fails; rows that repeat are judged
alike; null ids are kept; other columns are ignored; without trusted documents
every score is 0 and the base rules decide; an empty table gives an empty result.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import SPACES, WORD_PATTERN

BUCKETS = 16_384
THRESHOLD = -0.5
# Most trusted documents that the target multinomial is learnt from.
TRUSTED_ROWS = 20_000
WINDOW = 5
SYMBOLS = "[#*$%&|<>]"


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, f"[{SPACES}]+"), "")


def ngrams_of(words: Column) -> Column:
    """Every three adjacent characters of the words with single spaces around them."""
    spaced = F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))
    return F.regexp_extract_all(spaced, F.lit("(?s)(?=(...))"), F.lit(1))


def bucket_of(ngram: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(ngram), F.lit(buckets)).cast("int")


def ngram_weights(docs: DataFrame, trusted: DataFrame, buckets: int = BUCKETS,
                  trusted_rows: int = TRUSTED_ROWS) -> list[float]:
    """log(P_trusted / P_corpus) of each n-gram bucket, both smoothed by one count.

    ``trusted`` holds the doc_id of trusted documents; those with the lowest
    hashes, ``trusted_rows`` at most, make the target.  The corpus counts cover
    every document.
    """
    chosen = (trusted.select("doc_id").where("doc_id is not null").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(trusted_rows)
              .withColumn("_trusted", F.lit(1)))
    counts = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
              .join(F.broadcast(chosen), "doc_id", "left")
              .select("_trusted", F.explode(ngrams_of(words_of(F.col("text")))).alias("ngram"))
              .groupBy(bucket_of(F.col("ngram"), buckets).alias("bucket")).agg(F.count(F.lit(1)).alias("raw"), F.count("_trusted").alias("target")))
    rows = counts.collect()  # one row per bucket at most
    raw, target = sum(r["raw"] for r in rows), sum(r["target"] for r in rows)
    weights = [0.0] * buckets
    if target:
        for r in rows:
            weights[r["bucket"]] = (math.log((r["target"] + 1) / (target + buckets))
                                    - math.log((r["raw"] + 1) / (raw + buckets)))
    return weights


def repeated_words(frame: DataFrame) -> DataFrame:
    """Adds n_repeat_words: words inside a window of five that the text has twice or more."""
    windows = F.transform(F.slice("words", F.lit(1), F.greatest(F.size("words") - (WINDOW - 1), F.lit(0))),
                          lambda w, i: F.xxhash64(w, *[F.get("words", i + k) for k in range(1, WINDOW)]))
    ordered = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    other = lambda j: F.get("_ordered", j).getField("h")
    found = F.filter("_ordered", lambda p, j: F.coalesce(p.h == other(j - 1), F.lit(False))
                     | F.coalesce(p.h == other(j + 1), F.lit(False)))
    start = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).cast("bigint").alias("n"))
    covered = F.aggregate(F.sort_array(F.transform("_found", lambda p: p.i)), start, lambda a, i: F.struct(
        i.alias("last"), (a.n + F.least(F.lit(WINDOW), i - a.last)).alias("n"))).n
    return (frame.withColumn("_windows", windows)
            .withColumn("_ordered", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), ordered))
            .withColumn("_found", found)
            .withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("bigint")))
            .drop("_windows", "_ordered", "_found"))


def judge(docs: DataFrame, weights: list[float], threshold: float = THRESHOLD,
          keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns of every document with its counts, score, base_failed and kept."""
    table = F.split(F.lit(",".join(map(repr, weights))), ",").cast("array<double>")
    score = F.aggregate(ngrams_of(F.col("words")), F.lit(0.0), lambda a, g: a + F.get(table, bucket_of(g, len(weights))))
    echoes = F.size(F.filter("words", lambda w, i: F.coalesce(w == F.get("words", i - 1), F.lit(False))))
    lines = F.filter(F.split("_text", "\n"), lambda x: F.length(F.btrim(x, F.lit(" \t\x0b\f\r"))) > 0)
    kept = [F.col(c).alias(f"_keep_{i}") for i, c in enumerate(keep)]
    frame = (docs.select(*kept, F.coalesce("text", F.lit("")).alias("_text"))
             .withColumn("words", words_of(F.col("_text"))).withColumn("_lines", lines))
    n = F.size("words").cast("bigint")
    chars = F.length(F.array_join("words", "")).cast("bigint")
    return (repeated_words(frame)
            .select(*[F.col(f"_keep_{i}").alias(c) for i, c in enumerate(keep)], n.alias("n_words"),
                    chars.alias("word_chars"),
                    F.regexp_count("_text", F.lit(SYMBOLS)).cast("bigint").alias("n_symbols"),
                    (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
                    "n_repeat_words", echoes.alias("_echoes"),
                    # As many n-grams as characters and spaces between words.
                    F.when(n > 0, score / (chars + n - 1)).otherwise(0.0).alias("score"))
            .withColumn("base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
            .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= threshold)
                        & (100 * F.col("_echoes") <= 20 * F.col("n_words")))
            .drop("_echoes"))


BASE_SQL = rf"""
WITH t AS (SELECT doc_id, coalesce(text, '') AS text,
                  regexp_extract_all(coalesce(text, ''), '{WORD_PATTERN}') AS w FROM documents),
lines AS (SELECT doc_id, count(*) - count(DISTINCT line) AS n FROM
            (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM t)
          WHERE regexp_matches(line, '{WORD_PATTERN}') GROUP BY doc_id),
windows AS (SELECT doc_id, i, count(*) OVER (PARTITION BY doc_id, s) AS times FROM
              (SELECT doc_id, i, w[i:i + 4] AS s FROM
                 (SELECT doc_id, w, unnest(range(1, len(w) - 3)) AS i FROM t))),
repeats AS (SELECT doc_id, count(DISTINCT i + k) AS n FROM windows, range(5) r(k) WHERE times > 1 GROUP BY doc_id)
SELECT t.doc_id, len(w) AS n_words, length(array_to_string(w, '')) AS word_chars,
       length(text) - length(regexp_replace(text, '{SYMBOLS}', '', 'g')) AS n_symbols,
       coalesce(lines.n, 0) AS n_dup_lines, coalesce(repeats.n, 0) AS n_repeat_words,
       len(w) < 10 OR 100 * coalesce(repeats.n, 0) > 20 * len(w) AS base_failed
FROM t LEFT JOIN lines USING (doc_id) LEFT JOIN repeats USING (doc_id)
"""
