"""Finds credentials in texts with built-in functions only.

Three patterns catch assignments, access keys and long hexadecimal strings.  A
battery of randomness tests finds more: for every long token it infers the
encoding (hexadecimal, alphanumeric in one case, or base 64) and tests whether
the characters are spread evenly over its alphabet (chi-squared), change
between letters, capitals and digits as often as chance would (runs), and
follow each other without correlation.  A token that passes all three may still
be a word; how unlikely ordinary text is to change classes so often gives a
probability that falls with length, and a false-discovery limit over all tokens of
the corpus decides.

Defined results: null text is empty and has no spans; rows that repeat are
scanned alike; null ids are kept; other columns are ignored; an empty table
gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import staged

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Equal to all runs of the pattern that are long enough.
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}"
TOKEN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
KINDS = ("assign", "access", "hex", "random")
LEAST_ASSIGNED = 6

# Share of neighbouring characters in ordinary long words that differ in class.
TEXT_CHANGES = 0.05
TEST_LIMIT = 3.3  # standard deviations: each test rejects one random token in a thousand
FALSE_SHARE = 0.01
BINS = 400


def spans(text: Column, pattern: str, kind: int, group: int = 0) -> Column:
    """Array of (start, kind, end, part) of the matches, in code points."""
    between, whole = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    part = whole if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    rows = F.arrays_zip(F.slice(between, F.lit(1), F.size(whole)).alias("gap"), whole.alias("whole"), part.alias("part"))
    none = F.array().cast("array<struct<start:int,kind:int,end:int,part:string>>")

    def step(a: Column, m: Column) -> Column:
        start = a.at + F.length(m["gap"])
        end = start + F.length(m["whole"])
        return F.struct(end.alias("at"), F.concat(a.found, F.array(F.struct(
            start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), m["part"].alias("part")))).alias("found"))

    found = F.aggregate(rows, F.struct(F.lit(0).alias("at"), none.alias("found")), step, lambda a: a.found)
    return F.when(F.regexp_like(text, F.lit(pattern)), found).otherwise(none)


def randomness(token: Column) -> Column:
    """-log10 of the probability that ordinary text looks like this, 0 if a test rejects randomness."""
    n = F.length(token).cast("double")
    is_ = lambda pattern: F.regexp_like(token, F.lit(pattern))
    # Sizes of the alphabet and its share of digits, capitals and small letters.
    size, change = F.lit(64.0), F.lit(0.64)
    for pattern, k, c in ((r"^([a-z0-9]+|[A-Z0-9]+)$", 36.0, 0.40), (r"^([a-f0-9]+|[A-F0-9]+)$", 16.0, 0.47)):
        size, change = F.when(is_(pattern), k).otherwise(size), F.when(is_(pattern), c).otherwise(change)
    chars = F.filter(F.split(token, ""), lambda c: c != "")
    squares = F.aggregate(F.array_distinct(chars), F.lit(0.0), lambda a, c: a + F.pow(
        n - F.length(F.replace(token, c, F.lit(""))), F.lit(2)))
    even = (size * squares / n - n - (size - 1)) / F.sqrt(2 * (size - 1))
    classes = F.regexp_replace(F.regexp_replace(F.regexp_replace(token, "[0-9]", "0"), "[A-Z]", "A"), "[^0A]", "a")
    changes = F.regexp_count(classes, F.lit("(?<=0)[Aa]|(?<=A)[0a]|(?<=a)[0A]")).cast("double")
    runs = (change * (n - 1) - changes) / F.sqrt((n - 1) * change * (1 - change))
    codes = F.transform(chars, lambda c: F.ascii(c).cast("double"))
    total = lambda array: F.aggregate(array, F.lit(0.0), lambda a, x: a + x)
    mean = total(codes) / n
    spread = total(F.transform(codes, lambda c: (c - mean) * (c - mean)))
    # Products of neighbours; the last has none.
    follow = total(F.zip_with(F.slice(codes, F.lit(1), F.size(codes) - 1), F.slice(codes, F.lit(2), F.size(codes) - 1),
                              lambda a, b: (a - mean) * (b - mean)))
    serial = F.abs(follow / F.nullif(spread, F.lit(0.0))) * F.sqrt(n)
    share = F.least(changes / (n - 1), F.lit(0.999))
    # Chernoff's bound of the binomial tail.
    unlikely = (n - 1) * (share * F.log(share / TEXT_CHANGES) + (1 - share) * F.log((1 - share) / (1 - TEXT_CHANGES)))
    random = (even < TEST_LIMIT) & (runs < TEST_LIMIT) & (serial < TEST_LIMIT) & (share > TEXT_CHANGES)
    return F.when(random, unlikely / F.log(F.lit(10.0))).otherwise(0.0)


def discovery_limit(scores: DataFrame, share: float = FALSE_SHARE) -> float:
    """The least score at which false discoveries stay below ``share`` of all (Benjamini-Hochberg)."""
    counts = {r["bin"]: r["n"] for r in scores.groupBy(F.least(F.floor("score"), F.lit(BINS)).alias("bin"))
              .agg(F.count(F.lit(1)).alias("n")).collect()}
    total, found, limit = sum(counts.values()), 0, float("inf")
    for bin_ in sorted(counts, reverse=True):
        found += counts[bin_]
        if bin_ > 0 and total * 10.0 ** -bin_ <= share * found:
            limit = float(bin_)
    return limit


def find_secrets(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_assign, n_access, n_hex, base_sha256, spans, n_random."""
    text = F.col("_text")
    base = F.concat(F.filter(spans(text, ASSIGN, 0, 2), lambda s: F.length(s.part) >= LEAST_ASSIGNED),
                    spans(text, ACCESS, 1), spans(text, HEX, 2))
    bare = lambda s: F.struct(s.start.alias("start"), s.kind.alias("kind"), s.end.alias("end"))
    apart = lambda s: ~F.exists("base", lambda b: (b.start < s.end) & (s.start < b.end))
    scanned = staged(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("_text"))
                     .select("doc_id", F.sort_array(F.transform(base, bare)).alias("base"),
                             spans(text, TOKEN, 3).alias("tokens"))
                     .select("doc_id", "base", F.transform("tokens", lambda s: F.struct(
                         bare(s).alias("span"), F.when(apart(s), randomness(s.part)).otherwise(0.0).alias("score")))
                         .alias("tokens")), "secrets")
    limit = discovery_limit(scanned.select(F.explode("tokens").alias("t")).select("t.score"))
    more = F.transform(F.filter("tokens", lambda t: t.score >= limit), lambda t: t.span)
    names = F.array(*map(F.lit, KINDS))
    text_of = lambda array: F.array_join(F.transform(array, lambda s: F.concat_ws(
        ":", F.get(names, s.kind), s.start.cast("string"), s.end.cast("string"))), ",")
    count = lambda kind: F.size(F.filter("all", lambda s: s.kind == kind)).cast("bigint")
    return (scanned.withColumn("all", F.sort_array(F.concat("base", more)))
            .select("doc_id", *[count(i).alias(f"n_{k}") for i, k in enumerate(KINDS[:3])],
                    F.sha2(text_of("base"), 256).alias("base_sha256"), text_of("all").alias("spans"),
                    count(3).alias("n_random")))
