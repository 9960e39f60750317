"""The corpus operators against brute force on small tables with odd rows."""

import hashlib
import itertools
import math
import os
import random
import re
import string
import zlib
from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from spokeflow.llm import exact, jaccard, mixing, packing, passages, quality, secrets, token_counts, toxicity, urls
from spokeflow.llm.queries import PIECES_FILE, tokenizer_json

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, row long, name string"


def made_texts():
    """Made-up texts: copies, near copies, shared passages, junk, nothing, and one long text."""
    draw = random.Random(5)
    words = ["".join(draw.choices("aeilnorst", k=draw.randint(2, 7))) for _ in range(400)]
    prose = lambda n: " ".join(draw.choices(words, k=n))
    base, passage = prose(120).split(), prose(60)
    near = [" ".join(base[:k] + [w] + base[k + 1:]) for k, w in zip(range(5, 95, 9), words)]
    return ([None, "", " \n\t", "a", "A b", "a  B", prose(3000), prose(3000).replace(" ", "\n")]
            + [" ".join(base)] * 3 + near + [prose(20) + " " + passage + ". " + prose(15) for _ in range(5)]
            + ["x y z w v " * 12, "word*** " * 3 + prose(9), "é ß ñ 漢字 ☃ " * 4] + [prose(30) for _ in range(25)])


@pytest.fixture(scope="module")
def rows():
    texts = made_texts()
    return [(i, t, None if i % 11 == 0 else f"s{i % 4}", 7, "clash") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("docs") / "documents.parquet")
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def odd(spark, rows):
    """Repeated rows and null ids."""
    return spark.createDataFrame(rows[:12] + rows[:12] + [(None, "a b c", None, 1, None)] * 2, SCHEMA)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def sql(spark, docs, text):
    documents = docs.select("doc_id", "text").toPandas()  # read by name in the query
    assert len(documents)
    return sorted(duckdb.sql(text).fetchall())


def test_exact_copies(spark, docs, odd):
    got = exact.exact_copies(docs, block_bytes=64).drop("row")
    assert sorted(map(tuple, got.collect())) == sql(spark, docs, exact.COPIES_SQL)
    assert exact.drop_exact_copies(docs).columns == docs.columns
    again = exact.exact_copies(odd).collect()
    assert len(again) == 26 and len({r["text_sha256"] for r in again}) == sum(r["kept"] for r in again)


def test_exact_copies_when_files_are_split_anew(spark, docs, rows):
    kept = exact.drop_exact_copies(docs)
    settings = {"spark.sql.files.minPartitionNum": "1", "spark.sql.files.openCostInBytes": "0"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        got = [r["text"] or "" for r in kept.collect()]
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert sorted(got) == sorted({r[1] or "" for r in rows})


def test_quality_counts_and_verdict(spark, docs, odd):
    weights = quality.ngram_weights(docs, docs.where("doc_id > 30").select("doc_id"))
    got = quality.judge(docs, weights)
    counts = got.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert sorted(map(tuple, counts.collect())) == sql(spark, docs, quality.BASE_SQL)
    assert not any(r["kept"] for r in got.where("base_failed").collect())
    assert quality.judge(odd, weights).count() == 26
    assert set(quality.ngram_weights(docs, docs.where("false"))) == {0.0}


def test_quality_reads_the_whole_text(spark):
    # Made-up prose; junk has signs before its words, or says every word twice.
    draw = random.Random(8)
    words = ["".join(draw.choices("aeilnorst", k=draw.randint(3, 7))) for _ in range(300)]
    texts = [draw.choices(words, k=60) for _ in range(90)]
    texts[60:75] = [[draw.choice(["###", "%%%", "&&&"]) + w for w in t] for t in texts[60:75]]
    texts[75:] = [[w for w in t for _ in range(2)] for t in texts[75:]]
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    weights = quality.ngram_weights(table, table.where("doc_id < 40").select("doc_id"))
    got = quality.judge(table, weights).collect()
    assert sorted(r["doc_id"] for r in got if r["kept"]) == list(range(60))
    assert not any(r["base_failed"] for r in got)
    ngrams = spark.range(1).select(quality.ngrams_of(quality.words_of(F.lit(" é\n b☃ "))).alias("n")).first()["n"]
    assert ngrams == [" é ", "é b", " b☃", "b☃ "]


def test_packing_is_whole_and_tight(docs, odd, rows):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(tokenizer_json())
    for table, number in ((docs, len(rows)), (odd, 26)):
        pieces = packing.pack(table, tokenizer_json(), max_tokens=512).collect()
        assert sum(p["start"] == 0 for p in pieces) == number
        sequences = {}
        for p in pieces:
            sequences.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
        for own in sequences.values():
            at = 0
            for offset, length in sorted(own):
                assert offset == at
                at += length
            assert at <= 512
        assert len(sequences) <= -(-sum(p["length"] for p in pieces) // 512) + 1
    texts = {r[0]: r[1] or "" for r in rows}
    for p in packing.pack(docs, tokenizer_json(), max_tokens=512).collect():
        ids = tokenizer.encode(texts[p["doc_id"]], add_special_tokens=False).ids + [0]
        part = np.array(ids[p["start"]:p["start"] + 512], "<u4")
        assert (len(part), zlib.crc32(part.tobytes())) == (p["length"], p["ids_crc32"])


def test_fullest_combination_equals_brute_force():
    draw = random.Random(3)
    for _ in range(200):
        supply = Counter(draw.randint(1, 30) for _ in range(8))
        chosen = packing.fullest_combination(supply, 40)
        fills = {max(supply)}
        left = supply - Counter([max(supply)])
        for n in left.elements():
            fills |= {f + n for f in fills}
        assert sum(n * k for n, k in chosen.items()) == max(f for f in fills if f <= 40)
        assert all(k <= supply[n] for n, k in chosen.items())


def test_mixing_reaches_targets(docs, odd, rows):
    got = mixing.mix(docs).collect()
    assert sorted(r["doc_id"] for r in got) == [r[0] for r in rows]
    again = {r["doc_id"]: r["copies"] for r in mixing.mix(docs.repartition(5)).collect()}
    assert again == {r["doc_id"]: r["copies"] for r in got} and max(again.values()) <= 3
    assert all(r["size"] == len(WORD.findall(rows[r["doc_id"]][1] or "")) for r in got)
    assert mixing.mix(odd).count() == 26


def test_source_targets():
    assert mixing.source_targets({"a": 80, "b": 80, None: 0}) == {"a": 160 * 5 / 7, "b": 160 * 2 / 7, None: 0}
    assert mixing.source_targets({"a": 10, "b": 90}) == {"a": 30, "b": 70}


def test_flight_in_blocks_keeps_sums(monkeypatch, docs, spark):
    monkeypatch.setattr(mixing, "BLOCK_ROWS", 50)
    many = spark.range(2000).selectExpr("id AS doc_id", "repeat('w ', cast(5 + id % 90 as int)) AS text",
                                        "concat('s', id % 3) AS source")
    total = {}
    for r in mixing.mix(many).collect():
        taken, _ = total.get(r["source"], (0, 0))
        total[r["source"]] = taken + r["copies"] * r["size"], r["target"]
    assert all(abs(taken / target - 1) < 0.01 for taken, target in total.values())


@pytest.mark.parametrize("percent", [50, 80, 90])
def test_similar_sets_share_an_index_part(percent):
    draw, tried = np.random.default_rng(1), 0
    for _ in range(2000):
        size = int(np.exp(draw.uniform(0, 7)))
        differ = int(draw.integers(0, (100 - percent) * size // percent + 1))
        gone = min(int(draw.integers(0, differ + 1)), size - 1)
        a = draw.integers(0, 1 << 64, size, np.uint64)
        b = np.unique(np.concatenate([a[gone:], draw.integers(0, 1 << 64, differ - gone, np.uint64)]))
        a = np.unique(a)
        both = len(np.intersect1d(a, b))
        if 100 * both >= percent * (len(a) + len(b) - both):
            tried += 1
            assert np.intersect1d(jaccard.index_parts(a, percent), jaccard.index_parts(b, percent)).size
    assert tried > 1000


@pytest.mark.parametrize("cell_load", [3 * jaccard.LEAST_LOAD, jaccard.CELL_LOAD])
def test_near_copies(monkeypatch, docs, odd, rows, cell_load):
    monkeypatch.setattr(jaccard, "CELL_LOAD", cell_load)
    sets = {}
    for i, text, *_ in rows:
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k:k + 3]) for k in range(max(1, len(w) - 2))} if w else set()
    root = {i: i for i in sets}
    for a in sets:
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    got = by_id(jaccard.near_copies(docs, width=3, percent=90))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in got.items()} == \
        {i: (len(sets[i]), root[i]) for i in sets}
    assert jaccard.near_copies(odd).count() == 26


def test_repeated_passages(docs, odd, rows):
    seen, got = set(), by_id(passages.remove_repeated_passages(docs))
    for i, text, *_ in rows:
        words = WORD.findall(text or "")
        windows = [tuple(words[k:k + 50]) for k in range(len(words) - 49)]
        gone = {k + j for k, w in enumerate(windows) if w in seen for j in range(50)}
        seen.update(windows)
        kept = " ".join(w for k, w in enumerate(words) if k not in gone).encode()
        assert (got[i]["n_words"], got[i]["n_removed"]) == (len(words), len(gone))
        assert got[i]["kept_sha256"] == hashlib.sha256(kept).hexdigest() and got[i]["kept_text"] == kept
    assert sum(r["n_removed"] for r in got.values()) > 0
    assert passages.remove_repeated_passages(odd).count() == 26


def test_secrets(spark):
    # Made-up credentials for the test.
    draw = random.Random(1)
    random_token = "".join(draw.choices(string.ascii_letters + string.digits, k=44))
    texts = [f"see {random_token} here", 'é Password: "abc12345" ok token=x', "AKIA" + "Q7" * 9,
             "f" * 23 + " " + "0a" * 13, "antidisestablishmentarianism " * 3, None, ""]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = by_id(secrets.find_secrets(table))
    assert [got[i]["spans"] for i in range(7)] == [
        "random:4:48", "assign:2:21", "access:0:22", "hex:24:50", "", "", ""]
    assert got[6]["base_sha256"] == hashlib.sha256(b"").hexdigest()
    assert secrets.find_secrets(table.where("false")).count() == 0


def test_toxicity_on_held_out_rows(spark):
    # Made-up insults for the test.
    draw = random.Random(2)
    plain = ["".join(draw.choices("aeioumnrst", k=5)) for _ in range(300)]
    def text(toxic):
        words = draw.choices(plain, k=40)
        if toxic:
            words[draw.randrange(40)] = draw.choice(["blockhead", "dumbwit", "blockhaed", "dumwit"])
        return " ".join(words)
    table = spark.createDataFrame([(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(600)],
                                  "doc_id long, text string, toxic int")
    model = toxicity.learn(table, table.where("doc_id < 400").select("doc_id", "toxic"))
    got = toxicity.score(table, *model).where("doc_id >= 400").collect()
    assert sum(r["predicted"] == (r["doc_id"] % 4 == 0) for r in got) >= 190
    nothing = toxicity.score(spark.createDataFrame([(None, None), (1, "")], "doc_id long, text string"), *model)
    assert all(0 <= r["score"] < 0.5 for r in nothing.collect())


def test_fuzzy_lexicon_equals_edit_distance():
    def within_one(entry, word):
        ways = {entry} | {entry[:i] + entry[i + 1:] for i in range(len(entry))}
        ways |= {entry[:i] + c + entry[i + k:] for i in range(len(entry) + 1) for c in "abc" for k in (0, 1)}
        return any(word.startswith(w) for w in ways)
    draw = random.Random(4)
    entries = ["abca", "bcabb", "ccba"]
    lexicon = toxicity.FuzzyLexicon(entries)
    for _ in range(2000):
        word = "".join(draw.choices("abc", k=draw.randint(1, 8)))
        assert (lexicon.match(word) is not None) == any(within_one(e, word) for e in entries), word


def test_terms_inside_words_with_signs():
    # Made-up spellings for the test.
    terms = toxicity.Terms(["idiot", "clown"])
    assert [terms.of(t.encode()) for t in ("l'idiot", "id1ot", "(cl0wn)", "idiot-clown!", "4 x-y")] == [
        ["idiot/0/0"], ["idiot/1/0"], ["clown/1/0"], ["clown/0/0", "idiot/0/0"], []]


def test_rare_terms_stay_in_the_lexicon(spark, monkeypatch):
    # Made-up insults: each of 150 is in 4 of 600 toxic documents.
    draw = random.Random(6)
    insults = ["".join(p) for p in draw.sample(list(itertools.product("bdgk", repeat=7)), 150)]
    plain = ["".join(draw.choices("aeioumnrst", k=5)) for _ in range(300)]
    texts = [" ".join(draw.choices(plain, k=12) + [insults[i % 150]] * (i < 600)) for i in range(3300)]
    table = spark.createDataFrame([(i, t, int(i < 600)) for i, t in enumerate(texts)], "doc_id long, text string, toxic int")
    entries, *_ = toxicity.learn(table, table.select("doc_id", "toxic"))
    assert all(any(w.startswith(e) for e in entries) for w in insults)
    whole = toxicity.FuzzyLexicon(entries)
    expected = [whole.match(w[1:]) for w in insults]
    monkeypatch.setattr(toxicity, "MOST_MEMBERS", 100)
    small = toxicity.FuzzyLexicon(entries)
    assert [small.match(w[1:]) for w in insults] == expected


def test_toxic_texts_do_not_give_way_to_clean_ones(spark):
    # Made-up insult for the test.  All texts share a passage; each toxic one also has a clean near copy.
    draw = random.Random(3)
    words = lambda n: ["".join(draw.choices("aeioumnrst", k=5)) for _ in range(n)]
    shared, rows = words(30), []
    for _ in range(12):
        own = words(30)
        rows += [(" ".join(shared + own + ["blockhead"]), 1), (" ".join(shared + own), 0)]
        rows += [(" ".join(shared + words(30)), 0)] * 3
    copied = " ".join(words(40))
    rows += [(f"{copied} {w}", 1) for w in words(9)]
    table = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, text string, toxic int")
    entries, _, base = toxicity.learn(table, table.select("doc_id", "toxic"))
    assert entries == ["bloc"]  # no word of the nine near copies
    assert base == pytest.approx(math.log((12 + 1) / (12 + 12)))


def test_url_rules(spark):
    pages = [(1, "https://www.Example.org/es/a?x"), (2, "http://example.org/en/12#y"), (3, "http://my-example.org/en/1"),
             (4, "https://a.com/de/"), (5, "https://a.com/fr/x"), (6, "https://a.net/de/"), (7, "https://org"),
             (8, "no url"), (9, None), (9, None), (None, "http://b.org/")]
    table = spark.createDataFrame(pages, "page_id long, url string")
    rules = spark.createDataFrame(urls.RULES, "verdict string, host string, path string")
    got = {r["page_id"]: (r["host"], r["rule"], r["verdict"]) for r in urls.judge_urls(table, rules).collect()}
    assert got == {1: ("www.example.org", "example.org/es/", "block"), 2: ("example.org", "example.org/en/1", "block"),
                   3: ("my-example.org", "org/", "allow"), 4: ("a.com", "com/de/", "block"),
                   5: ("a.com", "com/fr/", "allow"), 6: ("a.net", None, "allow"), 7: ("org", None, "allow"),
                   8: ("", None, "allow"), 9: ("", None, "allow"), None: ("b.org", "org/", "allow")}
    assert urls.judge_urls(table.where("false"), rules).count() == 0


def test_url_rules_in_many_ranges_equal_brute_force(spark):
    draw = random.Random(3)
    hosts = ["org", "a.org", "b.a.org", "ba.org", "com", "x.com", "com.x", ""]
    paths = ["", "/", "/d", "/de/", "/de/1", "/é"]
    rules = sorted({(h, p): ("allow" if draw.random() < 0.5 else "block", h, p)
                    for h in hosts[:-1] for p in paths if draw.random() < 0.5}.values())
    # One url holds a third of the rows.
    pages = [(i, f"s://{draw.choice(hosts)}{draw.choice(paths)}?q") for i in range(400)] + [(None, "s://b.a.org/de/1")] * 200

    def judged(url):
        host, slash, path = url[4:-2 if url.endswith("?q") else None].partition("/")
        fits = [(len(h + p), len(h), h + p, v) for v, h, p in rules
                if ("." + host).endswith("." + h) and (slash + path).startswith(p)]
        return max(fits)[2:] if fits else (None, "allow")

    want = sorted(repr((i, *judged(u))) for i, u in pages)
    table = spark.createDataFrame(pages, "page_id long, url string").selectExpr("*", "'x' AS host", "1 AS key", "2 AS slice")
    named = spark.createDataFrame(rules, "verdict string, host string, path string")
    for range_rows, most in ((50_000, 1_000), (20, 1_000), (20, 4)):
        got = urls.judge_urls(table, named, range_rows=range_rows, most_ranges=most)
        assert sorted(repr((r["page_id"], r["rule"], r["verdict"])) for r in got.collect()) == want


def test_token_counts_equal_the_tokenizer(docs, rows):
    from tokenizers import Tokenizer, models, pre_tokenizers
    pieces = token_counts.piece_scores(os.path.join(os.environ["TOKENIZER_DIR"], PIECES_FILE))
    tokenizer = Tokenizer(models.Unigram([("<unk>", 0.0)] + pieces, 0, False))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [pre_tokenizers.Split(" ", "removed"), pre_tokenizers.Metaspace("▁", "always", True)])
    for i, r in by_id(token_counts.count_tokens(docs, pieces)).items():
        words = " ".join(WORD.findall(rows[i][1] or ""))
        assert r["n_tokens"] == len(tokenizer.encode(words).ids)


def test_empty_table(docs):
    none = docs.where("false")
    assert exact.exact_copies(none).count() == jaccard.near_copies(none).count() == mixing.mix(none).count() == 0
    assert packing.pack(none, tokenizer_json()).count() == passages.remove_repeated_passages(none).count() == 0
