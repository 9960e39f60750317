"""Token alignment against brute force, on made-up texts."""

import hashlib
from collections import Counter

import numpy as np
import pytest

from spokeflow.llm import alignment
from spokeflow.llm.queries import BYTE_PAIRS_FILE, PIECES_FILE, file_bytes

TEXTS = ["Hello world", None, "", " ", "é漢字☃ naïve  café", "<|endoftext|> and </s> are text", "a\n\n\tb   c", "Hello world",
         "▁is no space", "x" * 3000, "unbelievable tokenizations " * 40, " " * 5000 + "end", "\u0000\r\n "]


@pytest.fixture(scope="module")
def tokenizers():
    return file_bytes(BYTE_PAIRS_FILE).decode(), file_bytes(PIECES_FILE)


def brute_force(texts, byte_pairs, pieces):
    """Counts, links and groups of each text, from the tokenizers' own libraries."""
    import sentencepiece
    from tokenizers import Tokenizer

    a_side = Tokenizer.from_str(byte_pairs)
    a_side.encode_special_tokens = True
    b_side = sentencepiece.SentencePieceProcessor(model_proto=pieces)
    a_bytes, b_bytes = alignment.BytePairs(byte_pairs).tokens, alignment.Pieces(pieces).tokens
    found = []
    for text in texts:
        whole = (" " + (text or "")).encode()
        a = a_side.encode(whole.decode(), add_special_tokens=False).ids if text else []
        b = b_side.encode(text) if text else []
        if any(b"".join(map(side.__getitem__, ids)) != whole for side, ids in ((a_bytes, a), (b_bytes, b))):
            a = b = []
        groups, links, left, right = [], [], [[], 0], [[], 0]
        b_rest = list(b)
        for token in a:
            left = [left[0] + [token], left[1] + len(a_bytes[token])]
            while right[1] < left[1]:
                token = b_rest.pop(0)
                right = [right[0] + [token], right[1] + len(b_bytes[token])]
            if left[1] == right[1]:
                links.append((left[0][-1], right[0][-1]))
                groups.append("|".join(",".join(map(str, side)) for side in (left[0], right[0])))
                left[0], right[0] = [], []
        found.append((len(a), len(b), links, ";".join(groups)))
    return found


def test_documents_equal_brute_force(spark, tokenizers):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, links int")
    expected = brute_force(TEXTS, *tokenizers)
    counts = Counter(link for _, _, links, _ in expected for link in links)
    top = {b: max(n for (_, y), n in counts.items() if y == b) for _, b in counts}
    rows = {r["doc_id"]: r for r in alignment.alignment_digests(docs, *tokenizers).collect()}
    assert len(rows) == len(TEXTS)
    for i, (n_a, n_b, links, groups) in enumerate(expected):
        r = rows[i]
        assert (r["n_a"], r["n_b"], r["n_groups"], r["n_links"]) == (n_a, n_b, groups.count("|"), len(links))
        assert r["groups_sha256"] == (hashlib.sha256(groups.encode()).hexdigest() if n_a else "")
        assert (r["n_best"], r["count_sum"]) == (sum(counts[x] == top[x[1]] for x in links), sum(counts[x] for x in links))
    assert rows[0]["n_a"] and not rows[1]["n_a"] and not rows[8]["n_a"]


def test_odd_tables(spark, tokenizers):
    docs = spark.createDataFrame([(None, "a b"), (None, "a b"), (7, "a b")], "doc_id long, text string")
    assert [r["count_sum"] for r in alignment.alignment_digests(docs, *tokenizers).collect()] == [6, 6, 6]
    assert alignment.alignment_digests(docs.limit(0), *tokenizers).count() == 0


def test_products_of_incidence_matrices():
    draw = np.random.default_rng(4)
    for _ in range(200):
        a, b = (np.diff(np.append(0, np.append(np.sort(draw.choice(np.arange(1, 30), 8, False)), 30))) for _ in "ab")
        dense = lambda lengths: np.repeat(np.eye(len(lengths), dtype=int), lengths, axis=1)
        shared = dense(a) @ dense(b).T
        i, j, value = alignment.overlap_links(a, b)
        assert np.array_equal(np.stack(np.nonzero(shared)), [i, j]) and np.array_equal(shared[i, j], value)
        ends = sorted(set(np.cumsum(a)) & set(np.cumsum(b)))
        group = lambda lengths: np.searchsorted(ends, np.cumsum(lengths))
        same = group(a)[:, None] == group(b)
        assert np.array_equal(np.stack(np.nonzero(same)), alignment.group_links(a, b))
