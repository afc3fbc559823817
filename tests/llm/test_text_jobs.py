"""Lexical search, token counts and fill-in-the-middle against plain versions of themselves. All texts are made up for the tests."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import pytest
from tokenizers import Tokenizer

from twinsync.llm.fill_in_middle import CHUNK, rearrange_documents, restore_text
from twinsync.llm.lexical_search import search_text
from twinsync.llm.token_counts import LONG, TokenCounter, count_tokens

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
#: Columns named like results and like the operators' own columns.
DOCS = "doc_id long, text string, size string, block int, rank int, place int, n_tokens string, form int"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    word = lambda: rng.choice(["the", "The", "of", "éa", "漢字", "x1", "don't", "a-b", "zz", "qu"]) + rng.choice(["", "", "s", ",", " "])
    line = lambda n: "".join(word() + rng.choice([" ", " ", "  ", "\n", "\t "]) for _ in range(n))
    return [None, "", " \n ", "?!", "one", "<P> the", "a <|endoftext|> b", line(3 * CHUNK), *[line(rng.randint(1, 80)) for _ in range(60)]]


@pytest.fixture(scope="module")
def rows(texts):
    """Odd rows too: ids that are null or repeated, and a row given three times."""
    return [*enumerate(texts), (9, texts[9]), (9, texts[9]), (12, "another text with the id"), (None, "the of zz"), (None, "the of zz")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*r, "x", 1, 2, 3, "y", 4) for r in rows], DOCS).repartition(5).cache()


def ranked(rows, items, k):
    """Search by the scoring formula alone."""
    lower = lambda s: re.sub("[A-Z]", lambda m: m[0].lower(), s or "")
    terms = lambda s: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(s))
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in rows]
    n_docs, n_words, df = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts), Counter(t for _, c in counts for t in c)
    wanted = {}
    for item_id, text in items:
        wanted.setdefault(item_id, set()).update(t for t in terms(text) if df[t])
    out = []
    for item_id, own in wanted.items():
        scored = []
        for doc_id, c in counts:
            length = 50 + 50 * sum(c.values()) * n_docs // n_words
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * length)) for t in own & set(c))
            scored += [(-score, doc_id is None, doc_id)] if score > 0 else []
        best = sorted(scored, key=lambda s: (s[:2], s[2] or 0))[:k]
        out += [(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(best, 1)]
    return sorted(out, key=str)


def test_search_ranks_like_the_formula(spark, docs, rows):
    items = [(1, "The zz of x1"), (2, "漢字 qus"), (2, "漢字 qus"), (3, None), (4, "unknown"), (5, "one the éa THE"), (6, "?")]
    table = spark.createDataFrame([(*i, 0, 0) for i in items], "item_id long, text string, score int, term int")
    for k in (3, 200):
        assert sorted(map(tuple, search_text(docs, table, k).collect()), key=str) == ranked(rows, items, k)
    assert search_text(docs.limit(0), table).count() == search_text(docs, table.limit(0)).count() == 0


def test_search_over_many_blocks_and_bundles(spark, docs, rows, monkeypatch):
    monkeypatch.setattr("twinsync.llm.lexical_search.BLOCK", 500)
    monkeypatch.setattr("twinsync.llm.lexical_search.BUNDLE", 4)
    items = [(i, text) for i, text in enumerate(["the of zz", "x1 qu don", "éas 漢字s one", "s t a b"])]
    found = search_text(docs, spark.createDataFrame(items, "item_id long, text string"), 7)
    assert sorted(map(tuple, found.collect()), key=str) == ranked(rows, items, 7)


def test_tokens_are_those_of_the_library(spark, docs, rows):
    library = Tokenizer.from_file(BYTES)
    expected = [(i, len((t or "").encode()), n := len(library.encode(t or "", add_special_tokens=False).ids), n > 20) for i, t in rows]
    assert sorted(map(tuple, count_tokens(docs, BYTES, limit=20).collect()), key=str) == sorted(expected, key=str)
    assert count_tokens(docs.limit(0), BYTES).count() == 0


def test_odd_characters_and_long_words_count_alike():
    library, counter, rng = Tokenizer.from_file(BYTES), TokenCounter(BYTES), random.Random(12)
    marks = [" ", "  ", "\n", "\r\n", "\t", "'", "'s", "'re", "'ll", "''", "b", "re", "A", "22", "é", "漢", " ", "　", "\u0085", "😀", "́", "Ⅷ", "-", "!!", "\x00", "<|endoftext|>", "<|end"]
    texts = ["".join(rng.choices(marks, k=rng.randint(0, 25))) for _ in range(5000)]
    texts += ["".join(rng.choices(letters, k=n)) for letters in ("a", "ab", "-=", "ha", "abcdefghijklmnopqrstuvwxyz", "é") for n in (LONG, LONG + 1, 3001)]
    texts += ["b" + "a" * 1001 + "h", "the" * 500, "word " * 400_000]
    assert counter.count(texts).tolist() == [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]


def test_middles_move_and_texts_come_back(docs, rows):
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = []
    for doc_id, text in rows:
        text = text or ""
        units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
        key = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
        h = [int(key[k : k + 8], 16) for k in range(0, 32, 8)]
        a, b = sorted(x % (len(units) + 1) for x in h[:2])
        prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
        form = "plain" if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90 else "spm" if h[3] % 100 < 50 else "psm"
        output = {"plain": text, "psm": f"<P>{prefix}<S>{suffix}<M>{middle}", "spm": f"<S>{suffix}<P>{prefix}<M>{middle}"}[form]
        expected.append((doc_id, len(units), form, *((None, None) if form == "plain" else (len(prefix), len(middle))), digest(output), digest(text), output))
    found = rearrange_documents(docs, seed=7, percent=90, spm_percent=50).collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
    assert {r["form"] for r in found} == {"plain", "psm", "spm"}
    assert all(digest(restore_text(r["output"], r["form"])) == r["restored_sha256"] for r in found)
    assert rearrange_documents(docs.limit(0)).count() == 0
