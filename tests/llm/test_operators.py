"""Training-data operators against brute force, exact round trips and held-out accuracy. All texts are made up for the tests."""

import os
import random
import re
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from twinsync.llm.language_id import grams, identify_languages, slot, train_language_models
from twinsync.llm.mixing import mix_documents
from twinsync.llm.near_copies import near_copy_groups
from twinsync.llm.neighbours import search
from twinsync.llm.packing import pack_documents, packed_sequences, plan_places
from twinsync.llm.page_text import extract_main_text
from twinsync.llm.quality_model import fit_attention, score_quality
from twinsync.llm.quality_rules import judge_quality, vocabulary_file
from twinsync.llm.sampling import sample_by_hash
from twinsync.llm.sharding import shard_documents
from twinsync.llm.token_files import decode_words, encode_words, read_token_files, write_token_files
from twinsync.llm.token_ids import WordCachedEncoder
from twinsync.sources.workspace import fresh_workspace

DOCS = "doc_id long, text string, source string, lang string, size int, bucket int"
BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 7)))
    long = " ".join(word() for _ in range(3000))
    base = [word() for _ in range(80)]
    near = [" ".join(base[:k] + ["changed"] + base[k + 1 :]) for k in (3, 40, 79)]
    return [None, "", " \n", "one two", "One  TWO", long, long, " ".join(base), *near, "é ß 漢字 \U0001f600 <|endoftext|> x"] + [" ".join(word() for _ in range(rng.randint(1, 60))) for _ in range(30)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Odd rows too: a null id, a repeated row, null sources, and columns named like results."""
    rows = [(i, t, [None, "a", "b", "c"][i % 4], "en", 1, 2) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[7], (None, "no id here", None, None, None, None)], DOCS).repartition(3).cache()


def test_word_cache_encodes_like_the_tokenizer(texts):
    for path in (BYTES, WORDS):
        encoder = WordCachedEncoder(path)
        spaced = ["a  b", "a \n b", " a ", "a\n\n b's", "x   y", "  z"]
        whole = [np.array(encoder._tokenizer.encode(t or "", add_special_tokens=False).ids, "<u4").tobytes() for t in texts + spaced]
        assert encoder.encode(texts + spaced) == whole


def test_pieces_fill_sequences_without_gaps(spark, docs):
    rows = pack_documents(docs, BYTES, capacity=64).collect()
    filled = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled.get(r["sequence_id"], 0)
        filled[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(filled.values()) <= 64
    assert len(filled) <= 1.03 * sum(filled.values()) / 64 + 1
    assert sum(len(r["input_ids"]) for r in packed_sequences(docs, BYTES, capacity=64).collect()) == sum(filled.values())
    assert pack_documents(docs.limit(0), BYTES).count() == 0


def test_large_pieces_pair_with_the_longest_that_fits():
    assert plan_places({600: 1, 420: 1, 400: 1, 300: 1}, 1024) == [(600, 0, 1, 0, 1, 0), (420, 0, 1, 0, 1, 600), (400, 0, 1, 1, 1, 0), (300, 0, 1, 1, 1, 400)]


def test_token_words_round_trip():
    rng = np.random.default_rng(1)
    for turn in range(50):
        lengths = rng.integers(0, 140, rng.integers(1, 6))
        ids = (rng.integers(0, 2**32, lengths.sum()) >> rng.integers(0, 32, lengths.sum() if turn % 2 else 1)).astype("<u4")
        words, offsets = encode_words(ids, lengths)
        assert (decode_words(words, lengths, offsets) == ids).all()


def test_token_files_return_every_text(spark, docs, texts):
    path = fresh_workspace(spark, "ids")
    write_token_files(docs, WORDS, 1, path)
    start = 0
    encoder = WordCachedEncoder(WORDS)
    for row in read_token_files(spark, path).orderBy("start").collect():
        expected = encoder.encode([texts[row["doc_id"]] if row["doc_id"] is not None else "no id here"])[0] + b"\1\0\0\0"
        assert (row["start"], row["ids_crc32"], len(row["ids"])) == (start, zlib.crc32(expected), row["n_tokens"])
        start += row["n_tokens"]


def test_near_copies_match_brute_force(docs):
    sets = {}
    for row in docs.where("doc_id is not null").collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), row["text"] or ""))
        sets[row["doc_id"]] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    found = near_copy_groups(docs).where("doc_id is not null").collect()
    assert {(r["doc_id"], r["n_shingles"], r["component_id"]) for r in found} == {(i, len(s), group[i]) for i, s in sets.items()}
    assert near_copy_groups(docs.limit(0)).count() == 0


def test_search_finds_the_nearest(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(8, 16)).repeat(60, 0) + rng.normal(0, 0.3, (480, 16))
    vectors[7] = vectors[8]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, [1.0])]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<double>")
    found = search(table, "vec_id % 20 = 0", k=5, parts=8).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    right = 0
    for q in range(0, 480, 20):
        near = unit @ unit[q]
        near[q] = -2
        right += len({r["vec_id"] for r in found if r["query_id"] == q} & set(np.argsort(-near, kind="stable")[:5].tolist()))
    assert len(found) == 24 * 5 and right >= 0.9 * 24 * 5
    assert search(table.where("vec_id >= 900 and vec_id < 904"), "true").count() == 0


def test_mix_meets_targets(docs):
    docs = docs.where("text is null or length(text) < 2000")  # whole copies of one long text can't meet a small target
    rows = mix_documents(docs).collect()
    assert len(rows) == docs.count()
    for source in {r["source"] for r in rows}:
        own = [r for r in rows if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 0.02 * own[0]["target"] + 5
        assert all(r["taken"] <= 3 * r["size"] for r in own)
    assert sorted(map(str, rows)) == sorted(map(str, mix_documents(docs).collect()))
    assert mix_documents(docs.limit(0)).count() == 0


def test_shards_are_even_and_gapless(docs):
    rows = shard_documents(docs, shards=8, slack=0.0).collect()
    slots = {s: sorted(r["slot"] for r in rows if r["shard"] == s) for s in range(8)}
    assert all(found == list(range(len(found))) for found in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_quality_counts(spark):
    line = "a b# c d e f"
    rows = [(1, f"{line}\n{line}\n\nnaïve x"), (2, None), (3, "")]
    found = {r["doc_id"]: r for r in judge_quality(spark.createDataFrame(rows, "doc_id long, text string"), vocabulary_file()).collect()}
    assert [found[1][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")] == [14, 20, 2, 1, 12, True, False]
    assert found[2]["base_failed"] and found[3]["n_words"] == 0


def test_text_unlike_its_language_fails(spark):
    """Random letters and words with symbols pass the word and repeat counts. Both are made up for the test."""
    rng = random.Random(6)
    words = "the of and to in that was for with his they at be this from have or by one had not but what all were when we there can an your which their said if do will each about how".split()
    prose = [" ".join(rng.choices(words, k=rng.randint(150, 220))) for _ in range(80)]
    letters = [" ".join("".join(rng.choices("bcdfghjklmnpqrstvwxz", k=6)) for _ in range(70)) for _ in range(4)]
    symbols = [" ".join(w + rng.choice(["###", "$$$", "&&&"]) for w in rng.choices(words, k=90)) for _ in range(4)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(prose + letters + symbols)], "doc_id long, text string, lang string")
    found = judge_quality(docs, vocabulary_file()).collect()
    assert not any(r["base_failed"] for r in found)
    assert {r["doc_id"] for r in found if not r["kept"]} == set(range(80, 88))


def test_languages_of_unseen_texts(spark):
    rng = random.Random(3)
    speak = lambda parts: " ".join("".join(rng.choice(parts) for _ in range(3)) for _ in range(60))
    parts = {"xx": ["ba", "ko", "li"], "yy": ["str", "en", "üg"]}
    rows = [(i, speak(parts[lang]), lang) for i, lang in enumerate(["xx", "yy"] * 40)]
    model = train_language_models(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    new = spark.createDataFrame([(0, speak(parts["xx"])), (1, speak(parts["yy"])), (2, None), (3, "12 !?")], "doc_id long, text string")
    assert [r["lang_pred"] for r in identify_languages(new, model).orderBy("doc_id").collect()] == ["xx", "yy", "und", "und"]


def test_rare_languages_reject_too(spark):
    """The last text has a rare language's letters in random order. It is made up for the test."""
    rng = random.Random(9)
    speak = lambda parts, n=60: " ".join("".join(rng.choice(parts) for _ in range(3)) for _ in range(n))
    parts = {"xx": ["ba", "ko", "li"], "yy": ["str", "en", "üg"]}
    rows = [(i, speak(parts[lang]), lang) for i, lang in enumerate(["xx"] * 60 + ["yy"] * 8)]
    model = train_language_models(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    new = spark.createDataFrame([(0, speak(parts["xx"])), (1, speak(parts["yy"])), (2, speak(list("strenüg")))], "doc_id long, text string")
    found = identify_languages(new, model).orderBy("doc_id").collect()
    assert [(r["lang_pred"], r["rejected"]) for r in found] == [("xx", False), ("yy", False), ("yy", True)]


def test_models_keep_every_run(spark):
    """A large alphabet: every third letter run is new, far over 100,000 in all. The letters are made up into a text for the test."""
    rng = random.Random(10)
    text = "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(150_000))
    model = train_language_models(spark.createDataFrame([(text, "zz"), ("plain words " * 20, "en")], "text string, lang string"))
    rows, _, _ = grams([text])
    assert len(np.unique(slot(rows))) > 140_000
    slots, values = model.grams[-1]
    assert np.isin(slot(rows), slots).all() and np.isfinite(values[np.searchsorted(slots, slot(rows)), 1]).all()


def test_chances_add_up_to_one(spark):
    """After any context, all characters together have the whole chance that shorter orders leave them."""
    model = train_language_models(spark.createDataFrame([("abacab cabba ab", "xx"), ("ba ab", "xx")], "text string, lang string"))
    letters = "abc "
    for context in ("  a", " ab", "aba", "cab"):
        rows = np.array([[ord(c) for c in context + last] for last in letters], np.uint32)
        seen = np.exp(model.log_probability(rows)[:, 0])
        assert 0.9 < seen.sum() <= 1.0001


def test_quality_model_learns_from_documents(spark):
    rng = random.Random(4)
    prose = lambda: " ".join("".join(rng.choice("abcdefg") for _ in range(5)) for _ in range(150))
    good, bad = [prose() for _ in range(80)], [f"{prose()} {'BUY NOW!! ' * 60}" for _ in range(80)]
    model = fit_attention(pa.array(good[:60] + bad[:60]), np.array([1] * 60 + [0] * 60))
    assert (model.score(pa.array(good[60:])) > 0.5).mean() > 0.9 and (model.score(pa.array(bad[60:])) < 0.5).mean() > 0.9
    scored = score_quality(spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string"), model).collect()
    assert all(0 <= r["score"] <= 1 for r in scored)


def test_main_text_leaves_the_template_out(spark):
    page = "<html><head><title>t</title></head><body><div>Our shop</div><div><span>Call us</span></div><div class='ad'>Buy</div><div><p>Story {0} &amp; <b>more</b><p>End {0}</div><form>Mail</form></body>"
    rows = [(i, "http://a.example/x", page.format(i)) for i in range(5)] + [(9, None, None), (10, "http://b.example", "<article><h1>T</h1><aside>no</aside>x\n y</article><footer>f")]
    found = {r["page_id"]: r["text"] for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {**{i: f"Story {i} & more\nEnd {i}" for i in range(5)}, 9: "", 10: "T\nx y"}


def extracted(spark, pages):
    rows = [(i, "http://a.example/x", html) for i, html in enumerate(pages)]
    return [r["text"] for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()]


def test_content_elements_choose_among_slots(spark):
    fixed = [f"<body><article><p>Read our terms</p><h1>Title {i}</h1><p>Story {i}</p></article></body>" for i in range(5)]
    assert extracted(spark, fixed) == [f"Title {i}\nStory {i}" for i in range(5)]
    assert extracted(spark, ["<body><article>Teaser</article><div>The long story of this page</div></body>"]) == ["Teaser\nThe long story of this page"]


def test_copied_articles_are_no_template(spark):
    pages = ["<body><div><p>One</p><p>Two</p></div></body>"] * 3 + [f"<body><div><p>Other {i}</p></div></body>" for i in range(4)]
    assert extracted(spark, pages) == ["One\nTwo"] * 3 + [f"Other {i}" for i in range(4)]


def test_each_layout_has_its_template(spark):
    layouts = ["<div>{0}</div>", "<section>{0}</section>", "<div><div>{0}</div></div>", "<div><section>{0}</section></div>", "<section><div>{0}</div></section>"]
    pages = [f"<body>{shape.format(f'<p>Menu {k}</p><p>Offers {k}</p><p>Story {k} {i}</p>')}</body>" for k, shape in enumerate(layouts) for i in range(4)]
    assert extracted(spark, pages) == [f"Story {k} {i}" for k in range(5) for i in range(4)]


def test_samples_are_the_lowest_hashes(spark):
    rows = spark.range(500).selectExpr("if(id % 50 = 0, null, id) as doc_id", "'x' as place").repartition(7)
    for most in (1, 40, 499, 900):
        wanted = rows.selectExpr("doc_id", "xxhash64(doc_id) as h").orderBy("h", "doc_id").limit(most).collect()
        assert [r["doc_id"] for r in sample_by_hash(rows, "doc_id", most).collect()] == [r["doc_id"] for r in wanted]
    assert sample_by_hash(rows.limit(0), "doc_id", 5).collect() == []
