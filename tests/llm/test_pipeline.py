"""Pipeline stages on rows whose ids are null or repeated. All texts are made up for the tests."""

import random

import pytest

import corpus_pipeline
from twinsync.llm.mixing import mix_documents
from twinsync.llm.staging import staged
from twinsync.sources.workspace import fresh_workspace


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    return [" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(40)) for _ in range(6)]


def numbered(spark, rows):
    """Rows (doc_id, text, source) as the first stage passes them on."""
    full = [(doc_id, text, "en", source, len(text), k) for k, (doc_id, text, source) in enumerate(rows)]
    return staged(spark.createDataFrame(full, "doc_id long, text string, lang string, source string, n_chars long, row_id long"), "numbered")


def test_one_row_of_each_group_of_copies_stays(spark, texts):
    a, b, c, d, e, _ = texts
    rows = [(5, a), (5, a), (None, b), (None, b), (7, c), (3, c), (7, d), (None, e), (9, e)]
    kept = corpus_pipeline.drop_near_copies(spark, numbered(spark, [(i, t, "web") for i, t in rows]), "").collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept) == sorted([(5, a), (0, b), (3, c), (7, d), (9, e)])


def test_rows_with_null_or_repeated_ids_stay_in_the_mix(spark, texts):
    rows = [(None, texts[0], "a"), (None, texts[1], "a"), (4, texts[2], "a"), (4, texts[3], "b"), (4, texts[4], "b"), (6, texts[5], "b")]
    docs = numbered(spark, rows)
    planned = sum(r["copies"] for r in mix_documents(docs).collect())
    mixed = [r["text"] for r in corpus_pipeline.mix_sources(spark, docs, "").collect()]
    assert len(mixed) == planned and {texts[0], texts[1]} & set(mixed)


def test_whole_run_packs_each_good_text(spark):
    """Prose of two languages; two near copies, a repeated row, a null and junk."""
    rng = random.Random(13)
    words = {"en": "the of and to in that was for with his they at be this from have or by one had not but what all were when we there can".split(), "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass sie nach".split()}
    prose = [(lang, " ".join(rng.choices(words[lang], k=rng.randint(120, 180)))) for lang in ("en", "de") for _ in range(40)]
    rows = [(i, text, lang, "ab"[i % 2], len(text)) for i, (lang, text) in enumerate(prose)]
    odd = [(90, rows[0][1] + " again", "en", "a", 9), rows[1], (91, None, None, None, None), (92, "12 ## 34 " * 30, "en", "b", 9), (None, "", "en", "b", 0)]
    folder = fresh_workspace(spark, "corpus")
    spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    packed = corpus_pipeline.run(spark, folder).collect()
    ids = {r["doc_id"] for r in packed}
    assert len(ids) > 60 and not ids & {90, 91, 92, None}
    assert all(r["offset"] + r["length"] <= 1024 for r in packed)
    assert len({(r["sequence_id"], r["offset"]) for r in packed}) == len(packed)
