"""Quality rules: counts of words, symbols and repeats, and how well a public vocabulary fits the text.

Text that a tokenizer's vocabulary fits badly (few characters per token, many
byte pieces) or that repeats a few tokens (low entropy) is rarely prose. What
is normal differs by language, script and length, so the bands come from the
distribution over all documents that are alike in these.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinsync.llm.staging import staged
from twinsync.llm.token_ids import slices
from twinsync.llm.words import split_words

SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
WINDOW = 5


#: First and last code points of letters, by script.
RANGES = {"latin": [(0x41, 0x24F), (0x1E00, 0x1EFF)], "cyrillic": [(0x400, 0x52F)], "cjk": [(0x3040, 0x30FF), (0x3400, 0x9FFF), (0xAC00, 0xD7AF)]}
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MEASURES = ("chars_per_token", "byte_share", "token_entropy")
#: Documents that a distribution needs; else that of a wider group is used.
LEAST_ALIKE = 20
#: How many interquartile ranges a measure may lie outside the quartiles.
FENCE = 2.0


@lru_cache(maxsize=2)
def pieces(path: str):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return model, np.array([model.is_byte(i) for i in range(model.vocab_size())])


def script(text: str) -> str:
    """The script of most letters."""
    if text.isascii():
        return "latin"
    points = np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")
    counts = {name: sum(int(((points >= a) & (points <= b)).sum()) for a, b in spans) for name, spans in RANGES.items()}
    counts["other"] = int((points > 0x24F).sum()) - counts["cyrillic"] - counts["cjk"]
    return max(counts, key=counts.get)


def fertility(text: str, path: str) -> tuple[float, float, float, int]:
    """Characters per token, share of byte pieces, token entropy in bits, and the bit length of the number of tokens."""
    model, is_byte = pieces(path)
    ids = np.array(model.encode(text), np.int64)
    if not len(ids):
        return 0.0, 0.0, 0.0, 0
    counts = np.bincount(ids)
    share = counts[counts > 0] / len(ids)
    return len(text) / len(ids), float(is_byte[ids].mean()), float(-(share * np.log2(share)).sum()), len(ids).bit_length()


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [x for x in text.split("\n") if x.strip(" \t\n\x0b\x0c\r")]
    return len(lines) - len(set(lines))


def text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """n_words, word_chars, n_symbols and n_repeat_words of each text."""
    words = split_words(texts)
    total = lambda mask: np.diff(np.append(0, np.cumsum(mask))[words.offsets])
    space = np.isin(words.bytes, (0x20, *range(0x09, 0x0E)))
    hashes, at = words.windows(WINDOW)
    text_of = np.searchsorted(words.firsts, at, "right")
    order = np.lexsort((hashes, text_of))
    same = (hashes[order][1:] == hashes[order][:-1]) & (text_of[order][1:] == text_of[order][:-1])
    repeated = np.zeros(len(at), bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    cover = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(cover, at[repeated], 1)
    np.add.at(cover, at[repeated] + WINDOW, -1)
    covered = np.append(0, np.cumsum(np.cumsum(cover)[:-1] > 0))
    return {
        "n_words": np.diff(words.firsts), "word_chars": total(~space & (words.bytes & 0xC0 != 0x80)),
        "n_symbols": total(SYMBOLS[words.bytes]), "n_repeat_words": np.diff(covered[words.firsts]),
    }


def usual_bands(measured: DataFrame) -> DataFrame:
    """Quartiles of the measures for each `_length`, `_script` and `_lang` in `measured`.

    Copies count once. Where fewer than LEAST_ALIKE documents are alike, those
    of all languages count, then of all scripts, then all documents.
    """
    alike = ["_length", "_script", "_lang"]
    groups = F.array(*[F.array(*[F.col(c).cast("string") for c in alike[:n]]).cast("array<string>") for n in (3, 2, 1, 0)])
    distinct = measured.where("_length > 0").select(*alike, *MEASURES).distinct()
    quartiles = distinct.withColumn("group", F.explode(groups)).groupBy("group").agg(F.count("*").alias("n"), *[F.percentile_approx(m, [0.25, 0.75]).alias(m) for m in MEASURES])
    wider = distinct.select(*alike).distinct().select(*alike, F.posexplode(groups).alias("nth", "group")).join(quartiles, "group")
    enough = wider.where((F.col("n") >= LEAST_ALIKE) | (F.size("group") == 0))
    return enough.groupBy(*alike).agg(F.min_by(F.struct(*MEASURES), "nth").alias("_usual"))


def measured_texts(docs: DataFrame, vocabulary: str, carry: tuple[str, ...] = ()) -> DataFrame:
    """Counts and measures of every row of `docs`, what it is alike to, and the columns named in `carry`."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch["_size"].to_numpy(zero_copy_only=False)):
                part = batch.slice(a, b - a)
                texts = [t or "" for t in part["text"].to_pylist()]
                counts = text_counts(part["text"]) | {"n_dup_lines": np.array([repeated_lines(t) for t in texts])}
                failed = (counts["n_words"] < 10) | (100 * counts["n_repeat_words"] > 20 * counts["n_words"])
                fit = list(zip(*(fertility(t, vocabulary) for t in texts)))
                columns = [*(part[c] for c in ("doc_id", *carry)), *(pa.array(counts[n], pa.int64()) for n in COUNTS), *(pa.array(f, pa.float64()) for f in fit[:3]), pa.array(failed), pa.array(fit[3], pa.int32()), pa.array([script(t) for t in texts]), part["_lang"]]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", *carry, *COUNTS, *MEASURES, "base_failed", "_length", "_script", "_lang"])

    lang = F.coalesce(F.col("lang").cast("string"), F.lit("")) if "lang" in docs.columns else F.lit("")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), *{"text", *carry}, F.coalesce(F.length("text"), F.lit(0)).alias("_size"), lang.alias("_lang"))
    kinds = {f.name: f.dataType.simpleString() for f in docs.schema}
    schema = ["doc_id long", *(f"`{c}` {kinds[c]}" for c in carry), *(f"{n} long" for n in COUNTS), *(f"{n} double" for n in MEASURES), "base_failed boolean", "_length int", "_script string", "_lang string"]
    return rows.mapInArrow(measure, ", ".join(schema))


def judge_quality(docs: DataFrame, vocabulary: str, carry: tuple[str, ...] = ()) -> DataFrame:
    """Counts and verdict for every row of `docs` (doc_id, text and, if known, lang), with the columns named in `carry`.

    A null or empty text has no words and fails. `kept` is false where the base
    counts fail, or where a measure lies far outside what is usual for documents
    of the same language, script and length. Texts are read again for `carry`,
    so that no second copy of them is written.
    """
    measured = staged(measured_texts(docs, vocabulary), "measured")
    rows = measured_texts(docs, vocabulary, carry) if carry else measured
    known = rows.join(F.broadcast(usual_bands(measured)), ["_length", "_script", "_lang"], "left")  # one row for each language, script and length
    low, high = ({m: F.col(f"_usual.{m}")[k] for m in MEASURES} for k in (0, 1))
    reach = {m: FENCE * (high[m] - low[m]) for m in MEASURES}
    chars, in_bytes, entropy = MEASURES
    usual = F.col(chars).between(low[chars] - reach[chars], high[chars] + reach[chars]) & (F.col(in_bytes) <= high[in_bytes] + reach[in_bytes]) & (F.col(entropy) >= low[entropy] - reach[entropy])
    return known.withColumn("kept", ~F.col("base_failed") & F.coalesce(usual, F.lit(False))).select("doc_id", *carry, *COUNTS, *MEASURES, "base_failed", "kept")


def vocabulary_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
