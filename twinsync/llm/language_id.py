"""Language identification with interpolated Kneser-Ney character models.

One model per language, learned from the counts of all labelled texts. A text
gets the language with the lowest cross-entropy per character, and is rejected
where even that is far above what the language's own texts show.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twinsync.llm.staging import staged
from twinsync.llm.token_ids import slices
from twinsync.llm.words import PLACE_HASH, mixed

ORDER = 4
DISCOUNT = 0.75
#: Log probability of a character that a language never showed.
UNSEEN = -np.log(300.0)
#: Runs lie in as many slots as these bits count, whatever their number.
SLOT_BITS = 22
UNKNOWN = "und"
#: Texts that a language needs for a limit of its own.
LEAST_TEXTS = 20


@lru_cache(maxsize=1)
def folded() -> np.ndarray:
    """For each code point its lower-case letter, or a space."""
    table = np.full(0x110000, 32, np.uint32)
    for point in range(0x30000):
        c = chr(point)
        if c.isalpha():
            table[point] = ord(low) if len(low := c.lower()) == 1 else point
    return table


def grams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of ORDER folded characters that end at each character, the text each belongs to, and letters per text.

    White space and marks between words count as one space; texts start after spaces.
    """
    texts = [f"{t or ''} " for t in texts]
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    points = folded()[np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4")]
    letters = np.bincount(owner[points != 32], minlength=len(texts))
    keep = points != 32
    keep[1:] |= points[:-1] != 32
    points, owner = points[keep], owner[keep]
    rows = np.full((len(points), ORDER), 32, np.uint32)
    for back in range(ORDER):
        column = rows[:, ORDER - 1 - back]
        if back:
            same = owner[back:] == owner[:-back]
            column[back:][same] = points[:-back][same]
        else:
            column[:] = points
    return rows, owner, letters


def key(rows: np.ndarray) -> np.ndarray:
    """A hash of each row of characters."""
    total = np.full(len(rows), rows.shape[1], np.uint64)
    for k in range(rows.shape[1]):
        total += mixed(rows[:, k].astype(np.uint64) + np.uint64(1)) * PLACE_HASH[k]
    return mixed(total)


def slot(rows: np.ndarray) -> np.ndarray:
    """The place of each row of characters in the models: the top bits of its hash."""
    return (key(rows) >> np.uint64(64 - SLOT_BITS)).astype(np.uint32)


@dataclass
class LanguageModels:
    """By order, sorted slots with log probabilities of runs, and with log weights of shorter orders after each context.

    There is one column per language; a run that a language never showed is NaN there.
    """

    languages: list[str]
    grams: list[tuple[np.ndarray, np.ndarray]]
    contexts: list[tuple[np.ndarray, np.ndarray]]
    limits: np.ndarray

    @staticmethod
    def look_up(table: tuple[np.ndarray, np.ndarray], slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The values of each slot that `table` has, and which slots those are."""
        at = np.minimum(np.searchsorted(table[0], slots), len(table[0]) - 1)
        known = table[0][at] == slots
        return table[1][at[known]], known

    def log_probability(self, rows: np.ndarray) -> np.ndarray:
        """Of each row's last character after the others, by language."""
        out = np.full((len(rows), len(self.languages)), UNSEEN)
        for k in range(1, ORDER + 1):
            last = rows[:, ORDER - k :]
            if k > 1:
                weights, known = self.look_up(self.contexts[k - 2], slot(last[:, :-1]))
                out[known] += np.nan_to_num(weights)
            own, known = self.look_up(self.grams[k - 1], slot(last))
            out[known] = np.where(np.isnan(own), out[known], own)
        return out

    def cross_entropy(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Nats per character by text and language, and letters per text."""
        rows, owner, letters = grams(texts)
        codes, distinct = pd.factorize(key(rows))
        first = np.zeros(len(distinct), np.int64)
        first[codes[::-1]] = np.arange(len(codes))[::-1]
        each = self.log_probability(rows[first])
        size = np.maximum(np.bincount(owner, minlength=len(texts)), 1)
        return -np.stack([np.bincount(owner, each[:, k][codes], len(texts)) for k in range(len(self.languages))], 1) / size[:, None], letters


def gram_counts(labelled: DataFrame) -> DataFrame:
    """lang, gram and count over all of `labelled` (text, lang)."""
    schema = pa.schema([("lang", pa.string()), ("gram", pa.string()), ("n", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, pd.Series] = {}
        for batch in batches:
            langs = np.array(batch["lang"].to_pylist(), object)
            for a, b in slices(batch["size"].to_numpy(zero_copy_only=False)):
                texts = batch["text"].slice(a, b - a).to_pylist()
                for lang in set(langs[a:b]):
                    rows, _, _ = grams([t for t, own in zip(texts, langs[a:b]) if own == lang])
                    codes, distinct = pd.factorize(key(rows))
                    first = np.zeros(len(distinct), np.int64)
                    first[codes[::-1]] = np.arange(len(codes))[::-1]
                    found = pd.Series(np.bincount(codes, minlength=len(distinct)), [r.tobytes() for r in rows[first]], dtype="int64")
                    totals[lang] = found if lang not in totals else totals[lang].add(found, fill_value=0)
        for lang, found in totals.items():
            names = [np.frombuffer(g, "<u4").tobytes().decode("utf-32-le", "replace") for g in found.index]
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(names), pa.string()), pa.array(names, pa.string()), pa.array(found.astype("int64").to_numpy())], schema=schema)

    texts = labelled.where("text is not null and lang is not null").select("text", "lang", F.length("text").alias("size"))
    return texts.mapInArrow(count, "lang string, gram string, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def run_chances(counts: DataFrame) -> DataFrame:
    """Kneser-Ney estimates from counts of the longest runs (lang, gram, n), as lang, size, is_context, run and value.

    A run's value is the log probability of its last character, a context's the
    log weight of the shorter order after it.
    """
    by_order = {ORDER: counts}
    for k in range(ORDER - 1, 0, -1):  # shorter runs count the different characters before them
        by_order[k] = by_order[k + 1].groupBy("lang", F.substring("gram", 2, k).alias("gram")).agg(F.count("*").alias("n"))
    found, shorter = None, None
    for k in range(1, ORDER + 1):
        runs = by_order[k].withColumn("context", F.substring("gram", 1, k - 1) if k > 1 else F.lit(""))
        after = Window.partitionBy("lang", "context")  # at most one row per character
        runs = runs.withColumn("total", F.sum("n").over(after)).withColumn("weight", DISCOUNT * F.count("*").over(after) / F.col("total"))
        runs = runs.withColumn("gram_end", F.substring("gram", 2, k - 1)).join(shorter, ["lang", "gram_end"]) if k > 1 else runs.withColumn("rest", F.lit(float(np.exp(UNSEEN))))
        chance = F.greatest(F.col("n") - DISCOUNT, F.lit(0.0)) / F.col("total") + F.col("weight") * F.col("rest")
        runs = staged(runs.select("lang", "gram", "context", "weight", chance.alias("chance")), "chances")
        shorter = runs.select("lang", F.col("gram").alias("gram_end"), F.col("chance").alias("rest"))
        both = runs.select("lang", F.lit(k).alias("size"), F.lit(False).alias("is_context"), F.col("gram").alias("run"), F.log("chance").alias("value"))
        if k > 1:
            both = both.union(runs.select("lang", F.lit(k - 1), F.lit(True), "context", F.log("weight")).distinct())
        found = both if found is None else found.union(both)
    return found


def fit_models(counts: DataFrame) -> LanguageModels | None:
    """Models of all runs in `counts`; None if there are none.

    Every run has a place in the models. Their size is bounded by the slots;
    runs that share a slot share the mean of their values.
    """

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = np.zeros(batch.num_rows, np.int64)
            for size in range(1, ORDER + 1):
                mine = batch["size"].to_numpy() == size
                runs = "".join(batch["run"].filter(pa.array(mine)).to_pylist())
                slots[mine] = slot(np.frombuffer(runs.encode("utf-32-le", "surrogatepass"), "<u4").reshape(-1, size))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("lang", "size", "is_context", "value")), pa.array(slots)], names=["lang", "size", "is_context", "value", "slot"])

    placed = run_chances(counts).mapInArrow(place, "lang string, size int, is_context boolean, value double, slot long")
    rows = placed.groupBy("lang", "size", "is_context", "slot").agg(F.avg("value").cast("float").alias("value")).toPandas()  # at most one row per language, order and slot
    if rows.empty:
        return None
    languages = sorted(rows["lang"].unique())

    def table(size: int, is_context: bool) -> tuple[np.ndarray, np.ndarray]:
        own = rows[(rows["size"] == size) & (rows["is_context"] == is_context)]
        slots, at = np.unique(own["slot"].to_numpy(np.uint32), return_inverse=True)
        values = np.full((len(slots), len(languages)), np.nan, np.float32)
        values[at, np.searchsorted(languages, own["lang"])] = own["value"]
        return slots, values

    return LanguageModels(languages, [table(k, False) for k in range(1, ORDER + 1)], [table(k, True) for k in range(1, ORDER)], np.full(len(languages), np.inf))


def rejection_limits(labelled: DataFrame, model: LanguageModels) -> np.ndarray:
    """The highest usual cross-entropy of each language, from all of its texts in `labelled`.

    Languages with fewer than LEAST_TEXTS texts share the limit of all texts together.
    """
    shared = labelled.sparkSession.sparkContext.broadcast(model)
    schema = pa.schema([("lang", pa.string()), ("entropy", pa.float64())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = {lang: k for k, lang in enumerate(shared.value.languages)}
        for batch in batches:
            for a, b in slices(batch["size"].to_numpy(zero_copy_only=False)):
                part = batch.slice(a, b - a)
                entropy, letters = shared.value.cross_entropy(part["text"].to_pylist())
                own = np.array([place.get(lang, -1) for lang in part["lang"].to_pylist()])
                use = (own >= 0) & (letters > 0)
                yield pa.RecordBatch.from_arrays([part["lang"].filter(pa.array(use)), pa.array(entropy[np.arange(b - a), own][use])], schema=schema)

    texts = labelled.where("text is not null and lang is not null").select("text", "lang", F.length("text").alias("size"))
    usual = texts.mapInArrow(score, "lang string, entropy double").rollup("lang").agg(F.count("*").alias("n"), F.percentile_approx("entropy", 0.99).alias("high")).collect()
    shared.unpersist()
    found = {r["lang"]: r["high"] + 1.0 for r in usual if r["high"] is not None and (r["lang"] is None or r["n"] >= LEAST_TEXTS)}
    return np.array([found.get(lang, found.get(None, np.inf)) for lang in model.languages])


def train_language_models(labelled: DataFrame) -> LanguageModels | None:
    """Models and limits from all of `labelled` (text, lang); None without labelled text."""
    model = fit_models(staged(gram_counts(labelled), "runs"))
    if model:
        model.limits = rejection_limits(labelled, model)
    return model


def identify_languages(docs: DataFrame, model: LanguageModels | None, carry: tuple[str, ...] = ()) -> DataFrame:
    """doc_id, lang_pred, score, cross_entropy and rejected for every row of `docs` (doc_id, text), with the columns named in `carry`.

    A text without letters (null and empty ones too), or any text without a
    model, is `und` with score 0 and rejected.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the slots
    schema = pa.schema([("doc_id", pa.int64()), ("lang_pred", pa.string()), ("score", pa.float64()), ("cross_entropy", pa.float64()), ("rejected", pa.bool_())])

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for a, b in slices(batch["_size"].to_numpy(zero_copy_only=False)):
                part = batch.slice(a, b - a)
                if model is None:
                    columns = [part["doc_id"], [UNKNOWN] * (b - a), [0.0] * (b - a), [None] * (b - a), [True] * (b - a)]
                else:
                    entropy, letters = model.cross_entropy(part["text"].to_pylist())
                    best = entropy.argmin(1)
                    least = entropy[np.arange(b - a), best]
                    chance = 1 / np.exp((least[:, None] - entropy) * np.minimum(letters, 50)[:, None]).sum(1)
                    named = letters > 0
                    columns = [part["doc_id"], np.where(named, np.array(model.languages, object)[best], UNKNOWN), np.where(named, chance, 0.0), least, ~named | (least > model.limits[best])]
                found = [c if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, schema)]
                yield pa.RecordBatch.from_arrays([*found, *(part[c] for c in carry)], names=[*schema.names, *carry])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), *{"text", *carry}, F.coalesce(F.length("text"), F.lit(0)).alias("_size"))
    kinds = {f.name: f.dataType.simpleString() for f in docs.schema}
    return texts.mapInArrow(identify, ", ".join(["doc_id long, lang_pred string, score double, cross_entropy double, rejected boolean", *(f"`{c}` {kinds[c]}" for c in carry)]))


def fold_of(doc_id: Column | str, folds: int) -> Column:
    """The fold of a document: crc32 of its id as text, modulo `folds`."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds
