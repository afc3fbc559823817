"""Document quality from labelled examples, by attention over passages.

A document is a bag of passages. Each passage is encoded, gated attention
weighs the passages, and the weighted sum gives the score; only documents are
labelled. Scoring looks at every passage of every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinsync.llm.token_ids import slices
from twinsync.llm.words import Words, split_words

PASSAGE = 64
KINDS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"!?", b"#*$%&|<>{}[]\\^~=_/@", b".,;:", bytes(range(0xC2, 0xF5)))


def passage_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Features of each run of up to PASSAGE words, and each text's first passage. A text without words has one empty passage."""
    counts = np.diff(words.firsts)
    passages = np.maximum(-(-counts // PASSAGE), 1)
    firsts = np.append(0, np.cumsum(passages))
    text = np.repeat(np.arange(len(counts)), passages)
    begin = words.firsts[text] + (np.arange(firsts[-1]) - firsts[text]) * PASSAGE
    end = np.minimum(begin + PASSAGE, words.firsts[text + 1])
    size = np.maximum(end - begin, 1)
    edges = np.append(words.starts, len(words.bytes))
    left, right = edges[begin], np.minimum(edges[end], words.offsets[text + 1])
    total = lambda x, a, b: (sums := np.append(0, np.cumsum(x)))[b] - sums[a]
    chars = np.maximum(right - left, 1)
    owner = np.repeat(np.arange(len(begin)), end - begin)
    order = np.lexsort((words.hashes, owner))
    new = np.ones(len(order), bool)
    new[1:] = (words.hashes[order][1:] != words.hashes[order][:-1]) | (owner[order][1:] != owner[order][:-1])
    distinct = np.bincount(owner[order][new], minlength=len(begin))
    again = np.append(False, words.hashes[1:] == words.hashes[:-1]) if len(words.hashes) else np.zeros(0, bool)
    columns = [total(np.isin(words.bytes, np.frombuffer(k, np.uint8)), left, right) / chars for k in KINDS]
    columns += [distinct / size, total(again, begin, end) / size, total(words.bytes == 10, left, right) / size, chars / size / 10, (end - begin) / PASSAGE, np.log1p(counts[text]) / 10]
    return np.stack(columns, 1), firsts


@dataclass
class AttentionModel:
    mean: np.ndarray
    spread: np.ndarray
    weights: dict[str, np.ndarray]

    def forward(self, x: np.ndarray, firsts: np.ndarray) -> dict[str, np.ndarray]:
        w, bag = self.weights, np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
        h = np.tanh(x @ w["encode"] + w["encode_bias"])
        t, g = np.tanh(h @ w["attend"]), 1 / (1 + np.exp(-(h @ w["gate"])))
        a = np.exp(np.clip((t * g) @ w["weigh"], -30, 30))
        a /= np.add.reduceat(a, firsts[:-1])[bag]
        z = np.add.reduceat(h * a[:, None], firsts[:-1])
        return {"h": h, "t": t, "g": g, "a": a, "z": z, "bag": bag, "p": 1 / (1 + np.exp(-np.clip(z @ w["score"] + w["score_bias"], -30, 30)))}

    def score(self, texts: pa.Array) -> np.ndarray:
        x, firsts = passage_features(split_words(texts))
        return self.forward((x - self.mean) / self.spread, firsts)["p"]


def fit_attention(texts: pa.Array, labels: np.ndarray, hidden: int = 24, steps: int = 400, seed: int = 7) -> AttentionModel:
    """Train on whole documents with the logistic loss, both labels weighing alike."""
    x, firsts = passage_features(split_words(texts))
    mean, spread = x.mean(0), x.std(0) + 1e-6
    x, y, rng = (x - mean) / spread, labels.astype(float), np.random.default_rng(seed)
    draw = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[0]), shape)
    w = {"encode": draw(x.shape[1], hidden), "encode_bias": np.zeros(hidden), "attend": draw(hidden, hidden), "gate": draw(hidden, hidden), "weigh": draw(hidden), "score": draw(hidden), "score_bias": np.zeros(1)}
    model = AttentionModel(mean, spread, w)
    balance = np.where(y == 1, 0.5 / max(y.mean(), 1e-6), 0.5 / max(1 - y.mean(), 1e-6)) / len(y)
    first, second = {k: np.zeros_like(v) for k, v in w.items()}, {k: np.zeros_like(v) for k, v in w.items()}
    for step in range(1, steps + 1):
        f = model.forward(x, firsts)
        h, t, g, a, bag = f["h"], f["t"], f["g"], f["a"], f["bag"]
        wrong = (f["p"] - y) * balance
        to_z = wrong[:, None] * w["score"]
        to_a = (to_z[bag] * h).sum(1)
        to_e = a * (to_a - np.add.reduceat(a * to_a, firsts[:-1])[bag])
        to_t, to_g = to_e[:, None] * w["weigh"] * g * (1 - t**2), to_e[:, None] * w["weigh"] * t * g * (1 - g)
        to_h = (to_z[bag] * a[:, None] + to_t @ w["attend"].T + to_g @ w["gate"].T) * (1 - h**2)
        slopes = {"encode": x.T @ to_h, "encode_bias": to_h.sum(0), "attend": h.T @ to_t, "gate": h.T @ to_g, "weigh": (t * g).T @ to_e, "score": f["z"].T @ wrong, "score_bias": wrong.sum(keepdims=True)}
        for k, slope in slopes.items():
            slope = slope + 1e-4 * w[k]
            first[k] = 0.9 * first[k] + 0.1 * slope
            second[k] = 0.999 * second[k] + 0.001 * slope**2
            w[k] -= 0.02 * first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    return model


def train_quality_model(docs: DataFrame, labels: DataFrame, most_texts: int = 3_000) -> AttentionModel | None:
    """Fit on at most `most_texts` labelled texts of each label, picked by a hash of doc_id; None if a label has none.

    Rows without a label, and texts of over 50,000 characters, take no part in training.
    """
    marked = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    picked = [marked.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_texts) for q in (0, 1)]
    rows = docs.where("length(text) <= 50000").select("doc_id", "text").join(F.broadcast(picked[0].union(picked[1])), "doc_id")  # bounded by `most_texts`
    sample = rows.toPandas().sort_values(["doc_id", "text"])
    if sample["quality"].nunique() < 2:
        return None
    return fit_attention(pa.array(sample["text"], pa.string()), sample["quality"].to_numpy())


def score_quality(docs: DataFrame, model: AttentionModel | None) -> DataFrame:
    """doc_id and score (0 to 1) of every row of `docs` (doc_id, text); 0.5 without a model. A null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a few kilobytes

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch["size"].to_numpy(zero_copy_only=False)):
                part = batch.slice(a, b - a)
                scores = shared.value.score(part["text"]) if shared.value else np.full(b - a, 0.5)
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(scores)], names=["doc_id", "score"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(F.length("text"), F.lit(0)).alias("size"))
    return texts.mapInArrow(score, "doc_id long, score double")
