"""Token counts of whole texts, by merging many words at once.

Texts are cut into pre-tokens with array operations. The symbols of all
different pre-tokens lie in one ragged array, and each round applies, in every
pre-token, the pair with the lowest rank. What survives is counted.

Very long pre-tokens don't wait for one pair at a time: a pair can't change any
more once no pair of lower rank lies within the length of the longest token, so
each stretch of that length merges its own lowest pair.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinsync.llm.token_ids import BYTE_SPELLING, slices

SPACE, LETTER, NUMBER, OTHER, UNKNOWN = range(5)
#: Endings that are pre-tokens of their own after an apostrophe.
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")
NO_RANK = np.uint32(2**32 - 1)
#: Symbols of a pre-token above which it merges in stretches.
LONG = 256


def utf8_lengths(points: np.ndarray) -> np.ndarray:
    return 1 + (points >= 0x80).astype(np.int64) + (points >= 0x800) + (points >= 0x10000)


def lowest_within(ranks: np.ndarray, reach: int) -> np.ndarray:
    """The lowest of `ranks` at most `reach` places away."""
    low, span = np.pad(ranks, reach, constant_values=NO_RANK), 1
    while span < 2 * reach + 1:  # low[i] is the lowest of `span` from i on
        step = min(span, 2 * reach + 1 - span)
        low = np.minimum(low[:-step], low[step:])
        span += step
    return low


class TokenCounter:
    """Counts the tokens of texts as the tokenizers library does for a byte-level BPE file."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab, merges, cut = spec["model"]["vocab"], spec["model"]["merges"], spec["pre_tokenizer"] or {}
        if cut.get("type") != "ByteLevel" or cut.get("add_prefix_space") or not cut.get("use_regex", True) or spec["normalizer"]:
            raise ValueError(f"not a plain byte-level tokenizer: {path}")
        self._cut = Tokenizer.from_file(path).pre_tokenizer
        special = [re.escape(t["content"]) for t in spec["added_tokens"]]
        self._special = re.compile("|".join(sorted(special, key=len, reverse=True)) or r"(?!)")
        self._kinds = np.full(0x110000, UNKNOWN, np.uint8)
        self._bytes = np.array([vocab[chr(BYTE_SPELLING.get(b, b))] for b in range(256)], np.uint32)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in merges]
        keys = np.array([vocab[a] << 16 | vocab[b] for a, b in pairs], np.uint32)
        self._reach = max(map(len, vocab))
        order = np.argsort(keys)
        self._keys, self._ranks = keys[order], order.astype(np.uint32)
        self._merged = np.array([vocab[a + b] for a, b in pairs], np.uint32)

    def kinds(self, points: np.ndarray) -> np.ndarray:
        """Whether each character is white space, a letter, a number or another; the library is asked once for each."""
        found = self._kinds[points]
        if (found == UNKNOWN).any():
            for point in np.unique(points[found == UNKNOWN]).tolist():
                alone = (LETTER, "a"), (NUMBER, "1"), (SPACE, "\t")
                self._kinds[point] = next((kind for kind, before in alone if len(self._cut.pre_tokenize_str(before + chr(point))) == 1), OTHER)
            found = self._kinds[points]
        return found

    def pre_tokens(self, points: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """Where pre-tokens start in `points`, the characters of texts that start at `firsts`.

        A space belongs to the word after it, and other white space before a
        word's own space stays together.
        """
        kind, n = self.kinds(points), len(points)
        start = np.ones(n + 1, bool)
        start[1:n] = kind[1:] != kind[:-1]
        start[firsts] = True
        opens = np.flatnonzero(start[:n])
        inner = opens[~np.isin(opens, firsts)]
        words = inner[(kind[inner] != SPACE) & (kind[inner - 1] == SPACE)]
        start[words - 1] = True
        start[words[points[words - 1] == 0x20]] = False
        quotes = np.flatnonzero(start[:n] & (points == 0x27))
        if len(quotes):
            text_ends = np.append(firsts[1:], n)[np.searchsorted(firsts, quotes, "right") - 1]
            padded = np.append(points, [0, 0])
            done = np.zeros(len(quotes), bool)
            for ending in ENDINGS:
                match = ~done & (quotes + len(ending) < text_ends)
                for k, letter in enumerate(ending, 1):
                    match &= padded[np.minimum(quotes + k, n)] == ord(letter)
                done |= match
                start[quotes[match] + 1] = False
                start[quotes[match] + 1 + len(ending)] = True
        return np.flatnonzero(start[:n])

    def survivors(self, data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Symbols left of each pre-token; `data` holds their bytes, one after another."""
        left = lengths.copy()
        for mine, reach in ((lengths <= LONG, 0), (lengths > LONG, self._reach)):
            owner = np.repeat(np.flatnonzero(mine & (lengths > 1)), lengths[mine & (lengths > 1)])
            symbols = self._bytes[data[np.repeat(mine & (lengths > 1), lengths)]]
            while len(owner):
                key = symbols[:-1] << np.uint32(16) | symbols[1:]
                at = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
                ranks = np.full(len(owner), NO_RANK)
                known = (self._keys[at] == key) & (owner[1:] == owner[:-1])
                ranks[:-1][known] = self._ranks[at[known]]
                edges = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
                sizes = np.diff(np.append(edges, len(owner)))
                low = np.minimum.reduceat(ranks, edges)
                merge = (ranks == (lowest_within(ranks, reach) if reach else np.repeat(low, sizes))) & (ranks != NO_RANK)
                if (merge[1:] & merge[:-1]).any():  # one letter many times: every other pair merges, from the first on
                    place = np.arange(len(ranks))
                    run = np.maximum.accumulate(np.where(np.append(True, ranks[1:] != ranks[:-1]), place, 0))
                    merge &= merge[run] & ((place - run) % 2 == 0)
                symbols[merge] = self._merged[ranks[merge]]
                np.subtract.at(left, owner[merge], 1)
                keep = np.repeat(low != NO_RANK, sizes)
                keep[1:] &= ~merge[:-1]
                symbols, owner = symbols[keep], owner[keep]
        return left

    def count(self, texts: list[str | None]) -> np.ndarray:
        """Tokens of each text. A special token's own text is one token; a null text has none."""
        parts, owner, counts = [], [], np.zeros(len(texts), np.int64)
        for k, text in enumerate(texts):
            pieces = self._special.split(text) if text else []
            counts[k] = max(0, len(pieces) - 1)
            parts += (filled := [p for p in pieces if p])
            owner += [k] * len(filled)
        if not parts:
            return counts
        raw = "".join(parts)
        data = np.frombuffer(raw.encode("utf-8", "surrogatepass"), np.uint8)
        points = data if len(data) == len(raw) else np.frombuffer(raw.encode("utf-32-le", "surrogatepass"), "<u4")
        sizes = np.array([len(p) for p in parts])
        firsts = np.cumsum(sizes) - sizes
        starts = self.pre_tokens(points, firsts)
        text_of = np.array(owner)[np.searchsorted(firsts, starts, "right") - 1]
        edges = np.append(starts, len(points))
        if len(data) != len(raw):
            edges = np.append(0, np.cumsum(utf8_lengths(points)))[edges]
        words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(data)]).dictionary_encode()
        offsets = np.frombuffer(words.dictionary.buffers()[1], np.int64)[: len(words.dictionary) + 1]
        left = self.survivors(np.frombuffer(words.dictionary.buffers()[2], np.uint8)[: offsets[-1]], np.diff(offsets))
        return counts + np.bincount(text_of, left[words.indices.to_numpy()], len(texts)).astype(np.int64)


@lru_cache(maxsize=2)
def counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 1024) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit of every row of `docs` (doc_id, text).

    `tokenizer` is a byte-level BPE file of the tokenizers library. A null or
    empty text has no tokens. Every row is counted, repeated ones too.
    """
    names = ["doc_id", "n_bytes", "n_tokens"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch["n_bytes"].to_numpy()):
                part = batch.slice(a, b - a)
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["n_bytes"], pa.array(counter(tokenizer).count(part["text"].to_pylist()))], names=names)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return texts.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit)
