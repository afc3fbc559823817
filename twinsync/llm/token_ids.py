"""Token ids of whole texts from public tokenizer files, with a cache of words.

Both supported vocabularies never merge across a single space between two
words, so a text's ids are the ids of its space-separated words in a row.
Words repeat, so a worker encodes each new word once and reuses its ids.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Callable
from functools import lru_cache
from itertools import islice

import numpy as np

#: Words and characters of words that a worker keeps before it starts anew.
CACHED_WORDS = 1_000_000
CACHED_CHARACTERS = 32_000_000
#: Words that a worker keeps between tasks: those it met first, among which are the frequent ones.
KEPT_WORDS = 50_000
#: Runs of white space that a tokenizer may take as one token across a word's start.
WIDE_SPACE = re.compile(r"\s (?:\s|$)")
#: Words that every supported tokenizer splits into the letters and the marks.
SIMPLE_WORD = re.compile(r"([A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+)([.,;:!?#$%&*]*)")
#: Merge tables spell bytes as characters: printable Latin-1 as itself, the others from U+0100 on in order.
UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_SPELLING = {byte: 0x100 + nth for nth, byte in enumerate(UNPRINTABLE)}
#: How a vocabulary spells a word after a space: what stands for the space, and whether letters are lowered.
SPELLINGS = (("\u0120", False), ("", True))
PROBES = ("The", "wording,", "Ununderstandable.", "a", "XYZ,", "\u00c9t\u00e9\u00e0\u00df", "na\u00efve.", "end###", "so&&&!?")


class KnownWords(dict):
    """Ids of words, each encoded when it is first asked for."""

    def __init__(self, encode: Callable[[str], bytes]):
        self._encode = encode
        self.characters = 0

    def __missing__(self, word: str) -> bytes:
        self.characters += len(word)
        ids = self[word] = self._encode(word)
        return ids


class WordCachedEncoder:
    """Encodes texts to little-endian uint32 ids, equal to encoding each text whole.

    A text with wide white space, or one that spells out a special token, is
    encoded whole instead.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._words = KnownWords(self._word)
        self._model = self._tokenizer.model
        self._marks: dict[str, bytes] = {}
        self._spelling = next((x for x in SPELLINGS if all(self._simple(SIMPLE_WORD.fullmatch(w), *x) == self._whole(f" {w}") for w in PROBES)), None)

    def _simple(self, word: re.Match, space: str, lower: bool) -> bytes:
        """The ids of letters and marks after a space, straight from the merge table."""
        letters, marks = word.groups()
        if lower:
            letters = letters.lower()
        if not letters.isascii():
            letters = letters.encode().decode("latin-1").translate(BYTE_SPELLING)
        ids = self._merged(space + letters)
        if marks:
            if marks not in self._marks:
                self._marks = {**self._marks, marks: self._merged(marks)} if len(self._marks) < 1_000 else {marks: self._merged(marks)}
            ids += self._marks[marks]
        return ids

    def _merged(self, spelled: str) -> bytes:
        ids = [t.id for t in self._model.tokenize(spelled)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _word(self, word: str) -> bytes:
        """The ids of a word with the space before it."""
        simple = self._spelling and SIMPLE_WORD.fullmatch(word)
        if not simple:
            return self._whole(f" {word}")
        letters, marks = simple.groups()
        if marks in self._marks:  # the same letters often stand without marks, or with others
            return self._words[letters] + self._marks[marks]
        return self._simple(simple, *self._spelling)

    def _whole(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def forget(self) -> None:
        """Free the memory of the words that are known, but for the first ones."""
        kept = list(islice(self._words.items(), KEPT_WORDS))
        self._words = KnownWords(self._word)
        self._words.update((word, ids) for word, ids in kept if len(word) <= 100)
        self._words.characters = sum(map(len, self._words))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as packed uint32; a null text has none."""
        if self._words.characters > CACHED_CHARACTERS or len(self._words) > CACHED_WORDS:
            self.forget()
        out, known = [], self._words.__getitem__
        for text in texts:
            if text and not WIDE_SPACE.search(text) and not any(s in text for s in self._special):
                first, *words = text.split(" ")
                out.append(self._whole(first) + b"".join(map(known, words)))
            else:
                out.append(self._whole(text) if text else b"")
        return out


@lru_cache(maxsize=4)
def encoder(path: str) -> WordCachedEncoder:
    """The worker's encoder for a tokenizer file; later tasks of the worker reuse its words."""
    return WordCachedEncoder(path)


def slices(lengths: np.ndarray, most: int = 2_000_000) -> list[tuple[int, int]]:
    """Runs of rows of about `most` characters each, so that long texts don't pile up in memory."""
    if not len(lengths):
        return []
    group = np.cumsum(lengths) // most
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(lengths)]
    return list(zip(cuts[:-1], cuts[1:]))
