"""Fill-in-the-middle documents: the middle of a text moves to its end, behind marks.

Each text is cut into pieces of whole units (a word with the white space before
it). A piece carries its document and its place in the output, so one shuffle
with a secondary sort brings every output together in order, and it streams
through without ever being joined. Sorting the pieces of a finished document by
their first place again restores the text.

Where a text is cut, and into which form it goes, depends on the seed and the
document's id alone.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinsync.llm.token_ids import slices
from twinsync.llm.words import split_words

PREFIX, MIDDLE, SUFFIX = MARKS = (b"<P>", b"<M>", b"<S>")
#: Order of the parts in the output, by form.
ORDERS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
#: Units of a piece.
CHUNK = 4096
WORD_END = re.compile(rb"[\x20\x09-\x0D]|\Z")
#: What tells documents apart, repeated rows too. It is the same when a lost task runs again.
DOCUMENT = ("doc_id", "text_crc", "task", "copy")
PIECES = pa.schema([("doc_id", pa.int64()), ("text_crc", pa.int64()), ("task", pa.int32()), ("copy", pa.int32()), ("place", pa.int32()), ("piece", pa.binary()), ("form", pa.string()), ("n", pa.int64()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64())])
PIECES_SQL = "doc_id long, text_crc long, task int, copy int, place int, piece binary, form string, n long, prefix_chars long, middle_chars long"


def choices(doc_id: int | None, seed: int) -> list[int]:
    """Four numbers that decide the cuts and the form."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[k : k + 8], 16) for k in range(0, 32, 8)]


def cut_units(docs: DataFrame, seed: int, percent: int, spm_percent: int) -> DataFrame:
    """Every text's output as pieces, with its place, and the document's form and counts on the first one."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            for a, b in slices(batch["size"].to_numpy(zero_copy_only=False)):
                part = batch.slice(a, b - a)
                words, rows = split_words(part["text"]), []
                for k, doc_id in enumerate(part["doc_id"].to_pylist()):
                    begin, end = words.offsets[k : k + 2].tolist()
                    text, starts = words.bytes[begin:end].tobytes(), words.starts[words.firsts[k] : words.firsts[k + 1]] - begin
                    n = len(starts) + (text[-1:].isspace() if text else 0)
                    unit_end = lambda u: 0 if u == 0 else len(text) if u >= n else WORD_END.search(text, int(starts[u - 1])).start()
                    h1, h2, h3, h4 = choices(doc_id, seed)
                    first, second = sorted((h1 % (n + 1), h2 % (n + 1)))
                    spans = {PREFIX: (0, first), MIDDLE: (first, second), SUFFIX: (second, n)}
                    form = "plain" if not text or any(m in text for m in MARKS) or h3 % 100 >= percent else "spm" if h4 % 100 < spm_percent else "psm"
                    order = ORDERS.get(form) or [b""]
                    pieces = []
                    for mark in order:
                        low, high = spans.get(mark, (0, n))
                        cuts = [unit_end(u) for u in (*range(low, high, CHUNK), high)]
                        chunks = [text[x:y] for x, y in zip(cuts, cuts[1:])] or [b""]
                        pieces += [mark + chunks[0], *chunks[1:]]
                    crc = zlib.crc32(text)
                    seen[doc_id, crc] += 1
                    counts = [None, None] if form == "plain" else [len(text[unit_end(x) : unit_end(y)].decode()) for x, y in (spans[PREFIX], spans[MIDDLE])]
                    rows += [(doc_id, crc, task, seen[doc_id, crc], place, piece, *((form, n, *counts) if place == 0 else [None] * 4)) for place, piece in enumerate(pieces)]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), PIECES)], schema=PIECES)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(F.length("text"), F.lit(0)).alias("size"))
    return texts.mapInArrow(cut, PIECES_SQL)


def restored(pieces: list[bytes], form: str) -> list[bytes]:
    """The pieces of an output in the order of the text, without marks."""
    if form == "plain":
        return pieces
    parts: dict[bytes, list[bytes]] = {}
    for piece in pieces:
        if piece[:3] in MARKS:
            own = parts.setdefault(piece[:3], [])
            piece = piece[3:]
        own.append(piece)
    return [piece for mark in (PREFIX, MIDDLE, SUFFIX) for piece in parts[mark]]


def restore_text(output: str, form: str) -> str:
    """The text that an output was made from."""
    return b"".join(restored(re.split(rb"(?=<[PMS]>)", output.encode())[1:], form)).decode() if form != "plain" else output


def rearrange_documents(docs: DataFrame, seed: int = 42, percent: int = 50, spm_percent: int = 80, with_text: bool = True) -> DataFrame:
    """Fill-in-the-middle outputs of every row of `docs` (doc_id, text).

    `percent` of the documents are rearranged, `spm_percent` of those with the
    suffix first. Empty and null texts stay plain, and so do texts that hold a
    mark. Returns doc_id, n (units), form, prefix_chars, middle_chars, the
    SHA-256 of the output and of the text restored from it, and with
    `with_text` the output. Repeated rows and rows without an id are kept one by
    one.
    """
    names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"] + ["output"] * with_text
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()] + [pa.string()] * with_text

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head, digest, pieces, rows = None, None, [], []

        def finished() -> tuple:
            again = hashlib.sha256()
            for piece in restored(pieces, head["form"]):
                again.update(piece)
            return (*(head[c] for c in names[:5]), digest.hexdigest(), again.hexdigest(), *([b"".join(pieces).decode()] * with_text))

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

        for batch in batches:
            for row in batch.to_pylist():
                if row["place"] == 0:
                    if head:
                        rows.append(finished())
                    head, digest, pieces = row, hashlib.sha256(), []
                digest.update(row["piece"])
                pieces.append(row["piece"])
            if rows:
                yield batch_of(rows)
                rows = []
        if head:
            yield batch_of([finished()])

    ordered = cut_units(docs, seed, percent, spm_percent).repartition(*DOCUMENT).sortWithinPartitions(*DOCUMENT, "place")
    schema = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output_sha256 string, restored_sha256 string" + ", output string" * with_text
    return ordered.mapInArrow(assemble, schema)
