"""Token files: whole texts as ids in 64-bit words.

A word's top 4 bits select how many ids its other 60 bits hold and how wide
they are; ids too wide for the shared widths escape into a word of their own.
Each document starts a new word, and a block records where, so that one
document or a whole block can be decoded without a loop.

A file set is a Parquet folder with one row per block of whole documents:
`part` and `block` give the ascending doc_id order, `first_id` the ids before
the block within its part.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from twinsync.llm.token_ids import encoder, slices

#: Ids per word and bits per id, by selector. The last is the escape.
LAYOUTS = ((60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20), (2, 30), (1, 60))
BLOCK = pa.schema([
    ("part", pa.int32()), ("block", pa.int32()), ("first_id", pa.int64()), ("n_ids", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("word_offsets", pa.list_(pa.int64())), ("words", pa.binary()),
])
BLOCK_SQL = "part int, block int, first_id long, n_ids long, doc_ids array<long>, lengths array<long>, word_offsets array<long>, words binary"


def encode_words(ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words for documents laid end to end in `ids`, and each document's first word.

    A word takes the layout with the most ids among those wide enough for the
    ids that follow.
    """
    gap = LAYOUTS[0][0]  # zeros after each document, so that its last word may be part full
    ends = np.cumsum(lengths + gap) - gap
    padded = np.zeros(int(ends[-1]) + gap if len(ends) else 0, np.uint64)
    padded[np.arange(len(ids)) + np.repeat(np.arange(len(lengths)) * gap, lengths)] = ids
    widths = np.array([w for _, w in LAYOUTS])
    need = np.searchsorted(np.uint64(1) << widths.astype(np.uint64), padded, "right").astype(np.uint8)  # the first layout wide enough for each id
    widest, best = {1: need}, np.full(len(need), len(LAYOUTS) - 1, np.uint8)
    for s, (count, _) in reversed(list(enumerate(LAYOUTS[:-1]))):
        half = max(c for c in widest if c < count)
        rest = min((c for c in widest if half + c >= count), default=half)
        window = widest[half].copy()  # the widest need among the next `count` ids
        shift = count - rest
        np.maximum(window[: len(window) - shift], widest[rest][shift:], out=window[: len(window) - shift])
        widest[count] = window
        best[window <= s] = s
    step, starts, firsts = np.array([c for c, _ in LAYOUTS], np.uint8)[best].tobytes(), [], []
    for start, end in zip((ends - lengths).tolist(), ends.tolist()):
        firsts.append(len(starts))
        while start < end:
            starts.append(start)
            start += step[start]
    at = np.array(starts, np.int64)
    selector = best[at]
    words = selector.astype(np.uint64) << np.uint64(60)
    for s, (count, width) in enumerate(LAYOUTS):
        mine = np.flatnonzero(selector == s)
        for k in range(count if len(mine) else 0):
            words[mine] |= padded[at[mine] + k] << np.uint64(k * width)
    return words, np.array(firsts, np.int64)


def decode_words(words: np.ndarray, lengths: np.ndarray, word_offsets: np.ndarray) -> np.ndarray:
    """The ids of all documents of a block, end to end."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    counts = np.array([c for c, _ in LAYOUTS])[selector]
    ends = np.cumsum(lengths)
    first_words = np.append(word_offsets, len(words))
    doc = np.repeat(np.arange(len(lengths)), np.diff(first_words))
    before = np.cumsum(counts) - counts
    at = before - before[np.minimum(word_offsets, max(0, len(words) - 1))][doc] + (ends - lengths)[doc] if len(words) else before
    out = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint32)
    for s, (count, width) in enumerate(LAYOUTS):
        mine = np.flatnonzero(selector == s)
        for k in range(count if len(mine) else 0):
            place = at[mine] + k
            inside = place < ends[doc[mine]]  # the last word of a document may be part full
            out[place[inside]] = (words[mine[inside]] >> np.uint64(k * width)) & np.uint64((1 << width) - 1)
    return out


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, path: str, block_characters: int = 500_000) -> None:
    """Encode every text of `docs` (doc_id, text), add `end_id`, and write the ids in ascending doc_id order.

    A null text has only the end id. Rows with a null doc_id come first; rows
    that share a doc_id follow one another.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, block, first, end = TaskContext.get().partitionId(), 0, 0, np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for a, b in slices(batch["size"].to_numpy(zero_copy_only=False), block_characters):
                rows = batch.slice(a, b - a)
                raw = [ids + end for ids in encoder(tokenizer).encode(rows["text"].to_pylist())]
                lengths = np.array([len(x) // 4 for x in raw])
                words, offsets = encode_words(np.frombuffer(b"".join(raw), "<u4"), lengths)
                row = [part, block, first, int(lengths.sum()), rows["doc_id"].to_pylist(), lengths, offsets, words.astype("<u8").tobytes()]
                yield pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip(row, BLOCK)], schema=BLOCK)
                block, first = block + 1, first + row[3]

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(F.length("text"), F.lit(0)).alias("size"))
    ordered = texts.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "size")
    ordered.mapInArrow(encode, BLOCK_SQL).write.parquet(path)


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Decode a file set: doc_id, start (ids of all documents before it), n_tokens, ids_crc32 and, if asked for, ids."""
    blocks = spark.read.schema(BLOCK_SQL).parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per part
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("_n")).select("part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("part_start"))
    out = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())] + [("ids", pa.list_(pa.int64()))] * with_ids)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block = {name: batch[name][row].as_py() for name in ("doc_ids", "lengths", "word_offsets", "words", "first_id", "part_start")}
                lengths = np.array(block["lengths"], np.int64)
                ids = decode_words(np.frombuffer(block["words"], "<u8"), lengths, np.array(block["word_offsets"], np.int64)).astype("<u4")
                ends = np.cumsum(lengths)
                each = [ids[a:b] for a, b in zip((ends - lengths).tolist(), ends.tolist())]
                columns = [block["doc_ids"], ends - lengths + block["first_id"] + block["part_start"], lengths, [zlib.crc32(x.tobytes()) for x in each], *([each] * with_ids)]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, out)], schema=out)

    return blocks.join(parts, "part").mapInArrow(decode, "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<long>" * with_ids)
