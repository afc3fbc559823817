"""Best-fit packing of tokenised documents into fixed-length sequences.

Documents longer than a sequence are cut into full sequences plus one shorter
first piece. Pieces above a third of the capacity fit at most twice into a
sequence, so they are matched greedily: the longest takes the longest partner
that still fits. Smaller pieces then go, longest first, into the smallest gap
that holds them, and into new sequences when none does.

A piece's place depends only on its length and on its rank among the pieces of
that length. The plan is therefore made over the counts by length (at most one
per length up to the capacity, however large the corpus is), and the pieces
find their places by a join with it.
"""

from __future__ import annotations

import bisect
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinsync.llm.ranks import rank_within
from twinsync.llm.staging import staged
from twinsync.llm.token_ids import encoder, slices

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def cut_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, keep_ids: bool = False) -> DataFrame:
    """Tokenise `docs` (doc_id, text) and cut them into pieces of at most `capacity` ids.

    Each document ends with `end_id`, so a null or empty text is one piece of
    length 1. With `keep_ids` the pieces carry their ids.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())] + [("ids", pa.list_(pa.int32()))] * keep_ids)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            sizes = batch["size"].to_numpy(zero_copy_only=False)
            for first, last in slices(sizes):
                rows: list[tuple] = []
                part = batch.slice(first, last - first)
                for doc, ids in zip(part["doc_id"].to_pylist(), encoder(tokenizer).encode(part["text"].to_pylist())):
                    ids += end
                    n = len(ids) // 4
                    cuts = [0, *range(n % capacity or capacity, n + 1, capacity)]
                    for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        raw = ids[4 * a : 4 * b]
                        rows.append((doc, k, a, b - a, zlib.crc32(raw), *([np.frombuffer(raw, "<i4")] * keep_ids)))
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
        encoder(tokenizer).forget()  # workers live on, and later steps need the memory

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(F.length("text"), F.lit(0)).alias("size"))
    return texts.mapInArrow(cut, PIECES + ", ids array<int>" * keep_ids)


def plan_places(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for `counts` pieces of each length, as runs.

    Each run is (length, first rank, pieces, first sequence, pieces per
    sequence, offset): piece i of the run goes to sequence first + i // per at
    offset + i % per * length. Sequences are numbered from 0.
    """
    left, used, runs = dict(counts), dict.fromkeys(counts, 0), []
    gaps: dict[int, list[tuple[int, int]]] = {}  # by size: runs of sequences with that gap
    sequences = 0

    def place(length: int, pieces: int, first: int, per: int, offset: int) -> None:
        runs.append((length, used[length], pieces, first, per, offset))
        used[length] += pieces
        left[length] -= pieces

    large = sorted(n for n in counts if 3 * n > capacity and counts[n])
    for long in reversed(large):
        while left[long]:
            fits = bisect.bisect_right(large, capacity - long)
            other = next((n for n in reversed(large[:fits]) if left[n] and (n != long or left[n] > 1)), None)
            if other is None:
                first, pairs, gap = sequences, left[long], capacity - long
                place(long, pairs, first, 1, 0)
            elif other == long:
                first, pairs, gap = sequences, left[long] // 2, capacity - 2 * long
                place(long, 2 * pairs, first, 2, 0)
            else:
                first, pairs, gap = sequences, min(left[long], left[other]), capacity - long - other
                place(long, pairs, first, 1, 0)
                place(other, pairs, first, 1, long)
            sequences += pairs
            gaps.setdefault(gap, []).append((first, pairs))

    for small in sorted((n for n in counts if 3 * n <= capacity and counts[n]), reverse=True):
        while left[small]:
            gap = min((g for g in gaps if g >= small and gaps[g]), default=None)
            if gap is None:
                gap, first, free = capacity, sequences, -(-left[small] // (capacity // small))
                sequences += free
            else:
                first, free = gaps[gap].pop()
            per = gap // small
            full = min(free, left[small] // per)
            if full:
                place(small, full * per, first, per, capacity - gap)
                gaps.setdefault(gap - per * small, []).append((first, full))
            if full < free:
                rest = left[small]  # fewer than one sequence takes
                if rest:
                    place(small, rest, first + full, rest, capacity - gap)
                    gaps.setdefault(gap - rest * small, []).append((first + full, 1))
                if free - full - (rest > 0):
                    gaps.setdefault(gap, []).append((first + full + (rest > 0), free - full - (rest > 0)))
    return runs


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add sequence_id and offset to written `pieces` (doc_id, piece, length, ids_crc32, ...).

    Sequences are filled gaplessly from offset 0. Equal rows are packed one by
    one. An empty table gives an empty result.
    """
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}  # at most `capacity` rows
    runs = pieces.sparkSession.createDataFrame(plan_places(counts, capacity), "_length long, _rank long, _pieces long, _sequence long, _per long, _offset long")
    ranked = rank_within(pieces, ["length"], [F.col("doc_id"), F.col("piece"), F.col("ids_crc32")], "_nth")
    at = F.col("_nth") - F.col("_rank")
    found = ranked.join(F.broadcast(runs), (F.col("length") == F.col("_length")) & (at >= 0) & (at < F.col("_pieces")))  # runs are bounded by the capacity
    return found.select(
        *pieces.columns,
        (F.col("_sequence") + F.floor(at / F.col("_per"))).cast("long").alias("sequence_id"),
        (F.col("_offset") + F.pmod(at, F.col("_per")) * F.col("length")).cast("long").alias("offset"),
    )


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """One row per piece with its sequence and offset; see `cut_pieces` and `pack`."""
    return pack(staged(cut_pieces(docs, tokenizer, capacity, end_id), "pieces"), capacity)


def packed_sequences(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Training sequences: sequence_id, input_ids, and doc_ids and lengths of the pieces in order."""
    pieces = pack(staged(cut_pieces(docs, tokenizer, capacity, end_id, keep_ids=True), "pieces"), capacity)
    inside = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))  # at most `capacity` pieces
    return pieces.groupBy("sequence_id").agg(inside.alias("_p")).select(
        "sequence_id", F.flatten("_p.ids").alias("input_ids"), F.col("_p.doc_id").alias("doc_ids"), F.col("_p.length").alias("lengths")
    )
