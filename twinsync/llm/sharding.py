"""Balanced shards from a consistent-hash ring with virtual nodes and bounded loads.

Texts hash to one of 4,096 cells of a ring, and every cell belongs to the next
virtual node clockwise. A shard takes its own cells' rows until it is full;
what is over continues clockwise to the next shard with room. Copies of a text
share a cell, so they stay together unless their shard is full.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinsync.llm.ranks import rank_within
from twinsync.llm.staging import staged

CELLS = 4096


def ring_owners(shards: int, nodes: int) -> list[tuple[int, int]]:
    """Virtual nodes as (cell, shard), clockwise. Another shard adds nodes and moves none."""
    place = lambda s, v: int.from_bytes(hashlib.blake2b(f"{s}/{v}".encode(), digest_size=4).digest(), "big") % CELLS
    return sorted((place(s, v), s) for s in range(shards) for v in range(nodes))


def fill_ring(counts: dict[int, int], shards: int, nodes: int, slack: float) -> list[tuple[int, int, int, int, int]]:
    """Runs (cell, first rank, rows, shard, first slot) that place `counts` rows of each cell.

    No shard gets more than its even share times 1 + `slack`. With no slack the
    shards' row counts are at most one apart.
    """
    ring, total = ring_owners(shards, nodes), sum(counts.values())
    even = [total // shards + (s < total % shards) for s in range(shards)]
    room = [int(n * (1 + slack)) for n in even]
    filled, runs, over = [0] * shards, [], []

    def put(cell: int, rank: int, rows: int, shard: int) -> int:
        taken = min(rows, room[shard] - filled[shard])
        if taken:
            runs.append((cell, rank, taken, shard, filled[shard]))
            filled[shard] += taken
        return taken

    for cell in sorted(counts):
        home = bisect_left(ring, (cell, -1)) % len(ring)
        taken = put(cell, 0, counts[cell], ring[home][1])
        if taken < counts[cell]:
            over.append((cell, taken, home))
    for cell, rank, node in over:
        while rank < counts[cell]:
            node = (node + 1) % len(ring)
            rank += put(cell, rank, counts[cell] - rank, ring[node][1])
    return runs


def shard_documents(docs: DataFrame, shards: int, nodes: int = 64, slack: float = 0.05) -> DataFrame:
    """Shard and gapless slot of every row of `docs` (doc_id, text), with size (UTF-8 bytes + 1) and text_crc32.

    A null text counts as empty. Repeated rows are placed one by one.
    """
    text = F.coalesce("text", F.lit(""))
    rows = staged(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.shiftrightunsigned(F.xxhash64(text), 52).cast("int").alias("cell"),
    ), "sizes")
    counts = {r["cell"]: r["n"] for r in rows.groupBy("cell").agg(F.count("*").alias("n")).collect()}  # at most CELLS rows
    runs = rows.sparkSession.createDataFrame(fill_ring(counts, shards, nodes, slack), "_cell int, _first long, _rows long, shard int, _slot long")
    at = F.col("_nth") - F.col("_first")
    ranked = rank_within(rows, ["cell"], [F.col("text_crc32"), F.col("size"), F.col("doc_id")], "_nth")
    found = ranked.join(F.broadcast(runs), (F.col("cell") == F.col("_cell")) & (at >= 0) & (at < F.col("_rows")))  # bounded by CELLS and shards
    return found.select("doc_id", "size", "text_crc32", "shard", (F.col("_slot") + at).alias("slot"))
