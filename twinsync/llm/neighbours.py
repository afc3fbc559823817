"""Approximate nearest neighbours with learned partitions.

A neighbour graph over a sample is cut into balanced parts, so that neighbours
mostly share a part. A small network learns to name a vector's part. Every
vector is indexed under its likeliest part; a query visits its few likeliest
parts, where all vectors are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from twinsync.llm.sampling import sample_by_hash


def neighbour_graph(unit: np.ndarray, k: int) -> np.ndarray:
    """The k nearest others of each row."""
    out = []
    for a in range(0, len(unit), 1024):
        near = unit[a : a + 1024] @ unit.T
        near[np.arange(len(near)), np.arange(a, a + len(near))] = -np.inf
        out.append(np.argpartition(-near, k - 1, 1)[:, :k])
    return np.concatenate(out)


def balanced_parts(graph: np.ndarray, parts: int, rounds: int = 20) -> np.ndarray:
    """A part for each node, of nearly equal sizes, with few edges between parts."""
    n, room = len(graph), int(np.ceil(len(graph) / parts * 1.1))
    part, queue, now, filled = np.full(n, -1), [], 0, 0
    for seed in range(n):  # grow parts along edges
        queue = [seed]
        while queue:
            node = queue.pop(0)
            if part[node] < 0:
                if filled >= n / parts and now < parts - 1:
                    now, filled = now + 1, 0
                part[node], filled = now, filled + 1
                queue.extend(graph[node].tolist())
    source, target = np.repeat(np.arange(n), graph.shape[1]), graph.ravel()
    for _ in range(rounds):  # move nodes to where most of their neighbours are, while there is room
        pull = np.zeros((n, parts))
        np.add.at(pull, (source, part[target]), 1)
        np.add.at(pull, (target, part[source]), 1)
        best, sizes = pull.argmax(1), np.bincount(part, minlength=parts)
        gain = pull[np.arange(n), best] - pull[np.arange(n), part]
        for node in np.argsort(-gain, kind="stable")[: int((gain > 0).sum())].tolist():
            if sizes[best[node]] < room:
                sizes[part[node]] -= 1
                sizes[best[node]] += 1
                part[node] = best[node]
    return part


@dataclass
class Router:
    """Names the likeliest parts of a vector, and how many of them a query visits."""

    layers: list[np.ndarray]
    probes: int

    def chances(self, unit: np.ndarray) -> np.ndarray:
        a, b, c, d = self.layers
        return np.maximum(unit @ a + b, 0) @ c + d


def fit_router(vectors: np.ndarray, parts: int, k: int = 10, hidden: int = 128, steps: int = 300, aim: float = 0.98) -> Router:
    """Learn parts from `vectors`; queries visit as many parts as hold `aim` of the sample's neighbours."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    graph = neighbour_graph(unit, min(k, len(unit) - 1))
    part, rng = balanced_parts(graph, parts), np.random.default_rng(3)
    goal = np.eye(parts)[part] + np.eye(parts)[part[graph]].mean(1)
    goal /= goal.sum(1, keepdims=True)
    w = [rng.normal(0, 1, (unit.shape[1], hidden)), np.zeros(hidden), rng.normal(0, 0.1, (hidden, parts)), np.zeros(parts)]
    first, second = [np.zeros_like(x) for x in w], [np.zeros_like(x) for x in w]
    for step in range(1, steps + 1):
        inner = np.maximum(unit @ w[0] + w[1], 0)
        odds = inner @ w[2] + w[3]
        odds = np.exp(odds - odds.max(1, keepdims=True))
        wrong = (odds / odds.sum(1, keepdims=True) - goal) / len(unit)
        back = (wrong @ w[2].T) * (inner > 0)
        for i, slope in enumerate((unit.T @ back, back.sum(0), inner.T @ wrong, wrong.sum(0))):
            first[i] = 0.9 * first[i] + 0.1 * slope
            second[i] = 0.999 * second[i] + 0.001 * slope**2
            w[i] -= 0.01 * first[i] / (1 - 0.9**step) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-9)
    router = Router(w, parts)
    order = np.argsort(-router.chances(unit), 1)
    place = np.argsort(order, 1)  # of each part in a vector's order
    visited = np.take_along_axis(place, order[:, 0][graph], 1)
    router.probes = int(np.quantile(visited, aim)) + 1
    return router


def nearest(group: pa.Table, k: int) -> pa.Table:
    """The k nearest of the group's candidates for each of its queries."""
    query = group["is_query"].to_numpy()
    ids = group["vec_id"].to_numpy()
    vectors = group["embedding"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1).astype(np.float64)
    order = np.argsort(ids[~query], kind="stable")
    near_ids, near = ids[~query][order], vectors[~query][order]
    lengths, rows = np.sqrt((near * near).sum(1)), []
    unit = near / lengths[:, None]
    for a in range(0, int(query.sum()) if len(near) else 0, 256):
        part = vectors[query][a : a + 256]
        norms = np.sqrt((part * part).sum(1))
        close = np.round(part / norms[:, None] @ unit.T, 12)
        own = ids[query][a : a + 256]
        close[own[:, None] == near_ids] = -np.inf
        least = np.partition(close, -min(k, len(near)), 1)[:, -min(k, len(near))]
        for q, v, norm, row, low in zip(own.tolist(), part, norms, close, least):
            found = np.flatnonzero((row >= low) & (row > -np.inf))
            found = found[np.argsort(-row[found], kind="stable")][:k]
            exact = (near[found] * v).sum(1) / (lengths[found] * norm)
            rows += zip([q] * len(found), near_ids[found].tolist(), exact.tolist())
    columns = list(zip(*rows)) or [[], [], []]
    return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], names=["query_id", "vec_id", "score"])


def search(vectors: DataFrame, queries: str, k: int = 5, parts: int = 16, most_sampled: int = 4_000, block: int = 20_000) -> DataFrame:
    """The k nearest by cosine for each row of `vectors` (vec_id, embedding) that meets the condition `queries`.

    Returns query_id, rank, vec_id and score. Vectors that are null, zero, of
    another length than most, or hold null or non-finite components take no part. The partitions
    are learned from at most `most_sampled` vectors; every vector is indexed.
    """
    spark = vectors.sparkSession
    sound = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")).where(
        "vec_id is not null and size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(embedding, x -> x != 0)")
    common = sound.groupBy(F.size("embedding").alias("d")).count().orderBy(F.desc("count"), "d").first()
    if common is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sound = sound.where(F.size("embedding") == common["d"])
    sample = np.array([r[0] for r in sample_by_hash(sound, "vec_id", most_sampled).select("embedding").collect()])
    parts = min(parts, max(1, len(sample) // 50))
    router = fit_router(sample, parts) if parts > 1 else Router([np.zeros((common["d"], 1)), np.zeros(1), np.zeros((1, 1)), np.zeros(1)], 1)
    shared = spark.sparkContext.broadcast(router)
    blocks = max(1, -(-common["count"] // (parts * block)))
    asked = max(1, -(-sound.where(queries).count() * router.probes // (parts * block)))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch["embedding"].flatten().to_numpy().reshape(batch.num_rows, -1)
            top = np.argsort(-shared.value.chances(x / np.sqrt((x * x).sum(1, keepdims=True))), 1)[:, : shared.value.probes]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(top.astype(np.int32)), pa.list_(pa.int32()))], names=[*batch.schema.names, "parts"])

    routed = sound.withColumn("asks", F.expr(queries)).mapInArrow(route, "vec_id long, embedding array<double>, asks boolean, parts array<int>")
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own = F.xxhash64("vec_id")
    index = routed.select(F.lit(False).alias("is_query"), "vec_id", "embedding", F.col("parts")[0].alias("part"), F.pmod(own, F.lit(blocks)).cast("int").alias("block"), spread(asked).alias("turn"))
    visits = routed.where("asks").select(F.lit(True).alias("is_query"), "vec_id", "embedding", F.explode("parts").alias("part"), F.pmod(own, F.lit(asked)).cast("int").alias("turn"))
    visits = visits.select("is_query", "vec_id", "embedding", "part", spread(blocks).alias("block"), "turn")
    found = index.unionByName(visits).groupBy("part", "block", "turn").applyInArrow(lambda t: nearest(t, k), "query_id long, vec_id long, score double")
    best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
