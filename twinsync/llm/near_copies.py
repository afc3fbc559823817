"""Exact Jaccard join of documents on five-word shingles, by adaptive multi-match prefixes.

Copies of one shingle set count once. Shingles are ordered by the number of
sets that hold them, rare ones first. Two sets above the threshold share at
least `k` of the first `size - overlap + k` shingles, for any k. Each set picks
its own k: a longer prefix brings more shared shingles to count, and fewer
candidates that pass the count and need a full comparison.

Only shingles that several sets hold take part after the first shuffle: a set
that doesn't share enough of them has no partner.

In a large group of near copies all pairs would be too many. Sets are first
compared with the most typical set that shares a prefix shingle; what that
links is one component, and only pairs across components remain to be found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinsync.llm.components import components
from twinsync.llm.staging import staged
from twinsync.llm.token_ids import slices
from twinsync.llm.words import mixed, split_words

SHINGLE = 5
MOST_MATCHES = 8


def overlap(size: int | np.ndarray, percent: int) -> int | np.ndarray:
    """Shingles that a set must share with any partner."""
    return -(-size * percent // 100)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Each text's distinct shingles, sorted; all words as one if they are fewer than five."""
    words = split_words(texts, lower=True)
    hashes, at = words.windows(SHINGLE)
    cuts = np.searchsorted(at, words.firsts).tolist()
    out = []
    for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
        own = np.sort(hashes[a:b])
        if len(own) > 1:
            own = own[np.append(True, own[1:] != own[:-1])]
        elif not len(own) and words.firsts[k] < words.firsts[k + 1]:
            few = words.hashes[words.firsts[k] : words.firsts[k + 1]]
            own = mixed((few * np.arange(3, 2 * len(few) + 3, 2, dtype=np.uint64)).sum(keepdims=True) + np.uint64(len(few)))
        out.append(own)
    return out


def set_key(shingles: np.ndarray) -> int:
    """One number for a set; equal sets share it."""
    return int((mixed(shingles + np.uint64(len(shingles))).sum(dtype=np.uint64)).astype(np.int64)) if len(shingles) else 0


def document_sets(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and set_key of every document."""
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_key", pa.int64())])

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch["size"].to_numpy(zero_copy_only=False)):
                sets = shingle_sets(batch["text"].slice(a, b - a))
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(a, b - a), pa.array([len(s) for s in sets], pa.int64()), pa.array([set_key(s) for s in sets], pa.int64())], schema=schema)

    return docs.mapInArrow(keyed, "doc_id long, n_shingles long, set_key long")


def dealt_shingles(docs: DataFrame, buckets: int) -> DataFrame:
    """Every distinct set's shingles, dealt into buckets by their hash."""
    schema = pa.schema([("bucket", pa.int32()), ("sets", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32())), ("shingles", pa.binary())])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for a, b in slices(batch["size"].to_numpy(zero_copy_only=False), 8_000_000):
                new = {}
                for s in shingle_sets(batch["text"].slice(a, b - a)):
                    if len(s) and (key := set_key(s)) not in seen:
                        seen.add(key)
                        new[key] = s
                if not new:
                    continue
                keys, sizes = np.array(list(new)), np.array([len(s) for s in new.values()])
                shingles, owner = np.concatenate(list(new.values())), np.repeat(np.arange(len(keys)), sizes)
                bucket = (shingles % np.uint64(buckets)).astype(np.int32)
                order = np.argsort(bucket, kind="stable")
                ends = np.searchsorted(bucket[order], np.arange(buckets + 1))
                rows = []
                for k in np.flatnonzero(np.diff(ends)).tolist():
                    mine = order[ends[k] : ends[k + 1]]
                    counts = np.bincount(owner[mine], minlength=len(keys))
                    held = np.flatnonzero(counts)
                    rows.append((k, keys[held], sizes[held], counts[held], shingles[mine].tobytes()))
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return docs.mapInArrow(deal, "bucket int, sets array<long>, sizes array<int>, counts array<int>, shingles binary")


def laid_out(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct sets of all rows, their sizes, and the owner (place in `sets`) and row-by-row count of every run of shingles."""
    flat = lambda name: table[name].combine_chunks().flatten().to_numpy()
    sets, first, owner = np.unique(flat("sets"), return_index=True, return_inverse=True)
    return sets, flat("sizes")[first], owner, flat("counts")


def shared_shingles(dealt: DataFrame, groups: int) -> DataFrame:
    """Shingles that several sets hold, with the number of sets that hold each, dealt into groups of whole sets.

    A bucket sends each group one row, however many sets the row speaks of.
    """
    schema = pa.schema([("part", pa.int32()), ("sets", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32())), ("shingles", pa.binary()), ("held", pa.binary())])

    def shared_in_bucket(bucket: pa.Table) -> pa.Table:
        sets, sizes, owner, counts = laid_out(bucket)
        once = np.zeros(len(owner), bool)  # tasks that met the same set have all sent it
        once[np.unique(owner, return_index=True)[1]] = True
        keep = np.repeat(once, counts)
        shingles = np.frombuffer(b"".join(bucket["shingles"].to_pylist()), "<u8")[keep]
        part = (sets.view(np.uint64) % np.uint64(groups)).astype(np.int32)
        by_part = np.argsort(part, kind="stable")
        place = np.empty(len(sets), np.int64)
        place[by_part] = np.arange(len(sets))
        sets, sizes, part, owner = sets[by_part], sizes[by_part], part[by_part], np.repeat(place[owner], counts)[keep]
        order = np.argsort(shingles, kind="stable")
        shingles, owner = shingles[order], owner[order]
        runs = np.diff(np.flatnonzero(np.concatenate([[True], shingles[1:] != shingles[:-1], [True]])))
        held = np.repeat(runs, runs)
        shingles, owner, held = shingles[held > 1], owner[held > 1], held[held > 1]
        order = np.argsort(owner, kind="stable")
        shingles, held = shingles[order], held[order].astype("<u4")
        counts = np.bincount(owner, minlength=len(sets))
        ends = np.append(0, np.cumsum(counts))
        edges = np.searchsorted(part, np.arange(groups + 1))
        rows = []
        for k in np.flatnonzero(ends[edges[1:]] > ends[edges[:-1]]).tolist():
            mine = np.arange(edges[k], edges[k + 1])
            mine = mine[counts[mine] > 0]
            a, b = ends[edges[k]], ends[edges[k + 1]]
            rows.append((k, sets[mine], sizes[mine], counts[mine], shingles[a:b].tobytes(), held[a:b].tobytes()))
        return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * len(schema), schema)], schema=schema)

    return dealt.groupBy("bucket").applyInArrow(shared_in_bucket, "part int, sets array<long>, sizes array<int>, counts array<int>, shingles binary, held binary")


def chosen_prefix(size: int, held: np.ndarray, percent: int) -> tuple[int, int]:
    """How many prefix shingles a partner must share, and how many shared shingles the prefix has.

    `held` counts the sets of each shared shingle, in order. A longer prefix
    costs the postings it adds, and saves comparisons of whole sets; both are
    estimated for partners of the set's own size.
    """
    needed = overlap(size, percent)
    matches = np.arange(1, min(MOST_MATCHES, needed) + 1)
    length = np.minimum(matches + len(held) - needed, len(held))
    usual = np.clip(matches + len(held) - overlap(2 * size, percent / (100 + percent) * 100), 0, len(held)).astype(int)
    postings = np.append(0, np.cumsum(held))[usual]
    cost = postings + postings / matches * (1 + size / 64)
    best = int(np.argmin(cost))
    return int(matches[best]), int(length[best])


def candidate_sets(shared: DataFrame, percent: int) -> DataFrame:
    """Sets that share enough to have a partner: set_key, size, shingles (sorted), prefix, matches, unshared, typical."""
    schema = pa.schema([("set_key", pa.int64()), ("size", pa.int32()), ("shingles", pa.binary()), ("prefix", pa.list_(pa.int64())), ("matches", pa.int32()), ("unshared", pa.int32()), ("typical", pa.float64())])

    def choose(part: pa.Table) -> pa.Table:
        sets, sizes, owner, counts = laid_out(part)
        owner = np.repeat(owner, counts)
        shingles, held = (np.frombuffer(b"".join(part[c].to_pylist()), kind) for c, kind in (("shingles", "<u8"), ("held", "<u4")))
        order = np.lexsort((shingles, held, owner))
        shingles, held = shingles[order], held[order].astype(np.int64)
        n_shared = np.bincount(owner, minlength=len(sets))
        ends, rows = np.cumsum(n_shared), []
        for k in np.flatnonzero(n_shared * 100 >= sizes.astype(np.int64) * percent).tolist():
            size, own, often = int(sizes[k]), shingles[ends[k] - n_shared[k] : ends[k]], held[ends[k] - n_shared[k] : ends[k]]
            matches, length = chosen_prefix(size, often, percent)
            rows.append((sets[k], size, np.sort(own).tobytes(), own[:length].astype(np.int64), matches, size - len(own), often.sum() / size))
        return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * len(schema), schema)], schema=schema)

    return shared.groupBy("part").applyInArrow(choose, "set_key long, size int, shingles binary, prefix array<long>, matches int, unshared int, typical double")


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets reach the threshold, by comparing them whole."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y, n, m in zip(*(batch[c].to_pylist() for c in ("x", "y", "n", "m"))):
                both = np.concatenate([np.frombuffer(x, "<u8"), np.frombuffer(y, "<u8")])
                both.sort()
                common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= percent * (n + m - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left = sets.select(F.col("set_key").alias("a"), F.col("shingles").alias("x"), F.col("size").alias("n"))
    right = sets.select(F.col("set_key").alias("b"), F.col("shingles").alias("y"), F.col("size").alias("m"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "x", "y", "n", "m").mapInArrow(compare, "a long, b long")


def similar_sets(sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect every two similar sets, directly or through others."""
    postings = sets.select(F.posexplode("prefix").alias("nth", "shingle"), "set_key", "size", "matches", "unshared", "typical").withColumn("place", F.col("unshared") + F.col("nth") + 1)
    close = lambda n, m: (F.least(n, m) * 100 >= F.greatest(n, m) * percent)
    hubs = postings.groupBy("shingle").agg(F.max(F.struct("typical", "set_key", "size")).alias("hub"))
    met = postings.join(hubs, "shingle").where((F.col("set_key") != F.col("hub.set_key")) & close(F.col("size"), F.col("hub.size")))
    met = met.groupBy(F.col("set_key").alias("a"), F.col("hub.set_key").alias("b")).agg(F.count("*").alias("n"))
    best = met.groupBy("a").agg(F.max(F.struct("n", "b")).alias("best")).select("a", F.col("best.b").alias("b"))
    near = staged(verified(best, sets, percent), "hub-links")
    group = components(near)

    grouped = postings.join(group, F.col("set_key") == F.col("node"), "left").select("shingle", "place", "set_key", "size", "matches", F.coalesce("component", "set_key").alias("part"))
    across = grouped.groupBy("shingle").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low != high").select("shingle")
    open_postings = staged(grouped.join(across, "shingle"), "open-postings")
    x, y = open_postings.alias("x"), open_postings.alias("y")
    needed = F.least("x.matches", "y.matches")
    extra = needed - F.ceil((F.col("x.size") + F.col("y.size")) * percent / (100 + percent))  # two sets of these sizes must share so many in still shorter prefixes
    early = (F.col("x.place") <= F.col("x.size") + extra) & (F.col("y.place") <= F.col("y.size") + extra)
    pairs = x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.set_key") < F.col("y.set_key")) & (F.col("x.part") != F.col("y.part")) & close(F.col("x.size"), F.col("y.size")) & early)
    counted = pairs.groupBy(F.col("x.set_key").alias("a"), F.col("y.set_key").alias("b")).agg(F.count("*").alias("n"), F.first(needed).alias("needed"))
    return near.union(verified(counted.where("n >= needed").select("a", "b"), sets, percent))


def near_copy_groups(docs: DataFrame, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest linked doc_id) of every row of `docs` (doc_id, text).

    Words are runs without ASCII white space, with A-Z in lower case. A document
    without words has an empty set and is its own component, as is any document
    without a partner.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(F.octet_length("text"), F.lit(0)).alias("size"))
    keyed = staged(document_sets(texts), "sets")
    spark = docs.sparkSession
    shingles = keyed.agg(F.sum("n_shingles")).first()[0] or 0
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), shingles // 3_000_000)
    shared = shared_shingles(dealt_shingles(texts, buckets), buckets)
    sets = staged(candidate_sets(shared, percent), "candidates")
    linked = components(similar_sets(sets, percent)).withColumnRenamed("node", "set_key")
    first = keyed.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("first"))
    grouped = first.join(linked, "set_key", "left").withColumn("component", F.coalesce("component", "set_key"))
    smallest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    known = grouped.join(smallest, "component").select("set_key", "component_id")
    found = keyed.join(known, "set_key", "left")
    return found.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
