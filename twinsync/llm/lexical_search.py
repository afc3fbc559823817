"""Ranked lexical search of a set of items against all documents, by pipelined term partitioning.

Every term has an owner, by how common it is. Documents lie in blocks, and items
travel in bundles: for each block, a bundle visits one owner after another and
carries the scores of documents so far. An owner adds what its own terms
contribute, in whole numbers, and the last one selects.

Rare terms come first. A document that can't reach the first `k` of its block
with all terms to come is left behind, which changes no result.

Terms are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twinsync.llm.staging import staged
from twinsync.llm.token_ids import slices
from twinsync.llm.words import Words, split_words

#: ASCII characters that belong to no term become spaces.
SPACED = np.arange(256, dtype=np.uint8)
SPACED[[*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = 0x20
#: Terms are told apart from others by the top bits of their hashes first.
SLOT_BITS = 22
#: The least weight of each owner's terms: held by up to 10% of documents, up to 50%, and the rest.
OWNERS = (2300, 700, 0)
#: A term contributes less than this times its weight.
MOST = 1_000_000
#: Terms of items that travel together.
BUNDLE = 50_000
#: Characters of documents in a block.
BLOCK = 4_000_000
NO_ID = 2**63 - 1
POSTINGS = "block long, doc_ids array<long>, sizes array<long>, terms array<long>, held array<int>, places binary, times binary"
ACCUMULATORS = "bundle int, block long, items array<long>, terms array<long>, weights array<long>, found array<int>, places binary, scores binary"


def split_terms(texts: pa.Array) -> Words:
    """Terms of each text: runs of ASCII letters, digits and characters beyond ASCII, with A-Z in lower case."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = SPACED[np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]]
    return split_words(pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets - offsets[0]), pa.py_buffer(data)), lower=True)


def slot(terms: np.ndarray) -> np.ndarray:
    return terms.view(np.uint64) >> np.uint64(64 - SLOT_BITS)


def owner_of(weight: Column) -> Column:
    """The first owner whose least weight a term reaches."""
    return sum((weight < least).cast("int") for least in OWNERS)


def item_terms(items: DataFrame) -> DataFrame:
    """item_id and term, once each, of all `items` (item_id, text). Rows that share an id are one item."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = split_terms(batch["text"])
            owner = np.repeat(np.arange(batch.num_rows), np.diff(found.firsts))
            yield pa.RecordBatch.from_arrays([batch["item_id"].take(pa.array(owner)), pa.array(found.hashes.view(np.int64))], names=["item_id", "term"])

    return items.select(F.col("item_id").cast("long").alias("item_id"), "text").mapInArrow(split, "item_id long, term long").distinct()


def block_postings(docs: DataFrame, wanted: np.ndarray) -> DataFrame:
    """One row per block of documents: ids and sizes of all of them, and where and how often each wanted term occurs."""
    shared = docs.sparkSession.sparkContext.broadcast(wanted)  # one flag per slot

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for a, b in slices(batch["size"].to_numpy(zero_copy_only=False), BLOCK):
                part = batch.slice(a, b - a)
                found = split_terms(part["text"])
                sizes = np.diff(found.firsts)
                keep = shared.value[slot(found.hashes)]
                terms, place = found.hashes[keep], np.repeat(np.arange(b - a), sizes)[keep]
                order = np.argsort(terms, kind="stable")  # places stay in order
                terms, place = terms[order], place[order]
                first = np.ones(len(terms), bool)
                first[1:] = (terms[1:] != terms[:-1]) | (place[1:] != place[:-1])
                at = np.flatnonzero(first)
                distinct, held = np.unique(terms[at], return_counts=True)
                row = [block, part["doc_id"].to_pylist(), sizes, distinct.view(np.int64), held.astype(np.int32), place[at].astype("<u4").tobytes(), np.diff(np.append(at, len(terms))).astype("<u4").tobytes()]
                yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, (pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary(), pa.binary()))], names=["block", "doc_ids", "sizes", "terms", "held", "places", "times"])
                block += 1

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(F.length("text"), F.lit(0)).alias("size"))
    return texts.mapInArrow(post, POSTINGS)


def postings_of(posted: DataFrame, owner: int, owners: np.ndarray) -> DataFrame:
    """`posted` with the terms of one owner alone; `owners` has a bit for each owner that a slot's terms belong to."""
    shared = posted.sparkSession.sparkContext.broadcast(owners)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                terms, held = (batch[c][k].values.to_numpy(zero_copy_only=False) for c in ("terms", "held"))
                keep = shared.value[slot(terms)] >> owner & 1 == 1
                inside = np.repeat(keep, held)
                places, times = (np.frombuffer(batch[c][k].as_py(), "<u4")[inside].tobytes() for c in ("places", "times"))
                own = {"terms": pa.array([terms[keep]], pa.list_(pa.int64())), "held": pa.array([held[keep]], pa.list_(pa.int32())), "places": pa.array([places]), "times": pa.array([times])}
                yield pa.RecordBatch.from_arrays([own.get(c, batch[c].slice(k, 1)) for c in batch.schema.names], names=batch.schema.names)

    return posted.mapInArrow(pick, POSTINGS)


def owner_stage(owner: int, documents: int, words: int, k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """What an owner does with a bundle and its postings of one block; the last owner returns item_id, doc_id and score."""
    last = owner == len(OWNERS) - 1

    def add(bundle: pa.Table, postings: pa.Table) -> pa.Table:
        row = {c: bundle[c][0] for c in bundle.column_names}
        items, wanted, weights = (row[c].values.to_numpy() for c in ("items", "terms", "weights"))
        ids = postings["doc_ids"][0].values.fill_null(NO_ID).to_numpy()
        sizes, terms, held = (postings[c][0].values.to_numpy() for c in ("sizes", "terms", "held"))
        places, times = (np.frombuffer(postings[c][0].as_py(), "<u4").astype(np.int64) for c in ("places", "times"))
        length = 50 + 50 * sizes * documents // words
        share = 1_000_000_000 * times // (1000 * times + 20 * length[places])
        ends = np.append(0, np.cumsum(held))
        by_hash = np.argsort(terms.view(np.uint64), kind="stable")  # as they were written
        at = by_hash[np.minimum(np.searchsorted(terms.view(np.uint64)[by_hash], wanted.view(np.uint64)), len(terms) - 1)] if len(terms) else np.zeros(len(wanted), np.int64)
        level = np.sum([weights < least for least in OWNERS], 0)
        mine = (level == owner) & (terms[at] == wanted if len(terms) else False)
        later = np.where(level > owner, weights, 0) * MOST
        edges = np.flatnonzero(np.append(True, items[1:] != items[:-1]))
        found = row["found"].values.to_numpy()
        so_far = np.append(0, np.cumsum(found))
        old_places, old_scores = np.frombuffer(row["places"].as_py(), "<u4"), np.frombuffer(row["scores"].as_py(), "<i8")
        out = []
        for n, (a, b) in enumerate(zip(edges, np.append(edges[1:], len(items)))):
            scores = np.zeros(len(ids), np.int64)
            scores[old_places[so_far[n] : so_far[n + 1]]] = old_scores[so_far[n] : so_far[n + 1]]
            for t in (np.flatnonzero(mine[a:b]) + a).tolist():
                x, y = ends[at[t]], ends[at[t] + 1]
                scores[places[x:y]] += weights[t] * share[x:y]
            held_here = np.flatnonzero(scores)
            if len(held_here) > k:
                least = np.partition(scores[held_here], -k)[-k]
                held_here = held_here[scores[held_here] + later[a:b].sum() >= least]
            if last:
                held_here = held_here[np.lexsort((ids[held_here], -scores[held_here]))][:k]
            out.append((held_here, scores[held_here]))
        if last:
            doc_ids = np.concatenate([ids[p] for p, _ in out])
            return pa.table({"item_id": np.repeat(items[edges], [len(p) for p, _ in out]), "doc_id": pa.array(doc_ids, mask=doc_ids == NO_ID), "score": np.concatenate([s for _, s in out])})
        new = {"found": pa.array([[len(p) for p, _ in out]], pa.list_(pa.int32())), "places": [np.concatenate([p for p, _ in out]).astype("<u4").tobytes()], "scores": [np.concatenate([s for _, s in out]).tobytes()]}
        return pa.table({c: new.get(c, bundle[c].slice(0, 1)) for c in bundle.column_names})

    return add


def search_text(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The `k` highest-scoring rows of `docs` (doc_id, text) for each of `items` (item_id, text): item_id, rank, doc_id, score.

    A term weighs more the fewer documents hold it, and counts for more the
    oftener it occurs and the shorter the document is. Equal scores are ranked
    by doc_id, rows without an id last; repeated rows are ranked one by one.
    Items that share an id are one item. Null texts and texts without terms are
    neither found nor find anything; nor does anything in an empty table.
    """
    spark = docs.sparkSession
    terms = staged(item_terms(items.where("item_id is not null")), "item-terms")
    of_slot = F.shiftrightunsigned("term", 64 - SLOT_BITS).cast("int")
    wanted = np.zeros(1 << SLOT_BITS, bool)
    wanted[[r[0] for r in terms.select(of_slot).distinct().collect()]] = True  # at most one row per slot
    posted = staged(block_postings(docs, wanted), "postings")
    n_docs, n_words = posted.select(F.sum(F.size(F.filter("sizes", lambda n: n > 0))), F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))).first()
    counts = posted.select(F.explode(F.arrays_zip("terms", "held")).alias("t")).groupBy(F.col("t.terms").alias("term")).agg(F.sum("t.held").alias("df"))
    weight = F.floor(1000 * F.log((F.lit(2.0) * (n_docs or 0) + 2) / (2 * F.col("df").cast("double") + 1)))
    weighed = staged(terms.join(counts, "term").select("item_id", "term", weight.cast("long").alias("weight")).where("weight > 0"), "weights")
    owners = np.zeros(1 << SLOT_BITS, np.uint8)
    for where, owner in weighed.select(of_slot, owner_of(F.col("weight"))).distinct().collect():  # at most one row per slot and owner
        owners[where] |= 1 << owner

    bundle = F.pmod(F.xxhash64("item_id"), F.lit(max(1, -(-weighed.count() // BUNDLE)))).cast("int")
    bundles = [r[0] for r in weighed.select(bundle).distinct().collect()]  # one for every BUNDLE terms
    if not bundles:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    every = F.explode(F.array(*map(F.lit, bundles)))
    packed = weighed.groupBy(bundle.alias("bundle")).agg(F.array_sort(F.collect_list(F.struct("item_id", "term", "weight"))).alias("t"))
    ready = packed.select("bundle", F.col("t.item_id").alias("items"), F.col("t.term").alias("terms"), F.col("t.weight").alias("weights"), F.transform(F.array_distinct("t.item_id"), lambda _: F.lit(0)).alias("found"), F.lit(b"").alias("places"), F.lit(b"").alias("scores"))
    lanes = int(spark.conf.get("spark.sql.shuffle.partitions"))  # each bundle meets the blocks in as many tasks
    blocks = posted.select("block", F.pmod(F.xxhash64("block"), F.lit(lanes)).cast("int").alias("lane"), every.alias("bundle"))
    moving = blocks.join(ready.withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1)))), ["bundle", "lane"]).select(*[c.split(" ")[0] for c in ACCUMULATORS.split(", ")])
    for owner in range(len(OWNERS)):
        own = postings_of(posted, owner, owners).withColumn("bundle", every)
        result = "item_id long, doc_id long, score long" if owner == len(OWNERS) - 1 else ACCUMULATORS
        moving = moving.groupBy("bundle", "block").cogroup(own.groupBy("bundle", "block")).applyInArrow(owner_stage(owner, n_docs, n_words, k), result)
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    return moving.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
