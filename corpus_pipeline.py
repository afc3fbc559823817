"""From raw documents to packed training sequences.

Each stage reads what the one before it wrote: quality rules and language
identification drop rejected documents, one document of each group of near
copies stays, sources are mixed to their weights, and the rest is packed.

Ids may be null or repeated, so the first stage numbers the rows it keeps, and
later stages tell rows apart by `row_id`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinsync.llm.jobs import tokenizer_file
from twinsync.llm.language_id import identify_languages, train_language_models
from twinsync.llm.mixing import mix_documents
from twinsync.llm.near_copies import near_copy_groups
from twinsync.llm.packing import pack_documents
from twinsync.llm.quality_rules import judge_quality, vocabulary_file
from twinsync.llm.staging import staged

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
NUMBERED = (*COLUMNS, "row_id")


def by_row(docs: DataFrame) -> DataFrame:
    """`docs` with `row_id` in place of the document's own id."""
    return docs.withColumn("doc_id", F.col("row_id"))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep, with their row ids. Write them before use: numbers hold for one evaluation."""
    kept = judge_quality(docs, vocabulary_file(), carry=COLUMNS[1:]).where("kept")
    return kept.select(*COLUMNS, F.monotonically_increasing_id().alias("row_id"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is recognised."""
    return identify_languages(docs, train_language_models(docs), carry=NUMBERED[1:]).where("not rejected").select(*NUMBERED)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near copies: the one with the smallest id, rows without an id last."""
    groups = near_copy_groups(by_row(docs)).select(F.col("doc_id").alias("row_id"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_id"))["row_id"]
    kept = staged(groups.join(docs.select("row_id", "doc_id"), "row_id").groupBy("component_id").agg(first.alias("row_id")), "one-of-each")
    return docs.join(kept.hint("merge"), "row_id", "left_semi").select(*NUMBERED)  # both sides grow with the documents


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix takes it."""
    taken = staged(mix_documents(docs, carry=("row_id",)).where("copies > 0").select("row_id", F.col("copies").cast("int").alias("copies")), "taken")
    mixed = docs.join(taken.hint("merge"), "row_id")  # both sides grow with the documents
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents with their places in sequences of 1,024 ids."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("language", keep_known_languages),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in `sf_dir`."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
