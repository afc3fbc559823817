"""Ready-made training-data jobs over a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinsync.llm.fill_in_middle import rearrange_documents
from twinsync.llm.language_id import fold_of, identify_languages, train_language_models
from twinsync.llm.lexical_search import search_text
from twinsync.llm.mixing import mix_documents
from twinsync.llm.near_copies import near_copy_groups
from twinsync.llm.neighbours import search
from twinsync.llm.packing import pack_documents
from twinsync.llm.page_text import extract_main_text
from twinsync.llm.quality_model import score_quality, train_quality_model
from twinsync.llm.quality_rules import judge_quality, vocabulary_file
from twinsync.llm.sharding import shard_documents
from twinsync.llm.token_counts import count_tokens
from twinsync.llm.token_files import read_token_files, write_token_files
from twinsync.sources.workspace import fresh_workspace


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A public vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_all_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces with their places in sequences of 1,024 ids."""
    return pack_documents(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), capacity=1024, end_id=2)


def encode_all_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's ids as token files, and read them back with their places."""
    path = f"{fresh_workspace(spark, 'token-files')}/ids"
    write_token_files(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=1, path=path)
    return read_token_files(spark, path, with_ids=False)


def mix_all_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes of every document, for sources that weigh 5, 2 and 1 in turn."""
    return mix_documents(table(spark, folder, "documents"), weights=(5, 2, 1), most=3).drop("source")


def shard_all_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard of eight with equal row counts."""
    placed = shard_documents(table(spark, folder, "documents"), shards=8, slack=0.0)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def group_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near copies: 80% of five-word shingles in common."""
    return near_copy_groups(table(spark, folder, "documents"), percent=80)


def judge_all_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and the quality rules' verdict for every document."""
    return judge_quality(table(spark, folder, "documents"), vocabulary_file())


def identify_all_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from three of four folds."""
    docs = table(spark, folder, "documents")
    held_out = F.coalesce(fold_of("doc_id", 4) == 2, F.lit(False))
    return identify_languages(docs, train_language_models(docs.where(~held_out))).withColumn("held_out", held_out)


def search_all_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    return search(table(spark, folder, "embeddings"), queries="vec_id % 50 = 0", k=5)


def score_all_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labels of two of three folds."""
    docs = table(spark, folder, "documents")
    held_out = F.coalesce(fold_of("doc_id", 3) == 1, F.lit(False))
    model = train_quality_model(docs.where(~held_out), table(spark, folder, "labels").where(~held_out))
    return score_quality(docs, model).withColumn("held_out", held_out).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def extract_all_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(table(spark, folder, "pages"))


def search_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return search_text(table(spark, folder, "documents"), table(spark, folder, "benchmark"), k=50)


def count_all_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's bytes and tokens, and whether it is longer than a sequence of 1,024 ids."""
    return count_tokens(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), limit=1024)


def rearrange_all_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's fill-in-the-middle output and of the text restored from it."""
    return rearrange_documents(table(spark, folder, "documents"), seed=42, percent=50, spm_percent=80, with_text=False)
