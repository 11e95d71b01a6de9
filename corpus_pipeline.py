"""Turns a table of documents into token ids for training, in five stages.

Each stage gets all documents that the one before kept, as a table with the columns of `documents`, and writes what it
keeps as Parquet. The last one returns the token ids of each document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import byte_bpe, decontamination, language_id, line_dedup, near_duplicates
from vitrine.llm.jobs import language_model
from vitrine.session import fresh_folder


def in_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the labelled languages; those without letters or between two languages go."""
    model = language_model(spark, docs.select("text", "lang"))
    found = language_id.identify_language(F.col("text"), model)
    return docs.withColumn("found", found).where((F.col("found.language") != "und") & (F.col("found.score") >= 0.5)).drop("found")


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each line that ten or more documents share stays in the first of them; documents left without text go."""
    left = line_dedup.drop_repeated_lines(docs, min_documents=10, keep_first=True)
    changed = left.withColumn("text", F.col("line_dedup.text")).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed.where((F.col("line_dedup.n_dropped") == 0) | (F.trim("text") != "")).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id."""
    groups = near_duplicates.near_duplicate_groups(docs, similarity=0.8, shingle_words=5)
    return docs.join(groups.where(~F.col("kept")).select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no item of the benchmark."""
    leaks = decontamination.find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document, decoded again to make sure that nothing was lost."""
    ranks = byte_bpe.read_ranks(spark, byte_bpe.default_ranks_path())
    tokens = byte_bpe.decode_ids(byte_bpe.encode_texts(docs, ranks), ranks)
    return tokens.select("doc_id", "ids", F.octet_length("decoded").cast("long").alias("n_bytes"))


STAGES = [
    ("language identification", in_known_languages),
    ("line deduplication", without_repeated_lines),
    ("near-duplicate removal", one_of_each_group),
    ("benchmark decontamination", without_benchmarks),
    ("tokenisation", as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of `sf_dir`, with the table between two stages under the checkpoint folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = fresh_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{folder}/{number}")
        docs = spark.read.schema(result.schema).parquet(f"{folder}/{number}")
    return docs
