"""Turns a folder's documents into packed training sequences, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and works on all that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorflow.llm.decontamination import drop_leaking
from floorflow.llm.lines import has_long_line, without_repeated_lines
from floorflow.llm.near_duplicates import drop_near_duplicates
from floorflow.llm.packing import pack_documents
from floorflow.llm.quality import GOOD_QUALITY, score_quality, train_quality
from floorflow.sources.tables import new_work_dir, read_table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    weights = train_quality(docs, read_table(spark, data_dir, "labels"))
    return score_quality(docs, weights, keep=True).where(F.col("score") >= GOOD_QUALITY).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out lines that occur earlier in the corpus, and documents of which only short lines are left.

    Short lines are never taken out, so copies would stay as stubs made of them.
    """
    cleaned = without_repeated_lines(docs)
    kept = cleaned.where((F.col("n_removed") == 0) | has_long_line(F.col("text")))
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return drop_leaking(docs, read_table(spark, data_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents left and pack them into sequences of 4096 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is written and read again."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = new_work_dir(spark, name)
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
