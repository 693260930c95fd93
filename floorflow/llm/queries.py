"""The corpus operators applied to the tables of a data folder.

Every function takes ``(spark, data_dir)`` and covers whole tables and whole texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorflow.llm.decontamination import find_leaks
from floorflow.llm.language_model import score_against_wanted
from floorflow.llm.lexical_search import build_index, search
from floorflow.llm.licences import find_licences
from floorflow.llm.lines import without_repeated_lines
from floorflow.llm.near_duplicates import near_duplicate_groups
from floorflow.llm.packing import pack_pieces, token_pieces
from floorflow.llm.quality import GOOD_QUALITY, score_quality, train_quality
from floorflow.llm.simhash_duplicates import simhash_groups
from floorflow.llm.token_store import read_documents, write_store
from floorflow.sources.tables import new_work_dir, read_table


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document and whether the document is kept."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens, with a checksum of each piece's ids."""
    pieces = token_pieces(read_table(spark, data_dir, "documents"))
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labels.

    Documents whose id has a CRC-32 divisible by 5 are held out, so that the scores can
    be measured on them.
    """
    documents, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    weights = train_quality(documents, labels.where(~held_out))
    scores = score_quality(documents, weights)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted"))


def stored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store and look each of them up again."""
    documents = read_table(spark, data_dir, "documents")
    path = new_work_dir(spark, "tokens")
    write_store(documents, path)
    found = read_documents(spark, path, documents)
    return found.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that occur earlier in the corpus, exactly or nearly."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return without_repeated_lines(documents)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents, also with other numbers and names."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much every document resembles those labelled as good and not toxic."""
    wanted = read_table(spark, data_dir, "labels").where("quality = 1 and toxic = 0")
    return score_against_wanted(read_table(spark, data_dir, "documents"), wanted)


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """All licence notices in documents with their families."""
    return find_licences(read_table(spark, data_dir, "documents"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return search(build_index(read_table(spark, data_dir, "documents")), read_table(spark, data_dir, "benchmark"))


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and its group of near fingerprints."""
    return simhash_groups(read_table(spark, data_dir, "documents"))
