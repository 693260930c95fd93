"""Remove lines that repeat, exactly or nearly, anywhere in a corpus.

Lines are compared by their words, in lower case and without punctuation.  Equal ones
fall together by hash.  For the others, five words are drawn from each line, by the greatest
hashes, so that alike lines draw alike.  Where few words were edited, three of the five
are mostly left, so each three of them form a block, and lines that share a block are
candidates.  They are linked if few edits of words turn one into the other.  Of each
connected group the first occurrence stays.  Everything is done with columns and joins.
"""

from __future__ import annotations

import re
import string
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from floorflow.llm.components import linked_in_buckets
from floorflow.sources.tables import short_lived_shuffles, work_table

#: Shorter lines repeat by chance and always stay.
LEAST_WORDS = 5
#: Words that may be inserted, deleted or replaced per 100 of the longer line.
MOST_EDITS_PERCENT = 15
#: Shorter lines allow no edit.
LEAST_EDITED = 6
#: Words drawn from a line, and how many of them form a block.
DRAWN_WORDS, BLOCK_WORDS = 5, 3
#: Words with fewer letters are only drawn where others lack, as very many lines share them.
LEAST_LETTERS = 4
DRAWN = [f"drawn_{k}" for k in range(DRAWN_WORDS)]
#: What separates words besides the blank; line ends stay.
SEPARATORS = "[" + re.escape(string.punctuation + "\t\r\v\f") + "]"
#: 1,024 characters that stand for words when lines are compared.
ALPHABET = "".join(map(chr, range(0x400, 0x800)))


def _word_hashes(text: Column) -> Column:
    """The word hashes of every line of a text; those of short words are less than others."""
    lines = F.split(F.regexp_replace(F.lower(text), SEPARATORS, " "), "\n")
    code = lambda w: F.shiftleft((F.length(w) >= LEAST_LETTERS).cast("long"), 62).bitwiseOR(F.shiftrightunsigned(F.xxhash64(w), 2))
    return F.transform(lines, lambda line: F.transform(F.array_remove(F.split(line, " "), ""), code))


def has_long_line(text: Column) -> Column:
    """Whether any line of a text has enough words to be compared with others."""
    between = SEPARATORS[:-1] + " ]"
    word = between.replace("[", "[^\n", 1)
    return text.rlike(f"(?:{word}++{between}++){{{LEAST_WORDS - 1}}}{word}")


def _letters(hashes: Column) -> Column:
    """One character for each word, so that edits of characters are edits of words."""
    alphabet = F.split(F.lit(ALPHABET), "")
    return F.array_join(F.transform(hashes, lambda h: F.get(alphabet, h.bitwiseAND(F.lit(len(ALPHABET) - 1)).cast("int"))), "")


def _blocks() -> Column:
    """A hash for every three of the words drawn from a line, or for all if it has fewer."""
    few = reduce(lambda a, b: a & b, (F.col(w).isNull() for w in DRAWN[BLOCK_WORDS - 1 :]))
    blocks = [F.when(F.col(block[-1]).isNotNull(), F.xxhash64(*block)) for block in combinations(DRAWN, BLOCK_WORDS)]
    return F.array_compact(F.array(F.when(few, F.xxhash64(*DRAWN)), *blocks))


def _similar(one: str, other: str) -> Column:
    longer = F.greatest(F.length(f"{one}.letters"), F.length(f"{other}.letters"))
    most = F.floor(longer * MOST_EDITS_PERCENT / 100).cast("int")
    return F.call_function("levenshtein", F.col(f"{one}.letters"), F.col(f"{other}.letters"), most) >= 0


def compared_lines(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """All lines of at least five words: ``id, text_hash, line, node, letters`` and the drawn words.

    ``node`` is equal for equal lines; the other columns serve to compare others.
    """
    hashes = _word_hashes(F.col(text_column))
    rows = documents.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_hash"), F.posexplode(hashes).alias("line", "hashes"))
    rows = rows.where(F.size("hashes") >= LEAST_WORDS)
    drawn = F.slice(F.sort_array(F.array_distinct("hashes"), asc=False), 1, DRAWN_WORDS)
    return rows.select("id", "text_hash", "line", F.xxhash64("hashes").alias("node"), _letters(F.col("hashes")).alias("letters"), drawn.alias("drawn")).select(
        "id", "text_hash", "line", "node", "letters", *(F.get("drawn", F.lit(k)).bitwiseAND(F.lit(0x7FFFFFFF)).cast("int").alias(w) for k, w in enumerate(DRAWN))
    )


def repeated_lines(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The lines to remove: ``id, text_hash, lines`` with line numbers from 0.

    The first occurrence, by id and line number, is not among them.
    """
    with short_lived_shuffles(documents.sparkSession):
        lines = work_table(compared_lines(documents, id_column, text_column), "lines")

        distinct = lines.where(F.length("letters") >= LEAST_EDITED).select("node", *DRAWN).distinct()
        members = distinct.select(F.explode(_blocks()).alias("bucket"), "node")
        # Sorted by bucket, a line has company if the row before or after it is in the same one.
        beside = Window.partitionBy("bucket").orderBy("node")
        company = F.coalesce(F.lag("node").over(beside), F.lead("node").over(beside))
        members = members.withColumn("company", company).where("company is not null").select("bucket", "node").checkpoint()
        texts = lines.select("node", "letters").join(members.select("node").distinct(), "node", "left_semi").distinct()
        # A pair may be found in several buckets; links are made distinct afterwards.
        groups = linked_in_buckets(members, texts, _similar, lambda one, other: F.col(f"{one}.bucket"))

        # Both tables grow with the corpus, so neither may be sent through the driver.
        grouped = lines.join(groups.hint("merge"), "node", "left").select("id", "text_hash", "line", F.coalesce("component", "node").alias("component"))
        first = grouped.groupBy("component").agg(F.min(F.struct("id", "text_hash", "line")).alias("first"), F.count("*").alias("n")).where("n > 1").checkpoint()
    repeats = grouped.join(first.hint("merge"), "component").where(~F.struct("id", "text_hash", "line").eqNullSafe(F.col("first")))
    return repeats.groupBy("id", "text_hash").agg(F.collect_set("line").alias("lines"))


def without_repeated_lines(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """All documents with repeated lines taken out of ``text_column``, and ``n_removed``.

    Other columns are unchanged.  Lines of fewer than five words always stay, so a null,
    empty or blank text is returned as it is.  Rows that repeat both id and text count as
    one document; rows that repeat only the id are told apart by their texts.
    """
    removed = repeated_lines(documents, id_column, text_column).select(F.col("id").alias("_id"), F.col("text_hash").alias("_hash"), F.col("lines").alias("_lines"))
    same = F.col(id_column).eqNullSafe(F.col("_id")) & (F.xxhash64(text_column) == F.col("_hash"))
    joined = documents.join(removed, same, "left")
    left = F.filter(F.split(text_column, "\n"), lambda line, at: ~F.array_contains("_lines", at))
    text = F.when(F.col("_lines").isNull(), F.col(text_column)).otherwise(F.array_join(left, "\n"))
    columns = [text.alias(c) if c == text_column else F.col(c) for c in documents.columns]
    return joined.select(*columns, F.coalesce(F.size("_lines"), F.lit(0)).alias("n_removed"))
