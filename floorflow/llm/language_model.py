"""Score documents by how much better a target model predicts them than a background model.

Both models are word bigram models of the same form over one vocabulary.  The background
model counts all documents, the target model those marked as wanted.  For each word the
difference of the two losses is taken; its mean is the document's score, and the lower it
is, the more the text resembles the wanted ones.

Words and pairs of words, here called grams, are counted by their 64-bit hashes.  Texts are
dealt into chunks.  Every chunk lists its different grams once, in the order of their hashes,
and sends each range of hashes to where that range is added up over all chunks.  The totals
come back in the same order, without the grams.  So the tables grow with the corpus, but
little more than the texts themselves is ever moved.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorflow.llm import words
from floorflow.sources.tables import work_table

#: Weight of the pair estimate, and words added to every count.
PAIR_WEIGHT, ADDED = 0.5, 0.1
#: Text that one task works on at a time; a longer text is a chunk of its own.
CHUNK_BYTES = 4 << 20
#: One word or run of marks, as :data:`words.WORDS_AND_MARKS` has them.
WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+|[^0-9A-Za-z\x{80}-\x{10FFFF}\x09-\x0D ]+"
MODELS = ("wanted", "every")
PARTS = "chunk long, range long, grams binary, wanted binary, every binary"
TOTALS = "chunk long, range long, wanted binary, every binary"


def _packed(values: np.ndarray) -> bytes:
    """Whole numbers in few bytes: those of equal weight lie together and are compressed."""
    weights = values.astype(np.uint64).view(np.uint8).reshape(-1, 8).T
    return len(values).to_bytes(8, "little") + pa.compress(weights.tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes) -> np.ndarray:
    """Undo :func:`_packed`."""
    n = int.from_bytes(data[:8], "little")
    weights = np.frombuffer(pa.decompress(data[8:], 8 * n, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(weights.reshape(8, n).T).view(np.uint64).ravel()


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, hash of the word before (0 for a text's first word) and row of every word."""
    found = [(np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64))]
    for piece in words.pieces(texts, words.WORDS_AND_MARKS):
        first = piece.row_words[:-1]
        before = np.concatenate([[np.uint64(0)], piece.hashes[:-1]])[: len(piece.hashes)]
        before[first[first < len(before)]] = 0
        found.append((piece.hashes, before, piece.first_row + np.repeat(np.arange(piece.rows), np.diff(piece.row_words))))
    return tuple(np.concatenate(part) for part in zip(*found))


def _grams(own: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different words and pairs in order, and where each word and then each pair is among them."""
    with np.errstate(over="ignore"):
        pairs = words.mix(before * np.uint64(0xC6A4A7935BD1E995) + own)
    return np.unique(np.concatenate([own, pairs]), return_inverse=True)


def _vocabulary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different words of each batch with their number."""
    for batch in batches:
        seen, n = np.unique(_words(batch.column(0))[0], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(seen.view(np.int64)), pa.array(n)], ["word", "n"])


def _add_up(parts: pa.Table) -> pa.Table:
    """Totals over all chunks of the grams in one range, for each chunk in its own order."""
    grams = [np.cumsum(_unpacked(g), dtype=np.uint64) for g in parts["grams"].to_pylist()]
    seen, at = np.unique(np.concatenate(grams), return_inverse=True)
    ends = np.cumsum([len(g) for g in grams])[:-1]
    columns = [parts["chunk"], parts["range"]]
    for m in MODELS:
        counts = np.concatenate([_unpacked(c) for c in parts[m].to_pylist()])
        total = np.zeros(len(seen), np.uint64)
        np.add.at(total, at, counts)
        columns.append(pa.array([_packed(t) for t in np.split(total[at], ends)], pa.binary()))
    return pa.table(columns, ["chunk", "range", *MODELS])


def score_against_wanted(documents: DataFrame, wanted: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Cross-entropy difference of every document.

    ``wanted`` holds the ids of the documents that the target model learns from.  Returns
    ``id_column, n_words, target_loss, background_loss, score`` with mean losses per word,
    one row per document, repeated ones included.  All are 0 for texts that are null, empty
    or blank, and there are no rows for an empty table.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    texts = documents.select(F.col(id_column).cast("long").alias("id"), text.alias("text"))
    texts = texts.withColumn("key", F.xxhash64("id", "text"))
    has_words = F.col("text").rlike(r"[^\x09-\x0D ]")
    filled = texts.where(has_words)

    # Texts are marked as wanted by their keys, so that they needn't be moved to be joined.
    ids = wanted.select(F.col(id_column).cast("long").alias("id"))
    marks = work_table(filled.select("id", "key", F.regexp_count("text", F.lit(WORD)).alias("n")).join(ids, "id", "left_semi"), "wanted")
    vocabulary = filled.select("text").mapInArrow(_vocabulary, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    size = vocabulary.agg(F.count("*").alias("words"), F.coalesce(F.sum("n"), F.lit(0)).alias("every")).first()
    total = {"every": size["every"], "wanted": marks.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]}
    everything = {m: max(ADDED, total[m] + ADDED * size["words"]) for m in MODELS}
    chunks = 1 + (filled.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // CHUNK_BYTES

    def list_grams(rows: pa.Table) -> pa.Table:
        texts, marked = rows.filter(rows["text"].is_valid()), rows.filter(rows["text"].is_null())
        wanted = np.isin(texts["key"].to_numpy(), marked["key"].to_numpy())
        own, before, row = _words(texts["text"].combine_chunks())
        grams, at = _grams(own, before)
        counts = [np.bincount(at, w, len(grams)) for w in (np.tile(wanted[row].astype(float), 2), None)]
        ranges = (grams >> np.uint64(32)) * np.uint64(chunks) >> np.uint64(32)
        first = np.flatnonzero(np.diff(ranges, prepend=np.uint64(chunks)))
        # Of sorted hashes, the first of each range and the steps between them take less room.
        steps = np.diff(grams, prepend=np.uint64(0))
        steps[first] = grams[first]
        split = lambda values: pa.array([_packed(v) for v in np.split(values, first[1:])], pa.binary())
        columns = [pa.array(np.full(len(first), rows["chunk"][0].as_py())), pa.array(ranges[first].astype(np.int64)), *map(split, (steps, *counts))]
        return pa.table(columns, ["chunk", "range", "grams", *MODELS])

    def score(rows: pa.Table, totals: pa.Table) -> pa.Table:
        texts = rows.filter(rows["text"].is_valid())
        own, before, row = _words(texts["text"].combine_chunks())
        _, at = _grams(own, before)
        word, pair = at[: len(own)], at[len(own) :]
        former = np.concatenate([[0], word[:-1]])[: len(word)]
        totals, n = totals.sort_by("range"), np.bincount(row, minlength=len(texts))
        losses = []
        for m in MODELS:
            count = np.concatenate([_unpacked(t) for t in totals[m].to_pylist()]).astype(np.int64)
            # At the start of a text, every word seen there counts as certain.
            together = np.minimum(1, count[pair] / np.where(before == 0, 1, np.maximum(1, count[former])))
            alone = (count[word] + ADDED) / everything[m]
            loss = -np.log(PAIR_WEIGHT * together + (1 - PAIR_WEIGHT) * alone)
            losses.append(np.bincount(row, loss, len(texts)) / np.maximum(1, n))
        return pa.table([texts["id"], pa.array(n), *map(pa.array, losses)], ["id", "n_words", "target_loss", "background_loss"])

    # Both uses of the dealt texts read the same shuffled files.
    rows = filled.select("key", "id", "text").unionByName(marks.select("key").distinct(), allowMissingColumns=True)
    dealt = rows.withColumn("chunk", F.pmod("key", F.lit(chunks))).groupBy("chunk")
    totals = dealt.applyInArrow(list_grams, PARTS).groupBy("range").applyInArrow(_add_up, TOTALS)
    scored = dealt.cogroup(totals.groupBy("chunk")).applyInArrow(score, "id long, n_words long, target_loss double, background_loss double")
    none = texts.where(~has_words).select("id", F.lit(0).cast("long").alias("n_words"), F.lit(0.0).alias("target_loss"), F.lit(0.0).alias("background_loss"))
    losses = scored.union(none).withColumnRenamed("id", id_column)
    return losses.withColumn("score", F.col("target_loss") - F.col("background_loss"))
