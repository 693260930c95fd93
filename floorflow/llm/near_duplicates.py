"""Near-duplicate documents by MinHash signatures over word shingles.

Documents with one and the same shingle set form a class, and only one representative
of each class is compared.  Signatures of many universal-hash minima are cut into
bands; documents that agree on a band become candidates, and a candidate pair is
linked only if its full shingle sets are similar enough.

Large groups never produce all their pairs.  Each member of a band bucket is first
compared with the bucket's least document.  Connected components of those links settle
most buckets.  Where a bucket still has several components, documents of different ones
are compared inside the join, which puts out only true links: first by the sizes of their
sets and four bits of each minimum, and then in full in the first band they share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorflow.llm import words
from floorflow.llm.components import connected_components
from floorflow.sources.tables import work_table

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
BANDS = 32
BAND_ROWS = 4
#: A pair at the least similarity agrees in four bits of 98 of the 128 minima on average,
#: with a deviation of 4.8; pairs with fewer than this many are not compared in full.
LEAST_EQUAL_MINIMA = 76

MARKS = [f"marks_{k}" for k in range(BANDS * BAND_ROWS // 16)]
_random = np.random.default_rng(7)
_FACTORS = _random.integers(1, 1 << 62, BANDS * BAND_ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _random.integers(1, 1 << 63, BANDS * BAND_ROWS, dtype=np.uint64)


def _shingle_sets(piece: words.Piece) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each row, one row after another, and the row offsets."""
    windows = words.window_hashes(piece.hashes, SHINGLE_WORDS)
    sets, sizes = [], np.zeros(piece.rows + 1, np.int64)
    for row in range(piece.rows):
        first, last = piece.row_words[row], piece.row_words[row + 1]
        if last - first >= SHINGLE_WORDS:
            found = np.unique(windows[first : last - SHINGLE_WORDS + 1])
        else:
            found = words.window_hashes(piece.hashes[first:last], int(last - first)) if last > first else windows[:0]
        sets.append(found)
        sizes[row + 1] = len(found)
    return np.concatenate(sets), np.cumsum(sizes)


def _row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    places = np.uint64(4) * np.arange(16, dtype=np.uint64)
    for batch in batches:
        for piece in words.pieces(batch.column(1)):
            shingles, offsets = _shingle_sets(piece)
            filled = np.flatnonzero(np.diff(offsets))
            minima = np.zeros((len(filled), BANDS * BAND_ROWS), np.uint64)
            if len(filled):
                for k, (factor, shift) in enumerate(zip(_FACTORS, _SHIFTS)):
                    minima[:, k] = np.minimum.reduceat((shingles * factor + shift) >> np.uint64(16), offsets[filled])
            minima = words.mix(minima)
            keys = np.zeros((len(filled), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
            for k in range(BAND_ROWS):
                keys = words.mix(keys * np.uint64(0xC6A4A7935BD1E995) + minima[:, k::BAND_ROWS])
            marks = np.zeros((piece.rows, len(MARKS)), np.uint64)
            marks[filled] = ((minima & np.uint64(15)).reshape(len(filled), -1, 16) << places).sum(axis=2, dtype=np.uint64)
            per_row = np.zeros(piece.rows + 1, np.int32)
            per_row[1 + filled] = BANDS
            signed = lambda x: pa.array(np.ascontiguousarray(x).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(piece.first_row, piece.rows),
                    pa.array(np.diff(offsets)),
                    signed(_row_sums(words.mix(shingles), offsets)),
                    signed(_row_sums(words.mix(shingles ^ _SHIFTS[0]), offsets)),
                    *(signed(m) for m in marks.T),
                    pa.ListArray.from_arrays(pa.array(np.cumsum(per_row, dtype=np.int32)), signed(keys.ravel())),
                ],
                ["id", "n_shingles", "set_a", "set_b", *MARKS, "bands"],
            )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in words.pieces(batch.column(1)):
            shingles, offsets = _shingle_sets(piece)
            lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(shingles.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(piece.first_row, piece.rows), lists], ["id", "shingles"])


def _similar(one: str, other: str) -> Column:
    """Whether two full shingle sets are similar enough."""
    common = F.size(F.array_intersect(one, other))
    return F.lit(100) * common >= F.lit(SIMILARITY_PERCENT) * (F.size(one) + F.size(other) - common)


def _may_be_similar(one: str, other: str) -> Column:
    """Whether set sizes and marks leave two documents a chance of being similar enough."""
    sizes = F.expr(f"100 * least({one}.n_shingles, {other}.n_shingles) >= {SIMILARITY_PERCENT} * greatest({one}.n_shingles, {other}.n_shingles)")
    unequal = F.lit(0)
    for mark in MARKS:
        apart = F.col(f"{one}.{mark}").bitwiseXOR(F.col(f"{other}.{mark}"))
        apart = apart.bitwiseOR(F.shiftrightunsigned(apart, 2))
        apart = apart.bitwiseOR(F.shiftrightunsigned(apart, 1))
        unequal += F.bit_count(apart.bitwiseAND(F.lit(0x1111111111111111)))
    return sizes & (unequal <= BANDS * BAND_ROWS - LEAST_EQUAL_MINIMA)


def near_duplicate_groups(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The near-duplicate group of every document.

    Words are runs of characters other than ASCII white space, without regard to the
    case of A to Z.  A document's set holds its distinct shingles of five words, or its
    whole word sequence if shorter.  Two documents are linked when their sets share at
    least 75 % of their union.

    Returns ``id_column, n_shingles, component_id, kept``, one row per input row:
    ``component_id`` is the least id reachable over links, and ``kept`` marks the
    document that has it.  Texts that are null, empty or blank have no shingles and no
    links.  An id names one document: rows that repeat it share their links.  Rows with
    a null id are never linked and always kept.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    signed = texts.mapInArrow(
        _signatures,
        f"id long, n_shingles long, set_a long, set_b long, {', '.join(f'{m} long' for m in MARKS)}, bands array<long>",
    ).checkpoint()
    classes = (
        signed.where("n_shingles > 0 and id is not null")
        .groupBy("set_a", "set_b")
        .agg(F.min(F.struct("id", "n_shingles", *MARKS, "bands")).alias("first"))
        .select("set_a", "set_b", "first.*")
        .checkpoint()
    )

    banded = classes.select(F.explode("bands").alias("band"), F.col("id").alias("a"))
    buckets = banded.groupBy("band").agg(F.min("a").alias("b"), F.max("a").alias("last")).where("b < last").drop("last").checkpoint()
    members = banded.join(buckets, "band").checkpoint()
    tried = members.where("a != b").select("a", "b").distinct()
    compared = members.select(F.col("a").alias("id")).distinct()
    sets = texts.join(compared, "id", "left_semi").select("id", "text").mapInArrow(_sets, "id long, shingles array<long>")
    sets = work_table(sets, "shingles")
    pairs = tried.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a")), "a").join(
        sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b")), "b"
    )
    links = pairs.where(_similar("of_a", "of_b")).select("a", "b").checkpoint()

    groups = connected_components(links).checkpoint()
    open_members = (
        members.join(groups.withColumnRenamed("node", "a"), "a", "left")
        .select("band", "a", F.coalesce("component", "a").alias("component"))
        .checkpoint()
    )
    unsettled = open_members.groupBy("band").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y").select("band")
    marked = (
        open_members.join(unsettled, "band", "left_semi")
        .join(classes.select(F.col("id").alias("a"), "n_shingles", *MARKS, "bands"), "a")
        .join(sets.withColumnRenamed("id", "a"), "a")
    )
    apart = (F.col("l.band") == F.col("r.band")) & (F.col("l.component") > F.col("r.component"))
    first_shared = F.element_at(F.array_intersect("l.bands", "r.bands"), 1) == F.col("l.band")
    similar = _may_be_similar("l", "r") & first_shared & _similar("l.shingles", "r.shingles")
    across = marked.alias("l").join(marked.alias("r"), apart & similar)
    more = across.select(F.col("l.a").alias("a"), F.col("r.a").alias("b")).checkpoint()
    if not more.isEmpty():
        groups = connected_components(links.union(more)).checkpoint()

    labels = classes.join(groups, F.col("id") == F.col("node"), "left").select(
        "set_a", "set_b", F.coalesce("component", "id").alias("component")
    ).checkpoint()
    return (
        signed.join(labels, ["set_a", "set_b"], "left")
        .select(
            F.col("id").alias(id_column),
            "n_shingles",
            F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col("component_id") == F.col(id_column), F.lit(True)))
    )


def drop_near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents without those that repeat an earlier one; columns are unchanged."""
    dropped = near_duplicate_groups(documents, id_column, text_column).where("not kept").select(id_column).distinct()
    return documents.join(dropped, id_column, "left_anti").select(*documents.columns)
