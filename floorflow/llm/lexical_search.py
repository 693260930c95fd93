"""Ranked search by words over an index whose documents are grouped by length.

The score of a document depends on how often it holds a term and on its length, and on the
length only through a whole number, its *normaliser*.  Documents of one normaliser form a
stratum.  Within it, the postings of a term are grouped by the number of occurrences, so
that the impact of such a group is computed once for all its documents.

The most that a stratum can give a query follows from the largest such number of each
term.  Strata are visited from the highest bound down, and a query skips those
that can't reach its best documents so far.  Every task searches its own part of the
index and returns only its best documents for each query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floorflow.llm import words
from floorflow.llm.best import Best, run_starts
from floorflow.sources.tables import work_table

#: Distinct terms of the queries that are searched in one pass over the index.
TERMS_PER_PASS = 50_000
#: Strata that a task reads at once, and whose bounds are computed together.
STRATA_AT_ONCE = 256
#: Texts whose terms are counted together.
ROWS_AT_ONCE = 256

INDEX_SCHEMA = "normaliser long, ids array<long>, terms array<long>, times array<int>, sizes array<int>, places array<int>"


def _impact(times: np.ndarray, normaliser: np.ndarray) -> np.ndarray:
    """What an occurrence count adds to a score, per unit of the term's weight."""
    return 1_000_000_000 * times // (1000 * times + 12 * normaliser)


def _lists(values: np.ndarray, stratum: np.ndarray, strata: int) -> pa.Array:
    """``values`` as one list for each stratum; ``stratum`` is ascending."""
    ends = np.searchsorted(stratum, np.arange(strata + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values))


def _term_counts(text: pa.Array) -> np.ndarray:
    """The number of terms in each text; 0 for null."""
    counts = []
    for at in range(0, len(text), ROWS_AT_ONCE):
        data, offsets = words.text_buffer(text.slice(at, ROWS_AT_ONCE))
        inside = words.WORDS_ONLY[data[offsets[0] : offsets[-1]]].view(bool)
        starts = inside.copy()
        starts[1:] &= ~inside[:-1]
        filled = np.flatnonzero(np.diff(offsets))
        first = offsets[filled] - offsets[0]
        starts[first] = inside[first]
        found = np.zeros(len(offsets) - 1, np.int64)
        found[filled] = np.add.reduceat(starts, first, dtype=np.int64) if len(filled) else 0
        counts.append(found)
    return np.concatenate(counts) if counts else np.zeros(0, np.int64)


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts have terms, and how many terms they have."""
    for batch in batches:
        counts = _term_counts(batch.column(1))
        yield pa.RecordBatch.from_arrays([pa.array([np.count_nonzero(counts)]), pa.array([counts.sum()])], ["documents", "terms"])


def _strata(batches: Iterator[pa.RecordBatch], documents: int, total: int) -> Iterator[pa.RecordBatch]:
    """Index rows of some texts, given the numbers of all documents and terms."""
    for batch in batches:
        counts = _term_counts(batch.column(1))
        # Whole numbers of any length, as the product may not fit 64 bits.
        lengths, place = np.unique(counts, return_inverse=True)
        normaliser = np.array([75 + 25 * n * documents // max(1, total) for n in lengths.tolist()], np.int64)[place]
        order = np.argsort(normaliser, kind="stable")
        order = order[counts[order] > 0]
        ids, normaliser, texts = batch.column(0).to_numpy()[order], normaliser[order], batch.column(1).take(pa.array(order))
        for piece in words.pieces(texts, words.WORDS_ONLY):
            rows = slice(piece.first_row, piece.first_row + piece.rows)
            first = run_starts(normaliser[rows])
            stratum_of_row = np.repeat(np.arange(len(first)), np.diff(first, append=piece.rows))
            row = np.repeat(np.arange(piece.rows), np.diff(piece.row_words))
            terms = piece.hashes.view(np.int64)

            order = np.lexsort((terms, stratum_of_row[row]))  # stable, so rows stay in order
            terms, row = terms[order], row[order]
            at = run_starts(terms, row)
            times = np.diff(at, append=len(terms)).astype(np.int32)
            terms, row = terms[at], row[at]

            order = np.lexsort((times, terms, stratum_of_row[row]))
            terms, row, times = terms[order], row[order], times[order]
            stratum = stratum_of_row[row]
            at = run_starts(times, terms, stratum)
            sizes = np.diff(at, append=len(terms)).astype(np.int32)
            columns = [
                pa.array(normaliser[rows][first]),
                _lists(ids[rows], stratum_of_row, len(first)),
                _lists(terms[at], stratum[at], len(first)),
                _lists(times[at], stratum[at], len(first)),
                _lists(sizes, stratum[at], len(first)),
                _lists((row - first[stratum]).astype(np.int32), stratum, len(first)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["normaliser", "ids", "terms", "times", "sizes", "places"])


class Index(NamedTuple):
    """An index and what its scores need to know of the whole corpus."""

    strata: DataFrame
    documents: int  # with at least one term


def build_index(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> Index:
    """Index the whole texts of a corpus.

    Strata are formed among the texts that a task reads together, so no text is moved.
    Rows without an id, and texts without a term, take no part.  Rows that repeat an id
    count as documents of their own.
    """
    texts = documents.where(F.col(id_column).isNotNull()).select(F.col(id_column).cast("long"), text_column)
    n, total = texts.mapInArrow(_sizes, "documents long, terms long").agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("documents", "terms"))).first()
    return Index(work_table(texts.mapInArrow(lambda batches: _strata(batches, n, total), INDEX_SCHEMA), "index"), n)


@contextmanager
def _few_strata_at_once(spark: SparkSession) -> Iterator[None]:
    """Let queries that run meanwhile read an index in small batches.

    A row of the index holds the postings of many documents.  Batches of Spark's usual
    thousands of rows would fill a task's memory with its whole part of the index.
    """
    names = ("spark.sql.parquet.columnarReaderBatchSize", "spark.sql.execution.arrow.maxRecordsPerBatch")
    before = {name: spark.conf.get(name) for name in names}
    try:
        for name in names:
            spark.conf.set(name, STRATA_AT_ONCE)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


class _Queries(NamedTuple):
    """Some queries as a matrix: a row for each term, a column for each query."""

    terms: np.ndarray  # ascending
    times: np.ndarray

    def weighted(self, holding: np.ndarray, documents: int) -> np.ndarray:
        """The matrix with the terms' weights, given how many documents hold each term."""
        weight = [math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()]
        exact = self.times * np.array(weight, np.int64)[:, None]
        # Doubles add whole numbers exactly up to 2**53 and multiply much faster.
        return exact.astype(np.float64) if exact.sum(axis=0).max(initial=0) < 2**53 // 10**6 else exact


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in words.pieces(batch.column(1), words.WORDS_ONLY):
            rows = batch.column(0).slice(piece.first_row, piece.rows)
            lists = pa.ListArray.from_arrays(pa.array(piece.row_words.astype(np.int32)), pa.array(piece.hashes.view(np.int64)))
            yield pa.RecordBatch.from_arrays([rows, lists], ["id", "terms"])


def _in_passes(queries: DataFrame) -> Iterator[tuple[list, _Queries]]:
    """The queries' ids and terms, as many at a time as one pass over the index takes."""
    ids, lists, size = [], [], 0

    def block() -> tuple[list, _Queries]:
        terms, place = np.unique(np.concatenate(lists), return_inverse=True)
        times = np.zeros((len(terms), len(ids)), np.int64)
        np.add.at(times, (place, np.repeat(np.arange(len(ids)), [len(x) for x in lists])), 1)
        return ids, _Queries(terms, times)

    for row in queries.where(F.size("terms") > 0).toLocalIterator():
        own = np.array(row["terms"], np.int64)
        if ids and size + len(own) > TERMS_PER_PASS:
            yield block()
            ids, lists, size = [], [], 0
        ids.append(row["id"])
        lists.append(own)
        size += len(own)
    if ids:
        yield block()


def _found(terms: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``terms`` are wanted, and the place of each of those in ``wanted``."""
    place = np.minimum(np.searchsorted(wanted, terms), len(wanted) - 1)
    hit = np.flatnonzero(wanted[place] == terms)
    return hit, place[hit]


def _holding(index: DataFrame, wanted: np.ndarray) -> np.ndarray:
    """How many documents hold each of the wanted terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(wanted), np.int64)
        for batch in batches:
            hit, place = _found(batch.column(0).flatten().to_numpy(), wanted)
            np.add.at(total, place, batch.column(1).flatten().to_numpy()[hit])
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["place", "n"])

    out = np.zeros(len(wanted), np.int64)
    for place, n in index.select("terms", "sizes").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n")).collect():
        out[place] = n
    return out


def _search_strata(batch: pa.RecordBatch, terms: np.ndarray, weights: np.ndarray, best: Best) -> None:
    """Score the documents of some strata, from the highest bound down."""
    starts = [np.concatenate([[0], np.cumsum(batch.column(k).value_lengths().to_numpy())]) for k in range(1, 6)]
    normaliser = batch.column(0).to_numpy()
    ids, own, times, sizes, places = (batch.column(k).flatten().to_numpy() for k in range(1, 6))
    hit, term = _found(own, terms)
    stratum = np.searchsorted(starts[1], hit, side="right") - 1
    impact = _impact(times[hit].astype(np.int64), normaliser[stratum])
    first_place = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    highest = np.zeros((len(normaliser), len(terms)), weights.dtype)
    highest[stratum, term] = impact  # a term's groups are in order, so its last and highest stays
    bounds = highest @ weights
    of_stratum = np.searchsorted(stratum, np.arange(len(normaliser) + 1))
    for s in np.argsort(-bounds.max(axis=1), kind="stable"):
        queries = np.flatnonzero(bounds[s] >= best.least)
        if not len(queries):
            continue
        groups = slice(of_stratum[s], of_stratum[s + 1])
        size = sizes[hit[groups]]
        present, column = np.unique(term[groups], return_inverse=True)
        run = np.cumsum(size) - size
        at = np.repeat(first_place[hit[groups]] - run, size) + np.arange(size.sum())
        documents = ids[starts[0][s] : starts[0][s + 1]]
        impacts = np.zeros((len(documents), len(present)), weights.dtype)
        impacts[places[at], np.repeat(column, size)] = np.repeat(impact[groups], size)
        scores = impacts @ weights[np.ix_(present, queries)]
        document, query = np.nonzero(scores >= best.least[queries])
        best.add(queries[query], scores[document, query], documents[document])


def search(index: Index, queries: DataFrame, most: int = 20, id_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """The best documents for each query: ``id_column, rank, doc_id, score``.

    A score adds up, over the query's terms with their repeats, the term's weight (the
    rarer, the higher) times its impact in the document.  Ranks start at 1; equal scores
    rank by document id, and documents without any of the terms are left out.  Queries that
    are null or have no term find nothing, and repeated rows of ``queries`` count once.
    Queries that share an id with another text are ranked together.
    """
    spark = index.strata.sparkSession
    rows = queries.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).distinct()
    schema = "query long, score long, doc_id long"
    results = spark.createDataFrame([], f"{id_column} long, rank int, doc_id long, score long")
    for ids, block in _in_passes(rows.mapInArrow(_query_terms, "id long, terms array<long>")):
        with _few_strata_at_once(spark):
            holding = _holding(index.strata, block.terms)
        shared = spark.sparkContext.broadcast((block.terms, block.weighted(holding, index.documents), ids))

        def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            terms, weights, names = shared.value
            best = Best(len(names), most, 1)
            for batch in batches:
                for at in range(0, batch.num_rows, STRATA_AT_ONCE):
                    _search_strata(batch.slice(at, STRATA_AT_ONCE), terms, weights, best)
            query, score, document = best.pick()
            yield pa.RecordBatch.from_arrays([pa.array([names[q] for q in query.tolist()], pa.int64()), pa.array(score), pa.array(document)], ["query", "score", "doc_id"])

        found = index.strata.mapInArrow(rank, schema)
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
        with _few_strata_at_once(spark):
            best_rows = work_table(ranked.select(F.col("query").alias(id_column), "rank", "doc_id", "score"), "ranked")
        results = results.union(best_rows)
    return results
