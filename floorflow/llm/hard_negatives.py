"""Hard negatives: rows of another label that are nearly as similar to an anchor as its positives.

Vectors become whole numbers, so that scores are exact.  Products are taken for several
rows at once: their components, raised so that none is negative, lie in separate fields
of one wide number, which is multiplied once with each component of an anchor.  The sum
holds the score of every row in its own field.  The fields fit the 53 bits in which doubles
are exact, and for larger components one integer of any length takes their place.

All rows are compared with the anchors, a bounded number of these at a time.  The first pass
finds each anchor's positives and the second its negatives, whose scores must lie in a band
below the positive's.  Every task returns only its best rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from floorflow.llm.best import Best
from floorflow.sources.tables import work_table

#: Whole steps per unit of a component.
STEPS = 256
#: Score bounds of a negative, in percent of the positive's score.
LEAST_PERCENT, MOST_PERCENT = 30, 90
#: Components of the anchors that are compared in one pass, and rows compared at once.
COMPONENTS_PER_PASS, ROWS_AT_ONCE = 1 << 20, 1024
#: Bits in which a double holds whole numbers exactly.
EXACT_BITS = 53
_LONG = np.iinfo(np.int64)


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors as rows of whole numbers; shorter ones are continued by zeros."""
    sizes = vectors.value_lengths().to_numpy()
    out = np.zeros((len(sizes), sizes.max(initial=0)))
    out[np.arange(out.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out


def _even_width(one: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    width = max(one.shape[1], other.shape[1])
    return tuple(np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (one, other))


def packed_products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The inner products of all anchors with all rows, for matrices of whole numbers.

    Products beyond 64 bits become the nearest number that fits.
    """
    anchors, rows = _even_width(anchors, rows)
    raised = -min(0, int(rows.min(initial=0)))
    highest = int(rows.max(initial=0)) + raised
    reach = int(np.abs(anchors).max(initial=0)) * anchors.shape[1] * highest
    if reach >= 1 << (EXACT_BITS - 1):
        reach, exact = reach or 1, lambda m: np.array([[int(x) for x in row] for row in m.tolist()], object).reshape(m.shape)
        anchors, rows, per_number = exact(anchors), exact(rows), 1
    else:
        reach = max(1, int(np.abs(anchors).sum(axis=1).max(initial=0)) * highest)
        per_number = max(1, EXACT_BITS // (reach.bit_length() + 1))
    field = reach.bit_length() + 1
    short = -len(rows) % per_number
    fields = np.pad(rows, ((0, short), (0, 0))).reshape(-1, per_number, rows.shape[1]) + raised
    packed = sum(fields[:, k] * (1 << field * k) for k in range(per_number))
    sums = anchors @ packed.T
    raise_by = raised * anchors.sum(axis=1)
    if sums.dtype == object:
        return np.clip(sums - raise_by[:, None], _LONG.min, _LONG.max).astype(np.int64)[:, : len(rows)]
    # Half a field's range on top keeps every field from borrowing from the next.
    half = 1 << (field - 1)
    sums = sums.astype(np.int64) + sum(half << field * k for k in range(per_number))
    scores = np.stack([(sums >> field * k & (1 << field) - 1) - half for k in range(per_number)], axis=2)
    return scores.reshape(len(anchors), -1)[:, : len(rows)] - raise_by.astype(np.int64)[:, None]


class _Anchors(NamedTuple):
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray


def _in_passes(anchors: DataFrame) -> Iterator[_Anchors]:
    """The anchors, as many at a time as one pass over the rows takes."""
    rows, size = [], 0
    block = lambda: _Anchors(np.array([r["id"] for r in rows]), np.array([r["label"] for r in rows]), _matrix(pa.array([r["vector"] for r in rows], pa.list_(pa.float64()))))
    for row in anchors.toLocalIterator():
        if rows and size + len(row["vector"]) > COMPONENTS_PER_PASS:
            yield block()
            rows, size = [], 0
        rows.append(row)
        size += len(row["vector"])
    if rows:
        yield block()


def _scored(batches: Iterator[pa.RecordBatch], anchors: _Anchors) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids and scores of some rows at a time, and whether they share the anchor's label."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            ids, labels, vectors = batch.slice(at, ROWS_AT_ONCE).columns
            yield ids.to_numpy(), packed_products(anchors.vectors, _matrix(vectors)), labels.to_numpy() == anchors.labels[:, None]


def _positives(rows: DataFrame, shared, most: int) -> DataFrame:
    """The best rows of each anchor's own label in every task: ``anchor, score, id``."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = shared.value
        best = Best(len(anchors.ids), most, _LONG.min)
        for ids, scores, same in _scored(batches, anchors):
            anchor, row = np.nonzero(same & (ids != anchors.ids[:, None]) & (scores >= best.least[:, None]))
            best.add(anchor, scores[anchor, row], ids[row])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in best.pick()], ["anchor", "score", "id"])

    return rows.mapInArrow(find, "anchor long, score long, id long")


def _negatives(rows: DataFrame, shared, pairs, most: int) -> DataFrame:
    """The best rows of other labels within each pair's band in every task: ``pair, score, id``."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, (anchor, _, score) = shared.value, pairs.value
        # Whole numbers of any length, as percentages of large scores don't fit 64 bits.
        bounds = [[-(-LEAST_PERCENT * s // 100), MOST_PERCENT * s // 100] for s in score.tolist()]
        lower, upper = np.array(bounds, np.int64).reshape(-1, 2).T
        best = Best(len(anchor), most, 0)
        best.least[:] = lower
        # The pairs of an anchor follow one another; turn k takes the k-th of each.
        turn = np.arange(len(anchor)) - np.searchsorted(anchor, anchor)
        for ids, scores, same in _scored(batches, anchors):
            for k in range(turn.max(initial=-1) + 1):
                own = np.flatnonzero(turn == k)
                found = scores[anchor[own]]
                pair, row = np.nonzero(~same[anchor[own]] & (found >= best.least[own][:, None]) & (found <= upper[own][:, None]))
                best.add(own[pair], found[pair, row], ids[row])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in best.pick()], ["pair", "score", "id"])

    return rows.mapInArrow(find, "pair long, score long, id long")


def _ranked(found: DataFrame, by: str, most: int) -> DataFrame:
    order = Window.partitionBy(by).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, id_column: str = "vec_id", label_column: str = "label", vector_column: str = "embedding"
) -> DataFrame:
    """The hardest negatives for each anchor and each of its best positives.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.
    An anchor's positives are the rows of its label with the highest inner products,
    itself left out.  Its negatives have another label and 30 to 90 % of the positive's
    score.  Higher scores come first, equal ones by id.

    Rows in which the id, the label, the vector or one of its components is null or not
    finite take no part.  Shorter vectors are continued by zeros.  Of rows that repeat an
    anchor's id one is the anchor; other rows that repeat an id are ranked each.
    """
    spark = vectors.sparkSession
    vector = F.col(vector_column)
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    used = vectors.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull() & finite)
    steps = F.transform(vector, lambda x: x.cast("double") * STEPS)
    whole = F.transform(steps, lambda x: F.when(F.abs(x) < 2**EXACT_BITS, F.floor(x).cast("double")).otherwise(x))
    rows = used.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"), whole.alias("vector"), is_anchor.alias("is_anchor"))
    rows = work_table(rows, "vectors")
    anchors = rows.where("is_anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("own")).select("id", "own.*")
    rows = rows.select("id", "label", "vector")
    results = spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    for block in _in_passes(anchors):
        shared = spark.sparkContext.broadcast(block)
        best = _ranked(_positives(rows, shared, positives), "anchor", positives).select("anchor", "id", "score").distinct().toPandas()
        best = best.sort_values(["anchor", "score", "id"]).to_numpy(np.int64).T
        pairs = spark.sparkContext.broadcast(best)
        names = spark.createDataFrame(pa.table([np.arange(best.shape[1]), block.ids[best[0]], best[1], best[2]], ["pair", "anchor_id", "positive_id", "positive_score"]))
        found = _ranked(_negatives(rows, shared, pairs, negatives), "pair", negatives)
        found = found.join(F.broadcast(names), "pair")
        results = results.union(work_table(found.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")), "negatives"))
    return results
