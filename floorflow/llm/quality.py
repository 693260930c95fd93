"""Document quality by logistic regression over hashed word n-grams.

Every text becomes a sparse vector of n-gram frequencies: one- and two-word grams, and
grams of up to three word shapes (lower case, capitalised, upper case, number, the
punctuation itself, and whether a word repeats the one before).  Weights are learned
with follow-the-regularised-leader updates, which keep those of rare grams at zero;
a score is a sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorflow.llm import words
from floorflow.sources.tables import session_option

FEATURE_BITS = 18
#: At most so many labelled documents are learned from, those with the least id hashes.
MAX_TRAINING_ROWS = 12_000
#: Vectors handed to Python together; one takes about 10 kB.
VECTORS_AT_ONCE = 500
EPOCHS = 2
#: Documents with at least this score count as good.
GOOD_QUALITY = 0.3
STEP, SMOOTHING, L1, L2 = 0.5, 1.0, 0.02, 0.1


def _shapes(piece: words.Piece) -> np.ndarray:
    """A hash of each word's shape; punctuation keeps its own hash."""
    first, last = piece.bytes[piece.starts], piece.bytes[piece.ends - 1]
    upper = lambda b: (b >= 0x41) & (b <= 0x5A)
    shape = np.where(upper(first), 2 + (upper(last) & (piece.ends - piece.starts > 1)), 1)
    shape = np.where((first >= 0x30) & (first <= 0x39), 4, shape)
    repeated = np.zeros(len(shape), bool)
    repeated[1:] = piece.hashes[1:] == piece.hashes[:-1]
    marks = words.WORDS_AND_MARKS[first] == 2
    return np.where(marks, piece.hashes, words.mix((shape + 8 * repeated).astype(np.uint64)))


def _features(piece: words.Piece) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per row, the sorted feature indexes and their values; the values' squares sum to 1."""
    shapes = _shapes(piece)
    grams = [(piece.hashes, 1), (words.window_hashes(piece.hashes, 2), 2)]
    grams += [(words.window_hashes(shapes, n) ^ np.uint64(n), n) for n in (1, 2, 3)]
    grams = [((g >> np.uint64(64 - FEATURE_BITS)).astype(np.int64), n) for g, n in grams]
    for row in range(piece.rows):
        first, last = piece.row_words[row], piece.row_words[row + 1]
        found = np.concatenate([g[first : max(first, last - n + 1)] for g, n in grams])
        index, count = np.unique(found, return_counts=True)
        yield index, count / max(1.0, float(np.sqrt((count.astype(np.float64) ** 2).sum())))


def _vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        labels = batch.column(1).to_pylist()
        for piece in words.pieces(batch.column(0), words.WORDS_AND_MARKS):
            rows = [(i.astype(np.int32).tobytes(), v.astype(np.float32).tobytes()) for i, v in _features(piece)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(labels[piece.first_row : piece.first_row + piece.rows], pa.int32()),
                    pa.array([r[0] for r in rows], pa.binary()),
                    pa.array([r[1] for r in rows], pa.binary()),
                ],
                ["label", "index", "value"],
            )


def _leader(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Follow the regularised leader over all rows, and return the weights that are not 0."""
    rows = [
        (label, np.frombuffer(index, np.int32), np.frombuffer(value, np.float32))
        for batch in batches
        for label, index, value in zip(*(c.to_pylist() for c in batch.columns))
    ]
    pulls, squares = np.zeros(1 << FEATURE_BITS), np.zeros(1 << FEATURE_BITS)
    bias = bias_squares = 0.0

    def weights(at) -> np.ndarray:
        z = pulls[at]
        shrunk = np.sign(z) * L1 - z
        return np.where(np.abs(z) <= L1, 0.0, shrunk / ((SMOOTHING + np.sqrt(squares[at])) / STEP + L2))

    for _ in range(EPOCHS):
        for label, index, value in rows:
            w = weights(index)
            error = 1 / (1 + np.exp(-float(w @ value) - bias)) - label
            slope = error * value
            before = squares[index]
            squares[index] = before + slope * slope
            pulls[index] += slope - (np.sqrt(squares[index]) - np.sqrt(before)) / STEP * w
            bias_squares += error * error
            bias -= STEP * error / (SMOOTHING + bias_squares**0.5)
    every = weights(slice(None))
    used = np.flatnonzero(every)
    yield pa.RecordBatch.from_arrays(
        [pa.array([-1, *used.tolist()], pa.int32()), pa.array([bias, *every[used].tolist()], pa.float64())], ["index", "weight"]
    )


def train_quality(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> np.ndarray:
    """Learn quality weights from ``labels`` (``id_column, quality`` with 1 for good text).

    Learns from at most ``MAX_TRAINING_ROWS`` labelled documents.  Null labels are
    ignored, and of several labels of one document the least counts.  Returns one
    weight per feature and the bias at the end; without labels all are 0.
    """
    chosen = (
        labels.where(F.col("quality").isNotNull() & F.col(id_column).isNotNull())
        .groupBy(id_column)
        .agg(F.min("quality").cast("int").alias("_label"))
        .withColumn("_order", F.xxhash64(id_column))
        .orderBy("_order", id_column)
        .limit(MAX_TRAINING_ROWS)
    )
    rows = documents.select(id_column, F.col(text_column).alias("_text")).join(F.broadcast(chosen), id_column)
    vectors = rows.orderBy("_order", id_column).select("_text", "_label").mapInArrow(_vectors, "label int, index binary, value binary")
    with session_option(documents.sparkSession, "spark.sql.execution.arrow.maxRecordsPerBatch", str(VECTORS_AT_ONCE)):
        found = vectors.coalesce(1).mapInArrow(_leader, "index int, weight double").toPandas()
    weights = np.zeros((1 << FEATURE_BITS) + 1)
    weights[found["index"].to_numpy()] = found["weight"].to_numpy()
    return weights


def score_quality(
    documents: DataFrame, weights: np.ndarray, id_column: str = "doc_id", text_column: str = "text", keep: bool = False
) -> DataFrame:
    """The chance that each text is good: ``id_column, score``, one row per input row.

    With ``keep``, all columns of ``documents`` are returned with the score instead.  A
    null, empty or blank text has no features and gets the chance of the bias alone.
    """
    shared = documents.sparkSession.sparkContext.broadcast(weights)

    def scores(text: pa.Array) -> pa.Array:
        totals = [shared.value[index] @ value for piece in words.pieces(text, words.WORDS_AND_MARKS) for index, value in _features(piece)]
        return pa.array(1 / (1 + np.exp(-np.array(totals, np.float64) - shared.value[-1])))

    scored = documents.withColumn("score", F.arrow_udf(scores, "double")(text_column))
    return scored if keep else scored.select(id_column, "score")
