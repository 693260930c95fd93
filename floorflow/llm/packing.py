"""Pack tokenised documents into as few fixed-length training sequences as possible.

The lengths of all pieces form a histogram of at most as many entries as a sequence has
tokens, whatever the size of the corpus.  The plan is made on that histogram alone: the
longest piece left opens a sequence, and an index of available single, pair and triple
sums finds pieces that fill the gap exactly; where none do, the longest piece that fits
is added and the search goes on with the smaller gap.  Each pattern found is used as
often as the counts allow.  Pieces are then numbered within their length, which tells
each of them its place without looking at any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from floorflow.llm import tokens
from floorflow.sources.tables import work_table

SEQUENCE_TOKENS = 4096
END_ID = 1
#: The index of sums is made anew after so many patterns; until then it may also hold
#: sums that have run out, which the exact search rules out.
INDEX_EVERY = 32


class GapIndex:
    """Lengths still available, with the sums that one, two or three of them can make."""

    def __init__(self, counts: np.ndarray):
        self.counts = counts
        self.refresh()

    def refresh(self) -> None:
        """Index all pair and triple sums as the set bits of two integers."""
        present = np.flatnonzero(self.counts)
        single = sum(1 << int(n) for n in present)
        self.pairs = self.triples = 0
        for n in present:
            self.pairs |= single << int(n)
        for n in present:
            self.triples |= self.pairs << int(n)

    def _pair(self, total: int) -> list[int] | None:
        if total < 2 or not self.pairs >> total & 1:
            return None
        high = np.arange(total - 1, (total - 1) // 2, -1)
        found = np.flatnonzero((self.counts[high] > 0) & (self.counts[total - high] > (high * 2 == total)))
        return [int(high[found[0]]), total - int(high[found[0]])] if len(found) else None

    def filling(self, gap: int) -> list[int] | None:
        """Up to three available lengths that add up to ``gap``, the longest first."""
        if self.counts[gap]:
            return [gap]
        if pair := self._pair(gap):
            return pair
        if self.triples >> gap & 1:
            for n in np.flatnonzero(self.counts[: gap - 1])[::-1]:
                self.counts[n] -= 1
                pair = self._pair(gap - int(n))
                self.counts[n] += 1
                if pair:
                    return [int(n), *pair]
        return None

    def longest(self, most: int) -> int:
        """The longest available length of at most ``most``, or 0."""
        found = np.flatnonzero(self.counts[: most + 1])
        return int(found[-1]) if len(found) else 0


def plan_packing(counts: np.ndarray, capacity: int = SEQUENCE_TOKENS) -> np.ndarray:
    """Where the pieces of each length go.

    ``counts[n]`` is the number of pieces of ``n`` tokens, for 1 to ``capacity``.  Each
    row of the result holds for a run of pieces of one length: the length, the number of
    the first such piece, how many of them one sequence takes, the first sequence, and
    the offset in it.  Rows are ordered by length and number.
    """
    left = np.array(counts, np.int64)
    index, used, runs, sequence = GapIndex(left), np.zeros_like(left), [], 0
    patterns = 0
    while longest := index.longest(capacity):
        chosen = [longest]
        left[longest] -= 1
        gap = capacity - longest
        while gap:
            more = index.filling(gap) or [n for n in [index.longest(gap)] if n]
            if not more:
                break
            np.subtract.at(left, more, 1)
            chosen += more
            gap -= sum(more)
        lengths, each = np.unique(chosen, return_counts=True)
        times = 1 + int((left[lengths] // each).min())
        left[lengths] -= each * (times - 1)
        offsets = np.cumsum(lengths * each) - lengths * each
        runs += [(n, used[n], k, sequence, at) for n, k, at in zip(lengths, each, offsets)]
        used[lengths] += each * times
        sequence += times
        patterns += 1
        if patterns % INDEX_EVERY == 0:
            index.refresh()
    return np.array(sorted(runs), np.int64).reshape(-1, 5)


def token_pieces(
    documents: DataFrame,
    vocabulary: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenise documents, end each with ``END_ID``, and cut those longer than ``capacity``.

    Returns ``id_column, piece, start, length, ids``; ``ids`` holds unsigned 32-bit
    little-endian token ids.  A null or empty text gives one piece with the end id alone.
    """
    shared = tokens.share_vocabulary(documents.sparkSession, vocabulary)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, ids, offsets in tokens.encoder(shared).encode(batch.column(1)):
                ended = np.insert(ids, offsets[1:], END_ID).astype("<u4")
                starts = offsets + np.arange(len(offsets))
                sizes = np.diff(starts)
                pieces = -(-sizes // capacity)
                row = np.repeat(np.arange(len(sizes)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                length = np.minimum(capacity, sizes[row] - piece * capacity)
                at = np.append(starts[row] + piece * capacity, starts[-1]).astype(np.int64)
                data = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(row), [None, pa.py_buffer(at * 4), pa.py_buffer(ended)])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, len(sizes)).take(pa.array(row)),
                        pa.array(piece.astype(np.int32)),
                        pa.array(piece * capacity),
                        pa.array(length),
                        data.cast(pa.binary()),
                    ],
                    ["id", "piece", "start", "length", "ids"],
                )

    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    found = texts.mapInArrow(cut, "id long, piece int, start long, length long, ids binary")
    return found.withColumnRenamed("id", id_column)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give every piece a place: its columns, ``sequence_id`` and ``offset``.

    ``pieces`` needs a ``length`` from 1 to ``capacity``; its other columns are kept as
    they are.  Pieces in a sequence follow one another without gaps from offset 0.
    """
    spark = pieces.sparkSession
    salts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    salted = work_table(pieces.withColumn("_salt", (F.rand(5) * salts).cast("int")), "pieces")
    counted = salted.groupBy("length", "_salt").count().checkpoint()
    histogram = counted.groupBy("length").agg(F.sum("count").alias("count")).toPandas()
    counts = np.zeros(capacity + 1, np.int64)
    counts[histogram["length"]] = histogram["count"]
    runs = spark.sparkContext.broadcast(plan_packing(counts, capacity))
    before = counted.select(
        "length",
        "_salt",
        (F.sum("count").over(Window.partitionBy("length").orderBy("_salt")) - F.col("count")).alias("_before"),
    )
    number = F.row_number().over(Window.partitionBy("length", "_salt").orderBy("_salt"))
    numbered = salted.withColumn("_number", number - 1).join(before, ["length", "_salt"])
    numbered = numbered.withColumn("_number", F.col("_number") + F.col("_before")).drop("_salt", "_before")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, first, each, sequence, offset = runs.value.T
        keys = (length << 44) + first
        for batch in batches:
            own, number = batch.column("length").to_numpy(), batch.column("_number").to_numpy()
            run = np.searchsorted(keys, (own << 44) + number, side="right") - 1
            nth = number - first[run]
            columns = [c for c in batch.schema.names if c != "_number"]
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in columns]
                + [pa.array(sequence[run] + nth // each[run]), pa.array(offset[run] + nth % each[run] * own)],
                [*columns, "sequence_id", "offset"],
            )

    schema = numbered.drop("_number").schema.add("sequence_id", "long").add("offset", "long")
    return numbered.mapInArrow(place, schema).select(*pieces.columns, "sequence_id", "offset")


def pack_documents(documents: DataFrame, vocabulary: str | None = None, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise and pack whole documents; a row per piece with its ids and its place."""
    return pack_pieces(token_pieces(documents, vocabulary, capacity), capacity)
