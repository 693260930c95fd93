"""Find benchmark questions in a corpus, also with other numbers and names.

Numbers, names and units become typed placeholders, so that re-parameterised copies of a
question share its template.  Windows of eight template words are hashed and joined with
those of the benchmark.  For every place where an item matches, the words behind the
placeholders are compared: a value that occurs several times, in the item or in the
document, must always stand for one and the same value of the other.  A document leaks an
item if such matches cover enough of it.

A capital at the start of a sentence may or may not begin a name.  So every text has two
templates, one with these words as they are and one with placeholders for them, and
templates are compared with those of the same kind.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorflow.llm import words

WINDOW_WORDS = 8
#: Items with fewer words can't be told from ordinary prose and are never found.
LEAST_WORDS = 5
LEAST_COVERED = 0.5
#: Share of the values occurring several times that may stand for different ones.
MOST_CONFLICTS = 0.2
#: Bits of the filter that document windows pass before the join, whatever the benchmark's size.
FILTER_BITS = 1 << 23

NUMBER, UNIT, NAME = np.uint64(1), np.uint64(2), np.uint64(3)
#: Units recognised after a number.
UNITS = """mm cm m km inch inches foot feet yard yards mile miles g kg mg t lb lbs oz ml l liter liters litre litres
s sec seconds min minutes h hour hours day days week weeks month months year years km h mph percent dollars dollar euros euro cents""".split()


def _unit_hashes() -> np.ndarray:
    text = np.frombuffer(" ".join(UNITS).encode(), np.uint8)
    return words.hash_words(text, np.array([0, len(text)]), words.WORDS_ONLY)[0]


def _templates(piece: words.Piece, named: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Template word hashes, the hashes behind placeholders (else 0), plain words, and the row offsets.

    With ``named``, capitals that open a sentence are names as well, but still count as plain.
    """
    data, starts = piece.bytes, piece.starts
    if not len(starts):
        return piece.hashes, piece.hashes, piece.hashes == 0, piece.row_words
    first = data[starts]
    second = data[np.minimum(starts + 1, len(data) - 1)]
    capital = ((first >= 0x41) & (first <= 0x5A)) | ((first == 0xC3) & (second >= 0x80) & (second <= 0x9E))
    number = (first >= 0x30) & (first <= 0x39)
    # A capital opens a sentence, and doesn't tell a name, at a text's start and after . ! ? : or a line break.
    ends = np.isin(data, np.frombuffer(b".!?:\n", np.uint8))
    seen = np.concatenate([[0], np.cumsum(ends)])
    opening = np.ones(len(starts), bool)
    opening[1:] = seen[starts[1:]] > seen[piece.ends[:-1]]
    opening[piece.row_words[:-1][piece.row_words[:-1] < len(starts)]] = True
    after_number = np.zeros(len(starts), bool)
    after_number[1:] = number[:-1]
    kind = np.where(capital & (named | ~opening), NAME, np.uint64(0))
    kind = np.where(after_number & np.isin(piece.hashes, _unit_hashes()), UNIT, kind)
    kind = np.where(number, NUMBER, kind)
    keep = np.ones(len(starts), bool)  # several numbers or names in a row are one
    keep[1:] = (kind[1:] == 0) | (kind[1:] != kind[:-1])
    keep[piece.row_words[:-1][piece.row_words[:-1] < len(starts)]] = True
    offsets = np.concatenate([[0], np.cumsum(keep)])[piece.row_words]
    template = np.where(kind > 0, kind, piece.hashes)[keep]
    plain = (kind == 0) | (opening & (kind == NAME))
    return template, np.where(kind > 0, piece.hashes, np.uint64(0))[keep], plain[keep], offsets


def _windows(piece: words.Piece, sizes: list[int] | None, named: bool) -> Iterator[tuple[np.ndarray, ...]]:
    """Row, place, hash and slots of all windows that are at least half plain words.

    Without ``sizes``, every row gets windows of the usual size or, if shorter, its own.
    """
    template, slots, plain, offsets = _templates(piece, named)
    counts = np.diff(offsets)
    literal = np.concatenate([[0], np.cumsum(plain)])
    for size in sizes or range(LEAST_WORDS, WINDOW_WORDS + 1):
        hashes = words.window_hashes(template, size) ^ np.uint64(2 * size + named)
        at = np.arange(len(hashes))
        row = np.searchsorted(offsets, at, side="right") - 1
        fits = (at + size <= offsets[row + 1]) & (2 * (literal[at + size] - literal[at]) >= size)
        if not sizes:
            fits &= np.minimum(counts[row], WINDOW_WORDS) == size
        at = at[fits]
        yield row[fits], at - offsets[row[fits]], hashes[at], np.lib.stride_tricks.sliding_window_view(slots, size)[at] if len(at) else slots[:0]


def _table(ids: pa.Array, row: np.ndarray, place: np.ndarray, hashes: np.ndarray, slots: np.ndarray, counts: np.ndarray, named: bool) -> pa.RecordBatch:
    size = slots.shape[1] if slots.ndim == 2 else 0
    lists = pa.ListArray.from_arrays(pa.array(np.arange(len(row) + 1, dtype=np.int32) * size), pa.array(np.ascontiguousarray(slots).ravel().view(np.int64)))
    columns = [ids.take(pa.array(row)), pa.array(place), pa.array(hashes.view(np.int64)), lists, pa.array(counts[row]), pa.array(np.full(len(row), named))]
    return pa.RecordBatch.from_arrays(columns, ["id", "place", "window", "slots", "words", "named"])


WINDOW_SCHEMA = "id long, place long, window long, slots array<long>, words long, named boolean"


def _item_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in words.pieces(batch.column(1), words.WORDS_ONLY):
            ids = batch.column(0).slice(piece.first_row, piece.rows)
            for named in (False, True):
                counts = np.diff(_templates(piece, named)[3])
                for found in _windows(piece, None, named):
                    yield _table(ids, *found, counts, named)


def find_leaks(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Benchmark items that occur in documents: ``id_column, item_id, covered, n_slots``.

    ``benchmark`` has ``item_id, text``.  ``covered`` is the share of the item's template
    words found in the document, and ``n_slots`` counts the placeholders compared.  Null
    and short texts match nothing; repeated rows and items are reported once each.
    """
    spark = documents.sparkSession
    items = benchmark.select(F.col("item_id").cast("long"), "text").mapInArrow(_item_windows, WINDOW_SCHEMA).distinct().checkpoint()
    sizes = [r[0] for r in items.select(F.size("slots")).distinct().collect()]
    bit = F.pmod("window", F.lit(FILTER_BITS))
    set_bits = items.groupBy(F.shiftright(bit, 5).alias("at")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(bit, F.lit(32)).cast("int"))).alias("bits"))
    found = set_bits.toPandas()
    table = np.zeros(FILTER_BITS // 32, np.uint32)
    table[found["at"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64).astype(np.uint32)
    shared = spark.sparkContext.broadcast(table)

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in words.pieces(batch.column(1), words.WORDS_ONLY):
                ids = batch.column(0).slice(piece.first_row, piece.rows)
                for named in (False, True) if sizes else ():
                    for row, place, hashes, slots in _windows(piece, sizes, named):
                        bits = (hashes.view(np.int64) % FILTER_BITS).astype(np.int64)
                        hit = np.flatnonzero(shared.value[bits >> 5] >> (bits & 31).astype(np.uint32) & 1)
                        if len(hit):
                            yield _table(ids, row[hit], place[hit], hashes[hit], slots[hit], np.zeros(piece.rows, np.int64), named)

    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    windows = texts.mapInArrow(candidates, WINDOW_SCHEMA)
    items = items.select(F.col("id").alias("item_id"), F.col("place").alias("item_place"), "window", F.col("slots").alias("item_slots"), F.col("words").alias("item_words"))
    matches = windows.drop("words").join(items, "window").withColumn("shift", F.col("place") - F.col("item_place")).checkpoint()

    place = ["id", "item_id", "named", "shift"]
    zipped = F.posexplode(F.arrays_zip("item_slots", "slots")).alias("k", "slot")
    pairs = matches.select(*place, "item_place", zipped).where("slot.item_slots != 0").select(*place, (F.col("item_place") + F.col("k")).alias("at"), "slot.*").distinct()
    both = F.array(*(F.struct(F.lit(a == "slots").alias("back"), F.col(a).alias("value"), F.col(b).alias("other")) for a, b in (("item_slots", "slots"), ("slots", "item_slots"))))
    values = pairs.select(*place, F.explode(both).alias("pair")).groupBy(*place, "pair.back", "pair.value")
    values = values.agg(F.count("*").alias("n"), (F.min("pair.other") != F.max("pair.other")).alias("conflict"))
    slots = values.groupBy(*place).agg(
        F.sum(F.when(~F.col("back"), F.col("n"))).alias("n_slots"), F.count_if(F.col("n") > 1).alias("repeated"), F.count_if("conflict").alias("conflicts")
    )
    checked = matches.join(slots, place, "left").where(F.coalesce("conflicts", F.lit(0)) <= MOST_CONFLICTS * F.coalesce("repeated", F.lit(0)))
    covered = checked.select("id", "item_id", "named", "item_words", "n_slots", F.explode(F.sequence("item_place", F.col("item_place") + F.size("slots") - 1)).alias("word"))
    leaks = covered.groupBy("id", "item_id", "named").agg(
        (F.count_distinct("word") / F.max("item_words")).alias("covered"), F.coalesce(F.max("n_slots"), F.lit(0)).alias("n_slots")
    )
    best = leaks.where(F.col("covered") >= LEAST_COVERED).groupBy("id", "item_id").agg(F.max(F.struct("covered", "n_slots")).alias("best"))
    return best.select(F.col("id").alias(id_column), "item_id", "best.*")


def drop_leaking(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents in which no benchmark item was found; columns are unchanged."""
    leaking = find_leaks(documents, benchmark, id_column, text_column).select(id_column).distinct()
    return documents.join(leaking, id_column, "left_anti").select(*documents.columns)
