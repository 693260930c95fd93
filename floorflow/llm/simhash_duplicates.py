"""Near-duplicate documents by SimHash fingerprints, joined with themselves in a binary trie.

The different fingerprints form a trie, one bit a level.  Pairs of nodes are followed down
together; each level adds the bits in which the two differ, and a pair over the error
budget is dropped with everything below it.

Near the root such a budget drops little.  But of two fingerprints with at most three
differing bits, one half of the bits has at most one.  So the trie is joined twice, once
with each half first, and its upper 32 levels allow one difference only.

The upper levels are joined as tables, until what hangs below a pair of nodes is small
enough for one task, which then follows it to the leaves.  Tasks return links of
a spanning forest, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import LongType
from xxhash import xxh64_intdigest

from floorflow.llm import words
from floorflow.llm.components import connected_components

SHINGLE_WORDS, SEED = 3, 42
MOST_DIFFERENT_BITS, MOST_IN_FIRST_HALF = 3, 1
#: Levels joined at once as tables, and fingerprints below a pair of nodes that one task takes.
LEVELS, MOST_BELOW = 4, 1 << 15
#: Shingles hashed, and node pairs followed, at once.
AT_ONCE = 1 << 16
#: A pair of nodes with at most so many pairs of fingerprints below is compared directly.
FEW_PAIRS = 16


def _joined_words(piece: words.Piece) -> tuple[bytes, np.ndarray, np.ndarray]:
    """The texts in lower case with one blank after each word, and where words start and end."""
    lengths = piece.ends - piece.starts
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    joined = np.full(int(ends[-1]) + 1 if len(ends) else 0, 0x20, np.uint8)
    kept = np.ones(len(joined), bool)
    kept[ends] = False
    letters = piece.bytes[words.BLANK_SEPARATED[piece.bytes] > 0]
    joined[kept] = letters + np.uint8(32) * ((letters >= 0x41) & (letters <= 0x5A))
    return joined.tobytes(), starts, ends


def _piece_fingerprints(piece: words.Piece) -> np.ndarray:
    text, starts, ends = _joined_words(piece)
    n_words = np.diff(piece.row_words)
    n_shingles = np.where(n_words > 0, np.maximum(1, n_words - SHINGLE_WORDS + 1), 0)
    last = np.cumsum(n_shingles)
    counts = np.zeros((piece.rows, 64), np.int64)
    for at in range(0, int(last[-1]) if piece.rows else 0, AT_ONCE):
        shingle = np.arange(at, min(at + AT_ONCE, last[-1]))
        row = np.searchsorted(last, shingle, side="right")
        first = piece.row_words[row] + shingle - (last - n_shingles)[row]
        final = np.minimum(first + SHINGLE_WORDS, piece.row_words[row + 1]) - 1
        hashes = np.array([xxh64_intdigest(text[a:b], SEED) for a, b in zip(starts[first].tolist(), ends[final].tolist())], np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        new = np.flatnonzero(np.diff(row, prepend=-1))
        counts[row[new]] += np.add.reduceat(bits, new, axis=0, dtype=np.int64)
    return np.packbits(2 * counts > n_shingles[:, None], axis=1, bitorder="little").view(np.int64)[:, 0]


@arrow_udf(LongType())
def simhash(text: pa.Array) -> pa.Array:
    """The 64-bit fingerprint of each text.

    Words are runs of characters other than ASCII white space, with A to Z in lower case.
    A bit is set if it is set in more than half of the hashes of all runs of three words,
    or of the whole text if shorter; it is 0 throughout for texts without words and for null.
    """
    parts = [_piece_fingerprints(piece) for piece in words.pieces(text)]
    return pa.array(np.concatenate(parts) if parts else np.zeros(0, np.int64))


def _swapped(key: Column) -> Column:
    """The fingerprint with its halves exchanged."""
    return F.shiftleft(key, 32).bitwiseOR(F.shiftrightunsigned(key, 32))


def _budget(depth: int) -> int:
    return MOST_IN_FIRST_HALF if depth <= 32 else MOST_DIFFERENT_BITS


def _merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of linked places; each group is labelled with its least place."""
    while True:
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label[label] != label).any():
            label[:] = label[label]


def _below(keys: np.ndarray, pairs: np.ndarray, depth: int) -> np.ndarray:
    """The pairs of children, within the budget, of pairs of nodes at a depth.

    A node is a range of the sorted keys; a pair has the ends of both ranges and the number
    of bits in which the nodes differ.
    """
    bit = np.uint64(1 << (63 - depth))
    above = ~np.uint64((1 << (64 - depth)) - 1)
    middle = [np.searchsorted(keys, keys[pairs[k]] & above | bit) for k in (0, 2)]
    sides = [[(pairs[k], m), (m, pairs[k + 1])] for k, m in zip((0, 2), middle)]
    found = []
    for one, (a, b) in enumerate(sides[0]):
        for other, (c, d) in enumerate(sides[1]):
            apart = pairs[4] + (one != other)
            fits = (a < b) & (c < d) & (a <= c) & (apart <= _budget(depth + 1))
            found.append(np.stack([a, b, c, d, apart])[:, fits])
    return np.concatenate(found, axis=1)


def _groups_below(keys: np.ndarray, second: int, depth: int, apart: int) -> np.ndarray:
    """The group of every key among those linked across two nodes, named by its least place.

    ``keys`` are sorted.  Those from ``second`` on lie below the other node, or none if a
    node is paired with itself.  The nodes are at ``depth`` and differ in ``apart`` bits.
    """
    label = np.arange(len(keys))
    ends = [0, second, second, len(keys)] if second < len(keys) else [0, len(keys), 0, len(keys)]
    waiting = [(depth, np.array([*ends, apart])[:, None])]
    while waiting:
        depth, pairs = waiting.pop()
        few = (pairs[1] - pairs[0]) * (pairs[3] - pairs[2]) <= FEW_PAIRS
        a, b, c, d, _ = pairs[:, few]
        sizes, wide = (b - a) * (d - c), d - c
        at = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        one, other = np.repeat(a, sizes) + at // np.repeat(wide, sizes), np.repeat(c, sizes) + at % np.repeat(wide, sizes)
        near = np.bitwise_count(keys[one] ^ keys[other]) <= MOST_DIFFERENT_BITS
        _merge(label, one[near], other[near])
        lower = _below(keys, pairs[:, ~few], depth) if not few.all() else pairs[:, :0]
        waiting += [(depth + 1, lower[:, at : at + AT_ONCE]) for at in range(0, lower.shape[1], AT_ONCE)]
    return label


def _join_subtrees(pair: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
    """Links that connect all near fingerprints below one pair of nodes."""
    half, depth, one, other = (x.as_py() % (1 << 64) for x in pair)  # nodes count as unsigned
    keys = np.sort(rows.column("key").to_numpy().view(np.uint64))
    second = len(keys) if one == other else int(np.searchsorted(keys >> np.uint64(64 - depth), np.uint64(max(one, other))))
    label = _groups_below(keys, second, depth, (one ^ other).bit_count())
    linked = np.flatnonzero(label != np.arange(len(keys)))
    ends = [keys[linked], keys[label[linked]]]
    if half:
        ends = [k << np.uint64(32) | k >> np.uint64(32) for k in ends]
    return pa.table([pa.array(k.view(np.int64)) for k in ends], ["a", "b"])


def near_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints with at most three differing bits.

    ``fingerprints`` has one column without nulls or repeats.  Chains of links are kept,
    single links between members of one group are not.
    """
    own = F.col(fingerprints.columns[0])
    keys = fingerprints.select(F.posexplode(F.array(own, _swapped(own))).alias("half", "key"))
    small, large = [], None
    for depth in range(LEVELS, 65, LEVELS):
        # At the last level a node is one fingerprint, so nothing is left to split.
        node = F.shiftrightunsigned("key", 64 - depth)
        nodes = keys.groupBy("half", node.alias("node")).agg(F.count("*").alias("n"))
        one, other = (nodes.select("half", F.col("node").alias(x), F.col("n").alias(f"n_{x}")) for x in ("one", "other"))
        if large is None:
            pairs = one.join(other, "half")
        else:
            parents = large.select("half", F.col("one").alias("above_one"), F.col("other").alias("above_other"))
            pairs = parents.join(one.withColumn("above_one", F.shiftrightunsigned("one", LEVELS)), ["half", "above_one"])
            pairs = pairs.join(other.withColumn("above_other", F.shiftrightunsigned("other", LEVELS)), ["half", "above_other"])
        within = F.bit_count(F.col("one").bitwiseXOR(F.col("other"))) <= _budget(depth)
        below = F.col("n_one") + F.when(F.col("one") == F.col("other"), 0).otherwise(F.col("n_other"))
        pairs = pairs.where(within & (F.col("one") <= F.col("other"))).select("half", F.lit(depth).alias("depth"), "one", "other", below.alias("below")).checkpoint()
        fits = (F.col("below") <= MOST_BELOW) | (F.col("depth") == 64)
        ready = pairs.where(fits & (F.col("below") > 1)).select("half", "depth", "one", "other", F.explode(F.array_distinct(F.array("one", "other"))).alias("node"))
        small.append(keys.withColumn("node", node).join(ready, ["half", "node"]).select("half", "depth", "one", "other", "key"))
        large = pairs.where(~fits)
        if large.isEmpty():
            break
    together = small[0]
    for more in small[1:]:
        together = together.union(more)
    return together.groupBy("half", "depth", "one", "other").applyInArrow(_join_subtrees, "a long, b long")


def simhash_groups(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The fingerprint and near-duplicate group of every row: ``id_column, fingerprint, component_id``.

    ``fingerprint`` has 16 hexadecimal digits.  Documents are linked when at most three bits
    of their fingerprints differ, and ``component_id`` is the least id reachable over links.
    Texts that are null, empty or blank have fingerprint zero and are linked like any
    other.  Rows that repeat an id count each by their own text; rows with a null id
    link nothing and have no group.
    """
    signed = documents.select(F.col(id_column).cast("long").alias("id"), simhash(F.col(text_column)).alias("key")).checkpoint()
    classes = signed.where("id is not null").groupBy("key").agg(F.min("id").alias("first")).checkpoint()
    groups = connected_components(near_fingerprints(classes.select("key")))
    placed = classes.join(groups.withColumnRenamed("node", "key"), "key", "left").withColumn("component", F.coalesce("component", "key")).checkpoint()
    least = placed.groupBy("component").agg(F.min("first").alias("least")).checkpoint()
    named = placed.join(least, "component").select("key", "least").checkpoint()
    found = signed.join(named, "key", "left")
    return found.select(
        F.col("id").alias(id_column),
        F.lower(F.lpad(F.hex("key"), 16, "0")).alias("fingerprint"),
        F.when(F.col("id").isNotNull(), F.col("least")).alias("component_id"),
    )
