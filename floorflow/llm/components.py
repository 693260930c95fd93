"""Connected components of an undirected graph given as a table of links.

Alternates two steps until nothing changes.  *Large-star* connects every neighbour
above a node to the least node in its neighbourhood; *small-star* does the same with
the neighbours below it.  Both keep components intact and shrink them to stars whose
centre is the least node.  A node's links are never gathered: minima are aggregated
before the shuffle and joined back as a table of their own, so that adaptive execution
can split the join where one node has very many links.

Each round is written as a table and read again rather than checkpointed: a checkpoint
keeps the planner's size estimate, which every join squares, so that after some ten
rounds the estimate alone, a number of millions of digits, would fill the driver.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorflow.sources.tables import work_table

#: Members of a bucket that all others are compared with before any two are.
PIVOTS = 3
#: Buckets with more members get further pivots while these find links.
LARGE_BUCKET = 100
#: Further pivots at a time, and how many times at most.
MORE_PIVOTS, MOST_TIMES = 12, 4


def _oriented(a: str, b: str) -> list:
    return [F.greatest(a, b).alias("high"), F.least(a, b).alias("low")]


def _large_star(links: DataFrame) -> DataFrame:
    both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).union(links.select("low", "high"))
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least")).checkpoint()
    above = both.where("other > node")
    return above.join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("high").agg(F.min("low").alias("least")).checkpoint()
    below = links.join(least, "high").where("low != least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return below.union(least).distinct()


def _state(links: DataFrame) -> tuple:
    hashed = F.xxhash64("high", "low")
    return tuple(links.agg(F.count("*"), F.bit_xor(hashed), F.sum(F.shiftright(hashed, 20))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node, named by its least node.

    ``links`` has two columns of one orderable type, in any direction and order; null
    ends, self-links and repeats are ignored.  Returns ``node, component``, one row per
    node that has a link, and no rows for an empty table.
    """
    a, b = links.columns
    links = links.where(F.col(a) != F.col(b)).select(*_oriented(a, b)).distinct()
    links = work_table(links, "links")
    before, after = None, _state(links)
    while after != before:
        links = work_table(_small_star(_large_star(links).checkpoint()), "links")
        before, after = after, _state(links)
    centres = links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(centres)


def linked_in_buckets(
    members: DataFrame, items: DataFrame, similar: Callable[[str, str], Column], first_shared: Callable[[str, str], Column]
) -> DataFrame:
    """Components of the items that share a bucket and are similar: ``node, component``.

    ``members`` has ``bucket, node`` without repeats, for buckets of at least two nodes.
    ``items`` has ``node`` and what the two functions work on, given the names of two
    rows: ``similar`` compares them, ``first_shared`` gives the first bucket of both.

    Every member is compared with a few pivots of its bucket first, and in large buckets
    with further ones, as long as that joins components.  Only buckets that are then still
    in several components compare these with each other, each pair in one bucket, inside
    a join that puts out nothing but links.  After the first pivots, links are kept between
    components and only for such buckets, so that further steps are small.
    """
    items = items.checkpoint()
    links = _links_to_pivots(members.withColumn("component", F.col("node")), items, similar, range(PIVOTS))
    groups = connected_components(links).checkpoint()
    placed = members.join(groups, "node", "left").select("bucket", "node", F.coalesce("component", "node").alias("component")).checkpoint()
    rest = placed.join(_mixed(placed), "bucket", "left_semi").checkpoint()
    between = rest.select(F.col("component").alias("a"), F.col("component").alias("b")).limit(0)
    for k in range(MOST_TIMES):
        large = rest.join(_mixed(rest).where(F.col("n") > LARGE_BUCKET), "bucket", "left_semi")
        first = PIVOTS + k * MORE_PIVOTS
        more = _links_to_pivots(large, items, similar, range(first, first + MORE_PIVOTS))
        if more.isEmpty():
            break
        between = between.union(more)
        rest = _renamed(rest, connected_components(more)).checkpoint()
    rest = rest.join(_mixed(rest), "bucket", "left_semi").join(items, "node")
    apart = (F.col("one.bucket") == F.col("other.bucket")) & (F.col("one.component") < F.col("other.component"))
    apart &= first_shared("one", "other") == F.col("one.bucket")
    more = rest.alias("one").join(rest.alias("other"), apart & similar("one", "other"))
    between = between.union(more.select(F.col("one.component").alias("a"), F.col("other.component").alias("b"))).checkpoint()
    if between.isEmpty():
        return groups
    joined = connected_components(between).checkpoint()
    return _renamed(groups, joined).unionByName(joined.join(groups, "node", "left_anti"))


def _renamed(rows: DataFrame, joined: DataFrame) -> DataFrame:
    """Rows with a ``component``, which gets the name of the one that it was joined to."""
    names = joined.select(F.col("node").alias("component"), F.col("component").alias("_joined"))
    renamed = rows.join(names, "component", "left").withColumn("component", F.coalesce("_joined", "component"))
    return renamed.select(*rows.columns)


def _mixed(placed: DataFrame) -> DataFrame:
    """The buckets in several components, with their number of members: ``bucket, n``."""
    sizes = placed.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y"), F.count("*").alias("n"))
    return sizes.where("x < y").select("bucket", "n")


def _links_to_pivots(placed: DataFrame, items: DataFrame, similar: Callable[[str, str], Column], seeds: range) -> DataFrame:
    """Links between the components of a bucket's members and those of its pivots, one for each seed."""
    by_hash = [F.min(F.struct(F.xxhash64("node", F.lit(k)), "node", "component")) for k in seeds]
    pivots = placed.groupBy("bucket").agg(F.array_distinct(F.array(*by_hash)).alias("pivots"))
    pairs = placed.join(pivots, "bucket").select("node", "component", F.explode("pivots").alias("pivot")).where("component != pivot.component")
    ends = F.struct("node", "component"), F.struct("pivot.node", "pivot.component")
    pairs = pairs.select(F.least(*ends).alias("x"), F.greatest(*ends).alias("y")).select(
        F.col("x.node").alias("x"), F.col("y.node").alias("y"), F.col("x.component").alias("a"), F.col("y.component").alias("b")
    )
    pairs = pairs.distinct().join(items.alias("one"), F.col("x") == F.col("one.node")).join(items.alias("other"), F.col("y") == F.col("other.node"))
    return pairs.where(similar("one", "other")).select("a", "b").checkpoint()
