"""Ordered listings and top-k reports without funnelling rows through one task.

A global ``row_number()`` window puts every row into a single partition.  Here
rows are range-partitioned on the sort key (Spark samples the key to balance
the ranges), sorted within each partition, and numbered by a partition offset
plus the position inside the partition; only one count per partition crosses
the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from floorflow.sources.tables import cut_lineage

_LOW_BITS = (1 << 33) - 1


def numbered(df: DataFrame, order: Sequence[Column | str], name: str = "row_no", partitions: int | None = None) -> DataFrame:
    """``df`` with a 1-based, gap-free position ``name`` in the total order ``order``.

    The order must be total (end it with a unique column).  The sorted data is
    checkpointed to the shared checkpoint folder, so the partition layout that
    the offsets refer to stays fixed if a task is retried.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    ordered = df.repartitionByRange(n, *cols).sortWithinPartitions(*cols)
    ordered = ordered.withColumn("_mid", F.monotonically_increasing_id())
    ordered = cut_lineage(ordered).withColumns(
        {"_pid": F.shiftright(F.col("_mid"), 33), "_pos": F.col("_mid").bitwiseAND(F.lit(_LOW_BITS))}
    )
    sizes = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    # One row per partition: tiny, so a window over all of it is cheap.
    offsets = sizes.select(
        "_pid",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    out = ordered.join(F.broadcast(offsets), "_pid", "inner").withColumn(
        name, F.col("_offset") + F.col("_pos") + F.lit(1)
    )
    return out.drop("_mid", "_pid", "_pos", "_offset")


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_name: str = "rank",
    spread: str | None = None,
    fanout: int = 64,
) -> DataFrame:
    """The first ``k`` rows of each group in ``order`` (a total order), numbered 1..k.

    Two phases: each group is first split by a hash of ``spread`` into
    ``fanout`` sub-groups that keep their own top ``k``; the final ranking then
    sees at most ``k * fanout`` rows per group, so one large group never lands
    in one task whole.
    """
    pre = df
    if spread is not None:
        sub = F.pmod(F.xxhash64(F.col(spread)), F.lit(fanout))
        w1 = Window.partitionBy(*group, sub).orderBy(*order)
        pre = df.withColumn("_r1", F.row_number().over(w1)).where(F.col("_r1") <= k).drop("_r1")
    w = Window.partitionBy(*group).orderBy(*order)
    return pre.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)
