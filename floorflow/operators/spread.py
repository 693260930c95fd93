"""How many tasks share a shuffle, so that the memory of one task doesn't grow with the log."""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_TASK = 250_000
"""Rows that one task sorts or aggregates at a time."""


def tasks_for(rows: DataFrame) -> int:
    """Tasks that a shuffle of ``rows`` needs; Parquet tables are counted from their footers."""
    return -(-rows.count() // ROWS_PER_TASK)


def spread(rows: DataFrame, tasks: int, *keys: str) -> DataFrame:
    """Bring rows of equal ``keys`` together, in ``tasks`` partitions or more.

    Tables too small to give every core its full share of rows keep the session's own number of
    partitions, which Spark may merge.
    """
    if tasks <= rows.sparkSession.sparkContext.defaultParallelism:
        return rows.repartition(*keys)
    return rows.repartition(tasks, *keys)
