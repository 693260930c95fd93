"""Keeping the stored summaries current: insert-once cycles, bucket upserts and recompute scope.

The stored summaries are materialised views of the event log.  Cycles are
insert-only: a lot's row is frozen once written.  Hourly throughput and
duration are upserted: a recomputed bucket replaces the stored one, new
buckets are inserted and nothing is deleted.  Stored averages are never
blended with new ones, because truncation has lost their remainders; a bucket
is always recomputed from all of its events.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorflow.schema import BUCKET, CYCLE_COLUMNS, STAGE_DURATION, STAGE_THROUGHPUT


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``source``, plus the rows of ``target`` whose key has no ``source`` row.

    The equivalent of a ``MERGE`` that updates matches and inserts the rest but
    deletes nothing.  Both sides shuffle once on the key for the anti-join.
    """
    keep = target.join(source.select(*keys), list(keys), "left_anti")
    return keep.unionByName(source.select(*target.columns))


def upsert_throughput(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Stored hourly throughput after upserting freshly computed buckets."""
    cols = [f.name for f in STAGE_THROUGHPUT.fields]
    target = stored.select(*BUCKET, F.col("total_items").cast("long").alias("total_items"))
    return upsert(target, fresh.select(*cols), BUCKET)


def upsert_duration(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Stored hourly durations after upserting freshly computed buckets."""
    cols = [f.name for f in STAGE_DURATION.fields]
    target = stored.select(*BUCKET, F.col("avg_minutes").cast("long").alias("avg_minutes"))
    return upsert(target, fresh.select(*cols), BUCKET)


def differing_hours(stored: DataFrame, fresh: DataFrame, value: str) -> DataFrame:
    """Hours whose stored value isn't what the log gives now.

    Returns the bucket, ``finding, stored_value, fresh_value``.  ``finding`` is ``stale`` for
    different values, ``not_stored`` for hours that only the log has, and ``not_in_log``
    for those that only the store has.  Repeated stored rows count once.
    """
    old = stored.select(*BUCKET, F.col(value).cast("long").alias("stored_value")).distinct().withColumn("in_store", F.lit(True))
    new = fresh.select(*BUCKET, F.col(value).cast("long").alias("fresh_value")).withColumn("in_log", F.lit(True))
    both = old.join(new, BUCKET, "full").where(~F.col("stored_value").eqNullSafe(F.col("fresh_value")) | F.col("in_store").isNull() | F.col("in_log").isNull())
    finding = F.when(F.col("in_store").isNull(), "not_stored").when(F.col("in_log").isNull(), "not_in_log").otherwise("stale")
    return both.select(*BUCKET, finding.alias("finding"), "stored_value", "fresh_value")


def new_cycles(recorded: DataFrame, fresh: DataFrame) -> DataFrame:
    """Fresh cycles of lots that have no recorded row yet (lot ids compared as exact text)."""
    return fresh.join(recorded.select("lot_id").distinct(), "lot_id", "left_anti").select(*CYCLE_COLUMNS)


def append_new_cycles(recorded: DataFrame, fresh: DataFrame) -> DataFrame:
    """The stored cycles table after inserting cycles of unrecorded lots; recorded rows never change."""
    return recorded.select(*CYCLE_COLUMNS).unionByName(new_cycles(recorded, fresh))


def touched_scope(batch: DataFrame, log: DataFrame) -> DataFrame:
    """Dates whose hourly buckets a newly arrived batch can change.

    ``throughput``: the dates of the batch's end events.  ``duration``: the dates
    of every start, old or new, of a (lot, stage) that the batch touches with a
    start or an end, because a late end moves pairs into its start's bucket,
    possibly days earlier.  Recomputing exactly these dates from all events, and
    keeping the other stored dates, reproduces a full recompute.  Both outputs
    are small (distinct dates); the (lot, stage) semi-join shuffles on the key.
    """
    thr = (
        batch.where(F.col("status") == 1)
        .select(F.lit("throughput").alias("summary"), "event_date")
        .distinct()
    )
    touched = batch.where(F.col("status").isin(0, 1)).select("lot_id", "stage").distinct()
    all_starts = log.unionByName(batch).where(F.col("status") == 0).select("lot_id", "stage", "event_date")
    dur = (
        all_starts.join(touched, ["lot_id", "stage"], "left_semi")
        .select(F.lit("duration").alias("summary"), "event_date")
        .distinct()
    )
    return thr.unionByName(dur)
