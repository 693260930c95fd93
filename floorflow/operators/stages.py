"""Per-stage metrics: throughput, start/end pairing and stage durations.

A *pair* is a start (status 0) and a strictly later end (status 1) of the same
lot and stage; every start pairs with every later end, so start, end, start,
end gives three pairs and equal times give none.  A pair's minutes count minute
boundaries crossed.

Listing pairs is quadratic in the repeats of one lot and stage, and a
placeholder lot can hold a large share of all events.  Every *aggregate* over
pairs therefore goes through :func:`pair_totals`, which never materialises the
pairs: it collapses events to (lot, stage, minute) and uses suffix sums, so the
work per group is bounded by the distinct minutes of that group rather than by
the square of its events.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from floorflow.functions import fold_key, int_div, minute_index, minutes_between
from floorflow.operators.spread import spread, tasks_for
from floorflow.schema import BUCKET, CALENDAR


def starts(events: DataFrame) -> DataFrame:
    """Start events (status 0)."""
    return events.where(F.col("status") == 0)


def ends(events: DataFrame) -> DataFrame:
    """End events (status 1)."""
    return events.where(F.col("status") == 1)


def stage_throughput_by_channel(events: DataFrame) -> DataFrame:
    """End events and items finished per channel, stage and hour of the end."""
    return ends(events).groupBy("channel", *BUCKET).agg(F.count("*").alias("ends"), F.sum(F.col("item_qty").cast("long")).alias("total_items"))


def fold_stage_keys(events: DataFrame, lots: bool = True, stages: bool = True) -> DataFrame:
    """Replace ``lot_id`` and/or ``stage`` by their folded keys (case and trailing spaces ignored)."""
    out = events
    if lots:
        out = out.withColumn("lot_id", fold_key("lot_id"))
    if stages:
        out = out.withColumn("stage", fold_key("stage"))
    return out


def stage_throughput(events: DataFrame) -> DataFrame:
    """Items finished per stage and hour: the sum of ``item_qty`` over end events, in the end's bucket."""
    return ends(events).groupBy(*BUCKET).agg(F.sum(F.col("item_qty").cast("long")).alias("total_items"))


HOT_KEY_ROWS = 5000
"""A (lot, stage) with more start and end rows than this is split when pairs are listed."""

MAX_SALTS = 256
"""Most sub-groups one hot (lot, stage) is split into."""

MAX_BROADCAST_HOT_KEYS = 100_000
"""Largest hot-key table shipped to every executor; beyond it the key table is joined by shuffle."""


def hot_keys(events: DataFrame, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """(lot_id, stage, _salts) of the keys whose start and end rows exceed ``hot_rows``.

    ``_salts`` is the number of parts into which the starts, and likewise the ends, are dealt.
    A partial aggregate; at most (rows / hot_rows) keys qualify.
    """
    counts = events.where(F.col("status").isin(0, 1)).groupBy("lot_id", "stage").agg(F.count(F.lit(1)).alias("_n"))
    salts = F.ceil(F.sqrt(F.least(F.col("_n") / F.lit(hot_rows), F.lit(MAX_SALTS)))).cast("int")
    return counts.where(F.col("_n") > hot_rows).select("lot_id", "stage", salts.alias("_salts"))


def in_sub_groups(rows: DataFrame, hot: DataFrame, id_column: str, dealt: str, copied: str) -> DataFrame:
    """Starts or ends with the sub-groups of their key that they belong to, 0 and 0 unless it is hot.

    A row of a hot key is dealt to one part by a hash of its id, in column ``dealt``, and copied for
    every part of the other side, in column ``copied``.
    """
    parts = F.coalesce("_salts", F.lit(1))
    return (
        rows.join(hot, ["lot_id", "stage"], "left")
        .withColumn(dealt, F.pmod(F.xxhash64(id_column), parts).cast("int"))
        .withColumn(copied, F.explode(F.sequence(F.lit(0), parts - 1)))
        .drop("_salts")
    )


def stage_pairs(events: DataFrame, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Every pairing of a start with a strictly later end of the same lot and stage.

    The output is quadratic in the repeats of one lot and stage, so a hot key's
    starts and ends are each dealt into ``_salts`` parts, and every part of the
    starts meets every part of the ends in a sub-group of its own.  That spreads the
    pairs over the square of ``_salts`` tasks for only ``_salts`` copies of a row.
    Aggregates over pairs should use :func:`pair_totals` instead of this listing.
    """
    s = starts(events).select(
        F.col("event_id").alias("start_event_id"),
        "lot_id",
        "stage",
        *CALENDAR,
        F.col("event_ts").alias("start_ts"),
    )
    e = ends(events).select(
        F.col("event_id").alias("end_event_id"),
        "lot_id",
        "stage",
        F.col("event_ts").alias("end_ts"),
    )
    hot = hot_keys(events, hot_rows)
    n_hot = hot.count()
    if n_hot == 0:
        s, e = (side.withColumns({"_start_part": F.lit(0), "_end_part": F.lit(0)}) for side in (s, e))
    else:
        hot = F.broadcast(hot) if n_hot <= MAX_BROADCAST_HOT_KEYS else hot
        s = in_sub_groups(s, hot, "start_event_id", dealt="_start_part", copied="_end_part")
        e = in_sub_groups(e, hot, "end_event_id", dealt="_end_part", copied="_start_part")
    e = e.select(
        "end_event_id",
        F.col("lot_id").alias("e_lot_id"),
        F.col("stage").alias("e_stage"),
        F.col("_start_part").alias("e_start_part"),
        F.col("_end_part").alias("e_end_part"),
        "end_ts",
    )
    cond = (
        (s.lot_id == e.e_lot_id)
        & (s.stage == e.e_stage)
        & (s._start_part == e.e_start_part)
        & (s._end_part == e.e_end_part)
        & (s.start_ts < e.end_ts)
    )
    return s.join(e, cond, "inner").select(
        "start_event_id",
        "end_event_id",
        "lot_id",
        "stage",
        *CALENDAR,
        "start_ts",
        "end_ts",
        minutes_between("start_ts", "end_ts").alias("minutes"),
    )


def _micro_of_minute(ts: Column) -> Column:
    # Microseconds past the start of the minute: seconds with fraction, scaled.
    return (F.date_part(F.lit("SECOND"), ts) * F.lit(1_000_000)).cast("long")


def minute_counts(events: DataFrame, start_attrs: Sequence[str] = (), tasks: int | None = None) -> DataFrame:
    """Starts, ends and same-minute pairs per (lot_id, stage, minute, start attributes).

    Columns ``_m`` (minute), ``_ns``, ``_ne`` and ``_same_pairs``: pairs whose end is
    strictly later within the start's minute.  Events are shuffled once on (lot, stage,
    minute), so a hot lot spreads over its minutes.  The number of ``tasks`` follows the
    number of events unless it is given.  End rows have null attributes.
    """
    attrs = list(start_attrs)
    ev = events.where(F.col("status").isin(0, 1)).select(
        "lot_id",
        "stage",
        *[F.when(F.col("status") == 0, F.col(a)).alias(a) for a in attrs],
        minute_index(F.col("event_ts")).alias("_m"),
        _micro_of_minute(F.col("event_ts")).alias("_us"),
        (F.col("status") == 0).cast("long").alias("_s"),
        (F.col("status") == 1).cast("long").alias("_e"),
    )
    per_time = (
        spread(ev, tasks_for(events) if tasks is None else tasks, "lot_id", "stage", "_m")
        .groupBy("lot_id", "stage", "_m", "_us", *attrs)
        .agg(F.sum("_s").alias("_ns"), F.sum("_e").alias("_ne"))
    )
    later = _later(Window.partitionBy("lot_id", "stage", "_m"), "_us")
    per_time = per_time.withColumn("_later_same", F.coalesce(F.sum("_ne").over(later), F.lit(0)))
    return per_time.groupBy("lot_id", "stage", "_m", *attrs).agg(
        F.sum("_ns").alias("_ns"),
        F.sum(F.col("_ns") * F.col("_later_same")).alias("_same_pairs"),
        F.sum("_ne").alias("_ne"),
    )


def _later(group: WindowSpec, time: str) -> WindowSpec:
    """All rows of a group later than the current one, as a running frame.

    In descending order those rows come first, so their sum is carried along instead of
    being taken anew for every row.
    """
    return group.orderBy(F.desc(time)).rangeBetween(Window.unboundedPreceding, -1)


def pair_totals(events: DataFrame, start_attrs: Sequence[str] = (), tasks: int | None = None) -> DataFrame:
    """Number of pairs and sum of their minutes per (lot_id, stage, start attributes).

    ``start_attrs`` are columns of the start event that the caller groups by
    later (its bucket columns, its worker).  Equivalent to aggregating
    :func:`stage_pairs`, without emitting a row per pair:

    * an end in a later minute than the start is always strictly later and adds
      ``m(end) - m(start)`` minutes;
    * an end in the same minute adds a pair only when its time is strictly later,
      and adds 0 minutes.

    Per-minute counts are shuffled on (lot, stage), where a group holds at most one row
    per distinct minute and start attribute set and is passed over once.  Both shuffles get more
    ``tasks`` as the log grows, so that each task sorts a bounded number of rows.
    """
    tasks = tasks_for(events) if tasks is None else tasks
    later = _later(Window.partitionBy("lot_id", "stage"), "_m")
    per_minute = spread(minute_counts(events, start_attrs, tasks), tasks, "lot_id", "stage").withColumns(
        {
            "_later_e": F.coalesce(F.sum("_ne").over(later), F.lit(0)),
            "_later_em": F.coalesce(F.sum(F.col("_ne") * F.col("_m")).over(later), F.lit(0)),
        }
    )
    return per_minute.where(F.col("_ns") > 0).select(
        "lot_id",
        "stage",
        *start_attrs,
        (F.col("_same_pairs") + F.col("_ns") * F.col("_later_e")).alias("pairs"),
        (F.col("_ns") * (F.col("_later_em") - F.col("_later_e") * F.col("_m"))).alias("pair_minutes"),
    )


def stage_duration(events: DataFrame) -> DataFrame:
    """Average stage time per stage and hour of the *start*: truncated mean of pair minutes.

    Buckets without pairs have no row.
    """
    totals = pair_totals(events, CALENDAR)
    return (
        totals.groupBy(*BUCKET)
        .agg(F.sum("pairs").alias("pairs"), F.sum("pair_minutes").alias("pair_minutes"))
        .where(F.col("pairs") > 0)
        .select(*BUCKET, int_div(F.col("pair_minutes"), F.col("pairs")).alias("avg_minutes"))
    )


def worker_stage_duration(events: DataFrame) -> DataFrame:
    """Average stage time per worker of the start event, stage and start date."""
    totals = pair_totals(events, ["worker_id", "event_date"])
    return (
        totals.groupBy("worker_id", "stage", "event_date")
        .agg(F.sum("pairs").alias("pairs"), F.sum("pair_minutes").alias("pair_minutes"))
        .where(F.col("pairs") > 0)
        .select(
            "worker_id",
            "stage",
            "event_date",
            "pairs",
            int_div(F.col("pair_minutes"), F.col("pairs")).alias("avg_minutes"),
        )
    )


def lot_stage_pairs(events: DataFrame, tasks: int | None = None) -> DataFrame:
    """Pairs and pair minutes per (lot_id, stage)."""
    return (
        pair_totals(events, tasks=tasks)
        .groupBy("lot_id", "stage")
        .agg(F.sum("pairs").alias("pairs"), F.sum("pair_minutes").alias("pair_minutes"))
    )


def lot_stage_summary(events: DataFrame) -> DataFrame:
    """Per lot and stage: starts, ends, restarts, first start, last end, pairs and items ended."""
    tasks = tasks_for(events)
    logged = events.select("lot_id", "stage", "status", "event_ts", "item_qty")
    counts = spread(logged, tasks, "lot_id", "stage").groupBy("lot_id", "stage").agg(
        F.count(F.when(F.col("status") == 0, 1)).alias("starts"),
        F.count(F.when(F.col("status") == 1, 1)).alias("ends"),
        F.count(F.when(F.col("status") == 2, 1)).alias("restarts"),
        F.min(F.when(F.col("status") == 0, F.col("event_ts"))).alias("first_start"),
        F.max(F.when(F.col("status") == 1, F.col("event_ts"))).alias("last_end"),
        F.coalesce(F.sum(F.when(F.col("status") == 1, F.col("item_qty").cast("long"))), F.lit(0)).alias(
            "items_ended"
        ),
    )
    pairs = lot_stage_pairs(events, tasks).select("lot_id", "stage", "pairs")
    return counts.join(pairs, ["lot_id", "stage"], "left").select(
        "lot_id",
        "stage",
        "starts",
        "ends",
        "restarts",
        "first_start",
        "last_end",
        F.coalesce(F.col("pairs"), F.lit(0)).cast("long").alias("pairs"),
        "items_ended",
    )


def unmatched_stage_events(events: DataFrame) -> DataFrame:
    """Starts that no later end closes and ends that no earlier start opens, per lot and stage.

    A start has a partner exactly when it precedes the group's latest end; an end
    exactly when it follows the group's earliest start.  The per-group extremes
    are partial aggregates joined back to the events, a join that adaptive
    execution splits when one group is hot.
    """
    se = events.where(F.col("status").isin(0, 1))
    extremes = se.groupBy("lot_id", "stage").agg(
        F.min(F.when(F.col("status") == 0, F.col("event_ts"))).alias("_first_start"),
        F.max(F.when(F.col("status") == 1, F.col("event_ts"))).alias("_last_end"),
    )
    j = se.select("event_id", "lot_id", "stage", "status", "event_ts").join(extremes, ["lot_id", "stage"], "inner")
    start_alone = (F.col("status") == 0) & (F.col("_last_end").isNull() | (F.col("_last_end") <= F.col("event_ts")))
    end_alone = (F.col("status") == 1) & (
        F.col("_first_start").isNull() | (F.col("_first_start") >= F.col("event_ts"))
    )
    return j.where(start_alone | end_alone).select(
        "event_id",
        "lot_id",
        "stage",
        "status",
        "event_ts",
        F.when(F.col("status") == 0, F.lit("start_without_end")).otherwise(F.lit("end_without_start")).alias("kind"),
    )


def restart_rates(events: DataFrame) -> DataFrame:
    """Restarts against starts and ends per stage and day."""
    return (
        events.where(F.col("status").isin(0, 1, 2))
        .groupBy("stage", "event_date")
        .agg(
            F.count(F.when(F.col("status") == 0, 1)).alias("starts"),
            F.count(F.when(F.col("status") == 1, 1)).alias("ends"),
            F.count(F.when(F.col("status") == 2, 1)).alias("restarts"),
        )
        .withColumn(
            "restart_share",
            F.when(F.col("starts") > 0, F.col("restarts") / F.col("starts")),
        )
    )


def worker_hourly_throughput(events: DataFrame) -> DataFrame:
    """Items finished per worker, stage and hour, from end events."""
    return (
        ends(events)
        .groupBy("worker_id", "stage", "event_date", "event_hour")
        .agg(F.count(F.lit(1)).alias("ends"), F.sum(F.col("item_qty").cast("long")).alias("total_items"))
    )


def worker_daily_activity(events: DataFrame) -> DataFrame:
    """Per worker and day: events, distinct lots, first and last event time, items finished."""
    return events.groupBy("worker_id", "event_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("lot_id").alias("lots"),
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
        F.coalesce(F.sum(F.when(F.col("status") == 1, F.col("item_qty").cast("long"))), F.lit(0)).alias(
            "items_ended"
        ),
    )


def distinct_lots_per_stage_day(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct lots that finished each stage on each day (HyperLogLog++ sketch)."""
    return (
        ends(events)
        .groupBy("stage", "event_date")
        .agg(F.approx_count_distinct("lot_id", rsd).alias("approx_lots"))
    )
