"""Lot cycles: how long each lot took from its first-stage start to its last-stage end.

A cycle starts at a start event (status 0) of the first stage position (0) and
ends at an end event (status 1) of the last position (2).  Stage names play no
part.  All aggregations here are single ``groupBy`` passes with map-side
partial aggregation, so a placeholder lot holding a large share of the rows is
combined on every executor before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorflow.functions import fold_key, minutes_between
from floorflow.schema import CALENDAR, CYCLE_COLUMNS


def is_cycle_start() -> Column:
    """A start event of the first stage position."""
    return (F.col("stage_position") == 0) & (F.col("status") == 0)


def is_cycle_end() -> Column:
    """An end event of the last stage position."""
    return (F.col("stage_position") == 2) & (F.col("status") == 1)


def _bound_aggs() -> list[Column]:
    return [
        F.min(F.when(is_cycle_start(), F.col("event_ts"))).alias("cycle_start"),
        F.max(F.when(is_cycle_end(), F.col("event_ts"))).alias("cycle_end"),
    ]


def cycle_bounds(events: DataFrame, lot_key: Column | None = None) -> DataFrame:
    """Earliest cycle start and latest cycle end per lot, open lots included (NULL bounds)."""
    key = (lot_key if lot_key is not None else F.col("lot_id")).alias("lot_id")
    return events.groupBy(key).agg(*_bound_aggs())


def cycle_aggregates(events: DataFrame, fold_lots: bool = False) -> DataFrame:
    """Per lot: cycle bounds and the four calendar label maxima, open lots included.

    All six are mergeable (min or max), see :func:`merge_aggregates`.
    """
    key = fold_key("lot_id") if fold_lots else F.col("lot_id")
    return events.groupBy(key.alias("lot_id")).agg(
        *_bound_aggs(),
        F.max("event_year").alias("event_year"),
        F.max("event_month").alias("event_month"),
        F.max("event_date").alias("event_date"),
        F.max("event_hour").alias("event_hour"),
    )


def merge_aggregates(parts: DataFrame) -> DataFrame:
    """One row per lot from the :func:`cycle_aggregates` of several parts of a log."""
    latest = [F.max(c).alias(c) for c in ("cycle_end", *CALENDAR)]
    return parts.groupBy("lot_id").agg(F.min("cycle_start").alias("cycle_start"), *latest)


def with_cycle_minutes(aggregates: DataFrame) -> DataFrame:
    """The lots of :func:`cycle_aggregates` with their cycle minutes, NULL where a bound is missing."""
    return aggregates.withColumn("cycle_minutes", minutes_between("cycle_start", "cycle_end")).select(*CYCLE_COLUMNS)


def complete_cycles(aggregates: DataFrame) -> DataFrame:
    """Lots of :func:`cycle_aggregates` that have both bounds, with their cycle minutes."""
    return with_cycle_minutes(aggregates.where(F.col("cycle_start").isNotNull() & F.col("cycle_end").isNotNull()))


def lot_cycles(events: DataFrame, fold_lots: bool = False) -> DataFrame:
    """Cycle time per finished lot.

    ``cycle_minutes`` counts minute boundaries crossed and is negative when the
    end precedes the start.  The four calendar labels are separate maxima over
    all of the lot's events, whatever their status or position, so they need not
    come from one event.  With ``fold_lots`` lot ids compare ignoring case and
    trailing spaces and the output carries the folded id.
    """
    return complete_cycles(cycle_aggregates(events, fold_lots))


def open_lots(events: DataFrame) -> DataFrame:
    """Lots lacking a cycle start, a cycle end or both, with their event count and last event time."""
    agg = events.groupBy("lot_id").agg(
        *_bound_aggs(),
        F.count(F.lit(1)).alias("events"),
        F.max("event_ts").alias("last_event_ts"),
    )
    return agg.where(F.col("cycle_start").isNull() | F.col("cycle_end").isNull()).select(
        "lot_id",
        F.col("cycle_start").isNotNull().alias("has_start"),
        F.col("cycle_end").isNotNull().alias("has_end"),
        "events",
        "last_event_ts",
    )


def with_finish_period(cycles: DataFrame) -> DataFrame:
    """Adds the true finish year, month, date and hour, read from ``cycle_end`` itself."""
    return cycles.withColumns(
        {
            "finish_year": F.year("cycle_end"),
            "finish_month": F.month("cycle_end"),
            "finish_date": F.to_date("cycle_end"),
            "finish_hour": F.hour("cycle_end"),
        }
    )


def cycle_label_mismatch(cycles: DataFrame) -> DataFrame:
    """Cycles whose stored calendar labels differ from the date and hour of their own end."""
    c = cycles.withColumns({"end_date": F.to_date("cycle_end"), "end_hour": F.hour("cycle_end")})
    differs = (
        (F.col("event_year") != F.year("cycle_end"))
        | (F.col("event_month") != F.month("cycle_end"))
        | (F.col("event_date") != F.col("end_date"))
        | (F.col("event_hour") != F.col("end_hour"))
    )
    return c.where(differs).select(
        "lot_id", "cycle_end", "event_year", "event_month", "event_date", "event_hour", "end_date", "end_hour"
    )


def cycles_by_finish_hour(cycles: DataFrame) -> DataFrame:
    """Finished cycles per true finish hour: count, total and mean cycle minutes."""
    return (
        with_finish_period(cycles)
        .groupBy("finish_date", "finish_hour")
        .agg(F.count(F.lit(1)).alias("cycles"), F.sum("cycle_minutes").alias("total_minutes"))
        .withColumn("avg_minutes", F.col("total_minutes") / F.col("cycles"))
    )


def cycle_time_stats_monthly(cycles: DataFrame) -> DataFrame:
    """Count, extremes, mean and negative cycles per month of cycle end."""
    return (
        with_finish_period(cycles)
        .groupBy("finish_year", "finish_month")
        .agg(
            F.count(F.lit(1)).alias("cycles"),
            F.min("cycle_minutes").alias("min_minutes"),
            F.max("cycle_minutes").alias("max_minutes"),
            F.avg("cycle_minutes").alias("mean_minutes"),
            F.count(F.when(F.col("cycle_minutes") < 0, 1)).alias("negative"),
        )
    )


def cycle_time_percentiles(cycles: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of cycle minutes per month of cycle end.

    ``percentile_approx`` keeps a mergeable sketch per group, so it aggregates
    partially on each executor; with the default accuracy the rank error is
    at most 1/10000 of the month's cycles.
    """
    pct = F.percentile_approx("cycle_minutes", [0.5, 0.9, 0.99], accuracy)
    return (
        with_finish_period(cycles)
        .groupBy("finish_year", "finish_month")
        .agg(F.count(F.lit(1)).alias("cycles"), pct.alias("p"))
        .select(
            "finish_year",
            "finish_month",
            "cycles",
            F.col("p")[0].cast("long").alias("p50"),
            F.col("p")[1].cast("long").alias("p90"),
            F.col("p")[2].cast("long").alias("p99"),
        )
    )


def recorded_cycle_drift(recorded: DataFrame, fresh: DataFrame) -> DataFrame:
    """Recorded cycles whose lot now recomputes to a different start, end or length."""
    r = recorded.select(
        "lot_id",
        F.col("cycle_start").alias("recorded_start"),
        F.col("cycle_end").alias("recorded_end"),
        F.col("cycle_minutes").alias("recorded_minutes"),
    )
    f = fresh.select(
        "lot_id",
        F.col("cycle_start").alias("fresh_start"),
        F.col("cycle_end").alias("fresh_end"),
        F.col("cycle_minutes").alias("fresh_minutes"),
    )
    j = r.join(f, "lot_id", "inner")
    changed = (
        (F.col("recorded_start") != F.col("fresh_start"))
        | (F.col("recorded_end") != F.col("fresh_end"))
        | (F.col("recorded_minutes") != F.col("fresh_minutes"))
    )
    return j.where(changed).select(
        "lot_id",
        "recorded_start",
        "recorded_end",
        "recorded_minutes",
        "fresh_start",
        "fresh_end",
        "fresh_minutes",
        minutes_between("recorded_start", "fresh_start").alias("start_shift_minutes"),
        minutes_between("recorded_end", "fresh_end").alias("end_shift_minutes"),
    )


def release_to_start_delay(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Minutes from each released lot's release to its first cycle start."""
    starts = events.where(is_cycle_start()).groupBy("lot_id").agg(F.min("event_ts").alias("first_start"))
    return (
        orders.where(F.col("release_ts").isNotNull())
        .select("lot_id", "release_ts")
        .join(starts, "lot_id", "inner")
        .select(
            "lot_id",
            "release_ts",
            "first_start",
            minutes_between("release_ts", "first_start").alias("delay_minutes"),
        )
    )
