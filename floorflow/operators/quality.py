"""Data-quality findings over the event log and the route."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorflow.functions import fold_key, minutes_between


def stage_position_mismatch(events: DataFrame, route: DataFrame) -> DataFrame:
    """Events whose position code disagrees with the route position of their (exactly named) stage.

    The route is a fixed list of stages, so it is broadcast.
    """
    r = F.broadcast(route.select("stage", F.col("stage_position").alias("expected_position")))
    return (
        events.select("event_id", "lot_id", "stage", "stage_position")
        .join(r, "stage", "inner")
        .where(F.col("stage_position") != F.col("expected_position"))
        .select("event_id", "lot_id", "stage", "stage_position", "expected_position")
    )


def unknown_stage_events(events: DataFrame, route: DataFrame) -> DataFrame:
    """Events whose stage is no route stage name, with the route stage it matches after folding."""
    names = F.broadcast(route.select(F.col("stage").alias("_route_stage")).distinct())
    folded = F.broadcast(
        route.select(fold_key("stage").alias("_fold"), F.col("stage").alias("folded_match"))
    )
    unknown = events.select("event_id", "stage").join(
        names, F.col("stage") == F.col("_route_stage"), "left_anti"
    )
    return (
        unknown.withColumn("_fold", fold_key("stage"))
        .join(folded, "_fold", "left")
        .select("event_id", "stage", "folded_match")
    )


def stage_spelling_variants(events: DataFrame) -> DataFrame:
    """Each raw stage spelling with its folded key, its row count and the spellings sharing that key."""
    per_stage = events.groupBy("stage").agg(F.count(F.lit(1)).alias("events")).withColumn(
        "folded_stage", fold_key("stage")
    )
    per_key = per_stage.groupBy("folded_stage").agg(F.count(F.lit(1)).alias("spellings"))
    return per_stage.join(per_key, "folded_stage").select("stage", "folded_stage", "events", "spellings")


def duplicate_content_events(events: DataFrame) -> DataFrame:
    """Groups of events with equal lot, stage, status and time logged under several ids."""
    return (
        events.groupBy("lot_id", "stage", "status", "event_ts")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.sort_array(F.collect_list("event_id")).alias("event_ids"),
            F.sum(F.col("item_qty").cast("long")).alias("items"),
        )
        .where(F.col("copies") >= 2)
    )


def lot_qty_conflicts(events: DataFrame) -> DataFrame:
    """Lots whose events carry more than one item quantity."""
    return (
        events.groupBy("lot_id")
        .agg(
            F.countDistinct("item_qty").alias("distinct_qty"),
            F.min("item_qty").alias("min_qty"),
            F.max("item_qty").alias("max_qty"),
            F.count(F.lit(1)).alias("events"),
        )
        .where(F.col("distinct_qty") >= 2)
    )


def worker_name_variants(events: DataFrame) -> DataFrame:
    """Worker ids logged under more than one exact spelling of the name.

    Names are first reduced to distinct (worker, name) pairs, so the list that
    is collected per worker holds only its distinct spellings.
    """
    names = events.groupBy("worker_id", "worker_name").agg(F.count(F.lit(1)).alias("_n"))
    return (
        names.groupBy("worker_id")
        .agg(
            F.sort_array(F.collect_list("worker_name")).alias("names"),
            F.sum("_n").alias("events"),
        )
        .where(F.size("names") >= 2)
    )


def invalid_code_events(events: DataFrame) -> DataFrame:
    """Events with an undeclared status or position code, or a quantity of zero or below."""
    problems = F.filter(
        F.array(
            F.when(~F.col("status").isin(0, 1, 2), F.lit("status")),
            F.when(~F.col("stage_position").isin(0, 1, 2), F.lit("position")),
            F.when(F.col("item_qty") <= 0, F.lit("quantity")),
        ),
        lambda p: p.isNotNull(),
    )
    return (
        events.select("event_id", "status", "stage_position", "item_qty", problems.alias("problems"))
        .where(F.size("problems") > 0)
    )


def late_arrivals_daily(events: DataFrame) -> DataFrame:
    """Per arrival day: events received, how many belonged to an earlier day, worst lateness in minutes."""
    # Elapsed microseconds between two wall-clock values, independent of any zone.
    elapsed_us = (
        (F.unix_date(F.to_date("received_at")).cast("long") - F.unix_date(F.to_date("event_ts")).cast("long"))
        * F.lit(86_400_000_000)
        + _micros_of_day("received_at")
        - _micros_of_day("event_ts")
    )
    return (
        events.withColumn("received_date", F.to_date("received_at"))
        .groupBy("received_date")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count(F.when(F.col("event_date") < F.col("received_date"), 1)).alias("late_events"),
            F.max(elapsed_us).alias("_max_late_us"),
        )
        .select(
            "received_date",
            "events",
            "late_events",
            F.floor(F.col("_max_late_us") / F.lit(60_000_000)).cast("long").alias("max_late_minutes"),
        )
    )


def _micros_of_day(c: str):
    t = F.col(c)
    return (
        (F.hour(t) * 3600 + F.minute(t) * 60).cast("long") * F.lit(1_000_000)
        + (F.date_part(F.lit("SECOND"), t) * F.lit(1_000_000)).cast("long")
    )


def route_adjacent(events: DataFrame, route: DataFrame) -> DataFrame:
    """Per lot and route seq: first start and last end of the exactly named route stage.

    Route stages are broadcast (a fixed list); the per-lot aggregation is partial.
    """
    r = F.broadcast(route.select("seq", "stage"))
    return (
        events.where(F.col("status").isin(0, 1))
        .join(r, "stage", "inner")
        .groupBy("lot_id", "seq", "stage")
        .agg(
            F.min(F.when(F.col("status") == 0, F.col("event_ts"))).alias("first_start"),
            F.max(F.when(F.col("status") == 1, F.col("event_ts"))).alias("last_end"),
        )
    )


def _with_previous(per_step: DataFrame) -> DataFrame:
    prev = per_step.select(
        "lot_id",
        (F.col("seq") + 1).alias("seq"),
        F.col("stage").alias("prev_stage"),
        F.col("first_start").alias("prev_first_start"),
        F.col("last_end").alias("prev_last_end"),
    )
    return per_step.join(prev, ["lot_id", "seq"], "inner")


def route_order_violations(events: DataFrame, route: DataFrame) -> DataFrame:
    """Lots in which a route stage first started strictly before the preceding route stage did."""
    j = _with_previous(route_adjacent(events, route))
    return j.where(F.col("first_start") < F.col("prev_first_start")).select(
        "lot_id", "seq", "stage", "first_start", "prev_stage", "prev_first_start"
    )


def stage_handoff_gaps(events: DataFrame, route: DataFrame) -> DataFrame:
    """Minutes from the last end of one route stage to the first start of the next, per lot."""
    j = _with_previous(route_adjacent(events, route))
    return j.where(F.col("prev_last_end").isNotNull() & F.col("first_start").isNotNull()).select(
        "lot_id",
        "seq",
        "stage",
        "prev_last_end",
        "first_start",
        minutes_between("prev_last_end", "first_start").alias("gap_minutes"),
    )


def lot_route_progress(events: DataFrame, route: DataFrame) -> DataFrame:
    """How far each lot has come along the route.

    Per lot (exact id): the number of distinct route stages it has finished
    (an end event of that exact stage name), the furthest finished route
    position and its stage, the time of its last event of any kind, and whether
    its cycle is complete (a first-position start and a last-position end).
    Lots whose events name no route stage still appear, with no progress.
    """
    r = F.broadcast(route.select("seq", "stage"))
    finished = (
        events.where(F.col("status") == 1)
        .select("lot_id", "stage")
        .join(r, "stage", "inner")
        .groupBy("lot_id")
        .agg(
            F.countDistinct("seq").alias("stages_finished"),
            F.max(F.struct("seq", "stage")).alias("_last"),
        )
    )
    per_lot = events.groupBy("lot_id").agg(
        F.max("event_ts").alias("last_event_ts"),
        (
            F.max(((F.col("stage_position") == 0) & (F.col("status") == 0)).cast("int")) == 1
        ).alias("_has_start"),
        (F.max(((F.col("stage_position") == 2) & (F.col("status") == 1)).cast("int")) == 1).alias("_has_end"),
    )
    return per_lot.join(finished, "lot_id", "left").select(
        "lot_id",
        F.coalesce(F.col("stages_finished"), F.lit(0)).cast("long").alias("stages_finished"),
        F.col("_last.seq").alias("last_finished_seq"),
        F.col("_last.stage").alias("last_finished_stage"),
        "last_event_ts",
        (F.col("_has_start") & F.col("_has_end")).alias("cycle_complete"),
    )
