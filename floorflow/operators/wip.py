"""Work in progress: open (lot, stage) pairs per stage at the end of every hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from floorflow.functions import hour_start


def wip_by_stage_hour(events: DataFrame) -> DataFrame:
    """Number of open (lot_id, stage) per stage at the end of each hour, zero counts included.

    A (lot, stage) is open at an instant when its latest start so far is strictly
    later than all of its ends so far.  Within an hour that has any start or end
    of the pair, that state is decided by the hour's own latest start and end;
    otherwise it carries over.  So events are first reduced to one row per
    (lot, stage, hour), the changes of state become +1/-1 per (stage, hour), and
    a running sum over each stage's hours gives the count.  The hour range is two
    scalars; the output grid is stages times hours.
    """
    se = events.where(F.col("status").isin(0, 1)).withColumn("hour_start", hour_start("event_ts"))
    per_hour = se.groupBy("lot_id", "stage", "hour_start").agg(
        F.max(F.when(F.col("status") == 0, F.col("event_ts"))).alias("_last_start"),
        F.max(F.when(F.col("status") == 1, F.col("event_ts"))).alias("_last_end"),
    )
    state = (
        F.col("_last_start").isNotNull()
        & (F.col("_last_end").isNull() | (F.col("_last_start") > F.col("_last_end")))
    ).cast("int")
    w = Window.partitionBy("lot_id", "stage").orderBy("hour_start")
    changes = (
        per_hour.withColumn("_state", state)
        .withColumn("_delta", F.col("_state") - F.coalesce(F.lag("_state").over(w), F.lit(0)))
        .where(F.col("_delta") != 0)
        .groupBy("stage", "hour_start")
        .agg(F.sum("_delta").alias("_delta"))
    )
    # Two scalars, carried as text so no time zone touches them on the way.
    bounds = events.agg(
        F.min("event_ts").cast("string").alias("lo"), F.max("event_ts").cast("string").alias("hi")
    ).first()
    if bounds is None or bounds["lo"] is None:
        return events.sparkSession.createDataFrame([], "stage string, hour_start timestamp_ntz, open_lots bigint")
    lo = F.lit(bounds["lo"]).cast("timestamp_ntz")
    hi = F.lit(bounds["hi"]).cast("timestamp_ntz")
    grid = events.select("stage").distinct().select(
        "stage", F.explode(F.sequence(hour_start(lo), hour_start(hi), F.expr("INTERVAL 1 HOUR"))).alias("hour_start")
    )
    running = Window.partitionBy("stage").orderBy("hour_start").rowsBetween(Window.unboundedPreceding, 0)
    return (
        grid.join(changes, ["stage", "hour_start"], "left")
        .withColumn("open_lots", F.sum(F.coalesce(F.col("_delta"), F.lit(0))).over(running).cast("long"))
        .select("stage", "hour_start", "open_lots")
    )
