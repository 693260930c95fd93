"""Reports read from the stored hourly summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorflow.functions import int_avg


def monthly_stage_average(duration: DataFrame, stage: str, year: int, month: int) -> DataFrame:
    """One stage's average time in a month: the truncated mean of its hourly averages.

    Every hour weighs the same whatever its number of pairs.  Always exactly one
    row; ``avg_minutes`` is NULL when no hour matches.  The ungrouped aggregate
    is partial on every executor, so only one small row per task is shuffled.
    """
    rows = duration.where(
        (F.col("stage") == F.lit(stage)) & (F.col("event_year") == year) & (F.col("event_month") == month)
    )
    return rows.agg(int_avg(F.col("avg_minutes")).alias("avg_minutes")).select(
        F.lit(stage).alias("stage"), "avg_minutes"
    )


def monthly_stage_report(duration: DataFrame) -> DataFrame:
    """Hours and truncated mean of hourly averages per stage and month present."""
    return duration.groupBy("stage", "event_year", "event_month").agg(
        F.count(F.lit(1)).alias("hours"), int_avg(F.col("avg_minutes")).alias("avg_minutes")
    )


def daily_stage_report(throughput: DataFrame) -> DataFrame:
    """Hours with output and items finished per stage and day."""
    return throughput.groupBy("stage", "event_date").agg(
        F.count(F.lit(1)).alias("hours"), F.sum(F.col("total_items").cast("long")).alias("total_items")
    )
