"""Linking the members of large buckets (made-up numbers that stand for texts)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorflow.llm import components


def test_large_bucket_makes_few_links(spark, monkeypatch):
    # Each number is like about a third of the others, so few pivots leave many apart.
    n = 600
    items = spark.range(n).select(F.col("id").alias("node"), F.pmod(F.xxhash64("id"), F.lit(1000)).alias("place"))
    members = items.select(F.lit(1).alias("bucket"), "node")
    near = lambda one, other: F.abs(F.col(f"{one}.place") - F.col(f"{other}.place")) < 180
    made, checkpoint = [], type(items).checkpoint

    def counted(self: DataFrame, *args: object, **named: object) -> DataFrame:
        kept = checkpoint(self, *args, **named)
        if kept.columns == ["a", "b"]:
            made.append(kept.count())
        return kept

    monkeypatch.setattr(type(items), "checkpoint", counted)
    groups = components.linked_in_buckets(members, items, near, lambda one, other: F.col(f"{one}.bucket")).collect()
    assert len(groups) == n and {g.component for g in groups} == {0}
    assert sum(made) < 10 * n
