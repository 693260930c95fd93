"""Recomputing only the touched dates reproduces a full recompute."""

import pytest
from pyspark.sql import functions as F

from floorflow.operators import maintain, stages
from floorflow.sources.tables import read_table


@pytest.mark.parametrize("cut", ["2025-04-15 00:00:00", "2025-05-11 00:00:00", "2025-05-25 12:00:00"])
def test_touched_dates_are_enough(spark, small_dir, cut):
    ev = read_table(spark, small_dir, "shop_events")
    at = F.lit(cut).cast("timestamp_ntz")
    prior, batch = ev.where(F.col("received_at") < at), ev.where(F.col("received_at") >= at)
    scope = maintain.touched_scope(batch, prior)
    for name, summarise in [("throughput", stages.stage_throughput), ("duration", stages.stage_duration)]:
        dates = scope.where(F.col("summary") == name).select("event_date")
        full = summarise(ev)
        kept = summarise(prior).join(dates, "event_date", "left_anti").select(*full.columns)
        redone = full.join(dates, "event_date", "left_semi").select(*full.columns)
        assert sorted(kept.unionByName(redone).collect()) == sorted(full.collect()), name
