"""Approximate reports stay within their stated tolerances of exact brute-force answers."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from floorflow.plans import analytics


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_cycle_percentiles_bracket_their_targets(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    months = defaultdict(list)
    for r in analytics.lot_cycles(spark, d).collect():
        months[(r.cycle_end.year, r.cycle_end.month)].append(r.cycle_minutes)
    got = {(r.finish_year, r.finish_month): r for r in analytics.cycle_time_percentiles_approx(spark, d).collect()}
    assert set(got) == set(months)
    for key, values in months.items():
        r = got[key]
        assert r.cycles == len(values)
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            assert v in values
            at_most = sum(x <= v for x in values) / len(values)
            below = sum(x < v for x in values) / len(values)
            # Some target within 0.01 of q lies between the two fractions.
            assert below <= q + 0.01 and at_most >= q - 0.01


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_distinct_lots_within_tolerance(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    ev = spark.read.parquet(f"{d}/shop_events.parquet").where("status = 1")
    counts = ev.groupBy("stage", "event_date").agg(F.countDistinct("lot_id").alias("n"))
    exact = {(r.stage, r.event_date): r.n for r in counts.collect()}
    got = {(r.stage, r.event_date): r.approx_lots for r in analytics.distinct_lots_per_stage_day_approx(spark, d).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= max(2, 0.05 * n)
