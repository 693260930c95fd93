"""Golden rows: the semantics of cycles, throughput, durations and monthly averages."""

import datetime as dt

from pyspark.sql import functions as F

from floorflow.operators import cycles, maintain, reports, stages
from golden import BATCH_1, BATCH_2, events


def _by(df, *keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


def test_lot_cycles_boundaries_labels_and_negative(spark):
    out = _by(cycles.lot_cycles(events(spark, BATCH_1)), "lot_id")
    assert set(out) == {("L1",), ("L2",), ("L4",)}
    l1, l2, l4 = out[("L1",)], out[("L2",)], out[("L4",)]
    assert l1.cycle_minutes == 105 and l1.event_hour == 9
    # Labels are separate maxima: new year and date, but month 12 and hour 23.
    assert (l2.cycle_minutes, l2.event_year, l2.event_month, l2.event_date, l2.event_hour) == (
        90,
        2025,
        12,
        dt.date(2025, 1, 1),
        23,
    )
    assert l4.cycle_minutes == -30


def test_hourly_throughput_and_duration(spark):
    ev = events(spark, BATCH_1)
    thr = {(r.stage, r.event_date.isoformat(), r.event_hour): r.total_items for r in stages.stage_throughput(ev).collect()}
    dur = {(r.stage, r.event_date.isoformat(), r.event_hour): r.avg_minutes for r in stages.stage_duration(ev).collect()}
    assert thr == {
        ("CHECKOUT", "2025-04-01", 8): 10,
        ("CHECKOUT", "2025-04-01", 9): 10,
        ("CHECKOUT", "2025-04-03", 15): 8,
        ("FATURAMENTO", "2025-01-01", 1): 20,
        ("FATURAMENTO", "2025-04-01", 9): 10,
        ("FATURAMENTO", "2025-04-02", 10): 7,
        ("PICKING", "2025-01-01", 0): 20,
        ("PICKING", "2025-04-01", 8): 10,
        ("PICKING", "2025-04-02", 10): 7,
    }
    assert dur == {
        ("CHECKOUT", "2025-04-01", 8): 30,  # pairs of 20, 56, 26 and 21 average 30.75
        ("CHECKOUT", "2025-04-03", 14): 101,
        ("FATURAMENTO", "2025-01-01", 0): 45,
        ("FATURAMENTO", "2025-04-01", 9): 40,
        ("PICKING", "2024-12-31", 23): 40,
        ("PICKING", "2025-04-01", 8): 30,
    }


def test_pair_totals_equal_listed_pairs(spark):
    ev = events(spark, BATCH_1 + BATCH_2[1:])
    listed = stages.stage_pairs(ev).groupBy("lot_id", "stage").agg(F.count("*").alias("n"), F.sum("minutes").alias("m"))
    totals = stages.lot_stage_pairs(ev).where("pairs > 0")
    assert sorted((r.lot_id, r.stage, r.n, r.m) for r in listed.collect()) == sorted(
        (r.lot_id, r.stage, r.pairs, r.pair_minutes) for r in totals.collect()
    )


def test_monthly_average_is_unweighted_and_always_one_row(spark):
    dur = stages.stage_duration(events(spark, BATCH_1))
    april = reports.monthly_stage_average(dur, "CHECKOUT", 2025, 4).collect()
    may = reports.monthly_stage_average(dur, "CHECKOUT", 2025, 5).collect()
    assert [(r.stage, r.avg_minutes) for r in april] == [("CHECKOUT", 65)]
    assert [(r.stage, r.avg_minutes) for r in may] == [("CHECKOUT", None)]


def test_second_batch_freezes_cycles_and_upserts_buckets(spark):
    ev1 = events(spark, BATCH_1)
    recorded = cycles.lot_cycles(ev1)
    # The repeated id e02 is not a new event: only the three new ids join the log.
    ev2 = events(spark, [r for r in BATCH_2 if r[0] != "e02"])
    log = ev1.unionByName(ev2)
    stored = _by(maintain.append_new_cycles(recorded, cycles.lot_cycles(log)), "lot_id")
    assert stored[("L1",)].cycle_minutes == 105  # frozen; a fresh recompute gives 180
    assert (stored[("L3",)].cycle_minutes, stored[("L3",)].event_hour) == (170, 9)
    thr = maintain.upsert_throughput(stages.stage_throughput(ev1), stages.stage_throughput(log))
    t = {(r.stage, r.event_date.isoformat(), r.event_hour): r.total_items for r in thr.collect()}
    assert t[("FATURAMENTO", "2025-04-01", 9)] == 15 and t[("FATURAMENTO", "2025-04-01", 11)] == 10
    dur = maintain.upsert_duration(stages.stage_duration(ev1), stages.stage_duration(log))
    d = {(r.stage, r.event_date.isoformat(), r.event_hour): r.avg_minutes for r in dur.collect()}
    assert d[("FATURAMENTO", "2025-04-01", 9)] == 77


def test_results_do_not_depend_on_session_zone(spark):
    ev = events(spark, BATCH_1)
    before = sorted(stages.stage_duration(ev).collect())
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        after = sorted(stages.stage_duration(events(spark, BATCH_1)).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert before == after


def test_salted_pairs_equal_plain_pairs(spark):
    ev = events(spark, BATCH_1 + BATCH_2[1:])
    plain = sorted(stages.stage_pairs(ev, hot_rows=10**9).collect())
    salted = sorted(stages.stage_pairs(ev, hot_rows=2).collect())
    assert plain == salted and len(plain) > 0


def test_a_hot_key_is_copied_by_the_root_of_its_rows(spark):
    rows = [(f"e{k}", "L1", "PICKING", k % 2, 0, 1, f"2025-04-01 08:00:{k % 60:02d}") for k in range(128)]
    ev = events(spark, rows)
    hot = stages.hot_keys(ev, hot_rows=2)
    dealt = stages.in_sub_groups(stages.starts(ev), hot, "event_id", "own", "other")
    # 64 sub-groups: each start is in eight of them, and the starts fill eight parts.
    assert dealt.count() == 64 * 8
    assert dealt.select("own").distinct().count() == dealt.select("other").distinct().count() == 8
    assert sorted(stages.stage_pairs(ev, hot_rows=2).collect()) == sorted(stages.stage_pairs(ev, hot_rows=10**9).collect())
