"""Shuffles over the log get more tasks as it grows, and the same results (made-up events)."""

import pytest

from pyspark.sql import functions as F

from floorflow.operators import ingest, spread, stages
from golden import BATCH_1, BATCH_2, events


@pytest.mark.parametrize("job", [stages.pair_totals, stages.lot_stage_summary])
def test_tasks_follow_the_rows(spark, monkeypatch, job):
    log = events(spark, BATCH_1 + BATCH_2[1:])
    expected = sorted(map(repr, job(log).collect()))
    monkeypatch.setattr(spread, "ROWS_PER_TASK", 1)
    assert job(log).rdd.getNumPartitions() == log.count() > 8
    assert sorted(map(repr, job(log).collect())) == expected


@pytest.mark.parametrize("broadcast_ids", [2_000_000, 0])
def test_new_messages_are_spread_by_id_and_offset(spark, monkeypatch, broadcast_ids):
    log = events(spark, BATCH_1[:5])
    # Every message comes twice, and one id ten times more.
    sent = events(spark, BATCH_1 * 2 + BATCH_1[-1:] * 10).withColumn("msg_offset", F.monotonically_increasing_id())
    expected = sorted(events(spark, BATCH_1[5:]).collect())
    monkeypatch.setattr(ingest, "BROADCAST_ID_LIMIT", broadcast_ids)
    assert sorted(ingest.new_events(sent, log).collect()) == expected
    monkeypatch.setattr(spread, "ROWS_PER_TASK", 1)
    new = ingest.new_events(sent, log)
    assert new.rdd.getNumPartitions() == sent.count() == 50
    assert sorted(new.collect()) == expected
