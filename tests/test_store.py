"""Store jobs are safe to rerun: a second refresh or ingest changes nothing."""

import tempfile

from floorflow.plans import ingestion, maintenance
from floorflow.sources import store as st
from floorflow.sources.tables import read_table


def _tables(spark, store):
    return {n: sorted(st.read_summary(spark, store, n).collect()) for n in (st.CYCLES_DIR, st.THROUGHPUT_DIR, st.DURATION_DIR)}


def test_second_refresh_changes_nothing(spark, small_dir):
    store = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/store"
    st.init_store(
        spark,
        store,
        cycles=read_table(spark, small_dir, "recorded_cycles"),
        throughput=read_table(spark, small_dir, "legacy_throughput"),
        duration=read_table(spark, small_dir, "legacy_duration"),
    )
    log = read_table(spark, small_dir, "shop_events")
    first = {r.table_name: r.rows_affected for r in maintenance.refresh(spark, log, store).collect()}
    after_first = _tables(spark, store)
    second = {r.table_name: r.rows_affected for r in maintenance.refresh(spark, log, store).collect()}
    assert second["lot_cycles"] == 0
    assert second["stage_throughput"] == first["stage_throughput"] > 0
    assert second["stage_duration"] == first["stage_duration"] > 0
    assert _tables(spark, store) == after_first
    # Recorded cycles are kept as they were, and every log lot with a cycle now has a row.
    recorded = read_table(spark, small_dir, "recorded_cycles").count()
    assert len(after_first[st.CYCLES_DIR]) == recorded + first["lot_cycles"]


def test_reingest_appends_nothing(spark, small_dir):
    store = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/store"
    st.init_store(spark, store)
    base = read_table(spark, small_dir, "shop_events")
    msgs = read_table(spark, small_dir, "event_messages")
    first = ingestion.ingest_batch(spark, msgs, base, store, 0).count()
    again = ingestion.ingest_batch(spark, msgs, base, store, 1).count()
    replay = ingestion.ingest_batch(spark, msgs, base, store, 0).count()
    assert first > 0 and again == 0 and replay == first
    assert st.read_appended(spark, store).count() == first
