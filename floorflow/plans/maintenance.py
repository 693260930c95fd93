"""Refreshing the stored summaries from the event log, as the consumer's periodic job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from floorflow.operators import cycles as cyc
from floorflow.operators import maintain, stages
from floorflow.sources import store as st
from floorflow.sources.tables import cut_lineage, new_work_dir, read_table


def seeded_store(spark: SparkSession, data_dir: str) -> str:
    """A fresh store seeded with the given recorded cycles and stored summaries."""
    store = new_work_dir(spark, "store")
    st.init_store(
        spark,
        store,
        cycles=read_table(spark, data_dir, "recorded_cycles"),
        throughput=read_table(spark, data_dir, "legacy_throughput"),
        duration=read_table(spark, data_dir, "legacy_duration"),
    )
    return store


def refresh(spark: SparkSession, log: DataFrame, store: str) -> DataFrame:
    """Brings the store's summaries up to date from ``log``: cycles, then throughput, then duration.

    Cycles of unrecorded lots are appended; every bucket recomputed from the log
    replaces its stored row and other stored rows stay.  Returns one row per
    table with the rows written: cycles inserted, buckets matched or inserted.
    A second refresh over the same log inserts no cycle and rewrites the same
    buckets with the same values.
    """
    counts = []
    recorded = st.read_summary(spark, store, st.CYCLES_DIR)
    new = cut_lineage(maintain.new_cycles(recorded, cyc.lot_cycles(log)))
    counts.append(("lot_cycles", new.count()))
    st.append_cycles(new, store)

    thr = cut_lineage(stages.stage_throughput(log))
    merged = cut_lineage(maintain.upsert_throughput(st.read_summary(spark, store, st.THROUGHPUT_DIR), thr))
    st.overwrite_dates(merged, store, st.THROUGHPUT_DIR)
    counts.append(("stage_throughput", thr.count()))

    dur = cut_lineage(stages.stage_duration(log))
    merged = cut_lineage(maintain.upsert_duration(st.read_summary(spark, store, st.DURATION_DIR), dur))
    st.overwrite_dates(merged, store, st.DURATION_DIR)
    counts.append(("stage_duration", dur.count()))
    return spark.createDataFrame(counts, "table_name string, rows_affected bigint")


def refresh_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a store seeded with the given summaries from the given log."""
    store = seeded_store(spark, data_dir)
    return refresh(spark, read_table(spark, data_dir, "shop_events"), store)


def refreshed_tables(spark: SparkSession, store: str) -> dict[str, DataFrame]:
    """The three stored summaries of a store."""
    return {n: st.read_summary(spark, store, n) for n in (st.CYCLES_DIR, st.THROUGHPUT_DIR, st.DURATION_DIR)}


