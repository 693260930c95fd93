"""Event-log analytics jobs over a folder of Parquet tables.

Each job takes a ``SparkSession`` and the folder that holds the tables and
returns a lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorflow.functions import fold_key
from floorflow.operators import cycles as cyc
from floorflow.operators import flow, maintain, ordering, quality, quantiles, reports, routing, stages, wip
from floorflow.schema import EVENT_COLUMNS
from floorflow.sources import store as st
from floorflow.sources.tables import cut_lineage, new_work_dir, read_table


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_events")


def _route(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "route_stages")


# Cycles ---------------------------------------------------------------------


def lot_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cycle time per finished lot, recomputed from the whole log."""
    return cyc.lot_cycles(_events(spark, data_dir))


def cycle_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest cycle start and latest cycle end of every lot."""
    return cyc.cycle_bounds(_events(spark, data_dir))


def open_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lots without a complete cycle yet."""
    return cyc.open_lots(_events(spark, data_dir))


def folded_key_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lot cycles with lot ids compared ignoring case and trailing spaces."""
    return cyc.lot_cycles(_events(spark, data_dir), fold_lots=True)


def cycle_label_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finished lots whose calendar labels differ from their own cycle end."""
    return cyc.cycle_label_mismatch(cyc.lot_cycles(_events(spark, data_dir)))


def cycles_by_finish_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finished cycles per true finish hour."""
    return cyc.cycles_by_finish_hour(cyc.lot_cycles(_events(spark, data_dir)))


def cycle_time_stats_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cycle time statistics per month of cycle end."""
    return cyc.cycle_time_stats_monthly(cyc.lot_cycles(_events(spark, data_dir)))


def cycle_time_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate cycle-time percentiles per month of cycle end."""
    return cyc.cycle_time_percentiles(cyc.lot_cycles(_events(spark, data_dir)))


def top_slowest_lots_per_month(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten longest cycles of each month of cycle end; ties by lot id."""
    c = cyc.with_finish_period(cyc.lot_cycles(_events(spark, data_dir)))
    top = ordering.top_k_per_group(
        c,
        ["finish_year", "finish_month"],
        [F.col("cycle_minutes").desc(), F.col("lot_id").asc()],
        k,
        spread="lot_id",
    )
    return top.select(
        "finish_year",
        "finish_month",
        F.col("rank").cast("int").alias("rank"),
        "lot_id",
        "cycle_minutes",
        "cycle_start",
        "cycle_end",
    )


def recorded_cycle_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded cycles that a fresh recompute from the log no longer agrees with."""
    return cyc.recorded_cycle_drift(
        read_table(spark, data_dir, "recorded_cycles"), cyc.lot_cycles(_events(spark, data_dir))
    )


def release_to_start_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes from each lot's release to its first cycle start."""
    return cyc.release_to_start_delay(read_table(spark, data_dir, "lot_orders"), _events(spark, data_dir))


# Stages ---------------------------------------------------------------------


def stage_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items finished per stage and hour."""
    return stages.stage_throughput(_events(spark, data_dir))


def stage_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every start paired with every strictly later end of the same lot and stage."""
    return stages.stage_pairs(_events(spark, data_dir))


def stage_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average stage time per stage and hour of the start."""
    return stages.stage_duration(_events(spark, data_dir))


def folded_key_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly throughput with stage names folded."""
    return stages.stage_throughput(stages.fold_stage_keys(_events(spark, data_dir), lots=False))


def folded_key_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly durations with lot ids and stage names folded before pairing."""
    return stages.stage_duration(stages.fold_stage_keys(_events(spark, data_dir)))


def lot_stage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lot and stage: counts, first start, last end, pairs and items ended."""
    return stages.lot_stage_summary(_events(spark, data_dir))


def unmatched_stage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Starts never closed and ends never opened within their lot and stage."""
    return stages.unmatched_stage_events(_events(spark, data_dir))


def restart_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restarts against starts and ends per stage and day."""
    return stages.restart_rates(_events(spark, data_dir))


def worker_hourly_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items finished per worker, stage and hour."""
    return stages.worker_hourly_throughput(_events(spark, data_dir))


def worker_stage_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average stage time per worker of the start, stage and day."""
    return stages.worker_stage_duration(_events(spark, data_dir))


def worker_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per worker and day: events, lots, first and last event, items finished."""
    return stages.worker_daily_activity(_events(spark, data_dir))


def distinct_lots_per_stage_day_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct lots finishing each stage per day."""
    return stages.distinct_lots_per_stage_day(_events(spark, data_dir))


def wip_by_stage_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open (lot, stage) pairs per stage at the end of every hour."""
    return wip.wip_by_stage_hour(_events(spark, data_dir))


def plan_vs_actual_stage_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned minutes of each lot step against its actual mean pair minutes."""
    return routing.plan_vs_actual(
        read_table(spark, data_dir, "lot_step_plans"), _route(spark, data_dir), _events(spark, data_dir)
    )


# Summaries and reports --------------------------------------------------------


def upsert_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a recompute from the log into the stored hourly throughput; the table afterwards."""
    store = new_work_dir(spark, "throughput")
    st.init_store(spark, store, throughput=read_table(spark, data_dir, "legacy_throughput"))
    stored = st.read_summary(spark, store, st.THROUGHPUT_DIR)
    merged = maintain.upsert_throughput(stored, stages.stage_throughput(_events(spark, data_dir)))
    st.overwrite_dates(cut_lineage(merged), store, st.THROUGHPUT_DIR)
    return st.read_summary(spark, store, st.THROUGHPUT_DIR)


def upsert_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a recompute from the log into the stored hourly durations; the table afterwards."""
    store = new_work_dir(spark, "duration")
    st.init_store(spark, store, duration=read_table(spark, data_dir, "legacy_duration"))
    stored = st.read_summary(spark, store, st.DURATION_DIR)
    merged = maintain.upsert_duration(stored, stages.stage_duration(_events(spark, data_dir)))
    st.overwrite_dates(cut_lineage(merged), store, st.DURATION_DIR)
    return st.read_summary(spark, store, st.DURATION_DIR)


def append_new_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the cycles of unrecorded lots to the stored cycles; the table afterwards."""
    store = new_work_dir(spark, "cycles")
    st.init_store(spark, store, cycles=read_table(spark, data_dir, "recorded_cycles"))
    recorded = st.read_summary(spark, store, st.CYCLES_DIR)
    st.append_cycles(cut_lineage(maintain.new_cycles(recorded, cyc.lot_cycles(_events(spark, data_dir)))), store)
    return st.read_summary(spark, store, st.CYCLES_DIR)


def monthly_stage_average(
    spark: SparkSession, data_dir: str, stage: str = "CHECKOUT", year: int = 2025, month: int = 4
) -> DataFrame:
    """One stage's monthly average time, from the refreshed hourly duration table."""
    return reports.monthly_stage_average(upsert_duration(spark, data_dir), stage, year, month)


def monthly_stage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly average stage time for every stage and month in the refreshed duration table."""
    return reports.monthly_stage_report(upsert_duration(spark, data_dir))


def daily_stage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily items finished per stage, from the refreshed hourly throughput table."""
    return reports.daily_stage_report(upsert_throughput(spark, data_dir))


def touched_scope(spark: SparkSession, data_dir: str, batch_from: str = "2025-05-11 00:00:00") -> DataFrame:
    """Dates to recompute for a batch of events received at or after ``batch_from``."""
    ev = _events(spark, data_dir)
    cut = F.lit(batch_from).cast("timestamp_ntz")
    return maintain.touched_scope(ev.where(F.col("received_at") >= cut), ev.where(F.col("received_at") < cut))


# Listings and data quality ----------------------------------------------------


def event_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole log ordered by lot, time, stage and id, with each row's position."""
    ev = _events(spark, data_dir)
    out = ordering.numbered(ev, ["lot_id", "event_ts", "stage", "event_id"])
    return out.select("row_no", *EVENT_COLUMNS)


def lot_event_trace(spark: SparkSession, data_dir: str, lot: str = "10000000") -> DataFrame:
    """One lot's history, spelling variants of its id included, in time order."""
    ev = _events(spark, data_dir).where(fold_key("lot_id") == fold_key(F.lit(lot)))
    route = F.broadcast(_route(spark, data_dir).select("stage", F.col("seq").alias("route_seq")))
    traced = ev.join(route, "stage", "left")
    out = ordering.numbered(traced, ["event_ts", "stage", "event_id"])
    return out.select("row_no", "route_seq", *EVENT_COLUMNS)


def stage_position_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events whose position code disagrees with their stage's route position."""
    return quality.stage_position_mismatch(_events(spark, data_dir), _route(spark, data_dir))


def unknown_stage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events whose stage is not a route stage name."""
    return quality.unknown_stage_events(_events(spark, data_dir), _route(spark, data_dir))


def stage_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw stage spellings per folded stage key."""
    return quality.stage_spelling_variants(_events(spark, data_dir))


def route_order_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lots where a route stage started before the preceding one."""
    return quality.route_order_violations(_events(spark, data_dir), _route(spark, data_dir))


def stage_handoff_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Waiting minutes between consecutive route stages per lot."""
    return quality.stage_handoff_gaps(_events(spark, data_dir), _route(spark, data_dir))


def duplicate_content_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events logged several times under different ids."""
    return quality.duplicate_content_events(_events(spark, data_dir))


def lot_qty_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lots carrying more than one item quantity."""
    return quality.lot_qty_conflicts(_events(spark, data_dir))


def worker_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Worker ids logged under several name spellings."""
    return quality.worker_name_variants(_events(spark, data_dir))


def invalid_code_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events with undeclared codes or non-positive quantities."""
    return quality.invalid_code_events(_events(spark, data_dir))


def late_arrivals_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival day: received, late and worst lateness."""
    return quality.late_arrivals_daily(_events(spark, data_dir))



def stage_duration_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th percentile of pair minutes per stage and start month (exact values)."""
    return quantiles.pair_minute_quantiles(_events(spark, data_dir))


def lot_route_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lot: route stages finished, furthest finished stage, last event, cycle complete."""
    return quality.lot_route_progress(_events(spark, data_dir), _route(spark, data_dir))


# Flow through the floor --------------------------------------------------------


def stage_throughput_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items finished per channel, stage and hour."""
    return stages.stage_throughput_by_channel(_events(spark, data_dir))


def reconcile_hourly_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hour whose stored throughput or duration differs from what the log gives."""
    events, found = _events(spark, data_dir), []
    for summary, fresh, value in (("throughput", stages.stage_throughput(events), "total_items"), ("duration", stages.stage_duration(events), "avg_minutes")):
        stored = read_table(spark, data_dir, f"legacy_{summary}")
        found.append(maintain.differing_hours(stored, fresh, value).select(F.lit(summary).alias("summary"), "*"))
    return found[0].union(found[1])


def lot_flow_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each finished lot's cycle split into time being worked on and time waiting."""
    return flow.lot_flow_efficiency(_events(spark, data_dir))


def route_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The routes that finished lots took, with their number and mean cycle time."""
    return flow.route_variants(_events(spark, data_dir), _route(spark, data_dir))
