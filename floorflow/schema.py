"""Fixed schemas of the event log, the stored summaries and the planning tables.

The schemas are declared once, never inferred, so that batch and streaming
readers agree and a scan reads only what a query projects.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BUCKET = ["stage", "event_year", "event_month", "event_date", "event_hour"]
"""Key of the hourly summaries: a stage and the calendar hour of an event."""

CALENDAR = ["event_year", "event_month", "event_date", "event_hour"]


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


EVENT_LOG = _schema(
    ("event_id", StringType()),
    ("origin", IntegerType()),
    ("process", StringType()),
    ("channel", StringType()),
    ("stage", StringType()),
    ("lot_id", StringType()),
    ("status", IntegerType()),
    ("worker_id", StringType()),
    ("worker_name", StringType()),
    ("item_qty", IntegerType()),
    ("stage_position", IntegerType()),
    ("event_ts", TimestampNTZType()),
    ("event_date", DateType()),
    ("event_hour", IntegerType()),
    ("event_month", IntegerType()),
    ("event_year", IntegerType()),
    ("received_at", TimestampNTZType()),
)
EVENT_COLUMNS = [f.name for f in EVENT_LOG.fields]

MESSAGES = _schema(
    ("msg_offset", LongType()),
    ("received_at", TimestampNTZType()),
    ("body", BinaryType()),
)

LOT_CYCLES = _schema(
    ("lot_id", StringType()),
    ("cycle_start", TimestampNTZType()),
    ("cycle_end", TimestampNTZType()),
    ("cycle_minutes", LongType()),
    ("event_year", IntegerType()),
    ("event_month", IntegerType()),
    ("event_date", DateType()),
    ("event_hour", IntegerType()),
)
CYCLE_COLUMNS = [f.name for f in LOT_CYCLES.fields]

STAGE_THROUGHPUT = _schema(
    ("stage", StringType()),
    ("event_year", IntegerType()),
    ("event_month", IntegerType()),
    ("event_date", DateType()),
    ("event_hour", IntegerType()),
    ("total_items", LongType()),
)

STAGE_DURATION = _schema(
    ("stage", StringType()),
    ("event_year", IntegerType()),
    ("event_month", IntegerType()),
    ("event_date", DateType()),
    ("event_hour", IntegerType()),
    ("avg_minutes", LongType()),
)

LOT_ORDERS = _schema(
    ("lot_id", StringType()),
    ("release_ts", TimestampNTZType()),
    ("item_qty", IntegerType()),
    ("origin", IntegerType()),
    ("process", StringType()),
    ("channel", StringType()),
    ("note", StringType()),
)

LOT_STEP_PLANS = _schema(
    ("lot_id", StringType()),
    ("seq", IntegerType()),
    ("planned_minutes", IntegerType()),
    ("gap_minutes", IntegerType()),
    ("worker_id", StringType()),
    ("worker_name", StringType()),
)

ROUTE_STAGES = _schema(
    ("seq", IntegerType()),
    ("stage", StringType()),
    ("stage_position", IntegerType()),
)

TABLE_SCHEMAS: dict[str, StructType] = {
    "shop_events": EVENT_LOG,
    "event_messages": MESSAGES,
    "recorded_cycles": LOT_CYCLES,
    "legacy_throughput": _schema(*[(f.name, f.dataType) for f in STAGE_THROUGHPUT.fields[:-1]], ("total_items", IntegerType())),
    "legacy_duration": _schema(*[(f.name, f.dataType) for f in STAGE_DURATION.fields[:-1]], ("avg_minutes", IntegerType())),
    "lot_orders": LOT_ORDERS,
    "lot_step_plans": LOT_STEP_PLANS,
    "route_stages": ROUTE_STAGES,
}
"""Schemas of the input tables (stored integer summaries are 32-bit there)."""
