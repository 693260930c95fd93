"""Small hand-made event logs with known summaries (invented rows, made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorflow.functions import calendar_columns
from floorflow.schema import EVENT_COLUMNS

# event_id, lot_id, stage, status, stage_position, item_qty, event_ts
BATCH_1 = [
    ("e01", "L1", "PICKING", 0, 0, 10, "2025-04-01 08:00:50"),
    ("e02", "L1", "PICKING", 1, 0, 10, "2025-04-01 08:30:10"),
    ("e03", "L1", "CHECKOUT", 0, 1, 10, "2025-04-01 08:40:00"),
    ("e04", "L1", "CHECKOUT", 1, 1, 10, "2025-04-01 09:01:00"),
    ("e05", "L1", "FATURAMENTO", 0, 2, 10, "2025-04-01 09:05:00"),
    ("e06", "L1", "FATURAMENTO", 1, 2, 10, "2025-04-01 09:45:00"),
    ("e07", "L2", "PICKING", 0, 0, 20, "2024-12-31 23:30:00"),
    ("e08", "L2", "PICKING", 1, 0, 20, "2025-01-01 00:10:00"),
    ("e09", "L2", "FATURAMENTO", 0, 2, 20, "2025-01-01 00:15:00"),
    ("e10", "L2", "FATURAMENTO", 1, 2, 20, "2025-01-01 01:00:00"),
    ("e11", "L3", "CHECKOUT", 0, 1, 5, "2025-04-01 08:00:00"),
    ("e12", "L3", "CHECKOUT", 1, 1, 5, "2025-04-01 08:20:00"),
    ("e13", "L3", "CHECKOUT", 2, 1, 5, "2025-04-01 08:25:00"),
    ("e14", "L3", "CHECKOUT", 0, 1, 5, "2025-04-01 08:30:00"),
    ("e15", "L3", "CHECKOUT", 1, 1, 5, "2025-04-01 08:56:00"),
    ("e16", "L4", "FATURAMENTO", 1, 2, 7, "2025-04-02 10:00:00"),
    ("e17", "L4", "PICKING", 0, 0, 7, "2025-04-02 10:30:00"),
    ("e18", "L4", "PICKING", 1, 0, 7, "2025-04-02 10:30:00"),
    ("e19", "L5", "CHECKOUT", 0, 1, 8, "2025-04-03 14:00:00"),
    ("e20", "L5", "CHECKOUT", 1, 1, 8, "2025-04-03 15:41:00"),
]
BATCH_2 = [
    ("e02", "L1", "PICKING", 1, 0, 999, "2025-04-01 08:30:10"),
    ("e21", "L1", "FATURAMENTO", 1, 2, 10, "2025-04-01 11:00:00"),
    ("e22", "L3", "PICKING", 0, 0, 5, "2025-04-01 07:00:00"),
    ("e23", "L3", "FATURAMENTO", 1, 2, 5, "2025-04-01 09:50:00"),
]


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def events(spark: SparkSession, rows, received: str = "2025-04-05 00:00:00") -> DataFrame:
    """Log rows in the event-log schema; constant columns take fixed made-up values."""
    df = spark.createDataFrame(
        [(i, lot, stg, s, p, q, ts(t)) for i, lot, stg, s, p, q, t in rows],
        "event_id string, lot_id string, stage string, status int, stage_position int, item_qty int, event_ts timestamp_ntz",
    )
    df = df.withColumns(
        {
            "origin": F.lit(0),
            "process": F.lit("Producao"),
            "channel": F.lit("Geral"),
            "worker_id": F.lit("w0"),
            "worker_name": F.lit("Worker 0"),
            "received_at": F.lit(received).cast("timestamp_ntz"),
        }
    ).withColumns(calendar_columns("event_ts"))
    return df.select(*EVENT_COLUMNS)
