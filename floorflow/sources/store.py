"""The event store: an append-only event log and the three stored summaries, as Parquet.

Layout under a store folder::

    event_log/ingest_batch=<n>/event_date=<d>/   events appended by ingest batch n
    quarantine/ingest_batch=<n>/                 rejected messages with their reason
    lot_cycles/                                  insert-only cycles
    stage_throughput/event_date=<d>/             upserted hourly throughput
    stage_duration/event_date=<d>/               upserted hourly durations

Writes of one batch replace only that batch's (or those dates') partitions, so a
batch replayed after a failure writes the same files again instead of adding
duplicates.  There is a single writer per store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql.types import LongType, StructField, StructType

from floorflow.schema import EVENT_LOG, LOT_CYCLES, STAGE_DURATION, STAGE_THROUGHPUT

EVENT_LOG_DIR = "event_log"
QUARANTINE_DIR = "quarantine"
CYCLES_DIR = "lot_cycles"
THROUGHPUT_DIR = "stage_throughput"
DURATION_DIR = "stage_duration"


def _dynamic(writer):
    return writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")


def init_store(
    spark: SparkSession,
    store: str,
    cycles: DataFrame | None = None,
    throughput: DataFrame | None = None,
    duration: DataFrame | None = None,
    reset: bool = False,
) -> None:
    """Creates the store's tables, seeded with existing summaries when given, else empty.

    Tables that exist are left as they are, unless ``reset`` asks for new ones.
    """
    mode = "overwrite" if reset else "ignore"
    empty_log = spark.createDataFrame([], EVENT_LOG).withColumn("ingest_batch", F.lit(None).cast("long"))
    empty_log.write.mode(mode).partitionBy("ingest_batch", "event_date").parquet(f"{store}/{EVENT_LOG_DIR}")
    c = cycles if cycles is not None else spark.createDataFrame([], LOT_CYCLES)
    c.select(*[F.col(f.name).cast(f.dataType) for f in LOT_CYCLES.fields]).write.mode(mode).parquet(
        f"{store}/{CYCLES_DIR}"
    )
    t = throughput if throughput is not None else spark.createDataFrame([], STAGE_THROUGHPUT)
    t.select(*[F.col(f.name).cast(f.dataType) for f in STAGE_THROUGHPUT.fields]).write.mode(mode).partitionBy("event_date").parquet(f"{store}/{THROUGHPUT_DIR}")
    d = duration if duration is not None else spark.createDataFrame([], STAGE_DURATION)
    d.select(*[F.col(f.name).cast(f.dataType) for f in STAGE_DURATION.fields]).write.mode(mode).partitionBy("event_date").parquet(f"{store}/{DURATION_DIR}")


def read_appended(spark: SparkSession, store: str) -> DataFrame:
    """Events appended to the store's log, with their ``ingest_batch``."""
    schema = StructType(EVENT_LOG.fields + [StructField("ingest_batch", LongType(), True)])
    return spark.read.schema(schema).parquet(f"{store}/{EVENT_LOG_DIR}")


def append_events(events: DataFrame, store: str, batch_id: int) -> None:
    """Writes a batch's new events as partition ``ingest_batch=batch_id``, by event date.

    Rerunning the same batch replaces its own partitions and nothing else.
    Rows are clustered by date first so each date gets few files.
    """
    out = events.withColumn("ingest_batch", F.lit(batch_id).cast("long")).repartition("event_date")
    _dynamic(out.write).partitionBy("ingest_batch", "event_date").parquet(f"{store}/{EVENT_LOG_DIR}")


def write_quarantine(rejects: DataFrame, store: str, batch_id: int) -> None:
    """Writes a batch's rejected messages, with their reason, as partition ``ingest_batch=batch_id``."""
    out = rejects.withColumn("ingest_batch", F.lit(batch_id).cast("long"))
    _dynamic(out.write).partitionBy("ingest_batch").parquet(f"{store}/{QUARANTINE_DIR}")


def read_summary(spark: SparkSession, store: str, name: str) -> DataFrame:
    """One stored summary: ``lot_cycles``, ``stage_throughput`` or ``stage_duration``."""
    schema = {CYCLES_DIR: LOT_CYCLES, THROUGHPUT_DIR: STAGE_THROUGHPUT, DURATION_DIR: STAGE_DURATION}[name]
    df = spark.read.schema(schema).parquet(f"{store}/{name}")
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def append_cycles(cycles: DataFrame, store: str) -> None:
    """Appends new cycle rows; recorded rows are never rewritten."""
    cycles.write.mode("append").parquet(f"{store}/{CYCLES_DIR}")


def overwrite_dates(summary: DataFrame, store: str, name: str) -> None:
    """Replaces the date partitions present in ``summary`` and keeps all other dates.

    ``summary`` must not be computed lazily from the partitions it replaces; pass
    a checkpointed frame.
    """
    _dynamic(summary.repartition("event_date").write).partitionBy("event_date").parquet(f"{store}/{name}")
