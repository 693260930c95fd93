"""Message ingest jobs: validation reports, deduplication and appends to the event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorflow.operators import ingest as ing
from floorflow.operators import payloads
from floorflow.plans import maintenance, planning
from floorflow.schema import BUCKET, EVENT_COLUMNS
from floorflow.sources import store as st
from floorflow.sources.payloads import start_publisher, write_payloads
from floorflow.sources.tables import cut_lineage, new_work_dir, read_table
from floorflow.sources.versions import NextVersion, latest_version
from floorflow.streaming import consumer
from floorflow.streaming.jobs import message_stream

PLANT_TZ = "America/Sao_Paulo"


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "event_messages")


def _decoded(spark: SparkSession, data_dir: str, plant_tz: str) -> DataFrame:
    return ing.decode_messages(_messages(spark, data_dir), plant_tz)


def _decoded_once(spark: SparkSession, data_dir: str, plant_tz: str) -> DataFrame:
    # Decoding is one wide projection; materialising it lets several consumers
    # share it, and keeps filters and joins downstream from inlining and
    # re-planning the whole decoder.
    return cut_lineage(_decoded(spark, data_dir, plant_tz))


def accepted_messages(spark: SparkSession, data_dir: str, plant_tz: str = PLANT_TZ) -> DataFrame:
    """Every valid message as a typed event row, repeats included."""
    return ing.accepted(_decoded_once(spark, data_dir, plant_tz))


def rejected_messages(spark: SparkSession, data_dir: str, plant_tz: str = PLANT_TZ) -> DataFrame:
    """Every invalid message with the first reason it fails."""
    return ing.rejected(_decoded_once(spark, data_dir, plant_tz))


def payload_int_defaults(spark: SparkSession, data_dir: str, plant_tz: str = PLANT_TZ) -> DataFrame:
    """Accepted messages lacking integer keys and the values those take."""
    return ing.int_defaults(_decoded_once(spark, data_dir, plant_tz))


def parse_event_times(spark: SparkSession, data_dir: str, plant_tz: str = PLANT_TZ) -> DataFrame:
    """Each message's event time text and its plant wall-clock value."""
    return ing.event_times(_messages(spark, data_dir), plant_tz)


def event_calendar(spark: SparkSession, data_dir: str, plant_tz: str = PLANT_TZ) -> DataFrame:
    """Bucket columns of every accepted message's event time."""
    acc = ing.with_calendar(accepted_messages(spark, data_dir, plant_tz))
    return acc.select("msg_offset", "event_ts", "event_date", "event_hour", "event_month", "event_year")


def payload_field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level key counts over object messages."""
    return ing.field_inventory(_messages(spark, data_dir))


def redelivered_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages delivered more than once with identical bytes."""
    return ing.redelivered(_messages(spark, data_dir))


def reject_summary_daily(spark: SparkSession, data_dir: str, plant_tz: str = PLANT_TZ) -> DataFrame:
    """Rejected messages per arrival date and reason, with their share."""
    return ing.reject_summary_daily(_decoded_once(spark, data_dir, plant_tz))


def dedupe_events(spark: SparkSession, data_dir: str, plant_tz: str = PLANT_TZ) -> DataFrame:
    """Fate of every accepted message against the batch and the log."""
    acc = ing.accepted(_decoded_once(spark, data_dir, plant_tz))
    fates = ing.classify_fates(acc, read_table(spark, data_dir, "shop_events"), materialize=False)
    return fates.select("msg_offset", "event_id", "fate")


def ingest_batch(
    spark: SparkSession,
    messages: DataFrame,
    base_log: DataFrame,
    store: str,
    batch_id: int,
    plant_tz: str = PLANT_TZ,
) -> DataFrame:
    """Ingests one batch of messages into ``store`` and returns the events it appended.

    Rejects go to the quarantine with their reason; accepted messages are
    deduplicated against ``base_log``, every other batch already in the store
    and earlier copies in this batch; the new events are written as this batch's
    partitions.  Replaying the same ``batch_id`` rewrites the same rows.
    """
    decoded = cut_lineage(ing.decode_messages(messages, plant_tz))
    st.write_quarantine(ing.rejected(decoded), store, batch_id)
    others = st.read_appended(spark, store).where(F.col("ingest_batch") != batch_id).drop("ingest_batch")
    log = base_log.select("event_id").unionByName(others.select("event_id"))
    st.append_events(ing.new_events(ing.accepted(decoded), log, materialize=False), store, batch_id)
    return st.read_appended(spark, store).where(F.col("ingest_batch") == batch_id).drop("ingest_batch")


def ingest_messages(spark: SparkSession, data_dir: str, plant_tz: str = PLANT_TZ) -> DataFrame:
    """Ingest the queued messages into a fresh store over the given log; the appended rows."""
    store = new_work_dir(spark, "ingest")
    st.init_store(spark, store)
    base = read_table(spark, data_dir, "shop_events")
    out = ingest_batch(spark, _messages(spark, data_dir), base, store, 0, plant_tz)
    return out.select(*base.columns)


def ingest_and_refresh(spark: SparkSession, data_dir: str, plant_tz: str = PLANT_TZ) -> DataFrame:
    """Ingest the queued messages, then refresh the three summaries from the grown log."""
    store = maintenance.seeded_store(spark, data_dir)
    base = read_table(spark, data_dir, "shop_events")
    ingest_batch(spark, _messages(spark, data_dir), base, store, 0, plant_tz)
    grown = base.unionByName(st.read_appended(spark, store).drop("ingest_batch"))
    return maintenance.refresh(spark, grown, store)


def encode_event_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log event as a wire JSON message, written to an outbox folder and read back."""
    bodies = payloads.encode_events(read_table(spark, data_dir, "shop_events"))
    out = new_work_dir(spark, "outbox")
    write_payloads(bodies, out, fmt="parquet")
    return spark.read.parquet(out)


def publish_planned_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan all released lots and publish their start and end events as wire JSON messages."""
    bodies = payloads.encode_events(planning.interval_events(spark, data_dir), keep_nulls=True)
    out = new_work_dir(spark, "publish")
    write_payloads(bodies, out, fmt="parquet")
    return spark.read.parquet(out)


def ingest_folded_keys(spark: SparkSession, data_dir: str, plant_tz: str = PLANT_TZ) -> DataFrame:
    """Ingest the queued messages, with spellings that differ in case or trailing spaces taken as one key."""
    store = new_work_dir(spark, "folded")
    version = consumer.open_store(spark, store, read_table(spark, data_dir, "shop_events"), fold_keys=True)
    messages = _messages(spark, data_dir).withColumn("queue_partition", F.lit(0)).withColumnRenamed("msg_offset", "queue_offset")
    change = NextVersion(version)
    consumer.ingest(change, messages, plant_tz, fold_keys=True)
    return consumer.read_appended(change.commit()).select(*EVENT_COLUMNS)


def stream_plan_to_summaries(spark: SparkSession, data_dir: str, plant_tz: str = PLANT_TZ) -> DataFrame:
    """Publish the planned events of all lots to a message stream, consume it, and return the hourly figures.

    Producer and consumer are streams of their own.  They share only the folder that the
    messages pass through, and the consumer's store starts empty.
    """
    work = new_work_dir(spark, "plan-stream")
    planning.interval_events(spark, data_dir).write.parquet(f"{work}/plan")
    planned = spark.readStream.schema(spark.read.parquet(f"{work}/plan").schema).parquet(f"{work}/plan")
    start_publisher(planned, f"{work}/topic", f"{work}/published", plant_tz).awaitTermination()
    consumer.open_store(spark, f"{work}/store")
    messages = message_stream(spark, f"{work}/topic", None)
    consumer.start_consumer(spark, messages, f"{work}/store", f"{work}/consumed", plant_tz).awaitTermination()
    version = latest_version(spark, f"{work}/store")
    items, minutes = (version.read(name, consumer.SUMMARIES[name]) for name in ("stage_throughput", "stage_duration"))
    return items.join(minutes, BUCKET, "full").select(*BUCKET, "total_items", "avg_minutes")
