"""Decoding, validating and deduplicating raw event messages.

Each message body is UTF-8 JSON holding one event in the wire format (Portuguese
key names, the misspelled ``TipoEtapaNoCliclo`` included).  Decoding runs as
JVM-side expressions in one narrow stage: bytes to text with bad bytes
replaced, ``try_parse_json`` to a VARIANT, then per-key type checks with
``schema_of_variant``.  A bad message never fails a job; it is classified with
the first reason that applies and kept for the quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from floorflow.functions import calendar_columns, fold_key
from floorflow.functions.eventtime import with_event_time
from floorflow.operators.spread import spread as by_keys
from floorflow.operators.spread import tasks_for
from floorflow.schema import EVENT_COLUMNS
from floorflow.sources.tables import cut_lineage

# Wire text fields: key, maximum length in characters, log column.
TEXT_FIELDS = [
    ("id", 36, "event_id"),
    ("Processo", 100, "process"),
    ("Canal", 50, "channel"),
    ("Etapa", 50, "stage"),
    ("IdentificadorExterno", 100, "lot_id"),
]
# The nested worker object and its text fields.
WORKER_KEY = "Operador"
WORKER_FIELDS = [
    ("Id", 100, "worker_id"),
    ("Nome", 150, "worker_name"),
]
# Wire integer fields and their log columns; an absent key means 0.
INT_FIELDS = [
    ("Origem", "origin"),
    ("Status", "status"),
    ("QuantidadeItens", "item_qty"),
    ("TipoEtapaNoCliclo", "stage_position"),
]
TIME_KEY = "DataHoraEvento"

REJECT_REASONS = ["malformed", "missing_value", "wrong_type", "too_long", "bad_time"]

_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1


def _variant_at(v: Column, path: str) -> Column:
    # The sub-value at a JSON path as a VARIANT: SQL NULL when the key is absent,
    # a variant null when the JSON value is null.
    return F.call_function("variant_get", v, F.lit(path))


def _type_at(v: Column, path: str) -> Column:
    return F.schema_of_variant(_variant_at(v, path))


def _as_map(v: Column) -> Column:
    # An object's members keyed by name; NULL for anything but an object.
    return F.try_variant_get(v, "$", "map<string,variant>")


def payload_text(body: Column) -> Column:
    """UTF-8 text of a message body; invalid byte sequences become U+FFFD."""
    return F.make_valid_utf8(body.cast("string"))


def spread(messages: DataFrame) -> DataFrame:
    """Round-robin the messages over all cores when the source has fewer partitions.

    Decoding costs microseconds per message and per field; a queue export that
    arrives as a few large files would otherwise decode on a few cores.
    """
    try:
        cores = messages.sparkSession.sparkContext.defaultParallelism
        partitions = messages.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect) keep the source layout.
        return messages
    if partitions < cores:
        return messages.repartition(cores)
    return messages


def parse_payloads(messages: DataFrame) -> DataFrame:
    """Adds ``body_text`` and ``_v``, the body parsed as a VARIANT (NULL when not JSON).

    Text after the first complete JSON value is ignored, and of a repeated key the last
    value counts.  The session option that allows repeated keys is read when the query
    runs, so it is set here and stays on.
    """
    messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spread(messages).withColumn("body_text", payload_text(F.col("body"))).withColumn(
        "_v", F.try_parse_json(F.col("body_text"))
    )


def is_object(v: Column) -> Column:
    """True when the parsed body is one JSON object."""
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT<"), F.lit(False))


def decode_messages(messages: DataFrame, plant_tz: str) -> DataFrame:
    """Every message with its typed event fields and ``reject_reason`` (NULL when accepted).

    Output columns: ``msg_offset``, ``received_at``, ``body_text``, the event
    columns of the log except the calendar ones, ``reject_reason`` and
    ``absent_int_keys`` (integer keys the body lacks, sorted).  The
    work is staged in layered projections (types, then values, then checks) so
    each JSON lookup is planned and evaluated once.
    """
    p = parse_payloads(messages)
    p = p.withColumn("_m", _as_map(F.col("_v")))
    p = p.withColumn("_wv", F.col("_m")[WORKER_KEY])
    p = p.withColumn("_wm", _as_map(F.col("_wv")))
    members = {name: F.col("_m")[key] for key, _, name in TEXT_FIELDS}
    members.update({name: F.col("_wm")[key] for key, _, name in WORKER_FIELDS})
    members.update({name: F.col("_m")[key] for key, name in INT_FIELDS})
    members["time"] = F.col("_m")[TIME_KEY]
    members["worker"] = F.col("_wv")
    text_fields = [(k, lim, name) for k, lim, name in TEXT_FIELDS] + [(k, lim, name) for k, lim, name in WORKER_FIELDS]
    types = {f"_t_{name}": F.schema_of_variant(val) for name, val in members.items()}
    types["_is_object"] = F.col("_m").isNotNull()
    p = p.withColumns(types)

    def t(name: str) -> Column:
        return F.col(f"_t_{name}")

    values: dict[str, Column] = {}
    for _, _, name in text_fields:
        values[name] = F.when(t(name) == "STRING", F.variant_get(members[name], "$", "string"))
    for _, name in INT_FIELDS:
        values[f"_n_{name}"] = F.when(t(name) == "BIGINT", F.variant_get(members[name], "$", "bigint"))
    values["_time_text"] = F.when(t("time") == "STRING", F.variant_get(members["time"], "$", "string"))
    p = with_event_time(p.withColumns(values), "_time_text", "event_ts", plant_tz)

    missing: list[Column] = [t(name).isNull() | (t(name) == "VOID") for _, _, name in text_fields]
    missing.append(t("worker").isNull() | (t("worker") == "VOID"))
    wrong: list[Column] = [t(name).isNotNull() & (t(name) != "VOID") & (t(name) != "STRING") for _, _, name in text_fields]
    wrong.append(t("worker").isNotNull() & (t("worker") != "VOID") & ~t("worker").startswith("OBJECT<"))
    wrong.append(t("time").isNotNull() & (t("time") != "VOID") & (t("time") != "STRING"))
    ints: dict[str, Column] = {}
    for _, name in INT_FIELDS:
        n = F.col(f"_n_{name}")
        in_range = F.coalesce(n.between(_INT_MIN, _INT_MAX), F.lit(False))
        wrong.append(t(name).isNotNull() & ~in_range)
        ints[name] = F.when(t(name).isNull(), F.lit(0)).when(in_range, n.cast("int"))
    too_long = [F.coalesce(F.char_length(F.col(name)) > lim, F.lit(False)) for _, lim, name in text_fields]

    def any_of(conds: list[Column]) -> Column:
        out = conds[0]
        for c in conds[1:]:
            out = out | c
        return out

    reason = (
        F.when(~F.col("_is_object"), F.lit("malformed"))
        .when(any_of(missing), F.lit("missing_value"))
        .when(any_of(wrong), F.lit("wrong_type"))
        .when(any_of(too_long), F.lit("too_long"))
        .when(F.col("event_ts").isNull(), F.lit("bad_time"))
    )
    return p.select(
        "msg_offset",
        "received_at",
        "body_text",
        "event_id",
        ints["origin"].alias("origin"),
        "process",
        "channel",
        "stage",
        "lot_id",
        ints["status"].alias("status"),
        "worker_id",
        "worker_name",
        ints["item_qty"].alias("item_qty"),
        ints["stage_position"].alias("stage_position"),
        "event_ts",
        reason.alias("reject_reason"),
        F.array_sort(
            F.filter(
                F.array(*[F.when(t(name).isNull(), F.lit(key)) for key, name in INT_FIELDS]),
                lambda k: k.isNotNull(),
            )
        ).alias("absent_int_keys"),
    )


ACCEPTED_COLUMNS = [
    "msg_offset",
    "received_at",
    "event_id",
    "origin",
    "process",
    "channel",
    "stage",
    "lot_id",
    "status",
    "worker_id",
    "worker_name",
    "item_qty",
    "stage_position",
    "event_ts",
]


def accepted(decoded: DataFrame) -> DataFrame:
    """Messages that passed validation, as typed event rows."""
    return decoded.where(F.col("reject_reason").isNull()).select(*ACCEPTED_COLUMNS)


def rejected(decoded: DataFrame) -> DataFrame:
    """Messages that failed validation, with their reason and decoded text."""
    return decoded.where(F.col("reject_reason").isNotNull()).select(
        "msg_offset", "received_at", "reject_reason", "body_text"
    )


def with_calendar(events: DataFrame) -> DataFrame:
    """Adds date, hour, month and year bucket columns read from the wall-clock ``event_ts``."""
    return events.withColumns(calendar_columns("event_ts"))


def event_times(messages: DataFrame, plant_tz: str) -> DataFrame:
    """The event time text of every object message with a string time, and its parse."""
    p = parse_payloads(messages)
    v = F.col("_v")
    p = p.where(is_object(v) & (_type_at(v, f"$.{TIME_KEY}") == "STRING")).withColumn(
        "time_text", F.variant_get(v, f"$.{TIME_KEY}", "string")
    )
    return with_event_time(p, "time_text", "event_ts", plant_tz, suffix_col="suffix").select(
        "msg_offset", "time_text", "event_ts", "suffix"
    )


def int_defaults(decoded: DataFrame) -> DataFrame:
    """Accepted messages lacking integer keys, with the keys missing and the values used.

    Key names are case-sensitive, so ``status`` or the correctly spelled
    ``TipoEtapaNoCiclo`` leave the field absent; an explicit null is a rejection.
    """
    return decoded.where(F.col("reject_reason").isNull() & (F.size("absent_int_keys") > 0)).select(
        "msg_offset",
        F.col("absent_int_keys").alias("missing_keys"),
        "origin",
        "status",
        "item_qty",
        "stage_position",
    )


def field_inventory(messages: DataFrame) -> DataFrame:
    """How many object messages contain each top-level key, and how many hold JSON null there."""
    p = parse_payloads(messages)
    as_map = F.try_variant_get(F.col("_v"), "$", "map<string,variant>")
    kv = p.where(is_object(F.col("_v"))).select(F.explode(as_map).alias("key_name", "value"))
    return kv.groupBy("key_name").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.is_variant_null(F.col("value")), 1)).alias("null_values"),
    )


def redelivered(messages: DataFrame) -> DataFrame:
    """Groups of messages with byte-identical bodies delivered more than once."""
    return (
        messages.groupBy("body")
        .agg(
            F.min("msg_offset").alias("first_offset"),
            F.count(F.lit(1)).alias("copies"),
            F.array_sort(F.collect_list("msg_offset")).alias("offsets"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .where(F.col("copies") >= 2)
        .drop("body")
    )


def reject_summary_daily(decoded: DataFrame) -> DataFrame:
    """Rejected messages per arrival date and reason, with their share of the date's messages.

    One pass over the decoded messages: counts per (date, reason) with accepted
    messages under a NULL reason, then each date's total over its few rows.
    """
    counts = decoded.groupBy(F.to_date("received_at").alias("received_date"), "reject_reason").agg(
        F.count(F.lit(1)).alias("rejected")
    )
    total = F.sum("rejected").over(Window.partitionBy("received_date"))
    return (
        counts.withColumn("_all", total)
        .where(F.col("reject_reason").isNotNull())
        .select("received_date", "reject_reason", "rejected", (F.col("rejected") / F.col("_all")).alias("share"))
    )


BROADCAST_ID_LIMIT = 2_000_000
"""Largest number of distinct batch ids shipped to every executor for the log lookup."""


def known_in_log(batch_ids: DataFrame, log: DataFrame) -> DataFrame:
    """The distinct ``event_id`` values of ``batch_ids`` that the log already holds.

    When the batch has at most ``BROADCAST_ID_LIMIT`` distinct ids they are
    broadcast and the log is only scanned and filtered, never shuffled; beyond
    that both sides shuffle on the id, to more tasks as the log grows.
    """
    ids, logged = batch_ids.select("event_id").distinct(), log.select("event_id")
    if ids.count() <= BROADCAST_ID_LIMIT:
        ids = F.broadcast(ids)
    else:
        tasks = tasks_for(log)
        ids, logged = by_keys(ids, tasks, "event_id"), by_keys(logged, tasks, "event_id")
    return logged.join(ids, "event_id", "left_semi").distinct()


def classify_fates(acc: DataFrame, log: DataFrame, materialize: bool = True) -> DataFrame:
    """Each accepted message's fate: 'known_in_log', 'new' (first copy by offset) or 'repeat_in_batch'.

    The first offset per id is a partial aggregate joined back to the messages,
    so a heavily repeated id never gathers in one task.  The accepted rows are
    read three times, so unless the caller passes rows that are already
    materialised (``materialize=False``), they are checkpointed once; that also
    keeps the wide decoding projection out of the join planning.
    """
    if materialize:
        acc = cut_lineage(acc)
    known = known_in_log(acc, log).withColumn("_known", F.lit(True))
    first = acc.groupBy("event_id").agg(F.min("msg_offset").alias("_first"))
    j = acc.join(first, "event_id", "inner").join(known, "event_id", "left")
    fate = (
        F.when(F.col("_known"), F.lit("known_in_log"))
        .when(F.col("msg_offset") == F.col("_first"), F.lit("new"))
        .otherwise(F.lit("repeat_in_batch"))
    )
    return j.withColumn("fate", fate).drop("_known", "_first")


def new_events(acc: DataFrame, log: DataFrame, fold_keys: bool = False, materialize: bool = True) -> DataFrame:
    """Accepted messages to append to the log, as log rows with calendar columns.

    Texts keep their exact content by default.  With ``fold_keys`` the lot id and
    stage name are stored folded (upper case, trailing spaces removed), so that
    every later summary compares them the way a case-insensitive, padding-blind
    store collation would.

    Fates are found for ids and offsets alone.  Whole messages are shuffled on both, so
    copies of one id spread as well, and to more tasks as there are more messages.
    """
    if materialize:
        acc = cut_lineage(acc)
    place, tasks = ["event_id", "msg_offset"], tasks_for(acc)
    new = classify_fates(acc.select(*place), log, materialize=False).where(F.col("fate") == "new").select(*place)
    fresh = by_keys(acc, tasks, *place).join(by_keys(new, tasks, *place), place, "left_semi")
    if fold_keys:
        fresh = fresh.withColumns({"lot_id": fold_key("lot_id"), "stage": fold_key("stage")})
    return with_calendar(fresh).select(*EVENT_COLUMNS)
