"""Message decoding and validation: hand-made cases and agreement with plain-Python rules."""

import datetime as dt
import json

import pyarrow.parquet as pq
import pytest

from floorflow.operators import ingest as ing
from message_rules import validate

TZ = "America/Sao_Paulo"

# A made-up message in the wire format, used as the base of every case.
SAMPLE = {
    "id": "e01",
    "Origem": 0,
    "Processo": "Producao",
    "Canal": "Geral",
    "Etapa": "PICKING",
    "IdentificadorExterno": "L1",
    "Status": 0,
    "Operador": {"Id": "w0", "Nome": "Worker 0"},
    "QuantidadeItens": 10,
    "TipoEtapaNoCliclo": 0,
    "DataHoraEvento": "2025-04-01T08:00:50",
}


def body(**changes):
    m = dict(SAMPLE)
    for k, v in changes.items():
        if v is ...:
            m.pop(k, None)
        else:
            m[k] = v
    return json.dumps(m, ensure_ascii=False).encode("utf-8")


CASES = [
    (body(), None),
    (body(Turno="B"), None),
    (body(Status=...), None),
    (body(Status=..., status=1), None),
    (body(TipoEtapaNoCliclo=..., TipoEtapaNoCiclo=2), None),
    (body(Status=7), None),
    (body(QuantidadeItens=-3), None),
    (body(Etapa=""), None),
    (b'{"id":"e01","Origem":0,"Processo":"P","Canal":"C","Etapa":"SEPARA\\u00c7\\u00c3O","IdentificadorExterno":"L1",'
     b'"Operador":{"Id":"w","Nome":"n"},"DataHoraEvento":"2025-04-01T08:00:50"}', None),
    (body(DataHoraEvento="2025-04-01T08:00:50.1234567-03:00"), None),
    (body(DataHoraEvento="2025-04-01T08:00:50Z"), None),
    (body() + b"\n{}", None),
    (body(Status=None), "wrong_type"),
    (body(Status="1"), "wrong_type"),
    (body(Status=1.0), "wrong_type"),
    (body(Status=3000000000), "wrong_type"),
    (body(IdentificadorExterno=1000000), "wrong_type"),
    (body(id=..., Id="e01"), "missing_value"),
    (body(Canal=None), "missing_value"),
    (body(Operador=...), "missing_value"),
    (body(Etapa="X" * 51), "too_long"),
    (body(id="x" * 37), "too_long"),
    (body(DataHoraEvento=...), "bad_time"),
    (body(DataHoraEvento="01/04/2025 08:00:50"), "bad_time"),
    (body(DataHoraEvento="1700-01-01T00:00:00"), "bad_time"),
    (body(DataHoraEvento="2025-02-30T08:00:00"), "bad_time"),
    (body()[:40], "malformed"),
    (body().replace(b'"', b"'"), "malformed"),
    (b"[" + body() + b"]", "malformed"),
    (b"", "malformed"),
    (b"null", "malformed"),
    (b"\x00\x00\x00", "malformed"),
]


def _decode(spark, bodies):
    df = spark.createDataFrame(
        [(i, dt.datetime(2025, 4, 1), b) for i, b in enumerate(bodies)],
        "msg_offset bigint, received_at timestamp_ntz, body binary",
    )
    return {r.msg_offset: r for r in ing.decode_messages(df, TZ).collect()}


def test_message_cases(spark):
    out = _decode(spark, [b for b, _ in CASES])
    for i, (b, reason) in enumerate(CASES):
        assert out[i].reject_reason == reason, (b, out[i].reject_reason)
    assert out[2].status == 0 and out[3].status == 0
    assert out[4].stage_position == 0
    assert out[8].stage == "SEPARAÇÃO"
    assert out[9].event_ts == dt.datetime(2025, 4, 1, 8, 0, 50, 123456)
    assert out[10].event_ts == dt.datetime(2025, 4, 1, 8, 0, 50)


def test_offset_times_convert_to_the_plant_zone(spark):
    df = spark.createDataFrame(
        [(0, dt.datetime(2025, 4, 1), body(DataHoraEvento="2025-04-01T08:00:50.1234567-03:00"))],
        "msg_offset bigint, received_at timestamp_ntz, body binary",
    )
    r = ing.decode_messages(df, "UTC").collect()[0]
    assert r.event_ts == dt.datetime(2025, 4, 1, 11, 0, 50, 123456)


def test_decoder_agrees_with_python_rules(spark, small_dir):
    path = f"{small_dir}/event_messages.parquet"
    msgs = pq.read_table(path).to_pylist()
    out = {r.msg_offset: r for r in ing.decode_messages(spark.read.parquet(path), TZ).collect()}
    for m in msgs:
        reason, vals, text = validate(m["body"], TZ)
        r = out[m["msg_offset"]]
        assert r.reject_reason == reason, text
        assert r.body_text == text
        if reason is None:
            for k, v in vals.items():
                assert getattr(r, k) == v, (k, text)


def test_fates_first_copy_wins(spark):
    df = spark.createDataFrame(
        [(5, "a"), (3, "a"), (9, "b"), (1, "known")], "msg_offset bigint, event_id string"
    )
    log = spark.createDataFrame([("known",)], "event_id string")
    fates = {r.msg_offset: r.fate for r in ing.classify_fates(df, log).collect()}
    assert fates == {3: "new", 5: "repeat_in_batch", 9: "new", 1: "known_in_log"}


@pytest.mark.parametrize("bad", [b"\xff\xfe", b"\xc3("])
def test_invalid_utf8_is_replaced(spark, bad):
    b = body().replace(b"Worker 0", bad + b"Worker 0")
    r = _decode(spark, [b])[0]
    assert r.reject_reason is None and r.worker_name == b.decode("utf-8", "replace").split('"Nome": "')[1].split('"')[0]


def _rules_view(small_dir):
    rows = []
    for m in pq.read_table(f"{small_dir}/event_messages.parquet").to_pylist():
        reason, vals, text = validate(m["body"], TZ)
        rows.append((m, reason, vals))
    return rows


def test_int_defaults_and_ingest_match_python_rules(spark, small_dir):
    from floorflow.plans import ingestion
    from message_rules import INTS, parse_object

    rows = _rules_view(small_dir)
    want_defaults = {}
    for m, reason, vals in rows:
        if reason is None:
            _, obj = parse_object(m["body"])
            miss = [k for k, _ in sorted(INTS) if k not in obj]
            if miss:
                want_defaults[m["msg_offset"]] = (miss, vals["origin"], vals["status"], vals["item_qty"], vals["stage_position"])
    got = {
        r.msg_offset: (list(r.missing_keys), r.origin, r.status, r.item_qty, r.stage_position)
        for r in ingestion.payload_int_defaults(spark, small_dir).collect()
    }
    assert got == want_defaults

    log_ids = {r[0] for r in pq.read_table(f"{small_dir}/shop_events.parquet", columns=["event_id"]).to_pylist() for r in [tuple(r.values())]}
    first = {}
    for m, reason, vals in sorted(rows, key=lambda x: x[0]["msg_offset"]):
        if reason is None and vals["event_id"] not in log_ids and vals["event_id"] not in first:
            first[vals["event_id"]] = (m["msg_offset"], vals["event_ts"], m["received_at"])
    got = {r.event_id: (r.event_ts, r.received_at) for r in ingestion.ingest_messages(spark, small_dir).collect()}
    assert got == {k: (v[1], v[2]) for k, v in first.items()}


def test_field_inventory_counts_keys(spark, small_dir):
    from collections import Counter

    from floorflow.plans import ingestion
    from message_rules import parse_object

    keys, nulls = Counter(), Counter()
    for m in pq.read_table(f"{small_dir}/event_messages.parquet").to_pylist():
        _, obj = parse_object(m["body"])
        if obj is not None:
            for k, v in obj.items():
                keys[k] += 1
                nulls[k] += v is None
    got = {r.key_name: (r.messages, r.null_values) for r in ingestion.payload_field_inventory(spark, small_dir).collect()}
    assert got == {k: (keys[k], nulls[k]) for k in keys}


def test_folded_keys_at_ingest(spark):
    df = spark.createDataFrame(
        [(0, dt.datetime(2025, 4, 1), body(Etapa="corte  ", IdentificadorExterno="l1 "))],
        "msg_offset bigint, received_at timestamp_ntz, body binary",
    )
    log = spark.createDataFrame([], "event_id string")
    acc = ing.accepted(ing.decode_messages(df, TZ))
    exact = ing.new_events(acc, log).collect()[0]
    folded = ing.new_events(acc, log, fold_keys=True).collect()[0]
    assert (exact.stage, exact.lot_id) == ("corte  ", "l1 ")
    assert (folded.stage, folded.lot_id) == ("CORTE", "L1")
