"""A plain-Python restatement of the message validation rules, used to check the Spark decoder.

It parses every body with the standard ``json`` module, one message at a time,
which is fine for the small test tables and independent of the Spark code.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from zoneinfo import ZoneInfo

TEXT = [("id", 36, "event_id"), ("Processo", 100, "process"), ("Canal", 50, "channel"), ("Etapa", 50, "stage"),
        ("IdentificadorExterno", 100, "lot_id")]
WORKER = [("Id", 100, "worker_id"), ("Nome", 150, "worker_name")]
INTS = [("Origem", "origin"), ("Status", "status"), ("QuantidadeItens", "item_qty"),
        ("TipoEtapaNoCliclo", "stage_position")]
TIME_RE = re.compile(r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,7}))?(Z|[+-]\d{2}:\d{2})?$")
WS = " \t\n\r"


def _no_constants(name):
    raise ValueError(name)


_DECODER = json.JSONDecoder(parse_constant=_no_constants)


def parse_object(body: bytes):
    """(text, object or None): the decoded text and the JSON object it starts with, if any."""
    text = body.decode("utf-8", "replace")
    try:
        obj, _ = _DECODER.raw_decode(text.lstrip(WS))
    except ValueError:
        return text, None
    return text, obj if isinstance(obj, dict) else None


def parse_time(text, plant_tz: str):
    """(wall-clock datetime or None, suffix or None)."""
    if not isinstance(text, str):
        return None, None
    m = TIME_RE.match(text)
    if not m:
        return None, None
    y, mo, d, h, mi, s, frac, suf = m.groups()
    try:
        t = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), int((frac or "")[:6].ljust(6, "0")))
    except ValueError:
        return None, None
    kind = "none" if suf is None else "z" if suf == "Z" else "offset"
    if kind == "offset":
        sign = -1 if suf[0] == "-" else 1
        oh, om = int(suf[1:3]), int(suf[4:6])
        if oh > 18 or om > 59:
            return None, None
        utc = t - sign * dt.timedelta(hours=oh, minutes=om)
        try:
            t = utc.replace(tzinfo=dt.timezone.utc).astimezone(ZoneInfo(plant_tz)).replace(tzinfo=None)
        except (OverflowError, ValueError):
            return None, None
    if t < dt.datetime(1753, 1, 1):
        return None, None
    return t, kind


def validate(body: bytes, plant_tz: str):
    """(reason or None, values dict, decoded text)."""
    text, obj = parse_object(body)
    if obj is None:
        return "malformed", {}, text
    vals = {}
    missing = wrong = too_long = False
    for key, limit, col in TEXT:
        v = obj.get(key)
        if v is None:
            missing = True
        elif not isinstance(v, str):
            wrong = True
        else:
            vals[col] = v
            too_long |= len(v) > limit
    op = obj.get("Operador")
    if op is None:
        missing = True
    elif not isinstance(op, dict):
        wrong = True
        missing = True
    else:
        for key, limit, col in WORKER:
            v = op.get(key)
            if v is None:
                missing = True
            elif not isinstance(v, str):
                wrong = True
            else:
                vals[col] = v
                too_long |= len(v) > limit
    for key, col in INTS:
        if key not in obj:
            vals[col] = 0
            continue
        v = obj[key]
        if type(v) is not int or not (-(2**31) <= v < 2**31):
            wrong = True
        else:
            vals[col] = v
    t = obj.get("DataHoraEvento")
    if t is not None and not isinstance(t, str):
        wrong = True
    ts, _ = parse_time(t, plant_tz)
    vals["event_ts"] = ts
    if missing:
        return "missing_value", vals, text
    if wrong:
        return "wrong_type", vals, text
    if too_long:
        return "too_long", vals, text
    if ts is None:
        return "bad_time", vals, text
    return None, vals, text
