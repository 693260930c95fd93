"""Time and integer arithmetic with the semantics of the plant's summaries.

All event times are wall-clock ``TIMESTAMP_NTZ`` values; none of these helpers
depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def minute_index(ts: Column | str) -> Column:
    """Whole minutes from 1970-01-01 00:00 to the minute that contains ``ts``.

    Built from the calendar date, hour and minute of the wall-clock value, so
    that differences count minute boundaries crossed and never shift with a
    session time zone or a daylight-saving change.
    """
    t = _col(ts)
    return F.unix_date(F.to_date(t)).cast("long") * F.lit(1440) + F.hour(t) * F.lit(60) + F.minute(t)


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Minute boundaries crossed from ``start`` to ``end`` (negative when end precedes start).

    08:00:50 to 08:30:10 is 30, unlike the elapsed 29 whole minutes.
    """
    return minute_index(end) - minute_index(start)


def micro_index(ts: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00 to ``ts`` on the wall clock."""
    seconds = (F.date_part(F.lit("SECOND"), _col(ts)) * F.lit(1_000_000)).cast("long")
    return minute_index(ts) * F.lit(60_000_000) + seconds


def add_minutes(ts: Column | str, minutes: Column | str) -> Column:
    """Shift a wall-clock time by a number of minutes, keeping ``TIMESTAMP_NTZ``."""
    return F.timestamp_add("MINUTE", _col(minutes), _col(ts))


def wall_clock(instant: Column | str, zone: str) -> Column:
    """What the clocks of ``zone`` show at an instant (a ``TIMESTAMP``), whatever the session's zone."""
    since_1970 = F.timestamp_add("MICROSECOND", F.unix_micros(_col(instant)), F.lit("1970-01-01").cast("timestamp_ntz"))
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), since_1970)


def hour_start(ts: Column | str) -> Column:
    """The wall-clock hour that contains ``ts``, as ``TIMESTAMP_NTZ``."""
    t = _col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def calendar_columns(ts: Column | str) -> dict[str, Column]:
    """The four bucket columns of an event: date, hour (0-23), month (1-12) and year."""
    t = _col(ts)
    return {
        "event_date": F.to_date(t),
        "event_hour": F.hour(t),
        "event_month": F.month(t),
        "event_year": F.year(t),
    }


def int_div(total: Column | str, count: Column | str) -> Column:
    """Integer quotient truncated toward zero; NULL when ``count`` is 0 or NULL."""
    n = _col(count).cast("long")
    return F.when(n != 0, F.call_function("div", _col(total).cast("long"), n))


def int_avg(values: Column | str) -> Column:
    """Average of integers truncated toward zero, as an integer ``AVG`` does (30.75 gives 30).

    NULL over an empty input, like ``AVG``.
    """
    v = _col(values)
    return int_div(F.sum(v.cast("long")), F.count(v))
