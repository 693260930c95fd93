"""Waits, forecasts, delays, routes and bookings against rows worked out by hand."""

import datetime as dt

from floorflow.operators import maintain
from golden import events

ROUTE = [(0, "CUT", 0), (1, "SEW", 1), (2, "SHIP", 2)]


def route(spark):
    return spark.createDataFrame(ROUTE, "seq int, stage string, stage_position int")


def log(spark, rows):
    """Rows of (lot, stage, status, time of day) on one day."""
    place = {stage: position for _, stage, position in ROUTE}
    return events(spark, [(f"e{k}", lot, stage, status, place.get(stage.strip().upper(), 1), 5, f"2025-03-09 {at}") for k, (lot, stage, status, at) in enumerate(rows)])


def test_differences_of_stored_hours(spark):
    table = lambda rows: spark.createDataFrame([("CUT", 2025, 3, dt.date(2025, 3, 9), hour, v) for hour, v in rows], "stage string, event_year int, event_month int, event_date date, event_hour int, v int")
    found = {tuple(r[4:]) for r in maintain.differing_hours(table([(1, 5), (2, 5), (3, 5), (3, 5)]), table([(1, 5), (2, 6), (4, 7)]), "v").collect()}
    assert found == {(2, "stale", 5, 6), (3, "not_in_log", 5, None), (4, "not_stored", None, 7)}
