"""Column expressions shared by the operators (all JVM-side, no Python UDFs)."""

from floorflow.functions.timecalc import (
    calendar_columns,
    hour_start,
    int_avg,
    int_div,
    micro_index,
    minute_index,
    minutes_between,
    add_minutes,
)
from floorflow.functions.keys import fold_key

__all__ = [
    "add_minutes",
    "calendar_columns",
    "fold_key",
    "hour_start",
    "int_avg",
    "int_div",
    "micro_index",
    "minute_index",
    "minutes_between",
]
