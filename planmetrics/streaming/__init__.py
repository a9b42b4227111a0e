"""Structured Streaming jobs over registry files as they arrive."""

from planmetrics.operators.current_state import read_current_state, upsert_load
from planmetrics.streaming.registry_streams import (
    LATE_LIMIT_DAYS,
    append_distinct_rows,
    monthly_on_time_counts,
    on_time,
    read_dedup_table,
    read_late_rows,
    read_monthly_counts,
    registry_stream,
    running_operator_counts,
    start_current_state,
    start_dedup,
    start_monthly_late,
    start_operator_counts,
)

__all__ = [
    "LATE_LIMIT_DAYS",
    "append_distinct_rows",
    "monthly_on_time_counts",
    "on_time",
    "read_current_state",
    "read_dedup_table",
    "read_late_rows",
    "read_monthly_counts",
    "registry_stream",
    "running_operator_counts",
    "start_current_state",
    "start_dedup",
    "start_monthly_late",
    "start_operator_counts",
    "upsert_load",
]
