"""Structured Streaming jobs over a folder of rotated access-log files."""

from starloom.streaming.logs import (
    ingest_new_logs,
    latest_counts,
    read_batches,
    stream_daily_visits,
    stream_device_counts,
    stream_fact_webvisits,
)

__all__ = [
    "ingest_new_logs",
    "latest_counts",
    "read_batches",
    "stream_daily_visits",
    "stream_device_counts",
    "stream_fact_webvisits",
]
