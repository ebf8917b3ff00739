"""Structured Streaming jobs: the ingest stream, its keyed table, dump folders, monitors."""
from tillfeed.streaming.monitor import (
    MINUTES,
    STORE_HOURS,
    reject_log,
    start_dedupe,
    start_late_rate,
    start_minute_metrics,
)

__all__ = [
    "MINUTES", "STORE_HOURS",
    "reject_log", "start_dedupe", "start_late_rate",
    "start_minute_metrics",
]
