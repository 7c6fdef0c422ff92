"""Event-time helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNITS = ("seconds", "milliseconds")


def event_time(col, unit: str = "seconds") -> Column:
    """Epoch number to a UTC instant (``TIMESTAMP``)."""
    c = F.col(col) if isinstance(col, str) else col
    if unit == "seconds":
        return F.timestamp_seconds(c)
    if unit == "milliseconds":
        return F.timestamp_millis(c)
    raise ValueError(f"unit must be one of {UNITS}, got {unit!r}")
