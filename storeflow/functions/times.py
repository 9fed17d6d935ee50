"""Run-time and as-of literals as columns, independent of the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def run_ts_column(run_ts=None) -> Column:
    """The run time as a UTC timestamp column.

    ``None`` means the wall clock at query start; text is read as a UTC
    instant; a ``datetime`` without zone is taken as UTC.
    """
    if run_ts is None:
        return F.current_timestamp()
    if isinstance(run_ts, Column):
        return run_ts
    if isinstance(run_ts, dt.datetime):
        if run_ts.tzinfo is not None:
            run_ts = run_ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
        run_ts = run_ts.isoformat(sep=" ")
    return F.lit(f"{run_ts}+00:00").cast("timestamp")


def local_time_column(value) -> Column:
    """A zone-free timestamp literal from text such as '2025-01-01 00:00:00'."""
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        value = value.replace(tzinfo=None).isoformat(sep=" ")
    return F.lit(value).cast("timestamp_ntz")
