"""Time helpers. All buckets are integers derived from epoch milliseconds (UTC)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_MS = 3_600_000
DAY_MS = 86_400_000
UTC = dt.timezone.utc


def epoch_ms(col: Column | str) -> Column:
    """Timestamp to epoch milliseconds (microseconds are dropped)."""
    return F.unix_millis(F.col(col) if isinstance(col, str) else col)


def hour_bucket(col: Column | str) -> Column:
    return F.floor(epoch_ms(col) / F.lit(HOUR_MS)).cast("long")


def day_bucket(col: Column | str) -> Column:
    return F.floor(epoch_ms(col) / F.lit(DAY_MS)).cast("long")


def ts_lit(ms: int) -> Column:
    """A timestamp literal for an epoch-ms instant (folds to a constant, so it is pushed down)."""
    return F.lit(to_datetime(ms))


def to_ms(value: dt.datetime | dt.date | str | int) -> int:
    """Epoch ms of a UTC instant given as datetime, date, ISO text or ms."""
    if isinstance(value, int):
        return value
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=UTC)
        return int(round(value.timestamp() * 1000))
    if isinstance(value, dt.date):
        return to_ms(dt.datetime(value.year, value.month, value.day, tzinfo=UTC))
    raise TypeError(f"not an instant: {value!r}")


def to_datetime(ms: int) -> dt.datetime:
    return dt.datetime.fromtimestamp(ms / 1000, tz=UTC)


def ms_to_date(ms: int) -> dt.date:
    return to_datetime(ms).date()


def in_range(ts: Column | str, start_ms: int, end_ms: int) -> Column:
    """``start <= ts < end`` on the raw timestamp column, so Parquet can skip row groups."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return (c >= ts_lit(start_ms)) & (c < ts_lit(end_ms))
