"""Dashboard ranges and the (site, time) filter every report starts from.

Ranges are resolved on the Spark driver from a handful of parameters (no data is
read); the filter is then a pair of literal bounds on ``ts`` that Parquet can
push down, plus the ``day`` partition bounds when the input is the
day-partitioned event store.
"""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathlytics.functions.timefn import DAY_MS, HOUR_MS, in_range, ms_to_date, to_ms, UTC

PRESET_DAYS = {"7d": 7, "30d": 30, "90d": 90}
_DATE = re.compile(r"^\d{4}-\d{2}-\d{2}$")


@dataclass(frozen=True)
class Range:
    start_ms: int
    end_ms: int
    interval: str  # "hour" or "day"

    @property
    def start_hour(self) -> int:
        return self.start_ms // HOUR_MS

    @property
    def end_hour(self) -> int:
        return self.end_ms // HOUR_MS

    @property
    def start_day(self) -> int:
        return self.start_ms // DAY_MS

    @property
    def end_day(self) -> int:
        return self.end_ms // DAY_MS


def _calendar_days_back(now_ms: int, days: int) -> int:
    now = dt.datetime.fromtimestamp(now_ms / 1000, tz=UTC)
    return to_ms(now - dt.timedelta(days=days))


def _parse_date(text: str | None) -> dt.date | None:
    if not text or not _DATE.match(text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def resolve_range(key: str, now, from_date: str | None = None, to_date: str | None = None) -> Range:
    """Resolve a dashboard range key to ``[start, end)`` in epoch ms and an interval.

    ``today`` runs from UTC midnight to now and ``24h`` over the last 24 hours,
    both hourly. ``7d``, ``30d`` and ``90d`` go back that many calendar days
    and are daily; an unknown key means ``7d``. ``custom`` runs from
    ``from_date`` 00:00:00.000 to ``to_date`` 23:59:59.999 UTC and is hourly
    when it spans at most 48 hours; a missing or malformed date, or an end
    before the start, falls back to ``7d``.
    """
    now_ms = to_ms(now)
    if key == "today":
        midnight = (now_ms // DAY_MS) * DAY_MS
        return Range(midnight, now_ms, "hour")
    if key == "24h":
        return Range(now_ms - 24 * HOUR_MS, now_ms, "hour")
    if key == "custom":
        start, end = _parse_date(from_date), _parse_date(to_date)
        if start is not None and end is not None and end >= start:
            start_ms = to_ms(start)
            end_ms = to_ms(end) + DAY_MS - 1
            return Range(start_ms, end_ms, "hour" if end_ms - start_ms <= 48 * HOUR_MS else "day")
        key = "7d"
    days = PRESET_DAYS.get(key, 7)
    return Range(_calendar_days_back(now_ms, days), now_ms, "day")


def site_filter(site_id: int, column: str = "website_id"):
    """Site scope: 0 means every website_id, deleted sites included."""
    return F.lit(True) if not site_id else (F.col(column) == F.lit(int(site_id)))


def filter_scope(events: DataFrame, site_id: int, start_ms: int, end_ms: int,
                 day_partitioned: bool = False) -> DataFrame:
    """Events of one site (0 = all) with ``start <= ts < end``, columns unchanged.

    With ``day_partitioned`` the matching ``day`` bounds are added so a scan of
    the day-partitioned event store reads only the days in range.
    """
    cond = site_filter(site_id) & in_range("ts", start_ms, end_ms)
    if day_partitioned:
        last = ms_to_date(max(start_ms, end_ms - 1))
        cond = cond & (F.col("day") >= F.lit(ms_to_date(start_ms))) & (F.col("day") <= F.lit(last))
    return events.filter(cond)
