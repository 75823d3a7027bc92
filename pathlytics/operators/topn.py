"""Top values of the daily dimension rollup, and the dashboard's panels.

Top-k is ``orderBy(...).limit(k)`` (a bounded top-k, no global sort) for one
dimension, and a per-dimension ``row_number`` with a rank bound (a window
group limit) for all panels at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pathlytics.functions.timefn import DAY_MS, in_range
from pathlytics.operators.rollups import (EVENT_DIMENSIONS, SESSION_DIMENSIONS, rollup_dimensions,
                                          rollup_entry_exit)
from pathlytics.operators.scope import site_filter

PANEL_DIMENSIONS = ["path", "title", "hostname", "referrer", "country", "city", "browser", "os", "device",
                    "entry", "exit", "language", "event"]
PANEL_SIZE = 8

# English display names of ISO country codes used on the dashboard (56 entries).
COUNTRY_NAMES = {
    "US": "United States", "GB": "United Kingdom", "DE": "Germany", "FR": "France",
    "NL": "Netherlands", "SE": "Sweden", "NO": "Norway", "DK": "Denmark",
    "FI": "Finland", "IS": "Iceland", "ES": "Spain", "IT": "Italy",
    "PT": "Portugal", "PL": "Poland", "CZ": "Czechia", "AT": "Austria",
    "CH": "Switzerland", "BE": "Belgium", "IE": "Ireland", "CA": "Canada",
    "AU": "Australia", "NZ": "New Zealand", "JP": "Japan", "CN": "China",
    "IN": "India", "BR": "Brazil", "MX": "Mexico", "RU": "Russia",
    "UA": "Ukraine", "TR": "Turkey", "ZA": "South Africa", "KR": "South Korea",
    "SG": "Singapore", "HK": "Hong Kong", "TW": "Taiwan", "ID": "Indonesia",
    "AR": "Argentina", "CL": "Chile", "CO": "Colombia", "GR": "Greece",
    "RO": "Romania", "HU": "Hungary", "BG": "Bulgaria", "HR": "Croatia",
    "SK": "Slovakia", "SI": "Slovenia", "EE": "Estonia", "LV": "Latvia",
    "LT": "Lithuania", "IL": "Israel", "AE": "UAE", "SA": "Saudi Arabia",
    "TH": "Thailand", "VN": "Vietnam", "PH": "Philippines", "MY": "Malaysia",
}


def _days_in_scope(dims: DataFrame, site_id: int, start_ms: int, end_ms: int) -> DataFrame:
    """Rows of whole days from start's day to end's day, both included."""
    return dims.filter(site_filter(site_id)
                       & F.col("bucket_day").between(start_ms // DAY_MS, end_ms // DAY_MS))


def _ranked_top(per_value: DataFrame, limit: int) -> DataFrame:
    top = per_value.orderBy(F.desc("count"), F.asc("value")).limit(limit)
    return top.select(F.row_number().over(Window.orderBy(F.desc("count"), F.asc("value"))).cast("int").alias("rank"),
                      "value", "count", "visitors")


def top_values(dims: DataFrame, dimension: str = "path", site_id: int = 0, start_ms: int = 0,
               end_ms: int = 0, limit: int = PANEL_SIZE) -> DataFrame:
    """The ``limit`` values of one dimension with the largest counts (ties by value, byte order)."""
    per_value = (_days_in_scope(dims, site_id, start_ms, end_ms).filter(F.col("dimension") == dimension)
                 .groupBy("value").agg(F.sum("pageviews").cast("long").alias("count"),
                                       F.sum("visitors").cast("long").alias("visitors")))
    return _ranked_top(per_value, limit)


def event_dimension_rollup(events: DataFrame, sessions: DataFrame, dimension: str, site_id: int,
                           start_ms: int, end_ms: int) -> DataFrame:
    """Daily rollup rows of one dimension computed straight from events (or sessions)."""
    first = (start_ms // DAY_MS) * DAY_MS
    stop = (end_ms // DAY_MS + 1) * DAY_MS
    if dimension in [d for d, _ in SESSION_DIMENSIONS]:
        scoped = sessions.filter(site_filter(site_id) & in_range("started_at", first, stop))
        return rollup_entry_exit(scoped, [dimension])
    if dimension not in [d for d, _, _ in EVENT_DIMENSIONS]:
        raise ValueError(f"unknown dimension {dimension!r}")
    scoped = events.filter(site_filter(site_id) & in_range("ts", first, stop))
    return rollup_dimensions(scoped, [dimension])


def event_top_values(events: DataFrame, sessions: DataFrame, dimension: str = "path", site_id: int = 0,
                     start_ms: int = 0, end_ms: int = 0, limit: int = PANEL_SIZE) -> DataFrame:
    """``top_values`` over rollup rows computed from stored events, for ranges the rollup lacks.

    Visitors are summed over days, as the rollup does (two days count twice).
    """
    rows = event_dimension_rollup(events, sessions, dimension, site_id, start_ms, end_ms)
    return top_values(rows, dimension, site_id, start_ms, end_ms, limit)


def country_label(code):
    """English country name for a code (upper-cased and trimmed), else the value itself."""
    key = F.upper(F.trim(code))
    names = F.create_map(*[F.lit(x) for kv in COUNTRY_NAMES.items() for x in kv])
    return F.coalesce(F.try_element_at(names, key), code)


def top_panels(dims: DataFrame, site_id: int = 0, start_ms: int = 0, end_ms: int = 0,
               geo_enabled: bool = True, size: int = PANEL_SIZE) -> DataFrame:
    """Top ``size`` values of each panel dimension, with bar percentages and labels.

    ``percent`` is count relative to the panel's largest count (at least 1).
    Devices are shown with a capital first letter, countries by name.
    """
    panels = [d for d in PANEL_DIMENSIONS if geo_enabled or d != "country"]
    per_value = (_days_in_scope(dims, site_id, start_ms, end_ms).filter(F.col("dimension").isin(panels))
                 .groupBy("dimension", "value")
                 .agg(F.sum("pageviews").cast("long").alias("count"), F.sum("visitors").cast("long").alias("visitors")))
    w = Window.partitionBy("dimension").orderBy(F.desc("count"), F.asc("value"))
    ranked = per_value.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= size)
    top = F.greatest(F.max("count").over(Window.partitionBy("dimension")), F.lit(1))
    label = (F.when(F.col("dimension") == "device",
                    F.concat(F.upper(F.substring("value", 1, 1)), F.substring("value", 2, 1 << 30)))
             .when(F.col("dimension") == "country", country_label(F.col("value")))
             .otherwise(F.col("value")))
    return ranked.select("dimension", F.col("rank").cast("int").alias("rank"), "value", label.alias("label"),
                         "count", "visitors", (F.col("count") / top * 100.0).alias("percent"))
