"""Explicit schemas of every table the library reads or writes, and a reader.

Nothing is inferred: a file that lacks a column (written before the column
existed) reads it as NULL, and a wrong type fails loudly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

HITS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("kind", T.StringType()),
    T.StructField("collect_token", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("query", T.StringType()),
    T.StructField("remote_addr", T.StringType()),
    T.StructField("real_ip_header", T.StringType()),
    T.StructField("user_agent", T.StringType()),
    T.StructField("accept_language", T.StringType()),
    T.StructField("referer", T.StringType()),
    T.StructField("edge_country", T.StringType()),
])

_EVENT_FIELDS = [
    ("event_id", T.LongType()), ("website_id", T.LongType()), ("session_id", T.LongType()),
    ("visitor_hash", T.BinaryType()), ("ts", T.TimestampType()), ("day", T.DateType()),
    ("type", T.IntegerType()), ("name", T.StringType()), ("url_path", T.StringType()),
    ("page_title", T.StringType()), ("hostname", T.StringType()), ("referrer", T.StringType()),
    ("ref_class", T.IntegerType()), ("ref_source", T.StringType()),
    ("utm_source", T.StringType()), ("utm_medium", T.StringType()), ("utm_campaign", T.StringType()),
    ("utm_term", T.StringType()), ("utm_content", T.StringType()),
    ("browser", T.StringType()), ("browser_ver", T.StringType()), ("os", T.StringType()),
    ("device", T.StringType()), ("screen_bucket", T.StringType()), ("language", T.StringType()),
    ("country", T.StringType()), ("region", T.StringType()), ("city", T.StringType()),
    ("lcp", T.DoubleType()), ("inp", T.DoubleType()), ("cls", T.DoubleType()),
    ("ttfb", T.DoubleType()), ("val", T.DoubleType()),
]

TRACKED_EVENTS = T.StructType([T.StructField(n, t) for n, t in _EVENT_FIELDS])
EVENT_COLUMNS = [n for n, _ in _EVENT_FIELDS]
PROPS_TYPE = T.MapType(T.StringType(), T.StringType())
STORED_EVENTS = T.StructType(TRACKED_EVENTS.fields + [T.StructField("props", PROPS_TYPE)])
# Enriched events before sessionizing have every stored column but session_id.
ENRICHED_COLUMNS = [c for c in EVENT_COLUMNS if c != "session_id"] + ["props"]

EVENT_PROPS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])

SESSIONS = T.StructType([
    T.StructField("session_id", T.LongType()), T.StructField("website_id", T.LongType()),
    T.StructField("visitor_hash", T.BinaryType()), T.StructField("day", T.DateType()),
    T.StructField("started_at", T.TimestampType()), T.StructField("last_seen_at", T.TimestampType()),
    T.StructField("entry_path", T.StringType()), T.StructField("exit_path", T.StringType()),
    T.StructField("pageviews", T.LongType()), T.StructField("events", T.LongType()),
    T.StructField("is_bounce", T.IntegerType()), T.StructField("country", T.StringType()),
    T.StructField("city", T.StringType()), T.StructField("browser", T.StringType()),
    T.StructField("os", T.StringType()), T.StructField("device", T.StringType()),
    T.StructField("ref_class", T.IntegerType()), T.StructField("ref_source", T.StringType()),
])
SESSION_COLUMNS = [f.name for f in SESSIONS.fields]

SITES = T.StructType([
    T.StructField("website_id", T.LongType()), T.StructField("name", T.StringType()),
    T.StructField("domain", T.StringType()), T.StructField("collect_token", T.StringType()),
    T.StructField("is_public", T.IntegerType()), T.StructField("created_at", T.TimestampType()),
])

SALTS = T.StructType([
    T.StructField("day", T.DateType()), T.StructField("value", T.BinaryType()),
    T.StructField("created_at", T.TimestampType()),
])

GEO_RANGES = T.StructType([
    T.StructField("ip_start", T.BinaryType()), T.StructField("ip_end", T.BinaryType()),
    T.StructField("country", T.StringType()), T.StructField("region", T.StringType()),
    T.StructField("city", T.StringType()),
])

TRUSTED_PROXIES = T.StructType([
    T.StructField("position", T.IntegerType()), T.StructField("entry", T.StringType()),
])

FUNNELS = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("website_id", T.LongType()),
    T.StructField("name", T.StringType()), T.StructField("steps_json", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

HOURLY_STATS = T.StructType([
    T.StructField("website_id", T.LongType()), T.StructField("bucket_hour", T.LongType()),
    T.StructField("pageviews", T.LongType()), T.StructField("visitors", T.LongType()),
    T.StructField("sessions", T.LongType()),
])

DAILY_DIMS = T.StructType([
    T.StructField("website_id", T.LongType()), T.StructField("bucket_day", T.LongType()),
    T.StructField("dimension", T.StringType()), T.StructField("value", T.StringType()),
    T.StructField("pageviews", T.LongType()), T.StructField("sessions", T.LongType()),
    T.StructField("visitors", T.LongType()),
])

SCHEMAS = {
    "hits": HITS,
    "tracked_events": TRACKED_EVENTS,
    "event_props": EVENT_PROPS,
    "sites": SITES,
    "salts": SALTS,
    "geo_ranges": GEO_RANGES,
    "trusted_proxies": TRUSTED_PROXIES,
    "funnels": FUNNELS,
    "hourly_stats": HOURLY_STATS,
    "daily_dims": DAILY_DIMS,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with the table's explicit schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read the table's files in ``root`` as a file stream with the explicit schema.

    The table is one file, several files named ``<name>*.parquet``, or a folder of
    part files; new files are picked up as new micro-batches.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{root.rstrip('/')}/{name}*.parquet")
