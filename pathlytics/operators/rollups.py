"""Hourly and daily rollups of the event log.

* hourly: per (site, hour) pageviews, distinct visitors and sessions started
* daily dimensions: per (site, day, dimension, value) events, distinct
  sessions and distinct visitors, for twelve event dimensions plus entry and
  exit pages from the session table

All distinct counts are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathlytics.functions.timefn import day_bucket, hour_bucket

# Dimension name -> (source column, which event types count).
EVENT_DIMENSIONS = [
    ("path", "url_path", "pageview"),
    ("title", "page_title", "pageview"),
    ("hostname", "hostname", "any"),
    ("country", "country", "any"),
    ("region", "region", "any"),
    ("city", "city", "any"),
    ("browser", "browser", "any"),
    ("os", "os", "any"),
    ("device", "device", "any"),
    ("referrer", "ref_source", "any"),
    ("language", "language", "any"),
    ("event", "name", "custom"),
]
SESSION_DIMENSIONS = [("entry", "entry_path"), ("exit", "exit_path")]
ALL_DIMENSIONS = [d for d, _, _ in EVENT_DIMENSIONS] + [d for d, _ in SESSION_DIMENSIONS]
DIM_COLUMNS = ["website_id", "bucket_day", "dimension", "value", "pageviews", "sessions", "visitors"]
# How many parts a site's day is dealt into, so that a busy one is not counted by a single task.
DAY_SHARES = 8
HOURLY_COLUMNS = ["website_id", "bucket_hour", "pageviews", "visitors", "sessions"]


def rollup_hourly(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per (site, hour with any event): pageviews, distinct visitors, sessions started.

    ``sessions`` is the session table the start counts come from; only its
    rows whose (site, start hour) has an event in ``events`` are counted.
    """
    stats = (events.select("website_id", hour_bucket("ts").alias("bucket_hour"), "type", "visitor_hash")
             .groupBy("website_id", "bucket_hour")
             .agg(F.count_if(F.col("type") == 0).alias("pageviews"),
                  F.countDistinct("visitor_hash").alias("visitors")))
    starts = (sessions.select("website_id", hour_bucket("started_at").alias("bucket_hour"))
              .groupBy("website_id", "bucket_hour").agg(F.count(F.lit(1)).alias("sessions")))
    return (stats.join(starts, ["website_id", "bucket_hour"], "left")
            .select("website_id", "bucket_hour",
                    F.col("pageviews").cast("long"), F.col("visitors").cast("long"),
                    F.coalesce("sessions", F.lit(0)).cast("long").alias("sessions")))


def _dealt(rows: DataFrame, counted: str) -> DataFrame:
    """All rows of a site's day that agree in ``counted`` in one partition, and those of one day in a few (adds ``share``).

    With a day in few partitions, most rows of a value are added up before the counts are shuffled.
    """
    keys = ["website_id", "bucket_day", "share"]
    return rows.withColumn("share", F.pmod(F.xxhash64(counted), F.lit(DAY_SHARES)).cast("int")).repartition(*keys)


def _event_dimension_rows(events: DataFrame, dimensions, counted: str, *others: str) -> DataFrame:
    """One row per (event, counted dimension with a non-empty value), dealt by ``counted``; ``others`` are kept too."""
    wanted = [entry for entry in EVENT_DIMENSIONS if dimensions is None or entry[0] in dimensions]
    entries = []
    for dim, column, types in wanted:
        cond = F.col(column).isNotNull() & (F.col(column) != "")
        if types == "pageview":
            cond = cond & (F.col("type") == 0)
        elif types == "custom":
            cond = cond & (F.col("type") == 1)
        entries.append(F.when(cond, F.struct(F.lit(dim).alias("dimension"), F.col(column).alias("value"))))
    read = [column for _, column, _ in wanted] + ["type"] * any(types != "any" for _, _, types in wanted)
    dealt = _dealt(events.select("website_id", day_bucket("ts").alias("bucket_day"), counted, *others, *read), counted)
    return (dealt.select("website_id", "bucket_day", "share", counted, *others, F.inline(F.array(*entries)))
            .filter(F.col("dimension").isNotNull()))


def _sessions_are_shared(events: DataFrame) -> bool:
    """Whether some session has events of several visitors on one site and day, which no sessionized log has."""
    session = ["website_id", "bucket_day", "session_id"]
    owners = (events.filter(F.col("session_id").isNotNull())
              .select("website_id", day_bucket("ts").alias("bucket_day"), "session_id", "visitor_hash").distinct())
    return owners.groupBy(*session).count().filter("count > 1").limit(1).count() > 0


def rollup_dimensions(events: DataFrame, dimensions=None) -> DataFrame:
    """Per (site, day, dimension, value): events counted, distinct sessions, distinct visitors.

    path and title count pageviews; event counts custom events; the other nine
    dimensions count both types. Values are compared exactly; '' and NULL are
    skipped.

    The events are shuffled once by visitor, before they become a row for each
    dimension. A visitor's sessions are then whole within a partition too, so only
    the counts of each value are shuffled again. Should visitors share a session,
    sessions are counted from a shuffle of their own.
    """
    key, none = ["website_id", "bucket_day", "dimension", "value"], F.lit(0).cast("long")
    one_if = lambda column: F.col(column).isNotNull().cast("long")
    shared = _sessions_are_shared(events)
    rows = _event_dimension_rows(events, dimensions, "visitor_hash", *["session_id"] * (not shared))
    if shared:
        counts = (rows.groupBy(*key, "share", "visitor_hash").agg(F.count(F.lit(1)).alias("pageviews"))
                  .select(*key, "pageviews", none.alias("sessions"), one_if("visitor_hash").alias("visitors")))
        by_session = _event_dimension_rows(events, dimensions, "session_id").select(*key, "share", "session_id").distinct()
        counts = counts.unionByName(by_session.select(*key, none.alias("pageviews"), one_if("session_id").alias("sessions"), none.alias("visitors")))
    else:
        counts = (rows.groupBy(*key, "share", "visitor_hash", "session_id").agg(F.count(F.lit(1)).alias("pageviews"))
                  .groupBy(*key, "share", "visitor_hash").agg(F.sum("pageviews").alias("pageviews"), F.count("session_id").alias("sessions"))
                  .select(*key, "pageviews", "sessions", one_if("visitor_hash").alias("visitors")))
    return counts.groupBy(*key).agg(*[F.sum(c).alias(c) for c in ("pageviews", "sessions", "visitors")]).select(*DIM_COLUMNS)


def rollup_entry_exit(sessions: DataFrame, dimensions=None) -> DataFrame:
    """Entry and exit pages per (site, start day): session count twice, distinct visitors."""
    wanted = dimensions or [d for d, _ in SESSION_DIMENSIONS]
    entries = [F.struct(F.lit(d).alias("dimension"), F.col(c).alias("value"))
               for d, c in SESSION_DIMENSIONS if d in wanted]
    key = ["website_id", "bucket_day", "dimension", "value"]
    dealt = _dealt(sessions.select("website_id", day_bucket("started_at").alias("bucket_day"), "visitor_hash",
                                   *[c for d, c in SESSION_DIMENSIONS if d in wanted]), "visitor_hash")
    by_visitor = (dealt.select("website_id", "bucket_day", "share", "visitor_hash", F.inline(F.array(*entries)))
                  .filter(F.col("value").isNotNull() & (F.col("value") != ""))
                  .groupBy(*key, "share", "visitor_hash").agg(F.count(F.lit(1)).alias("pageviews")))
    return (by_visitor.groupBy(*key).agg(F.sum("pageviews").alias("pageviews"), F.count("visitor_hash").alias("visitors"))
            .select("website_id", "bucket_day", "dimension", "value", "pageviews",
                    F.col("pageviews").alias("sessions"), "visitors"))


def rollup_all_dimensions(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """The full daily table: the twelve event dimensions plus entry and exit."""
    return rollup_dimensions(events).unionByName(rollup_entry_exit(sessions))
