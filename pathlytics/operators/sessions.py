"""Visits: assigning events to sessions, and one row per session.

A session is a run of events of one site, visitor and UTC day in which each
event follows the previous one by less than the gap (30 minutes). Its id is
the event_id of its first event, ordered by (ts, event_id).

Sessionizing is a prefix scan over each (site, visitor, day). A plain window
over that key would put a hot visitor (a bot, a shared NAT address) into one
task, so the scan runs in two levels: one small summary of each (key, time
chunk) carries the state across chunk borders, and events meet the summary of
their chunk. Events are shuffled once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pathlytics.functions.timefn import epoch_ms

SESSION_GAP_MS = 1_800_000
CHUNK_MS = 600_000
VISIT_KEY = ["website_id", "visitor_hash", "day"]


def _scan(df: DataFrame, gap_ms: int, key: list[str] = VISIT_KEY, fixed: str | None = None) -> DataFrame:
    """Shared two-level scan over the events of each ``key``.

    ``fixed`` names a column with the session id that an event keeps (stored events
    do) or NULL. Any other event opens a session when it is the first of its key or
    follows the previous event by ``gap_ms`` or more; otherwise it takes the session
    of the previous event. Adds ``session_id``.
    """
    if gap_ms <= 0:
        return df.withColumn("session_id", F.coalesce(fixed, "event_id") if fixed else F.col("event_id"))
    ck = key + ["_chunk"]
    # No chunk is longer than the gap, so only the first event of a chunk can open a session.
    df = df.withColumn("_ms", epoch_ms("ts")).withColumn("_chunk", F.floor(F.col("_ms") / min(CHUNK_MS, gap_ms)))
    order = F.struct("_ms", "event_id")
    kept = F.col(fixed) if fixed else F.lit(None).cast("long")
    by_chunk = Window.partitionBy(*key).orderBy("_chunk")
    chunks = df.groupBy(*ck).agg(F.min(order).alias("_first"), F.max("_ms").alias("_last_ms"),
                                 *([F.max_by(kept, F.when(kept.isNotNull(), order)).alias("_last_kept")] if fixed else []))
    before = F.lag("_last_ms").over(by_chunk)
    opened = F.when(before.isNull() | (F.col("_first._ms") - before >= gap_ms), F.col("_first.event_id"))
    chunks = chunks.select(*ck, opened.alias("_opened"), (F.col("_last_kept") if fixed else kept).alias("_last_kept"))
    # The session that a chunk's events are in until one of them has an id of its own.
    earlier = by_chunk.rowsBetween(Window.unboundedPreceding, -1)
    carried = F.last(F.coalesce("_last_kept", "_opened"), ignorenulls=True).over(earlier)
    df = df.join(chunks.select(*ck, F.coalesce("_opened", carried).alias("_session")), ck, "inner")
    session = F.col("_session")
    if fixed:
        so_far = Window.partitionBy(*ck).orderBy("_ms", "event_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        session = F.coalesce(F.last(kept, ignorenulls=True).over(so_far), session)
    return df.withColumn("session_id", session).drop("_ms", "_chunk", "_session")


def sessionize(events: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Give each event the id of its session (adds ``session_id``).

    Events are grouped by (website_id, visitor_hash, day) and ordered by
    (ts, event_id); a gap of ``gap_ms`` or more opens a new session. Custom
    events count like pageviews. Input order does not matter.
    """
    base = events.drop("session_id") if "session_id" in events.columns else events
    return _scan(base, gap_ms)


def runs(events: DataFrame, key: list[str], gap_ms: int) -> DataFrame:
    """Give each event the id of the first event of its run (adds ``session_id``).

    Events that agree in ``key``, ordered by (ts, event_id), form a run while each
    follows the one before it by less than ``gap_ms``, across midnight too.
    """
    return _scan(events, gap_ms, key)


def stitch_sessions(stored: DataFrame, new: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Sessionize new events against stored ones whose sessions are fixed.

    ``stored`` carries ``session_id``; ``new`` does not. A new event joins the
    session of the event just before it (stored or new) when that one is less
    than ``gap_ms`` earlier, else it opens a session with its own id. Stored
    events keep their ids. Returns both, with ``_is_new`` marking new rows.
    """
    cols = [c for c in stored.columns if c != "session_id"]
    s = stored.select(*cols, F.col("session_id").alias("_fixed"), F.lit(False).alias("_is_new"))
    n = new.select(*cols, F.lit(None).cast("long").alias("_fixed"), F.lit(True).alias("_is_new"))
    return _scan(s.unionByName(n), gap_ms, fixed="_fixed").drop("_fixed")


def build_sessions(events: DataFrame) -> DataFrame:
    """One row per session_id from its events (all partial-aggregatable, so hot sessions are safe).

    First-event fields (site, visitor, day, entry path, country, city, browser,
    os, device, referrer) come from the earliest event by (ts, event_id), even
    a custom one. Exit path is the last pageview's path, else the entry path.
    A session with at most one pageview is a bounce. NULL text becomes ''.
    """
    order = F.struct("ts", "event_id")
    is_pv = F.col("type") == 0
    first = F.struct(
        "website_id", "visitor_hash", "day",
        F.coalesce("url_path", F.lit("")).alias("entry_path"),
        F.coalesce("country", F.lit("")).alias("country"),
        F.coalesce("city", F.lit("")).alias("city"),
        F.coalesce("browser", F.lit("")).alias("browser"),
        F.coalesce("os", F.lit("")).alias("os"),
        F.coalesce("device", F.lit("")).alias("device"),
        F.coalesce("ref_class", F.lit(0)).alias("ref_class"),
        F.coalesce("ref_source", F.lit("")).alias("ref_source"),
    )
    agg = events.groupBy("session_id").agg(
        F.min_by(first, order).alias("f"),
        F.min("ts").alias("started_at"),
        F.max("ts").alias("last_seen_at"),
        F.count_if(is_pv).alias("pageviews"),
        F.count(F.lit(1)).alias("events"),
        F.max_by(F.coalesce("url_path", F.lit("")), F.when(is_pv, order)).alias("_last_pv_path"),
    )
    return agg.select(
        "session_id", "f.website_id", "f.visitor_hash", "f.day", "started_at", "last_seen_at",
        "f.entry_path",
        F.when(F.col("pageviews") > 0, F.col("_last_pv_path")).otherwise(F.col("f.entry_path")).alias("exit_path"),
        F.col("pageviews").cast("long").alias("pageviews"),
        F.col("events").cast("long").alias("events"),
        F.when(F.col("pageviews") <= 1, 1).otherwise(0).cast("int").alias("is_bounce"),
        "f.country", "f.city", "f.browser", "f.os", "f.device",
        F.col("f.ref_class").cast("int").alias("ref_class"), "f.ref_source",
    )


def session_duration_ms(sessions: DataFrame) -> Column:
    return epoch_ms("last_seen_at") - epoch_ms("started_at")


def build_session_facts(events: DataFrame) -> DataFrame:
    """The session columns headline figures need, from the fewest event columns.

    (session_id, website_id, visitor_hash, day, started_at, last_seen_at,
    pageviews, events, is_bounce), with the same rules as ``build_sessions``;
    reading only seven event columns keeps the scan and the shuffle narrow.
    """
    order = F.struct("ts", "event_id")
    agg = events.groupBy("session_id").agg(
        F.min_by(F.struct("website_id", "visitor_hash", "day"), order).alias("f"),
        F.min("ts").alias("started_at"), F.max("ts").alias("last_seen_at"),
        F.count_if(F.col("type") == 0).alias("pageviews"), F.count(F.lit(1)).alias("events"))
    return agg.select("session_id", "f.website_id", "f.visitor_hash", "f.day", "started_at", "last_seen_at",
                      F.col("pageviews").cast("long"), F.col("events").cast("long"),
                      F.when(F.col("pageviews") <= 1, 1).otherwise(0).cast("int").alias("is_bounce"))


def build_session_pages(events: DataFrame) -> DataFrame:
    """(session_id, website_id, visitor_hash, started_at, entry_path, exit_path), as ``build_sessions`` has them.

    What counting entry and exit pages needs, so that the shuffle stays narrow.
    """
    order, path = F.struct("ts", "event_id"), F.coalesce("url_path", F.lit(""))
    agg = events.groupBy("session_id").agg(
        F.min_by(F.struct("website_id", "visitor_hash", path.alias("entry_path")), order).alias("f"), F.min("ts").alias("started_at"),
        F.max_by(path, F.when(F.col("type") == 0, order)).alias("_last_pv_path"))
    return agg.select("session_id", "f.website_id", "f.visitor_hash", "started_at", "f.entry_path",
                      F.coalesce("_last_pv_path", "f.entry_path").alias("exit_path"))
