"""Correcting the history in a lasting store, with the sessions and rollups that were built on it.

A correction rewrites only the days that it changes and publishes all tables
together, so reports never see corrected events beside uncorrected counts.
Rollup rows of hours and days whose events have (partly) expired stay as stored,
and so do sessions that began before the oldest kept event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathlytics.functions.timefn import DAY_MS, HOUR_MS, ms_to_date, ts_lit
from pathlytics.operators import corrections
from pathlytics.operators.rollups import rollup_all_dimensions, rollup_dimensions, rollup_hourly
from pathlytics.operators.sessions import build_sessions
from pathlytics.plans.sizing import broadcast_if_small
from pathlytics.plans.store import Change, LastingStore, dated
from pathlytics.session import scratch_path


def first_whole(store: LastingStore, bucket_ms: int) -> int:
    """The first hour or day bucket of which no event has expired."""
    return -(-store.notes.get("expired_before", 0) // bucket_ms)


def corrected_sessions(store: LastingStore, days: list[str], events: DataFrame) -> DataFrame:
    """The sessions of some days, rebuilt from all their corrected events."""
    stored = store.read("sessions", days)
    cut = stored.where(F.col("started_at") < ts_lit(store.notes.get("expired_before", 0)))
    return cut.unionByName(dated("sessions", build_sessions(events)).join(cut.select("session_id"), "session_id", "left_anti"))


def drop_resends(store: LastingStore, gap_ms: int = corrections.RESEND_GAP_MS) -> DataFrame:
    """Delete resent requests with their props and correct all counts; returns (event_id, website_id, kept_id) of each.

    The other events keep the session that they are in. A second run finds nothing.
    """
    path = scratch_path(store.spark, "resends")
    found = corrections.resends(store.read("tracked_events"), gap_ms)
    found.write.parquet(path)
    found = store.spark.read.schema(found.schema).parquet(path)
    days = [str(r.day) for r in found.select("day").distinct().collect()]
    if days:
        resent = broadcast_if_small(found.select("event_id"), 2_000_000)
        kept = lambda table: store.read(table, days).join(resent, "event_id", "left_anti")
        events = kept("tracked_events")
        # Three tables need the sessions, so they are built once and written.
        path = scratch_path(store.spark, "corrected-sessions")
        sessions = corrected_sessions(store, days, events)
        sessions.write.parquet(path)
        sessions = store.spark.read.schema(sessions.schema).parquet(path)
        recounted = {"hourly_stats": ("bucket_hour", HOUR_MS, rollup_hourly), "daily_dims": ("bucket_day", DAY_MS, rollup_all_dimensions)}
        changes = {"tracked_events": Change(events, days, dealt=True), "event_props": Change(kept("event_props"), days), "sessions": Change(sessions, days)}
        for table, (bucket, size, rollup) in recounted.items():
            whole = F.col(bucket) >= first_whole(store, size)
            rows = store.read(table, days).where(~whole).unionByName(dated(table, rollup(events, sessions).where(whole)))
            changes[table] = Change(rows, days)
        store.publish(changes)
    return found.select("event_id", "website_id", "kept_id")


def restate_referrers(store: LastingStore, sites: DataFrame, social: dict[str, str]) -> None:
    """Judge all stored referrers anew, by the sites' present domains and the given social patterns.

    Sessions take the values of their first event; the referrer rows of the daily
    rollup are counted anew. Sites that are not in ``sites`` keep what they have.
    Running it twice equals running it once.
    """
    def restated(days=None):
        rows = corrections.with_present_referrers(store.read("tracked_events", days), sites, social)
        same = F.col("new_class").eqNullSafe(F.col("ref_class")) & F.col("new_source").eqNullSafe(F.col("ref_source"))
        return rows.withColumns({"changed": ~same, "ref_class": F.col("new_class"), "ref_source": F.col("new_source")}).drop("new_class", "new_source")

    # The few columns that counting needs are written once. Filters on columns just derived would repeat all rules in each condition.
    path = scratch_path(store.spark, "restated")
    narrow = restated().select("website_id", "session_id", "visitor_hash", "ts", "ref_source", "changed", "part")
    narrow.write.parquet(path)
    narrow = store.spark.read.schema(narrow.schema).parquet(path)
    days = [r.part for r in narrow.where("changed").select("part").distinct().collect()]
    changes = {}
    if days:
        events = restated(days).drop("changed")
        changes = {"tracked_events": Change(events, days, dealt=True), "sessions": Change(corrected_sessions(store, days, events), days)}
    start = first_whole(store, DAY_MS) * DAY_MS
    since = [part for part in store.parts("daily_dims") if part >= str(ms_to_date(start))]
    counted = rollup_dimensions(narrow.where(F.col("ts") >= ts_lit(start)), ["referrer"])
    others = store.read("daily_dims", since).where(F.col("dimension") != "referrer")
    store.publish(changes | {"daily_dims": Change(others.unionByName(dated("daily_dims", counted)), since)})
