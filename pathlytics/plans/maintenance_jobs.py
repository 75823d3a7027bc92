"""Maintenance jobs over a folder of tables: ``job(spark, root) -> DataFrame``.

Each job writes what it maintains under a fresh folder of the checkpoint root
(or ``out_path``) and returns the table read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pathlytics.functions.timefn import DAY_MS, HOUR_MS, to_ms
from pathlytics.operators import funnels as funnel_ops
from pathlytics.operators import reports, topn
from pathlytics.operators.dashboards import site_dashboards
from pathlytics.operators.scope import resolve_range
from pathlytics.operators.sessions import build_session_facts, build_session_pages, build_sessions
from pathlytics.plans import ingest as I
from pathlytics.plans import maintenance as M
from pathlytics.session import ensure_utc, scratch_path
from pathlytics.sources.tables import EVENT_COLUMNS, SESSION_COLUMNS, read_table

TICK_NOW = "2026-05-24T12:30:00Z"
NOW = "2026-05-24T12:00:00Z"
EXPIRY_INSTANT = "2026-05-10T12:00:00Z"
FIRST_WHOLE_DAY = "2026-05-11T00:00:00Z"


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, root, name)


def store_events_job(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Append stored events with their props to a day-partitioned event store; read it back."""
    path = out_path or scratch_path(spark, "event-store")
    return M.store_events(_t(spark, root, "tracked_events"), _t(spark, root, "event_props"), path)


def store_sessions_job(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Write the session table of the stored events, partitioned by day; read it back."""
    path = out_path or scratch_path(spark, "sessions")
    return M.store_sessions(_t(spark, root, "tracked_events"), path)


def _enriched_new(spark, root) -> DataFrame:
    return I.enrich_events(_t(spark, root, "hits"), _t(spark, root, "sites"), _t(spark, root, "salts"),
                           _t(spark, root, "geo_ranges"), _t(spark, root, "trusted_proxies"))


def merge_sessions_job(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Stitch the hit log's new events onto the stored sessions; write and return the session table."""
    stored = _t(spark, root, "tracked_events")
    out = out_path or scratch_path(spark, "merged")
    # The enriched batch is used several times below; write it once and read it back.
    _enriched_new(spark, root).write.mode("overwrite").parquet(f"{out}/enriched")
    new = spark.read.parquet(f"{out}/enriched")
    sessions, _ = M.merge_sessions(stored, build_sessions(stored), new, f"{out}/new_events")
    M.write_sessions(sessions, f"{out}/sessions")
    return spark.read.parquet(f"{out}/sessions").select(*SESSION_COLUMNS)


def apply_retention_job(spark: SparkSession, root: str, days: int = 7, now: str = NOW,
                        out_path: str | None = None) -> DataFrame:
    """Retention: keep events, props and sessions newer than ``days`` days; return the kept events."""
    events = _t(spark, root, "tracked_events")
    kept, props, sessions = M.apply_retention(events, _t(spark, root, "event_props"), build_sessions(events),
                                              days, now)
    store = M.SnapshotStore(spark, out_path or scratch_path(spark, "retained"))
    store.publish({"events": kept, "event_props": props, "sessions": sessions},
                  {"events": ["day"], "sessions": ["day"]})
    return store.read("events").select(*EVENT_COLUMNS)


def rotate_salts_job(spark: SparkSession, root: str, now: str = "2026-06-01T00:05:00Z",
                     store_path: str | None = None) -> DataFrame:
    """Daily salt rotation into a salt store; returns the rotated salt table."""
    return M.rotated_salts(spark, _t(spark, root, "salts"), store_path or scratch_path(spark, "salt-store"), now)


def _publish_one(spark, name: str, df: DataFrame, out_path: str | None) -> DataFrame:
    store = M.SnapshotStore(spark, out_path or scratch_path(spark, name))
    store.publish({name: df})
    return store.read(name)


def refresh_hourly_rollup_job(spark: SparkSession, root: str, now: str = TICK_NOW,
                              out_path: str | None = None) -> DataFrame:
    """Rollup tick for the hourly table: rebuild the trailing three hours, keep older buckets."""
    events = _t(spark, root, "tracked_events")
    from_hour, _ = M.tick_bounds(now)
    table = M.refresh_hourly(_t(spark, root, "hourly_stats"), events, build_session_facts(events), from_hour)
    return _publish_one(spark, "hourly_stats", table, out_path)


def refresh_dim_rollup_job(spark: SparkSession, root: str, now: str = TICK_NOW,
                           out_path: str | None = None) -> DataFrame:
    """Rollup tick for the dimension table: rebuild yesterday and today, keep older days."""
    events = _t(spark, root, "tracked_events")
    _, from_day = M.tick_bounds(now)
    table = M.refresh_dims(_t(spark, root, "daily_dims"), events, build_session_pages(events), from_day)
    return _publish_one(spark, "daily_dims", table, out_path)


def backfill_hourly_rollup_job(spark: SparkSession, root: str, since: str = EXPIRY_INSTANT,
                               out_path: str | None = None) -> DataFrame:
    """Rebuild every hourly bucket the stored events fully cover; keep expired history."""
    events = _t(spark, root, "tracked_events")
    table = M.refresh_hourly(_t(spark, root, "hourly_stats"), events, build_session_facts(events),
                             to_ms(since) // HOUR_MS)
    return _publish_one(spark, "hourly_stats", table, out_path)


def backfill_dim_rollup_job(spark: SparkSession, root: str, since: str = FIRST_WHOLE_DAY,
                            out_path: str | None = None) -> DataFrame:
    """Rebuild every day bucket the stored events fully cover; keep expired history."""
    events = _t(spark, root, "tracked_events")
    table = M.refresh_dims(_t(spark, root, "daily_dims"), events, build_session_pages(events), to_ms(since) // DAY_MS)
    return _publish_one(spark, "daily_dims", table, out_path)


def rollup_tick_job(spark: SparkSession, root: str, now: str = TICK_NOW, retention_days: int = 0,
                    out_path: str | None = None) -> DataFrame:
    """The maintenance tick: refresh both rollups and apply retention, published together.

    Returns one row per published table: (table, version, rows).
    """
    events = _t(spark, root, "tracked_events")
    sessions = build_sessions(events)
    from_hour, from_day = M.tick_bounds(now)
    hourly = M.refresh_hourly(_t(spark, root, "hourly_stats"), events, sessions, from_hour)
    dims = M.refresh_dims(_t(spark, root, "daily_dims"), events, sessions, from_day)
    kept, props, kept_sessions = M.apply_retention(events, _t(spark, root, "event_props"), sessions,
                                                   retention_days, now)
    store = M.SnapshotStore(spark, out_path or scratch_path(spark, "tick"))
    manifest = store.publish({"hourly_stats": hourly, "daily_dims": dims, "events": kept, "event_props": props,
                              "sessions": kept_sessions}, {"events": ["day"], "sessions": ["day"]})
    parts = [store.read(t).select(F.lit(t).alias("table"), F.lit(v).alias("version"))
             .groupBy("table", "version").agg(F.count(F.lit(1)).alias("rows")) for t, v in sorted(manifest.items())]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dashboard_job(spark: SparkSession, root: str, site_id: int = 0, key: str = "7d", now: str = NOW,
                  from_date: str | None = None, to_date: str | None = None) -> DataFrame:
    """The full dashboard for one site and range in one run, as (section, row_no, data) rows.

    Sections: summary, series (hourly or daily by the range), panels (one row per
    dimension and rank), vitals, live and funnel (the site's newest saved funnel). ``data`` is a JSON
    object per row.
    """
    r = resolve_range(key, now, from_date, to_date)
    events = _t(spark, root, "tracked_events")
    # Expired days come from the stored rollups, later ones from events.
    stats, dims = backfill_hourly_rollup_job(spark, root), backfill_dim_rollup_job(spark, root)
    series = (reports.timeseries_hourly if r.interval == "hour" else reports.timeseries_daily)(
        stats, site_id, r.start_ms, r.end_ms)
    live = reports.realtime_visitors(events, to_ms(now), site_id).agg(
        F.coalesce(F.sum("visitors"), F.lit(0)).cast("long").alias("visitors"))
    funnels = _t(spark, root, "funnels")
    if site_id:
        funnels = funnels.filter(F.col("website_id") == site_id)
    newest = funnels.orderBy(F.desc("created_at"), F.desc("id")).limit(1)
    funnel_rows = funnel_ops.saved_funnels(newest, events.filter(
        (F.lit(site_id) == 0) | (F.col("website_id") == site_id)), r.start_ms, r.end_ms, latest_only=False)
    sections = {
        "summary": (reports.summary(events, build_session_facts(events), site_id, r.start_ms, r.end_ms), []),
        "series": (series, ["bucket_start"]),
        "panels": (topn.top_panels(dims, site_id, r.start_ms, r.end_ms), ["dimension", "rank"]),
        "vitals": (reports.web_vitals(events, site_id, r.start_ms, r.end_ms), []),
        "live": (live, []),
        "funnel": (funnel_rows, ["step_no"]),
    }
    out = None
    for name, (df, order) in sections.items():
        w = Window.orderBy(*order) if order else Window.orderBy(F.lit(1))
        rows = df.select(F.lit(name).alias("section"), F.row_number().over(w).cast("int").alias("row_no"),
                         F.to_json(F.struct(*df.columns)).alias("data"))
        out = rows if out is None else out.unionByName(rows)
    return out


def site_dashboards_job(spark: SparkSession, root: str, key: str = "30d", now: str = NOW) -> DataFrame:
    """Series and panels of every registered site over one range, from rollup history completed with recent events."""
    r = resolve_range(key, now)
    return site_dashboards(_t(spark, root, "sites"), backfill_hourly_rollup_job(spark, root), backfill_dim_rollup_job(spark, root),
                           r.start_ms, r.end_ms)
