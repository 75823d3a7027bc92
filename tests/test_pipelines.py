"""Whole jobs on the bundled tables: idempotent stores, atomic ticks, stream equals batch."""

import os
import tempfile

from pyspark.sql import functions as F
from pathlytics.operators.sessions import build_sessions
from pathlytics.plans import ingest_jobs, maintenance_jobs
from pathlytics.plans import maintenance as M
from pathlytics.sources.tables import EVENT_COLUMNS, SESSION_COLUMNS, read_table


def fresh(label):
    return tempfile.mkdtemp(prefix=f"{label}-", dir=os.environ.get("TMPDIR", "/tmp"))


def rowset(df, cols):
    return sorted(tuple(bytes(v) if isinstance(v, (bytes, bytearray)) else v for v in r) for r in df.select(*cols).collect())


def test_event_store_append_is_idempotent(spark, small_root):
    events = read_table(spark, small_root, "tracked_events")
    props = read_table(spark, small_root, "event_props")
    path = fresh("store") + "/events"
    first = M.store_events(events.filter(F.col("ts") < "2026-05-17"), props, path).count()
    M.store_events(events, props, path)
    stored = M.store_events(events, props, path)
    assert first < events.count()
    assert stored.count() == events.count() == stored.select("event_id").distinct().count()
    n_props = props.dropDuplicates(["event_id", "key"]).join(events.select("event_id"), "event_id", "left_semi").count()
    assert stored.select(F.sum(F.size("props"))).first()[0] == n_props


def test_store_sessions_equals_build_and_replaces(spark, small_root):
    path = fresh("sessions")
    maintenance_jobs.store_sessions_job(spark, small_root, path)
    again = maintenance_jobs.store_sessions_job(spark, small_root, path)
    expected = build_sessions(read_table(spark, small_root, "tracked_events"))
    assert again.count() == expected.count() == again.select("session_id").distinct().count()


def test_ingest_rerun_and_rejects(spark, small_root):
    out = fresh("ingest")
    ingest_jobs.ingest_hits_job(spark, small_root, out)
    events = ingest_jobs.ingest_hits_job(spark, small_root, out)
    rejected = spark.read.parquet(f"{out}/rejected")
    hits = read_table(spark, small_root, "hits").select("event_id").distinct()
    assert events.count() == events.select("event_id").distinct().count()
    assert events.join(rejected, "event_id", "inner").count() == 0
    assert events.count() + rejected.count() == hits.count()
    sessions = spark.read.parquet(f"{out}/sessions")
    assert sessions.agg(F.sum("events")).first()[0] == events.count()
    first = events.groupBy("session_id").agg(F.min_by("event_id", F.struct("ts", "event_id")).alias("e"))
    assert first.filter(F.col("e") != F.col("session_id")).count() == 0
    for c in ["country", "url_path", "browser", "language"]:
        assert events.filter(F.col(c).isNull()).count() == 0


def test_tick_publishes_together_and_retention(spark, small_root):
    out = fresh("tick")
    summary = maintenance_jobs.rollup_tick_job(spark, small_root, retention_days=7, out_path=out)
    tables = {r.table: r.version for r in summary.collect()}
    assert set(tables) == {"hourly_stats", "daily_dims", "events", "event_props", "sessions"}
    assert len(set(tables.values())) == 1
    store = M.SnapshotStore(spark, out)
    kept = store.read("events")
    cutoff = M.retention_cutoff_ms("2026-05-24T12:30:00Z", 7)
    assert kept.filter(F.unix_millis("ts") < cutoff).count() == 0
    assert store.read("event_props").join(kept, "event_id", "left_anti").count() == 0
    hourly_before = read_table(spark, small_root, "hourly_stats").filter(F.col("bucket_hour") < 494050)
    assert rowset(store.read("hourly_stats").filter(F.col("bucket_hour") < 494050), hourly_before.columns) == \
        rowset(hourly_before, hourly_before.columns)


def test_retention_zero_keeps_everything(spark, small_root):
    events = read_table(spark, small_root, "tracked_events")
    kept, props, sessions = M.apply_retention(events, read_table(spark, small_root, "event_props"),
                                              build_sessions(events), 0, "2030-01-01T00:00:00Z")
    assert kept.count() == events.count()


def test_merge_in_two_batches_equals_once(spark, small_root):
    stored = read_table(spark, small_root, "tracked_events")
    path = fresh("merge") + "/new"
    ingest_jobs.enrich_events_job(spark, small_root).write.parquet(path)
    new = spark.read.parquet(path)
    once, _ = M.merge_sessions(stored, build_sessions(stored), new)
    half_a = new.filter(F.col("event_id") % 2 == 0)
    step1, added1 = M.merge_sessions(stored, build_sessions(stored), half_a)
    added1.select(*EVENT_COLUMNS).write.parquet(path + "-added")
    step1.write.parquet(path + "-step1")
    stored2 = stored.unionByName(spark.read.parquet(path + "-added"))
    step1 = spark.read.parquet(path + "-step1")
    twice, _ = M.merge_sessions(stored2, step1, new)
    assert rowset(once, SESSION_COLUMNS) == rowset(twice, SESSION_COLUMNS)
    assert once.agg(F.sum("events")).first()[0] == stored.count() + new.join(stored, "event_id", "left_anti").count()


def test_approx_visitors_within_bounds(spark, mid_root):
    from pathlytics.operators.reports import approx_site_visitors, approx_site_visitors_sketches, merge_visitor_sketches
    events = read_table(spark, mid_root, "tracked_events")
    exact = events.groupBy("website_id", F.to_date("ts").alias("day")).agg(F.countDistinct("visitor_hash").alias("n"))
    rows = approx_site_visitors(events).join(exact, ["website_id", "day"]).collect()
    errors = [abs(r.visitors_estimate - r.n) / r.n for r in rows]
    assert max(errors) <= 0.05 and sum(e <= 0.02 for e in errors) >= 0.95 * len(errors)
    merged = merge_visitor_sketches(approx_site_visitors_sketches(events)).collect()
    per_site = {r.website_id: r.n for r in events.groupBy("website_id")
                .agg(F.countDistinct("visitor_hash").alias("n")).collect()}
    assert all(abs(r.visitors_estimate - per_site[r.website_id]) <= 0.05 * per_site[r.website_id] for r in merged)


def test_site_kpis_laws(spark, small_root):
    kpis = ingest_jobs.site_kpis_from_hits_job(spark, small_root, fresh("kpis")).collect()
    assert kpis and all(r.bounces <= r.visits and r.visitors <= r.visits for r in kpis)
