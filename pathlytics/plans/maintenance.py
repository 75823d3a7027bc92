"""Table maintenance: the event store, sessions, rollup refresh, retention, salts.

Plain Parquet has no transactions, so every job here is written to be safe to
rerun and to publish atomically:

* the event store is day-partitioned and appends are idempotent: a batch is
  de-duplicated and anti-joined against the event ids already stored in the
  days it touches (a partition-pruned read), so a replayed or overlapping
  batch adds nothing twice;
* derived tables (sessions, rollups, retained events) are written as new
  snapshot versions; a tick commits by writing one manifest that names every
  table's version, so readers see all of a tick's tables or none of them.
  Nothing ever overwrites a folder it is reading.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathlytics.functions.timefn import DAY_MS, HOUR_MS, in_range, to_datetime, to_ms, ts_lit
from pathlytics.operators.identity import rotate_salts
from pathlytics.operators.rollups import (DIM_COLUMNS, HOURLY_COLUMNS, rollup_dimensions, rollup_entry_exit,
                                          rollup_hourly)
from pathlytics.operators.sessions import VISIT_KEY, build_sessions, stitch_sessions
from pathlytics.session import scratch_path
from pathlytics.sources.tables import EVENT_COLUMNS, SALTS, SESSION_COLUMNS, STORED_EVENTS


# ---------------------------------------------------------------- event store

def props_maps(event_props: DataFrame) -> DataFrame:
    """(event_id, props): each event's props as a map (copies of a (event_id, key) row count once)."""
    return (event_props.dropDuplicates(["event_id", "key"])
            .groupBy("event_id")
            .agg(F.map_from_entries(F.collect_list(F.struct("key", "value"))).alias("props")))


def with_props(events: DataFrame, event_props: DataFrame) -> DataFrame:
    """Stored events with a ``props`` map (empty when an event has none); orphan props are dropped."""
    return (events.join(props_maps(event_props), "event_id", "left")
            .withColumn("props", F.coalesce("props", F.create_map().cast("map<string,string>")))
            .select(*EVENT_COLUMNS, "props"))


def _store_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.schema(STORED_EVENTS).parquet(path).limit(0).collect()
        return True
    except Exception as exc:  # a missing folder is the only expected failure
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return False
        raise


def read_event_store(spark: SparkSession, path: str) -> DataFrame:
    """The day-partitioned event store (filters on ``day`` prune folders)."""
    return spark.read.schema(STORED_EVENTS).parquet(path)


def append_events(spark: SparkSession, path: str, batch: DataFrame) -> None:
    """Idempotently append events (with ``props``) to the day-partitioned store at ``path``.

    The batch is de-duplicated by event_id and anti-joined against the ids
    already stored in the days it touches, so replays and overlaps add nothing.
    """
    batch = batch.dropDuplicates(["event_id"])
    if _store_exists(spark, path):
        days = [r.day for r in batch.select("day").distinct().collect()]
        stored_ids = read_event_store(spark, path).filter(F.col("day").isin(days)).select("event_id")
        batch = batch.join(stored_ids, "event_id", "left_anti")
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (batch.select(*[f.name for f in STORED_EVENTS.fields])
     .repartitionByRange(n, "day", "website_id", "ts").sortWithinPartitions("day", "website_id", "ts")
     .write.mode("append").partitionBy("day").parquet(path))


def store_events(events: DataFrame, event_props: DataFrame, path: str) -> DataFrame:
    """Append events with their props to the store at ``path`` and read the store back."""
    spark = events.sparkSession
    append_events(spark, path, with_props(events, event_props))
    return read_event_store(spark, path).select(*EVENT_COLUMNS, "props")


def write_sessions(sessions: DataFrame, path: str) -> None:
    """Write a session table partitioned by day, replacing everything at ``path``."""
    n = int(sessions.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (sessions.repartitionByRange(n, "day", "website_id", "started_at")
     .sortWithinPartitions("day", "website_id", "started_at")
     .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("day").parquet(path))


def store_sessions(events: DataFrame, path: str) -> DataFrame:
    """Build sessions from events, write them partitioned by day (replacing earlier runs), read back."""
    write_sessions(build_sessions(events), path)
    return events.sparkSession.read.parquet(path).select(*SESSION_COLUMNS)


# ---------------------------------------------------------------- snapshots

class SnapshotStore:
    """Versioned tables under one root, committed together by a manifest.

    ``publish`` writes each table to ``<root>/<table>/v=<version>`` and then
    commits by writing ``<root>/_manifests/v=<version>``. Readers use the
    newest committed manifest, so a failed tick leaves the previous state.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _manifests(self) -> DataFrame | None:
        try:
            return self.spark.read.text(f"{self.root}/_manifests")
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise

    def current(self) -> dict:
        m = self._manifests()
        if m is None:
            return {}
        row = m.orderBy(F.col("v").desc()).limit(1).collect()
        return json.loads(row[0].value) if row else {}

    def read(self, table: str) -> DataFrame | None:
        version = self.current().get(table)
        return None if version is None else self.spark.read.parquet(f"{self.root}/{table}/v={version}")

    def publish(self, tables: dict[str, DataFrame], partition_by: dict[str, list[str]] | None = None) -> dict:
        version = f"{int(time.time() * 1000):015d}{uuid.uuid4().hex[:6]}"
        manifest = dict(self.current())
        for name, df in tables.items():
            writer = df.write.mode("overwrite")
            if partition_by and partition_by.get(name):
                writer = writer.partitionBy(*partition_by[name])
            writer.parquet(f"{self.root}/{name}/v={version}")
            manifest[name] = version
        (self.spark.createDataFrame([(json.dumps(manifest, sort_keys=True),)], "value string").coalesce(1)
         .write.mode("overwrite").text(f"{self.root}/_manifests/v={version}"))
        return manifest


# ---------------------------------------------------------------- rollup refresh

def refresh_hourly(stats: DataFrame, events: DataFrame, sessions: DataFrame, from_hour: int) -> DataFrame:
    """The hourly table with buckets from ``from_hour`` on rebuilt from events; older rows kept.

    Events before ``from_hour`` are never added, even if missing. Session
    starts come from ``sessions`` (the full session table).
    """
    kept = stats.filter(F.col("bucket_hour") < from_hour).select(*HOURLY_COLUMNS)
    tail = events.filter(F.col("ts") >= ts_lit(from_hour * HOUR_MS))
    return kept.unionByName(rollup_hourly(tail, sessions))


def refresh_dims(dims: DataFrame, events: DataFrame, sessions: DataFrame, from_day: int) -> DataFrame:
    """The dimension table with day buckets from ``from_day`` on rebuilt; older rows kept."""
    start = from_day * DAY_MS
    kept = dims.filter(F.col("bucket_day") < from_day).select(*DIM_COLUMNS)
    fresh = rollup_dimensions(events.filter(F.col("ts") >= ts_lit(start))).unionByName(
        rollup_entry_exit(sessions.filter(F.col("started_at") >= ts_lit(start))))
    return kept.unionByName(fresh)


def tick_bounds(now) -> tuple[int, int]:
    """(from_hour, from_day) of a rollup tick: the trailing three hours and two days."""
    now_ms = to_ms(now)
    return now_ms // HOUR_MS - 2, now_ms // DAY_MS - 1


# ---------------------------------------------------------------- retention

def retention_cutoff_ms(now, days: int) -> int | None:
    """``now`` minus ``days`` calendar days (UTC), or None when retention is off (days <= 0)."""
    if days <= 0:
        return None
    return to_ms(to_datetime(to_ms(now)) - dt.timedelta(days=days))


def apply_retention(events: DataFrame, event_props: DataFrame, sessions: DataFrame, days: int, now
                    ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(events, props, sessions) kept by a retention of ``days`` days at ``now``.

    Events with ``ts < cutoff`` go with their props; sessions last seen before
    the cutoff go. A session straddling the cutoff stays. Rollups are not
    touched. ``days = 0`` keeps everything; running twice equals running once.
    """
    cutoff = retention_cutoff_ms(now, days)
    if cutoff is None:
        return events, event_props, sessions
    kept = events.filter(F.col("ts") >= ts_lit(cutoff))
    props = event_props.join(kept.select("event_id"), "event_id", "left_semi")
    return kept, props, sessions.filter(F.col("last_seen_at") >= ts_lit(cutoff))


# ---------------------------------------------------------------- incremental sessions

# The visitors of up to this many new events are broadcast.
FEW_EVENTS = 200_000


def stitch_new_events(stored_events: DataFrame, new_events: DataFrame, distinct: bool = False) -> DataFrame:
    """The events that are not stored yet (by event_id), each with the id of the session that it joins or opens.

    Of the stored events only what orders them is shuffled, and only where new events
    can meet them: those of the same visitors or, for many new events, of the same
    days. ``distinct`` says that no new event is repeated or stored.
    """
    fresh = new_events if distinct else new_events.join(stored_events.select("event_id"), "event_id", "left_anti").dropDuplicates(["event_id"])
    order = [*VISIT_KEY, "ts", "event_id"]
    rest = [c for c in EVENT_COLUMNS if c not in (*order, "session_id")]
    fresh = fresh.select(*order, F.struct(*rest).alias("_rest"))
    met = VISIT_KEY if new_events.limit(FEW_EVENTS + 1).count() <= FEW_EVENTS else ["day"]
    stored = (stored_events.select(*order, "session_id").join(F.broadcast(new_events.select(*met).distinct()), met, "left_semi")
              .withColumn("_rest", F.lit(None).cast(fresh.schema["_rest"].dataType)))
    return stitch_sessions(stored, fresh).filter("_is_new").select(*order, "session_id", "_rest.*").select(*EVENT_COLUMNS)


def merged_sessions(stored_events: DataFrame, stored_sessions: DataFrame, added: DataFrame) -> DataFrame:
    """The session table once ``added`` events are in: sessions that got some are rebuilt, the others kept as they are."""
    changed = added.select("session_id").distinct()
    events = stored_events.select(*EVENT_COLUMNS).join(changed, "session_id", "left_semi").select(*EVENT_COLUMNS)
    kept = stored_sessions.join(changed, "session_id", "left_anti")
    return kept.select(*SESSION_COLUMNS).unionByName(build_sessions(events.unionByName(added)).select(*SESSION_COLUMNS))


def merge_sessions(stored_events: DataFrame, stored_sessions: DataFrame, new_events: DataFrame, path: str | None = None,
                   distinct: bool = False) -> tuple[DataFrame, DataFrame]:
    """Stitch new events onto stored sessions; returns (session table, new events with session ids).

    Only sessions that get new events are rebuilt; every other stored session is
    kept as it is. New events already stored (by event_id) are ignored, so a rerun
    changes nothing; ``distinct`` says that none is repeated or stored. The new events
    are written once, by day, to ``path`` or a working folder, because both results need them.
    """
    spark = new_events.sparkSession
    path = path or scratch_path(spark, "stitched")
    added = stitch_new_events(stored_events, new_events, distinct)
    added.write.mode("overwrite").partitionBy("day").parquet(path)
    added = spark.read.schema(added.schema).parquet(path).select(*EVENT_COLUMNS)
    return merged_sessions(stored_events, stored_sessions, added), added


# ---------------------------------------------------------------- salts

def rotated_salts(spark: SparkSession, salts: DataFrame, store_root: str, now) -> DataFrame:
    """Rotate salts at ``now`` into a salt store and return the stored table.

    The store (``<store_root>``, a snapshot table) is read when it exists, so a
    second rotation on the same day keeps the salt the first one created; the
    new table is collected (at most two rows) and published before it is used.
    """
    store = SnapshotStore(spark, store_root)
    current = store.read("salts")
    base = current if current is not None else salts
    rows = rotate_salts(base, now).collect()
    table = spark.createDataFrame([(r.day, bytearray(r.value), r.created_at) for r in rows], SALTS)
    store.publish({"salts": table})
    return store.read("salts").select("day", "value", "created_at")


__all__ = ["append_events", "store_events", "store_sessions", "SnapshotStore", "refresh_hourly", "refresh_dims",
           "tick_bounds", "apply_retention", "merge_sessions", "rotated_salts", "in_range"]
