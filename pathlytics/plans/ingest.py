"""The raw-log-to-event job and its building blocks.

Plan shape for ``enrich_events``:

1. de-duplicate log lines by event_id (one shuffle by event_id; repeated lines
   are exact copies);
2. attach the site by collect token (broadcast of the size-checked registry);
3. decode the payload (beacon body or pixel query) and derive every event
   column in one projection; the only Python is the beacon body reader;
4. geolocate through one left join on address buckets, each with its ranges;
5. hash visitors with the day's salt (broadcast join of one row per day).

``ingest`` then sessionizes (one shuffle by visitor key and time chunk) and
writes events, props and sessions, each written table being read back rather
than recomputed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathlytics.functions.network import with_ip_bytes
from pathlytics.functions.urls import decoded_pairs
from pathlytics.operators import enrich as E
from pathlytics.operators.client_ip import parse_trusted_proxies, with_client_ip
from pathlytics.operators.geo import apply_edge_country, edge_country_wins, with_location
from pathlytics.operators.identity import attach_salts, require_salts, visitor_hash
from pathlytics.operators.sessions import SESSION_GAP_MS, build_sessions, sessionize
from pathlytics.plans.sizing import broadcast_if_small
from pathlytics.session import scratch_path
from pathlytics.sources.payload import PAYLOAD_COLUMNS, pixel_payload, with_decoded_body
from pathlytics.sources.tables import ENRICHED_COLUMNS, EVENT_COLUMNS

KINDS = ("beacon", "pixel")


@dataclass(frozen=True)
class IngestOptions:
    """Ingest settings: which proxies to trust and whether the CDN country header wins."""
    edge_country: bool = False
    session_gap_ms: int = SESSION_GAP_MS


def distinct_hits(hits: DataFrame) -> DataFrame:
    """One row per event_id (repeated log lines are copies of each other)."""
    return hits.dropDuplicates(["event_id"])


def with_site(hits: DataFrame, sites: DataFrame) -> DataFrame:
    """Left-join the site (website_id, domain) by exact collect token; unknown tokens get NULL."""
    registry = (sites.select("collect_token", "website_id", "domain")
                .filter(F.col("collect_token").isNotNull() & (F.col("collect_token") != ""))
                .dropDuplicates(["collect_token"]))
    return hits.join(broadcast_if_small(registry), "collect_token", "left")


def classified_hits(hits: DataFrame, sites: DataFrame) -> DataFrame:
    """Distinct hits with their site (NULL when unknown), payload ``_d`` and drop ``reason``.

    ``_d`` is the decoded beacon body or the pixel payload (NULL for other
    kinds); ``reason`` is NULL for hits that ingest keeps. One pass decodes the
    bodies for both the kept events and the quarantine.
    """
    h = with_site(distinct_hits(hits), sites)
    h = with_decoded_body(h.withColumn("body", F.when(F.col("kind") == "beacon", F.col("body"))))
    pixel = (F.col("kind") == "pixel") & F.col("website_id").isNotNull()
    h = h.withColumn("_query_pairs", F.when(pixel, decoded_pairs(F.col("query"))))
    d = (F.when(F.col("kind") == "beacon", F.col("_d"))
         .when(pixel, pixel_payload(F.col("_query_pairs"), F.col("referer"), F.col("domain"))))
    # A column of its own, so that filters on it do not build payloads.
    valid = F.when(F.col("kind") == "beacon", F.col("_d.ok")).otherwise(pixel)
    reason = (F.when(F.col("website_id").isNull(), F.lit("unknown_token"))
              .when(~F.coalesce(F.col("kind").isin(*KINDS), F.lit(False)), F.lit("bad_kind"))
              .when((F.col("kind") == "beacon") & ~F.col("_d.ok"), F.lit("bad_body")))
    return h.withColumns({"_d": d, "valid": valid, "reason": reason}).drop("body", "query", "_query_pairs")


def decoded_hits(hits: DataFrame, sites: DataFrame) -> DataFrame:
    """Distinct hits with a valid payload ``_d``: beacons with a valid body (any token)
    and pixels with a registered token. Adds website_id and domain (NULL if unknown)."""
    return classified_hits(hits, sites).filter("valid").drop("reason")


def enrich_events(hits: DataFrame, sites: DataFrame, salts: DataFrame, geo_ranges: DataFrame,
                  trusted_proxies: DataFrame, options: IngestOptions = IngestOptions()) -> DataFrame:
    """Raw hits to enriched, pseudonymized event rows (no IP address, no user agent).

    One row per distinct event_id of a registered site whose payload decodes.
    Fails before reading hits when a UTC day of the input has no salt.
    """
    needed_days = (with_site(hits.select("collect_token", "ts"), sites).filter(F.col("website_id").isNotNull())
                   .select(F.to_date("ts").alias("day")))
    require_salts(needed_days, salts)
    return enrich_decoded(decoded_hits(hits, sites), salts, geo_ranges, trusted_proxies, options)


def enrich_decoded(decoded: DataFrame, salts: DataFrame, geo_ranges: DataFrame, trusted_proxies: DataFrame,
                   options: IngestOptions = IngestOptions()) -> DataFrame:
    """``enrich_events`` from already decoded hits (see ``decoded_hits``); salts must be checked."""
    base = decoded.filter(F.col("website_id").isNotNull() & F.col("valid"))
    base = with_ip_bytes(with_client_ip(base, parse_trusted_proxies(trusted_proxies)), "client_ip", "_addr")
    base = E.add_event_columns(base).withColumn("ts", F.timestamp_millis(F.unix_millis("ts"))) \
        .withColumn("day", F.to_date("ts"))
    rows = base.select("event_id", "website_id", "client_ip", "user_agent", "edge_country", "_addr", "ts", "day",
                       *[c for c in ENRICHED_COLUMNS if c not in ("event_id", "website_id", "visitor_hash", "ts",
                                                                  "day", "country", "region", "city")])
    rows = attach_salts(rows, salts, check=False)
    rows = with_location(rows, geo_ranges, "_addr")
    wins = edge_country_wins(F.col("edge_country"), options.edge_country)
    located = [F.when(wins, F.col("edge_country")).otherwise(F.coalesce("_place.country", F.lit(""))).alias("country"),
               F.when(wins, F.lit("")).otherwise(F.coalesce("_place.region", F.lit(""))).alias("region"),
               F.when(wins, F.lit("")).otherwise(F.coalesce("_place.city", F.lit(""))).alias("city")]
    rows = rows.select("*", visitor_hash(F.col("salt"), F.col("website_id"), F.col("client_ip"),
                                         F.col("user_agent")).alias("visitor_hash"),
                       *located)
    return rows.select(*ENRICHED_COLUMNS)


def reject_hits(hits: DataFrame, sites: DataFrame) -> DataFrame:
    """(event_id, reason) of every distinct hit that ingest drops.

    Reasons, tested in order: 'unknown_token', 'bad_kind', 'bad_body'.
    Pixels with a known token are never rejected.
    """
    return rejected_of(classified_hits(hits, sites))


def rejected_of(classified: DataFrame) -> DataFrame:
    """(event_id, reason) rows of classified hits that ingest drops."""
    return classified.filter(F.col("reason").isNotNull()).select("event_id", "reason")


def explode_props(events: DataFrame) -> DataFrame:
    """(event_id, key, value): one row per prop of each event's (capped) props map."""
    return events.select("event_id", F.explode("props").alias("key", "value"))


def sessionized_events(enriched: DataFrame, options: IngestOptions = IngestOptions()) -> DataFrame:
    """Enriched events with session ids, in the stored column order plus props."""
    return sessionize(enriched, options.session_gap_ms).select(*EVENT_COLUMNS, "props")


def write_events(events: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write events partitioned by UTC day.

    Range partitioning on (day, website_id, ts) splits a hot site or day over
    several tasks, keeps files few per day and sorted by site and time, so
    later scans skip row groups on website_id and ts.
    """
    n = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (events.repartitionByRange(n, "day", "website_id", "ts").sortWithinPartitions("day", "website_id", "ts")
     .write.mode(mode).option("partitionOverwriteMode", "static").partitionBy("day").parquet(path))


def write_sessions(sessions: DataFrame, path: str) -> None:
    """Write sessions partitioned by their day, replacing every partition written."""
    n = int(sessions.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (sessions.repartitionByRange(n, "day", "website_id", "started_at")
     .sortWithinPartitions("day", "website_id", "started_at")
     .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("day").parquet(path))


ALL_OUTPUTS = ("events", "event_props", "sessions", "rejected")


def ingest(hits: DataFrame, sites: DataFrame, salts: DataFrame, geo_ranges: DataFrame, trusted_proxies: DataFrame,
           out: str, options: IngestOptions = IngestOptions(), outputs: tuple = ALL_OUTPUTS) -> dict[str, str]:
    """Batch ingest of a hit log into ``out``: events, event_props, sessions and rejected.

    Events are always written; ``outputs`` selects the other tables. A rerun
    overwrites the same folders, so it never duplicates. Salts are checked
    before anything is written. Returns the folder of each table written.
    """
    paths = {t: f"{out.rstrip('/')}/{t}" for t in ALL_OUTPUTS if t == "events" or t in outputs}
    spark = hits.sparkSession
    needed_days = (with_site(hits.select("collect_token", "ts"), sites).filter(F.col("website_id").isNotNull())
                   .select(F.to_date("ts").alias("day")))
    require_salts(needed_days, salts)
    # One de-duplicating shuffle and one decode pass feed both the events and the
    # quarantine; the classified hits are kept (memory, spilling to disk) for the
    # second use and recomputed from the log if an executor is lost.
    classified = classified_hits(hits, sites)
    if "rejected" in paths:
        classified = classified.persist(StorageLevel.MEMORY_AND_DISK)
    enriched = enrich_decoded(classified, salts, geo_ranges, trusted_proxies, options)
    # Finding the visits reads the events several times, so they are derived once and written.
    path = scratch_path(spark, "enriched")
    enriched.write.parquet(path)
    write_events(sessionized_events(spark.read.schema(enriched.schema).parquet(path), options), paths["events"])
    stored = spark.read.parquet(paths["events"])
    if "event_props" in paths:
        explode_props(stored).write.mode("overwrite").parquet(paths["event_props"])
    if "sessions" in paths:
        write_sessions(build_sessions(stored), paths["sessions"])
    if "rejected" in paths:
        rejected_of(classified).write.mode("overwrite").parquet(paths["rejected"])
        classified.unpersist()
    return paths


__all__ = ["IngestOptions", "decoded_hits", "enrich_events", "reject_hits", "explode_props", "ingest",
           "write_events", "write_sessions", "apply_edge_country", "PAYLOAD_COLUMNS"]
