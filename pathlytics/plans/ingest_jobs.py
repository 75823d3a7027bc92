"""Ingest jobs over a folder of tables: ``job(spark, root) -> DataFrame``.

They read the raw hit log (``hits``) and the reference tables (``sites``,
``salts``, ``geo_ranges``, ``trusted_proxies``) and return one stage of the
enrichment, the whole enrichment, or the stored result of a batch ingest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathlytics.functions.network import with_ip_bytes
from pathlytics.operators import enrich as E
from pathlytics.operators.client_ip import parse_trusted_proxies, resolve_client_ips
from pathlytics.operators.geo import apply_edge_country, geolocate
from pathlytics.operators.identity import hash_visitors
from pathlytics.operators.reports import site_kpis
from pathlytics.operators.sites import resolve_sites
from pathlytics.plans import ingest as I
from pathlytics.session import ensure_utc, scratch_path
from pathlytics.sources.payload import decode_beacons, decode_pixels
from pathlytics.sources.tables import EVENT_COLUMNS, read_table


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, root, name)


def _decoded(spark, root):
    return I.decoded_hits(_t(spark, root, "hits"), _t(spark, root, "sites"))


def decode_beacons_job(spark: SparkSession, root: str) -> DataFrame:
    """Typed payload rows of the valid beacon bodies."""
    return decode_beacons(_t(spark, root, "hits"))


def decode_pixels_job(spark: SparkSession, root: str) -> DataFrame:
    """Payload rows of pixel requests with a registered token."""
    return decode_pixels(_t(spark, root, "hits"), _t(spark, root, "sites"))


def resolve_sites_job(spark: SparkSession, root: str) -> DataFrame:
    """(event_id, website_id, domain) of hits with a registered collect token."""
    hits = I.distinct_hits(_t(spark, root, "hits"))
    return resolve_sites(hits, _t(spark, root, "sites")).select("event_id", "website_id", "domain")


def parse_trusted_proxies_job(spark: SparkSession, root: str) -> DataFrame:
    """Address ranges of the trusted-proxy setting."""
    return parse_trusted_proxies(_t(spark, root, "trusted_proxies"))


def resolve_client_ips_job(spark: SparkSession, root: str) -> DataFrame:
    """(event_id, client_ip) of every distinct hit."""
    return resolve_client_ips(_t(spark, root, "hits"), parse_trusted_proxies(_t(spark, root, "trusted_proxies")))


def _with_client_ip(spark, root, hits: DataFrame) -> DataFrame:
    ips = resolve_client_ips(hits, parse_trusted_proxies(_t(spark, root, "trusted_proxies")))
    return I.distinct_hits(hits).join(ips, "event_id", "inner")


def hash_visitors_job(spark: SparkSession, root: str) -> DataFrame:
    """(event_id, website_id, day, visitor_hash) of hits with a registered token."""
    hits = _t(spark, root, "hits")
    resolved = resolve_sites(_with_client_ip(spark, root, hits), _t(spark, root, "sites"))
    return hash_visitors(resolved, _t(spark, root, "salts"))


def _located(spark, root) -> DataFrame:
    hits = _with_client_ip(spark, root, _t(spark, root, "hits"))
    addrs = with_ip_bytes(hits.select("event_id", "client_ip"), "client_ip", "addr").select("event_id", "addr")
    geo = geolocate(addrs, _t(spark, root, "geo_ranges"))
    return hits.select("event_id", "edge_country").join(geo, "event_id", "inner")


def geolocate_job(spark: SparkSession, root: str) -> DataFrame:
    """(event_id, country, region, city) of every distinct hit's client IP."""
    return _located(spark, root).select("event_id", "country", "region", "city")


def apply_edge_country_job(spark: SparkSession, root: str, enabled: bool = True) -> DataFrame:
    """Geolocation with the CDN country header preferred when enabled."""
    return apply_edge_country(_located(spark, root), enabled)


def _columns(spark, root) -> DataFrame:
    return E.add_event_columns(_decoded(spark, root))


def classify_events_job(spark: SparkSession, root: str) -> DataFrame:
    """(event_id, type, name, page_title) of decoded hits."""
    return _columns(spark, root).select("event_id", "type", "name", "page_title")


def normalize_urls_job(spark: SparkSession, root: str) -> DataFrame:
    """(event_id, url_path, hostname) of decoded hits."""
    return _columns(spark, root).select("event_id", "url_path", "hostname")


def extract_utm_job(spark: SparkSession, root: str) -> DataFrame:
    """(event_id, utm_source, utm_medium, utm_campaign, utm_term, utm_content) of decoded hits."""
    return _columns(spark, root).select("event_id", *E.UTM_FIELDS)


def classify_referrers_job(spark: SparkSession, root: str) -> DataFrame:
    """(event_id, ref_class, ref_source) of decoded hits."""
    return _columns(spark, root).select("event_id", "ref_class", "ref_source")


def classify_user_agents_job(spark: SparkSession, root: str) -> DataFrame:
    """(event_id, browser, browser_ver, os, device) of decoded hits."""
    return _columns(spark, root).select("event_id", "browser", "browser_ver", "os", "device")


def bucket_screens_job(spark: SparkSession, root: str) -> DataFrame:
    """(event_id, screen_bucket) of decoded hits."""
    return _columns(spark, root).select("event_id", "screen_bucket")


def normalize_languages_job(spark: SparkSession, root: str) -> DataFrame:
    """(event_id, language) of decoded hits."""
    return _columns(spark, root).select("event_id", "language")


def extract_event_values_job(spark: SparkSession, root: str) -> DataFrame:
    """(event_id, val) of decoded hits."""
    return _columns(spark, root).select("event_id", "val")


def explode_props_job(spark: SparkSession, root: str) -> DataFrame:
    """(event_id, key, value): capped props of the events ingest keeps."""
    kept = _decoded(spark, root).filter(F.col("website_id").isNotNull())
    return E.with_capped_props(kept, F.col("_d.p"), "props").transform(I.explode_props)


def _enriched(spark, root) -> DataFrame:
    return I.enrich_events(_t(spark, root, "hits"), _t(spark, root, "sites"), _t(spark, root, "salts"),
                           _t(spark, root, "geo_ranges"), _t(spark, root, "trusted_proxies"))


def enrich_events_job(spark: SparkSession, root: str) -> DataFrame:
    """Enriched, pseudonymized events of the whole hit log."""
    return _enriched(spark, root)


def reject_hits_job(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Quarantine: write (event_id, reason) of dropped hits and read it back."""
    path = out_path or scratch_path(spark, "rejected")
    I.reject_hits(_t(spark, root, "hits"), _t(spark, root, "sites")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def sessionize_job(spark: SparkSession, root: str) -> DataFrame:
    """(event_id, website_id, visitor_hash, ts, session_id) of enriched events."""
    return I.sessionized_events(_enriched(spark, root)).select("event_id", "website_id", "visitor_hash", "ts",
                                                                "session_id")


def _ingested(spark: SparkSession, root: str, out_path: str | None, outputs: tuple = I.ALL_OUTPUTS) -> dict[str, str]:
    out = out_path or scratch_path(spark, "ingest")
    return I.ingest(_t(spark, root, "hits"), _t(spark, root, "sites"), _t(spark, root, "salts"),
                    _t(spark, root, "geo_ranges"), _t(spark, root, "trusted_proxies"), out, outputs=outputs)


def ingest_hits_job(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Batch ingest into a stored event table (plus props, sessions, rejects); returns the events."""
    paths = _ingested(spark, root, out_path)
    return spark.read.parquet(paths["events"]).select(*EVENT_COLUMNS)


def site_kpis_from_hits_job(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Per-site headline figures straight from the raw hit log, via a batch ingest of events and sessions."""
    paths = _ingested(spark, root, out_path, outputs=("sessions",))
    return site_kpis(spark.read.parquet(paths["events"]), spark.read.parquet(paths["sessions"]))
