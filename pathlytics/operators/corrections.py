"""Finding what is wrong in stored events: requests sent twice, and referrers judged by old rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathlytics.functions.urls import host_of, uri_parts, url_is_parsable
from pathlytics.operators.enrich import SOCIAL_PATTERNS, referrer_class
from pathlytics.operators.sessions import runs
from pathlytics.plans.sizing import broadcast_if_small

RESEND_GAP_MS = 5_000
SENT_TEXTS = ["name", "url_path", "page_title", "referrer"]
SENT_NUMBERS = ["type", "lcp", "inp", "cls", "ttfb", "val"]


def resends(events: DataFrame, gap_ms: int = RESEND_GAP_MS) -> DataFrame:
    """(event_id, website_id, day, kept_id) of events that repeat an earlier one of the same visitor.

    Events are alike when site, visitor, type, texts and measurements agree (NULL
    counts as '' or 0). One that comes at most ``gap_ms`` after the alike event
    before it is a resend, so a chain of close events keeps only its first,
    ``kept_id``. What was sent is compared by its SHA-256, which keeps the shuffled
    rows narrow; a visitor with very many alike events is split by time. Events
    without any alike one are set aside first, by a hash of eight bytes.
    """
    # Adding 0.0 makes -0.0 and 0.0 the same text.
    sent = F.struct(*[F.coalesce(c, F.lit("")).alias(c) for c in SENT_TEXTS],
                    *[(F.coalesce(F.col(c).cast("double"), F.lit(0.0)) + F.lit(0.0)).alias(c) for c in SENT_NUMBERS])
    narrow = events.select("event_id", "website_id", "visitor_hash", "day", "ts", F.sha2(F.to_json(sent), 256).alias("_sent"))
    narrow = narrow.withColumn("_alike", F.xxhash64("website_id", "visitor_hash", "_sent"))
    repeated = narrow.groupBy("_alike").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("_alike")
    narrow = narrow.join(repeated, "_alike", "left_semi").drop("_alike")
    found = runs(narrow, ["website_id", "visitor_hash", "_sent"], gap_ms + 1)
    return (found.where(F.col("session_id") != F.col("event_id"))
            .select("event_id", "website_id", "day", F.col("session_id").alias("kept_id")))


def with_present_referrers(events: DataFrame, sites: DataFrame, social: dict[str, str] = SOCIAL_PATTERNS) -> DataFrame:
    """``events`` with ``new_class, new_source``: their referrer by the sites' present domains and the given social patterns.

    Events of sites that are not in ``sites`` get the values they have.
    """
    domains = broadcast_if_small(sites.select("website_id", "domain", F.lit(True).alias("_registered")))
    referrer = F.coalesce("referrer", F.lit(""))
    parts = events.join(domains, "website_id", "left").withColumn("_parts", uri_parts(referrer))
    hosts = parts.withColumn("_parsable", url_is_parsable(F.col("_parts"))).withColumn("_host", F.lower(host_of(F.col("_parts.authority"))))
    new_class, new_source = referrer_class(referrer, F.col("_parsable"), F.col("_host"), F.col("domain"), social)
    return hosts.select(*events.columns, F.when(F.col("_registered"), new_class).otherwise(F.col("ref_class")).alias("new_class"),
                        F.when(F.col("_registered"), new_source).otherwise(F.col("ref_source")).alias("new_source"))
