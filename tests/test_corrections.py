"""Corrections of the stored history against plain recounts of what should be left."""

import datetime as dt

from pathlytics.functions.timefn import  to_ms
from pathlytics.operators.corrections import resends, with_present_referrers
from pathlytics.operators.enrich import SOCIAL_PATTERNS
from pathlytics.plans.maintenance_jobs import EXPIRY_INSTANT, backfill_dim_rollup_job
from pathlytics.sources.tables import EVENT_COLUMNS, TRACKED_EVENTS

EXPIRED = to_ms(EXPIRY_INSTANT)


def events_of(spark, rows):
    """Events from partial rows; columns that a row leaves out are NULL."""
    return spark.createDataFrame([tuple(row.get(c) for c in EVENT_COLUMNS) for row in rows], TRACKED_EVENTS)


def sent(event_id, ms, **columns):
    ts = dt.datetime(2026, 5, 20, 23, 59, 50, tzinfo=dt.timezone.utc) + dt.timedelta(milliseconds=ms)
    return {"event_id": event_id, "website_id": 1, "session_id": event_id, "visitor_hash": b"v", "ts": ts, "day": ts.date(), "type": 0} | columns


def test_resends_by_hand(spark):
    rows = [sent(9, 0), sent(2, 5000, name="", val=0.0), sent(3, 10_000, val=-0.0), sent(4, 15_001),  # a chain over midnight, then one too late
            sent(6, 15_001), sent(5, 15_001, url_path="/a"), sent(7, 15_002, visitor_hash=b"w"), sent(8, 15_003, website_id=2)]
    assert {(r.event_id, r.kept_id) for r in resends(events_of(spark, rows)).collect()} == {(2, 9), (3, 9), (6, 4)}
    assert resends(events_of(spark, [])).collect() == []


def test_referrers_by_hand(spark):
    referrers = ["https://forum.example.org/t/1", "https://www.Shop.test/x", "https://google.com/", None, "https://old.test/"]
    rows = [sent(i, i, referrer=r, ref_class=3, ref_source="as stored") for i, r in enumerate(referrers)]
    rows.append(sent(9, 9, website_id=2, referrer="https://google.com/", ref_class=3, ref_source="as stored"))
    sites = spark.createDataFrame([(1, "shop.test")], "website_id long, domain string")
    judged = with_present_referrers(events_of(spark, rows), sites, SOCIAL_PATTERNS | {"forum.": "Forum"})
    assert {r.event_id: (r.new_class, r.new_source) for r in judged.collect()} == {
        0: (2, "Forum"), 1: (4, ""), 2: (1, "Google"), 3: (0, ""), 4: (3, "old.test"), 9: (3, "as stored")}


def test_only_repeated_events_are_put_in_order(spark):
    rows = events_of(spark, [])
    assert "LeftSemi" in resends(rows)._jdf.queryExecution().analyzed().toString()
