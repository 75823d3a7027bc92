"""Ingest and report rules on hand-built rows: pixels, rejects, sites, geo, exports, empty ranges."""

import datetime as dt

from pyspark.sql import functions as F
from pathlytics.operators.export import csv_lines, export_events, json_lines
from pathlytics.operators.reports import realtime_visitors, summary, web_vitals
from pathlytics.operators.sessions import build_sessions
from pathlytics.plans import ingest as I
from pathlytics.sources.payload import decode_pixels
from pathlytics.sources.tables import HITS, SITES, TRACKED_EVENTS

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 5, 20, 10, 0, tzinfo=UTC)


def hits(spark, rows):
    base = {f.name: None for f in HITS.fields}
    data = []
    for i, r in enumerate(rows):
        row = dict(base, event_id=r.get("event_id", i), ts=T0, kind="beacon", collect_token="ct1",
                   remote_addr="203.0.113.5:1", user_agent="Mozilla/5.0")
        row.update(r)
        data.append(tuple(row[f.name] for f in HITS.fields))
    return spark.createDataFrame(data, HITS)


def sites(spark):
    return spark.createDataFrame([(1, "Site 1", "example.com", "ct1", 1, T0), (2, "Other", "", "CT2", 0, T0)], SITES)


def test_pixel_defaults(spark):
    h = hits(spark, [{"kind": "pixel", "query": "u=https%3A%2F%2Fexample.com%2Femail&t=Email%20Open"},
                     {"kind": "pixel", "query": None, "referer": "https://example.com/from"},
                     {"kind": "pixel", "query": "n=open&bad=%zz&u=", "referer": None},
                     {"kind": "pixel", "query": "u=x", "collect_token": "unknown"}])
    out = {r.event_id: r for r in decode_pixels(h, sites(spark)).collect()}
    assert set(out) == {0, 1, 2}
    assert (out[0].u, out[0].t, out[0].n, out[0].r) == ("https://example.com/email", "Email Open", "", "")
    assert (out[1].u, out[1].t, out[1].r) == ("https://example.com/from", "Pixel", "https://example.com/from")
    assert (out[2].u, out[2].n) == ("http://example.com/pixel", "open")


def test_reject_reasons_and_exact_tokens(spark):
    h = hits(spark, [{"collect_token": "CT1"}, {"collect_token": ""}, {"kind": "other", "body": "{}"},
                     {"body": "not json"}, {"body": "{}"}, {"kind": "pixel"}, {"collect_token": " ct1"},
                     {"event_id": 4, "body": "{}"}])
    got = {r.event_id: r.reason for r in I.reject_hits(h, sites(spark)).collect()}
    assert got == {0: "unknown_token", 1: "unknown_token", 2: "bad_kind", 3: "bad_body", 6: "unknown_token"}


def _geo(spark):
    def v4(a):
        return bytes(10) + b"\xff\xff" + bytes(int(x) for x in a.split("."))
    rows = [(v4("10.0.0.0"), v4("10.255.255.255"), "AA", "r1", "c1"),
            (v4("10.1.0.0"), v4("10.1.255.255"), "BB", "", ""),
            (bytes.fromhex("20010db8" + "0" * 24), bytes.fromhex("20010db8" + "f" * 24), "CC", "x", "y"),
            (bytes(16), bytes.fromhex("f" * 32), "ZZ", "", "")]
    return spark.createDataFrame(rows, "ip_start binary, ip_end binary, country string, region string, city string")


def events(spark, rows):
    base = {f.name: None for f in TRACKED_EVENTS.fields}
    data = []
    for i, r in enumerate(rows):
        row = dict(base, event_id=i, website_id=1, session_id=i, visitor_hash=bytearray(b"\x01"), ts=T0,
                   day=T0.date(), type=0, url_path="/")
        row.update(r)
        data.append(tuple(row[f.name] for f in TRACKED_EVENTS.fields))
    return spark.createDataFrame(data, TRACKED_EVENTS)


def ms(t):
    return int(t.timestamp() * 1000)


def test_empty_range_gives_zero_rows(spark):
    ev = events(spark, [{}])
    far = ms(T0) + 10 * 86_400_000
    s = summary(ev, build_sessions(ev), 0, far, far + 3_600_000).collect()
    assert len(s) == 1 and tuple(s[0]) == (0, 0, 0, 0.0, 0.0, 0.0)
    assert tuple(web_vitals(ev, 0, far, far + 1).first()) == (0.0, 0.0, 0.0, 0.0, 0)


def test_summary_hour_rule_and_vitals(spark):
    ev = events(spark, [{"ts": T0 + dt.timedelta(minutes=5), "cls": 0.0}, {"ts": T0 + dt.timedelta(minutes=6),
                                                                            "cls": 0.2, "session_id": 1}])
    start = ms(T0 + dt.timedelta(minutes=30))
    s = summary(ev, build_sessions(ev), 0, start, start + 3_600_000).first()
    assert (s.pageviews, s.visits) == (2, 0)
    v = web_vitals(ev, 0, ms(T0), ms(T0) + 3_600_000).first()
    assert (v.cls, v["count"]) == (0.2, 1)


def test_realtime_boundary(spark):
    now = T0
    ev = events(spark, [{"ts": now - dt.timedelta(minutes=5)}, {"ts": now - dt.timedelta(minutes=5) +
                                                                dt.timedelta(milliseconds=1), "visitor_hash": bytearray(b"\x02")},
                        {"ts": now + dt.timedelta(hours=1), "visitor_hash": bytearray(b"\x03")}])
    assert realtime_visitors(ev, ms(now)).first().visitors == 2


def test_csv_and_json_lines(spark):
    # A made-up event with fields that need quoting.
    ev = events(spark, [{"name": "a,b", "page_title": ' lead "q"', "lcp": 1200.5, "cls": 0.05, "val": 99.955,
                         "ts": T0 + dt.timedelta(milliseconds=123), "type": 1}, {"ts": T0}])
    rows = export_events(ev, 0, ms(T0), ms(T0) + 1000)
    lines = [r.line for r in csv_lines(rows).orderBy("ord").collect()]
    assert lines[0].startswith("Timestamp,Type,Name,URL Path")
    assert lines[1] == '2026-05-20T10:00:00Z,custom,"a,b",/," lead ""q""",,,,,,,,1200,0,0.050,0,99.96'
    assert lines[2] == "2026-05-20T10:00:00Z,pageview,,/,,,,,,,,,0,0,0.000,0,0.00"
    js = [r.line for r in json_lines(rows).orderBy("ord").collect()]
    assert js[1] == '{"timestamp":1779271200000,"type":"pageview","url_path":"/"}'


def test_top_panels_labels_and_percent(spark):
    from pathlytics.operators.topn import top_panels, top_values
    rows = [(1, 20593, "device", "mobile", 4, 2, 2), (1, 20593, "device", "desktop", 2, 1, 1),
            (1, 20593, "country", " se ", 3, 1, 1), (1, 20593, "country", "ZZ", 1, 1, 1),
            (1, 20593, "region", "AB", 9, 1, 1), (2, 20593, "path", "/b", 1, 1, 1), (2, 20593, "path", "/a", 1, 1, 1)]
    dims = spark.createDataFrame(rows, "website_id long, bucket_day long, dimension string, value string, "
                                       "pageviews long, sessions long, visitors long")
    day_ms = 20593 * 86_400_000
    out = {(r.dimension, r.rank): r for r in top_panels(dims, 0, day_ms, day_ms).collect()}
    assert out[("device", 1)].label == "Mobile" and out[("device", 2)].percent == 50.0
    assert out[("country", 1)].label == "Sweden" and out[("country", 2)].label == "ZZ"
    assert not any(d == "region" for d, _ in out)
    assert [r.value for r in top_values(dims, "path", 0, day_ms, day_ms).orderBy("rank").collect()] == ["/a", "/b"]
    no_geo = top_panels(dims, 0, day_ms, day_ms, geo_enabled=False).filter(F.col("dimension") == "country").count()
    assert no_geo == 0
