"""Operator semantics on small rows built here, including odd rows and edge cases."""

import datetime as dt
import ipaddress
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pathlytics.functions.text import byte_cap
from pathlytics.operators import enrich as E
from pathlytics.operators.funnels import funnel, parse_funnel_steps
from pathlytics.operators.scope import resolve_range
from pathlytics.operators.sessions import build_sessions, sessionize
from pathlytics.sources.payload import decode_body
from pathlytics.sources.tables import HITS

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 5, 20, 10, 0, tzinfo=UTC)


def one_col(spark, values, name="v", dtype="string"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, {name} {dtype}")


def ordered(df, col):
    return [r[col] for r in df.orderBy("i").collect()]


# ------------------------------------------------------------------ payload decoding

@pytest.mark.parametrize("body,ok", [
    ("{}", True), ('{"p":{"val":5}}', True), ('{"w":1.5}', False), ("not json", False),
    ('{"n":"a"} trailing', False), ('{"lcp":NaN}', False), ("[1,2,3]", False), ("null", False), (None, False),
    ("{'n':'signup'}", False), ('{"n":true}', False), ('{"p":{"a":true}}', False), ('{"w":1e3}', False),
    ('  {"n":"x"}  ', True), ('{"p":"nope"}', False), ('{"N":"up"}', True),
])
def test_decode_body_validity(body, ok):
    assert decode_body(body)["ok"] is ok


def test_decode_body_values():
    d = decode_body('{"n":1.50,"w":3,"p":{"k":-0.10,"z":null},"n":"last","lcp":12}')
    assert d["n"] == "last" and d["w"] == 3 and d["lcp"] == 12.0
    assert d["p"] == {"k": "-0.10", "z": ""}
    assert decode_body('{"n":1.50}')["n"] == "1.50"
    assert decode_body('{"N":"up"}')["n"] == ""
    assert decode_body("{}")["u"] == "" and decode_body("{}")["p"] == {}


def test_body_over_16_kib_is_cut(spark):
    body = '{"n":"' + "a" * 20_000 + '"}'
    assert decode_body(body)["ok"] is False


# ------------------------------------------------------------------ text and URL rules

def test_byte_cap_drops_split_character(spark):
    df = one_col(spark, ["a" * 254 + "é", "abc", "ééé"])
    out = ordered(df.select("i", byte_cap(F.col("v"), 255).alias("c")), "c")
    assert out[0] == "a" * 254 and out[1] == "abc" and out[2] == "ééé"
    assert ordered(one_col(spark, ["ééé"]).select("i", byte_cap(F.col("v"), 5).alias("c")), "c") == ["éé"]


def _decoded_frame(spark, rows):
    """Rows of (u, r, hn, n, t, w, l, val, p) shaped like decoded hits."""
    schema = ("i int, user_agent string, accept_language string, domain string, "
              "_d struct<ok:boolean,n:string,u:string,r:string,w:bigint,h:bigint,l:string,t:string,hn:string,"
              "lcp:double,inp:double,cls:double,ttfb:double,val:double,p:map<string,string>>")
    data = []
    for i, row in enumerate(rows):
        d = {"ok": True, "n": "", "u": "", "r": "", "w": 0, "h": 0, "l": "", "t": "", "hn": "", "lcp": 0.0,
             "inp": 0.0, "cls": 0.0, "ttfb": 0.0, "val": 0.0, "p": {}}
        d.update(row.get("d", {}))
        data.append((i, row.get("ua", ""), row.get("al", ""), row.get("domain", ""), d))
    return E.add_event_columns(spark.createDataFrame(data, schema))


def test_paths_and_hosts(spark):
    urls = ["https://x.io", "https://x.io/", "https://x.io/about/", "https://x.io/blog/post", "https://x.io//",
            "https://x.io/a%20b+c/", "https://x.io/%zz", "https://X.io:8080/p?q=1#f", "http://[2001:db8::1]:80/v6"]
    out = _decoded_frame(spark, [{"d": {"u": u}} for u in urls]).orderBy("i").collect()
    assert [r.url_path for r in out] == ["/", "/", "/about", "/blog/post", "", "/a b+c", "", "/p", "/v6"]
    assert [r.hostname for r in out][7:] == ["X.io", "2001:db8::1"]
    assert out[6].hostname == ""


def test_only_slashes_at_the_very_end_are_removed(spark):
    out = _decoded_frame(spark, [{"d": {"u": u}} for u in ("https://x.io/x/%0A", "https://x.io/x//", "https://x.io//")]).orderBy("i").collect()
    assert [r.url_path for r in out] == ["/x/\n", "/x", ""]


def test_utm_fields(spark):
    u = "https://x.io/c?utm_source=google&UTM_MEDIUM=x&utm_medium=cpc&utm_source=second&utm_term=a+b%21&bad=%zz"
    r = _decoded_frame(spark, [{"d": {"u": u}}, {"d": {"u": "https://x.io/%zz?utm_source=a"}}]).orderBy("i").collect()
    assert (r[0].utm_source, r[0].utm_medium, r[0].utm_term, r[0].utm_campaign) == ("google", "cpc", "a b!", "")
    assert r[1].utm_source == ""


def test_referrer_classes(spark):
    longest_first = sorted({**E.SEARCH_PATTERNS, **E.SOCIAL_PATTERNS}.items(), key=lambda item: (-len(item[0]), item[0]))
    hosts = [f"a{pattern}{'' if pattern[-1].isalpha() else 'org'}" for pattern, _ in longest_first]
    of = lambda host: next((name for kind in (E.SEARCH_PATTERNS, E.SOCIAL_PATTERNS) for pattern, name in longest_first if pattern in kind and pattern in host))
    cases = {f"https://{host}/x": (1 if any(p in host for p in E.SEARCH_PATTERNS) else 2, of(host)) for host in hosts}
    cases |= {"HTTPS://me:pw@WWW.Plants.TEST:8443/?q=bing.": (3, "plants.test"), "https://notmysite.test/": (3, "notmysite.test"),
              "https://mysite.test.evil.test/": (3, "mysite.test.evil.test"), "http://DEEP.er.MySite.test:80": (4, ""), "mysite.test/page": (0, ""), " ": (0, "")}
    out = _decoded_frame(spark, [{"d": {"r": r}, "domain": "MYSITE.test"} for r in cases]).orderBy("i").collect()
    assert {r.referrer: (r.ref_class, r.ref_source) for r in out} == cases


def test_screens_languages_values_names(spark):
    rows = [{"d": {"w": 0, "l": "en-US"}}, {"d": {"w": 639, "l": "EN"}}, {"d": {"w": 640, "l": "pt-BR"}},
            {"d": {"w": 1439, "l": ""}, "al": "en-US,en;q=0.9"}, {"d": {"w": 1440, "l": " fr-CA "}},
            {"d": {"n": "pageview", "p": {"val": "", "value": "12.3USD"}}},
            {"d": {"n": "Pageview", "val": 4.0, "p": {"val": "9"}}}, {"d": {"n": " pageview", "p": {"revenue": ".5"}}},
            {"d": {"l": "verylonglanguage"}}]
    out = _decoded_frame(spark, rows).orderBy("i").collect()
    assert [r.screen_bucket for r in out[:5]] == ["", "small", "medium", "large", "xlarge"]
    assert [r.language for r in out[:5]] == ["en", "en", "pt", "en", "fr"]
    assert out[8].language == ""
    assert [r.val for r in out[5:8]] == [12.3, 4.0, 0.5]
    assert [(r.type, r.name) for r in out[5:8]] == [(0, ""), (1, "Pageview"), (1, " pageview")]


def test_user_agents(spark):
    uas = ["Mozilla/5.0 (Windows NT 10.0; Win64; x64) AppleWebKit/537.36 (KHTML, like Gecko) Chrome/124.0.0.0 "
           "Safari/537.36",
           "Mozilla/5.0 (iPhone; CPU iPhone OS 17_4 like Mac OS X) AppleWebKit/605.1.15 (KHTML, like Gecko) "
           "Version/17.4 Mobile/15E148 Safari/604.1",
           "Mozilla/5.0 (Linux; Android 14; Tab) AppleWebKit/537.36 Chrome/123.0 Safari/537.36",
           "curl/8.0", "", "Mozilla/5.0 (X11; Linux x86_64) Edg/120.1 Chrome/120"]
    out = _decoded_frame(spark, [{"ua": u} for u in uas]).orderBy("i").collect()
    got = [(r.browser, r.browser_ver, r.os, r.device) for r in out]
    assert got == [("Chrome", "124", "Windows", "desktop"), ("Safari", "17", "iOS", "mobile"),
                   ("Chrome", "123", "Android", "tablet"), ("", "", "", "bot"), ("", "", "", "desktop"),
                   ("Edge", "120", "Linux", "desktop")]


def test_prop_caps_and_collisions(spark):
    long_a, long_b = "k" * 60 + "b", "k" * 60 + "a"
    out = _decoded_frame(spark, [{"d": {"p": {long_a: "from b", long_b: "from a", "x": "y" * 250}}}]).collect()[0]
    assert out.props["k" * 60] == "from a"
    assert out.props["x"] == "y" * 200


# ------------------------------------------------------------------ addresses and trust


def _hits(spark, rows):
    base = {f.name: None for f in HITS.fields}
    data = []
    for i, r in enumerate(rows):
        row = dict(base, event_id=i, ts=T0, kind="beacon", collect_token="t", user_agent="ua")
        row.update(r)
        data.append(tuple(row[f.name] for f in HITS.fields))
    return spark.createDataFrame(data, HITS)


# ------------------------------------------------------------------ sessions

def _events(spark, rows):
    schema = ("event_id long, website_id long, visitor_hash binary, ts timestamp, day date, type int, "
              "url_path string, name string, country string, city string, browser string, os string, device string, "
              "ref_class int, ref_source string")
    data = [(r["id"], r.get("site", 1), bytearray(r.get("v", b"\x01")), r["ts"], r["ts"].date(), r.get("type", 0),
             r.get("path", "/"), r.get("name", ""), "SE", "", "Chrome", "macOS", "desktop", 0, "") for r in rows]
    return spark.createDataFrame(data, schema)


def test_session_gap_boundary(spark):
    ms = dt.timedelta(milliseconds=1)
    rows = [{"id": 1, "ts": T0}, {"id": 2, "ts": T0 + 1_799_999 * ms},
            {"id": 3, "ts": T0, "v": b"\x02"}, {"id": 4, "ts": T0 + 1_800_000 * ms, "v": b"\x02"},
            {"id": 5, "ts": T0, "v": b"\x03"}, {"id": 6, "ts": T0, "v": b"\x03"}]
    got = {r.event_id: r.session_id for r in sessionize(_events(spark, rows)).collect()}
    assert got == {1: 1, 2: 1, 3: 3, 4: 4, 5: 5, 6: 5}


def test_sessions_end_at_midnight(spark):
    late = dt.datetime(2026, 5, 20, 23, 59, tzinfo=UTC)
    rows = [{"id": 1, "ts": late}, {"id": 2, "ts": late + dt.timedelta(minutes=2)}]
    got = {r.event_id: r.session_id for r in sessionize(_events(spark, rows)).collect()}
    assert got == {1: 1, 2: 2}


def _brute_sessions(rows, gap=1_800_000):
    out, groups = {}, {}
    for r in rows:
        groups.setdefault((r["site"], r["v"], r["ts"].date()), []).append(r)
    for evs in groups.values():
        evs.sort(key=lambda r: (r["ts"], r["id"]))
        prev, sid = None, None
        for r in evs:
            if prev is None or (r["ts"] - prev).total_seconds() * 1000 >= gap:
                sid = r["id"]
            out[r["id"]] = sid
            prev = r["ts"]
    return out


def test_sessionize_matches_brute_force(spark):
    rng = random.Random(7)
    rows, t = [], T0
    for i in range(1500):
        t = t + dt.timedelta(milliseconds=rng.choice([0, 1, 1_799_999, 1_800_000, 60_000, 900_000, 3_000_000]))
        rows.append({"id": rng.randrange(10**9) * 10 + i % 10, "ts": t, "site": rng.choice([1, 2]),
                     "v": bytes([rng.randrange(3)])})
    seen, uniq = set(), []
    for r in rows:
        if r["id"] not in seen:
            seen.add(r["id"])
            uniq.append(r)
    got = {r.event_id: r.session_id for r in sessionize(_events(spark, uniq)).collect()}
    assert got == _brute_sessions(uniq)


def test_build_sessions_custom_events(spark):
    m = dt.timedelta(minutes=1)
    rows = [{"id": 1, "ts": T0, "type": 1, "path": "/a", "name": "x"}, {"id": 2, "ts": T0 + m, "path": "/b"},
            {"id": 3, "ts": T0 + 2 * m, "type": 1, "path": "/c", "name": "y"}]
    s = build_sessions(sessionize(_events(spark, rows))).first()
    assert (s.entry_path, s.exit_path, s.pageviews, s.events, s.is_bounce) == ("/a", "/b", 1, 3, 1)
    assert (s.last_seen_at - s.started_at).total_seconds() == 120


# ------------------------------------------------------------------ funnels

def _funnel_events(spark, rows):
    schema = "event_id long, website_id long, session_id long, ts timestamp, type int, name string, url_path string"
    return spark.createDataFrame(rows, schema)


def test_funnel_against_a_plain_walk(spark):
    rng, steps = random.Random(12), [("/b", True), ("buy", False), ("/b", True), ("/c", True)]
    log = [(k, 1, rng.randrange(60), T0 + dt.timedelta(seconds=rng.randrange(40)), *rng.choice([(0, "", "/b"), (0, "", "/c"), (1, "buy", "/c"), (1, "/b", "")]))
           for k in range(500)]
    reached = [0] * len(steps)
    for session in {row[2] for row in log}:
        at = 0
        for _, _, _, _, kind, name, path in sorted((row for row in log if row[2] == session), key=lambda row: (row[3], row[0])):
            if at < len(steps) and (path if kind == 0 else name, kind == 0) == steps[at]:
                reached[at] += 1
                at += 1
    start = int(T0.timestamp() * 1000)
    out = funnel(_funnel_events(spark, log), steps, 0, start, start + 60_000).orderBy("step_no").collect()
    assert [r["count"] for r in out] == reached and reached[0] > reached[-1] > 0
    assert [r.percentage for r in out] == pytest.approx([100 * n / reached[0] for n in reached])


def test_funnel_repeat_and_order(spark):
    ev = _funnel_events(spark, [(1, 1, 10, T0, 0, "", "/"), (2, 1, 11, T0, 0, "", "/pricing"),
                                (3, 1, 11, T0 + dt.timedelta(seconds=1), 0, "", "/")])
    start, end = int(T0.timestamp() * 1000) - 1000, int(T0.timestamp() * 1000) + 10_000
    assert [r["count"] for r in funnel(ev, [("/", True), ("/", True)], 0, start, end).orderBy("step_no").collect()] \
        == [2, 0]
    assert [r["count"] for r in funnel(ev, [("/", True), ("/pricing", True)], 0, start, end)
            .orderBy("step_no").collect()] == [2, 0]
    assert funnel(ev, [], 0, start, end).count() == 0


def test_parse_funnel_steps(spark):
    # Step lists made up for the test, dirty on purpose.
    rows = [(1, 1, "f", '[{"name":"/a","is_url":true},{"NAME":"b"},{"name":5,"is_url":"yes"},3]', T0),
            (2, 1, "g", "[]", T0), (3, 1, "h", '[{"name":"/x"', T0), (4, 1, "i", '{"name":"/"}', T0),
            (5, 1, "j", '[{"name":"caf\\u00e9","is_url":false}]', T0), (6, 1, "k", '[{"name":"/x"}] junk', T0),
            (7, 1, "l", '[{"name":"/a","is_url":true,"name":"/b"}]', T0), (8, 1, "m", None, T0)]
    df = spark.createDataFrame(rows, "id long, website_id long, name string, steps_json string, created_at timestamp")
    out = [(r.id, r.step_no, r.name, r.is_url) for r in parse_funnel_steps(df).orderBy("id", "step_no").collect()]
    assert out == [(1, 1, "/a", True), (1, 2, "b", False), (1, 3, "", False), (1, 4, "", False), (5, 1, "café", False), (7, 1, "/b", True)]


# ------------------------------------------------------------------ ranges

def test_resolve_range():
    now = "2026-05-24T12:00:00Z"
    r = resolve_range("custom", now, "2026-08-01", "2026-08-03")
    assert r.interval == "day" and r.end_ms - r.start_ms == 3 * 86_400_000 - 1
    assert resolve_range("custom", now, "2026-08-01", "2026-08-02").interval == "hour"
    for bad in [("", ""), ("not-a-date", "2026-08-01"), ("2026-08-03", "2026-08-01")]:
        assert resolve_range("custom", now, *bad) == resolve_range("7d", now)
    assert resolve_range("today", now).interval == "hour" and resolve_range("24h", now).interval == "hour"
    assert resolve_range("unknown", now) == resolve_range("7d", now)
    assert resolve_range("30d", now).interval == "day"
