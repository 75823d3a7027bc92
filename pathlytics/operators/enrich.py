"""Turning decoded hits into enriched event columns.

``add_event_columns`` derives every event column from a hit's payload struct
``_d`` and its request columns. Costly pieces (URL parts, the decoded path,
the referrer host, query pairs, sorted prop entries) are computed once as
intermediate columns and then referenced, so the work stays a few
whole-stage-codegen projections with no repeated sub-expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pathlytics.functions.text import byte_cap, trim_ws
from pathlytics.functions.urls import decode_path, decoded_pairs, first_param, host_of, uri_parts, url_is_parsable

NAME_BYTES, TITLE_BYTES, PATH_BYTES, HOST_BYTES = 80, 255, 512, 100
PROP_KEY_BYTES, PROP_VALUE_BYTES = 60, 200
LANGUAGE_MAX_BYTES = 8
UTM_FIELDS = ["utm_source", "utm_medium", "utm_campaign", "utm_term", "utm_content"]
VALUE_PROPS = ["val", "value", "revenue"]

# Referrer host patterns (substring of the lower-cased host) and the source they name.
SEARCH_PATTERNS = {
    "google.": "Google", "bing.": "Bing", "duckduckgo.": "DuckDuckGo", "yahoo.": "Yahoo", "yandex.": "Yandex",
    "baidu.": "Baidu", "ecosia.": "Ecosia", "search.brave": "Brave", "startpage.": "Startpage", "qwant.": "Qwant",
}
SOCIAL_PATTERNS = {
    "t.co": "Twitter", "twitter.": "Twitter", "x.com": "X", "facebook.": "Facebook", "fb.": "Facebook",
    "instagram.": "Instagram", "linkedin.": "LinkedIn", "lnkd.in": "LinkedIn", "reddit.": "Reddit",
    "youtube.": "YouTube", "youtu.be": "YouTube", "pinterest.": "Pinterest", "mastodon": "Mastodon",
    "t.me": "Telegram", "news.ycombinator": "Hacker News", "bsky.": "Bluesky", "tiktok.": "TikTok",
}
REF_DIRECT, REF_SEARCH, REF_SOCIAL, REF_REFERRAL, REF_INTERNAL = 0, 1, 2, 3, 4

BOT_TOKENS = ["bot", "crawl", "spider", "probe", "curl", "wget", "python-", "headless"]
# Browser tokens in match order: (token, name); Safari needs 'Version/' with 'Safari/'.
BROWSER_TOKENS = [("Edg/", "Edge"), ("HeadlessChrome/", "Headless Chrome"), ("Chrome/", "Chrome"),
                  ("CriOS/", "Chrome"), ("Firefox/", "Firefox"), ("FxiOS/", "Firefox")]
OS_TOKENS = [(["Windows NT"], "Windows"), (["iPhone", "iPad", "iPod"], "iOS"), (["Android"], "Android"),
             (["Mac OS X"], "macOS"), (["CrOS"], "ChromeOS"), (["Linux"], "Linux")]


def classify_event(n: Column) -> tuple[Column, Column]:
    """(type, name): '' or exactly 'pageview' is a pageview with name ''; else a custom event."""
    is_pv = (n == "") | (n == "pageview")
    return (F.when(is_pv, 0).otherwise(1).cast("int"),
            F.when(is_pv, F.lit("")).otherwise(byte_cap(n, NAME_BYTES)))


def page_title(t: Column) -> Column:
    return byte_cap(t, TITLE_BYTES)


def _ordered_patterns(patterns: dict[str, str]) -> list[tuple[str, str]]:
    """Longest pattern first, then alphabetical: a fixed, deterministic order."""
    return sorted(patterns.items(), key=lambda kv: (-len(kv[0]), kv[0]))


def referrer_class(r: Column, parsable: Column, host: Column, domain: Column,
                   social: dict[str, str] = SOCIAL_PATTERNS) -> tuple[Column, Column]:
    """(ref_class, ref_source) from the referrer text, whether it parses, its lower-cased host
    and the site's domain (all plain column references)."""
    dom = F.lower(F.coalesce(domain, F.lit("")))
    internal = (dom != "") & ((host == dom) | host.endswith(F.concat(F.lit("."), dom)))
    direct = (r == "") | ~parsable | (host == "")
    cls = F.when(direct, F.lit(REF_DIRECT)).when(internal, F.lit(REF_INTERNAL))
    src = F.when(direct, F.lit("")).when(internal, F.lit(""))
    for pattern, name in _ordered_patterns(SEARCH_PATTERNS):
        cls, src = cls.when(host.contains(pattern), F.lit(REF_SEARCH)), src.when(host.contains(pattern), F.lit(name))
    for pattern, name in _ordered_patterns(social):
        cls, src = cls.when(host.contains(pattern), F.lit(REF_SOCIAL)), src.when(host.contains(pattern), F.lit(name))
    return cls.otherwise(F.lit(REF_REFERRAL)).cast("int"), src.otherwise(F.regexp_replace(host, r"^www\.", ""))


def _quote(token: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\/" else ch for ch in token)


def _version_after(ua: Column, token: str) -> Column:
    """Digits right after the first occurrence of ``token`` (the major version)."""
    return F.regexp_extract(ua, _quote(token) + r"([0-9]*)", 1)


def classify_user_agent(ua: Column) -> list[Column]:
    """[browser, browser_ver, os, device] of a (non-null) user agent by ordered token rules."""
    low = F.lower(ua)
    is_bot = F.lit(False)
    for t in BOT_TOKENS:
        is_bot = is_bot | low.contains(t)
    tablet = ua.contains("iPad") | ua.contains("Tablet") | (ua.contains("Android") & ~ua.contains("Mobile"))
    mobile = ua.contains("Mobile") | ua.contains("iPhone") | ua.contains("iPod")
    device = F.when(is_bot, "bot").when(tablet, "tablet").when(mobile, "mobile").otherwise("desktop")
    browser = F.when(F.lit(False), F.lit(""))
    version = F.when(F.lit(False), F.lit(""))
    for token, name in BROWSER_TOKENS:
        cond = ua.contains(token)
        browser, version = browser.when(cond, F.lit(name)), version.when(cond, _version_after(ua, token))
    safari = ua.contains("Version/") & ua.contains("Safari/")
    browser = browser.when(safari, F.lit("Safari")).otherwise(F.lit(""))
    version = version.when(safari, _version_after(ua, "Version/")).otherwise(F.lit(""))
    os = F.when(F.lit(False), F.lit(""))
    for tokens, name in OS_TOKENS:
        cond = F.lit(False)
        for t in tokens:
            cond = cond | ua.contains(t)
        os = os.when(cond, F.lit(name))
    return [browser.alias("browser"), version.alias("browser_ver"), os.otherwise(F.lit("")).alias("os"),
            device.alias("device")]


def screen_bucket(w: Column) -> Column:
    return (F.when(w <= 0, "").when(w < 640, "small").when(w < 1024, "medium").when(w < 1440, "large")
            .otherwise("xlarge"))


def language(payload_l: Column, accept_language: Column) -> Column:
    """Lower-case primary subtag of the payload language, else of the first Accept-Language item."""
    header = trim_ws(F.substring_index(F.substring_index(F.coalesce(accept_language, F.lit("")), ",", 1), ";", 1))
    raw = F.when(payload_l != "", payload_l).otherwise(header)
    primary = F.substring_index(F.lower(trim_ws(raw)), "-", 1)
    return F.when(F.octet_length(primary) > LANGUAGE_MAX_BYTES, F.lit("")).otherwise(primary)


LEADING_NUMBER = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"


def event_value(val: Column, props: Column) -> Column:
    """The payload value when non-zero, else the leading number of the first non-empty
    prop among val, value and revenue; 0 when there is none."""
    texts = [F.try_element_at(props, F.lit(k)) for k in VALUE_PROPS]
    first = F.coalesce(*[F.when(t != "", t) for t in texts], F.lit(""))
    number = F.regexp_extract(first, LEADING_NUMBER, 1)
    from_props = F.coalesce(F.when(number != "", number.try_cast("double")), F.lit(0.0))
    v = F.coalesce(val, F.lit(0.0))
    return F.when(v != 0, v).otherwise(from_props)


def _prop_entries(p: Column) -> Column:
    """Prop entries with capped key and value, sorted by capped key then original key (bytes)."""
    entries = F.transform(F.map_entries(F.coalesce(p, F.create_map().cast("map<string,string>"))),
                          lambda e: F.struct(byte_cap(e["key"], PROP_KEY_BYTES).alias("k"),
                                             e["key"].alias("orig"),
                                             byte_cap(F.coalesce(e["value"], F.lit("")), PROP_VALUE_BYTES).alias("v")))
    return F.array_sort(entries, lambda a, b: F.when(a["k"] < b["k"], -1).when(a["k"] > b["k"], 1)
                        .when(a["orig"] < b["orig"], -1).when(a["orig"] > b["orig"], 1).otherwise(0))


def _first_per_key(ordered: Column) -> Column:
    """Map from the sorted entries, keeping the first entry of each capped key."""
    firsts = F.filter(ordered, lambda e, i: (i == 0) | (e["k"] != F.get(ordered, i - 1)["k"]))
    return F.map_from_entries(F.transform(firsts, lambda e: F.struct(e["k"].alias("key"), e["v"].alias("value"))))


def with_capped_props(df: DataFrame, src: Column, out: str) -> DataFrame:
    """Add ``out``: props with keys cut to 60 bytes and values to 200 (no split characters).

    When cut keys collide, the entry whose original key sorts first by bytes wins.
    """
    return (df.withColumn("__props_sorted", _prop_entries(src))
            .withColumn(out, _first_per_key(F.col("__props_sorted"))).drop("__props_sorted"))


INTERMEDIATES = ["_up", "_uok", "_pdec", "_pfull", "_pairs", "_rp", "_rok", "_rhost", "_ua", "_parsable"]


def add_event_columns(df: DataFrame) -> DataFrame:
    """Add every derived event column to decoded hits (payload ``_d``, request columns, ``domain``).

    Adds type, name, url_path, page_title, hostname, referrer, ref_class,
    ref_source, utm_*, browser, browser_ver, os, device, screen_bucket,
    language, lcp, inp, cls, ttfb, val and props (capped).
    """
    d = F.col("_d")
    df = (df.withColumn("_up", uri_parts(d["u"])).withColumn("_rp", uri_parts(d["r"]))
          .withColumn("_ua", F.coalesce(F.col("user_agent"), F.lit(""))))
    df = (df.withColumn("_uok", url_is_parsable(F.col("_up"))).withColumn("_pdec", decode_path(F.col("_up.path")))
          .withColumn("_rok", url_is_parsable(F.col("_rp")))
          .withColumn("_rhost", F.lower(host_of(F.col("_rp.authority")))))
    pdec = F.col("_pdec")
    df = (df.withColumn("_parsable", F.col("_uok") & pdec.isNotNull())
          .withColumn("_pfull", F.when(pdec == "", F.lit("/"))
                      .when(F.length(pdec) > 1, F.regexp_replace(pdec, r"/+\z", "")).otherwise(pdec))
          .withColumn("_pairs", decoded_pairs(F.col("_up.query"))))
    ev_type, name = classify_event(d["n"])
    url_host = F.when(F.col("_uok"), host_of(F.col("_up.authority"))).otherwise(F.lit(""))
    ref_class, ref_source = referrer_class(d["r"], F.col("_rok"), F.col("_rhost"), F.col("domain"))
    parsable = F.col("_parsable")
    df = df.select(
        "*", ev_type.alias("type"), name.alias("name"),
        F.when(parsable, byte_cap(F.col("_pfull"), PATH_BYTES)).otherwise(F.lit("")).alias("url_path"),
        page_title(d["t"]).alias("page_title"),
        byte_cap(F.when(d["hn"] != "", d["hn"]).otherwise(url_host), HOST_BYTES).alias("hostname"),
        d["r"].alias("referrer"), ref_class.alias("ref_class"), ref_source.alias("ref_source"),
        *[F.when(parsable, F.coalesce(first_param(F.col("_pairs"), f), F.lit(""))).otherwise(F.lit("")).alias(f)
          for f in UTM_FIELDS],
        *classify_user_agent(F.col("_ua")),
        screen_bucket(d["w"]).alias("screen_bucket"),
        language(d["l"], F.col("accept_language")).alias("language"),
        d["lcp"].alias("lcp"), d["inp"].alias("inp"), d["cls"].alias("cls"), d["ttfb"].alias("ttfb"),
        event_value(d["val"], d["p"]).alias("val"),
    )
    return with_capped_props(df, d["p"], "props").drop(*INTERMEDIATES)
