"""URL helpers built from Spark expressions (no per-row Python).

A URL is split as a URI reference (RFC 3986, appendix B) into scheme,
authority, path, query and fragment. ``parse_url`` is not used: it rejects
URLs with spaces or pipes and does no decoding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pathlytics.functions.text import col_of

URI_PATTERN = r"(?s)^(?:([^:/?#]+):)?(?://([^/?#]*))?([^?#]*)(?:\?([^#]*))?(?:#(.*))?$"
_BAD_ESCAPE = r"%(?![0-9A-Fa-f]{2})"
_CONTROL = r"[\x00-\x1f\x7f]"


def uri_parts(url: Column | str) -> Column:
    """struct(scheme, authority, path, query, fragment, has_authority, has_query) of a URL text."""
    u = col_of(url)

    def part(i: int) -> Column:
        return F.regexp_extract(u, URI_PATTERN, i)

    return F.struct(part(1).alias("scheme"), part(2).alias("authority"), part(3).alias("path"),
                    part(4).alias("query"), part(5).alias("fragment"),
                    u.rlike(r"(?s)^(?:[^:/?#]+:)?//").alias("has_authority"))


def host_port(authority: Column) -> Column:
    """The authority without userinfo (everything up to the last '@')."""
    return F.regexp_replace(authority, r"^.*@", "")


def host_of(authority: Column) -> Column:
    """Host of an authority, without userinfo, port or IPv6 brackets."""
    hp = host_port(authority)
    return (F.when(hp.startswith("["), F.regexp_extract(hp, r"^\[([^\]]*)\]", 1))
            .otherwise(F.substring_index(hp, ":", 1)))


def url_is_parsable(parts: Column) -> Column:
    """False when the path or host holds a bad percent escape or a control
    character, or the host holds a space or an unclosed '['."""
    path, hp = parts["path"], host_port(parts["authority"])
    bad_path = path.rlike(_BAD_ESCAPE) | path.rlike(_CONTROL)
    bad_host = (hp.rlike(_BAD_ESCAPE) | hp.rlike(_CONTROL) | hp.contains(" ")
                | (hp.contains("[") & ~hp.rlike(r"\[[^\]]*\]")))
    return ~(bad_path | bad_host)


def decode_path(path: Column) -> Column:
    """Percent-decode a path, keeping '+' as '+'. NULL when an escape is invalid."""
    return F.try_url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def _after_first_eq(p: Column) -> Column:
    return F.when(F.instr(p, "=") > 0, F.substr(p, F.instr(p, "=") + 1)).otherwise(F.lit(""))


def decoded_pairs(query: Column) -> Column:
    """array<struct<k, v>> of decodable, non-empty-key pairs of a form-encoded query."""
    raw = F.split(F.coalesce(query, F.lit("")), "&", -1)
    pairs = F.transform(raw, lambda p: F.struct(F.try_url_decode(F.substring_index(p, "=", 1)).alias("k"),
                                                F.try_url_decode(_after_first_eq(p)).alias("v")))
    return F.filter(pairs, lambda x: x["k"].isNotNull() & x["v"].isNotNull() & (x["k"] != ""))


def first_param(pairs: Column, key: str) -> Column:
    """Value of the first pair whose key is exactly ``key`` (NULL when absent)."""
    return F.try_element_at(F.filter(pairs, lambda x: x["k"] == F.lit(key)), F.lit(1))["v"]
