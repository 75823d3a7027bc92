"""Decoding logged tracking requests into payload rows, and stored funnel steps.

Beacons carry a JSON body; pixels carry a query string.

The beacon body rules need a strict JSON reader: one object and nothing
after it, number text kept exactly as written when a text field holds a
number, and any other type mismatch (booleans, nested values, a fraction in
an integer field, NaN) rejecting the body. Spark's JSON readers accept
trailing text and re-format numbers, so this one step runs as an
Arrow-batched pandas UDF over the body column; everything around it stays in
Spark expressions.
"""

from __future__ import annotations

import json
import math
import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pathlytics.functions.urls import decoded_pairs, first_param

# Ship this module's decoder to Python workers by value, so executors need no
# installed copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_BODY_BYTES = 16_384
# Half of a surrogate pair, as an escape can leave it behind; no text encoding can store it.
HALF_PAIR = re.compile("[\ud800-\udfff]")
TEXT_FIELDS = ["n", "u", "r", "l", "t", "hn"]
INT_FIELDS = ["w", "h"]
NUMBER_FIELDS = ["lcp", "inp", "cls", "ttfb", "val"]
PAYLOAD_COLUMNS = ["n", "u", "r", "w", "h", "l", "t", "hn", "lcp", "inp", "cls", "ttfb", "val", "p"]

DECODED = T.StructType(
    [T.StructField("ok", T.BooleanType())]
    + [T.StructField(f, T.StringType()) for f in ["n", "u", "r"]]
    + [T.StructField(f, T.LongType()) for f in INT_FIELDS]
    + [T.StructField(f, T.StringType()) for f in ["l", "t", "hn"]]
    + [T.StructField(f, T.DoubleType()) for f in NUMBER_FIELDS]
    + [T.StructField("p", T.MapType(T.StringType(), T.StringType()))]
)
STEPS = T.ArrayType(T.StructType([T.StructField("name", T.StringType()), T.StructField("is_url", T.BooleanType())]))


class _Number(str):
    """A JSON number kept as the text it was written as."""

    is_int = False


class _Integer(_Number):
    is_int = True


def _reject_constant(name):
    raise ValueError(f"not a JSON number: {name}")


def _invalid() -> dict:
    """An invalid body: every field present with its default, so every batch column stays typed."""
    out = {"ok": False, "p": {}}
    out.update({f: "" for f in TEXT_FIELDS})
    out.update({f: 0 for f in INT_FIELDS})
    out.update({f: 0.0 for f in NUMBER_FIELDS})
    return out


def _json_decoder() -> json.JSONDecoder:
    """A strict decoder keeping number text; built per process (it cannot be pickled)."""
    return json.JSONDecoder(parse_int=_Integer, parse_float=_Number, parse_constant=_reject_constant)


def _text(v):
    if isinstance(v, str):  # strings and numbers (kept as written)
        return HALF_PAIR.sub("\ufffd", v)
    raise ValueError("not text")


def decode_body(body: str | None, decoder: json.JSONDecoder | None = None) -> dict:
    """Decode one beacon body; ``{"ok": False}`` when it is not a valid payload object."""
    if body is None:
        return _invalid()
    raw = body.encode("utf-8")
    if len(raw) > MAX_BODY_BYTES:
        body = raw[:MAX_BODY_BYTES].decode("utf-8", errors="replace")
    try:
        obj = (decoder or _json_decoder()).decode(body)
        if not isinstance(obj, dict):
            return _invalid()
        out = {"ok": True, "p": {}}
        for f in TEXT_FIELDS:
            v = obj.get(f)
            out[f] = "" if v is None else _text(v)
        for f in INT_FIELDS:
            v = obj.get(f)
            if v is None:
                out[f] = 0
            elif isinstance(v, _Number) and v.is_int and -(1 << 63) <= int(v) < (1 << 63):
                out[f] = int(v)
            else:
                return _invalid()
        for f in NUMBER_FIELDS:
            v = obj.get(f)
            if v is None:
                out[f] = 0.0
            elif isinstance(v, _Number) and math.isfinite(float(v)):
                out[f] = float(v)
            else:
                return _invalid()
        p = obj.get("p")
        if p is not None:
            if not isinstance(p, dict):
                return _invalid()
            out["p"] = {_text(k): "" if v is None else _text(v) for k, v in p.items()}
        return out
    except (ValueError, RecursionError):
        return _invalid()


@F.pandas_udf(DECODED)
def _decode_bodies(bodies: pd.Series) -> pd.DataFrame:
    decoder = _json_decoder()
    rows = [decode_body(b, decoder) for b in bodies]
    frame = pd.DataFrame.from_records(rows, columns=[f.name for f in DECODED.fields])
    frame["ok"] = frame["ok"].fillna(False).astype(bool)
    frame["p"] = [p if isinstance(p, dict) else {} for p in frame["p"]]
    return frame


# Marked so that Spark evaluates it once per row, not once for each column and filter that reads it.
_decode_bodies = _decode_bodies.asNondeterministic()


def decode_beacons(hits: DataFrame) -> DataFrame:
    """(event_id, n, u, r, w, h, l, t, hn, lcp, inp, cls, ttfb, val, p) of valid beacon bodies.

    One row per distinct event_id of kind 'beacon' whose body (cut to its
    first 16 KiB) is a single JSON object of the payload types. Absent text is
    '', absent numbers 0, absent p an empty map, a null prop ''. Other keys are ignored.
    """
    beacons = hits.filter(F.col("kind") == "beacon").select("event_id", "body").dropDuplicates(["event_id"])
    return with_decoded_body(beacons).filter(F.col("_d.ok")).select("event_id", *[f"_d.{c}" for c in PAYLOAD_COLUMNS])


def with_decoded_body(df: DataFrame) -> DataFrame:
    """Add ``_d``, the decoded body struct (``_d.ok`` false for an invalid body)."""
    return df.withColumn("_d", _decode_bodies(F.col("body")))


def pixel_payload(pairs: Column, referer: Column, domain: Column) -> Column:
    """Payload struct of a pixel request from its query's decoded pairs (a plain column, as each field reads them).

    u: parameter u, else the Referer header, else http://<domain>/pixel;
    t: parameter t, else 'Pixel'; n: parameter n or ''; r: the Referer header.
    """
    u, t, n = first_param(pairs, "u"), first_param(pairs, "t"), first_param(pairs, "n")
    ref = F.coalesce(referer, F.lit(""))
    url = (F.when(F.coalesce(u, F.lit("")) != "", u).when(ref != "", ref)
           .otherwise(F.concat(F.lit("http://"), F.coalesce(domain, F.lit("")), F.lit("/pixel"))))
    title = F.when(F.coalesce(t, F.lit("")) != "", t).otherwise(F.lit("Pixel"))
    return F.struct(F.lit(True).alias("ok"), F.coalesce(n, F.lit("")).alias("n"), url.alias("u"), ref.alias("r"),
                    F.lit(0).cast("long").alias("w"), F.lit(0).cast("long").alias("h"), F.lit("").alias("l"),
                    title.alias("t"), F.lit("").alias("hn"),
                    *[F.lit(0.0).alias(f) for f in NUMBER_FIELDS],
                    F.create_map().cast("map<string,string>").alias("p"))


def decode_pixels(hits: DataFrame, sites: DataFrame) -> DataFrame:
    """(event_id, n, u, r, t) of each distinct pixel request whose collect token is registered."""
    from pathlytics.operators.sites import resolve_sites
    pixels = resolve_sites(hits.filter(F.col("kind") == "pixel").dropDuplicates(["event_id"]), sites)
    return pixels.withColumn("_pairs", decoded_pairs(F.col("query"))).select("event_id", pixel_payload(F.col("_pairs"), F.col("referer"), F.col("domain")).alias("_d")) \
        .select("event_id", "_d.n", "_d.u", "_d.r", "_d.t")


def read_steps(text: str | None) -> list[dict]:
    """The steps of one stored list; none unless the text is a single JSON array and nothing else."""
    try:
        elements = json.loads(text or "", object_pairs_hook=tuple, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return []
    if not isinstance(elements, list):
        return []
    steps = []
    for element in elements:
        step = {"name": "", "is_url": False}
        for key, value in element if isinstance(element, tuple) else ():
            field = key.lower()
            if field in step and isinstance(value, type(step[field])):
                step[field] = HALF_PAIR.sub("\ufffd", value) if field == "name" else value
        steps.append(step)
    return steps


@F.pandas_udf(STEPS)
def funnel_steps(texts: pd.Series) -> pd.Series:
    return texts.map(read_steps)
