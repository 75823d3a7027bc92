"""Finding and masking credentials in texts.

One pass of an Aho-Corasick automaton finds the keywords that credentials start
with; each pattern is then tried only at the places where its keyword stands. A
kind of token that embeds a checksum counts only if the checksum is right. Runs
of hexadecimal digits have no keyword, and are found as runs of one class.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from functools import cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pathlytics.llm.tables import text_or_empty

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "github", "npm", "wallet")
ASSIGN = re.compile(rb"""(?i:(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
HEX_RUN = re.compile(rb"[0-9a-f]{16,}")
GITHUB = re.compile(rb"gh[pousr]_[A-Za-z0-9]{36}(?![A-Za-z0-9])")
NPM = re.compile(rb"npm_[A-Za-z0-9]{36}(?![A-Za-z0-9])")
WALLET = re.compile(rb"xprv[1-9A-HJ-NP-Za-km-z]{107}(?![0-9A-Za-z])")
# Lower-cased keywords and the kind whose pattern is tried there.
KEYWORDS = {"password": "assign", "passwd": "assign", "secret": "assign", "token": "assign", "apikey": "assign",
            "api_key": "assign", "akia": "access", "ghp_": "github", "gho_": "github", "ghu_": "github",
            "ghs_": "github", "ghr_": "github", "npm_": "npm", "xprv": "wallet"}
BASE62 = b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
BASE58 = b"123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
MASK = "[secret]"
SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
                                  T.StructField("end", T.IntegerType())]))


def base62_crc(random_part: bytes) -> bytes:
    """The six characters that close a token: the CRC-32 of its random part in base 62."""
    value, out = zlib.crc32(random_part), b""
    for _ in range(6):
        value, digit = divmod(value, 62)
        out = BASE62[digit:digit + 1] + out
    return out


def _base58_check(text: bytes) -> bool:
    value = 0
    for c in text:
        value = value * 58 + BASE58.index(c)
    raw = value.to_bytes(82, "big")
    return hashlib.sha256(hashlib.sha256(raw[:-4]).digest()).digest()[:4] == raw[-4:]


# For each kind: its pattern, and whether a match counts.
RULES = {
    "assign": (ASSIGN, lambda m: len(m[1]) >= 12),
    "access": (ACCESS, lambda m: len(m[0]) >= 18),
    "github": (GITHUB, lambda m: base62_crc(m[0][4:34]) == m[0][34:]),
    "npm": (NPM, lambda m: base62_crc(m[0][4:34]) == m[0][34:]),
    "wallet": (WALLET, lambda m: _base58_check(m[0])),
}


@cache
def _automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for word, kind in KEYWORDS.items():
        automaton.add_word(word, (len(word), kind))
    automaton.make_automaton()
    return automaton


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points, by start and then by kind; the leftmost matches of a kind do not overlap."""
    raw = text.encode()
    hits = sorted((end + 1 - length, kind) for end, (length, kind) in _automaton().iter(raw.lower().decode("latin-1")))
    spans, done = [(m.start(), BASE_KINDS.index("hex"), m.end()) for m in HEX_RUN.finditer(raw)], {}
    for start, kind in hits:
        pattern, counts = RULES[kind]
        if start >= done.get(kind, 0) and (match := pattern.match(raw, start)):
            done[kind] = match.end()
            if counts(match):
                spans.append((start, KINDS.index(kind), match.end()))
    spans.sort()
    if len(raw) == len(text):
        return [(KINDS[kind], start, end) for start, kind, end in spans]
    found, seen, points = [], 0, 0
    for start, kind, end in spans:
        points, seen = points + len(raw[seen:start].decode()), start
        found.append((KINDS[kind], points, points + len(raw[start:end].decode())))
    return found


def mask_secrets(text: str) -> str:
    """The text with every found span replaced; overlapping spans become one mask."""
    out, at = [], 0
    for _, start, end in find_secrets(text):
        if start >= at:
            out += [text[at:start], MASK]
        at = max(at, end)
    return "".join([*out, text[at:]])


@F.pandas_udf(SPANS)
def _spans(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: [{"kind": k, "start": s, "end": e} for k, s, e in find_secrets(t)])


@F.pandas_udf(T.StringType())
def _masked(texts: pd.Series) -> pd.Series:
    return texts.map(mask_secrets)


def scan(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``found``, the array of spans in its text; a null or empty text has none, every row stays."""
    return docs.select("doc_id", _spans(text_or_empty()).alias("found"))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document: counts of the three general kinds, a digest of their spans, and all spans as text."""
    base = F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return scan(docs).select("doc_id", *[count(k) for k in BASE_KINDS],
                             F.sha2(_joined(base).cast("binary"), 256).alias("base_sha256"), _joined(F.col("found")).alias("spans"))


def mask_documents(docs: DataFrame) -> DataFrame:
    """The documents with masked texts; ``n_chars`` follows where it exists, null texts stay null."""
    masked = docs.withColumn("text", F.when(F.col("text").isNotNull(), _masked(text_or_empty())))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked
