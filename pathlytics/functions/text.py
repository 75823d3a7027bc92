"""String helpers that work on UTF-8 bytes, as the stored caps do."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Unicode defines it, for trimming (Java's \s alone misses NBSP and friends).
_WS = r"[\s\p{Z}\x{0085}]"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def byte_cap(c: Column | str, n: int) -> Column:
    """Cut text to its first ``n`` UTF-8 bytes, dropping a character the cut would split.

    Strings already within the cap are returned as they are; otherwise the
    longest of the 4 candidate cuts that is valid UTF-8 wins.
    """
    s = col_of(c)
    raw = F.encode(s, "UTF-8")
    cuts = [F.try_validate_utf8(F.substring(raw, 1, n - i).cast("string")) for i in range(4)]
    return F.when(F.octet_length(s) <= n, s).otherwise(F.coalesce(*cuts, F.lit("")))


def trim_ws(c: Column | str) -> Column:
    """Trim leading and trailing white space, tabs and Unicode spaces included."""
    return F.regexp_replace(col_of(c), rf"^{_WS}+|{_WS}+$", "")


def blank_to_null(c: Column | str) -> Column:
    s = col_of(c)
    return F.when(s == "", F.lit(None)).otherwise(s)


def null_to_empty(c: Column | str) -> Column:
    return F.coalesce(col_of(c), F.lit(""))
