"""Raw event export, and its CSV and JSON Lines files.

The export is bounded by its row limit (10,000 by default), so it is a top-k
(``orderBy().limit()``) and the files are written by one task in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pathlytics.functions.timefn import epoch_ms, in_range
from pathlytics.operators.scope import site_filter

EXPORT_LIMIT = 10_000
EXPORT_TEXT = ["name", "url_path", "page_title", "hostname", "referrer", "browser", "os", "device", "country",
               "language"]
EXPORT_NUMBERS = ["lcp", "inp", "cls", "ttfb", "val"]
EXPORT_COLUMNS = ["timestamp", "type"] + EXPORT_TEXT + EXPORT_NUMBERS
CSV_HEADER = ("Timestamp,Type,Name,URL Path,Page Title,Hostname,Referrer,Browser,OS,Device,Country,Language,"
              "LCP,INP,CLS,TTFB,Value")
# Decimal places per number column in the CSV file.
CSV_DECIMALS = {"lcp": 0, "inp": 0, "cls": 3, "ttfb": 0, "val": 2}


def export_events(events: DataFrame, site_id: int, start_ms: int, end_ms: int,
                  limit: int = EXPORT_LIMIT) -> DataFrame:
    """The newest ``limit`` events of a site and range, without visitor or session ids.

    Ordered by ts then event_id, both descending. NULL text becomes '' and
    NULL numbers 0; ``type`` is 'pageview' or 'custom'; ``timestamp`` is epoch ms.
    """
    top = (events.filter(site_filter(site_id) & in_range("ts", start_ms, end_ms))
           .orderBy(F.desc("ts"), F.desc("event_id")).limit(limit))
    return top.select(
        epoch_ms("ts").alias("timestamp"),
        F.when(F.col("type") == 0, "pageview").otherwise("custom").alias("type"),
        *[F.coalesce(c, F.lit("")).alias(c) for c in EXPORT_TEXT],
        *[F.coalesce(c, F.lit(0.0)).cast("double").alias(c) for c in EXPORT_NUMBERS],
    )


def _csv_field(c):
    """Quote a field that holds a comma, quote, CR or LF, or starts with white space."""
    needs = c.rlike(r'[,"\r\n]') | c.rlike(r"^[\s\p{Z}\x{0085}]")
    return F.when(needs, F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(c)


def _fixed(c, places: int):
    """Fixed decimals with half-to-even rounding of the decimal value."""
    return F.format_string(f"%.{places}f", F.bround(F.col(c), places))


def csv_lines(rows: DataFrame) -> DataFrame:
    """(ord, line) for the export rows in order; the header has ord 0."""
    stamp = F.date_format(F.timestamp_millis("timestamp"), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    fields = [stamp, F.col("type")] + [_csv_field(F.col(c)) for c in EXPORT_TEXT] + \
             [_fixed(c, CSV_DECIMALS[c]) for c in EXPORT_NUMBERS]
    body = rows.select(F.concat_ws(",", *fields).alias("line"), F.monotonically_increasing_id().alias("_i"))
    body = body.select(F.row_number().over(_order_window()).alias("ord"), "line")
    header = rows.sparkSession.range(1).select(F.lit(0).cast("int").alias("ord"), F.lit(CSV_HEADER).alias("line"))
    return header.unionByName(body.withColumn("ord", F.col("ord").cast("int")))


def _order_window():
    return Window.orderBy("_i")


def _write_lines(lines: DataFrame, path: str) -> None:
    (lines.coalesce(1).sortWithinPartitions("ord").select("line")
     .write.mode("overwrite").option("lineSep", "\n").text(path))


def read_lines(spark, path: str, column: str) -> DataFrame:
    """Read the text files of ``path`` back as (line_no, <column>) from 1."""
    whole = spark.read.option("wholetext", "true").text(path)
    parts = F.split(F.regexp_replace("value", r"\n$", ""), "\n", -1)
    return (whole.select(F.input_file_name().alias("_f"), F.posexplode(parts).alias("_p", column))
            .select(F.row_number().over(Window.orderBy("_f", "_p")).cast("int").alias("line_no"), column))


def export_csv(rows: DataFrame, path: str) -> None:
    """Write the export rows as one CSV file with the fixed header into ``path``.

    Time is RFC 3339 UTC in whole seconds; LCP, INP and TTFB get 0 decimals,
    CLS 3 and value 2, rounded half to even. Lines end with LF.
    """
    _write_lines(csv_lines(rows), path)


def json_lines(rows: DataFrame) -> DataFrame:
    """(ord, json) for the export rows: fields equal to '' or 0 are left out.

    ``timestamp``, ``type`` and ``url_path`` are always present.
    """
    optional = [c for c in EXPORT_TEXT if c != "url_path"]
    obj = F.struct(F.col("timestamp"), F.col("type"), F.col("url_path"),
                   *[F.when(F.col(c) != "", F.col(c)).alias(c) for c in optional],
                   *[F.when(F.col(c) != 0, F.col(c)).alias(c) for c in EXPORT_NUMBERS])
    body = rows.select(F.to_json(obj, {"ignoreNullFields": "true"}).alias("line"),
                       F.monotonically_increasing_id().alias("_i"))
    return body.select(F.row_number().over(_order_window()).cast("int").alias("ord"), "line")


def export_json(rows: DataFrame, path: str) -> None:
    """Write the export rows as JSON Lines into ``path``, one object per line."""
    _write_lines(json_lines(rows), path)
