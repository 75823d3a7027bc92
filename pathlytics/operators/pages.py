"""Pages in the context of their visit: what came before, what came next, and what it earned.

A visit's events are ordered by (ts, event_id). Looking back or ahead along a whole
visit would put a bot's endless visit into one window, so windows cover ten minutes
of a visit each, and one small row per such chunk carries the state across.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pathlytics.functions.timefn import DAY_MS, epoch_ms, in_range
from pathlytics.operators.sessions import CHUNK_MS, build_sessions

VITALS = ["lcp", "inp", "cls", "ttfb"]


def _order() -> Column:
    return F.struct("ts", "event_id")


def _chunked(events: DataFrame) -> DataFrame:
    return events.withColumn("_chunk", F.floor(epoch_ms("ts") / CHUNK_MS))


def _of_days(events: DataFrame, start_ms: int, end_ms: int) -> DataFrame:
    """All events of the UTC days that ``[start, end)`` touches. Visits end with their day, so these are whole visits."""
    return events.where(in_range("ts", start_ms // DAY_MS * DAY_MS, -(-end_ms // DAY_MS) * DAY_MS))


def with_next_pageview(pageviews: DataFrame) -> DataFrame:
    """Add ``next`` (ts, event_id, url_path), the following pageview of the same visit, null for its last one."""
    rows, own = _chunked(pageviews), F.struct("ts", "event_id", "url_path")
    ahead = Window.partitionBy("session_id").orderBy("_chunk")
    later = (rows.groupBy("session_id", "_chunk").agg(F.min_by(own, _order()).alias("_first"))
             .select("session_id", "_chunk", F.lead("_first").over(ahead).alias("_later")))
    within = Window.partitionBy("session_id", "_chunk").orderBy("ts", "event_id")
    return (rows.join(later, ["session_id", "_chunk"]).withColumn("next", F.coalesce(F.lead(own).over(within), "_later"))
            .drop("_chunk", "_later"))


def with_page_load(events: DataFrame) -> DataFrame:
    """Add ``load`` (ts, event_id, url_path), the visit's latest pageview up to each event, null before its first."""
    rows = _chunked(events).withColumn("_own", F.when(F.col("type") == 0, F.struct("ts", "event_id", "url_path")))
    back = Window.partitionBy("session_id").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (rows.groupBy("session_id", "_chunk").agg(F.max_by("_own", F.when(F.col("type") == 0, _order())).alias("_last"))
               .select("session_id", "_chunk", F.last("_last", ignorenulls=True).over(back).alias("_earlier")))
    within = Window.partitionBy("session_id", "_chunk").orderBy("ts", "event_id").rowsBetween(Window.unboundedPreceding, 0)
    return (rows.join(earlier, ["session_id", "_chunk"]).withColumn("load", F.coalesce(F.last("_own", ignorenulls=True).over(within), "_earlier"))
            .drop("_chunk", "_own", "_earlier"))


def page_flow(events: DataFrame) -> DataFrame:
    """Moves from each pageview of a visit to the next: ``website_id, from_path, to_path, moves, sessions``.

    Custom events in between do not matter; a reload is a move to the same page. A null path counts as ''.
    """
    seen = events.where("type = 0").select("website_id", "session_id", "ts", "event_id", F.coalesce("url_path", F.lit("")).alias("url_path"))
    moves = with_next_pageview(seen).where("next is not null").select("website_id", "session_id", F.col("url_path").alias("from_path"),
                                                                      F.col("next.url_path").alias("to_path"))
    # One row per visit first, so that counting visits needs no distinct.
    return (moves.groupBy("website_id", "from_path", "to_path", "session_id").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("website_id", "from_path", "to_path").agg(F.sum("n").alias("moves"), F.count(F.lit(1)).alias("sessions")))


def page_report(events: DataFrame, start_ms: int, end_ms: int) -> DataFrame:
    """How each page seen in ``[start, end)`` does, per site.

    ``pageviews`` and ``visitors`` are those of the range; ``entries``, ``exits`` and
    ``bounce_rate`` (of the entries) come from visits started in it. ``avg_time_s`` is
    the mean time to the visit's next pageview, wherever and whenever that is; a
    visit's last pageview has none. Empty and null paths are no pages.
    """
    page = ["website_id", "url_path"]
    events = _of_days(events, start_ms, end_ms)
    seen = events.where("type = 0").select("website_id", "session_id", "visitor_hash", "ts", "event_id", "url_path")
    counted = (with_next_pageview(seen).where(in_range("ts", start_ms, end_ms) & (F.col("url_path") != ""))
               .withColumn("ms", epoch_ms("next.ts") - epoch_ms("ts")).groupBy(*page, "visitor_hash")
               .agg(F.count(F.lit(1)).alias("n"), F.sum("ms").alias("ms"), F.count("ms").alias("timed"))
               .groupBy(*page).agg(F.sum("n").alias("pageviews"), F.count(F.lit(1)).alias("visitors"), F.sum("ms").alias("ms"), F.sum("timed").alias("timed")))
    sides = F.array(F.struct(F.col("entry_path").alias("url_path"), F.lit(1).alias("entry"), F.lit(0).alias("exit"), F.col("is_bounce").alias("bounce")),
                    F.struct(F.col("exit_path").alias("url_path"), F.lit(0).alias("entry"), F.lit(1).alias("exit"), F.lit(0).alias("bounce")))
    ends = (build_sessions(events).where(in_range("started_at", start_ms, end_ms)).select("website_id", F.inline(sides))
            .groupBy(*page).agg(F.sum("entry").alias("entries"), F.sum("exit").alias("exits"), F.sum("bounce").alias("bounces")))
    ratio = lambda part, whole: F.coalesce(F.col(part) / F.nullif(F.col(whole), F.lit(0)), F.lit(0.0))
    return counted.join(ends, page, "left").select(
        *page, "pageviews", "visitors", *[F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in ("entries", "exits")],
        ratio("bounces", "entries").alias("bounce_rate"), (ratio("ms", "timed") / 1000).alias("avg_time_s"))


def page_revenue(events: DataFrame, start_ms: int, end_ms: int) -> DataFrame:
    """Each sale's value in ``[start, end)`` shared evenly among the pages its visit had seen by then.

    Returns ``website_id, url_path, sales, revenue``. Sales before any page go to the
    path ''. Only values above 0 are sales; a sale that is a pageview counts as seen.
    """
    events = _of_days(events, start_ms, end_ms)
    pages = events.where((F.col("type") == 0) & (F.col("url_path") != "")).groupBy("session_id", "url_path").agg(F.min(_order()).alias("first_seen"))
    sales = events.where((F.col("val") > 0) & in_range("ts", start_ms, end_ms)).select("website_id", "session_id", "event_id", "val", _order().alias("at"))
    seen = sales.join(pages, (sales.session_id == pages.session_id) & (pages.first_seen <= sales["at"]), "left")
    shared = seen.select("website_id", "event_id", "val", F.coalesce("url_path", F.lit("")).alias("url_path")).withColumn(
        "pages", F.count(F.lit(1)).over(Window.partitionBy("event_id")))
    return shared.groupBy("website_id", "url_path").agg(F.count(F.lit(1)).alias("sales"), F.sum(F.col("val") / F.col("pages")).alias("revenue"))


def page_speed(events: DataFrame, start_ms: int, end_ms: int) -> DataFrame:
    """Core Web Vitals per page at the 75th percentile, each page load of ``[start, end)`` measured once.

    A load is a pageview with the custom events up to the next one; the last value
    above 0 counts, because later events repeat the measurement. Returns
    ``website_id, url_path, loads, lcp, inp, cls, ttfb`` for pages with a measured
    load; a vital that was never measured is 0. The exact percentile keeps one
    counter for each distinct value of a page.
    """
    scoped = _of_days(events, start_ms, end_ms).select("website_id", "session_id", "ts", "event_id", "type", "url_path", *VITALS)
    last = lambda v: F.max_by(v, F.when(F.col(v) > 0, _order())).alias(v)
    loads = (with_page_load(scoped).where(in_range("load.ts", start_ms, end_ms) & (F.col("load.url_path") != ""))
             .groupBy("website_id", F.col("load.event_id").alias("load"), F.col("load.url_path").alias("url_path")).agg(*[last(v) for v in VITALS])
             .where(F.coalesce(*VITALS).isNotNull()))
    at = lambda v: F.expr(f"coalesce(percentile_disc(0.75) within group (order by {v}), 0.0D)").alias(v)
    return loads.groupBy("website_id", "url_path").agg(F.count(F.lit(1)).alias("loads"), *[at(v) for v in VITALS])
