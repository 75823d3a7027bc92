"""Dashboard reports: headline figures, vitals, series, live visitors, overviews.

Every report is one lazy DataFrame. Figures that mix the event table and the
session table are computed as one aggregate over a tagged union of the two
(no joins between one-row results), so each report is a single scan of each
input with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pathlytics.functions.timefn import (DAY_MS, HOUR_MS, day_bucket, epoch_ms, hour_bucket,
                                         in_range, ms_to_date, to_ms, ts_lit)
from pathlytics.operators.scope import site_filter

REALTIME_WINDOW_MS = 300_000
SUMMARY_COLUMNS = ["pageviews", "visitors", "visits", "bounce_rate", "avg_duration_s", "revenue"]
VITALS = ["lcp", "inp", "cls", "ttfb"]
MONEY = "double"


def _summary_inputs(events: DataFrame, sessions: DataFrame, site_id: int, start_ms: int, end_ms: int,
                    group: list[str]) -> DataFrame:
    """Tagged union of the rows the headline figures need."""
    first_hour_ms = (start_ms // HOUR_MS) * HOUR_MS
    after_last_hour_ms = (end_ms // HOUR_MS + 1) * HOUR_MS
    scan_end = max(end_ms, after_last_hour_ms)
    ev = (events.filter(site_filter(site_id) & in_range("ts", min(first_hour_ms, start_ms), scan_end))
          .select(*group,
                  F.when((F.col("type") == 0) & (F.col("ts") >= ts_lit(first_hour_ms))
                         & (F.col("ts") < ts_lit(after_last_hour_ms)), 1).otherwise(0).alias("_pv"),
                  F.when(in_range("ts", start_ms, end_ms) & (F.col("val") > 0),
                         F.col("val")).cast(MONEY).alias("_rev"),
                  F.lit(None).cast("binary").alias("_visitor"),
                  F.lit(None).cast("int").alias("_bounce"),
                  F.lit(None).cast("long").alias("_dur_ms")))
    ss = (sessions.filter(site_filter(site_id) & in_range("started_at", start_ms, end_ms))
          .select(*group, F.lit(0).alias("_pv"), F.lit(None).cast(MONEY).alias("_rev"),
                  F.col("visitor_hash").alias("_visitor"), F.col("is_bounce").alias("_bounce"),
                  (epoch_ms("last_seen_at") - epoch_ms("started_at")).alias("_dur_ms")))
    return ev.unionByName(ss)


def _summary_aggs():
    return [
        F.coalesce(F.sum("_pv"), F.lit(0)).cast("long").alias("pageviews"),
        F.countDistinct("_visitor").cast("long").alias("visitors"),
        F.count("_bounce").cast("long").alias("visits"),
        F.coalesce(F.avg("_bounce"), F.lit(0.0)).cast("double").alias("bounce_rate"),
        F.coalesce(F.avg("_dur_ms") / 1000.0, F.lit(0.0)).cast("double").alias("avg_duration_s"),
        F.coalesce(F.sum("_rev"), F.lit(0)).cast("double").alias("revenue"),
    ]


def summary(events: DataFrame, sessions: DataFrame, site_id: int, start_ms: int, end_ms: int) -> DataFrame:
    """Headline figures for one site (0 = all) and ``[start, end)``; always one row.

    * pageviews: type-0 events whose hour lies from start's hour to end's hour, both whole
    * visitors, visits, bounce_rate (0..1), avg_duration_s (bounces included):
      sessions started in range
    * revenue: sum of ``val > 0`` over events in range, any type
    """
    return _summary_inputs(events, sessions, site_id, start_ms, end_ms, []).agg(*_summary_aggs())


def summary_by_site(events: DataFrame, sessions: DataFrame, start_ms: int, end_ms: int) -> DataFrame:
    """``summary`` for every website_id that has data, in one pass."""
    return (_summary_inputs(events, sessions, 0, start_ms, end_ms, ["website_id"])
            .groupBy("website_id").agg(*_summary_aggs()))


def _vital_aggs():
    means = [F.coalesce(F.avg(F.when(F.col(v) != 0, F.col(v))), F.lit(0.0)).alias(v) for v in VITALS]
    measured = F.count_if((F.col("lcp") > 0) | (F.col("inp") > 0) | (F.col("cls") > 0) | (F.col("ttfb") > 0))
    return means + [measured.cast("long").alias("count")]


def web_vitals(events: DataFrame, site_id: int, start_ms: int, end_ms: int) -> DataFrame:
    """Mean LCP, INP, CLS and TTFB over events in range (0 and NULL mean 'not measured').

    ``count`` is the number of events with any vital above 0. Always one row.
    """
    return events.filter(site_filter(site_id) & in_range("ts", start_ms, end_ms)).agg(*_vital_aggs())


def site_vitals(events: DataFrame, start_ms: int, end_ms: int) -> DataFrame:
    """``web_vitals`` for every site with an event in range, in one aggregate."""
    return (events.filter(in_range("ts", start_ms, end_ms)).groupBy("website_id").agg(*_vital_aggs())
            .select("website_id", *VITALS, "count"))


def _spine(spark: SparkSession, first: int, stop: int, step_ms: int) -> DataFrame:
    return spark.range(first, max(first, stop)).select(F.col("id").alias("_b"),
                                                       F.timestamp_millis(F.col("id") * step_ms).alias("bucket_start"))


def _ceil_div(a: int, b: int) -> int:
    return -((-a) // b)


def timeseries_hourly(stats: DataFrame, site_id: int, start_ms: int, end_ms: int) -> DataFrame:
    """Zero-filled hourly sums of the hourly rollup, one row per hour start in ``[floor(start), end)``."""
    first, stop = start_ms // HOUR_MS, _ceil_div(end_ms, HOUR_MS)
    sums = (stats.filter(site_filter(site_id) & (F.col("bucket_hour") >= first) & (F.col("bucket_hour") < stop))
            .groupBy(F.col("bucket_hour").alias("_b"))
            .agg(F.sum("pageviews").alias("pageviews"), F.sum("visitors").alias("visitors")))
    return _zero_fill(_spine(stats.sparkSession, first, stop, HOUR_MS), sums)


def _zero_fill(spine: DataFrame, sums: DataFrame) -> DataFrame:
    return (spine.join(sums, "_b", "left")
            .select("bucket_start", F.coalesce("pageviews", F.lit(0)).cast("long").alias("pageviews"),
                    F.coalesce("visitors", F.lit(0)).cast("long").alias("visitors")))


def _daily_from_hourly(hourly: DataFrame, site_id: int, start_ms: int, end_ms: int) -> DataFrame:
    """Daily series from (website_id, bucket_hour, pageviews, visitors) rows.

    Counted hours run from start's hour to end's hour, both included; a day's
    visitors are the sum of its hours' (so one person in three hours counts 3).
    """
    first_h, last_h = start_ms // HOUR_MS, end_ms // HOUR_MS
    first_d, stop_d = start_ms // DAY_MS, _ceil_div(end_ms, DAY_MS)
    sums = (hourly.filter(site_filter(site_id) & F.col("bucket_hour").between(first_h, last_h))
            .groupBy(F.floor(F.col("bucket_hour") / 24).cast("long").alias("_b"))
            .agg(F.sum("pageviews").alias("pageviews"), F.sum("visitors").alias("visitors")))
    return _zero_fill(_spine(hourly.sparkSession, first_d, stop_d, DAY_MS), sums)


def timeseries_daily(stats: DataFrame, site_id: int, start_ms: int, end_ms: int) -> DataFrame:
    """Zero-filled daily sums of the hourly rollup (visitors are sums of hourly counts)."""
    return _daily_from_hourly(stats, site_id, start_ms, end_ms)


def event_timeseries(events: DataFrame, site_id: int, start_ms: int, end_ms: int) -> DataFrame:
    """The daily series straight from stored events, by the hourly rollup's counting rules."""
    first_h, last_h = start_ms // HOUR_MS, end_ms // HOUR_MS
    hourly = (events.filter(site_filter(site_id)
                            & in_range("ts", first_h * HOUR_MS, (last_h + 1) * HOUR_MS))
              .groupBy("website_id", hour_bucket("ts").alias("bucket_hour"))
              .agg(F.count_if(F.col("type") == 0).alias("pageviews"),
                   F.countDistinct("visitor_hash").alias("visitors")))
    return _daily_from_hourly(hourly, site_id, start_ms, end_ms)


def realtime_visitors(events: DataFrame, now_ms: int, site_id: int = 0) -> DataFrame:
    """Distinct visitors per site with any event at ``ts > now - 5 min`` (no upper bound)."""
    return (events.filter(site_filter(site_id) & (F.col("ts") > ts_lit(now_ms - REALTIME_WINDOW_MS)))
            .groupBy("website_id").agg(F.countDistinct("visitor_hash").cast("long").alias("visitors")))


def site_overview(sites: DataFrame, events: DataFrame, sessions: DataFrame, start_ms: int, end_ms: int,
                  now_ms: int) -> DataFrame:
    """Summary and live visitors for every registered site, plus a leading 'All combined' row.

    The combined row (website_id 0) covers all events, deleted sites included,
    and appears only when more than one site is registered. ``rank`` is 0 for
    it, then 1, 2, ... by name in byte order, ties by website_id. One rollup
    aggregate over a tagged union gives both the per-site and the combined
    figures in a single pass.
    """
    nothing = {"_pv": F.lit(0), "_rev": F.lit(None).cast(MONEY), "_visitor": F.lit(None).cast("binary"),
               "_bounce": F.lit(None).cast("int"), "_dur_ms": F.lit(None).cast("long")}
    base = (_summary_inputs(events, sessions, 0, start_ms, end_ms, ["website_id"])
            .withColumn("_live", F.lit(None).cast("binary")).withColumn("_site", F.lit(None).cast("int")))
    live = (events.filter(F.col("ts") > ts_lit(now_ms - REALTIME_WINDOW_MS))
            .select("website_id", *[v.alias(k) for k, v in nothing.items()],
                    F.col("visitor_hash").alias("_live"), F.lit(None).cast("int").alias("_site")))
    registered = sites.select("website_id", *[v.alias(k) for k, v in nothing.items()],
                              F.lit(None).cast("binary").alias("_live"), F.lit(1).alias("_site"))
    figures = (base.unionByName(live).unionByName(registered)
               .rollup("website_id")
               .agg(*_summary_aggs(), F.countDistinct("_live").cast("long").alias("live_visitors"),
                    F.count("_site").alias("_n_sites"), F.grouping("website_id").alias("_total")))
    per_site = figures.filter(F.col("_total") == 0).drop("_total", "_n_sites")
    site_rows = (sites.select("website_id", "name").join(per_site, "website_id", "left")
                 .select(F.row_number().over(Window.orderBy("name", "website_id")).cast("int").alias("rank"),
                         "website_id", "name",
                         *[F.coalesce(c, F.lit(0)).cast(t).alias(c) for c, t in _SUMMARY_TYPES],
                         F.coalesce("live_visitors", F.lit(0)).cast("long").alias("live_visitors")))
    combined = (figures.filter((F.col("_total") == 1) & (F.col("_n_sites") > 1))
                .select(F.lit(0).alias("rank"), F.lit(0).cast("long").alias("website_id"),
                        F.lit("All combined").alias("name"), *SUMMARY_COLUMNS, "live_visitors"))
    return combined.unionByName(site_rows)


_SUMMARY_TYPES = [("pageviews", "long"), ("visitors", "long"), ("visits", "long"), ("bounce_rate", "double"),
                  ("avg_duration_s", "double"), ("revenue", "double")]


def daily_site_kpis(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per (site, UTC day): pageviews, visitors, visits, bounce rate, mean duration, revenue.

    Pageviews and revenue come from the day's events; visitors, visits, bounce
    rate and duration from sessions started that day.
    """
    ev = events.select("website_id", F.to_date("ts").alias("day"),
                       F.when(F.col("type") == 0, 1).otherwise(0).alias("_pv"),
                       F.when(F.col("val") > 0, F.col("val")).cast(MONEY).alias("_rev"),
                       F.lit(None).cast("binary").alias("_visitor"), F.lit(None).cast("int").alias("_bounce"),
                       F.lit(None).cast("long").alias("_dur_ms"))
    ss = sessions.select("website_id", F.to_date("started_at").alias("day"), F.lit(0).alias("_pv"),
                         F.lit(None).cast(MONEY).alias("_rev"), F.col("visitor_hash").alias("_visitor"),
                         F.col("is_bounce").alias("_bounce"),
                         (epoch_ms("last_seen_at") - epoch_ms("started_at")).alias("_dur_ms"))
    return (ev.unionByName(ss).groupBy("website_id", "day").agg(*_summary_aggs())
            .select("website_id", "day", "pageviews", "visitors", "visits", "bounce_rate", "avg_duration_s",
                    "revenue"))


def approx_site_visitors_sketches(events: DataFrame, lg_k: int = 16) -> DataFrame:
    """Per (site, UTC day): a mergeable HyperLogLog sketch of visitor hashes and its estimate.

    ``lg_k`` 16 gives a relative standard error near 0.4%; small counts are exact.
    Sketches of several days merge with ``hll_union_agg`` into a per-site estimate.
    """
    return (events.groupBy("website_id", F.to_date("ts").alias("day"))
            .agg(F.hll_sketch_agg("visitor_hash", lg_k).alias("sketch"))
            .withColumn("visitors_estimate", F.hll_sketch_estimate("sketch").cast("double")))


def approx_site_visitors(events: DataFrame, lg_k: int = 16) -> DataFrame:
    """Approximate distinct visitors per (site, UTC day), for ranges too large to count exactly."""
    return approx_site_visitors_sketches(events, lg_k).select("website_id", "day", "visitors_estimate")


def merge_visitor_sketches(sketches: DataFrame) -> DataFrame:
    """Merge per-day sketches into one estimate per site."""
    return (sketches.groupBy("website_id").agg(F.hll_union_agg("sketch").alias("sketch"))
            .withColumn("visitors_estimate", F.hll_sketch_estimate("sketch").cast("double")))


__all__ = [
    "summary", "summary_by_site", "web_vitals", "site_vitals", "timeseries_hourly", "timeseries_daily",
    "event_timeseries", "realtime_visitors", "site_overview", "daily_site_kpis", "approx_site_visitors",
    "approx_site_visitors_sketches", "merge_visitor_sketches", "day_bucket", "DAY_MS",
]


def site_kpis(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per website_id with events: pageviews, distinct visitors, visits, bounces, total duration, revenue.

    Visitors are distinct visitor hashes (a person on two days counts twice);
    visits, bounces and duration (ms) come from the sessions.
    """
    ev = events.select("website_id", F.when(F.col("type") == 0, 1).otherwise(0).alias("_pv"),
                       F.when(F.col("val") > 0, F.col("val")).cast(MONEY).alias("_rev"),
                       F.col("visitor_hash").alias("_visitor"), F.lit(None).cast("int").alias("_bounce"),
                       F.lit(None).cast("long").alias("_dur_ms"), F.lit(1).alias("_event"))
    ss = sessions.select("website_id", F.lit(0).alias("_pv"), F.lit(None).cast(MONEY).alias("_rev"),
                         F.lit(None).cast("binary").alias("_visitor"), F.col("is_bounce").alias("_bounce"),
                         (epoch_ms("last_seen_at") - epoch_ms("started_at")).alias("_dur_ms"),
                         F.lit(None).cast("int").alias("_event"))
    return (ev.unionByName(ss).groupBy("website_id")
            .agg(F.sum("_pv").cast("long").alias("pageviews"),
                 F.countDistinct("_visitor").cast("long").alias("visitors"),
                 F.count("_bounce").cast("long").alias("visits"),
                 F.coalesce(F.sum("_bounce"), F.lit(0)).cast("long").alias("bounces"),
                 F.coalesce(F.sum("_dur_ms"), F.lit(0)).cast("long").alias("duration_ms"),
                 F.coalesce(F.sum("_rev"), F.lit(0)).cast("double").alias("revenue"),
                 F.count("_event").alias("_events"))
            .filter(F.col("_events") > 0).drop("_events"))


def weeks_before(now) -> tuple[str, int, int, int]:
    """The first day of the two weeks before ``now``, and in epoch ms their start, their middle and ``now``."""
    end = to_ms(now)
    return str(ms_to_date(end - 14 * DAY_MS)), end - 14 * DAY_MS, end - 7 * DAY_MS, end


def weekly_site_report(sites: DataFrame, events: DataFrame, sessions: DataFrame, now) -> DataFrame:
    """Each registered site's seven days before ``now`` beside the seven before those.

    Pageviews and revenue (``val > 0``) come from the events of a period, visits and
    distinct visitors from the sessions started in it. Sites without data have
    zeros. ``visits_change`` is in percent, 0 where there were no visits before.
    """
    _, start, middle, end = weeks_before(now)
    nothing = lambda kind: F.lit(None).cast(kind)
    rows = (events.where(in_range("ts", start, end))
            .select("website_id", (F.col("ts") >= ts_lit(middle)).alias("recent"), (F.col("type") == 0).cast("int").alias("pv"),
                    F.when(F.col("val") > 0, F.col("val")).alias("val"), nothing("binary").alias("visitor"))
            .unionByName(sessions.where(in_range("started_at", start, end)).select(
                "website_id", (F.col("started_at") >= ts_lit(middle)).alias("recent"), F.lit(0).alias("pv"), nothing("double").alias("val"),
                F.col("visitor_hash").alias("visitor"))))
    # Distinct visitors are counted first, so that a busy site's are spread over many tasks.
    visitors = rows.groupBy("website_id", "recent", "visitor").agg(F.sum("pv").alias("pv"), F.sum("val").alias("val"), F.count("visitor").alias("visits"))
    figures = {"pageviews": F.sum("pv"), "visitors": F.count("visitor"), "visits": F.sum("visits"), "revenue": F.sum("val")}
    sums = visitors.groupBy("website_id", "recent").agg(*[value.alias(name) for name, value in figures.items()])
    period = lambda recent, before: sums.where(F.col("recent") == recent).select("website_id", *[F.col(name).alias(before + name) for name in figures])
    found = sites.select("website_id", "name").join(period(True, ""), "website_id", "left").join(period(False, "prev_"), "website_id", "left").fillna(0)
    names = [before + name for before in ("", "prev_") for name in figures]
    change = F.when(F.col("prev_visits") > 0, (F.col("visits") - F.col("prev_visits")) / F.col("prev_visits") * 100).otherwise(0.0)
    return found.select("website_id", "name", *[F.col(n).cast("double" if n.endswith("revenue") else "long") for n in names], change.alias("visits_change"))
