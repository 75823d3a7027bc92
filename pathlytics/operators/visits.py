"""Reports that count whole visits: campaigns, lengths, unusual hours; and custom properties."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pathlytics.functions.timefn import DAY_MS, HOUR_MS, hour_bucket, in_range, ts_lit
from pathlytics.operators.scope import site_filter
from pathlytics.operators.sessions import build_session_facts, session_duration_ms

CAMPAIGN = ["utm_source", "utm_medium", "utm_campaign"]
# Where each bucket of a visit's length begins, in seconds and in pageviews.
DURATION_BUCKETS = [0, 10, 30, 60, 180, 600, 1800]
PAGEVIEW_BUCKETS = [0, 1, 2, 3, 5, 10, 20]
WEEK_HOURS = 168


def campaign_report(events: DataFrame, site_id: int, start_ms: int, end_ms: int) -> DataFrame:
    """Visits started in ``[start, end)`` by the campaign of their first event, with all their pageviews and revenue.

    Returns ``utm_source, utm_medium, utm_campaign, visits, pageviews, revenue``; null counts as ''.
    """
    # Visits lie within one UTC day, so reading from midnight sees the first event of each.
    scoped = events.where(site_filter(site_id) & (F.col("ts") >= ts_lit(start_ms // DAY_MS * DAY_MS)))
    first = F.min_by(F.struct(*[F.coalesce(c, F.lit("")).alias(c) for c in CAMPAIGN]), F.struct("ts", "event_id"))
    visits = scoped.groupBy("session_id").agg(first.alias("f"), F.min("ts").alias("started_at"), F.count_if(F.col("type") == 0).alias("pageviews"),
                                              F.sum(F.when(F.col("val") > 0, F.col("val"))).alias("revenue"))
    return (visits.where(in_range("started_at", start_ms, end_ms)).groupBy(*[F.col(f"f.{c}").alias(c) for c in CAMPAIGN])
            .agg(F.count(F.lit(1)).alias("visits"), F.sum("pageviews").alias("pageviews"), F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue")))


def session_length_histogram(events: DataFrame) -> DataFrame:
    """``website_id, measure, bucket_from, visits``: every visit by its duration in seconds and by its pageviews."""
    bucket = lambda value, starts: F.greatest(*[F.when(value >= s, F.lit(s)) for s in starts]).cast("long").alias("bucket_from")
    visits = build_session_facts(events)
    measures = F.array(F.struct(F.lit("duration").alias("measure"), bucket(session_duration_ms(visits) / 1000, DURATION_BUCKETS)),
                       F.struct(F.lit("pageviews").alias("measure"), bucket(F.col("pageviews"), PAGEVIEW_BUCKETS)))
    return (visits.select("website_id", F.inline(measures))
            .groupBy("website_id", "measure", "bucket_from").agg(F.count(F.lit(1)).alias("visits")))


def prop_breakdown(events: DataFrame, event_props: DataFrame, site_id: int, start_ms: int, end_ms: int) -> DataFrame:
    """Custom events in ``[start, end)`` by name and property: ``name, key, value, events, visitors``.

    Text is compared exactly as stored; an empty value is a value, a null name counts as ''.
    """
    scoped = events.where((F.col("type") == 1) & site_filter(site_id) & in_range("ts", start_ms, end_ms)).select(
        "event_id", F.coalesce("name", F.lit("")).alias("name"), "visitor_hash")
    rows = event_props.dropDuplicates(["event_id", "key", "value"]).join(scoped, "event_id")
    return (rows.groupBy("name", "key", "value", "visitor_hash").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("name", "key", "value").agg(F.sum("n").alias("events"), F.count(F.lit(1)).alias("visitors")))


def traffic_alerts(sites: DataFrame, events: DataFrame, now_ms: int, limit: float = 3.0) -> DataFrame:
    """Hours of the last week whose number of started visits is far off the mean of the same hour on the seven days before.

    Returns ``website_id, bucket_hour, visits, expected, deviation`` where the
    deviation, in roots of the expected number (at least 1), exceeds ``limit`` either
    way. Hours without any event are checked too; deleted sites are not.
    """
    last = now_ms // HOUR_MS
    started = build_session_facts(events.where(F.col("ts") >= ts_lit((last - 2 * WEEK_HOURS) // 24 * DAY_MS))).groupBy(
        "website_id", hour_bucket("started_at").alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    # An hour's visits count for itself and, as an expectation, for the same hour of the seven days after it.
    lags = F.explode(F.sequence(F.lit(0), F.lit(WEEK_HOURS), F.lit(24))).alias("lag")
    told = started.select("website_id", "hour", "n", lags).select(
        "website_id", (F.col("hour") + F.col("lag")).alias("bucket_hour"), F.when(F.col("lag") == 0, F.col("n")).otherwise(0).alias("visits"),
        F.when(F.col("lag") > 0, F.col("n")).otherwise(0).alias("before"))
    hours = F.explode(F.sequence(F.lit(last - WEEK_HOURS), F.lit(last - 1))).alias("bucket_hour")
    checked = sites.select("website_id").distinct().select("website_id", hours)
    sums = told.groupBy("website_id", "bucket_hour").agg(F.sum("visits").alias("visits"), (F.sum("before") / 7).alias("expected"))
    filled = checked.join(sums, ["website_id", "bucket_hour"], "left").fillna(0, ["visits", "expected"])
    deviation = (F.col("visits") - F.col("expected")) / F.sqrt(F.greatest("expected", F.lit(1.0)))
    return filled.withColumn("deviation", deviation).where(F.abs("deviation") > limit).select(
        "website_id", "bucket_hour", F.col("visits").cast("long"), "expected", "deviation")


def suggest_funnels(events: DataFrame, limit: int = 8) -> DataFrame:
    """The two-step paths that most visits take before each custom event of a site.

    Steps are written as in the funnel form: a page by its path, a custom event as
    ``event:`` and its name. Events without either give no step, nor does a path that
    starts like an event. A visit takes a path if it reaches its three different steps
    in order, with anything in between. Returns ``website_id, goal, rank, step_1,
    step_2, visits`` for the ``limit`` most taken paths, ties by step_1, then step_2.
    """
    visit = ["website_id", "session_id"]
    step = (F.when((F.col("type") == 0) & (F.col("url_path") != "") & ~F.startswith("url_path", F.lit("event:")), F.col("url_path"))
            .when((F.col("type") == 1) & (F.col("name") != ""), F.concat(F.lit("event:"), "name")))
    steps = events.select(*visit, F.struct("ts", "event_id").alias("at"), step.alias("step")).where("step is not null")
    goals = steps.where(F.startswith("step", F.lit("event:"))).groupBy(*visit, F.col("step").alias("goal")).agg(F.max("at").alias("goal_at"))
    # What follows a visit's last custom event leads to none.
    ended = steps.join(goals.groupBy(*visit).agg(F.max("goal_at").alias("end")), visit).where("at < end")
    first = ended.groupBy(*visit, F.col("step").alias("step_1")).agg(F.min("at").alias("first_at"))
    second = (ended.withColumnRenamed("step", "step_2").join(first, visit).where("first_at < at and step_1 <> step_2")
              .groupBy(*visit, "step_1", "step_2").agg(F.min("at").alias("second_at")))
    paths = (second.join(goals, visit).where("second_at < goal_at and goal <> step_1 and goal <> step_2")
             .groupBy("website_id", "goal", "step_1", "step_2").agg(F.count(F.lit(1)).alias("visits")))
    rank = F.row_number().over(Window.partitionBy("website_id", "goal").orderBy(F.desc("visits"), "step_1", "step_2"))
    return paths.withColumn("rank", rank).where(F.col("rank") <= limit).select("website_id", "goal", "rank", "step_1", "step_2", "visits")
