"""Conversion funnels: how many sessions reach each step of an ordered list.

A session is walked in (ts, event_id) order with a pointer at step 1; an
event matching the current step advances the pointer by one. Each minute of a
session is summarized on its own, as a table that says for every step at which
the pointer can enter where it leaves. The tables of a session's minutes are then
followed one after the other, so a long session is spread over many tasks and
only a minute's matching events ever meet in one array.

Steps are either URL steps (a pageview whose ``url_path`` equals the name) or
event steps (a custom event whose ``name`` equals it).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pathlytics.functions.timefn import epoch_ms, in_range
from pathlytics.operators.scope import site_filter
from pathlytics.plans.sizing import broadcast_if_small
from pathlytics.sources.payload import funnel_steps

STRETCH_MS = 60_000
STEP_COLUMNS = ["step_no", "step", "count", "percentage", "dropoff"]


def _token(is_url, name):
    return F.concat(F.when(is_url, F.lit("u:")).otherwise(F.lit("e:")), F.coalesce(name, F.lit("")))


def event_tokens(events: DataFrame) -> DataFrame:
    """(website_id, session_id, order, token) for events that could match a step."""
    token = (F.when(F.col("type") == 0, _token(F.lit(True), F.col("url_path")))
             .when(F.col("type") == 1, _token(F.lit(False), F.col("name"))))
    return (events.select("website_id", "session_id", F.struct("ts", "event_id").alias("ord"), token.alias("token"))
            .filter(F.col("token").isNotNull()))


def funnel_depth_counts(events: DataFrame, steps: DataFrame, by_site: bool) -> DataFrame:
    """Sessions reaching each step, per funnel, from one scan of the events whatever the number of steps.

    ``steps``: (funnel_id, website_id, step_no, is_url, name). With ``by_site``
    a funnel only sees events of its own website_id; otherwise all of them.
    Returns (funnel_id, step_no, count) for steps reached by at least one session.
    """
    last = F.max("step_no").over(Window.partitionBy("funnel_id"))
    step_keys = broadcast_if_small(steps.select("funnel_id", "website_id", "step_no", last.alias("last"),
                                                _token(F.col("is_url"), F.col("name")).alias("token")))
    keys = ["token", "website_id"] if by_site else ["token"]
    # An event that matches several steps completes one of them only, so its later steps are tried first.
    hit = F.struct("ord", (-F.col("step_no")).alias("back"))
    stretch = F.floor(epoch_ms("ord.ts") / STRETCH_MS).alias("stretch")
    matches = (event_tokens(events).join(step_keys if by_site else step_keys.drop("website_id"), keys, "inner")
               .select("funnel_id", "session_id", "last", stretch, hit.alias("hit")))

    def pass_step(leaves: Column, match: Column) -> Column:
        return F.transform(leaves, lambda at: F.when(at + match["back"] == -1, at + 1).otherwise(at))

    leaves = F.aggregate(F.sort_array(F.collect_list("hit")), F.sequence(F.lit(0), F.first("last")), pass_step)
    tables = matches.groupBy("funnel_id", "session_id", "stretch").agg(leaves.alias("leaves"))
    depth = F.aggregate(F.sort_array(F.collect_list(F.struct("stretch", "leaves"))), F.lit(0), lambda at, table: F.get(table["leaves"], at))
    depths = tables.groupBy("funnel_id", "session_id").agg(depth.alias("depth")).where("depth > 0")
    return (depths.select("funnel_id", F.explode(F.sequence(F.lit(1), "depth")).alias("step_no"))
            .groupBy("funnel_id", "step_no").agg(F.count(F.lit(1)).alias("count")))


def _with_ratios(df: DataFrame, key: list[str]) -> DataFrame:
    w = Window.partitionBy(*key).orderBy("step_no")
    first = F.first("count").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    prev = F.lag("count").over(w)
    pct = F.when(first > 0, F.col("count") / first * 100.0).otherwise(F.lit(0.0))
    drop = F.when(prev.isNull() | (prev == 0), F.lit(0.0)).otherwise((prev - F.col("count")) / prev * 100.0)
    return df.withColumn("percentage", pct.cast("double")).withColumn("dropoff", drop.cast("double"))


def funnel(events: DataFrame, steps: list[tuple[str, bool]], site_id: int, start_ms: int, end_ms: int) -> DataFrame:
    """Sessions reaching each step of ``steps`` [(name, is_url), ...] among events in scope.

    ``percentage`` = count / count of step 1 x 100; ``dropoff`` = (previous -
    count) / previous x 100, 0 for step 1; zero divisors give 0. No steps, no rows.
    """
    spark = events.sparkSession
    schema = T.StructType([T.StructField("funnel_id", T.LongType()), T.StructField("website_id", T.LongType()),
                           T.StructField("step_no", T.IntegerType()), T.StructField("is_url", T.BooleanType()),
                           T.StructField("name", T.StringType())])
    step_rows = spark.createDataFrame([(0, 0, i + 1, bool(u), n) for i, (n, u) in enumerate(steps)], schema)
    if not steps:
        return step_rows.select(F.col("step_no"), F.col("name").alias("step"), F.lit(0).cast("long").alias("count"),
                                F.lit(0.0).alias("percentage"), F.lit(0.0).alias("dropoff"))
    scoped = events.filter(site_filter(site_id) & in_range("ts", start_ms, end_ms))
    counts = funnel_depth_counts(scoped, step_rows, by_site=False)
    out = (step_rows.join(counts, ["funnel_id", "step_no"], "left")
           .select("funnel_id", "step_no", F.col("name").alias("step"),
                   F.coalesce("count", F.lit(0)).cast("long").alias("count")))
    return _with_ratios(out, ["funnel_id"]).select(F.col("step_no").cast("int"), *STEP_COLUMNS[1:])


def parse_funnel_steps(funnels: DataFrame) -> DataFrame:
    """One row per (funnel id, step_no) from the stored JSON step lists.

    The list must be a JSON array; anything else gives no steps. Each element
    gives one step: ``name`` from its text field name and ``is_url`` from its
    boolean field is_url (keys matched regardless of case, the last one counts); a
    missing, null or mistyped field, or a non-object element, keeps the defaults ''
    and false. Spark's readers accept text after the array and refuse repeated
    keys, so the lists are read by Python's.
    """
    return (funnels.select("id", "website_id", F.posexplode(funnel_steps(F.col("steps_json"))).alias("pos", "step"))
            .select("id", "website_id", (F.col("pos") + 1).cast("int").alias("step_no"), "step.name", "step.is_url"))


def latest_funnels(funnels: DataFrame) -> DataFrame:
    """Each website_id's newest funnel by created_at, ties by the greatest id."""
    return (funnels.groupBy("website_id")
            .agg(F.max_by(F.struct("id", "name", "steps_json", "created_at"),
                          F.struct("created_at", "id")).alias("f"))
            .select("f.id", "website_id", "f.name", "f.steps_json", "f.created_at"))


def saved_funnels(funnels: DataFrame, events: DataFrame, start_ms: int, end_ms: int,
                  latest_only: bool = True) -> DataFrame:
    """Evaluate stored funnel definitions (by default each site's newest) in one job.

    Each funnel counts sessions among its own site's events in ``[start, end)``.
    """
    chosen = latest_funnels(funnels) if latest_only else funnels
    steps = parse_funnel_steps(chosen)
    defs = chosen.select(F.col("id").alias("funnel_id"), "website_id", "name")
    step_rows = steps.select(F.col("id").alias("funnel_id"), "website_id", "step_no", "is_url", "name")
    counts = funnel_depth_counts(events.filter(in_range("ts", start_ms, end_ms)), step_rows, by_site=True)
    out = (step_rows.join(counts, ["funnel_id", "step_no"], "left")
           .select("funnel_id", "step_no", F.col("name").alias("step"), "is_url",
                   F.coalesce("count", F.lit(0)).cast("long").alias("count")))
    out = _with_ratios(out, ["funnel_id"]).join(defs, "funnel_id", "inner")
    return out.select("funnel_id", "website_id", "name", F.col("step_no").cast("int"), "step", "is_url",
                      "count", "percentage", "dropoff")
