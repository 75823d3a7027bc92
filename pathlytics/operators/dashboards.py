"""The dashboards of all registered sites at once, from complete rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pathlytics.functions.timefn import DAY_MS, HOUR_MS
from pathlytics.operators.topn import PANEL_DIMENSIONS, PANEL_SIZE


def site_dashboards(sites: DataFrame, hourly: DataFrame, dims: DataFrame, start_ms: int, end_ms: int, limit: int = PANEL_SIZE) -> DataFrame:
    """Daily series and top panels of every registered site: ``website_id, section, rank, value, count, visitors``.

    Section 'series' has one row for each day of the range, without data too:
    ``value`` is the day, ``count`` its pageviews, ``visitors`` the sum of its hours'.
    Each other section holds the ``limit`` commonest values of one dimension.
    """
    registered = sites.select("website_id").distinct()
    days = F.explode(F.sequence(F.lit(start_ms // DAY_MS), F.lit(-(-end_ms // DAY_MS) - 1))).alias("day")
    sums = (hourly.where(F.col("bucket_hour").between(start_ms // HOUR_MS, end_ms // HOUR_MS))
            .groupBy("website_id", F.floor(F.col("bucket_hour") / 24).alias("day")).agg(F.sum("pageviews").alias("count"), F.sum("visitors").alias("visitors")))
    series = (registered.select("website_id", days).join(sums, ["website_id", "day"], "left").fillna(0, ["count", "visitors"])
              .select("website_id", F.lit("series").alias("section"), (F.col("day") - start_ms // DAY_MS + 1).cast("int").alias("rank"),
                      F.date_add(F.lit("1970-01-01").cast("date"), F.col("day").cast("int")).cast("string").alias("value"), "count", "visitors"))
    values = (dims.where(F.col("bucket_day").between(start_ms // DAY_MS, end_ms // DAY_MS) & F.col("dimension").isin(PANEL_DIMENSIONS))
              .join(registered, "website_id", "left_semi").groupBy("website_id", F.col("dimension").alias("section"), "value")
              .agg(F.sum("pageviews").alias("count"), F.sum("visitors").alias("visitors")))
    rank = F.row_number().over(Window.partitionBy("website_id", "section").orderBy(F.desc("count"), "value"))
    panels = values.withColumn("rank", rank).where(F.col("rank") <= limit).select("website_id", "section", "rank", "value", "count", "visitors")
    return series.unionByName(panels)
