"""Live visitors on a stream, kept by the edges of each visitor's presence.

A window of five minutes ends at every 15-second mark. One event is seen by the
20 windows from the next mark on, so a visitor is present over an interval of
marks, and overlapping intervals join. The state holds each visitor's joined
intervals while late rows can still touch them. A micro-batch writes only what
changes in the number of visitors at a mark (+1 where an interval begins, -1
where it ends), and the count at a mark is the sum of all changes up to it. An
event costs at most two rows.

Visitors are dealt into a fixed number of groups, and each group has one entry in
the state: the work for an entry is the same however many visitors it holds, so a
micro-batch takes time by its rows and not by its visitors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

MARK_MS, WINDOW_MARKS, LATENESS = 15_000, 20, "15 minutes"
# Part of the stored state: a stream that goes on from a checkpoint needs the number that it began with.
VISITOR_GROUPS = 512
CHANGES = "website_id long, mark long, change long"
PRESENCE = pa.schema([("website_id", pa.int64()), ("visitor_hash", pa.binary()), ("start", pa.int64()), ("end", pa.int64())])


def to_bytes(intervals: pd.DataFrame) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, PRESENCE) as writer:
        writer.write_table(pa.Table.from_pandas(intervals, PRESENCE, preserve_index=False))
    return sink.getvalue().to_pybytes()


def from_bytes(stored: bytes) -> pd.DataFrame:
    return pa.ipc.open_stream(stored).read_all().to_pandas()


def joined(intervals: pd.DataFrame) -> pd.DataFrame:
    """Each visitor's half-open intervals with those that touch or overlap made one."""
    visitor = intervals.groupby(["website_id", "visitor_hash"], sort=False, dropna=False).ngroup().to_numpy()
    order = np.lexsort((intervals["start"].to_numpy(), visitor))
    rows, visitor = intervals.iloc[order].reset_index(drop=True), visitor[order]
    reach = rows["end"].groupby(visitor).cummax().to_numpy()
    begins = np.ones(len(rows), dtype=bool)
    begins[1:] = (visitor[1:] != visitor[:-1]) | (rows["start"].to_numpy()[1:] > reach[:-1])
    return rows[begins].assign(end=reach[np.append(begins[1:], True)])


def presence_changes(_key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """What the new events of a group of visitors change in their sites' counts at each mark."""
    if state.hasTimedOut:
        state.remove()
        return
    seen = pd.concat([batch[["website_id", "visitor_hash", "mark"]] for batch in batches], ignore_index=True)
    new = seen.rename(columns={"mark": "start"}).assign(end=seen["mark"] + WINDOW_MARKS)
    before = from_bytes(state.get[0]) if state.exists else new[:0]
    after = joined(pd.concat([before, new], ignore_index=True) if len(before) else new)
    edges = [pd.DataFrame({"website_id": rows["website_id"], "mark": rows[edge], "change": change})
             for rows, sign in ((after, 1), (before, -1)) for edge, change in (("start", sign), ("end", -sign)) if len(rows)]
    changes = pd.concat(edges).groupby(["website_id", "mark"], dropna=False, as_index=False)["change"].sum()
    # No later row can reach an interval that ended before the watermark.
    kept = after[after["end"] * MARK_MS > state.getCurrentWatermarkMs()]
    if len(kept):
        state.update((to_bytes(kept),))
        state.setTimeoutTimestamp(int(kept["end"].max()) * MARK_MS)
    elif state.exists:
        state.remove()
    yield changes[changes["change"] != 0]


def live_visitor_changes(events: DataFrame) -> DataFrame:
    """(website_id, mark, change) of a stream of events; rows up to 15 minutes late count."""
    mark = F.ceil(F.unix_micros("ts") / (MARK_MS * 1000)).alias("mark")
    group = F.pmod(F.xxhash64("website_id", "visitor_hash"), F.lit(VISITOR_GROUPS)).alias("visitor_group")
    return (events.withWatermark("ts", LATENESS).select("website_id", "visitor_hash", "ts", mark, group)
            .groupBy("visitor_group")
            .applyInPandasWithState(presence_changes, CHANGES, "intervals binary", "append", GroupStateTimeout.EventTimeTimeout))


def live_visitor_stream(spark: SparkSession, events: DataFrame, out: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Append each micro-batch's changes, summed by site and mark, to the log at ``out``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        summed = batch.groupBy("website_id", "mark").agg(F.sum("change").alias("change"))
        summed.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(out)

    query = (live_visitor_changes(events).writeStream.outputMode("append").foreachBatch(handle)
             .option("checkpointLocation", checkpoint).trigger(**trigger).start())
    if trigger.get("availableNow") or trigger.get("once"):
        query.awaitTermination()
    return query


def latest_live_counts(spark: SparkSession, out: str) -> DataFrame:
    """(website_id, window_end, visitors) of every window with a visitor, from the log of changes.

    A micro-batch repeated after a failure wrote the same rows again; they count
    once. A site has at most 5,760 marks a day, however many visitors.
    """
    once = spark.read.parquet(out).groupBy("batch_id", "website_id", "mark").agg(F.max("change").alias("change"))
    changes = once.groupBy("website_id", "mark").agg(F.sum("change").alias("change"))
    by_mark = Window.partitionBy("website_id").orderBy("mark")
    counts = changes.select("website_id", "mark", F.lead("mark").over(by_mark).alias("next"), F.sum("change").over(by_mark).alias("visitors"))
    return (counts.where("visitors > 0").select("website_id", F.explode(F.sequence("mark", F.col("next") - 1)).alias("mark"), "visitors")
            .select("website_id", F.timestamp_millis(F.col("mark") * MARK_MS).alias("window_end"), "visitors"))
