"""Live visitors on a stream of several micro-batches against a count over all events."""

import random
from datetime import timedelta

from pyspark.sql import functions as F

from pathlytics.session import scratch_path
from pathlytics.sources.tables import stream_table
from pathlytics.streaming.live import VISITOR_GROUPS, latest_live_counts, live_visitor_stream
from tests.test_corrections import events_of
from tests.test_funnels import START


def counted(rows):
    """Distinct visitors of every window, one by one."""
    seen = {}
    for row in rows:
        end = int(-(-row["ts"].timestamp() // 15)) * 15
        for mark in range(end, end + 300, 15):
            seen.setdefault((row["website_id"], mark), set()).add(row["visitor_hash"])
    return {key: len(visitors) for key, visitors in seen.items()}


def test_late_rows_restarts_and_repeats(spark):
    pick, rows = random.Random(3), []
    for batch in range(4):
        # Each batch reaches up to 14 minutes back behind the newest row before it.
        newest = 1800 * batch
        rows.append([{"event_id": 1000 * batch + i, "website_id": pick.choice([1, 1, 2]), "visitor_hash": bytes([pick.randrange(12)]),
                      "ts": START + timedelta(seconds=newest + pick.choice([0, 15, pick.randrange(-840, 1), pick.randrange(1800)]))} for i in range(150)])
        rows[-1].append({"event_id": 1000 * batch + 999, "website_id": 2, "visitor_hash": b"last", "ts": START + timedelta(seconds=newest + 1800)})
    root = scratch_path(spark, "live-test")
    for number, batch in enumerate(rows):
        events_of(spark, batch).coalesce(1).write.parquet(f"{root}/tracked_events-{number}.parquet")
        # Every file is read by a new query that goes on from the last one's state.
        live_visitor_stream(spark, stream_table(spark, root, "tracked_events"), f"{root}/changes", f"{root}/state", {"availableNow": True})
        found = {(r.website_id, int(r.end)): r.visitors for r in latest_live_counts(spark, f"{root}/changes").withColumn("end", F.unix_seconds("window_end")).collect()}
        assert found == counted([row for done in rows[:number + 1] for row in done])
    # A micro-batch written twice counts once.
    spark.read.parquet(f"{root}/changes").where("batch_id = 0").write.mode("append").parquet(f"{root}/changes")
    assert latest_live_counts(spark, f"{root}/changes").count() == len(found)


def test_state_entries_do_not_grow_with_visitors(spark):
    rows = [{"event_id": i, "website_id": i % 3, "visitor_hash": i.to_bytes(4), "ts": START + timedelta(seconds=i % 900)} for i in range(3000)]
    root = scratch_path(spark, "live-groups")
    events_of(spark, rows).coalesce(1).write.parquet(f"{root}/tracked_events-0.parquet")
    query = live_visitor_stream(spark, stream_table(spark, root, "tracked_events"), f"{root}/changes", f"{root}/state", {"availableNow": True})
    entries = [operator.numRowsTotal for progress in query.recentProgress for operator in progress.stateOperators]
    assert 0 < max(entries) <= VISITOR_GROUPS
    found = {(r.website_id, int(r.end)): r.visitors for r in latest_live_counts(spark, f"{root}/changes").withColumn("end", F.unix_seconds("window_end")).collect()}
    assert found == counted(rows)
