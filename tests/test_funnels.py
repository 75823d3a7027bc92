"""Funnels against a plain walk through each session."""

import datetime as dt
import random

from pyspark.sql import functions as F

from pathlytics.operators.funnels import funnel, saved_funnels
from tests.test_corrections import events_of

START = dt.datetime(2026, 5, 20, 10, tzinfo=dt.timezone.utc)
BOUNDS = int(START.timestamp() * 1000), int(START.timestamp() * 1000) + 7_200_000


def walked(rows, steps, site=None):
    """How many sessions reach each step."""
    depths = {}
    for row in sorted(rows, key=lambda r: (r["ts"], r["event_id"])):
        at = depths.get(row["session_id"], 0)
        seen = (row["url_path"], True) if row["type"] == 0 else (row["name"], False)
        if at < len(steps) and steps[at] == seen and site in (None, row["website_id"]):
            depths[row["session_id"]] = at + 1
    return [sum(depth > i for depth in depths.values()) for i in range(len(steps))]


def random_events(seed):
    pick = random.Random(seed)
    return [{"event_id": i, "website_id": 1 + i % 2, "session_id": i % 2 + 2 * pick.randrange(20), "visitor_hash": b"v", "type": pick.choice([0, 0, 1]),
             "ts": START + dt.timedelta(seconds=pick.randrange(0, 400, 5)), "url_path": pick.choice(["/a", "/b", "/c"]), "name": pick.choice(["buy", "/a"])}
            for i in range(600)]


def test_one_pass_equals_a_walk(spark):
    rows = random_events(5)
    events = events_of(spark, rows).cache()
    # The same step twice in a row needs two events; an event may match several steps.
    for steps in ([("/a", True)], [("/a", True), ("/a", True), ("/b", True), ("buy", False), ("/a", True), ("/a", False)], [("/none", True), ("/a", True)]):
        found = [r["count"] for r in funnel(events, steps, 0, *BOUNDS).orderBy("step_no").collect()]
        assert found == walked(rows, steps)


def test_saved_funnels(spark):
    rows = random_events(6)
    texts = {1: '[{"name": "/a", "is_url": true}, {"name": "buy"}, {"name": "/a", "is_url": true}]', 2: '[{"name": "/b", "is_url": true}]', 3: "no list"}
    funnels = spark.createDataFrame([(i, min(i, 2), f"f{i}", text, START) for i, text in texts.items()],
                                    "id long, website_id long, name string, steps_json string, created_at timestamp")
    found = saved_funnels(funnels, events_of(spark, rows), *BOUNDS, latest_only=False).orderBy("funnel_id", "step_no").collect()
    first = walked(rows, [("/a", True), ("buy", False), ("/a", True)], site=1)
    assert [(r.funnel_id, r["count"]) for r in found] == [*((1, n) for n in first), (2, walked(rows, [("/b", True)], site=2)[0])]
    newest = saved_funnels(funnels, events_of(spark, rows), *BOUNDS)
    assert {r.funnel_id for r in newest.select(F.col("funnel_id")).collect()} == {1}
