"""Input that visitors can send must not stop a job. All of it is made up for the tests."""

from pyspark.sql import functions as F

from pathlytics.operators.reports import summary
from pathlytics.operators.sessions import build_sessions
from pathlytics.sources.payload import decode_beacons, decode_pixels
from pathlytics.sources.tables import read_table
from tests.test_ingest_rules import hits, sites


def test_cut_emoji_in_a_beacon(spark):
    body = r'{"t":"cut \ud83d","p":{"k\ud83d":"v\ude00","whole":"😀"}}'
    row = decode_beacons(hits(spark, [{"body": body}])).first()
    assert row.t == "cut �"
    assert row.p == {"k�": "v�", "whole": "\U0001f600"}


def test_repeated_pixel_lines_give_one_row(spark):
    lines = hits(spark, [{"kind": "pixel", "query": "u=x", "event_id": 5}] * 3)
    assert decode_pixels(lines, sites(spark)).count() == 1


def test_huge_revenue_is_summed(spark, small_root):
    events = read_table(spark, small_root, "tracked_events").withColumn("val", F.lit(1e30))
    n = events.count()
    row = summary(events, build_sessions(events), 0, 0, 4_000_000_000_000).first()
    assert abs(row.revenue / (n * 1e30) - 1) < 1e-9
