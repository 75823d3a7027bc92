"""The daily dimension rollup: exact distinct counts, and rows that are shuffled before they multiply."""

from datetime import timedelta

from pathlytics.operators.rollups import rollup_dimensions
from tests.test_corrections import events_of
from tests.test_funnels import START


def test_distinct_counts_without_shuffling_a_row_for_each_dimension(spark):
    # Session 1 holds two visitors, and visitor b has two sessions.
    seen = [(1, b"a", "/x"), (1, b"b", "/x"), (2, b"b", "/x"), (2, b"b", "/x"), (2, b"b", "/y"), (3, None, "/y")]
    rows = [{"event_id": i, "website_id": 1, "session_id": session, "visitor_hash": visitor, "url_path": path, "type": 0, "ts": START + timedelta(seconds=i)}
            for i, (session, visitor, path) in enumerate(seen)]
    counted = rollup_dimensions(events_of(spark, rows), ["path"])
    assert {r.value: (r.pageviews, r.sessions, r.visitors) for r in counted.collect()} == {"/x": (4, 2, 2), "/y": (2, 2, 1)}
    # Counting two distinct columns in one aggregation would repeat every row in an Expand.
    assert "Expand" not in counted._jdf.queryExecution().optimizedPlan().toString()


def test_sessions_and_visitors_are_counted_from_one_shuffle_of_the_events(spark):
    seen = [(1, b"a", "/x"), (1, b"a", "/x"), (2, b"a", "/x"), (3, b"b", "/x"), (3, b"b", "/y"), (None, b"b", "/y"), (4, None, "/y")]
    rows = [{"event_id": i, "website_id": 1, "session_id": session, "visitor_hash": visitor, "url_path": path, "type": 0, "ts": START + timedelta(seconds=i)}
            for i, (session, visitor, path) in enumerate(seen)]
    counted = rollup_dimensions(events_of(spark, rows), ["path"])
    assert {r.value: (r.pageviews, r.sessions, r.visitors) for r in counted.collect()} == {"/x": (4, 3, 2), "/y": (3, 2, 1)}
    assert counted._jdf.queryExecution().optimizedPlan().toString().count("RepartitionByExpression") == 1
