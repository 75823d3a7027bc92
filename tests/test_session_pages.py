"""Entry and exit pages without the rest of the session table."""

from datetime import timedelta

from pathlytics.operators.sessions import build_session_pages, build_sessions
from tests.test_corrections import events_of
from tests.test_funnels import START


def test_session_pages_are_those_of_the_session_table(spark):
    # Made-up visits: one that ends with a custom event, and one without any pageview.
    seen = [(1, 0, "/in"), (1, 0, "/out"), (1, 1, "/late"), (2, 1, "/only"), (3, 0, None)]
    rows = [{"event_id": i, "website_id": 1, "session_id": session, "visitor_hash": b"a", "url_path": path, "type": kind, "ts": START + timedelta(seconds=i)}
            for i, (session, kind, path) in enumerate(seen)]
    pages = build_session_pages(events_of(spark, rows))
    assert {r.session_id: (r.entry_path, r.exit_path) for r in pages.collect()} == {1: ("/in", "/out"), 2: ("/only", "/only"), 3: ("", "")}
    assert sorted(pages.collect()) == sorted(build_sessions(events_of(spark, rows)).select(*pages.columns).collect())
