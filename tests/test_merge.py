"""Adding new events to stored sessions."""

import random
from datetime import timedelta

import pytest

from pathlytics.operators.sessions import build_sessions, sessionize
from pathlytics.plans import maintenance
from pathlytics.plans.maintenance import merge_sessions, stitch_new_events
from tests.test_corrections import events_of
from tests.test_funnels import START


def test_sessions_without_new_events_stay_as_stored(spark):
    event = lambda i, minutes, session=None: {"event_id": i, "website_id": 1, "session_id": session, "visitor_hash": b"v", "type": 0, "url_path": f"/{i}",
                                              "day": START.date(), "ts": START + timedelta(minutes=minutes)}
    stored = [event(1, 0, 1), event(2, 5, 1), event(3, 60, 3)]
    sessions = build_sessions(events_of(spark, stored))
    # The first event has expired since its session was stored.
    merged, added = merge_sessions(events_of(spark, stored[1:]), sessions, events_of(spark, [event(3, 60), event(4, 70), event(5, 200)]))
    assert {r.session_id: (r.events, r.entry_path, r.exit_path) for r in merged.collect()} == {1: (2, "/1", "/2"), 3: (2, "/3", "/4"), 5: (1, "/5", "/5")}
    assert {r.event_id: r.session_id for r in added.collect()} == {4: 3, 5: 5}


@pytest.mark.parametrize("few", [0, 1000])
def test_new_events_join_the_session_before_them(spark, monkeypatch, few):
    monkeypatch.setattr(maintenance, "FEW_EVENTS", few)
    rng, rows, ts = random.Random(3), [], START
    for i in range(400):
        ts += timedelta(milliseconds=rng.choice([0, 1, 200_000, 599_999, 1_799_999, 1_800_000]))
        # Stored events have ids of sessions that no gap explains.
        rows.append({"event_id": i, "website_id": 1, "session_id": 1000 + i // 7 if rng.random() < 0.4 else None, "visitor_hash": bytes([rng.randrange(3)]),
                     "day": ts.date(), "ts": ts})
    wanted, last = {}, {}
    for row in rows:
        key = (row["visitor_hash"], row["day"])
        before, session = last.get(key, (None, None))
        near = before is not None and row["ts"] - before < timedelta(minutes=30)
        last[key] = row["ts"], row["session_id"] or (session if near else row["event_id"])
        if not row["session_id"]:
            wanted[row["event_id"]] = last[key][1]
    stored, new = (events_of(spark, [row for row in rows if bool(row["session_id"]) == kept]) for kept in (True, False))
    assert {r.event_id: r.session_id for r in stitch_new_events(stored, new).collect()} == wanted


def test_events_meet_their_chunk_once(spark):
    plan = sessionize(events_of(spark, []))._jdf.queryExecution().analyzed().toString()
    assert plan.count("Join Inner") == 1
