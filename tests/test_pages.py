"""Page context in long visits, and dashboards of all sites against those of single ones."""

import datetime as dt
import random
from collections import Counter

from pathlytics.operators.pages import page_flow, with_page_load
from pathlytics.operators.topn import top_values
from pathlytics.plans import maintenance_jobs
from pathlytics.sources.tables import read_table

START = dt.datetime(2026, 5, 20, 1, 0, tzinfo=dt.timezone.utc)


def test_a_bots_long_visit(spark):
    # One made-up visit of many hours with long pauses and equal times, and some short ones.
    rng = random.Random(9)
    rows = [(k, 1, 7 if k % 4 else k % 20, START + dt.timedelta(seconds=rng.randrange(0, 70_000, 500)), int(rng.random() < 0.4), rng.choice(["/", "/a", "", None]))
            for k in range(1200)]
    events = spark.createDataFrame(rows, "event_id long, website_id long, session_id long, ts timestamp, type int, url_path string")
    moves, loads, last = Counter(), {}, {}
    for event_id, _, session, ts, kind, path in sorted(rows, key=lambda r: (r[3], r[0])):
        if kind == 0:
            if session in last:
                moves[last[session][1] or "", path or "", session] += 1
            last[session] = event_id, path
        loads[event_id] = last.get(session, (None,))[0]
    assert {r.event_id: r["load"] and r["load"].event_id for r in with_page_load(events).collect()} == loads
    wanted = {}
    for (a, b, _), n in moves.items():
        wanted[a, b] = tuple(x + y for x, y in zip(wanted.get((a, b), (0, 0)), (n, 1)))
    assert {(r.from_path, r.to_path): (r.moves, r.sessions) for r in page_flow(events).collect()} == wanted


def test_dashboards_of_all_sites(spark, small_root):
    rows = maintenance_jobs.site_dashboards_job(spark, small_root).collect()
    sites = {r.website_id for r in read_table(spark, small_root, "sites").collect()}
    assert Counter(r.website_id for r in rows if r.section == "series") == {site: 31 for site in sites}
    dims = maintenance_jobs.backfill_dim_rollup_job(spark, small_root)
    start, end = 1777032000000, 1779624000000
    for site, section in [(1, "path"), (2, "exit")]:
        wanted = [tuple(r) for r in top_values(dims, section, site, start, end).orderBy("rank").collect()]
        assert sorted((r["rank"], r["value"], r["count"], r["visitors"]) for r in rows if (r.website_id, r.section) == (site, section)) == wanted
