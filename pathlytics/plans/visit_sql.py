"""Reference SQL (DuckDB dialect) for the page and visit reports, with the jobs' default parameters.

Written as in ``report_sql``: the range runs from 2026-05-10 to 2026-05-25, UTC, and
the alerts look back from 2026-05-24 12:00, hour 494340 since 1970.
"""

from pathlytics.plans.report_sql import SESSIONS_CTE

_IN_RANGE = "epoch_ms({}) >= 1778371200000 AND epoch_ms({}) < 1779667200000"
_SCOPE = _IN_RANGE.format("ts", "ts")
_STARTED = "started_ms >= 1778371200000 AND started_ms < 1779667200000"
NEXT_CTE = """
seen AS (
  SELECT *, lead(coalesce(url_path, '')) OVER w AS next_path, lead(epoch_ms(ts)) OVER w AS next_ms
  FROM tracked_events WHERE type = 0 WINDOW w AS (PARTITION BY session_id ORDER BY ts, event_id)
)"""

PAGE_FLOW_SQL = f"""
WITH {NEXT_CTE}
SELECT website_id, coalesce(url_path, '') AS from_path, next_path AS to_path, count(*) AS moves, count(DISTINCT session_id) AS sessions
FROM seen WHERE next_ms IS NOT NULL GROUP BY ALL
"""

PAGE_REPORT_SQL = f"""
WITH {SESSIONS_CTE}, {NEXT_CTE},
pages AS (SELECT website_id, url_path, count(*) AS pageviews, count(DISTINCT visitor_hash) AS visitors,
                 coalesce(avg(next_ms - epoch_ms(ts)) / 1000, 0) AS avg_time_s
          FROM seen WHERE {_SCOPE} AND url_path <> '' GROUP BY ALL),
started AS (SELECT * FROM sessions WHERE {_STARTED}),
entry AS (SELECT website_id, entry_path AS url_path, count(*) AS entries, avg(is_bounce) AS bounce_rate FROM started GROUP BY ALL),
leave AS (SELECT website_id, exit_path AS url_path, count(*) AS exits FROM started GROUP BY ALL)
SELECT website_id, url_path, pageviews, visitors, coalesce(entries, 0) AS entries, coalesce(exits, 0) AS exits,
       coalesce(bounce_rate, 0) AS bounce_rate, avg_time_s
FROM pages LEFT JOIN entry USING (website_id, url_path) LEFT JOIN leave USING (website_id, url_path)
"""

PAGE_REVENUE_SQL = f"""
WITH sales AS (SELECT * FROM tracked_events WHERE val > 0 AND {_SCOPE}),
shares AS (SELECT DISTINCT s.website_id, s.event_id, s.val, coalesce(p.url_path, '') AS url_path
           FROM sales s LEFT JOIN tracked_events p ON p.session_id = s.session_id AND p.type = 0 AND p.url_path <> ''
                AND (p.ts, p.event_id) <= (s.ts, s.event_id)),
parts AS (SELECT *, count(*) OVER (PARTITION BY event_id) AS n FROM shares)
SELECT website_id, url_path, count(*) AS sales, sum(val / n) AS revenue FROM parts GROUP BY ALL
"""

_VITALS = ["lcp", "inp", "cls", "ttfb"]
PAGE_SPEED_SQL = f"""
WITH numbered AS (SELECT *, count(*) FILTER (WHERE type = 0) OVER (PARTITION BY session_id ORDER BY ts, event_id) AS load FROM tracked_events),
loads AS (SELECT any_value(website_id) AS website_id, any_value(url_path) FILTER (WHERE type = 0) AS url_path, min(ts) AS ts,
                 {", ".join(f"arg_max({v}, (ts, event_id)) FILTER (WHERE {v} > 0) AS {v}" for v in _VITALS)}
          FROM numbered WHERE load > 0 GROUP BY session_id, load)
SELECT website_id, url_path, count(*) AS loads,
       {", ".join(f"coalesce(list_sort(list({v}) FILTER (WHERE {v} IS NOT NULL))[ceil(0.75 * count({v}))::INT], 0) AS {v}" for v in _VITALS)}
FROM loads WHERE {_SCOPE} AND url_path <> '' AND coalesce({", ".join(_VITALS)}) IS NOT NULL GROUP BY ALL
"""

CAMPAIGN_REPORT_SQL = f"""
WITH visits AS (
  SELECT min(epoch_ms(ts)) AS started_ms, count(*) FILTER (WHERE type = 0) AS pageviews, sum(val) FILTER (WHERE val > 0) AS revenue,
         {", ".join(f"arg_min(coalesce({c}, ''), (ts, event_id)) AS {c}" for c in ["utm_source", "utm_medium", "utm_campaign"])}
  FROM tracked_events GROUP BY session_id)
SELECT utm_source, utm_medium, utm_campaign, count(*) AS visits, sum(pageviews)::BIGINT AS pageviews, coalesce(sum(revenue), 0) AS revenue
FROM visits WHERE {_STARTED} GROUP BY ALL
"""

SESSION_LENGTH_HISTOGRAM_SQL = f"""
WITH {SESSIONS_CTE},
measured AS (SELECT website_id, 'duration' AS measure, (last_ms - started_ms) / 1000 AS n, [0, 10, 30, 60, 180, 600, 1800] AS starts FROM sessions
             UNION ALL SELECT website_id, 'pageviews', pageviews, [0, 1, 2, 3, 5, 10, 20] FROM sessions)
SELECT website_id, measure, list_max(list_filter(starts, lambda s: s <= n))::BIGINT AS bucket_from, count(*) AS visits FROM measured GROUP BY ALL
"""

PROP_BREAKDOWN_SQL = f"""
SELECT coalesce(name, '') AS name, key, value, count(DISTINCT event_id) AS events, count(DISTINCT visitor_hash) AS visitors
FROM tracked_events JOIN event_props USING (event_id) WHERE type = 1 AND {_SCOPE} GROUP BY ALL
"""

TRAFFIC_ALERTS_SQL = f"""
WITH {SESSIONS_CTE},
started AS (SELECT website_id, started_ms // 3600000 AS hour, count(*) AS n FROM sessions GROUP BY ALL),
hours AS (SELECT DISTINCT website_id, h AS bucket_hour FROM sites, range(494172, 494340) r(h)),
figures AS (SELECT website_id, bucket_hour, coalesce(sum(n) FILTER (WHERE hour = bucket_hour), 0)::BIGINT AS visits,
                   coalesce(sum(n) FILTER (WHERE hour < bucket_hour), 0) / 7 AS expected
            FROM hours LEFT JOIN started USING (website_id)
            WHERE hour IS NULL OR (bucket_hour - hour) BETWEEN 0 AND 168 AND (bucket_hour - hour) % 24 = 0 GROUP BY ALL)
SELECT *, (visits - expected) / sqrt(greatest(expected, 1)) AS deviation FROM figures WHERE abs(deviation) > 3
"""

SUGGEST_FUNNELS_SQL = """
WITH steps AS (
  SELECT website_id, session_id, row_number() OVER (PARTITION BY website_id, session_id ORDER BY ts, event_id) AS n,
         CASE WHEN type = 0 AND url_path <> '' AND NOT starts_with(url_path, 'event:') THEN url_path
              WHEN type = 1 AND name <> '' THEN 'event:' || name END AS step
  FROM tracked_events),
paths AS (
  SELECT a.website_id, c.step AS goal, a.step AS step_1, b.step AS step_2, count(DISTINCT a.session_id) AS visits
  FROM steps a JOIN steps b USING (website_id, session_id) JOIN steps c USING (website_id, session_id)
  WHERE a.n < b.n AND b.n < c.n AND starts_with(c.step, 'event:') AND a.step <> b.step AND a.step <> c.step AND b.step <> c.step GROUP BY ALL)
SELECT website_id, goal, row_number() OVER (PARTITION BY website_id, goal ORDER BY visits DESC, step_1, step_2) AS rank, step_1, step_2, visits
FROM paths QUALIFY rank <= 8
"""

DROP_RESENDS_SQL = """
WITH sent AS (
  SELECT event_id, website_id, ts, lag(ts) OVER alike AS previous, visitor_hash, type, coalesce(name, '') AS n, coalesce(url_path, '') AS u,
         coalesce(page_title, '') AS t, coalesce(referrer, '') AS r, coalesce(lcp, 0) AS a, coalesce(inp, 0) AS b, coalesce(cls, 0) AS c,
         coalesce(ttfb, 0) AS d, coalesce(val, 0) AS v
  FROM tracked_events
  WINDOW alike AS (PARTITION BY website_id, visitor_hash, type, coalesce(name, ''), coalesce(url_path, ''), coalesce(page_title, ''),
    coalesce(referrer, ''), coalesce(lcp, 0), coalesce(inp, 0), coalesce(cls, 0), coalesce(ttfb, 0), coalesce(val, 0) ORDER BY ts, event_id)
), judged AS (SELECT *, coalesce(epoch_ms(ts) - epoch_ms(previous) <= 5000, false) AS resent FROM sent)
SELECT event_id, website_id, kept_id FROM (
  SELECT event_id, website_id, resent, last_value(CASE WHEN NOT resent THEN event_id END IGNORE NULLS) OVER (
    PARTITION BY website_id, visitor_hash, type, n, u, t, r, a, b, c, d, v ORDER BY ts, event_id ROWS UNBOUNDED PRECEDING) AS kept_id
  FROM judged)
WHERE resent
"""
