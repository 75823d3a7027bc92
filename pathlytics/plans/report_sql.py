"""Reference SQL (DuckDB dialect) for the report jobs, with the jobs' default parameters.

Each statement reads the tables as views named after them and states what
the matching job in ``report_jobs`` returns. Tests run both and compare.
Times are epoch milliseconds: 1778371200000 is 2026-05-10 00:00 UTC,
1779667200000 is 2026-05-25 00:00, 1777161600000 is 2026-04-26 00:00,
1778414400000 is 2026-05-10 12:00 and 1779624000000 is 2026-05-24 12:00.
"""

SESSIONS_CTE = """
sess AS (
  SELECT session_id,
         arg_min(website_id, (epoch_ms(ts), event_id)) AS website_id,
         arg_min(visitor_hash, (epoch_ms(ts), event_id)) AS visitor_hash,
         arg_min(day, (epoch_ms(ts), event_id)) AS day,
         min(epoch_ms(ts)) AS started_ms,
         max(epoch_ms(ts)) AS last_ms,
         arg_min(coalesce(url_path, ''), (epoch_ms(ts), event_id)) AS entry_path,
         count(*) FILTER (WHERE type = 0) AS pageviews,
         count(*) AS events,
         arg_max(coalesce(url_path, ''), (epoch_ms(ts), event_id)) FILTER (WHERE type = 0) AS last_pv_path,
         arg_min(coalesce(country, ''), (epoch_ms(ts), event_id)) AS country,
         arg_min(coalesce(city, ''), (epoch_ms(ts), event_id)) AS city,
         arg_min(coalesce(browser, ''), (epoch_ms(ts), event_id)) AS browser,
         arg_min(coalesce(os, ''), (epoch_ms(ts), event_id)) AS os,
         arg_min(coalesce(device, ''), (epoch_ms(ts), event_id)) AS device,
         arg_min(coalesce(ref_class, 0), (epoch_ms(ts), event_id)) AS ref_class,
         arg_min(coalesce(ref_source, ''), (epoch_ms(ts), event_id)) AS ref_source
  FROM tracked_events GROUP BY session_id
),
sessions AS (
  SELECT session_id, website_id, visitor_hash, day, started_ms, last_ms, entry_path,
         CASE WHEN pageviews > 0 THEN last_pv_path ELSE entry_path END AS exit_path,
         pageviews, events, CASE WHEN pageviews <= 1 THEN 1 ELSE 0 END AS is_bounce,
         country, city, browser, os, device, ref_class, ref_source
  FROM sess
)"""

BUILD_SESSIONS_SQL = f"""
WITH {SESSIONS_CTE}
SELECT session_id, website_id, visitor_hash, day, make_timestamp(started_ms * 1000) AS started_at,
       make_timestamp(last_ms * 1000) AS last_seen_at, entry_path, exit_path, pageviews, events, is_bounce,
       country, city, browser, os, device, ref_class, ref_source
FROM sessions
"""

SUMMARY_SQL = f"""
WITH {SESSIONS_CTE},
pv AS (SELECT count(*) AS n FROM tracked_events
       WHERE type = 0 AND epoch_ms(ts) // 3600000 BETWEEN 1778371200000 // 3600000 AND 1779667200000 // 3600000),
rev AS (SELECT sum(val) AS r FROM tracked_events
        WHERE epoch_ms(ts) >= 1778371200000 AND epoch_ms(ts) < 1779667200000 AND val > 0),
s AS (SELECT count(DISTINCT visitor_hash) AS visitors, count(*) AS visits, avg(is_bounce) AS bounce_rate,
             avg((last_ms - started_ms) / 1000.0) AS avg_duration_s
      FROM sessions WHERE started_ms >= 1778371200000 AND started_ms < 1779667200000)
SELECT pv.n AS pageviews, s.visitors, s.visits, coalesce(s.bounce_rate, 0) AS bounce_rate,
       coalesce(s.avg_duration_s, 0) AS avg_duration_s, coalesce(rev.r, 0) AS revenue
FROM pv, rev, s
"""

_VITALS = """coalesce(avg(lcp) FILTER (WHERE lcp <> 0), 0) AS lcp, coalesce(avg(inp) FILTER (WHERE inp <> 0), 0) AS inp,
       coalesce(avg(cls) FILTER (WHERE cls <> 0), 0) AS cls, coalesce(avg(ttfb) FILTER (WHERE ttfb <> 0), 0) AS ttfb,
       count(*) FILTER (WHERE lcp > 0 OR inp > 0 OR cls > 0 OR ttfb > 0) AS count"""

WEB_VITALS_SQL = f"""
SELECT {_VITALS}
FROM tracked_events WHERE epoch_ms(ts) >= 1778371200000 AND epoch_ms(ts) < 1779667200000
"""

SITE_VITALS_SQL = f"""
SELECT website_id, {_VITALS}
FROM tracked_events WHERE epoch_ms(ts) >= 1778371200000 AND epoch_ms(ts) < 1779667200000
GROUP BY website_id
"""

TIMESERIES_HOURLY_SQL = """
WITH spine AS (SELECT range AS b FROM range(1777161600000 // 3600000, (1778414400000 + 3599999) // 3600000)),
sums AS (SELECT bucket_hour AS b, sum(pageviews) AS pageviews, sum(visitors) AS visitors
         FROM hourly_stats GROUP BY bucket_hour)
SELECT make_timestamp(spine.b * 3600000000) AS bucket_start, coalesce(sums.pageviews, 0)::BIGINT AS pageviews,
       coalesce(sums.visitors, 0)::BIGINT AS visitors
FROM spine LEFT JOIN sums USING (b)
"""

TIMESERIES_DAILY_SQL = """
WITH spine AS (SELECT range AS b FROM range(1777161600000 // 86400000, (1778414400000 + 86399999) // 86400000)),
sums AS (SELECT bucket_hour // 24 AS b, sum(pageviews) AS pageviews, sum(visitors) AS visitors
         FROM hourly_stats
         WHERE bucket_hour BETWEEN 1777161600000 // 3600000 AND 1778414400000 // 3600000
         GROUP BY 1)
SELECT make_timestamp(spine.b * 86400000000) AS bucket_start, coalesce(sums.pageviews, 0)::BIGINT AS pageviews,
       coalesce(sums.visitors, 0)::BIGINT AS visitors
FROM spine LEFT JOIN sums USING (b)
"""

EVENT_TIMESERIES_SQL = """
WITH hourly AS (SELECT website_id, epoch_ms(ts) // 3600000 AS bucket_hour,
                       count(*) FILTER (WHERE type = 0) AS pageviews, count(DISTINCT visitor_hash) AS visitors
                FROM tracked_events GROUP BY 1, 2),
spine AS (SELECT range AS b FROM range(1778371200000 // 86400000, (1779667200000 + 86399999) // 86400000)),
sums AS (SELECT bucket_hour // 24 AS b, sum(pageviews) AS pageviews, sum(visitors) AS visitors
         FROM hourly WHERE bucket_hour BETWEEN 1778371200000 // 3600000 AND 1779667200000 // 3600000 GROUP BY 1)
SELECT make_timestamp(spine.b * 86400000000) AS bucket_start, coalesce(sums.pageviews, 0)::BIGINT AS pageviews,
       coalesce(sums.visitors, 0)::BIGINT AS visitors
FROM spine LEFT JOIN sums USING (b)
"""

REALTIME_VISITORS_SQL = """
SELECT website_id, count(DISTINCT visitor_hash) AS visitors
FROM tracked_events WHERE epoch_ms(ts) > 1779624000000 - 300000 GROUP BY website_id
"""

DAILY_SITE_KPIS_SQL = f"""
WITH {SESSIONS_CTE},
ev AS (SELECT website_id, CAST(make_timestamp(epoch_ms(ts) * 1000) AS DATE) AS day,
              count(*) FILTER (WHERE type = 0) AS pageviews, coalesce(sum(val) FILTER (WHERE val > 0), 0) AS revenue
       FROM tracked_events GROUP BY 1, 2),
ss AS (SELECT website_id, CAST(make_timestamp(started_ms * 1000) AS DATE) AS day,
              count(DISTINCT visitor_hash) AS visitors, count(*) AS visits, avg(is_bounce) AS bounce_rate,
              avg((last_ms - started_ms) / 1000.0) AS avg_duration_s
       FROM sessions GROUP BY 1, 2)
SELECT coalesce(ev.website_id, ss.website_id) AS website_id, coalesce(ev.day, ss.day) AS day,
       coalesce(ev.pageviews, 0) AS pageviews, coalesce(ss.visitors, 0) AS visitors, coalesce(ss.visits, 0) AS visits,
       coalesce(ss.bounce_rate, 0) AS bounce_rate, coalesce(ss.avg_duration_s, 0) AS avg_duration_s,
       coalesce(ev.revenue, 0) AS revenue
FROM ev FULL OUTER JOIN ss ON ev.website_id = ss.website_id AND ev.day = ss.day
"""

ROLLUP_HOURLY_SQL = f"""
WITH {SESSIONS_CTE},
st AS (SELECT website_id, epoch_ms(ts) // 3600000 AS bucket_hour, count(*) FILTER (WHERE type = 0) AS pageviews,
              count(DISTINCT visitor_hash) AS visitors FROM tracked_events GROUP BY 1, 2),
starts AS (SELECT website_id, started_ms // 3600000 AS bucket_hour, count(*) AS sessions FROM sessions GROUP BY 1, 2)
SELECT st.website_id, st.bucket_hour, st.pageviews, st.visitors, coalesce(starts.sessions, 0) AS sessions
FROM st LEFT JOIN starts USING (website_id, bucket_hour)
"""

_DIMS = [("path", "url_path", "type = 0"), ("title", "page_title", "type = 0"), ("hostname", "hostname", "true"),
         ("country", "country", "true"), ("region", "region", "true"), ("city", "city", "true"),
         ("browser", "browser", "true"), ("os", "os", "true"), ("device", "device", "true"),
         ("referrer", "ref_source", "true"), ("language", "language", "true"), ("event", "name", "type = 1")]

DIM_ROWS_CTE = "dim_rows AS (" + " UNION ALL ".join(
    f"SELECT website_id, epoch_ms(ts) // 86400000 AS bucket_day, '{d}' AS dimension, {c} AS value, session_id, "
    f"visitor_hash FROM tracked_events WHERE {cond} AND {c} IS NOT NULL AND {c} <> ''" for d, c, cond in _DIMS) + ")"

ROLLUP_DIMENSIONS_SQL = f"""
WITH {DIM_ROWS_CTE}
SELECT website_id, bucket_day, dimension, value, count(*) AS pageviews, count(DISTINCT session_id) AS sessions,
       count(DISTINCT visitor_hash) AS visitors
FROM dim_rows GROUP BY 1, 2, 3, 4
"""

ENTRY_EXIT_CTE = """
ee AS (SELECT website_id, started_ms // 86400000 AS bucket_day, 'entry' AS dimension, entry_path AS value, visitor_hash
       FROM sessions WHERE entry_path <> ''
       UNION ALL
       SELECT website_id, started_ms // 86400000, 'exit', exit_path, visitor_hash FROM sessions WHERE exit_path <> '')"""

ROLLUP_ENTRY_EXIT_SQL = f"""
WITH {SESSIONS_CTE}, {ENTRY_EXIT_CTE}
SELECT website_id, bucket_day, dimension, value, count(*) AS pageviews, count(*) AS sessions,
       count(DISTINCT visitor_hash) AS visitors
FROM ee GROUP BY 1, 2, 3, 4
"""

TOP_VALUES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count DESC, value) AS INTEGER) AS rank, value, count, visitors FROM (
  SELECT value, sum(pageviews)::BIGINT AS count, sum(visitors)::BIGINT AS visitors FROM daily_dims
  WHERE dimension = 'path' AND bucket_day BETWEEN 1777161600000 // 86400000 AND 1778414400000 // 86400000
  GROUP BY value ORDER BY count DESC, value LIMIT 8)
"""

EVENT_TOP_VALUES_SQL = """
WITH rows AS (SELECT epoch_ms(ts) // 86400000 AS bucket_day, url_path AS value, count(DISTINCT visitor_hash) AS v,
                     count(*) AS n
              FROM tracked_events WHERE type = 0 AND url_path IS NOT NULL AND url_path <> ''
                AND epoch_ms(ts) // 86400000 BETWEEN 1778371200000 // 86400000 AND 1779667200000 // 86400000
              GROUP BY website_id, 1, 2)
SELECT CAST(row_number() OVER (ORDER BY count DESC, value) AS INTEGER) AS rank, value, count, visitors FROM (
  SELECT value, sum(n)::BIGINT AS count, sum(v)::BIGINT AS visitors FROM rows GROUP BY value
  ORDER BY count DESC, value LIMIT 8)
"""

FILTER_SCOPE_SQL = """
SELECT * FROM tracked_events
WHERE website_id = 1 AND epoch_ms(ts) >= 1779235200000 AND epoch_ms(ts) < 1779235200000 + 2 * 86400000 - 1
"""

EXPORT_EVENTS_SQL = """
SELECT epoch_ms(ts) AS timestamp, CASE WHEN type = 0 THEN 'pageview' ELSE 'custom' END AS type,
       coalesce(name, '') AS name, coalesce(url_path, '') AS url_path, coalesce(page_title, '') AS page_title,
       coalesce(hostname, '') AS hostname, coalesce(referrer, '') AS referrer, coalesce(browser, '') AS browser,
       coalesce(os, '') AS os, coalesce(device, '') AS device, coalesce(country, '') AS country,
       coalesce(language, '') AS language, coalesce(lcp, 0) AS lcp, coalesce(inp, 0) AS inp, coalesce(cls, 0) AS cls,
       coalesce(ttfb, 0) AS ttfb, coalesce(val, 0) AS val
FROM tracked_events WHERE epoch_ms(ts) >= 1778371200000 AND epoch_ms(ts) < 1779667200000
ORDER BY ts DESC, event_id DESC LIMIT 10000
"""

SITE_OVERVIEW_SQL = f"""
WITH {SESSIONS_CTE},
pv AS (SELECT website_id, count(*) AS pageviews FROM tracked_events
       WHERE type = 0 AND epoch_ms(ts) // 3600000 BETWEEN 1778371200000 // 3600000 AND 1779667200000 // 3600000
       GROUP BY ROLLUP (website_id)),
rev AS (SELECT website_id, sum(val) AS revenue FROM tracked_events
        WHERE epoch_ms(ts) >= 1778371200000 AND epoch_ms(ts) < 1779667200000 AND val > 0 GROUP BY ROLLUP (website_id)),
s AS (SELECT website_id, count(DISTINCT visitor_hash) AS visitors, count(*) AS visits, avg(is_bounce) AS bounce_rate,
             avg((last_ms - started_ms) / 1000.0) AS avg_duration_s
      FROM sessions WHERE started_ms >= 1778371200000 AND started_ms < 1779667200000 GROUP BY ROLLUP (website_id)),
live AS (SELECT website_id, count(DISTINCT visitor_hash) AS live_visitors FROM tracked_events
         WHERE epoch_ms(ts) > 1779624000000 - 300000 GROUP BY ROLLUP (website_id)),
sites_all AS (SELECT website_id, name, CAST(row_number() OVER (ORDER BY name, website_id) AS INTEGER) AS rank FROM sites
              UNION ALL
              SELECT NULL, 'All combined', 0 WHERE (SELECT count(*) FROM sites) > 1)
SELECT rank, coalesce(sa.website_id, 0) AS website_id, name, coalesce(pv.pageviews, 0) AS pageviews,
       coalesce(s.visitors, 0) AS visitors, coalesce(s.visits, 0) AS visits, coalesce(s.bounce_rate, 0) AS bounce_rate,
       coalesce(s.avg_duration_s, 0) AS avg_duration_s, coalesce(rev.revenue, 0) AS revenue,
       coalesce(live.live_visitors, 0) AS live_visitors
FROM sites_all sa
LEFT JOIN pv ON pv.website_id IS NOT DISTINCT FROM sa.website_id
LEFT JOIN rev ON rev.website_id IS NOT DISTINCT FROM sa.website_id
LEFT JOIN s ON s.website_id IS NOT DISTINCT FROM sa.website_id
LEFT JOIN live ON live.website_id IS NOT DISTINCT FROM sa.website_id
"""

FUNNEL_SQL = """
WITH ev AS (SELECT session_id, epoch_ms(ts) AS t, event_id, type, coalesce(url_path, '') AS url_path,
                   coalesce(name, '') AS name
            FROM tracked_events WHERE epoch_ms(ts) >= 1778371200000 AND epoch_ms(ts) < 1779667200000),
s1 AS (SELECT session_id, min((t, event_id)) AS o FROM ev WHERE type = 0 AND url_path = '/' GROUP BY 1),
s2 AS (SELECT ev.session_id, min((t, event_id)) AS o FROM ev JOIN s1 USING (session_id)
       WHERE type = 0 AND url_path = '/pricing' AND (t, event_id) > s1.o GROUP BY 1),
s3 AS (SELECT ev.session_id, min((t, event_id)) AS o FROM ev JOIN s2 USING (session_id)
       WHERE type = 1 AND name = 'signup' AND (t, event_id) > s2.o GROUP BY 1),
c AS (SELECT 1 AS step_no, '/' AS step, (SELECT count(*) FROM s1) AS count
      UNION ALL SELECT 2, '/pricing', (SELECT count(*) FROM s2)
      UNION ALL SELECT 3, 'signup', (SELECT count(*) FROM s3))
SELECT CAST(step_no AS INTEGER) AS step_no, step, count,
       CASE WHEN first_value(count) OVER (ORDER BY step_no) > 0
            THEN count * 100.0 / first_value(count) OVER (ORDER BY step_no) ELSE 0 END AS percentage,
       CASE WHEN coalesce(lag(count) OVER (ORDER BY step_no), 0) = 0 THEN 0
            ELSE (lag(count) OVER (ORDER BY step_no) - count) * 100.0 / lag(count) OVER (ORDER BY step_no) END AS dropoff
FROM c
"""
