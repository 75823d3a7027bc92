"""Each report job equals its reference SQL on the bundled tables."""

import pytest

from pathlytics.plans import report_jobs as R
from pathlytics.plans import report_sql as S
from pathlytics.plans import visit_sql as V
from tests.helpers import assert_same_rows, duck, rows_of_spark, rows_of_sql

CASES = [
    (R.build_sessions_job, S.BUILD_SESSIONS_SQL),
    (R.summary_job, S.SUMMARY_SQL),
    (R.web_vitals_job, S.WEB_VITALS_SQL),
    (R.site_vitals_job, S.SITE_VITALS_SQL),
    (R.timeseries_hourly_job, S.TIMESERIES_HOURLY_SQL),
    (R.timeseries_daily_job, S.TIMESERIES_DAILY_SQL),
    (R.event_timeseries_job, S.EVENT_TIMESERIES_SQL),
    (R.realtime_visitors_job, S.REALTIME_VISITORS_SQL),
    (R.daily_site_kpis_job, S.DAILY_SITE_KPIS_SQL),
    (R.rollup_hourly_job, S.ROLLUP_HOURLY_SQL),
    (R.rollup_dimensions_job, S.ROLLUP_DIMENSIONS_SQL),
    (R.rollup_entry_exit_job, S.ROLLUP_ENTRY_EXIT_SQL),
    (R.top_values_job, S.TOP_VALUES_SQL),
    (R.event_top_values_job, S.EVENT_TOP_VALUES_SQL),
    (R.filter_scope_job, S.FILTER_SCOPE_SQL),
    (R.export_events_job, S.EXPORT_EVENTS_SQL),
    (R.site_overview_job, S.SITE_OVERVIEW_SQL),
    (R.funnel_job, S.FUNNEL_SQL),
    (R.page_flow_job, V.PAGE_FLOW_SQL),
    (R.page_report_job, V.PAGE_REPORT_SQL),
    (R.page_revenue_job, V.PAGE_REVENUE_SQL),
    (R.page_speed_job, V.PAGE_SPEED_SQL),
    (R.campaign_report_job, V.CAMPAIGN_REPORT_SQL),
    (R.session_length_histogram_job, V.SESSION_LENGTH_HISTOGRAM_SQL),
    (R.prop_breakdown_job, V.PROP_BREAKDOWN_SQL),
    (R.traffic_alerts_job, V.TRAFFIC_ALERTS_SQL),
    (R.suggest_funnels_job, V.SUGGEST_FUNNELS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, mid_root, job, sql):
    df = job(spark, mid_root)
    con = duck(mid_root)
    assert_same_rows(rows_of_spark(df), rows_of_sql(con, sql, df.columns))
