"""Report jobs over a folder of tables: ``job(spark, root, **params) -> DataFrame``.

Each job reads the tables it needs from ``root`` (``<root>/<table>.parquet``)
and runs one report with the dashboard's parameters. Defaults describe the
stored period of the bundled tables: events kept from 2026-05-10 12:00, a
rollup history from 2026-04-26, and "now" at 2026-05-24 12:00 UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pathlytics.functions.timefn import to_ms
from pathlytics.operators import export as export_ops
from pathlytics.operators import funnels as funnel_ops
from pathlytics.operators import pages, reports, topn, visits
from pathlytics.operators.rollups import rollup_dimensions, rollup_entry_exit, rollup_hourly
from pathlytics.operators.scope import filter_scope, resolve_range
from pathlytics.operators.sessions import build_session_facts, build_sessions
from pathlytics.session import ensure_utc, scratch_path
from pathlytics.sources.tables import read_table

EVENT_RANGE = ("2026-05-10T00:00:00Z", "2026-05-25T00:00:00Z")
ROLLUP_RANGE = ("2026-04-26T00:00:00Z", "2026-05-10T12:00:00Z")
NOW = "2026-05-24T12:00:00Z"
DEFAULT_FUNNEL = [("/", True), ("/pricing", True), ("signup", False)]


def _events(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, root, "tracked_events")


def _sessions(events: DataFrame) -> DataFrame:
    return build_sessions(events)


def _session_facts(events: DataFrame) -> DataFrame:
    """Narrow sessions for reports that need no first-event attributes."""
    return build_session_facts(events)


def filter_scope_job(spark: SparkSession, root: str, site_id: int = 1, key: str = "custom",
                     from_date: str | None = "2026-05-20", to_date: str | None = "2026-05-21",
                     now: str = NOW) -> DataFrame:
    """Stored events of a site within a dashboard range (preset key or custom dates)."""
    r = resolve_range(key, now, from_date, to_date)
    return filter_scope(_events(spark, root), site_id, r.start_ms, r.end_ms)


def summary_job(spark: SparkSession, root: str, site_id: int = 0, start=EVENT_RANGE[0],
                end=EVENT_RANGE[1]) -> DataFrame:
    """Headline figures for a site and range."""
    ev = _events(spark, root)
    return reports.summary(ev, _session_facts(ev), site_id, to_ms(start), to_ms(end))


def web_vitals_job(spark: SparkSession, root: str, site_id: int = 0, start=EVENT_RANGE[0],
                   end=EVENT_RANGE[1]) -> DataFrame:
    """Mean Core Web Vitals for a site and range."""
    return reports.web_vitals(_events(spark, root), site_id, to_ms(start), to_ms(end))


def site_vitals_job(spark: SparkSession, root: str, start=EVENT_RANGE[0], end=EVENT_RANGE[1]) -> DataFrame:
    """Core Web Vitals for every site in one pass."""
    return reports.site_vitals(_events(spark, root), to_ms(start), to_ms(end))


def timeseries_hourly_job(spark: SparkSession, root: str, site_id: int = 0, start=ROLLUP_RANGE[0],
                          end=ROLLUP_RANGE[1]) -> DataFrame:
    """Zero-filled hourly series from the hourly rollup."""
    ensure_utc(spark)
    return reports.timeseries_hourly(read_table(spark, root, "hourly_stats"), site_id, to_ms(start), to_ms(end))


def timeseries_daily_job(spark: SparkSession, root: str, site_id: int = 0, start=ROLLUP_RANGE[0],
                         end=ROLLUP_RANGE[1]) -> DataFrame:
    """Zero-filled daily series from the hourly rollup."""
    ensure_utc(spark)
    return reports.timeseries_daily(read_table(spark, root, "hourly_stats"), site_id, to_ms(start), to_ms(end))


def event_timeseries_job(spark: SparkSession, root: str, site_id: int = 0, start=EVENT_RANGE[0],
                         end=EVENT_RANGE[1]) -> DataFrame:
    """Daily series computed straight from stored events."""
    return reports.event_timeseries(_events(spark, root), site_id, to_ms(start), to_ms(end))


def realtime_visitors_job(spark: SparkSession, root: str, now: str = NOW, site_id: int = 0) -> DataFrame:
    """Live visitors per site in the five minutes before now."""
    return reports.realtime_visitors(_events(spark, root), to_ms(now), site_id)


def site_overview_job(spark: SparkSession, root: str, start=EVENT_RANGE[0], end=EVENT_RANGE[1],
                      now: str = NOW) -> DataFrame:
    """Home page: figures and live visitors per registered site plus a combined row."""
    ev = _events(spark, root)
    return reports.site_overview(read_table(spark, root, "sites"), ev, _session_facts(ev), to_ms(start), to_ms(end),
                                 to_ms(now))


def daily_site_kpis_job(spark: SparkSession, root: str) -> DataFrame:
    """Per site and UTC day figures from stored events."""
    ev = _events(spark, root)
    return reports.daily_site_kpis(ev, _session_facts(ev))


def approx_site_visitors_job(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct visitors per site and day (HyperLogLog sketches)."""
    return reports.approx_site_visitors(_events(spark, root))


def build_sessions_job(spark: SparkSession, root: str) -> DataFrame:
    """One row per stored session."""
    return _sessions(_events(spark, root))


def rollup_hourly_job(spark: SparkSession, root: str) -> DataFrame:
    """Hourly rollup of all stored events."""
    ev = _events(spark, root)
    return rollup_hourly(ev, _session_facts(ev))


def rollup_dimensions_job(spark: SparkSession, root: str) -> DataFrame:
    """Daily dimension rollup of all stored events."""
    return rollup_dimensions(_events(spark, root))


def rollup_entry_exit_job(spark: SparkSession, root: str) -> DataFrame:
    """Daily entry and exit page rollup of all stored sessions."""
    return rollup_entry_exit(_sessions(_events(spark, root)))


def top_values_job(spark: SparkSession, root: str, site_id: int = 0, dimension: str = "path",
                   start=ROLLUP_RANGE[0], end=ROLLUP_RANGE[1], limit: int = 8) -> DataFrame:
    """Top values of one dimension from the daily rollup."""
    ensure_utc(spark)
    return topn.top_values(read_table(spark, root, "daily_dims"), dimension, site_id, to_ms(start), to_ms(end),
                           limit)


def top_panels_job(spark: SparkSession, root: str, site_id: int = 0, start=ROLLUP_RANGE[0],
                   end=ROLLUP_RANGE[1], geo_enabled: bool = True) -> DataFrame:
    """The dashboard's thirteen top-8 panels."""
    ensure_utc(spark)
    return topn.top_panels(read_table(spark, root, "daily_dims"), site_id, to_ms(start), to_ms(end), geo_enabled)


def event_top_values_job(spark: SparkSession, root: str, site_id: int = 0, dimension: str = "path",
                         start=EVENT_RANGE[0], end=EVENT_RANGE[1], limit: int = 8) -> DataFrame:
    """Top values of one dimension computed from stored events."""
    ev = _events(spark, root)
    return topn.event_top_values(ev, _sessions(ev), dimension, site_id, to_ms(start), to_ms(end), limit)


def export_events_job(spark: SparkSession, root: str, site_id: int = 0, start=EVENT_RANGE[0],
                      end=EVENT_RANGE[1], limit: int = export_ops.EXPORT_LIMIT) -> DataFrame:
    """The newest events of a site and range, without identifiers."""
    return export_ops.export_events(_events(spark, root), site_id, to_ms(start), to_ms(end), limit)


def export_csv_job(spark: SparkSession, root: str, out_path: str | None = None, **params) -> DataFrame:
    """Write the event export as a CSV file and read its lines back."""
    path = out_path or scratch_path(spark, "export-csv")
    export_ops.export_csv(export_events_job(spark, root, **params), path)
    return export_ops.read_lines(spark, path, "line")


def export_json_job(spark: SparkSession, root: str, out_path: str | None = None, **params) -> DataFrame:
    """Write the event export as JSON Lines and read its lines back."""
    path = out_path or scratch_path(spark, "export-json")
    export_ops.export_json(export_events_job(spark, root, **params), path)
    return export_ops.read_lines(spark, path, "json")


def funnel_job(spark: SparkSession, root: str, steps=None, site_id: int = 0, start=EVENT_RANGE[0],
               end=EVENT_RANGE[1]) -> DataFrame:
    """Sessions reaching each step of a funnel (default: /, /pricing, event signup)."""
    return funnel_ops.funnel(_events(spark, root), DEFAULT_FUNNEL if steps is None else steps, site_id,
                             to_ms(start), to_ms(end))


def parse_funnel_steps_job(spark: SparkSession, root: str) -> DataFrame:
    """Stored funnel step lists as one row per step."""
    return funnel_ops.parse_funnel_steps(read_table(spark, root, "funnels"))


def saved_funnels_job(spark: SparkSession, root: str, latest_only: bool = True, start=EVENT_RANGE[0],
                      end=EVENT_RANGE[1]) -> DataFrame:
    """Stored funnels (each site's newest by default) evaluated in one job."""
    return funnel_ops.saved_funnels(read_table(spark, root, "funnels"), _events(spark, root), to_ms(start),
                                    to_ms(end), latest_only)


def page_flow_job(spark: SparkSession, root: str) -> DataFrame:
    """Moves from page to page within visits."""
    return pages.page_flow(_events(spark, root))


def page_report_job(spark: SparkSession, root: str, start=EVENT_RANGE[0], end=EVENT_RANGE[1]) -> DataFrame:
    """Traffic, entries, exits, bounces and reading time of every page."""
    return pages.page_report(_events(spark, root), to_ms(start), to_ms(end))


def page_revenue_job(spark: SparkSession, root: str, start=EVENT_RANGE[0], end=EVENT_RANGE[1]) -> DataFrame:
    """Sales shared among the pages that their visits had seen."""
    return pages.page_revenue(_events(spark, root), to_ms(start), to_ms(end))


def page_speed_job(spark: SparkSession, root: str, start=EVENT_RANGE[0], end=EVENT_RANGE[1]) -> DataFrame:
    """Core Web Vitals of every page at the 75th percentile of its loads."""
    return pages.page_speed(_events(spark, root), to_ms(start), to_ms(end))


def campaign_report_job(spark: SparkSession, root: str, site_id: int = 0, start=EVENT_RANGE[0], end=EVENT_RANGE[1]) -> DataFrame:
    """Visits, pageviews and revenue by the campaign that brought the visit."""
    return visits.campaign_report(_events(spark, root), site_id, to_ms(start), to_ms(end))


def session_length_histogram_job(spark: SparkSession, root: str) -> DataFrame:
    """Every site's visits by duration and by number of pageviews."""
    return visits.session_length_histogram(_events(spark, root))


def prop_breakdown_job(spark: SparkSession, root: str, site_id: int = 0, start=EVENT_RANGE[0], end=EVENT_RANGE[1]) -> DataFrame:
    """Custom events and their visitors by property value."""
    return visits.prop_breakdown(_events(spark, root), read_table(spark, root, "event_props"), site_id, to_ms(start), to_ms(end))


def traffic_alerts_job(spark: SparkSession, root: str, now: str = NOW) -> DataFrame:
    """Hours of the last week with unusually many or few visits."""
    return visits.traffic_alerts(read_table(spark, root, "sites"), _events(spark, root), to_ms(now))


def suggest_funnels_job(spark: SparkSession, root: str) -> DataFrame:
    """Funnels worth saving: the paths that most visits take before each custom event."""
    return visits.suggest_funnels(_events(spark, root))
