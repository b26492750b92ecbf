"""Report, retention and counter jobs against their reference SQL (DuckDB)
on the whole small tables, including the odd copy."""

import pytest

from tests.helpers import bag, duck
from traffic_analytics.plans import reports, responses, retention

CASES = [
    (reports.page_stats, reports.PAGE_STATS_SQL),
    (reports.site_stats, reports.SITE_STATS_SQL),
    (reports.page_site_stats, reports.PAGE_SITE_STATS_SQL),
    (reports.scope_filter, reports.SCOPE_FILTER_SQL),
    (reports.lookback_visits, reports.LOOKBACK_VISITS_SQL),
    (reports.path_breakdown, reports.PATH_BREAKDOWN_SQL),
    (reports.daily_series, reports.DAILY_SERIES_SQL),
    (reports.daily_series_all_time, reports.DAILY_SERIES_ALL_TIME_SQL),
    (reports.dashboard_summary, reports.DASHBOARD_SUMMARY_SQL),
    (reports.site_stats_lookback, reports.SITE_STATS_LOOKBACK_SQL),
    (reports.dashboard_summary_windows, reports.DASHBOARD_SUMMARY_WINDOWS_SQL),
    (reports.host_list, reports.HOST_LIST_SQL),
    (reports.default_hostname, reports.DEFAULT_HOSTNAME_SQL),
    (reports.top_pages, reports.TOP_PAGES_SQL),
    (reports.top_pages_limit, reports.TOP_PAGES_LIMIT_SQL),
    (reports.ordered_series, reports.ORDERED_SERIES_SQL),
    (retention.low_visit_pages, retention.LOW_VISIT_PAGES_SQL),
    (retention.cleanup_count, retention.CLEANUP_COUNT_SQL),
    (retention.cleanup_preview_by_host, retention.CLEANUP_PREVIEW_BY_HOST_SQL),
    (retention.site_stats_after_cleanup, retention.SITE_STATS_AFTER_CLEANUP_SQL),
    (responses.running_page_counters, responses.RUNNING_PAGE_COUNTERS_SQL),
    (responses.running_site_counters, responses.RUNNING_SITE_COUNTERS_SQL),
    (responses.repo_views, responses.REPO_VIEWS_SQL),
    (responses.badge_table, responses.BADGE_TABLE_SQL),
    (responses.dashboard_request_answers, responses.DASHBOARD_REQUEST_ANSWERS_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, tables, job, sql):
    d = f"{data_root}/{tables}"
    df = job(spark, d)
    rel = duck(d).sql(sql)
    assert df.columns == rel.columns
    assert bag(df.collect()) == bag(rel.fetchall())
