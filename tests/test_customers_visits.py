import datetime

import pytest

from ridgeline.plans import customers, discussions, pageviews, visits
from tests.oracle import assert_same_rows


@pytest.mark.parametrize(
    "runner, sql",
    [
        (customers.run_customer_retention, customers.CUSTOMER_RETENTION_SQL),
        (visits.run_host_visits, visits.HOST_VISITS_SQL),
        (pageviews.run_daily_page_views, pageviews.DAILY_PAGE_VIEWS_SQL),
        (pageviews.run_trending_pages, pageviews.TRENDING_PAGES_SQL),
        (customers.run_spend_report, customers.SPEND_REPORT_SQL),
        (visits.run_page_transitions, visits.PAGE_TRANSITIONS_SQL),
        (discussions.run_related_communities, discussions.RELATED_COMMUNITIES_SQL),
    ],
)
def test_runners_match_sql(spark, sf001, runner, sql):
    assert_same_rows(runner(spark, sf001), sf001, sql)


def test_retention_counts_each_customer_once_a_month(spark):
    day = datetime.date
    rows = [(1, day(2021, 11, 30)), (1, day(2021, 11, 1)), (1, day(2022, 1, 31)), (2, day(2021, 11, 2)), (3, day(2022, 1, 1)),
            (None, day(2022, 1, 1)), (4, None)]
    got = customers.customer_retention(spark.createDataFrame(rows, "custid long, pdate date"))
    assert sorted(tuple(r) for r in got.collect()) == [
        (day(2021, 11, 1), 0, 2, 1.0), (day(2021, 11, 1), 2, 1, 0.5), (day(2022, 1, 1), 0, 1, 1.0)
    ]


def test_a_visit_runs_over_midnight_and_ends_after_the_gap(spark):
    times = ["2024-07-01 23:45:00", "2024-07-02 00:15:00", "2024-07-02 00:15:00", "2024-07-02 00:45:01", None]
    parsed = spark.createDataFrame([("h", t, 10) for t in times], "host string, ts string, bytes long")
    got = visits.host_visits(parsed.selectExpr("host", "CAST(ts AS timestamp) AS ts", "bytes"))
    assert sorted((str(r.first_ts)[11:], str(r.last_ts)[11:], r.requests, r.bytes) for r in got.collect()) == [
        ("00:45:01", "00:45:01", 1, 10), ("23:45:00", "00:15:00", 3, 30)
    ]
