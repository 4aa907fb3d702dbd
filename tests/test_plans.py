"""The physical plans the jobs are written to produce."""

import contextlib
import io
import re

import pytest

from ridgeline.plans import comments, logs, pageviews, purchases, text, weather
from ridgeline.sources.tables import read_table


def plan(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


@pytest.fixture(scope="module")
def jobs(spark, sf001):
    def t(name):
        return read_table(spark, sf001, name)

    parsed_pages = pageviews.parse_pagecounts(t("pagecount_lines"))[0]
    parsed_logs = logs.parse_access_log(t("log_lines"))[0]
    return {
        "word_count": text.word_count(t("comments")),
        "relative_score": comments.relative_score(t("comments")),
        "relative_score_broadcast": comments.relative_score_broadcast(t("comments")),
        "hourly_top_pages": pageviews.hourly_top_pages(parsed_pages),
        "hourly_top_page": pageviews.hourly_top_page(parsed_pages),
        "weather_etl": weather.weather_etl(t("weather_obs")),
        "daily_max_range": weather.daily_max_range(t("weather_obs")),
        "host_traffic_correlation": logs.host_traffic_correlation(parsed_logs),
        "avg_by_payment_type": purchases.avg_by_payment_type(t("purchases"), t("shoppers"), t("payment_methods")),
    }


def test_no_python_evaluation(jobs):
    for name, df in jobs.items():
        text_plan = plan(df)
        assert "EvalPython" not in text_plan and "PythonUDF" not in text_plan, name


def test_broadcast_of_the_checked_means(jobs):
    assert "BroadcastHashJoin" in plan(jobs["relative_score_broadcast"])
    assert "SortMergeJoin" not in plan(jobs["avg_by_payment_type"])


def test_filters_and_columns_reach_the_scan(jobs):
    etl = plan(jobs["weather_etl"])
    pushed = re.search(r"PushedFilters: \[(.*)\]", etl).group(1)
    assert "IsNull(qflag)" in pushed and "StringStartsWith(station,CA)" in pushed and "EqualTo(observation,TMAX)" in pushed
    assert "ReadSchema: struct<body:string>" in plan(jobs["word_count"])


def test_top_page_is_among_top_pages(jobs):
    single = jobs["hourly_top_page"]
    assert single.exceptAll(jobs["hourly_top_pages"]).count() == 0
