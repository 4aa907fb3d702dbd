import pytest
from pyspark.sql import Row

from ridgeline.plans import pageviews as p
from ridgeline.plans import weather as w
from ridgeline.sources.schemas import WEATHER_OBS
from tests.oracle import assert_same_rows


def test_pagecount_tie_rules(spark):
    name = "pagecounts-20240305-080000.gz"
    lines = ["en A 10 1", "en B 10 1", "en C 9 1", "en Main_Page 99 1", "en Special:X 99 1", "de D 99 1",
             "EN E 99 1", "en  F 5 1", "en G x 1", "en H 1", "", "en b 10 1 extra", "en main_page 3 4"]
    df = spark.createDataFrame([Row(file_name=name, line=l) for l in lines])
    parsed, rejects = p.parse_pagecounts(df)
    assert parsed.count() + rejects.count() == len(lines)
    assert rejects.count() == 5
    assert [tuple(r) for r in p.hourly_max_views(parsed).collect()] == [("20240305-08", 10)]
    assert [tuple(r) for r in p.hourly_top_page(parsed).collect()] == [("20240305-08", "B", 10)]
    tops = sorted(tuple(r) for r in p.hourly_top_pages(parsed).collect())
    assert tops == [("20240305-08", "A", 10), ("20240305-08", "B", 10)]


def test_weather_hand_worked(spark):
    rows = [("CA1", "TMAX", 155, None), ("CA1", "TMAX", 155, None), ("CA1", "TMIN", 55, None),
            ("US1", "TMAX", 0, None), ("US1", "TMIN", -100, None),
            ("CA2", "TMAX", 900, "X"), ("CA2", "TMIN", 0, None), ("CA3", "TMAX", None, None)]
    df = spark.createDataFrame(
        [(s, "20230101", o, v, None, q, "C", "0700") for s, o, v, q in rows], WEATHER_OBS
    )
    assert sorted(tuple(r) for r in w.weather_etl(df).collect()) == [
        ("CA1", "20230101", 15.5), ("CA1", "20230101", 15.5), ("CA3", "20230101", None)]
    assert sorted(tuple(r) for r in w.daily_max_range(df).collect()) == [
        ("20230101", "CA1", 10.0), ("20230101", "US1", 10.0)]
    assert sorted(tuple(r) for r in w.daily_max_range_sql(df).collect()) == [
        ("20230101", "CA1", 10.0), ("20230101", "CA1", 10.0), ("20230101", "US1", 10.0)]


@pytest.mark.parametrize(
    "runner, sql",
    [
        (p.run_pagecount_parse, p.PAGECOUNTS_PARSED_SQL),
        (p.run_pagecount_rejects, p.PAGECOUNT_REJECTS_SQL),
        (p.run_hourly_max_views, p.HOURLY_MAX_VIEWS_SQL),
        (p.run_hourly_top_page, p.HOURLY_TOP_PAGE_SQL),
        (p.run_hourly_top_pages, p.HOURLY_TOP_PAGES_SQL),
        (w.run_weather_etl, w.WEATHER_ETL_SQL),
        (w.run_station_daily_range, w.STATION_DAILY_RANGE_SQL),
        (w.run_daily_max_range, w.DAILY_MAX_RANGE_SQL),
        (w.run_daily_max_range_sql, w.DAILY_MAX_RANGE_PAIRS_SQL),
    ],
)
def test_runners_match_sql(spark, sf001, runner, sql):
    assert_same_rows(runner(spark, sf001), sf001, sql)


def test_pair_version_has_the_same_distinct_rows(spark, sf001):
    from ridgeline.sources.tables import read_table

    obs = read_table(spark, sf001, "weather_obs")
    pairs = w.daily_max_range_sql(obs).distinct()
    single = w.daily_max_range(obs)
    assert pairs.exceptAll(single).count() == 0 and single.exceptAll(pairs).count() == 0
