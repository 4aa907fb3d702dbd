import datetime

import pytest
from pyspark.sql import Row

from ridgeline.plans import logs as g
from tests.oracle import assert_same_rows

VALID = 'h - - [01/Jan/2024:00:00:01 -0400] "GET /a HTTP/1.0" 200 10'


def _lines(spark, lines):
    return spark.createDataFrame([Row(file_name="f", line_no=i + 1, line=l) for i, l in enumerate(lines)])


def test_parse_hand_worked(spark):
    lines = [VALID, VALID[:-2] + "-", "junk", VALID.replace("GET", "get"), VALID.replace("/a", "/a b"),
             VALID.replace("- -", "- frank"), VALID + "\n", VALID.replace("-0400", "+0530"), ""]
    parsed, rejects = g.parse_access_log(_lines(spark, lines))
    rows = parsed.collect()
    assert [r["line_no"] for r in rows] == [1, 8]
    assert rows[0]["ts"] == datetime.datetime(2024, 1, 1, 4, 0, 1)
    assert rows[1]["ts"] == datetime.datetime(2023, 12, 31, 18, 30, 1)
    assert (rows[0]["host"], rows[0]["path"], rows[0]["bytes"]) == ("h", "/a", 10)
    assert parsed.count() + rejects.count() == len(lines)


def test_correlation_hand_worked(spark):
    per_request = [("a", 10), ("b", 10), ("b", 20), ("c", 5), ("c", 5), ("c", 10)]
    parsed = spark.createDataFrame(per_request, "host string, bytes long")
    row = g.host_traffic_correlation(parsed).collect()[0]
    assert row["n"] == 3 and row["r"] == pytest.approx(0.5) and row["r2"] == pytest.approx(0.25)
    two = spark.createDataFrame([("a", 1), ("b", 2)], "host string, bytes long")
    assert tuple(g.host_traffic_correlation(two).collect()[0]) == (2, None, None)
    empty = spark.createDataFrame([], "host string, bytes long")
    assert tuple(g.host_traffic_correlation(empty).collect()[0]) == (0, None, None)


def test_load_twice_gives_the_same_table(spark, tmp_path):
    parsed, _ = g.parse_access_log(_lines(spark, [VALID, VALID, VALID.replace("h ", "k ")]))
    location = str(tmp_path / "store")
    name = g.load_log_table(parsed, "logs_test", location)
    first = sorted(tuple(r) for r in spark.table(name).collect())
    g.load_log_table(parsed, "logs_test", location)
    second = sorted(tuple(r) for r in spark.table(name).collect())
    assert first == second and len({r[1] for r in first}) == 3
    # without line numbers, equal lines still get distinct, repeatable ids
    no_numbers = parsed.drop("line_no")
    ids = sorted(r["id"] for r in g.with_row_ids(no_numbers).collect())
    assert len(set(ids)) == 3 and ids == sorted(r["id"] for r in g.with_row_ids(no_numbers).collect())


@pytest.mark.parametrize(
    "runner, sql",
    [
        (g.run_parse_access_log, g.PARSE_ACCESS_LOG_SQL),
        (g.run_access_log_rejects, g.ACCESS_LOG_REJECTS_SQL),
        (g.run_host_traffic, g.HOST_TRAFFIC_SQL),
        (g.run_host_traffic_correlation, g.HOST_TRAFFIC_CORRELATION_SQL),
        (g.run_stored_log_correlation, g.HOST_TRAFFIC_CORRELATION_SQL),
        (g.run_total_bytes, g.TOTAL_BYTES_SQL),
        (g.run_host_log_lookup, g.HOST_LOG_LOOKUP_SQL),
    ],
)
def test_runners_match_sql(spark, sf001, runner, sql):
    assert_same_rows(runner(spark, sf001), sf001, sql)


def test_load_log_table_rows(spark, sf001):
    stored = g.run_load_log_table(spark, sf001)
    assert stored.columns == ["host", "id", "bytes", "ts", "path"]
    parsed = g.run_parse_access_log(spark, sf001)
    assert stored.count() == parsed.count() == stored.select("id").distinct().count()
