import datetime

import pytest

from ridgeline.plans.gaps import FILL_TMAX_GAPS_SQL, fill_tmax_gaps, run_fill_tmax_gaps
from tests.oracle import assert_same_rows

READINGS = "station string, date date, latitude double, longitude double, elevation double, tmax double"


def _day(n):
    return datetime.date(2024, 2, 27) + datetime.timedelta(days=n)


def test_gaps_hand_worked(spark):
    # Stations on the equator, made up for the test; the first has gaps on days 1, 2 and 3.
    rows = [("a", _day(0), 0.0, 0.0, 0.0, 1.0), ("a", _day(4), 0.0, 9.0, 0.0, 1.0)]
    rows += [("b", _day(1), 0.0, 1.0, 0.0, 10.0), ("c", _day(1), 0.0, -2.0, 0.0, 20.0), ("d", _day(1), 0.0, 3.0, 0.0, 99.0)]
    # Two stations at the very place, and one beside it.
    rows += [("e", _day(2), 0.0, 0.0, 0.0, 4.0), ("f", _day(2), 0.0, 0.0, 0.0, 6.0), ("g", _day(2), 0.0, 1.0, 0.0, 50.0)]
    filled = fill_tmax_gaps(spark.createDataFrame(rows, READINGS), k=2)
    assert filled.count() == 3
    found = filled.orderBy("date").collect()
    assert [(r["station"], r["date"], r["neighbours"]) for r in found] == [("a", _day(1), 2), ("a", _day(2), 2), ("a", _day(3), 0)]
    assert [r["tmax"] for r in found[:2]] == pytest.approx([12.0, 5.0]) and found[2]["tmax"] is None


def test_equally_near_stations_go_by_name(spark):
    rows = [("m", _day(0), 0.0, 0.0, 0.0, 1.0), ("m", _day(2), 0.0, 0.0, 0.0, 1.0)]
    rows += [("z", _day(1), 5.0, 0.0, 0.0, 7.0), ("b", _day(1), 5.0, 0.0, 0.0, 3.0)]
    assert fill_tmax_gaps(spark.createDataFrame(rows, READINGS), k=1).first()["tmax"] == 3.0
    assert fill_tmax_gaps(spark.createDataFrame([], READINGS)).count() == 0


def test_a_station_alone_has_no_neighbours(spark):
    rows = [("m", _day(n), 0.0, 0.0, 0.0, 1.0) for n in (0, 40)]
    found = fill_tmax_gaps(spark.createDataFrame(rows, READINGS)).collect()
    assert len(found) == 39 and {(r["neighbours"], r["tmax"]) for r in found} == {(0, None)}


def test_gaps_match_sql(spark, sf0001):
    assert_same_rows(run_fill_tmax_gaps(spark, sf0001), sf0001, FILL_TMAX_GAPS_SQL)
