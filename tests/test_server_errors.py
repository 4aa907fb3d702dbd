import datetime

import pytest

from ridgeline.streaming import server_errors as se
from ridgeline.streaming.regression import run_bounded
from tests.oracle import assert_same_rows


def _line(host, at, status, zone="+0000"):
    # An access-log line made up for the test.
    return f'{host} - - [01/Jul/2024:{at} {zone}] "GET / HTTP/1.0" {status} 10'


BATCHES = [
    [("web1/a.log", _line("h1", "10:00:00", 200)), ("web1/a.log", _line("h2", "10:04:59", 404)), ("b.log", "not a log line")],
    [("web1/b.log", _line("h1", "10:05:00", "0503")), ("solo.log", _line("h1", "09:00:00", 600, "-0100"))],
    # Late lines of the first window, one of them a repeat.
    [("web1/a.log", _line("h1", "10:00:00", 200)), ("web1/z.log", _line("h3", "10:01:00", 599)),
     ("web1/z.log", _line("h3", "10:01:00", 200).replace("01/Jul", "31/Jun"))],
]
FINAL = {("web1", 10, 0): (4, 2, 3), ("web1", 10, 5): (1, 1, 1), ("solo.log", 10, 0): (1, 0, 1)}


def _found(rows):
    utc = [(r, r["window_start"].astimezone(datetime.timezone.utc)) for r in rows]
    return {(r["server"], at.hour, at.minute): (r["requests"], r["errors"], r["hosts"]) for r, at in utc}


@pytest.mark.parametrize("restart", [True, False])
def test_late_lines_and_restarts(spark, tmp_path, restart):
    folder, out = tmp_path / "logs", str(tmp_path / "out")
    folder.mkdir()
    assert se.server_windows(spark, out).count() == 0
    for number, batch in enumerate(BATCHES):
        rows = [(name, line_no, line) for line_no, (name, line) in enumerate(batch)]
        frame = spark.createDataFrame(rows, "file_name string, line_no long, line string")
        frame.coalesce(1).write.parquet(str(folder / f"b{number}"))
        if restart or number == len(BATCHES) - 1:
            stream = se.read_log_files(spark, str(folder / "*"), files_per_batch=1)
            run_bounded(se.start_server_errors(stream, out, str(tmp_path / "checkpoint")), 120)
    assert _found(se.server_windows(spark, out).collect()) == FINAL
    # The second micro-batch leaves the first window alone.
    if restart:
        second = spark.read.parquet(f"{out}/windows").where("batch_id = 1")
        assert sorted(r["server"] for r in second.collect()) == ["solo.log", "web1"]


def test_windows_count_from_the_full_hour(spark):
    lines = spark.createDataFrame([("w/a", _line("h", "10:59:59", 200)), ("w/a", _line("h", "11:06:59", 200))], "file_name string, line string")
    starts = [r["window_start"].astimezone(datetime.timezone.utc) for r in se.served_requests(lines, seconds=420).collect()]
    assert sorted((at.hour, at.minute) for at in starts) == [(10, 56), (11, 0)]


def test_windows_match_sql(spark, sf001):
    assert_same_rows(se.run_live_server_errors(spark, sf001), sf001, se.SERVER_ERRORS_SQL)
