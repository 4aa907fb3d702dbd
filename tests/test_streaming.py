import pytest

from ridgeline.sources.schemas import STREAM_MESSAGES
from ridgeline.streaming import regression as rg
from tests.oracle import assert_same_rows


def _messages(spark, texts, topic="xy-1", start=0):
    rows = [(topic, 0, start + i, None, t.encode("ascii")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, STREAM_MESSAGES)


def test_decode_rejects_malformed(spark):
    texts = ["1 3", "-2.5 1e3", "bad", "", "7", "nan 1", "1 inf", "1,2", "1  2", " 1 2", "1 2 ", "1e999 1", "+3 -4.25"]
    got = [(r["x"], r["y"]) for r in rg.decode_points(_messages(spark, texts)).orderBy("offset").collect()]
    assert got == [(1.0, 3.0), (-2.5, 1000.0), (3.0, -4.25)]


def test_batches_and_restart_give_the_batch_answer(spark, tmp_path):
    folder = tmp_path / "topic"
    folder.mkdir()
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "ckpt")
    _messages(spark, ["1 3", "2 5", "bad"]).coalesce(1).write.parquet(str(folder / "b1"))
    query = rg.start_regression(rg.read_message_files(spark, str(folder / "*")), out, checkpoint)
    rg.run_bounded(query, 120)
    first = [tuple(r) for r in rg.latest_rows(spark, out).collect()]
    assert first == [("xy-1", 2, pytest.approx(2.0), pytest.approx(1.0))]
    # a restart on the same checkpoint consumes only the new file
    _messages(spark, ["3 7", "4 9.5"], start=3).coalesce(1).write.parquet(str(folder / "b2"))
    query = rg.start_regression(rg.read_message_files(spark, str(folder / "*")), out, checkpoint)
    rg.run_bounded(query, 120)
    second = [tuple(r) for r in rg.latest_rows(spark, out).collect()]
    assert second == [("xy-1", 4, pytest.approx(2.15), pytest.approx(0.75))]
    history = spark.read.parquet(out).select("batch_id").distinct().count()
    assert history == 2


@pytest.mark.parametrize(
    "runner, sql",
    [(rg.run_stream_points, rg.STREAM_POINTS_SQL), (rg.run_stream_regression, rg.STREAM_REGRESSION_SQL)],
)
def test_runners_match_sql(spark, sf001, runner, sql):
    assert_same_rows(runner(spark, sf001), sf001, sql)


def test_update_mode_to_a_memory_sink(spark, tmp_path):
    folder = tmp_path / "topic"
    folder.mkdir()
    _messages(spark, ["1 3", "2 5", "3 7"]).coalesce(1).write.parquet(str(folder / "b1"))
    stream = rg.read_message_files(spark, str(folder / "*"))
    query = rg.start_regression_to_sink(stream, str(tmp_path / "ckpt"), sink="memory", query_name="lines_test")
    query.processAllAvailable()
    query.stop()
    rows = [tuple(r) for r in spark.table("lines_test").collect()]
    assert rows == [("xy-1", 3, pytest.approx(2.0), pytest.approx(1.0))]


def test_stream_reads_a_table_folder(spark, sf0001, tmp_path):
    # A table stored as a folder of part files, as large tables are.
    from ridgeline.sources.tables import read_table

    folder = tmp_path / "tables"
    read_table(spark, sf0001, "stream_messages").repartition(3).write.parquet(str(folder / "stream_messages.parquet"))
    from_folder = {tuple(r) for r in rg.run_stream_regression(spark, str(folder)).collect()}
    from_file = {tuple(r) for r in rg.run_stream_regression(spark, sf0001).collect()}
    assert len(from_folder) == len(from_file)
    for a, b in zip(sorted(from_folder), sorted(from_file)):
        assert a[:2] == b[:2] and a[2] == pytest.approx(b[2]) and a[3] == pytest.approx(b[3])


def test_lines_are_null_without_spread_in_x(spark):
    one = _messages(spark, ["1 3", "bad"], topic="one")
    flat = _messages(spark, ["2 3", "2 5", "2 9"], topic="flat")
    rows = {r["topic"]: tuple(r)[1:] for r in rg.regression_by_topic(rg.decode_points(one.unionByName(flat))).collect()}
    assert rows == {"one": (1, None, None), "flat": (3, None, None)}


def test_history_of_two_slices(spark, sf001):
    # x y points made up for the test: y = 2x, then one point off that line.
    points = [("12:01", "1 2"), ("12:09", "2 4"), ("12:10", "3 9"), ("12:05", "bad"), ("12:25", "nan 1")]
    rows = [("t", 0, i, f"2024-05-02 {at}:00", value) for i, (at, value) in enumerate(points)]
    messages = spark.createDataFrame(rows, "topic string, partition int, offset long, ts string, value string").selectExpr(
        "topic", "partition", "offset", "CAST(ts AS timestamp) AS ts", "CAST(value AS binary) AS value"
    )
    got = rg.lines_after_slices(rg.slice_summaries(messages)).orderBy("slice_start").collect()
    assert [(r["slice_start"].minute, r["n"]) for r in got] == [(0, 2), (10, 3)]
    assert [r["slope"] for r in got] == pytest.approx([2, 3.5])
    assert [r["intercept"] for r in got] == pytest.approx([0, -2])
    assert_same_rows(rg.run_stream_regression_history(spark, sf001), sf001, rg.STREAM_REGRESSION_HISTORY_SQL)


def test_a_time_limit_stops_a_query_that_can_go_on(spark, tmp_path):
    folder, out, checkpoint = tmp_path / "topics", str(tmp_path / "out"), str(tmp_path / "checkpoint")
    folder.mkdir()
    _messages(spark, ["1 2", "2 4"]).coalesce(1).write.parquet(str(folder / "first"))
    source = str(folder / "*")
    query = rg.start_regression(
        rg.read_message_files(spark, source), out, checkpoint, available_now=False, processing_time="1 second"
    )
    rg.run_bounded(query, 10)
    assert not query.isActive
    # Wherever the limit fell, the next run goes on from there and counts each message once.
    _messages(spark, ["3 6"], start=2).coalesce(1).write.parquet(str(folder / "second"))
    rg.run_bounded(rg.start_regression(rg.read_message_files(spark, source), out, checkpoint), 120)
    [line] = rg.latest_rows(spark, out).collect()
    assert (line["n"], line["slope"]) == (3, pytest.approx(2))


def test_a_micro_batch_writes_only_what_it_changed(spark, tmp_path):
    folder, out = tmp_path / "topics", str(tmp_path / "out")
    folder.mkdir()
    for number, topics in enumerate([["a", "b", "c"], ["b"], ["b"]]):
        rows = [_messages(spark, [f"{number} {i}"], topic=t, start=number) for i, t in enumerate(topics)]
        for part in rows[1:]:
            rows[0] = rows[0].unionByName(part)
        rows[0].coalesce(1).write.parquet(str(folder / f"b{number}"))
        query = rg.start_regression(rg.read_message_files(spark, str(folder / "*")), out, str(tmp_path / "ckpt"))
        rg.run_bounded(query, 120)
    written = {row.batch_id: row["count"] for row in spark.read.parquet(out).groupBy("batch_id").count().collect()}
    assert sorted(written.values()) == [1, 1, 3]
    assert {row.topic: row.n for row in rg.latest_rows(spark, out).collect()} == {"a": 1, "b": 3, "c": 1}
