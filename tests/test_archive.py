import pytest

from ridgeline.sources.schemas import STREAM_MESSAGES
from ridgeline.streaming import archive
from tests.oracle import assert_same_rows


def _messages(spark, offsets):
    # Messages made up for the test; every third value is malformed or empty.
    values = [b"1 2", b"\xff bad", b""]
    rows = [(topic, partition, n, None, values[n % 3]) for topic, partition, numbers in offsets for n in numbers]
    return spark.createDataFrame(rows, STREAM_MESSAGES)


def _keys(spark, path):
    return sorted((r["topic"], r["partition"], r["offset"]) for r in archive.read_archive(spark, path).collect())


@pytest.mark.parametrize("step", [3, None])
def test_a_restart_in_mid_partition_neither_loses_nor_repeats(spark, tmp_path, step):
    out, checkpoint = str(tmp_path / "archive"), str(tmp_path / "checkpoint")
    first = _messages(spark, [("a", 0, range(5, 12)), ("a", 1, [100, 100, 107])])  # a gap and a repeated delivery
    archive.archive_available(archive.start_archive(first, out, checkpoint, step=step))
    expected = [("a", 0, n) for n in range(5, 12)] + [("a", 1, 100), ("a", 1, 107)]
    assert _keys(spark, out) == expected
    files = spark.read.parquet(out).inputFiles()
    archive.archive_available(archive.start_archive(first, out, checkpoint, step=step))
    assert spark.read.parquet(out).inputFiles() == files
    # More messages, a new partition and a new topic.
    more = first.unionByName(_messages(spark, [("a", 0, range(12, 20)), ("a", 2, [0]), ("b", 0, [3, 4])]))
    archive.archive_available(archive.start_archive(more, out, checkpoint, step=step))
    assert _keys(spark, out) == sorted(expected + [("a", 0, n) for n in range(12, 20)] + [("a", 2, 0), ("b", 0, 3), ("b", 0, 4)])


def test_a_failed_batch_is_repeated_whole(spark, tmp_path):
    out, checkpoint = str(tmp_path / "archive"), str(tmp_path / "checkpoint")
    messages = _messages(spark, [("a", 0, range(9))])
    broken = messages.withColumn("value", messages.value.substr(1, 99)).selectExpr(
        "topic", "partition", "offset", "ts", "IF(offset = 7, CAST(raise_error('lost') AS binary), value) AS value"
    )
    with pytest.raises(Exception, match="lost"):
        archive.archive_available(archive.start_archive(broken, out, checkpoint, step=4))
    archive.archive_available(archive.start_archive(messages, out, checkpoint, step=4))
    assert _keys(spark, out) == [("a", 0, n) for n in range(9)]


def test_chosen_topics_only(spark, tmp_path):
    messages = _messages(spark, [("a", 0, [0]), ("b", 0, [0, 1])])
    archive.archive_available(archive.start_archive(messages, str(tmp_path / "out"), str(tmp_path / "ckpt"), topics=["b"]))
    assert _keys(spark, str(tmp_path / "out")) == [("b", 0, 0), ("b", 0, 1)]


def test_archive_matches_sql(spark, sf001):
    assert_same_rows(archive.run_topic_archive(spark, sf001), sf001, archive.TOPIC_ARCHIVE_SQL)
