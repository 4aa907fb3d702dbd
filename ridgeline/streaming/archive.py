"""Archiving message topics by offset, each message exactly once.

A broker drops messages after a while; the archive keeps them, so that a topic
can be replayed later. A small streaming source hands out ranges of offsets per
topic and partition, and every micro-batch reads the messages of its ranges with
an ordinary scan and writes them. Spark's checkpoint keeps the offsets reached,
so a restarted query goes on where the last one stopped, in the middle of a
partition too.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, SimpleDataSourceStreamReader
from pyspark.sql.streaming import StreamingQuery

from ridgeline.sources.tables import dataset_tag, read_table, table_path, table_version
from ridgeline.sources.workspace import is_folder, path_exists, work_path

MESSAGE_KEY = ["topic", "partition", "offset"]
ARCHIVED = "topic string, partition int, offset long, ts timestamp_ntz, value binary, batch_id long"


class _RangeReader(SimpleDataSourceStreamReader):
    """Its offset is the last message offset handed out, by topic and partition."""

    def __init__(self, extents: dict[str, dict[str, list[int]]], step: int | None):
        self.extents = extents
        self.step = step

    def initialOffset(self) -> dict:
        return {}

    def read(self, start: dict) -> tuple[Iterator[tuple], dict]:
        end = {topic: dict(reached) for topic, reached in start.items()}
        for topic, partitions in self.extents.items():
            for partition, (first, last) in partitions.items():
                reached = start.get(topic, {}).get(partition, first - 1)
                if reached < last:
                    end.setdefault(topic, {})[partition] = last if self.step is None else min(last, reached + self.step)
        return self.readBetweenOffsets(start, end), end

    def readBetweenOffsets(self, start: dict, end: dict) -> Iterator[tuple]:
        rows = []
        for topic, partitions in end.items():
            for partition, upto in partitions.items():
                after = start.get(topic, {}).get(partition)
                if after != upto:
                    rows.append((topic, int(partition), after, upto))
        return iter(rows)


class OffsetRanges(DataSource):
    """A stream of ``(topic, partition, after, upto)``: the messages to read next
    have offsets above ``after`` (null: from the first one) and up to ``upto``.

    Options: ``extents``, the first and last offset that each topic and partition
    has now, as JSON; ``step``, how far a micro-batch goes in a partition.
    """

    @classmethod
    def name(cls) -> str:
        return "offset_ranges"

    def schema(self) -> str:
        return "topic string, partition int, after long, upto long"

    def simpleStreamReader(self, schema) -> SimpleDataSourceStreamReader:
        step = self.options.get("step")
        return _RangeReader(json.loads(self.options["extents"]), int(step) if step else None)


def offset_ranges(messages: DataFrame, step: int | None = None) -> DataFrame:
    """The stream of :class:`OffsetRanges` over the messages there are now. Only
    one row per topic and partition comes to the driver."""
    extents: dict[str, dict[str, list[int]]] = {}
    for row in messages.groupBy("topic", "partition").agg(F.min("offset").alias("first"), F.max("offset").alias("last")).collect():
        extents.setdefault(row["topic"], {})[str(row["partition"])] = [row["first"], row["last"]]
    spark = messages.sparkSession
    spark.dataSource.register(OffsetRanges)
    stream = spark.readStream.format("offset_ranges").option("extents", json.dumps(extents))
    return (stream if step is None else stream.option("step", step)).load()


def start_archive(
    messages: DataFrame,
    archive_path: str,
    checkpoint_path: str,
    topics: Sequence[str] | None = None,
    step: int | None = None,
) -> StreamingQuery:
    """Start archiving ``messages(topic, partition, offset, ts, value)`` of
    ``topics`` (default: all) into ``archive_path``.

    A micro-batch goes ``step`` offsets further in every partition, by default to
    its end. A message that the broker delivers again has the same offset and so
    lies in the same micro-batch, where one of its copies is kept. A micro-batch
    repeated after a failure replaces what its first attempt wrote.
    """
    wanted = messages.select(*MESSAGE_KEY, F.col("ts").cast("timestamp_ntz").alias("ts"), "value")
    if topics is not None:
        wanted = wanted.where(F.col("topic").isin(*topics))

    def archive(ranges: DataFrame, batch_id: int) -> None:
        # The widest range prunes the scan; the join then takes each partition's own.
        low, high = ranges.agg(F.min(F.coalesce("after", F.lit(-1))), F.max("upto")).first()
        if high is None:
            return
        near = wanted.where(F.col("offset").between(low, high))
        inside = (F.col("after").isNull() | (near["offset"] > F.col("after"))) & (near["offset"] <= F.col("upto"))
        same = (near["topic"] == ranges["topic"]) & (near["partition"] == ranges["partition"])
        taken = near.join(F.broadcast(ranges), same & inside, "left_semi").dropDuplicates(MESSAGE_KEY)
        (
            taken.withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(archive_path)
        )

    ranges = offset_ranges(wanted, step)
    return ranges.writeStream.foreachBatch(archive).option("checkpointLocation", checkpoint_path).start()


def archive_available(query: StreamingQuery) -> None:
    """Wait until all messages there were at the start are archived, then stop the query."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def read_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    """The archived messages; none before the first one was archived."""
    if not path_exists(spark, archive_path):
        return spark.createDataFrame([], ARCHIVED).drop("batch_id")
    return spark.read.schema(ARCHIVED).parquet(archive_path).drop("batch_id")


def run_topic_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all topics of the message table and return the archive. A later
    run adds the messages that came since."""
    base = work_path(spark, "out", dataset_tag(tables_dir), "topic_archive")
    if not is_folder(spark, table_path(tables_dir, "stream_messages")):
        # A file cannot grow like a folder; when it is replaced, the archive starts anew.
        base = f"{base}/{table_version(spark, tables_dir, 'stream_messages')}"
    messages = read_table(spark, tables_dir, "stream_messages")
    archive_available(start_archive(messages, f"{base}/archive", f"{base}/checkpoint"))
    return read_archive(spark, f"{base}/archive")


# DuckDB statement over ``stream_messages`` that states what the archive holds.
TOPIC_ARCHIVE_SQL = """
SELECT DISTINCT topic, "partition", "offset", ts, value FROM stream_messages
"""
