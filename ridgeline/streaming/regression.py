"""Running least-squares lines over a stream of 'x y' messages, per topic.

The messages arrive as a streaming DataFrame with the columns a message
broker source delivers (``topic``, ``partition``, ``offset``, ``value``), so
the same job runs on a Kafka subscription or on files landing in a folder.
The line's state is one row per topic in Spark's checkpointed state store: a
restarted query resumes from its checkpoint without losing or recounting
messages.
"""

from __future__ import annotations

import contextlib
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridgeline.functions.points import point_fields
from ridgeline.sources.schemas import STREAM_MESSAGES
from ridgeline.sources.tables import dataset_tag, read_table, table_path, table_version
from ridgeline.sources.workspace import is_folder, work_path


def decode_points(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``(topic, partition, offset, x, y)`` for valid messages, then the columns
    named in ``keep``; works on a batch or a streaming DataFrame."""
    x, y, valid = point_fields(F.col("value"))
    return messages.select("topic", "partition", "offset", x.alias("x"), y.alias("y"), *keep, valid.alias("__valid")).where(
        F.col("__valid")
    ).drop("__valid")


def regression_by_topic(points: DataFrame) -> DataFrame:
    """``(topic, n, slope, intercept)``: ordinary least squares of y on x.

    ``regr_slope`` and ``regr_intercept`` keep centred moments that merge
    pairwise, so partial states from many tasks and micro-batches combine
    without the precision loss of raw power sums. Both are NULL for fewer
    than two points or a constant x.
    """
    # Merged partial means leave a constant x a tiny variance, so its range decides.
    varies = F.min("x") < F.max("x")
    return points.groupBy("topic").agg(
        F.count(F.lit(1)).alias("n"),
        F.when(varies, F.regr_slope(F.col("y"), F.col("x"))).alias("slope"),
        F.when(varies, F.regr_intercept(F.col("y"), F.col("x"))).alias("intercept"),
    )


def stream_regression(messages: DataFrame) -> DataFrame:
    """The running line per topic over a streaming DataFrame of messages."""
    return regression_by_topic(decode_points(messages))


# Length of the slices of broker time that the history of a line is kept for.
SLICE = "10 minutes"


def slice_summaries(messages: DataFrame, length: str = SLICE) -> DataFrame:
    """Per topic and slice of broker time, the moments of the points in it."""
    start = F.window(F.col("ts").cast("timestamp_ntz"), length)["start"]
    return decode_points(messages, keep=["ts"]).groupBy("topic", start.alias("slice_start")).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("x").alias("low"),
        F.max("x").alias("high"),
        F.avg("x").alias("x"),
        F.avg("y").alias("y"),
        F.var_pop("x").alias("xx"),
        F.covar_pop("x", "y").alias("xy"),
    )


def lines_after_slices(summaries: DataFrame) -> DataFrame:
    """``(slice_start, topic, n, slope, intercept)``: each topic's line over all
    points up to the end of each slice, from :func:`slice_summaries`."""
    whole = Window.partitionBy("topic").orderBy("slice_start")
    so_far = whole.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Sums are taken around the first slice's means, which keeps them small.
    centred = summaries.withColumn("x0", F.first("x").over(so_far)).withColumn("y0", F.first("y").over(so_far))
    dx, dy, n = F.col("x") - F.col("x0"), F.col("y") - F.col("y0"), F.col("n")
    sums = centred.select(
        "slice_start",
        "topic",
        "x0",
        "y0",
        F.sum("n").over(so_far).alias("n"),
        (F.min("low").over(so_far) < F.max("high").over(so_far)).alias("varies"),
        F.sum(n * dx).over(so_far).alias("sx"),
        F.sum(n * dy).over(so_far).alias("sy"),
        F.sum(n * (F.col("xx") + dx * dx)).over(so_far).alias("sxx"),
        F.sum(n * (F.col("xy") + dx * dy)).over(so_far).alias("sxy"),
    )
    slope = F.expr("try_divide(sxy - sx * sy / n, sxx - sx * sx / n)")
    lines = sums.withColumn("slope", F.when(F.col("varies"), slope))
    intercept = F.expr("y0 + sy / n - slope * (x0 + sx / n)")
    return lines.select("slice_start", "topic", "n", "slope", intercept.alias("intercept"))


def read_broker_topic(
    spark: SparkSession,
    servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    **options: str,
) -> DataFrame:
    """A stream of messages from a Kafka topic, with the columns the jobs use.

    Needs the Kafka connector on the classpath. The offsets a query has read
    are kept in its checkpoint, so ``starting_offsets`` applies only to the
    first start.
    """
    stream = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .options(**options)
        .load()
    )
    return stream.select("topic", "partition", "offset", F.col("timestamp").alias("ts"), "value")


def read_message_files(
    spark: SparkSession, folder: str, file_glob: str = "*.parquet", files_per_batch: int | None = None
) -> DataFrame:
    """A stream of messages from Parquet files landing in ``folder``."""
    reader = spark.readStream.schema(STREAM_MESSAGES).option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


# Version of the running regression's state layout. A checkpoint only fits the
# query that wrote it, so a change to the aggregation gets a new version and
# with it a fresh checkpoint folder.
STATE_VERSION = "v3"

# State partitions of the running regression: each micro-batch runs one task
# per state partition, and the state is one row per topic.
DEFAULT_STATE_PARTITIONS = 8


@contextlib.contextmanager
def _state_partitions(spark: SparkSession, partitions: int) -> Iterator[None]:
    """Start a query with its own number of state partitions; the session's
    setting is restored afterwards. A query keeps the value it started with
    in its checkpoint."""
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(partitions))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def start_regression(
    messages: DataFrame,
    output_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    processing_time: str | None = None,
    state_partitions: int = DEFAULT_STATE_PARTITIONS,
    summarise: Callable[[DataFrame], DataFrame] = stream_regression,
) -> StreamingQuery:
    """Start the running regression, or another running aggregate that
    ``summarise`` makes of the messages; every micro-batch writes the rows that
    it changed to ``output_path``, as the partition of its batch id.
    :func:`latest_rows` puts the current result together.

    ``available_now`` processes what is available and stops; otherwise the
    query runs on a ``processing_time`` trigger until stopped. The state holds
    one row per topic, so ``state_partitions`` stays small however large the
    cluster; raise it only for very many topics.
    """
    spark = messages.sparkSession
    lines = summarise(messages)

    def publish(batch: DataFrame, batch_id: int) -> None:
        # A micro-batch replayed after a failure replaces what its first attempt
        # wrote instead of adding to it.
        (
            batch.withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(output_path)
        )

    writer = (
        lines.writeStream.outputMode("update")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_path)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=processing_time or "10 seconds")
    with _state_partitions(spark, state_partitions):
        return writer.start()


def start_regression_to_sink(
    messages: DataFrame,
    checkpoint_path: str,
    sink: str = "console",
    output_mode: str = "update",
    query_name: str | None = None,
    processing_time: str | None = None,
    state_partitions: int = DEFAULT_STATE_PARTITIONS,
) -> StreamingQuery:
    """Start the running regression on one of Spark's own sinks.

    ``update`` mode emits only the topics whose line changed in a micro-batch
    (to the ``console`` sink, for example); ``complete`` re-emits every topic.
    A ``memory`` sink needs ``query_name`` and serves the result as a table of
    that name in the same session.
    """
    writer = (
        stream_regression(messages)
        .writeStream.outputMode(output_mode)
        .format(sink)
        .option("checkpointLocation", checkpoint_path)
    )
    if query_name:
        writer = writer.queryName(query_name)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    with _state_partitions(messages.sparkSession, state_partitions):
        return writer.start()


def run_bounded(query: StreamingQuery, seconds: float | None = None) -> None:
    """Wait for the query to finish, or stop it after ``seconds``."""
    if seconds is None:
        query.awaitTermination()
    elif not query.awaitTermination(seconds):
        query.stop()
    if query.exception() is not None:
        raise query.exception()


def latest_rows(spark: SparkSession, output_path: str, keys: Sequence[str] = ("topic",)) -> DataFrame:
    """The current result published by :func:`start_regression`: for each key of
    its aggregate the row that changed last."""
    changes = spark.read.parquet(output_path)
    values = F.struct(*[c for c in changes.columns if c not in (*keys, "batch_id")])
    return changes.groupBy(*keys).agg(F.max_by(values, "batch_id").alias("row")).select(*keys, "row.*")


# Runners over a folder of tables.


def run_stream_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid points of every stored message."""
    return decode_points(read_table(spark, tables_dir, "stream_messages"))


def run_stream_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscribe to the message table as a stream, run until all available
    messages are consumed, and return the final line per topic."""
    return latest_rows(spark, _consume(spark, tables_dir, "stream_regression", stream_regression))


def run_stream_regression_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscribe to the message table as a stream and return each topic's line
    as it stood after every ten minutes of broker time. The state is kept per
    slice, so it does not matter in which micro-batch a late message arrives."""
    output = _consume(spark, tables_dir, "stream_regression_history", slice_summaries)
    return lines_after_slices(latest_rows(spark, output, ["topic", "slice_start"]))


def _consume(spark: SparkSession, tables_dir: str, job: str, summarise: Callable[[DataFrame], DataFrame]) -> str:
    """Run ``job`` until all available messages are consumed and return its output folder."""
    base = work_path(spark, "out", dataset_tag(tables_dir), job, STATE_VERSION)
    table = table_path(tables_dir, "stream_messages")
    if is_folder(spark, table):
        messages = read_message_files(spark, table)
    else:
        # A file cannot grow like a folder; when it is replaced, the stream starts anew.
        base = f"{base}/{table_version(spark, tables_dir, 'stream_messages')}"
        messages = read_message_files(spark, tables_dir, file_glob=table.rsplit("/", 1)[-1])
    run_bounded(start_regression(messages, f"{base}/result", f"{base}/checkpoint", summarise=summarise))
    return f"{base}/result"


# DuckDB statements over ``stream_messages`` that state what the jobs return.
_NUMBER = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"
STREAM_POINTS_SQL = f"""
WITH m AS (SELECT topic, "partition", "offset", decode(value) AS text FROM stream_messages),
p AS (SELECT topic, "partition", "offset", TRY_CAST(split_part(text, ' ', 1) AS DOUBLE) AS x,
             TRY_CAST(split_part(text, ' ', 2) AS DOUBLE) AS y
      FROM m WHERE regexp_full_match(text, '{_NUMBER} {_NUMBER}'))
SELECT topic, "partition", "offset", x, y FROM p WHERE isfinite(x) AND isfinite(y)
"""

STREAM_REGRESSION_SQL = f"""
SELECT topic, count(*) AS n, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
FROM ({STREAM_POINTS_SQL}) p GROUP BY topic
"""

STREAM_REGRESSION_HISTORY_SQL = f"""
WITH p AS (SELECT time_bucket(INTERVAL 10 MINUTE, m.ts) AS slice_start, topic, x, y
           FROM ({STREAM_POINTS_SQL}) p JOIN stream_messages m USING (topic, "partition", "offset")),
s AS (SELECT DISTINCT slice_start, topic FROM p)
SELECT s.slice_start, s.topic, count(*) AS n, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
FROM s JOIN p ON p.topic = s.topic AND p.slice_start <= s.slice_start GROUP BY ALL
"""
