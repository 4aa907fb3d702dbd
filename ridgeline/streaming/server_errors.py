"""Requests and errors of each web server in short time windows, published while
its log is being written.

Every micro-batch saves its counts per server, window and host, and then brings
the windows it touched up to date from all counts saved so far. Nothing is held
in memory between micro-batches: late lines count however late they come, and
the number of hosts in a window has no bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridgeline.functions.logs import ACCESS_LOG_LINE, access_log_fields, access_log_time, is_access_log_line
from ridgeline.sources.schemas import TABLES
from ridgeline.sources.tables import dataset_tag, table_path, table_version
from ridgeline.sources.workspace import is_folder, path_exists, work_path
from ridgeline.streaming.regression import latest_rows, run_bounded

# Length of a window in seconds.
WINDOW_SECONDS = 300

WINDOW = ["server", "window_start"]
COUNTS = "server string, window_start timestamp, host string, requests long, errors long, day long, batch_id long"

# A status of 400 to 599, read as a number of any length.
_ERROR_STATUS = r"^0*[45][0-9]{2}\z"


def served_requests(lines: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """``(server, window_start, host, is_error)`` of every accepted line with a
    possible time. Windows count from the full hour in UTC and last an hour at
    most. The server is the first folder of the file's name."""
    fields = access_log_fields(F.col("line"))
    at = F.unix_timestamp(access_log_time(fields["time"]))
    into_hour = F.pmod(at, F.lit(3600))
    requests = lines.where(is_access_log_line(F.col("line"))).select(
        F.substring_index("file_name", "/", 1).alias("server"),
        F.timestamp_seconds(at - F.pmod(into_hour, F.lit(seconds))).alias("window_start"),
        fields["host"].alias("host"),
        fields["status"].rlike(_ERROR_STATUS).alias("is_error"),
    )
    return requests.where(F.col("window_start").isNotNull())


def start_server_errors(
    lines: DataFrame,
    output_path: str,
    checkpoint_path: str,
    seconds: int = WINDOW_SECONDS,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start watching a stream of ``(file_name, line)``. Every micro-batch writes
    the windows that are new or changed below ``output_path``;
    :func:`server_windows` puts the current ones together.

    Without ``processing_time`` the query takes what is available and stops.
    """

    def save(rows: DataFrame, folder: str, batch_id: int, *partitions: str) -> None:
        # A micro-batch repeated after a failure replaces what its first attempt wrote.
        (
            rows.withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id", *partitions)
            .parquet(f"{output_path}/{folder}")
        )

    def publish(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        spark = batch.sparkSession
        counts = batch.groupBy(*WINDOW, "host").agg(
            F.count(F.lit(1)).alias("requests"), F.count_if("is_error").alias("errors")
        )
        day = F.floor(F.unix_timestamp("window_start") / 86400).cast("long")
        save(counts.withColumn("day", day), "counts", batch_id, "day")
        saved = spark.read.schema(COUNTS).parquet(f"{output_path}/counts")
        new = saved.where(F.col("batch_id") == batch_id)
        # Only the days that this micro-batch touched are read again.
        days = [row["day"] for row in new.select("day").distinct().collect()]
        touched = saved.where((F.col("batch_id") <= batch_id) & F.col("day").isin(days)).join(
            new.select(*WINDOW).distinct(), WINDOW, "left_semi"
        )
        # One row per host first, so that a busy window is counted by many tasks.
        hosts = touched.groupBy(*WINDOW, "host").agg(F.sum("requests").alias("requests"), F.sum("errors").alias("errors"))
        windows = hosts.groupBy(*WINDOW).agg(
            F.sum("requests").alias("requests"), F.sum("errors").alias("errors"), F.count(F.lit(1)).alias("hosts")
        )
        save(windows, "windows", batch_id)

    writer = served_requests(lines, seconds).writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint_path)
    trigger = {"processingTime": processing_time} if processing_time else {"availableNow": True}
    return writer.trigger(**trigger).start()


def server_windows(spark: SparkSession, output_path: str) -> DataFrame:
    """``(server, window_start, requests, errors, hosts)`` as last published."""
    if not path_exists(spark, f"{output_path}/windows"):
        return spark.createDataFrame([], "server string, window_start timestamp, requests long, errors long, hosts long")
    return latest_rows(spark, f"{output_path}/windows", WINDOW)


def read_log_files(
    spark: SparkSession, folder: str, file_glob: str = "*.parquet", files_per_batch: int | None = None
) -> DataFrame:
    """A stream of log lines from Parquet files landing in ``folder``."""
    reader = spark.readStream.schema(TABLES["log_lines"]).option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def run_live_server_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the log table as a stream until all lines are taken and return the windows."""
    base = work_path(spark, "out", dataset_tag(tables_dir), "live_server_errors")
    table = table_path(tables_dir, "log_lines")
    if is_folder(spark, table):
        lines = read_log_files(spark, table)
    else:
        # A file cannot grow like a folder; when it is replaced, the stream starts anew.
        base = f"{base}/{table_version(spark, tables_dir, 'log_lines')}"
        lines = read_log_files(spark, tables_dir, file_glob=table.rsplit("/", 1)[-1])
    run_bounded(start_server_errors(lines, f"{base}/result", f"{base}/checkpoint"))
    return server_windows(spark, f"{base}/result")


# DuckDB statement over ``log_lines`` that states what the windows hold in the end.
SERVER_ERRORS_SQL = rf"""
WITH p AS (SELECT split_part(file_name, '/', 1) AS server,
                  regexp_extract(line, '{ACCESS_LOG_LINE}', ['host', 'time', 'method', 'path', 'status', 'bytes']) AS f
           FROM log_lines WHERE regexp_matches(line, '{ACCESS_LOG_LINE}')),
r AS (SELECT server, f.host AS host, CAST(f.status AS HUGEINT) AS status,
             try_strptime(f.time, '%d/%b/%Y:%H:%M:%S %z') AS ts FROM p)
SELECT server, time_bucket(INTERVAL 5 MINUTE, ts) AS window_start, count(*) AS requests,
       count(*) FILTER (status BETWEEN 400 AND 599) AS errors, count(DISTINCT host) AS hosts
FROM r WHERE ts IS NOT NULL GROUP BY ALL
"""
