"""Access-log ingestion, per-host traffic and its correlation, and a keyed log
table that can be reloaded, summed and looked up by host."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.functions.logs import access_log_fields, access_log_time, is_access_log_line
from ridgeline.functions.stats import pearson_r
from ridgeline.operators.layout import expand_counts, spread
from ridgeline.sources.catalog import Store, copy_store, read_stored_table, replace_table
from ridgeline.sources.tables import dataset_tag, read_table, table_version
from ridgeline.sources.workspace import path_exists, work_path


def parse_access_log(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``(file_name, line_no, line)`` rows into ``(parsed, rejects)``.

    ``parsed``: ``(file_name, line_no, host, ts, path, bytes)`` for lines of the
    accepted form, identical lines kept apart; ``rejects``: the other rows as
    they came. Accepted plus rejected rows are exactly the input rows.
    """
    line = F.col("line")
    accepted = is_access_log_line(line)
    fields = access_log_fields(line)
    parsed = lines.where(accepted).select(
        "file_name",
        "line_no",
        fields["host"].alias("host"),
        access_log_time(fields["time"]).alias("ts"),
        fields["path"].alias("path"),
        fields["bytes"].try_cast("long").alias("bytes"),
    )
    rejects = lines.where(~accepted).select("file_name", "line_no", "line")
    return parsed, rejects


def host_traffic(parsed: DataFrame) -> DataFrame:
    """``(host, requests, bytes)`` per client host; partial sums per task make a
    host that sends a third of all requests as cheap as any other."""
    return parsed.groupBy("host").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("bytes").cast("long").alias("bytes")
    )


def traffic_correlation(per_host: DataFrame, x: str = "requests", y: str = "bytes") -> DataFrame:
    """``(n, r, r2)``: the number of hosts and the Pearson correlation of ``x``
    and ``y`` across them; r and r2 are NULL for fewer than two hosts or a
    constant column."""
    summary = per_host.agg(F.count(F.lit(1)).alias("n"), pearson_r(x, y).alias("r"))
    return summary.select("n", "r", (F.col("r") * F.col("r")).alias("r2"))


def host_traffic_correlation(parsed: DataFrame) -> DataFrame:
    """Correlation across hosts of request count and total bytes."""
    return traffic_correlation(host_traffic(parsed))


def with_row_ids(parsed: DataFrame) -> DataFrame:
    """Add a string ``id``, unique per accepted line and the same on every run.

    With line numbers the id is ``file_name:line_no``. Without them, equal
    lines of a file are counted and each copy gets ``<hash>:<k>``; equal lines
    are interchangeable, so the table is the same whichever copy gets which k.
    """
    if "line_no" in parsed.columns:
        return parsed.withColumn("id", F.concat_ws(":", F.col("file_name"), F.col("line_no").cast("string")))
    columns = [c for c in parsed.columns if c != "file_name"]
    counted = parsed.groupBy("file_name", *columns).agg(F.count(F.lit(1)).alias("__copies"))
    digest = F.sha2(F.to_json(F.struct("file_name", *columns)), 256)
    copies = expand_counts(counted, "__copies", "__k")
    return copies.withColumn("id", F.concat_ws(":", digest, F.col("__k").cast("string"))).drop("__k")


LOG_TABLE = "access_log"


def load_log_table(parsed: DataFrame, namespace: str, location: str, table: str = LOG_TABLE) -> str:
    """Replace ``namespace.table`` with one row per accepted line:
    ``(host, id, bytes, ts, path)``. Loading the same lines again writes the
    same rows. Files hold ranges of hosts, so lookups by host read few of them."""
    rows = with_row_ids(parsed).select("host", "id", "bytes", "ts", "path")
    return replace_table(rows, namespace, table, location, cluster_by=["host", "id"])


def stored_traffic_correlation(stored: DataFrame) -> DataFrame:
    """:func:`host_traffic_correlation` over the stored table, reading only host and bytes."""
    return host_traffic_correlation(stored.select("host", "bytes"))


def total_bytes(stored: DataFrame) -> DataFrame:
    """``(total_bytes)``: sum of bytes over the stored table, 0 when empty."""
    return stored.agg(F.coalesce(F.sum("bytes"), F.lit(0)).cast("long").alias("total_bytes"))


def busiest_host(stored: DataFrame) -> str | None:
    """The host with the most rows; ties go to the smallest host string."""
    top = (
        stored.groupBy("host")
        .agg(F.count(F.lit(1)).alias("requests"))
        .orderBy(F.desc("requests"), F.asc("host"))
        .limit(1)
        .collect()
    )
    return top[0]["host"] if top else None


def host_log_lookup(stored: DataFrame, host: str) -> DataFrame:
    """``(file_name, line_no, ts, path, bytes)`` of every stored request of
    ``host``. The equality filter reaches the Parquet scan, where the files'
    host order lets it skip row groups of other hosts."""
    rows = stored.where(F.col("host") == F.lit(host))
    key = r"^(.*):([0-9]+)$"
    return rows.select(
        F.regexp_extract("id", key, 1).alias("file_name"),
        F.regexp_extract("id", key, 2).cast("long").alias("line_no"),
        "ts",
        "path",
        "bytes",
    )


# Runners over a folder of tables.


def _parsed(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return parse_access_log(spread(read_table(spark, tables_dir, "log_lines")))


# Version of the stored table's layout; a table of another version is not read.
LOG_STORE_VERSION = "v2"


def _store(spark: SparkSession, tables_dir: str) -> tuple[str, str]:
    tag = dataset_tag(tables_dir)
    namespace = f"logs_{LOG_STORE_VERSION}_" + tag.replace("-", "_").replace(".", "_")
    # One folder per state of the input, so a changed log is never answered from an old table.
    version = table_version(spark, tables_dir, "log_lines")
    return namespace, work_path(spark, "out", tag, "log_store", LOG_STORE_VERSION, version)


def run_parse_access_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted access-log lines as typed rows."""
    return _parsed(spark, tables_dir)[0]


def run_access_log_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Access-log lines that do not have the accepted form."""
    return _parsed(spark, tables_dir)[1]


def run_host_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and bytes per host."""
    return host_traffic(_parsed(spark, tables_dir)[0])


def run_host_traffic_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of requests and bytes across hosts, from raw lines."""
    return host_traffic_correlation(_parsed(spark, tables_dir)[0])


def run_load_log_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the keyed log table with the accepted lines and return it."""
    namespace, location = _store(spark, tables_dir)
    load_log_table(_parsed(spark, tables_dir)[0], namespace, location)
    return read_stored_table(spark, namespace, LOG_TABLE, location)


def _stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    namespace, location = _store(spark, tables_dir)
    if not path_exists(spark, f"{location}/{LOG_TABLE}/_SUCCESS"):
        load_log_table(_parsed(spark, tables_dir)[0], namespace, location)
    return read_stored_table(spark, namespace, LOG_TABLE, location)


def run_stored_log_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of requests and bytes across hosts, from the stored table."""
    return stored_traffic_correlation(_stored(spark, tables_dir))


def run_total_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total bytes in the stored table."""
    return total_bytes(_stored(spark, tables_dir))


def run_host_log_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored request of the busiest host."""
    stored = _stored(spark, tables_dir)
    host = busiest_host(stored)
    return host_log_lookup(stored, host if host is not None else "")


def run_log_table_transfer(
    spark: SparkSession,
    tables_dir: str,
    target_format: str = "orc",
    target_options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Copy the stored log table to another store, by default an ORC folder
    beside it, and return the copy."""
    _stored(spark, tables_dir)
    path = f"{_store(spark, tables_dir)[1]}/{LOG_TABLE}"
    target = Store(target_format, target_options or {"path": f"{path}_copy"})
    return copy_store(spark, Store("parquet", {"path": path}), target)


# DuckDB statements over ``log_lines`` that state what the jobs return.
_ACCEPTED = (
    r"""'(\S+) - - \[(\d{2}/(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})\] "([A-Z]+) (\S+) HTTP/\d\.\d" (\d+) (\d+)'"""
)

PARSE_ACCESS_LOG_SQL = f"""
SELECT file_name, line_no,
       regexp_extract(line, {_ACCEPTED}, 1) AS host,
       strptime(regexp_extract(line, {_ACCEPTED}, 2), '%d/%b/%Y:%H:%M:%S %z') AS ts,
       regexp_extract(line, {_ACCEPTED}, 4) AS path,
       CAST(regexp_extract(line, {_ACCEPTED}, 6) AS BIGINT) AS bytes
FROM log_lines WHERE regexp_full_match(line, {_ACCEPTED})
"""

ACCESS_LOG_REJECTS_SQL = f"""
SELECT file_name, line_no, line FROM log_lines WHERE NOT regexp_full_match(line, {_ACCEPTED})
"""

HOST_TRAFFIC_SQL = f"""
SELECT host, count(*) AS requests, sum(bytes)::BIGINT AS bytes FROM ({PARSE_ACCESS_LOG_SQL}) p GROUP BY host
"""

HOST_TRAFFIC_CORRELATION_SQL = f"""
WITH h AS ({HOST_TRAFFIC_SQL}),
s AS (SELECT count(*) AS n, covar_pop(requests, bytes) AS c, stddev_pop(requests) * stddev_pop(bytes) AS d FROM h)
SELECT n, CASE WHEN d > 0 THEN c / d END AS r, CASE WHEN d > 0 THEN (c / d) * (c / d) END AS r2 FROM s
"""

TOTAL_BYTES_SQL = f"SELECT coalesce(sum(bytes), 0)::BIGINT AS total_bytes FROM ({PARSE_ACCESS_LOG_SQL}) p"

HOST_LOG_LOOKUP_SQL = f"""
WITH p AS ({PARSE_ACCESS_LOG_SQL}),
top AS (SELECT host FROM p GROUP BY host ORDER BY count(*) DESC, host ASC LIMIT 1)
SELECT file_name, line_no, ts, path, bytes FROM p WHERE host = (SELECT host FROM top)
"""
