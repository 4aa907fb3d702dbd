"""Visits of client hosts to a site, from its access log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridgeline.operators.joins import join_small
from ridgeline.operators.layout import spread
from ridgeline.plans.logs import PARSE_ACCESS_LOG_SQL, parse_access_log
from ridgeline.sources.tables import read_table

# Longest pause within a visit, in seconds.
VISIT_GAP = 30 * 60


def _joined_visits(visits: DataFrame, keys: list[str], gap: int) -> DataFrame:
    """Join visits of one group that lie at most ``gap`` seconds apart."""
    in_order = Window.partitionBy(*keys).orderBy("first_ts")
    pause = F.unix_micros("first_ts") - F.unix_micros(F.lag("last_ts").over(in_order))
    starts = F.when(pause <= gap * 1_000_000, 0).otherwise(1)
    numbered = visits.withColumn("starts", starts).withColumn("visit", F.sum("starts").over(in_order))
    return numbered.groupBy(*keys, "visit").agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("requests").alias("requests"),
        F.sum("bytes").alias("bytes"),
    ).drop("visit")


def host_visits(parsed: DataFrame, gap: int = VISIT_GAP) -> DataFrame:
    """``(host, first_ts, last_ts, requests, bytes)``: a host's requests, as long
    as each comes at most ``gap`` seconds after the one before.

    Log times are whole seconds, so requests are first summed per host and
    second, then joined to visits per host and day, and only those visits are
    joined across days. So no task sorts more than a day's seconds of one host,
    however many requests it sends. Lines without a valid time are left out.
    """
    moments = parsed.where(F.col("ts").isNotNull()).groupBy("host", "ts").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("bytes").alias("bytes")
    )
    day = F.floor(F.unix_seconds("ts") / 86_400).alias("day")
    single = moments.select("host", day, F.col("ts").alias("first_ts"), F.col("ts").alias("last_ts"), "requests", "bytes")
    within_days = _joined_visits(single, ["host", "day"], gap).drop("day")
    return _joined_visits(within_days, ["host"], gap)


def page_transitions(parsed: DataFrame, gap: int = VISIT_GAP) -> DataFrame:
    """``(from_path, to_path, moves, share)``: which page follows which within
    visits; a visit comes from null and ends in null. ``share`` is the part of all
    moves from a page.

    Requests are put in order per host and day, and only the first and last ones
    of the days are joined across days, so a busy host is spread over its days.
    """
    request = F.struct("ts", "file_name", "line_no", "path")
    rows = parsed.where(F.col("ts").isNotNull()).select("host", F.floor(F.unix_seconds("ts") / 86_400).alias("day"), request.alias("now"))
    within = rows.select("now", F.lag("now").over(Window.partitionBy("host", "day").orderBy("now")).alias("before"))
    days = rows.groupBy("host", "day").agg(F.min("now").alias("first"), F.max("now").alias("last"))
    in_order = Window.partitionBy("host").orderBy("day")
    across = days.select(F.col("first").alias("now"), F.lag("last").over(in_order).alias("before"))
    ends = days.select("last", F.lead("day").over(in_order).alias("next")).where("next IS NULL")
    followed = within.where("before IS NOT NULL").unionByName(across)

    def move(start: F.Column, end: F.Column) -> F.Column:
        return F.struct(start.alias("from_path"), end.alias("to_path"))

    nowhere = F.lit(None).cast("string")
    pause = F.unix_micros("now.ts") - F.unix_micros("before.ts")
    entry, leave = move(nowhere, F.col("now.path")), move(F.col("before.path"), nowhere)
    moves = (
        F.when(F.col("before").isNull(), F.array(entry))
        .when(pause <= gap * 1_000_000, F.array(move(F.col("before.path"), F.col("now.path"))))
        .otherwise(F.array(entry, leave))
    )
    each = followed.select(F.inline(moves)).unionByName(ends.select(F.col("last.path").alias("from_path"), nowhere.alias("to_path")))
    counted = each.groupBy("from_path", "to_path").agg(F.count(F.lit(1)).alias("moves"))
    keyed = counted.withColumn("key", F.struct("from_path"))  # null matches itself within a struct only
    totals = keyed.groupBy("key").agg(F.sum("moves").alias("total"))
    return join_small(keyed, totals, ["key"]).select("from_path", "to_path", "moves", (F.col("moves") / F.col("total")).alias("share"))


def run_host_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits of every host in the access log."""
    return host_visits(parse_access_log(spread(read_table(spark, tables_dir, "log_lines")))[0])


def run_page_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moves of visitors between the pages of the site."""
    return page_transitions(parse_access_log(spread(read_table(spark, tables_dir, "log_lines")))[0])


# DuckDB statements over ``log_lines`` that state what the jobs return.
HOST_VISITS_SQL = f"""
WITH p AS (SELECT host, ts, bytes FROM ({PARSE_ACCESS_LOG_SQL}) l),
s AS (SELECT *, CASE WHEN ts - lag(ts) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts
      FROM p WINDOW w AS (PARTITION BY host ORDER BY ts)),
v AS (SELECT *, sum(starts) OVER (PARTITION BY host ORDER BY ts RANGE UNBOUNDED PRECEDING) AS visit FROM s)
SELECT host, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS requests, sum(bytes)::BIGINT AS bytes
FROM v GROUP BY host, visit
"""

PAGE_TRANSITIONS_SQL = f"""
WITH s AS (SELECT host, path, ts, lag(path) OVER w AS before, lead(path) OVER w AS next,
                  coalesce(ts - lag(ts) OVER w <= INTERVAL 30 MINUTE, false) AS goes_on,
                  coalesce(lead(ts) OVER w - ts <= INTERVAL 30 MINUTE, false) AS stays
           FROM ({PARSE_ACCESS_LOG_SQL}) p WINDOW w AS (PARTITION BY host ORDER BY ts, file_name, line_no)),
m AS (SELECT CASE WHEN goes_on THEN before END AS from_path, path AS to_path FROM s
      UNION ALL SELECT path, NULL FROM s WHERE NOT stays),
c AS (SELECT from_path, to_path, count(*) AS moves FROM m GROUP BY ALL)
SELECT from_path, to_path, moves, moves / sum(moves) OVER (PARTITION BY from_path) AS share FROM c
"""
