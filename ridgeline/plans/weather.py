"""Weather ETL and daily temperature extremes from station observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from ridgeline.operators.topk import top_rows_with_ties
from ridgeline.sources.sinks import write_csv, write_json_lines
from ridgeline.sources.tables import dataset_tag, read_table
from ridgeline.sources.workspace import work_path


def quality_controlled(observations: DataFrame) -> DataFrame:
    """Readings that passed quality control (NULL ``qflag``)."""
    return observations.where(F.col("qflag").isNull())


def weather_etl(observations: DataFrame, prefix: str = "CA", measure: str = "TMAX") -> DataFrame:
    """``(station, date, tmax)``: unflagged readings of ``measure`` at stations
    starting with ``prefix``, converted from tenths to degrees."""
    kept = quality_controlled(observations).where(
        F.col("station").startswith(prefix) & (F.col("observation") == measure)
    )
    return kept.select("station", "date", (F.col("value") / 10).cast("double").alias("tmax"))


def station_day_extremes(observations: DataFrame) -> DataFrame:
    """``(station, date, high, low)`` in tenths: the largest TMAX and smallest
    TMIN of each station-day that has both, from unflagged non-NULL readings.

    One aggregate with conditional max and min, run partially per task.
    """
    readings = quality_controlled(observations).where(
        F.col("value").isNotNull() & F.col("observation").isin("TMAX", "TMIN")
    )
    extremes = readings.groupBy("station", "date").agg(
        F.max(F.when(F.col("observation") == "TMAX", F.col("value"))).alias("high"),
        F.min(F.when(F.col("observation") == "TMIN", F.col("value"))).alias("low"),
    )
    return extremes.where(F.col("high").isNotNull() & F.col("low").isNotNull())


def station_daily_range(observations: DataFrame) -> DataFrame:
    """``(station, date, temp_range)`` in degrees; may be negative."""
    extremes = station_day_extremes(observations)
    return extremes.select("station", "date", ((F.col("high") - F.col("low")) / 10).cast("double").alias("temp_range"))


def daily_max_range(observations: DataFrame) -> DataFrame:
    """``(date, station, max_range)``: per day every station with the largest
    range, ties decided on exact tenths before dividing."""
    extremes = station_day_extremes(observations).withColumn("tenths", F.col("high") - F.col("low"))
    leaders = top_rows_with_ties(extremes, ["date"], "tenths")
    return leaders.select("date", "station", (F.col("tenths") / 10).cast("double").alias("max_range"))


# Pairs every TMAX reading with every TMIN reading of the same station-day and
# keeps, per day, the pairs reaching the largest range. The pairs are counted
# rather than built: the winning pairs of a station-day are its top TMAX
# readings times its bottom TMIN readings, so equal readings are counted first
# and only the winners are expanded, once per pair, in chunks of at most
# 100,000 copies spread over tasks.
DAILY_MAX_RANGE_PAIRS = """
WITH readings AS (
  SELECT station, date, observation, value FROM {observations}
  WHERE qflag IS NULL AND value IS NOT NULL AND observation IN ('TMAX', 'TMIN')),
counted AS (
  SELECT station, date, observation, value, count(*) AS n
  FROM readings GROUP BY station, date, observation, value),
extremes AS (
  SELECT station, date,
         max(CASE WHEN observation = 'TMAX' THEN named_struct('value', value, 'n', n) END) AS high,
         min(CASE WHEN observation = 'TMIN' THEN named_struct('value', value, 'n', n) END) AS low
  FROM counted GROUP BY station, date),
ranges AS (
  SELECT station, date, high.value - low.value AS tenths, high.n * low.n AS pairs
  FROM extremes WHERE high IS NOT NULL AND low IS NOT NULL),
leaders AS (
  SELECT station, date, tenths, pairs, rank() OVER (PARTITION BY date ORDER BY tenths DESC) AS place
  FROM ranges),
chunks AS (
  SELECT station, date, tenths, pairs, chunk
  FROM leaders LATERAL VIEW explode(sequence(CAST(0 AS BIGINT), (pairs - 1) DIV 100000)) parts AS chunk
  WHERE place = 1
  DISTRIBUTE BY station, date, chunk)
SELECT date, station, CAST(tenths / 10 AS DOUBLE) AS max_range, copy
FROM chunks LATERAL VIEW explode(sequence(chunk * 100000 + 1, least(pairs, (chunk + 1) * 100000))) copies AS copy
"""


def daily_max_range_sql(observations: DataFrame) -> DataFrame:
    """:func:`daily_max_range` in Spark SQL over raw reading pairs, where a
    winning pair repeated in the input is repeated in the output."""
    return _numbered_pairs(observations).drop("copy")


def _numbered_pairs(observations: DataFrame) -> DataFrame:
    """The rows of :func:`daily_max_range_sql`, with ``copy`` numbering equal ones."""
    return observations.sparkSession.sql(DAILY_MAX_RANGE_PAIRS, observations=observations)


# Runners over a folder of tables.

ETL_SCHEMA = StructType(
    [StructField("station", StringType()), StructField("date", StringType()), StructField("tmax", DoubleType())]
)
MAX_RANGE_SCHEMA = StructType(
    [StructField("date", StringType()), StructField("station", StringType()), StructField("max_range", DoubleType())]
)


def _out(spark: SparkSession, tables_dir: str, name: str) -> str:
    return work_path(spark, "out", dataset_tag(tables_dir), name)


def run_weather_etl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canadian daily maxima in degrees, written as gzip JSON lines."""
    result = weather_etl(read_table(spark, tables_dir, "weather_obs"))
    path = write_json_lines(result, _out(spark, tables_dir, "weather_etl"), compression="gzip")
    return spark.read.schema(ETL_SCHEMA).json(path)


def run_station_daily_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily range of every station-day with both measures."""
    return station_daily_range(read_table(spark, tables_dir, "weather_obs"))


def _write_ranges(spark: SparkSession, result: DataFrame, path: str) -> DataFrame:
    # Equal rows are told apart by their copy number, so a range sort can spread them.
    in_order = result.orderBy("date", "station", *[c for c in result.columns if c == "copy"])
    write_csv(in_order.select("date", "station", "max_range"), path)
    return spark.read.schema(MAX_RANGE_SCHEMA).csv(path)


def run_daily_max_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest-range stations per day, written as CSV by date and station."""
    result = daily_max_range(read_table(spark, tables_dir, "weather_obs"))
    return _write_ranges(spark, result, _out(spark, tables_dir, "daily_max_range"))


def run_daily_max_range_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest-range reading pairs per day, written as CSV by date and station."""
    result = _numbered_pairs(read_table(spark, tables_dir, "weather_obs"))
    return _write_ranges(spark, result, _out(spark, tables_dir, "daily_max_range_sql"))


# DuckDB statements over ``weather_obs`` that state what the jobs return.
WEATHER_ETL_SQL = """
SELECT station, date, value / 10 AS tmax FROM weather_obs
WHERE qflag IS NULL AND starts_with(station, 'CA') AND observation = 'TMAX'
"""

STATION_DAILY_RANGE_SQL = """
SELECT station, date,
       (max(value) FILTER (WHERE observation = 'TMAX') - min(value) FILTER (WHERE observation = 'TMIN')) / 10 AS temp_range
FROM weather_obs WHERE qflag IS NULL AND value IS NOT NULL
GROUP BY station, date
HAVING count(*) FILTER (WHERE observation = 'TMAX') > 0 AND count(*) FILTER (WHERE observation = 'TMIN') > 0
"""

DAILY_MAX_RANGE_SQL = f"""
WITH r AS ({STATION_DAILY_RANGE_SQL.replace("/ 10 AS temp_range", "AS tenths")})
SELECT date, station, tenths / 10 AS max_range FROM r
QUALIFY tenths = max(tenths) OVER (PARTITION BY date)
"""

DAILY_MAX_RANGE_PAIRS_SQL = """
WITH r AS (SELECT * FROM weather_obs WHERE qflag IS NULL AND value IS NOT NULL),
pairs AS (
  SELECT h.station, h.date, h.value - l.value AS tenths
  FROM r h JOIN r l ON h.station = l.station AND h.date = l.date
  WHERE h.observation = 'TMAX' AND l.observation = 'TMIN')
SELECT date, station, tenths / 10 AS max_range FROM pairs
QUALIFY tenths = max(tenths) OVER (PARTITION BY date)
"""
