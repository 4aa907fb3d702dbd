"""Hourly page popularity from page-count files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ridgeline.functions.pagecounts import hour_from_file_name, is_valid_pagecount
from ridgeline.operators.layout import spread
from ridgeline.operators.topk import top_row_by_tuple, top_rows_with_ties
from ridgeline.sources.sinks import write_json_lines, write_text_lines
from ridgeline.sources.tables import dataset_tag, read_table
from ridgeline.sources.workspace import enable_checkpoints, work_path


def parse_pagecounts(lines: DataFrame, hour_in_line: bool = False) -> tuple[DataFrame, DataFrame]:
    """Split ``(file_name, line)`` rows into ``(parsed, rejects)``.

    ``parsed`` is ``(hour, language, title, views, bytes)`` with the hour taken
    from the file name; ``rejects`` keeps ``(file_name, line)`` of lines that
    are not four single-space-separated fields with numeric counts. With
    ``hour_in_line`` the lines carry the hour as a fifth, leading field and
    the file name is not used.
    """
    valid = is_valid_pagecount(F.col("line"), hour_in_line)
    fields = F.split(F.col("line"), " ", -1)
    first = 1 if hour_in_line else 0
    hour = F.get(fields, 0) if hour_in_line else hour_from_file_name(F.col("file_name"))
    parsed = lines.where(valid).select(
        hour.alias("hour"),
        F.get(fields, first).alias("language"),
        F.get(fields, first + 1).alias("title"),
        F.get(fields, first + 2).cast("long").alias("views"),
        F.get(fields, first + 3).cast("long").alias("bytes"),
    )
    rejects = lines.where(~valid).select("file_name", "line")
    return parsed, rejects


def daily_page_views(current: DataFrame, archive: DataFrame) -> DataFrame:
    """``(day, language, title, views)`` over the valid lines of both layouts:
    ``current`` is ``(file_name, line)``, the lines of ``archive`` start with
    the hour. Repeated lines each count."""
    dated = archive.select(F.lit(None).cast("string").alias("file_name"), "line")
    older = parse_pagecounts(dated, hour_in_line=True)[0].where(F.col("hour").rlike(r"^[0-9]{8}-[0-9]{2}\z"))
    both = parse_pagecounts(current)[0].unionByName(older)
    day = F.substring("hour", 1, 8).alias("day")
    return both.groupBy(day, "language", "title").agg(F.sum("views").alias("views"))


def trending_pages(daily: DataFrame, start: str = "2024-03-04", days: int = 7, k: int = 20) -> DataFrame:
    """``(language, place, title, views_now, views_before, score)``: the ``k``
    pages of each language whose views rose most clearly between the ``days``
    before ``start`` and those from it on.

    The rise is divided by the square root of all views, about its spread by
    chance, so neither large nor small pages are favoured.
    """
    day = F.datediff(F.to_date("day", "yyyyMMdd"), F.lit(start).cast("date"))
    now, before = F.when(day.between(0, days - 1), F.col("views")), F.when(day.between(-days, -1), F.col("views"))
    views = daily.groupBy("language", "title").agg(
        F.coalesce(F.sum(now), F.lit(0)).alias("views_now"), F.coalesce(F.sum(before), F.lit(0)).alias("views_before")
    )
    rise = F.col("views_now") - F.col("views_before")
    score = F.round(rise / F.sqrt(F.col("views_now") + F.col("views_before")), 6)
    order = Window.partitionBy("language").orderBy(F.desc("score"), "title")
    risen = views.where(rise > 0).withColumn("score", score).withColumn("place", F.row_number().over(order))
    return risen.where(F.col("place") <= k).select("language", "place", "title", "views_now", "views_before", "score")


def eligible_pages(parsed: DataFrame) -> DataFrame:
    """English pages other than the main page and special pages (case-sensitive)."""
    return parsed.where(
        (F.col("language") == "en")
        & (F.col("title") != "Main_Page")
        & ~F.col("title").startswith("Special:")
    )


def hourly_max_views(parsed: DataFrame) -> DataFrame:
    """``(hour, max_views)``: the largest single view count per hour."""
    return eligible_pages(parsed).groupBy("hour").agg(F.max("views").alias("max_views"))


def hourly_top_page(parsed: DataFrame) -> DataFrame:
    """``(hour, title, views)``: one winner per hour; on equal views the
    greatest title by code point wins."""
    return top_row_by_tuple(eligible_pages(parsed), ["hour"], ["views", "title"]).select("hour", "title", "views")


def hourly_top_pages(parsed: DataFrame) -> DataFrame:
    """``(hour, title, views)``: every eligible row reaching its hour's maximum."""
    pages = eligible_pages(parsed).select("hour", "title", "views")
    return top_rows_with_ties(pages, ["hour"], "views")


# Runners over a folder of tables.

HOUR_MAX_SCHEMA = StructType([StructField("hour", StringType()), StructField("max_views", LongType())])
TOP_PAGE_SCHEMA = StructType(
    [StructField("hour", StringType()), StructField("title", StringType()), StructField("views", LongType())]
)


def _out(spark: SparkSession, tables_dir: str, name: str) -> str:
    return work_path(spark, "out", dataset_tag(tables_dir), name)


def _parsed(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return parse_pagecounts(spread(read_table(spark, tables_dir, "pagecount_lines")))


def run_pagecount_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed page-count rows; invalid lines are quarantined next to them."""
    parsed, rejects = _parsed(spark, tables_dir)
    location = _out(spark, tables_dir, "pagecount_parse")
    rejects.write.mode("overwrite").parquet(f"{location}/quarantine")
    return parsed


def run_pagecount_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page-count lines that cannot be parsed."""
    return _parsed(spark, tables_dir)[1]


def run_hourly_max_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly maximum views, written as 'hour max_views' lines by hour."""
    result = hourly_max_views(_parsed(spark, tables_dir)[0])
    out = _out(spark, tables_dir, "hourly_max_views")
    path = write_text_lines(result, out, ["hour", "max_views"], order_by=["hour"])
    parts = F.split(F.col("value"), " ")
    return spark.read.text(path).select(F.get(parts, 0).alias("hour"), F.get(parts, 1).cast("long").alias("max_views"))


def run_hourly_top_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly single top page, written as 'hour title views' lines by hour.

    Titles may hold tabs or quotes, so the rows are returned as computed rather
    than parsed back from the text report.
    """
    enable_checkpoints(spark)
    result = hourly_top_page(_parsed(spark, tables_dir)[0]).checkpoint()
    write_text_lines(result, _out(spark, tables_dir, "hourly_top_page"), ["hour", "title", "views"], order_by=["hour"])
    return result


def run_hourly_top_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly top pages with ties, written as JSON lines by hour and title."""
    result = hourly_top_pages(_parsed(spark, tables_dir)[0])
    path = write_json_lines(result, _out(spark, tables_dir, "hourly_top_pages"), order_by=["hour", "title"])
    return spark.read.schema(TOP_PAGE_SCHEMA).json(path)


def run_daily_page_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views of every page per day, from current and archived page counts."""
    current = spread(read_table(spark, tables_dir, "pagecount_lines"))
    return daily_page_views(current, spread(read_table(spark, tables_dir, "pagecount_archive")))


def run_trending_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages of each language whose views rose most from one week to the next."""
    return trending_pages(run_daily_page_views(spark, tables_dir))


# DuckDB statements over ``pagecount_lines`` that state what the jobs return.
PAGECOUNTS_PARSED_SQL = r"""
WITH valid AS (
  SELECT file_name, string_split(line, ' ') AS f FROM pagecount_lines
  WHERE regexp_full_match(line, '[^ ]+ [^ ]+ [0-9]{1,18} [0-9]{1,18}'))
SELECT substring(file_name, 12, 11) AS hour, f[1] AS language, f[2] AS title,
       CAST(f[3] AS BIGINT) AS views, CAST(f[4] AS BIGINT) AS bytes
FROM valid
"""

PAGECOUNT_REJECTS_SQL = r"""
SELECT file_name, line FROM pagecount_lines
WHERE NOT regexp_full_match(line, '[^ ]+ [^ ]+ [0-9]{1,18} [0-9]{1,18}')
"""

_ELIGIBLE = f"""
eligible AS (SELECT * FROM ({PAGECOUNTS_PARSED_SQL}) p
             WHERE language = 'en' AND title <> 'Main_Page' AND NOT starts_with(title, 'Special:'))
"""

HOURLY_MAX_VIEWS_SQL = f"WITH {_ELIGIBLE} SELECT hour, max(views) AS max_views FROM eligible GROUP BY hour"

HOURLY_TOP_PAGE_SQL = f"""
WITH {_ELIGIBLE}
SELECT hour, arg_max(title, (views, title)) AS title, max(views) AS views FROM eligible GROUP BY hour
"""

HOURLY_TOP_PAGES_SQL = f"""
WITH {_ELIGIBLE}
SELECT hour, title, views FROM eligible
QUALIFY views = max(views) OVER (PARTITION BY hour)
"""

DAILY_PAGE_VIEWS_SQL = f"""
WITH a AS (SELECT string_split(line, ' ') AS f FROM pagecount_archive
           WHERE regexp_full_match(line, '[0-9]{{8}}-[0-9]{{2}} [^ ]+ [^ ]+ [0-9]{{1,18}} [0-9]{{1,18}}')),
b AS (SELECT hour, language, title, views FROM ({PAGECOUNTS_PARSED_SQL}) p
      UNION ALL SELECT f[1], f[2], f[3], f[4]::BIGINT FROM a)
SELECT hour[1:8] AS day, language, title, sum(views)::BIGINT AS views FROM b GROUP BY ALL
"""

TRENDING_PAGES_SQL = f"""
WITH v AS (SELECT language, title,
                  coalesce(sum(views) FILTER (day BETWEEN '20240304' AND '20240310'), 0)::BIGINT AS views_now,
                  coalesce(sum(views) FILTER (day BETWEEN '20240226' AND '20240303'), 0)::BIGINT AS views_before
           FROM ({DAILY_PAGE_VIEWS_SQL}) d GROUP BY ALL),
s AS (SELECT *, round((views_now - views_before) / sqrt(views_now + views_before), 6) AS score FROM v WHERE views_now > views_before)
SELECT language, row_number() OVER (PARTITION BY language ORDER BY score DESC, title)::INT AS place,
       title, views_now, views_before, score
FROM s QUALIFY place <= 20
"""
