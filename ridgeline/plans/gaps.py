"""Estimating the days missing from temperature series from the nearest stations."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridgeline.plans.tmax import tmax_ingest
from ridgeline.sources.tables import read_table

# Stations that an estimate is made from.
NEIGHBOURS = 5

# Distances held at once while one day's gaps are filled.
BLOCK_DISTANCES = 1 << 22


def missing_days(clean: DataFrame) -> DataFrame:
    """``(station, date, latitude, longitude)`` of every day without a reading
    between a station's first and last one; the position is that of the last
    reading before."""
    following = F.lead("date").over(Window.partitionBy("station").orderBy("date"))
    breaks = clean.select("station", "date", "latitude", "longitude", following.alias("following")).where(
        F.col("following") > F.date_add("date", 1)
    )
    days = F.sequence(F.date_add("date", 1), F.date_sub("following", 1))
    return breaks.select("station", F.explode(days).alias("date"), "latitude", "longitude")


def _angles(gaps: pd.DataFrame, readings: pd.DataFrame) -> np.ndarray:
    """Great-circle distances in radians, one row per gap and one column per reading."""
    lat1, lon1 = (np.radians(gaps[c].to_numpy(float))[:, None] for c in ("latitude", "longitude"))
    lat2, lon2 = (np.radians(readings[c].to_numpy(float))[None, :] for c in ("latitude", "longitude"))
    half = np.sin((lat1 - lat2) / 2) ** 2 + np.cos(lat1) * np.cos(lat2) * np.sin((lon1 - lon2) / 2) ** 2
    return 2 * np.arcsin(np.sqrt(np.minimum(half, 1)))


def _estimate(distances: np.ndarray, tmax: np.ndarray, k: int) -> float:
    """Mean of the ``k`` nearest readings by inverse squared distance; readings at the place itself decide alone."""
    near = np.flatnonzero(distances <= np.partition(distances, k - 1)[k - 1])
    near = near[np.argsort(distances[near], kind="stable")][:k]
    here = near[distances[near] == 0]
    if len(here):
        return float(tmax[here].mean())
    return float(np.average(tmax[near], weights=(distances[near[0]] / distances[near]) ** 2))


def fill_tmax_gaps(clean: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """``(station, date, neighbours, tmax)`` for every day missing from a
    station's series: the mean of the ``k`` nearest stations with a reading on
    that day, weighted by inverse squared distance. Of equally near stations the
    smaller name comes first. ``tmax`` is NULL on a day without any reading.

    ``clean`` has one row per station and date. A day's gaps and readings meet in
    one task, at most one row per station, and their distances are worked out in
    blocks; nothing is kept per pair of stations.
    """

    def fill(key: tuple, gaps: pd.DataFrame, readings: pd.DataFrame) -> pd.DataFrame:
        # A side without rows may come without columns.
        if gaps.empty:
            return pd.DataFrame()
        found = min(k, len(readings))
        estimates: list[float | None] = []
        if found:
            readings = readings.sort_values("station")
            tmax = readings["tmax"].to_numpy(float)
            rows = max(1, BLOCK_DISTANCES // len(readings))
            for start in range(0, len(gaps), rows):
                estimates += [_estimate(row, tmax, found) for row in _angles(gaps.iloc[start : start + rows], readings)]
        else:
            estimates = [None] * len(gaps)
        return pd.DataFrame({"station": gaps["station"], "date": key[0], "neighbours": found, "tmax": estimates})

    # Both sides stem from one table; new names keep Spark from mixing up their columns.
    readings = clean.select(*[F.col(c).alias(c) for c in ("station", "date", "latitude", "longitude", "tmax")])
    by_day = missing_days(clean).groupBy("date").cogroup(readings.groupBy("date"))
    return by_day.applyInPandas(fill, "station string, date date, neighbours int, tmax double")


def run_fill_tmax_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimates for all gaps of the stored series."""
    return fill_tmax_gaps(tmax_ingest(read_table(spark, tables_dir, "tmax_readings")))


# DuckDB statement over ``tmax_readings`` that states what the job returns.
FILL_TMAX_GAPS_SQL = """
WITH r AS (SELECT DISTINCT * FROM tmax_readings WHERE tmax IS NOT NULL),
s AS (SELECT *, lead(date) OVER (PARTITION BY station ORDER BY date) AS following FROM r),
g AS (SELECT station, latitude, longitude, unnest(range(date + INTERVAL 1 DAY, following, INTERVAL 1 DAY))::DATE AS date
      FROM s WHERE following > date + 1),
p AS (SELECT g.station, date, r.station AS other, tmax,
             2 * asin(sqrt(least(1, sin(radians(g.latitude - r.latitude) / 2) ** 2 + cos(radians(g.latitude))
               * cos(radians(r.latitude)) * sin(radians(g.longitude - r.longitude) / 2) ** 2))) AS d
      FROM g LEFT JOIN r USING (date)),
n AS (SELECT *, row_number() OVER (PARTITION BY station, date ORDER BY d, other) AS place FROM p)
SELECT station, date, count(other)::INTEGER AS neighbours,
       CASE WHEN min(d) = 0 THEN avg(tmax) FILTER (d = 0) ELSE sum(tmax / (d * d)) / sum(1 / (d * d)) END AS tmax
FROM n WHERE place <= 5 GROUP BY ALL
"""
