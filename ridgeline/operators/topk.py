"""Top rows per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.operators.joins import join_small


def top_rows_with_ties(df: DataFrame, group_by: Sequence[str], value: str) -> DataFrame:
    """Every row with its group's greatest ``value``, ties all kept; rows
    without a value count as lowest.

    The maxima come from a partial aggregate and are then brought to the rows, so
    rows never gather by group: where all rows of a large group tie, they stay
    spread over the tasks that read them. ``df`` is read twice.
    """
    # A group may be null, which matches itself within a struct only.
    key, top = "__group", F.col("__top")
    maxima = df.groupBy(F.struct(*group_by).alias(key)).agg(F.max(value).alias("__top"))
    joined = join_small(df.withColumn(key, F.struct(*group_by)), maxima, [key])
    return joined.where(F.col(value).eqNullSafe(top)).select(*df.columns)


def top_row_by_tuple(df: DataFrame, group_by: Sequence[str], ordered: Sequence[str], name: str = "__top") -> DataFrame:
    """One row per group: the greatest ``ordered`` tuple, compared left to right.

    Runs as an aggregate (``max`` of a struct), so partial maxima are combined
    before the shuffle. Returns the group columns and the ``ordered`` columns.
    """
    best = F.max(F.struct(*[F.col(c) for c in ordered])).alias(name)
    return df.groupBy(*group_by).agg(best).select(*group_by, *[F.col(f"{name}.{c}").alias(c) for c in ordered])
