"""Writers for job results.

Every writer replaces earlier output at its path (Spark's overwrite mode on the
job's own output folder) and returns the path. Sorted outputs are written after
one global sort, so part files read in name order give the sorted rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _sorted(
    df: DataFrame, order_by: Sequence[str | Column] | None, num_files: int | None = None
) -> DataFrame:
    """Apply the output order and file count.

    With ``num_files`` a sorted output is range-partitioned into that many
    sorted files, and an unsorted one is coalesced without a shuffle.
    """
    if order_by and num_files:
        return df.repartitionByRange(num_files, *order_by).sortWithinPartitions(*order_by)
    if order_by:
        return df.orderBy(*order_by)
    if num_files:
        return df.coalesce(num_files)
    return df


def write_text_lines(
    df: DataFrame,
    path: str,
    columns: Sequence[str],
    sep: str = " ",
    order_by: Sequence[str | Column] | None = None,
    num_files: int | None = None,
) -> str:
    """One text line per row: the columns joined by ``sep`` (``key value``, ``key<TAB>value``)."""
    line = F.concat_ws(sep, *[F.col(c).cast("string") for c in columns]).alias("value")
    _sorted(df, order_by, num_files).select(line).write.mode("overwrite").text(path)
    return path


def write_json_arrays(
    df: DataFrame,
    path: str,
    columns: Sequence[str],
    order_by: Sequence[str | Column] | None = None,
    num_files: int | None = None,
) -> str:
    """One JSON array per line, e.g. ``["news", 1.5]``; columns of different
    types are carried as variants so each keeps its JSON type."""
    line = F.to_json(F.array(*[F.col(c).cast("variant") for c in columns])).alias("value")
    _sorted(df, order_by, num_files).select(line).write.mode("overwrite").text(path)
    return path


def write_json_lines(
    df: DataFrame,
    path: str,
    order_by: Sequence[str | Column] | None = None,
    compression: str | None = None,
    partition_by: Sequence[str] | None = None,
    num_files: int | None = None,
) -> str:
    """JSON objects, one per line, optionally gzip-compressed or split into one folder per class."""
    writer = _sorted(df, order_by, num_files).write.mode("overwrite")
    if compression:
        writer = writer.option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.json(path)
    return path


def write_csv(
    df: DataFrame,
    path: str,
    order_by: Sequence[str | Column] | None = None,
    header: bool = False,
    num_files: int | None = None,
) -> str:
    """Comma-separated rows, headerless by default. Spaces around values are kept."""
    writer = _sorted(df, order_by, num_files).write.mode("overwrite").option("header", header)
    writer.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
    return path


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> str:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path
