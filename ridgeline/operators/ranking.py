"""Numbering rows in one global order without a single-task window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from ridgeline.sources.workspace import enable_checkpoints

# monotonically_increasing_id() puts the partition index above the low 33 bits
# and the row's position within its partition in them.
_POSITION_BITS = 33


def global_row_index(
    df: DataFrame, order_by: Sequence[Column], name: str = "row_index", slices: int | None = None
) -> DataFrame:
    """Add ``name``: each row's 0-based position in the order ``order_by``.

    ``order_by`` should be a total order (break ties on a unique column) for
    the numbering to be repeatable. The rows are range-partitioned into sorted
    slices and saved; a row's position is its slice's first position (from a
    table with one row per slice) plus its place within the slice. Unlike
    ``row_number()`` over an unpartitioned window, no task holds more than one
    slice.
    """
    spark = df.sparkSession
    enable_checkpoints(spark)
    # Without a number, adaptive execution sizes the slices by their data.
    dealt = df.repartitionByRange(slices, *order_by) if slices else df.repartitionByRange(*order_by)
    ranged = (
        dealt.sortWithinPartitions(*order_by)
        .withColumn("__id", F.monotonically_increasing_id())
        .checkpoint()
    )
    ranged = ranged.withColumn("__slice", F.shiftright("__id", _POSITION_BITS)).withColumn(
        "__place", F.col("__id").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    )
    sizes = ranged.groupBy("__slice").agg(F.count(F.lit(1)).alias("__size"))
    before = Window.orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    first = F.coalesce(F.sum("__size").over(before), F.lit(0))
    offsets = sizes.withColumn("__first", first).select("__slice", "__first")
    # ``offsets`` has one row per slice, as many as tasks.
    indexed = ranged.join(F.broadcast(offsets), "__slice")
    return indexed.withColumn(name, F.col("__first") + F.col("__place")).drop("__id", "__slice", "__place", "__first")
