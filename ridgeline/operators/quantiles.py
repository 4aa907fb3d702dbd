"""Exact and approximate medians per group, without gathering a group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridgeline.operators.joins import join_small
from ridgeline.sources.workspace import enable_checkpoints


# Ranks that the sketch may be off by, as a part of all: 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000


def exact_median(
    df: DataFrame,
    group_by: Sequence[str],
    value: str,
    partitions: int | None = None,
    with_totals: bool = False,
) -> DataFrame:
    """``(*group_by, median)``: the exact median of ``value`` per group.

    For an even count it is the mean of the two middle values. NULL values are
    ignored; a group with no other value gives no row. With ``with_totals``
    the result also has ``count`` and ``total``, the number and the exact sum
    of the group's values, from the same pass, so a caller needing count, mean
    and median reads its input once.

    A sketch first brackets each group's middle, so that only the few values near
    it need be put in order. Those are spread like a distributed sort, so a group
    may hold any share of the rows:

    1. a quantile sketch gives two values with the middle between them;
    2. one pass counts the values below the bracket and, value by value, those
       in it (partial aggregates, so a hot value is one row);
    3. the counted values are range-partitioned on (group, value) and saved,
       so each task holds one contiguous slice of the sorted order;
    4. the slice sizes (one row per task and group) tell which slice holds the
       middle ranks, and only those slices are re-read.
    """
    spark = df.sparkSession
    enable_checkpoints(spark)
    # One struct key: it groups, sorts and joins like the columns it holds,
    # and a NULL group column still matches itself in the joins below.
    keys = ["__group"]
    known = df.where(F.col(value).isNotNull()).select(F.struct(*group_by).alias("__group"), F.col(value))
    # The sketch is off by 1 / accuracy of the ranks at most; the bracket leaves twice that on each side.
    margin = 2 / SKETCH_ACCURACY
    ends = F.percentile_approx(value, [0.5 - margin, 0.5 + margin], SKETCH_ACCURACY)
    brackets = known.groupBy(*keys).agg(ends.alias("__ends")).checkpoint()
    placed = join_small(known, brackets, keys)
    # Values outside keep no value of their own: those below are counted as one row with NULL, those above not at all.
    inside = F.col(value).between(F.col("__ends")[0], F.col("__ends")[1])
    side = F.when(inside, 0).when(F.col(value) < F.col("__ends")[0], -1).otherwise(1)
    counted = placed.groupBy(*keys, side.alias("__side"), F.when(inside, F.col(value)).alias(value)).agg(
        F.count(F.lit(1)).alias("__c"), F.sum(value).alias("__part_total")
    )
    # Sorted by side first, each slice lies in one place of the whole order.
    order = [*[F.col(k) for k in keys], F.col("__side"), F.col(value)]
    dealt = counted.repartitionByRange(partitions, *order) if partitions else counted.repartitionByRange(*order)
    ranged = dealt.withColumn("__slice", F.spark_partition_id()).checkpoint()
    per_slice = ranged.groupBy(*keys, "__slice").agg(
        F.sum("__c").alias("__size"), F.sum("__part_total").alias("__part_total")
    )
    running = Window.partitionBy(*keys).orderBy("__slice").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*keys)
    per_slice = (
        per_slice.withColumn("__end", F.sum("__size").over(running))
        .withColumn("__n", F.sum("__size").over(whole))
        .withColumn("__start", F.col("__end") - F.col("__size"))
        .withColumn("__lo", F.floor((F.col("__n") + 1) / 2))
        .withColumn("__hi", F.floor(F.col("__n") / 2) + 1)
    )

    def holds(rank: str):
        return (F.col("__start") < F.col(rank)) & (F.col(rank) <= F.col("__end"))

    targets = per_slice.where(holds("__lo") | holds("__hi")).select(*keys, "__slice", "__start", "__lo", "__hi")
    candidates = join_small(ranged, targets, [*keys, "__slice"])
    within = (
        Window.partitionBy(*keys, "__slice").orderBy("__side", value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    candidates = candidates.withColumn("__rank", F.col("__start") + F.sum("__c").over(within))
    picked = candidates.groupBy(*keys).agg(
        F.min(F.when(F.col("__rank") >= F.col("__lo"), F.col(value))).alias("__lo_value"),
        F.min(F.when(F.col("__rank") >= F.col("__hi"), F.col(value))).alias("__hi_value"),
    )
    median = ((F.col("__lo_value") + F.col("__hi_value")) / 2).cast("double")
    result = picked.select(*keys, median.alias("median"))
    if with_totals:
        totals = per_slice.groupBy(*keys).agg(
            F.sum("__size").cast("long").alias("count"), F.sum("__part_total").alias("total")
        )
        result = result.join(totals, keys)
    extra = ["median", "count", "total"] if with_totals else ["median"]
    return result.select(*[F.col(f"__group.{k}").alias(k) for k in group_by], *extra)


def approx_median(column: str, accuracy: int = 10_000):
    """Aggregate expression for an approximate median that is a value of the group.

    Uses a mergeable quantile sketch, so it runs as a partial aggregate with
    bounded memory per group; the rank error is at most ``count / accuracy``.
    """
    return F.percentile_approx(F.col(column), 0.5, accuracy)
