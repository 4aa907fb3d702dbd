"""Spreading rows over the cluster's cores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spread(df: DataFrame, min_partitions: int | None = None, partitions: int | None = None) -> DataFrame:
    """Round-robin the rows over at least ``min_partitions`` tasks (default: the
    cluster's core count) when the scan yields fewer.

    A few large or unsplittable files (gzip text, one big Parquet row group)
    leave CPU-heavy per-row work such as regex parsing on one task. On a large
    input the scan already has more splits than cores and nothing is added.
    Call it after selecting the needed columns, so the shuffle carries only them.

    Give ``partitions`` when the rows have already been dealt out to a known
    number of tasks: to count them, Spark would run all shuffles before this step.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if (partitions or df.rdd.getNumPartitions()) < target:
        return df.repartition(target)
    return df


def training_partitions(df: DataFrame, rows: int, rows_per_partition: int = 50_000) -> DataFrame:
    """Coalesce a training set to about one partition per ``rows_per_partition``
    rows, never more than it has.

    Iterative fits (boosted trees, L-BFGS) run one Spark job per step, and each
    job pays a fixed cost per task; a small training set spread over many
    post-shuffle partitions spends its time on that overhead. Large training
    sets keep all their partitions. Coalescing needs no shuffle.
    """
    current = df.rdd.getNumPartitions()
    wanted = max(1, min(current, -(-rows // rows_per_partition)))
    return df.coalesce(wanted) if wanted < current else df


# Largest number of copies one task regenerates from a count.
EXPANSION_CHUNK = 100_000


def expand_counts(df: DataFrame, count: str, index: str, chunk: int = EXPANSION_CHUNK) -> DataFrame:
    """Repeat each row ``count`` times, numbering the copies 1..count in ``index``.

    A count is first cut into chunks of at most ``chunk`` copies and the
    chunks are spread over tasks by hash, so a group with a third of all rows
    is regenerated by many tasks rather than one. ``count`` is dropped.
    """
    columns = [c for c in df.columns if c != count]
    chunks = df.withColumn(
        "__chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col(count) - 1) / chunk).cast("long")))
    ).repartition(*[F.col(c) for c in columns], F.col("__chunk"))
    first = F.col("__chunk") * chunk + 1
    last = F.least(F.col(count).cast("long"), (F.col("__chunk") + 1) * chunk)
    return chunks.withColumn(index, F.explode(F.sequence(first, last))).select(*columns, index)
