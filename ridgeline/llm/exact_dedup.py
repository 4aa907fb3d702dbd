"""Exact deduplication of texts with very frequent texts split off.

Equal texts have equal SHA-256 digests. Most digests are rare and meet in an
ordinary shuffle. A few can be so frequent (boilerplate, empty texts) that one
task would get a large part of all rows, so those are found first: every task
keeps Misra-Gries counters over its digests, the merged counters name at most
``counters + 1`` candidates, and an exact count verifies them. The verified
winners (digest, row that stays, group size) are broadcast, and their rows are
settled where they lie.

Defined cases: a null text equals the empty text. Of equal texts the largest
``doc_id`` stays; a null id is smaller than any other. Where whole rows repeat,
exactly one of them is kept. An empty table gives an empty result. Columns
other than the id and the text play no part.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridgeline.llm.common import read_corpus, stored

# Misra-Gries counters per task. Digests with at least 2 / COUNTERS of all rows are always found.
COUNTERS = 65_536

# Groups smaller than this are no burden for one task and always take the shuffle.
LEAST_FREQUENT = 64


def merge_counts(counts: pd.Series, more: pd.Series, counters: int) -> pd.Series:
    """Add ``more`` to Misra-Gries ``counts`` and return at most ``counters``
    of them: when there are more, all are lowered by the first that has no place."""
    counts = counts.add(more, fill_value=0).astype("int64")
    if len(counts) > counters:
        counts = counts - counts.nlargest(counters + 1).iloc[-1]
    return counts[counts > 0]


def frequent_keys(keys: DataFrame, counters: int = COUNTERS, least: int = LEAST_FREQUENT) -> DataFrame:
    """``(key, at_least)`` for keys (longs, column ``key``) that may be frequent.

    Every key with at least ``max(2 * rows / counters, least + rows / counters)``
    rows is among them, and there are never more than ``2 * counters + 2``. A
    frequent key holds its part of the rows in some tasks at least, so a task hands
    on only keys with half that part of its own rows.
    """
    rows = keys.count()
    threshold = max(least, rows / (counters + 1))

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, own = pd.Series(dtype="int64"), 0
        for batch in batches:
            counts = merge_counts(counts, batch["key"].value_counts(), counters)
            own += len(batch)
        counts = counts[counts * 2 * rows >= threshold * own]
        yield pd.DataFrame({"key": counts.index.astype("int64"), "at_least": counts.to_numpy("int64")})

    summaries = keys.select("key").mapInPandas(summarise, "key long, at_least long")
    return summaries.groupBy("key").agg(F.sum("at_least").alias("at_least")).where(F.col("at_least") >= threshold / 2)


def text_digest(text: str) -> F.Column:
    """SHA-256 of a text's UTF-8 bytes, as binary; null counts as empty."""
    return F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")).cast("binary"), 256))


def frequent_digests(
    digests: DataFrame, counters: int = COUNTERS, least: int = LEAST_FREQUENT
) -> DataFrame:
    """The verified frequent digests of ``digests(doc_id, row, digest)``, each
    with the greatest (doc_id, row) and the exact group size."""
    keyed = digests.withColumn("key", F.xxhash64("digest"))
    candidates = frequent_keys(keyed, counters, least)
    return (
        keyed.join(F.broadcast(candidates.select("key")), "key", "left_semi")
        .groupBy("digest")
        .agg(F.max(F.struct("doc_id", "row")).alias("winner"), F.count(F.lit(1)).alias("group_size"))
    )


def exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    counters: int = COUNTERS,
    least: int = LEAST_FREQUENT,
) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256)``, one row per row of ``docs``."""
    digests = stored(
        docs.select(
            F.col(id_column).alias("doc_id"),
            F.monotonically_increasing_id().alias("row"),
            text_digest(text_column).alias("digest"),
        ),
        "digests",
    )
    winners = stored(frequent_digests(digests, counters, least), "frequent-digests")
    group = Window.partitionBy("digest")
    frequent = digests.join(F.broadcast(winners), "digest")
    others = digests.join(F.broadcast(winners.select("digest")), "digest", "left_anti").select(
        "digest",
        "doc_id",
        "row",
        F.max(F.struct("doc_id", "row")).over(group).alias("winner"),
        F.count(F.lit(1)).over(group).alias("group_size"),
    )
    return frequent.unionByName(others).select(
        "doc_id",
        F.col("winner.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("winner.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    counters: int = COUNTERS,
    least: int = LEAST_FREQUENT,
) -> DataFrame:
    """The rows of ``docs``, with all their columns, of which one per text stays.

    Copies of a frequent text other than the one that stays are removed before
    any row moves; the rest are compared in one shuffle by digest.
    """
    keyed = docs.withColumn("__digest", text_digest(text_column))
    narrow = keyed.select(F.col(id_column).alias("doc_id"), F.lit(0).alias("row"), F.col("__digest").alias("digest"))
    winners = stored(frequent_digests(stored(narrow, "digests"), counters, least), "frequent-digests").select(
        F.col("digest").alias("__digest"), F.col("winner.doc_id").alias("__keep"), F.lit(True).alias("__frequent")
    )
    remaining = (
        keyed.join(F.broadcast(winners), "__digest", "left")
        .where(F.col("__frequent").isNull() | F.col(id_column).eqNullSafe(F.col("__keep")))
        .withColumn(
            "__place",
            F.row_number().over(Window.partitionBy("__digest").orderBy(F.col(id_column).desc_nulls_last())),
        )
    )
    return remaining.where(F.col("__place") == 1).select(*[F.col(f"`{c}`") for c in docs.columns])


def run_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which row of ``documents`` stays for every text."""
    return exact_duplicates(read_corpus(spark, tables_dir))
