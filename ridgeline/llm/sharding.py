"""Distributing documents over shards of nearly equal size.

Documents are ordered by a hash of their text, so equal texts lie side by side,
and the order is cut into ranges at sampled splitters: a row's chance of being
sampled grows with its size, so quantiles of the sample cut off similar numbers
of bytes. The ranges are measured, those that turn out too large are cut again,
and the exact sizes then fix where one shard ends and the next begins.

Texts whose copies hold more than a small part of a shard, in bytes or in rows,
are kept out of the ranges. They are few by definition. They are placed first,
each with all its copies in the emptiest shard; only a text with more copies
than one shard can take is divided. The ranges then fill what is left, so the
shards end within about the size of one such text of each other.

Defined cases: a null text has no bytes; every row adds one byte. Copies of a
text share a shard unless they alone overfill it. Rows with a null id, repeated
rows and ties are ordered by everything known of them. An empty table gives an
empty result. Other columns play no part.
"""

from __future__ import annotations

import bisect
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridgeline.llm.common import read_corpus, stored

SHARDS = 16

# A text is placed on its own when its copies have this part of a shard's fair share.
PARTS_PER_SHARD = 100

# Ranges per shard at least, the most rows that a range holds on average, and sampled rows per range.
RANGES_PER_SHARD = 16
ROWS_PER_RANGE = 2_000_000
SAMPLES_PER_RANGE = 32


def sized_rows(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, size, text_crc32, key, spread)``: what sharding needs of each row."""
    data = F.coalesce(F.col(text_column).cast("binary"), F.lit(b""))
    return docs.select(
        F.col(id_column).alias("doc_id"),
        (F.octet_length(data) + 1).cast("long").alias("size"),
        F.crc32(data).alias("text_crc32"),
        F.xxhash64(data).alias("key"),
        F.monotonically_increasing_id().alias("row"),
    ).withColumn("spread", F.xxhash64("doc_id", "row"))


def sampled_splitters(rows: DataFrame, total: int, ranges: int) -> list[int]:
    """Keys that cut ``rows``, of ``total`` bytes, into about ``ranges`` parts of similar size."""
    wanted = ranges * SAMPLES_PER_RANGE
    unit = (F.pmod("spread", F.lit(1 << 30)) + F.lit(0.5)) / (1 << 30)
    chosen = rows.where(unit < F.col("size") * wanted / total).select("key").collect()
    keys = sorted(row["key"] for row in chosen)
    return sorted({keys[len(keys) * i // ranges] for i in range(1, ranges)}) if keys else []


def range_number(splits: list[int]):
    """Column function: how many of the sorted ``splits`` are at most the key."""
    import numpy as np

    bounds = np.array(splits, dtype="int64")

    @F.pandas_udf("long")
    def number(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, keys.to_numpy("int64"), side="right"))

    return number


def balanced_ranges(rows: DataFrame, total: int, ranges: int) -> tuple[list[int], dict[int, int]]:
    """Splitters of ``rows(key, size)`` and the bytes of each range between
    them. Ranges of more than twice the mean are cut again as long as they hold
    several keys."""
    splits = sampled_splitters(rows, total, ranges)
    settled: set[tuple] = set()
    while True:
        numbered = rows.withColumn("range", range_number(splits)("key"))
        found = numbered.groupBy("range").agg(F.sum("size").alias("bytes"), F.min("key").alias("low"), F.max("key").alias("high"))
        sizes = {row["range"]: row for row in found.collect()}
        large = {n: r for n, r in sizes.items() if r["bytes"] > 2 * total / ranges and r["low"] < r["high"]}
        large = {n: r for n, r in large.items() if (r["low"], r["high"]) not in settled}
        if not large:
            return splits, {n: row["bytes"] for n, row in sizes.items()}
        settled |= {(r["low"], r["high"]) for r in large.values()}
        excess = numbered.where(F.col("range").isin(list(large)))
        held = sum(r["bytes"] for r in large.values())
        splits = sorted({*splits, *sampled_splitters(excess, held, 2 * -(-held * ranges // total))})


def place_frequent(groups: list[tuple[int, int, int]], total: int, shards: int) -> tuple[dict[int, list[int]], list[int]]:
    """Put the frequent texts ``(key, bytes, rows)`` into the emptiest shards,
    largest first: the shards of each key (several for one that needs more than
    a shard's share), and the bytes that every shard then has."""
    used, places = [0] * shards, {}
    for key, size, _ in sorted(groups, key=lambda g: (-g[1], g[0])):
        pieces = min(shards, -(-size * shards // total))
        chosen = sorted(range(shards), key=lambda s: (used[s], s))[:pieces]
        for shard in chosen:
            used[shard] += size // pieces
        places[key] = chosen
    return places, used


def shard_documents(
    docs: DataFrame, shards: int = SHARDS, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``(doc_id, size, text_crc32, shard, slot)`` for every row; slots count
    the rows of a shard from 0 without gaps."""
    rows = stored(sized_rows(docs, id_column, text_column), "sized-rows")
    total, count = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count(F.lit(1))).first()
    parts = shards * PARTS_PER_SHARD
    copies = rows.groupBy("key").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    # Fewer than 2 * parts texts can pass: each has a fixed part of all bytes or of all rows.
    large = copies.where((F.col("bytes") * parts > total) | ((F.col("rows") * parts > count) & (F.col("rows") > 1)))
    groups = [tuple(row) for row in large.collect()]
    places, used = place_frequent(groups, total, shards)

    chosen = rows.sparkSession.createDataFrame(
        [(key, shard_list) for key, shard_list in places.items()], "key long, places array<int>"
    )
    marked = rows.join(F.broadcast(chosen), "key", "left")
    # Rows per range: copies of a frequent text are cut into ranges of their own by a hash.
    alone = marked.where(F.col("places").isNotNull()).withColumn("piece", F.pmod("spread", F.size("places")).cast("int"))
    ranges = max(shards * RANGES_PER_SHARD, -(-count // ROWS_PER_RANGE))
    share = max(1, count // ranges)
    chunk_counts = {key: max(1, -(-rows_of_key // share)) for key, _, rows_of_key in groups}
    chunks = rows.sparkSession.createDataFrame(list(chunk_counts.items()), "key long, chunks long")
    settled = alone.join(F.broadcast(chunks), "key").select(
        "doc_id", "size", "text_crc32", "key", "spread",
        F.get("places", "piece").alias("shard"),
        (-1 - F.pmod(F.xxhash64("spread"), "chunks")).alias("range"),
    )

    others = marked.where(F.col("places").isNull()).drop("places")
    if any(len(shard_list) > 1 for shard_list in places.values()):
        # The pieces of a divided text differ a little, and the ranges make up for it.
        held = dict(settled.groupBy("shard").agg(F.sum("size")).collect())
        used = [held.get(shard, 0) for shard in range(shards)]
    rest = total - sum(size for _, size, _ in groups)
    splits, sizes = balanced_ranges(others, max(rest, 1), ranges) if rest else ([], {})
    starts = dict(zip(sorted(sizes), accumulate((sizes[n] for n in sorted(sizes)), initial=0)))
    # Room left in each shard, raised or lowered together so that the ranges fill it exactly.
    room = _level(used, rest)
    ends = list(accumulate(room))
    offsets = rows.sparkSession.createDataFrame(list(starts.items()), "range long, before long")
    same_range = Window.partitionBy("range").orderBy("key")
    # Copies of a text are peers in this order, so they get the same end and stay together.
    until = F.col("before") + F.sum("size").over(same_range)
    number = range_number(splits)("key")
    ranged = others.withColumn("range", number).join(F.broadcast(offsets), "range").withColumn("until", until)
    shard = sum((F.col("until") > F.lit(end)).cast("int") for end in ends[:-1]) if shards > 1 else F.lit(0)
    filled = ranged.select("doc_id", "size", "text_crc32", "key", "spread", shard.alias("shard"), "range")

    placed = stored(settled.unionByName(filled), "sharded-rows")
    return _with_slots(placed)


def _level(used: list[int], rest: int) -> list[int]:
    """How much of ``rest`` each shard takes so that all end as equal as can be."""
    low, high = 0, max(used) + rest + 1
    while low < high:
        level = (low + high) // 2
        if sum(max(0, level - u) for u in used) < rest:
            low = level + 1
        else:
            high = level
    return [max(0, low - u) for u in used]


def _with_slots(placed: DataFrame) -> DataFrame:
    """Number the rows of every shard: those of one range and key part in one
    task, shifted by the rows that the shard has in earlier parts."""
    part = ["shard", "range", "bucket"]
    # Frequent texts share range numbers below zero, told apart by their key.
    keyed = placed.withColumn("bucket", F.when(F.col("range") < 0, F.col("key")).otherwise(F.lit(0)))
    counts = keyed.groupBy(*part).agg(F.count(F.lit(1)).alias("rows"))
    before = F.sum("rows").over(Window.partitionBy("shard").orderBy("range", "bucket")) - F.col("rows")
    # One row for each shard and range; both numbers are bounded.
    offsets = counts.select(*part, before.alias("before"))
    place = F.row_number().over(Window.partitionBy(*part).orderBy("key", "spread", "doc_id"))
    return keyed.withColumn("place", place).join(F.broadcast(offsets), part).select(
        "doc_id", "size", "text_crc32", F.col("shard").cast("int"), (F.col("before") + F.col("place") - 1).alias("slot")
    )


def write_shards(docs: DataFrame, placed: DataFrame, path: str, id_column: str = "doc_id") -> None:
    """Write ``docs`` as one folder per shard, in the order of the slots.

    ``placed`` is the result of :func:`shard_documents`; ids must be unique.
    """
    places = placed.select(F.col("doc_id").alias(id_column), "shard", "slot")
    docs.join(places, id_column).repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def run_shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document in 16 shards of nearly equal bytes."""
    placed = shard_documents(read_corpus(spark, tables_dir))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
