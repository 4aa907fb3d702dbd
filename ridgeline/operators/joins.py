"""Joins of a large table with a smaller one, safe under skewed keys.

A broadcast hash join never shuffles the large side, so a hot key costs
nothing, but it is only safe when the small side's size is known. These helpers
count the small side first (a cheap aggregate) and broadcast it only under a
row bound. Above the bound they shuffle, splitting only the large side's hot
keys into as many pieces as their row counts need; salting every key is the
last resort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.sources.workspace import enable_checkpoints

# Largest number of rows sent to every executor. The dimension tables joined
# here are narrow (a key and a few short columns), so this stays well below the
# executors' broadcast memory.
DEFAULT_BROADCAST_ROWS = 2_000_000

# Number of pieces a key of the large side is split into when salting.
DEFAULT_SALT_BUCKETS = 16

# A key of the large side with at least this many rows is hot and is split
# into pieces. There are at most total rows / this many
# hot keys, which bounds what is broadcast.
DEFAULT_HOT_KEY_ROWS = 1_000_000

_SALT = "__salt"

# Name of the salt column that split_hot_rows and copy_for_hot_rows add.
SALT = _SALT

# Join types that keep every row of the large side and nothing else of the small side.
_LARGE_SIDE_JOINS = ("inner", "left", "left_outer", "leftouter", "left_semi", "leftsemi", "left_anti", "leftanti")


def fits_broadcast(small: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """Whether ``small`` has at most ``max_rows`` rows, counted by one Spark job."""
    return small.count() <= max_rows


def salted_join(
    large: DataFrame,
    small: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    buckets: int = DEFAULT_SALT_BUCKETS,
    salt_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Shuffle join where every key of ``large`` is split over ``buckets`` tasks.

    Each large row gets a salt from a hash of its own columns (repeatable, so a
    retried task salts the same way), and each small row is copied once per
    salt. Valid for joins that keep the large side's rows (inner, left, semi,
    anti), where every large row meets exactly one copy of its partner.
    """
    if how not in _LARGE_SIDE_JOINS:
        raise ValueError(f"salting keeps the large side's rows; join type {how!r} is not supported")
    hashed = [F.col(c) for c in (salt_columns or large.columns)]
    salted_large = large.withColumn(_SALT, F.pmod(F.xxhash64(*hashed), F.lit(buckets)))
    salted_small = small.withColumn(_SALT, F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    return salted_large.join(salted_small, [*on, _SALT], how).drop(_SALT)


def hot_key_pieces(
    large: DataFrame,
    keys: Sequence[str],
    hot_key_rows: int = DEFAULT_HOT_KEY_ROWS,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame | int | None:
    """``(*keys, __pieces)`` for each key of ``large`` with at least
    ``hot_key_rows`` rows: ``ceil(rows / hot_key_rows)``, computed once and
    saved. ``None`` when no key is hot. With more hot keys than
    ``max_broadcast_rows`` the number of pieces that every key is split into."""
    if not _may_have_hot_keys(large, hot_key_rows):
        return None
    hot = _hot_keys(large, keys, hot_key_rows)
    count = hot.count()
    if count > max_broadcast_rows:
        return DEFAULT_SALT_BUCKETS
    return hot if count else None


def _may_have_hot_keys(large: DataFrame, hot_key_rows: int) -> bool:
    """False when ``large`` has fewer than ``hot_key_rows`` rows in all, so no
    key can be hot."""
    return large.count() >= hot_key_rows


def _hot_keys(large: DataFrame, keys: Sequence[str], hot_key_rows: int) -> DataFrame:
    enable_checkpoints(large.sparkSession)
    return (
        large.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("__rows"))
        .where(F.col("__rows") >= hot_key_rows)
        .select(*keys, F.ceil(F.col("__rows") / hot_key_rows).cast("int").alias("__pieces"))
        .checkpoint()
    )


def split_hot_rows(large: DataFrame, hot: DataFrame | int | None, keys: Sequence[str]) -> DataFrame:
    """Add ``__salt``: for a hot key a piece number from a hash of the row, else 0."""
    if hot is None:
        return large.withColumn(_SALT, F.lit(0))
    row_hash = F.xxhash64(*[F.col(c) for c in large.columns])
    if isinstance(hot, int):
        return large.withColumn(_SALT, F.pmod(row_hash, F.lit(hot)).cast("int"))
    pieces = F.coalesce(F.col("__pieces"), F.lit(1))
    salt = F.pmod(row_hash, pieces).cast("int")
    return large.join(F.broadcast(hot), list(keys), "left").withColumn(_SALT, salt).drop("__pieces")


def copy_for_hot_rows(small: DataFrame, hot: DataFrame | int | None, keys: Sequence[str]) -> DataFrame:
    """Add ``__salt``: a row of a hot key is copied once per piece, others get 0."""
    if hot is None:
        return small.withColumn(_SALT, F.lit(0))
    if isinstance(hot, int):
        return small.withColumn(_SALT, F.explode(F.sequence(F.lit(0), F.lit(hot - 1))))
    pieces = F.coalesce(F.col("__pieces"), F.lit(1))
    copies = small.join(F.broadcast(hot), list(keys), "left")
    return copies.withColumn(_SALT, F.explode(F.sequence(F.lit(0), pieces - 1))).drop("__pieces")


def skew_split_join(
    large: DataFrame,
    small: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    hot_key_rows: int = DEFAULT_HOT_KEY_ROWS,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    salt_buckets: int = DEFAULT_SALT_BUCKETS,
) -> DataFrame:
    """Shuffle join in which only the hot keys of ``large`` are split.

    Rows per key of ``large`` are counted first (a partial aggregate over the
    key columns only). A key with ``r >= hot_key_rows`` rows is hot and is
    split into ``ceil(r / hot_key_rows)`` pieces: each of its large rows gets
    a piece number from a hash of the row, and its rows of ``small`` are
    copied once per piece. Every other key joins as in a plain shuffle join.
    So no task receives much more than ``hot_key_rows`` rows of one key, and
    ``small`` grows by at most ``rows(large) / hot_key_rows`` copies. The hot
    key list, at most that long, is broadcast after a count; if it is still
    too long the join is salted uniformly. Valid for joins that keep the large
    side's rows (inner, left, semi, anti).
    """
    if how not in _LARGE_SIDE_JOINS:
        raise ValueError(f"the skew split keeps the large side's rows; join type {how!r} is not supported")
    keys = list(on)
    if not _may_have_hot_keys(large, hot_key_rows):
        return large.join(small, keys, how)
    hot = _hot_keys(large, keys, hot_key_rows)
    if hot.isEmpty():
        return large.join(small, keys, how)
    if not fits_broadcast(hot, max_broadcast_rows):
        return salted_join(large, small, keys, how, salt_buckets)
    split_large = split_hot_rows(large, hot, keys)
    split_small = copy_for_hot_rows(small, hot, keys)
    return split_large.join(split_small, [*keys, _SALT], how).drop(_SALT)


def join_small(
    large: DataFrame,
    small: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    salt_buckets: int = DEFAULT_SALT_BUCKETS,
    hot_key_rows: int = DEFAULT_HOT_KEY_ROWS,
) -> DataFrame:
    """Join ``large`` with ``small``: broadcast when ``small`` is proven small,
    otherwise a shuffle join with its hot keys split off (:func:`skew_split_join`)."""
    if fits_broadcast(small, max_broadcast_rows):
        return large.join(F.broadcast(small), list(on), how)
    return skew_split_join(large, small, on, how, hot_key_rows, max_broadcast_rows, salt_buckets)
