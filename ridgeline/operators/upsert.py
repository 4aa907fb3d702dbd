"""Keyed merges: the newest version of each key wins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, keys: Sequence[str], version: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``version`` tuple.

    Rows equal in key and version must be identical (exact repeats), so the
    winner is unique. ``row_number() == 1`` is planned with a partial group
    limit before the shuffle, so repeats of one key are cut down per task.
    """
    order = [F.col(c).desc_nulls_last() for c in version]
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__pick", F.row_number().over(window)).where(F.col("__pick") == 1).drop("__pick")


def upsert_by_key(
    base: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    version: Sequence[str] = (),
) -> DataFrame:
    """Merge ``updates`` into ``base``: a key present in both takes the update.

    With ``version`` columns the greatest version wins whichever side it is on,
    and on equal versions the update wins. Merging the same rows in any split
    into base and updates gives the same table, and merging a result into
    itself changes nothing.
    """
    columns = base.columns
    tagged = base.withColumn("__side", F.lit(0)).unionByName(updates.select(*columns).withColumn("__side", F.lit(1)))
    return latest_by_key(tagged, keys, [*version, "__side"]).select(*columns)
