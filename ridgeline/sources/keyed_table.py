"""A stored table with one row per key, merged bucket by bucket.

Rows lie in a fixed number of buckets by a hash of their key. A merge reads and
rewrites only the buckets that its updates fall into, so a small update of a large
table costs little. Nothing is changed in place: each merge writes its buckets to
a folder of its own, then one small file that names the folder of every bucket.
A reader follows the newest such file, so it sees a merge whole or not at all, and
a merge that broke off leaves no trace in the table. Older states stay readable.

    <path>/merges/merge=3/bucket=17/part-...    rows of bucket 17 since merge 3
    <path>/states/merge=3/part-...              the folder of every bucket after merge 3

One merge at a time may run on a table.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridgeline.operators.upsert import latest_by_key, upsert_by_key
from ridgeline.sources.workspace import path_exists

# Rows that a bucket of a new table holds on average.
BUCKET_ROWS = 5_000_000

_STATE = "keys array<string>, version array<string>, buckets int, fields string, folders map<int,int>"


class KeyedTable:
    """The table at ``path``; see :meth:`create` for a new one."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    @classmethod
    def create(
        cls, rows: DataFrame, path: str, keys: Sequence[str], version: Sequence[str] = (), buckets: int | None = None
    ) -> KeyedTable:
        """Store ``rows``, of equal keys the one with the greatest ``version``,
        in a new table. ``buckets`` follows from the number of rows by default."""
        table = cls(rows.sparkSession, path)
        if table.exists():
            raise FileExistsError(f"{path} holds a keyed table already")
        count = buckets or max(1, -(-rows.count() // BUCKET_ROWS))
        newest = latest_by_key(rows, keys, version or keys)
        table._write(0, newest, range(count), {}, list(keys), list(version), count, rows.schema.json())
        return table

    def exists(self) -> bool:
        return path_exists(self.spark, f"{self.path}/states")

    def _state(self, merge: int | None = None) -> dict:
        """The newest state, or the one after ``merge``."""
        states = self.spark.read.schema(f"{_STATE}, merge int").parquet(f"{self.path}/states")
        if merge is not None:
            states = states.where(F.col("merge") == merge)
        return states.orderBy(F.desc("merge")).first().asDict()

    def _bucket(self, keys: Sequence[str], buckets: int) -> Column:
        return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")

    def _schema(self, state: dict) -> StructType:
        return StructType.fromJson(json.loads(state["fields"]))

    def _read(self, state: dict, buckets: Sequence[int]) -> DataFrame:
        folders = state["folders"] or {}
        held = [f"{self.path}/merges/merge={folders[b]}/bucket={b}" for b in buckets if b in folders]
        schema = self._schema(state)
        if not held:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*held)

    def read(self, merge: int | None = None) -> DataFrame:
        """All rows, as they are now or were after ``merge``."""
        state = self._state(merge)
        return self._read(state, range(state["buckets"]))

    def lookup(self, **key) -> DataFrame:
        """The row of one key, read from its bucket alone."""
        state = self._state()
        fields = self._schema(state)
        wanted = [F.lit(key[k]).cast(fields[k].dataType).alias(k) for k in state["keys"]]
        bucket = self.spark.range(1).select(*wanted).select(self._bucket(state["keys"], state["buckets"])).first()[0]
        rows = self._read(state, [bucket])
        for name in state["keys"]:
            rows = rows.where(F.col(name).eqNullSafe(F.lit(key[name])))
        return rows

    def merge(self, updates: DataFrame) -> int:
        """Bring ``updates`` in and return the number of the merge. A key present
        on both sides takes the greater version, on equal ones the update."""
        state = self._state()
        keys, version, buckets = state["keys"], state["version"], state["buckets"]
        bucket = self._bucket(keys, buckets)
        # At most one row for each bucket.
        touched = sorted(row[0] for row in updates.select(bucket).distinct().collect())
        if not touched:
            return state["merge"]
        merged = upsert_by_key(self._read(state, touched), latest_by_key(updates, keys, version or keys), keys, version)
        number = state["merge"] + 1
        self._write(number, merged, touched, dict(state["folders"]), keys, version, buckets, state["fields"])
        return number

    def _write(
        self, merge: int, rows: DataFrame, touched: Sequence[int], folders: dict[int, int],
        keys: list[str], version: list[str], buckets: int, fields: str,
    ) -> None:
        folder = f"{self.path}/merges/merge={merge}"
        placed = rows.withColumn("bucket", self._bucket(keys, buckets)).repartition("bucket")
        # What an earlier attempt at this merge left is replaced.
        placed.write.mode("overwrite").partitionBy("bucket").parquet(folder)
        folders |= {bucket: merge for bucket in touched if path_exists(self.spark, f"{folder}/bucket={bucket}")}
        state = self.spark.createDataFrame([(keys, version, buckets, fields, folders)], _STATE)
        state.coalesce(1).write.mode("overwrite").parquet(f"{self.path}/states/merge={merge}")
