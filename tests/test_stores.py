import pickle
import uuid
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceWriter, InputPartition, WriterCommitMessage

from ridgeline.plans import logs
from ridgeline.sources.catalog import Store, copy_store, read_stored_table, replace_table
from ridgeline.sources.keyed_table import KeyedTable


@pytest.mark.parametrize("kind", ["parquet", "orc"])
def test_a_table_loaded_twice_holds_its_rows_once(spark, tmp_path, kind):
    rows = spark.createDataFrame([(1, 'a "b", 100%'), (2, "\\é")], "id long, text string")
    for _ in range(2):
        replace_table(rows, f"twice_{kind}", "t", str(tmp_path), format=kind)
    stored = read_stored_table(spark, f"twice_{kind}", "t", str(tmp_path), format=kind)
    assert sorted(stored.collect()) == sorted(rows.collect())


# Texts made up for the test, with everything that a text format could change.
TEXTS = ['a "b"', "\\", '\\"', "x\\", '"', "", "  lead ", "l1\nl2", "l1\r\nl2", "\r", "a,b", "%20 é", None, "null", '""', "\\N", "#x", "\t"]


class RowStore(DataSource):
    """A store behind a connector of its own: pickled rows, and columns without names or types."""

    @classmethod
    def name(cls):
        return "row_store"

    def reader(self, schema):
        return RowReader(self.options["place"])

    def writer(self, schema, overwrite):
        return RowWriter(self.options["place"], overwrite)


class RowReader(DataSourceReader):
    def __init__(self, place):
        self.place = place

    def partitions(self):
        return [InputPartition(name) for name in (Path(self.place) / "current").read_text().split()]

    def read(self, partition):
        yield from pickle.loads((Path(self.place) / partition.value).read_bytes())


class RowWriter(DataSourceWriter):
    def __init__(self, place, overwrite):
        self.place, self.overwrite = place, overwrite

    def write(self, rows):
        name = uuid.uuid4().hex
        (Path(self.place) / name).write_bytes(pickle.dumps([tuple(row) for row in rows]))
        message = WriterCommitMessage()
        message.name = name
        return message

    def commit(self, messages):
        current = Path(self.place) / "current"
        before = current.read_text() if current.exists() and not self.overwrite else ""
        current.write_text(before + " ".join(m.name for m in messages))


@pytest.mark.parametrize("kind", ["csv", "json", "orc", "parquet", "row_store"])
def test_a_copy_equals_its_source_in_any_format(spark, tmp_path, kind):
    texts = spark.createDataFrame([(i, text) for i, text in enumerate(TEXTS)], "id long, text string")
    rows = texts.selectExpr("text AS first", "id", "text", "TIMESTAMP'2024-07-01 04:00:00.123456' AS ts", "CAST(id AS DECIMAL(10, 2)) AS d")
    source = Store("parquet", {"path": str(tmp_path / "source")})
    source.replace(rows)
    (tmp_path / "target").mkdir()
    if kind == "row_store":
        spark.dataSource.register(RowStore)
        target = Store(kind, {"place": str(tmp_path / "target")}, schema=rows.schema)
    else:
        target = Store(kind, {"path": str(tmp_path / "target")})
    for _ in range(2):  # the second copy replaces the first
        copied = copy_store(spark, source, target)
        assert copied.orderBy("id").collect() == rows.orderBy("id").collect() and copied.dtypes == rows.dtypes
    back = copy_store(spark, Store(target.format, target.options, rows.schema), Store("orc", {"path": str(tmp_path / "back")}))
    assert back.orderBy("id").collect() == rows.orderBy("id").collect()


def test_a_lookup_reads_few_files_and_a_busy_key_spans_several(spark, tmp_path):
    hosts = F.when(F.col("id") % 3 == 0, "busy").otherwise(F.concat(F.lit("host"), F.col("id") % 1000))
    rows = spark.range(30_000).select(hosts.alias("host"), F.col("id").cast("string").alias("id"))
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # as with more data: one file for each range
    try:
        replace_table(rows, "clustered", "t", str(tmp_path), cluster_by=["host", "id"])
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    stored = read_stored_table(spark, "clustered", "t", str(tmp_path)).withColumn("file", F.col("_metadata.file_name"))
    files = {row.host: row.n for row in stored.groupBy("host").agg(F.count_distinct("file").alias("n")).collect()}
    assert stored.select("file").distinct().count() == 8
    assert files.pop("busy") > 1 and sum(files.values()) <= len(files) + 8


def test_a_merge_rewrites_only_the_buckets_it_touches(spark, tmp_path):
    path = str(tmp_path / "keyed")
    rows = spark.range(5000).selectExpr("id", "0L AS version", "'old' AS text")
    table = KeyedTable.create(rows, path, ["id"], ["version"], buckets=64)
    files = {p: p.stat().st_mtime_ns for p in (tmp_path / "keyed").rglob("*.parquet")}
    updates = spark.createDataFrame([(i, 1, "new") for i in range(10)] + [(3, -1, "late"), (9000, 0, None)], "id long, version long, text string")
    assert table.merge(updates) == 1
    merged = {row.id: (row.version, row.text) for row in table.read().collect()}
    assert merged == {i: (0, "old") for i in range(5000)} | {i: (1, "new") for i in range(10)} | {9000: (0, None)}
    assert {p: p.stat().st_mtime_ns for p in files} == files  # nothing is changed in place
    assert len(list((tmp_path / "keyed/merges/merge=1").glob("bucket=*"))) <= 11
    assert table.read(merge=0).where("text = 'old'").count() == 5000
    # Merging again changes nothing, and a merge that broke off before its end is not seen.
    table.merge(updates)
    (tmp_path / "keyed/merges/merge=3/bucket=0").mkdir(parents=True)
    again = KeyedTable(spark, path)
    assert {row.id: (row.version, row.text) for row in again.read().collect()} == merged
    assert [row.text for row in again.lookup(id=7).collect()] == ["new"] and again.lookup(id=7000).count() == 0
    with pytest.raises(FileExistsError):
        KeyedTable.create(rows, path, ["id"])


def test_keyed_tables_take_null_keys_repeated_rows_and_no_rows(spark, tmp_path):
    kind = "a string, b int, v int"
    table = KeyedTable.create(spark.createDataFrame([], kind), str(tmp_path / "t"), ["a", "b"], buckets=3)
    assert table.read().count() == 0 and table.merge(spark.createDataFrame([], kind)) == 0
    table.merge(spark.createDataFrame([(None, 1, 5), (None, 1, 5), ("x", None, 6)], kind))
    table.merge(spark.createDataFrame([(None, 1, 7)], kind))
    assert sorted(table.read().collect(), key=str) == [("x", None, 6), (None, 1, 7)]


def test_the_log_table_is_copied_whole(spark, sf0001):
    copied = logs.run_log_table_transfer(spark, sf0001)
    assert sorted(map(str, copied.collect())) == sorted(map(str, logs.run_load_log_table(spark, sf0001).collect()))
