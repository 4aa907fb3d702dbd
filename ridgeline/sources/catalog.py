"""Named tables in the session catalog, stored under the shared work folder, and
keyed stores that a connector reaches by format and options."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def ensure_namespace(spark: SparkSession, namespace: str, location: str) -> None:
    """Create the namespace (database) when it is missing, its files under ``location``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}` LOCATION '{location}'")


def replace_table(
    df: DataFrame,
    namespace: str,
    table: str,
    location: str,
    cluster_by: Sequence[str] = (),
    format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> str:
    """Replace the contents of ``namespace.table`` with ``df`` and return its name.

    The table's files live at ``location/table`` in ``format``. With
    ``cluster_by`` each file holds one range of those columns in order, and
    Parquet files get a Bloom filter of the first, so a lookup by it reads the few
    files that can hold it. A value with very many rows spans several files, cut
    by the other columns.
    """
    spark = df.sparkSession
    ensure_namespace(spark, namespace, location)
    name = f"`{namespace}`.`{table}`"
    if cluster_by:
        df = df.repartitionByRange(*cluster_by).sortWithinPartitions(*cluster_by)
    writer = df.write.mode("overwrite").format(format)
    if cluster_by and format == "parquet":
        writer = writer.option(f"parquet.bloom.filter.enabled#{cluster_by[0]}", "true")
    writer = writer.options(**(options or {}))
    writer.option("path", f"{location}/{table}").saveAsTable(name)
    return f"{namespace}.{table}"


def read_stored_table(
    spark: SparkSession, namespace: str, table: str, location: str, format: str = "parquet"
) -> DataFrame:
    """Read a stored table by name, registering its files first when this
    session's catalog does not know it yet (for example after a restart)."""
    name = f"`{namespace}`.`{table}`"
    if not spark.catalog.tableExists(f"{namespace}.{table}"):
        ensure_namespace(spark, namespace, location)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} USING {format} LOCATION '{location}/{table}'")
    return spark.table(name)


# Stands for a missing value in CSV files, where an empty field is an empty text.
NULL_MARK = "\x1fnull\x1f"

# Formats that keep text only, with the options under which every value comes back as it was.
TEXT_FORMATS = {
    "csv": {
        "header": "true", "multiLine": "true", "lineSep": "\n", "escape": '"', "nullValue": NULL_MARK,
        "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    },
    "json": {
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    },
}


@dataclass(frozen=True)
class Store:
    """A keyed store as Spark's readers and writers reach it: files at a ``path``,
    or a table behind a connector, by format and options.

    ``schema`` names and types the columns where the store itself does not; a
    text format needs one to be read.
    """

    format: str
    options: Mapping[str, str]
    schema: StructType | None = None

    def _options(self, empty: str) -> dict[str, str]:
        """The options, with how a CSV file shows an empty text."""
        texts = {"emptyValue": empty} if self.format == "csv" else {}
        return texts | TEXT_FORMATS.get(self.format, {}) | dict(self.options)

    def read(self, spark: SparkSession) -> DataFrame:
        reader = spark.read.format(self.format).options(**self._options(empty=""))
        return (reader if self.schema is None else reader.schema(self.schema)).load()

    def replace(self, rows: DataFrame) -> None:
        """Make ``rows`` the store's contents."""
        rows.write.format(self.format).options(**self._options(empty='""')).mode("overwrite").save()


def copy_store(spark: SparkSession, source: Store, target: Store) -> DataFrame:
    """Replace the contents of one keyed store with those of another and return
    them as read back, with the source's columns and their types."""
    rows = source.read(spark)
    target.replace(rows)
    if target.schema is None and target.format in TEXT_FORMATS:
        target = replace(target, schema=rows.schema)
    copied = target.read(spark)
    return copied.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in rows.schema])
