"""Reading the Parquet tables that feed the jobs."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.sources.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder holding one ``<name>.parquet`` per table."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema, never an inferred one.

    A declared schema still lets the Parquet scan prune columns and push filters
    down, so jobs that use two of 21 columns read two.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))


def dataset_tag(tables_dir: str) -> str:
    """Short, stable name for a folder of tables, used to keep the outputs of
    different datasets apart in the shared work folder."""
    absolute = tables_dir if "://" in tables_dir else os.path.abspath(tables_dir)
    base = absolute.rstrip("/").rsplit("/", 1)[-1] or "root"
    digest = hashlib.sha1(absolute.encode("utf-8")).hexdigest()[:10]
    return f"{base}-{digest}"


def table_version(spark: SparkSession, tables_dir: str, name: str) -> str:
    """A short name that changes when a file of the table is added, removed or
    replaced, from the files' names, lengths and modification times."""
    file = ["_metadata.file_name", "_metadata.file_size", "_metadata.file_modification_time"]
    files = spark.read.parquet(table_path(tables_dir, name)).select(*file).distinct()
    count, mixed = files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*files.columns))).first()
    return f"{count}-{(mixed or 0) & 0xFFFFFFFFFFFFFFFF:016x}"
