"""Readers for the raw file formats the jobs were designed around.

Text files (plain or gzip) become ``(file_name, line)`` rows, JSON lines and
headerless CSV are read with a declared schema. The source file name comes from
the hidden ``_metadata`` column, which, unlike ``input_file_name()``, is
deterministic and so does not block filter pushdown.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_text_lines(spark: SparkSession, path: str, min_partitions: int | None = None) -> DataFrame:
    """Lines of text files as ``(file_name, line)``.

    gzip files cannot be split, so one large file is one task; ``min_partitions``
    spreads the lines over more tasks right after the scan.
    """
    df = spark.read.text(path).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line")
    )
    return df.repartition(min_partitions) if min_partitions else df


def read_json_lines(spark: SparkSession, path: str, schema: StructType, mode: str = "PERMISSIVE") -> DataFrame:
    """JSON-lines records with a declared schema; a bad field is NULL in permissive mode."""
    return spark.read.schema(schema).option("mode", mode).json(path)


def read_headerless_csv(spark: SparkSession, path: str, schema: StructType, mode: str = "PERMISSIVE") -> DataFrame:
    """Headerless CSV with a declared schema."""
    return spark.read.schema(schema).option("header", False).option("mode", mode).csv(path)
