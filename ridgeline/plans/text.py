"""Word frequencies over a body of text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.functions.text import WORD_SEPARATORS, words
from ridgeline.operators.layout import spread
from ridgeline.sources.files import read_text_lines
from ridgeline.sources.sinks import write_text_lines
from ridgeline.sources.tables import dataset_tag, read_table
from ridgeline.sources.workspace import work_path


def word_count(
    texts: DataFrame, column: str = "body", pattern: str = WORD_SEPARATORS, partitions: int | None = None
) -> DataFrame:
    """``(word, count)``: how often each token occurs across ``column``.

    Each row is lower-cased and split at runs of separators; empty tokens are
    dropped and NULL text contributes nothing. The count is a partial aggregate
    per task before the shuffle, so a very common word costs one row per task.
    Tokenizing is the costly step, so the text column is spread over the
    cluster's cores first when the scan yields fewer tasks. ``partitions`` is
    the number of tasks that texts have been dealt out to, if they have.
    """
    dealt = spread(texts.select(column), partitions=partitions)
    tokens = dealt.select(F.explode(words(F.col(column), pattern)).alias("word"))
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def write_word_counts(counts: DataFrame, path: str) -> str:
    """Text lines ``word count``, sorted by word."""
    return write_text_lines(counts, path, ["word", "count"], sep=" ", order_by=["word"])


def read_word_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read back what :func:`write_word_counts` wrote. Words never hold a space."""
    parts = F.split(F.col("value"), " ")
    return spark.read.text(path).select(
        F.get(parts, 0).alias("word"), F.get(parts, 1).cast("long").alias("count")
    )


def file_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`word_count` of a folder of text files, gzip ones included. One
    such file is read by one task, so its lines are dealt out before counting,
    to as many tasks as a shuffle has."""
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    lines = read_text_lines(spark, folder, min_partitions=tasks)
    return word_count(lines.select("line"), column="line", partitions=tasks)


def run_document_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the words of every document of the text corpus (``documents``,
    prose in several languages) and keep the sorted text report."""
    counts = word_count(read_table(spark, tables_dir, "documents").select("text"), column="text")
    out = write_word_counts(counts, work_path(spark, "out", dataset_tag(tables_dir), "document_word_count"))
    return read_word_counts(spark, out)


def run_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the words of every comment body and keep the sorted text report."""
    counts = word_count(read_table(spark, tables_dir, "comments").select("body"))
    out = write_word_counts(counts, work_path(spark, "out", dataset_tag(tables_dir), "word_count"))
    return read_word_counts(spark, out)


# DuckDB statements over the ``comments`` and ``documents`` tables that state
# what word_count and document_word_count return.
WORD_COUNT_SQL = r"""
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_split_to_array(lower(body), '[[:punct:]\t\n\x0b\f\r\x1c-\x1f\x{85}\p{Z}]+')) AS word
      FROM comments)
WHERE word <> ''
GROUP BY word
"""

DOCUMENT_WORD_COUNT_SQL = r"""
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_split_to_array(lower(text), '[[:punct:]\t\n\x0b\f\r\x1c-\x1f\x{85}\p{Z}]+')) AS word
      FROM documents)
WHERE word <> ''
GROUP BY word
"""
