"""Comment score analytics: community means, routing by polarity, scores
relative to the community mean, validation and keyed de-duplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from ridgeline.operators.joins import DEFAULT_BROADCAST_ROWS, DEFAULT_HOT_KEY_ROWS, fits_broadcast, skew_split_join
from ridgeline.operators.upsert import latest_by_key, upsert_by_key
from ridgeline.sources.catalog import replace_table
from ridgeline.sources.schemas import COMMENTS
from ridgeline.sources.sinks import write_csv, write_json_lines, write_parquet
from ridgeline.sources.tables import dataset_tag, read_table
from ridgeline.sources.workspace import enable_checkpoints, work_path


def subreddit_average_score(comments: DataFrame) -> DataFrame:
    """``(subreddit, average_score)``: mean score per community as stored.

    Rows without a score are ignored; rows without a community form one NULL
    group. Sum and count are combined per task before the shuffle, so the
    largest community costs no more than any other.
    """
    scored = comments.where(F.col("score").isNotNull())
    return scored.groupBy("subreddit").agg(F.avg("score").cast("double").alias("average_score"))


def comments_by_polarity(comments: DataFrame, substring: str = "e") -> DataFrame:
    """``(subreddit, score, author, polarity)`` for communities whose name
    contains ``substring`` (case-sensitive): ``positive`` when score > 0,
    else ``negative``."""
    kept = comments.where(F.col("subreddit").contains(substring) & F.col("score").isNotNull())
    polarity = F.when(F.col("score") > 0, F.lit("positive")).otherwise(F.lit("negative"))
    return kept.select("subreddit", "score", "author", polarity.alias("polarity"))


def positive_community_means(comments: DataFrame) -> DataFrame:
    """``(subreddit, mean)`` for communities with a positive mean score."""
    scored = comments.where(F.col("subreddit").isNotNull() & F.col("score").isNotNull())
    means = scored.groupBy("subreddit").agg(F.avg("score").cast("double").alias("mean"))
    return means.where(F.col("mean") > 0)


def _relative(joined: DataFrame, keep: Sequence[str]) -> DataFrame:
    ratio = F.try_divide(F.col("score").cast("double"), F.col("mean"))
    return joined.select("author", ratio.alias("relative_score"), *keep)


def relative_score(
    comments: DataFrame, hot_key_rows: int = DEFAULT_HOT_KEY_ROWS, keep: Sequence[str] = ()
) -> DataFrame:
    """``(author, relative_score)``: each comment's score over its community's
    mean, for communities with a positive mean. Columns named in ``keep`` follow.

    The per-row join to the means is a shuffle join in which every community
    with at least ``hot_key_rows`` comments is split into pieces of about that
    size (see :func:`skew_split_join`), so the largest community is spread
    over as many tasks as its size needs instead of landing on one.
    """
    scored = comments.where(F.col("subreddit").isNotNull() & F.col("score").isNotNull()).select(
        "subreddit", "author", "score", *keep
    )
    means = positive_community_means(comments)
    return _relative(skew_split_join(scored, means, ["subreddit"], "inner", hot_key_rows), keep)


def relative_score_broadcast(
    comments: DataFrame,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    hot_key_rows: int = DEFAULT_HOT_KEY_ROWS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """:func:`relative_score` with the community means sent to every executor.

    The means are computed once and saved, then counted; under
    ``max_broadcast_rows`` they are broadcast and the comments are never
    shuffled. Above it the shuffle join of :func:`relative_score`, with hot
    communities split, is used, with the same result.
    """
    scored = comments.where(F.col("subreddit").isNotNull() & F.col("score").isNotNull()).select(
        "subreddit", "author", "score", *keep
    )
    # Saved once, so the size check and the join read the same small result.
    enable_checkpoints(comments.sparkSession)
    means = positive_community_means(comments).checkpoint()
    if fits_broadcast(means, max_broadcast_rows):
        joined = scored.join(F.broadcast(means), ["subreddit"], "inner")
    else:
        joined = skew_split_join(scored, means, ["subreddit"], "inner", hot_key_rows, max_broadcast_rows)
    return _relative(joined, keep)


REQUIRED_FIELDS = ("subreddit", "author", "score")


def rejection_reason() -> F.Column:
    """The first missing required field of a comment, or NULL when none is missing."""
    return (
        F.when(F.col("subreddit").isNull(), F.lit("missing_subreddit"))
        .when(F.col("author").isNull(), F.lit("missing_author"))
        .when(F.col("score").isNull(), F.lit("missing_score"))
    )


def ingest_comments(comments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw comments into ``(valid, rejects)``, each distinct row once.

    ``valid`` keeps all columns of rows with subreddit, author and score;
    ``rejects`` gives ``(id, retrieved_on, reason)`` for the others. Each side
    is filtered before its own de-duplication, so together they shuffle each
    row once.
    """
    reason = rejection_reason()
    valid = comments.where(reason.isNull()).dropDuplicates()
    rejects = (
        comments.where(reason.isNotNull())
        .dropDuplicates()
        .select("id", "retrieved_on", reason.alias("reason"))
    )
    return valid, rejects


def latest_comments(comments: DataFrame) -> DataFrame:
    """One row per comment id: the version with the greatest ``retrieved_on``."""
    return latest_by_key(comments, ["id"], ["retrieved_on"])


def merge_comment_versions(base: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into a table of latest comment versions."""
    return upsert_by_key(base, updates, ["id"], ["retrieved_on"])


# Runners over a folder of tables. Each writes its report under the session's
# shared work folder and returns the report read back.

POLARITY_SCHEMA = StructType(
    [
        StructField("subreddit", StringType()),
        StructField("score", LongType()),
        StructField("author", StringType()),
        StructField("polarity", StringType()),
    ]
)
RELATIVE_SCHEMA = StructType([StructField("author", StringType()), StructField("relative_score", DoubleType())])


def _out(spark: SparkSession, tables_dir: str, name: str) -> str:
    return work_path(spark, "out", dataset_tag(tables_dir), name)


def run_subreddit_average_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean score per community, written as CSV. CSV cannot tell an empty name
    from a missing one, so the rows are returned as computed."""
    enable_checkpoints(spark)
    result = subreddit_average_score(read_table(spark, tables_dir, "comments")).checkpoint()
    write_csv(result, _out(spark, tables_dir, "subreddit_average_score"))
    return result


def run_comments_by_polarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comments of communities containing 'e', written as JSON lines in one
    folder per polarity."""
    result = comments_by_polarity(read_table(spark, tables_dir, "comments"))
    path = write_json_lines(result, _out(spark, tables_dir, "comments_by_polarity"), partition_by=["polarity"])
    return spark.read.schema(POLARITY_SCHEMA).json(path).select("subreddit", "score", "author", "polarity")


# Tell apart comments with equal scores, so that a range sort can spread them.
_VERSION = ["id", "retrieved_on"]


def _write_relative(spark: SparkSession, result: DataFrame, path: str) -> DataFrame:
    in_order = result.orderBy(F.desc("relative_score"), *_VERSION)
    write_json_lines(in_order.select("author", "relative_score"), path)
    return spark.read.schema(RELATIVE_SCHEMA).json(path)


def run_relative_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relative scores through a shuffle join with hot communities split, written highest first."""
    result = relative_score(read_table(spark, tables_dir, "comments"), keep=_VERSION)
    return _write_relative(spark, result, _out(spark, tables_dir, "relative_score"))


def run_relative_score_broadcast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relative scores with broadcast community means, written highest first."""
    result = relative_score_broadcast(read_table(spark, tables_dir, "comments"), keep=_VERSION)
    return _write_relative(spark, result, _out(spark, tables_dir, "relative_score_broadcast"))


def _ingest_location(spark: SparkSession, tables_dir: str) -> str:
    return _out(spark, tables_dir, "comments_ingest")


def run_comments_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid distinct comments, stored as a table; rejects go to quarantine."""
    valid, rejects = ingest_comments(read_table(spark, tables_dir, "comments"))
    location = _ingest_location(spark, tables_dir)
    namespace = "comments_" + dataset_tag(tables_dir).replace("-", "_").replace(".", "_")
    table = replace_table(valid, namespace, "valid", location)
    write_parquet(rejects, f"{location}/quarantine")
    return spark.table(table).select(*COMMENTS.fieldNames())


def run_comment_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The comment rows that fail validation, with the reason, written to the
    quarantine folder of the ingest."""
    _, rejects = ingest_comments(read_table(spark, tables_dir, "comments"))
    path = write_parquet(rejects, f"{_ingest_location(spark, tables_dir)}/quarantine")
    return spark.read.schema(rejects.schema).parquet(path)


def run_comments_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest version of every comment, written to a new location."""
    source = read_table(spark, tables_dir, "comments")
    path = _out(spark, tables_dir, "comments_latest")
    write_parquet(latest_comments(source), path)
    return spark.read.schema(COMMENTS).parquet(path)


# DuckDB statements over the ``comments`` table that state what the jobs return.
SUBREDDIT_AVERAGE_SCORE_SQL = """
SELECT subreddit, avg(score)::DOUBLE AS average_score
FROM comments WHERE score IS NOT NULL GROUP BY subreddit
"""

COMMENTS_BY_POLARITY_SQL = """
SELECT subreddit, score, author, CASE WHEN score > 0 THEN 'positive' ELSE 'negative' END AS polarity
FROM comments WHERE contains(subreddit, 'e') AND score IS NOT NULL
"""

RELATIVE_SCORE_SQL = """
WITH means AS (
  SELECT subreddit, avg(score)::DOUBLE AS mean FROM comments
  WHERE subreddit IS NOT NULL AND score IS NOT NULL GROUP BY subreddit HAVING avg(score) > 0)
SELECT c.author, c.score / m.mean AS relative_score
FROM comments c JOIN means m ON c.subreddit = m.subreddit
WHERE c.score IS NOT NULL
"""

COMMENTS_INGEST_SQL = """
SELECT DISTINCT * FROM comments
WHERE subreddit IS NOT NULL AND author IS NOT NULL AND score IS NOT NULL
"""

COMMENT_REJECTS_SQL = """
SELECT id, retrieved_on,
       CASE WHEN subreddit IS NULL THEN 'missing_subreddit'
            WHEN author IS NULL THEN 'missing_author'
            ELSE 'missing_score' END AS reason
FROM (SELECT DISTINCT * FROM comments) d
WHERE subreddit IS NULL OR author IS NULL OR score IS NULL
"""

COMMENTS_LATEST_SQL = """
SELECT DISTINCT * FROM comments
QUALIFY retrieved_on = max(retrieved_on) OVER (PARTITION BY id)
"""
