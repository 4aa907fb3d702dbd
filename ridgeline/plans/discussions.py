"""What communities talk about, and how their discussions grow."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridgeline.functions.text import words
from ridgeline.operators.joins import join_small
from ridgeline.operators.layout import spread
from ridgeline.plans.comments import COMMENTS_LATEST_SQL, latest_comments
from ridgeline.sources.tables import read_table
from ridgeline.sources.workspace import enable_checkpoints

KEYWORDS = 10


def community_keywords(latest: DataFrame, k: int = KEYWORDS) -> DataFrame:
    """``(subreddit, place, word, count, score)``: the ``k`` words that set each
    community apart, by count * ln(communities / communities using the word).

    Words are counted per community first; the other steps work on those
    counts. Equal scores are ordered by word. A word that every community uses
    scores 0 and is left out.
    """
    enable_checkpoints(latest.sparkSession)
    known = latest.where(F.col("subreddit").isNotNull() & F.col("body").isNotNull())
    used = spread(known.select("subreddit", "body")).select("subreddit", F.explode(words(F.col("body"))).alias("word"))
    counts = used.groupBy("subreddit", "word").agg(F.count(F.lit(1)).alias("count")).checkpoint()
    communities = counts.agg(F.count_distinct("subreddit")).first()[0]
    spreads = counts.groupBy("word").agg(F.count(F.lit(1)).alias("df")).where(F.col("df") < communities)
    score = F.round(F.col("count") * F.log(F.lit(communities) / F.col("df")), 6)
    scored = join_small(counts, spreads, ["word"]).withColumn("score", score).where(F.col("score") > 0)
    best = Window.partitionBy("subreddit").orderBy(F.desc("score"), "word")
    ranked = scored.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k)
    return ranked.select("subreddit", "place", "word", "count", "score")


def reply_trees(latest: DataFrame) -> DataFrame:
    """``(root, comments, depth)``: size and longest chain of every discussion.

    Every comment points at its parent, and each round replaces a pointer by
    the pointer of the comment it leads to. That doubles the steps it spans, so
    the number of rounds grows with the logarithm of the longest chain. A round
    in which no further comment reaches its root leaves only comments in or
    below a circle of replies; those belong to no tree.
    """
    enable_checkpoints(latest.sparkSession)
    ids = latest.where(F.col("id").isNotNull()).select(F.concat(F.lit("t1_"), "id").alias("parent_id"), F.col("id").alias("parent"))
    linked = join_small(latest.select("id", "parent_id"), ids, ["parent_id"], "left")
    is_root = F.col("parent").isNull()
    pointers = linked.select(
        "id",
        F.when(is_root, F.col("id")).otherwise(F.col("parent")).alias("up"),
        F.when(is_root, 0).otherwise(1).cast("long").alias("steps"),
        is_root.alias("done"),
    ).checkpoint()
    waiting = pointers.where(~F.col("done")).count()
    while waiting:
        target = pointers.select(
            F.col("id").alias("up"), F.col("up").alias("next"), F.col("steps").alias("more"), F.col("done").alias("ends")
        )
        moved = join_small(pointers.where(~F.col("done")), target, ["up"]).select(
            "id", F.col("next").alias("up"), (F.col("steps") + F.col("more")).alias("steps"), F.col("ends").alias("done")
        )
        pointers = pointers.where("done").unionByName(moved).checkpoint()
        before, waiting = waiting, pointers.where(~F.col("done")).count()
        if waiting == before:
            break
    trees = pointers.where("done").groupBy(F.col("up").alias("root"))
    return trees.agg(F.count(F.lit(1)).alias("comments"), (F.max("steps") + 1).alias("depth"))


# Runners over a folder of tables.


def related_communities(comments: DataFrame, k: int = 10) -> DataFrame:
    """``(subreddit, place, related, shared, overlap)``: for each community the
    ``k`` others with the largest overlap, the authors of both divided by the
    authors of either. ``comments`` holds one version of each comment.

    Communities that share an author are paired, so the work depends on how many
    communities an author writes in, not on the size of communities. The pairs
    are by far the largest step: each is counted in one direction only, under
    numbers instead of names, and read in both directions once counted.
    """
    enable_checkpoints(comments.sparkSession)
    known = F.col("subreddit").isNotNull() & F.col("author").isNotNull() & (F.col("author") != "[deleted]")
    members = comments.where(known).select("subreddit", "author").distinct().checkpoint()
    sizes = members.groupBy("subreddit").agg(F.count(F.lit(1)).alias("authors"))
    # Saved, because the numbers may differ when they are given out again.
    sizes = sizes.withColumn("number", F.monotonically_increasing_id()).checkpoint()
    numbered = join_small(members, sizes.select("subreddit", "number"), ["subreddit"]).select("author", "number")
    others = numbered.withColumnRenamed("number", "other")
    shared = numbered.join(others, "author").where("number < other").groupBy("number", "other").agg(
        F.count(F.lit(1)).alias("shared")
    )
    pairs = join_small(shared, sizes, ["number"])
    pairs = join_small(pairs, sizes.toDF("related", "related_authors", "other"), ["other"])
    overlap = F.col("shared") / (F.col("authors") + F.col("related_authors") - F.col("shared"))
    there = F.struct("subreddit", "related")
    back = F.struct(F.col("related").alias("subreddit"), F.col("subreddit").alias("related"))
    both = pairs.select(F.inline(F.array(there, back)), "shared", overlap.alias("overlap"))
    order = Window.partitionBy("subreddit").orderBy(F.desc("overlap"), "related")
    placed = both.withColumn("place", F.row_number().over(order))
    return placed.where(F.col("place") <= k).select("subreddit", "place", "related", "shared", "overlap")


def run_community_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words that set each community apart."""
    return community_keywords(latest_comments(read_table(spark, tables_dir, "comments")))


def run_reply_trees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and depth of every discussion."""
    return reply_trees(latest_comments(read_table(spark, tables_dir, "comments")))


# DuckDB statements over ``comments`` that state what the jobs return.
_LATEST = "SELECT * FROM comments QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC NULLS LAST) = 1"

COMMUNITY_KEYWORDS_SQL = rf"""
WITH w AS (
  SELECT subreddit, unnest(regexp_split_to_array(lower(body), '[[:punct:]\t\n\x0b\f\r\x1c-\x1f\x{{85}}\p{{Z}}]+')) AS word
  FROM ({_LATEST}) c WHERE subreddit IS NOT NULL AND body IS NOT NULL),
c AS (SELECT subreddit, word, count(*) AS count FROM w WHERE word <> '' GROUP BY ALL),
s AS (SELECT *, round(count * ln((SELECT count(DISTINCT subreddit) FROM c) / count(*) OVER (PARTITION BY word)), 6) AS score
      FROM c)
SELECT subreddit, (row_number() OVER (PARTITION BY subreddit ORDER BY score DESC, word))::INTEGER AS place,
       word, count, score
FROM s WHERE score > 0 QUALIFY place <= {KEYWORDS}
"""

REPLY_TREES_SQL = f"""
WITH RECURSIVE l AS ({_LATEST}),
t AS (
  SELECT id, id AS root, 1::BIGINT AS depth FROM l
  WHERE parent_id IS NULL OR parent_id NOT IN (SELECT 't1_' || id FROM l WHERE id IS NOT NULL)
  UNION ALL
  SELECT l.id, t.root, t.depth + 1 FROM t JOIN l ON l.parent_id = 't1_' || t.id)
SELECT root, count(*) AS comments, max(depth) AS depth FROM t GROUP BY root
"""


def run_related_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Communities that share most of their authors."""
    return related_communities(latest_comments(read_table(spark, tables_dir, "comments")))


RELATED_COMMUNITIES_SQL = f"""
WITH m AS (SELECT DISTINCT subreddit, author FROM ({COMMENTS_LATEST_SQL}) c
           WHERE subreddit IS NOT NULL AND author IS NOT NULL AND author <> '[deleted]'),
n AS (SELECT subreddit, count(*) AS authors FROM m GROUP BY subreddit),
p AS (SELECT a.subreddit, b.subreddit AS related, count(*) AS shared
      FROM m a JOIN m b ON a.author = b.author AND a.subreddit <> b.subreddit GROUP BY ALL),
o AS (SELECT p.*, shared / (a.authors + b.authors - shared) AS overlap
      FROM p JOIN n a ON a.subreddit = p.subreddit JOIN n b ON b.subreddit = p.related)
SELECT subreddit, row_number() OVER (PARTITION BY subreddit ORDER BY overlap DESC, related)::INT AS place, related, shared, overlap
FROM o QUALIFY place <= 10
"""
