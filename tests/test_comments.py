import pytest
from pyspark.sql import Row

from ridgeline.plans import comments as c
from ridgeline.sources.schemas import COMMENTS
from tests.oracle import assert_same_rows


def _comments(spark, rows):
    full = []
    for i, (subreddit, author, score) in enumerate(rows):
        record = {name: None for name in COMMENTS.fieldNames()}
        record.update(id=f"c{i}", retrieved_on=100, subreddit=subreddit, author=author, score=score)
        full.append(Row(**record))
    return spark.createDataFrame(full, COMMENTS)


SMALL = [("pets", "a", 6), ("pets", "b", 0), ("news", "c", -2), ("art", "d", 1), ("art", "e", -1)]


def test_average_polarity_and_relative(spark):
    df = _comments(spark, SMALL + [(None, "f", 4), ("pets", None, None)])
    means = {r["subreddit"]: r["average_score"] for r in c.subreddit_average_score(df).collect()}
    assert means == {"pets": 3.0, "news": -2.0, "art": 0.0, None: 4.0}
    routed = sorted((r["author"], r["polarity"]) for r in c.comments_by_polarity(df).collect())
    assert routed == [("a", "positive"), ("b", "negative"), ("c", "negative")]
    for job in (c.relative_score, c.relative_score_broadcast):
        assert sorted(job(df).collect()) == [Row(author="a", relative_score=2.0), Row(author="b", relative_score=0.0)]
    # the fallback above the broadcast bound, and splitting hot communities, give the same rows
    forced = c.relative_score_broadcast(df, max_broadcast_rows=0)
    assert sorted(forced.collect()) == sorted(c.relative_score(df).collect())
    split = c.relative_score(df, hot_key_rows=2)
    assert sorted(split.collect()) == sorted(c.relative_score(df).collect())


def test_ingest_and_latest_laws(spark, sf0001):
    from ridgeline.sources.tables import read_table

    df = read_table(spark, sf0001, "comments")
    valid, rejects = c.ingest_comments(df)
    assert valid.count() + rejects.count() == df.distinct().count()
    latest = c.latest_comments(df)
    assert latest.count() == df.select("id").distinct().count()
    assert c.latest_comments(latest).exceptAll(latest).count() == 0
    base, updates = df.randomSplit([0.6, 0.4], seed=3)
    merged = c.merge_comment_versions(c.latest_comments(base), updates)
    assert merged.exceptAll(latest).count() == 0 and latest.exceptAll(merged).count() == 0


@pytest.mark.parametrize(
    "runner, sql",
    [
        (c.run_subreddit_average_score, c.SUBREDDIT_AVERAGE_SCORE_SQL),
        (c.run_comments_by_polarity, c.COMMENTS_BY_POLARITY_SQL),
        (c.run_relative_score, c.RELATIVE_SCORE_SQL),
        (c.run_relative_score_broadcast, c.RELATIVE_SCORE_SQL),
        (c.run_comments_ingest, c.COMMENTS_INGEST_SQL),
        (c.run_comment_rejects, c.COMMENT_REJECTS_SQL),
        (c.run_comments_latest, c.COMMENTS_LATEST_SQL),
    ],
)
def test_runners_match_sql(spark, sf001, runner, sql):
    assert_same_rows(runner(spark, sf001), sf001, sql)


def test_relative_score_written_highest_first(spark, sf0001):
    from ridgeline.sources.tables import dataset_tag
    from ridgeline.sources.workspace import work_path

    c.run_relative_score(spark, sf0001)
    path = work_path(spark, "out", dataset_tag(sf0001), "relative_score")
    values = [r["relative_score"] for r in spark.read.json(path).collect()]
    assert values == sorted(values, reverse=True)


def test_equal_scores_are_written_by_several_tasks(spark, tmp_path):
    rows = spark.range(4000).selectExpr("'a' AS author", "1.0D AS relative_score", "CAST(id AS string) AS id", "id AS retrieved_on")
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        written = c._write_relative(spark, rows, str(tmp_path / "scores"))
        sizes = [r["count"] for r in written.groupBy("_metadata.file_name").count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert len(sizes) > 4 and max(sizes) < 1500 and sum(sizes) == 4000
