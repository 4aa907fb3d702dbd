import math

import pytest

from ridgeline.plans import discussions as d
from tests.oracle import assert_same_rows
from tests.test_plans import plan


@pytest.mark.parametrize(
    "runner, sql",
    [(d.run_community_keywords, d.COMMUNITY_KEYWORDS_SQL), (d.run_reply_trees, d.REPLY_TREES_SQL)],
)
def test_runners_match_sql(spark, sf001, runner, sql):
    assert_same_rows(runner(spark, sf001), sf001, sql)


def test_trees_of_chains_circles_and_strangers(spark):
    chain = [("c0", "t3_x")] + [(f"c{i}", f"t1_c{i - 1}") for i in range(1, 20)]
    circle = [("r1", "t1_r2"), ("r2", "t1_r1"), ("below", "t1_r1"), ("self", "t1_self")]
    others = [("lone", None), ("stranger", "t1_missing"), ("reply", "t1_stranger")]
    latest = spark.createDataFrame(chain + circle + others, "id string, parent_id string")
    got = {tuple(r) for r in d.reply_trees(latest).collect()}
    assert got == {("c0", 20, 20), ("lone", 1, 1), ("stranger", 2, 2)}
    assert d.reply_trees(latest.limit(0)).count() == 0


def test_keywords_leave_out_shared_words(spark):
    rows = [("a", "Spark spark join the"), ("b", "the bread"), (" b", "the"), ("c", None), (None, "the lost")]
    latest = spark.createDataFrame(rows, "subreddit string, body string")
    got = [tuple(r) for r in d.community_keywords(latest, k=1).orderBy("subreddit").collect()]
    assert got == [("a", 1, "spark", 2, round(2 * math.log(3), 6)), ("b", 1, "bread", 1, round(math.log(3), 6))]


def test_related_communities_by_shared_authors(spark):
    members = {"a": "xyz", "b": "xy", "c": "xw", "d": "w", "lone": "v"}
    rows = [(community, author) for community, authors in members.items() for author in authors]
    # Comments that come twice, and some that count for no author or community.
    rows += rows[:3] + [("d", None), (None, "x"), ("a", "[deleted]"), ("lone", "[deleted]"), (None, None)]
    comments = spark.createDataFrame(rows, "subreddit string, author string")
    got = {tuple(r) for r in d.related_communities(comments).collect()}
    assert got == {
        ("a", 1, "b", 2, 2 / 3), ("a", 2, "c", 1, 1 / 4),
        ("b", 1, "a", 2, 2 / 3), ("b", 2, "c", 1, 1 / 3),
        ("c", 1, "d", 1, 1 / 2), ("c", 2, "b", 1, 1 / 3), ("c", 3, "a", 1, 1 / 4),
        ("d", 1, "c", 1, 1 / 2),
    }
    assert {tuple(r) for r in d.related_communities(comments, k=1).collect()} == {r for r in got if r[1] == 1}
    assert d.related_communities(comments.limit(0)).count() == 0


def test_equally_related_communities_are_ordered_by_name(spark):
    comments = spark.createDataFrame([(c, "x") for c in ("b", "", "é", "B", "a")], "subreddit string, author string")
    got = d.related_communities(comments, k=3).where("subreddit = 'a'").orderBy("place")
    assert [r.related for r in got.collect()] == ["", "B", "b"]


def test_each_pair_of_communities_is_counted_once(spark):
    comments = spark.createDataFrame([("a", "x"), ("b", "x")], "subreddit string, author string")
    steps = plan(d.related_communities(comments))
    assert "(number#" in steps and " < other#" in steps
    assert "LocalTableScan" not in steps and "[deleted]" not in steps  # the comments are not read again
