"""Constant columns, exact names, and inputs that change between runs."""

import os

from ridgeline.functions.stats import pearson_r
from ridgeline.operators.joins import copy_for_hot_rows, hot_key_pieces, split_hot_rows
from ridgeline.plans.comments import run_subreddit_average_score
from ridgeline.plans.logs import run_total_bytes
from ridgeline.streaming.regression import regression_by_topic


def test_constant_columns_have_no_line_and_no_correlation(spark):
    points = spark.range(0, 147, 1, 3).selectExpr("'t' AS topic", "0.1D AS x", "id * 0.3D AS y")
    assert tuple(regression_by_topic(points).first()) == ("t", 147, None, None)
    assert points.select(pearson_r("x", "y")).first()[0] is None


def test_community_names_stay_exact(spark, tmp_path):
    rows = [(" lead", 1), ("trail ", 2), ("", 3), (None, 4)]
    spark.createDataFrame(rows, "subreddit string, score long").write.parquet(str(tmp_path / "comments.parquet"))
    found = run_subreddit_average_score(spark, str(tmp_path)).collect()
    assert {tuple(row) for row in found} == {(name, float(score)) for name, score in rows}


def test_stored_log_follows_its_input(spark, tmp_path):
    line = 'host - - [01/Jul/2024:00:00:01 +0000] "GET /a HTTP/1.0" 200 10'
    for count in (2, 5):
        rows = [("f.log", n, line) for n in range(count)]
        table = spark.createDataFrame(rows, "file_name string, line_no long, line string").coalesce(1)
        table.write.mode("overwrite").parquet(str(tmp_path / "log_lines.parquet"))
        spark.catalog.refreshByPath(os.fspath(tmp_path))
        assert run_total_bytes(spark, str(tmp_path)).first()[0] == 10 * count


def test_more_hot_keys_than_can_be_listed_are_all_split(spark):
    large = spark.range(400).selectExpr("id % 4 AS k", "id AS v")
    small = spark.range(4).selectExpr("id AS k", "id * 2 AS w")
    hot = hot_key_pieces(large, ["k"], hot_key_rows=10, max_broadcast_rows=2)
    split = split_hot_rows(large, hot, ["k"])
    assert split.select("k", "__salt").distinct().count() > 4
    assert split.join(copy_for_hot_rows(small, hot, ["k"]), ["k", "__salt"]).count() == 400
