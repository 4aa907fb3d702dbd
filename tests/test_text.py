import gzip

from pyspark.sql import Row

from ridgeline.plans.text import (
    DOCUMENT_WORD_COUNT_SQL,
    WORD_COUNT_SQL,
    file_word_count,
    read_word_counts,
    run_document_word_count,
    run_word_count,
    word_count,
    write_word_counts,
)
from tests.oracle import assert_same_rows


def test_word_count_hand_worked(spark, tmp_path):
    lines = spark.createDataFrame(
        [Row(body="It's a_b, IT!"), Row(body=""), Row(body="Éa$éa"), Row(body=None), Row(body="x y x\x85 «q»")]
    )
    got = {r["word"]: r["count"] for r in word_count(lines).collect()}
    assert got == {"it": 2, "s": 1, "a": 1, "b": 1, "éa": 2, "x": 2, "y": 1, "«q»": 1}
    out = write_word_counts(word_count(lines), str(tmp_path / "wc"))
    back = [(r["word"], r["count"]) for r in read_word_counts(spark, out).collect()]
    assert back == sorted(back)
    assert dict(back) == got


def test_word_count_laws(spark, sf0001):
    from ridgeline.sources.tables import read_table

    comments = read_table(spark, sf0001, "comments")
    whole = {r["word"]: r["count"] for r in word_count(comments).collect()}
    left, right = comments.randomSplit([0.5, 0.5], seed=7)
    summed = {}
    for part in (left, right):
        for r in word_count(part).collect():
            summed[r["word"]] = summed.get(r["word"], 0) + r["count"]
    assert summed == whole
    assert all(w and w == w.lower() and " " not in w for w in whole)


def test_word_count_matches_sql(spark, sf001):
    assert_same_rows(run_word_count(spark, sf001), sf001, WORD_COUNT_SQL)


def test_document_word_count_matches_sql(spark, sf001):
    assert_same_rows(run_document_word_count(spark, sf001), sf001, DOCUMENT_WORD_COUNT_SQL)


def test_files_are_read_once(spark, tmp_path):
    for name, lines in {"large": "One two\n\ntwo, THREE\n" * 5000, "small": "two", "empty": ""}.items():
        with gzip.open(tmp_path / f"{name}.txt.gz", "wt") as file:
            file.write(lines)
    spark.sparkContext.setJobGroup("counting-words", "file_word_count before its result is used")
    counts = file_word_count(spark, str(tmp_path))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("counting-words")
    assert {tuple(r) for r in counts.collect()} == {("one", 5000), ("two", 10001), ("three", 5000)}
