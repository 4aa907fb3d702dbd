import pytest

from ridgeline.plans import colours as co
from ridgeline.sources.schemas import COLOUR_SAMPLES
from tests.oracle import assert_same_rows


def test_lab_hand_worked(spark):
    df = spark.createDataFrame([(0, 0, 0, "black"), (255, 255, 255, "white"), (255, 0, 0, None)], COLOUR_SAMPLES)
    got = [(r["labL"], r["labA"], r["labB"]) for r in co.rgb_to_lab(df).collect()]
    for row, want in zip(got, [(0, 0, 0), (100, 0, 0), (53.24, 80.09, 67.20)]):
        assert row == pytest.approx(want, abs=0.05)


@pytest.mark.parametrize(
    "runner, sql",
    [(co.run_rgb_to_lab, co.RGB_TO_LAB_SQL), (co.run_colour_label_index, co.COLOUR_LABEL_INDEX_SQL)],
)
def test_runners_match_sql(spark, sf001, runner, sql):
    assert_same_rows(runner(spark, sf001), sf001, sql)


def test_classifiers_beat_the_majority_class(spark, sf001):
    from pyspark.sql import functions as F

    from ridgeline.sources.tables import read_table

    colours = read_table(spark, sf001, "colour_samples")
    rows, _ = co.labelled_colours(colours)
    held = rows.where(F.col("validation"))
    majority = held.groupBy("word").count().agg(F.max("count")).first()[0] / held.count()
    rgb = dict(tuple(r) for r in co.run_classify_rgb(spark, sf001).collect())
    lab = dict(tuple(r) for r in co.run_classify_lab(spark, sf001).collect())
    assert rgb["accuracy"] >= 0.40 and rgb["accuracy"] >= majority + 0.15
    assert lab["accuracy"] >= 0.40 and lab["f1"] >= rgb["f1"] - 0.05
    assert 0.2 < held.count() / rows.count() < 0.3


def test_scores_match_the_evaluator(spark):
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator

    # Class 3 is predicted but never a label, class 2 is a label never predicted.
    rows = [(0.0, 0.0)] * 5 + [(0.0, 1.0)] * 2 + [(1.0, 1.0)] * 3 + [(1.0, 3.0)] + [(2.0, 0.0)] * 2
    predictions = spark.createDataFrame(rows, "label double, prediction double")
    got = dict(tuple(r) for r in co.classification_scores(predictions).collect())
    for metric in ("f1", "accuracy"):
        evaluator = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction", metricName=metric)
        assert got[metric] == pytest.approx(evaluator.evaluate(predictions))
