"""Colour-word classification from RGB swatches, on raw channels or CIELAB."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.functions.colour import lab_expressions, lab_statement
from ridgeline.operators.joins import join_small
from ridgeline.operators.layout import training_partitions
from ridgeline.operators.ranking import global_row_index
from ridgeline.sources.tables import read_table
from ridgeline.sources.workspace import enable_checkpoints

SEED = 17
HIDDEN_UNITS = 30


def rgb_to_lab(colours: DataFrame) -> DataFrame:
    """All columns plus ``labL``, ``labA``, ``labB`` computed from R, G, B."""
    return colours.select("*", *[F.expr(expr).alias(name) for name, expr in lab_expressions().items()])


def colour_label_index(colours: DataFrame) -> DataFrame:
    """``(word, count, label_index)``: each non-NULL word as stored, indexed
    by count descending, ties by word. Words are counted partially per task,
    then numbered in that order by a distributed global index."""
    counts = colours.where(F.col("word").isNotNull()).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    indexed = global_row_index(counts, [F.desc("count"), F.asc("word")], name="label_index")
    return indexed.select("word", "count", F.col("label_index").cast("double").alias("label_index"))


def validation_part(*columns: str) -> Column:
    """True for about a quarter of rows, decided by a hash of the row's own
    values: repeatable under any partitioning, and equal rows stay together.
    Every row is used, in the training part or in the validation part."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in columns]), F.lit(4)) == 0


def labelled_colours(colours: DataFrame) -> tuple[DataFrame, int]:
    """Rows with a word, their ``label`` index and the ``validation`` flag, and
    the number of labels."""
    index = colour_label_index(colours)
    labels = index.count()
    known = colours.where(F.col("word").isNotNull())
    rows = join_small(known, index.select("word", F.col("label_index").alias("label")), ["word"])
    return rows.withColumn("validation", validation_part("R", "G", "B", "word")), labels


def colour_pipeline(labels: int, use_lab: bool) -> Pipeline:
    """Feature stages and a multilayer perceptron with one hidden layer."""
    stages = []
    if use_lab:
        stages.append(SQLTransformer(statement=lab_statement()))
        inputs = ["labL", "labA", "labB"]
    else:
        inputs = ["R", "G", "B"]
    stages += [
        VectorAssembler(inputCols=inputs, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        MultilayerPerceptronClassifier(
            layers=[len(inputs), HIDDEN_UNITS, labels], seed=SEED, labelCol="label", featuresCol="features"
        ),
    ]
    return Pipeline(stages=stages)


def classification_scores(predictions: DataFrame) -> DataFrame:
    """``(metric, value)``: F1 weighted by class frequency and accuracy of
    ``prediction`` against ``label``.

    Both come from one confusion table of (label, prediction) counts, at most
    one row per pair of classes, built by a partial aggregate. Per class,
    precision is tp / predicted and recall tp / support (0 when empty), F1 is
    their harmonic mean (0 when both are 0), and the weights are the classes'
    shares of the labels.
    """
    pairs = predictions.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("n"))
    by_label = pairs.groupBy(F.col("label").alias("class")).agg(
        F.sum("n").alias("support"), F.sum(F.when(F.col("label") == F.col("prediction"), F.col("n"))).alias("tp")
    )
    by_prediction = pairs.groupBy(F.col("prediction").alias("class")).agg(F.sum("n").alias("predicted"))
    classes = by_label.join(by_prediction, "class", "left").fillna(0, ["tp", "predicted"])
    precision = F.coalesce(F.try_divide(F.col("tp"), F.col("predicted")), F.lit(0.0))
    recall = F.coalesce(F.try_divide(F.col("tp"), F.col("support")), F.lit(0.0))
    f1 = F.coalesce(F.try_divide(2 * precision * recall, precision + recall), F.lit(0.0))
    totals = classes.agg(
        F.try_divide(F.sum(F.col("support") * f1), F.sum("support")).alias("f1"),
        F.try_divide(F.sum("tp"), F.sum("support")).alias("accuracy"),
    )
    rows = "stack(2, 'f1', CAST(f1 AS DOUBLE), 'accuracy', CAST(accuracy AS DOUBLE)) AS (metric, value)"
    return totals.select(F.expr(rows))


def train_colour_classifier(colours: DataFrame, use_lab: bool) -> tuple[PipelineModel, DataFrame]:
    """Fit on the training part only and score on the validation part."""
    rows, labels = labelled_colours(colours)
    # Saved once: the count below and every pass of the fit read the saved rows.
    enable_checkpoints(colours.sparkSession)
    train = rows.where(~F.col("validation")).checkpoint()
    train = training_partitions(train, train.count()).persist()
    try:
        model = colour_pipeline(labels, use_lab).fit(train)
    finally:
        train.unpersist()
    predictions = model.transform(rows.where(F.col("validation")))
    return model, classification_scores(predictions)


def classify_rgb(colours: DataFrame) -> DataFrame:
    """Scores of the classifier on raw R, G, B."""
    return train_colour_classifier(colours, use_lab=False)[1]


def classify_lab(colours: DataFrame) -> DataFrame:
    """Scores of the classifier on CIELAB features computed inside the model."""
    return train_colour_classifier(colours, use_lab=True)[1]


# Runners over a folder of tables.


def run_rgb_to_lab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CIELAB coordinates of every colour sample."""
    return rgb_to_lab(read_table(spark, tables_dir, "colour_samples"))


def run_colour_label_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class index of every colour word."""
    return colour_label_index(read_table(spark, tables_dir, "colour_samples"))


def run_classify_rgb(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out scores of the RGB colour classifier."""
    return classify_rgb(read_table(spark, tables_dir, "colour_samples"))


def run_classify_lab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out scores of the CIELAB colour classifier."""
    return classify_lab(read_table(spark, tables_dir, "colour_samples"))


# DuckDB statement over ``colour_samples`` that states what colour_label_index returns.
COLOUR_LABEL_INDEX_SQL = """
SELECT word, count(*) AS count,
       (row_number() OVER (ORDER BY count(*) DESC, word ASC) - 1)::DOUBLE AS label_index
FROM colour_samples WHERE word IS NOT NULL GROUP BY word
"""

_LAB = lab_expressions(double="")
RGB_TO_LAB_SQL = f"""
SELECT R, G, B, word, {_LAB['labL']} AS labL, {_LAB['labA']} AS labA, {_LAB['labB']} AS labB FROM colour_samples
"""
