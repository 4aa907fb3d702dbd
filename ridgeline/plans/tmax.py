"""Next-day maximum temperature: cleaning, previous-day features, boosted-tree
models with and without the lag feature, their evaluation and forecasts."""

from __future__ import annotations

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.operators.layout import training_partitions
from ridgeline.operators.topk import top_row_by_tuple
from ridgeline.sources.tables import dataset_tag, read_table
from ridgeline.sources.workspace import enable_checkpoints, path_exists, work_path

POSITION = ["latitude", "longitude", "elevation"]
FEATURES_WITH_LAG = ["day_of_year", *POSITION, "yesterday_tmax"]
FEATURES_WITHOUT_LAG = ["day_of_year", *POSITION]
SEED = 23


def tmax_ingest(readings: DataFrame) -> DataFrame:
    """Readings with a temperature, exact repeats removed: one row per station and date."""
    return readings.where(F.col("tmax").isNotNull()).dropDuplicates()


def previous_day_features(clean: DataFrame) -> DataFrame:
    """``(station, date, day_of_year, latitude, longitude, elevation, tmax,
    yesterday_tmax)`` for readings whose station also reported the day before.

    An equi-join on (station, date) against the readings shifted one day
    forward: hashing on both columns spreads a station with years of data over
    all tasks, where a window per station would sort it on one.
    """
    yesterday = clean.select("station", F.date_add("date", 1).alias("date"), F.col("tmax").alias("yesterday_tmax"))
    joined = clean.join(yesterday, ["station", "date"])
    return joined.select(
        "station",
        "date",
        F.dayofyear("date").alias("day_of_year"),
        *POSITION,
        "tmax",
        "yesterday_tmax",
    )


def with_split(features: DataFrame) -> DataFrame:
    """Add ``validation``: true for about a quarter of station-days, by a hash
    of the key, so the split is the same for every model and every run. Every
    row is used, in the training part or in the validation part."""
    return features.withColumn("validation", F.pmod(F.xxhash64("station", "date"), F.lit(4)) == 0)


def boosted_trees() -> GBTRegressor:
    """20 boosted trees of depth 5, step 0.1."""
    return GBTRegressor(labelCol="tmax", featuresCol="features", maxIter=20, maxDepth=5, stepSize=0.1, seed=SEED)


def random_forest() -> RandomForestRegressor:
    """A forest of 20 trees of depth 5."""
    return RandomForestRegressor(labelCol="tmax", featuresCol="features", numTrees=20, maxDepth=5, seed=SEED)


def tmax_pipeline(features: list[str], regressor: Estimator | None = None) -> Pipeline:
    """Assemble the features and fit ``regressor``, boosted trees by default."""
    return Pipeline(stages=[VectorAssembler(inputCols=features, outputCol="features"), regressor or boosted_trees()])


def regression_scores(predictions: DataFrame, label: str = "tmax") -> DataFrame:
    """One row per group of ``predictions`` (all columns except the label and
    prediction that are grouping columns must be passed as ``model`` and
    ``dataset``, if present): r2 and rmse in one aggregate."""
    keys = [c for c in ("model", "dataset") if c in predictions.columns]
    error = F.pow(F.col(label) - F.col("prediction"), 2)
    stats = predictions.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("__n"), F.sum(error).alias("__sse"), F.var_pop(label).alias("__var")
    )
    r2 = F.lit(1.0) - F.try_divide(F.col("__sse"), F.col("__n") * F.col("__var"))
    rmse = F.sqrt(F.try_divide(F.col("__sse"), F.col("__n").cast("double")))
    return stats.select(*keys, r2.alias("r2"), rmse.alias("rmse"))


def as_metric_rows(scores: DataFrame) -> DataFrame:
    """``(metric, value)`` rows from a one-row ``(r2, rmse)`` frame."""
    return scores.select(F.expr("stack(2, 'r2', r2, 'rmse', rmse) AS (metric, value)"))


def _fit_all(split: DataFrame, pipelines: list[Pipeline]) -> list[PipelineModel]:
    """Fit every pipeline on the same training part."""
    # Saved once: the count below and every pass of the fit read the saved
    # rows, and a lost executor does not recompute the feature join.
    enable_checkpoints(split.sparkSession)
    train = split.where(~F.col("validation")).checkpoint()
    train = training_partitions(train, train.count()).persist()
    try:
        return [pipeline.fit(train) for pipeline in pipelines]
    finally:
        train.unpersist()


def train_tmax_model(features: DataFrame, path: str, use_lag: bool = True) -> tuple[PipelineModel, DataFrame]:
    """Fit on the training part, save the fitted pipeline to ``path``
    (overwriting) and return it with its validation ``(metric, value)`` rows."""
    split = with_split(features)
    (model,) = _fit_all(split, [tmax_pipeline(FEATURES_WITH_LAG if use_lag else FEATURES_WITHOUT_LAG)])
    model.write().overwrite().save(path)
    scores = regression_scores(model.transform(split.where(F.col("validation"))))
    return model, as_metric_rows(scores)


def evaluate_models(models: dict[str, PipelineModel], features: DataFrame) -> DataFrame:
    """``(model, dataset, r2, rmse)`` for every model on the training and
    validation parts, in one aggregate over all predictions."""
    split = with_split(features).withColumn(
        "dataset", F.when(F.col("validation"), F.lit("validation")).otherwise(F.lit("train"))
    )
    scored = None
    for name, model in models.items():
        predictions = model.transform(split).select(F.lit(name).alias("model"), "dataset", "tmax", "prediction")
        scored = predictions if scored is None else scored.unionByName(predictions)
    return regression_scores(scored)


def select_tmax_model(features: DataFrame, path: str) -> DataFrame:
    """``(model, r2, rmse, selected)`` of boosted trees and a random forest,
    trained and scored on the same rows. The one with the lower error is saved
    to ``path`` (overwriting); boosted trees win a tie."""
    split = with_split(features)
    names = ["boosted_trees", "random_forest"]
    fitted = _fit_all(split, [tmax_pipeline(FEATURES_WITH_LAG, r) for r in (boosted_trees(), random_forest())])
    models = dict(zip(names, fitted))
    rows = evaluate_models(models, features).where(F.col("dataset") == "validation").collect()
    scores = {row["model"]: row for row in rows}
    best = min((name for name in names if name in scores), key=lambda name: scores[name]["rmse"], default=names[0])
    models[best].write().overwrite().save(path)
    return features.sparkSession.createDataFrame(
        [(n, scores[n]["r2"], scores[n]["rmse"], n == best) if n in scores else (n, None, None, n == best) for n in names],
        "model string, r2 double, rmse double, selected boolean",
    )


def feature_importances(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """``(feature, importance)``: each input's share of the trees' importance."""
    names = model.stages[0].getInputCols()
    weights = model.stages[-1].featureImportances.toArray()
    return spark.createDataFrame([(n, float(w)) for n, w in zip(names, weights)], "feature string, importance double")


def next_day_inputs(clean: DataFrame) -> DataFrame:
    """Per station, the features for the day after its latest reading, with
    that reading as ``yesterday_tmax``. The latest reading is a partial max
    aggregate, so a long series costs one row per task."""
    latest = top_row_by_tuple(clean, ["station"], ["date", "tmax", *POSITION])
    tomorrow = F.date_add("date", 1)
    return latest.select(
        "station",
        tomorrow.alias("date"),
        F.dayofyear(tomorrow).alias("day_of_year"),
        *POSITION,
        F.col("tmax").alias("yesterday_tmax"),
    )


def forecast_next_day(clean: DataFrame, model: PipelineModel) -> DataFrame:
    """``(station, date, prediction)``: tomorrow's maximum for every station."""
    return model.transform(next_day_inputs(clean)).select("station", "date", "prediction")


# Runners over a folder of tables.


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tmax_ingest(read_table(spark, tables_dir, "tmax_readings"))


# Version of the model pipelines; saved models of another version are not loaded.
MODEL_VERSION = "v1"


def _model_path(spark: SparkSession, tables_dir: str, name: str) -> str:
    return work_path(spark, "out", dataset_tag(tables_dir), "models", MODEL_VERSION, name)


def _saved_model(spark: SparkSession, tables_dir: str, use_lag: bool) -> PipelineModel:
    """Load a saved model, training and saving it first when none exists."""
    path = _model_path(spark, tables_dir, "tmax_with_lag" if use_lag else "tmax_without_lag")
    if not path_exists(spark, f"{path}/metadata"):
        train_tmax_model(previous_day_features(_clean(spark, tables_dir)), path, use_lag)
    return PipelineModel.load(path)


def run_tmax_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One usable reading per station and date."""
    return _clean(spark, tables_dir)


def run_previous_day_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings paired with the previous day's maximum."""
    return previous_day_features(_clean(spark, tables_dir))


def run_train_tmax_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and save the model with the previous day's maximum; validation scores."""
    features = previous_day_features(_clean(spark, tables_dir))
    return train_tmax_model(features, _model_path(spark, tables_dir, "tmax_with_lag"), use_lag=True)[1]


def run_train_tmax_model_no_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and save the model without the previous day's maximum; validation scores."""
    features = previous_day_features(_clean(spark, tables_dir))
    return train_tmax_model(features, _model_path(spark, tables_dir, "tmax_without_lag"), use_lag=False)[1]


def run_select_tmax_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare boosted trees with a random forest and save the better model."""
    features = previous_day_features(_clean(spark, tables_dir))
    return select_tmax_model(features, _model_path(spark, tables_dir, "tmax_selected"))


def run_evaluate_tmax_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both saved models on their training and validation parts."""
    models = {"with_lag": _saved_model(spark, tables_dir, True), "without_lag": _saved_model(spark, tables_dir, False)}
    return evaluate_models(models, previous_day_features(_clean(spark, tables_dir)))


def run_tmax_feature_importances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Importance of each feature in the saved model with the lag feature."""
    return feature_importances(spark, _saved_model(spark, tables_dir, True))


def run_forecast_next_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tomorrow's maximum for every station from the saved model."""
    return forecast_next_day(_clean(spark, tables_dir), _saved_model(spark, tables_dir, True))


# DuckDB statements over ``tmax_readings`` that state what the feature jobs return.
TMAX_INGEST_SQL = "SELECT DISTINCT * FROM tmax_readings WHERE tmax IS NOT NULL"

PREVIOUS_DAY_FEATURES_SQL = f"""
WITH c AS ({TMAX_INGEST_SQL})
SELECT t.station, t.date, dayofyear(t.date)::INTEGER AS day_of_year, t.latitude, t.longitude, t.elevation,
       t.tmax, y.tmax AS yesterday_tmax
FROM c t JOIN c y ON t.station = y.station AND y.date = t.date - INTERVAL 1 DAY
"""
