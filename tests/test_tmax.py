import datetime

import pytest
from pyspark.ml import PipelineModel

from ridgeline.plans import tmax as tm
from ridgeline.sources.schemas import TMAX_READINGS
from ridgeline.sources.tables import read_table
from tests.oracle import assert_same_rows


def test_features_and_forecast_hand_worked(spark):
    rows = [("S", datetime.date(2019, 12, 31), 1.0, 2.0, 3.0, 1.0), ("S", datetime.date(2020, 1, 1), 1.0, 2.0, 3.0, 2.0),
            ("S", datetime.date(2020, 1, 3), 1.0, 2.0, 3.0, 4.0), ("S", datetime.date(2020, 1, 3), 1.0, 2.0, 3.0, 4.0),
            ("S", datetime.date(2020, 1, 4), 1.0, 2.0, 3.0, None)]
    clean = tm.tmax_ingest(spark.createDataFrame(rows, TMAX_READINGS))
    assert clean.count() == 3
    feats = [tuple(r) for r in tm.previous_day_features(clean).collect()]
    assert feats == [("S", datetime.date(2020, 1, 1), 1, 1.0, 2.0, 3.0, 2.0, 1.0)]
    nxt = [tuple(r) for r in tm.next_day_inputs(clean).collect()]
    assert nxt == [("S", datetime.date(2020, 1, 4), 4, 1.0, 2.0, 3.0, 4.0)]


@pytest.mark.parametrize(
    "runner, sql",
    [(tm.run_tmax_ingest, tm.TMAX_INGEST_SQL), (tm.run_previous_day_features, tm.PREVIOUS_DAY_FEATURES_SQL)],
)
def test_runners_match_sql(spark, sf001, runner, sql):
    assert_same_rows(runner(spark, sf001), sf001, sql)


def test_models_meet_their_targets(spark, sf001):
    with_lag = dict(tuple(r) for r in tm.run_train_tmax_model(spark, sf001).collect())
    without = dict(tuple(r) for r in tm.run_train_tmax_model_no_lag(spark, sf001).collect())
    assert with_lag["r2"] >= 0.6 and with_lag["rmse"] <= 8
    assert 0.35 <= without["r2"] < with_lag["r2"]
    table = {(r["model"], r["dataset"]): r for r in tm.run_evaluate_tmax_models(spark, sf001).collect()}
    assert len(table) == 4
    assert table[("with_lag", "validation")]["r2"] == pytest.approx(with_lag["r2"])
    assert table[("with_lag", "validation")]["r2"] > table[("without_lag", "validation")]["r2"]
    assert table[("with_lag", "validation")]["rmse"] < table[("without_lag", "validation")]["rmse"]
    assert all(r["r2"] <= 1 and r["rmse"] >= 0 for r in table.values())
    importances = dict(tuple(r) for r in tm.run_tmax_feature_importances(spark, sf001).collect())
    assert sum(importances.values()) == pytest.approx(1.0, abs=1e-6)
    assert max(importances, key=importances.get) == "yesterday_tmax"
    forecast = tm.run_forecast_next_day(spark, sf001)
    clean = tm.run_tmax_ingest(spark, sf001)
    assert forecast.count() == clean.select("station").distinct().count()
    latest = {r["station"]: r for r in tm.next_day_inputs(clean).collect()}
    close = [abs(r["prediction"] - latest[r["station"]]["yesterday_tmax"]) <= 15 for r in forecast.collect()]
    assert sum(close) >= 0.95 * len(close)
    # a reloaded model predicts what the saved one did
    again = {r["station"]: r["prediction"] for r in tm.run_forecast_next_day(spark, sf001).collect()}
    assert again == {r["station"]: r["prediction"] for r in forecast.collect()}


def test_the_better_model_is_saved(spark, sf001, tmp_path):
    features = tm.previous_day_features(tm.tmax_ingest(read_table(spark, sf001, "tmax_readings")))
    rows = tm.select_tmax_model(features, str(tmp_path / "best")).collect()
    (best,) = [r for r in rows if r["selected"]]
    assert len(rows) == 2 and best["rmse"] == min(r["rmse"] for r in rows)
    loaded = PipelineModel.load(str(tmp_path / "best"))
    held_out = tm.with_split(features).where("validation")
    assert tm.regression_scores(loaded.transform(held_out)).first()["rmse"] == pytest.approx(best["rmse"])
