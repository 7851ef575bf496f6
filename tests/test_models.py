"""Splits, encoders, the three regressors, bundles and scoring."""

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tillroll.operators import modeling as mdl
from tillroll.plans import models
from tillroll.schemas import FEATURE_KEY, FEATURES


@pytest.fixture(scope="module")
def features(spark, sf0001):
    return models.split_features(spark, sf0001).toPandas()


def test_time_split_is_exact(spark, sf001):
    got = models.time_split(spark, sf001).toPandas()
    n = len(got)
    order = got.assign(_c=got.Country.isna()).sort_values(
        ["Year", "WeekOfYear", "DayOfWeek", "Month", "StockCode", "_c", "Country"], kind="mergesort")
    expected = ["train"] * (n * 4 // 5) + ["test"] * (n - n * 4 // 5)
    assert order.Split.tolist() == expected


def test_random_split_is_repeatable(spark, sf001):
    a = models.random_split(spark, sf001)
    b = models.random_split(spark, sf001).repartition(3)
    assert a.exceptAll(b).count() == 0
    share = a.where("Split = 'test'").count() / a.count()
    n = a.count()
    assert abs(share - 0.2) <= 0.005 + 3 * np.sqrt(0.16 / n)


def test_encode_labels_in_code_point_order(spark, sf001):
    got = models.encode_labels(spark, sf001).toPandas()
    ledger = pd.read_parquet(os.path.join(sf001, "ledger_lines.parquet"))
    for col in ["StockCode", "Country"]:
        labels = sorted(set(ledger[col].dropna()))
        part = got[(got.Column == col) & got.Label.notna()].sort_values("Index")
        assert part.Label.tolist() == labels and part.Index.tolist() == list(range(len(labels)))
    null_row = got[(got.Column == "Country") & got.Label.isna()]
    assert null_row.Index.tolist() == [ledger.Country.dropna().nunique()]


def _train_matrix(spark, folder):
    bundle = models.current_bundle(spark, folder)
    feats = models.split_features(spark, folder)
    enc = bundle.encoders.transform(feats).where("Split = 'train'").toPandas()
    x = enc[FEATURES].astype(float).fillna(0.0).to_numpy()
    return bundle, x, enc.TotalQuantity.astype(float).to_numpy()


def test_linear_model_is_least_squares(spark, sf0001):
    bundle, x, y = _train_matrix(spark, sf0001)
    design = np.hstack([x, np.ones((len(x), 1))])
    coef, *_ = np.linalg.lstsq(design, y, rcond=None)
    got = {r.Term: r.Coefficient for r in models.fit_linear(spark, sf0001).collect()}
    ours = np.array([got[f] for f in FEATURES] + [got["intercept"]])
    sse = lambda c: float(((design @ c - y) ** 2).sum())
    assert sse(ours) <= sse(coef) * (1 + 1e-9) + 1e-9


def test_tree_models_laws(spark, sf0001):
    bundle, x, y = _train_matrix(spark, sf0001)
    for name in ["RandomForest", "GradientBoosting"]:
        fit = models.fit_forest if name == "RandomForest" else models.fit_gbt
        p = fit(spark, sf0001).toPandas()
        if name == "RandomForest":
            assert p.Prediction.between(y.min() - 1e-9, y.max() + 1e-9).all()
        base = ((p.Actual - y.mean()) ** 2).sum()
        assert ((p.Actual - p.Prediction) ** 2).sum() < base
    imp = models.feature_importance(spark, sf0001).toPandas()
    assert imp.Feature.tolist() == imp.sort_values(["Importance", "Feature"]).Feature.tolist()
    assert (imp.Importance >= 0).all() and imp.Importance.sum() == pytest.approx(1.0, abs=1e-9)


def test_predictions_and_comparison_agree(spark, sf0001):
    preds = models.store_predictions(spark, sf0001).toPandas()
    test_rows = models.time_split(spark, sf0001).where("Split = 'test'").count()
    assert len(preds) == test_rows
    cmp = models.compare_models(spark, sf0001).toPandas().set_index("Model")
    for name, col in mdl.PREDICTION_COLUMNS.items():
        err = preds.TotalQuantity - preds[col]
        sst = ((preds.TotalQuantity - preds.TotalQuantity.mean()) ** 2).sum()
        assert cmp.loc[name, "RMSE"] == pytest.approx(np.sqrt((err ** 2).mean()), rel=1e-9)
        assert cmp.loc[name, "R2"] == pytest.approx(1 - (err ** 2).sum() / sst, rel=1e-9)
    assert cmp.IsBest.sum() == 1 and cmp.R2.idxmax() == cmp.index[cmp.IsBest][0]
    assert set(preds.BestModel) == {cmp.index[cmp.IsBest][0]}
    gate = models.validate_model(spark, sf0001).toPandas().set_index("Model")
    for name in gate.index:
        assert gate.loc[name, "Passed"] == bool(gate.loc[name, "R2"] >= 0.8 and gate.loc[name, "RMSE"] <= 200)


def test_accuracy_by_country_matches_predictions(spark, sf0001):
    preds = models.store_predictions(spark, sf0001).toPandas()
    got = models.accuracy_by_country(spark, sf0001).toPandas()
    top = preds.groupby("Country", dropna=False).size().sort_values(ascending=False)
    assert got.NumPredictions.tolist() == top.head(10).tolist()
    for row in got.itertuples():
        part = preds[preds.Country.isna()] if row.Country is None else preds[preds.Country == row.Country]
        assert row.AvgActual == pytest.approx(round(part.TotalQuantity.mean(), 2), abs=0.005)
        for short, col in (("LR", "LR_Prediction"), ("RF", "RF_Prediction"), ("GBT", "GBT_Prediction")):
            assert getattr(row, f"{short}_Avg") == pytest.approx(part[col].mean(), abs=0.0051)
            mae = (part.TotalQuantity - part[col]).abs().mean()
            assert getattr(row, f"{short}_MAE") == pytest.approx(mae, abs=0.0051)


def test_bundle_roundtrip_and_scoring(spark, sf0001):
    r = models.model_bundle_roundtrip(spark, sf0001).first()
    assert r.ScoresMatch and r.NumFeatures == 10 and list(r.Features) == FEATURES
    scores = models.batch_score_requests(spark, sf0001)
    assert scores.where("predicted_quantity < 0").count() == 0
    reqs = spark.read.parquet(os.path.join(sf0001, "scoring_requests.parquet"))
    assert scores.count() == reqs.count()
    one = reqs.limit(1)
    alone = models.score_requests(models.current_bundle(spark, sf0001), one).select("request_id", "predicted_quantity")
    assert alone.exceptAll(scores).count() == 0


def test_what_if_and_sanity(spark, sf0001):
    w = models.what_if(spark, sf0001)
    assert w.count() == 2016 and w.where("predicted_quantity < 0").count() == 0
    row = w.where("scenario_id = 2").first()
    assert (row.Year, row.AvgUnitPrice, row.NumInvoices, row.UniqueCustomers, row.StockCode_idx) == (
        2010, 3.75, 5, 4, 50)
    assert row.TotalRevenue == pytest.approx(187.5) and row.WeekOfYear == 4 * row.Month
    checks = {r.Check: r for r in models.model_sanity_checks(spark, sf0001).collect()}
    assert set(checks) == {"non_negative", "rises_with_revenue"}
    assert checks["non_negative"].Passed == (checks["non_negative"].Value >= 0)


def test_run_log_records_each_model(spark, sf0001):
    runs = models.log_run(spark, sf0001).toPandas()
    assert sorted(runs.RunName) == sorted(mdl.MODEL_NAMES)
    split = models.time_split(spark, sf0001).groupBy("Split").count().toPandas().set_index("Split")["count"]
    assert (runs.TrainRows == split["train"]).all() and (runs.TestRows == split["test"]).all()


def test_assemble_features_zero_fills(spark):
    # Made up for the test: one complete row and one with every feature missing.
    df = spark.createDataFrame([tuple(float(x) for x in range(1, 11)), tuple([None] * 10)], ", ".join(f"{c} double" for c in FEATURES))
    rows = mdl.assemble_features(df).select("features").collect()
    assert list(rows[0].features) == [float(x) for x in range(1, 11)] and list(rows[1].features) == [0.0] * 10
    assert mdl.assemble_features(df, how="drop").count() == 1


def test_models_do_not_depend_on_how_rows_arrive(spark, sf0001):
    small = {"RandomForest": {"numTrees": 3, "maxDepth": 3}}
    rows = mdl.fit_encoders(f := models.split_features(spark, sf0001).cache()).transform(f)
    a, b = (mdl.fit_models(rows.repartition(n), ["RandomForest"], small)["RandomForest"] for n in (3, 13))
    both = mdl.predict(b, mdl.predict(a, rows, "a"), "b")
    assert both.where(F.abs(F.col("a") - F.col("b")) > 1e-6).count() == 0
    f.unpersist()


def test_scoring_keeps_the_model_when_the_table_grows(spark, sf0001, tmp_path, monkeypatch):
    ledger = spark.read.parquet(f"{sf0001}/ledger_lines.parquet")
    ledger.write.parquet(f"{tmp_path}/ledger_lines.parquet")
    models.current_bundle(spark, sf0001).save(spark, models.model_base(spark, str(tmp_path)))
    ledger.limit(5).write.mode("append").parquet(f"{tmp_path}/ledger_lines.parquet")
    monkeypatch.setattr(models, "train", lambda *_: pytest.fail("scoring trained a model"))
    assert models.current_bundle(spark, str(tmp_path)).run_id == models.current_bundle(spark, sf0001).run_id


def test_model_info_row(spark, sf0001):
    info = models.current_bundle(spark, sf0001).model_info(spark).first()
    assert info.Target == "TotalQuantity" and info.NumFeatures == 10 and info.ModelName in mdl.MODEL_NAMES


def test_error_report_adds_up(spark, sf0001):
    report = models.model_error_report(spark, sf0001).toPandas()
    stored = models.store_predictions(spark, sf0001).toPandas()
    for model, column in mdl.PREDICTION_COLUMNS.items():
        residual = stored.TotalQuantity - stored[column]
        mine = report[report.Model == model]
        whole = mine[mine.Report == "all"].iloc[0]
        assert whole.Count == len(stored) and whole.Item is None
        assert whole.MAE == pytest.approx(residual.abs().mean())
        assert whole.RMSE == pytest.approx(np.sqrt((residual ** 2).mean()))
        assert whole.StdResidual == pytest.approx(residual.std(ddof=0))
        assert whole.IsBest == (stored.BestModel.iloc[0] == model)
        for kind in ("country", "week"):
            part = mine[mine.Report == kind]
            assert part.Count.sum() == whole.Count and part.Actual.sum() == whole.Actual
            assert part.Predicted.sum() == pytest.approx(whole.Predicted)
        france = stored[stored.Country == "France"]
        row = mine[(mine.Report == "country") & (mine.Item == "France")]
        assert row.Count.tolist() == ([len(france)] if len(france) else [])


def test_feature_drift_covers_every_feature(spark, sf0001):
    got = models.feature_drift(spark, sf0001).toPandas()
    assert sorted(got.Feature) == sorted(FEATURES)
    assert got.PSI.notna().all() and (got.PSI >= 0).all() and got.NullShare.between(0, 1).all()


@pytest.fixture
def quick_training(monkeypatch):
    """Train with a few shallow trees."""
    small = {"RandomForest": {"numTrees": 2, "maxDepth": 2}, "GradientBoosting": {"maxIter": 2, "maxDepth": 2}}
    full = models.train
    monkeypatch.setattr(models, "train", lambda spark, folder, params=small, **gate: full(spark, folder, params, **gate))


def test_evaluation_follows_the_table_and_scoring_does_not(spark, sf0001, tmp_path, quick_training, monkeypatch):
    folder, ledger = str(tmp_path), spark.read.parquet(f"{sf0001}/ledger_lines.parquet")
    ledger.where("InvoiceDate < '2024-01-01'").write.parquet(f"{folder}/ledger_lines.parquet")
    spark.read.parquet(f"{sf0001}/scoring_requests.parquet").write.parquet(f"{folder}/scoring_requests.parquet")
    test_rows = lambda: models.time_split(spark, folder).where("Split = 'test'").count()
    before, scoring = models.fit_linear(spark, folder).collect(), models.current_bundle(spark, folder).run_id
    assert models.store_predictions(spark, folder).count() == test_rows()

    ledger.where("InvoiceDate >= '2024-01-01'").write.mode("append").parquet(f"{folder}/ledger_lines.parquet")
    assert models.fit_linear(spark, folder).collect() != before
    evaluated = models.evaluated_bundle(spark, folder).run_id
    monkeypatch.setattr(models, "train", lambda *_: pytest.fail("trained again"))
    assert evaluated != scoring
    for job in (models.store_predictions, models.fit_forest, models.fit_gbt):
        assert job(spark, folder).count() == test_rows()
    assert {run.TestRows for run in models.log_run(spark, folder).collect()} == {test_rows()}
    assert models.model_error_report(spark, folder).where("Report = 'all'").first().Count == test_rows()
    assert models.accuracy_by_country(spark, folder).count() and models.compare_models(spark, folder).count() == 3

    ledger.limit(3).write.mode("append").parquet(f"{folder}/ledger_lines.parquet")
    models.batch_score_requests(spark, folder).collect()
    models.model_bundle_roundtrip(spark, folder).collect()


def test_a_rejected_run_is_evaluated_but_never_scores(spark, sf0001, tmp_path, quick_training):
    folder = str(tmp_path)
    spark.read.parquet(f"{sf0001}/ledger_lines.parquet").write.parquet(f"{folder}/ledger_lines.parquet")
    accepted = models.train(spark, folder, min_r2=-1e9, max_rmse=1e9).run_id
    rejected = models.train(spark, folder, min_r2=2.0).run_id
    assert models.current_bundle(spark, folder).run_id == accepted
    assert models.evaluated_bundle(spark, folder).run_id == rejected


def test_exported_bundle_is_replaced(spark, sf0001, tmp_path, quick_training):
    folder = str(tmp_path)
    for name in ("ledger_lines", "scoring_requests"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    models.train(spark, folder)
    assert models.model_bundle_roundtrip(spark, folder).first().ScoresMatch
    newest = models.train(spark, folder, min_r2=-1e9, max_rmse=1e9)
    assert models.model_bundle_roundtrip(spark, folder).first().ScoresMatch
    exported = mdl.Bundle.load(spark, f"{models.model_base(spark, folder)}/exported")
    assert list(exported.models) == [newest.best] and exported.trained_at == newest.trained_at.replace(tzinfo=None)
