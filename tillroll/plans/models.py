"""Training, evaluation and scoring jobs for the demand models.

``train_demand_models`` fits the three regressors on the time-split demand
features of a table folder and stores, below the shared folder, a bundle
(encoders, scorers, metadata), the held-out predictions, the metrics and one
run-log record per model.  Jobs that score load the newest accepted bundle of the
table and train only if there is none, so scoring never refits, however the table
grows.  Jobs that evaluate answer for the table as it is: they use the newest run
over its present files and train again once these have changed.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import modeling as mdl
from tillroll.operators import drift
from tillroll.operators.estimates import error_report, residual_histogram, with_scenario_defaults
from tillroll.operators.features import demand_features
from tillroll.plans.common import LEDGER_TABLE, ledger, table
from tillroll.schemas import FEATURE_KEY, FEATURES, TARGET
from tillroll.session import computed_once, storage_path
from tillroll.sources.tables import publish_table, qualified_path, read_published, table_path, table_snapshot


def table_key(spark: SparkSession, folder: str, name: str = LEDGER_TABLE) -> str:
    """Short digest of where a table lies; it stays the same as the table grows."""
    return hashlib.sha256(qualified_path(spark, table_path(folder, name)).encode()).hexdigest()[:16]


def model_base(spark: SparkSession, folder: str) -> str:
    return storage_path(spark, "models", table_key(spark, folder))


def run_log_path(spark: SparkSession) -> str:
    return storage_path(spark, "runs")


def new_run_id() -> str:
    """Later runs sort after earlier ones."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + uuid.uuid4().hex[:6]


def split_features(spark: SparkSession, folder: str) -> DataFrame:
    return mdl.time_split(computed_once(demand_features(ledger(spark, folder))))


def train(spark: SparkSession, folder: str, params: dict | None = None,
          min_r2: float = mdl.MIN_R2, max_rmse: float = mdl.MAX_RMSE) -> mdl.Bundle:
    """Fit, score, compare, gate and store the three models; returns the bundle.

    The labelled feature table is written once and read back, which cuts the
    lineage before the iterative fits: a lost executor re-reads features
    instead of re-aggregating transactions.
    """
    base = model_base(spark, folder)
    run_id = new_run_id()
    run = f"{base}/runs/{run_id}"
    snapshot = table_snapshot(spark, table_path(folder, LEDGER_TABLE))  # before reading, so that later changes show
    labelled = split_features(spark, folder)
    labelled.write.parquet(f"{run}/features")
    feats = spark.read.parquet(f"{run}/features")

    encoders = mdl.fit_encoders(feats)
    encoded = encoders.transform(feats)
    train_rows = encoded.where(F.col("Split") == "train")
    models = mdl.fit_models(train_rows, params=params)
    trained_at = dt.datetime.now(dt.timezone.utc)

    preds = encoded.where(F.col("Split") == "test")
    for name, model in models.items():
        preds = mdl.predict(model, preds, mdl.PREDICTION_COLUMNS[name])
    preds.select(*FEATURE_KEY, TARGET, *mdl.PREDICTION_COLUMNS.values()) \
        .write.parquet(f"{run}/scored")
    scored = spark.read.parquet(f"{run}/scored")
    compared = mdl.compare_models(scored).withColumn("Passed", mdl.passes_gate(min_r2, max_rmse))
    compared.write.parquet(f"{run}/metrics")
    stored = spark.read.parquet(f"{run}/metrics")
    best_row = stored.where("IsBest").select("Model", "Passed").first()
    best = best_row["Model"]
    scored.withColumn("BestModel", F.lit(best)).select(
        *FEATURE_KEY, TARGET, *mdl.PREDICTION_COLUMNS.values(), "BestModel") \
        .write.parquet(f"{run}/predictions")

    sizes = feats.agg(F.count_if(F.col("Split") == "train").alias("train"),
                      F.count_if(F.col("Split") == "test").alias("test")).first()
    log = stored.select(
        F.col("Model").alias("RunName"),
        F.create_map(*[x for n in mdl.MODEL_NAMES for x in (F.lit(n), F.lit(mdl.model_params_json(
            n, (params or {}).get(n))))])[F.col("Model")].alias("Params"),
        F.lit(sizes["train"]).cast("bigint").alias("TrainRows"), F.lit(sizes["test"]).cast("bigint").alias("TestRows"),
        "RMSE", "MAE", "R2", F.current_timestamp().alias("LoggedAt"), F.lit(run_id).alias("RunId"))
    log.write.mode("append").parquet(run_log_path(spark))

    bundle = mdl.Bundle(encoders, models, best, trained_at, run_id, snapshot)
    bundle.save(spark, base, passed=bool(best_row["Passed"]))
    return bundle


def current_bundle(spark: SparkSession, folder: str) -> mdl.Bundle:
    """The bundle to score with: the newest accepted one for this table; trains one if none exists."""
    base = model_base(spark, folder)
    try:
        return mdl.Bundle.load(spark, base)
    except (FileNotFoundError, AnalysisException):
        return train(spark, folder)


def evaluated_bundle(spark: SparkSession, folder: str) -> mdl.Bundle:
    """The newest run over the table as it is now; trains if there is none."""
    snapshot = table_snapshot(spark, table_path(folder, LEDGER_TABLE))
    try:
        return mdl.Bundle.load(spark, model_base(spark, folder), snapshot=snapshot)
    except (FileNotFoundError, AnalysisException):
        return train(spark, folder)


def _run_path(spark: SparkSession, folder: str, bundle: mdl.Bundle) -> str:
    return f"{model_base(spark, folder)}/runs/{bundle.run_id}"


# ---------------------------------------------------------------- named jobs

def train_demand_models(spark: SparkSession, folder: str) -> DataFrame:
    """Train, evaluate and gate the three models; one metrics row per model."""
    bundle = train(spark, folder)
    return spark.read.parquet(f"{_run_path(spark, folder, bundle)}/metrics").select(
        "Model", "RMSE", "MAE", "R2", "IsBest", "Passed")


def encode_labels(spark: SparkSession, folder: str) -> DataFrame:
    return mdl.encode_labels(demand_features(ledger(spark, folder)))


def time_split(spark: SparkSession, folder: str) -> DataFrame:
    return split_features(spark, folder).select(*FEATURE_KEY, "Split")


def random_split(spark: SparkSession, folder: str) -> DataFrame:
    return mdl.random_split(demand_features(ledger(spark, folder)), test=0.2, seed=42).select(*FEATURE_KEY, "Split")


def fit_linear(spark: SparkSession, folder: str) -> DataFrame:
    return mdl.linear_terms(evaluated_bundle(spark, folder).models["LinearRegression"])


def _test_predictions(spark: SparkSession, folder: str, name: str) -> DataFrame:
    bundle = evaluated_bundle(spark, folder)
    preds = spark.read.parquet(f"{_run_path(spark, folder, bundle)}/predictions")
    return preds.select(*FEATURE_KEY, F.col(TARGET).alias("Actual"),
                        F.col(mdl.PREDICTION_COLUMNS[name]).alias("Prediction"))


def fit_forest(spark: SparkSession, folder: str) -> DataFrame:
    return _test_predictions(spark, folder, "RandomForest")


def fit_gbt(spark: SparkSession, folder: str) -> DataFrame:
    return _test_predictions(spark, folder, "GradientBoosting")


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    return mdl.feature_importance(evaluated_bundle(spark, folder).models["GradientBoosting"])


def store_predictions(spark: SparkSession, folder: str) -> DataFrame:
    bundle = evaluated_bundle(spark, folder)
    return spark.read.parquet(f"{_run_path(spark, folder, bundle)}/predictions")


def compare_models(spark: SparkSession, folder: str) -> DataFrame:
    return mdl.compare_models(store_predictions(spark, folder))


def accuracy_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return mdl.accuracy_by_country(store_predictions(spark, folder), n=10)


def model_error_report(spark: SparkSession, folder: str) -> DataFrame:
    """Errors of the trained models overall, by country and by week; stores their residual histograms."""
    scored = store_predictions(spark, folder)
    histograms = [residual_histogram(scored, actual=TARGET, predicted=column).withColumn("Model", F.lit(name))
                  for name, column in mdl.PREDICTION_COLUMNS.items()]
    publish_table(reduce(DataFrame.unionByName, histograms), f"{model_base(spark, folder)}/residual_histograms")
    return error_report(scored, mdl.PREDICTION_COLUMNS)


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Live scoring requests against the features of the training rows."""
    place = f"{model_base(spark, folder)}/drift_features"
    publish_table(split_features(spark, folder), place)  # read four times below
    labelled = read_published(spark, place)
    rows, encoded = labelled.where("Split = 'train'"), computed_once(mdl.encode_labels(labelled))
    for column, index in mdl.LABEL_COLUMNS.items():
        labels = encoded.where(F.col("Column") == column).select(
            F.col("Label").alias("_label"), F.col("Index").alias(index))
        rows = rows.join(labels, F.col(column).eqNullSafe(F.col("_label")), "left").drop("_label")

    def rounded(df: DataFrame) -> DataFrame:
        return df.withColumns({c: F.round(c, 2) for c in ("AvgUnitPrice", "TotalRevenue")})

    return drift.feature_drift(rounded(rows), rounded(_requests(spark, folder)), FEATURES)


def validate_model(spark: SparkSession, folder: str) -> DataFrame:
    bundle = evaluated_bundle(spark, folder)
    metrics = spark.read.parquet(f"{_run_path(spark, folder, bundle)}/metrics")
    return mdl.validate_model(metrics)


def log_run(spark: SparkSession, folder: str) -> DataFrame:
    """The run-log records of the newest training run of this data."""
    bundle = evaluated_bundle(spark, folder)
    runs = spark.read.option("mergeSchema", "true").parquet(run_log_path(spark))
    return runs.where(F.col("RunId") == bundle.run_id).drop("RunId")


def _requests(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "scoring_requests")


def score_requests(bundle: mdl.Bundle, requests: DataFrame) -> DataFrame:
    """request_id, received_at and the non-negative predicted quantity."""
    raw = mdl.predict(bundle.scorer, requests.select("request_id", "received_at",
                                                     *[c for c in FEATURES if c in requests.columns]))
    return raw.select("request_id", "received_at", mdl.predicted_quantity("prediction").alias("predicted_quantity"))


def batch_score_requests(spark: SparkSession, folder: str) -> DataFrame:
    bundle = current_bundle(spark, folder)
    return score_requests(bundle, _requests(spark, folder)).select("request_id", "predicted_quantity")


def model_bundle_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the chosen model with its encoders as the table's one exported bundle, load it back,
    compare metadata and scores.

    Each export replaces the one before for every reader; a failed one leaves it readable.
    """
    bundle = current_bundle(spark, folder)
    place = f"{model_base(spark, folder)}/exported"
    chosen = mdl.Bundle(bundle.encoders, {bundle.best: bundle.scorer}, bundle.best, bundle.trained_at,
                        new_run_id(), bundle.snapshot)
    chosen.save(spark, place)
    loaded = mdl.Bundle.load(spark, place)
    reqs = _requests(spark, folder)
    before = mdl.predict(bundle.scorer, reqs).select("request_id", F.col("prediction").alias("a"))
    after = mdl.predict(loaded.scorer, reqs).select("request_id", F.col("prediction").alias("b"))
    mismatches = before.join(after, "request_id", "full_outer").where(
        ~F.col("a").eqNullSafe(F.col("b"))).agg(F.count(F.lit(1))).scalar()
    return loaded.metadata(spark).withColumn("ScoresMatch", mismatches == 0)


WHAT_IF_YEAR = 2010
WHAT_IF_PRODUCT_INDEX = 50
WHAT_IF_COUNTRY_INDEX = 0


def what_if_features(scenarios: DataFrame) -> DataFrame:
    """Full feature rows for what-if scenarios, with the stated defaults."""
    s = with_scenario_defaults(scenarios)
    inv = F.col("NumInvoices")
    return s.select(
        "scenario_id", F.lit(WHAT_IF_YEAR).alias("Year"), "Month", (F.lit(4) * F.col("Month")).alias("WeekOfYear"),
        "DayOfWeek", "AvgUnitPrice", "NumInvoices",
        F.greatest(F.lit(1), inv - 1).cast("int").alias("UniqueCustomers"),
        (F.lit(10.0) * F.col("AvgUnitPrice") * inv).alias("TotalRevenue"),
        F.lit(WHAT_IF_PRODUCT_INDEX).alias("StockCode_idx"), F.lit(WHAT_IF_COUNTRY_INDEX).alias("Country_idx"))


def what_if(spark: SparkSession, folder: str) -> DataFrame:
    bundle = current_bundle(spark, folder)
    rows = what_if_features(table(spark, folder, "demand_scenarios"))
    scored = mdl.predict(bundle.scorer, rows)
    return scored.select(*rows.columns, mdl.predicted_quantity("prediction").alias("predicted_quantity")) \
        .orderBy("scenario_id")


# Probe feature row (in FEATURES order) and the revenues compared by the check.
SANITY_PROBE = [2010, 11, 46, 3, 3.75, 5, 4, 185.0, 42, 0]
LOW_REVENUE, HIGH_REVENUE = 50.0, 5000.0


def model_sanity_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Non-negative output on the probe, and more demand at higher revenue."""
    bundle = current_bundle(spark, folder)
    rev = FEATURES.index("TotalRevenue")
    probes = [("probe", SANITY_PROBE),
              ("low", SANITY_PROBE[:rev] + [LOW_REVENUE] + SANITY_PROBE[rev + 1:]),
              ("high", SANITY_PROBE[:rev] + [HIGH_REVENUE] + SANITY_PROBE[rev + 1:])]
    schema = "probe string, " + ", ".join(f"{c} double" for c in FEATURES)
    rows = spark.createDataFrame([(n, *map(float, v)) for n, v in probes], schema)
    p = mdl.predict(bundle.scorer, rows).groupBy().pivot("probe", ["probe", "low", "high"]).agg(F.first("prediction"))
    checks = F.array(
        F.struct(F.lit("non_negative").alias("Check"), F.col("probe").alias("Value"),
                 (F.col("probe") >= 0).alias("Passed")),
        F.struct(F.lit("rises_with_revenue").alias("Check"), (F.col("high") - F.col("low")).alias("Value"),
                 ((F.col("high") - F.col("low")) > 0).alias("Passed")))
    return p.select(F.explode(checks).alias("c")).select("c.*")
