"""Demand models on Spark ML: encoding, splits, three regressors, bundles, scoring.

The model estimates same-day quantity of a product in a country from ten
features (calendar parts, price, invoices, customers, revenue and two label
indexes).  Note that TotalRevenue is nearly quantity x price, so the fit
describes the day it is given rather than forecasting an unseen one.

A bundle has two fitted pipelines: the *encoders* (label -> index for
StockCode and Country) and one *scorer* per model (null-to-zero feature
preparation, vector assembly, regressor).  Scoring requests already carry
indexes, so they need only a scorer.  Training data is persisted while the
trees iterate over it, and tree training checkpoints to the shared folder so
a lost executor does not replay the whole boosting history.
"""

from __future__ import annotations

import json
import uuid
from concurrent.futures import ThreadPoolExecutor
from fractions import Fraction

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from tillroll.functions.money import round2
from tillroll.operators.estimates import regression_metrics
from tillroll.operators.ranks import number_labels
from tillroll.operators.reports import top_n
from tillroll.schemas import FEATURE_KEY, FEATURES, TARGET
from tillroll.session import computed_once

MODEL_NAMES = ["LinearRegression", "RandomForest", "GradientBoosting"]
PREDICTION_COLUMNS = {"LinearRegression": "LR_Prediction", "RandomForest": "RF_Prediction",
                      "GradientBoosting": "GBT_Prediction"}
DEFAULT_PARAMS = {
    "LinearRegression": {"regParam": 0.0, "elasticNetParam": 0.0, "solver": "normal", "fitIntercept": True},
    "RandomForest": {"numTrees": 100, "maxDepth": 8, "featureSubsetStrategy": "all", "seed": 42},
    "GradientBoosting": {"maxIter": 200, "maxDepth": 6, "stepSize": 0.1, "subsamplingRate": 0.8,
                         "lossType": "squared", "seed": 42},
}
LABEL_COLUMNS = {"StockCode": "StockCode_idx", "Country": "Country_idx"}
# Acceptance thresholds of the model gate.
MIN_R2, MAX_RMSE = 0.80, 200.0


# ---------------------------------------------------------------- encoding

def encode_labels(features: DataFrame) -> DataFrame:
    """Index of every label in code-point order, per column; a null Country gets
    the index after the last label (the slot unseen and null labels share)."""
    out, features = None, computed_once(features.select(*LABEL_COLUMNS).distinct())
    for col in LABEL_COLUMNS:
        labels = features.select(F.col(col).alias("Label")).where(F.col("Label").isNotNull()).distinct()
        indexed = number_labels(labels, "Label", "Index").select(F.lit(col).alias("Column"), "Label", "Index")
        if col == "Country":
            count = labels.agg(F.count(F.lit(1)).cast("int")).scalar()
            null_row = features.sparkSession.range(1).select(
                F.lit(col).alias("Column"), F.lit(None).cast("string").alias("Label"), count.alias("Index"))
            indexed = indexed.unionByName(null_row)
        out = indexed if out is None else out.unionByName(indexed)
    return out


def fit_encoders(features: DataFrame) -> PipelineModel:
    """StringIndexers in ascending code-point order; null and unseen labels map
    to the slot after the last label."""
    stages = [StringIndexer(inputCol=src, outputCol=dst, stringOrderType="alphabetAsc", handleInvalid="keep")
              for src, dst in LABEL_COLUMNS.items()]
    return Pipeline(stages=stages).fit(features)


# ---------------------------------------------------------------- splits

DAY_ORDER = ["Year", "WeekOfYear", "DayOfWeek", "Month"]


def time_split(features: DataFrame, train: float = 0.8, day_order=DAY_ORDER) -> DataFrame:
    """Label the first floor(train x n) rows in (day keys, StockCode, Country) order
    ``train`` and the rest ``test``.

    Rows are counted per day key (one row per trading day, a small table),
    running totals of those counts give each day's first position, and rows
    are numbered only within their own day.  No step sorts the whole table.
    The per-day table grows with the calendar, not the data; Spark chooses how to
    join it by its size.
    """
    frac = Fraction(train).limit_denominator(1_000_000)
    days = list(day_order)
    counts = features.groupBy(*days).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(*days).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    total = counts.agg(F.sum("_n")).scalar()
    # floor(train x n) in exact integer arithmetic.
    cutoff = F.floor((total.cast("bigint") * F.lit(frac.numerator)).cast("decimal(38,0)") / F.lit(frac.denominator))
    within = Window.partitionBy(*days).orderBy(F.asc_nulls_last("StockCode"), F.asc_nulls_last("Country"))
    pos = F.col("_start") + F.row_number().over(within) - 1
    labelled = features.join(offsets.drop("_n"), days).withColumn(
        "Split", F.when(pos < cutoff, F.lit("train")).otherwise(F.lit("test")))
    return labelled.drop("_start")


def random_split(features: DataFrame, test: float = 0.2, seed: int = 42, key=FEATURE_KEY) -> DataFrame:
    """Repeatable shuffled split: a seeded hash of the row key decides, so reruns,
    partitionings and row orders agree."""
    scale = 1 << 30
    h = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in key]), F.lit(scale))
    return features.withColumn("Split", F.when(h < F.lit(int(test * scale)), F.lit("test")).otherwise(F.lit("train")))


# ---------------------------------------------------------------- models

def _prepare_features() -> SQLTransformer:
    """Features as doubles with nulls as 0.  The expressions also drop the
    indexers' nominal metadata, so trees treat indexes as numbers."""
    cols = ", ".join(f"COALESCE(CAST({c} AS DOUBLE), 0D) AS __f_{c}" for c in FEATURES)
    return SQLTransformer(statement=f"SELECT *, {cols} FROM __THIS__")


def assemble_features(df: DataFrame, cols=FEATURES, how: str = "zero", output: str = "features") -> DataFrame:
    """The feature vector of each row: nulls zero-filled (``how='zero'``) or the
    row dropped (``how='drop'``), then assembled into one vector column."""
    prepared = df.fillna(0, subset=list(cols)) if how == "zero" else df.dropna(subset=list(cols))
    doubles = prepared.withColumns({c: F.col(c).cast("double") for c in cols})
    return VectorAssembler(inputCols=list(cols), outputCol=output).transform(doubles)


def _regressor(name: str, params: dict):
    common = {"featuresCol": "features", "labelCol": "label", "predictionCol": "prediction"}
    if name == "LinearRegression":
        return LinearRegression(**common, **params)
    if name == "RandomForest":
        return RandomForestRegressor(**common, checkpointInterval=10, **params)
    if name == "GradientBoosting":
        return GBTRegressor(**common, checkpointInterval=10, **params)
    raise ValueError(f"unknown model {name}")


def scorer_pipeline(name: str, params: dict | None = None) -> Pipeline:
    """Unfitted scorer: prepare features, assemble the vector, regress on ``label``."""
    p = dict(DEFAULT_PARAMS[name], **(params or {}))
    return Pipeline(stages=[
        _prepare_features(),
        VectorAssembler(inputCols=[f"__f_{c}" for c in FEATURES], outputCol="features", handleInvalid="keep"),
        _regressor(name, p),
    ])


def with_label(df: DataFrame) -> DataFrame:
    return df.withColumn("label", F.col(TARGET).cast("double"))


# Training rows per partition, and the fewest partitions.  Neither depends on the
# cluster: trees sample their rows by partition, so another number gives other trees.
ROWS_PER_PARTITION, MIN_PARTITIONS = 250_000, 8


def fit_models(train: DataFrame, names=MODEL_NAMES, params: dict | None = None) -> dict[str, PipelineModel]:
    """Fit the named models on encoded training rows.

    The rows are dealt to partitions by their key and sorted there, so the same rows
    and seed give the same models on any cluster, and persisted while the trees
    iterate.  The models are independent, so they are fitted concurrently: Spark
    interleaves their jobs, which keeps the cores busy while boosting rounds wait
    on their many small stages.
    """
    partitions = max(MIN_PARTITIONS, -(-train.count() // ROWS_PER_PARTITION))
    spread = train.repartition(partitions, *FEATURE_KEY).sortWithinPartitions(*FEATURE_KEY)
    data = with_label(spread).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        data.count()
        with ThreadPoolExecutor(max_workers=len(names)) as pool:
            futures = {n: pool.submit(scorer_pipeline(n, (params or {}).get(n)).fit, data) for n in names}
            return {n: f.result() for n, f in futures.items()}
    finally:
        data.unpersist()


def with_features(df: DataFrame) -> DataFrame:
    """Absent feature columns count as 0."""
    missing = {c: F.lit(0) for c in FEATURES if c not in df.columns}
    return df.withColumns(missing) if missing else df


def predict(model: PipelineModel, df: DataFrame, name: str = "prediction") -> DataFrame:
    """Raw model output for each row, in column ``name``; the input columns are kept."""
    scored = model.transform(with_features(df))
    keep = [c for c in df.columns if c not in ("features", "label", "prediction")]
    return scored.select(*keep, F.col("prediction").alias(name))


def predicted_quantity(raw: str | Column = "prediction") -> Column:
    """Non-negative quantity, half away from zero to 2 decimals."""
    c = F.col(raw) if isinstance(raw, str) else raw
    return round2(F.greatest(c, F.lit(0.0)))


def linear_terms(model: PipelineModel) -> DataFrame:
    """Coefficients of a fitted linear scorer: one row per feature and the intercept."""
    lr = model.stages[-1]
    spark = SparkSession.getActiveSession()
    rows = [(f, float(c)) for f, c in zip(FEATURES, lr.coefficients.toArray())] + [("intercept", float(lr.intercept))]
    return spark.createDataFrame(rows, "Term string, Coefficient double")


def feature_importance(model: PipelineModel) -> DataFrame:
    """Each feature's share of the total split gain of a tree model, ascending."""
    trees = model.stages[-1]
    spark = SparkSession.getActiveSession()
    rows = [(f, float(v)) for f, v in zip(FEATURES, trees.featureImportances.toArray())]
    return spark.createDataFrame(rows, "Feature string, Importance double").orderBy("Importance", "Feature")


def model_params_json(name: str, params: dict | None = None) -> str:
    return json.dumps(dict(DEFAULT_PARAMS[name], **(params or {})), sort_keys=True)


# ---------------------------------------------------------------- evaluation

def compare_models(predictions: DataFrame, actual: str = TARGET) -> DataFrame:
    """One metrics row per model from a predictions table; IsBest marks the highest
    R2 (the first model in the listed order wins ties)."""
    long = predictions.select(actual, F.explode(F.array(*[
        F.struct(F.lit(i).alias("_i"), F.lit(n).alias("Model"), F.col(c).alias("Predicted"))
        for i, (n, c) in enumerate(PREDICTION_COLUMNS.items())])).alias("m")).select(actual, "m.*")
    per = regression_metrics(long, actual, "Predicted", group=["_i", "Model"])
    return mark_best(per.select("_i", "Model", "RMSE", "MAE", "R2"))


def mark_best(metrics: DataFrame) -> DataFrame:
    """IsBest for the highest R2; ties go to the earliest model (column ``_i``)."""
    w = Window.orderBy(F.desc_nulls_last("R2"), F.asc("_i"))
    return metrics.withColumn("IsBest", F.row_number().over(w) == 1).orderBy("_i").drop("_i")


def passes_gate(min_r2: float = MIN_R2, max_rmse: float = MAX_RMSE) -> Column:
    """R2 >= min_r2 and RMSE <= max_rmse; a null metric fails."""
    return F.coalesce((F.col("R2") >= min_r2) & (F.col("RMSE") <= max_rmse), F.lit(False))


def validate_model(metrics: DataFrame, min_r2: float = MIN_R2, max_rmse: float = MAX_RMSE) -> DataFrame:
    """Passed when R2 >= min_r2 and RMSE <= max_rmse; a null metric fails."""
    return metrics.select("Model", "R2", "RMSE", passes_gate(min_r2, max_rmse).alias("Passed"))


def accuracy_by_country(predictions: DataFrame, n: int = 10, actual: str = TARGET) -> DataFrame:
    """Per country: rows, mean actual and each model's mean prediction and MAE (2 decimals)."""
    a = F.col(actual).cast("double")
    aggs = [F.count(F.lit(1)).alias("NumPredictions"), F.avg(a).alias("AvgActual")]
    short = {"LinearRegression": "LR", "RandomForest": "RF", "GradientBoosting": "GBT"}
    for name, col in PREDICTION_COLUMNS.items():
        aggs += [F.avg(col).alias(f"{short[name]}_Avg"), F.avg(F.abs(a - F.col(col))).alias(f"{short[name]}_MAE")]
    agg = predictions.groupBy("Country").agg(*aggs)
    cols = ["AvgActual"] + [f"{s}_{k}" for s in short.values() for k in ("Avg", "MAE")]
    return top_n(agg, n, F.desc("NumPredictions"), F.asc_nulls_last("Country")).select(
        "Country", "NumPredictions", *[round2(c).alias(c) for c in cols])


# ---------------------------------------------------------------- bundles

class _LazyModels(dict):
    """Scorers by name, each loaded from storage on first use."""

    def __init__(self, run: str, names):
        super().__init__()
        self._run, self._names = run, list(names)

    def __missing__(self, name: str) -> PipelineModel:
        if name not in self._names:
            raise KeyError(name)
        model = PipelineModel.load(f"{self._run}/models/{name}")
        self[name] = model
        return model

    def __iter__(self):
        return iter(self._names)

    def __len__(self):
        return len(self._names)

    def items(self):
        return [(n, self[n]) for n in self._names]

    def keys(self):
        return list(self._names)


_LOADED: dict[str, "Bundle"] = {}


class Bundle:
    """Fitted encoders, scorers by name and metadata, stored under one folder.

    Layout: ``<base>/runs/<run_id>/encoders``, ``.../models/<name>`` and a
    one-row ``<base>/meta/run_id=<run_id>`` table written last, so a run
    becomes visible only once complete.  Loaded scorers are read lazily and
    kept for the session.  ``snapshot`` names the table content the models were
    fitted on.
    """

    def __init__(self, encoders, models, best: str, trained_at, run_id: str | None = None, snapshot: str | None = None):
        self._encoders, self.models, self.best, self.snapshot = encoders, models, best, snapshot
        self.trained_at = trained_at
        self.run_id = run_id or uuid.uuid4().hex
        self._run = None

    @property
    def encoders(self) -> PipelineModel:
        if self._encoders is None:
            self._encoders = PipelineModel.load(f"{self._run}/encoders")
        return self._encoders

    @property
    def scorer(self) -> PipelineModel:
        return self.models[self.best]

    def save(self, spark: SparkSession, base: str, passed: bool = True) -> str:
        run = f"{base}/runs/{self.run_id}"
        self.encoders.write().save(f"{run}/encoders")
        for name in list(self.models):
            self.models[name].write().save(f"{run}/models/{name}")
        meta = spark.createDataFrame(
            [(self.best, TARGET, list(FEATURES), len(FEATURES), self.trained_at, passed, sorted(self.models),
              self.snapshot)],
            "ModelName string, Target string, Features array<string>, NumFeatures int, TrainedAt timestamp, "
            "Passed boolean, Models array<string>, Snapshot string")
        meta.write.parquet(f"{base}/meta/run_id={self.run_id}")
        return run

    @staticmethod
    def load(spark: SparkSession, base: str, snapshot: str | None = None) -> "Bundle":
        """A stored run.  With ``snapshot``, the newest one fitted on that table
        content, whether or not it passed the model gate: the one to evaluate.  Without,
        the one to score with: the newest that passed, else (nothing passed yet) the
        newest.  A run that fails the gate therefore never displaces an accepted model."""
        meta = spark.read.parquet(f"{base}/meta")
        order = [F.desc("TrainedAt"), F.desc("run_id")]
        if snapshot is not None:
            meta = meta.where(F.col("Snapshot") == snapshot)
        else:
            order.insert(0, F.desc("Passed"))
        row = meta.orderBy(*order).first()
        if row is None:
            raise FileNotFoundError(f"no model bundle under {base}")
        run = f"{base}/runs/{row['run_id']}"
        if run in _LOADED:
            return _LOADED[run]
        bundle = Bundle(None, _LazyModels(run, row["Models"]), row["ModelName"], row["TrainedAt"], row["run_id"],
                        row["Snapshot"])
        bundle._run = run
        _LOADED[run] = bundle
        return bundle

    def model_info(self, spark: SparkSession) -> DataFrame:
        """Name, target, feature list, feature count and training time, as one row."""
        return self.metadata(spark)

    def metadata(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [(self.best, TARGET, list(FEATURES), len(FEATURES), self.trained_at)],
            "ModelName string, Target string, Features array<string>, NumFeatures int, TrainedAt timestamp")
