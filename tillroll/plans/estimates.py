"""The rule-based demand estimate over demand features and what-if scenarios."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import estimates as est
from tillroll.operators.features import demand_features
from tillroll.plans.common import ledger, table


def _scored(spark: SparkSession, folder: str) -> DataFrame:
    return est.rule_scored(demand_features(ledger(spark, folder)))


def heuristic_demand(spark: SparkSession, folder: str) -> DataFrame:
    return est.heuristic_demand(table(spark, folder, "demand_scenarios"))


def regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return est.regression_metrics(_scored(spark, folder))


def detailed_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return est.detailed_metrics(_scored(spark, folder))


def residual_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return est.residual_histogram(_scored(spark, folder), bins=50)


def error_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return est.error_by_country(_scored(spark, folder), n=10)


def weekly_actual_vs_predicted(spark: SparkSession, folder: str) -> DataFrame:
    return est.weekly_actual_vs_predicted(_scored(spark, folder))


def prediction_sample(spark: SparkSession, folder: str) -> DataFrame:
    return est.prediction_sample(_scored(spark, folder), n=2000, seed=42)
