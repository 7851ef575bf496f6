"""The rule-based demand estimate and the error reports of any scored table.

The estimate needs no model: demand = max(1, floor(invoices x 15 / max(price,
0.5) x s)) with a seasonal factor s (1.3 in November and December, 0.85 in
June and July, else 1), evaluated in double precision.  The error reports
work on any table with an actual and a predicted column, so they serve the
trained regressors as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.calendar import week_label
from tillroll.operators.quality import equal_width_histogram
from tillroll.operators.reports import top_n
from tillroll.schemas import FEATURE_KEY

# Seasonal demand factors by month number, and the price floor of the rule.
PEAK_MONTHS, PEAK_FACTOR = [11, 12], 1.3
SLOW_MONTHS, SLOW_FACTOR = [6, 7], 0.85
PRICE_FLOOR = 0.5
BASE_UNITS = 15.0

# What-if defaults for a scenario's missing price or invoice count.
DEFAULT_PRICE = 3.75
DEFAULT_INVOICES = 5


def seasonal_factor(month: str | Column = "Month") -> Column:
    m = F.col(month) if isinstance(month, str) else month
    return (F.when(m.isin(PEAK_MONTHS), F.lit(PEAK_FACTOR))
            .when(m.isin(SLOW_MONTHS), F.lit(SLOW_FACTOR)).otherwise(F.lit(1.0)))


def rule_estimate(invoices: str = "NumInvoices", price: str = "AvgUnitPrice", month: str = "Month") -> Column:
    """max(1, floor(invoices x (15 / max(price, 0.5)) x s)) as bigint."""
    p = F.col(price).cast("double")
    floored_price = F.when(p.isNotNull(), F.greatest(p, F.lit(PRICE_FLOOR)))
    raw = F.col(invoices).cast("double") * (F.lit(BASE_UNITS) / floored_price) * seasonal_factor(month)
    return F.greatest(F.lit(1).cast("bigint"), F.floor(raw).cast("bigint"))


def with_scenario_defaults(scenarios: DataFrame) -> DataFrame:
    return scenarios.withColumns({
        "AvgUnitPrice": F.coalesce(F.col("AvgUnitPrice"), F.lit(DEFAULT_PRICE)),
        "NumInvoices": F.coalesce(F.col("NumInvoices"), F.lit(DEFAULT_INVOICES)).cast("int"),
    })


def heuristic_demand(scenarios: DataFrame) -> DataFrame:
    """Rule-based demand for each what-if scenario when no model is available."""
    s = with_scenario_defaults(scenarios)
    return s.select("scenario_id", "Month", "DayOfWeek", "AvgUnitPrice", "NumInvoices",
                    rule_estimate().alias("Demand")).orderBy("scenario_id")


def rule_scored(features: DataFrame) -> DataFrame:
    """Demand features with Actual = TotalQuantity and Predicted = the rule estimate."""
    return features.select(*FEATURE_KEY, F.col("TotalQuantity").alias("Actual"),
                           rule_estimate().alias("Predicted"))


def _err(actual: str, predicted: str) -> Column:
    return F.col(actual).cast("double") - F.col(predicted).cast("double")


def regression_metrics(scored: DataFrame, actual: str = "Actual", predicted: str = "Predicted",
                       group: list[str] | None = None) -> DataFrame:
    """Rows, RMSE, MAE and R2 = 1 - SSE/SST (null when SST = 0), in one pass,
    overall or per ``group``.

    SST is n times the population variance of the actuals, which Spark
    accumulates with a numerically stable update rather than sum of squares.
    """
    group = list(group or [])
    e = _err(actual, predicted)
    a = F.col(actual).cast("double")
    agg = scored.groupBy(*group).agg(
        F.count(F.lit(1)).alias("Rows"), F.avg(e * e).alias("_mse"), F.avg(F.abs(e)).alias("MAE"),
        F.sum(e * e).alias("_sse"), (F.var_pop(a) * F.count(a)).alias("_sst"))
    return agg.select(*group, "Rows", F.sqrt("_mse").alias("RMSE"), "MAE",
                      F.when(F.col("_sst") != 0, F.lit(1.0) - F.col("_sse") / F.col("_sst")).alias("R2"))


def detailed_metrics(scored: DataFrame, actual: str = "Actual", predicted: str = "Predicted") -> DataFrame:
    """RMSE, MAE, R2, MAPE (error over max(actual, 1)) and residual mean and sample deviation."""
    e = _err(actual, predicted)
    a = F.col(actual).cast("double")
    agg = scored.agg(F.avg(e * e).alias("_mse"), F.avg(F.abs(e)).alias("MAE"), F.sum(e * e).alias("_sse"),
                     (F.var_pop(a) * F.count(a)).alias("_sst"),
                     (F.avg(F.abs(e) / F.greatest(a, F.lit(1.0))) * F.lit(100.0)).alias("MAPE"),
                     F.avg(e).alias("MeanResidual"), F.stddev_samp(e).alias("StdResidual"))
    return agg.select(F.sqrt("_mse").alias("RMSE"), "MAE",
                      F.when(F.col("_sst") != 0, F.lit(1.0) - F.col("_sse") / F.col("_sst")).alias("R2"),
                      "MAPE", "MeanResidual", "StdResidual")


def residual_histogram(scored: DataFrame, bins: int = 50, actual: str = "Actual",
                       predicted: str = "Predicted") -> DataFrame:
    """Equal-width histogram of residuals with their mean and population deviation."""
    res = scored.select(_err(actual, predicted).alias("Residual"))
    return equal_width_histogram(res, "Residual", bins, None, extra={
        "Mean": F.avg("Residual"), "StdPop": F.stddev_pop("Residual")})


def error_by_country(scored: DataFrame, n: int = 10, actual: str = "Actual", predicted: str = "Predicted") -> DataFrame:
    """Pairs, MAE and mean demand per country; the n countries with most pairs."""
    e = _err(actual, predicted)
    agg = scored.groupBy("Country").agg(F.count(F.lit(1)).alias("Count"), F.avg(F.abs(e)).alias("MAE"),
                                        F.avg(F.col(actual).cast("double")).alias("MeanDemand"))
    return top_n(agg, n, F.desc("Count"), F.asc_nulls_last("Country"))


def weekly_actual_vs_predicted(scored: DataFrame, actual: str = "Actual", predicted: str = "Predicted") -> DataFrame:
    """Weekly sums of actual and predicted demand with a yyyy-Www label."""
    agg = scored.groupBy("Year", "WeekOfYear").agg(F.sum(actual).alias("Actual"), F.sum(predicted).alias("Predicted"))
    return agg.select("Year", "WeekOfYear", week_label("Year", "WeekOfYear").alias("Week"), "Actual",
                      "Predicted").orderBy("Year", "WeekOfYear")


def prediction_sample(scored: DataFrame, n: int = 2000, seed: int = 42, key=FEATURE_KEY) -> DataFrame:
    """Up to n rows without replacement, chosen by a seeded hash of the key.

    Ordering by the hash and keeping n is a distributed top-k: each task keeps
    its n smallest hashes and only those meet in the final merge.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in key])
    return top_n(scored.withColumn("_h", h), n, F.asc("_h"), *[F.asc_nulls_last(c) for c in key]).drop("_h")


def error_report(predictions: DataFrame, models: dict[str, str], actual: str = "TotalQuantity") -> DataFrame:
    """Errors of each model overall, by country and by week, in one pass.

    ``models`` names the prediction column of each model; ``BestModel`` holds the name of the best one.
    """
    scores = F.array(*[F.struct(F.lit(m).alias("Model"), F.col(c).cast("double").alias("p")) for m, c in models.items()])
    long = predictions.select("Country", week_label("Year", "WeekOfYear").alias("Week"), F.col(actual).alias("_a"),
                              (F.col("BestModel")).alias("_best"), F.explode(scores).alias("_s")) \
        .select("*", "_s.Model", "_s.p", (F.col("_a") - F.col("_s.p")).alias("_e"))
    country, week = F.grouping("Country") == 0, F.grouping("Week") == 0
    return long.groupingSets([["Model"], ["Model", "Country"], ["Model", "Week"]], "Model", "Country", "Week").agg(
        F.when(country, "country").when(week, "week").otherwise("all").alias("Report"),
        F.count(F.lit(1)).alias("Count"), F.sum("_a").alias("Actual"), F.sum("p").alias("Predicted"),
        F.avg(F.abs("_e")).alias("MAE"), F.sqrt(F.avg(F.col("_e") * F.col("_e"))).alias("RMSE"),
        F.stddev_pop("_e").alias("StdResidual"), F.max(F.col("_best") == F.col("Model")).alias("IsBest")) \
        .select("Model", "Report", F.coalesce("Country", "Week").alias("Item"), "Count", "Actual", "Predicted", "MAE",
                "RMSE", "StdResidual", "IsBest")
