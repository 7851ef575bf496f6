"""Batch jobs that refresh stored report tables, and the scheduled end-to-end run.

Report tables are replaced with ``publish_table``: each refresh writes a new
committed version, so readers never see a half-written table and a failed
run leaves the previous version readable.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import dashboard
from tillroll.operators import features as feat
from tillroll.operators import modeling as mdl
from tillroll.operators import quality as q
from tillroll.operators import reports as rep
from tillroll.operators import windows as win
from tillroll.operators.adhoc import run_select as run_select_sql
from tillroll.operators.prepare import scale_up, with_calendar
from tillroll.plans.common import LEDGER_TABLE, ledger
from tillroll.plans.models import table_key, train
from tillroll.plans.refresh import refresh
from tillroll.session import ensure_utc, storage_path
from tillroll.sources.tables import publish_table, read_published, register_views, table_path


def _reports_place(spark: SparkSession, folder: str) -> str:
    return storage_path(spark, "reports", table_key(spark, folder))


def batch_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Country ranking, daily moving averages and monthly growth, each replacing
    its own report table; returns the country table."""
    tx = ledger(spark, folder)
    place = _reports_place(spark, folder)
    publish_table(win.country_rank(tx), f"{place}/country_rank")
    publish_table(win.daily_moving_average(tx), f"{place}/daily_moving_average")
    publish_table(win.monthly_growth(tx), f"{place}/monthly_growth")
    return read_published(spark, f"{place}/country_rank")


def refresh_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Bring the demand-feature table and the five dashboard marts up to date; returns the features."""
    ensure_utc(spark)
    return refresh(spark, table_path(folder, LEDGER_TABLE), _reports_place(spark, folder))


def dashboard_slices(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the stored dashboard table, which holds every panel for every filter; returns it."""
    place = f"{_reports_place(spark, folder)}/dashboard"
    publish_table(dashboard.dashboard_slices(ledger(spark, folder)), place)
    return read_published(spark, place)


def lag_feature_job(spark: SparkSession, folder: str) -> DataFrame:
    """Daily product-country lag features plus country, daily and monthly summaries;
    returns the lag features."""
    tx = ledger(spark, folder)
    place = _reports_place(spark, folder)
    publish_table(feat.lag_features(feat.product_daily(tx)), f"{place}/lag_features")
    publish_table(rep.country_stats(tx), f"{place}/country_stats")
    publish_table(win.daily_cumulative(tx), f"{place}/daily_cumulative")
    publish_table(rep.monthly_trend(tx), f"{place}/monthly_trend")
    return read_published(spark, f"{place}/lag_features")


def replica_scale_up(spark: SparkSession, folder: str, target: int = 15_000_000, seed: int = 42) -> DataFrame:
    return scale_up(ledger(spark, folder), target=target, seed=seed)


# A sample question answered by ad-hoc SQL over the registered views.
SAMPLE_QUESTION_SQL = """
SELECT Country, COUNT(*) AS Lines, SUM(Quantity * UnitPrice) AS Revenue
FROM transactions
GROUP BY Country
ORDER BY Revenue DESC, Country
"""


def register_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Register the stored lines as ``ledger_lines`` and, with calendar columns, as
    ``transactions``; returns the catalogue listing."""
    tx = ledger(spark, folder)
    return register_views(spark, {LEDGER_TABLE: tx, "transactions": with_calendar(tx)})


def run_select(spark: SparkSession, folder: str, sql: str = SAMPLE_QUESTION_SQL, default_limit: int = 20) -> DataFrame:
    register_transactions(spark, folder)
    return run_select_sql(spark, sql, default_limit)


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """An append-only log table; later appends may add columns, so schemas merge."""
    return spark.read.option("mergeSchema", "true").parquet(path)


def _run_reports_place(spark: SparkSession, folder: str) -> str:
    return storage_path(spark, "scheduled_runs", table_key(spark, folder))


def scheduled_run(spark: SparkSession, folder: str, min_rows_warn: int = 100_000, min_rows: int = 500_000,
                  as_of: str = "2024-12-10 00:00:00") -> DataFrame:
    """Quality gate, batch reports, marts and features, training and the model gate,
    then a one-row run report; returns one row per step with its outcome."""
    started = dt.datetime.now(dt.timezone.utc)
    run_id = started.strftime("%Y%m%dT%H%M%S%f")
    steps = []

    def step(name, fn):
        t = time.time()
        out = fn()
        steps.append((name, "success", float(round(time.time() - t, 3))))
        return out

    gate = step("quality_gate", lambda: q.quality_gate(ledger(spark, folder), min_rows_warn, min_rows, as_of)
                .collect())
    step("batch_reports", lambda: batch_report_job(spark, folder).count())
    features = step("refresh_marts", lambda: refresh_marts(spark, folder))
    feature_count = step("count_features", lambda: features.count())
    bundle = step("train_models", lambda: train(spark, folder))
    metrics = spark.read.parquet(
        f"{storage_path(spark, 'models', table_key(spark, folder))}/runs/{bundle.run_id}/metrics")
    best = step("validate_model", lambda: mdl.validate_model(metrics.where("IsBest")).first())
    records = next(r.Observed for r in gate if r.Check == "min_rows_warn")
    score = next(r.Observed for r in gate if r.Check == "score")
    report = spark.createDataFrame(
        [(run_id, started, int(records), float(score), int(feature_count), best["Model"], float(best["R2"])
          if best["R2"] is not None else None, "passed" if best["Passed"] else "failed")],
        "RunId string, StartedAt timestamp, Records bigint, QualityScore double, FeatureCount bigint, "
        "BestModel string, R2 double, ValidationStatus string")
    report.write.mode("append").parquet(f"{_run_reports_place(spark, folder)}/reports")
    log = spark.createDataFrame([(run_id, i + 1, n, s, sec) for i, (n, s, sec) in enumerate(steps)],
                                "RunId string, StepNo int, Step string, Status string, Seconds double")
    log.write.mode("append").parquet(f"{_run_reports_place(spark, folder)}/steps")
    return read_log(spark, f"{_run_reports_place(spark, folder)}/steps").where(F.col("RunId") == run_id) \
        .orderBy("StepNo")


def run_report(spark: SparkSession, folder: str) -> DataFrame:
    """The one-row summary of the newest scheduled run over this table (running one if there is none)."""
    place = f"{_run_reports_place(spark, folder)}/reports"
    try:
        reports = read_log(spark, place)
        if reports.isEmpty():
            raise FileNotFoundError(place)
    except (FileNotFoundError, AnalysisException):
        scheduled_run(spark, folder)
        reports = read_log(spark, place)
    return reports.orderBy(F.desc("StartedAt"), F.desc("RunId")).limit(1)
