"""Marts that follow a growing table: only new files are read, and the result equals a rebuild."""

import pytest

from tillroll.operators import features, marts, reports
from tillroll.plans import refresh
from tillroll.sources.tables import read_published

REBUILT = {"daily": reports.daily_mart, "country": lambda tx: reports.country_mart(tx, n=15), "month": reports.monthly_mart,
           "product": lambda tx: reports.top_products(tx, n=20), "weekday_hour": reports.sales_heatmap}


def same(a, b):
    return a.columns == b.columns and a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def assert_up_to_date(spark, table, place):
    tx = spark.read.parquet(table)
    assert same(refresh.refresh(spark, table, place), features.demand_features(tx))
    for name, build in REBUILT.items():
        assert same(read_published(spark, f"{place}/marts/{name}"), build(tx)), name


def test_refresh_reads_new_files_only(spark, odd, tmp_path, monkeypatch):
    table, place, read = str(tmp_path / "lines"), str(tmp_path / "reports"), []
    lines = spark.read.parquet(f"{odd}/ledger_lines.parquet")
    plain = refresh._read_files
    monkeypatch.setattr(refresh, "_read_files", lambda s, t, paths: read.append(len(paths)) or plain(s, t, paths))
    # the third part falls on days that the others have too
    for part in ("ProcessedAt < '2023-08-01'", "ProcessedAt >= '2024-05-01'", "ProcessedAt >= '2023-07-01' AND Quantity < 5"):
        lines.where(part).coalesce(1).write.mode("append").parquet(table)
        assert_up_to_date(spark, table, place)
    assert read == [1, 1, 1]
    refresh.refresh(spark, table, place)
    assert read == [1, 1, 1]


def test_a_failed_refresh_is_repeated(spark, odd, tmp_path, monkeypatch):
    table, place = str(tmp_path / "lines"), str(tmp_path / "reports")
    lines = spark.read.parquet(f"{odd}/ledger_lines.parquet")
    lines.limit(300).write.parquet(table)
    refresh.refresh(spark, table, place)
    lines.limit(100).write.mode("append").parquet(table)
    with monkeypatch.context() as broken:
        broken.setitem(refresh.MARTS, "month", ("invoice_days", lambda _: 1 / 0))
        with pytest.raises(ZeroDivisionError):
            refresh.refresh(spark, table, place)
    assert_up_to_date(spark, table, place)


def test_a_rewritten_table_is_built_anew(spark, odd, tmp_path):
    table, place = str(tmp_path / "lines"), str(tmp_path / "reports")
    lines = spark.read.parquet(f"{odd}/ledger_lines.parquet")
    for part in (lines.limit(200), lines.limit(50), lines.limit(0)):
        part.write.mode("overwrite").parquet(table)
        assert_up_to_date(spark, table, place)
