"""Batches are stored once, and marts from merged state equal those from all lines."""

import pytest
from pyspark.sql import functions as F

from compare import same_rows
from tillroll.operators import marts, reports
from tillroll.plans import batches


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def lines(spark, odd):
    return spark.read.parquet(f"{odd}/ledger_lines.parquet").cache()


@pytest.fixture(scope="module")
def place(spark, lines, tmp_path_factory):
    """Three batches by load time, each sent twice; the second one late and in reverse."""
    place = str(tmp_path_factory.mktemp("batches"))
    cut = [lines.where("ProcessedAt < '2023-08-01'"), lines.where("ProcessedAt >= '2024-05-01'"),
           lines.where("ProcessedAt >= '2023-08-01' AND ProcessedAt < '2024-05-01'")]
    for name, batch in zip("abc", cut):
        assert batches.load_batch(spark, place, name, batch)
        assert not batches.load_batch(spark, place, name, batch)
        so_far = batches.transactions(spark, place)
        assert same_rows(rows(batches.daily_mart(spark, place)), rows(reports.daily_mart(so_far))) is None
    return place


def test_transactions_hold_every_line_once(spark, lines, place):
    stored = batches.transactions(spark, place)
    assert stored.columns == lines.columns and stored.exceptAll(lines).isEmpty() and lines.exceptAll(stored).isEmpty()
    assert batches.daily_changes(spark, place).agg(F.sum("Lines")).first()[0] == lines.count()
    assert sorted(row.Batch for row in batches.loaded_batches(spark, place).collect()) == ["a", "b", "c"]


@pytest.mark.parametrize("name", ["daily_mart", "daily_line_count", "monthly_trend", "monthly_mart", "country_mart"])
def test_marts_from_state_equal_a_rebuild(spark, lines, place, name):
    from_state, rebuilt = getattr(marts, name)(batches.mart_state(spark, place)), getattr(reports, name)(lines)
    assert from_state.columns == rebuilt.columns
    assert same_rows(rows(from_state), rows(rebuilt)) is None


def test_a_failed_load_leaves_no_trace(spark, lines, tmp_path, monkeypatch):
    place = str(tmp_path)
    some = lines.limit(50)
    assert batches.load_batch(spark, place, "first", some)
    with monkeypatch.context() as broken:
        broken.setattr(marts, "daily_mart", lambda _: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            batches.load_batch(spark, place, "second", some)
    assert batches.transactions(spark, place).count() == 50
    assert batches.load_batch(spark, place, "second", some)
    assert batches.transactions(spark, place).count() == 100


def test_an_empty_batch_counts_as_loaded(spark, lines, tmp_path):
    place = str(tmp_path)
    assert batches.load_batch(spark, place, "none", lines.limit(0)) and not batches.load_batch(spark, place, "none", lines)
    assert batches.load_batch(spark, place, "some", lines.limit(5)) and batches.transactions(spark, place).count() == 5
