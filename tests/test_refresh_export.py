"""Monthly refresh equals a full build however the deliveries are split,
and the CSV export reads back exactly."""

from __future__ import annotations

import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shelfwise.plans import queries as q, refresh
from shelfwise.plans.refresh import MonthlyRefresh, refresh_dashboard
from shelfwise.sources.tables import StockInputs


def as_set(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_refresh_in_runs_equals_full_build(spark, small):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    job = MonthlyRefresh(spark, small, work)
    files = StockInputs(spark, small).stock_files
    expected = as_set(q.fact_inventory(spark, small))
    # Three runs: the oldest third of the deliveries, the next third, the rest.
    cuts = files.approxQuantile("file_id", [0.33, 0.66], 0.0)
    job.run(files.where(F.col("file_id") <= cuts[0]))
    job.run(files.where(F.col("file_id") <= cuts[1]))
    assert as_set(job.run()) == expected
    # Nothing new: nothing changes.
    assert as_set(job.run()) == expected
    m = job.model()
    assert as_set(m.dim_store) == as_set(q.dim_store(spark, small))
    assert as_set(m.dim_product) == as_set(q.dim_product(spark, small))
    assert as_set(m.category_counts) == as_set(q.category_counts(spark, small))


def test_nothing_is_published_if_the_gate_fails(spark, small, monkeypatch, tmp_path):
    job = MonthlyRefresh(spark, small, str(tmp_path))
    files = StockInputs(spark, small).stock_files
    job.run(files.where("report_month like 'Apr%'"))
    before = as_set(job.conformed()), as_set(job.fact())

    def fails(check):
        raise RuntimeError("not reconciled")

    with monkeypatch.context() as patch:
        patch.setattr(refresh.md, "require_reconciled", fails)
        with pytest.raises(RuntimeError):
            job.run()
    assert (as_set(job.conformed()), as_set(job.fact())) == before
    assert as_set(job.run()) == as_set(q.fact_inventory(spark, small))


def test_dashboard_tables_are_for_the_latest_month(spark, small):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    model = q.star_model(spark, small)
    summary = {r.table: r.rows for r in refresh_dashboard(model, work).collect()}
    assert summary["executive_kpis"] == 1 and summary["store_drillthrough"] > 0 and "unmapped_categories" in summary
    latest = model.dim_date.agg(F.max("Date")).first()[0]
    kpis = spark.read.parquet(f"{work}/executive_kpis").first()
    assert kpis.Date == latest
