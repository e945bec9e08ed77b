"""A re-sent file takes back what its earlier version brought: when it is for
another month, is rejected or holds no lines, and in whatever order versions
are loaded."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from compare import writable_copy
from shelfwise.operators import conform as cf, model as md
from shelfwise.plans.refresh import MonthlyRefresh
from shelfwise.sources.tables import StockInputs


def as_set(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def corrected(spark, small, tmp_path_factory):
    """The tables with three made-up corrections of first-month files: one now
    for another month, one with an unreadable month, one without lines."""
    root = tmp_path_factory.mktemp("corrected") / "delivery"
    writable_copy(small, root)
    files = StockInputs(spark, small).stock_files.toPandas()
    months = list(dict.fromkeys(files.sort_values("received_at")["report_month"]))
    again = files[files["report_month"] == months[0]].drop_duplicates("account_name").copy()
    assert len(again) == 3
    moved = int(again["file_id"].iloc[0])
    again["report_month"] = [months[1], "Smarch", months[0]]
    again["received_at"] = files["received_at"].max() + (again["received_at"] - again["received_at"].min()) * 0
    again["file_id"] = [int(files["file_id"].max()) + i for i in (1, 2, 3)]
    schema = StockInputs(spark, small).stock_files.schema
    whole = spark.createDataFrame(pd.concat([files, again]), schema)
    # The moved file keeps its lines.
    layout = again["layout"].iloc[0]
    rows = StockInputs(spark, small).rows(layout)
    lines = rows.unionByName(rows.where(F.col("file_id") == moved).withColumn("file_id", F.lit(int(again["file_id"].iloc[0])).cast("long")))
    for name, df in (("stock_files", whole), (f"stock_rows_{layout.lower()}", lines)):
        (root / f"{name}.parquet").unlink()
        df.write.parquet(str(root / f"{name}.parquet"))
    return str(root), int(files["file_id"].max())


def expected(spark, root):
    conformed = cf.conform_stock_feeds(StockInputs(spark, root)).checkpoint()
    return conformed, md.fact_inventory(md.fact_staging(md.main_clean(conformed)))


@pytest.mark.parametrize("newest_first", [False, True])
def test_refresh_takes_back_earlier_versions(spark, corrected, tmp_path, newest_first):
    root, last_first_sent = corrected
    files = StockInputs(spark, root).stock_files
    parts = [files.where(F.col("file_id") <= last_first_sent), files.where(F.col("file_id") > last_first_sent)]
    job = MonthlyRefresh(spark, root, str(tmp_path))
    for part in reversed(parts) if newest_first else parts:
        job.run(part)
    conformed, fact = expected(spark, root)
    assert as_set(job.conformed()) == as_set(conformed)
    assert as_set(job.fact()) == as_set(fact)
    assert as_set(job.model().quarantine) == as_set(md.quarantine_negative(conformed))
