"""Repeated category keys, changed folders and long chains of links."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import writable_copy
from shelfwise.operators.graph import connected_components
from shelfwise.operators.history import merge_history, store_months, versions
from shelfwise.operators.manifest import file_versions
from shelfwise.operators.model import DuplicateKeyError
from shelfwise.plans import queries as q


@pytest.mark.parametrize("query", [q.dim_store, q.monthly_totals, q.store_coverage])
def test_repeated_category_keys_stop_only_therapy_reports(spark, odd, query):
    assert query(spark, odd).count() > 0


def test_therapy_reports_refuse_repeated_category_keys(spark, odd):
    with pytest.raises(DuplicateKeyError):
        q.dim_product(spark, odd)


def test_a_changed_folder_is_read_again(spark, small, tmp_path):
    root = tmp_path / "delivery"
    writable_copy(small, root)
    before = q.conformed_rows(spark, str(root)).count()
    files = spark.read.parquet(f"{small}/stock_files.parquet").where("layout <> 'A'")
    files.toPandas().to_parquet(root / "stock_files.parquet", coerce_timestamps="us")
    assert 0 < q.conformed_rows(spark, str(root)).count() < before


def test_components_ignore_loops_nulls_and_repeats(spark):
    edges = spark.createDataFrame([(1, 2), (2, 1), (3, 3), (None, 4), (5, 2), (8, 9)], "a long, b long")
    assert {tuple(r) for r in connected_components(edges).collect()} == {(1, 1), (2, 1), (5, 1), (8, 8), (9, 8)}
    assert connected_components(edges.limit(0)).count() == 0


def test_files_received_together_share_a_version(spark):
    rows = [(1, "A", "f", 1), (2, "A", "f", 1), (3, "A", "f", 2)]
    files = spark.createDataFrame(rows, "file_id long, account_name string, file_name string, received_at long")
    assert {r["file_id"]: r["version"] for r in file_versions(files).collect()} == {1: 1, 2: 1, 3: 3}


def test_history_merged_by_month_equals_one_merge(spark, odd, tmp_path):
    months = store_months(q.conformed_rows(spark, odd).where("Stock_Qty >= 0")).cache()
    labels = [r[0] for r in months.select("month").distinct().orderBy(F.desc("month")).collect()]
    assert len(labels) > 1
    for label in [*labels, labels[0]]:  # newest first, and one month twice
        merged = merge_history(spark, months.where(F.col("month") == label), str(tmp_path))
    rows = lambda df: sorted(map(tuple, df.collect()), key=repr)
    assert rows(merged) == rows(versions(months))
