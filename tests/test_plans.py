"""Physical plans: no Python in the hot path, pruned scans, partition
pruning on the published fact, map-side combining and top-k limits."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from shelfwise.operators import conform as cf
from shelfwise.operators import measures, model
from shelfwise.plans import queries as q, refresh

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_conform_runs_without_python_and_dedups_by_hash(spark, small):
    p = plan(cf.conform_stock_feeds(q.inputs(spark, small)))
    assert not any(n in p for n in PYTHON_NODES)
    assert "HashAggregate" in p
    assert "SortAggregate" not in p.split("Union")[0]


def test_sheet_scan_reads_only_used_cells(spark, small):
    p = plan(cf.conform_layout(q.inputs(spark, small), "A"))
    scans = [line for line in p.splitlines() if "ReadSchema" in line and "n_pur_amt" in line]
    assert scans and all("n_bal_qty_2" not in s for s in scans)


def test_month_filter_prunes_fact_partitions(spark, small):
    m = q.star_model(spark, small)
    last = m.dim_date.agg(F.max("Date")).first()[0]
    p = plan(m.fact.where(F.col("Date") == F.lit(last)))
    assert "PartitionFilters: [isnotnull(Date" in p


def test_period_measures_aggregate_map_side(spark, small):
    m = q.star_model(spark, small)
    p = plan(measures.mom_movement(m))
    assert p.count("HashAggregate") >= 2
    assert "SortMergeJoin" not in p and not any(n in p for n in PYTHON_NODES)


def test_top_k_uses_window_group_limit(spark, small):
    m = q.star_model(spark, small)
    assert "WindowGroupLimit" in plan(measures.gainers_decliners(m))


def test_manufacturers_are_looked_up_for_sums(spark, small):
    p = plan(measures.manufacturer_value_share(q.star_model(spark, small)))
    assert "partial_sum(Stock_Cost_Value" in p.split("Join")[-1] and "Store_Code" not in p


def test_dashboard_lines_pairs_up_once(spark, small, tmp_path, monkeypatch):
    calls, movement = [], measures.mom_movement
    monkeypatch.setattr(measures, "mom_movement", lambda m: calls.append(m) or movement(m))
    refresh.refresh_dashboard(q.star_model(spark, small), str(tmp_path))
    assert len(calls) == 1


def test_months_are_found_without_summing_the_fact(spark, small):
    m = model.build_model(q.conformed_rows(spark, small), model.one_area_per_category(q.inputs(spark, small).category_map))
    assert "sum(" not in plan(m.dim_date) and "Product_Code" not in plan(m.dim_date)


def test_model_build_sums_the_fact_once(spark, small, tmp_path, monkeypatch):
    checked, reconcile = [], model.reconcile
    monkeypatch.setattr(model, "reconcile", lambda rows, fact: checked.append(plan(fact)) or reconcile(rows, fact))
    areas = model.one_area_per_category(q.inputs(spark, small).category_map)
    model.write_model(q.conformed_rows(spark, small), areas, str(tmp_path / "model"))
    assert len(checked) == 1 and "Aggregate" not in checked[0]


def test_refresh_sums_the_fact_once(spark, small, tmp_path, monkeypatch):
    checked, reconcile = [], model.reconcile
    monkeypatch.setattr(model, "reconcile", lambda rows, fact: checked.append(plan(fact)) or reconcile(rows, fact))
    refresh.MonthlyRefresh(spark, small, str(tmp_path)).run()
    assert len(checked) == 1 and "Aggregate" not in checked[0]
