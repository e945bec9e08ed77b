"""The model and its measures on a small hand-made set of conformed rows
whose results were worked out by hand. Names, codes and values are made up
for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import measures, model as md, quality
from shelfwise.operators.conform import CONFORMED_COLUMNS, LINEAGE

D = Decimal
APR, MAY, JUN = dt.date(2026, 4, 1), dt.date(2026, 5, 1), dt.date(2026, 6, 1)

# month, account, store, pincode, product, category, qty, cost
ROWS = [
    ("April 2026", "A", "001", None, "P1", "CARDIO", 10, 1000),
    ("May 2026", "A", "001", None, "P1", "CARDIO", 10, 1000),
    ("May 2026", "A", "001", None, "P1", "CARDIO", 5, 500),
    ("May 2026", "B", "002", "400001", "P2", "DERMA", 4, 400),
    ("May 2026", "B", "002", "400001", "P3", "MISC", 2, 100),
    ("June 2026", "A", "001", None, "P1", "CARDIO", 15, 1600),
    ("June 2026", "B", "002", "400002", "P2", "DERMA", 3, 300),
    ("June 2026", "C", "003", "400003", "P4", "DERMA", 1, 100),
    ("June 2026", "C", "004", "400004", "P2", "DERMA", 0, 0),
    ("June 2026", "C", "003", "400003", "P1", "CARDIO", -2, -200),
]


@pytest.fixture(scope="module")
def model(spark):
    data = []
    for i, (month, acct, store, pin, prod, cat, qty, cost) in enumerate(ROWS, start=1):
        unit = D(cost) / D(qty) if qty > 0 else D(0)
        data.append(
            (1, i, month, acct, store, f"STORE {store}", pin, "ST", "CITY", prod, prod, cat, "MFR",
             D(qty), D(cost), D(0), unit.quantize(D("0.0001")))
        )
    schema = (
        "file_id bigint, row_no int, Report_Month string, Account_Name string, Store_Code string, "
        "Store_Name string, Pincode string, State string, City string, Product_Code string, "
        "Product_Name string, Category string, Manufacturer_Name string, Stock_Qty decimal(18,2), "
        "Stock_Cost_Value decimal(18,2), Stock_MRP_Value decimal(18,2), Unit_Cost decimal(18,4)"
    )
    conformed = spark.createDataFrame(data, schema).select(*LINEAGE, *CONFORMED_COLUMNS)
    cmap = spark.createDataFrame([("CARDIO", "Cardio"), ("DERMA", "Derma")], "Category string, Clean_Therapy_Area string")
    return md.build_model(conformed, cmap)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_reconciliation(model):
    r = md.reconcile(model.conformed, model.fact).collect()[0]
    assert (r.raw_cost, r.fact_cost, r.quarantine_cost, r.difference) == (D(4800), D(5000), D(-200), D(0))
    assert (r.raw_rows, r.clean_rows, r.quarantine_rows, r.fact_rows, r.status) == (10, 9, 1, 8, "OK")


def test_reconciliation_gate_fails_on_lost_cost(model):
    lossy = model.fact.where(F.col("Date") != APR)
    with pytest.raises(md.ReconciliationError):
        md.require_reconciled(md.reconcile(model.conformed, lossy))


def test_duplicates_sum_and_zero_stock(model):
    f = {(r.Date, r.Store_Code, r.Product_Code): r for r in model.fact.collect()}
    may = f[(MAY, "001", "P1")]
    assert (may.Stock_Qty, may.Stock_Cost_Value, may.Unit_Cost) == (D(15), D(1500), 100.0)
    assert f[(JUN, "004", "P2")].Unit_Cost is None


def test_modal_pincode(model):
    assert rows(model.dim_store, "Store_Code", "Pincode")[:2] == [("001", None), ("002", "400001")]


def test_monthly_totals(model):
    t = {r.Date: r for r in measures.monthly_totals(model).collect()}
    assert [t[m].total_cost for m in (APR, MAY, JUN)] == [D(1000), D(2000), D(2000)]
    june = t[JUN]
    assert (june.total_qty, june.distinct_skus, june.distinct_stores, june.avg_value_per_store) == (D(19), 3, 4, 500.0)


def test_store_coverage_per_chain(model):
    got = {(r.Date, r.Account_Name): (r.store_universe, r.stores_with_inventory) for r in measures.store_coverage(model).collect()}
    assert got[(JUN, "C")] == (2, 1)
    assert got[(APR, "B")] == (1, 0)
    assert got[(JUN, "A")] == (1, 1)


def test_l3m_skips_empty_months(model):
    got = {(r.Date, r.Account_Name): r for r in measures.l3m_comparison(model).collect()}
    assert got[(APR, "A")].l3m_avg is None
    assert got[(MAY, "A")].l3m_avg == 1000.0
    assert got[(JUN, "A")].l3m_avg == 1250.0
    assert got[(JUN, "A")].vs_l3m == pytest.approx(0.28)


def test_abc_exact_bounds(model):
    got = {r.Product_Name: r for r in measures.abc_classification(model).where(F.col("Date") == JUN).collect()}
    assert [(got[p].rank, got[p].abc) for p in ("P1", "P2", "P4")] == [(1, "A"), (2, "B"), (3, "C")]
    assert got["P1"].cum_share == pytest.approx(0.8)
    assert got["P2"].cum_share == pytest.approx(0.95)


def test_abc_ties_share_rank_and_enter_together(spark):
    names = [("X1", 5), ("X2", 3), ("X3", 3), ("X4", 1)]
    fact = spark.createDataFrame(
        [("A", n, n, JUN, D(1), D(v), D(0), float(v)) for n, v in names], md.FACT_SCHEMA
    )
    prods = spark.createDataFrame([(n, n, "C", "M", None) for n, _ in names],
                                  "Product_Code string, Product_Name string, Category string, Manufacturer_Name string, Clean_Therapy_Area string")
    stores = spark.createDataFrame([(n, n, "A", "S", "C", None) for n, _ in names],
                                   "Store_Code string, Store_Name string, Account_Name string, State string, City string, Pincode string")
    m = md.StarModel(None, None, None, None, fact, stores, prods, None, None)
    got = rows(measures.abc_classification(m), "Product_Name", "rank", "cum_share")
    assert [(n, r) for n, r, _ in got] == [("X1", 1), ("X2", 2), ("X3", 2), ("X4", 4)]
    assert [round(c * 12) for _, _, c in got] == [5, 11, 11, 12]


def test_data_quality(model):
    r = quality.data_quality_summary(model).collect()[0]
    assert (r.rows_null_pincode, r.rows_unmapped_category, r.quarantined_rows, r.quarantined_value) == (3, 1, 1, D(-200))


def test_june_movement(model):
    mv = measures.mom_movement(model).where(F.col("Date") == JUN)
    got = {(r.Store_Code, r.Product_Code): (r.delta, r.delta_pct, r.flag) for r in mv.collect()}
    assert got[("001", "P1")][0] == D(100) and got[("001", "P1")][1] == pytest.approx(1 / 15)
    assert got[("001", "P1")][2] == "Dead"
    assert got[("002", "P2")] == (D(-100), -0.25, "Moving")
    assert got[("002", "P3")] == (D(-100), -1.0, "Moving")
    assert got[("003", "P4")] == (D(100), None, "Moving")
    assert got[("004", "P2")] == (D(0), None, "Moving")
    assert len(got) == 5


def test_new_and_vanished_counts(model):
    r = {x.Date: x for x in quality.new_vanished_counts(model).collect()}[JUN]
    assert (r.new_pairs, r.vanished_pairs, r.continuing_pairs) == (2, 1, 2)
    assert (r.new_value, r.vanished_value) == (D(100), D(100))


def test_spot_check_difference_is_quarantined_cost(model):
    got = {(r.Store_Code, r.Product_Code, r.Report_Month): r for r in quality.spot_check(model).collect()}
    q = got[("003", "P1", "June 2026")]
    assert (q.raw_rows, q.raw_cost, q.fact_cost, q.diff_cost) == (1, D(-200), None, D(-200))


def test_category_map_repeat_fails(spark, model):
    cmap = spark.createDataFrame([("CARDIO", "Cardio"), ("CARDIO", "Heart")], "Category string, Clean_Therapy_Area string")
    with pytest.raises(md.DuplicateKeyError):
        md.build_model(model.conformed, cmap)
