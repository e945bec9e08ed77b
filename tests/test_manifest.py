"""Manifest reports on a hand-made delivery manifest (names are made up)."""

from __future__ import annotations

import datetime as dt

import pytest

from shelfwise.operators import manifest

HEAD_A = ["c_br_code", "c_name", "State", "City", "c_item_code", "c_name", "item_category_class_name",
          "c_mfac_name", "n_bal_qty", "n_bal_qty", "n_pur_amt", "n_mrp_amt"]
HEAD_B = ["StoreId", "StoreName", "Pincode", "State", "City", "ProductId", "ProductName", "AuditForm",
          "ManufacturerName", "AvailableQty", "Cost_Value_E_Tax", "MRP_Value"]
HEAD_C = ["brcode", "brname", "i_code", "i_name", "Cat_Class_Name", "StkQty", "StkValue"]


def ts(d, h=0):
    return dt.datetime(2026, *d, h, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def files(spark):
    rows = [
        (1, "a.xlsb", "Chain A", "May 2026", "A", "xlsb", "Sheet1", HEAD_A, ts((6, 3), 12)),
        (2, "a.xlsb", "Chain A", "May 2026", "A", "xlsb", "Sheet1", HEAD_A, ts((6, 20))),
        (3, "b.xlsx", "Chain B", "Jun 2026", "B", "xlsx", " Store_SOH", HEAD_B, ts((7, 1))),
        (4, "c.xlsx", "Chain C", "Juni 2026", "C", "xlsx", "Stock", HEAD_C, ts((7, 2))),
        (5, "d.xlsb", "Chain A", "May 2026", "A", "xlsb", "Sheet2", HEAD_A, ts((6, 2))),
        (6, "e.xlsx", "Chain B", "May 2026", "B", "xlsx", "Store_SOH", HEAD_B[:5], ts((6, 2))),
        (7, "f.xlsx", "Chain C", "May 2026", "C", "xlsx", "Sheet1", HEAD_C, ts((6, 2))),
    ]
    schema = ("file_id bigint, file_name string, account_name string, report_month string, layout string, "
              "file_format string, sheet_name string, header array<string>, received_at timestamp")
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="module")
def counts(spark):
    return spark.createDataFrame([(1, 10), (2, 12), (3, 5), (4, 3), (5, 2), (6, 4)], "file_id bigint, rows bigint")


def test_late_file_report(files):
    got = {r.file_id: r for r in manifest.late_file_report(files).collect()}
    assert (got[1].days_late, got[1].version, got[1].effective) == (2, 1, False)
    assert (got[2].days_late, got[2].version, got[2].effective) == (19, 2, True)
    assert got[3].month == dt.date(2026, 6, 1) and got[3].days_late == 0


def test_superseded_file_report(files, counts):
    got = manifest.superseded_file_report(files, counts).collect()
    assert [(r.file_id, r.replaced_by, r.old_rows, r.new_rows, r.delay_days) for r in got] == [(1, 2, 10, 12, 16)]


def test_validate_stock_files(files, counts):
    got = {r.file_id: r.problem for r in manifest.validate_stock_files(files, counts).collect()}
    assert got == {4: "bad_month", 5: "wrong_sheet", 6: "missing_columns", 7: "empty"}


def test_resolve_file_columns(files):
    got = {r.file_id: r for r in manifest.resolve_file_columns(files).collect()}
    a = got[1]
    assert (a.store_name_pos, a.product_name_pos, a.qty_pos, a.dropped_qty_pos) == (1, 5, 8, 9)
    c = got[4]
    assert (c.category_source, c.manufacturer_source) == ("Cat_Class_Name", "default")


def test_rejected_latest_version_contributes_nothing(spark, files):
    from shelfwise.operators.manifest import effective_files

    got = {r.file_id for r in effective_files(files).collect()}
    # 4 has a bad month label, 5 the wrong sheet, 6 lacks columns; 1 is superseded by 2.
    assert got == {2, 3, 7}


def test_lateness_does_not_depend_on_session_time_zone(spark, files):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        got = {r.file_id: r.days_late for r in manifest.late_file_report(files).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got[1] == 2 and got[2] == 19
