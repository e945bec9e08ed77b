"""Stock workbooks in both formats, written here from the same cells. Names and
amounts are made up for the tests."""

from __future__ import annotations

import io
import struct
import zipfile
from xml.sax.saxutils import escape, quoteattr

import pytest

from shelfwise.plans import workbooks as plans
from shelfwise.sources.workbooks import decode_workbooks, number_text, sheet_lines

RELATED = '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{}</Relationships>'
KIND = "http://schemas.openxmlformats.org/officeDocument/2006/relationships/"
ERRORS = {"#VALUE!": 15, "#N/A": 42}


def relations(items):
    return RELATED.format("".join(f'<Relationship Id="{i}" Type="{KIND}{kind}" Target="{target}"/>' for i, kind, target in items))


def archive(files):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        for name, data in files.items():
            z.writestr(name, data)
    return out.getvalue()


def package(main, sheets, shared, end):
    """Tabs in the given order, parts in the opposite one."""
    names = [f"worksheets/part{len(sheets) - i}.{end}" for i in range(len(sheets))]
    related = [(f"r{i}", "worksheet", n) for i, n in enumerate(names)] + [("s", "sharedStrings", f"/xl/shared.{end}")]
    return archive({
        "_rels/.rels": relations([("m", "officeDocument", f"xl/book.{end}")]), f"xl/_rels/book.{end}.rels": relations(related),
        f"xl/book.{end}": main, f"xl/shared.{end}": shared, **{f"xl/{n}": s for n, s in reversed(list(zip(names, sheets)))},
    })


def letters(column):
    return (letters(column // 26 - 1) if column >= 26 else "") + chr(65 + column % 26)


def xlsx(sheets):
    texts, parts = [], []
    for _, cells in sheets:
        rows = {}
        for (row, column), value in cells.items():
            place = f'r="{letters(column)}{row + 1}"'
            if value is None:
                cell = f"<c {place} s='1'/>"
            elif isinstance(value, float):
                cell = f"<c {place}><v>{value!r}</v></c>"
            elif value in ERRORS:
                cell = f"<c {place} t='e'><v>{value}</v></c>"
            elif column % 2:
                cell = f"<c {place} t='inlineStr'><is><t xml:space='preserve'>{escape(value)}</t></is></c>"
            else:
                cell = f"<c {place} t='s'><v>{len(texts)}</v></c>"
                texts.append(f"<si><r><t>{escape(value[:2])}</t></r><r><t xml:space='preserve'>{escape(value[2:])}</t></r><rPh><t>x</t></rPh></si>")
            rows.setdefault(row, []).append(cell)
        parts.append("<worksheet xmlns='m'><sheetData>" + "".join(f"<row r='{r + 1}'>{''.join(c)}</row>" for r, c in rows.items()) + "</sheetData></worksheet>")
    names = "".join(f"<sheet name={quoteattr(n)} r:id='r{i}'/>" for i, (n, _) in enumerate(sheets))
    return package(f"<workbook xmlns='m' xmlns:r='r'><sheets>{names}</sheets></workbook>", parts, f"<sst xmlns='m'>{''.join(texts)}</sst>", "xml")


def record(kind, data=b""):
    size, head = len(data), bytes([kind]) if kind < 128 else bytes([kind & 127 | 128, kind >> 7])
    while size > 127:
        head, size = head + bytes([size & 127 | 128]), size >> 7
    return head + bytes([size]) + data


def wide(text):
    return struct.pack("<I", len(text.encode("utf-16-le")) // 2) + text.encode("utf-16-le")


def xlsb(sheets):
    texts, parts = [], []
    for _, cells in sheets:
        data, last = record(129), None
        for (row, column), value in cells.items():
            if row != last:
                data, last = data + record(0, struct.pack("<IIH", row, 0, 0)), row
            start = struct.pack("<II", column, 0)
            if value is None:
                data += record(1, start)
            elif isinstance(value, float) and value.is_integer() and abs(value) < 1 << 29:
                data += record(2, start + struct.pack("<i", int(value) << 2 | 2))
            elif isinstance(value, float) and abs(value) < 1e6 and round(value * 100) / 100 == value:
                data += record(2, start + struct.pack("<i", round(value * 100) << 2 | 3))
            elif isinstance(value, float):
                data += record(5, start + struct.pack("<d", value))
            elif value in ERRORS:
                data += record(3, start + bytes([ERRORS[value]]))
            elif column % 2:
                data += record(6, start + wide(value))
            else:
                data += record(7, start + struct.pack("<I", len(texts)))
                texts.append(record(19, b"\0" + wide(value)))
        parts.append(data + record(130))
    names = b"".join(record(156, bytes(8) + wide(f"r{i}") + wide(n)) for i, (n, _) in enumerate(sheets))
    return package(names, parts, b"".join(texts), "bin")


NOTE = {(0, 0): "a note"}
CELLS = {
    (2, 1): "brcode", (2, 2): " name ", (2, 3): "name", (2, 4): None, (3, 1): "007", (3, 2): " R&D <é> ", (3, 3): 383.52, (5, 1): 12.0,
    (5, 2): "#VALUE!", (5, 27): 1e22, (6, 3): -0.004, (6, 28): None, (9, 0): None,
}
LINES = [["brcode", " name ", "name"], ["007", " R&D <é> ", "383.52"], [], ["12", "#VALUE!"], [None, None, "-0.004"]]
LINES = [line + [None] * (27 - len(line)) for line in LINES]
LINES[3][26] = "1" + "0" * 22


@pytest.mark.parametrize("write", [xlsx, xlsb])
def test_sheets_by_layout(write):
    for layout, name in (("A", "Sheet1"), ("B", " Store_SOH ")):
        assert list(sheet_lines(write([("notes", NOTE), (name, CELLS), (name + " 2", NOTE)]), layout)) == LINES
    assert list(sheet_lines(write([("any", CELLS), ("Sheet1", NOTE)]), "C")) == LINES
    for layout, name, reason in (("A", "Sheet1 ", "no_sheet"), ("B", "Store SOH", "no_sheet")):
        with pytest.raises(LookupError, match=reason):
            sheet_lines(write([(name, CELLS)]), layout)
    with pytest.raises(LookupError, match="no_values"):
        sheet_lines(write([("x", {(4, 4): None})]), "C")


def test_numbers_read_back():
    for value, text in ((0.1 + 0.2, "0.30000000000000004"), (1e-7, "0.0000001"), (5.0, "5"), (-1.5e16, "-15000000000000000"), (1e16, "1" + "0" * 16)):
        assert number_text(value) == text and float(text) == value


def test_damaged_files_are_listed(spark):
    good = xlsb([("any", CELLS)])
    broken = archive({"_rels/.rels": relations([])})
    cut = archive({n: (d[:-5] if "part" in n else d) for z in [zipfile.ZipFile(io.BytesIO(good))] for n, d in ((n, z.read(n)) for n in z.namelist())})
    given = [(1, "C", good), (2, "C", b"no archive"), (3, "C", None), (4, "C", good[: len(good) // 2]), (5, "C", broken), (6, "A", good), (7, "C", cut), (8, "X", good)]
    lines, rejected = decode_workbooks(spark.createDataFrame([(i, x, bytearray(c) if c else None) for i, x, c in given], "file_id long, layout string, content binary"))
    found = sorted((r["file_id"], r["row_no"], r["cells"]) for r in lines.collect())
    assert found == [(1, n, [c and c.strip() for c in line] if n == 0 else line) for n, line in enumerate(LINES)]
    assert {r["file_id"]: r["problem"] for r in rejected.collect()} == {**dict.fromkeys([2, 3, 4, 5, 7], "unreadable"), 6: "no_sheet", 8: "no_sheet"}


def test_loading_deliveries_twice(spark, small, tmp_path):
    first = plans.load_workbooks(spark, small, "Jul 2026", str(tmp_path / "rows"))
    rows = sorted(map(tuple, first.rows.collect()), key=str)
    again = plans.load_workbooks(spark, small, "July 2026", str(tmp_path / "rows"))
    assert sorted(map(tuple, again.rows.collect()), key=str) == rows and len(rows) > 100
    assert {r[2] for r in rows} == {"July 2026"}
    counts = {r["Account_Name"]: r["rows"] for r in again.counts.collect()}
    assert counts.pop(None) == sum(counts.values()) == len(rows)
    ids = {r["file_id"] for r in spark.read.parquet(f"{small}/stock_workbooks.parquet").select("file_id").collect()}
    assert {r["file_id"] for r in again.rejected.collect()} == ids - {r[0] for r in rows}


def test_columns_follow_each_workbook_own_header(spark, small, tmp_path):
    names = ["c_item_code", "n_bal_qty", "c_name", "c_br_code", "c_name ", "n_bal_qty", "n_mrp_amt", "n_pur_amt", "State"]
    line = ["77", 4.0, "Main St", "105.0", " Pill ", 9.0, 12.0, 10.0, "Goa"]
    sheet = {(0, i): n for i, n in enumerate(names)} | {(2, i): v for i, v in enumerate(line)}
    lacking = {(0, i): n for i, n in enumerate(names[:-2])} | {(1, 0): "1"}
    folder = tmp_path / "delivery"
    given = [(1, "a.xlsb", "A", xlsx([("Sheet1", sheet)])), (2, "a.xlsb", "A", xlsb([("Sheet1", lacking)])), (3, "b", "A", xlsb([("Sheet1", {(0, i): n for i, n in enumerate(names)})]))]
    spark.createDataFrame([(*g[:3], bytearray(g[3])) for g in given], "file_id long, file_name string, layout string, content binary").write.parquet(f"{folder}/stock_workbooks.parquet")
    for table in ("store_map", "store_geo_supplement", "pincode_master"):
        spark.read.parquet(f"{small}/{table}.parquet").write.parquet(f"{folder}/{table}.parquet")
    load = plans.conform_workbooks(spark, str(folder), "July 2026")
    blank, full = sorted(load.rows.collect(), key=lambda r: r["row_no"])
    assert (full["Store_Code"], full["Store_Name"], full["Product_Name"], full["State"], full["City"]) == ("105", "MAIN ST", "PILL", "GOA", "UNASSIGNED")
    assert (full["Stock_Qty"], full["Stock_Cost_Value"], float(full["Unit_Cost"])) == (4, 10, 2.5)
    assert blank["Store_Code"] is None and blank["Stock_Qty"] == 0 and blank["Category"] == "PHARMA"
    assert {r["file_id"]: r["problem"] for r in load.rejected.collect()} == {2: "missing_columns", 3: "empty"}
