"""The delivery manifest: which file versions count, how late they came, and
which files are fit to conform.

The manifest has one row per delivered workbook, so it is tiny next to the
sheet lines; its windows run on a single small shuffle, and joins of sheet
lines against it are left to AQE, which broadcasts it from runtime size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.months import full_month_label, is_month_label, month_start
from shelfwise.functions.text import clean_text


def file_versions(stock_files: DataFrame) -> DataFrame:
    """Every manifest row with its version number and whether it is the
    effective (latest) version of its (account_name, file_name)."""
    by_file = Window.partitionBy("account_name", "file_name")
    ordered = by_file.orderBy("received_at")  # files received at the same time share a number
    latest = by_file.orderBy(F.col("received_at").desc(), F.col("file_id").desc())
    return (
        stock_files.withColumn("version", F.rank().over(ordered))
        .withColumn("effective", F.row_number().over(latest) == 1)
    )


def effective_files(stock_files: DataFrame) -> DataFrame:
    """Latest version of each file, with the normalised month label and date.
    A latest version that fails the manifest checks is left out, so its file
    contributes nothing rather than an earlier version."""
    return (
        file_versions(stock_files)
        .where("effective")
        .where(manifest_problem().isNull())
        .drop("version", "effective")
        .withColumn("Report_Month", full_month_label("report_month"))
        .withColumn("month", month_start("report_month"))
    )


def file_key() -> F.Column:
    """Names a logical file: the same for all versions of a workbook."""
    return F.sha2(F.concat_ws("\u0001", "account_name", "file_name"), 256)


def file_months(versions: DataFrame) -> DataFrame:
    """(Report_Month, _file): the months that any version of a file was sent
    for. When a version counts that was not loaded before, all of these are
    replaced, as the one before it may have been for another month."""
    label = full_month_label("report_month")
    return versions.where(is_month_label("report_month")).select(label.alias("Report_Month"), file_key().alias("_file")).distinct()


def distinct_lines(rows: DataFrame) -> DataFrame:
    """One row per (file_id, row_no). A sheet line that landed twice is an
    exact copy in every column, so de-duplicating whole rows keeps exactly
    one per (file_id, row_no); `distinct` plans a hash aggregate with
    map-side combining, where dropDuplicates on a key would sort."""
    return rows.distinct()


def distinct_lines_by_file(rows: DataFrame) -> DataFrame:
    """The same, with the lines of a file side by side: runs of up to 65,536 lines stay
    in one task, so that a table with a folder per file can be written from there."""
    runs = rows.withColumn("_run", F.shiftright("row_no", 16)).repartition("file_id", "_run")
    return runs.distinct().drop("_run")


def late_file_report(stock_files: DataFrame) -> DataFrame:
    """How many whole days after its month closed each file arrived, and
    which version of its file it is."""
    v = file_versions(stock_files)
    month = month_start("report_month")
    # Seconds from 00:00 UTC on the first day of the next month; epoch days
    # keep this independent of the session time zone.
    closes = F.unix_date(F.add_months(month, 1)).cast("long") * 86400
    seconds = F.unix_seconds("received_at") - closes
    days = F.floor(seconds / F.lit(86400)).cast("int")
    return v.select(
        "file_id",
        "account_name",
        "file_name",
        month.alias("month"),
        days.alias("days_late"),
        F.col("version").cast("int"),
        "effective",
    )


def superseded_file_report(stock_files: DataFrame, line_counts: DataFrame) -> DataFrame:
    """Files that a later re-sent version replaced, with both line counts.

    `line_counts` holds (file_id, rows) of distinct sheet lines for all files.
    """
    v = file_versions(stock_files)
    eff = v.where("effective").select(
        "account_name", "file_name",
        F.col("file_id").alias("replaced_by"),
        F.col("received_at").alias("new_received_at"),
    )
    old = v.where(~F.col("effective"))
    counts_old = line_counts.select("file_id", F.col("rows").alias("old_rows"))
    counts_new = line_counts.select(F.col("file_id").alias("replaced_by"), F.col("rows").alias("new_rows"))
    seconds = F.unix_seconds("new_received_at") - F.unix_seconds("received_at")
    return (
        old.join(eff, ["account_name", "file_name"])
        .join(counts_old, "file_id", "left")
        .join(counts_new, "replaced_by", "left")
        .select(
            "file_id",
            "file_name",
            "account_name",
            "replaced_by",
            F.coalesce("old_rows", F.lit(0)).cast("bigint").alias("old_rows"),
            F.coalesce("new_rows", F.lit(0)).cast("bigint").alias("new_rows"),
            F.floor(seconds / F.lit(86400)).cast("int").alias("delay_days"),
        )
    )


# Columns a file of each layout must carry, as (name, how many times).
REQUIRED_COLUMNS = {
    "A": [("c_br_code", 1), ("c_name", 2), ("c_item_code", 1), ("n_bal_qty", 1), ("n_pur_amt", 1), ("n_mrp_amt", 1)],
    "B": [("StoreId", 1), ("StoreName", 1), ("ProductId", 1), ("AvailableQty", 1), ("Cost_Value_E_Tax", 1)],
    "C": [("brcode", 1), ("brname", 1), ("i_code", 1), ("i_name", 1), ("StkQty", 1), ("StkValue", 1)],
}


def _header_count(name: str) -> F.Column:
    trimmed = F.transform("header", lambda h: clean_text(h))
    return F.size(F.filter(trimmed, lambda h: h == F.lit(name)))


def _has_required(layout: str) -> F.Column:
    cond = F.lit(True)
    for name, times in REQUIRED_COLUMNS[layout]:
        cond = cond & (_header_count(name) >= times)
    return cond


def lacks_columns(layout: F.Column) -> F.Column:
    """Whether `header` lacks a column that the layout requires."""
    missing = F.lit(False)
    for name in REQUIRED_COLUMNS:
        missing = F.when(layout == name, ~_has_required(name)).otherwise(missing)
    return missing


def manifest_problem(layout_col: str = "layout") -> F.Column:
    """The first failing manifest-only check of a file, or NULL: month label,
    sheet name, then required header columns."""
    sheet = clean_text("sheet_name")
    layout = F.col(layout_col)
    wrong_sheet = (
        ((layout == "A") & (F.coalesce(F.col("sheet_name"), F.lit("")) != "Sheet1"))
        | ((layout == "B") & (F.coalesce(sheet, F.lit("")) != "Store_SOH"))
    )
    return (
        F.when(~is_month_label("report_month"), "bad_month")
        .when(wrong_sheet, "wrong_sheet")
        .when(lacks_columns(layout), "missing_columns")
    )


def validate_stock_files(stock_files: DataFrame, line_counts: DataFrame) -> DataFrame:
    """Files to reject before conforming, with the first failing check.

    Checks in order: month label, sheet name, required header columns, and
    whether the file has any sheet lines.
    """
    counted = stock_files.join(line_counts, "file_id", "left").withColumn(
        "rows", F.coalesce("rows", F.lit(0)).cast("bigint")
    )
    problem = F.coalesce(manifest_problem(), F.when(F.col("rows") == 0, "empty"))
    return (
        counted.withColumn("problem", problem)
        .where(F.col("problem").isNotNull())
        .select("file_id", "file_name", "account_name", "problem", "rows")
    )


def header_position(name: str, occurrence: int = 1) -> F.Column:
    """0-based position of the n-th occurrence of a header name, or NULL."""
    positions = F.filter(
        F.transform("header", lambda h, i: F.when(clean_text(h) == F.lit(name), i)),
        lambda p: p.isNotNull(),
    )
    return F.when(F.size(positions) >= occurrence, F.element_at(positions, occurrence)).cast("int")


def _first_present(candidates: list[str], default: str = "default") -> F.Column:
    out = F.lit(default)
    for name in reversed(candidates):
        out = F.when(_header_count(name) > 0, F.lit(name)).otherwise(out)
    return out


def resolve_file_columns(stock_files: DataFrame) -> DataFrame:
    """Which header position or optional column feeds each conformed field."""
    layout = F.col("layout")

    def by_layout(a: F.Column, b: F.Column, c: F.Column) -> F.Column:
        return F.when(layout == "A", a).when(layout == "B", b).when(layout == "C", c)

    none = F.lit(None).cast("int")
    return stock_files.select(
        "file_id",
        "layout",
        by_layout(header_position("c_name", 1), header_position("StoreName"), header_position("brname")).alias("store_name_pos"),
        by_layout(header_position("c_name", 2), header_position("ProductName"), header_position("i_name")).alias("product_name_pos"),
        by_layout(header_position("n_bal_qty", 1), header_position("AvailableQty"), header_position("StkQty")).alias("qty_pos"),
        by_layout(header_position("n_bal_qty", 2), none, none).alias("dropped_qty_pos"),
        by_layout(F.lit("item_category_class_name"), F.lit("AuditForm"), _first_present(["Category", "Cat_Class_Name"])).alias("category_source"),
        by_layout(F.lit("c_mfac_name"), F.lit("ManufacturerName"), _first_present(["Manufacturer_Name", "MFG_GR_name"])).alias("manufacturer_source"),
    )
