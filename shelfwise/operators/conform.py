"""Conform the three chains' sheet lines into one 15-column stock table.

Each layout is a declarative column spec evaluated in one `select`, so the
whole conform step is three scans, broadcastable joins to the manifest and
the lookups, one de-duplicating shuffle per layout and codegen'd expressions
evaluated after it.
Layout C adds geography from three lookups, computed once per distinct
store and joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType, LongType, StringType, StructField, StructType

from shelfwise.functions.numbers import (
    AMOUNT,
    is_number,
    parse_amount,
    round_half_even,
    row_unit_cost,
)
from shelfwise.functions.text import (
    clean_text,
    drop_every_dot_zero,
    drop_trailing_dot_zero,
    fill_default,
    upper_text,
)
from shelfwise.operators.geo import store_geo_enrichment, with_store_geo
from shelfwise.operators.manifest import distinct_lines, effective_files
from shelfwise.sources.tables import StockInputs

CONFORMED_COLUMNS = [
    "Report_Month", "Account_Name", "Store_Code", "Store_Name", "Pincode", "State", "City",
    "Product_Code", "Product_Name", "Category", "Manufacturer_Name",
    "Stock_Qty", "Stock_Cost_Value", "Stock_MRP_Value", "Unit_Cost",
]
LINEAGE = ["file_id", "row_no"]
CONFORMED_SCHEMA = StructType(
    [StructField("file_id", LongType()), StructField("row_no", IntegerType())]
    + [StructField(c, StringType()) for c in CONFORMED_COLUMNS[:11]]
    + [StructField(c, DecimalType(18, 2)) for c in CONFORMED_COLUMNS[11:14]]
    + [StructField("Unit_Cost", DecimalType(18, 4))]
)
LAYOUT_COLUMNS = [c for c in CONFORMED_COLUMNS if c not in ("Report_Month", "Account_Name")]

# Numeric source cells per layout: (quantity, cost value, MRP value or None).
NUMERIC_SOURCES = {
    "A": ("n_bal_qty", "n_pur_amt", "n_mrp_amt"),
    "B": ("AvailableQty", "Cost_Value_E_Tax", "MRP_Value"),
    "C": ("StkQty", "StkValue", None),
}


# Sheet cells each layout reads; other cells (such as the second n_bal_qty)
# are pruned at the scan.
LAYOUT_CELLS = {
    "A": ["c_br_code", "c_name", "State", "City", "c_item_code", "c_name_2", "item_category_class_name",
          "c_mfac_name", "n_bal_qty", "n_pur_amt", "n_mrp_amt"],
    "B": ["StoreId", "StoreName", "Pincode", "State", "City", "ProductId", "ProductName", "AuditForm",
          "ManufacturerName", "AvailableQty", "Cost_Value_E_Tax", "MRP_Value"],
    "C": ["brcode", "brname", "i_code", "i_name", "Category", "Cat_Class_Name", "Manufacturer_Name",
          "MFG_GR_name", "StkQty", "StkValue"],
}


def _has_header(name: str) -> Column:
    return F.exists("header", lambda h: clean_text(h) == F.lit(name))


def effective_lines(
    inputs: StockInputs, layout: str, files: DataFrame | None = None, dedupe: bool = True
) -> DataFrame:
    """Sheet lines of the effective files of one layout, tagged with the
    normalised month, the account and per-file header flags; distinct unless
    `dedupe` is False (the caller then de-duplicates later)."""
    files = effective_files(inputs.stock_files) if files is None else files
    tags = files.where(F.col("layout") == layout).select(
        "file_id",
        "Report_Month",
        F.col("account_name").alias("Account_Name"),
        _has_header("Category").alias("_has_category"),
        _has_header("Cat_Class_Name").alias("_has_cat_class"),
        _has_header("Manufacturer_Name").alias("_has_mfr"),
        _has_header("MFG_GR_name").alias("_has_mfg_group"),
    )
    cells = [c for c in inputs.rows(layout).columns if c in LAYOUT_CELLS[layout]]
    lines = inputs.rows(layout).select(*LINEAGE, *cells).join(tags, "file_id")
    return distinct_lines(lines) if dedupe else lines


def _finish(df: DataFrame, qty: Column, cost: Column, mrp: Column) -> DataFrame:
    """Round the amounts and derive the row unit cost from unrounded inputs."""
    return df.withColumns(
        {
            "_qty": qty,
            "_cost": cost,
            "_mrp": mrp,
        }
    ).withColumns(
        {
            "Stock_Qty": round_half_even(F.col("_qty"), 2, AMOUNT),
            "Stock_Cost_Value": round_half_even(F.col("_cost"), 2, AMOUNT),
            "Stock_MRP_Value": round_half_even(F.col("_mrp"), 2, AMOUNT),
            "Unit_Cost": row_unit_cost(F.col("_cost"), F.col("_qty")),
        }
    )


def _select_conformed(df: DataFrame) -> DataFrame:
    return df.select(*LINEAGE, *CONFORMED_COLUMNS)


def conform_layout_a(lines: DataFrame) -> DataFrame:
    """Carelane sheets: the first c_name is the store and the second the
    product; the first n_bal_qty is the quantity and a second one is ignored."""
    spec = lines.select(
        *LINEAGE,
        "Report_Month",
        "Account_Name",
        clean_text(drop_every_dot_zero("c_br_code")).alias("Store_Code"),
        upper_text("c_name").alias("Store_Name"),
        F.lit(None).cast("string").alias("Pincode"),
        fill_default(upper_text("State"), "WEST BENGAL").alias("State"),
        fill_default(upper_text("City"), "UNASSIGNED").alias("City"),
        clean_text("c_item_code").alias("Product_Code"),
        upper_text("c_name_2").alias("Product_Name"),
        fill_default(upper_text("item_category_class_name"), "PHARMA").alias("Category"),
        fill_default(upper_text("c_mfac_name"), "UNASSIGNED").alias("Manufacturer_Name"),
        "n_bal_qty",
        "n_pur_amt",
        "n_mrp_amt",
    )
    return _select_conformed(
        _finish(spec, parse_amount("n_bal_qty"), parse_amount("n_pur_amt"), parse_amount("n_mrp_amt"))
    )


def conform_layout_b(lines: DataFrame) -> DataFrame:
    """Medora Care sheets, with the chain's defaults for missing geography."""
    spec = lines.select(
        *LINEAGE,
        "Report_Month",
        "Account_Name",
        clean_text("StoreId").alias("Store_Code"),
        upper_text("StoreName").alias("Store_Name"),
        clean_text(drop_trailing_dot_zero("Pincode")).alias("Pincode"),
        fill_default(upper_text("State"), "TELANGANA").alias("State"),
        fill_default(upper_text("City"), "HYDERABAD").alias("City"),
        clean_text("ProductId").alias("Product_Code"),
        upper_text("ProductName").alias("Product_Name"),
        fill_default(upper_text("AuditForm"), "MEDICINES").alias("Category"),
        fill_default(upper_text("ManufacturerName"), "UNASSIGNED").alias("Manufacturer_Name"),
        "AvailableQty",
        "Cost_Value_E_Tax",
        "MRP_Value",
    )
    return _select_conformed(
        _finish(spec, parse_amount("AvailableQty"), parse_amount("Cost_Value_E_Tax"), parse_amount("MRP_Value"))
    )


def layout_c_lines(lines: DataFrame) -> DataFrame:
    """Orvita sheet lines before geography. Category and manufacturer are
    chosen per file from its header, never per row."""
    category = (
        F.when(F.col("_has_category"), upper_text("Category"))
        .when(F.col("_has_cat_class"), upper_text("Cat_Class_Name"))
    )
    manufacturer = (
        F.when(F.col("_has_mfr"), upper_text("Manufacturer_Name"))
        .when(F.col("_has_mfg_group"), upper_text("MFG_GR_name"))
    )
    return lines.select(
        *LINEAGE,
        "Report_Month",
        "Account_Name",
        clean_text(drop_every_dot_zero("brcode")).alias("Store_Code"),
        upper_text("brname").alias("Store_Name"),
        clean_text(drop_every_dot_zero("i_code")).alias("Product_Code"),
        upper_text("i_name").alias("Product_Name"),
        fill_default(category, "GENERAL").alias("Category"),
        fill_default(manufacturer, "UNASSIGNED").alias("Manufacturer_Name"),
        "StkQty",
        "StkValue",
    )


def conform_layout_c(lines: DataFrame, inputs: StockInputs) -> DataFrame:
    """Orvita sheets with geography looked up from the branch map, the
    pincode master and the supplemental list."""
    base = layout_c_lines(lines)
    joined = with_store_geo(base, inputs.store_map, inputs.store_geo_supplement, inputs.pincode_master)
    zero = F.lit(0).cast("decimal(38,18)")
    return _select_conformed(_finish(joined, parse_amount("StkQty"), parse_amount("StkValue"), zero))


def conform_layout(
    inputs: StockInputs, layout: str, files: DataFrame | None = None, dedupe: bool = True
) -> DataFrame:
    lines = effective_lines(inputs, layout, files, dedupe)
    if layout == "A":
        return conform_layout_a(lines)
    if layout == "B":
        return conform_layout_b(lines)
    return conform_layout_c(lines, inputs)


def conform_stock_feeds(inputs: StockInputs, files: DataFrame | None = None, dedupe: bool = True) -> DataFrame:
    """All effective sheet lines of the three chains as conformed rows, with
    file_id and row_no kept as lineage.

    `files` restricts the run to some manifest rows (already reduced to
    effective versions); by default every effective file is used. `dedupe` is False
    for lines that are distinct already.
    """
    files = effective_files(inputs.stock_files) if files is None else files
    # Each layout's raw lines are de-duplicated first, then conformed. The
    # de-duplicating shuffle spreads the lines over the shuffle partitions,
    # so the per-row text and decimal work runs in parallel even when a sheet
    # table arrives as one large row group (one scan task); the three
    # shuffles together move the same bytes as one shuffle of the union.
    out = conform_layout(inputs, "A", files, dedupe)
    for layout in ("B", "C"):
        out = out.unionByName(conform_layout(inputs, layout, files, dedupe))
    return out


def store_geo_for_layout_c(inputs: StockInputs) -> DataFrame:
    """Geography of each distinct Orvita store of the effective files."""
    base = layout_c_lines(effective_lines(inputs, "C"))
    return store_geo_enrichment(base, inputs.store_map, inputs.store_geo_supplement, inputs.pincode_master)


def load_row_counts(conformed: DataFrame) -> DataFrame:
    """Rows and cost per (month, account), plus a grand-total row whose month
    and account are NULL."""
    grouped = conformed.rollup("Report_Month", "Account_Name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("Stock_Cost_Value").alias("cost"),
        F.grouping_id().alias("_level"),
    )
    return grouped.where(F.col("_level").isin(0, 3)).select("Report_Month", "Account_Name", "rows", "cost")


def numeric_coercion_report(inputs: StockInputs) -> DataFrame:
    """Per file and numeric column, cells that were set to 0 because they were
    blank or unreadable, with up to three distinct unreadable examples."""
    parts = []
    for layout, cols in NUMERIC_SOURCES.items():
        lines = effective_lines(inputs, layout)
        for name in cols:
            if name is None:
                continue
            parts.append(
                lines.select(
                    "file_id",
                    F.lit(name).alias("column_name"),
                    F.col(name).alias("cell"),
                )
            )
    cells = parts[0]
    for p in parts[1:]:
        cells = cells.unionByName(p)
    bad = cells.select(
        "file_id",
        "column_name",
        "cell",
        clean_text("cell").isNull().alias("blank"),
    ).where(F.col("blank") | ~is_number("cell"))
    counts = bad.groupBy("file_id", "column_name").agg(
        F.count_if("blank").alias("null_or_blank"),
        F.count_if(~F.col("blank")).alias("unreadable"),
    )
    distinct_bad = bad.where(~F.col("blank")).select("file_id", "column_name", "cell").distinct()
    ranked = distinct_bad.withColumn(
        "_r", F.row_number().over(Window.partitionBy("file_id", "column_name").orderBy("cell"))
    ).where("_r <= 3")
    examples = ranked.groupBy("file_id", "column_name").agg(
        F.array_sort(F.collect_list("cell")).alias("examples")
    )
    return counts.join(examples, ["file_id", "column_name"], "left").select(
        "file_id",
        "column_name",
        "null_or_blank",
        "unreadable",
        F.coalesce("examples", F.array().cast("array<string>")).alias("examples"),
    )


def write_conformed(conformed: DataFrame, path: str) -> DataFrame:
    """Publish conformed rows partitioned by month and account, and return
    the published table read back with its declared schema."""
    whole = conformed.write.mode("overwrite").option("partitionOverwriteMode", "static")
    whole.partitionBy("Report_Month", "Account_Name").parquet(path)
    spark = conformed.sparkSession
    return spark.read.schema(CONFORMED_SCHEMA).parquet(path).select(*CONFORMED_SCHEMA.fieldNames())
