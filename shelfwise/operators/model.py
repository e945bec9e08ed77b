"""The star model: clean and quarantined rows, the summed fact, dimensions
and the reconciliation gate.

Every builder is one aggregation over conformed rows. Sums and the
first-row picks (min over a struct sort key) are partial aggregates, so the
hot store (a tenth of all lines) is combined map-side and never lands in one
task. Writing happens only after the gate has passed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.months import month_start
from shelfwise.functions.numbers import safe_ratio
from shelfwise.session import materialise

FACT_KEYS = ["Report_Month", "Account_Name", "Store_Code", "Product_Code"]
FACT_SCHEMA = (
    "Account_Name string, Store_Code string, Product_Code string, Date date, Stock_Qty decimal(18,2), "
    "Stock_Cost_Value decimal(18,2), Stock_MRP_Value decimal(18,2), Unit_Cost double"
)
FACT_COLUMNS = [
    "Account_Name", "Store_Code", "Product_Code", "Date",
    "Stock_Qty", "Stock_Cost_Value", "Stock_MRP_Value", "Unit_Cost",
]


class ReconciliationError(RuntimeError):
    """Raised when raw cost does not equal fact cost plus quarantined cost."""


class DuplicateKeyError(RuntimeError):
    """Raised when a lookup that must be many-to-one repeats a key."""


def main_clean(conformed: DataFrame) -> DataFrame:
    """Rows with zero or positive (rounded) stock."""
    return conformed.where(F.col("Stock_Qty") >= 0)


def quarantine_negative(conformed: DataFrame) -> DataFrame:
    """Rows with negative stock, set aside unchanged."""
    return conformed.where(F.col("Stock_Qty") < 0)


def fact_staging(clean: DataFrame) -> DataFrame:
    """Duplicate rows summed per month, account, store and product; unit cost
    is recomputed from the sums and is NULL at zero quantity."""
    summed = clean.groupBy(*FACT_KEYS).agg(
        F.sum("Stock_Qty").cast("decimal(18,2)").alias("Stock_Qty"),
        F.sum("Stock_Cost_Value").cast("decimal(18,2)").alias("Stock_Cost_Value"),
        F.sum("Stock_MRP_Value").cast("decimal(18,2)").alias("Stock_MRP_Value"),
    )
    return summed.withColumn("Unit_Cost", safe_ratio("Stock_Cost_Value", "Stock_Qty"))


def fact_inventory(staging: DataFrame) -> DataFrame:
    """The fact: staging rows with the month label replaced by its date."""
    return staging.withColumn("Date", month_start("Report_Month")).select(*FACT_COLUMNS)


def _first_row_key() -> F.Column:
    """Sort key of 'first row': month label as text, account, store name
    (NULLs last), then source order."""
    return F.struct(
        "Report_Month",
        "Account_Name",
        F.col("Store_Name").isNull(),
        "Store_Name",
        "file_id",
        "row_no",
    )


def dim_store(clean: DataFrame) -> DataFrame:
    """One row per Store_Code: first-row name, account, state and city, and
    the most frequent non-null pincode (smallest on ties)."""
    # Few rows per store are left to order: the first one of each file and spelling.
    spellings = clean.groupBy("Store_Code", "Store_Name", "Account_Name", "State", "City", "Report_Month", "file_id")
    first = spellings.agg(F.min("row_no").alias("row_no")).groupBy("Store_Code").agg(
        F.min_by(F.struct("Store_Name", "Account_Name", "State", "City"), _first_row_key()).alias("f")
    )
    pin_counts = (
        clean.where(F.col("Pincode").isNotNull())
        .groupBy("Store_Code", "Pincode")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    modal = pin_counts.groupBy("Store_Code").agg(
        F.min_by("Pincode", F.struct(-F.col("n"), F.col("Pincode"))).alias("Pincode")
    )
    return first.join(modal, first["Store_Code"].eqNullSafe(modal["Store_Code"]), "left").select(
        first["Store_Code"],
        F.col("f.Store_Name").alias("Store_Name"),
        F.col("f.Account_Name").alias("Account_Name"),
        F.col("f.State").alias("State"),
        F.col("f.City").alias("City"),
        "Pincode",
    )


def checked_category_map(category_map: DataFrame) -> DataFrame:
    """The hand-filled category map, after checking that no Category repeats.

    The map is a small, hand-kept sheet (about a hundred rows); the check
    collects at most a handful of repeated keys.
    """
    repeated = category_map.groupBy("Category").count().where("count > 1").limit(5).collect()
    if repeated:
        keys = ", ".join(repr(r["Category"]) for r in repeated)
        raise DuplicateKeyError(f"category map repeats Category {keys}")
    return category_map.select("Category", "Clean_Therapy_Area")


def one_area_per_category(category_map: DataFrame) -> DataFrame:
    """The category map with one row per Category, for tables that are built
    beside the therapy areas and must not fail or multiply when a key repeats.
    Whatever reports therapy areas checks the map first."""
    return category_map.groupBy("Category").agg(F.min("Clean_Therapy_Area").alias("Clean_Therapy_Area"))


def dim_product(clean: DataFrame, category_map: DataFrame) -> DataFrame:
    """One row per Product_Code: first-row name, category and manufacturer,
    plus the therapy area of its exact Category."""
    first = clean.groupBy("Product_Code").agg(
        F.min_by(F.struct("Product_Name", "Category", "Manufacturer_Name"), _first_row_key()).alias("f")
    ).select(
        "Product_Code",
        F.col("f.Product_Name").alias("Product_Name"),
        F.col("f.Category").alias("Category"),
        F.col("f.Manufacturer_Name").alias("Manufacturer_Name"),
    )
    return first.join(F.broadcast(category_map), "Category", "left").select(
        "Product_Code", "Product_Name", "Category", "Manufacturer_Name", "Clean_Therapy_Area"
    )


def dim_date(rows: DataFrame) -> DataFrame:
    """One row per month that occurs in clean rows, or sums of them."""
    months = rows.select("Report_Month").distinct().withColumn("Date", month_start("Report_Month"))
    return months.select(
        "Report_Month",
        "Date",
        F.date_format("Date", "MMMM").alias("Month_Name"),
        F.month("Date").alias("Month_Number"),
        F.year("Date").alias("Year"),
        F.date_format("Date", "MMM yyyy").alias("Month_Year"),
        (F.year("Date") * 100 + F.month("Date")).alias("Month_Year_Sort"),
    )


def category_counts(clean: DataFrame, category_map: DataFrame) -> DataFrame:
    """Rows and cost per raw category (before duplicates are summed), with its
    therapy area; the template for hand mapping."""
    counts = clean.groupBy("Category").agg(
        F.count(F.lit(1)).alias("Row_Count"),
        F.sum("Stock_Cost_Value").alias("Total_Stock_Cost_Value"),
    )
    return counts.join(
        F.broadcast(category_map), counts["Category"].eqNullSafe(category_map["Category"]), "left"
    ).select(counts["Category"], "Row_Count", "Total_Stock_Cost_Value", "Clean_Therapy_Area")


def unmapped_categories(counts: DataFrame, category_map: DataFrame) -> DataFrame:
    """Categories with no map row that has the same Category and a therapy area."""
    mapped = category_map.where(F.col("Clean_Therapy_Area").isNotNull()).select("Category")
    return (
        counts.join(F.broadcast(mapped), counts["Category"].eqNullSafe(mapped["Category"]), "left_anti")
        .select("Category", "Row_Count", "Total_Stock_Cost_Value")
        .orderBy(F.desc_nulls_last("Total_Stock_Cost_Value"), "Category")
    )


def reconcile(conformed: DataFrame, fact: DataFrame) -> DataFrame:
    """One row: raw cost against fact plus quarantined cost, with row counts.

    Conformed and fact rows are tagged and unioned, then reduced by one global
    partial aggregate, so the check is a single small job at any size.
    """
    zero = F.lit(0).cast("decimal(28,2)")
    tagged = conformed.select(
        F.lit(True).alias("_raw"), "Stock_Qty", "Stock_Cost_Value"
    ).unionByName(fact.select(F.lit(False).alias("_raw"), "Stock_Qty", "Stock_Cost_Value"))
    raw = F.col("_raw")
    negative = raw & (F.col("Stock_Qty") < 0)
    totals = tagged.agg(
        F.coalesce(F.sum(F.when(raw, F.col("Stock_Cost_Value"))), zero).alias("raw_cost"),
        F.coalesce(F.sum(F.when(~raw, F.col("Stock_Cost_Value"))), zero).alias("fact_cost"),
        F.coalesce(F.sum(F.when(negative, F.col("Stock_Cost_Value"))), zero).alias("quarantine_cost"),
        F.count_if(raw).alias("raw_rows"),
        F.count_if(raw & (F.col("Stock_Qty") >= 0)).alias("clean_rows"),
        F.count_if(negative).alias("quarantine_rows"),
        F.count_if(~raw).alias("fact_rows"),
    )
    diff = F.round(F.col("raw_cost") - (F.col("fact_cost") + F.col("quarantine_cost")), 2).cast("decimal(28,2)")
    return totals.select(
        F.col("raw_cost").cast("decimal(28,2)").alias("raw_cost"),
        F.col("fact_cost").cast("decimal(28,2)").alias("fact_cost"),
        F.col("quarantine_cost").cast("decimal(28,2)").alias("quarantine_cost"),
        diff.alias("difference"),
        "raw_rows",
        "clean_rows",
        "quarantine_rows",
        "fact_rows",
        F.when(diff == 0, "OK").otherwise("MISMATCH").alias("status"),
    )


def require_reconciled(check: DataFrame) -> dict:
    """Read the one-row check and raise unless it says OK."""
    row = check.collect()[0].asDict()
    if row["status"] != "OK":
        raise ReconciliationError(
            f"raw cost {row['raw_cost']} != fact {row['fact_cost']} + quarantine "
            f"{row['quarantine_cost']} (difference {row['difference']})"
        )
    return row


@dataclass
class StarModel:
    """The model tables, as DataFrames (lazy plans or read-back tables)."""

    conformed: DataFrame
    clean: DataFrame
    quarantine: DataFrame
    staging: DataFrame
    fact: DataFrame
    dim_store: DataFrame
    dim_product: DataFrame
    dim_date: DataFrame
    category_counts: DataFrame


def build_model(conformed: DataFrame, category_map: DataFrame) -> StarModel:
    """All model tables as plans over the conformed rows."""
    cmap = checked_category_map(category_map)
    clean = main_clean(conformed)
    staging = fact_staging(clean)
    return StarModel(
        conformed=conformed,
        clean=clean,
        quarantine=quarantine_negative(conformed),
        staging=staging,
        fact=fact_inventory(staging),
        dim_store=dim_store(clean),
        dim_product=dim_product(clean, cmap),
        dim_date=dim_date(clean),
        category_counts=category_counts(clean, cmap),
    )


MODEL_TABLES = ["quarantine", "fact", "dim_store", "dim_product", "dim_date", "category_counts"]


def write_model(conformed: DataFrame, category_map: DataFrame, out_dir: str) -> dict:
    """Gate on reconciliation, then publish the model tables as Parquet.

    `conformed` should be a stable input (a published conformed table or a
    checkpoint), so the gate and every published table see the same rows and
    a lost executor recomputes from it, not from the raw sheets. Nothing under
    `out_dir` is written unless the gate passes. Returns the reconciliation
    row.
    """
    model = build_model(conformed, category_map)
    # Summed once: the gate, the fact and its months read the same sums.
    staging = materialise(model.staging, "fact_staging")
    published = fact_inventory(staging)
    check = require_reconciled(reconcile(model.conformed, published))
    model.quarantine.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    # Static: a rebuild replaces every month, also those that are gone.
    fact = published.write.mode("overwrite").option("partitionOverwriteMode", "static")
    fact.partitionBy("Date").parquet(f"{out_dir}/fact")
    model.dim_store.write.mode("overwrite").parquet(f"{out_dir}/dim_store")
    model.dim_product.write.mode("overwrite").parquet(f"{out_dir}/dim_product")
    dim_date(staging).write.mode("overwrite").parquet(f"{out_dir}/dim_date")
    model.category_counts.write.mode("overwrite").parquet(f"{out_dir}/category_counts")
    return check


def read_model(spark: SparkSession, out_dir: str, conformed: DataFrame) -> StarModel:
    """Model tables previously published by write_model over `conformed`."""

    def rd(name: str) -> DataFrame:
        return spark.read.parquet(f"{out_dir}/{name}")

    clean = main_clean(conformed)
    return StarModel(
        conformed=conformed,
        clean=clean,
        quarantine=rd("quarantine").select(*conformed.columns),
        staging=fact_staging(clean),
        fact=rd("fact").select(*FACT_COLUMNS),
        dim_store=rd("dim_store"),
        dim_product=rd("dim_product"),
        dim_date=rd("dim_date"),
        category_counts=rd("category_counts"),
    )
