"""Data-quality cards, conflict reports, SKU re-keying and cross-month checks.

Like the measures, these are aggregations at an explicit grain. Where two
inputs must be lined up by key (raw rows against fact rows, one month
against the next) they are tagged, unioned and aggregated once, which is a
single shuffle with map-side combining instead of a full outer join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.months import index_to_date, month_index, month_start
from shelfwise.functions.text import clean_text, drop_trailing_dot_zero
from shelfwise.operators.measures import (
    MONEY,
    _model_months,
    abc_classification,
    enriched_fact,
    mom_movement,
    month_account_scaffold,
    shifted_months,
    store_coverage,
)
from shelfwise.operators.model import StarModel

NOT_FOUND = "SKU Not Found"


def data_quality_summary(model: StarModel) -> DataFrame:
    """One row: fact rows lacking a store pincode or a therapy area, and the
    quarantined row count and value."""
    fact = enriched_fact(model).select(
        F.lit(True).alias("_fact"),
        F.col("Pincode").isNull().alias("_no_pin"),
        F.col("Clean_Therapy_Area").isNull().alias("_no_area"),
        F.lit(None).cast(MONEY).alias("_qcost"),
    )
    quarantine = model.quarantine.select(
        F.lit(False).alias("_fact"),
        F.lit(False).alias("_no_pin"),
        F.lit(False).alias("_no_area"),
        F.col("Stock_Cost_Value").cast(MONEY).alias("_qcost"),
    )
    u = fact.unionByName(quarantine)
    return u.agg(
        F.count_if(F.col("_fact") & F.col("_no_pin")).alias("rows_null_pincode"),
        F.count_if(F.col("_fact") & F.col("_no_area")).alias("rows_unmapped_category"),
        F.count_if(~F.col("_fact")).alias("quarantined_rows"),
        F.coalesce(F.sum("_qcost"), F.lit(0)).cast(MONEY).alias("quarantined_value"),
    )


def store_code_conflicts(conformed: DataFrame) -> DataFrame:
    """Store codes seen under two or more chains. The account list per code
    is bounded by the number of chains."""
    g = conformed.groupBy("Store_Code").agg(
        F.array_sort(F.collect_set("Account_Name")).alias("accounts"),
        F.count(F.lit(1)).alias("rows"),
        F.sum("Stock_Cost_Value").cast(MONEY).alias("cost"),
    )
    return g.where(F.size("accounts") >= 2)


def product_name_conflicts(model: StarModel) -> DataFrame:
    """Product codes whose conformed name differs between clean rows.

    Names are de-duplicated per code before they are gathered, so a code's
    list holds its distinct names (a handful of renames), not its rows.
    """
    names = model.clean.where(F.col("Product_Name").isNotNull()).select("Product_Code", "Product_Name").distinct()
    multi = names.groupBy("Product_Code").agg(F.array_sort(F.collect_list("Product_Name")).alias("names")).where(
        F.size("names") >= 2
    )
    months = model.clean.groupBy(F.col("Product_Code").alias("_pc")).agg(
        F.count_distinct("Report_Month").alias("months")
    )
    first = model.dim_product.select(F.col("Product_Code").alias("_dc"), F.col("Product_Name").alias("first_name"))
    return (
        multi.join(months, multi["Product_Code"].eqNullSafe(months["_pc"]), "left")
        .join(first, multi["Product_Code"].eqNullSafe(first["_dc"]), "left")
        .select("Product_Code", "names", "first_name", "months")
    )


def sku_lookup(sku_reference: DataFrame) -> DataFrame:
    """Chain code (trimmed) -> smallest SKU_No, one row per code."""
    return sku_reference.select(clean_text("Product_Code").alias("_code"), "SKU_No").groupBy("_code").agg(
        F.min("SKU_No").alias("SKU_No")
    )


def fact_with_sku(model: StarModel, sku_reference: DataFrame) -> DataFrame:
    """The fact with the SKU_No of each product code, null where it has none."""
    skus = sku_lookup(sku_reference)
    fact = model.fact.withColumn("_code", drop_trailing_dot_zero("Product_Code"))
    return fact.join(skus, "_code", "left").drop("_code")


def sku_rekey_fact(model: StarModel, sku_reference: DataFrame) -> DataFrame:
    """The fact re-keyed from chain product codes to SKU numbers; codes with
    no SKU stay in the totals under one 'SKU Not Found' member."""
    f = fact_with_sku(model, sku_reference)
    return f.groupBy("Date", "Store_Code", F.coalesce("SKU_No", F.lit(NOT_FOUND)).alias("SKU_No")).agg(
        F.sum("Stock_Qty").cast(MONEY).alias("Stock_Qty"),
        F.sum("Stock_Cost_Value").cast(MONEY).alias("Stock_Cost_Value"),
    )


def sku_not_found_report(model: StarModel, sku_reference: DataFrame) -> DataFrame:
    """Fact product codes with no SKU, with the value they carry."""
    f = fact_with_sku(model, sku_reference).where(F.col("SKU_No").isNull())
    g = f.groupBy("Product_Code").agg(
        F.sum("Stock_Cost_Value").cast(MONEY).alias("cost"),
        F.count_distinct("Date").alias("months"),
    )
    names = model.dim_product.select(F.col("Product_Code").alias("_pc"), "Product_Name")
    return g.join(names, g["Product_Code"].eqNullSafe(names["_pc"]), "left").select(
        "Product_Code", "Product_Name", "cost", "months"
    )


def quarantine_profile(quarantine: DataFrame) -> DataFrame:
    """Negative-stock rows by store and product: count, value and months."""
    return quarantine.groupBy("Store_Code", "Product_Code").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("Stock_Qty").cast(MONEY).alias("qty"),
        F.sum("Stock_Cost_Value").cast(MONEY).alias("cost"),
        F.count_distinct("Report_Month").alias("months"),
    )


def spot_check(model: StarModel, pairs: DataFrame | None = None) -> DataFrame:
    """Raw sheet totals against fact values per store-product pair and month.

    `pairs` holds (Store_Code, Product_Code) to check; by default every pair
    is checked. The difference equals the pair's quarantined cost.
    """
    raw = model.conformed.select(
        "Store_Code", "Product_Code", month_start("Report_Month").alias("_d"),
        F.lit(True).alias("_raw"), "Stock_Qty", "Stock_Cost_Value",
    )
    fact = model.fact.select(
        "Store_Code", "Product_Code", F.col("Date").alias("_d"),
        F.lit(False).alias("_raw"), "Stock_Qty", "Stock_Cost_Value",
    )
    u = raw.unionByName(fact)
    if pairs is not None:
        keys = pairs.select(F.col("Store_Code").alias("_ps"), F.col("Product_Code").alias("_pp")).distinct()
        u = u.join(keys, (u["Store_Code"] == keys["_ps"]) & (u["Product_Code"] == keys["_pp"]), "left_semi")
    is_raw = F.col("_raw")
    g = u.groupBy("Store_Code", "Product_Code", "_d").agg(
        F.count_if(is_raw).alias("raw_rows"),
        F.sum(F.when(is_raw, F.col("Stock_Qty"))).cast(MONEY).alias("raw_qty"),
        F.sum(F.when(is_raw, F.col("Stock_Cost_Value"))).cast(MONEY).alias("raw_cost"),
        F.sum(F.when(~is_raw, F.col("Stock_Qty"))).cast(MONEY).alias("fact_qty"),
        F.sum(F.when(~is_raw, F.col("Stock_Cost_Value"))).cast(MONEY).alias("fact_cost"),
    )
    zero = F.lit(0).cast(MONEY)
    return g.select(
        "Store_Code",
        "Product_Code",
        F.date_format("_d", "MMMM yyyy").alias("Report_Month"),
        "raw_rows",
        "raw_qty",
        "raw_cost",
        "fact_qty",
        "fact_cost",
        (F.coalesce("raw_cost", zero) - F.coalesce("fact_cost", zero)).cast(MONEY).alias("diff_cost"),
    )


def missing_store_snapshots(model: StarModel) -> DataFrame:
    """Stores that reported in a month but not the next, while their chain
    (from the store dimension) did report in that next month."""
    per_store = enriched_fact(model).groupBy("Date", "Store_Code", "Account_Name").agg(
        F.sum("Stock_Cost_Value").alias("cost")
    )
    s = shifted_months(per_store, ["Store_Code", "Account_Name"], {"_v": "cost"}, range(0, 2))
    g = s.groupBy("_mi", "Store_Code", "Account_Name").agg(
        F.count_if(F.col("_shift") == 0).alias("_now"),
        F.sum(F.when(F.col("_shift") == 1, F.col("_v"))).cast(MONEY).alias("last_cost"),
    ).where((F.col("_now") == 0) & F.col("last_cost").isNotNull())
    reporting = per_store.select(month_index("Date").alias("_ami"), F.col("Account_Name").alias("_aa")).distinct()
    out = g.join(
        reporting, (g["_mi"] == reporting["_ami"]) & g["Account_Name"].eqNullSafe(reporting["_aa"]), "left_semi"
    )
    return out.select(index_to_date(F.col("_mi")).alias("Date"), "Store_Code", "Account_Name", "last_cost")


def dead_stock_streaks(model: StarModel) -> DataFrame:
    """Runs of two or more consecutive months in which a pair's summed
    quantity stayed the same.

    The window is per store-product pair, so each partition holds one pair's
    months; pairs spread over tasks by hash.
    """
    keys = ["Store_Code", "Product_Code"]
    # One shuffle by pair serves the sums, the window and the runs.
    pairs = model.fact.repartition(*keys).groupBy("Date", *keys).agg(
        F.sum("Stock_Qty").cast(MONEY).alias("qty"), F.sum("Stock_Cost_Value").cast(MONEY).alias("value")
    ).withColumn("_mi", month_index("Date"))
    w = Window.partitionBy(*keys).orderBy("_mi")
    prev_mi = F.lag("_mi").over(w)
    prev_qty = F.lag("qty").over(w)
    starts = (prev_mi.isNull() | (prev_mi != F.col("_mi") - 1) | (prev_qty != F.col("qty"))).cast("int")
    runs = pairs.withColumn("_start", starts).withColumn(
        "_run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    g = runs.groupBy(*keys, "_run").agg(
        F.min("Date").alias("start_date"),
        F.max("Date").alias("end_date"),
        F.count(F.lit(1)).cast("int").alias("months"),
        F.first("qty").alias("qty"),
        F.max_by("value", "_mi").alias("last_value"),
    )
    return g.where(F.col("months") >= 2).select(
        *keys, "start_date", "end_date", "months", "qty", "last_value"
    )


def new_vanished_counts(model: StarModel, movement: DataFrame | None = None) -> DataFrame:
    """Pairs new, vanished or continuing each month, with the value involved."""
    mv = mom_movement(model) if movement is None else movement
    new = F.col("prior_value").isNull()
    gone = F.col("value").isNull()
    zero = F.lit(0).cast(MONEY)
    return mv.groupBy("Date").agg(
        F.count_if(new).alias("new_pairs"),
        F.count_if(gone).alias("vanished_pairs"),
        F.count_if(~new & ~gone).alias("continuing_pairs"),
        F.coalesce(F.sum(F.when(new, F.col("value"))), zero).cast(MONEY).alias("new_value"),
        F.coalesce(F.sum(F.when(gone, F.col("prior_value"))), zero).cast(MONEY).alias("vanished_value"),
    )


def abc_class_migration(model: StarModel, abc: DataFrame | None = None) -> DataFrame:
    """Products moving between ABC classes from one month to the next."""
    classes = abc_classification(model) if abc is None else abc
    s = shifted_months(classes, ["Product_Name"], {"_abc": "abc", "_v": "value"}, range(0, 2))
    g = s.groupBy("_mi", "Product_Name").agg(
        F.max(F.when(F.col("_shift") == 0, F.col("_abc"))).alias("_to"),
        F.max(F.when(F.col("_shift") == 1, F.col("_abc"))).alias("_from"),
        F.sum(F.when(F.col("_shift") == 0, F.col("_v"))).alias("_value"),
    )
    months = _model_months(model)
    with_prior = months.join(months.select((F.col("_mi") + 1).alias("_mi")), "_mi")
    g = g.join(F.broadcast(with_prior), "_mi", "left_semi")
    return g.groupBy(
        "_mi",
        F.coalesce("_from", F.lit("NONE")).alias("from_class"),
        F.coalesce("_to", F.lit("NONE")).alias("to_class"),
    ).agg(
        F.count(F.lit(1)).alias("products"),
        F.coalesce(F.sum("_value"), F.lit(0)).cast(MONEY).alias("value"),
    ).select(index_to_date(F.col("_mi")).alias("Date"), "from_class", "to_class", "products", "value")


def chain_scorecard(model: StarModel, movement: DataFrame | None = None) -> DataFrame:
    """One row per month and chain: value, coverage, dead stock and quarantine."""
    mv = mom_movement(model) if movement is None else movement
    store_acct = model.dim_store.select(F.col("Store_Code").alias("_sc"), F.col("Account_Name").alias("_acct"))
    cost = enriched_fact(model).groupBy(F.col("Date").alias("_d"), F.col("Account_Name").alias("_acct")).agg(
        F.sum("Stock_Cost_Value").alias("_cost")
    )
    dead = (
        mv.where(F.col("flag") == "Dead")
        .join(store_acct, mv["Store_Code"].eqNullSafe(store_acct["_sc"]))
        .groupBy(F.col("Date").alias("_d"), "_acct")
        .agg(F.sum("value").alias("_dead"))
    )
    quarantined = (
        model.quarantine.join(store_acct, model.quarantine["Store_Code"].eqNullSafe(store_acct["_sc"]))
        .groupBy(month_start("Report_Month").alias("_d"), "_acct")
        .agg(F.sum("Stock_Cost_Value").alias("_q"))
    )
    coverage = store_coverage(model).select(
        F.col("Date").alias("_d"), F.col("Account_Name").alias("_acct"), "coverage"
    )
    out = month_account_scaffold(model)
    for part in (cost, dead, quarantined, coverage):
        out = out.join(
            part, (out["Date"] == part["_d"]) & out["Account_Name"].eqNullSafe(part["_acct"]), "left"
        ).drop("_d", "_acct")
    zero = F.lit(0).cast(MONEY)
    c = F.coalesce(F.col("_cost"), zero).cast(MONEY)
    d = F.coalesce(F.col("_dead"), zero).cast(MONEY)
    return out.select(
        "Date",
        "Account_Name",
        c.alias("cost"),
        "coverage",
        d.alias("dead_value"),
        F.when(c != 0, d.cast("double") / c.cast("double")).alias("dead_share"),
        F.coalesce(F.col("_q"), zero).cast(MONEY).alias("quarantined_cost"),
    )


def category_map_template_merge(category_map: DataFrame, counts: DataFrame) -> DataFrame:
    """The mapping sheet with newly seen raw categories appended (area left
    blank for a person to fill in); existing rows are kept unchanged."""
    existing = category_map.join(
        counts.select(F.col("Category").alias("_c"), "Row_Count"),
        category_map["Category"] == F.col("_c"),
        "left",
    ).select("Category", "Clean_Therapy_Area", F.lit(False).alias("new"), "Row_Count")
    fresh = (
        counts.where(F.col("Category").isNotNull())
        .join(category_map.select(F.col("Category").alias("_k")), F.col("Category") == F.col("_k"), "left_anti")
        .select("Category", F.lit(None).cast("string").alias("Clean_Therapy_Area"), F.lit(True).alias("new"), "Row_Count")
    )
    return existing.unionByName(fresh)


def write_category_template(merged: DataFrame, path: str) -> None:
    """Write the merged sheet as the next mapping input (Category, area)."""
    merged.select("Category", "Clean_Therapy_Area").write.mode("overwrite").parquet(path)

