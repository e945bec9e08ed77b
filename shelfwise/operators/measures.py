"""Measures over the star model, each returned as a DataFrame at an
explicit grain.

Store and product attributes reach the fact through many-to-one joins to
the dimensions (AQE broadcasts them when small). Month-over-month movement
lines a pair's months up in a window. Other period measures emit each monthly
row once for its own month and once shifted into the following months, and a
single aggregation lines the months up. Both handle gaps, vanished pairs and
new pairs in one shuffle instead of a self full-join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.months import index_to_date, month_index
from shelfwise.functions.numbers import crore, crore_label, safe_ratio
from shelfwise.operators.model import StarModel
from shelfwise.operators.ranking import with_rank

MONEY = "decimal(28,2)"


def enriched_fact(model: StarModel, products: bool = True) -> DataFrame:
    """Fact rows with store attributes and, unless left out, product attributes
    looked up by code.

    The fact's own account is kept as `Fact_Account`; `Account_Name` is the
    store's account from the store dimension.
    """
    stores = model.dim_store.select(
        F.col("Store_Code").alias("_sc"), "Store_Name", "Account_Name", "State", "City", "Pincode"
    )
    fact = model.fact.withColumnRenamed("Account_Name", "Fact_Account")
    rows = fact.join(stores, fact["Store_Code"].eqNullSafe(F.col("_sc")), "left").drop("_sc")
    if not products:
        return rows
    named = model.dim_product.select(
        F.col("Product_Code").alias("_pc"), "Product_Name", "Category", "Manufacturer_Name", "Clean_Therapy_Area"
    )
    return rows.join(named, rows["Product_Code"].eqNullSafe(F.col("_pc")), "left").drop("_pc")


def product_values(model: StarModel) -> DataFrame:
    """Stock value per month and product, with the product's attributes. It is summed
    before they are looked up, so the lookup doesn't grow with the number of stores."""
    sums = model.fact.groupBy("Date", "Product_Code").agg(F.sum("Stock_Cost_Value").alias("Stock_Cost_Value"))
    named = model.dim_product.withColumnRenamed("Product_Code", "_pc")
    return sums.join(named, sums["Product_Code"].eqNullSafe(F.col("_pc")), "left").drop("_pc")


def apply_filters(
    df: DataFrame,
    accounts: list[str] | None = None,
    states: list[str] | None = None,
    areas: list[str] | None = None,
) -> DataFrame:
    """Slicer selections on dimension attributes; None means no filter."""
    if accounts is not None:
        df = df.where(F.col("Account_Name").isin(list(accounts)))
    if states is not None:
        df = df.where(F.col("State").isin(list(states)))
    if areas is not None:
        df = df.where(F.col("Clean_Therapy_Area").isin(list(areas)))
    return df


def _sum_money(c: str) -> Column:
    return F.sum(c).cast(MONEY)


def monthly_totals(model: StarModel) -> DataFrame:
    """Cost, MRP value, quantity, distinct products and stores per month."""
    g = model.fact.groupBy("Date").agg(
        _sum_money("Stock_Cost_Value").alias("total_cost"),
        _sum_money("Stock_MRP_Value").alias("total_mrp"),
        _sum_money("Stock_Qty").alias("total_qty"),
        F.count_distinct("Product_Code").alias("distinct_skus"),
        F.count_distinct("Store_Code").alias("distinct_stores"),
    )
    return g.select(
        "Date",
        "total_cost",
        "total_mrp",
        crore("total_cost").alias("total_cost_crore"),
        "total_qty",
        "distinct_skus",
        "distinct_stores",
        safe_ratio("total_cost", "distinct_stores").alias("avg_value_per_store"),
    )


def account_month_totals(model: StarModel) -> DataFrame:
    """What each chain (the store's account) holds each month."""
    return enriched_fact(model, products=False).groupBy("Date", "Account_Name").agg(
        _sum_money("Stock_Cost_Value").alias("cost"),
        _sum_money("Stock_Qty").alias("qty"),
        F.count_distinct("Product_Code").alias("skus"),
        F.count_distinct("Store_Code").alias("stores"),
    )


def executive_kpis(
    model: StarModel,
    accounts: list[str] | None = None,
    states: list[str] | None = None,
    areas: list[str] | None = None,
) -> DataFrame:
    """Headline cards per month under optional account, state and area filters."""
    df = apply_filters(enriched_fact(model), accounts, states, areas)
    g = df.groupBy("Date").agg(
        _sum_money("Stock_Cost_Value").alias("_cost"),
        _sum_money("Stock_Qty").alias("total_qty"),
        F.count_distinct("Product_Code").alias("distinct_skus"),
        F.count_distinct("Store_Code").alias("distinct_stores"),
    )
    return g.select(
        "Date",
        crore("_cost").alias("cost_crore"),
        crore_label(F.col("_cost") / F.lit(10_000_000)).alias("cost_crore_label"),
        "total_qty",
        "distinct_skus",
        "distinct_stores",
    )


def month_account_scaffold(model: StarModel) -> DataFrame:
    """Every (month of the date dimension, account of the store dimension),
    the output grain of the chain-level cards.

    The model's months are a short list (one per monthly snapshot), read once
    and exploded onto each chain, so no join of the two dimensions is needed.
    """
    months = [r["Date"] for r in model.dim_date.select("Date").orderBy("Date").collect()]
    month_array = F.array(*[F.lit(d) for d in months]).cast("array<date>")
    accounts = model.dim_store.select("Account_Name").distinct()
    return accounts.select(F.explode(month_array).alias("Date"), "Account_Name")


def store_coverage(model: StarModel) -> DataFrame:
    """Share of each chain's stores holding positive stock in a month."""
    universe = model.dim_store.groupBy(F.col("Account_Name").alias("_ua")).agg(
        F.count(F.lit(1)).alias("store_universe")
    )
    stocked = (
        enriched_fact(model, products=False)
        .where(F.col("Stock_Qty") > 0)
        .groupBy(F.col("Date").alias("_sd"), F.col("Account_Name").alias("_sa"))
        .agg(F.count_distinct("Store_Code").alias("stores_with_inventory"))
    )
    scaffold = month_account_scaffold(model)
    out = scaffold.join(universe, scaffold["Account_Name"].eqNullSafe(universe["_ua"]), "left").join(
        stocked, (scaffold["Date"] == stocked["_sd"]) & scaffold["Account_Name"].eqNullSafe(stocked["_sa"]), "left"
    )
    return out.select(
        "Date",
        "Account_Name",
        F.coalesce("store_universe", F.lit(0)).cast("bigint").alias("store_universe"),
        F.coalesce("stores_with_inventory", F.lit(0)).cast("bigint").alias("stores_with_inventory"),
    ).withColumn("coverage", safe_ratio("stores_with_inventory", "store_universe"))


def shifted_months(df: DataFrame, keys: list[str], values: dict[str, str], shifts: range) -> DataFrame:
    """Emit each monthly row once per shift s (month index + s), tagged with s.

    `df` has a Date column, the key columns and the value columns named in
    `values` (output name -> input column).
    """
    shift = F.explode(F.array(*[F.lit(s) for s in shifts])).alias("_shift")
    return df.select(
        (month_index("Date")).alias("_mi0"), *keys, *[F.col(src).alias(dst) for dst, src in values.items()], shift
    ).withColumn("_mi", F.col("_mi0") + F.col("_shift")).drop("_mi0")


def _model_months(model: StarModel) -> DataFrame:
    return model.dim_date.select(month_index("Date").alias("_mi"))


def mom_movement(model: StarModel) -> DataFrame:
    """Month-over-month change per store and product (summed over accounts)."""
    keys = ["Store_Code", "Product_Code"]
    # One shuffle by pair serves the sums and the windows.
    monthly = model.fact.repartition(*keys).groupBy(month_index("Date").alias("_mi"), *keys).agg(
        F.sum("Stock_Cost_Value").cast(MONEY).alias("v"), F.sum("Stock_Qty").cast(MONEY).alias("q")
    )
    pair = Window.partitionBy(*keys).orderBy("_mi")
    follows = F.lag("_mi").over(pair) == F.col("_mi") - 1
    ends = F.coalesce(F.lead("_mi").over(pair) != F.col("_mi") + 1, F.lit(True))
    none = F.lit(None).cast(MONEY)
    row = lambda mi, v, q, pv, pq: F.struct(mi.alias("_mi"), v.alias("value"), q.alias("qty"), pv.alias("prior_value"), pq.alias("prior_qty"))
    lined_up = monthly.select(
        *keys, "_mi", "v", "q", F.when(follows, F.lag("v").over(pair)).alias("pv"), F.when(follows, F.lag("q").over(pair)).alias("pq"), ends.alias("ends")
    )
    # A pair without rows in the following month has vanished there.
    own = row(F.col("_mi"), F.col("v"), F.col("q"), F.col("pv"), F.col("pq"))
    gone = row(F.col("_mi") + 1, none, none, F.col("v"), F.col("q"))
    g = lined_up.select(*keys, F.inline(F.when(F.col("ends"), F.array(own, gone)).otherwise(F.array(own))))
    g = g.join(F.broadcast(_model_months(model)), "_mi", "left_semi")
    zero = F.lit(0).cast(MONEY)
    delta = (F.coalesce("value", zero) - F.coalesce("prior_value", zero)).cast(MONEY)
    dead = (F.coalesce("qty", zero) == F.coalesce("prior_qty", zero)) & F.col("prior_value").isNotNull()
    return g.select(
        index_to_date(F.col("_mi")).alias("Date"),
        *keys,
        "value",
        "prior_value",
        delta.alias("delta"),
        safe_ratio(delta, "prior_value").alias("delta_pct"),
        "qty",
        "prior_qty",
        F.when(dead, "Dead").otherwise("Moving").alias("flag"),
    )


def movement_by_month(model: StarModel) -> DataFrame:
    """Total value per month against the previous calendar month."""
    monthly = model.fact.groupBy("Date").agg(F.sum("Stock_Cost_Value").alias("v"))
    s = shifted_months(monthly, [], {"_v": "v"}, range(0, 2))
    g = s.groupBy("_mi").agg(
        F.sum(F.when(F.col("_shift") == 0, F.col("_v"))).cast(MONEY).alias("value"),
        F.sum(F.when(F.col("_shift") == 1, F.col("_v"))).cast(MONEY).alias("prior_value"),
    ).join(F.broadcast(_model_months(model)), "_mi", "left_semi")
    return g.select(
        index_to_date(F.col("_mi")).alias("Date"),
        "value",
        "prior_value",
        (F.col("value") - F.coalesce("prior_value", F.lit(0).cast(MONEY))).cast(MONEY).alias("delta"),
    ).orderBy("Date")


def movement_by_therapy(model: StarModel) -> DataFrame:
    """Month-over-month change per therapy area; unmapped is its own group."""
    monthly = product_values(model).groupBy("Date", "Clean_Therapy_Area").agg(
        F.sum("Stock_Cost_Value").alias("v")
    )
    s = shifted_months(monthly, ["Clean_Therapy_Area"], {"_v": "v"}, range(0, 2))
    g = s.groupBy("_mi", "Clean_Therapy_Area").agg(
        F.sum(F.when(F.col("_shift") == 0, F.col("_v"))).cast(MONEY).alias("value"),
        F.sum(F.when(F.col("_shift") == 1, F.col("_v"))).cast(MONEY).alias("prior_value"),
    ).join(F.broadcast(_model_months(model)), "_mi", "left_semi")
    zero = F.lit(0).cast(MONEY)
    return g.select(
        index_to_date(F.col("_mi")).alias("Date"),
        "Clean_Therapy_Area",
        "value",
        "prior_value",
        (F.coalesce("value", zero) - F.coalesce("prior_value", zero)).cast(MONEY).alias("delta"),
    )


def l3m_comparison(model: StarModel) -> DataFrame:
    """Each chain's value in a month against its mean over the three
    previous calendar months that have a value."""
    monthly = enriched_fact(model, products=False).groupBy("Date", "Account_Name").agg(
        F.sum("Stock_Cost_Value").alias("v")
    )
    s = shifted_months(monthly, ["Account_Name"], {"_v": "v"}, range(0, 4))
    g = s.groupBy("_mi", "Account_Name").agg(
        F.sum(F.when(F.col("_shift") == 0, F.col("_v"))).cast(MONEY).alias("value"),
        F.avg(F.when(F.col("_shift") > 0, F.col("_v").cast("double"))).alias("l3m_avg"),
    ).join(F.broadcast(_model_months(model)), "_mi", "left_semi")
    g = g.where(F.col("value").isNotNull() | F.col("l3m_avg").isNotNull())
    current = F.coalesce(F.col("value").cast("double"), F.lit(0.0))
    return g.select(
        index_to_date(F.col("_mi")).alias("Date"),
        "Account_Name",
        "value",
        "l3m_avg",
        F.when(F.col("l3m_avg") != 0, (current - F.col("l3m_avg")) / F.col("l3m_avg")).alias("vs_l3m"),
    )


def abc_classification(model: StarModel) -> DataFrame:
    """Products (by name) ranked by value per month, with the cumulative
    share and the A/B/C class."""
    by_name = product_values(model).groupBy("Date", "Product_Name").agg(
        F.sum("Stock_Cost_Value").cast(MONEY).alias("value")
    )
    ranked = with_rank(by_name, "Date", "value")
    valid = F.col("total") > 0
    cum, total = F.col("running"), F.col("total")
    abc = (
        F.when(~valid, None)
        .when(cum * 100 <= total * 80, "A")
        .when(cum * 100 <= total * 95, "B")
        .otherwise("C")
    )
    return ranked.select(
        "Date",
        "Product_Name",
        "value",
        "rank",
        F.when(valid, cum.cast("double") / total.cast("double")).alias("cum_share"),
        abc.alias("abc"),
    )


def top_products(model: StarModel, n: int = 20) -> DataFrame:
    """ABC rows with rank <= n; ties at the cut are kept."""
    return abc_classification(model).where(F.col("rank") <= n)


def gainers_decliners(model: StarModel, k: int = 10, movement: DataFrame | None = None) -> DataFrame:
    """Per month, the k largest gains and the k largest declines (ties kept).

    `rank() <= k` over a month is planned as a window group limit: each map
    task keeps only its local top k before the shuffle, so a month with
    millions of pairs still shuffles k rows per task.
    """
    mv = mom_movement(model) if movement is None else movement
    up = Window.partitionBy("Date").orderBy(F.col("delta").desc())
    down = Window.partitionBy("Date").orderBy(F.col("delta").asc())
    gain = (
        mv.where(F.col("delta") > 0)
        .withColumn("_r", F.rank().over(up))
        .where(F.col("_r") <= k)
        .withColumn("direction", F.lit("gainer"))
    )
    loss = (
        mv.where(F.col("delta") < 0)
        .withColumn("_r", F.rank().over(down))
        .where(F.col("_r") <= k)
        .withColumn("direction", F.lit("decliner"))
    )
    both = gain.unionByName(loss)
    return _with_names(both, model).select(
        "Date", "direction", "Store_Code", "Product_Code", "Store_Name", "Product_Name", "delta", "delta_pct"
    )


def _with_names(df: DataFrame, model: StarModel) -> DataFrame:
    stores = model.dim_store.select(F.col("Store_Code").alias("_sc"), "Store_Name")
    products = model.dim_product.select(F.col("Product_Code").alias("_pc"), "Product_Name")
    return (
        df.join(stores, df["Store_Code"].eqNullSafe(F.col("_sc")), "left")
        .join(products, df["Product_Code"].eqNullSafe(F.col("_pc")), "left")
        .drop("_sc", "_pc")
    )


def dead_stock_list(model: StarModel, movement: DataFrame | None = None) -> DataFrame:
    """Store-product pairs whose quantity did not move from the month before."""
    mv = mom_movement(model) if movement is None else movement
    dead = mv.where(F.col("flag") == "Dead")
    return _with_names(dead, model).select(
        "Date", "Store_Code", "Product_Code", "Store_Name", "Product_Name", "qty", "value"
    )


def value_by_state(model: StarModel) -> DataFrame:
    return enriched_fact(model, products=False).groupBy("Date", "State").agg(_sum_money("Stock_Cost_Value").alias("value"))


def value_by_city(model: StarModel) -> DataFrame:
    return enriched_fact(model, products=False).groupBy("Date", "State", "City").agg(
        _sum_money("Stock_Cost_Value").alias("value"),
        F.count_distinct("Store_Code").alias("stores"),
    )


def store_value_by_account(model: StarModel) -> DataFrame:
    return enriched_fact(model, products=False).groupBy("Date", "Account_Name", "Store_Name").agg(
        _sum_money("Stock_Cost_Value").alias("value")
    )


def value_share_by_account_therapy(model: StarModel) -> DataFrame:
    """Share of the month's value held by each chain and therapy area."""
    g = enriched_fact(model).groupBy("Date", "Account_Name", "Clean_Therapy_Area").agg(
        _sum_money("Stock_Cost_Value").alias("value")
    )
    total = F.sum("value").over(Window.partitionBy("Date"))
    return g.withColumn("share", safe_ratio(F.col("value"), total))


def manufacturer_value_share(model: StarModel) -> DataFrame:
    """Share and rank of each manufacturer in the month's value."""
    g = product_values(model).groupBy("Date", "Manufacturer_Name").agg(
        _sum_money("Stock_Cost_Value").alias("value")
    )
    return with_rank(g, "Date", "value").select(
        "Date", "Manufacturer_Name", "value", safe_ratio("value", "total").alias("share"), "rank"
    )


def account_therapy_matrix(model: StarModel) -> DataFrame:
    """Value by chain and therapy area with chain subtotals and the month
    total; each share is of the month total."""
    g = enriched_fact(model).rollup("Date", "Account_Name", "Clean_Therapy_Area").agg(
        _sum_money("Stock_Cost_Value").alias("value"), F.grouping_id().alias("_gid")
    )
    g = g.where(F.col("_gid") != 7)
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2)
    month_total = F.max(F.when(F.col("_gid") == 3, F.col("value"))).over(Window.partitionBy("Date"))
    return g.select(
        "Date",
        level.cast("int").alias("level"),
        "Account_Name",
        "Clean_Therapy_Area",
        "value",
        safe_ratio(F.col("value"), month_total).alias("share"),
    )


def geo_rollup(model: StarModel) -> DataFrame:
    """Value and distinct stores at each level of State > City > Store_Name."""
    g = enriched_fact(model, products=False).rollup("Date", "State", "City", "Store_Name").agg(
        _sum_money("Stock_Cost_Value").alias("value"),
        F.count_distinct("Store_Code").alias("stores"),
        F.grouping_id().alias("_gid"),
    )
    levels = {0: 0, 1: 1, 3: 2, 7: 3}
    level = F.lit(None)
    for gid, lv in levels.items():
        level = F.when(F.col("_gid") == gid, lv).otherwise(level)
    return g.where(F.col("_gid") != 15).select(
        "Date", level.cast("int").alias("level"), "State", "City", "Store_Name", "value", "stores"
    )


def product_rollup(model: StarModel) -> DataFrame:
    """Value and distinct products at each level of area > product name."""
    g = product_values(model).rollup("Date", "Clean_Therapy_Area", "Product_Name").agg(
        _sum_money("Stock_Cost_Value").alias("value"),
        F.count_distinct("Product_Code").alias("skus"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2)
    return g.where(F.col("_gid") != 7).select(
        "Date", level.cast("int").alias("level"), "Clean_Therapy_Area", "Product_Name", "value", "skus"
    )


def zero_stock_summary(model: StarModel) -> DataFrame:
    """Zero-quantity fact rows per month and (fact) account, and the cost they carry."""
    zero = F.col("Stock_Qty") == 0
    return model.fact.groupBy("Date", "Account_Name").agg(
        F.count_if(zero).alias("zero_rows"),
        F.count_if(zero & (F.col("Stock_Cost_Value") != 0)).alias("zero_rows_with_cost"),
        F.coalesce(F.sum(F.when(zero, F.col("Stock_Cost_Value"))), F.lit(0)).cast(MONEY).alias("cost_at_zero"),
    )


def busiest_place(model: StarModel) -> DataFrame:
    """The (State, City) with the most stores (ties: smallest), as one row."""
    counts = model.dim_store.groupBy("State", "City").agg(F.count(F.lit(1)).alias("n"))
    w = Window.orderBy(F.col("n").desc(), F.col("State").asc_nulls_last(), F.col("City").asc_nulls_last())
    return counts.withColumn("_r", F.row_number().over(w)).where("_r = 1").select("State", "City")


def store_drillthrough(
    model: StarModel,
    state: str | None = None,
    city: str | None = None,
    movement: DataFrame | None = None,
) -> DataFrame:
    """Store-level measures for one place (by default the place with the most
    stores), with the number of dead pairs per store and month."""
    stores = model.dim_store
    if state is None and city is None:
        place = busiest_place(model)
        chosen = stores.join(
            F.broadcast(place),
            stores["State"].eqNullSafe(place["State"]) & stores["City"].eqNullSafe(place["City"]),
            "left_semi",
        )
    else:
        chosen = stores.where(F.col("State").eqNullSafe(F.lit(state)) & F.col("City").eqNullSafe(F.lit(city)))
    chosen = chosen.select(F.col("Store_Code").alias("_sc"), "Store_Name")
    fact = model.fact
    per_store = fact.join(chosen, fact["Store_Code"].eqNullSafe(F.col("_sc"))).groupBy(
        "Date", "Store_Code", "Store_Name"
    ).agg(
        _sum_money("Stock_Cost_Value").alias("cost"),
        _sum_money("Stock_Qty").alias("qty"),
        F.count_distinct("Product_Code").alias("skus"),
    )
    mv = mom_movement(model) if movement is None else movement
    dead = (
        mv.where(F.col("flag") == "Dead")
        .groupBy(F.col("Date").alias("_d"), F.col("Store_Code").alias("_s"))
        .agg(F.count(F.lit(1)).alias("dead_pairs"))
    )
    return per_store.join(
        dead, (F.col("Date") == F.col("_d")) & F.col("Store_Code").eqNullSafe(F.col("_s")), "left"
    ).select(
        "Date", "Store_Code", "Store_Name", "cost", "qty", "skus",
        F.coalesce("dead_pairs", F.lit(0)).cast("bigint").alias("dead_pairs"),
    )


def mrp_margin_by_account(model: StarModel) -> DataFrame:
    """Cost against MRP value of the stock each chain (store's account)
    holds per month. margin = (MRP - cost) / MRP; NULL when the chain
    reports no MRP value (layout C sheets carry none)."""
    g = enriched_fact(model, products=False).groupBy("Date", "Account_Name").agg(
        _sum_money("Stock_Cost_Value").alias("cost"),
        _sum_money("Stock_MRP_Value").alias("mrp"),
    )
    return g.withColumn("margin", safe_ratio(F.col("mrp") - F.col("cost"), F.col("mrp")))


def dead_stock_aging(model: StarModel, movement: DataFrame | None = None) -> DataFrame:
    """Dead store-product pairs per month by how many consecutive months
    they have been flagged Dead ('1', '2', '3+'), with the value tied up.

    Consecutive Dead months form islands per pair (month index minus the
    row number within the pair); the window is per pair, so a task holds
    one pair's months.
    """
    mv = mom_movement(model) if movement is None else movement
    dead = mv.where(F.col("flag") == "Dead").withColumn("_mi", month_index("Date"))
    w = Window.partitionBy("Store_Code", "Product_Code").orderBy("_mi")
    island = F.col("_mi") - F.row_number().over(w)
    runs = dead.withColumn("_island", island)
    age = F.row_number().over(Window.partitionBy("Store_Code", "Product_Code", "_island").orderBy("_mi"))
    aged = runs.withColumn("_age", age)
    bucket = F.when(F.col("_age") >= 3, "3+").otherwise(F.col("_age").cast("string"))
    return aged.groupBy("Date", bucket.alias("age_months")).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.sum("value").cast(MONEY).alias("value"),
    )
