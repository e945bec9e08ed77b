"""Store geography: lookups for layout C stores and the keyword guesser.

The lookup tables grow with the number of stores (or its square root), not
with sheet lines. Enrichment therefore runs on the distinct stores only and
joins back to the lines by store; AQE broadcasts whichever side is small at
runtime. Every lookup is reduced to one row per key before it is joined
(first row in file order), so a repeated key cannot multiply rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.text import (
    clean_text,
    collapse_spaces,
    drop_trailing_dot_zero,
    null_tokens,
    store_code_key,
    upper_text,
)


def first_by_row_no(df: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """One row per key: the values of the row with the smallest row_no.

    A min over struct(row_no, ...) is a partial aggregate, so a key repeated
    many times is combined map-side before the shuffle.
    """
    picked = F.min(F.struct("row_no", *values)).alias("_first")
    return df.groupBy(*keys).agg(picked).select(
        *keys, F.col("_first.row_no").alias("kept_row_no"), *[F.col(f"_first.{v}").alias(v) for v in values]
    )


def branch_pincodes(store_map: DataFrame, chain: str) -> DataFrame:
    """Chain branch list keyed by (code key, name key), with its pincode."""
    keyed = store_map.where(F.lower(clean_text("Chain_Name")) == chain).select(
        "row_no",
        store_code_key("branch").alias("code_key"),
        collapse_spaces("BR_Name").alias("name_key"),
        clean_text(drop_trailing_dot_zero(clean_text("PinCode"))).alias("main_pincode"),
    )
    return first_by_row_no(keyed, ["code_key", "name_key"], ["main_pincode"])


def pincode_places(pincode_master: DataFrame) -> DataFrame:
    keyed = pincode_master.select(
        "row_no", clean_text("Pin_Code").alias("pin_key"), "State", "District"
    )
    return first_by_row_no(keyed, ["pin_key"], ["State", "District"])


def supplement_places(supplement: DataFrame) -> DataFrame:
    keyed = supplement.select(
        "row_no",
        store_code_key(null_tokens("Store_Code")).alias("code_key"),
        null_tokens("Pincode").alias("supp_pincode"),
        null_tokens("State").alias("supp_state"),
        null_tokens("District").alias("supp_district"),
    )
    return first_by_row_no(keyed, ["code_key"], ["supp_pincode", "supp_state", "supp_district"])


def with_store_geo(
    lines: DataFrame,
    store_map: DataFrame,
    supplement: DataFrame,
    pincode_master: DataFrame,
    chain: str = "orvita health",
) -> DataFrame:
    """Add Pincode, State and City to rows carrying Store_Code and Store_Name.

    The three lookups are first reduced to one row per key, so each join is
    many-to-one; they grow with the number of stores, and AQE broadcasts them
    from their runtime size, keeping the join map-side for the lines.
    """
    s = lines.withColumns(
        {"_code_key": store_code_key("Store_Code"), "_name_key": collapse_spaces("Store_Name")}
    )
    m = branch_pincodes(store_map, chain).select(
        F.col("code_key").alias("_mk"), F.col("name_key").alias("_mn"), "main_pincode"
    )
    p = pincode_places(pincode_master).select(
        F.col("pin_key").alias("_pk"), F.col("State").alias("_m_state"), F.col("District").alias("_m_district")
    )
    sup = supplement_places(supplement).select(
        F.col("code_key").alias("_sk"), "supp_pincode", "supp_state", "supp_district"
    )
    joined = (
        s.join(m, (F.col("_code_key") == F.col("_mk")) & (F.col("_name_key") == F.col("_mn")), "left")
        .join(p, F.col("main_pincode") == F.col("_pk"), "left")
        .join(sup, F.col("_code_key") == F.col("_sk"), "left")
    )
    return joined.withColumns(
        {
            "Pincode": F.coalesce("main_pincode", "supp_pincode"),
            "State": F.coalesce(upper_text("_m_state"), upper_text("supp_state"), F.lit("UNASSIGNED")),
            "City": F.coalesce(upper_text("_m_district"), upper_text("supp_district"), F.lit("UNASSIGNED")),
        }
    ).drop(
        "_code_key", "_name_key", "_mk", "_mn", "main_pincode", "_pk", "_m_state", "_m_district",
        "_sk", "supp_pincode", "supp_state", "supp_district",
    )


def store_geo_enrichment(
    stores: DataFrame,
    store_map: DataFrame,
    supplement: DataFrame,
    pincode_master: DataFrame,
    chain: str = "orvita health",
) -> DataFrame:
    """Pincode, State and City for each distinct (Store_Code, Store_Name).

    Pincode comes from the branch map, else the supplemental list. State and
    City come from the pincode master for the branch-map pincode only, else
    from the supplemental list, else 'UNASSIGNED'.
    """
    s = stores.select("Store_Code", "Store_Name").distinct().select(
        "Store_Code",
        "Store_Name",
        store_code_key("Store_Code").alias("code_key"),
        collapse_spaces("Store_Name").alias("name_key"),
    )
    m = branch_pincodes(store_map, chain).drop("kept_row_no")
    p = pincode_places(pincode_master).drop("kept_row_no")
    sup = supplement_places(supplement).drop("kept_row_no")
    joined = (
        s.join(m, ["code_key", "name_key"], "left")
        .join(p, F.col("main_pincode") == F.col("pin_key"), "left")
        .join(sup, "code_key", "left")
    )
    return joined.select(
        "Store_Code",
        "Store_Name",
        F.coalesce("main_pincode", "supp_pincode").alias("Pincode"),
        F.coalesce(upper_text("State"), upper_text("supp_state"), F.lit("UNASSIGNED")).alias("State"),
        F.coalesce(upper_text("District"), upper_text("supp_district"), F.lit("UNASSIGNED")).alias("City"),
    )


def keyword_city_state(
    store_names: DataFrame,
    city_keywords: DataFrame,
    default_city: str = "OTHER",
    default_state: str = "MAHARASHTRA",
) -> DataFrame:
    """Guess city and state from keywords in each distinct store name.

    The keyword dictionary is a fixed, hand-kept table (about 160 rows), so it
    is broadcast and matched with `contains`; the lowest priority wins. Names
    are de-duplicated first, so the work grows with stores, not lines.
    """
    names = store_names.select(upper_text("Store_Name").alias("Store_Name")).where(
        F.col("Store_Name").isNotNull()
    ).distinct()
    kw = F.broadcast(city_keywords.select("priority", "keyword", "city", "state"))
    matched = (
        names.join(kw, F.col("Store_Name").contains(F.col("keyword")), "left")
        .groupBy("Store_Name")
        .agg(F.min(F.when(F.col("priority").isNotNull(), F.struct("priority", "keyword", "city", "state"))).alias("m"))
    )
    return matched.select(
        "Store_Name",
        F.coalesce(F.col("m.city"), F.lit(default_city)).alias("city"),
        F.coalesce(F.col("m.state"), F.lit(default_state)).alias("state"),
        F.col("m.keyword").alias("matched_keyword"),
    )


def lookup_key_check(
    store_map: DataFrame,
    supplement: DataFrame,
    pincode_master: DataFrame,
    category_map: DataFrame,
    sku_reference: DataFrame,
    chain: str = "orvita health",
) -> DataFrame:
    """Keys that repeat in a lookup after normalisation, with the row kept."""

    def repeated(name: str, df: DataFrame, key: F.Column, has_row_no: bool) -> DataFrame:
        k = df.select(key.alias("key"), (F.col("row_no") if has_row_no else F.lit(None).cast("bigint")).alias("row_no"))
        return (
            k.groupBy("key")
            .agg(F.count(F.lit(1)).alias("rows"), F.min("row_no").alias("kept_row_no"))
            .where("rows > 1")
            .select(F.lit(name).alias("lookup"), "key", "rows", "kept_row_no")
        )

    orvita = store_map.where(F.lower(clean_text("Chain_Name")) == chain)
    map_key = F.concat_ws("|", store_code_key("branch"), collapse_spaces("BR_Name"))
    parts = [
        repeated("store_map", orvita, map_key, True),
        repeated("store_geo_supplement", supplement, store_code_key(null_tokens("Store_Code")), True),
        repeated("pincode_master", pincode_master, clean_text("Pin_Code"), True),
        repeated("category_map", category_map, F.col("Category"), False),
        repeated("sku_reference", sku_reference, clean_text("Product_Code"), False),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
