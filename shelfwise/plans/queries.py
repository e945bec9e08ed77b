"""Runnable queries: each takes a SparkSession and the folder holding the
delivered tables (`<root>/<table>.parquet`) and returns a DataFrame.

They compose the operators into plans over the whole input. Model queries
read the published model of the folder (built once per session, see
star_model). Nothing is collected to the driver except the one-row
reconciliation check and the category-map key check; writes go to fresh
folders under the session's checkpoint root.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import conform as cf
from shelfwise.operators import  geo, manifest, measures, model, quality
from shelfwise.operators.model import StarModel
from shelfwise.session import fresh_work_dir
from shelfwise.sources.tables import StockInputs


# Published tables per (application, delivery folder). Queries of one
# session share one conform run and one gated model build instead of each
# re-conforming the raw sheets; both live under the checkpoint root.
_CONFORMED: dict[tuple[str, str], str] = {}
_MODELS: dict[tuple[str, str], str] = {}


def inputs(spark: SparkSession, root: str) -> StockInputs:
    return StockInputs(spark, root)


def _key(spark: SparkSession, root: str) -> tuple[str, str]:
    """Names the session and the state of the folder: a new or changed file
    gives another key, so nothing older is reused. Only file names, sizes and
    times are read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(root)
    state = files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return spark.sparkContext.applicationId, f"{root.rstrip('/')} {state[0]} {state[1]}"


def _read_conformed(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(cf.CONFORMED_SCHEMA).parquet(path).select(*cf.CONFORMED_SCHEMA.fieldNames())


def conformed_rows(spark: SparkSession, root: str) -> DataFrame:
    """The published conformed rows of `root` (partitioned by month and
    account), conformed on first use in the session. The row counts per month
    and account are written beside them."""
    path = _CONFORMED.get(_key(spark, root))
    if path is not None:
        try:
            return _read_conformed(spark, path)
        except AnalysisException:
            _CONFORMED.pop(_key(spark, root), None)
    path = fresh_work_dir(spark, "conformed")
    published = cf.write_conformed(cf.conform_stock_feeds(inputs(spark, root)), path)
    cf.load_row_counts(published).write.parquet(f"{path}_row_counts")
    _CONFORMED[_key(spark, root)] = path
    return _read_conformed(spark, path)


def remember_model(spark: SparkSession, root: str, out_dir: str) -> None:
    """Record a model published for `root` so later queries read it."""
    _MODELS[_key(spark, root)] = out_dir


def star_model(spark: SparkSession, root: str) -> StarModel:
    """The published model of `root`: built from the published conformed
    rows, gated on reconciliation and written as Parquet; built on first use."""
    conformed = conformed_rows(spark, root)
    out = _MODELS.get(_key(spark, root))
    if out is not None:
        try:
            return model.read_model(spark, out, conformed)
        except AnalysisException:
            _MODELS.pop(_key(spark, root), None)
    out = fresh_work_dir(spark, "model")
    model.write_model(conformed, model.one_area_per_category(inputs(spark, root).category_map), out)
    remember_model(spark, root, out)
    return model.read_model(spark, out, conformed)


def mapped_model(spark: SparkSession, root: str) -> StarModel:
    """The same model for queries that report therapy areas: they fail if the
    category map repeats a key."""
    model.checked_category_map(inputs(spark, root).category_map)
    return star_model(spark, root)


def _layout_rows(spark: SparkSession, root: str, layout: str) -> DataFrame:
    files = inputs(spark, root).stock_files.where(F.col("layout") == layout).select("file_id")
    return conformed_rows(spark, root).join(files, "file_id", "left_semi").select(*cf.LINEAGE, *cf.LAYOUT_COLUMNS)


def _line_counts(inp: StockInputs) -> DataFrame:
    """Distinct (file_id, row_no) lines per file over all three sheet tables."""
    parts = [inp.rows(layout).select("file_id", "row_no") for layout in ("A", "B", "C")]
    lines = parts[0].unionByName(parts[1]).unionByName(parts[2]).distinct()
    return lines.groupBy("file_id").agg(F.count(F.lit(1)).alias("rows"))


# Conform layer ----------------------------------------------------------------


def conform_stock_feeds(spark: SparkSession, root: str) -> DataFrame:
    return conformed_rows(spark, root)


def conform_layout_a(spark: SparkSession, root: str) -> DataFrame:
    return _layout_rows(spark, root, "A")


def conform_layout_b(spark: SparkSession, root: str) -> DataFrame:
    return _layout_rows(spark, root, "B")


def conform_layout_c(spark: SparkSession, root: str) -> DataFrame:
    return _layout_rows(spark, root, "C")


def store_geo_enrichment(spark: SparkSession, root: str) -> DataFrame:
    return cf.store_geo_for_layout_c(inputs(spark, root))


def load_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return cf.load_row_counts(conformed_rows(spark, root))


def numeric_coercion_report(spark: SparkSession, root: str) -> DataFrame:
    return cf.numeric_coercion_report(inputs(spark, root))


def keyword_city_state(spark: SparkSession, root: str) -> DataFrame:
    return geo.keyword_city_state(conformed_rows(spark, root), inputs(spark, root).city_keywords)


def lookup_key_check(spark: SparkSession, root: str) -> DataFrame:
    inp = inputs(spark, root)
    return geo.lookup_key_check(
        inp.store_map, inp.store_geo_supplement, inp.pincode_master, inp.category_map, inp.sku_reference
    )


def late_file_report(spark: SparkSession, root: str) -> DataFrame:
    return manifest.late_file_report(inputs(spark, root).stock_files)


def superseded_file_report(spark: SparkSession, root: str) -> DataFrame:
    inp = inputs(spark, root)
    return manifest.superseded_file_report(inp.stock_files, _line_counts(inp))


def validate_stock_files(spark: SparkSession, root: str) -> DataFrame:
    inp = inputs(spark, root)
    return manifest.validate_stock_files(inp.stock_files, _line_counts(inp))


def resolve_file_columns(spark: SparkSession, root: str) -> DataFrame:
    return manifest.resolve_file_columns(inputs(spark, root).stock_files)


# Model layer ------------------------------------------------------------------


def main_clean(spark: SparkSession, root: str) -> DataFrame:
    return model.main_clean(conformed_rows(spark, root))


def quarantine_negative(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine table that the model build writes."""
    return star_model(spark, root).quarantine


def fact_staging(spark: SparkSession, root: str) -> DataFrame:
    return model.fact_staging(model.main_clean(conformed_rows(spark, root)))


def dim_store(spark: SparkSession, root: str) -> DataFrame:
    return star_model(spark, root).dim_store


def dim_product(spark: SparkSession, root: str) -> DataFrame:
    return mapped_model(spark, root).dim_product


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    return star_model(spark, root).dim_date


def category_counts(spark: SparkSession, root: str) -> DataFrame:
    return mapped_model(spark, root).category_counts


def unmapped_categories(spark: SparkSession, root: str) -> DataFrame:
    return model.unmapped_categories(mapped_model(spark, root).category_counts, inputs(spark, root).category_map)


def reconcile_model(spark: SparkSession, root: str) -> DataFrame:
    m = star_model(spark, root)
    return model.reconcile(m.conformed, m.fact)


def fact_inventory(spark: SparkSession, root: str) -> DataFrame:
    """The fact as a plan (no write); see plans.jobs for the gated build."""
    return star_model(spark, root).fact


# Measures and reports ---------------------------------------------------------


def monthly_totals(spark: SparkSession, root: str) -> DataFrame:
    return measures.monthly_totals(star_model(spark, root))


def account_month_totals(spark: SparkSession, root: str) -> DataFrame:
    return measures.account_month_totals(star_model(spark, root))


def executive_kpis(spark: SparkSession, root: str) -> DataFrame:
    return measures.executive_kpis(mapped_model(spark, root))


def store_coverage(spark: SparkSession, root: str) -> DataFrame:
    return measures.store_coverage(star_model(spark, root))


def mom_movement(spark: SparkSession, root: str) -> DataFrame:
    return measures.mom_movement(star_model(spark, root))


def movement_by_month(spark: SparkSession, root: str) -> DataFrame:
    return measures.movement_by_month(star_model(spark, root))


def movement_by_therapy(spark: SparkSession, root: str) -> DataFrame:
    return measures.movement_by_therapy(mapped_model(spark, root))


def dead_stock_list(spark: SparkSession, root: str) -> DataFrame:
    return measures.dead_stock_list(mapped_model(spark, root))


def l3m_comparison(spark: SparkSession, root: str) -> DataFrame:
    return measures.l3m_comparison(star_model(spark, root))


def abc_classification(spark: SparkSession, root: str) -> DataFrame:
    return measures.abc_classification(mapped_model(spark, root))


def top_products(spark: SparkSession, root: str) -> DataFrame:
    return measures.top_products(mapped_model(spark, root))


def gainers_decliners(spark: SparkSession, root: str) -> DataFrame:
    return measures.gainers_decliners(mapped_model(spark, root))


def value_by_state(spark: SparkSession, root: str) -> DataFrame:
    return measures.value_by_state(star_model(spark, root))


def value_by_city(spark: SparkSession, root: str) -> DataFrame:
    return measures.value_by_city(star_model(spark, root))


def account_therapy_matrix(spark: SparkSession, root: str) -> DataFrame:
    return measures.account_therapy_matrix(mapped_model(spark, root))


def store_value_by_account(spark: SparkSession, root: str) -> DataFrame:
    return measures.store_value_by_account(star_model(spark, root))


def store_drillthrough(spark: SparkSession, root: str) -> DataFrame:
    return measures.store_drillthrough(star_model(spark, root))


def geo_rollup(spark: SparkSession, root: str) -> DataFrame:
    return measures.geo_rollup(star_model(spark, root))


def product_rollup(spark: SparkSession, root: str) -> DataFrame:
    return measures.product_rollup(mapped_model(spark, root))


def value_share_by_account_therapy(spark: SparkSession, root: str) -> DataFrame:
    return measures.value_share_by_account_therapy(mapped_model(spark, root))


def manufacturer_value_share(spark: SparkSession, root: str) -> DataFrame:
    return measures.manufacturer_value_share(star_model(spark, root))


def zero_stock_summary(spark: SparkSession, root: str) -> DataFrame:
    return measures.zero_stock_summary(star_model(spark, root))


# Quality ----------------------------------------------------------------------


def data_quality_summary(spark: SparkSession, root: str) -> DataFrame:
    return quality.data_quality_summary(mapped_model(spark, root))


def store_code_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return quality.store_code_conflicts(conformed_rows(spark, root))


def product_name_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return quality.product_name_conflicts(star_model(spark, root))


def sku_rekey_fact(spark: SparkSession, root: str) -> DataFrame:
    return quality.sku_rekey_fact(star_model(spark, root), inputs(spark, root).sku_reference)


def sku_not_found_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.sku_not_found_report(star_model(spark, root), inputs(spark, root).sku_reference)


def quarantine_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.quarantine_profile(model.quarantine_negative(conformed_rows(spark, root)))


def spot_check(spark: SparkSession, root: str) -> DataFrame:
    return quality.spot_check(star_model(spark, root))


def missing_store_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return quality.missing_store_snapshots(star_model(spark, root))


def dead_stock_streaks(spark: SparkSession, root: str) -> DataFrame:
    return quality.dead_stock_streaks(star_model(spark, root))


def new_vanished_counts(spark: SparkSession, root: str) -> DataFrame:
    return quality.new_vanished_counts(star_model(spark, root))


def abc_class_migration(spark: SparkSession, root: str) -> DataFrame:
    return quality.abc_class_migration(mapped_model(spark, root))


def chain_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return quality.chain_scorecard(star_model(spark, root))


# Analytics --------------------------------------------------------------------


def mrp_margin_by_account(spark: SparkSession, root: str) -> DataFrame:
    return measures.mrp_margin_by_account(star_model(spark, root))


def dead_stock_aging(spark: SparkSession, root: str) -> DataFrame:
    return measures.dead_stock_aging(star_model(spark, root))


# Comparisons ------------------------------------------------------------------
