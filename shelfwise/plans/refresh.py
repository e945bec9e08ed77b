"""Monthly refresh: load newly delivered or re-sent files into a published
model, idempotently, and recompute the dashboard tables.

State under the work folder:

- `conformed/`  conformed rows partitioned by month and logical file
  (account, file name). A refresh replaces the partitions of the files it
  loads, in every month that any of their versions was sent for;
- `partials/`   small per-month aggregates (first rows and pincode counts per
  store, first rows per product, category counts), replaced for the months
  touched;
- `model/`      the published fact and quarantine (by month) and dimensions,
  rebuilt from the partials, never from all raw rows;
- `loaded/`     the manifest rows of all versions loaded, appended last. Which
  version of a file counts is decided over all of them, so files may be loaded
  in any order.

A run that stops anywhere is simply run again: every write before the log
append replaces the same partitions, so nothing is lost or counted twice, and a
run with nothing new changes nothing.
"""

from __future__ import annotations

import uuid
from dataclasses import replace
from functools import partial, reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shelfwise.functions.months import month_start
from shelfwise.operators import measures, model as md, quality
from shelfwise.operators.conform import CONFORMED_SCHEMA, conform_stock_feeds
from shelfwise.operators.manifest import effective_files, file_key, file_months
from shelfwise.operators.slicing import Slices, sliced
from shelfwise.session import fresh_work_dir, materialise
from shelfwise.sources.partitions import read_partitions, replace_partitions
from shelfwise.sources.tables import SCHEMAS, FrameInputs, StockInputs

_FILES = StructType([*CONFORMED_SCHEMA.fields, StructField("_file", StringType())])


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _first_key() -> F.Column:
    return F.struct("Report_Month", "Account_Name", F.col("Store_Name").isNull(), "Store_Name", "file_id", "row_no")


def month_partials(clean: DataFrame) -> dict[str, DataFrame]:
    """Per-month aggregates from which the dimensions are rebuilt exactly:
    'first' orders by the month label first, so the first row overall is the
    smallest of the months' first rows, and pincode counts add across months."""
    key = _first_key()
    return {
        "store_first": clean.groupBy("Report_Month", "Store_Code").agg(
            F.min_by(F.struct("Store_Name", "Account_Name", "State", "City"), key).alias("f"), F.min(key).alias("k")
        ),
        "store_pins": clean.where(F.col("Pincode").isNotNull())
        .groupBy("Report_Month", "Store_Code", "Pincode")
        .agg(F.count(F.lit(1)).alias("n")),
        "product_first": clean.groupBy("Report_Month", "Product_Code").agg(
            F.min_by(F.struct("Product_Name", "Category", "Manufacturer_Name"), key).alias("f"), F.min(key).alias("k")
        ),
        "category_counts": clean.groupBy("Report_Month", "Category").agg(
            F.count(F.lit(1)).alias("Row_Count"), F.sum("Stock_Cost_Value").alias("Total_Stock_Cost_Value")
        ),
    }


def dims_from_partials(p: dict[str, DataFrame], category_map: DataFrame) -> dict[str, DataFrame]:
    first = p["store_first"].groupBy("Store_Code").agg(F.min_by("f", "k").alias("f"))
    pins = p["store_pins"].groupBy("Store_Code", "Pincode").agg(F.sum("n").alias("n"))
    modal = pins.groupBy(F.col("Store_Code").alias("_sc")).agg(
        F.min_by("Pincode", F.struct(-F.col("n"), F.col("Pincode"))).alias("Pincode")
    )
    dim_store = first.join(modal, first["Store_Code"].eqNullSafe(modal["_sc"]), "left").select(
        "Store_Code", "f.Store_Name", "f.Account_Name", "f.State", "f.City", "Pincode"
    )
    prod = p["product_first"].groupBy("Product_Code").agg(F.min_by("f", "k").alias("f")).select(
        "Product_Code", "f.Product_Name", "f.Category", "f.Manufacturer_Name"
    )
    dim_product = prod.join(F.broadcast(category_map), "Category", "left").select(
        "Product_Code", "Product_Name", "Category", "Manufacturer_Name", "Clean_Therapy_Area"
    )
    counts = p["category_counts"].groupBy("Category").agg(
        F.sum("Row_Count").cast("bigint").alias("Row_Count"),
        F.sum("Total_Stock_Cost_Value").cast("decimal(28,2)").alias("Total_Stock_Cost_Value"),
    )
    category_counts = counts.join(
        F.broadcast(category_map), counts["Category"].eqNullSafe(category_map["Category"]), "left"
    ).select(counts["Category"], "Row_Count", "Total_Stock_Cost_Value", "Clean_Therapy_Area")
    return {"dim_store": dim_store, "dim_product": dim_product, "category_counts": category_counts}


class MonthlyRefresh:
    """A published model under `work`, refreshed from the tables under `root`."""

    def __init__(self, spark: SparkSession, root: str, work: str):
        self.spark, self.root, self.work = spark, root, work.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.work}/{name}"

    def loaded(self) -> DataFrame:
        """Manifest rows of all file versions loaded so far."""
        log = _read_or_none(self.spark, self.path("loaded"))
        return self.spark.createDataFrame([], SCHEMAS["stock_files"]) if log is None else log

    def conformed(self) -> DataFrame:
        """Current conformed rows; a month filter prunes to that month's folders."""
        return read_partitions(self.spark, _FILES, self.path("conformed")).drop("_file")

    def run(self, manifest: DataFrame | None = None) -> DataFrame:
        """Load every manifest row not yet loaded (all of `stock_files`, or the
        given subset of it) and return the published fact."""
        spark = self.spark
        inputs = StockInputs(spark, self.root)
        cmap = md.checked_category_map(inputs.category_map)
        manifest = (inputs.stock_files if manifest is None else manifest).select(*SCHEMAS["stock_files"].fieldNames())
        new = manifest.join(self.loaded().select("file_id"), "file_id", "left_anti").checkpoint()
        if new.isEmpty():
            return self.fact()
        touched = new.select("account_name", "file_name").distinct()
        versions = self.loaded().unionByName(new).join(touched, ["account_name", "file_name"], "left_semi").checkpoint()
        files = effective_files(versions)
        rows = {layout: inputs.rows(layout) for layout in ("A", "B", "C")}
        conformed = conform_stock_feeds(FrameInputs(spark, self.root, versions, rows), files=files)
        keyed = conformed.join(files.select("file_id", file_key().alias("_file")), "file_id")
        replaced = file_months(versions).checkpoint()
        loaded = materialise(keyed.select(*_FILES.fieldNames()), "refresh")
        touched = self._months_after(loaded, replaced)
        if touched is not None:  # else only files without a month came, which hold no stock
            fact = materialise(md.fact_inventory(md.fact_staging(md.main_clean(touched))), "refresh")
            md.require_reconciled(md.reconcile(touched, fact))
            replace_partitions(loaded, replaced, self.path("conformed"))
            self._publish(touched, fact, replaced.select("Report_Month").distinct(), cmap)
        new.write.mode("append").parquet(self.path("loaded"))
        return self.fact()

    def _months_after(self, loaded: DataFrame, replaced: DataFrame) -> DataFrame | None:
        """The conformed rows of all touched months as they will be, before
        anything is replaced."""
        # A refresh touches a handful of months; filtering on the labels
        # prunes the month folders of the conformed table at planning time.
        labels = [r["Report_Month"] for r in replaced.select("Report_Month").distinct().collect()]
        if not labels:
            return None
        try:
            present = read_partitions(self.spark, _FILES, self.path("conformed")).where(F.col("Report_Month").isin(labels))
        except AnalysisException:
            return loaded.drop("_file")  # the first load
        # Only what stays is copied, as its place is written to; `loaded` is a copy already.
        stays = materialise(present.join(replaced, ["Report_Month", "_file"], "left_anti"), "refresh")
        return loaded.unionByName(stays).drop("_file")

    def _publish(self, touched: DataFrame, fact: DataFrame, months: DataFrame, cmap: DataFrame) -> None:
        """Rebuild the touched months' partials, fact and quarantine, then the
        dimensions."""
        spark, clean = self.spark, md.main_clean(touched)
        partials = {}
        for name, df in month_partials(clean).items():
            replace_partitions(df, months, self.path(f"partials/{name}"))
            partials[name] = read_partitions(spark, df.schema, self.path(f"partials/{name}"))
        dates = months.select(month_start("Report_Month").alias("Date"))
        replace_partitions(fact, dates, self.path("model/fact"))
        replace_partitions(md.quarantine_negative(touched), months, self.path("model/quarantine"))
        dims = dims_from_partials(partials, cmap)
        snapshot = f"dims-{uuid.uuid4().hex}"
        for name, df in dims.items():
            df.write.mode("overwrite").parquet(self.path(f"model/{snapshot}/{name}"))
        spark.createDataFrame([(snapshot,)], "value string").coalesce(1).write.mode("overwrite").text(
            self.path("model/_current_dims")
        )

    def fact(self) -> DataFrame:
        try:
            return read_partitions(self.spark, md.FACT_SCHEMA, self.path("model/fact"))
        except AnalysisException:
            return self.spark.createDataFrame([], md.FACT_SCHEMA)

    def model(self) -> md.StarModel:
        """The published model as a StarModel."""
        spark = self.spark
        snapshot = spark.read.text(self.path("model/_current_dims")).first()[0]
        conformed = self.conformed()
        clean = md.main_clean(conformed)
        staging = md.fact_staging(clean)
        fact = self.fact()
        months = spark.read.parquet(self.path("partials/category_counts")).where("not _marker").select("Report_Month")
        dim = {n: spark.read.parquet(self.path(f"model/{snapshot}/{n}")) for n in ("dim_store", "dim_product", "category_counts")}
        return md.StarModel(
            conformed=conformed,
            clean=clean,
            quarantine=read_partitions(spark, CONFORMED_SCHEMA, self.path("model/quarantine")),
            staging=staging,
            fact=fact,
            dim_store=dim["dim_store"],
            dim_product=dim["dim_product"],
            dim_date=md.dim_date(months),
            category_counts=dim["category_counts"],
        )


def monthly_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Load the deliveries in arrival order, in two refresh runs (files
    received up to the median arrival time, then the rest), and return the
    published fact; it equals a single full build."""
    job = MonthlyRefresh(spark, root, fresh_work_dir(spark, "refresh"))
    files = StockInputs(spark, root).stock_files
    cut = files.agg(F.percentile_approx(F.unix_timestamp("received_at"), 0.5)).first()[0]
    job.run(files.where(F.unix_timestamp("received_at") <= cut))
    return job.run()


# Report tables by month, and how many earlier months each looks back to.
DASHBOARD_TABLES = {
    "executive_kpis": (measures.executive_kpis, 0),
    "account_month_totals": (measures.account_month_totals, 0),
    "value_by_state": (measures.value_by_state, 0),
    "movement_by_month": (measures.movement_by_month, 1),
    "account_therapy_matrix": (measures.account_therapy_matrix, 0),
    "top_products": (measures.top_products, 0),
    "store_value_by_account": (measures.store_value_by_account, 0),
    "movement_by_therapy": (measures.movement_by_therapy, 1),
    "gainers_decliners": (measures.gainers_decliners, 1),
    "dead_stock_list": (measures.dead_stock_list, 1),
    "value_by_city": (measures.value_by_city, 0),
    "store_coverage": (measures.store_coverage, 0),
    "store_drillthrough": (measures.store_drillthrough, 1),
}


def refresh_dashboard(model: md.StarModel, out_dir: str, slices: Slices = Slices()) -> DataFrame:
    """Write every report table behind the dashboard pages under shared filters,
    by default for the latest month of the model, and the two tables that cover
    all months: data quality and categories without a therapy area. Returns one
    row per table with its row count, counted from the written tables."""
    spark = model.fact.sparkSession
    latest = model.dim_date.agg(F.max("Date")).first()[0]
    if slices.months is None:
        slices = replace(slices, months=[latest] if latest else [])
    unmapped = model.category_counts.where("Clean_Therapy_Area is null").drop("Clean_Therapy_Area")
    # Three tables start from the same changes of pairs.
    movement = materialise(sliced(measures.mom_movement, model, slices, 1), "movement")
    given = {name: {"movement": movement} for name in ("gainers_decliners", "dead_stock_list", "store_drillthrough")}
    tables = {
        name: sliced(partial(build, **given.get(name, {})), model, slices, back) for name, (build, back) in DASHBOARD_TABLES.items()
    }
    tables |= {"data_quality_summary": quality.data_quality_summary(model), "unmapped_categories": unmapped}
    counts = []
    for name, table in tables.items():
        table.write.mode("overwrite").parquet(f"{out_dir}/{name}")
        written = spark.read.schema(table.schema).parquet(f"{out_dir}/{name}")
        counts.append(written.agg(F.lit(name).alias("table"), F.count(F.lit(1)).alias("rows")))
    return reduce(DataFrame.unionByName, counts).withColumn("month", F.lit(latest).cast("date"))


def dashboard_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Refresh the model from the deliveries, then the dashboard tables."""
    job = MonthlyRefresh(spark, root, fresh_work_dir(spark, "dashboard"))
    job.run()
    return refresh_dashboard(job.model(), job.path("dashboard"))
