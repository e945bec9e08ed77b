"""Store attribute history: one version per run of months with the same
name, chain, place and pincode (a slowly changing dimension).

The published history keeps one row per store and month beside the versions
made from them, so months can be merged in any order and again.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions.months import month_start

ATTRIBUTES = ["Store_Name", "Account_Name", "State", "City", "Pincode"]


def store_months(clean: DataFrame) -> DataFrame:
    """(Store_Code, month, a): the attributes of each store's first row of a
    month (account, store name with NULLs last, then source order)."""
    order = F.struct("Account_Name", F.col("Store_Name").isNull(), "Store_Name", "file_id", "row_no")
    first = clean.groupBy("Store_Code", "Report_Month").agg(F.min_by(F.struct(*ATTRIBUTES), order).alias("a"))
    return first.select("Store_Code", month_start("Report_Month").alias("month"), "a")


def versions(months: DataFrame) -> DataFrame:
    """A version starts at the store's first month and wherever its attributes
    differ from the previous month it reported. valid_to is the calendar month
    before the next version starts."""
    store = Window.partitionBy("Store_Code").orderBy("month")
    before = F.lag("a").over(store)
    starts = months.withColumn("_start", before.isNull() | ~before.eqNullSafe(F.col("a"))).where("_start")
    return starts.select(
        "Store_Code",
        F.col("month").alias("valid_from"),
        F.add_months(F.lead("month").over(store), -1).alias("valid_to"),
        *[F.col(f"a.{c}").alias(c) for c in ATTRIBUTES],
    )


def merge_history(spark: SparkSession, months: DataFrame, path: str) -> DataFrame:
    """Merge store months into the history under `path`, replacing what it had
    for the same store and month, and return all versions.

    Each merge writes a new snapshot folder and records it in `_current`, so
    a reader never sees a half-written table and a failed merge leaves the
    previous snapshot in place.
    """
    pointer = f"{path}/_current"
    try:
        old = spark.read.parquet(f"{path}/{spark.read.text(pointer).first()[0]}/months")
        new = months.select(F.col("Store_Code").alias("_s"), F.col("month").alias("_m"))
        same = old["Store_Code"].eqNullSafe(new["_s"]) & (old["month"] == new["_m"])
        months = months.unionByName(old.join(new, same, "left_anti"))
    except AnalysisException:  # the first merge
        pass
    snapshot = f"snapshot-{uuid.uuid4().hex}"
    months.write.parquet(f"{path}/{snapshot}/months")
    versions(spark.read.parquet(f"{path}/{snapshot}/months")).write.parquet(f"{path}/{snapshot}/versions")
    spark.createDataFrame([(snapshot,)], "value string").coalesce(1).write.mode("overwrite").text(pointer)
    return spark.read.parquet(f"{path}/{snapshot}/versions")
