"""From delivered workbook files to conformed stock rows.

A workbook's lines are matched to the columns of its layout by the names in its
own header. From there they follow the same rules as sheet lines that arrive
decoded.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.months import full_month_label
from shelfwise.operators import conform as cf
from shelfwise.operators.manifest import header_position, lacks_columns
from shelfwise.session import fresh_work_dir, materialise
from shelfwise.sources.partitions import read_partitions, replace_partitions
from shelfwise.sources.tables import FrameInputs, StockInputs
from shelfwise.sources.workbooks import decode_workbooks

ACCOUNTS = {"A": "Carelane Chemists", "B": "Medora Care", "C": "Orvita Health"}
_REPEATED = {"c_name_2": ("c_name", 2)}  # the product's name stands under the second c_name


def workbook_scan(spark: SparkSession, root: str) -> DataFrame:
    """The lines of every delivered workbook's stock sheet, header first."""
    return decode_workbooks(StockInputs(spark, root).stock_workbooks)[0]


class WorkbookLoad(NamedTuple):
    rows: DataFrame  # conformed rows
    rejected: DataFrame  # (file_id, file_name, problem) of the workbooks that give none
    counts: DataFrame  # rows and cost per month and account


def conform_workbooks(spark: SparkSession, root: str, month: str) -> WorkbookLoad:
    """Conformed rows of all delivered workbooks, all for the month `month`.

    A workbook is rejected as 'unreadable', for 'no_sheet' or 'no_values', for
    'missing_columns' that its layout requires, or as 'empty' if nothing follows
    its header.
    """
    inputs = StockInputs(spark, root)
    lines, unread = decode_workbooks(inputs.stock_workbooks)
    account = F.create_map(*[F.lit(x) for pair in ACCOUNTS.items() for x in pair])[F.col("layout")]
    headers = lines.groupBy("file_id").agg(F.max(F.when(F.col("row_no") == 0, F.col("cells"))).alias("header"), F.max("row_no").alias("last"))
    files = inputs.stock_workbooks.select("file_id", "file_name", "layout", account.alias("account_name")).join(headers, "file_id", "left")
    problem = F.when(lacks_columns(F.col("layout")), "missing_columns").when(F.col("last") == 0, "empty")
    files = files.join(unread, "file_id", "left").withColumn("problem", F.coalesce("problem", problem))
    files = materialise(files.withColumn("Report_Month", full_month_label(F.lit(month))), "workbooks")
    sound = files.where("problem is null")

    def cells(layout: str) -> DataFrame:
        """The layout's lines, each cell under the name of its column."""
        names = {c: _REPEATED.get(c, (c, 1)) for c in cf.LAYOUT_CELLS[layout]}
        places = F.struct(*[header_position(*name).alias(c) for c, name in names.items()]).alias("places")
        placed = lines.where("row_no > 0").join(sound.where(F.col("layout") == layout).select("file_id", places), "file_id")
        return placed.select(*cf.LINEAGE, *[F.get("cells", F.col(f"places.{c}")).alias(c) for c in names])

    read = FrameInputs(spark, root, sound, {layout: cells(layout) for layout in ACCOUNTS})
    parts = [cf.conform_layout(read, layout, sound, dedupe=False) for layout in ACCOUNTS]
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return WorkbookLoad(rows, files.where("problem is not null").select("file_id", "file_name", "problem"), cf.load_row_counts(rows))


def load_workbooks(spark: SparkSession, root: str, month: str, table: str) -> WorkbookLoad:
    """Add the rows of all delivered workbooks to the conformed table in the
    folder `table`. What an earlier load of the same workbook put there is
    replaced, also if the workbook gives no rows now."""
    load = conform_workbooks(spark, root, month)
    loaded = StockInputs(spark, root).stock_workbooks.select("file_id")
    replace_partitions(load.rows, loaded, table)
    rows = read_partitions(spark, cf.CONFORMED_SCHEMA, table).join(loaded, "file_id", "left_semi")
    return WorkbookLoad(rows.select(*cf.CONFORMED_SCHEMA.fieldNames()), load.rejected, cf.load_row_counts(rows))


def load_workbook_deliveries(spark: SparkSession, root: str, month: str = "July 2026") -> DataFrame:
    return load_workbooks(spark, root, month, fresh_work_dir(spark, "workbook_rows")).rows


def rejected_workbooks(spark: SparkSession, root: str, month: str = "July 2026") -> DataFrame:
    """Delivered workbooks that give no stock rows, with the reason."""
    return conform_workbooks(spark, root, month).rejected
