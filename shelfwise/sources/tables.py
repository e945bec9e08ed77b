"""Typed reads of the delivered tables.

Every sheet cell is read as text with a declared schema (never inferred), so
codes keep their leading zeros and a bad number is handled by the conform
rules instead of failing the scan. Parquet scans push filters and column
pruning down; callers select only what they use.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _text(*names: str) -> list[StructField]:
    return [StructField(n, StringType()) for n in names]


STOCK_FILES = StructType(
    [
        StructField("file_id", LongType()),
        *_text("file_name", "account_name", "report_month", "layout", "file_format", "sheet_name"),
        StructField("header", ArrayType(StringType())),
        StructField("received_at", TimestampType()),
    ]
)

STOCK_WORKBOOKS = StructType(
    [StructField("file_id", LongType()), *_text("file_name", "layout"), StructField("content", BinaryType())]
)

_LINE = [StructField("file_id", LongType()), StructField("row_no", IntegerType())]

STOCK_ROWS_A = StructType(
    _LINE
    + _text(
        "c_br_code", "c_name", "State", "City", "c_item_code", "c_name_2",
        "item_category_class_name", "c_mfac_name", "n_bal_qty", "n_bal_qty_2",
        "n_pur_amt", "n_mrp_amt",
    )
)
STOCK_ROWS_B = StructType(
    _LINE
    + _text(
        "StoreId", "StoreName", "Pincode", "State", "City", "ProductId", "ProductName",
        "AuditForm", "ManufacturerName", "AvailableQty", "Cost_Value_E_Tax", "MRP_Value",
    )
)
STOCK_ROWS_C = StructType(
    _LINE
    + _text(
        "brcode", "brname", "i_code", "i_name", "Category", "Cat_Class_Name",
        "Manufacturer_Name", "MFG_GR_name", "StkQty", "StkValue",
    )
)
STORE_MAP = StructType([StructField("row_no", LongType()), *_text("Chain_Name", "branch", "BR_Name", "PinCode")])
STORE_GEO_SUPPLEMENT = StructType(
    [StructField("row_no", LongType()), *_text("Store_Code", "Pincode", "State", "District")]
)
PINCODE_MASTER = StructType([StructField("row_no", LongType()), *_text("Pin_Code", "State", "District")])
CATEGORY_MAP = StructType(_text("Category", "Clean_Therapy_Area"))
SKU_REFERENCE = StructType(_text("SKU_No", "Product_Code", "Product_Name", "Manufacturer_Name"))
CITY_KEYWORDS = StructType([StructField("priority", IntegerType()), *_text("keyword", "city", "state")])

SCHEMAS: dict[str, StructType] = {
    "stock_files": STOCK_FILES,
    "stock_workbooks": STOCK_WORKBOOKS,
    "stock_rows_a": STOCK_ROWS_A,
    "stock_rows_b": STOCK_ROWS_B,
    "stock_rows_c": STOCK_ROWS_C,
    "store_map": STORE_MAP,
    "store_geo_supplement": STORE_GEO_SUPPLEMENT,
    "pincode_master": PINCODE_MASTER,
    "category_map": CATEGORY_MAP,
    "sku_reference": SKU_REFERENCE,
    "city_keywords": CITY_KEYWORDS,
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One delivered table, `<root>/<name>.parquet`, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass
class StockInputs:
    """The manifest, the three sheet tables and the lookups of one delivery folder.

    Each table is scanned lazily on first use; DataFrames are plans, so reusing
    an attribute in several queries costs nothing until an action runs.
    """

    spark: SparkSession
    root: str

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def stock_files(self) -> DataFrame:
        return self._read("stock_files")

    @cached_property
    def stock_workbooks(self) -> DataFrame:
        return self._read("stock_workbooks")

    @cached_property
    def stock_rows_a(self) -> DataFrame:
        return self._read("stock_rows_a")

    @cached_property
    def stock_rows_b(self) -> DataFrame:
        return self._read("stock_rows_b")

    @cached_property
    def stock_rows_c(self) -> DataFrame:
        return self._read("stock_rows_c")

    @cached_property
    def store_map(self) -> DataFrame:
        return self._read("store_map")

    @cached_property
    def store_geo_supplement(self) -> DataFrame:
        return self._read("store_geo_supplement")

    @cached_property
    def pincode_master(self) -> DataFrame:
        return self._read("pincode_master")

    @cached_property
    def category_map(self) -> DataFrame:
        return self._read("category_map")

    @cached_property
    def sku_reference(self) -> DataFrame:
        return self._read("sku_reference")

    @cached_property
    def city_keywords(self) -> DataFrame:
        return self._read("city_keywords")

    def rows(self, layout: str) -> DataFrame:
        return {"A": self.stock_rows_a, "B": self.stock_rows_b, "C": self.stock_rows_c}[layout]


class FrameInputs(StockInputs):
    """StockInputs whose manifest and sheet tables are given DataFrames (for
    example rows landed by a stream), with lookups read from `root`."""

    def __init__(self, spark: SparkSession, root: str, stock_files: DataFrame, rows: dict[str, DataFrame]):
        super().__init__(spark, root)
        self.__dict__["stock_files"] = stock_files
        self.__dict__["stock_rows_a"] = rows["A"]
        self.__dict__["stock_rows_b"] = rows["B"]
        self.__dict__["stock_rows_c"] = rows["C"]
