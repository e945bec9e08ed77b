"""Lookup sheets delivered as CSV: the pincode master and the supplemental
store list, each in its own encoding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.text import MISSING_TOKENS, clean_text, store_code_key
from shelfwise.operators.geo import first_by_row_no


def read_lookup_csv(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """A headed CSV as text columns and `row_no`, the order of its lines.

    Header names are trimmed, and a byte-order mark is no part of the first.
    Cells that are empty or exactly a missing-value token are NULL; all other
    text stays as it is, line breaks included. A file with line breaks in cells
    cannot be split, so each file is read by one task.
    """
    sheet = spark.read.csv(path, header=True, encoding=encoding, quote='"', escape='"', multiLine=True, lineSep="\n")
    names = [c.removeprefix("\ufeff").strip() for c in sheet.columns]
    cells = sheet.toDF(*names)
    known = lambda c: F.when(~F.col(f"`{c}`").isin("", *MISSING_TOKENS), F.col(f"`{c}`")).alias(c)
    return cells.select(F.monotonically_increasing_id().alias("row_no"), *map(known, names))


def _places(sheet: DataFrame, lookup: str, key: Column, pincode: str) -> DataFrame:
    """The first line of each key; lines without a key are left out."""
    keyed = sheet.select("row_no", key.alias("key"), F.col(pincode).alias("Pincode"), "State", "District")
    first = first_by_row_no(keyed.where(F.col("key").isNotNull()), ["key"], ["Pincode", "State", "District"])
    return first.select(F.lit(lookup).alias("lookup"), "key", "Pincode", "State", "District")


def load_lookup_files(spark: SparkSession, pincode_master: str, store_geo_supplement: str) -> DataFrame:
    """(lookup, key, Pincode, State, District) from the Latin-1 pincode master
    and the UTF-8 store list at the two paths, one row per lookup and key."""
    master = read_lookup_csv(spark, pincode_master, "ISO-8859-1")
    stores = read_lookup_csv(spark, store_geo_supplement)
    return _places(master, "pincode_master", clean_text("Pin_Code"), "Pin_Code").unionByName(
        _places(stores, "store_geo_supplement", store_code_key("Store_Code"), "Pincode")
    )
