"""Helper columns beside a caller's own, the first rows of groups of any size, and a
filter for rows worth moving."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def unused(table: DataFrame, name: str) -> str:
    """`name`, with underscores added until `table` has no such column."""
    taken = {c.lower() for c in table.columns}
    while name.lower() in taken:
        name += "_"
    return name


def first_rows(rows: DataFrame, group: str, order: list[Column], limit: int) -> DataFrame:
    """The first `limit` rows of each group, numbered from 1 in the column `n`.

    A group is first cut down in 64 parts, so that no task gets more than 64
    times `limit` rows of it, however many rows or partitions there are.
    """
    part = F.pmod(F.xxhash64(*order), F.lit(64))
    few = rows.withColumn("n", F.row_number().over(Window.partitionBy(group, part).orderBy(*order))).where(F.col("n") <= limit)
    return few.withColumn("n", F.row_number().over(Window.partitionBy(group).orderBy(*order))).where(F.col("n") <= limit)


def may_be_in(ids: DataFrame, column: Column, bits: int = 1 << 26) -> tuple[DataFrame, Column, Column]:
    """A filter of fixed size for the values of `ids.id`: a table of bitmaps (8
    MB in all, whatever the number of ids), the key that joins it, and the test
    to apply then. It lets some other values pass."""
    page = 1 << 15
    place = lambda x: F.pmod(F.xxhash64(x), F.lit(bits))
    pages = ids.select(place(F.col("id")).alias("p")).groupBy(F.floor(F.col("p") / page).alias("_page")).agg(
        F.bitmap_construct_agg(F.col("p") % page).alias("_bits")
    )
    at = place(column) % page
    byte = F.conv(F.hex(F.substring(F.col("_bits"), (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return pages, F.floor(place(column) / page), F.getbit(byte, (at % 8).cast("int")) == 1
