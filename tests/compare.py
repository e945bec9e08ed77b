"""Run a Spark query and its reference SQL over the same tables and compare
the results as multisets (row order ignored, doubles within a tolerance)."""

from __future__ import annotations

import datetime as dt
import math
import shutil
from collections import Counter
from decimal import Decimal
from pathlib import Path

import duckdb

TABLES = [
    "stock_files", "stock_rows_a", "stock_rows_b", "stock_rows_c", "store_map",
    "store_geo_supplement", "pincode_master", "category_map", "sku_reference", "city_keywords",
]


def writable_copy(source: str, target: Path) -> None:
    """Copy the tables of a folder, but not that the folder is read-only."""
    for file in Path(source).rglob("*.parquet"):
        if file.is_file():
            place = target / file.relative_to(source)
            place.parent.mkdir(parents=True, exist_ok=True)
            shutil.copyfile(file, place)


def duck_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(root) / f"{t}.parquet"
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, places: int = 9):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) if abs(v) < 1e6 else float(f"{v:.{places + 3}g}")
    if isinstance(v, Decimal):
        return v.normalize() if v != 0 else Decimal(0)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def compare(spark_df, root: str, sql: str) -> list[str]:
    """Differences between the Spark result and the SQL result, as text."""
    s_cols = spark_df.columns
    s_rows = [tuple(r) for r in spark_df.collect()]
    d_cols, d_rows = duck_rows(root, sql)
    problems = []
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        problems.append(f"columns differ: spark {s_cols} sql {d_cols}")
        return problems
    a, b = normalise(s_rows), normalise(d_rows)
    if a != b:
        only_s = list((a - b).elements())[:5]
        only_d = list((b - a).elements())[:5]
        problems.append(
            f"{sum((a - b).values())} rows only in spark, {sum((b - a).values())} only in sql "
            f"(of {len(s_rows)}/{len(d_rows)}): spark {only_s} sql {only_d}"
        )
    return problems
