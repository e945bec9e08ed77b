"""Shared Spark session for the tests.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from TEST_DATA_DIR.
The session's checkpoint folder is a fresh temporary folder per test run.
"""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent))
sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


def data_dir(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def spark():
    from shelfwise.session import local_session

    s = local_session(cores=4, app="shelfwise-tests")
    s.conf.set("spark.sql.shuffle.partitions", "8")
    s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield s


@pytest.fixture(scope="session")
def small() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return data_dir("odd")


@pytest.fixture(scope="session")
def odd_mapped() -> str:
    """The odd tables with the category map reduced to its first row per
    Category (the raw odd map repeats keys, which the model rejects)."""
    import duckdb

    src = Path(data_dir("odd"))
    dst = Path(tempfile.mkdtemp(prefix="run-", dir="/tmp")) / "odd_mapped"
    dst.mkdir()
    for f in src.glob("*.parquet"):
        if f.name != "category_map.parquet":
            (dst / f.name).symlink_to(f)
    duckdb.execute(
        f"""COPY (SELECT Category, Clean_Therapy_Area FROM (
              SELECT *, row_number() OVER (PARTITION BY Category ORDER BY file_row_number) AS rn
              FROM read_parquet('{src / "category_map.parquet"}', file_row_number = true)) WHERE rn = 1)
            TO '{dst / "category_map.parquet"}' (FORMAT parquet)"""
    )
    return str(dst)
