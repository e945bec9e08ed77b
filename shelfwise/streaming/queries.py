"""Runnable streaming queries: each treats the delivered tables under `root`
as file streams, consumes everything available and returns the final
published table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.session import fresh_work_dir
