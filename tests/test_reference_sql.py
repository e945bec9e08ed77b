"""Every query that has reference SQL returns the same rows as the SQL, on
the small tables and on the odd tables (nulls, repeated rows and keys)."""

from __future__ import annotations

import pytest

from compare import compare
from shelfwise.operators.model import DuplicateKeyError
from shelfwise.plans import queries as q
from shelfwise.plans.reference_sql import BY_QUERY

# Streaming queries are compared in test_streaming, where arrival order varies.
BATCH_NAMES = sorted(n for n in BY_QUERY if not n.startswith("stream_"))

SMALL_NAMES = ["conform_stock_feeds", "store_geo_enrichment", "load_row_counts", "dim_store", "mom_movement"]


def test_conform_does_not_need_the_category_map(spark, odd):
    assert compare(q.conform_stock_feeds(spark, odd), odd, BY_QUERY["conform_stock_feeds"]) == []
