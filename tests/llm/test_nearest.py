"""Nearest neighbours against a search through all vectors."""

import numpy as np
from pyspark.sql import functions as F

from shelfwise.llm.nearest import nearest


def test_recall_and_odd_vectors(spark):
    x = np.random.default_rng(2).standard_normal((1500, 32)).astype(np.float32)
    x[1] = x[0]  # copies, one of them a query
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(5000, None), (5010, [0.0] * 32), (5020, [None] * 32), (5030, [float("nan")] * 32), (5040, [1.0, 2.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = {}
    for r in nearest(table, F.col("vec_id") % 10 == 0, block_rows=400).collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    y = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    hits = 0
    for i in range(0, 1500, 10):
        score = y @ y[i]
        score[i] = -2
        got = sorted(found.pop(i))
        assert [r for r, _, _ in got] == [1, 2, 3, 4, 5] and all(abs(score[j] - s) < 1e-12 for _, j, s in got)
        hits += len({j for _, j, _ in got} & set(np.argsort(-score)[:5].tolist()))
    assert hits / (150 * 5) >= 0.9 and not found
    assert nearest(table.limit(0), F.lit(True)).count() == 0
