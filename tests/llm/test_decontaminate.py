"""Leaked test items against an alignment of every item with every whole text."""

from __future__ import annotations

import random

from shelfwise.llm.decontaminate import align, drop_leaks, leaked_items, words

DOCS, ITEMS = "doc_id long, text string, key string", "item_id long, text string, key string"


def edited(item: list[str], share: float, rng: random.Random) -> list[str]:
    """About `share` of the words replaced, left out or followed by a new one."""
    out = []
    for word in item:
        change = rng.choice("rda") if rng.random() < share else ""
        out += {"r": [f"new{rng.random()}"], "d": [], "a": [word, f"new{rng.random()}"]}.get(change, [word])
    return out


def test_edited_items_are_found_as_by_plain_alignment(spark):
    rng = random.Random(5)
    # Made-up words, a few of them very common.
    word = lambda: f"w{int(5000 * rng.random() ** 3)}"
    items = [[word() for _ in range(rng.randint(5, 40))] for _ in range(150)]
    texts = [[word() for _ in range(60)] + edited(item, 0.2, rng) + [word() for _ in range(60)] for item in items]
    texts += [[word() for _ in range(150)] for _ in range(30)]
    rows = lambda lists, schema: spark.createDataFrame([(i, " ".join(t), "x") for i, t in enumerate(lists)], schema)
    found = {(r["doc_id"], r["item_id"]): r["score"] for r in leaked_items(rows(texts, DOCS), rows(items, ITEMS)).collect()}
    numbers = [[words(" ".join(t)) for t in lists] for lists in (texts, items)]
    plain = {(d, i): s for d, t in enumerate(numbers[0]) for i, x in enumerate(numbers[1]) if (s := align(x, t)) >= 0.6}
    planted = {k for k in plain if k[0] == k[1]}
    assert len(planted) > 110
    assert set(found) <= set(plain)
    assert len(planted & set(found)) >= 0.97 * len(planted)
    assert len(found) >= 0.9 * len(plain)
    assert sum(abs(s - plain[k]) < 1e-9 for k, s in found.items()) >= 0.97 * len(found)


def test_short_and_unspaced_items(spark):
    items = [(1, "北京是中国的首都吗？", "x"), (2, "name four noble gases", "x"), (3, "why not", "x"), (4, "", "x"), (5, None, "x"), (6, "name four noble gases", "x")]
    texts = [
        (1, "他问：「北京是中国的首都吗」。", "x"),
        (2, "Please name four noble gases, she said.", "x"),
        (3, "Why not?", "x"),
        (4, "and why not now", "x"),
        (5, None, "x"),
        (6, "", "x"),
        (None, "name four noble gases", "x"),
        (7, "name four " * 20_000 + "noble gases", "x"),
        (7, "name four " * 20_000 + "noble gases", "x"),
    ]
    docs, bench = spark.createDataFrame(texts, DOCS), spark.createDataFrame(items, ITEMS)
    found = sorted((r["doc_id"], r["item_id"], r["score"]) for r in leaked_items(docs, bench).collect())
    assert found == [(1, 1, 1.0), (2, 2, 1.0), (2, 6, 1.0), (3, 3, 1.0), (7, 2, 1.0), (7, 6, 1.0)]
    assert sorted(str(r["doc_id"]) for r in drop_leaks(docs, bench).collect()) == ["4", "5", "6", "None"]


def test_empty_tables(spark):
    docs, bench = spark.createDataFrame([(1, "a b c d", "x")], DOCS), spark.createDataFrame([(1, "a b c d", "x")], ITEMS)
    assert leaked_items(docs.limit(0), bench).count() == 0
    assert leaked_items(docs, bench.limit(0)).count() == 0
    assert drop_leaks(docs, bench.limit(0)).count() == 1


def test_one_text_with_many_items(spark):
    items = [(i, f"item {i} asks about a{i} b{i} c{i}", "x") for i in range(300)]
    docs = spark.createDataFrame([(1, " ".join(t for _, t, _ in items), "x")], DOCS)
    found = leaked_items(docs, spark.createDataFrame(items, ITEMS)).collect()
    assert {r["item_id"] for r in found if r["score"] == 1} == set(range(300))
