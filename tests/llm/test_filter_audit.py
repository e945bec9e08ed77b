"""Filter interactions, against running every order document by document. The
texts are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter
from itertools import permutations

from shelfwise.llm import filter_audit


def failing(rows):
    """(language, failed filters, good, toxic) of each document."""
    out = []
    for doc_id, text, lang, good, toxic in rows:
        text = text or ""
        words = text.encode().split()
        fails = {"A"} if len(words) < 100 else set()
        fails |= {"B"} if 100 * len(set(words)) < 80 * len(words) else set()
        fails |= {"C"} if 100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text) else set()
        fails |= {"D"} if set(text) & set("#$%&*|") else set()
        fails |= {"E"} if any((t or "") == text and i < doc_id for i, t, *_ in rows) else set()
        out.append((lang or "", fails, good, toxic))
    return out


def every_order(rows):
    docs, found = failing(rows), {}
    for part in {d[0] for d in docs}:
        mine, share = [d[1:] for d in docs if d[0] == part], Counter()
        for order in permutations("ABCDE"):
            left = mine
            for step, f in enumerate(order, 1):
                gone, kept = [d for d in left if f in d[0]], [d for d in left if f not in d[0]]
                share[f] += len(gone)
                found[part, "".join(order), step] = [
                    len(kept), len(gone), sum(f in d[0] for d in mine) - len(gone), sum(d[0] == {f} for d in mine),
                    sum(d[1] == 1 for d in gone), sum(d[2] == 1 for d in gone),
                ]
                left = kept
        for (p, order, step), row in found.items():
            if p == part:
                row.append(share[order[step - 1]])
    return found


def test_counts_against_running_every_order(spark):
    rng = random.Random(8)
    rows = []
    for i in range(200):
        words = [f"w{rng.randrange(rng.choice([60, 9000]))}" for _ in range(rng.choice([0, 5, 99, 100, 130]))]
        words += rng.choice([[], ["LOUD" * 40], ["5%"], ["a|b"]])
        text = rng.choice([" ", "\t\n", "  "]).join(words)
        text = rng.choice([text, text, rng.choice(rows)[1] if rows else None, None, " x "])
        rows.append((i, text, rng.choice(["en", "de", None]), rng.choice([0, 1, None]), rng.choice([0, 1])))
    docs = spark.createDataFrame([(*r[:3], "x") for r in rows], "doc_id long, text string, lang string, part string")
    labels = spark.createDataFrame([(i, g, t) for i, _, _, g, t in rows if i % 3], "doc_id long, quality int, toxic int")
    expected = every_order([(i, x, lang, g if i % 3 else None, t if i % 3 else None) for i, x, lang, g, t in rows])
    found = {tuple(r)[:3]: list(r)[3:] for r in filter_audit.filter_steps(docs, labels).collect()}
    assert found == expected and len(found) == 3 * 120 * 5
    assert filter_audit.filter_steps(docs.limit(0), labels).count() == 0


def test_rows_that_repeat_an_id_are_no_copies(spark):
    docs = spark.createDataFrame([(1, "a", "en"), (1, "a", "en"), (2, "a", "en"), (None, "a", "en"), (None, "b", "en")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(1, 0, 1), (1, 1, 1)], "doc_id long, quality int, toxic int")
    counts = {r["fails"]: (r["n"], r["good"], r["toxic"]) for r in filter_audit.failure_counts(docs, labels).collect()}
    assert counts == {1: (3, 2, 2), 17: (2, 0, 0)}


def test_shares_of_uneven_coalitions():
    removed = [0, 4, 10, 12]  # 4 alone, 10 alone, 12 together
    assert filter_audit.shapley_values(removed, 2) == [3, 9]
