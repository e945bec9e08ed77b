"""How five quality filters work together: what each one removes, alone, after
others and on average over every order they could run in.

A document is reduced to the set of filters it fails. From the number of
documents per set follows what any coalition of filters removes together. The
step counts of an order are differences between coalitions. The fair share of a
filter (its Shapley value) is the solution of a least squares problem over all
coalitions, weighted by their size, whose shares must add up to all that is
removed; it is solved in fractions, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.session import materialise

FILTERS = "ABCDE"
_BLANKS = " \t\n\x0b\f\r"


def text_failures(text: Column) -> Column:
    """Which filters a text fails by itself, as bits: 1 if it has under 100
    words, 2 if under 80 % of its words are distinct, 4 if over 10 % of its
    characters are capitals A to Z, 8 if it holds one of # $ % & * |. Null
    counts as empty."""
    text = F.coalesce(text, F.lit(""))
    trimmed = F.btrim(text, F.lit(_BLANKS))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[ \\t-\\r]+"))
    capitals = F.char_length(F.regexp_replace(text, "[^A-Z]+", ""))
    fails = [
        F.size(words) < 100,
        100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        100 * capitals.cast("long") > 10 * F.char_length(text),
        text.rlike("[#$%&*|]"),
    ]
    return sum((F.when(fail, 1 << bit).otherwise(0) for bit, fail in enumerate(fails)), F.lit(0))


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, fails, n, good, toxic): documents per language and set of failed
    filters, and how many of them are labelled good or toxic.

    Filter E (16) fails a text that a document with a smaller id has too, in any
    language. A null id comes after all others. Rows that repeat an id all count,
    and labels that repeat one count as good or toxic if any of them says so.
    """
    marks = labels.groupBy(F.col("doc_id").alias("_id")).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = docs.select(
        "doc_id",
        F.coalesce("lang", F.lit("")).alias("part"),
        F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"),
        text_failures(F.col("text")).alias("fails"),
    )
    rows = materialise(rows, "failures")  # the texts are read once
    firsts = rows.groupBy(F.col("digest").alias("same")).agg(F.min("doc_id").alias("first"))
    # Joined by id as well as text, so that no join gathers a group of copies.
    joined = rows.join(firsts, F.col("digest").eqNullSafe(F.col("same")) & F.col("doc_id").eqNullSafe(F.col("first")), "left")
    rows = joined.select("doc_id", "part", (F.col("fails") + F.when(F.col("same").isNull(), 16).otherwise(0)).alias("fails"))
    return rows.join(marks, F.col("doc_id") == F.col("_id"), "left").groupBy("part", "fails").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")
    )


def coalition_removals(counts: DataFrame) -> DataFrame:
    """(part, coalition, total, n, good, toxic): the documents of a part, and what
    each of the 32 sets of filters removes of them. Gives 32 rows a part, from as
    many at most."""
    sets = F.explode(F.sequence(F.lit(0), F.lit(31))).alias("coalition")
    hit = F.col("fails").bitwiseAND(F.col("coalition")) != 0
    removed = lambda c: F.coalesce(F.sum(F.when(hit, F.col(c))), F.lit(0)).alias(c)
    return counts.select("*", sets).groupBy("part", "coalition").agg(F.sum("n").alias("total"), removed("n"), removed("good"), removed("toxic"))


def shapley_values(removed: list[int], players: int) -> list[Fraction]:
    """Fair shares of `removed[all]` among `players`, where `removed[s]` is what
    the coalition with the bits `s` removes and `removed[0]` is 0.

    Finds the shares x that minimise the weighted sum of (removed[s] - sum of x in
    s) squared, while all shares add up to removed[all]: the normal equations with
    one multiplier, solved by elimination.
    """
    size, everyone = players + 1, (1 << players) - 1
    rows = [[Fraction(0)] * (size + 1) for _ in range(size)]
    for s in range(1, everyone):
        k = s.bit_count()
        weight = Fraction(players - 1, comb(players, k) * k * (players - k))
        inside = [i for i in range(players) if s >> i & 1]
        for i in inside:
            for j in inside:
                rows[i][j] += weight
            rows[i][size] += weight * removed[s]
    for i in range(players):
        rows[i][players] = rows[players][i] = Fraction(1)
    rows[players][size] = Fraction(removed[everyone])
    for i in range(size):
        pivot = next(r for r in range(i, size) if rows[r][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for r in range(size):
            if r != i and rows[r][i]:
                rows[r] = [x - rows[r][i] * y for x, y in zip(rows[r], rows[i])]
    return [rows[i][size] for i in range(players)]


_STEPS = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def _steps_of(part: str, total: int, n: list[int], good: list[int], toxic: list[int]) -> Iterator[tuple]:
    """A row for each step of each order of the filters."""
    everyone, orders = len(n) - 1, factorial(len(FILTERS))
    shares = [int(x * orders) for x in shapley_values(n, len(FILTERS))]
    for order in permutations(range(len(FILTERS))):
        before = 0
        for step, i in enumerate(order, 1):
            after = before | 1 << i
            removed = n[after] - n[before]
            yield (
                part, "".join(FILTERS[f] for f in order), step, total - n[after], removed, n[1 << i] - removed,
                n[everyone] - n[everyone ^ 1 << i], good[after] - good[before], toxic[after] - toxic[before], shares[i],
            )
            before = after


def filter_steps(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """For each language, order of the filters and step: the documents kept after
    it, removed by it, failing it but removed before (redundant), failing it
    alone, good and toxic ones removed by it, and its removals summed over all
    orders (`shapley`). An empty table gives no rows."""
    removed = coalition_removals(failure_counts(docs, labels))
    tables = removed.groupBy("part").agg(
        F.max("total").alias("total"), F.array_sort(F.collect_list(F.struct("coalition", "n", "good", "toxic"))).alias("sets")
    )
    tables = tables.select("part", "total", *[F.col(f"sets.{c}").alias(c) for c in ("n", "good", "toxic")])

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, total, *sets in batch.itertuples(index=False):
                found = _steps_of(part, int(total), *[[int(x) for x in s] for s in sets])
                yield pd.DataFrame(found, columns=[c.split()[0] for c in _STEPS.split(", ")])

    return tables.mapInPandas(solve, _STEPS)
