"""Spelling variants: words one letter apart, and the form each rare one stands for.

Words one edit apart are found by their pivots. The rarest of a word's bigrams
are its prefix; two of them that don't overlap are its pivots. One edit leaves
the first pivot whole, with all before it, or the second one with all after it.
So of two near words one has a pivot in the other's prefix, at the same distance
from the start or the end. Such pairs are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.session import materialise

LETTERS = r"A-Za-zÀ-ÿ"
LEAST_LETTERS = 7  # shorter words have too many neighbours that mean something else
PREFIX = 4  # bigrams by which a word can be found; three at least


def lower_a_to_z(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def word_counts(docs: DataFrame, text_col: str = "text", least: int = 2) -> DataFrame:
    """(word, n): how often each word occurs in all texts, if `least` times or
    more. Words are unbroken runs of at least `LEAST_LETTERS` Latin letters, with
    A to Z in lower case. A null text has none."""
    runs = docs.select(F.explode(F.split(text_col, f"[^{LETTERS}]+")).alias("run")).where(F.char_length("run") >= LEAST_LETTERS)
    # Case is changed once per distinct run, not once per place.
    counts = runs.groupBy("run").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy(lower_a_to_z(F.col("run")).alias("word")).agg(F.sum("n").alias("n")).where(F.col("n") >= least)


class Bigrams:
    """Finds the bigrams by which a word is looked up, from how often each
    bigram occurs in all words. An alphabet of 90 letters has 8,100 at most."""

    def __init__(self, counts: list[tuple[str, int]]):
        counts = sorted(counts, key=lambda c: (c[1], c[0]))
        codes = np.array([ord(g[0]) << 32 | ord(g[1]) for g, _ in counts], np.uint64)
        self.order = np.argsort(codes)
        self.codes = codes[self.order]
        n = np.array([n for _, n in counts], float)
        self.share = np.log(n / max(1.0, n.sum())) / 2  # a letter is in two bigrams

    def keys(self, words: pd.Series, pivots: bool) -> pd.DataFrame:
        """(row, key, last) for the words of a batch: of their pivots or of their
        whole prefix. A key stands for a bigram with all of the word up to it,
        or from it on. `last` is the rank of the prefix's last bigram.

        The batch is handled as one long array of letters; `row` is the place of
        the word that a letter belongs to.
        """
        sizes = words.str.len().to_numpy()
        letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64)
        row, start = np.repeat(np.arange(sizes.size), sizes), np.repeat(np.cumsum(sizes) - sizes, sizes)
        at = np.arange(letters.size) - start
        left = sizes[row] - at - 1
        power = np.multiply.accumulate(np.full(int(sizes.max(initial=0)) + 1, 0x9E3779B97F4A7C15, np.uint64))
        up_to = _sums(letters * power[at], start)
        since = _sums((letters * power[left])[::-1], letters.size - start[::-1] - sizes[row][::-1])[::-1]

        first = np.flatnonzero(left > 0)  # letters that begin a bigram
        row, at = row[first], at[first]
        rank = self.order[np.searchsorted(self.codes, letters[first] << np.uint64(32) | letters[first + 1])]
        ends = np.cumsum(sizes - 1)
        by_rank = np.sort(row * np.int64(self.order.size) + rank)
        last = by_rank[np.minimum(ends - sizes + 1 + PREFIX, ends) - 1] % self.order.size
        held = rank <= last[row]
        before, after = up_to[first + 1], since[first] ^ np.uint64(1)
        if not pivots:
            row, key = np.concatenate([row[held], row[held]]), np.concatenate([before[held], after[held]])
            return pd.DataFrame({"row": row, "key": key.view(np.int64), "last": last[row]})

        # How common the word's part before or after a bigram may be. The best
        # partner of a bigram is the best one up to two places before it; falling
        # offsets keep words apart.
        known = self.share[rank]
        starts = np.repeat(ends - sizes + 1, sizes - 1)
        common_before = np.exp(_sums(known, starts))
        common_after = np.exp(_sums(known[::-1], known.size - starts[::-1] - (sizes - 1)[row][::-1])[::-1])
        cost = np.where(held, common_before, 3.0) - 8.0 * row
        best = np.minimum.accumulate(cost)
        where = np.maximum.accumulate(np.where(cost == best, np.arange(cost.size), 0))
        pair = np.where(held & (at >= 2), common_after + np.r_[0, 0, best[:-2]], 9.0 - 8.0 * row)
        second = np.maximum.accumulate(np.where(pair == np.repeat(np.minimum.reduceat(pair, ends - sizes + 1), sizes - 1), np.arange(pair.size), 0))[ends - 1]
        row = np.arange(sizes.size)
        return pd.DataFrame({
            "row": np.concatenate([row, row]),
            "key": np.concatenate([before[where[second - 2]], after[second]]).view(np.int64),
            "last": np.concatenate([last, last]),
        })


def _sums(values: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Running sums that begin anew at each `start`."""
    total = np.cumsum(values)
    return total - (total - values)[start]


def outlines(words: pd.Series) -> pd.DataFrame:
    """(word, size, letters, pairs): the size of each word and two times 64 bits,
    the parity of its letters' and of its bigrams' counts. One edit changes two
    bits of the first and four of the second at most."""
    sizes = words.str.len().to_numpy()
    start = np.cumsum(sizes) - sizes
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64)
    bit = lambda numbers: np.uint64(1) << (numbers * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(58))
    pairs = np.r_[bit(letters[:-1] << np.uint64(21) | letters[1:]), np.uint64(0)]
    pairs[start + sizes - 1] = 0
    parity = lambda bits: np.bitwise_xor.reduceat(bits, start).view(np.int64)
    return pd.DataFrame({"word": words.to_numpy(), "size": sizes, "letters": parity(bit(letters)), "pairs": parity(pairs)})


def near_words(words: DataFrame) -> DataFrame:
    """(word, other): the words of `words` (word; distinct, of four letters or
    more) that differ by one letter added, left out or replaced; each pair both
    ways round."""
    grams = words.select(F.explode(F.transform(F.sequence(F.lit(1), F.char_length("word") - 1), lambda i: F.substring("word", i, F.lit(2)))).alias("gram"))
    bigrams = Bigrams([tuple(r) for r in grams.groupBy("gram").count().collect()])

    def keys(pivots: bool) -> DataFrame:
        def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if len(batch):
                    found = bigrams.keys(batch["word"], pivots)
                    lines = outlines(batch["word"]).iloc[found.pop("row")].reset_index(drop=True)
                    yield pd.concat([found, lines], axis=1)

        return words.select("word").mapInPandas(of, "key long, last int, word string, size int, letters long, pairs long")

    one, other = keys(True).hint("shuffle_hash").alias("a"), keys(False).alias("b")
    differ = lambda c: F.bit_count(F.col(f"a.{c}").bitwiseXOR(F.col(f"b.{c}")))
    alike = (differ("letters") <= 2) & (differ("pairs") <= 4) & (F.abs(F.col("a.size") - F.col("b.size")) <= 1)
    # Of two near words, that whose prefix ends first has a pivot in the other's.
    may_be = alike & (F.col("a.last") <= F.col("b.last"))
    same = F.when(may_be, F.levenshtein("a.word", "b.word", 1) == 1)  # the distance only of what is left
    near = one.join(other, (F.col("a.key") == F.col("b.key")) & same)
    ways = [F.struct(F.col(f"{x}.word").alias("word"), F.col(f"{y}.word").alias("other")) for x, y in ("ab", "ba")]
    return near.select(F.inline(F.array(*ways))).distinct()


def variant_groups(counts: DataFrame, times: int = 10) -> DataFrame:
    """`counts` (word, n) with n_near, the number of near words; form and form_n,
    the commonest near word if it is at least `times` as common (the first in
    code point order, if some are equally common); and root, where the forms
    lead to in the end, or the word itself."""
    counts = materialise(counts.select("word", "n"), "words")
    others = counts.select(F.col("word").alias("other"), F.col("n").alias("other_n"))
    near = near_words(counts).join(others, "other").groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("n"), F.col("other").alias("word"))).alias("top")
    )
    common = -F.col("top.n") >= times * F.col("n")
    found = counts.join(near, "word", "left").select(
        "word",
        F.when(common, F.col("top.word")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, -F.col("top.n")).alias("form_n"),
    )
    found = materialise(found, "words")
    roots = _roots(found.where("form is not null").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(steps: DataFrame) -> DataFrame:
    """(word, root): where the steps lead to. Each round doubles how far a word
    has gone. Counts grow tenfold at each step, so there are few rounds."""
    while True:
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = materialise(steps.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "words")
        steps = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return steps


def spelling_variants(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Variant groups of the longer words of all texts. Repeated rows count each
    time; an empty table gives no words."""
    return variant_groups(word_counts(docs, text_col))
