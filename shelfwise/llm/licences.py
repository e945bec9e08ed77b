"""Licence wording in texts, whole or edited.

All templates go into one suffix automaton over words. A text is read through it
word by word; at each word the automaton knows the longest stretch, ending there,
that also stands in a template. Stretches that can't be extended are chained in
the order of the template, so that a notice with some words changed, added or
left out is still found as one span, with the share of the template it covers.

Phrases are held by the same automaton but must stand whole.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.columns import unused
from shelfwise.llm.licence_texts import PHRASES, TEMPLATES

LEAST_MATCH = 4  # words of a template that must stand together to count
LEAST_SHARE = 0.8  # of a template's words, for a span to be reported
MOST_BETWEEN = 12  # foreign words between two stretches of one span

# Letters A to Z become lower-case; other ASCII characters than letters and
# digits end a word.
_PLAIN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
_BLOCK = 1 << 20

FOUND = (
    "n_words long, phrases array<struct<label: string, start: long>>, "
    "spans array<struct<label: string, start: long, end: long, share: double>>"
)


def word_blocks(text: str | None) -> Iterator[list[bytes]]:
    """The words of a text, a block at a time, so that a long one needs little
    more memory than itself."""
    data = (text or "").encode("utf-8", "surrogatepass").translate(_PLAIN)
    start = 0
    while start < len(data):
        end = data.find(b" ", start + _BLOCK)
        end = len(data) if end < 0 else end
        yield data[start:end].split()
        start = end


class LicenceAutomaton:
    """Suffix automaton of phrases and templates, each given as (label, text).

    It is sent to every task. Its size is a small multiple of the templates'
    words, whatever the corpus.
    """

    def __init__(self, phrases: list[tuple[str, str]], templates: list[tuple[str, str]]):
        split = lambda text: [w for block in word_blocks(text) for w in block]
        self.steps: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.labels = [label for label, _ in templates]
        self.sizes = [len(split(text)) for _, text in templates]
        ends: dict[int, list[tuple[int, int]]] = {}
        for number, (_, text) in enumerate(templates):
            for end, state in enumerate(self._add(split(text)), 1):
                ends.setdefault(state, []).append((number, end))
        whole: dict[int, list[tuple[str, int]]] = {}
        for label, text in phrases:
            if states := self._add(split(text)):
                whole.setdefault(states[-1], []).append((label, len(states)))
        order = sorted(range(1, len(self.link)), key=self.length.__getitem__)
        # A stretch also ends where any longer one that it is the end of does.
        places = [set(ends.get(s, ())) for s in range(len(self.link))]
        for s in reversed(order):
            if self.length[self.link[s]] >= LEAST_MATCH:
                places[self.link[s]] |= places[s]
        # What a text shares with a template at a state: all of the state's
        # stretch where it occurs, and its ends where only these do.
        self.shared: list[dict[tuple[int, int], int]] = [{} for _ in self.link]
        self.whole: list[list[tuple[str, int]]] = [[] for _ in self.link]
        for s in order:
            self.whole[s] = self.whole[self.link[s]] + whole.get(s, [])
            if self.length[s] >= LEAST_MATCH:
                self.shared[s] = self.shared[self.link[s]] | dict.fromkeys(places[s], self.length[s])

    def _state(self, length: int, steps: dict[bytes, int], link: int) -> int:
        self.steps.append(steps)
        self.link.append(link)
        self.length.append(length)
        return len(self.link) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state that `word` leads to from `state`, for exactly the stretch
        read so far; made from the present one if that also stands for longer
        stretches."""
        target, length = self.steps[state][word], self.length[state] + 1
        if self.length[target] == length:
            return target
        copy = self._state(length, dict(self.steps[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.steps[state].get(word) == target:
            self.steps[state][word] = copy
            state = self.link[state]
        return copy

    def _add(self, words: list[bytes]) -> list[int]:
        """Add a text; the states of its beginnings."""
        states, last = [], 0
        for word in words:
            if word in self.steps[last]:
                last = self._split(last, word)
            else:
                new, at = self._state(self.length[last] + 1, {}, 0), last
                while at >= 0 and word not in self.steps[at]:
                    self.steps[at][word] = new
                    at = self.link[at]
                if at >= 0:
                    self.link[new] = self._split(at, word)
                last = new
            states.append(last)
        return states

    def scan(self, text: str | None) -> tuple[int, list[dict], list[dict]]:
        """Number of words, phrases and template spans of a whole text."""
        steps, link, lengths, whole = self.steps, self.link, self.length, self.whole
        first = steps[0]
        state = length = at = 0
        phrases, chains = [], _Chains(self)
        for block in word_blocks(text):
            for at, word in enumerate(block, at + 1):
                if not state:  # most words of most texts
                    if word in first:
                        state, length = first[word], 1
                        phrases += [{"label": x, "start": at - 1} for x, n in whole[state] if n == 1]
                    continue
                if word not in steps[state]:
                    if length >= LEAST_MATCH:
                        chains.add(at - 1, length, self.shared[state])
                    while state >= 0 and word not in steps[state]:
                        state = link[state]
                    if state < 0:
                        state = length = 0
                        continue
                    length = lengths[state]
                state, length = steps[state][word], length + 1
                if whole[state]:
                    phrases += [{"label": x, "start": at - n} for x, n in whole[state] if n <= length]
        if length >= LEAST_MATCH:
            chains.add(at, length, self.shared[state])
        return at, phrases, chains.close()


class _Chains:
    """Joins the stretches of one text, given in its order, into spans."""

    def __init__(self, automaton: LicenceAutomaton):
        self.labels, self.sizes = automaton.labels, automaton.sizes
        self.open: list[tuple[int, int, int, int, int]] = []  # template, start, end, end in template, words covered
        self.spans: list[dict] = []

    def add(self, end: int, length: int, shared: dict[tuple[int, int], int]) -> None:
        if self.open and self.open[-1][2] + MOST_BETWEEN < end - length:
            self.settle()
        found = []
        for (template, there), n in shared.items():
            n = min(n, length)
            start, covered = end - n, n
            for old in reversed(self.open):
                if old[2] + MOST_BETWEEN < end - n:
                    break
                more = min(n, end - old[2], there - old[3])  # stretches may overlap
                if old[0] == template and more > 0 and old[4] + more > covered:
                    start, covered = old[1], old[4] + more
            found.append((template, start, end, there, covered))
        self.open += found

    def settle(self) -> None:
        """Report the chains that nothing can extend. Where some overlap, the
        one that covers more words counts, then the one with the larger share."""
        sizes, taken = self.sizes, []
        full = [c for c in self.open if c[4] >= LEAST_SHARE * sizes[c[0]]]
        for template, start, end, _, covered in sorted(full, key=lambda c: (-c[4], sizes[c[0]], c[1], c[0])):
            at = bisect_left(taken, (start, end))
            if (at and taken[at - 1][1] > start) or (at < len(taken) and taken[at][0] < end):
                continue
            taken.insert(at, (start, end))
            self.spans.append({"label": self.labels[template], "start": start, "end": end, "share": covered / sizes[template]})
        self.open = []

    def close(self) -> list[dict]:
        self.settle()
        return sorted(self.spans, key=lambda s: s["start"])


def licences_in(text: Column, phrases: list[tuple[str, str]] = PHRASES, templates: list[tuple[str, str]] = TEMPLATES) -> Column:
    """What a text holds, as a struct: `n_words`, `phrases` (label, start) and
    `spans` (label, start, end, share of the template). Places count in words
    from 0, ends are exclusive. A null or empty text holds nothing."""
    automaton = LicenceAutomaton(phrases, templates)

    @F.pandas_udf(FOUND)
    def scan(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([automaton.scan(t) for t in texts], columns=["n_words", "phrases", "spans"])

    return scan(text)


def scan_licences(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """`docs`, all rows and columns, with the column `licences` of `licences_in`
    (underscores are added if the name is taken)."""
    return docs.withColumn(unused(docs, "licences"), licences_in(F.col(text_col)))


def licence_report(docs: DataFrame) -> DataFrame:
    """One row per row of `docs` (doc_id, text): how often and where licence
    phrases stand, their labels, and the labels with those of edited or whole
    templates. The score is the largest share of a phrase or template found; 0
    without any."""
    found = docs.select("doc_id", licences_in(F.col("text")).alias("found")).select("doc_id", "found.*")
    places = F.transform("phrases", lambda p: p["start"])
    names = lambda column: F.transform(column, lambda x: x["label"])
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    shares = F.transform("spans", lambda s: s["share"])
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"),
        joined(names("phrases")).alias("base_labels"),
        joined(F.concat(names("phrases"), names("spans"))).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max(shares), F.lit(0.0))).alias("score"),
        "spans",
    )
