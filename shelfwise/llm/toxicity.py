"""Toxicity of texts by a linear-chain conditional random field.

The field gives every word of a text one of two states, plain or toxic. A
word's own evidence is a sum of weights of its features (the word and its first
3 to 6 letters, so that inflected and compound forms count too), and a weight
for each change of state carries evidence from word to word. The
forward-backward marginals say how likely each word is toxic. A document's score
weighs its three highest marginals, their sum and its length, since one doubtful
word in a long text says little; the words at or above one half are the
offending spans.

Labels are given for whole documents only. The words to learn from are
labelled by them: in a toxic document, those words are toxic that have a
feature which toxic documents hold far more often than others, beyond chance.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.columns import first_rows
from shelfwise.llm.language import held_out

_EDGES = re.compile(r"^[\W_]+|[\W_]+$")
_WORD = re.compile(r"\S+")
_REMEMBERED = 400_000


def features(word: str) -> list[str]:
    """The word without signs around it, and its beginnings."""
    word = _EDGES.sub("", word).lower()
    return [word, *(f"{word[:n]}~" for n in (3, 4, 5, 6) if len(word) > n)] if word else []


def marginals(evidence: list[np.ndarray], change: np.ndarray) -> list[np.ndarray]:
    """How likely each word of each text is toxic; see `_passes`."""
    lengths, order, e, forward, backward = _passes(evidence, change)
    odds = forward * backward
    out = np.split(odds / (1 + odds), np.cumsum(lengths)[:-1]) if len(lengths) else []
    back = np.empty(len(order), np.int64)
    back[order] = np.arange(len(order))
    return [out[i] for i in back]


def _passes(evidence: list[np.ndarray], change: np.ndarray) -> tuple[np.ndarray, ...]:
    """Forward and backward odds of the toxic state, all texts side by side.

    `change[i, j]` is the factor for state j after i. Texts are sorted by
    length, longest first, so those that still have a word at a position are
    the first ones.
    """
    order = np.argsort([-len(x) for x in evidence], kind="stable")
    lengths = np.array([len(evidence[i]) for i in order], np.int64)
    e = np.exp(np.clip(np.concatenate([np.empty(0), *(evidence[i] for i in order)]), -30, 30))
    first = np.r_[0, np.cumsum(lengths)[:-1]] if len(lengths) else lengths
    forward, backward = np.empty_like(e), np.ones_like(e)
    steps = int(lengths[0]) if len(lengths) else 0
    active = len(lengths) - np.searchsorted(lengths[::-1], np.arange(steps), side="right")
    (c00, c01), (c10, c11) = change
    odds = np.full(len(lengths), c01 / c00)
    for t, n in enumerate(active):
        at = first[:n] + t
        odds = e[at] * (odds[:n] if t == 0 else (c01 + c11 * odds[:n]) / (c00 + c10 * odds[:n]))
        forward[at] = odds
    for t in range(steps - 2, -1, -1):
        at = first[: active[t + 1]] + t
        after = e[at + 1] * backward[at + 1]
        backward[at] = (c10 + c11 * after) / (c00 + c01 * after)
    return lengths, order, e, forward, backward


def summary(p: np.ndarray) -> np.ndarray:
    """What a document's score is made of: 1, its three highest marginals, the
    logarithms of their sum over all words and of the number of words."""
    top = np.zeros(3)
    top[: min(3, p.size)] = np.sort(np.partition(p, -3)[-3:] if p.size > 3 else p)[::-1]
    return np.r_[1, top, np.log(p.sum() + 0.01), np.log(p.size + 1)]


def _weigh(rows: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method."""
    w = np.zeros(rows.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(rows @ w, -30, 30)))
        curve = (rows * (p * (1 - p))[:, None]).T @ rows + 0.1 * np.eye(len(w))
        w += np.linalg.solve(curve, rows.T @ (toxic - p) - 0.1 * w)
    return w


@dataclass
class ToxicField:
    """A fitted field: feature weights, the weight of a word without known
    features, and the factors of changes between states."""

    weights: dict[str, float]
    bias: float
    change: np.ndarray
    summing: np.ndarray = field(default_factory=lambda: np.array([-5.0, 10.0, 0, 0, 0, 0]))
    seen: dict[str, float] = field(default_factory=dict, repr=False)

    def evidence(self, text: str | None) -> np.ndarray:
        seen, words = self.seen, (text or "").split()
        new = [w for w in set(words) if w not in seen]
        if len(seen) + len(new) > _REMEMBERED:
            seen.clear()
            new = set(words)
        get = self.weights.get
        for w in new:
            seen[w] = self.bias + sum([get(f, 0.0) for f in features(w)])
        return np.fromiter(map(seen.__getitem__, words), np.float64, len(words))

    def tag(self, texts: list[str | None]) -> tuple[list[float], list[list[dict]]]:
        """Per text its score and toxic spans; a text without words has score 0."""
        scores, spans = [], []
        for at in range(0, len(texts), 2048):
            part = texts[at : at + 2048]
            for text, p in zip(part, marginals([self.evidence(t) for t in part], self.change)):
                scores.append(float(1 / (1 + np.exp(-summary(p) @ self.summing))) if p.size else 0.0)
                toxic = set(np.flatnonzero(p >= 0.5).tolist())
                found = enumerate(_WORD.finditer(text)) if toxic else ()
                spans.append([{"start": m.start(), "end": m.end()} for i, m in found if i in toxic])
        return scores, spans


def _independent(texts: list[np.ndarray], n_words: int) -> np.ndarray:
    """In how many texts each word occurs, counting texts once that have it
    between the same two neighbours, so that copies of a text add nothing."""
    around = [np.empty((3, 0), np.int64)]
    for words in texts:
        word, at = np.unique(words, return_index=True)
        padded = np.r_[-1, words, -1]
        around.append(np.stack([padded[at], word, padded[at + 2]]))
    return np.bincount(np.unique(np.concatenate(around, axis=1), axis=1)[1], minlength=n_words)


def _telling(words: list[str], toxic: np.ndarray, plain: np.ndarray) -> dict[str, int]:
    """Features that words of toxic texts have more often than chance explains,
    numbered. `toxic` and `plain` count the words. The likelihood ratio of the
    two rates must be so large that less than one feature would reach it by
    accident."""
    names: dict[str, int] = {}
    for i in np.flatnonzero(toxic):
        for f in features(words[i]):
            names.setdefault(f, len(names))
    k1, k0 = np.zeros(len(names)), np.zeros(len(names))
    for i, word in enumerate(words):
        for f in features(word):
            if (at := names.get(f)) is not None:
                k1[at] += toxic[i]
                k0[at] += plain[i]
    n1, n0 = max(1, toxic.sum()), max(1, plain.sum())
    expected = (k0 + k1) / (n0 + n1)
    with np.errstate(divide="ignore", invalid="ignore"):
        ratio = 2 * (k1 * np.log(k1 / (n1 * expected)) + np.where(k0 > 0, k0 * np.log(k0 / (n0 * expected)), 0))
    found = (ratio > 2 * np.log(max(2, len(names)))) & (k1 / n1 > 10 * k0 / n0)
    return {f: i for i, f in enumerate(f for f, i in names.items() if found[i])}


def train(texts: list[str], toxic: np.ndarray, rounds: int = 40, window: int = 256) -> ToxicField:
    """Fit the field to texts and their labels by gradient ascent on the
    likelihood of the labelled words, read in stretches of `window` words."""
    number: dict[str, int] = {}
    sequences = [np.array([number.setdefault(w, len(number)) for w in t.split()], np.int64) for t in texts]
    words = list(number)
    counts = [_independent([s for s, t in zip(sequences, toxic) if t == label], len(words)) for label in (True, False)]
    telling = _telling(words, *counts)
    if not telling:
        return ToxicField({}, -20.0, np.ones((2, 2)))
    of_word = [[telling[f] for f in features(w) if f in telling] for w in words]
    pair_word = np.repeat(np.arange(len(words)), [len(f) for f in of_word])
    pair_feature = np.array([f for fs in of_word for f in fs], np.int64)
    is_telling = np.array([bool(f) for f in of_word])

    parts = [(s[i : i + window], t) for s, t in zip(sequences, toxic) for i in range(0, len(s), window)]
    parts.sort(key=lambda x: -len(x[0]))
    lengths = np.array([len(x) for x, _ in parts])
    flat = np.concatenate([x for x, _ in parts])
    label = (is_telling[flat] & np.repeat([bool(t) for _, t in parts], lengths)).astype(np.int64)
    later = np.delete(np.arange(flat.size), np.r_[0, np.cumsum(lengths)[:-1]])
    seen_change = np.bincount(2 * label[later - 1] + label[later], minlength=4)

    size = len(telling)
    theta = np.r_[np.zeros(size), -4.0, np.zeros(4)]  # features, bias, changes
    speed = np.zeros_like(theta)
    for _ in range(rounds):
        score = theta[size] + np.bincount(pair_word, theta[pair_feature], len(words))
        change = np.exp(theta[size + 1 :]).reshape(2, 2)
        _, _, e, forward, backward = _passes([score[x] for x, _ in parts], change)
        odds = forward * backward
        miss = label - odds / (1 + odds)
        # Expected changes, from the odds before and after each step.
        before, after = forward[later - 1], e[later] * backward[later]
        joint = np.stack([np.full_like(before, change[0, 0]), after * change[0, 1], before * change[1, 0], before * after * change[1, 1]])
        expected = (joint / joint.sum(0)).sum(1)
        by_word = np.bincount(flat, miss, len(words))
        gradient = np.r_[np.bincount(pair_feature, by_word[pair_word], size), miss.sum(), seen_change - expected]
        gradient -= 0.1 * theta
        speed += gradient**2
        theta += gradient / np.sqrt(speed + 1e-9)
    model = ToxicField(dict(zip(telling, theta[:size].tolist())), float(theta[size]), np.exp(theta[size + 1 :]).reshape(2, 2))
    full = [(i, t) for i, t in enumerate(texts) if t.split()]
    found = marginals([model.evidence(t) for _, t in full], model.change)
    model.summing = _weigh(np.stack([summary(p) for p in found]), toxic[[i for i, _ in full]].astype(float))
    model.seen.clear()
    return model


def fit(docs: DataFrame, labels: DataFrame, toxic: int = 600, plain: int = 1800) -> ToxicField:
    """Fit on at most `toxic` toxic and `plain` other documents, chosen by a
    hash of their id. Rows without text or label are left out, and a document
    that any label row calls toxic is toxic."""
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    usable = docs.where(F.col("text").isNotNull()).select("doc_id").distinct().join(known, "doc_id")
    ranked = first_rows(usable, "toxic", [F.xxhash64("doc_id"), F.col("doc_id")], max(toxic, plain))
    chosen = ranked.where(F.col("n") <= F.when(F.col("toxic") == 1, toxic).otherwise(plain))
    # Small enough to send to all tasks: the two numbers bound it.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", "toxic")), "doc_id").where(F.col("text").isNotNull())
    sample = rows.toPandas().sort_values(["doc_id", "text"])
    return train(sample["text"].to_list(), sample["toxic"].to_numpy() == 1)


def tagged(docs: DataFrame, model: ToxicField, text_col: str = "text") -> Column:
    """A struct column (score, spans) for each row's whole text: spans are the
    toxic words as [start, end) in characters. A null text is empty, and an
    empty text has score 0."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("score double, spans array<struct<start:int,end:int>>")
    def tag(texts: pd.Series) -> pd.DataFrame:
        score, spans = shared.value.tag(texts.to_list())
        return pd.DataFrame({"score": np.array(score, float), "spans": pd.Series(spans, dtype=object)})

    return tag(F.col(text_col))


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled
    ones, with the toxic words found in it."""
    apart = held_out("doc_id", 5, 0)
    model = fit(docs.where(~apart), labels.where(~apart))
    found = docs.select("doc_id", apart.alias("held_out"), tagged(docs, model).alias("found"))
    score = F.col("found.score")
    return found.select(
        "doc_id", "held_out", score.alias("score"), (score >= 0.5).cast("int").alias("predicted"), F.col("found.spans").alias("spans")
    )
