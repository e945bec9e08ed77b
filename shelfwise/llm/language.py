"""Language identification by nearest centroid.

A text is the vector of its letter n-grams (1 to 3 letters, lower case, hashed
to a fixed number of places), weighted by TF-IDF and scaled to length 1. Each
language has several centroids, found by clustering its training texts, so a
language may have several ways of writing. A text belongs to the language of
the centroid nearest by cosine. It is rejected if it is farther from every
centroid than nearly all stretches of training texts of its length were from
theirs: the shorter a text, the less it resembles its own language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.columns import first_rows

UNKNOWN = "und"
_PLACES = 1 << 13
_BLOCK = 1 << 18
_LENGTHS = 1 << np.arange(12)  # the length classes of texts, by their least number of characters


def ngram_counts(text: str | None) -> np.ndarray:
    """Hashed counts of a whole text's n-grams. Whatever is no letter counts as
    a space; a text without letters has no n-grams."""
    counts = np.zeros(_PLACES, np.float32)
    text = (text or "").lower()
    for at in range(0, len(text), _BLOCK):  # with the two characters before, so that no n-gram is cut
        signs = np.frombuffer(text[max(0, at - 2) : at + _BLOCK].encode("utf-32-le", "surrogatepass"), np.uint32)
        signs = np.where(_is_letter(signs), signs, np.uint32(32))
        keep = np.r_[True, (signs[1:] != 32) | (signs[:-1] != 32)]
        x = signs[keep] * np.uint32(2654435761)
        if not (signs != 32).any():
            continue
        two = (x[1:] ^ (x[:-1] >> np.uint32(3))) * np.uint32(2246822519)
        three = (two[1:] ^ (x[:-2] >> np.uint32(7))) * np.uint32(3266489917)
        for grams in (x, two, three):
            counts += np.bincount(grams >> np.uint32(19), minlength=_PLACES).astype(np.float32)
    return counts


_LETTER = np.array([chr(i).isalpha() for i in range(0x3000)])


def _is_letter(signs: np.ndarray) -> np.ndarray:
    """Below U+3000 by the character's kind; nearly all above are letters."""
    return np.where(signs < len(_LETTER), _LETTER[np.minimum(signs, len(_LETTER) - 1)], signs < 0x1F000)


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


@dataclass
class Centroids:
    """A fitted classifier: one row of `centres` per centroid, and the least
    similarity for each of `_LENGTHS`."""

    idf: np.ndarray
    centres: np.ndarray
    languages: list[str]
    least: np.ndarray

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        x = np.log1p(counts) * self.idf
        return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)

    def classify(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, cosine to the nearest centroid, and whether rejected."""
        known = np.array([has_letter(t) for t in texts], bool)
        names, score, least = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts)), np.zeros(len(texts))
        for at in range(0, len(texts), 256):
            rows = at + np.flatnonzero(known[at : at + 256])
            if rows.size and self.languages:
                counts = np.stack([ngram_counts(texts[i]) for i in rows])
                near = self.vectors(counts) @ self.centres.T
                length = counts.sum(1) / 3 + 1  # n characters have 3 n - 3 n-grams
                least[rows] = self.least[np.searchsorted(_LENGTHS, length, "right") - 1]
                names[rows] = np.array(self.languages, object)[near.argmax(1)]
                score[rows] = np.clip(near.max(1), 0, 1)
        return list(names), score, ~known | (score < least) | (not self.languages)


def _cluster(x: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """k-means by cosine, from centres drawn at random. Centres that fewer than
    one in twenty texts are nearest to are left out: they stand for odd texts,
    not for a way of writing."""
    centres = x[rng.choice(len(x), min(k, len(x)), replace=False)]
    for _ in range(20):
        own = (x @ centres.T).argmax(1)
        sums = np.stack([x[own == c].sum(0) if (own == c).any() else centres[c] for c in range(len(centres))])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    share = np.bincount((x @ centres.T).argmax(1), minlength=len(centres)) / len(x)
    return centres[share >= min(0.05, share.max())]


def _stretches(texts: list[str], length: int) -> list[str]:
    """The start, middle and end of each text that is long enough."""
    cut = [t[at : at + length] for t in texts if len(t) >= length for at in sorted({0, (len(t) - length) // 2, len(t) - length})]
    return [t for t in cut if has_letter(t)]


def fit(
    labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", per_language: int = 300, clusters: int = 4, seed: int = 5
) -> Centroids:
    """Fit on a sample of at most `per_language` texts of each language, chosen
    by a hash of the text. Rows without text or language are left out; without
    any labelled row, every text is rejected."""
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text is not null and lang is not null")
    # Chosen by hash alone; only the chosen texts are read again. Their number
    # is bounded by `per_language`, so the choice can be sent to all tasks.
    hashes = rows.select("lang", F.xxhash64("text").alias("h")).distinct()
    chosen = first_rows(hashes, "lang", [F.col("h")], per_language).select("lang", "h")

    longest = 2 * int(_LENGTHS[-1])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            b = b[[has_letter(t) for t in b["text"]]]
            counts = [ngram_counts(t).tobytes() for t in b["text"]]
            middle = [t[max(0, len(t) - longest) // 2 :][:longest] for t in b["text"]]
            yield pd.DataFrame({"lang": b["lang"], "h": b["h"], "counts": counts, "middle": middle})

    texts = rows.withColumn("h", F.xxhash64("text")).join(F.broadcast(chosen), ["lang", "h"], "left_semi")
    sample = texts.select("text", "lang", "h").mapInPandas(count, "lang string, h long, counts binary, middle string").dropDuplicates(["lang", "h"]).toPandas()
    if sample.empty:
        return Centroids(np.ones(_PLACES, np.float32), np.zeros((0, _PLACES), np.float32), [], np.zeros(len(_LENGTHS)))
    sample = sample.sort_values(["lang", "h"])
    counts = np.stack([np.frombuffer(c, np.float32) for c in sample["counts"]])
    idf = np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))).astype(np.float32) + 1
    model = Centroids(idf, np.zeros((0, _PLACES), np.float32), [], np.zeros(len(_LENGTHS)))
    x, rng, nearest = model.vectors(counts), np.random.default_rng(seed), [[] for _ in _LENGTHS]
    for lang, rows_of in sample.reset_index(drop=True).groupby("lang").groups.items():
        own = x[rows_of.to_numpy()]
        centres = _cluster(own, clusters, rng)
        for found, length in zip(nearest, _LENGTHS.tolist()):
            if parts := _stretches(sample["middle"].iloc[rows_of].to_list(), length):
                found.append((model.vectors(np.stack([ngram_counts(t) for t in parts])) @ centres.T).max(1))
        model.centres = np.vstack([model.centres, centres])
        model.languages += [lang] * len(centres)
    # What all but one in a hundred stretches of a length reach. A length that
    # no training text has takes over from the next shorter one.
    least = [np.quantile(np.concatenate(found), 0.01) if found else 0.0 for found in nearest]
    model.least = np.maximum.accumulate(least)
    return model


def identified(docs: DataFrame, model: Centroids, text_col: str = "text") -> Column:
    """A struct column (lang, score, rejected) for each row's whole text. A text
    that is null or has no letter is `und`, with score 0, and rejected."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double, rejected boolean")
    def classify(texts: pd.Series) -> pd.DataFrame:
        lang, score, rejected = shared.value.classify(texts.to_list())
        return pd.DataFrame({"lang": lang, "score": score, "rejected": rejected})

    return classify(F.col(text_col))


def held_out(id_col: str, parts: int, part: int) -> Column:
    """Whether a row is set aside for testing, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % parts == part, F.lit(False))


def predicted_languages(docs: DataFrame) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    apart = held_out("doc_id", 4, 2)
    model = fit(docs.where(~apart))
    found = docs.select("doc_id", apart.alias("held_out"), identified(docs, model).alias("found"))
    return found.select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"), F.col("found.rejected").alias("rejected")
    )


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """The rows of `docs`, all columns, whose text is in one of the languages
    that the column `lang` names."""
    return docs.where(~identified(docs, fit(docs))["rejected"])
