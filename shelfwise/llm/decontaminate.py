"""Test items that leaked into training texts, verbatim or edited.

Texts and test items are joined on seeds: three words of four in a row, with at
most one left out, so that a seed outlives an edit beside it. Each stretch of an
item is looked up by its rarest seeds, as stock phrases say little. Where a pair
meets, a Smith-Waterman alignment of words finds the stretch of the text most
like the item and scores it: 1 for a verbatim copy, less for each word replaced,
added or left out.
"""

from __future__ import annotations

import re
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.columns import may_be_in, unused
from shelfwise.session import materialise

# ASCII signs other than letters and digits become spaces.
_PLAIN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
_SIGNS = re.compile(r"[\u00a0-\u00bf\u2000-\u200a\u2010-\u206f\u3000-\u303f\uff00-\uff0f\uff1a-\uff20]")
# Thai to Lao, Burmese, Khmer, kana and Han are written without spaces: each
# character counts as a word.
_UNSPACED = re.compile(r"([\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff])")
_EDIT = 1 / 3  # what a replaced, added or missing word costs; an equal one earns 1
_SHAPES = (0, 1, 2), (0, 1, 3), (0, 2, 3)  # the words of a seed
_FILTER_BITS = 27  # 16 MB for any number of test items


def words(text: str | None) -> np.ndarray:
    """Lower-case words, each as a 32-bit number."""
    text = (text or "").lower()
    if not text.isascii():
        text = _UNSPACED.sub(r" \1 ", _SIGNS.sub(" ", text))
    found = text.encode("utf-8", "surrogatepass").translate(_PLAIN).split()
    return np.fromiter(map(crc32, found), np.uint32, len(found))


def seeds(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each seed of a word sequence and the place where it starts. Fewer than
    three words are one seed, which only an equally short sequence has."""
    n = numbers.astype(np.uint64)
    if n.size < 3:
        shapes = [tuple(range(n.size))] if n.size else []
    else:
        shapes = [s for s in _SHAPES if s[-1] < n.size]
    keys, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for shape in shapes:
        key = np.full(n.size - shape[-1], len(shape), np.uint64)
        for i in shape:
            key = (key ^ n[i : i + key.size]) * np.uint64(0x9E3779B97F4A7C15)
            key ^= key >> np.uint64(29)
        keys.append(key)
        places.append(np.arange(key.size))
    return np.concatenate(keys).view(np.int64), np.concatenate(places)


def align(item: np.ndarray, text: np.ndarray) -> float:
    """Best local alignment of two word sequences, as a share of what the item
    scores against itself."""
    steps = np.arange(text.size + 1) * _EDIT
    row, best = np.zeros(text.size + 1), 0.0
    for word in item:
        fresh = np.maximum(row - _EDIT, 0)
        np.maximum(fresh[1:], row[:-1] + np.where(text == word, 1, -_EDIT), out=fresh[1:])
        row = np.maximum.accumulate(fresh + steps) - steps  # words of the text left out
        best = max(best, row.max())
    return round(float(best) / item.size, 9)


class Passage:
    """A whole text, ready to be compared with test items."""

    def __init__(self, text: str | None):
        self.words = words(text)
        keys, places = seeds(self.words)
        order = np.argsort(keys, kind="stable")
        self.keys, self.places = keys[order], places[order]

    def score(self, item: np.ndarray, least: float) -> float:
        """The best alignment of `item` near any shared seed; 0 if it is below
        `least`. An item of one or two words must be the whole text."""
        if item.size < 3:
            return float(np.array_equal(item, self.words))
        keys, offsets = seeds(item)
        keys, first = np.unique(keys, return_index=True)
        low, high = np.searchsorted(self.keys, keys), np.searchsorted(self.keys, keys, "right")
        met = high - low
        at = np.arange(met.sum()) + np.repeat(low - np.cumsum(met) + met, met)
        begins = np.unique(self.places[at] - np.repeat(offsets[first], met))
        slack, enough = item.size // 4 + 5, (least - 1e-9) * item.size
        # A score is at most the share of the item's words that are there.
        known = np.r_[0, np.cumsum(np.isin(self.words, item))]
        until = lambda place: known[np.clip(place, 0, self.words.size)]
        begins = begins[until(begins + item.size + 2 * slack) - until(begins - slack) >= enough]
        best, reach = 0.0, None
        for begin in begins.tolist():
            if best >= 1 or reach is not None and begin <= reach:  # within the stretch just compared
                continue
            reach = begin + slack
            stretch = self.words[max(0, begin - slack) : reach + item.size + slack]
            if np.isin(item, stretch).sum() >= enough:
                best = max(best, align(item, stretch))
        return best if best >= least else 0.0


def _item_seeds(batches):
    """(item, key, at, taken) for each distinct seed of each item; `taken` is how
    many seeds each stretch of eight words is looked up by."""
    for b in batches:
        for item, text in zip(b["item"], b["text"]):
            found = words(text)
            keys, places = seeds(found)
            keys, first = np.unique(keys, return_index=True)
            taken = max(4, 24 // max(1, -(-found.size // 8)))
            yield pd.DataFrame({"item": item, "key": keys, "stretch": places[first] // 8, "taken": taken})


def _filter(keys: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with two bits per key."""
    page, mask = 1 << 15, (1 << _FILTER_BITS) - 1
    places = F.explode(F.array(F.col("key").bitwiseAND(mask), F.shiftrightunsigned("key", _FILTER_BITS).bitwiseAND(mask)))
    pages = keys.select(places.alias("p")).groupBy(F.floor(F.col("p") / page).alias("page")).agg(
        F.bitmap_construct_agg(F.col("p") % page).alias("bits")
    )
    bits = np.zeros((1 << _FILTER_BITS) // 8, np.uint8)
    for r in pages.toLocalIterator():
        bits[r["page"] * page // 8 :][: page // 8] = np.frombuffer(r["bits"], np.uint8)
    return bits


def _known_seeds(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """(doc_id, key): the distinct seeds of each text that test items may have."""
    shared, mask = docs.sparkSession.sparkContext.broadcast(_filter(keys)), np.int64((1 << _FILTER_BITS) - 1)

    def search(batches):
        bits = shared.value
        has = lambda p: (bits[p >> 3] >> (p & 7).astype(np.uint8)) & 1 == 1
        for b in batches:
            found = []
            for text in b["text"]:
                key = seeds(words(text))[0]
                key = key[has(key & mask)]
                found.append(np.unique(key[has((key >> _FILTER_BITS) & mask)]))
            ids = b["doc_id"].repeat([k.size for k in found])
            yield pd.DataFrame({"doc_id": ids.to_numpy(), "key": np.concatenate(found) if found else []})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.where("doc_id is not null").select("doc_id", "text").mapInPandas(search, f"doc_id {kind}, key long")


def leaked_items(docs: DataFrame, benchmark: DataFrame, least: float = 0.6, items_at_once: int = 64) -> DataFrame:
    """(doc_id, item_id, score) for each test item found in a text with a score
    of at least `least`.

    Both tables have a text column besides their id; a null text is empty, and an
    empty item is never found. Items of one or two words are found only in texts
    that have no other words. Rows without a doc_id are left out, and repeated rows
    give one result. Of texts that share an id, the best score counts. A text is compared with
    `items_at_once` candidates at a time, however many it has.
    """
    named = benchmark.select("item_id", "text", F.xxhash64("text").alias("item")).where("text is not null").distinct()
    items = named.select("item", "text").distinct()
    sought = materialise(items.mapInPandas(_item_seeds, "item long, key long, stretch long, taken int"), "item_seeds")
    held = materialise(_known_seeds(docs, sought.select("key")), "text_seeds")

    rarest = Window.partitionBy("item", "stretch").orderBy("count", "key")
    ranked = sought.join(held.groupBy("key").count(), "key").withColumn("rank", F.row_number().over(rarest))
    chosen = ranked.where("rank <= taken").select("item", "key")
    pairs = materialise(held.join(chosen, "key").select("doc_id", "item").distinct(), "leak_candidates")

    turn = F.floor((F.row_number().over(Window.partitionBy("doc_id").orderBy("item")) - 1) / items_at_once)
    turns = pairs.withColumn("turn", turn).join(items, "item").groupBy(F.col("doc_id").alias("_id"), "turn")
    turns = turns.agg(F.collect_list("item").alias("items"), F.collect_list("text").alias("item_texts"))
    pages, page, may_hold = may_be_in(pairs.select(F.col("doc_id").alias("id")), F.col("doc_id"))
    texts = docs.select("doc_id", "text").join(F.broadcast(pages), page == F.col("_page")).where(may_hold)
    both = texts.join(turns, F.col("doc_id") == F.col("_id")).select("doc_id", "text", "items", "item_texts")

    def compare(batches):
        for b in batches:
            hits = []
            for doc, text, ids, item_texts in b.itertuples(index=False):
                passage = Passage(text)
                hits += [(doc, i, s) for i, t in zip(ids, item_texts) if (s := passage.score(words(t), least))]
            yield pd.DataFrame(hits, columns=["doc_id", "item", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = both.mapInPandas(compare, f"doc_id {kind}, item long, score double")
    return found.join(named.select("item", "item_id"), "item").groupBy("doc_id", "item_id").agg(F.max("score").alias("score"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, least: float = 0.6) -> DataFrame:
    """The rows of `docs`, all columns, that hold no test item. Rows without an
    id stay."""
    key = unused(docs, "leaked")
    leaks = leaked_items(docs, benchmark, least).select(F.col("doc_id").alias(key)).distinct()
    return docs.join(leaks.hint("shuffle_hash"), F.col("doc_id") == F.col(key), "left_anti")
