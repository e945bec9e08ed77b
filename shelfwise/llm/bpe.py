"""Byte-pair encoding and decoding with the vocabulary of a public tokenizer.

The input is a tokenizer file whose words are lower-cased, cut into runs of
letters, single digits and runs of other signs, and encoded byte by byte with
an end-of-word mark. Merging uses a segment tree over the ranks of all
neighbouring pairs of a word: its root names the leftmost pair of the lowest
rank, and a merge changes only the pairs around it, each a walk from leaf to
root. A word of n bytes thus takes n log n steps however long it is.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
# str.split() also splits at these four, which are not white space here.
_SEPARATORS = regex.compile("[\x1c-\x1f]")
_CHUNKS = regex.compile(r"[^\s]+")
_REMEMBERED = 250_000  # words, and as many longer strings, kept by each Python worker


def byte_signs() -> list[str]:
    """The printable character that stands for each byte in the vocabulary:
    itself where it is printable Latin-1, else the next one from U+0100 on."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    other = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(other)) for b in range(256)]


class PairRanks:
    """Segment tree over the ranks of neighbouring pairs. A leaf is
    rank * 2**bits + position, so its root is the lowest rank and, of equal
    ones, the leftmost."""

    __slots__ = ("size", "tree")

    def __init__(self, leaves: list[int], none: int):
        size = self.size = 1 << (len(leaves) - 1).bit_length()
        tree = self.tree = [none] * size + leaves + [none] * (size - len(leaves))
        for i in range(size - 1, 0, -1):
            a, b = tree[2 * i], tree[2 * i + 1]
            tree[i] = a if a < b else b

    def put(self, at: int, leaf: int) -> None:
        tree, i = self.tree, at + self.size
        tree[i] = leaf
        while i > 1:
            other = tree[i ^ 1]
            if other < leaf:
                leaf = other
            i >>= 1
            if tree[i] == leaf:
                return
            tree[i] = leaf


class WordBpe:
    """Encodes texts as the tokenizer file `definition` (its JSON
    text) says."""

    def __init__(self, definition: str):
        d = json.loads(definition)
        model = d["model"]
        if model["type"] != "BPE" or not model["end_of_word_suffix"]:
            raise ValueError("expected a BPE tokenizer with an end-of-word mark")
        self.vocab, self.end = model["vocab"], model["end_of_word_suffix"]
        pairs = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.ranks = {pair: i for i, pair in enumerate(pairs)}
        self.special = {t["content"]: t["id"] for t in d["added_tokens"]}
        self.at_special = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.signs = byte_signs()
        self.words = lru_cache(_REMEMBERED)(self._word)
        self.chunks = lru_cache(_REMEMBERED)(self._chunk)

    def merge(self, parts: list[str]) -> list[str]:
        """Merge neighbours, lowest rank first, until no pair has a rank."""
        n, ranks = len(parts), self.ranks
        if n == 1:
            return parts
        bits = n.bit_length()
        unranked = len(ranks)
        none = unranked << bits
        tree = PairRanks([ranks.get(pair, unranked) << bits | i for i, pair in enumerate(zip(parts, parts[1:]))], none)
        put, nodes = tree.put, tree.tree
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while (best := nodes[1]) < none:
            i = best & (1 << bits) - 1
            j = after[i]
            merged = parts[i] = parts[i] + parts[j]
            parts[j] = ""
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                put(j, none)
                put(i, ranks.get((merged, parts[k]), unranked) << bits | i)
            else:
                put(i, none)
            if i:
                h = before[i]
                put(h, ranks.get((parts[h], merged), unranked) << bits | h)
        return [p for p in parts if p]

    def _word(self, word: str) -> tuple[int, ...]:
        signs = [self.signs[b] for b in word.encode("utf-8", "surrogatepass")]
        signs[-1] += self.end
        return tuple([self.vocab[t] for t in self.merge(signs) if t in self.vocab])

    def _chunk(self, chunk: str) -> tuple[int, ...]:
        """Ids of a text without white space. That of a single word is the one
        already remembered for it."""
        ids: list[int] = []
        for part in self.at_special.split(chunk) if self.at_special and "<" in chunk else [chunk]:
            if part in self.special:
                ids.append(self.special[part])
                continue
            # Each capital by itself: no special form for a sigma that ends a word.
            small = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            words = _WORDS.findall(small)
            if len(words) == 1 and part is chunk:
                return self.words(words[0])
            for word in words:
                ids += self.words(word)
        return tuple(ids)

    def encode(self, text: str) -> list[int]:
        ids: list[int] = []
        for chunk in _CHUNKS.findall(text) if _SEPARATORS.search(text) else text.split():
            ids += self.chunks(chunk)
        return ids


@lru_cache(1)
def _loaded(definition: str) -> WordBpe:
    """The tokenizer of this Python worker: what it remembers serves all tasks
    that the worker runs."""
    return WordBpe(definition)


def _read(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def encode(docs: DataFrame, tokenizer_file: str, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """`docs` with the token ids of each whole text; a null text is empty. The
    column replaces one of the same name."""
    definition = docs.sparkSession.sparkContext.broadcast(_read(tokenizer_file))

    @F.pandas_udf(ArrayType(IntegerType()))
    def ids(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = _loaded(definition.value)
        for batch in texts:
            for at in range(0, len(batch), 1000):
                yield pd.Series([bpe.encode(t or "") for t in batch.iloc[at : at + 1000]], dtype=object)

    return docs.withColumn(ids_col, ids(F.col(text_col)))


def decode(docs: DataFrame, tokenizer_file: str, ids_col: str = "token_ids", text_col: str = "decoded") -> DataFrame:
    """`docs` with the text that each list of token ids stands for: the tokens
    joined by one space, unknown ids left out; a null list is empty. The column
    replaces one of the same name."""
    definition = json.loads(_read(tokenizer_file))
    tokens = {i: t for t, i in definition["model"]["vocab"].items()} | {t["id"]: t["content"] for t in definition["added_tokens"]}
    # The vocabulary as one constant array, so that decoding needs no Python.
    by_id = F.from_json(F.lit(json.dumps([tokens.get(i) for i in range(max(tokens) + 1)])), "array<string>")
    texts = F.array_join(F.transform(ids_col, lambda i: F.get(by_id, i)), " ")
    return docs.withColumn(text_col, F.coalesce(texts, F.lit("")))


def round_trip_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Per document the number and a digest of its token ids, and a digest of
    the text they decode to."""
    done = decode(encode(docs.select("doc_id", "text"), tokenizer_file).select("doc_id", "token_ids"), tokenizer_file)
    return done.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
