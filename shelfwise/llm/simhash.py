"""Near-duplicate documents by SimHash.

A document's fingerprint is 64 bits: bit i is set if it is set in over half
of the hashes of the document's word shingles. Documents whose fingerprints
differ in few bits are near copies.

Finding those pairs: a fingerprint is cut into 32 segments of two bits, and
each segment is replaced by its number of set bits (0 to 2). Flipping one bit
moves one of these counts by one, so the Manhattan distance of two count
vectors never exceeds the number of differing bits. If that distance is at
most 4, one half of the vector (16 counts) is at most 2 apart, and two points
at most 2 apart on a grid have a common point at most one step from both. Each
distinct fingerprint is therefore put on the grid point of either half and on
its direct neighbours; only fingerprints that meet on a point are compared,
bit by bit. No pair within the bound is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from shelfwise.llm.columns import unused
from shelfwise.operators.graph import connected_components
from shelfwise.session import materialise

SEED = 42
_COUNTS = np.uint64(0x5555555555555555)  # the low bit of each two-bit segment
_SMALL_RUN = 16


def simhash(text: bytes | None, shingle: int = 4) -> int:
    """The fingerprint of one UTF-8 text as a signed 64-bit number.

    A-Z count as lower case, words end at ASCII white space, and a shingle is
    `shingle` words joined by one space; a text of fewer words is one shingle.
    A text without words, or null, has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle]), SEED) for i in range(n)), np.uint64, n
    )
    counts = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):  # a block of hashes at a time: long texts need no more memory
        block = hashes[at : at + (1 << 16)].astype("<u8", copy=False)
        counts += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4) -> DataFrame:
    """(id_col, fp) of every row."""

    @F.pandas_udf(LongType())
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    return docs.select(F.col(id_col), of(F.col(text_col).cast("binary")).alias("fp"))


def _on_grid(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each fingerprint with the grid points, of either half, on which it
    looks for others: its own and those one step away."""
    for batch in batches:
        fp = batch["fp"].to_numpy(np.int64)
        x = fp.view(np.uint64)
        counts = (x & _COUNTS) + ((x >> np.uint64(1)) & _COUNTS)
        for half in (0, 1):
            own = ((counts >> np.uint64(32 * half)) & np.uint64(0xFFFFFFFF)).astype(np.int64) | (half << 32)
            points, fps = [own], [fp]
            for segment in range(16):
                count = (own >> (2 * segment)) & 3
                for step, can in ((1, count < 2), (-1, count > 0)):
                    points.append(own[can] + (step << (2 * segment)))
                    fps.append(fp[can])
            yield pd.DataFrame({"point": np.concatenate(points), "fp": np.concatenate(fps)})


def _tree_links(fps: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what is within `max_bits` of each other, one per
    fingerprint at most: a search that visits every fingerprint once, so a
    large group of near copies yields no list of all its pairs."""
    left, a, b = fps, [], []
    while left.size:
        todo, left = [left[:1]], left[1:]
        while todo and left.size:
            for one in todo.pop():
                near = np.bitwise_count(left ^ one) <= max_bits
                if near.any():
                    hit, left = left[near], left[~near]
                    a.append(np.full(hit.size, one))
                    b.append(hit)
                    todo.append(hit)
    none = np.empty(0, np.uint64)
    return np.concatenate([none, *a]), np.concatenate([none, *b])


def _links(point: np.ndarray, fps: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links among fingerprints that share a grid point."""
    order = np.argsort(point, kind="stable")
    point, fps = point[order], fps[order]
    start = np.flatnonzero(np.r_[True, point[1:] != point[:-1]])
    length = np.diff(np.r_[start, point.size])
    a, b = [], []
    for s, n in zip(start[length > _SMALL_RUN], length[length > _SMALL_RUN]):
        x, y = _tree_links(fps[s : s + n], max_bits)
        a.append(x)
        b.append(y)
    end = np.repeat(start + length, length)
    rows = np.flatnonzero(np.repeat((length > 1) & (length <= _SMALL_RUN), length))
    for step in range(1, _SMALL_RUN):
        rows = rows[rows + step < end[rows]]
        near = rows[np.bitwise_count(fps[rows] ^ fps[rows + step]) <= max_bits]
        a.append(fps[near])
        b.append(fps[near + step])
    return np.concatenate(a), np.concatenate(b)


def fingerprint_links(distinct: DataFrame, max_bits: int = 4) -> DataFrame:
    """(a, b): links that connect all fingerprints of the column `fp` (each
    value once) that differ in at most `max_bits` (4 or fewer) bits, directly
    or through others."""
    if not 0 <= max_bits <= 4:
        raise ValueError("the grid finds fingerprints at most 4 bits apart")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = [(x["point"].to_numpy(np.int64), x["fp"].to_numpy(np.int64)) for x in batches]
        if kept:
            a, b = _links(np.concatenate([x[0] for x in kept]), np.concatenate([x[1] for x in kept]).view(np.uint64), max_bits)
            pairs = pd.DataFrame({"a": np.minimum(a, b).view(np.int64), "b": np.maximum(a, b).view(np.int64)})
            yield pairs.drop_duplicates()

    grid = distinct.select("fp").mapInPandas(_on_grid, "point long, fp long")
    return grid.repartition("point").mapInPandas(compare, "a long, b long").distinct()


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, max_bits: int = 4
) -> DataFrame:
    """(id_col, fp, component_id) of every row.

    component_id is the smallest id reachable over links between fingerprints
    that differ in at most `max_bits` bits, the row's own included. Texts
    without words share fingerprint 0. Repeated rows get equal results. Rows
    with a null id take no part in naming a component; it is null only where
    no row of it has an id.
    """
    prints = materialise(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    # One row per distinct fingerprint, named by its smallest id: copies are
    # summed up before anything is compared.
    distinct = materialise(prints.groupBy("fp").agg(F.min(id_col).alias("rep")), "fingerprints")
    links = fingerprint_links(distinct, max_bits)
    ends = links.join(distinct.select(F.col("fp").alias("a"), F.col("rep").alias("rep_a")), "a").join(
        distinct.select(F.col("fp").alias("b"), F.col("rep").alias("rep_b")), "b"
    )
    parts = connected_components(ends, "rep_a", "rep_b")
    named = distinct.join(parts, F.col("rep") == F.col("node"), "left").select(
        "fp", F.coalesce("component", "rep").alias("component_id")
    )
    return prints.join(named, "fp").select(id_col, "fp", "component_id")


def keep_one_of_each(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, max_bits: int = 4
) -> DataFrame:
    """The rows of `docs`, all columns, without near copies: of each group the
    row with the smallest id stays. Rows without an id stay."""
    found = near_duplicates(docs, id_col, text_col, shingle, max_bits)
    key = unused(docs, "dropped")
    dropped = found.where(F.col(id_col) != F.col("component_id")).select(F.col(id_col).alias(key)).distinct()
    return docs.join(dropped.hint("shuffle_hash"), F.col(id_col) == F.col(key), "left_anti")
