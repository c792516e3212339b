"""Find benchmark items inside documents: SimHash fingerprints of item-sized windows, then exact verification.

Each item is compared with windows of its own number of words that share a shingle with it. Those whose
64-bit fingerprint is within the radius of the item's are candidates; the fingerprint is cut into four blocks, and of two
fingerprints within the radius at least one block differs in no more than a quarter of it, so that
testing blocks first loses none. Candidates are then compared exactly by the weighted Jaccard
similarity of their five-word shingles, weighted by how often each occurs.

A window that shares no shingle with an item has similarity 0, so nothing is lost by fingerprinting only
windows around a shared shingle. The radius is wide enough that the fingerprints lose no match either.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.words import shingles, slices, split_words

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# At similarity 0.8 fingerprints differ in 10 bits on average, standard deviation 3: this is six of them more.
RADIUS = 28
BLOCKS = 4
# Items sent to the executors at once; a larger benchmark is compared in several rounds.
ITEMS_AT_ONCE = 20_000


class Items(NamedTuple):
    """Benchmark items: fingerprint, and for each shingle (sorted) the items that have it and how often."""

    ids: list
    sizes: np.ndarray
    fingerprints: np.ndarray
    shingle: np.ndarray
    item: np.ndarray
    count: np.ndarray


def _bit_sums(hashes: np.ndarray) -> np.ndarray:
    """Running counts of set bits, one column a bit, with a first row of zeros."""
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
    return np.concatenate([np.zeros((1, 64), dtype=np.int32), np.cumsum(bits, axis=0, dtype=np.int32)])


def _fingerprints(sums: np.ndarray, start: np.ndarray, size: int) -> np.ndarray:
    """SimHash of the windows of `size` shingles: each bit is the majority of the shingles' bits."""
    majority = 2 * (sums[start + size] - sums[start]) > size
    return np.packbits(majority, axis=1).view(np.uint64).ravel()


def within_radius(fingerprints: np.ndarray, item: np.uint64, radius: int = RADIUS) -> np.ndarray:
    """Positions of the fingerprints that differ from the item's in at most `radius` bits."""
    apart = (fingerprints ^ item).view(np.uint16).reshape(-1, BLOCKS)
    near = np.flatnonzero((np.bitwise_count(apart) <= radius // BLOCKS).any(axis=1))
    return near[np.bitwise_count(apart[near]).sum(axis=1) <= radius]


def prepare(items: pd.DataFrame) -> Items:
    """Items (item_id, text) with fewer words than a shingle are left out: they cannot be told from chance."""
    words = split_words(items["text"].tolist())
    long_enough = np.diff(words.first) >= SHINGLE_WORDS
    items = items[long_enough]
    hashes, first = shingles(split_words(items["text"].tolist()), SHINGLE_WORDS)
    owner = np.repeat(np.arange(len(items)), np.diff(first))
    pairs = pd.DataFrame({"shingle": hashes, "item": owner}).value_counts(sort=False).reset_index()
    pairs = pairs.sort_values(["shingle", "item"])
    prints = [_fingerprints(_bit_sums(hashes[a:b]), np.array([0]), b - a)[0] for a, b in zip(first, first[1:])]
    return Items(items["item_id"].tolist(), np.diff(first), np.array(prints, dtype=np.uint64),
                 pairs["shingle"].to_numpy(np.uint64), pairs["item"].to_numpy(), pairs["count"].to_numpy())


def _best_window(hashes: np.ndarray, sums: np.ndarray, items: Items, item: int, at: np.ndarray,
                 entry: np.ndarray) -> tuple[float, int, int] | None:
    """The most similar window for one item that shares the shingles `entry` at the positions `at`."""
    size = min(items.sizes[item], len(hashes))
    near = np.zeros(len(hashes) + 1, dtype=np.int32)
    np.add.at(near, np.maximum(at - size + 1, 0), 1)
    np.add.at(near, np.minimum(at, len(hashes) - size) + 1, -1)
    start = np.flatnonzero(np.cumsum(near)[:len(hashes) - size + 1] > 0)
    best = None
    for s in start[within_radius(_fingerprints(sums, start, size), items.fingerprints[item])]:
        own = entry[np.searchsorted(at, s):np.searchsorted(at, s + size)]
        shared, n = np.unique(own, return_counts=True)
        common = np.minimum(n, items.count[shared]).sum()
        similarity = common / (size + items.sizes[item] - common)
        if similarity >= SIMILARITY - 1e-9 and (best is None or similarity > best[0]):
            best = float(similarity), int(s), int(s + size)
    return best


def find_items(texts: list[str | None], items: Items) -> list[tuple[int, int, float, int, int]]:
    """(text, item, similarity, start, end) for every text and item that match; offsets in code points."""
    found = []
    if not len(items.shingle):
        return found
    for part in slices(texts):
        words = split_words(texts[part])
        hashes, first = shingles(words, SHINGLE_WORDS)
        lo = np.searchsorted(items.shingle, hashes)
        hit = np.flatnonzero(items.shingle[np.minimum(lo, len(items.shingle) - 1)] == hashes)
        text_of_hit = np.searchsorted(first, hit, side="right") - 1
        for t in np.unique(text_of_hit):
            own = hashes[first[t]:first[t + 1]]
            here = hit[text_of_hit == t]
            a, b = lo[here], np.searchsorted(items.shingle, hashes[here], side="right")
            entry = np.repeat(a, b - a) + np.arange((b - a).sum()) - np.repeat(np.cumsum(b - a) - (b - a), b - a)
            at, item = np.repeat(here - first[t], b - a), items.item[entry]
            sums = _bit_sums(own)
            for i in np.unique(item):
                best = _best_window(own, sums, items, i, at[item == i], entry[item == i])
                if best:
                    last = min(words.first[t] + best[2] + SHINGLE_WORDS - 2, words.first[t + 1] - 1)
                    found.append((part.start + int(t), int(i), best[0],
                                  int(words.start[words.first[t] + best[1]] - words.offset[t]),
                                  int(words.end[last] - words.offset[t])))
    return found


def _rounds(benchmark: DataFrame) -> Iterator[Items]:
    """The different items, a bounded number at a time."""
    items = benchmark.select("item_id", "text").where("text IS NOT NULL").distinct()
    rounds = max(1, math.ceil(items.count() / ITEMS_AT_ONCE))
    for r in range(rounds):
        yield prepare(items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(rounds)) == r).toPandas())


def benchmark_passages(spark: SparkSession, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, similarity, start_char, end_char): the best match of every item in every document.

    Items with fewer than five words and missing texts match nothing. Repeated documents give repeated rows.
    """
    id_types = docs.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()
    schema = "doc_id {}, item_id {}, similarity double, start_char long, end_char long".format(*id_types)
    out = None
    for items in _rounds(benchmark):
        sent = spark.sparkContext.broadcast(items)

        def search(batches: Iterator[pd.DataFrame], sent=sent) -> Iterator[pd.DataFrame]:
            for pdf in batches:
                rows = find_items(pdf["text"].tolist(), sent.value)
                ids = pdf["doc_id"].array
                yield pd.DataFrame({
                    "doc_id": ids.take([r[0] for r in rows]), "item_id": [sent.value.ids[r[1]] for r in rows],
                    "similarity": [r[2] for r in rows], "start_char": [r[3] for r in rows],
                    "end_char": [r[4] for r in rows]})

        matches = docs.select("doc_id", "text").mapInPandas(search, schema)
        out = matches if out is None else out.union(matches)
    return out


def _holds_none(sent: Broadcast) -> Callable[[Column | str], Column]:
    """Whether a text holds none of the broadcast items."""
    @F.pandas_udf("boolean")
    def clean(column: pd.Series) -> pd.Series:
        out = np.ones(len(column), dtype=bool)
        out[[r[0] for r in find_items(column.tolist(), sent.value)]] = False
        return pd.Series(out)

    return clean


def drop_contaminated(spark: SparkSession, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, all columns, that hold no benchmark item."""
    for items in _rounds(benchmark):
        docs = docs.where(_holds_none(spark.sparkContext.broadcast(items))("text"))
    return docs
