"""Benchmark passages in documents, found by SimHash over windows as long as each item.

A window of a document is compared with the items of its own length.  Two sets
of n shingles that are similar enough share a known number of them, so only
windows with that many shingles known from any item are fingerprinted.  Their
fingerprints meet the items' in byte-wide blocks: within a radius of r bits, one
of the eight blocks differs in at most r // 8 bits.  What lies within the radius is
verified by the exact similarity of the shingles, counted with repeats.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import islice

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from gammamap.llm.common import documents, keep_texts, map_texts, words_of
from gammamap.llm.simhash import shingle_hashes

#: Bits in which fingerprints may differ.  At a similarity of 0.8 about 10 do; more than 23 in fewer than one of 10,000.
RADIUS = 23
#: Items that one scan of the documents looks for.
ITEMS = 20_000
#: Windows fingerprinted at a time.
WINDOWS = 512


def _simhash(rows: np.ndarray) -> np.ndarray:
    """Fingerprints (windows, 8 bytes) of shingle hashes (windows, shingles, 8 bytes)."""
    counts = np.unpackbits(rows, axis=2).sum(axis=1, dtype=np.int64)
    return np.packbits(2 * counts > rows.shape[1], axis=1)


class _Items:
    """The items of one length in words: fingerprints, their blocks, and shingles."""

    def __init__(self, ids: list[int], hashes: list[np.ndarray]) -> None:
        self.ids = ids
        self.shingles = [Counter(h.view(">u8").ravel().tolist()) for h in hashes]
        self.prints = _simhash(np.stack(hashes))
        self.size = len(hashes[0])
        values = np.arange(256, dtype=np.uint8)
        # near[b, v]: items whose byte b lies close enough to v.
        self.near = np.bitwise_count(self.prints.T[:, None, :] ^ values[None, :, None]) <= RADIUS // 8

    def within(self, prints: np.ndarray) -> Iterator[tuple[int, int]]:
        """Pairs (window, item) within the radius."""
        met = reduce(np.logical_or, (self.near[b][prints[:, b]] for b in range(8)))
        window, item = np.nonzero(met)
        apart = np.bitwise_count(prints[window] ^ self.prints[item]).sum(axis=1)
        close = apart <= RADIUS
        return zip(window[close].tolist(), item[close].tolist())


class Finder:
    """Looks for items (id, text) in texts."""

    def __init__(self, items: list[tuple[int, str | None]], shingle: int, similarity: float) -> None:
        self.similarity = similarity
        by_length: dict[int, list[tuple[int, np.ndarray]]] = defaultdict(list)
        for item, text in items:
            if words := words_of(text):
                by_length[len(words)].append((item, shingle_hashes(words, shingle)))
        self.groups: dict[int, list[_Items]] = defaultdict(list)
        for length, group in sorted(by_length.items()):
            self.groups[min(length, shingle)].append(_Items(*map(list, zip(*group))))
        self.known = {k: np.unique(np.concatenate([np.array(list(s), np.uint64) for g in groups for s in g.shingles]))
                      for k, groups in self.groups.items()}

    def find(self, text: str | None) -> dict[int, tuple[float, int]]:
        """Items found in the text: item id to its best similarity and that window's first word."""
        found: dict[int, tuple[float, int]] = {}
        words = words_of(text)
        for shingle, groups in self.groups.items():
            if len(words) < shingle:
                continue
            rows = shingle_hashes(words, shingle)
            hashes = rows.view(">u8").ravel().astype(np.uint64)
            known = self.known[shingle]
            seen = np.concatenate([[0], np.cumsum(known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes)])
            if not seen[-1]:
                continue
            for group in groups:
                size = min(group.size, len(hashes))
                shared = self.similarity * (size + group.size) / (1 + self.similarity)
                starts = np.nonzero(seen[size:] - seen[:-size] >= shared - 1e-9)[0]
                for part in range(0, len(starts), WINDOWS):
                    at = starts[part:part + WINDOWS]
                    for w, i in group.within(_simhash(rows[at[:, None] + np.arange(size)])):
                        mine, start = Counter(hashes[at[w]:at[w] + size].tolist()), int(at[w])
                        both = sum((mine & group.shingles[i]).values())
                        alike = both / (size + group.size - both)
                        item = group.ids[i]
                        if alike >= self.similarity and (-alike, start) < (-found.get(item, (0, 0))[0], found.get(item, (0, 0))[1]):
                            found[item] = alike, start
        return found


def _blocks(items: DataFrame) -> Iterator[list[tuple[int, str | None]]]:
    rows = (tuple(r) for r in items.select("item_id", "text").toLocalIterator())
    while block := list(islice(rows, ITEMS)):
        yield block


def benchmark_passages(docs: DataFrame, items: DataFrame, shingle: int = 5, similarity: float = 0.8) -> DataFrame:
    """Items of ``items`` (item_id, text) that occur in ``docs`` (doc_id, text).

    Returns one row per document and item: ``doc_id``, ``item_id``, ``word_start``
    (first word of the best window, from 0) and ``similarity``.  Items or texts
    without words match nothing.  Items are looked for in blocks, each in one
    scan of the documents without a shuffle.
    """
    def scan(block: list) -> DataFrame:
        def start():
            finder = Finder(block, shingle, similarity)

            def run(texts: list) -> tuple[list, list, list]:
                found = [finder.find(t) for t in texts]
                return ([list(f) for f in found], [[s for _, s in f.values()] for f in found],
                        [[round(a * 1e9) for a, _ in f.values()] for f in found])
            return run
        return map_texts(docs, {"item": "array<long>", "start": "array<long>", "alike": "array<long>"}, start)
    scans = [scan(b) for b in _blocks(items)] or [scan([])]
    return reduce(DataFrame.union, scans).selectExpr(
        "doc_id", "inline(arrays_zip(item, start, alike)) as (item_id, word_start, alike)").selectExpr(
        "doc_id", "item_id", "word_start", "alike / 1e9D as similarity")


def without_benchmark(docs: DataFrame, items: DataFrame, shingle: int = 5, similarity: float = 0.8) -> DataFrame:
    """Rows of ``docs`` that hold no passage of ``items``."""
    for block in _blocks(items):
        def start(block=block):
            finder = Finder(block, shingle, similarity)
            return lambda text: not finder.find(text)
        docs = keep_texts(docs, start)
    return docs


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Passages of the ``benchmark`` table in all documents: 5-word shingles, similarity 0.8."""
    return benchmark_passages(documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))
