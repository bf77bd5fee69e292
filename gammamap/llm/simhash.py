"""Near duplicates by SimHash: fingerprints, links within a few bits, and their groups.

Two 64-bit fingerprints that differ in at most d bits agree on all bits of at
least two of d + 2 blocks.  Distinct fingerprints therefore meet on every pair
of blocks, and each meeting is verified by its Hamming distance.  Where a
block pair holds too many fingerprints to compare them all, each of its
fingerprints is listed under every value a few flipped bits away instead: two
close ones share such a value, and linking a value's members to its smallest
keeps every group whole with one row per member.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gammamap.llm.common import documents, map_texts, words_of
from gammamap.llm.components import components
from gammamap.session import materialize

#: Fingerprints that may be compared pairwise within one pair of blocks.
CROWD = 64


def shingle_hashes(words: list[bytes], shingle: int) -> np.ndarray:
    """XXH64 (seed 42) of each run of ``shingle`` words, as rows of 8 big-endian bytes.

    A shorter text is one shingle; a text without words has none.
    """
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words] if words else []
    digest = xxhash.xxh64_digest
    return np.frombuffer(b"".join([digest(run, 42) for run in map(b" ".join, runs)]), np.uint8).reshape(-1, 8)


def fingerprint(words: list[bytes], shingle: int) -> int:
    """SimHash as a signed 64-bit number: a bit is set if it is set in over half the shingle hashes."""
    hashes = shingle_hashes(words, shingle)
    if not len(hashes):
        return 0
    counts = np.unpackbits(hashes, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 5) -> DataFrame:
    """Return (doc_id, fp) for every row of ``docs`` (doc_id, text)."""
    return map_texts(docs, {"fp": "long"}, lambda: lambda texts: ([fingerprint(words_of(t), shingle) for t in texts],))


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _flips(bits: int) -> list[int]:
    return [_signed(sum(1 << i for i in c)) for n in range(bits + 1) for c in combinations(range(64), n)]


def close_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) between the distinct fingerprints ``fp`` that join all within ``max_bits`` bits.

    Every link is real, and two fingerprints within ``max_bits`` bits are linked
    directly or through others.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("max_bits must be 0 to 4")
    n = max_bits + 2
    edges = [64 * i // n for i in range(n + 1)]
    blocks = [((1 << hi) - 1) ^ ((1 << lo) - 1) for lo, hi in zip(edges, edges[1:])]
    keys = [F.struct(F.lit(i).alias("pair"), F.col("fp").bitwiseAND(F.lit(_signed(x | y))).alias("bits"))
            for i, (x, y) in enumerate(combinations(blocks, 2))]
    keyed = prints.select("fp", F.explode(F.array(*keys)).alias("k")).select("fp", "k.pair", "k.bits")
    sizes = keyed.groupBy("pair", "bits").agg(F.count("*").alias("n")).where("n > 1")
    met = materialize(keyed.join(sizes, ["pair", "bits"]), "blocks")

    few = met.where(F.col("n") <= CROWD)
    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    pairs = few.select("pair", "bits", F.col("fp").alias("a")).join(
        few.select("pair", "bits", F.col("fp").alias("b")), ["pair", "bits"]).where(
        (F.col("a") < F.col("b")) & (apart <= max_bits)).select("a", "b")

    near = max_bits // 2
    crowded = met.where(F.col("n") > CROWD).select("fp").distinct()
    value = crowded.select("fp", F.explode(F.array(*map(F.lit, _flips(max_bits - near)))).alias("flip")).select(
        "fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("value"), (F.bit_count("flip") <= near).alias("near"))
    hubs = value.groupBy("value").agg(F.min(F.when(F.col("near"), F.col("fp"))).alias("b"),
                                      F.count("*").alias("n")).where("n > 1 and b is not null")
    stars = value.join(hubs, "value").where("fp <> b").select(F.col("fp").alias("a"), "b")
    return pairs.union(stars).distinct()


def simhash_groups(docs: DataFrame, shingle: int = 5, max_bits: int = 3) -> DataFrame:
    """Near-duplicate groups of ``docs`` (doc_id, text).

    Returns one row per document: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest doc_id reachable over links of at most
    ``max_bits`` differing bits.  Texts without words have fingerprint zero.
    """
    prints = materialize(fingerprints(docs, shingle), "fingerprints")
    distinct = materialize(prints.groupBy("fp").agg(F.min("doc_id").alias("first")), "distinct")
    roots = materialize(components(close_links(distinct, max_bits)), "roots")
    grouped = distinct.join(roots, distinct.fp == roots.node, "left").select(
        "fp", "first", F.coalesce("root", "fp").alias("root"))
    ids = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(grouped.join(ids, "root").select("fp", "component_id"), "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents: 3-word shingles, at most 2 differing bits."""
    return simhash_groups(documents(spark, root), shingle=3, max_bits=2)


def without_near_duplicates(docs: DataFrame, shingle: int = 5, max_bits: int = 3) -> DataFrame:
    """Rows of ``docs`` with one document, the one with the smallest doc_id, kept of each near-duplicate group."""
    groups = simhash_groups(docs, shingle, max_bits).where("doc_id <> component_id").select("doc_id")
    return docs.join(groups, "doc_id", "left_anti").select(docs.columns)
