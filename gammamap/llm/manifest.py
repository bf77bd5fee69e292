"""Merkle manifest of a dataset: one root digest for all rows, and a proof for each.

Every row is a leaf.  The leaves of a language form a tree, and the trees' roots
form one more tree.  A node is the SHA-256 of its children's digests, so the manifest
is a store of records that lead from a digest to its children.  Records are kept in
packs, each a subtree of a few levels under one digest.  A proof is found by
descent: a request starts at the root, each digit of its row's rank selects a child,
and the children left aside are the proof, read backwards.

A pack has a bounded number of nodes, however many rows a tree has, and no task
sees more than one pack at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gammamap.llm.common import documents
from gammamap.session import materialize

#: Children of a node, and levels of nodes in a pack.
FANOUT = 2
HEIGHT = 10
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def row_digest(*values: str | Column) -> Column:
    """SHA-256 of values, each as its byte count, a colon and itself, or ``-`` for null."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def ranked(rows: DataFrame, tree: str, *order: str) -> DataFrame:
    """Add ``rank``, the place from 0 of each row among those with its ``tree`` (never null).

    Rows are sorted in ranges, and each range is then shifted by the rows before it,
    so a tree of any size is ranked by many tasks.
    """
    dealt = materialize(rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order).withColumn(
        "at", F.monotonically_increasing_id()), "ranges").withColumn("part", F.shiftright("at", 33))
    parts = dealt.groupBy(tree, "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy(tree).orderBy("part")) - F.col("n")
    return dealt.join(parts.select(tree, "part", (before - F.col("first")).alias("shift")), [tree, "part"]).withColumn(
        "rank", F.col("at") + F.col("shift")).drop("at", "part", "shift")


def _climb(level: list[str], levels: int | None) -> tuple[str, int, list[str]]:
    """The digest above ``level``, its height, and the records on the way; without ``levels`` it stops at one node."""
    records, height = [], 0
    while len(level) > 1 if levels is None else height < levels:
        runs = ["".join(level[at:at + FANOUT]) for at in range(0, len(level), FANOUT)]
        level = [sha256(r.encode()).hexdigest() for r in runs]
        records += [digest + run for digest, run in zip(level, runs)]
        height += 1
    return level[0], height, records


def _packs(nodes: DataFrame, levels: int) -> DataFrame:
    """Packs over ``nodes`` (tree, rank, digest): tree, rank, digest (its top), height, size and records."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for tree, rank, alone, level in zip(*(c.to_pylist() for c in b.columns)):
                top, height, records = _climb(level, None if alone else levels)
                yield pa.RecordBatch.from_pydict(
                    {"tree": [tree], "rank": pa.array([rank], pa.int64()), "digest": [top], "height": pa.array([height], pa.int32()),
                     "size": pa.array([len(level)], pa.int32()), "records": pa.array([records], pa.list_(pa.string()))})
    grouped = nodes.groupBy("tree", F.floor(F.col("rank") / FANOUT ** levels).alias("rank")).agg(
        F.sort_array(F.collect_list(F.struct("rank", "digest")))["digest"].alias("level"))
    trees = nodes.groupBy("tree").agg((F.max("rank") < FANOUT ** levels).alias("alone"))
    return materialize(grouped.join(trees, "tree").select("tree", "rank", "alone", "level").mapInArrow(
        run, "tree string, rank long, digest string, height int, size int, records array<string>"), "manifest-packs")


def _tiers(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """Packs over ``nodes``, packs over the tops of these, and so on until each tree has one top."""
    tiers = [_packs(nodes, levels)]
    while (tiers[-1].agg(F.max("rank")).first()[0] or 0) > 0:
        tiers.append(_packs(tiers[-1].select("tree", "rank", "digest"), levels))
    return tiers


@dataclass(frozen=True)
class Manifest:
    """The root digest (None for an empty dataset), the levels of a pack, the ranked leaves, and the packs from the leaves up."""

    root: str | None
    levels: int
    leaves: DataFrame
    trees: list[DataFrame]
    top: list[DataFrame]
    subroots: DataFrame


def build_manifest(rows: DataFrame, levels: int = HEIGHT) -> Manifest:
    """Build the manifest of ``rows``: doc_id, lang, leaf (a digest), and ``claimed``, carried along.

    Leaves ascend by doc_id within their language, and languages by their bytes; null
    comes first in both.  Repeated ids are ordered by their leaves, and equal rows are leaves of their own.
    """
    tree = F.coalesce(F.concat(F.lit("="), "lang"), F.lit(""))
    leaves = materialize(ranked(rows.select(tree.alias("tree"), "doc_id", "leaf", "claimed"), "tree", "doc_id", "leaf"), "leaves")
    trees = _tiers(leaves.select("tree", "rank", F.col("leaf").alias("digest")), levels)
    subroots = materialize(ranked(trees[-1].select(
        F.lit("root").alias("all"), F.col("tree").alias("of"), F.col("digest").alias("subroot")), "all", "of"), "subroots")
    top = _tiers(subroots.select(F.col("all").alias("tree"), "rank", F.col("subroot").alias("digest")), levels)
    root = top[-1].select("digest").first()
    return Manifest(root and root[0], levels, leaves, trees, top, subroots)


def _descend(records: list[str], top: str, height: int, size: int) -> Iterator[tuple[str, str]]:
    """For each of the ``size`` nodes ``height`` levels below ``top``: its digest, and what lies beside the way, from below."""
    store = {r[:64]: r[64:] for r in records}
    for rank in range(size):
        digest, beside = top, []
        for level in reversed(range(height)):
            children, at = store[digest], 64 * (rank // FANOUT ** level % FANOUT)
            beside.append(f"{children[:at]}:{children[at + 64:]}")
            digest = children[at:at + 64]
        yield digest, ",".join(reversed(beside))


def _follow(requests: DataFrame, packs: DataFrame, levels: int, keep: dict[str, str]) -> DataFrame:
    """Lead ``requests`` (tree, rank, digest, proof, subroot, and a list for each of ``keep``) through the packs of their digests.

    One row per node below: tree, rank, digest, proof, subroot and its element of each list.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for at in range(b.num_rows):
                row = b.slice(at, 1)
                tree, rank, top, above, subroot, height, size, records = (row[c][0].as_py() for c in (
                    "tree", "rank", "digest", "proof", "subroot", "height", "size", "records"))
                digests, own = zip(*_descend(records, top, height, size))
                first = rank * FANOUT ** levels
                yield pa.RecordBatch.from_arrays(
                    [pa.array([tree] * size), pa.array(range(first, first + size), pa.int64()), pa.array(digests),
                     pa.array([",".join(filter(None, (o, above))) for o in own]), pa.array([subroot] * size, pa.string()),
                     *(row[c].flatten() for c in keep)], ["tree", "rank", "digest", "proof", "subroot", *keep])
    kinds = "".join(f", {name} {kind}" for name, kind in keep.items())
    # Equal subtrees have one digest, and the store needs them once.
    store = packs.select("digest", "height", "size", "records").dropDuplicates(["digest"])
    return requests.join(store, "digest").mapInArrow(
        run, "tree string, rank long, digest string, proof string, subroot string" + kinds)


def inclusion_proofs(manifest: Manifest) -> DataFrame:
    """Return doc_id, leaf, claimed, subroot and ``proof`` for every row of the manifest.

    A proof lists the levels from the leaf up, separated by commas; each is the
    digests before and after the node among its parent's children, around a colon.
    A dataset of one row has an empty proof.
    """
    spark = manifest.leaves.sparkSession
    at = spark.createDataFrame([("root", 0, manifest.root, "", None)] if manifest.root else [],
                               "tree string, rank long, digest string, proof string, subroot string")
    for packs in reversed(manifest.top):
        at = _follow(at, packs, manifest.levels, {})
    at = at.join(manifest.subroots.select("rank", "of"), "rank").select(
        F.col("of").alias("tree"), F.lit(0).cast("long").alias("rank"), "digest", "proof", F.col("digest").alias("subroot"))
    for packs in reversed(manifest.trees[1:]):
        at = _follow(at, packs, manifest.levels, {})
    wanted = manifest.leaves.groupBy("tree", F.floor(F.col("rank") / FANOUT ** manifest.levels).alias("rank")).agg(
        F.sort_array(F.collect_list(F.struct("rank", "doc_id", "claimed"))).alias("rows")).select(
        "tree", "rank", F.col("rows.doc_id").alias("doc_id"), F.col("rows.claimed").alias("claimed"))
    kind = dict(manifest.leaves.dtypes)
    return _follow(at.join(wanted, ["tree", "rank"]), manifest.trees[0], manifest.levels, {
        c: kind[c] for c in ("doc_id", "claimed")}).select(
        "doc_id", F.col("digest").alias("leaf"), "claimed", "subroot", "proof")


def folded_root(leaf: str, proof: str) -> Column:
    """The root that a leaf and a proof lead to."""
    step = lambda node, level: F.sha2(F.concat(F.substring_index(level, ":", 1), node, F.substring_index(level, ":", -1)), 256)
    return F.when(F.col(proof) == "", F.col(leaf)).otherwise(F.aggregate(F.split(proof, ","), F.col(leaf), step))


def verified_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Prove every document's row against the manifest, with one more character claimed for about every seventh."""
    touched = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    claimed = F.when(touched, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    rows = documents(spark, root).select("doc_id", "lang", row_digest(*FIELDS).alias("leaf"), row_digest(
        *(claimed if name == "n_chars" else name for name in FIELDS)).alias("claimed"))
    manifest = build_manifest(rows)
    return inclusion_proofs(manifest).select(
        "doc_id", "leaf", "subroot", F.lit(manifest.root).alias("root"),
        F.sha2(F.translate("proof", ",:", ""), 256).alias("proof_sha256"),
        folded_root("claimed", "proof").alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
