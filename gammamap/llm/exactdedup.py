"""Exact duplicates: equal texts share one leaf of a Patricia trie, which knows its owner.

Each task first merges its own equal texts, so that a text on a third of all rows
travels once per task.  Distinct texts are then dealt by length and content hash, and
each partition inserts the full byte strings into a compressed radix trie whose
leaves keep the owning doc_id.  When a trie grows past its memory bound, its
largest subtree moves to disk and is finished later as a trie of its own.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Callable, Iterator
from os.path import commonprefix
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gammamap.llm.common import documents, map_texts

#: Bytes of text that one trie holds in memory.
TRIE_BYTES = 64 << 20
#: Bytes of distinct texts that a task merges before it sends them on.
MERGE_BYTES = 16 << 20

Entry = tuple[bytes, int, int]


class _Node:
    """A node reached by ``label``; ``owner`` and ``rows`` are set where a string ends."""

    __slots__ = ("label", "children", "owner", "rows", "file")

    def __init__(self, label: bytes) -> None:
        self.label, self.children = label, {}
        self.owner: int | None = None
        self.rows = 0
        self.file: BinaryIO | None = None


class PatriciaTrie:
    """Maps byte strings to their owner (by ``choose`` of two ids) and number of rows."""

    def __init__(self, choose: Callable[[int, int], int] = max, most_bytes: int = TRIE_BYTES) -> None:
        self.choose, self.most_bytes, self.held = choose, most_bytes, 0
        self.root = _Node(b"")

    def add(self, text: bytes, owner: int, rows: int = 1) -> None:
        """Insert a string, or merge it with the equal one that is there."""
        node, at = self.root, 0
        while at < len(text):
            child = node.children.get(text[at])
            if child is None:
                child = node.children[text[at]] = _Node(text[at:])
                self.held += len(child.label)
                node, at = child, len(text)
            elif child.file is not None:
                pickle.dump((text, owner, rows), child.file)
                return
            elif text.startswith(child.label, at):
                node, at = child, at + len(child.label)
            else:
                shared = len(commonprefix((child.label, text[at:at + len(child.label)])))
                fork = node.children[text[at]] = _Node(child.label[:shared])
                child.label = child.label[shared:]
                fork.children[child.label[0]] = child
                node, at = fork, at + shared
        node.owner = owner if node.owner is None else self.choose(node.owner, owner)
        node.rows += rows
        if self.held > self.most_bytes:
            self._spill()

    def _walk(self, top: _Node, before: bytes) -> Iterator[tuple[bytes, _Node]]:
        stack = [(top, before)]
        while stack:
            node, prefix = stack.pop()
            text = prefix + node.label
            yield text, node
            stack.extend((c, text) for c in node.children.values())

    def _spill(self) -> None:
        """Move the largest subtree below the first fork to a file that vanishes when it is closed."""
        top, before = self.root, b""
        while len(top.children) == 1 and top.owner is None:
            top = next(iter(top.children.values()))
            before += top.label
        sizes = {k: sum(len(n.label) for _, n in self._walk(c, b"")) for k, c in top.children.items() if c.file is None}
        if not sizes:
            return
        child = top.children[max(sizes, key=sizes.get)]
        file = tempfile.TemporaryFile()
        for text, node in self._walk(child, before):
            if node.owner is not None:
                pickle.dump((text, node.owner, node.rows), file)
        self.held -= sizes[child.label[0]]
        spilled = top.children[child.label[0]] = _Node(child.label[:1])
        spilled.file = file

    def entries(self) -> Iterator[Entry]:
        """All strings with their owners and rows, in no order; ends the trie."""
        for text, node in self._walk(self.root, b""):
            if node.owner is not None:
                yield text, node.owner, node.rows
            if node.file is not None:
                node.file.seek(0)
                # Twice the bound each time, so that even strings that all begin alike come to an end.
                rest = PatriciaTrie(self.choose, 2 * self.most_bytes)
                while True:
                    try:
                        rest.add(*pickle.load(node.file))
                    except EOFError:
                        break
                node.file.close()
                yield from rest.entries()


def _lower(text: str | None) -> bytes:
    return (text or "").encode().lower()


def exact_groups(docs: DataFrame, keep: Callable[[int, int], int] = min) -> DataFrame:
    """Groups of equal texts in ``docs`` (doc_id long, text), compared after lower-casing A-Z only.

    Returns one row per document: ``doc_id``, ``text_sha256`` of the lower-cased text,
    ``keep_id`` (the doc_id that ``keep`` chooses of the group) and ``group_size``.  Null
    counts as an empty text; rows without a doc_id are left out.
    """
    docs = docs.where("doc_id is not null")
    texts = "text binary, owner long, rows long"
    names = ["text", "owner", "rows"]
    kinds = [pa.binary(), pa.int64(), pa.int64()]

    def batch(entries: list[Entry], columns: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*entries)) or [()] * len(types), types)], columns)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own: dict[bytes, tuple[int, int]] = {}
        held = 0
        for b in batches:
            for doc, text in zip(*(c.to_pylist() for c in b.columns)):
                text = _lower(text)
                if text in own:
                    owner, rows = own[text]
                    own[text] = keep(owner, doc), rows + 1
                else:
                    own[text] = doc, 1
                    held += len(text)
                if held > MERGE_BYTES:
                    yield batch([(t, *v) for t, v in own.items()], names, kinds)
                    own, held = {}, 0
        yield batch([(t, *v) for t, v in own.items()], names, kinds)

    def insert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = PatriciaTrie(keep)
        for b in batches:
            for text, owner, rows in zip(*(c.to_pylist() for c in b.columns)):
                trie.add(text, owner, rows)
        out = []
        for text, owner, rows in trie.entries():
            out.append((hashlib.sha256(text).hexdigest(), owner, rows))
            if len(out) == 10_000:
                yield batch(out, ["text_sha256", "keep_id", "group_size"], [pa.string(), *kinds[1:]])
                out = []
        yield batch(out, ["text_sha256", "keep_id", "group_size"], [pa.string(), *kinds[1:]])

    owners = docs.select("doc_id", "text").mapInArrow(merge, texts).repartition(
        F.length("text"), F.xxhash64("text")).mapInArrow(insert, "text_sha256 string, keep_id long, group_size long")
    digests = map_texts(docs, {"text_sha256": "string"},
                        lambda: lambda ts: ([hashlib.sha256(_lower(t)).hexdigest() for t in ts],))
    return digests.join(owners, "text_sha256").select("doc_id", "keep_id", "group_size", "text_sha256")


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Which document stays of each group of equal texts: the one with the largest doc_id."""
    return exact_groups(documents(spark, root), keep=max).select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256")
