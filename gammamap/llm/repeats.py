"""Remove long passages that already occurred, keeping their first copy, by suffix arrays.

A byte goes when it lies in a string of ``length`` bytes that also starts earlier in
the corpus.  Such a string always holds the same smallest k-gram hash, its anchor,
wherever it occurs.  The text is cut into runs of starting positions with one anchor:

1. Anchors that occur once in the corpus can't repeat anything and are left out.
2. The text around the other runs is brought together by anchor.  There the suffixes
   are sorted to the depth of a match.  With ties in text order, the nearest smaller
   position in suffix order is the neighbour above, so a suffix whose neighbour
   above matches it in full has a longest previous factor of at least ``length``.
3. The spans found are merged and cut out of each document.

Equal runs are merged in every task before they travel.  Anchors that are still too
frequent for one task are dealt by the whole string instead, one row per position.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gammamap.llm.common import documents
from gammamap.session import materialize

#: Positions in a run at most.
RUN = 256
#: Occurrences from which an anchor is dealt by whole strings.
HOT = 100_000
#: Bytes of text whose suffixes are sorted at a time, apart from what one anchor needs.
SORTED = 1 << 20
_FACTOR = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(0).integers(1, 1 << 63, 256, dtype=np.uint64)


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` neighbours."""
    span = 1
    while 2 * span <= width:
        values, span = pick(values[:-span], values[span:]), 2 * span
    return pick(values[:span - width], values[width - span:]) if width > span else values


def anchor_runs(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of starting positions whose ``length`` bytes share an anchor.

    Returns the runs' anchors, first positions and sizes, and the anchor of every
    place in the text that is one, repeats included.
    """
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 4
    grams, k, factor = _BYTES[np.frombuffer(data, np.uint8)], 1, _FACTOR
    while 4 * k <= length:  # from k-grams to 2k-grams, up to half of a match
        grams = grams[:-k] * np.uint64(factor) + grams[k:]
        k, factor = 2 * k, factor * factor % (1 << 64)
    grams = (grams ^ grams >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    grams ^= grams >> np.uint64(32)
    width = length - k + 1
    anchors = _sliding(grams, width, np.minimum)
    places = grams[_sliding(np.pad(anchors, width - 1), width, np.maximum) == grams]
    starts = np.concatenate([[0], np.flatnonzero(anchors[1:] != anchors[:-1]) + 1])
    sizes = np.diff(starts, append=len(anchors))
    parts = -(-sizes // RUN)
    nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    starts, ends = np.repeat(starts, parts) + RUN * nth, np.repeat(starts + sizes, parts)
    return anchors[starts].view(np.int64), starts, np.minimum(ends - starts, RUN), places.view(np.int64)


def _table(names: str, kinds: list[pa.DataType], columns: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names.split())


def _repeated_runs(docs: DataFrame, length: int) -> DataFrame:
    """Runs (doc_id, start) whose anchor occurs more than once; ``hot`` holds the anchor where it is too frequent."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ids, found = b.column(0).to_numpy(), [anchor_runs((t or "").encode(), length) for t in b.column(1).to_pylist()]
            if not found:
                continue
            anchors, starts, _, places = map(np.concatenate, zip(*found))
            owner = np.repeat(ids, [len(f[0]) for f in found])
            # One run per anchor speaks for all of this batch; the others are known to repeat and need no partner.
            order = np.argsort(anchors, kind="stable")
            first = np.ones(len(order), bool)
            first[1:] = anchors[order[1:]] != anchors[order[:-1]]
            here = np.zeros(len(order), np.int64)
            here[order[first]] = np.unique(places, return_counts=True)[1]
            key = np.where(here > 0, anchors, anchors ^ (owner * 1_000_003 + starts + 1) * -7046029254386353131)
            yield _table("key doc_id start here", [pa.int64()] * 4, [key, owner, starts, here])
    runs = docs.select("doc_id", "text").mapInArrow(run, "key long, doc_id long, start long, here long")
    same = Window.partitionBy("key")
    return runs.withColumns({"met": F.count("*").over(same), "total": F.sum("here").over(same)}).where(
        "here <> 1 or met > 1").select("doc_id", "start", F.when(F.col("total") > HOT, F.col("key")).alias("hot"))


PIECE = "key long, doc_id long, start long, size long, data binary"
_PIECE = [pa.int64()] * 4 + [pa.binary()]


def _pieces(docs: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """Text around the repeated runs, by anchor; a piece without data is known to be a later copy."""
    hot = np.array(sorted(r[0] for r in runs.where("hot is not null").select("hot").distinct().collect()), np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows: dict[tuple[int, bytes], tuple[int, int, int]] = {}
            later: list[tuple[int, int, int]] = []
            for doc, text, wanted in zip(*(c.to_pylist() for c in b.columns)):
                data = (text or "").encode()
                anchors, starts, sizes, _ = anchor_runs(data, length)
                pick = np.isin(starts, wanted)
                often = np.isin(anchors, hot)
                for key, start, size, whole in zip(*(a[pick].tolist() for a in (anchors, starts, sizes, often))):
                    for at, n in ((p, 1) for p in range(start, start + size)) if whole else ((start, size),):
                        piece = data[at:at + n + length - 1]
                        to = xxhash.xxh64_intdigest(piece) - (1 << 63) if whole else key
                        new, old = (doc, at, n), rows.get((to, piece))
                        if old is not None:
                            new, old = min(new, old), max(new, old)
                            later.append(old)
                        rows[to, piece] = new
            yield _table("key doc_id start size data", _PIECE,
                         [[k for k, _ in rows], *([v[i] for v in rows.values()] for i in range(3)), [d for _, d in rows]])
            yield _table("key doc_id start size data", _PIECE,
                         [[v[0] * 31 + v[1] for v in later], *([v[i] for v in later] for i in range(3)), [None] * len(later)])
    wanted = runs.groupBy("doc_id").agg(F.collect_list("start").alias("starts"))
    return docs.select("doc_id", "text").join(wanted, "doc_id").select("doc_id", "text", "starts").mapInArrow(run, PIECE)


def earlier_matches(pieces: list[tuple[int, int, int, bytes]], length: int) -> list[tuple[int, int, int]]:
    """Spans (doc_id, start, end) of ``pieces`` (doc_id, start, size, data) covered by strings that start earlier."""
    pieces.sort(key=lambda p: p[:2])
    spans, seen, distinct = [], set(), []
    for doc, start, size, data in pieces:
        if data in seen:
            spans.append((doc, start, start + size + length - 1))
        else:
            seen.add(data)
            distinct.append((doc, start, size, data))
    if not distinct:
        return spans
    text = np.frombuffer(b"".join(p[3] for p in distinct), np.uint8)
    sizes = np.array([p[2] for p in distinct])
    owner = np.repeat(np.arange(len(distinct)), sizes)
    within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    base = np.cumsum(sizes + length - 1) - (sizes + length - 1)
    suffixes = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(text, length)[base[owner] + within])
    suffixes = suffixes.view(f"S{length}").ravel()
    order = np.argsort(suffixes, kind="stable")
    matched = np.zeros(len(order) + 1, bool)
    matched[order[1:]] = suffixes[order[1:]] == suffixes[order[:-1]]
    # Runs of matched positions within a piece become spans.
    opens = matched[:-1] & ~(np.concatenate([[False], matched[:-2]]) & (within > 0))
    last = np.append(within[1:] == 0, True)
    closes = matched[:-1] & (last | ~matched[1:])
    for a, z in zip(np.flatnonzero(opens).tolist(), np.flatnonzero(closes).tolist()):
        doc, start, _, _ = distinct[owner[a]]
        spans.append((doc, start + int(within[a]), start + int(within[z]) + length))
    return spans


def _spans(pieces: DataFrame, length: int) -> DataFrame:
    """Spans (doc_id, start, end) that repeat earlier text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, last = [], 0, None
        kinds = [pa.int64()] * 3

        def found() -> pa.RecordBatch:
            return _table("doc_id start end", kinds, list(zip(*earlier_matches(held, length))) or [[]] * 3)
        for b in batches:
            known = []
            for key, doc, start, n, data in zip(*(c.to_pylist() for c in b.columns)):
                if data is None:
                    known.append((doc, start, start + n + length - 1))
                    continue
                if size > SORTED and key != last:
                    yield found()
                    held, size = [], 0
                held.append((doc, start, n, data))
                size, last = size + len(data), key
            yield _table("doc_id start end", kinds, list(zip(*known)) or [[]] * 3)
        yield found()
    return pieces.repartition("key").sortWithinPartitions("key").mapInArrow(run, "doc_id long, start long, end long")


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Maximal spans that cover the same positions."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def repeated_spans(docs: DataFrame, length: int = 100) -> DataFrame:
    """Bytes of ``docs`` (doc_id long, text) that repeat earlier text.

    Returns (doc_id, start, end) in UTF-8 bytes, possibly overlapping.  Earlier means a
    smaller doc_id, or an earlier start in the same document.  Null texts count as
    empty; rows without a doc_id are left out; each doc_id must occur once.
    """
    if length < 4:
        raise ValueError("length must be at least 4")
    docs = docs.where("doc_id is not null")
    runs = materialize(_repeated_runs(docs, length), "repeated-runs")
    return _spans(_pieces(docs, runs, length), length)


def without_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Return doc_id, n_bytes, the maximal spans cut out (``starts``, ``ends``) and the bytes ``kept``, per document."""
    spans = repeated_spans(docs, length).groupBy("doc_id").agg(
        F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            out = []
            for doc, text, starts, ends in zip(*(c.to_pylist() for c in b.columns)):
                data, cut = (text or "").encode(), merge_spans(list(zip(starts or [], ends or [])))
                edges = [0, *(x for span in cut for x in span), len(data)]
                out.append((doc, len(data), [a for a, _ in cut], [z for _, z in cut],
                            b"".join(data[a:z] for a, z in zip(edges[::2], edges[1::2]))))
            yield _table("doc_id n_bytes starts ends kept",
                         [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()],
                         list(zip(*out)) or [[]] * 5)
    return docs.where("doc_id is not null").select("doc_id", "text").join(spans, "doc_id", "left").select(
        "doc_id", "text", "starts", "ends").mapInArrow(
        run, "doc_id long, n_bytes long, starts array<long>, ends array<long>, kept binary")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What all documents lose and keep when strings of 100 bytes may occur once."""
    return without_repeats(documents(spark, root)).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("starts").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
