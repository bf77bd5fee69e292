"""Score texts with an n-gram language model learned from the corpus.

Counting is one pass per order.  Each task sorts and sums its own n-grams and sends
them, packed, to the shard of the model that they belong to, where they are added up
and written.  Every n-gram is kept, from one occurrence on.  A word's probability is its discounted share after the longest known
context plus the weight left over times the probability after the shorter one; at the
bottom are add-one word frequencies, which also give unknown words a chance.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gammamap.llm.common import by_size, documents, fold, map_texts
from gammamap.llm.ngramtrie import UNKNOWN, Level, Words
from gammamap.session import run_folder

ORDER = 3
DISCOUNT = 0.5
#: Bytes of text for each shard of words, and tokens for each shard of longer n-grams.
WORD_SHARD = 32 << 20
SHARD = 4_000_000
#: N-grams sorted and summed at a time.
HELD = 2_000_000
#: The end of a text, also the context of its first word.  White space is never a word.
END = b"\n"


@dataclass(frozen=True)
class NgramModel:
    """Where the levels lie, and the number of training tokens and distinct ones."""

    uri: str
    tokens: int
    distinct: int
    words: list[int]
    levels: list[tuple[list[int], int]] = field(default_factory=list)


def split_tokens(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Slices of whole texts: hashes of distinct tokens, each token's place among them and its place in the text.

    Place 0 is an end that only serves as context.
    """
    for part in by_size(pa.record_batch([texts], ["text"]), 0):
        split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(part.column(0), "")))
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.cast(pa.binary()).to_pylist()
        which, text = words.indices.to_numpy(), np.repeat(np.arange(len(split)), pc.list_value_length(split).to_numpy())
        if b"" in distinct:  # from white space at either end of a text
            real = which != distinct.index(b"")
            which, text = which[real], text[real]
        sizes = np.bincount(text, minlength=len(split)) + 2
        tokens = np.full(sizes.sum(), len(distinct))
        tokens[np.arange(len(which)) + 2 * text + 1] = which
        hashes = np.array([xxhash.xxh64_intdigest(w) for w in [*distinct, END]], np.uint64)
        yield hashes, tokens, np.arange(len(tokens)) - np.repeat(np.cumsum(sizes) - sizes, sizes)


class Reader:
    """Looks up the tokens of texts in a model's files."""

    def __init__(self, model: NgramModel) -> None:
        self.model = model
        self.words = Words(f"{model.uri}/1", model.words)
        self.levels = [Level(f"{model.uri}/{i + 2}", *level) for i, level in enumerate(model.levels)]

    def tokens(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Slices of whole texts: ids, counts and place in the text; place 0 is an end that only serves as context."""
        for hashes, tokens, place in split_tokens(texts):
            ids, counts = self.words.find(hashes)
            yield ids[tokens], counts[tokens], place

    def walk(self, ids: np.ndarray, place: np.ndarray, p: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Raise ``p`` level by level; also return the node that each token's longest n-gram reached, or -1."""
        node = ids
        for n, level in enumerate(self.levels, 1):
            before = np.concatenate([[-1], node[:-1]])
            at = np.flatnonzero((before >= 0) & (place >= n))
            known = np.where(ids[at] >= 0, ids[at], UNKNOWN)
            found, own, left = level.find(before[at], known)
            p[at] = own + left * p[at]
            node = np.full(len(ids), -1, np.int64)
            node[at] = found
        return p, node


def _pack(values: np.ndarray) -> bytes:
    """Compress 64-bit numbers, equal bytes of neighbours side by side."""
    return pa.compress(values.view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def _unpack(data: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 8 * n, "zstd"), np.uint8).reshape(8, n)
    return np.ascontiguousarray(planes.T).view(np.uint64).ravel()


def _sum_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sum of each one's counts."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts


def _count(texts: DataFrame, shards: int, start: Callable[[], Callable[[pa.Array], Iterator[tuple[np.ndarray, np.ndarray]]]],
           write: Callable[[int, np.ndarray, np.ndarray], None]) -> tuple[list[int], int]:
    """Count keys, and hand each shard's distinct keys in order with their counts to ``write``.

    ``start`` runs once per task and returns the function from texts to shards and
    keys (uint64).  Returns the number of keys before each shard and in all, and the sum of the counts.
    """
    def blocks(held: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        shard, keys = map(np.concatenate, zip(*held))
        order = np.argsort(shard.astype(np.min_scalar_type(shards)), kind="stable")
        keys, ends = keys[order], np.cumsum(np.bincount(shard, minlength=shards)).tolist()
        for s, (a, z) in enumerate(zip([0, *ends], ends)):
            if z > a:
                mine = np.sort(keys[a:z])
                first = np.flatnonzero(np.concatenate([[True], mine[1:] != mine[:-1]]))
                steps, n = np.diff(mine[first], prepend=np.uint64(0)), np.diff(first, append=len(mine)).astype(np.uint64)
                yield pa.RecordBatch.from_arrays([pa.array([s], pa.int32()), pa.array([len(n)], pa.int64()), pa.array([_pack(steps)]),
                                                  pa.array([_pack(n)])], ["shard", "n", "keys", "counts"])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work, held, size = start(), [], 0
        for b in batches:
            for some in work(b.column(0)):
                held.append(some)
                size += len(some[0])
                if size > HELD:
                    yield from blocks(held)
                    held, size = [], 0
        if held:
            yield from blocks(held)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
        for shard, mine in groupby(rows, itemgetter(0)):
            held, new = [(np.zeros(0, np.uint64), np.zeros(0, np.uint64))], 0
            for _, n, keys, counts in mine:
                held.append((np.cumsum(_unpack(keys, n), dtype=np.uint64), _unpack(counts, n)))
                new += n
                if new > max(HELD, len(held[0][0])):
                    held, new = [_sum_up(*map(np.concatenate, zip(*held)))], 0
            keys, counts = _sum_up(*map(np.concatenate, zip(*held)))
            write(shard, keys, counts.astype(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array([v], pa.int64()) for v in (shard, len(keys), int(counts.sum()))],
                                             ["shard", "n", "total"])
    parts = texts.select("text").mapInArrow(split, "shard int, n long, keys binary, counts binary")
    found = parts.repartitionById(shards, F.col("shard")).sortWithinPartitions("shard").mapInArrow(
        build, "shard long, n long, total long").collect()
    sizes = np.zeros(shards + 1, np.int64)
    for row in found:
        sizes[row.shard + 1] = row.n
    return np.cumsum(sizes).tolist(), sum(row.total for row in found)


def _count_words(texts: DataFrame, uri: str) -> NgramModel:
    """Write the words of ``texts`` as level 1; a shard holds the hashes with the same top bits."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = (size // WORD_SHARD).bit_length()

    def start():
        def run(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for hashes, tokens, place in split_tokens(texts):
                keys = hashes[tokens[place > 0]]
                yield (keys >> np.uint64(64 - bits) if bits else np.zeros(len(keys))).astype(np.int64), keys
        return run
    starts, tokens = _count(texts, 1 << bits, start, lambda *shard: Words.write(f"{uri}/1", *shard))
    return NgramModel(uri, tokens, starts[-1], starts)


def _add_level(texts: DataFrame, model: NgramModel, discount: float, last: bool) -> NgramModel:
    """Write the n-grams one word longer than the model has; a shard holds neighbouring contexts."""
    length = len(model.levels) + 1
    contexts = model.levels[-1][0][-1] if model.levels else model.distinct
    shards = -(-model.tokens // SHARD)
    span = -(-contexts // shards)
    low = np.uint64(32)

    def start():
        reader = Reader(model)

        def run(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for ids, _, place in reader.tokens(texts):
                _, node = reader.walk(ids, place, np.ones(len(ids)))
                at = np.flatnonzero(place >= length)
                shard, local = np.divmod(node[at - 1], span)
                yield shard, local.astype(np.uint64) << low | ids[at].astype(np.uint64)
        return run

    def write(shard: int, keys: np.ndarray, counts: np.ndarray) -> None:
        reader, local = Reader(model), (keys >> low).astype(np.int64)
        seen = (reader.levels[-1] if model.levels else reader.words).count(local + shard * span)
        Level.write(f"{model.uri}/{length + 1}", shard, span, local, keys.astype(np.uint32), counts, seen, discount, last)
    starts, _ = _count(texts, shards, start, write)
    return NgramModel(model.uri, model.tokens, model.distinct, model.words, [*model.levels, (starts, span)])


def train_ngrams(texts: DataFrame, order: int = ORDER, discount: float = DISCOUNT) -> NgramModel:
    """Learn a model of up to ``order`` words from the column ``text``; null texts count as empty.

    The files are written under the session's checkpoint folder, which executors must share.
    """
    model = _count_words(texts, run_folder(texts.sparkSession, "ngrams"))
    for n in range(2, order + 1):
        if (model.levels[-1][0][-1] if model.levels else model.distinct) == 0:
            break
        model = _add_level(texts, model, discount, last=n == order)
    return model


def score_texts(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text).

    Returns ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (tokens seen in
    training), ``base_score`` (log10 probability by add-one word frequencies) and
    ``score`` (log10 probability by the whole model).  Null texts count as empty.
    """
    def start():
        reader = Reader(model)

        def run(texts: list[str | None]) -> tuple[np.ndarray, ...]:
            out = []
            for ids, counts, place in reader.tokens(pa.array(texts, pa.string())):
                base = (counts + 1) / (model.tokens + model.distinct + 1)
                p, _ = reader.walk(ids, place, base.copy())
                first = np.flatnonzero(place == 0)
                token = place > 0
                out.append([np.add.reduceat(x, first) for x in (
                    token.astype(np.int64), (token & (counts > 0)).astype(np.int64), np.log10(base) * token, np.log10(p) * token)])
            return tuple(map(np.concatenate, zip(*out))) if out else ([],) * 4
        return run
    return map_texts(docs, {"n_tokens": "long", "n_known": "long", "base_score": "double", "score": "double"}, start)


def language_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents by a model that never saw one fold of seven."""
    docs = documents(spark, root)
    held_out = fold(F.col("doc_id"), 7) == 2
    model = train_ngrams(docs.where(~held_out))
    return score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score")
