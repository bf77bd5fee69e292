"""A compact n-gram trie in memory-mapped files.

Level 1 holds the words by hash with their counts.  Every further level lists, context
by context, the words that followed it.  Where a context's words begin is a monotone
sequence and kept in Elias-Fano form; smoothed probabilities are quantised to 16 bits.
A query looks for its word only between the pointers of its context.  Levels are cut
into shards of neighbouring contexts, so files stay small and tasks build them apart.
"""

from __future__ import annotations

import io
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyarrow import fs

#: Steps of a quantised probability per power of two.
STEPS = 2048
#: Stands for a word that the model doesn't know.
UNKNOWN = (1 << 32) - 1
#: More bytes than the header of a stored array takes.
HEADER = 1024
_U = np.uint64


def save(uri: str, array: np.ndarray) -> None:
    """Write an array; it appears whole or not at all, whichever attempt of a task writes it."""
    store, path = fs.FileSystem.from_uri(uri)
    store.create_dir(path.rpartition("/")[0])
    draft = f"{path}.{np.random.SeedSequence().entropy:x}"
    with store.open_output_stream(draft) as out:
        np.save(out, array)
    store.move(draft, path)


def load(uri: str) -> np.ndarray:
    """Map an array into memory, or read it where the store can't be mapped.  No file stays open."""
    store, path = fs.FileSystem.from_uri(uri)
    local = isinstance(store, fs.LocalFileSystem)
    with pa.memory_map(path) if local else store.open_input_file(path) as file:
        data = file.read_buffer()
    head = io.BytesIO(data[:HEADER])
    np.lib.format.read_magic(head)
    (size,), _, kind = np.lib.format.read_array_header_1_0(head)
    return np.frombuffer(data, kind, size, head.tell()) if size else np.zeros(0, kind)


def quantise(p: np.ndarray) -> np.ndarray:
    """Probabilities as 16-bit codes, rounded down so that no distribution exceeds 1; 0 has the last code."""
    with np.errstate(divide="ignore"):
        return np.minimum(np.ceil(-np.log2(p) * STEPS), 65535).astype(np.uint16)


#: Probability of each code.
VALUES = np.append(np.exp2(-np.arange(65535) / STEPS), 0.0)


def narrow(counts: np.ndarray) -> np.ndarray:
    """The same numbers in the smallest type that holds them."""
    return counts.astype(np.min_scalar_type(counts.max(initial=0)))


class Pointers:
    """A monotone sequence of integers in Elias-Fano form."""

    PARTS = ("high", "before", "low")

    def __init__(self, high: np.ndarray, before: np.ndarray, low: np.ndarray) -> None:
        self.high, self.before, self.low = high, before, low
        self.shift = _U(8 * low.itemsize if len(low) else 0)

    @classmethod
    def build(cls, values: np.ndarray) -> Pointers:
        """Low bits are stored as they are, high bits in unary with the number of ones before each word."""
        mean = int(values[-1]) // len(values)
        kind = np.uint16 if mean >= 1 << 15 else np.uint8
        shift = 0 if mean < 1 << 7 else 8 * np.dtype(kind).itemsize
        at = (values.astype(np.int64) >> shift) + np.arange(len(values))
        bits = np.zeros(-(-(int(at[-1]) + 1) // 64) * 64, np.uint8)
        bits[at] = 1
        high = np.packbits(bits, bitorder="little").view("<u8")
        ones = np.bitwise_count(high).astype(np.int64)
        return cls(high, np.cumsum(ones) - ones, values.astype(kind) if shift else np.zeros(0, kind))

    def __getitem__(self, i: np.ndarray) -> np.ndarray:
        word = np.searchsorted(self.before, i, "right") - 1
        rest, bits, at = i - self.before[word], self.high[word], word * 64
        for half in (32, 16, 8, 4, 2, 1):
            part = bits & _U((1 << half) - 1)
            ones = np.bitwise_count(part).astype(np.int64)
            up = rest >= ones
            rest = rest - ones * up
            at += half * up
            bits = np.where(up, bits >> _U(half), part)
        value = at - i
        return (value << int(self.shift)) + self.low[i] if self.shift else value


class Words:
    """Level 1: words by hash.  A word's id is its place in hash order."""

    def __init__(self, uri: str, starts: list[int]) -> None:
        # Shard s holds the hashes whose top bits are s; starts[s] is its first id.
        self.starts, self.bits = starts, (len(starts) - 2).bit_length()
        self.hashes, self.counts = ([load(f"{uri}/{s}.{part}.npy") if n else None for s, n in enumerate(np.diff(starts))]
                                    for part in ("hashes", "counts"))

    @staticmethod
    def write(uri: str, shard: int, hashes: np.ndarray, counts: np.ndarray) -> None:
        """Write one shard from its hashes in order."""
        save(f"{uri}/{shard}.hashes.npy", hashes)
        save(f"{uri}/{shard}.counts.npy", narrow(counts))

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids (-1 for unknown words) and counts of the words with the given uint64 hashes."""
        ids, counts = np.full(len(hashes), -1, np.int64), np.zeros(len(hashes), np.int64)
        shard = (hashes >> _U(64 - self.bits)).astype(np.int64) if self.bits else np.zeros(len(hashes), np.int64)
        for s in np.unique(shard).tolist():
            if self.hashes[s] is None:
                continue
            mine = np.flatnonzero(shard == s)
            at = np.minimum(np.searchsorted(self.hashes[s], hashes[mine]), len(self.hashes[s]) - 1)
            known = self.hashes[s][at] == hashes[mine]
            ids[mine[known]], counts[mine[known]] = at[known] + self.starts[s], self.counts[s][at[known]]
        return ids, counts

    def count(self, ids: np.ndarray) -> np.ndarray:
        """How often the word of each id was seen."""
        out, shard = np.zeros(len(ids), np.int64), np.searchsorted(self.starts, ids, "right") - 1
        for s in np.unique(shard).tolist():
            mine = shard == s
            out[mine] = self.counts[s][ids[mine] - self.starts[s]]
        return out


class Level:
    """The words that follow each context, with their quantised probabilities and the context's back-off weight."""

    ARRAYS = ("words", "counts", "own", "backoff", *Pointers.PARTS)

    def __init__(self, uri: str, starts: list[int], span: int) -> None:
        # Shard s holds the contexts from s * span on; starts[s] is its first node.
        self.starts, self.span = starts, span
        self.shards = [{a: load(f"{uri}/{s}.{a}.npy") for a in self.ARRAYS} if n else None
                       for s, n in enumerate(np.diff(starts))]
        self.pointers = [s and Pointers(*(s[a] for a in Pointers.PARTS)) for s in self.shards]

    @staticmethod
    def write(uri: str, shard: int, span: int, local: np.ndarray, words: np.ndarray, counts: np.ndarray,
              context_counts: np.ndarray, discount: float, last: bool) -> None:
        """Write one shard from its n-grams, sorted by context (from the shard's first on) and word.

        The ``last`` level keeps no counts, as no longer n-grams need them.
        """
        own = (counts - discount) / context_counts
        left = 1 - np.bincount(local, own, span)
        ends = np.concatenate([[0], np.cumsum(np.bincount(local, minlength=span))])
        p = Pointers.build(ends)
        arrays = (words, narrow(counts[:0] if last else counts), quantise(own), quantise(np.clip(left, 1e-9, 1)), p.high, p.before, p.low)
        for name, array in zip(Level.ARRAYS, arrays):
            save(f"{uri}/{shard}.{name}.npy", array)

    def _by_shard(self, which: np.ndarray, work: Callable[[int, np.ndarray], None]) -> None:
        if len(self.shards) == 1:
            if self.shards[0] and len(which):
                work(0, np.arange(len(which)))
            return
        order = np.argsort(which, kind="stable")
        cuts = np.searchsorted(which[order], np.arange(len(self.shards) + 1))
        for s, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
            if b > a and self.shards[s]:
                work(s, order[a:b])

    def find(self, context: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Nodes (-1 if absent), own probabilities and back-off weights for known contexts and words."""
        node, own, left = np.full(len(word), -1, np.int64), np.zeros(len(word)), np.ones(len(word))

        def work(s: int, mine: np.ndarray) -> None:
            # Equal pairs are looked up once, and neighbours in the files one after the other.
            part, keys = self.shards[s], (context[mine] - s * self.span).astype(_U) << _U(32) | word[mine].astype(_U)
            order = np.argsort(keys)
            keys, mine = keys[order], mine[order]
            new = np.concatenate([[True], keys[1:] != keys[:-1]])
            pairs = keys[new]
            at, target = (pairs >> _U(32)).astype(np.int64), pairs.astype(np.uint32)
            first = np.concatenate([[True], at[1:] != at[:-1]])
            contexts, of = at[first], np.cumsum(first) - 1
            low, end = self.pointers[s][contexts][of], self.pointers[s][contexts + 1][of]
            high, words = end.copy(), part["words"]
            # The first word of the context that is not smaller.
            open_ = np.flatnonzero(low < high)
            while len(open_):
                middle = (low[open_] + high[open_]) >> 1
                less = words[middle] < target[open_]
                low[open_[less]], high[open_[~less]] = middle[less] + 1, middle[~less]
                open_ = open_[low[open_] < high[open_]]
            there = np.flatnonzero(low < end)
            there = there[words[low[there]] == target[there]]
            found, share = np.full(len(pairs), -1, np.int64), np.zeros(len(pairs))
            found[there], share[there] = low[there] + self.starts[s], VALUES[part["own"][low[there]]]
            pair = np.cumsum(new) - 1
            node[mine], own[mine], left[mine] = found[pair], share[pair], VALUES[part["backoff"][contexts]][of][pair]
        self._by_shard(context // self.span, work)
        return node, own, left

    def count(self, node: np.ndarray) -> np.ndarray:
        """How often the n-gram of each node was seen."""
        out = np.zeros(len(node), np.int64)

        def work(s: int, mine: np.ndarray) -> None:
            out[mine] = self.shards[s]["counts"][node[mine] - self.starts[s]]
        self._by_shard(np.searchsorted(self.starts, node, "right") - 1, work)
        return out
