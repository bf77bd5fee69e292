"""Token counts from a byte-level BPE tokenizer, compiled into a finite-state transducer.

The last token of every prefix of a piece of text fixes how the prefix is tokenized.
After some bytes, all that the future depends on is which recent positions can
still begin a token, what token ended at each, and how many tokens came before it.
These facts are a state.  A transition reads one byte and emits the change in the
number of tokens, so a piece costs one table look-up per byte however long it is.
New pieces of many texts advance together, a byte a step, with their states in
arrays.  Long pieces run alone, through states that are numbered and remembered.

Pieces end where the split pattern ends them.  A long text is cut into chunks, and
each chunk is summed up as a map: a head that continues whatever came before, a count,
and an open tail.  Maps compose associatively, so chunks are combined pairwise.
"""

from __future__ import annotations

import json
import os

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gammamap.llm.common import documents, map_texts

#: The split pattern of byte-level BPE tokenizers.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Characters that are split at a time.
CHUNK = 1 << 16
#: Pieces, and transitions of long pieces, that a Python worker remembers.
REMEMBERED, TRANSITIONS = 1_000_000, 200_000
#: Characters of the longest pieces that advance together.
SHORT = 24
#: Characters of texts whose new pieces are counted together.
TOGETHER = 4 << 20


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary, as letter to byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Table:
    """Whole numbers by whole-number key, looked up for many keys at once."""

    def __init__(self, items: dict[int, int]) -> None:
        self.keys = np.array(sorted(items), np.int64)
        self.values = np.array([items[k] for k in self.keys.tolist()] + [0], np.int64)
        self.keys = np.append(self.keys, np.iinfo(np.int64).max)

    def get(self, keys: np.ndarray, default: int) -> np.ndarray:
        at = np.searchsorted(self.keys, keys)
        return np.where(self.keys[at] == keys, self.values[at], default)


class Merges:
    """Counts the tokens of many short byte strings at once.  Merges must come after those that make their halves.

    The state of a string is a set of live starts: for each position that can still
    begin a token, the trie node of the bytes since, the token that ended there and the
    number of tokens before it.
    """

    NEVER = 1 << 40

    def __init__(self, transducer: Transducer) -> None:
        tokens = {t: i for i, t in enumerate(sorted(transducer.tokens), 1)}  # 0 stands for no token
        node = {s: i for i, s in enumerate(sorted(transducer.starts))}
        self.child = Table({node[s[:-1]] << 8 | s[-1]: i for s, i in node.items() if s})
        self.token = np.zeros(len(node), np.int64)
        # How each token comes about: its halves, and the rank of the merge that joins them.
        self.left, self.right, self.born = (np.full(len(tokens) + 1, v, np.int64) for v in (0, 0, -1))
        for token, i in tokens.items():
            halves = transducer.halves(token)
            if len(halves) == 2 and halves in transducer.rank:
                self.left[i], self.right[i], self.born[i] = tokens[halves[0]], tokens[halves[1]], transducer.rank[halves]
            if len(token) == 1 or self.born[i] >= 0:
                self.token[node[token]] = i
        self.pair = Table({tokens[a] << 32 | tokens[b]: r for (a, b), r in transducer.rank.items()})

    def _apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether each token of ``b`` can follow that of ``a``: no merge ever joins bytes across their border.

        Merges are undone from the last one, which shows every pair that ever met at the
        border and until when.  Of equal merges the left one comes first.
        """
        apart = np.ones(len(a), bool)
        row = np.flatnonzero(a)
        a, b = a[row], b[row]
        a_until, b_until = np.full(len(row), self.NEVER), np.full(len(row), self.NEVER)
        while len(row):
            rank = self.pair.get(a << 32 | b, self.NEVER)
            joined = (rank < a_until) & (rank <= b_until)
            apart[row[joined]] = False
            a_born, b_born = self.born[a], self.born[b]
            undo = a_born > b_born
            a_until, b_until = np.where(undo, a_born, a_until), np.where(undo, b_until, b_born)
            a, b = np.where(undo, self.right[a], a), np.where(undo, b, self.left[b])
            more = ~joined & (np.maximum(a_born, b_born) >= 0)
            row, a, b, a_until, b_until = row[more], a[more], b[more], a_until[more], b_until[more]
        return apart

    def counts(self, pieces: list[bytes]) -> np.ndarray:
        """Number of tokens of each piece."""
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        data, first = np.frombuffer(b"".join(pieces), np.uint8), np.cumsum(sizes) - sizes
        total = np.zeros(len(pieces), np.int64)
        piece = np.flatnonzero(sizes)
        node, ended, before = (np.zeros(len(piece), np.int64) for _ in range(3))
        for at in range(sizes.max(initial=0)):
            node = self.child.get(node << 8 | data[first[piece] + at], -1)
            live = node >= 0
            piece, node, ended, before = piece[live], node[live], ended[live], before[live]
            ends = np.flatnonzero(self.token[node])
            ends = ends[self._apart(ended[ends], self.token[node[ends]])]  # one for each piece
            total[piece[ends]] = before[ends] + 1
            piece, node, ended, before = (np.concatenate(x) for x in (
                (piece, piece[ends]), (node, np.zeros(len(ends), np.int64)), (ended, self.token[node[ends]]), (before, before[ends] + 1)))
            more = sizes[piece] > at + 1
            piece, node, ended, before = piece[more], node[more], ended[more], before[more]
        return total


class Transducer:
    """Counts the tokens of byte strings by a deterministic automaton over the merges of a BPE model."""

    def __init__(self, vocabulary: list[str], merges: list[tuple[str, str]]) -> None:
        letters = byte_letters()
        plain = lambda token: bytes(letters[c] for c in token)
        self.tokens = {plain(t) for t in vocabulary if all(c in letters for c in t)}
        self.starts = {t[:i] for t in self.tokens for i in range(len(t) + 1)}
        self.rank = {(plain(a), plain(b)): i for i, (a, b) in enumerate(merges)}
        self.apart: dict[tuple[bytes, bytes], bool] = {}
        self._reset()

    def _reset(self) -> None:
        # A state: for each position that can begin a token, the bytes since, the token that ended there, tokens since.
        self.states: list[tuple[tuple[bytes, bytes, int], ...]] = [((b"", b"", 0),)]
        self.number = {self.states[0]: 0}
        self.moves: dict[int, tuple[int, int]] = {}

    def halves(self, token: bytes) -> tuple[bytes, ...]:
        """What is left of ``token`` before its last merge."""
        return tuple(self.merged(token, 2))

    def merged(self, data: bytes, least: int = 1) -> list[bytes]:
        """The tokens of ``data`` by applying merges in order, until ``least`` are left; for short strings."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > least:
            best = min(range(len(parts) - 1), key=lambda i: self.rank.get((parts[i], parts[i + 1]), len(self.rank)))
            pair = parts[best], parts[best + 1]
            if pair not in self.rank:
                break
            out, i = [], 0
            while i < len(parts):
                join = tuple(parts[i:i + 2]) == pair
                out.append(parts[i] + parts[i + 1] if join else parts[i])
                i += 1 + join
            parts = out
        return parts

    def _stay_apart(self, a: bytes, b: bytes) -> bool:
        """Whether token ``b`` can follow token ``a``."""
        if (known := self.apart.get((a, b))) is None:
            known = self.apart[a, b] = self.merged(a + b) == [x for x in (a, b) if x]
        return known

    def _move(self, state: int, byte: int) -> tuple[int, int]:
        """Compile the transition of a state on a byte: the next state and the change in tokens."""
        letter = bytes([byte])
        grown = [(since + letter, ended, behind) for since, ended, behind in self.states[state]]
        token, behind = next((s, n) for s, e, n in grown if s in self.tokens and self._stay_apart(e, s))
        change = 1 - behind
        after = tuple((s, e, n + change) for s, e, n in grown if s in self.starts) + ((b"", token, 0),)
        if after not in self.number:
            self.number[after] = len(self.states)
            self.states.append(after)
        found = self.moves[state << 8 | byte] = self.number[after], change
        return found

    def count(self, piece: bytes) -> int:
        """Number of tokens of a piece."""
        if len(self.moves) > TRANSITIONS:
            self._reset()
        state = total = 0
        moves = self.moves
        for byte in piece:
            state, change = moves.get(state << 8 | byte) or self._move(state, byte)
            total += change
        return total


class TokenCounter:
    """Counts the tokens of texts as the tokenizer file ``path`` (byte-level BPE) gives them."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.transducer = Transducer(list(model["vocab"]), merges)
        special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.merges = Merges(self.transducer)
        self.special = regex.compile("|".join(map(regex.escape, special)) or r"(?!)")
        self.pieces = regex.compile(PIECES)
        self.sync = regex.compile(r"(?<=\S)(?=\s)")
        self.known: dict[str, int] = {}

    def _learn(self, pieces: set[str]) -> None:
        """Count the tokens of new pieces."""
        short = [p for p in pieces if len(p) <= SHORT]
        self.known.update(zip(short, self.merges.counts([p.encode() for p in short]).tolist()))
        self.known.update((p, self.transducer.count(p.encode())) for p in pieces if len(p) > SHORT)

    def _sums(self, texts: list[str]) -> list[int]:
        """Tokens of texts that begin and end where pieces do."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        found = list(map(self.pieces.findall, texts))
        if new := set().union(*found) - self.known.keys():
            self._learn(new)
        return [sum(map(self.known.__getitem__, f)) for f in found]

    def _sum(self, text: str) -> int:
        return self._sums([text])[0]

    def _map(self, chunk: str) -> tuple[str, int, str | None]:
        """A chunk as (head, count, tail); without a certain end of a piece all of it is head, and tail is None."""
        # No piece has white space after another character, so one ends wherever white space begins.
        first = self.sync.search(chunk)
        if first is None:
            return chunk, 0, None
        start = end = first.start()
        for back in (256, len(chunk)):
            ends = [m.start() for m in self.sync.finditer(chunk, max(start, len(chunk) - back))]
            if ends:
                end = ends[-1]
                break
        return chunk[:start], self._sum(chunk[start:end]), chunk[end:]

    def _join(self, a: tuple[str, int, str | None], b: tuple[str, int, str | None]) -> tuple[str, int, str | None]:
        """The map of two neighbouring chunks together."""
        if a[2] is None:
            return a[0] + b[0], b[1], b[2]
        if b[2] is None:
            return a[0], a[1], a[2] + b[0]
        return a[0], a[1] + self._sum(a[2] + b[0]) + b[1], b[2]

    def _long(self, text: str) -> int:
        """Tokens of a long text, chunk by chunk."""
        # A chunk boundary must not make white space look as if it began there.
        cuts = [*range(0, len(text), CHUNK), len(text)]
        maps = [self._map(text[a:b]) for a, b in zip(cuts, cuts[1:])]
        while len(maps) > 1:
            maps = [self._join(*maps[i:i + 2]) if i + 1 < len(maps) else maps[i] for i in range(0, len(maps), 2)]
        head, count, tail = maps[0]
        return self._sum(head) + count + self._sum(tail or "")

    def counts(self, texts: list[str | None]) -> list[int]:
        """Number of tokens of each text; null has none.  Special strings in a text count as one token each."""
        total, held, nchars = [0] * len(texts), [], 0

        def add() -> None:
            for (i, _), n in zip(held, self._sums([part for _, part in held])):
                total[i] += n
        for i, text in enumerate(texts):
            parts = self.special.split(text or "")
            total[i] += len(parts) - 1
            for part in parts:
                if len(part) > CHUNK:
                    total[i] += self._long(part)
                    continue
                held.append((i, part))
                nchars += len(part)
                if nchars > TOGETHER:
                    add()
                    held, nchars = [], 0
        add()
        return total

    def count(self, text: str | None) -> int:
        """Number of tokens of one text."""
        return self.counts([text])[0]


_counters: dict[str, TokenCounter] = {}


def _counter(path: str) -> TokenCounter:
    """One compiled counter per Python worker, kept from task to task."""
    if path not in _counters:
        _counters[path] = TokenCounter(path)
    return _counters[path]


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Return (doc_id, n_bytes, n_tokens) for every row of ``docs`` (doc_id, text); null texts count as empty."""
    def start():
        counter = _counter(tokenizer)
        return lambda texts: ([len((t or "").encode()) for t in texts], counter.counts(texts))
    return map_texts(docs, {"n_bytes": "long", "n_tokens": "long"}, start)


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of all documents by the byte-level tokenizer of TOKENIZER_DIR, and which exceed 512."""
    return count_tokens(documents(spark, root), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).withColumn(
        "over_limit", F.col("n_tokens") > 512)
