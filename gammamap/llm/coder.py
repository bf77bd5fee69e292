"""Adaptive context-mixing range coder for token ids, over many blocks at once.

Ids are cut into blocks of equal length that start without contexts and carry a
checksum of their own.  Three predictions share the coding range of each id: the id
that last followed the same two ids, the one that last followed the same one, and
the overall frequencies stored in the header.  How much range each gets follows from
how often it was right so far in all blocks coded together, brought up to date every few steps.
Which predictions were right is coded for four ids at once in one stream of a block,
and the ids that only the frequencies predict in a second one.  Both are range-coded in
asymmetric-numeral form: encoded backwards and decoded forwards, one NumPy step for all blocks.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

BLOCK = 1024
#: Contexts that a block remembers for each order.
SLOTS = 1024
#: Steps of four ids between two updates of the shares.
PERIOD = 8
#: Blocks coded together: enough to fill NumPy's steps, few enough for the processor's cache.
TOGETHER = 1024
#: Bits of the coding range that predictions share, and that frequencies share.
SHARE, FREQ = 14, 20
#: Which prediction was right for each of four ids (0: frequencies, 1: after one id, 2: after two), by the number that stands for them.
FOUR = np.arange(81, dtype=np.uint8)[:, None] // np.array([1, 3, 9, 27], np.uint8) % 3
LOW = np.uint64(1 << 31)
_U = np.uint64


def _slots(before: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slots of the order-2 and order-1 contexts; only the low bits of the products count."""
    one = last * 40503
    return (before * 30011 + one) >> 7 & (SLOTS - 1), one >> 7 & (SLOTS - 1)


def _last_seen(ids: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """For each id of (blocks, steps), the id that came last in the same slot of its block; 0 if none did."""
    steps = ids.shape[1]
    # Each block is sorted by slot on its own; 16-bit numbers are sorted without comparisons.
    key = slots.astype(np.uint16)
    order = (np.argsort(key, axis=1, kind="stable") + np.arange(len(ids))[:, None] * steps).ravel()
    flat, key, found = ids.ravel(), key.ravel()[order], np.zeros(ids.size, ids.dtype)
    same = key[1:] == key[:-1]
    same[steps - 1::steps] = False
    found[order[1:][same]] = flat[order[:-1][same]]
    return found.reshape(ids.shape)


def _table(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids and their frequencies, at least 1 each and 2**FREQ in all."""
    counts = np.bincount(ids)
    names = np.flatnonzero(counts).astype(np.uint32)
    counts = counts[names]
    share = 1 + counts * ((1 << FREQ) - len(names)) // counts.sum()
    share[np.argmax(counts)] += (1 << FREQ) - share.sum()
    return names, share


def _borders(cases: np.ndarray) -> np.ndarray:
    """Borders of the shares of the 81 outcomes, (..., 82), from the cases of each so far, (..., 81)."""
    cases = cases + 1
    share = 1 + cases * ((1 << SHARE) - 81) // cases.sum(axis=-1, keepdims=True)
    ends = np.zeros((*share.shape[:-1], 82), np.uint64)
    np.cumsum(share, axis=-1, out=ends[..., 1:], dtype=np.uint64)
    ends[..., -1] = 1 << SHARE
    return ends


def _push(borders: np.ndarray, parts: np.ndarray, bits: int, lanes: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Encode parts of the range, (steps, blocks), that lie between ``borders``: final states, numbers of words and words by block.

    ``lanes`` says how many blocks, from the first, take part in each step.
    """
    x = np.full(parts.shape[1], LOW, np.uint64)
    words, put = np.zeros(parts.shape, "<u4"), np.zeros(parts.shape, bool)
    for i in range(len(parts) - 1, -1, -1):
        n = lanes[i]
        now, part = x[:n], parts[i, :n]
        start = borders[part]
        size = borders[part + 1] - start
        full = np.greater_equal(now, size << _U(63 - bits), out=put[i, :n])
        words[i, :n] = now
        now = now >> (full * _U(32))
        # The same as (now // size << bits) + now % size + start.
        x[:n] = now // size * (_U(1 << bits) - size) + now + start
    return x, put.sum(axis=0), words.T[put.T]


class _Reader:
    """Takes parts of the range back from the streams of many blocks."""

    def __init__(self, x: np.ndarray, counts: np.ndarray, words: np.ndarray, bits: int) -> None:
        self.x, self.bits, self.mask = x.astype(np.uint64), _U(bits), _U((1 << bits) - 1)
        # Damaged blocks may read on past their end, by one word for each id at most.
        self.words = np.pad(words, (0, BLOCK)).astype(np.uint64)
        self.read = np.cumsum(counts, dtype=np.int64) - counts

    def point(self, n: int) -> np.ndarray:
        """Where in the range the next step of the first ``n`` blocks lies."""
        return self.x[:n] & self.mask

    def take(self, n: int, within: np.ndarray, size: np.ndarray) -> None:
        """Go on after a part of this size in which the point lay ``within``."""
        x = size * (self.x[:n] >> self.bits) + within
        short = x < LOW
        at = np.flatnonzero(short)
        read = self.read[at]
        x[at] = x[at] << _U(32) | self.words[read]
        self.read[at] = read + 1
        self.x[:n] = x


def _encode_blocks(grid: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    """States, numbers of words and words of both streams for the blocks in the rows of ``grid``, numbers of distinct ids."""
    blocks = len(grid)
    last = np.pad(grid, ((0, 0), (1, 0)))[:, :-1]
    before = np.pad(last, ((0, 0), (1, 0)))[:, :-1]
    two, one = (_last_seen(grid, s) == grid for s in _slots(before, last))
    by = np.where(two, np.uint8(2), one)
    right = np.ascontiguousarray((by.reshape(blocks, -1, 4) @ np.array([1, 3, 9, 27], np.uint8)).T).astype(np.int64)
    state = np.pad(right // 27, ((1, 0), (0, 0)))[:-1]
    cell = np.arange(len(right))[:, None] // PERIOD * 3 + state
    cases = np.bincount((cell * 81 + right).ravel(), minlength=len(right) // PERIOD * 243).reshape(-1, 3, 81)
    borders = _borders(np.cumsum(cases, axis=0) - cases).ravel()
    kinds = _push(borders, cell * 82 + right, SHARE, [blocks] * len(right))

    # Blocks with more ids of their own come first, so that those still at work are always the first ones.
    own = by == 0
    number = own.sum(axis=1)
    order = np.argsort(-number, kind="stable")
    left = np.arange(BLOCK) < number[order][:, None]
    place = np.zeros((blocks, BLOCK), np.int32)
    place[left] = grid[order][own[order]]
    return [*kinds, *_push(ends, np.ascontiguousarray(place.T), FREQ, left.sum(axis=0).tolist())]


def encode(ids: np.ndarray) -> bytes:
    """Encode ids below 2**20 (uint32); :func:`decode` gives them back."""
    if not len(ids):
        return struct.pack("<III", 0, 0, 0)
    blocks = -(-len(ids) // BLOCK)
    names, share = _table(ids)
    ends = np.concatenate([[0], np.cumsum(share)]).astype(np.uint64)
    padded = np.full((blocks, BLOCK), names[0], np.uint32)
    padded.ravel()[:len(ids)] = ids
    sums = np.array([zlib.crc32(b) for b in padded.astype("<u4")], "<u4")
    place_of = np.zeros(int(names[-1]) + 1, np.int32)
    place_of[names] = np.arange(len(names))
    header = zlib.compress(np.concatenate([np.diff(names, prepend=np.uint32(0)), share]).astype("<u4").tobytes(), 1)
    parts = [struct.pack("<III", len(ids), len(names), len(header)), header, sums.tobytes()]
    for at in range(0, blocks, TOGETHER):
        coded = _encode_blocks(place_of[padded[at:at + TOGETHER]], ends)
        parts += [a.astype(kind).tobytes() for a, kind in zip(coded, ("<u8", "<u2", "<u4") * 2)]
    return b"".join(parts)


def _decode_blocks(kinds: _Reader, own: _Reader, blocks: int, ends: np.ndarray, place_of: np.ndarray) -> np.ndarray:
    """Numbers of distinct ids of the blocks, a row each."""
    cases, state = np.zeros(243, np.int64), np.zeros(blocks, np.int64)
    right, cells = np.empty((2, BLOCK // 4, blocks), np.int64)
    for i in range(BLOCK // 4):
        if i % PERIOD == 0:
            cases += np.bincount((cells[i - PERIOD:i] + right[i - PERIOD:i]).ravel(), minlength=243) if i else 0
            borders = _borders(cases.reshape(3, 81))
            found = np.repeat(np.tile(np.arange(81), 3), np.diff(borders).astype(np.int64).ravel())
            borders = borders.ravel()
        point = kinds.point(blocks)
        now = right[i] = found[(state << SHARE) + point.view(np.int64)]
        cells[i] = state * 81
        at = state * 82 + now
        low = borders[at]
        kinds.take(blocks, point - low, borders[at + 1] - low)
        state = now // 27
    by = FOUR[right].swapaxes(1, 2).reshape(BLOCK, blocks)

    mine = np.ascontiguousarray(by.T) == 0
    number = mine.sum(axis=1)
    order = np.argsort(-number, kind="stable")
    left = np.arange(BLOCK) < number[order][:, None]
    places = np.zeros((BLOCK, blocks), np.int64)
    size = np.diff(ends)
    for i, n in enumerate(left.sum(axis=0).tolist()):
        point = own.point(n)
        place = places[i, :n] = place_of[point.view(np.int64)]
        own.take(n, point - ends[place], size[place])
    spread, back = np.zeros((blocks, BLOCK), np.int64), np.argsort(order)
    spread[mine] = places.T[back][left[back]]

    grid = np.ascontiguousarray(spread.T)
    base = np.arange(blocks) * SLOTS
    after2, after1 = np.zeros((2, blocks * SLOTS), place_of.dtype)
    before = last = np.zeros(blocks, np.int64)
    for i in range(BLOCK):
        slot2, slot1 = (base + s for s in _slots(before, last))
        ids = grid[i]
        for k, after, slot in ((1, after1, slot1), (2, after2, slot2)):
            hit = np.flatnonzero(by[i] == k)
            ids[hit] = after[slot[hit]]
        after2[slot2] = after1[slot1] = ids
        before, last = last, ids
    return np.ascontiguousarray(grid.T)


def decode(data: bytes) -> np.ndarray:
    """The ids that :func:`encode` was given; ValueError if a block fails its checksum."""
    n, kinds, size = struct.unpack_from("<III", data)
    if not n:
        return np.zeros(0, np.uint32)
    header = np.frombuffer(zlib.decompress(data[12:12 + size]), "<u4")
    names, share = np.cumsum(header[:kinds], dtype=np.uint32), header[kinds:]
    ends = np.concatenate([[0], np.cumsum(share)]).astype(np.uint64)
    # Small numbers keep the tables that are read at random in the processor's cache.
    place_of = np.repeat(np.arange(kinds, dtype=np.uint16 if kinds <= 1 << 16 else np.uint32), share)
    blocks, at = -(-n // BLOCK), 12 + size
    sums = np.frombuffer(data, "<u4", blocks, at)
    at += sums.nbytes
    parts = []
    for done in range(0, blocks, TOGETHER):
        some, readers = min(TOGETHER, blocks - done), []
        for bits in (SHARE, FREQ):
            x = np.frombuffer(data, "<u8", some, at)
            counts = np.frombuffer(data, "<u2", some, at + x.nbytes)
            at += x.nbytes + counts.nbytes
            words = np.frombuffer(data, "<u4", int(counts.sum()), at)
            at += words.nbytes
            readers.append(_Reader(x, counts, words, bits))
        parts.append(names[_decode_blocks(*readers, some, ends, place_of)].astype("<u4"))
    padded = np.concatenate(parts)
    if any(zlib.crc32(b) != s for b, s in zip(padded, sums)):
        raise ValueError("a block of token ids is damaged")
    return padded.ravel()[:n].astype(np.uint32)
