"""Phrase collocations: word sequences that occur together more often than their parts would by chance.

Phrases are counted by prefix-free parsing.  Each text is cut into chunks wherever a
word's content triggers a cut, so equal passages give equal chunks wherever they stand.
Equal chunks are first added up into a dictionary, and the phrases inside each distinct
chunk then count as often as the chunk occurs.  A chunk also holds the first words of
the next one, after a mark; a phrase counts in the chunk that it begins in, so each
occurrence counts once.

Only frequent phrases are wanted, and a phrase is no more frequent than its parts.  So
words are counted first, then pairs of frequent words, and so on.  Which parts are
frequent is told by a bit table of fixed size.  It may let rare phrases through, which
are then counted for nothing, but never holds a frequent one back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gammamap.llm.common import by_size, documents
from gammamap.session import materialize

#: Every how many words, on average, a word triggers a cut.
CUT_EVERY = 53
#: Bytes of chunks whose phrases a task adds up at once.
HELD_BYTES = 2 << 20
#: Bits, as a power of two, of the table of frequent phrases, and of one of its segments.
TABLE_BITS, SEGMENT_BITS = 27, 16
#: Separators inside chunks: of words, of pieces, of the words that the next chunk begins with, and of chunks.
SPACE, BREAK, NEXT, END = b" \n\t\v"


def _plain_bytes() -> np.ndarray:
    """What each byte of a text becomes: lower case, a space for a tab, and a line feed for what ends a piece."""
    table = np.arange(256, dtype=np.uint8)
    table[ord("A"):ord("Z") + 1] += 32
    table[ord("\t")] = SPACE
    table[list(b".,;:!?\n\v\f\r")] = BREAK
    return table


def _word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words begin and end in ``data``, which ends with a separator."""
    apart = (data == SPACE) | (data == BREAK) | (data == NEXT) | (data == END)
    edges = np.flatnonzero(np.diff(apart, prepend=True))
    return edges[::2], edges[1::2]


def _starts_of(groups: np.ndarray) -> np.ndarray:
    """Whether each element begins a new run of equal ones."""
    return np.append(True, groups[1:] != groups[:-1])


def _chunks(texts: pa.Array, overlap: int) -> tuple[list[bytes], np.ndarray]:
    """The chunks of ``texts``, and the number of the text that each is from."""
    texts = [t or b"" for t in texts.cast(pa.binary()).to_pylist()]
    data = _plain_bytes()[np.frombuffer(b"\n".join([*texts, b""]), np.uint8)]
    starts, ends = _word_bounds(data)
    if not len(starts):
        return [], starts
    source = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts, side="right")
    piece = _starts_of(np.cumsum(data == BREAK)[starts])
    content = np.add.reduceat(np.append(data, 0).astype(np.int64) ** 3, np.stack([starts, ends], 1).ravel())[::2]
    begin = np.flatnonzero(_starts_of(source) | (content % CUT_EVERY == 0))
    after = np.append(begin[1:], len(starts))  # the word after the chunk
    piece_end = np.append(np.flatnonzero(piece)[1:], len(starts))[np.cumsum(piece)[after - 1] - 1]
    beyond = np.minimum(after + overlap, piece_end)
    plain, mark = data.tobytes(), bytes([NEXT])
    return [plain[a:b] + mark + plain[b:c] if c > b else plain[a:b] for a, b, c in zip(
        starts[begin].tolist(), ends[after - 1].tolist(), ends[beyond - 1].tolist())], source[begin]


def chunk_dictionary(docs: DataFrame, longest: int = 3) -> DataFrame:
    """Distinct chunks of ``docs`` (lang, text) for phrases of up to ``longest`` words: lang, chunk, times."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for some in by_size(b, 1):
                made, source = _chunks(some.column(1), longest - 1)
                found = pa.table({"lang": some.column(0).take(pa.array(source)), "chunk": pa.array(made, pa.binary())})
                counted = found.group_by(["lang", "chunk"]).aggregate([([], "count_all")])
                yield from counted.rename_columns(["lang", "chunk", "times"]).to_batches()
    return docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").mapInArrow(
        run, "lang string, chunk binary, times long").groupBy("lang", "chunk").agg(F.sum("times").alias("times"))


def _places(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """The place in the bit table of the phrase of ``size`` words that begins at each word."""
    if len(starts) < size:
        return np.zeros(0, np.int64)
    sizes = ends - starts
    within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    letters = (data[np.repeat(starts, sizes) + within].astype(np.uint64) + np.uint64(7)) ** 3
    word = np.add.reduceat(letters * (within.astype(np.uint64) * np.uint64(2) + np.uint64(1)) ** 5, np.cumsum(sizes) - sizes)
    mixed = np.zeros(len(starts) - size + 1, np.uint64)
    for k in range(size):
        mixed = (mixed ^ word[k:len(word) - size + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return (mixed * np.uint64(0xD1342543DE82EF95) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


def _bit_table(often: DataFrame, size: int) -> np.ndarray:
    """The bit table of the phrases of ``size`` words in ``often`` (phrase), as bytes."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            data = np.frombuffer(b"\n".join([*b.column(0).to_pylist(), b""]), np.uint8)
            found = np.unique(_places(data, *_word_bounds(data), size)[::size])
            yield pa.RecordBatch.from_arrays([pa.array(found >> SEGMENT_BITS), pa.array(found)], ["segment", "place"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments: dict[int, np.ndarray] = {}
        for b in batches:
            place = b.column(1).to_numpy()
            for segment in np.unique(place >> SEGMENT_BITS).tolist():
                bits = segments.setdefault(segment, np.zeros(1 << SEGMENT_BITS, bool))
                bits[place[place >> SEGMENT_BITS == segment] - (segment << SEGMENT_BITS)] = True
        for segment, bits in segments.items():
            yield pa.RecordBatch.from_arrays([pa.array([segment]), pa.array([np.packbits(bits).tobytes()])], ["segment", "bits"])
    table = np.zeros((1 << TABLE_BITS - SEGMENT_BITS, 1 << SEGMENT_BITS - 3), np.uint8)
    for segment, bits in often.select("phrase").mapInArrow(place, "segment long, place long").repartition("segment").mapInArrow(
            pack, "segment long, bits binary").collect():
        table[segment] = np.frombuffer(bits, np.uint8)
    return table.ravel()


def _phrases(found: pa.Table, size: int, parts: np.ndarray | None) -> pa.Table:
    """Add up the phrases of ``size`` words whose parts are in the bit table ``parts``: lang, phrase, times."""
    data = np.frombuffer(b"\v".join([*found["chunk"].to_pylist(), b""]), np.uint8)
    starts, ends = _word_bounds(data)
    chunk = np.cumsum(data == END)[starts]
    piece = np.cumsum((data == END) | (data == BREAK))[starts]
    marks = np.cumsum(data == NEXT)[starts]
    first = _starts_of(chunk)
    own = marks == marks[first][np.cumsum(first) - 1]
    count = max(len(starts) - size + 1, 0)
    wanted = own[:count] & (piece[:count] == piece[size - 1:])
    if parts is not None:
        place = _places(data, starts, ends, size - 1)
        often = parts[place >> 3] >> (7 - (place & 7)) & 1 == 1
        wanted &= often[:count] & often[1:count + 1]
    whole = np.flatnonzero(wanted)
    text = data.tobytes()
    words = pa.array([text[a:b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary())
    phrase = pc.binary_join_element_wise(*(words.take(pa.array(whole + k)) for k in range(size)), b" ")
    lang, times, of = found["lang"].combine_chunks(), found["times"].combine_chunks(), pa.array(chunk[whole])
    return pa.table({"lang": lang.take(of), "phrase": phrase, "times": times.take(of)}).group_by(
        ["lang", "phrase"]).aggregate([("times", "sum")]).select(["lang", "phrase", "times_sum"]).rename_columns(["lang", "phrase", "times"])


def _counted(chunks: DataFrame, size: int, parts: np.ndarray | None) -> DataFrame:
    """How often each phrase of ``size`` words occurs, if its parts are in the bit table ``parts``: lang, phrase, times."""
    table = None if parts is None else chunks.sparkSession.sparkContext.broadcast(parts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, nbytes = [], 0
        for b in batches:
            held.append(b)
            nbytes += b.nbytes
            if nbytes >= HELD_BYTES:
                yield from _phrases(pa.Table.from_batches(held), size, table and table.value).to_batches()
                held, nbytes = [], 0
        if nbytes:
            yield from _phrases(pa.Table.from_batches(held), size, table and table.value).to_batches()
    return chunks.mapInArrow(run, "lang string, phrase binary, times long").groupBy("lang", "phrase").agg(
        F.sum("times").alias("times"))


def frequent_phrases(chunks: DataFrame, longest: int = 3, least: int = 10) -> DataFrame:
    """Phrases of 1 to ``longest`` words that occur at least ``least`` times: lang, phrase, times.

    The empty phrase stands for all words of a language, frequent or not.
    """
    chunks = materialize(chunks, "chunks")
    words = materialize(_counted(chunks, 1, None), "words")
    levels = [words.where(F.col("times") >= least)]
    for size in range(2, longest + 1):
        levels.append(materialize(_counted(chunks, size, _bit_table(levels[-1], size - 1)).where(F.col("times") >= least), "phrases"))
    found = words.groupBy("lang").agg(F.sum("times").alias("times")).select("lang", F.lit(b"").alias("phrase"), "times")
    for level in levels:
        found = found.unionByName(level)
    return found.withColumn("phrase", F.col("phrase").cast("string"))


def _parts(words: Column) -> Column:
    """The shorter phrases, of two words and more, that lie in ``words``."""
    of_size = lambda n: F.transform(F.sequence(F.lit(1), F.size(words) - n + 1), lambda i: F.array_join(F.slice(words, i, n), " "))
    return F.flatten(F.transform(F.sequence(F.lit(2), F.size(words) - 1), of_size))


def collocations(often: DataFrame, inside: int = 50, top: int = 2000) -> DataFrame:
    """Rank the phrases of two words and more in ``often``, as :func:`frequent_phrases` gives them.

    A phrase of ``a`` occurrences scores 1,000,000 a² / (l r), rounded down, at the cut
    into parts of l and r occurrences where this is lowest, ties to the earliest cut.
    Phrases are left out where a longer one that holds them has ``inside`` percent of
    their occurrences.  Returns the first ``top`` of each language: lang, rank, phrase,
    a, l, r, n (the language's words) and score.
    """
    found = often.withColumn("words", F.split("phrase", " ")).where(F.size("words") > 1)
    cut = lambda k: F.struct(k.alias("k"), F.array_join(F.slice("words", F.lit(1), k), " ").alias("left"), F.array_join(
        F.slice("words", k + 1, F.size("words") - k), " ").alias("right"))
    cuts = found.withColumn("cut", F.explode(F.transform(F.sequence(F.lit(1), F.size("words") - 1), cut))).select(
        "lang", "phrase", F.col("times").alias("a"), "cut.k", "cut.left", "cut.right")
    part = lambda side, name: often.select("lang", F.col("phrase").alias(side), F.col("times").alias(name))
    scored = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"]).withColumn(
        "score", F.expr("1000000 * cast(a as decimal(15)) * cast(a as decimal(15)) div (cast(l as decimal(15)) * cast(r as decimal(15)))"))
    lowest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    holders = found.where(F.size("words") > 2).select(
        "lang", "times", F.explode(_parts(F.col("words"))).alias("phrase")).groupBy("lang", "phrase").agg(
        F.max("times").alias("longer"))
    free = lowest.join(holders, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < inside * F.col("a")))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    first = free.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return first.join(often.where("phrase = ''").select("lang", F.col("times").alias("n")), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 strongest phrases of two and three words in each language of the documents."""
    return collocations(frequent_phrases(chunk_dictionary(documents(spark, root))))
