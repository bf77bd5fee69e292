"""Write the token ids of a corpus as compressed files, and read them back.

Documents are ordered by id over the whole table, or stay in the order that they are stored in.  A file is a Parquet part whose
rows are groups of whole documents: their ids, lengths and coded tokens.  Groups
decode on their own, so a lost task repeats only its part.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from gammamap.llm.coder import decode, encode
from gammamap.llm.common import by_size, documents
from gammamap.session import run_folder

#: Token ids in a group, and coded together.
GROUP = 1 << 20
#: Words whose ids a Python worker remembers.
REMEMBERED = 200_000
FILES = "part int, seq int, n_ids long, doc_ids binary, lengths binary, coded binary"


def values(array: pa.Array, cuts: np.ndarray | slice = slice(None)) -> list[bytes]:
    """The values of a binary array, or what lies between some of them when joined."""
    ends = np.frombuffer(array.buffers()[1], np.int32)[array.offset:array.offset + len(array) + 1][cuts].tolist()
    data = memoryview(array.buffers()[2] or b"")
    return [bytes(data[a:z]) for a, z in zip(ends, ends[1:])]


class WordIds:
    """Token ids of single words as packed 32-bit numbers.  Words that come more than once in a batch are remembered."""

    def __init__(self, tokenizer: Tokenizer, finer: bool) -> None:
        self.tokenizer, self.known = tokenizer, {}
        suffix = tokenizer.model.end_of_word_suffix if finer else None
        # Normalising and splitting leave words of these letters as they are, so many go through the model as one text.
        self.small = "^[a-zß-öø-ÿ]+$" if suffix else r"\b\B"
        if suffix:
            self.letters = Tokenizer(tokenizer.model)
            self.letters.pre_tokenizer = pre_tokenizers.Sequence(
                [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
            vocabulary = tokenizer.get_vocab()
            self.last = np.zeros(max(vocabulary.values()) + 1, bool)
            self.last[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True

    def _small(self, words: pa.Array) -> pa.Array:
        """Packed ids of words of small letters."""
        cuts = pa.array([*range(0, len(words), 100), len(words)], pa.int32())
        texts = pc.binary_join(pa.ListArray.from_arrays(cuts, words), " ").to_pylist()
        ids = [np.zeros(0, "<u4")]
        for at in range(0, len(texts) if len(words) else 0, 50):
            ids += [np.array(c.ids, "<u4") for c in self.letters.encode_batch_fast(texts[at:at + 50], add_special_tokens=False)]
        ids = np.concatenate(ids)
        ends = np.append(0, 4 * np.flatnonzero(self.last[ids]) + 4).astype(np.int32)
        if len(ends) != len(words) + 1:
            raise ValueError("the tokenizer doesn't end every word with its suffix")
        return pa.Array.from_buffers(pa.binary(), len(words), [None, pa.py_buffer(ends), pa.py_buffer(ids)])

    def _other(self, words: list[str]) -> pa.Array:
        """Packed ids of any words."""
        ids = []
        for at in range(0, len(words), 1000):
            ids += [array("I", c.ids).tobytes() for c in self.tokenizer.encode_batch_fast(words[at:at + 1000], add_special_tokens=False)]
        return pa.array(ids, pa.binary())

    def of(self, words: pa.DictionaryArray) -> pa.Array:
        """The packed ids of each word."""
        which, names = words.indices.to_numpy(), values(words.dictionary)
        found = pa.array(map(self.known.get, names), pa.binary(), size=len(names))
        new = np.flatnonzero(found.is_null().to_numpy(zero_copy_only=False))
        rest = words.dictionary.take(pa.array(new)).cast(pa.string())
        small = pc.match_substring_regex(rest, self.small)
        parts = [found, self._small(rest.filter(small)), self._other(rest.filter(pc.invert(small)).to_pylist())]
        small = small.to_numpy(zero_copy_only=False)
        new = np.concatenate([new[small], new[~small]])
        place = np.arange(len(names))
        place[new] = len(names) + np.arange(len(new))
        ids = pa.concat_arrays(parts)
        often = new[np.bincount(which, minlength=len(names))[new] > 1]
        if len(self.known) + len(often) > REMEMBERED:
            self.known.clear()
        self.known.update(zip(map(names.__getitem__, often.tolist()), values(ids.take(pa.array(place[often])))))
        return ids.take(pa.array(place[which]))


#: Bytes by kind: white space, letters A-Z and a-z, signs, and all others.
WHITE, LETTER, SIGN, OTHER = range(4)
KIND = np.full(256, OTHER, np.uint8)
KIND[[32, *range(9, 14)]] = WHITE
KIND[[b for b in range(33, 127) if not chr(b).isalnum()]] = SIGN
KIND[[b for b in range(128) if chr(b).isalpha()]] = LETTER
#: Steps of tokenizers that lower-case a text and split it into runs of letters, single digits and runs of signs.
NORMALIZERS = ["NFC", "Replace", "Lowercase"]
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def splits_words(tokenizer: Tokenizer) -> bool:
    """Whether ``tokenizer`` ignores the case of letters and always parts a letter from a sign after it."""
    if tokenizer.normalizer is None or tokenizer.pre_tokenizer is None:
        return False
    normal, split = (json.loads(step.__getstate__()) for step in (tokenizer.normalizer, tokenizer.pre_tokenizer))
    return ([n["type"] for n in normal.get("normalizers", [])] == NORMALIZERS
            and [s.get("pattern", s["type"]) for s in split.get("pretokenizers", [])] == [{"Regex": PIECES}, "ByteLevel"]
            # Else a word could become a special string when its case or its signs are gone.
            and all(re.search(r"[A-Za-z][!-/:-@\[-`{-~]", t.content) for t in tokenizer.get_added_tokens_decoder().values()))


def split_words(texts: pa.Array, finer: bool) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts (no nulls) as UTF-8, and for each text the number of words up to its end.

    ``finer`` lower-cases A-Z and splits words before a sign that follows a letter, which leaves fewer distinct ones.
    """
    texts = pa.concat_arrays([texts.cast(pa.binary())])
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
    ends = ends - ends[0]
    kind = KIND[data]
    before = np.concatenate([[np.uint8(WHITE)], kind])
    before[ends[:-1]] = WHITE
    before, solid = before[:-1], kind != WHITE
    first = before == WHITE
    if finer:
        first |= (before == LETTER) & (kind == SIGN)
        # A letter may join with an accent that follows it, which can depend on its case.
        plain = (data >= 65) & (data <= 90)
        plain[:-1] &= data[1:] < 128
        data = data | plain.view(np.uint8) << 5
    first &= solid
    upto = np.searchsorted(np.flatnonzero(first), ends[1:])
    data = data[solid]
    starts = np.append(np.flatnonzero(first[solid]), len(data)).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(data)]), upto


@cache
def token_packer(path: str, words_apart: bool) -> Callable[[pa.Array], list[bytes]]:
    """A function from texts to their token ids, packed as little-endian 32-bit numbers.

    ``words_apart`` says that the tokenizer drops white space and never joins
    across it; each distinct word is then tokenized once.  Special strings in a
    text are handled as the tokenizer does by default.  A Python worker keeps the function, and the
    words it knows, from task to task.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task is the unit of parallel work
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def whole(texts: pa.Array) -> list[bytes]:
        return [np.array(c.ids, "<u4").tobytes() for c in tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)]
    if not words_apart:
        return lambda texts: whole(pc.fill_null(texts, ""))
    finer = splits_words(tokenizer)
    known = WordIds(tokenizer, finer)
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]

    def pack(texts: pa.Array) -> list[bytes]:
        texts = pc.fill_null(texts, "")
        apart = np.zeros(len(texts), bool)
        for string in special:
            apart |= pc.match_substring(texts, string).to_numpy(zero_copy_only=False)
        words, upto = split_words(pc.if_else(pa.array(apart), "", texts) if apart.any() else texts, finer)
        packed = known.of(words.dictionary_encode())
        found = values(packed, np.append(0, upto))
        if apart.any():
            for i, ids in zip(np.flatnonzero(apart).tolist(), whole(texts.filter(pa.array(apart)))):
                found[i] = ids
        return found
    return pack


def _coded(ids: np.ndarray) -> bytes:
    parts = [encode(ids[at:at + GROUP]) for at in range(0, len(ids), GROUP)]
    return b"".join(len(p).to_bytes(8, "little") + p for p in parts)


def _decoded(coded: bytes) -> np.ndarray:
    parts, at = [np.zeros(0, np.uint32)], 0
    while at < len(coded):
        size = int.from_bytes(coded[at:at + 8], "little")
        parts.append(decode(coded[at + 8:at + 8 + size]))
        at += 8 + size
    return np.concatenate(parts)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int | None = None,
                      words_apart: bool = False, by_id: bool = True) -> None:
    """Write the token ids of ``docs`` (doc_id long, text) to the new folder ``path`` in ascending doc_id order.

    Without ``by_id`` the documents of each file stay in their order, as for a shuffled mix.

    ``end_id`` is appended to every document.  Null texts count as empty, and a
    null doc_id as the smallest.  ``tokenizer`` is a file that all executors can read.
    """
    end = b"" if end_id is None else end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack, part, seq = token_packer(tokenizer, words_apart), TaskContext.get().partitionId(), 0
        ids: list[int] = []
        texts: list[bytes] = []

        def group() -> pa.RecordBatch:
            lengths = np.array([len(t) // 4 for t in texts], "<u8")
            row = [part, seq, int(lengths.sum()), np.array(ids, "<i8").tobytes(), lengths.tobytes(),
                   _coded(np.frombuffer(b"".join(texts), "<u4"))]
            return pa.RecordBatch.from_arrays(
                [pa.array([v], t) for v, t in zip(row, [pa.int32(), pa.int32(), pa.int64()] + [pa.binary()] * 3)],
                ["part", "seq", "n_ids", "doc_ids", "lengths", "coded"])
        held = 0
        for b in batches:
            # Few bytes at a time, so that one group never holds much more than it should.
            for some in by_size(b, 1):
                for doc, packed in zip(some.column(0).to_pylist(), pack(some.column(1))):
                    ids.append(-1 << 63 if doc is None else doc)
                    texts.append(packed + end)
                    held += len(texts[-1]) // 4
                    if held >= GROUP:
                        yield group()
                        ids, texts, held, seq = [], [], 0, seq + 1
        if ids:
            yield group()
    texts = docs.select("doc_id", "text")
    if by_id:
        texts = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    texts.mapInArrow(run, FILES).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read token files back: one row per document with ``doc_id``, ``start`` (ids of all documents before it), ``ids`` (packed)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for part, seq, _, doc_ids, lengths, coded in zip(*(c.to_pylist() for c in b.columns)):
                docs, ends = np.frombuffer(doc_ids, "<i8"), np.cumsum(np.frombuffer(lengths, "<u8")).astype(np.int64)
                packed = _decoded(coded).astype("<u4").tobytes()
                starts = np.concatenate([[0], ends[:-1]])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(docs), part, np.int32)), pa.array(np.full(len(docs), seq, np.int32)),
                     pa.array([None if d == -1 << 63 else d for d in docs.tolist()], pa.int64()), pa.array(starts),
                     pa.array([packed[4 * s:4 * e] for s, e in zip(starts.tolist(), ends.tolist())], pa.binary())],
                    ["part", "seq", "doc_id", "within", "ids"])
    files = spark.read.schema(FILES).parquet(path)
    # Ids before each part, then before each group of it: no window spans more than one row per part or one part's groups.
    parts = files.groupBy("part").agg(F.sum("n_ids").alias("n")).withColumn(
        "ahead", F.sum("n").over(Window.orderBy("part")) - F.col("n"))
    inside = Window.partitionBy("part").orderBy("seq")
    groups = files.select("part", "seq", "n_ids", (F.sum("n_ids").over(inside) - F.col("n_ids")).alias("earlier")).join(
        parts.select("part", "ahead"), "part").select("part", "seq", (F.col("ahead") + F.col("earlier")).alias("base"))
    return files.mapInArrow(run, "part int, seq int, doc_id long, within long, ids binary").join(
        groups, ["part", "seq"]).select("doc_id", (F.col("base") + F.col("within")).alias("start"), "ids")


def encoded_tokens(spark: SparkSession, root: str, docs: DataFrame | None = None) -> DataFrame:
    """Encode all documents, or ``docs`` in their stored order, with the word tokenizer of TOKENIZER_DIR and an end id of 1, and digest what the files give back."""
    path = run_folder(spark, "token-files")
    write_token_files(documents(spark, root) if docs is None else docs, path,
                      os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1, words_apart=True, by_id=docs is None)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
