"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, root: str) -> DataFrame:
    """The ``documents`` table of the folder ``root``."""
    return spark.read.parquet(f"{root}/documents.parquet")


def words_of(text: str | None) -> list[bytes]:
    """Words of a text as UTF-8, with A-Z lower-cased; null has none."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def fold(doc_id, modulus: int):
    """The fold of a document: CRC-32 of its id written as text, modulo ``modulus``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % modulus


ARROW = {"long": pa.int64(), "double": pa.float64(), "string": pa.string(), "binary": pa.binary(),
         "array<long>": pa.list_(pa.int64())}


def by_size(batch: pa.RecordBatch, column: int, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Split ``batch`` so that the texts of a part have about ``most`` bytes, or are one text."""
    upto = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    cuts = [0, *(np.flatnonzero(np.diff(upto // most)) + 1).tolist(), batch.num_rows]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def map_texts(docs: DataFrame, fields: dict[str, str], start: Callable[[], Callable[[list], tuple]]) -> DataFrame:
    """Return doc_id and ``fields`` (name: type) computed from the text of every row of ``docs``.

    ``start`` runs once per task and returns the function that turns a list of
    texts into one list of values per field.
    """
    kinds = [ARROW[k] for k in fields.values()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for b in batches:
            columns = work(b.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([b.column(0), *map(pa.array, columns, kinds)], ["doc_id", *fields])
    shape = ", ".join(f"{name} {kind}" for name, kind in {"doc_id": dict(docs.dtypes)["doc_id"], **fields}.items())
    return docs.select("doc_id", "text").mapInArrow(run, shape)


def keep_texts(docs: DataFrame, start: Callable[[], Callable[[str | None], bool]]) -> DataFrame:
    """Rows of ``docs``, all columns kept, whose text passes the test that ``start`` returns in each task."""
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        test = start()
        for b in batches:
            yield b.filter(pa.array(map(test, b.column(place).to_pylist()), pa.bool_()))
    return docs.mapInArrow(run, docs.schema)
