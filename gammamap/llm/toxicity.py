"""Toxicity by compression distance: which of two dictionaries makes a text shorter.

One Zstandard dictionary is made from the word starts that mark toxic text and one from
those of ordinary text.  Each start of a word is a window, and in scripts without spaces
a window begins at every character.  Windows are spelled with several bytes a letter, so
that a known one compresses to almost nothing, and one that is only partly known doesn't.
A word counts as a hit when the toxic dictionary compresses it shorter by a calibrated
number of bytes; the hits of a text, against its length, give its probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from hashlib import blake2b

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gammamap.llm.common import documents, fold, keep_texts, map_texts
from gammamap.session import materialize

#: Letters of a word's longest window, and bytes that a window is spelled with.
REACH = 7
SPELLED = 28
SHORTEST = 4
#: Labelled documents of each class that the model is fitted on at most; others are left out by hash.
SAMPLE = 8000
#: Compression level: faster ones know only every few bytes of a dictionary.
LEVEL = 5
#: Size of each dictionary, which holds the strongest starts that fit.
DICTIONARY_BYTES = 112_640
#: Evidence (log-likelihood ratio) from which a word start marks toxic text, beyond what the best of so many starts has by chance.
EVIDENCE = 10.0
#: How much more common a mark is in toxic texts than in others, at least.
RATIO = 3
#: Share of the best start's evidence that is enough where labels are few.
BEST = 0.6
#: Probability from which a text counts as toxic.
THRESHOLD = 0.3
MARGINS = range(4, 18)
#: Windows whose result a Python worker remembers.
REMEMBERED = 200_000


@cache
def _letter(letter: str, place: int, size: int) -> bytes:
    """A letter's bytes, which differ by its place and the size of its window."""
    return blake2b(f"{size} {place} {letter}".encode("utf-8", "replace"), digest_size=-(-SPELLED // size)).digest()


def _spell(start: str) -> bytes:
    return b"".join(_letter(c, i, len(start)) for i, c in enumerate(start))[:SPELLED]


#: A word, or what follows a character of a script that is written without spaces (Thai to Khmer, kana and Han).
_UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff"
_START = re.compile(rf"(?=([{_UNSPACED}]{{1,{REACH}}}))[{_UNSPACED}]|([^\W\d_{_UNSPACED}]+)")


def _starts(text: str | None) -> list[str]:
    """The first letters of each word; what stands between letters parts words."""
    return [a or b[:REACH] for a, b in _START.findall((text or "").lower())]


def _dictionary(starts: list[str]) -> bytes:
    """The spelled ``starts``, strongest first, as far as they fit; the strongest stand last, where matches are cheapest."""
    return b"".join(map(_spell, reversed(starts[:DICTIONARY_BYTES // SPELLED]))) or bytes(8)


class _Distance(dict):
    """Bytes that the toxic dictionary saves on the best window at a word's start; none where the ordinary one saves as much."""

    def __init__(self, toxic: bytes, ordinary: bytes) -> None:
        self.toxic, self.ordinary = map(self._compressor, (toxic, ordinary))

    @staticmethod
    def _compressor(content: bytes) -> zstandard.ZstdCompressor:
        plain = zstandard.ZstdCompressionParameters.from_level(
            LEVEL, write_content_size=0, write_dict_id=0, write_checksum=0, format=zstandard.FORMAT_ZSTD1_MAGICLESS)
        return zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT), compression_params=plain)

    def __missing__(self, start: str) -> int:
        if len(self) > REMEMBERED:
            self.clear()
        window = _spell(start)
        toxic = len(self.toxic.compress(window))
        saved = SPELLED - toxic if toxic < len(self.ordinary.compress(window)) else 0
        self[start] = saved = max(saved, self[start[:-1]]) if len(start) > SHORTEST else saved
        return saved


@dataclass(frozen=True)
class ToxicityModel:
    """Two dictionaries, the margin in bytes that makes a hit, and the weights of the calibration."""

    toxic: bytes
    ordinary: bytes
    margin: int
    weights: tuple[float, float, float]


def _features(hits: np.ndarray, words: np.ndarray) -> np.ndarray:
    return np.stack([np.ones(len(hits)), np.log1p(hits), np.log1p(100 * hits / (words + 20.0))], axis=1)


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, float]:
    """Ridge logistic regression by Newton steps: weights and mean log loss."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x.T * (p * (1 - p))) @ x + 0.1 * np.eye(len(w)), x.T @ (y - p) - 0.1 * w)
    p = np.clip(1 / (1 + np.exp(-np.clip(x @ w, -30, 30))), 1e-9, 1 - 1e-9)
    return w, float(-np.mean(y * np.log(p) + (1 - y) * np.log(1 - p)))


def _fragment_counts(sample: DataFrame) -> DataFrame:
    """Documents of each class that hold each word start; ``whole`` marks starts as long as a window goes."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: tuple[Counter, Counter] = Counter(), Counter()
        for b in batches:
            for text, toxic in zip(b.text, b.toxic):
                starts = set(_starts(text))
                counts[int(toxic)].update({(s[:k], False) for s in starts for k in range(SHORTEST, len(s) + 1)})
                counts[int(toxic)].update((s, True) for s in starts)
        keys = list(counts[0].keys() | counts[1].keys())
        yield pd.DataFrame({"start": pd.Series([k[0] for k in keys], dtype=object), "whole": [k[1] for k in keys],
                            "toxic": [counts[1][k] for k in keys], "ordinary": [counts[0][k] for k in keys]})
    return sample.select("text", "toxic").mapInPandas(
        run, "start string, whole boolean, toxic long, ordinary long").groupBy("start", "whole").agg(
        F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel | None:
    """Fit on the documents that ``labels`` (doc_id, toxic 0/1) names; None without both classes.

    At most ``sample`` documents of each class are used, chosen by a hash of
    their id.  Three quarters of each class train the dictionaries, the rest
    calibrates them; the only document of a class does both.
    """
    labels = labels.where("doc_id is not null and toxic in (0, 1)").select(
        "doc_id", F.col("toxic").cast("int").alias("toxic"), F.xxhash64("doc_id").alias("draw"))
    chosen = labels.where("toxic = 1").orderBy("draw", "doc_id").limit(sample).union(
        labels.where("toxic = 0").orderBy("draw", "doc_id").limit(sample))
    texts = materialize(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "labelled")
    ranks = texts.select("doc_id", "toxic", "draw").distinct().withColumns({
        "rank": F.row_number().over(Window.partitionBy("toxic").orderBy("draw", "doc_id")),
        "alone": F.count("*").over(Window.partitionBy("toxic")) == 1})
    texts = materialize(texts.join(F.broadcast(ranks.drop("draw")), ["doc_id", "toxic"]), "ranked")
    train = texts.where("rank % 4 <> 2")
    calibrates = (F.col("rank") % 4 == 2) | F.col("alone")
    size = {r[0]: r[1] for r in train.groupBy("toxic").count().collect()}
    if len(size) < 2:
        return None
    counts = materialize(_fragment_counts(train), "starts")
    share = size[1] / (size[0] + size[1])
    term = lambda n, expected: F.when(n > 0, n * F.log(n / expected)).otherwise(0.0)
    holders = F.col("toxic") + F.col("ordinary")
    ranked = counts.where(~F.col("whole") & (F.col("toxic") * size[0] > RATIO * F.col("ordinary") * size[1])).withColumn(
        "evidence", 2 * (term(F.col("toxic"), holders * share) + term(F.col("ordinary"), holders * (1 - share))))
    # Few labels give little evidence for any start: then the best ones count.
    best = ranked.agg(F.max("evidence")).first()[0] or 0.0
    enough = EVIDENCE + 2 * np.log(max(counts.where("not whole").count(), 1))
    fit = DICTIONARY_BYTES // SPELLED  # no dictionary holds more starts
    marks = [r[0] for r in ranked.where(F.col("evidence") >= min(enough, BEST * best)).orderBy(
        F.desc("evidence"), "start").limit(fit).select("start").collect()]
    if not marks:
        return None
    known = set(marks)
    # The shortest mark of a family of words stands for all of them.
    toxic = [s for s in marks if not any(s[:k] in known for k in range(SHORTEST, len(s)))]
    ordinary = [r[0] for r in counts.where(F.col("whole") & (F.col("ordinary") * size[1] >= F.col("toxic") * size[0])).orderBy(
        F.desc("ordinary"), "start").limit(fit).select("start").collect()]
    content = [_dictionary(toxic), _dictionary(ordinary)]

    held = map_texts(texts.where(calibrates), {"words": "long", "hits": "array<long>"},
                     lambda: _counter(content, list(MARGINS))).join(F.broadcast(chosen), "doc_id").toPandas()
    if held.toxic.nunique() < 2:
        return None
    hits, y = np.stack(held.hits.to_numpy()), held.toxic.to_numpy(float)
    fits = [(*_logistic(_features(hits[:, i], held.words.to_numpy(float)), y), m) for i, m in enumerate(MARGINS)]
    weights, _, margin = min(fits, key=lambda f: f[1])
    total = {r[0]: r[1] for r in labels.groupBy("toxic").count().collect()}
    drawn = {t: int((y == t).sum()) for t in (0, 1)}
    shift = np.log(total[1] / total[0]) - np.log(drawn[1] / drawn[0])  # classes are not drawn in their true shares
    return ToxicityModel(*content, margin, (float(weights[0] + shift), *map(float, weights[1:])))


def _counter(content: list[bytes], margins: list[int]):
    """A function from texts to their word counts and the windows that beat each margin."""
    distance = _Distance(*content)

    def count(texts: list[str | None]) -> tuple[list[int], list[list[int]]]:
        starts = [_starts(t) for t in texts]
        saved = [np.fromiter(map(distance.__getitem__, s), np.int64, len(s)) for s in starts]
        return [len(s) for s in starts], [[int((s >= m).sum()) for m in margins] for s in saved]
    return count


def _scorer(model: ToxicityModel | None):
    """A function from texts to probabilities; without a model every score is 0."""
    if model is None:
        return lambda texts: np.zeros(len(texts))
    count = _counter([model.toxic, model.ordinary], [model.margin])

    def score(texts: list[str | None]) -> np.ndarray:
        words, hits = map(np.array, count(texts))
        return 1 / (1 + np.exp(-_features(hits[:, 0], words) @ np.array(model.weights))) if texts else np.zeros(0)
    return score


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """Return (doc_id, score) for every row of ``docs`` (doc_id, text): the probability that a text is toxic.

    Null and empty texts score like a text without hits; without a model every score is 0.
    """
    def start():
        score = _scorer(model)
        return lambda texts: (score(texts),)
    return map_texts(docs, {"score": "double"}, start)


def without_toxic(docs: DataFrame, model: ToxicityModel | None, threshold: float = THRESHOLD) -> DataFrame:
    """Rows of ``docs`` whose text scores below ``threshold``."""
    def start():
        score = _scorer(model)
        return lambda text: bool(score([text])[0] < threshold)
    return keep_texts(docs, start)


def toxicity_model(spark: SparkSession, docs: DataFrame, root: str) -> ToxicityModel | None:
    """The model of the ``labels`` table; one fold of four is held out of its training."""
    labels = spark.read.parquet(f"{root}/labels.parquet").where(fold(F.col("doc_id"), 4) != 2)
    return fit_toxicity(docs, labels)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document and mark the held-out fold."""
    docs = documents(spark, root)
    return score_toxicity(docs, toxicity_model(spark, docs, root)).select(
        "doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
