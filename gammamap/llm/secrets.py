"""Secrets in documents: long random-looking strings, with false positives removed by a random forest.

The forest is trained from labelled findings.  It judges a candidate by its length, by
how often it changes between kinds of characters, by how much of it ordinary words
cover, by whether it looks like a path or stands in one, and by the words next to it.
Everything runs as DataFrame expressions and Spark ML.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What may be a secret: a run of at least 16 characters that keys, tokens and hashes are written in.
CANDIDATE = r"[A-Za-z0-9+/=_\-]{16,}"
#: A name and its sign at the end of what stands before a candidate in the same word.
NAMED = r"([A-Za-z][A-Za-z0-9_\-]*)[\"']*([=:])[^A-Za-z0-9]*$"
#: Places whose findings are usually made up for show.
SAMPLE_PATH = r"(?i)(^|[/_.\-])(test|tests|example|examples|sample|samples|fixture|fixtures|doc|docs|mock)([/_.\-]|$)"
#: Documents that a word must occur in to count as ordinary.
COMMON = 5
#: Labelled findings that the forest is grown from at most; others are left out by hash.
SAMPLE = 50_000
NUMBERS = ["length", "digits", "letter_digit", "lower_upper", "vowel_consonant", "covered", "slashes", "sample_path"]


def candidates(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Every candidate in ``docs`` (doc_id, text): one row each with its word's place and its neighbours.

    ``part`` numbers the candidates of a word from 0.  Where the word itself names
    the candidate, as in ``"name":"value"``, that name and sign stand before it.
    ``path`` names the column with the document's path, if it has one.  Null and
    empty texts have no candidates.
    """
    words = F.split(F.regexp_replace("text", r"^[\x20\x09-\x0D]+", ""), r"[\x20\x09-\x0D]+")
    listed = docs.select("doc_id", (F.col(path).cast("string") if path else F.lit(None).cast("string")).alias("path"),
                         words.alias("words"))
    places = F.filter(F.transform("words", lambda w, i: F.struct(i.alias("place"), w.alias("word"))),
                      lambda x: (F.length(x["word"]) >= 16) & x["word"].rlike(CANDIDATE))
    split = listed.withColumn("at", F.explode(places)).select(
        "doc_id", "path", F.col("at.place").alias("place"), F.split("at.word", CANDIDATE).alias("between"),
        F.regexp_extract_all("at.word", F.lit(CANDIDATE), F.lit(0)).alias("values"),
        F.slice("words", F.greatest(F.col("at.place") - 1, F.lit(1)), F.least(F.col("at.place"), F.lit(2))).alias("before"),
        F.slice("words", F.col("at.place") + 2, F.lit(1)).alias("after"))
    lead = F.concat(F.when(F.col("part") > 0, F.get("values", F.col("part") - 1)).otherwise(""), F.get("between", F.col("part")))
    named = F.array(F.regexp_extract("lead", NAMED, 1), F.regexp_extract("lead", NAMED, 2))
    return split.select("*", F.posexplode("values").alias("part", "value")).withColumn("lead", lead).select(
        "doc_id", "path", "place", "part", "value",
        F.when(F.col("lead").rlike(NAMED), named).otherwise(F.col("before")).alias("before"), "after")


def ordinary_words(docs: DataFrame, documents: int = COMMON) -> DataFrame:
    """Words (``word``) of 3 to 15 letters a-z that occur in at least ``documents`` texts."""
    found = F.filter(F.array_distinct(F.split(F.lower("text"), "[^a-z]+")), lambda w: F.length(w).between(3, 15))
    return docs.select(F.explode(found).alias("word")).groupBy("word").count().where(F.col("count") >= documents).select("word")


def _share(pattern: str) -> Column:
    return F.regexp_count("value", F.lit(pattern)) / F.length("value")


def _features(found: DataFrame, words: DataFrame) -> DataFrame:
    """Add the forest's inputs to candidates."""
    values = found.select("value").distinct()
    covered = values.select("value", F.explode(F.regexp_extract_all(F.lower("value"), F.lit("([a-z]{3,})"))).alias("word")).join(
        words, "word").groupBy("value").agg(F.sum(F.length("word")).alias("letters"))
    side = lambda column, mark: F.transform(column, lambda w: F.concat(F.lit(mark), F.lower(F.regexp_extract(w, r"[A-Za-z]+|[^A-Za-z\s]", 0))))
    return found.join(covered, "value", "left").withColumns({
        "length": F.length("value").cast("double"),
        "digits": _share("[0-9]"),
        "letter_digit": _share("(?<=[A-Za-z])[0-9]|(?<=[0-9])[A-Za-z]"),
        "lower_upper": _share("(?<=[a-z])[A-Z]|(?<=[A-Z])[a-z]"),
        "vowel_consonant": _share("(?i)(?<=[aeiou])[b-df-hj-np-tv-z]|(?<=[b-df-hj-np-tv-z])[aeiou]"),
        "covered": F.coalesce(F.col("letters") / F.length("value"), F.lit(0.0)),
        "slashes": _share("/"),
        "sample_path": F.coalesce(F.col("path").rlike(SAMPLE_PATH), F.lit(False)).cast("double"),
        "neighbours": F.concat(side("before", "<"), side("after", ">")),
    }).drop("letters")


def train_forest(findings: DataFrame, words: DataFrame, trees: int = 20, sample: int = SAMPLE) -> PipelineModel | None:
    """Grow the forest from ``findings``: columns of :func:`candidates` and ``real`` (0/1).  None without both labels."""
    labelled = findings.where("real in (0, 1)").orderBy(F.xxhash64("value", "doc_id", "place"), "value", "doc_id", "place", "part").limit(sample)
    inputs = _features(labelled, words).select(F.col("real").cast("double").alias("real"), "neighbours", *NUMBERS)
    if inputs.select("real").distinct().count() < 2:
        return None
    return Pipeline(stages=[
        HashingTF(inputCol="neighbours", outputCol="near", numFeatures=64, binary=True),
        VectorAssembler(inputCols=[*NUMBERS, "near"], outputCol="features"),
        RandomForestClassifier(labelCol="real", featuresCol="features", numTrees=trees, maxDepth=6, seed=1),
    ]).fit(inputs)


def scan_secrets(found: DataFrame, words: DataFrame, forest: PipelineModel | None, threshold: float = 0.5) -> DataFrame:
    """Judge ``found`` (columns of :func:`candidates`).

    Returns ``doc_id``, ``place`` (the word's number in the text, from 0), ``part``
    (the candidate's number in the word), ``value``, ``probability`` that it is a secret, and ``secret``.  Without a forest every
    candidate counts as a secret, with an unknown probability.
    """
    if forest is None:
        return found.select("doc_id", "place", "part", "value", F.lit(None).cast("double").alias("probability"), F.lit(True).alias("secret"))
    judged = forest.transform(_features(found, words)).withColumn("probability", vector_to_array("probability")[1])
    return judged.select("doc_id", "place", "part", "value", "probability", (F.col("probability") >= threshold).alias("secret"))
