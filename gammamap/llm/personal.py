"""Personal data in documents: e-mail addresses, IP addresses, card numbers and phone numbers.

Strict patterns with a check of each match (:data:`STRICT`) find the plain cases, which
always count.  They miss others, such as a phone number right before a card number,
where one match swallows both.  So wide generators (:data:`WIDE`) propose further spans,
which may overlap.  Boosted trees judge them by format and context; they learn from the
proposals that the strict patterns confirm and from those that break the rules of their
kind.  Each kind has its own threshold, calibrated on proposals left out of training.

Everything runs as DataFrame expressions and Spark ML.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gammamap.llm.common import documents
from gammamap.session import materialize

KINDS = ("email", "ip", "card", "phone")
#: Matches that count if they pass the check of their kind.  Possessive repeats and the
#: looks behind change no match; they keep the search linear in long runs of letters or digits.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Proposals of each kind: also addresses with other letters or a spelled-out sign, and numbers by their usual groups.
WIDE = {
    "email": r"(?<![\w.%+-])[\p{L}\p{N}._%+-]{1,64}+(?:@|\x20?[\[(]at[\])]\x20?)[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)*+",
    "ip": r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9]|\.[0-9])",
    "card": r"(?<![0-9])(?:[0-9]{14,19}|[0-9]{4}(?:[\x20-][0-9]{4}){3}|[0-9]{4}[\x20-][0-9]{6}[\x20-][0-9]{5})(?![0-9])",
    "phone": r"(?<![0-9])\+?(?:[0-9]{1,3}[\x20.-]?)?(?:\([0-9]{2,4}\)|[0-9]{2,4})(?:[\x20.-]{1,2}[0-9]{2,4}){2,4}(?![0-9])",
}
#: What a text must hold for any match, found much faster than the match itself: for strict spans and for proposals.
SIGNS = {"email": ("@", r"@|at[\])]"), "ip": ("[0-9]", "[0-9]"), "card": ("[0-9]", "[0-9]"), "phone": (r"\+", "[0-9]")}
OCTETS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})(?:\.|$)){4}$"
#: Share of the proposals above a threshold that should be right.
PRECISION = 0.95
NUMBERS = ["kind", "length", "digits", "groups", "letters", "checksum", "octets", "edge", "cue"]
CUES = r"(?i)(mail|contact|phone|tel|call|fax|mobil|card|visa|credit|ip|host|server)\W*$"


def _luhn(digits: Column) -> Column:
    """Whether a string of at most 19 digits has a valid check digit; longer ones haven't."""
    doubled = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    value = lambda d, i: F.when(i % 2 == 1, doubled(d.cast("int"))).otherwise(d.cast("int"))
    each = F.transform(F.split(F.reverse(digits), ""), value)
    return F.when(F.length(digits).between(2, 19), F.aggregate(each, F.lit(0), lambda a, b: a + b) % 10 == 0).otherwise(False)


def _keeps_rules() -> Column:
    """Whether a span (kind, value) passes the check of its kind."""
    digits = F.regexp_replace("value", "[^0-9]", "")
    return F.when(F.col("kind") == 0, F.col("value").rlike(r"\.")).when(F.col("kind") == 1, F.col("value").rlike(OCTETS)).when(
        F.col("kind") == 2, F.length(digits).between(14, 19) & _luhn(digits)).otherwise(F.length(digits).between(10, 15))


def _matches(kind: int, pattern: str, wide: bool) -> Column:
    """All matches of ``pattern`` in ``text`` with the length of the gap before each, and what stands around it."""
    values, gaps = F.regexp_extract_all("text", F.lit(pattern), F.lit(0)), F.split("text", pattern, -1)
    match = lambda m, i: F.struct(
        F.lit(kind).alias("kind"), F.lit(wide).alias("wide"), i.alias("part"), F.length(m["gaps"]).alias("gap"), m["values"].alias("value"),
        F.right(m["gaps"], F.lit(24)).alias("before"), F.left(m["next"], F.lit(12)).alias("after"))
    zipped = F.arrays_zip(values.alias("values"), F.slice(gaps, F.lit(1), F.size(values)).alias("gaps"),
                          F.slice(gaps, F.lit(2), F.size(values)).alias("next"))
    return F.when(F.col("text").rlike(SIGNS[KINDS[kind]][wide]), F.transform(zipped, match)).otherwise(F.array())


def find_spans(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Look for personal data in ``docs`` (doc_id, text): the table of rows (row, doc_id), and their spans.

    A span has the row it is in, its kind (a place in :data:`KINDS`), ``start`` and
    ``end`` in characters, value, context, whether it keeps the rules of its kind, and
    ``wide`` for proposals.  Null texts count as empty.
    """
    patterns = [(KINDS.index(k), p, wide) for wide, of in ((False, STRICT), (True, WIDE)) for k, p in of.items()]
    rows = materialize(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        F.monotonically_increasing_id().alias("row"), "doc_id",
        F.concat(*(_matches(*p) for p in patterns)).alias("found")), "matches")
    upto = F.sum(F.col("gap") + F.length("value")).over(Window.partitionBy("row", "kind", "wide").orderBy("part"))
    spans = rows.select("row", F.inline("found")).withColumns({"end": upto, "rules": _keeps_rules()}).withColumn(
        "start", F.col("end") - F.length("value"))
    return rows.select("row", "doc_id"), materialize(spans.where("wide or rules").drop("part", "gap"), "spans")


def _proposals(spans: DataFrame) -> DataFrame:
    """Wide spans with ``real``: 1 if a strict span confirms it, 0 if it breaks the rules of its kind, null if unknown.

    ``free`` says that it overlaps no strict span.
    """
    strict = ~F.col("wide")
    of_row = Window.partitionBy("row").orderBy("start")
    before = F.max(F.when(strict, F.col("end"))).over(of_row.rangeBetween(Window.unboundedPreceding, 0))
    after = F.min(F.when(strict, F.col("start"))).over(of_row.rangeBetween(0, Window.unboundedFollowing))
    same = F.max(strict).over(Window.partitionBy("row", "kind", "start", "end"))
    marked = spans.withColumns({"same": same, "touched": F.coalesce(before > F.col("start"), F.lit(False)) | F.coalesce(
        after < F.col("end"), F.lit(False))}).where("wide")
    return marked.withColumns({"real": F.when(F.col("same"), 1).when(~F.col("rules"), 0), "free": ~F.col("touched")})


def _features(spans: DataFrame) -> DataFrame:
    """Add the trees' inputs."""
    count = lambda pattern: F.regexp_count("value", F.lit(pattern)).cast("double")
    digits = F.regexp_replace("value", "[^0-9]", "")
    word = lambda column, pattern, mark: F.concat(F.lit(mark), F.lower(F.regexp_extract(column, pattern, 1)))
    return spans.withColumns({
        "length": F.length("value").cast("double"), "digits": count("[0-9]"), "groups": count("[0-9]+"), "letters": count(r"\p{L}"),
        "checksum": _luhn(digits).cast("double"), "octets": F.col("value").rlike(OCTETS).cast("double"),
        "edge": (F.col("before").rlike(r"[\w=/]$") | F.col("after").rlike(r"^[\w=/]")).cast("double"),
        "cue": F.col("before").rlike(CUES).cast("double"),
        "around": F.array(word("before", r"(\w+)\W*$", "<"), word("after", r"^\W*(\w+)", ">"))})


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees and the probability from which they add a span of each kind."""

    trees: PipelineModel
    thresholds: dict[int, float]


def _judged(trees: PipelineModel, proposals: DataFrame) -> DataFrame:
    return trees.transform(_features(proposals)).withColumn("probability", vector_to_array("probability")[1])


def train_spans(proposals: DataFrame, precision: float = PRECISION) -> SpanModel | None:
    """Grow the trees on three of four of all labelled proposals and calibrate on the rest; None without both labels.

    A kind's threshold is the lowest at which ``precision`` of the held-out proposals
    above it are real.  A kind without any such threshold adds nothing.
    """
    draw = F.xxhash64("row", "start", "end", "kind")
    labelled = materialize(proposals.where("real is not null").withColumn("draw", draw).orderBy(
        "draw", "row", "start", "end", "kind"), "labelled-spans")
    train = labelled.where("draw % 4 <> 0").withColumn("real", F.col("real").cast("double"))
    if train.select("real").distinct().count() < 2:
        return None
    trees = Pipeline(stages=[
        HashingTF(inputCol="around", outputCol="near", numFeatures=32, binary=True),
        VectorAssembler(inputCols=[*NUMBERS, "near"], outputCol="features"),
        GBTClassifier(labelCol="real", featuresCol="features", maxIter=10, maxDepth=3, stepSize=0.3, seed=1),
    ]).fit(_features(train))
    # One row per kind and hundredth of probability comes to the driver.
    steps = _judged(trees, labelled.where("draw % 4 = 0")).groupBy("kind", F.floor(F.col("probability") * 100).alias("step")).agg(
        F.count("*").alias("n"), F.sum("real").alias("real")).orderBy("kind", F.desc("step")).collect()
    thresholds: dict[int, float] = {}
    for kind in range(len(KINDS)):
        n = real = 0
        for s in (s for s in steps if s.kind == kind):
            n, real = n + s.n, real + s.real
            if real >= precision * n:
                thresholds[kind] = max(s.step / 100, 0.5)
    return SpanModel(trees, thresholds)


def personal_spans(docs: DataFrame) -> DataFrame:
    """Personal data in every row of ``docs`` (doc_id, text): doc_id and a list of spans by start, then kind.

    Each span is (start, kind, end, strict); ``strict`` ones were found by their pattern
    alone, the others were added by the trees where no strict one lies.
    """
    rows, spans = find_spans(docs)
    proposals = materialize(_proposals(spans), "proposals")
    model = train_spans(proposals)
    shape = ["row", "start", "kind", "end"]
    found = spans.where("not wide").select(*shape, F.lit(True).alias("strict"))
    if model and model.thresholds:
        enough = F.element_at(F.create_map(*(F.lit(x) for pair in model.thresholds.items() for x in pair)), F.col("kind"))
        found = found.union(_judged(model.trees, proposals.where("free")).where(
            F.col("probability") >= F.coalesce(enough, F.lit(2.0))).select(*shape, F.lit(False)))
    listed = found.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end", "strict"))).alias("spans"))
    return rows.join(listed, "row", "left").select("doc_id", F.coalesce("spans", F.array()).alias("spans"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Count the personal data of every document by kind and list where it stands."""
    names = F.array(*map(F.lit, KINDS))
    strict = F.filter("spans", lambda s: s["strict"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
    number = lambda kind: F.size(F.filter(strict, lambda s: s["kind"] == kind)).cast("long")
    counts = [number(k).alias(f"n_{name}") for k, name in enumerate(KINDS)]
    return personal_spans(documents(spark, root)).select(
        "doc_id", *counts, F.sha2(listed(strict), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
