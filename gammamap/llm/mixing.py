"""Mix sources to target weights, in output shards that each hold the same mixture.

Every source's documents are dealt into blocks of about equal size.  A target is met
by whole passes over a source, then by its blocks in permuted order, then by single
documents of the next block, to within half of the longest document.  How many blocks of each source a shard gets is drawn by
a splitting tree: at every node the blocks at hand are divided without replacement
in proportion to the shards below, which makes the counts multivariate
hypergeometric, and all quotas add up exactly.  Each shard then takes the next
blocks of each source, and its documents are shuffled among themselves.

Everything is DataFrame expressions; draws are hashes, so a rerun gives the same mix.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gammamap.llm.common import WORD, documents
from gammamap.session import materialize

#: Words in a block of one source, and in an output shard, on average.
BLOCK_WORDS = 1_000_000
SHARD_WORDS = 16_000_000


def cycled_weights(sources: DataFrame, weights: tuple[int, ...] = (3, 1, 2)) -> DataFrame:
    """Add ``weight``: the given weights in turn over the sources by code point, null last."""
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place % len(weights) + 1))


def targets(sources: DataFrame, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Add ``target`` in words to ``sources`` (source, source_size, weight), one row each.

    The targets share ``share`` times all words by weight.  None exceeds ``most``
    times its source's size; the excess goes to the others by weight.
    """
    limit = most * F.col("source_size")
    order = Window.orderBy(limit / F.col("weight"), F.asc_nulls_last("source"))
    before = F.coalesce(F.sum(limit).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    everyone = Window.partitionBy()
    level = (share * F.sum("source_size").over(everyone) - before) / rest
    # Holding one more source at its limit raises the level of the rest while that source is above it, and lowers it after.
    leveled = sources.withColumn("level", level).withColumn("level", F.max("level").over(everyone))
    return leveled.withColumn("target", F.least(limit.cast("double"), F.coalesce(
        F.col("level") * F.col("weight"), limit).cast("double"))).drop("level")


def _draw(seed: int, *of: str | Column) -> Column:
    return F.xxhash64(F.lit(seed), *of)


def _split(units: DataFrame, shards: int, seed: int) -> DataFrame:
    """Give each unit (source_no, unit) a shard, by halving the shards level by level."""
    units = units.withColumns({"shard": F.lit(0), "below": F.lit(shards)})
    for level in range(ceil(log2(shards)) if shards > 1 else 0):
        node = Window.partitionBy("shard")
        rank = F.row_number().over(node.orderBy(_draw(seed, F.lit(level), "source_no", "unit"), "source_no", "unit"))
        left = F.ceil(F.col("below") / 2).cast("int")
        units = units.withColumns({"left": left, "stays": rank * F.col("below") <= F.count("*").over(node) * left}).select(
            "source_no", "unit", F.when(F.col("stays"), F.col("shard")).otherwise(F.col("shard") + F.col("left")).alias("shard"),
            F.when(F.col("stays"), F.col("left")).otherwise(F.col("below") - F.col("left")).alias("below"))
    return units.select("source_no", "unit", "shard")


def mixture(docs: DataFrame, weigh=cycled_weights, share: float = 1.5, most: float = 2.0, seed: int = 7,
            row: str = "doc_id") -> DataFrame:
    """Plan a mix of ``docs`` (doc_id, text, source).

    Returns one row per document and copy that the mix takes, and one row with
    ``copy`` null for each document that it leaves out: ``doc_id``, ``size`` (words),
    ``source_size``, ``target``, ``copy`` (from 0), ``shard`` and ``place``, a
    random key that orders a shard.  Null texts have size 0; null is a source of
    its own.  ``weigh`` adds a column ``weight`` to the table of sources.  Where ids may
    repeat or be null, ``row`` names a column that tells rows apart; the result has it too.
    """
    ids = list(dict.fromkeys(["doc_id", row]))
    sized = materialize(docs.select(*ids, "source", F.coalesce(
        F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    sources = targets(weigh(sized.groupBy("source").agg(F.sum("size").alias("source_size"))), share, most)
    sources = materialize(sources.withColumns({
        "source_no": F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))),
        "blocks": F.ceil(F.greatest("source_size", F.lit(1)) / BLOCK_WORDS),
        "passes": F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0),
    }).withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size")), "sources")
    total = sources.agg(F.sum("target")).first()[0] or 0
    shards = max(1, ceil(total / SHARD_WORDS))

    dealt = sized.join(sources.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).select(
        *ids, "size", "source_size", "target", "source_no", "passes", "rest",
        F.pmod(_draw(seed, "doc_id"), F.col("blocks")).alias("block"), _draw(seed + 1, "doc_id").alias("order"))
    dealt = materialize(dealt, "dealt")
    permuted = Window.partitionBy("source_no").orderBy(_draw(seed, "source_no", "block"), "block")
    blocks = dealt.groupBy("source_no", "block", "passes", "rest").agg(F.sum("size").alias("words")).withColumns({
        "rank": F.row_number().over(permuted), "upto": F.sum("words").over(permuted)})
    # The last pass takes whole blocks while they fit; the first that doesn't is taken in part.
    blocks = materialize(blocks.withColumn("gap", F.col("rest") - F.col("upto") + F.col("words")).withColumn(
        "taken", F.when(F.col("gap") <= 0, "none").when(F.col("words") <= F.col("gap"), "whole").otherwise("part")), "blocks")
    draws = blocks.withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("passes")))).where(
        "copy < passes or taken <> 'none'").select(
        "source_no", "block", "copy", (F.col("copy") == F.col("passes")).alias("last"), "taken", "gap",
        F.row_number().over(Window.partitionBy("source_no").orderBy("copy", "rank")).alias("unit"))
    quotas = draws.groupBy("source_no").agg(F.count("*").alias("n"))
    units = _split(quotas.select("source_no", F.explode(F.sequence(F.lit(1), F.col("n").cast("int"))).alias("unit")), shards, seed)
    turn = F.row_number().over(Window.partitionBy("source_no").orderBy("shard", "unit"))
    plan = materialize(draws.join(units.select("source_no", "shard", turn.alias("unit")), ["source_no", "unit"]), "plan")

    whole = dealt.join(plan.where("not last or taken = 'whole'").select("source_no", "block", "copy", "shard"),
                       ["source_no", "block"])
    part = dealt.join(plan.where("last and taken = 'part'").select("source_no", "block", "copy", "shard", "gap"),
                      ["source_no", "block"])
    filling = Window.partitionBy("source_no").orderBy("order", *ids)
    part = materialize(part.withColumn("upto", F.sum("size").over(filling)), "part")
    fits = part.where("upto <= gap")
    # What is then missing is closed by the one document of the block whose size comes nearest.
    beyond = part.where("upto > gap").join(fits.groupBy("source_no").agg(F.max("upto").alias("filled")), "source_no", "left")
    missing = F.col("gap") - F.coalesce("filled", F.lit(0))
    last = Window.partitionBy("source_no").orderBy(F.abs(F.col("size") - missing), "order", *ids)
    closing = beyond.withColumn("nearest", F.row_number().over(last)).where(
        (F.col("nearest") == 1) & (F.abs(F.col("size") - missing) < missing))
    shape = [*ids, "size", "source_size", "target", "copy", "shard"]
    taken = whole.select(shape).union(fits.select(shape)).union(closing.select(shape))
    left = dealt.join(taken.select(row).distinct(), row, "left_anti").select(
        *shape[:-2], F.lit(None).cast("int").alias("copy"), F.lit(None).cast("int").alias("shard"))
    return taken.union(left).withColumn("place", _draw(seed + 2, "doc_id", "copy"))


def mixed(docs: DataFrame, **how) -> DataFrame:
    """Rows of ``docs``, all columns kept, as often as the mix takes them, shard by shard in random order.

    Rows are numbered once, so each counts by itself, also if ids repeat or are null.
    """
    rows = materialize(docs.select(F.monotonically_increasing_id().alias("at"), F.struct(*docs.columns).alias("row")), "rows")
    plan = mixture(rows.select("at", "row.doc_id", "row.text", "row.source"), row="at", **how).where("copy is not null")
    return rows.join(plan.select("at", "shard", "place"), "at").repartition("shard").sortWithinPartitions(
        "shard", "place", "at").select("row.*")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix of all sources takes: weights 3, 1, 2 in turn, 150 % of all words."""
    return mixture(documents(spark, root)).groupBy("doc_id", "size", "source_size", "target").agg(
        (F.count("copy") * F.col("size")).alias("taken")).select("doc_id", "size", "source_size", "target", "taken")
