"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target size in words. A source whose target is at least its
own size first takes all of its documents once, and so on for whole copies; the
rest of the target is filled by a sample. For that, each document has a random
uniform number and an inclusion probability, and documents are taken in ascending
order of (odds of the random number) / (odds of inclusion) until the words suffice.
The number that the last taken document has is the source's cut, so that applying a
mix to the documents is a comparison per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.rows import keep_where
from candlewick.llm.text_statistics import word_count
from candlewick.sources.lake import staged

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_COPIES = 2
SEED = "mix"
# Slices of the random numbers' range; only the slice that holds a source's cut is sorted.
SLICES = 4096


def targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """``source, source_size, target`` from one row ``source, source_size`` per source.

    Sources in code-point order, NULL last, get the ``weights`` in turn. Together the
    targets are ``share`` times all sizes; none is above ``MOST_COPIES`` times its
    source's size, and what that cuts off goes to the others by weight. The level per
    unit of weight follows from sorting the sources by the level at which each stops.
    """
    ranked = sizes.withColumn("turn", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("turn") % len(weights) + 1).cast("int"))
    most = MOST_COPIES * F.col("source_size")
    stops = ranked.withColumn("weight", weight).withColumn("stops_at", most / F.col("weight"))
    by_stop = Window.orderBy("stops_at", "turn")
    all_rows = Window.partitionBy()
    stopped = F.coalesce(F.sum(most).over(by_stop.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    level = (share * F.sum("source_size").over(all_rows) - stopped) / F.sum("weight").over(by_stop.rowsBetween(0, Window.unboundedFollowing))
    levels = stops.withColumn("level", level)
    # The first source that the level doesn't fill sets the level for all.
    final = F.min(F.when(F.col("level") <= F.col("stops_at"), F.struct("stops_at", "turn", "level"))).over(all_rows)["level"]
    return levels.select("source", "source_size", F.least(most.cast("double"), F.coalesce(final, F.lit(float("inf"))) * F.col("weight")).alias("target"))


def _order(ratio: Column) -> Column:
    """The Pareto order of a document, mapped to 0..1 without changing the order.

    Documents of many words get lower odds, so that a very long one seldom fills a
    source's sample alone.
    """
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(SEED)), F.lit(2**52)) + 0.5) / 2.0**52
    chance = F.greatest(F.lit(1e-9), F.least(F.lit(1 - 1e-9), ratio / (1 + F.log1p(F.col("size")) / 8)))
    odds = uniform / (1 - uniform) / (chance / (1 - chance))
    return odds / (1 + odds)


def _planned(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Documents (``source`` among their columns) with their source's row of ``plan``."""
    plan = plan.withColumnRenamed("source", "of_source")
    return docs.join(plan, F.col("source").eqNullSafe(F.col("of_source")), "left").drop("of_source")


def plan_mix(sized: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """Per source: ``source_size, target, copies`` (whole ones), ``ratio`` (the rest) and ``cut``.

    ``sized`` has ``doc_id, source, size``. The sample of a source ends at the document
    that brings it nearest to the target.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0)
    plan = staged(targets(sizes, weights, share).withColumn("copies", F.floor(ratio + 1e-12)).withColumn(
        "ratio", F.greatest(F.lit(0.0), ratio - F.col("copies"))).withColumn("wanted", F.col("ratio") * F.col("source_size")), "targets")
    ordered = staged(_planned(sized.filter("size > 0"), plan).filter("wanted > 0").select(
        "source", "doc_id", "size", "wanted", _order(F.col("ratio")).alias("place")).withColumn(
        "slice", F.floor(F.col("place") * SLICES)), "ordered")
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = ordered.groupBy("source", "slice", "wanted").agg(F.sum("size").alias("words")).withColumn(
        "before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
    last = staged(slices.filter("before < wanted AND before + words >= wanted").select(
        F.col("source").alias("of_source"), F.col("slice").alias("of_slice"), "before"), "last_slices")
    inside = ordered.join(last, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("slice") == F.col("of_slice")))
    so_far = Window.partitionBy("source").orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    total = F.col("before") + F.sum("size").over(so_far)
    # A document is taken if at least half of it is still wanted.
    cuts = inside.withColumn("total", total).groupBy("source").agg(
        F.max(F.when(F.col("total") - F.col("size") / 2 <= F.col("wanted"), F.col("place"))).alias("cut"),
        (F.min("slice") / SLICES).alias("from"))
    cuts = cuts.select("source", F.coalesce("cut", F.col("from") - 1e-12).alias("cut"))
    return staged(_planned(plan, cuts).select("source", "source_size", "target", "copies", "ratio", "cut"), "mix")


def _copies() -> Column:
    sampled = (F.col("size") > 0) & (F.col("ratio") > 0) & (_order(F.col("ratio")) <= F.col("cut"))
    return (F.col("copies") + F.coalesce(sampled, F.lit(False)).cast("int")).cast("bigint")


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """``doc_id, size, source_size, target, taken`` per document.

    ``docs`` has ``doc_id, source, text``. ``size`` is the number of words, 0 for NULL
    and empty texts; ``taken`` counts a repeated document's words each time. NULL is a
    source like others. The choice depends on doc_ids alone, so reruns agree, and
    repeated rows are taken alike. An empty table gives no rows.
    """
    sized = staged(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    return _planned(sized, plan_mix(sized, weights, share)).select(
        "doc_id", "size", "source_size", "target", (_copies() * F.col("size")).alias("taken"))


def mixed_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """The documents of the mix, each as often as it is taken, with their own columns."""
    sized = docs.select(F.struct("*").alias("row"), "doc_id", "source", word_count(F.col("text")).alias("size"))
    plan = plan_mix(staged(sized.drop("row"), "sizes"), weights, share)
    taken = keep_where(_planned(sized, plan).select("row", _copies().alias("times")), F.col("times") > 0)
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("times")))).select("row.*")
