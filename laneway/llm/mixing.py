"""Mixing sources to target weights by weighted fair queueing.

Each source is a queue of its documents in a repeatable shuffled order, served again from the start when
it runs out, up to a number of passes. A document's virtual finish time is the number of words its source
has given once it is served, divided by the source's target. Served in that order, all sources advance
together in proportion to their targets; the mix ends when the total budget of words is spent.

Only built-in DataFrame functions are used. Running sums are taken in two steps, within and across
buckets of the shuffled order, so that a source of any size is spread over many tasks. The end of the mix
is found by counting words in ranges of virtual time, narrowed a few times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from laneway import tables
from laneway.llm.text import WORD
from laneway.operators.layout import staged

#: Buckets of the shuffled order of a source.
BUCKETS = 1024

#: Ranges of virtual time in each step towards the end of the mix, and the number of steps.
RANGES, STEPS = 1024, 4


def cycled_weights(sources: DataFrame, cycle: int = 3) -> DataFrame:
    """Weights 1 to ``cycle``, repeating, for the sources in code point order with null last."""
    position = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sources.withColumn("weight", F.pmod(position - 1, F.lit(cycle)) + 1)


def source_targets(sources: DataFrame, budget: int, max_passes: int) -> DataFrame:
    """Share ``budget`` among sources (source, source_size, weight) by weight: adds ``target``.

    No target exceeds ``max_passes`` times the source's size; the excess goes to the others by weight.
    With the sources ordered by how soon they are full, the common rate rises while full sources are
    taken out and would fall afterwards, so the final rate is the largest one.
    """
    full = F.col("source_size") * F.lit(max_passes)
    order = Window.orderBy(full / F.col("weight"), F.col("source").asc_nulls_last())
    rest = F.lit(budget) - F.sum(full).over(order.rowsBetween(Window.unboundedPreceding, 0)) + full
    weights = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    rated = sources.withColumn("rate", rest / weights)
    highest = F.max("rate").over(Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return rated.withColumn("target", F.least(full.cast("double"), highest * F.col("weight"))).drop("rate")


def _end_of_mix(timeline: DataFrame, budget: int, max_passes: int) -> float:
    """The virtual time before which the documents that fit into the budget finish."""
    passes = F.explode(F.sequence(F.lit(0), F.lit(max_passes - 1))).alias("nth")
    finishes = timeline.where("target > 0 and size > 0").select("size", "served", "source_size", "target", passes).select(
        "size", ((F.col("nth") * F.col("source_size") + F.col("served")) / F.col("target")).alias("finish"))
    last = finishes.agg(F.max("finish")).first()[0]
    if last is None:
        return 0.0
    low, high, spent = 0.0, last * (1 + 1e-9), 0
    for _ in range(STEPS):
        width = (high - low) / RANGES
        nth = F.least(F.floor((F.col("finish") - low) / width), F.lit(RANGES - 1))
        counts = finishes.where((F.col("finish") >= low) & (F.col("finish") < high)).groupBy(nth.alias("nth")).agg(
            F.sum("size").alias("words")).orderBy("nth").collect()
        for count in counts:
            if spent + count.words > budget:
                low, high = low + count.nth * width, low + (count.nth + 1) * width
                break
            spent += count.words
        else:
            return high
    return low


def mix_sources(docs: DataFrame, weights=cycled_weights, budget: int | None = None, max_passes: int = 3, seed: int = 0) -> DataFrame:
    """How many words of each document a mix takes.

    ``docs`` has doc_id, text and source. ``weights`` adds a positive column ``weight`` to a frame with
    ``source`` and ``source_size``. ``budget`` is the number of words of the mix, by default that of all
    documents. Returns one row per document, repeated rows included: doc_id, source, size (words),
    source_size, target (of the source, in words), taken (size times the passes that took it) and draw (its
    place in the shuffle; equal for equal doc_id and text).

    Documents are taken whole, so a source ends within about one document of its target. A null text or one
    without words has size 0 and is never taken; a null source is a source of its own; a null doc_id is
    kept. Other columns are ignored. The result depends on the rows and the seed alone.
    """
    draw = F.xxhash64(F.lit(seed), "doc_id", "text")
    sized = staged(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"), draw.alias("draw")), "mix-sizes")
    if budget is None:
        budget = sized.agg(F.sum("size")).first()[0] or 0
    sources = weights(sized.groupBy("source").agg(F.sum("size").alias("source_size")))
    sources = staged(source_targets(sources, budget, max_passes), "mix-sources")

    bucketed = sized.withColumn("bucket", F.pmod("draw", F.lit(BUCKETS)))
    across = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = bucketed.groupBy("source", "bucket").agg(F.sum("size").alias("words")).select(
        "source", "bucket", F.coalesce(F.sum("words").over(across), F.lit(0)).alias("before"))
    within = Window.partitionBy("source", "bucket").orderBy("draw", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    served = bucketed.withColumn("within", F.sum("size").over(within))
    timeline = served.alias("d").join(before.alias("b"), F.col("d.source").eqNullSafe(F.col("b.source")) & (F.col("d.bucket") == F.col("b.bucket"))).join(
        sources.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source"))).select(
        "d.doc_id", "d.source", "d.size", "s.source_size", "s.target", "d.draw", (F.col("before") + F.col("within")).alias("served"))
    timeline = staged(timeline, "mix-timeline")

    end = _end_of_mix(timeline, budget, max_passes)
    taken = sum((F.when((F.lit(nth) * F.col("source_size") + F.col("served")) / F.col("target") < end, 1).otherwise(0) for nth in range(max_passes)), F.lit(0))
    return timeline.select("doc_id", "source", "size", "source_size", "target", F.when(F.col("size") > 0, F.col("size") * taken).otherwise(0).cast("long").alias("taken"), "draw")


def select_mix(docs: DataFrame, max_passes: int = 3, seed: int = 0, **options) -> DataFrame:
    """The documents that a mix takes, with ``passes``, the number of times it takes each.

    The options are those of ``mix_sources``. As a mix takes each source up to some place of its shuffled order, only those
    places are joined to the documents: one small row for each source, so that texts are not shuffled.
    """
    place = F.struct(F.pmod("draw", F.lit(BUCKETS)).alias("bucket"), F.col("draw"))
    mixed = mix_sources(docs, max_passes=max_passes, seed=seed, **options).where("taken > 0")
    last = [F.max(F.when(F.col("taken") >= nth * F.col("size"), place)).alias(f"last_{nth}") for nth in range(1, max_passes + 1)]
    ends = staged(mixed.groupBy(F.col("source").alias("mixed_source")).agg(*last), "mix-ends")
    passes = sum((F.when(place <= F.col(f"last_{nth}"), 1).otherwise(0) for nth in range(1, max_passes + 1)), F.lit(0))
    drawn = docs.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id", "text")).join(ends, F.col("source").eqNullSafe(F.col("mixed_source")))
    return drawn.where(F.regexp_like("text", F.lit(WORD))).withColumn("passes", passes).where("passes > 0").select(*docs.columns, "passes")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the words that a mix of all sources to cycled weights takes from it."""
    mixed = mix_sources(tables.load(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")
