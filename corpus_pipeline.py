"""Preparing the documents table for training: from raw texts to a mix of sources.

Each stage takes the documents that the one before kept and returns those it keeps, with the same columns; the last
adds how often the mix repeats each document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laneway import tables
from laneway.llm.decontamination import drop_contaminated
from laneway.llm.mixing import select_mix
from laneway.llm.personal_data import mask_personal_data
from laneway.llm.simhash import simhash_components
from laneway.llm.toxicity import score_toxicity
from laneway.operators.layout import staged

#: Documents at or above this chance of being toxic go.
TOXIC = 0.3


def _judged_id() -> Column:
    """The doc_id, or for rows without one a number above all usual ids that depends on the text."""
    return F.coalesce("doc_id", F.xxhash64("text").bitwiseAND(F.lit((1 << 62) - 1)) + F.lit(1 << 62))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents that are likely toxic; documents with the same id are judged together."""
    scores = score_toxicity(docs.withColumn("doc_id", _judged_id()), tables.load(spark, data_dir, "labels"))
    toxic = staged(scores.where(F.col("score") >= TOXIC).select(F.col("doc_id").alias("judged_id")).distinct(), "toxic-documents")
    return docs.withColumn("judged_id", _judged_id()).join(toxic, "judged_id", "left_anti").select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, once."""
    groups = simhash_components(docs.withColumn("doc_id", _judged_id())).withColumnRenamed("doc_id", "judged_id")
    others = staged(groups.where("judged_id != component_id").select("judged_id").distinct(), "near-duplicates")
    repeated = staged(groups.where("judged_id = component_id").groupBy("judged_id").count().where("count > 1").select("judged_id"), "repeated-ids")
    kept = docs.withColumn("judged_id", _judged_id()).join(others, "judged_id", "left_anti")
    once = kept.join(repeated, "judged_id", "left_anti")
    return once.unionByName(kept.join(repeated, "judged_id", "left_semi").dropDuplicates(["judged_id"])).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents that contain an item of the benchmark."""
    return drop_contaminated(docs, tables.load(spark, data_dir, "benchmark"))


def mask_private_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data and credentials in the texts by their kind; n_chars follows."""
    return mask_personal_data(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that the mix takes, with ``passes``, the number of times it takes each."""
    return select_mix(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("personal_data", mask_private_data),
    ("source_mix", mix_to_target_weights),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; each stage's result is written before the next begins."""
    docs = tables.load(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), f"pipeline-{name}")
    return docs
