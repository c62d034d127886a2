"""Connected components of a graph held in a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laneway.operators.layout import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node of the component of each node that has an edge.

    ``edges`` has two long columns ``a`` and ``b``, in any order and with repetitions; nulls and loops are
    ignored. Returns (node, component), the smallest node included.

    Alternates two steps until nothing changes: every node links its larger neighbours, then its smaller
    ones, to the smallest node it knows. The number of rounds grows with the logarithm of the longest chain.
    Each round is written to the shared folder; only its row count and checksum reach the driver.
    """
    edges = staged(edges.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(), "components")
    state = None
    while (now := _state(edges)) != state:
        state = now
        both = edges.union(edges.select("low", "high"))
        smallest = both.groupBy("high").agg(F.min("low").alias("least")).select("high", F.least("high", "least").alias("least"))
        larger = both.join(smallest, "high").where("low > high").select(F.col("low").alias("high"), F.col("least").alias("low")).distinct()
        smallest = larger.groupBy("high").agg(F.min("low").alias("least"))
        smaller = larger.join(smallest, "high").where("low != least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        edges = staged(smaller.union(smallest).distinct(), "components")
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(edges.select("low", "low").distinct())


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first())
