"""Window operators: frame extrema, file-order row index and top-k per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from laneway.operators.layout import materialize


def frame_extrema(df: DataFrame, col: str, following: int = 2, descending: bool = True,
                  partition: Sequence[str] | None = None) -> DataFrame:
    """Max and min of ``col`` over each row and the next ``following`` rows in the given order.

    Without a partition key the window runs in one task; callers pass distinct values (such as
    calendar days), which keeps that input small.
    """
    order = F.col(col).desc() if descending else F.col(col).asc()
    w = (Window.partitionBy(*partition) if partition else Window).orderBy(order) \
        .rowsBetween(Window.currentRow, following)
    return df.withColumn("frame_max", F.max(col).over(w)).withColumn("frame_min", F.min(col).over(w))


def rank_within(keys: Sequence[str], order: Sequence[Column]) -> Column:
    """1-based row number within each group; equal values take separate places."""
    w = (Window.partitionBy(*keys) if keys else Window).orderBy(*order)
    return F.row_number().over(w)


def top_k_per_group(df: DataFrame, keys: Sequence[str], col: str, k: int = 3,
                    rank_col: str = "rank") -> DataFrame:
    """The k rows with the largest ``col`` per group. Spark plans the filter on ``row_number`` as a
    ``WindowGroupLimit`` below the shuffle, so each task keeps only k rows per group before the exchange."""
    return (df.withColumn(rank_col, rank_within(keys, [F.col(col).desc()]))
            .where(F.col(rank_col) <= k))


def top_k(df: DataFrame, col: str, k: int, descending: bool = True, rank_col: str = "rank") -> DataFrame:
    """The k rows with the largest (or smallest) ``col``, numbered 1..k.

    ``orderBy().limit(k)`` plans as ``TakeOrderedAndProject``: each task keeps its own k best rows and
    only those reach the final merge."""
    order = F.col(col).desc_nulls_last() if descending else F.col(col).asc_nulls_last()
    best = df.orderBy(order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(order)))


def row_index(df: DataFrame, index_col: str = "row_index", order_cols: Sequence[str] | None = None) -> DataFrame:
    """Consecutive 0-based position of each row.

    With ``order_cols`` the position follows that order. Without, it follows file order: rows are
    tagged with their file and split start, numbered within the split by ``monotonically_increasing_id``
    (consecutive inside one task), and offset by a running sum of the sizes of the earlier splits.
    Only one small row per split is aggregated globally.
    """
    if order_cols:
        return global_position(df, [F.col(c) for c in order_cols], index_col).withColumn(index_col, F.col(index_col) - 1)
    try:
        tagged = df.select("*", F.col("_metadata.file_path").alias("__file"),
                           F.col("_metadata.file_block_start").alias("__block"),
                           F.monotonically_increasing_id().alias("__mid"))
    except AnalysisException:
        # Not read from files: partition order is the row order.
        tagged = df.select("*", F.lit("").alias("__file"), F.spark_partition_id().cast("long").alias("__block"),
                           F.monotonically_increasing_id().alias("__mid"))
    blocks = tagged.groupBy("__file", "__block").agg(F.min("__mid").alias("__first"),
                                                      F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__file", "__block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.withColumn("__offset", F.coalesce(F.sum("__n").over(before), F.lit(0)))
    return (tagged.join(F.broadcast(offsets), ["__file", "__block"])
            .withColumn(index_col, F.col("__offset") + F.col("__mid") - F.col("__first"))
            .drop("__file", "__block", "__mid", "__first", "__n", "__offset"))


def global_position(df: DataFrame, order: Sequence[Column], position_col: str = "position") -> DataFrame:
    """1-based position of every row in a total order, without funnelling the table into one task.

    The sort range-partitions the rows; within a sorted partition ``monotonically_increasing_id`` is
    consecutive, so a row's position is its partition's offset (a running sum over the small table of
    partition sizes, one row per partition) plus its rank inside the partition. The sorted rows are written to
    the checkpoint folder first: sorting again for the sizes could draw other partition borders.
    """
    ordered = materialize(df.orderBy(*order).select(
        "*", F.spark_partition_id().alias("__part"), F.monotonically_increasing_id().alias("__mid")), checkpoint=True)
    sizes = ordered.groupBy("__part").agg(F.min("__mid").alias("__first"), F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("__offset", F.coalesce(F.sum("__n").over(before), F.lit(0)))
    # offsets has one row per partition of the sort, a count bounded by the shuffle width.
    return (ordered.join(F.broadcast(offsets), "__part")
            .withColumn(position_col, F.col("__offset") + F.col("__mid") - F.col("__first") + 1)
            .drop("__part", "__mid", "__first", "__n", "__offset"))
