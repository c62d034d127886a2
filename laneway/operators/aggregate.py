"""Aggregations. All go through ``groupBy().agg()`` so Spark combines partial results map-side
before the shuffle; a key holding a large share of the rows is reduced to one row per task first."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_count(df: DataFrame) -> DataFrame:
    """One row: the number of rows and whether there are none."""
    return df.agg(F.count(F.lit(1)).alias("n")).withColumn("is_empty", F.col("n") == 0)


def global_aggregate(df: DataFrame, col: str) -> DataFrame:
    """Whole-table row count, sum and maximum of a column, and an emptiness flag (one row)."""
    return df.agg(F.count(F.lit(1)).alias("n"), F.sum(col).alias("total"), F.max(col).alias("max")) \
        .withColumn("is_empty", F.col("n") == 0)


def min_by_keys(df: DataFrame, keys: Sequence[str], col: str, alias: str | None = None) -> DataFrame:
    return df.groupBy(*keys).agg(F.min(col).alias(alias or f"min_{col}"))


def sum_by_keys(df: DataFrame, keys: Sequence[str], col: str, alias: str | None = None,
                count_alias: str | None = None) -> DataFrame:
    """Sum per single or composite key; optionally the number of rows per group too."""
    aggs = [F.sum(col).alias(alias or f"sum_{col}")]
    if count_alias:
        aggs.append(F.count(F.lit(1)).alias(count_alias))
    return df.groupBy(*keys).agg(*aggs)


def count_by_keys(df: DataFrame, keys: Sequence[str], alias: str = "count") -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(alias))


def distinct_rows(df: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    return (df.select(*names) if names else df).distinct()


def new_users_per_day(pairs: DataFrame, user: str, day: str) -> DataFrame:
    """Users counted by their first day: ``first_day``, ``new_users``. Days with no new user are absent."""
    firsts = pairs.groupBy(user).agg(F.min(day).alias("first_day"))
    return firsts.groupBy("first_day").agg(F.count(F.lit(1)).alias("new_users"))


def word_count(tokens: DataFrame, token: str = "token") -> DataFrame:
    """Occurrences of each distinct token (one token per row)."""
    return tokens.groupBy(token).agg(F.count(F.lit(1)).alias("count"))


def adjacent_pair_count(df: DataFrame, tokens: str, first: str = "first_token",
                        second: str = "second_token", alias: str = "pairs") -> DataFrame:
    """Counts ordered neighbouring tokens within each row's array, never across rows."""
    arr = F.col(tokens)
    n = F.greatest(F.size(arr) - 1, F.lit(0))
    pairs = F.arrays_zip(F.slice(arr, 1, n).alias("a"), F.slice(arr, 2, n).alias("b"))
    return (df.where(F.size(arr) >= 2)
            .select(F.explode(pairs).alias("p"))
            .groupBy(F.col("p.a").alias(first), F.col("p.b").alias(second))
            .agg(F.count(F.lit(1)).alias(alias)))


def describe_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Count, mean, sample deviation, min and max per column as typed doubles, one row per column.

    One pass computes every statistic; ``unpivot`` then turns the single row into one row per column.
    """
    aggs = []
    for c in names:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"{c}__n"), F.avg(x).alias(f"{c}__mean"),
                 F.stddev_samp(x).alias(f"{c}__stddev"), F.min(x).alias(f"{c}__min"),
                 F.max(x).alias(f"{c}__max")]
    wide = df.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__n").alias("n"),
                 F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__stddev").alias("stddev"),
                 F.col(f"{c}__min").alias("min"), F.col(f"{c}__max").alias("max"))
        for c in names]))
    return wide.select(stacked.alias("s")).select("s.*")
