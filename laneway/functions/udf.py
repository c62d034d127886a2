"""User functions: scalar functions callable from SQL, column functions and per-partition batch maps.

Library code uses native expressions; these are for user code. Functions run vectorised over Arrow
batches (pandas), never row by row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf


def register_sql_function(spark: SparkSession, name: str, fn: Callable[..., pd.Series], returns: str):
    """Register a vectorised function (pandas Series in, Series out) under ``name`` for SQL."""
    udf = pandas_udf(fn, returns)
    spark.udf.register(name, udf)
    return udf


def apply_function(df: DataFrame, fn: Callable[..., pd.Series], inputs: Sequence[str], output: str,
                   returns: str) -> DataFrame:
    """Add ``output`` = fn(*inputs), evaluated over Arrow batches. Map columns arrive and return as dictionaries."""
    udf = pandas_udf(fn, returns)
    return df.withColumn(output, udf(*[F.col(c) for c in inputs]))


def map_batches(df: DataFrame, fn: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]],
                schema: str, with_partition_index: bool = False) -> DataFrame:
    """Run ``fn`` over each partition's rows as pandas batches. With ``with_partition_index`` the
    batches carry a ``partition_index`` column first."""
    if with_partition_index:
        df = df.withColumn("partition_index", F.spark_partition_id())
    return df.mapInPandas(fn, schema)


def subtract_counts(counts: pd.Series, minus: pd.Series) -> pd.Series:
    """The difference of two columns of maps, key by key; a key that one map lacks counts as 0 there."""
    return pd.Series([{k: a.get(k, 0) - b.get(k, 0) for k in {**a, **b}} for a, b in zip(map(dict, counts), map(dict, minus))], dtype=object)


def code_point_length(s: pd.Series) -> pd.Series:
    """Length in Unicode code points; null stays null."""
    return s.map(lambda x: None if x is None else len(x)).astype("Int32")


def at_least(threshold: int) -> Callable[[pd.Series], pd.Series]:
    """A predicate function: value >= threshold (null stays null)."""
    def check(s: pd.Series) -> pd.Series:
        return (s >= threshold).astype("boolean").where(s.notna(), None)
    return check


def native_length(c: str | Column) -> Column:
    return F.length(F.col(c) if isinstance(c, str) else c)
