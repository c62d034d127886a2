"""Feature engineering: per-dimension statistics of sparse vectors, key-based splits and WOE encoding."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.param.shared import HasInputCols, HasOutputCols, Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sparse_dimension_stats(df: DataFrame, width: int, indices: str = "indices", values: str = "values") -> DataFrame:
    """Per dimension: max, sample variance, L1 and L2 norm, with absent entries counted as 0.

    Only the present entries are exploded and aggregated per dimension (combined map-side); the zeros
    are accounted for from the row count, so vectors are never densified.
    """
    n_rows = df.count()
    entries = df.select(F.explode(F.arrays_zip(F.col(indices).alias("d"), F.col(values).alias("v"))).alias("e"))
    per_dim = entries.groupBy(F.col("e.d").alias("dimension")).agg(
        F.count(F.lit(1)).alias("k"), F.sum("e.v").alias("s"), F.sum(F.col("e.v") * F.col("e.v")).alias("ss"),
        (F.var_pop("e.v") * F.count(F.lit(1))).alias("spread"),
        F.sum(F.abs("e.v")).alias("l1"), F.max("e.v").alias("mx"))
    dims = df.sparkSession.range(width).select(F.col("id").cast("int").alias("dimension"))
    n = F.lit(float(n_rows))
    s, ss = F.coalesce("s", F.lit(0.0)), F.coalesce("ss", F.lit(0.0))
    # Squared deviations of the present entries, plus those that the zeros add; sums of large squares would lose the digits that matter.
    zeros = s * s / F.col("k") * (n - F.col("k")) / n
    variance = F.when(n > 1, F.coalesce(F.col("spread") + zeros, F.lit(0.0)) / (n - 1))
    mx = F.when(F.coalesce("k", F.lit(0)) < n_rows, F.greatest(F.coalesce("mx", F.lit(0.0)), F.lit(0.0))) \
        .otherwise(F.col("mx"))
    return dims.join(per_dim, "dimension", "left").select(
        "dimension", mx.alias("max"), F.greatest(variance, F.lit(0.0)).alias("variance"),
        F.coalesce("l1", F.lit(0.0)).alias("l1"), F.sqrt(ss).alias("l2"))


def split_by_key(df: DataFrame, keys: Sequence[str], train_weight: float, seed: int,
                 part_col: str = "part") -> DataFrame:
    """Tag each row 'train' or 'test' from a seeded hash of its key columns.

    The outcome depends only on the seed and the row's key, never on partitioning or row order, so a
    rerun, a retried task or a different cluster size gives the same split.
    """
    u = F.pmod(F.xxhash64(F.lit(seed), *[F.col(k) for k in keys]), F.lit(1_000_000)) / F.lit(1_000_000.0)
    return df.withColumn(part_col, F.when(u < train_weight, "train").otherwise("test"))


def fit_woe_maps(df: DataFrame, cols: Sequence[str], target: str, smoothing: float = 0.5) -> dict[str, dict[str, float]]:
    """Weight-of-evidence per category of each column against a 0/1 target:
    ln((events_c / events) / (non_events_c / non_events)), with additive smoothing.

    Counts are aggregated in Spark; only one number per category (a bounded vocabulary) reaches the driver.
    """
    maps: dict[str, dict[str, float]] = {}
    for c in cols:
        counts = (df.groupBy(F.col(c).cast("string").alias("cat"))
                  .agg(F.sum(F.col(target).cast("long")).alias("ev"), F.count(F.lit(1)).alias("n"))
                  .where(F.col("cat").isNotNull()).collect())
        events = sum(r.ev for r in counts)
        non_events = sum(r.n - r.ev for r in counts)
        k = len(counts)
        maps[c] = {r.cat: math.log(((r.ev + smoothing) / (events + smoothing * k))
                                   / ((r.n - r.ev + smoothing) / (non_events + smoothing * k)))
                   for r in counts}
    return maps


class WoeEncoder(Transformer, HasInputCols, HasOutputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Replaces categorical values with weight-of-evidence numbers, one supplied map per input column.

    Input columns must exist and output columns must not. Values are looked up as text; a category
    missing from its map gives null. The maps are literals in the plan, so the lookup stays a native
    expression.
    """

    maps = Param(Params._dummy(), "maps", "one {category: woe} map per input column",
                 typeConverter=TypeConverters.toList)

    @keyword_only
    def __init__(self, inputCols: list[str] | None = None, outputCols: list[str] | None = None,
                 maps: list[Mapping[str, float]] | None = None):
        super().__init__()
        kwargs = self._input_kwargs
        self._set(**kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        ins, outs, maps = self.getInputCols(), self.getOutputCols(), self.getOrDefault(self.maps)
        if not (len(ins) == len(outs) == len(maps)):
            raise ValueError("inputCols, outputCols and maps must have the same length")
        missing = [c for c in ins if c not in dataset.columns]
        clash = [c for c in outs if c in dataset.columns]
        if missing or clash:
            raise ValueError(f"missing inputs {missing}; existing outputs {clash}")
        cols = {}
        for i, o, m in zip(ins, outs, maps):
            lookup = F.create_map(*[x for k, v in sorted(dict(m).items()) for x in (F.lit(str(k)), F.lit(float(v)))])
            cols[o] = F.try_element_at(lookup, F.col(i).cast("string")) if m else F.lit(None).cast("double")
        return dataset.withColumns(cols)


def woe_encode(df: DataFrame, inputs: Sequence[str], outputs: Sequence[str],
               maps: Sequence[Mapping[str, float]]) -> DataFrame:
    """Replace categories with weight-of-evidence values, one supplied map per input column."""
    return WoeEncoder(inputCols=list(inputs), outputCols=list(outputs), maps=[dict(m) for m in maps]).transform(df)


def split_train_test(df: DataFrame, keys: Sequence[str], weights: tuple[float, float] = (0.7, 0.3),
                     seed: int = 42, part_col: str = "part") -> DataFrame:
    """Repeatable random split by the given weights (train first), keyed on ``keys``."""
    return split_by_key(df, keys, weights[0] / (weights[0] + weights[1]), seed, part_col)
