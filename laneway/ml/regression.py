"""Least-squares fitting from a distributed Gram matrix, and regression metrics.

The rows are reduced in Spark to X'X, X'y and column sums (one entry per pair of dimensions, combined
map-side); only that d x d system reaches the driver, where the minimum-norm solution is taken. This is
the same division of work as Spark's normal-equation solver, with a pseudo-inverse so that
rank-deficient data (an all-zero dimension, fewer rows than terms) gives the least-norm coefficients.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laneway.functions.udf import map_batches


def fit_least_squares(df: DataFrame, width: int | None = None, label: str = "label", indices: str = "indices",
                      values: str = "values") -> tuple[float, np.ndarray]:
    """Unpenalised least squares with an intercept over sparse rows; returns (intercept, weights).

    One aggregation computes the Gram matrix of the augmented row [x, 1, y] (the constant at index -1,
    the label at -2): it holds X'X, the column sums, X'y, n and the label sum. ``width`` defaults to
    the largest index seen plus one.
    """
    aug = F.concat(
        F.arrays_zip(F.col(indices).alias("i"), F.col(values).alias("v")),
        F.array(F.struct(F.lit(-1).alias("i"), F.lit(1.0).alias("v")),
                F.struct(F.lit(-2).alias("i"), F.col(label).cast("double").alias("v"))))
    rows = df.select(aug.alias("e"))
    pairs = rows.select(F.explode(F.flatten(F.transform("e", lambda a: F.transform(
        F.filter(F.col("e"), lambda b: b["i"] >= a["i"]),
        lambda b: F.struct(a["i"].alias("i"), b["i"].alias("j"), (a["v"] * b["v"]).alias("p")))))).alias("q"))
    gram = pairs.groupBy("q.i", "q.j").agg(F.sum("q.p").alias("s")).collect()
    entries = {(r.i, r.j): r.s for r in gram}
    n = entries.get((-1, -1), 0.0)
    if n == 0:
        raise ValueError("no rows to fit")
    if width is None:
        width = max([i for i, _ in entries if i >= 0] + [j for _, j in entries if j >= 0] + [-1]) + 1
    xtx, sx, sxy = np.zeros((width, width)), np.zeros(width), np.zeros(width)
    sy = 0.0
    for (i, j), v in entries.items():
        lo, hi = min(i, j), max(i, j)
        if lo >= 0:
            xtx[lo, hi] = xtx[hi, lo] = v
        elif lo == -1 and hi >= 0:
            sx[hi] = v
        elif lo == -2 and hi >= 0:
            sxy[hi] = v
        elif (lo, hi) == (-2, -1):
            sy = v
    mean_x, mean_y = sx / n, sy / n
    centred = xtx - n * np.outer(mean_x, mean_x)
    rhs = sxy - n * mean_x * mean_y
    w = np.linalg.pinv(centred, rcond=1e-10, hermitian=True) @ rhs
    return float(mean_y - w @ mean_x), w


def grams_by_fold(df: DataFrame, width: int, fold: Column, label: str = "label") -> dict[int, np.ndarray]:
    """X'X of the rows [x, 1, y] in each fold, summed in tasks over batches of rows; each fold must be a small whole number."""
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            rows = np.zeros((len(batch), width + 2))
            sizes = batch["indices"].map(len)
            if sizes.sum():
                rows[np.repeat(np.arange(len(batch)), sizes), np.concatenate(batch["indices"].to_list()).astype(int)] = np.concatenate(batch["values"].to_list())
            rows[:, width], rows[:, width + 1] = 1, batch["label"]
            for number in batch["fold"].unique():
                own = rows[batch["fold"] == number]
                sums[number] = sums.get(number, 0) + own.T @ own
        for number, gram in sums.items():
            yield pd.DataFrame({"fold": number, "i": range(width + 2), "sums": list(gram)})

    parts = map_batches(df.select("indices", "values", F.col(label).cast("double").alias("label"), fold.cast("int").alias("fold")), add, "fold int, i int, sums array<double>")
    found: dict[int, np.ndarray] = {}
    for r in parts.select("fold", "i", F.posexplode("sums").alias("j", "s")).groupBy("fold", "i", "j").agg(F.sum("s").alias("s")).collect():
        found.setdefault(r.fold, np.zeros((width + 2, width + 2)))[r.i, r.j] = r.s
    return found


def elastic_net_from_gram(gram: np.ndarray, penalty: float, l1_ratio: float, tolerance: float = 1e-12) -> np.ndarray:
    """Coefficients and intercept of an elastic net, by coordinate descent on the sums of ``grams_by_fold``.

    Minimises half the mean squared residual plus penalty * (l1_ratio * sum |w d| + (1 - l1_ratio) / 2 * sum (w d)^2 / s), where d is a
    dimension's and s the label's standard deviation. Dimensions without deviation get 0.
    """
    n, width = gram[-2, -2], len(gram) - 2
    mean = gram[-2] / n
    covariance = gram / n - np.outer(mean, mean)
    deviation = np.sqrt(np.maximum(np.diag(covariance), 0))
    used = np.flatnonzero(deviation[:width] > 1e-9 * np.sqrt(np.maximum(np.diag(gram)[:width] / n, 1e-300)))
    scaled = covariance[np.ix_(used, used)] / np.outer(deviation[used], deviation[used])
    towards = covariance[used, -1] / deviation[used]
    ridge = penalty * (1 - l1_ratio) / deviation[-1] if deviation[-1] > 0 else 0.0
    u = np.zeros(len(used))
    for _ in range(100_000):
        change = 0.0
        for j in range(len(u)):
            pull = towards[j] - scaled[j] @ u + scaled[j, j] * u[j]
            new = np.sign(pull) * max(abs(pull) - penalty * l1_ratio, 0.0) / (scaled[j, j] + ridge)
            change, u[j] = max(change, abs(new - u[j])), new
        if change <= tolerance * max(deviation[-1], 1e-300):
            break
    weights = np.zeros(width + 1)
    weights[used] = u / deviation[used]
    weights[-1] = mean[-1] - weights[:-1] @ mean[:width]
    return weights


def cross_validated_errors(grams: dict[int, np.ndarray], penalties: Sequence[float], l1_ratio: float) -> dict[float, float]:
    """For each penalty, the mean over the folds of the root mean squared error on a fold of the model fitted on all others."""
    if len(grams) < 2:
        raise ValueError("cross-validation needs rows in two folds")
    total = sum(grams.values())
    errors = {}
    for penalty in penalties:
        each = []
        for own in grams.values():
            row = np.append(elastic_net_from_gram(total - own, penalty, l1_ratio), -1.0)
            each.append(np.sqrt(max(row @ own @ row, 0.0) / own[-2, -2]))
        errors[penalty] = float(np.mean(each))
    return errors


def coefficient_table(spark, intercept: float, weights: np.ndarray) -> DataFrame:
    rows = [("intercept", float(intercept))] + [(str(i), float(x)) for i, x in enumerate(weights)]
    return spark.createDataFrame(rows, "term string, coefficient double")


def linear_prediction(intercept: float, weights: np.ndarray, indices: str = "indices",
                      values: str = "values"):
    """b + w.x for sparse rows, as a native expression over a literal weight array."""
    w = F.array(*[F.lit(float(x)) for x in weights])
    return F.lit(float(intercept)) + F.aggregate(
        F.arrays_zip(F.col(indices).alias("i"), F.col(values).alias("v")), F.lit(0.0),
        lambda acc, e: acc + w[e["i"]] * e["v"])


def regression_metrics(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """One row: n, RMSE and R squared (null when the labels have no spread)."""
    y, p = F.col(label).cast("double"), F.col(prediction).cast("double")
    s = df.agg(F.count(F.lit(1)).alias("n"), F.sum((y - p) * (y - p)).alias("sse"),
               (F.var_pop(y) * F.count(y)).alias("sst"))
    sst = F.col("sst")
    return s.select("n", F.sqrt(F.col("sse") / F.col("n")).alias("rmse"),
                    F.when(sst != 0, 1 - F.col("sse") / sst).alias("r2"))
