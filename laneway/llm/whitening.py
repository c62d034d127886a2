"""Whitening of embeddings: uncorrelated components of equal variance, by a shifted Cholesky QR factorisation.

The centred vectors are the rows of a tall matrix A. One pass over them sums A'A, whose Cholesky factor R gives A = QR.
With nearly dependent dimensions that Q is far from orthogonal, so the pass is repeated on the rows of Q, which tasks
find from A by a triangular solve, and the factors are multiplied. The first pass adds a small shift to the diagonal, without
which the factor may not exist. The singular vectors of the final R, a small matrix, are the principal components of A, more
exact than those of A'A itself. Only sums of the size of R reach the driver, whatever the number of vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laneway import tables
from laneway.operators.layout import staged

#: Steps between whole numbers to which entries are rounded down.
STEPS = 256
#: Passes after which the rows of Q are orthogonal to double precision.
PASSES = 3
#: Vectors that a task multiplies at once.
AT_ONCE = 4096
#: Components with less than this share of the largest variance are noise of rounding.
NO_VARIANCE = 1e-24


def _matrices(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """The vectors of each batch as rows of a matrix of integers."""
    for batch in batches:
        for at in range(0, batch.num_rows, AT_ONCE):
            part = batch.slice(at, AT_ONCE)
            yield part, part.column(column).flatten().to_numpy().reshape(part.num_rows, -1)


def _sums(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    n, sums = 0, np.zeros(width, object)  # integers of any size
    for part, rows in _matrices(batches, 0):
        n += len(rows)
        half = rows >> 32  # neither half of the sum can pass 64 bits
        sums += (half.sum(axis=0).astype(object) << 32) + (rows & 0xFFFFFFFF).sum(axis=0).astype(object)
    yield pa.RecordBatch.from_pydict({"place": pa.array(range(width + 1), pa.int32()), "total": pa.array([str(x) for x in (*sums, n)])})


def _gram(batches: Iterator[pa.RecordBatch], mean: np.ndarray, basis: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The products of all columns of the centred rows times ``basis``, summed within the task."""
    gram = np.zeros((basis.shape[1],) * 2)
    for _, rows in _matrices(batches, 0):
        rows = (rows - mean) @ basis
        gram += rows.T @ rows
    a, b = np.triu_indices(len(gram))
    yield pa.RecordBatch.from_pydict({"a": pa.array(a.astype(np.int32)), "b": pa.array(b.astype(np.int32)), "total": pa.array(gram[a, b])})


def _summed(fit: DataFrame, mean: np.ndarray, basis: np.ndarray) -> np.ndarray:
    found = fit.mapInArrow(partial(_gram, mean=mean, basis=basis), "a int, b int, total double").groupBy("a", "b").agg(F.sum("total").alias("total")).toArrow()
    gram = np.zeros((basis.shape[1],) * 2)
    a, b = found["a"].to_numpy(), found["b"].to_numpy()
    gram[a, b] = gram[b, a] = found["total"].to_numpy()
    return gram


def triangular_factor(fit: DataFrame, mean: np.ndarray, passes: int = PASSES) -> np.ndarray:
    """R of the QR factorisation of the centred vectors of ``fit``."""
    width = len(mean)
    factor = np.eye(width)
    for turn in range(passes):
        gram = _summed(fit, mean, np.linalg.inv(factor))
        least = 11 * width * np.finfo(float).eps * max(np.trace(gram), 1e-300)
        shift = 0.0 if turn else least
        while True:
            try:
                factor = np.linalg.cholesky(gram + shift * np.eye(width)).T @ factor
                break
            except np.linalg.LinAlgError:  # dimensions that depend on others
                shift = max(shift * 10, least)
    return factor


def _whiten(batches: Iterator[pa.RecordBatch], n: int, sums: list[int], mean: np.ndarray, basis: np.ndarray) -> Iterator[pa.RecordBatch]:
    exact = np.array(sums, object)
    for part, rows in _matrices(batches, 1):
        white = (rows - mean) @ basis
        limit = n * int(np.abs(rows).max(initial=0)) + max(map(abs, sums), default=0)
        if limit**2 * max(rows.shape[1], 1) < 1 << 63:
            deviation = ((n * rows - exact.astype(np.int64)) ** 2).sum(axis=1).tolist()
        else:
            deviation = ((n * rows.astype(object) - exact) ** 2).sum(axis=1).tolist()
        yield pa.RecordBatch.from_arrays([
            part.column(0), pa.array([str(x) for x in deviation]),
            pa.ListArray.from_arrays(pa.array(np.arange(len(white) + 1, dtype=np.int32) * white.shape[1]), pa.array(white.ravel()))], ["vec_id", "deviation", "whitened"])


def whiten(vectors: DataFrame, components: int = 4) -> DataFrame:
    """Project vectors on the strongest principal components and scale each of these to variance 1.

    ``vectors`` has vec_id and embedding, an array of numbers; other columns are ignored. Vectors that are null or have a null,
    infinite or NaN entry are left out. Entries are rounded down to steps of 1/256 and counted in these steps. Mean and
    covariance come from the different vectors, each once, however often it is repeated. Returns one row per vector and component,
    repeated rows included: vec_id, component (from 1), n (different vectors), deviation (squared distance from the mean times
    n squared, exact, as text), whitened, explained (share of the total variance), identity_error (largest deviation of the
    result's covariance from the identity). Components without variance are left out: there are at most n - 1, and none for a
    single vector. If vectors differ in length, only those of the most frequent length (the longest in a tie) are used.
    """
    whole = F.transform(F.col("embedding").cast("array<double>"), lambda c: F.floor(c * STEPS))
    valid = F.forall("embedding", lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    rows = vectors.where(F.col("embedding").isNotNull() & valid).select("vec_id", whole.alias("x"))
    fit = staged(rows.select("x").distinct(), "whitening-fit")
    lengths = fit.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    width = lengths["size"] if lengths else 0
    fit, rows = fit.where(F.size("x") == width), rows.where(F.size("x") == width)
    totals = {r.place: int(r.total) for r in fit.mapInArrow(partial(_sums, width=width), "place int, total string").groupBy("place").agg(
        F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()}
    n, sums = totals.get(width, 0), [totals.get(k, 0) for k in range(width)]
    mean = np.array([s / max(n, 1) for s in sums])

    singular, directions = np.linalg.svd(triangular_factor(fit, mean))[1:] if n > 1 and width else (np.zeros(0), np.zeros((0, width)))
    variances = singular**2 / max(n, 1)
    chosen = np.flatnonzero(variances > NO_VARIANCE * variances.max(initial=0))[:components]
    basis = directions[chosen].T / np.sqrt(variances[chosen])
    error = float(np.abs(_summed(fit, mean, basis) / n - np.eye(len(chosen))).max()) if len(chosen) else 0.0
    explained = F.array(*(F.lit(float(v)) for v in variances[chosen] / max(variances.sum(), 1e-300))).cast("array<double>")

    white = rows.select("vec_id", "x").mapInArrow(partial(_whiten, n=n, sums=sums, mean=mean, basis=basis), _result_schema(vectors))
    each = white.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return each.select("vec_id", (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                       F.get(explained, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"))


def _result_schema(vectors: DataFrame) -> str:
    return f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, deviation string, whitened array<double>"


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four strongest whitened components of every embedding."""
    return whiten(tables.load(spark, data_dir, "embeddings")).withColumn("deviation", F.col("deviation").cast("long"))
