"""Parsing ML sample lines: LIBSVM (``label i:v ...``) and dense ``label,f1 f2 f3`` lines.

Lines are trimmed of spaces, tabs and carriage returns; blank lines and ``#`` comments are skipped. Parsing
is done with native array expressions, and validity is a column rather than an exception, so one bad
line never fails a job.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laneway.operators.layout import compute_once, staged


def trimmed(c: Column) -> Column:
    return F.regexp_replace(c, r"^[ \t\r]+|[ \t\r]+$", "")


def content_lines(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Lines with ``text`` trimmed; blank and comment lines removed."""
    t = compute_once(df, {"text": trimmed(F.col(line_col))})
    return t.where((F.col("text") != "") & ~F.col("text").startswith("#"))


def data_set(source: Column) -> Column:
    """A sample file's data set: the first segment of its path."""
    return F.split(source, "/").getItem(0)


def parse_sparse_records(df: DataFrame, line_col: str = "line", group_col: str = "data_set") -> DataFrame:
    """LIBSVM lines to ``valid``, ``label``, 0-based ``indices``, ``values`` and the data set ``width``.

    A line is valid when its label is numeric, every pair is ``index:value`` with an integer index >= 1
    and a numeric value, and indices strictly ascend. ``width`` is, per ``group_col``, the largest
    0-based index of its valid lines plus one: a grouped maximum joined back on the group key.
    """
    lines = content_lines(df, line_col)
    toks = F.split(F.col("text"), " +")
    pairs = F.transform(F.slice(toks, 2, F.greatest(F.size(toks) - 1, F.lit(0))), lambda p: F.split(p, ":"))
    idx = F.transform(pairs, lambda p: F.when(F.size(p) == 2, p.getItem(0).try_cast("int")))
    vals = F.transform(pairs, lambda p: F.when(F.size(p) == 2, p.getItem(1).try_cast("double")))
    parsed = lines.select("*", toks.getItem(0).try_cast("double").alias("__label"),
                          idx.alias("__idx"), vals.alias("__vals"))
    n = F.size("__idx")
    ascending = F.forall(F.zip_with(F.slice("__idx", 1, F.greatest(n - 1, F.lit(0))),
                                    F.slice("__idx", 2, F.greatest(n - 1, F.lit(0))),
                                    lambda a, b: a < b), lambda x: x)
    valid = (F.col("__label").isNotNull()
             & F.forall("__idx", lambda i: i.isNotNull() & (i >= 1))
             & F.forall("__vals", lambda v: v.isNotNull())
             & ascending)
    out = parsed.withColumn("valid", F.coalesce(valid, F.lit(False))).select(
        *df.columns, "valid",
        F.when(F.col("valid"), F.col("__label")).alias("label"),
        F.when(F.col("valid"), F.transform("__idx", lambda i: i - 1)).alias("indices"),
        F.when(F.col("valid"), F.col("__vals")).alias("values"))
    out = out.withColumn(group_col, data_set(F.col("source")))
    widths = (out.where("valid").select(group_col, F.array_max("indices").alias("__m"))
              .groupBy(group_col).agg((F.max("__m") + 1).cast("int").alias("width")))
    return out.join(staged(widths, "data-set-widths"), group_col, "left")  # one row per data set


def parse_labeled_vectors(df: DataFrame, line_col: str = "line", n_features: int = 3) -> DataFrame:
    """``label,f1 f2 ...`` lines to a text ``label`` and a numeric ``features`` array (null if invalid)."""
    lines = content_lines(df, line_col)
    comma = F.instr(F.col("text"), ",")
    label = F.when(comma > 0, F.substring_index(F.col("text"), ",", 1))
    rest = F.when(comma > 0, F.expr("substring(text, instr(text, ',') + 1)"))
    feats = F.transform(F.split(F.trim(rest), " +"), lambda x: x.try_cast("double"))
    valid = (comma > 0) & (F.size(feats) == n_features) & F.forall(feats, lambda x: x.isNotNull())
    out = lines.withColumn("valid", F.coalesce(valid, F.lit(False)))
    return out.select(*df.columns, "valid", F.when(F.col("valid"), label).alias("label"),
                      F.when(F.col("valid"), feats).alias("features"))


def to_feature_vector(width: int, indices: str = "indices", values: str = "values") -> Column:
    """An ML vector of the data set width from ascending 0-based index and value arrays; absent entries are 0."""
    i = F.col(indices)
    before = F.concat(F.array(F.lit(-1)), i)  # each entry's predecessor; the last one starts the tail
    filled = F.zip_with(F.zip_with(i, F.slice(before, 1, F.size(i)), lambda own, last: own - last - 1), F.col(values),
                        lambda gap, value: F.concat(F.array_repeat(F.lit(0.0), gap), F.array(value)))
    tail = F.array_repeat(F.lit(0.0), F.lit(width - 1) - F.element_at(before, -1))
    return array_to_vector(F.concat(F.flatten(filled), tail))
