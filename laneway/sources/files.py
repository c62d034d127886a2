"""File sources: CSV, JSON lines, text (plain or gzip), legacy-charset text, whole files, file
inventories, Parquet, LIBSVM, header-named text, and line-position filters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from laneway.operators.window import row_index
from laneway.session import enable_legacy_charsets


def scan_csv(spark: SparkSession, path: str, header: bool = True, sep: str = ",") -> DataFrame:
    """CSV with column names from the header; every column is a string (no type inference)."""
    return spark.read.option("header", header).option("sep", sep).option("inferSchema", False).csv(path)


def scan_named_csv(spark: SparkSession, path: str, names: Sequence[str]) -> DataFrame:
    """CSV files that each start with a header of exactly these names, in an order of their own; all columns are strings.

    Values come back exactly, line ends and outer spaces included; a blank value is an empty string. Files are
    read whole, one task each, since quoted values may hold line ends. A row that consists of the names is a header.
    """
    cells = [f"c{i}" for i in range(len(names))]
    rows = (spark.read.schema(", ".join(f"{c} string" for c in cells)).option("header", False).option("multiLine", True)
            .option("escape", "\"").option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("emptyValue", "").option("nullValue", "\0").csv(path)
            .select(F.col("_metadata.file_path").alias("file"), F.array(*cells).alias("row")))
    is_header = F.array_sort("row") == F.array_sort(F.array(*map(F.lit, names)))
    headers = rows.where(is_header).groupBy("file").agg(F.any_value("row").alias("header"))
    return rows.where(~is_header).join(headers, "file").select(
        *[F.get("row", F.array_position("header", F.lit(name)).cast("int") - 1).alias(name) for name in names])


def scan_json(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """JSON lines, bound by name to ``schema`` when given (inferred otherwise)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """One ``value`` row per line; ``.gz`` files are decompressed (a ``.tar.gz`` is only gunzipped)."""
    return spark.read.text(path)


def scan_encoded_text(spark: SparkSession, path: str, charset: str = "GBK") -> DataFrame:
    """Lines decoded from a legacy charset, plain or gzipped.

    The text reader splits lines on newline bytes and exposes the raw bytes when cast to binary; GBK's
    multi-byte sequences never contain a newline byte, so decoding each line natively is exact. Bad
    bytes become U+FFFD.
    """
    enable_legacy_charsets(spark)
    raw = spark.read.option("lineSep", "\n").text(path)
    text = F.decode(F.col("value").cast("binary"), charset)
    return raw.select(F.regexp_replace(text, "\r$", "").alias("value"))


def scan_whole_files(spark: SparkSession, path: str, recursive: bool = False) -> DataFrame:
    """One (path, content) row per file, whatever its line ends; gzip is unpacked. ``recursive``: files at every depth.

    Cast ``content`` to binary to decode text that isn't UTF-8.
    """
    return spark.read.option("recursiveFileLookup", recursive).text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("path"), F.col("value").alias("content"))


def scan_lines_with_origin(spark: SparkSession, path: str) -> DataFrame:
    """Each line tagged with the file it came from."""
    return spark.read.text(path).select(F.col("_metadata.file_path").alias("file"), "value")


def file_inventory(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """The data files under a path (one level, or all levels): path, length, modification time.
    File contents are never read; empty files and names starting with '_' or '.' are skipped."""
    df = (spark.read.format("binaryFile").option("recursiveFileLookup", recursive).load(path)
          .select("path", "length", "modificationTime"))
    name = F.element_at(F.split("path", "/"), -1)
    return df.where((F.col("length") > 0) & ~name.startswith("_") & ~name.startswith("."))


def scan_parquet(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Parquet read of only the named columns (pruned at the scan)."""
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def scan_libsvm(spark: SparkSession, path: str, num_features: int | None = None) -> DataFrame:
    """``label i:v ...`` lines as a label and a sparse vector."""
    reader = spark.read.format("libsvm")
    if num_features:
        reader = reader.option("numFeatures", num_features)
    return reader.load(path)


def table_from_header_text(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """The first line names the columns; every line equal to it is dropped; no quoting, all strings.

    Only a line feed ends a line. Only the header line comes to the driver. Files without any line give a table without
    columns; with a header alone, one without rows.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    first = lines.first()
    if first is None:
        return empty_table(spark)
    header = first["value"]
    names = header.split(sep)
    if lines.where(F.col("value") != header).isEmpty():
        return empty_table(spark, names)
    parts = F.split(F.col("value"), _regex_quote(sep))
    return lines.where(F.col("value") != header).select(
        *[F.get(parts, i).alias(n) for i, n in enumerate(names)])


def _regex_quote(s: str) -> str:
    return "".join("\\" + c if c in ".^$*+?()[]{}|\\" else c for c in s)


def skip_lines(lines: DataFrame, n: int, order_cols: Sequence[str] | None = None) -> DataFrame:
    """Drop the first n lines by position (file order, or ``order_cols``); later equal lines stay."""
    return row_index(lines, "__pos", order_cols).where(F.col("__pos") >= n).drop("__pos")


def drop_header_repeats(lines: DataFrame, n: int, col: str = "value",
                        order_cols: Sequence[str] | None = None) -> DataFrame:
    """Drop every line equal to one of the first n lines; only those n lines come to the driver."""
    first = row_index(lines, "__pos", order_cols).where(F.col("__pos") < n).select(col).collect()
    headers = [r[0] for r in first]
    return lines.where(~F.col(col).isin(headers)) if headers else lines


def from_rows(spark: SparkSession, rows: Sequence[tuple], schema: T.StructType | str) -> DataFrame:
    """Literal rows as a table, for lookups and parameters."""
    return spark.createDataFrame(list(rows), schema)


def empty_table(spark: SparkSession, schema: T.StructType | str | Sequence[str] | None = None) -> DataFrame:
    """Zero rows: with a schema, with string columns of the given names, or with no columns."""
    if schema is None:
        return spark.createDataFrame([], T.StructType([]))
    if isinstance(schema, (list, tuple)):
        schema = T.StructType([T.StructField(n, T.StringType()) for n in schema])
    return spark.createDataFrame([], schema)


def first_n_by(df: DataFrame, keys: Sequence[str], order: str, n: int) -> DataFrame:
    """The first n rows per key by ``order`` (planned as a per-task group limit before the shuffle)."""
    w = Window.partitionBy(*keys).orderBy(order)
    return df.withColumn("__r", F.row_number().over(w)).where(F.col("__r") <= n).drop("__r")
