"""File sinks: CSV, text and Parquet folders."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", header: bool = False) -> None:
    """Header-less (by default) CSV; values with separators, quotes or line ends are quoted, null is blank."""
    (df.write.mode(mode)
     .option("header", header)
     .option("escape", "\"")
     .option("lineSep", "\n")
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .option("emptyValue", "\"\"")
     .csv(path))


def write_text(df: DataFrame, path: str, compression: str | None = None, mode: str = "overwrite") -> None:
    """One line per row of a single string column, optionally compressed (bzip2, gzip...)."""
    w = df.write.mode(mode).option("lineSep", "\n")
    if compression:
        w = w.option("compression", compression)
    w.text(path)


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", partition_by=None) -> None:
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
