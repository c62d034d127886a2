"""Space-padded exit reports: decoding legacy-charset lines, tokenising and splitting into records.

A report is a sequence of lines: a blank line, a header naming the columns, a ruler of dashes, then
space-padded records; header and ruler repeat at page breaks, and totals, page and error lines are mixed
in. Records are the lines with exactly ``n_fields`` tokens that are not a copy of the header or ruler.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laneway.functions.text import field_tokens
from laneway.operators.layout import compute_once
from laneway.session import enable_legacy_charsets, qualified_path


def decode_lines(lines: DataFrame, charset: str = "GBK", binary_col: str = "line",
                 text_col: str = "text") -> DataFrame:
    """Decode a binary line column from a legacy charset; undecodable bytes become U+FFFD."""
    enable_legacy_charsets(lines.sparkSession)
    return lines.withColumn(text_col, F.decode(F.col(binary_col), charset))


def tokenize_lines(decoded: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``tokens``: pieces split on runs of spaces, trailing empty pieces removed."""
    return decoded.withColumn("tokens", field_tokens(text_col))


def decode_and_tokenize(lines: DataFrame, charset: str = "GBK", binary_col: str = "line") -> DataFrame:
    """Add ``text`` (decoded) and ``tokens``, each computed once per line whatever filters follow."""
    enable_legacy_charsets(lines.sparkSession)
    with_text = compute_once(lines, {"text": F.decode(F.col(binary_col), charset)})
    return compute_once(with_text, {"tokens": field_tokens("text")})


def path_below(spark: SparkSession, folder: str, path_col: str) -> Column:
    """The part of a file's path below ``folder``, as it was written."""
    encoded = F.replace(F.col(path_col), F.lit("+"), F.lit("%2B"))  # a plus sign means itself in paths
    return F.substring(F.url_decode(encoded), len(qualified_path(spark, folder).rstrip("/")) + 2, 1 << 30)


def scan_report_files(spark: SparkSession, folder: str, paths: Sequence[str]) -> DataFrame:
    """The raw lines of the gzipped reports at ``paths`` as (file_name, line_no, line).

    ``file_name`` is the path below ``folder``. ``line_no`` rises along each file but has gaps. Only a line feed ends a
    line.
    """
    escaped = [re.sub(r"([\\[\]{}*?])", r"\\\1", path) for path in paths]
    return spark.read.option("lineSep", "\n").text(escaped).select(
        path_below(spark, folder, "_metadata.file_path").alias("file_name"),
        F.monotonically_increasing_id().alias("line_no"), F.col("value").cast("binary").alias("line"))


def report_head(spark: SparkSession, folder: str, paths: Sequence[str], n_fields: int = 9) -> DataFrame:
    """The lines of the first of some reports that has any with ``n_fields`` tokens, where the header is to be found."""
    for path in paths:
        lines = scan_report_files(spark, folder, [path])
        if not decode_and_tokenize(lines).where(F.size("tokens") == n_fields).isEmpty():
            return lines
    raise ValueError("no header and ruler lines found")


def _first_two(lines: DataFrame, candidates: DataFrame, order_cols: tuple[str, ...]) -> list:
    """The first two candidate lines in (file, line) order.

    They normally sit at the top of the first file, so that file alone is searched first: finding its
    name reads one column, and the equality filter on it reaches the Parquet scan. Only when the first
    file holds fewer than two candidates is every line searched.
    """
    file_col = order_cols[0]
    first_file = lines.agg(F.min(file_col)).first()[0]
    if first_file is not None:
        found = (candidates.where(F.col(file_col) == first_file).orderBy(*order_cols)
                 .select("text", "tokens").limit(2).collect())
        if len(found) == 2:
            return found
    return candidates.orderBy(*order_cols).select("text", "tokens").limit(2).collect()


@dataclass
class ReportSplit:
    """The outcome of loading a report: the records, the rejected lines and the column names."""
    records: DataFrame
    rejected: DataFrame
    columns: list[str]
    header: str
    ruler: str


def split_report(lines: DataFrame, n_fields: int = 9, charset: str = "GBK",
                 order_cols: tuple[str, ...] = ("file_name", "line_no"), head: DataFrame | None = None) -> ReportSplit:
    """Split decoded report lines into records (kept) and rejected lines.

    The first two lines with ``n_fields`` tokens, in (file, line) order, are the header and the ruler;
    only those two short strings travel to the driver. Every kept line equal to either is dropped
    wherever it occurs. ``records`` has the original columns, ``text``, and one string column per header
    token; ``rejected`` has the lines whose token count differs, with ``n_tokens``. With ``head``, the header and
    the ruler are looked for in those lines alone.
    """
    tok = decode_and_tokenize(lines, charset)
    sized = tok.withColumn("n_tokens", F.size("tokens"))
    candidates = sized.where(F.col("n_tokens") == n_fields)
    if head is None:
        first_two = _first_two(lines, candidates, order_cols)
    else:
        first_two = _first_two(head, decode_and_tokenize(head, charset).where(F.size("tokens") == n_fields), order_cols)
    if len(first_two) < 2:
        raise ValueError("no header and ruler lines found")
    header, ruler = first_two[0]["text"], first_two[1]["text"]
    names = list(first_two[0]["tokens"])
    kept = candidates.where(~F.col("text").isin(header, ruler))
    records = kept.select(*lines.columns, "text",
                          *[F.col("tokens").getItem(i).alias(name) for i, name in enumerate(names)])
    rejected = sized.where(F.col("n_tokens") != n_fields)
    return ReportSplit(records, rejected, names, header, ruler)
