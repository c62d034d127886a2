"""String, date, array and JSON column expressions applied to whole tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def split_fields(c, sep: str, positions: dict[int, tuple[str, str]]) -> list[Column]:
    """Split on a regex and take typed fields by 0-based position: {pos: (name, type)}; bad values null."""
    parts = F.split(_c(c), sep)
    return [F.get(parts, p).try_cast(t).alias(n) for p, (n, t) in positions.items()]


def explode_tokens(c, sep: str) -> Column:
    """One row per token of a split (for example both dates of a date range)."""
    return F.explode(F.split(_c(c), sep))


def concat_fields(cols: Sequence, sep: str) -> Column:
    """Join columns (nulls skipped) or, given one array column, its elements, with a separator."""
    if len(cols) == 1:
        return F.array_join(_c(cols[0]), sep)
    return F.concat_ws(sep, *[_c(x) for x in cols])


def string_length(c) -> Column:
    """Length in characters (code points); null gives null."""
    return F.length(_c(c))


def unescape_quotes(c) -> Column:
    """Collapse doubled double-quote marks."""
    return F.replace(_c(c), F.lit('""'), F.lit('"'))


def parse_dates(c, pattern: str = "d/M/yyyy") -> Column:
    """Text to date with a pattern (day/month/year by default); invalid dates give null."""
    return F.try_to_date(_c(c), pattern)


def format_timestamps(c, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    return F.date_format(_c(c), pattern)


def extract_json_fields(c, schema: str) -> Column:
    """Typed fields and nested objects from JSON text (unparsable text gives null fields)."""
    return F.from_json(_c(c), schema)


def json_key_profile(df: DataFrame, col: str, path: str = "$") -> DataFrame:
    """Occurrences of each key of the object at ``path`` in a JSON text column, plus a null key row
    counting texts that do not parse as JSON (or whose ``path`` is not an object)."""
    v = F.try_parse_json(F.col(col))
    obj = F.try_variant_get(v, path, "map<string,string>")
    keyed = df.select(obj.alias("__m"))
    keys = keyed.where(F.col("__m").isNotNull()).select(F.explode(F.map_keys("__m")).alias("key"))
    counts = keys.groupBy("key").agg(F.count(F.lit(1)).alias("records"))
    bad = keyed.where(F.col("__m").isNull()).agg(F.count(F.lit(1)).alias("records")) \
        .select(F.lit(None).cast("string").alias("key"), "records")
    return counts.unionByName(bad)
