"""Tokenising and text expressions, all native Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_keep_leading(c, pattern: str) -> Column:
    """Split like Java's ``String.split`` for space separators: trailing empty pieces are removed,
    leading ones kept. An empty string gives one empty piece; a string of spaces gives no pieces.

    Trailing spaces are cut with ``rtrim`` (linear) before splitting on ``pattern``.
    """
    c = _col(c)
    stripped = F.rtrim(c)
    return (F.when(c.isNull(), F.lit(None))
            .when(c == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, pattern)))


def space_tokens(c) -> Column:
    """Pieces of a value split on single spaces, trailing empty pieces removed (inner and leading kept)."""
    return split_keep_leading(c, " ")


def field_tokens(c) -> Column:
    """Pieces of a padded record split on runs of spaces, trailing empty pieces removed."""
    return split_keep_leading(c, " +")


def user_ids(c) -> Column:
    """Non-empty pieces of a value split on single spaces (ids of a visit message); null gives null."""
    return F.filter(F.split(_col(c), " "), lambda t: t != "")


def count_char(c, char: str) -> Column:
    """Occurrences of one literal character in a string."""
    return F.length(_col(c)) - F.length(F.replace(_col(c), F.lit(char), F.lit("")))


def collapse_doubled_quotes(c) -> Column:
    """Replace every pair of consecutive double quotes by one, scanning left to right."""
    return F.replace(_col(c), F.lit('""'), F.lit('"'))


def code_point_length(c) -> Column:
    """Length in Unicode code points (Spark's ``length`` counts characters, not UTF-16 units)."""
    return F.length(_col(c))
