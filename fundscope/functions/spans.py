"""Literal-marker text extraction as JVM expressions.

The crawled activity pages are scanned, not parsed: a value is the text between two
literal markers. ``between`` expresses that scan as one ``regexp_extract_all`` with a
quoted, lazily matched pattern, which finds the same spans as a left-to-right
``find(open)`` / ``find(close)`` loop: leftmost opening marker, the first closing marker
after it, the next search starting right after that closing marker. Markers may come
from a column (a per-row pattern, compiled once per distinct value).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote_literal(text: str) -> str:
    """Regex-quote a literal for Java patterns (``\\Q..\\E``, embedded ``\\E`` escaped)."""
    if not text:
        raise ValueError("markers must not be empty")
    return "\\Q" + text.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def quote_column(col: Column) -> Column:
    """``quote_literal`` for a string column."""
    return F.concat(F.lit("\\Q"), F.replace(col, F.lit("\\E"), F.lit("\\E\\\\E\\Q")),
                    F.lit("\\E"))


def between(text: Column, open_marker: str | Column, close_marker: str | Column) -> Column:
    """All spans of ``text`` between the two markers, in order, as an array."""
    if isinstance(open_marker, str) and isinstance(close_marker, str):
        pattern: Column | str = F.lit(
            "(?s)" + quote_literal(open_marker) + "(.*?)" + quote_literal(close_marker))
    else:
        o = open_marker if isinstance(open_marker, Column) else F.lit(quote_literal(open_marker))
        c = close_marker if isinstance(close_marker, Column) else F.lit(
            quote_literal(close_marker))
        pattern = F.concat(F.lit("(?s)"), o, F.lit("(.*?)"), c)
    return F.regexp_extract_all(text, pattern, F.lit(1))


def split_literal(text: Column, marker: str) -> Column:
    """Split on every occurrence of a literal marker, keeping empty pieces."""
    return F.split(text, quote_literal(marker), -1)


def whole_number_text(text: Column) -> Column:
    """Text as a bigint when it is a whole number with an optional sign, else NULL."""
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("bigint"))
