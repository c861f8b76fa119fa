"""Typing rules for stored trade rows.

The stored trade table keeps what the page showed: quarter and year as text and the
share count as a float. A row is valid when

* quarter is exactly ``1``, ``2``, ``3`` or ``4``;
* year is exactly four ASCII digits;
* transaction_type is exactly ``buy`` or ``sell``;
* share_change is a finite whole number that fits a 64-bit integer (with its absolute
  value).

All checks are plain column expressions, so they run inside whole-stage code generation
and are pushed into the scan's projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIDES = ("buy", "sell")


def typed_quarter(col: str | Column = "quarter") -> Column:
    """Quarter text as int when exactly 1, 2, 3 or 4, else NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isin("1", "2", "3", "4"), c.cast("int"))


def typed_year(col: str | Column = "year") -> Column:
    """Year text as int when exactly four ASCII digits, else NULL."""
    c = F.col(col) if isinstance(col, str) else col
    # length() guards against Java's "$" also matching before a trailing line break.
    return F.when((F.length(c) == 4) & c.rlike("^[0-9]{4}$"), c.cast("int"))


def whole_number(col: str | Column = "share_change") -> Column:
    """The float as a bigint when it is finite and whole, else NULL."""
    c = F.col(col) if isinstance(col, str) else col
    # Strictly inside the 64-bit range, so that |share_change| is representable too.
    in_range = c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(9.2e18))
    return F.when(in_range & (c == F.rint(c)), c.try_cast("bigint"))


def classify_trades(stored: DataFrame) -> DataFrame:
    """Every stored row, typed, with ``valid`` and the first failing rule as ``reason``."""
    typed = stored.select(
        "symbol",
        whole_number("share_change").alias("share_change"),
        "transaction_type",
        typed_quarter("quarter").alias("quarter"),
        typed_year("year").alias("year"),
        "fund_code",
    )
    reason = (F.when(F.col("quarter").isNull(), F.lit("bad_quarter"))
              .when(F.col("year").isNull(), F.lit("bad_year"))
              .when(F.col("share_change").isNull(), F.lit("bad_share_change"))
              .when(~F.coalesce(F.col("transaction_type").isin(*SIDES), F.lit(False)),
                    F.lit("bad_side")))
    return typed.withColumn("reason", reason).select(
        "symbol", "share_change", "transaction_type", "quarter", "year", "fund_code",
        F.col("reason").isNull().alias("valid"), "reason")


def valid_trades(stored: DataFrame) -> DataFrame:
    """Valid stored rows, typed, plus ``shares`` = |share_change|. Repeats are kept."""
    share = whole_number("share_change")
    quarter = typed_quarter("quarter")
    year = typed_year("year")
    ok = (share.isNotNull() & quarter.isNotNull() & year.isNotNull()
          & F.col("transaction_type").isin(*SIDES))
    return (stored.where(ok)
            .select("symbol", share.alias("share_change"), "transaction_type",
                    quarter.alias("quarter"), year.alias("year"), "fund_code")
            .withColumn("shares", F.abs("share_change")))


def side_sums(shares: str = "shares") -> list[Column]:
    """bought / sold aggregates over a trade frame with ``transaction_type``."""
    buy = F.col("transaction_type") == "buy"
    return [
        F.coalesce(F.sum(F.when(buy, F.col(shares))), F.lit(0)).cast("bigint").alias("bought"),
        F.coalesce(F.sum(F.when(~buy, F.col(shares))), F.lit(0)).cast("bigint").alias("sold"),
    ]


def quarter_index(year: str = "year", quarter: str = "quarter") -> Column:
    """Consecutive integer per calendar quarter: Q1 of year y follows Q4 of y - 1."""
    return F.col(year) * 4 + (F.col(quarter) - 1)
