"""Shared building blocks of the jobs: typed trades, lookups and SQL fragments.

The SQL fragments state the same rules as the DataFrame code in DuckDB's dialect. Jobs
carry a SQL text of what they compute so that tests can check the Spark plan against an
independent engine over the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.trades import valid_trades
from ..operators.dimensions import company_lookup, fund_names
from ..sources import tables


def trades(spark: SparkSession, root: str) -> DataFrame:
    """Valid, typed stored trades with ``shares``."""
    return valid_trades(tables.stored_activity(spark, root))


def names(spark: SparkSession, root: str) -> DataFrame:
    """fund_code -> display name from the stored fund table."""
    return fund_names(tables.stored_funds(spark, root))


def companies(spark: SparkSession, root: str) -> DataFrame:
    """symbol -> company version from the stored company table."""
    return company_lookup(tables.stored_companies(spark, root))


# Valid stored trade rows, typed, with shares = |share_change|.
VALID_TRADES_CTE = """
valid AS (
  SELECT symbol, TRY_CAST(share_change AS BIGINT) AS share_change, transaction_type,
         TRY_CAST(quarter AS INTEGER) AS quarter, TRY_CAST(year AS INTEGER) AS year,
         fund_code, abs(TRY_CAST(share_change AS BIGINT)) AS shares
  FROM stored_activity
  WHERE quarter IN ('1', '2', '3', '4') AND regexp_full_match(year, '[0-9]{4}')
    AND transaction_type IN ('buy', 'sell')
    AND isfinite(share_change) AND share_change = round(share_change)
    AND abs(share_change) < 9.2e18
)"""

# Display name per fund code: the smallest stored name.
FUND_NAMES_CTE = """
fn AS (
  SELECT id AS fund_code, min(fund) AS fund FROM stored_funds WHERE id IS NOT NULL GROUP BY id
)"""

# Company version per symbol: the most frequent (name, industry, sub_industry).
COMPANY_VERSION_CTE = """
cv AS (
  SELECT symbol, name, industry, sub_industry FROM (
    SELECT *, row_number() OVER (
      PARTITION BY symbol
      ORDER BY cnt DESC, name ASC NULLS LAST, industry ASC NULLS LAST,
               sub_industry ASC NULLS LAST) AS rn
    FROM (SELECT symbol, name, industry, sub_industry, count(*) AS cnt
          FROM stored_companies GROUP BY symbol, name, industry, sub_industry) AS g
  ) AS r WHERE rn = 1
)"""
