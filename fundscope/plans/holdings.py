"""Jobs on funds' holdings over the stored trade table: each takes ``(spark, root)``.

Beside each job is the SQL text of what it computes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import holdings as ops
from .common import COMPANY_VERSION_CTE, VALID_TRADES_CTE, companies, trades

# Each fund's position in each stock at the end of every quarter from its first trade on.
_POSITIONS_CTE = f"""{VALID_TRADES_CTE},
quarters AS (SELECT CAST(q AS INTEGER) AS q
             FROM range((SELECT min(year) * 4 FROM valid), (SELECT max(year) * 4 + 4 FROM valid))
               AS r(q)),
positions AS (
  SELECT v.fund_code, v.symbol, q.q,
         sum(CASE WHEN transaction_type = 'buy' THEN shares ELSE -shares END) AS position,
         max(v.year * 4 + v.quarter - 1) = q.q AS traded
  FROM valid AS v JOIN quarters AS q ON v.year * 4 + v.quarter - 1 <= q.q
  GROUP BY v.fund_code, v.symbol, q.q)"""


def stock_ownership(spark: SparkSession, root: str) -> DataFrame:
    """How many funds hold each stock, and how many came in or left, quarter by quarter."""
    return ops.stock_ownership(trades(spark, root))


STOCK_OWNERSHIP_SQL = f"""
WITH {_POSITIONS_CTE},
steps AS (SELECT *, coalesce(lag(position) OVER (PARTITION BY fund_code, symbol ORDER BY q), 0)
                      AS before FROM positions)
SELECT symbol, CAST(q // 4 AS INTEGER) AS year, CAST(q % 4 + 1 AS INTEGER) AS quarter,
       count(*) FILTER (WHERE position > 0) AS n_holders,
       CAST(coalesce(sum(position) FILTER (WHERE position > 0), 0) AS BIGINT) AS held_shares,
       count(*) FILTER (WHERE position > 0 AND before <= 0) AS n_entered,
       count(*) FILTER (WHERE position <= 0 AND before > 0) AS n_left
FROM steps GROUP BY symbol, q HAVING bool_or(traded)
"""


def sector_allocation(spark: SparkSession, root: str) -> DataFrame:
    """How each fund's holdings are spread over sectors and sub-industries."""
    return ops.sector_allocation(trades(spark, root), companies(spark, root).drop("name"))


SECTOR_ALLOCATION_SQL = f"""
WITH {_POSITIONS_CTE}, {COMPANY_VERSION_CTE},
active AS (SELECT DISTINCT fund_code, year * 4 + quarter - 1 AS q FROM valid)
SELECT p.fund_code, CAST(q // 4 AS INTEGER) AS year, CAST(q % 4 + 1 AS INTEGER) AS quarter,
       industry, sub_industry, count(*) AS n_symbols,
       CAST(sum(position) AS BIGINT) AS held_shares,
       sum(position) / sum(sum(position)) OVER (PARTITION BY p.fund_code, q) AS fraction
FROM positions AS p JOIN active USING (fund_code, q) LEFT JOIN cv USING (symbol)
WHERE position > 0 GROUP BY p.fund_code, q, industry, sub_industry
"""


def fund_turnover(spark: SparkSession, root: str) -> DataFrame:
    """Shares each fund traded per stock it held, year by year."""
    return ops.fund_turnover(trades(spark, root))


FUND_TURNOVER_SQL = f"""
WITH {_POSITIONS_CTE},
held AS (SELECT fund_code, q // 4 AS year, count(DISTINCT symbol) AS n_held
         FROM positions WHERE position > 0 GROUP BY ALL),
totals AS (SELECT fund_code, year, CAST(sum(shares) AS BIGINT) AS total_shares
           FROM valid GROUP BY ALL)
SELECT fund_code, year, total_shares, coalesce(n_held, 0) AS n_held,
       total_shares / n_held AS turnover
FROM totals LEFT JOIN held USING (fund_code, year)
"""


def lead_lag_funds(spark: SparkSession, root: str) -> DataFrame:
    """Which funds buy stocks before other funds do, and which follow."""
    return ops.lead_lag_funds(trades(spark, root))


LEAD_LAG_FUNDS_SQL = f"""
WITH {VALID_TRADES_CTE},
entries AS (SELECT fund_code, symbol, min(year * 4 + quarter) AS q
            FROM valid WHERE transaction_type = 'buy' GROUP BY ALL),
found AS (
  SELECT a.fund_code, count(DISTINCT a.symbol) AS n_entries,
         count(*) FILTER (WHERE b.q - a.q BETWEEN 1 AND 4) AS n_followers,
         count(*) FILTER (WHERE a.q - b.q BETWEEN 1 AND 4) AS n_leaders
  FROM entries AS a JOIN entries AS b USING (symbol) GROUP BY a.fund_code)
SELECT *, CASE WHEN n_followers + n_leaders > 0
               THEN n_followers / (n_followers + n_leaders) END AS lead_fraction
FROM found
"""
