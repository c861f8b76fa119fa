"""Sketch, graph, similarity and learning jobs over the stored trades, ``(spark, root)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import graph, learning, similarity, sketches
from .common import VALID_TRADES_CTE, companies, trades


def approx_funds_per_symbol(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol, an estimate of how many distinct funds traded it (HyperLogLog++)."""
    return sketches.approx_funds_per_symbol(trades(spark, root))


def approx_share_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile trade size per side."""
    return sketches.approx_share_quantiles(trades(spark, root))


# The exact part of the quantile report: valid rows per side.
SHARE_QUANTILE_COUNTS_SQL = f"""
WITH {VALID_TRADES_CTE}
SELECT transaction_type, count(*) AS n FROM valid GROUP BY transaction_type
"""


def approx_top_symbols(spark: SparkSession, root: str) -> DataFrame:
    """The 20 most frequently traded symbols by number of trades."""
    return sketches.approx_top_symbols(trades(spark, root))


# Exact counts per symbol, against which the estimates are checked.
SYMBOL_TRADE_COUNTS_SQL = f"""
WITH {VALID_TRADES_CTE}
SELECT symbol, count(*) AS n_trades FROM valid GROUP BY symbol
"""

# The 20 symbols with the most valid trades, by exact counts.
TOP_TRADED_SYMBOLS_SQL = f"""
WITH {VALID_TRADES_CTE},
c AS (SELECT symbol, count(*) AS est_trades FROM valid GROUP BY symbol)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY est_trades DESC, symbol) AS INTEGER) AS rank,
         symbol, est_trades FROM c) AS r
WHERE rank <= 20
"""


def similar_fund_pairs(spark: SparkSession, root: str, threshold: float = 0.8) -> DataFrame:
    """Fund pairs with highly similar sets of traded symbols (MinHash LSH)."""
    return similarity.similar_fund_pairs(trades(spark, root), threshold)


# Exact Jaccard similarity of every pair of funds sharing a symbol (for small tables).
FUND_PAIR_JACCARD_SQL = f"""
WITH {VALID_TRADES_CTE},
s AS (SELECT DISTINCT fund_code, symbol FROM valid),
n AS (SELECT fund_code, count(*) AS k FROM s GROUP BY fund_code),
c AS (SELECT a.fund_code AS fund_a, b.fund_code AS fund_b, count(*) AS n_common
      FROM s AS a JOIN s AS b ON a.symbol = b.symbol AND a.fund_code < b.fund_code
      GROUP BY ALL)
SELECT fund_a, fund_b, n_common / (na.k + nb.k - n_common) AS jaccard
FROM c JOIN n AS na ON na.fund_code = fund_a JOIN n AS nb ON nb.fund_code = fund_b
"""


def co_investment_components(spark: SparkSession, root: str) -> DataFrame:
    """Communities of funds linked by trading the same symbol in the same quarter."""
    edges = graph.fund_group_edges(trades(spark, root))
    return graph.component_table(graph.connected_components(edges))


def co_traded_symbols(spark: SparkSession, root: str, min_support: int = 25) -> DataFrame:
    """Symbol pairs often traded by one fund in one quarter, support and confidence."""
    return similarity.co_traded_symbols(trades(spark, root), min_support)


CO_TRADED_SYMBOLS_SQL = f"""
WITH {VALID_TRADES_CTE},
b AS (SELECT DISTINCT fund_code, year, quarter, symbol FROM valid),
n AS (SELECT symbol, count(*) AS n FROM b GROUP BY symbol),
p AS (SELECT x.symbol AS symbol_a, y.symbol AS symbol_b, count(*) AS support
      FROM b AS x JOIN b AS y ON x.fund_code = y.fund_code AND x.year = y.year
        AND x.quarter = y.quarter AND x.symbol < y.symbol
      GROUP BY ALL HAVING count(*) >= 25)
SELECT symbol_a, symbol_b, support, support / na.n AS conf_a_b, support / nb.n AS conf_b_a
FROM p JOIN n AS na ON na.symbol = symbol_a JOIN n AS nb ON nb.symbol = symbol_b
"""


def fund_style_clusters(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Investment styles: funds clustered by the sector mix of their trading."""
    return learning.fund_style_clusters(trades(spark, root), companies(spark, root), k)


def next_quarter_direction(spark: SparkSession, root: str) -> DataFrame:
    """Whether a fund will net-buy a symbol the next quarter it trades it."""
    return learning.next_quarter_direction(trades(spark, root))


def symbol_sector_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Likely sector of traded symbols missing a sector, from the funds trading them."""
    return learning.symbol_sector_backfill(trades(spark, root), companies(spark, root))


def stock_suggestions(spark: SparkSession, root: str, symbols: list[str] | None = None,
                      k: int = 10) -> DataFrame:
    """The k stocks that best suit someone who holds ``symbols``, and how many funds bought them.

    By default the list is that of the five stocks that most funds bought."""
    bought = trades(spark, root).where("transaction_type = 'buy'")
    n_funds = bought.groupBy("symbol").agg(F.count_distinct("fund_code").alias("n_funds"))
    if symbols is None:
        symbols = [r.symbol for r in n_funds.orderBy(F.desc("n_funds"), "symbol").limit(5).collect()]
    held = spark.createDataFrame([("", s) for s in symbols], "owner string, symbol string")
    return (learning.stock_suggestions(bought, held, k).join(n_funds, "symbol")
            .select("rank", "symbol", "score", "n_funds"))
