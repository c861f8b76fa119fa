"""Report jobs over the stored trade table: each takes ``(spark, root)``.

``root`` is the folder holding the input tables. Every job returns a lazy DataFrame;
nothing is collected. Beside each job is the SQL text of what it computes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import charts
from ..operators import reports as ops
from ..session import scratch_path
from ..sources import tables
from .common import (COMPANY_VERSION_CTE, FUND_NAMES_CTE, VALID_TRADES_CTE, companies, names,
                     trades)


def top_funds(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The k funds that traded the most shares in total, with display names."""
    return ops.top_funds(trades(spark, root), tables.stored_funds(spark, root), k)


TOP_FUNDS_SQL = f"""
WITH {VALID_TRADES_CTE}, {FUND_NAMES_CTE},
t AS (SELECT fund_code, CAST(sum(shares) AS BIGINT) AS total_shares FROM valid GROUP BY fund_code),
r AS (SELECT CAST(row_number() OVER (ORDER BY total_shares DESC, fund_code) AS INTEGER) AS rank,
             fund_code, total_shares FROM t)
SELECT r.rank, r.fund_code, fn.fund, r.total_shares
FROM r LEFT JOIN fn USING (fund_code) WHERE r.rank <= 20
"""


def top_symbols(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The k most traded symbols by shares, with how many funds traded each."""
    return ops.top_symbols(trades(spark, root), k)


TOP_SYMBOLS_SQL = f"""
WITH {VALID_TRADES_CTE},
t AS (SELECT symbol, CAST(sum(shares) AS BIGINT) AS total_shares,
             count(DISTINCT fund_code) AS n_funds FROM valid GROUP BY symbol)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY total_shares DESC, symbol) AS INTEGER) AS rank,
         symbol, total_shares, n_funds FROM t) AS r
WHERE rank <= 20
"""


def quarterly_activity(spark: SparkSession, root: str,
                       fund_codes: list[str] | None = None) -> DataFrame:
    """Buying and selling per quarter of the chosen funds (all funds by default)."""
    return ops.quarterly_activity(trades(spark, root), fund_codes)


QUARTERLY_ACTIVITY_SQL = f"""
WITH {VALID_TRADES_CTE}
SELECT fund_code, year, quarter,
       CAST(coalesce(sum(shares) FILTER (WHERE transaction_type = 'buy'), 0) AS BIGINT) AS bought,
       CAST(coalesce(sum(shares) FILTER (WHERE transaction_type = 'sell'), 0) AS BIGINT) AS sold,
       CAST(sum(shares) AS BIGINT) AS total_shares, count(*) AS n_trades
FROM valid GROUP BY fund_code, year, quarter
"""


def most_active_funds(spark: SparkSession, root: str) -> DataFrame:
    """Trades, distinct symbols, distinct quarters and shares per fund."""
    return ops.most_active_funds(trades(spark, root))


MOST_ACTIVE_FUNDS_SQL = f"""
WITH {VALID_TRADES_CTE}
SELECT fund_code, count(*) AS n_trades, count(DISTINCT symbol) AS n_symbols,
       count(DISTINCT (year, quarter)) AS n_quarters, CAST(sum(shares) AS BIGINT) AS total_shares
FROM valid GROUP BY fund_code
"""


def buy_sell_balance(spark: SparkSession, root: str) -> DataFrame:
    """Shares bought against shares sold per fund and the buying fraction."""
    return ops.buy_sell_balance(trades(spark, root))


BUY_SELL_BALANCE_SQL = f"""
WITH {VALID_TRADES_CTE},
b AS (SELECT fund_code,
        CAST(coalesce(sum(shares) FILTER (WHERE transaction_type = 'buy'), 0) AS BIGINT) AS bought,
        CAST(coalesce(sum(shares) FILTER (WHERE transaction_type = 'sell'), 0) AS BIGINT) AS sold
      FROM valid GROUP BY fund_code)
SELECT fund_code, bought, sold,
       CASE WHEN bought + sold > 0 THEN bought / (bought + sold) END AS buy_fraction
FROM b
"""


def trade_size_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Trades and shares per side by the number of decimal digits of the share count."""
    return ops.trade_size_histogram(trades(spark, root))


TRADE_SIZE_HISTOGRAM_SQL = f"""
WITH {VALID_TRADES_CTE}
SELECT transaction_type, CAST(length(CAST(shares AS VARCHAR)) AS INTEGER) AS digits,
       count(*) AS n_trades, CAST(sum(shares) AS BIGINT) AS total_shares
FROM valid GROUP BY ALL
"""


def symbol_quarter_flows(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol and quarter: shares bought and sold, distinct buyers and sellers."""
    return ops.symbol_quarter_flows(trades(spark, root))


SYMBOL_QUARTER_FLOWS_SQL = f"""
WITH {VALID_TRADES_CTE}
SELECT symbol, year, quarter,
       CAST(coalesce(sum(shares) FILTER (WHERE transaction_type = 'buy'), 0) AS BIGINT) AS bought,
       CAST(coalesce(sum(shares) FILTER (WHERE transaction_type = 'sell'), 0) AS BIGINT) AS sold,
       count(DISTINCT fund_code) FILTER (WHERE transaction_type = 'buy') AS n_buyers,
       count(DISTINCT fund_code) FILTER (WHERE transaction_type = 'sell') AS n_sellers,
       count(*) AS n_trades
FROM valid GROUP BY symbol, year, quarter
"""


def fund_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Concentration (Herfindahl index) of each fund's trading and its top symbol."""
    return ops.fund_concentration(trades(spark, root))


FUND_CONCENTRATION_SQL = f"""
WITH {VALID_TRADES_CTE},
s AS (SELECT fund_code, symbol, sum(shares) AS s FROM valid GROUP BY fund_code, symbol),
f AS (SELECT fund_code, CAST(sum(s) AS BIGINT) AS total_shares, count(*) AS n_symbols,
             sum(CAST(s AS DOUBLE) * CAST(s AS DOUBLE)) AS s2,
             arg_min(symbol, (-s, symbol)) AS top_symbol
      FROM s GROUP BY fund_code)
SELECT fund_code, total_shares, n_symbols,
       CASE WHEN total_shares > 0 THEN s2 / (CAST(total_shares AS DOUBLE) ^ 2) END AS hhi,
       top_symbol
FROM f
"""


def fund_year_over_year(spark: SparkSession, root: str) -> DataFrame:
    """Each fund's shares per calendar year against the year before."""
    return ops.fund_year_over_year(trades(spark, root))


FUND_YEAR_OVER_YEAR_SQL = f"""
WITH {VALID_TRADES_CTE},
y AS (SELECT fund_code, year, CAST(sum(shares) AS BIGINT) AS total_shares FROM valid GROUP BY ALL)
SELECT a.fund_code, a.year, a.total_shares, b.total_shares AS prev_total,
       CASE WHEN b.total_shares <> 0
            THEN (a.total_shares - b.total_shares) / b.total_shares * 100.0 END AS change_pct
FROM y AS a LEFT JOIN y AS b ON a.fund_code = b.fund_code AND b.year = a.year - 1
"""


# net_shares per fund, symbol and quarter (a building block of several SQL texts).
_NET_CTE = """
net AS (
  SELECT fund_code, symbol, year, quarter, year * 4 + quarter - 1 AS qidx,
         CAST(coalesce(sum(shares) FILTER (WHERE transaction_type = 'buy'), 0)
              - coalesce(sum(shares) FILTER (WHERE transaction_type = 'sell'), 0) AS BIGINT)
           AS net_shares
  FROM valid GROUP BY fund_code, symbol, year, quarter
)"""


def quarterly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Quarter-on-quarter change of each fund's net buying."""
    return ops.quarterly_trend(trades(spark, root))


QUARTERLY_TREND_SQL = f"""
WITH {VALID_TRADES_CTE},
n AS (SELECT fund_code, year, quarter, year * 4 + quarter - 1 AS qidx,
        CAST(coalesce(sum(shares) FILTER (WHERE transaction_type = 'buy'), 0)
             - coalesce(sum(shares) FILTER (WHERE transaction_type = 'sell'), 0) AS BIGINT)
          AS net_shares
      FROM valid GROUP BY fund_code, year, quarter)
SELECT a.fund_code, a.year, a.quarter, a.net_shares, b.net_shares AS prev_net_shares,
       a.net_shares - b.net_shares AS change
FROM n AS a LEFT JOIN n AS b ON a.fund_code = b.fund_code AND b.qidx = a.qidx - 1
"""


def position_history(spark: SparkSession, root: str) -> DataFrame:
    """Running net share count of each fund in each symbol, quarter by quarter."""
    return ops.position_history(trades(spark, root)).drop("qidx")


POSITION_HISTORY_SQL = f"""
WITH {VALID_TRADES_CTE}, {_NET_CTE}
SELECT fund_code, symbol, year, quarter, net_shares,
       CAST(sum(net_shares) OVER (PARTITION BY fund_code, symbol ORDER BY qidx
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
         AS cum_net_shares
FROM net
"""


def position_exits(spark: SparkSession, root: str) -> DataFrame:
    """Quarters where a fund's running position in a symbol fell from positive to <= 0."""
    return ops.position_exits(trades(spark, root))


POSITION_EXITS_SQL = f"""
WITH {VALID_TRADES_CTE}, {_NET_CTE},
h AS (SELECT *, sum(net_shares) OVER (PARTITION BY fund_code, symbol ORDER BY qidx
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum FROM net),
l AS (SELECT *, lag(cum) OVER (PARTITION BY fund_code, symbol ORDER BY qidx) AS prev FROM h)
SELECT fund_code, symbol, year, quarter, CAST(prev AS BIGINT) AS cum_before,
       CAST(cum AS BIGINT) AS cum_after
FROM l WHERE prev > 0 AND cum <= 0
"""


def buying_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Runs of consecutive quarters in which a fund net-bought a symbol."""
    return ops.buying_streaks(trades(spark, root))


BUYING_STREAKS_SQL = f"""
WITH {VALID_TRADES_CTE}, {_NET_CTE},
p AS (SELECT *, qidx - row_number() OVER (PARTITION BY fund_code, symbol ORDER BY qidx) AS grp
      FROM net WHERE net_shares > 0),
g AS (SELECT fund_code, symbol, min(qidx) AS q0, max(qidx) AS q1, count(*) AS n,
             sum(net_shares) AS total_net FROM p GROUP BY fund_code, symbol, grp)
SELECT fund_code, symbol, CAST(q0 // 4 AS INTEGER) AS start_year,
       CAST(q0 % 4 + 1 AS INTEGER) AS start_quarter, CAST(q1 // 4 AS INTEGER) AS end_year,
       CAST(q1 % 4 + 1 AS INTEGER) AS end_quarter, CAST(n AS INTEGER) AS n_quarters,
       CAST(total_net AS BIGINT) AS total_net
FROM g
"""


def new_positions(spark: SparkSession, root: str) -> DataFrame:
    """First quarter each fund traded each symbol, and whether it opened by buying."""
    return ops.new_positions(trades(spark, root))


NEW_POSITIONS_SQL = f"""
WITH {VALID_TRADES_CTE},
q AS (SELECT fund_code, symbol, year * 4 + quarter - 1 AS qidx,
             bool_or(transaction_type = 'buy') AS has_buy
      FROM valid GROUP BY ALL),
f AS (SELECT fund_code, symbol, min(qidx) AS qidx FROM q GROUP BY ALL)
SELECT f.fund_code, f.symbol, CAST(f.qidx // 4 AS INTEGER) AS first_year,
       CAST(f.qidx % 4 + 1 AS INTEGER) AS first_quarter, q.has_buy AS opened_by_buy
FROM f JOIN q USING (fund_code, symbol, qidx)
"""


def crowded_trades(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Per quarter, the symbols the most funds net-bought."""
    return ops.crowded_trades(trades(spark, root), k)


CROWDED_TRADES_SQL = f"""
WITH {VALID_TRADES_CTE}, {_NET_CTE},
c AS (SELECT symbol, year, quarter, count(*) FILTER (WHERE net_shares > 0) AS n_buyers
      FROM net GROUP BY ALL),
r AS (SELECT year, quarter,
        CAST(row_number() OVER (PARTITION BY year, quarter ORDER BY n_buyers DESC, symbol)
             AS INTEGER) AS rank, symbol, n_buyers
      FROM c WHERE n_buyers > 0)
SELECT * FROM r WHERE rank <= 10
"""


def contrarian_trades(spark: SparkSession, root: str) -> DataFrame:
    """Fund trades against the majority of funds in the same symbol and quarter."""
    return ops.contrarian_trades(trades(spark, root))


CONTRARIAN_TRADES_SQL = f"""
WITH {VALID_TRADES_CTE}, {_NET_CTE},
c AS (SELECT symbol, year, quarter, count(*) FILTER (WHERE net_shares > 0) AS n_buyers,
             count(*) FILTER (WHERE net_shares < 0) AS n_sellers FROM net GROUP BY ALL),
m AS (SELECT *, CASE WHEN n_buyers > n_sellers THEN 'buy' WHEN n_sellers > n_buyers THEN 'sell'
                     ELSE 'none' END AS majority FROM c)
SELECT net.fund_code, net.symbol, net.year, net.quarter, net.net_shares, m.majority,
       m.n_buyers, m.n_sellers
FROM net JOIN m USING (symbol, year, quarter)
WHERE (m.majority = 'buy' AND net.net_shares < 0) OR (m.majority = 'sell' AND net.net_shares > 0)
"""


def quarterly_fund_rank(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Per quarter, the funds that traded the most shares."""
    return ops.quarterly_fund_rank(trades(spark, root), tables.stored_funds(spark, root), k)


QUARTERLY_FUND_RANK_SQL = f"""
WITH {VALID_TRADES_CTE}, {FUND_NAMES_CTE},
t AS (SELECT year, quarter, fund_code, CAST(sum(shares) AS BIGINT) AS total_shares
      FROM valid GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY year, quarter
                       ORDER BY total_shares DESC, fund_code) AS INTEGER) AS rank FROM t)
SELECT r.year, r.quarter, r.rank, r.fund_code, fn.fund, r.total_shares
FROM r LEFT JOIN fn USING (fund_code) WHERE r.rank <= 20
"""


def top_investors(spark: SparkSession, root: str, symbols: list[str] | None = None,
                  k: int = 3) -> DataFrame:
    """The top k funds by shares traded in each chosen symbol (every symbol by default)."""
    return ops.top_investors(trades(spark, root), symbols, k)


TOP_INVESTORS_SQL = f"""
WITH {VALID_TRADES_CTE},
t AS (SELECT symbol, fund_code, CAST(sum(shares) AS BIGINT) AS total_shares
      FROM valid GROUP BY ALL),
r AS (SELECT symbol, CAST(row_number() OVER (PARTITION BY symbol
                ORDER BY total_shares DESC, fund_code) AS INTEGER) AS rank,
             fund_code, total_shares FROM t)
SELECT * FROM r WHERE rank <= 3
"""


def top_investor_timeline(spark: SparkSession, root: str, symbols: list[str] | None = None,
                          k: int = 3) -> DataFrame:
    """Quarterly buying and selling of each chosen symbol's top k funds in it."""
    return ops.top_investor_timeline(trades(spark, root), symbols, k)


TOP_INVESTOR_TIMELINE_SQL = f"""
WITH {VALID_TRADES_CTE},
t AS (SELECT symbol, fund_code, sum(shares) AS total_shares FROM valid GROUP BY ALL),
r AS (SELECT symbol, fund_code FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY total_shares DESC, fund_code)
          AS rn FROM t) AS x WHERE rn <= 3)
SELECT v.symbol, v.fund_code, v.year, v.quarter,
       CAST(coalesce(sum(shares) FILTER (WHERE transaction_type = 'buy'), 0) AS BIGINT) AS bought,
       CAST(coalesce(sum(shares) FILTER (WHERE transaction_type = 'sell'), 0) AS BIGINT) AS sold
FROM valid AS v SEMI JOIN r ON v.symbol = r.symbol AND v.fund_code = r.fund_code
GROUP BY v.symbol, v.fund_code, v.year, v.quarter
"""


def industry_activity(spark: SparkSession, root: str) -> DataFrame:
    """Buying and selling per sub-industry within each sector."""
    return ops.industry_activity(trades(spark, root), companies(spark, root))


INDUSTRY_ACTIVITY_SQL = f"""
WITH {VALID_TRADES_CTE}, {COMPANY_VERSION_CTE}
SELECT cv.industry, cv.sub_industry,
       CAST(coalesce(sum(shares) FILTER (WHERE transaction_type = 'buy'), 0) AS BIGINT) AS bought,
       CAST(coalesce(sum(shares) FILTER (WHERE transaction_type = 'sell'), 0) AS BIGINT) AS sold,
       CAST(sum(shares) AS BIGINT) AS total_shares, count(DISTINCT fund_code) AS n_funds
FROM valid LEFT JOIN cv USING (symbol)
GROUP BY cv.industry, cv.sub_industry
"""


def sector_quarter_trend(spark: SparkSession, root: str) -> DataFrame:
    """Shares per sector per quarter and the sector's share of the quarter."""
    return ops.sector_quarter_trend(trades(spark, root), companies(spark, root))


SECTOR_QUARTER_TREND_SQL = f"""
WITH {VALID_TRADES_CTE}, {COMPANY_VERSION_CTE},
s AS (SELECT cv.industry, year, quarter, CAST(sum(shares) AS BIGINT) AS total_shares,
             count(DISTINCT fund_code) AS n_funds
      FROM valid LEFT JOIN cv USING (symbol) GROUP BY cv.industry, year, quarter)
SELECT *, CASE WHEN sum(total_shares) OVER (PARTITION BY year, quarter) <> 0
               THEN total_shares / sum(total_shares) OVER (PARTITION BY year, quarter) END
          AS share_of_quarter
FROM s
"""


def fund_industry_focus(spark: SparkSession, root: str) -> DataFrame:
    """Shares per sector for each fund, its fraction of the fund's total, and rank."""
    return ops.fund_industry_focus(trades(spark, root), companies(spark, root))


FUND_INDUSTRY_FOCUS_SQL = f"""
WITH {VALID_TRADES_CTE}, {COMPANY_VERSION_CTE},
s AS (SELECT fund_code, cv.industry, CAST(sum(shares) AS BIGINT) AS total_shares
      FROM valid LEFT JOIN cv USING (symbol) GROUP BY fund_code, cv.industry)
SELECT fund_code, industry, total_shares,
       CASE WHEN sum(total_shares) OVER (PARTITION BY fund_code) <> 0
            THEN total_shares / sum(total_shares) OVER (PARTITION BY fund_code) END AS fraction,
       CAST(row_number() OVER (PARTITION BY fund_code
                               ORDER BY total_shares DESC, industry ASC NULLS LAST) AS INTEGER)
         AS rank
FROM s
"""


def sub_industry_leaders(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The funds trading the most shares in each sector and sub-industry."""
    return ops.sub_industry_leaders(trades(spark, root), companies(spark, root), k)


SUB_INDUSTRY_LEADERS_SQL = f"""
WITH {VALID_TRADES_CTE}, {COMPANY_VERSION_CTE},
s AS (SELECT cv.industry, cv.sub_industry, fund_code, CAST(sum(shares) AS BIGINT) AS total_shares
      FROM valid LEFT JOIN cv USING (symbol) GROUP BY cv.industry, cv.sub_industry, fund_code),
r AS (SELECT industry, sub_industry,
        CAST(row_number() OVER (PARTITION BY industry, sub_industry
                                ORDER BY total_shares DESC, fund_code) AS INTEGER) AS rank,
        fund_code, total_shares FROM s)
SELECT * FROM r WHERE rank <= 3
"""


def enriched_activity(spark: SparkSession, root: str) -> DataFrame:
    """Each valid trade with the fund's name and the company's name and sectors."""
    return ops.enriched_activity(trades(spark, root), names(spark, root),
                                 companies(spark, root))


ENRICHED_ACTIVITY_SQL = f"""
WITH {VALID_TRADES_CTE}, {FUND_NAMES_CTE}, {COMPANY_VERSION_CTE}
SELECT v.symbol, v.share_change, v.transaction_type, v.quarter, v.year, v.fund_code,
       fn.fund, cv.name, cv.industry, cv.sub_industry
FROM valid AS v LEFT JOIN fn USING (fund_code) LEFT JOIN cv USING (symbol)
"""


def orphan_trades(spark: SparkSession, root: str) -> DataFrame:
    """Trade fund codes with no fund and symbols with no company."""
    return ops.orphan_trades(trades(spark, root), tables.stored_funds(spark, root),
                             tables.stored_companies(spark, root))


ORPHAN_TRADES_SQL = f"""
WITH {VALID_TRADES_CTE}
SELECT 'fund' AS kind, fund_code AS value, count(*) AS n_rows,
       CAST(sum(shares) AS BIGINT) AS total_shares
FROM valid WHERE fund_code NOT IN (SELECT id FROM stored_funds WHERE id IS NOT NULL)
GROUP BY fund_code
UNION ALL
SELECT 'symbol', symbol, count(*), CAST(sum(shares) AS BIGINT)
FROM valid WHERE symbol NOT IN (SELECT symbol FROM stored_companies WHERE symbol IS NOT NULL)
GROUP BY symbol
"""


def activity_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Fund-by-quarter grid of total shares traded, one column per quarter."""
    return ops.activity_pivot(trades(spark, root))


def sector_rotation(spark: SparkSession, root: str) -> DataFrame:
    """Per fund and quarter, each sector's share of its trading against the quarter
    before: where a fund moves its buying and selling between industries."""
    return ops.sector_rotation(trades(spark, root), companies(spark, root))


SECTOR_ROTATION_SQL = f"""
WITH {VALID_TRADES_CTE}, {COMPANY_VERSION_CTE},
own AS (SELECT fund_code, year * 4 + quarter - 1 AS qidx, cv.industry, sum(shares) AS s
        FROM valid LEFT JOIN cv USING (symbol) GROUP BY fund_code, qidx, cv.industry),
t AS (SELECT fund_code, qidx, sum(s) AS t FROM own GROUP BY fund_code, qidx),
p AS (SELECT fund_code, qidx, industry, sum(s) AS s
      FROM (SELECT * FROM own UNION ALL SELECT fund_code, qidx + 1, industry, 0 FROM own)
      GROUP BY fund_code, qidx, industry),
sh AS (SELECT p.*, t.t, CASE WHEN t.t > 0 THEN p.s / t.t END AS share
       FROM p JOIN t USING (fund_code, qidx))
SELECT a.fund_code, CAST(a.qidx // 4 AS INTEGER) AS year, CAST(a.qidx % 4 + 1 AS INTEGER)
         AS quarter, a.industry, CAST(a.s AS BIGINT) AS total_shares,
       a.share AS share_of_quarter,
       CASE WHEN pt.t IS NULL OR pt.t = 0 THEN NULL ELSE coalesce(b.share, 0.0) END
         AS prev_share,
       a.share - CASE WHEN pt.t IS NULL OR pt.t = 0 THEN NULL ELSE coalesce(b.share, 0.0) END
         AS shift
FROM sh AS a
LEFT JOIN sh AS b ON b.fund_code = a.fund_code AND b.qidx = a.qidx - 1
  AND b.industry IS NOT DISTINCT FROM a.industry
LEFT JOIN t AS pt ON pt.fund_code = a.fund_code AND pt.qidx = a.qidx - 1
"""


def symbol_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol, how concentrated its trading is across funds (Herfindahl index),
    with the fund that trades it most and that fund's fraction: single-fund stories
    versus widely traded names."""
    return ops.symbol_concentration(trades(spark, root))


SYMBOL_CONCENTRATION_SQL = f"""
WITH {VALID_TRADES_CTE},
s AS (SELECT symbol, fund_code, sum(shares) AS s FROM valid GROUP BY symbol, fund_code),
f AS (SELECT symbol, CAST(sum(s) AS BIGINT) AS total_shares, count(*) AS n_funds,
             sum(CAST(s AS DOUBLE) * CAST(s AS DOUBLE)) AS s2,
             arg_min(fund_code, (-s, fund_code)) AS top_fund, max(s) AS top_shares
      FROM s GROUP BY symbol)
SELECT symbol, total_shares, n_funds,
       CASE WHEN total_shares > 0 THEN s2 / (CAST(total_shares AS DOUBLE) ^ 2) END AS hhi,
       top_fund,
       CASE WHEN total_shares > 0 THEN top_shares / total_shares END AS top_fraction
FROM f
"""


def chart_data(spark: SparkSession, root: str, fund_codes: list[str] | None = None,
               symbols: list[str] | None = None) -> DataFrame:
    """The data behind all charts, for chosen funds and stocks (all by default).

    The trades are read once: what the charts share is stored first."""
    path = scratch_path(spark, "charts")
    charts.quarter_sums(trades(spark, root)).write.parquet(path)
    return charts.chart_data(spark.read.parquet(path), companies(spark, root), fund_codes, symbols)


CHART_DATA_SQL = f"""
WITH {VALID_TRADES_CTE}, {COMPANY_VERSION_CTE},
v AS (SELECT *, CASE WHEN transaction_type = 'buy' THEN shares ELSE 0 END AS b,
             CASE WHEN transaction_type = 'sell' THEN shares ELSE 0 END AS s FROM valid),
investors AS (SELECT symbol, fund_code FROM v GROUP BY symbol, fund_code QUALIFY row_number() OVER (
                PARTITION BY symbol ORDER BY sum(shares) DESC, fund_code) <= 3),
top AS (SELECT fund_code FROM v GROUP BY ALL ORDER BY sum(shares) DESC, fund_code LIMIT 20),
rows AS (
  SELECT 'fund_quarters' AS chart, NULL AS panel, fund_code AS series, year, quarter, b, s FROM v
  UNION ALL
  SELECT 'industries', industry, sub_industry, NULL, NULL, b, s FROM v LEFT JOIN cv USING (symbol)
  UNION ALL
  SELECT 'top_investors', symbol, fund_code, year, quarter, b, s
  FROM v SEMI JOIN investors USING (symbol, fund_code)
  UNION ALL
  SELECT 'top_funds', NULL, fund_code, NULL, NULL, b, s FROM v SEMI JOIN top USING (fund_code))
SELECT chart, panel, series, year, quarter, CAST(sum(b) AS BIGINT) AS bought,
       CAST(sum(s) AS BIGINT) AS sold
FROM rows GROUP BY chart, panel, series, year, quarter
"""
