"""Report jobs compared with their SQL text run on DuckDB over the same tables."""

from __future__ import annotations

import pytest

from fundscope.operators import reports as operators
from fundscope.plans import reports as jobs

from .conftest import assert_same_rows, duck, roots

CASES = [
    (jobs.top_funds, jobs.TOP_FUNDS_SQL),
    (jobs.top_symbols, jobs.TOP_SYMBOLS_SQL),
    (jobs.quarterly_activity, jobs.QUARTERLY_ACTIVITY_SQL),
    (jobs.most_active_funds, jobs.MOST_ACTIVE_FUNDS_SQL),
    (jobs.buy_sell_balance, jobs.BUY_SELL_BALANCE_SQL),
    (jobs.trade_size_histogram, jobs.TRADE_SIZE_HISTOGRAM_SQL),
    (jobs.symbol_quarter_flows, jobs.SYMBOL_QUARTER_FLOWS_SQL),
    (jobs.fund_concentration, jobs.FUND_CONCENTRATION_SQL),
    (jobs.fund_year_over_year, jobs.FUND_YEAR_OVER_YEAR_SQL),
    (jobs.quarterly_trend, jobs.QUARTERLY_TREND_SQL),
    (jobs.position_history, jobs.POSITION_HISTORY_SQL),
    (jobs.position_exits, jobs.POSITION_EXITS_SQL),
    (jobs.buying_streaks, jobs.BUYING_STREAKS_SQL),
    (jobs.new_positions, jobs.NEW_POSITIONS_SQL),
    (jobs.crowded_trades, jobs.CROWDED_TRADES_SQL),
    (jobs.contrarian_trades, jobs.CONTRARIAN_TRADES_SQL),
    (jobs.quarterly_fund_rank, jobs.QUARTERLY_FUND_RANK_SQL),
    (jobs.top_investors, jobs.TOP_INVESTORS_SQL),
    (jobs.top_investor_timeline, jobs.TOP_INVESTOR_TIMELINE_SQL),
    (jobs.industry_activity, jobs.INDUSTRY_ACTIVITY_SQL),
    (jobs.sector_quarter_trend, jobs.SECTOR_QUARTER_TREND_SQL),
    (jobs.fund_industry_focus, jobs.FUND_INDUSTRY_FOCUS_SQL),
    (jobs.sub_industry_leaders, jobs.SUB_INDUSTRY_LEADERS_SQL),
    (jobs.enriched_activity, jobs.ENRICHED_ACTIVITY_SQL),
    (jobs.orphan_trades, jobs.ORPHAN_TRADES_SQL),
    (jobs.sector_rotation, jobs.SECTOR_ROTATION_SQL),
    (jobs.symbol_concentration, jobs.SYMBOL_CONCENTRATION_SQL),
    (jobs.chart_data, jobs.CHART_DATA_SQL),
]


@pytest.mark.parametrize("root", roots())
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, root, job, sql):
    assert_same_rows(job(spark, root), duck(root), sql)


def test_top_funds_parameters(spark):
    root = roots()[0]
    df = jobs.top_funds(spark, root, k=5)
    assert [r["rank"] for r in df.orderBy("rank").collect()] == [1, 2, 3, 4, 5]


def test_activity_pivot_totals_match(spark):
    root = roots()[0]
    grid = jobs.activity_pivot(spark, root)
    qcols = [c for c in grid.columns if c != "fund_code"]
    assert qcols == sorted(qcols) and all(len(c) == 6 and c[4] == "Q" for c in qcols)
    grid_total = sum(v for r in grid.collect() for v in [r[c] for c in qcols] if v is not None)
    flat_total = jobs.quarterly_activity(spark, root).groupBy().sum("total_shares").first()[0]
    assert grid_total == flat_total


def test_sector_rotation_shows_a_sector_that_was_left(spark):
    trades = spark.createDataFrame(
        [("F", "OIL", 30, 4, 2020), ("F", "CHIP", 10, 4, 2020), ("F", "CHIP", 5, 1, 2021),
         ("F", "OIL", 7, 3, 2021)],
        "fund_code string, symbol string, shares long, quarter int, year int")
    companies = spark.createDataFrame(
        [("OIL", "Energy"), ("CHIP", "Technology")], "symbol string, industry string")
    got = {(r.year, r.quarter, r.industry): (r.total_shares, r.prev_share, r.shift)
           for r in operators.sector_rotation(trades, companies).collect()}
    assert got == {
        (2020, 4, "Energy"): (30, None, None), (2020, 4, "Technology"): (10, None, None),
        (2021, 1, "Energy"): (0, 0.75, -0.75), (2021, 1, "Technology"): (5, 0.25, 0.75),
        (2021, 3, "Energy"): (7, None, None)}
