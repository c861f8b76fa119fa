"""Holdings over time: worked-out rows, and the SQL texts over the given tables."""

from __future__ import annotations

import pytest

from fundscope.operators import holdings as ops
from fundscope.plans import holdings as jobs

from .conftest import assert_same_rows, duck, roots

CASES = [
    (jobs.stock_ownership, jobs.STOCK_OWNERSHIP_SQL),
    (jobs.sector_allocation, jobs.SECTOR_ALLOCATION_SQL),
    (jobs.fund_turnover, jobs.FUND_TURNOVER_SQL),
    (jobs.lead_lag_funds, jobs.LEAD_LAG_FUNDS_SQL),
]


@pytest.mark.parametrize("root", roots())
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, root, job, sql):
    assert_same_rows(job(spark, root), duck(root), sql)


@pytest.fixture(scope="module")
def trades(spark):
    """Made-up trades. Fund A buys OIL first, keeps CHIP untouched for over a year and sells
    more OIL than it bought; B follows into OIL two quarters later; C only ever sells."""
    rows = [("A", "OIL", 2020, 1, "buy", 30), ("A", "CHIP", 2020, 1, "buy", 10),
            ("B", "OIL", 2020, 3, "buy", 5), ("B", "OIL", 2020, 3, "buy", 5),
            ("A", "OIL", 2021, 2, "sell", 40), ("C", "OIL", 2021, 2, "sell", 7),
            ("A", "OIL", 2022, 1, "buy", 15), ("A", "GAS", 2020, 3, "buy", 0)]
    return spark.createDataFrame(
        rows, "fund_code string, symbol string, year int, quarter int, transaction_type string, "
              "shares long")


def rows_of(df):
    return {tuple(r) for r in df.collect()}


def test_owners_come_and_go(trades):
    got = rows_of(ops.stock_ownership(trades).where("symbol = 'OIL'"))
    assert got == {("OIL", 2020, 1, 1, 30, 1, 0), ("OIL", 2020, 3, 2, 40, 1, 0),
                   ("OIL", 2021, 2, 1, 10, 0, 1),
                   # A sold 10 shares more than it had bought, so 15 more make 5.
                   ("OIL", 2022, 1, 2, 15, 1, 0)}


def test_untraded_holdings_count_in_the_allocation(spark, trades):
    companies = spark.createDataFrame([("OIL", "Energy", "Wells"), ("CHIP", "Tech", None)],
                                      "symbol string, industry string, sub_industry string")
    got = rows_of(ops.sector_allocation(trades, companies).where("fund_code = 'A'"))
    assert got == {("A", 2020, 1, "Energy", "Wells", 1, 30, 0.75),
                   ("A", 2020, 1, "Tech", None, 1, 10, 0.25),
                   ("A", 2020, 3, "Energy", "Wells", 1, 30, 0.75),
                   ("A", 2020, 3, "Tech", None, 1, 10, 0.25),
                   ("A", 2021, 2, "Tech", None, 1, 10, 1.0),
                   ("A", 2022, 1, "Energy", "Wells", 1, 5, 5 / 15),
                   ("A", 2022, 1, "Tech", None, 1, 10, 10 / 15)}


def test_stocks_bought_earlier_count_in_each_later_year(trades):
    assert rows_of(ops.fund_turnover(trades)) == {
        ("A", 2020, 40, 2, 20.0), ("A", 2021, 40, 2, 20.0), ("A", 2022, 15, 2, 7.5),
        ("B", 2020, 10, 1, 10.0), ("C", 2021, 7, 0, None)}


def test_leaders_and_followers_balance(trades):
    assert rows_of(ops.lead_lag_funds(trades)) == {("A", 3, 1, 0, 1.0), ("B", 1, 0, 1, 0.0)}
