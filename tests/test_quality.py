"""Dimension and data-quality jobs compared with their SQL text on DuckDB."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from fundscope.plans import quality as jobs

from .conftest import assert_same_rows, duck, roots

CASES = [
    (jobs.activity_ids, jobs.ACTIVITY_IDS_SQL),
    (jobs.activity_validation, jobs.ACTIVITY_VALIDATION_SQL),
    (jobs.duplicate_trades, jobs.DUPLICATE_TRADES_SQL),
    (jobs.constraint_report, jobs.CONSTRAINT_REPORT_SQL),
    (jobs.company_dimension, jobs.COMPANY_DIMENSION_SQL),
    (jobs.fund_dimension, jobs.FUND_DIMENSION_SQL),
    (jobs.recode_sectors, jobs.RECODE_SECTORS_SQL),
    (jobs.distinct_sectors, jobs.DISTINCT_SECTORS_SQL),
    (jobs.company_conflicts, jobs.COMPANY_CONFLICTS_SQL),
    (jobs.fund_name_conflicts, jobs.FUND_NAME_CONFLICTS_SQL),
]


@pytest.mark.parametrize("root", roots())
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_quality_matches_sql(spark, root, job, sql):
    assert_same_rows(job(spark, root), duck(root), sql)


def test_sector_recode_is_exact():
    from fundscope.operators.dimensions import SECTOR_RECODES
    assert SECTOR_RECODES["Healthcare"] == "Health Care"
    assert "healthcare" not in SECTOR_RECODES


def test_recode_leaves_near_matches(spark):
    from fundscope.operators.dimensions import recode_sectors
    df = spark.createDataFrame([("A", "Healthcare"), ("B", "healthcare"), ("C", None),
                                ("D", "Healthcare ")], "symbol string, industry string")
    got = {r.symbol: r.industry for r in recode_sectors(df).collect()}
    assert got == {"A": "Health Care", "B": "healthcare", "C": None, "D": "Healthcare "}


def test_trade_typing_edge_cases(spark):
    from fundscope.functions.trades import classify_trades, valid_trades
    # Made-up stored rows, one per rule, in the loose types the stored table uses.
    rows = [
        ("A", 10.0, "buy", "1", "2023", "F1"),
        ("B", -5.0, "sell", "4", "2019", "F1"),
        ("C", 1.5, "buy", "1", "2023", "F1"),
        ("D", float("nan"), "buy", "1", "2023", "F1"),
        ("E", float("inf"), "buy", "1", "2023", "F1"),
        ("F", 1e30, "buy", "1", "2023", "F1"),
        ("G", 3.0, "buy", "5", "2023", "F1"),
        ("H", 3.0, "buy", " 1", "2023", "F1"),
        ("I", 3.0, "buy", "1", ">202", "F1"),
        ("J", 3.0, "buy", "1", "2023\n", "F1"),
        ("K", 3.0, "Buy", "1", "2023", "F1"),
        ("L", 3.0, None, "1", "2023", "F1"),
        ("M", -0.0, "sell", "2", "2024", "F1"),
    ]
    df = spark.createDataFrame(rows, "symbol string, share_change double, "
                               "transaction_type string, quarter string, year string, "
                               "fund_code string")
    got = {r.symbol: (r.valid, r.reason) for r in classify_trades(df).collect()}
    assert got == {"A": (True, None), "B": (True, None), "C": (False, "bad_share_change"),
                   "D": (False, "bad_share_change"), "E": (False, "bad_share_change"),
                   "F": (False, "bad_share_change"), "G": (False, "bad_quarter"),
                   "H": (False, "bad_quarter"), "I": (False, "bad_year"),
                   "J": (False, "bad_year"), "K": (False, "bad_side"), "L": (False, "bad_side"),
                   "M": (True, None)}
    shares = {r.symbol: (r.share_change, r.shares) for r in valid_trades(df).collect()}
    assert shares == {"A": (10, 10), "B": (-5, 5), "M": (0, 0)}
