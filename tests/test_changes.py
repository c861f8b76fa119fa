"""Trade details, and what a reload changes in the stored tables, on worked-out rows."""

from __future__ import annotations

import pytest
from fundscope.plans import loads
from fundscope.sources import tables

from .conftest import assert_same_rows, duck, roots


def section(quarter, rows, side="buy"):
    """A made-up quarter of an activity page; rows are (symbol, action, shares, price)."""
    cells = "".join(
        f'<a href="/m/hist/hist.php?f=F1&s={symbol}" title="Holding/activity history"></a>'
        f'<td class="{side}">{action}</td><td class="{side}">{shares}</td>'
        + (f'<td class="price">${price}</td>' if price is not None else "")
        for symbol, action, shares, price in rows)
    return f'<td colspan="5"><b>Q{quarter}</b> &nbsp<b>2024</b>{cells}'


@pytest.mark.parametrize("root", roots())
def test_details_keep_the_rows_of_the_load(spark, root):
    got = loads.load_trade_details(spark, root)
    plain = loads.load_activity(spark, root)
    assert sorted(map(tuple, got.select(*plain.columns).collect())) == sorted(
        map(tuple, plain.collect()))


TRADES = ("fund_code string, transaction_type string, year int, quarter int, symbol string, "
          "share_change long")


@pytest.mark.parametrize("root", roots())
def test_reconcile_matches_sql(spark, root):
    assert_same_rows(loads.reconcile_activity(spark, root), duck(root),
                     loads.RECONCILE_ACTIVITY_SQL)


def test_merge_combines_lists_with_differing_columns(spark):
    root = roots()[0]
    first = spark.createDataFrame([(1, "ZZ1", "One", "Materials"), (2, "", "No symbol", "x")],
                                  "row_pos int, Symbol string, Security string, `GICS Sector` string")
    second = spark.createDataFrame([("ZZ1", 1, "Other"), ("ZZ2", 2, "Two")],
                                   "Ticker string, row_pos int, Company string")
    rows = loads.merge_companies(spark, root, [first, second]).where("change = 'inserted'")
    assert {tuple(r) for r in rows.collect()} == {
        ("ZZ1", "One", "Basic Materials", None, "inserted"), ("ZZ2", "Two", None, None, "inserted")}


@pytest.mark.parametrize("root", roots())
def test_merge_agrees_with_the_company_load(spark, root):
    merged = {r.symbol: r for r in loads.merge_companies(spark, root).collect()}
    fresh = loads.company_rows(tables.index_pages(spark, root)).collect()
    assert fresh and all(tuple(merged[r.symbol])[:4] == tuple(r) for r in fresh)
    kept = {s for s, r in merged.items() if r.change == "kept"}
    stored = {r.symbol for r in tables.stored_companies(spark, root).collect()}
    assert kept == stored - {r.symbol for r in fresh}
    assert merged.keys() == stored | {r.symbol for r in fresh}
