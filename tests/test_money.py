"""Worth of trades: worked-out rows, and plain Python versions over random made-up trades."""

from __future__ import annotations

import collections
import random

import pytest

from fundscope.operators import money
from fundscope.plans import crawl, loads

from .conftest import assert_same_rows, duck, roots

SCHEMA = ("id long, symbol string, share_change long, transaction_type string, quarter int, "
          "year int, fund_code string, price double, value double, held_after double")


def trade(at, symbol, side, shares, price, held=None, quarter=1, year=2020, fund="F"):
    value = None if price is None else abs(shares) * price
    return (at, symbol, shares, side, quarter, year, fund, price, value, held)


def rounded(rows):
    return {tuple(round(x, 6) if isinstance(x, float) else x for x in r) for r in rows}


def test_first_bought_is_first_sold(spark):
    rows = [trade(1, "A", "sell", 5, 9.0),  # bought before the data starts
            trade(2, "A", "buy", 10, 1.0, quarter=2), trade(3, "A", "buy", 10, 2.0, quarter=2),
            trade(4, "A", "sell", -12, 3.0, quarter=3), trade(5, "A", "sell", 20, 4.0, quarter=4),
            trade(6, "B", "buy", 4, None), trade(7, "B", "sell", 3, 5.0, quarter=2)]
    got = money.realised_gains(spark.createDataFrame(rows, SCHEMA)).collect()
    cost, proceeds = 10 * 1.0 + 10 * 2.0, 12 * 3.0 + 8 * 4.0
    assert rounded(got) == rounded({
        ("F", "A", 20, 17, 0, cost, proceeds, proceeds / cost), ("F", "B", 3, 0, 1, 0.0, 0.0, None)})


def gains_by_hand(rows):
    out = {}
    for _, symbol, shares, side, _, _, fund, price, *_ in sorted(
            rows, key=lambda r: (r[5], r[4], r[0])):
        state = out.setdefault((fund, symbol), [0, 0, 0.0, 0.0, collections.deque()])
        left = abs(shares)
        if side == "buy":
            state[4].append([left, price])
            continue
        while left and state[4]:
            n = min(left, state[4][0][0])
            if price is not None and state[4][0][1] is not None:
                state[2] += n * state[4][0][1]
                state[3] += n * price
            state[0] += n
            left -= n
            state[4][0][0] -= n
            if not state[4][0][0]:
                state[4].popleft()
        state[1] += left
    return {(*k, m, u, sum(n for n, _ in lots), c, p, p / c if c else None)
            for k, (m, u, c, p, lots) in out.items()}


def test_gains_of_random_trades(spark):
    rng = random.Random(6)
    rows = [trade(i, rng.choice("AB"), rng.choice(["buy", "sell"]), rng.randrange(-3, 9),
                  rng.choice([None, 0.0, 1.0, 2.5, 4.0]), quarter=rng.randrange(1, 5),
                  year=rng.randrange(2020, 2024), fund=rng.choice("FGH")) for i in range(400)]
    got = money.realised_gains(spark.createDataFrame(rows, SCHEMA)).collect()
    assert rounded(got) == rounded(gains_by_hand(rows))


def test_performance_follows_prices(spark):
    rows = [trade(1, "A", "buy", 10, 2.0, held=10.0), trade(2, "B", "buy", 5, None, held=5.0),
            trade(3, "A", "buy", 2, 3.0, held=2.0, quarter=2, fund="G"),
            trade(4, "B", "sell", 1, 8.0, held=4.0, quarter=3),
            trade(5, "A", "sell", 10, None, held=0.0, quarter=4)]
    got = money.fund_performance(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {tuple(r) for r in got} == {
        ("F", 2020, 1, 1, 20.0, None),   # B has no price yet
        ("F", 2020, 2, 1, 30.0, 1.5),    # A went from 2 to 3
        ("F", 2020, 3, 2, 62.0, 1.0), ("F", 2020, 4, 1, 32.0, 1.0),
        ("G", 2020, 2, 1, 6.0, None), ("G", 2020, 3, 1, 6.0, 1.0), ("G", 2020, 4, 1, 6.0, 1.0)}


def test_backtest_buys_after_the_filings(spark):
    prices = {"A": [1.0, 2.0, 3.0, 6.0], "B": [4.0, 4.0, 4.0, 2.0]}
    rows = [trade(4 * q + i, s, "buy", 1, p[q], quarter=q + 1, fund=f)
            for i, (s, p) in enumerate(prices.items()) for q in range(4)
            for f in ("FG" if s == "A" else "F")]
    got = money.strategy_backtest(spark.createDataFrame(rows, SCHEMA), n_picks=1).collect()
    assert {tuple(r) for r in got} == {(2020, 1, 1, 1.5, 1.25, 1.5), (2020, 2, 1, 2.0, 1.25, 3.0)}


@pytest.mark.parametrize("root", roots())
def test_history_gaps_match_sql(spark, root):
    assert_same_rows(crawl.history_gaps(spark, root), duck(root), crawl.HISTORY_GAPS_SQL)


def test_jobs_on_loaded_trades(spark):
    """Shares add up, and without price changes nothing would grow."""
    trades = loads.load_trade_details(spark, roots()[0])
    gains = money.realised_gains(trades).groupBy().sum(
        "matched_shares", "unmatched_shares", "open_shares").first()
    sides = {r[0]: r[1] for r in trades.selectExpr("transaction_type", "abs(share_change) AS n")
             .groupBy("transaction_type").sum("n").collect()}
    assert (gains[0] + gains[1], gains[0] + gains[2]) == (sides["sell"], sides["buy"])
    flat = trades.selectExpr(*[c for c in trades.columns if c not in ("price", "value")],
                             "2.0D AS price", "2.0D * abs(share_change) AS value")
    growth = {r.growth for r in money.fund_performance(flat).collect()}
    assert {None if g is None else round(g, 9) for g in growth} == {None, 1.0}
