"""Sketches, graph, similarity and learning jobs against exact or brute-force answers."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from fundscope.functions.trades import valid_trades
from fundscope.operators import graph, learning, similarity
from fundscope.plans import analytics as jobs
from fundscope.plans.common import VALID_TRADES_CTE

from .conftest import assert_same_rows, duck, roots


@pytest.mark.parametrize("root", roots())
def test_approx_funds_per_symbol_within_error(spark, root):
    exact = dict(duck(root).execute(
        f"WITH {VALID_TRADES_CTE} SELECT symbol, count(DISTINCT fund_code) FROM valid "
        "GROUP BY symbol").fetchall())
    est = {r.symbol: r.est_funds for r in jobs.approx_funds_per_symbol(spark, root).collect()}
    assert set(est) == set(exact)
    close = sum(abs(est[s] - n) <= 0.05 * n for s, n in exact.items())
    assert close >= 0.99 * len(exact)
    assert all(abs(est[s] - n) <= math.ceil(0.15 * n) for s, n in exact.items())


@pytest.mark.parametrize("root", roots())
def test_approx_share_quantiles_rank_error(spark, root):
    con = duck(root)
    for r in jobs.approx_share_quantiles(spark, root).collect():
        values = sorted(v for (v,) in con.execute(
            f"WITH {VALID_TRADES_CTE} SELECT shares FROM valid WHERE transaction_type = ?",
            [r.transaction_type]).fetchall())
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("root", roots())
def test_top_traded_symbols(spark, root):
    assert_same_rows(jobs.approx_top_symbols(spark, root), duck(root),
                     jobs.TOP_TRADED_SYMBOLS_SQL)


@pytest.mark.parametrize("root", roots())
def test_co_traded_symbols(spark, root):
    assert_same_rows(jobs.co_traded_symbols(spark, root), duck(root), jobs.CO_TRADED_SYMBOLS_SQL)


def _union_find_components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_group = {}
    for f, g in edges:
        find(f)
        by_group.setdefault(g, []).append(f)
    for members in by_group.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = {f: find(f) for f in parent}
    sizes = {}
    for c in comp.values():
        sizes[c] = sizes.get(c, 0) + 1
    return {f: (c, sizes[c]) for f, c in comp.items()}


@pytest.mark.parametrize("root", roots())
def test_components_match_union_find(spark, root):
    edges = duck(root).execute(
        f"WITH {VALID_TRADES_CTE} SELECT DISTINCT fund_code, symbol || '|' || year || '|' "
        "|| quarter FROM valid").fetchall()
    want = _union_find_components(edges)
    got = {r.fund_code: (r.component, r.component_size)
           for r in jobs.co_investment_components(spark, root).collect()}
    assert got == want


def test_components_on_made_up_chain(spark):
    # Funds A-B share g1, B-C share g2, D alone: a chain needing two rounds.
    rows = [("C", "g2"), ("B", "g2"), ("B", "g1"), ("A", "g1"), ("D", "g3"), ("E", "g4"),
            ("F", "g4"), ("E", "g5")]
    edges = spark.createDataFrame(rows, "fund_code string, grp string")
    got = {r.fund_code: (r.component, r.component_size)
           for r in graph.component_table(graph.connected_components(edges)).collect()}
    assert got == {"A": ("A", 3), "B": ("A", 3), "C": ("A", 3), "D": ("D", 1),
                   "E": ("E", 2), "F": ("E", 2)}


def _trades_frame(spark, rows):
    return spark.createDataFrame(
        [(s, float(n), side, str(q), str(y), f) for f, s, n, side, q, y in rows],
        "symbol string, share_change double, transaction_type string, quarter string, "
        "year string, fund_code string")


def test_similar_pairs_against_exact(spark):
    rnd = random.Random(5)
    universe = [f"S{i}" for i in range(300)]
    rows = []
    # Made-up funds: families of near-identical portfolios plus random ones.
    for fam in range(6):
        base = rnd.sample(universe, 40)
        for m in range(4):
            keep = base[: 40 - m * 2] + rnd.sample(universe, m)
            rows += [(f"F{fam}_{m}", s, 100, "buy", 1, 2020) for s in keep]
    for k in range(30):
        rows += [(f"R{k}", s, 100, "sell", 2, 2021) for s in rnd.sample(universe, 25)]
    trades = valid_trades(_trades_frame(spark, rows))
    sets = {}
    for f, s, *_ in rows:
        sets.setdefault(f, set()).add(s)
    funds = sorted(sets)
    exact = {(a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b])
             for i, a in enumerate(funds) for b in funds[i + 1:]}
    t = 0.8
    got = {(r.fund_a, r.fund_b): r.est_jaccard
           for r in similarity.similar_fund_pairs(trades, t).collect()}
    for pair, est in got.items():
        assert exact[pair] >= t - 0.1 and abs(est - exact[pair]) <= 0.1
    must = [p for p, j in exact.items() if j >= t + 0.1]
    assert must and sum(p in got for p in must) >= 0.95 * len(must)


@pytest.mark.parametrize("t", [0.4, 0.6, 0.8])
def test_similar_pairs_are_found_at_any_threshold(spark, t):
    rows, similar = [], set()
    for k in range(120):  # made-up funds: each pair of them shares 20 to 49 of 50 symbols
        common = 20 + k % 30
        for side in "ab":
            rows += [(f"{k}{side}", f"S{k}_{i if i < common else f'{side}{i}'}", 1, "buy", 1, 2020)
                     for i in range(50)]
        if common / (100 - common) >= t:
            similar.add((f"{k}a", f"{k}b"))
    got = {(r.fund_a, r.fund_b) for r in similarity.similar_fund_pairs(
        valid_trades(_trades_frame(spark, rows)), t).collect()}
    assert got <= similar and len(got) >= 0.95 * len(similar)


@pytest.mark.parametrize("root", roots())
def test_similar_pairs_on_tables(spark, root):
    exact = {(a, b): j for a, b, j in duck(root).execute(jobs.FUND_PAIR_JACCARD_SQL).fetchall()}
    t = 0.3
    got = {(r.fund_a, r.fund_b): r.est_jaccard
           for r in jobs.similar_fund_pairs(spark, root, t).collect()}
    for pair, est in got.items():
        assert exact[pair] >= t - 0.1 and abs(est - exact[pair]) <= 0.1
    must = [p for p, j in exact.items() if j >= t + 0.1]
    assert sum(p in got for p in must) >= 0.95 * len(must)


def test_style_clusters_recover_made_up_styles(spark):
    rnd = random.Random(3)
    sectors = ["Energy", "Utilities", "Health Care"]
    companies = spark.createDataFrame(
        [(f"{sec[:3]}{i}", f"Co {i}", sec, None) for sec in sectors for i in range(10)],
        "symbol string, name string, industry string, sub_industry string")
    rows = []
    # Made-up funds, each trading mostly one sector.
    for k in range(30):
        sec = sectors[k % 3]
        for _ in range(20):
            pick = sec if rnd.random() < 0.9 else rnd.choice(sectors)
            rows.append((f"F{k:02d}", f"{pick[:3]}{rnd.randrange(10)}", 100, "buy", 1, 2022))
    trades = valid_trades(_trades_frame(spark, rows))
    out = learning.fund_style_clusters(trades, companies, k=3).collect()
    by_style = {}
    for r in out:
        by_style.setdefault(r.style, []).append(int(r.fund_code[1:]) % 3)
    purity = sum(max(v.count(c) for c in set(v)) for v in by_style.values()) / len(out)
    assert len(out) == 30 and purity >= 0.9


def test_next_quarter_direction_beats_majority(spark):
    rnd = random.Random(9)
    rows = []
    # Made-up funds that keep their direction: persistent buyers and sellers.
    for k in range(60):
        side = "buy" if k % 2 else "sell"
        for s in range(4):
            for t in range(16):
                flip = rnd.random() < 0.1
                d = side if not flip else ("sell" if side == "buy" else "buy")
                rows.append((f"F{k}", f"S{s}", 100 + t, d, t % 4 + 1, 2019 + t // 4))
    trades = valid_trades(_trades_frame(spark, rows))
    out = learning.next_quarter_direction(trades).where("split = 'test'").collect()
    acc = sum(r.actual == r.predicted for r in out) / len(out)
    majority = max(sum(r.actual == "buy" for r in out), sum(r.actual == "sell" for r in out))
    assert acc >= 0.8 and acc > majority / len(out)


def test_sector_backfill_held_out_accuracy(spark):
    rnd = random.Random(4)
    sectors = ["Energy", "Utilities", "Health Care", "Real Estate"]
    symbols = {f"{sec[:3]}{i}": sec for sec in sectors for i in range(25)}
    companies = spark.createDataFrame(
        [(s, s, sec, None) for s, sec in symbols.items()],
        "symbol string, name string, industry string, sub_industry string")
    rows = []
    # Made-up specialist funds; symbols outside the company table are the backfill targets.
    for k in range(40):
        sec = sectors[k % 4]
        mine = [s for s, v in symbols.items() if v == sec] + [f"X{sec[:3]}{j}" for j in range(3)]
        for s in rnd.sample(mine, 15):
            rows.append((f"F{k}", s, 100, "buy", 1, 2022))
    trades = valid_trades(_trades_frame(spark, rows))
    out = learning.symbol_sector_backfill(trades, companies, holdout=0.3).collect()
    test = [r for r in out if r.split == "test"]
    assert test and sum(r.predicted_industry == r.actual for r in test) >= 0.9 * len(test)
    backfill = {r.symbol: r.predicted_industry for r in out if r.split == "backfill"}
    right = sum(backfill[s] == next(v for v in sectors if v[:3] == s[1:4]) for s in backfill)
    assert backfill and right >= 0.9 * len(backfill)


def hits_of(suggested, hidden):
    return sum(s in hidden[owner] for owner, symbols in suggested.items() for s in symbols)


def test_suggestions_beat_the_most_popular_stocks(spark):
    """Made-up funds of four tastes; each owner shows half of the stocks of one taste."""
    rnd = random.Random(12)
    stocks = {t: [f"{t}{i}" for i in range(20)] for t in "ABCD"}
    rows = [(f"F{k}", s, 100, "buy", q, 2022) for k in range(80)
            for s in rnd.sample(stocks["AAAABCD"[k % 7]], 12) for q in (1, 2)]
    trades = valid_trades(_trades_frame(spark, rows))
    shown = {t: stocks[t][:10] for t in "BCD"}
    hidden = {t: set(stocks[t][10:]) for t in "BCD"}
    lists = [(t, s) for t, held in shown.items() for s in held] + [("odd", "unknown stock")]
    suggested = {}
    for r in learning.stock_suggestions(
            trades, spark.createDataFrame(lists, "owner string, symbol string"), k=5).collect():
        suggested.setdefault(r.owner, []).append(r.symbol)
        assert r.symbol not in shown[r.owner]
    assert {t: len(s) for t, s in suggested.items()} == {"B": 5, "C": 5, "D": 5}
    popular = [s for s, _ in Counter(r[1] for r in rows).most_common(5)]
    assert hits_of(suggested, hidden) >= 13 > hits_of({t: popular for t in "BCD"}, hidden)


def test_learning_without_trades(spark):
    nothing = valid_trades(_trades_frame(spark, []))
    lists = spark.createDataFrame([("me", "A")], "owner string, symbol string")
    assert learning.next_quarter_direction(nothing).count() == 0
    assert learning.stock_suggestions(nothing, lists).count() == 0
