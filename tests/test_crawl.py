"""Activity-page parsing and crawl bookkeeping: SQL cross-checks and hand-made pages."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fundscope.functions.spans import between, quote_literal, whole_number_text
from fundscope.operators import sections as sec
from fundscope.plans import crawl, loads, streams

from .conftest import assert_same_rows, duck, roots

CASES = [
    (crawl.page_status_split, crawl.PAGE_STATUS_SPLIT_SQL),
    (crawl.crawl_manifest, crawl.CRAWL_MANIFEST_SQL),
    (crawl.refetch_manifest, crawl.REFETCH_MANIFEST_SQL),
    (crawl.crawl_coverage, crawl.CRAWL_COVERAGE_SQL),
    (crawl.marker_spans, crawl.MARKER_SPANS_SQL),
    (crawl.activity_sections, crawl.ACTIVITY_SECTIONS_SQL),
    (crawl.section_trades, crawl.SECTION_TRADES_SQL),
    (crawl.section_rejects, crawl.SECTION_REJECTS_SQL),
    (loads.load_activity, loads.LOAD_ACTIVITY_SQL),
    (loads.merge_activity, loads.MERGE_ACTIVITY_SQL),
    (loads.export_activity_partitioned, loads.EXPORT_ACTIVITY_PARTITIONED_SQL),
    (streams.stream_activity_load, streams.STREAM_ACTIVITY_LOAD_SQL),
    (streams.stream_quarter_totals, streams.STREAM_QUARTER_TOTALS_SQL),
    (streams.stream_latest_fetch, streams.STREAM_LATEST_FETCH_SQL),
    (streams.stream_fetch_health, streams.STREAM_FETCH_HEALTH_SQL),
]


@pytest.mark.parametrize("root", roots())
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_crawl_job_matches_sql(spark, root, job, sql):
    assert_same_rows(job(spark, root), duck(root), sql)


def test_marker_spans_finds_spans(spark):
    assert crawl.marker_spans(spark, roots()[0]).count() > 0


def test_between_takes_each_span_once(spark):
    expected = {
        "[a][][x[y][tail": ["a", "", "x[y"],
        "no markers": [],
        "[[nested]]": ["[nested"],
        "]]][a]\n[b\nc]": ["a", "b\nc"],
        "": [],
        "[": [],
        "[]]": [""],
    }
    df = spark.createDataFrame([(t,) for t in expected], "t string")
    got = {r.t: r.v for r in df.select("t", between(F.col("t"), "[", "]").alias("v")).collect()}
    assert got == expected


def test_whole_numbers_end_with_a_digit(spark):
    df = spark.createDataFrame([("5",), ("-7",), ("5\r",), ("5\n",), ("1.5",)], "t string")
    assert [r[0] for r in df.select(whole_number_text(F.col("t"))).collect()] == [
        5, -7, None, None, None]


def test_quote_literal_escapes_end_marker():
    assert quote_literal("a\\Eb") == "\\Qa\\E\\\\E\\Qb\\E"
    with pytest.raises(ValueError):
        quote_literal("")


def _page(sections: list[tuple[str, list[tuple[str, str]]]], fund="F1", side="buy",
          prefix="<html><table>") -> str:
    """Renders an activity page; all names and numbers are made up for the test."""
    out = [prefix]
    for header, trades in sections:
        out.append(f'<tr><td colspan="5"><b>{header}</td></tr>')
        for sym, count in trades:
            out.append(f'<tr><td><a href="/m/hist/hist.php?f={fund}&s={sym}" '
                       f'title="Holding/activity history">h</a></td>'
                       f'<td class="{side}">Add</td><td class="{side}">{count}</td></tr>')
    return "".join(out) + "</table></html>"


def _pages(spark, rows):
    ts = dt.datetime(2025, 1, 6)
    return spark.createDataFrame(
        [(pid, "F1", "buy", 0, f"u{pid}", status, ts, html) for pid, status, html in rows],
        "page_id long, fund_code string, transaction_type string, page int, url string, "
        "status int, fetched_at timestamp, html string")


def test_sections_good_bad_good(spark):
    html = _page([("Q2</b> &nbsp<b>2024", [("AAA", "1,200")]),
                  ("Q1</b> &nbsp<b>2024", [("BB.B", "n/a")]),
                  ("Q4</b> &nbsp<b>2023", [("CCC", "5")])])
    pages = _pages(spark, [(1, 200, html)])
    kept = sec.kept_trades(pages).collect()
    assert [(r.symbol, r.share_change, r.quarter, r.year) for r in kept] == [
        ("AAA", 1200, 2, 2024)]
    rejects = sorted((r.section_pos, r.reason) for r in sec.section_rejects(pages).collect())
    assert rejects == [(1, "bad_number"), (2, "after_bad_section")]


def test_section_edge_cases(spark):
    two_syms_one_count = _page([("Q2</b> &nbsp<b>2024", [("A", "1")])]).replace(
        "</table>", '<a href="/m/hist/hist.php?f=F1&s=B" title="Holding/activity history">'
                    "</table>")
    shifted_year = _page([("Q2</b> &nbsp;<b>2024", [("A", "1")])])
    other_fund = _page([("Q3</b> &nbsp<b>2024", [("A", "-5")])]).replace("f=F1", "f=F2")
    negative = _page([("Q3</b> &nbsp<b>2024", [("A", "-5"), ("B", "+3,000,000,000")])])
    pages = _pages(spark, [(1, 200, two_syms_one_count), (2, 200, shifted_year),
                           (3, 200, other_fund), (4, 200, negative), (5, 404, negative),
                           (6, 200, "<html>No activity found.</html>"), (7, None, None)])
    reasons = {r.page_id: r.reason for r in sec.section_rejects(pages).collect()}
    assert reasons == {1: "count_mismatch", 2: "bad_year", 3: "count_mismatch"}
    kept = {(r.page_id, r.symbol, r.share_change) for r in sec.kept_trades(pages).collect()}
    assert kept == {(4, "A", -5), (4, "B", 3_000_000_000)}


def test_activity_sections_offsets(spark):
    html = "pre" + 'colspan="5"><b>' + "Q" + 'colspan="5"><b>'
    pages = _pages(spark, [(1, 200, html), (1, 200, html)])
    got = [(r.section_pos, r.quarter_text, r.year_text, r.body)
           for r in sec.activity_sections(pages).orderBy("section_pos").collect()]
    assert got == [(0, "", "", "Q"), (1, "", "", "")]


def test_rendered_pages_round_trip(spark):
    import random
    rnd = random.Random(21)
    # Made-up trades rendered into activity pages, then parsed back.
    want, rows = [], []
    for pid in range(1, 41):
        fund, side = f"F{pid % 7}", rnd.choice(["buy", "sell"])
        sections = []
        for s_i in range(rnd.randrange(0, 4)):
            q, y = rnd.randrange(1, 5), rnd.randrange(2019, 2025)
            trades = []
            for r_i in range(rnd.randrange(0, 6)):
                n = rnd.randrange(-10**9, 10**9)
                sym = rnd.choice(["AAA", "B.B", "C-D", "QVRX", "NA", "Z"])
                trades.append((sym, f"{n:,}"))
                want.append((pid, s_i, r_i, sym, n, q, y))
            sections.append((f"Q{q}</b> &nbsp<b>{y}", trades))
        html = _page(sections, fund=fund, side=side)
        rows.append((pid, fund, side, 0, f"u{pid}", 200, dt.datetime(2025, 1, 6), html))
    pages = spark.createDataFrame(
        rows, "page_id long, fund_code string, transaction_type string, page int, url string, "
              "status int, fetched_at timestamp, html string")
    got = sorted((r.page_id, r.section_pos, r.row_pos, r.symbol, r.share_change, r.quarter,
                  r.year) for r in sec.kept_trades(pages).collect())
    assert got == sorted(want)
    assert sec.section_rejects(pages).count() == 0
