"""Table-page extraction: the HTML helper, listing rows, index tables and headers."""

from __future__ import annotations

import datetime as dt
import html as htmllib
import re

import duckdb
import pytest
from fundscope.plans import loads
from fundscope.sources.tables import table_path

from .conftest import roots


def _regex_listing_rows(html: str):
    """Brute-force reading of the generated listing pages by regular expressions."""
    out = []
    for tr in re.findall(r"<tr>(.*?)</tr>", html, re.S):
        tds = re.findall(r"<td[^>]*>(.*?)</td>", tr, re.S)
        if not tds:
            continue
        m = re.match(r'\s*<a href="([^"]*)">(.*?)</a>', tds[0], re.S)
        if m:
            label, code = m.group(2), m.group(1).split("=")[-1]
        else:
            label, code = tds[0], None
        text = [htmllib.unescape(x).strip() for x in [label] + tds[1:3]]
        out.append((text[0], code, text[1] if len(tds) > 1 else None,
                    text[2] if len(tds) > 2 else None,
                    "too_few_cells" if len(tds) < 3 else None))
    return out


def _pages(spark, rows):
    return spark.createDataFrame(
        [(i, r, t, f"u{r}", 200, dt.datetime(2025, 1, 6, i), h) for i, r, t, h in rows],
        "page_id long, source_rank int, table_index int, url string, status int, "
        "fetched_at timestamp, html string")


def jobs_pages(spark, root):
    from fundscope.sources import tables
    return tables.index_pages(spark, root)


def _latest_good(rows):
    """Brute force: the latest good fetch per key from (key, page_id, status, ts, html)."""
    best = {}
    for k, pid, status, ts, html in rows:
        if status == 200 and html is not None:
            if k not in best or (ts, pid) > best[k][:2]:
                best[k] = (ts, pid, html)
    return best


@pytest.mark.parametrize("root", roots())
def test_load_funds_matches_brute_force(spark, root):
    rows = duckdb.sql(f"SELECT url, page_id, status, fetched_at, html FROM "
                      f"'{table_path(root, 'manager_pages')}'").fetchall()
    header = ("Portfolio Manager - Firm", None, "Portfolio value", "No. of stocks", None)
    want = []
    for _, _, html in _latest_good(rows).values():
        parsed = _regex_listing_rows(html)
        if not parsed or parsed[0] != header:
            continue
        want += [(code, label) for label, code, _, _, error in parsed[1:] if error is None]
    got = [(r.id, r.fund) for r in loads.load_funds(spark, root).collect()]

    def key(t):
        return (t[0] is None, t[0] or "", t[1])

    assert sorted(got, key=key) == sorted(want, key=key)


def _regex_table(html, idx):
    tables_ = re.findall(r"<table.*?</table>", html, re.S)
    if idx >= len(tables_):
        return []
    return [[" ".join(htmllib.unescape(re.sub(r"<[^>]+>", "", c)).split())
             for c in re.findall(r"<t[hd][^>]*>(.*?)</t[hd]>", tr, re.S)]
            for tr in re.findall(r"<tr.*?</tr>", tables_[idx], re.S)]
