"""Streaming jobs over a page table that grows between runs (made-up pages)."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from fundscope.streaming import pages as streams

from .conftest import roots, spark_rows
from .test_crawl import _page


def _write_part(spark, root, part, rows):
    pages = spark.createDataFrame(
        rows, "page_id long, fund_code string, transaction_type string, page int, "
              "url string, status int, fetched_at timestamp, html string")
    pages.coalesce(1).write.parquet(os.path.join(root, "activity_pages.parquet", part))


def test_activity_stream_keeps_latest_fetch_across_runs(spark):
    root = tempfile.mkdtemp(prefix="stream-root-")
    spark.createDataFrame([("Fund One", "F1")], "fund string, id string").write.parquet(
        os.path.join(root, "stored_funds.parquet"))
    t0 = dt.datetime(2025, 1, 6, 10)
    old = _page([("Q1</b> &nbsp<b>2024", [("AAA", "100")])])
    new = _page([("Q2</b> &nbsp<b>2024", [("BBB", "7"), ("CCC", "8")])])
    late = _page([("Q3</b> &nbsp<b>2023", [("ZZZ", "1")])])
    url = "https://managers.example.com/m/m_activity.php?m=F1&typ=b&L=0&o=a"
    _write_part(spark, root, "part=1", [(1, "F1", "buy", 0, url, 200, t0, old),
                                        (2, "F9", "buy", 0, "u9", 200, t0, old)])
    first = sorted((r.page_id, r.symbol) for r in
                   streams.stream_activity_load(spark, root).collect())
    assert first == [(1, "AAA")]
    # A newer fetch of the same page, the same fetch delivered again, a failed retry,
    # and a fetch stamped earlier than the first arriving last.
    _write_part(spark, root, "part=2", [
        (3, "F1", "buy", 0, url, 200, t0 + dt.timedelta(days=2), new),
        (3, "F1", "buy", 0, url, 200, t0 + dt.timedelta(days=2), new),
        (4, "F1", "buy", 0, url, 503, t0 + dt.timedelta(days=3), "<html>busy</html>"),
        (5, "F1", "buy", 0, url, 200, t0 - dt.timedelta(days=20), late)])
    second = sorted((r.page_id, r.symbol, r.share_change) for r in
                    streams.stream_activity_load(spark, root).collect())
    assert second == [(3, "BBB", 7), (3, "CCC", 8)]
    totals = [(r.fund_code, r.year, r.quarter, r.bought, r.sold, r.n_trades)
              for r in streams.stream_quarter_totals(spark, root).collect()]
    assert totals == [("F1", 2024, 2, 15, 0, 2)]
    latest = {r.url: (r.page_id, r.n_fetches, r.n_ok)
              for r in streams.stream_latest_fetch(spark, root).collect()}
    assert latest[url] == (4, 4, 3)
    health = {(r.window_start, r.outcome): r.n_fetches
              for r in streams.stream_fetch_health(spark, root).collect()}
    assert health[(t0, "ok")] == 2
    assert health[(t0 - dt.timedelta(days=20), "ok")] == 1
    assert health[(t0 + dt.timedelta(days=3), "http_error")] == 1


@pytest.mark.parametrize("setting", ["spark.fundscope.store.dir", "spark.checkpoint.dir"])
def test_stream_gives_all_rows_when_a_folder_is_new(spark, monkeypatch, tmp_path, setting):
    root = roots()[0]
    before = spark_rows(streams.stream_activity_load(spark, root))
    get = spark.conf.get
    monkeypatch.setattr(type(spark.conf), "get", lambda self, key, *default: str(
        tmp_path / "new") if key == setting else get(key, *default))
    assert before[1] and spark_rows(streams.stream_activity_load(spark, root)) == before
