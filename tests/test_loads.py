"""Loads and sinks: restartable load, appends, replaces, merges, JDBC, fetching."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import functions as F
from fundscope.plans import crawl, loads
from fundscope.sources import jdbc, tables
from fundscope.sources.ledger import FileLedger, LoadInterrupted
from fundscope.sources.fetch import FileTransport, HttpTransport, mirror_name
from fundscope.sources.storage import TableStore

from .conftest import roots


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _committed(ledger):
    """{file of a committed batch: its time of writing}"""
    return {str(p): p.stat().st_mtime_ns for p in Path(ledger).glob("rows/batch=*/*.parquet")}


def test_resume_keeps_finished_batches_and_takes_new_pages(spark, tmp_path):
    """Pages arrive in three files; the load is stopped twice and run again after each delivery."""
    source, root, ledger = roots()[0], str(tmp_path / "in"), str(tmp_path / "ledger")
    pages = spark.read.parquet(f"{source}/activity_pages.parquet")
    spark.read.parquet(f"{source}/stored_funds.parquet").write.parquet(f"{root}/stored_funds.parquet")

    def deliver(part):
        (pages.where(F.pmod("page_id", F.lit(3)) == part).coalesce(1)
         .write.mode("append").parquet(f"{root}/activity_pages.parquet"))

    def resume(**options):
        return loads.resume_activity_load(spark, root, ledger, max_batches=4, min_bytes=1000,
                                          **options)

    deliver(0)
    kept = {}
    for _ in range(2):
        with pytest.raises(LoadInterrupted):
            resume(stop_after=1)
        assert kept.items() < _committed(ledger).items()
        kept = _committed(ledger)
    first = _rows(resume())
    assert first == _rows(loads.load_activity(spark, root))
    assert kept.items() < _committed(ledger).items()
    kept = _committed(ledger)
    deliver(1)
    deliver(2)
    whole = _rows(resume())
    assert whole == _rows(loads.load_activity(spark, root)) and len(whole) > len(first)
    assert kept.items() < _committed(ledger).items()
    kept = _committed(ledger)
    assert _rows(resume()) == whole and _committed(ledger) == kept  # nothing left to parse


def test_resume_drops_the_rows_of_replaced_files(spark, tmp_path):
    """A file that is written again counts with its new rows alone."""
    path, ledger = str(tmp_path / "t.parquet"), FileLedger(spark, str(tmp_path / "ledger"))

    def rows():
        table = spark.read.parquet(path)
        return sorted(r.k for r in ledger.process(table, lambda df: df, "k", 3, 1).collect())

    pd.DataFrame({"k": [1, 2, 3, 9]}).to_parquet(path)
    assert rows() == [1, 2, 3, 9]
    pd.DataFrame({"k": [4, 5]}).to_parquet(path)
    os.utime(path, (2e9, 2e9))
    assert rows() == [4, 5]


def test_default_entry_appends_each_run(spark):
    root = roots()[0]
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    spark.conf.set("spark.fundscope.store.dir", store.root)
    try:
        first = _rows(loads.default_entry(spark, root))
        second = _rows(loads.default_entry(spark, root))
        assert first == second and first
        assert store.read("companies").count() == 2 * len(first)
        assert store.read("funds").count() == 0 and store.read("activity").count() == 0
    finally:
        spark.conf.unset("spark.fundscope.store.dir")


def test_refresh_all_reports_each_step(spark):
    root = roots()[0]
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    spark.conf.set("spark.fundscope.store.dir", store.root)
    try:
        report = {r.table_name: (r.rows_written, r.replaced)
                  for r in loads.refresh_all(spark, root).collect()}
        assert report["funds"][0] == store.read("funds").count() > 0
        assert report["activity"][0] == store.read("activity").count() > 0
        assert report["companies"] == (store.read("companies").count(), False)
        # Activity was loaded for the funds just written, not the stored fund table.
        assert store.exists("funds_name_repeats")
        codes = {r.id for r in store.read("funds").collect()}
        assert {r.fund_code for r in store.read("activity").select("fund_code").distinct()
                .collect()} <= codes
    finally:
        spark.conf.unset("spark.fundscope.store.dir")


def test_merge_funds_matches_brute_force(spark):
    root = roots()[0]
    fresh, _ = loads.fund_listing(tables.manager_pages(spark, root))
    fresh_d, stored_d = {}, {}
    for r in fresh.collect():
        if r.id is not None:
            fresh_d[r.id] = min(fresh_d.get(r.id, r.fund), r.fund)
    for r in tables.stored_funds(spark, root).collect():
        if r.id is not None:
            stored_d[r.id] = min(stored_d.get(r.id, r.fund), r.fund)
    want = []
    for i in set(fresh_d) | set(stored_d):
        if i not in stored_d:
            want.append((i, fresh_d[i], "inserted"))
        elif i not in fresh_d:
            want.append((i, stored_d[i], "kept"))
        else:
            kind = "unchanged" if fresh_d[i] == stored_d[i] else "updated"
            want.append((i, fresh_d[i], kind))
    assert _rows(loads.merge_funds(spark, root)) == sorted(want)


def test_publish_jdbc_round_trip(spark):
    root = roots()[0]
    got = {r.table_name: (r.rows_published, r.rows_read_back)
           for r in loads.publish_jdbc(spark, root).collect()}
    n_funds = tables.stored_funds(spark, root).count()
    assert got["funds"] == (n_funds, n_funds)
    assert got["activity"][0] == got["activity"][1] > 0


def test_refresh_database_loads_the_codes_it_stores(spark):
    root, url = roots()[0], jdbc.derby_memory_url("refresh_test")
    options = {"url": url, "properties": {"driver": jdbc.DERBY_MEMORY_DRIVER}}
    first = _rows(loads.refresh_database(spark, root, **options))
    funds, _ = loads.fund_listing(tables.manager_pages(spark, root))
    pages = tables.activity_pages(spark, root)
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    assert first == _rows(loads.load_activity_from(spark, funds, pages, store)[1]) and first
    assert _rows(loads.refresh_database(spark, root, **options)) == first

    database = jdbc.DatabaseStore(spark, **options)
    assert database.read("companies").count() == 2 * loads.load_companies(spark, root).count()
    assert database.read("funds").count() == funds.count()
    types = {f.name: (f.dataType.simpleString(), f.metadata.get("__CHAR_VARCHAR_TYPE_STRING"))
             for f in database.read("activity").schema}
    assert types["symbol"] == types["fund_code"] == ("string", "varchar(10)")
    assert types["year"] == ("int", None) and types["share_change"] == ("bigint", None)


def test_fetch_pages_with_file_transport(spark):
    folder = tempfile.mkdtemp(prefix="mirror-")
    # A made-up two-page site mirror.
    for url, body in [("https://a.example/1", "<html>one</html>"),
                      ("https://a.example/2", "<html>two</html>")]:
        with open(os.path.join(folder, mirror_name(url)), "w", encoding="utf-8") as fh:
            fh.write(body)
    requests = spark.createDataFrame(
        [(1, "https://a.example/1"), (2, "https://a.example/2"), (3, "https://a.example/3")],
        "k int, url string")
    got = {r.k: (r.status, r.html, r.error)
           for r in crawl.fetch_and_store(spark, requests, FileTransport(folder), 2).collect()}
    assert got == {1: (200, "<html>one</html>", None), 2: (200, "<html>two</html>", None),
                   3: (404, None, None)}


def test_http_transport_reports_errors_as_rows():
    # A URL without a host fails before any connection is attempted.
    status, body, error = HttpTransport(timeout=2).get("http:///no-host")
    assert status is None and body is None and "no host" in error


def test_export_partitioned_by_year(spark):
    root = roots()[0]
    df = loads.export_activity_partitioned(spark, root)
    path = df.inputFiles()[0]
    assert "/year=" in path
    years = {r.year for r in df.select("year").distinct().collect()}
    pruned = spark.read.parquet(path.rsplit("/year=", 1)[0]).where(F.col("year") == min(years))
    assert {r.year for r in pruned.select("year").distinct().collect()} == {min(years)}


def test_strict_activity_load_passes_clean_pages(spark):
    root = roots()[0]
    assert _rows(loads.load_activity(spark, root, strict=True)) == _rows(
        loads.load_activity(spark, root))
