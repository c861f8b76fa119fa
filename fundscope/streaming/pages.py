"""Streaming loads over fetched pages, as they arrive.

* The activity stream parses each micro-batch of activity pages where it was read and
  logs four things per batch: the good fetches (request key and fetch time), their kept
  trade rows, their rejected sections and their totals per quarter. The current trade table is the rows of the
  latest good fetch per request, chosen by ``fetched_at`` then page_id -- so a fetch
  that arrives after a newer one of the same page changes nothing, and a repeated
  delivery adds nothing.
* The listing stream does the same for fund listing pages, per url.
* Fetch health and latest-fetch tracking are streaming aggregations (update mode) whose
  updated rows are logged each batch; the current value of a key is its row from the
  latest batch. Repeated deliveries are removed with ``dropDuplicates`` on page_id, and
  no watermark is set, so late fetches are counted however late they come (the state
  grows with the number of distinct fetches; use the RocksDB state store at scale).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

from ..functions.trades import side_sums
from ..operators import listing as ls
from ..operators.pages import is_good, latest_first, outcome, stored_fund_codes
from ..operators.sections import judged_pages, kept_of, rejects_of
from ..sources import tables
from .logs import BatchLog, read_stream, run_key, run_until_caught_up

ACTIVITY_PAGES = StructType([
    StructField("page_id", LongType()), StructField("fund_code", StringType()),
    StructField("transaction_type", StringType()), StructField("page", IntegerType()),
    StructField("url", StringType()), StructField("status", IntegerType()),
    StructField("fetched_at", TimestampType()), StructField("html", StringType())])

MANAGER_PAGES = StructType([
    StructField("page_id", LongType()), StructField("url", StringType()),
    StructField("status", IntegerType()), StructField("fetched_at", TimestampType()),
    StructField("html", StringType())])

FETCH_LOG = StructType([
    StructField("page_id", LongType()), StructField("fund_code", StringType()),
    StructField("transaction_type", StringType()), StructField("page", IntegerType()),
    StructField("fetched_at", TimestampType()), StructField("batch_id", IntegerType())])

ROW_LOG = StructType([
    StructField("page_id", LongType()), StructField("fund_code", StringType()),
    StructField("transaction_type", StringType()), StructField("page", IntegerType()),
    StructField("section_pos", IntegerType()), StructField("row_pos", IntegerType()),
    StructField("symbol", StringType()), StructField("share_change", LongType()),
    StructField("quarter", IntegerType()), StructField("year", IntegerType()),
    StructField("batch_id", IntegerType())])

TOTALS_LOG = StructType([
    StructField("page_id", LongType()), StructField("fund_code", StringType()),
    StructField("year", IntegerType()), StructField("quarter", IntegerType()),
    StructField("bought", LongType()), StructField("sold", LongType()),
    StructField("n_trades", LongType()), StructField("batch_id", IntegerType())])

REQUEST = ["fund_code", "transaction_type", "page"]


# ---------------------------------------------------------------------------------------
# Activity pages -> current trade rows


def run_activity_stream(spark: SparkSession, root: str, name: str = "activity",
                        n_pages: int = 5) -> BatchLog:
    """Consume every activity page available now; returns the stream's log.

    ``name`` separates the progress of independent consumers of the same pages."""
    key = run_key(root, name)
    log = BatchLog(spark, key)

    def handle(batch: DataFrame, batch_id: int) -> None:
        pages = batch.where(F.col("page").between(0, n_pages - 1))
        judged = judged_pages(pages).persist()
        log.write(judged.select("page_id", *REQUEST, "fetched_at"), "fetches", batch_id)
        log.write(kept_of(judged), "rows", batch_id)
        log.write(rejects_of(judged), "rejects", batch_id)
        log.write(page_totals(judged), "totals", batch_id)
        judged.unpersist()

    stream = read_stream(spark, root, "activity_pages", ACTIVITY_PAGES)
    run_until_caught_up(stream, key, handle)
    return log


def page_totals(judged: DataFrame) -> DataFrame:
    """Shares bought and sold and trades of each page and quarter."""
    rows = kept_of(judged).withColumn("shares", F.abs("share_change"))
    # A page delivered twice has its rows twice here; they are equal, so one of each counts.
    rows = rows.dropDuplicates(["page_id", "section_pos", "row_pos"])
    return (rows.groupBy("page_id", "fund_code", "year", "quarter")
            .agg(*side_sums(), F.count(F.lit(1)).alias("n_trades")))


def current_pages(log: BatchLog, root: str) -> DataFrame:
    """page_id of the latest good fetch of each stored fund's requests, from the stream's log.

    The log has the pages of all funds, so a fund that is stored later gets its earlier ones."""
    codes = stored_fund_codes(tables.stored_funds(log.spark, root))
    return (log.read("fetches", FETCH_LOG).join(codes, "fund_code", "left_semi")
            .groupBy(*REQUEST)
            .agg(F.max_by("page_id", latest_first()).alias("page_id")).select("page_id"))


def current_activity_rows(log: BatchLog, root: str) -> DataFrame:
    """Trade rows of the current pages."""
    rows = log.read("rows", ROW_LOG).drop("batch_id")
    return (rows.join(current_pages(log, root), "page_id")
            .dropDuplicates(["page_id", "section_pos", "row_pos"]))


def stream_activity_load(spark: SparkSession, root: str) -> DataFrame:
    """Trade rows of the latest good fetch of every stored fund's side and page, kept
    current as activity pages stream in (with page_id and page)."""
    log = run_activity_stream(spark, root)
    return current_activity_rows(log, root).select(
        "page_id", "fund_code", "transaction_type", "page", "year", "quarter", "symbol",
        "share_change")


def stream_quarter_totals(spark: SparkSession, root: str) -> DataFrame:
    """Shares bought and sold and trades per fund and quarter, over each request's latest page.

    Every page is summed once, when it arrives; what is left here is to add up the sums of the
    current pages, so those of a superseded fetch no longer count."""
    log = run_activity_stream(spark, root)  # the same pages are parsed once for both jobs
    totals = (log.read("totals", TOTALS_LOG).drop("batch_id")
              .dropDuplicates(["page_id", "year", "quarter"]))
    return (totals.join(current_pages(log, root), "page_id").groupBy("fund_code", "year", "quarter")
            .agg(*[F.sum(c).alias(c) for c in ("bought", "sold", "n_trades")]))


# ---------------------------------------------------------------------------------------
# Streaming aggregations over fetches


def _latest_per_key(log: BatchLog, part: str, keys: list[str], schema: StructType) -> DataFrame:
    """Current value of each key of an update-mode changelog: its latest batch's row."""
    rows = log.read(part, schema)
    cols = [c for c in rows.columns if c not in keys and c != "batch_id"]
    best = F.max_by(F.struct(*cols), F.col("batch_id"))
    return rows.groupBy(*keys).agg(best.alias("v")).select(*keys, "v.*")


LATEST_FETCH_LOG = StructType([
    StructField("url", StringType()), StructField("page_id", LongType()),
    StructField("status", IntegerType()), StructField("fetched_at", TimestampType()),
    StructField("n_fetches", LongType()), StructField("n_ok", LongType()),
    StructField("batch_id", IntegerType())])


def stream_latest_fetch(spark: SparkSession, root: str) -> DataFrame:
    """Per url: its latest fetch, how often it was fetched and how often well."""
    key = run_key(root, "latest_fetch")
    log = BatchLog(spark, key)
    stream = read_stream(spark, root, "activity_pages", ACTIVITY_PAGES)
    agg = (stream.select("page_id", "url", "status", "fetched_at", is_good().alias("ok"))
           .dropDuplicates(["page_id"])
           .groupBy("url")
           .agg(F.max_by(F.struct("page_id", "status", "fetched_at"),
                         latest_first()).alias("last"),
                F.count(F.lit(1)).alias("n_fetches"),
                F.count_if("ok").alias("n_ok")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        log.write(batch.select("url", "last.page_id", "last.status", "last.fetched_at",
                               "n_fetches", "n_ok"), "latest", batch_id)

    run_until_caught_up(agg, key, handle, output_mode="update")
    return _latest_per_key(log, "latest", ["url"], LATEST_FETCH_LOG)


HEALTH_LOG = StructType([
    StructField("window_start", TimestampType()), StructField("outcome", StringType()),
    StructField("n_fetches", LongType()), StructField("batch_id", IntegerType())])


def stream_fetch_health(spark: SparkSession, root: str) -> DataFrame:
    """Fetches per UTC hour and outcome, updated as fetches stream in."""
    key = run_key(root, "fetch_health")
    log = BatchLog(spark, key)
    stream = read_stream(spark, root, "activity_pages", ACTIVITY_PAGES)
    agg = (stream.select("page_id", "fetched_at", outcome().alias("outcome"))
           .dropDuplicates(["page_id"])
           .groupBy(F.window("fetched_at", "1 hour").alias("w"), "outcome")
           .agg(F.count(F.lit(1)).alias("n_fetches")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        log.write(batch.select(F.col("w.start").alias("window_start"), "outcome",
                               "n_fetches"), "health", batch_id)

    run_until_caught_up(agg, key, handle, output_mode="update")
    return _latest_per_key(log, "health", ["window_start", "outcome"], HEALTH_LOG)


# ---------------------------------------------------------------------------------------
# Listing pages -> current fund rows

LISTING_FETCH_LOG = StructType([
    StructField("page_id", LongType()), StructField("url", StringType()),
    StructField("fetched_at", TimestampType()), StructField("batch_id", IntegerType())])

LISTING_ROW_LOG = StructType([
    StructField("page_id", LongType()), StructField("url", StringType()),
    StructField("row_pos", IntegerType()), StructField("id", StringType()),
    StructField("fund", StringType()), StructField("error", StringType()),
    StructField("batch_id", IntegerType())])


def stream_fund_listing(spark: SparkSession, root: str) -> DataFrame:
    """Fund rows of the latest good fetch of each listing url, kept current as listing
    pages stream in."""
    key = run_key(root, "fund_listing")
    log = BatchLog(spark, key)

    def handle(batch: DataFrame, batch_id: int) -> None:
        pages = batch.where(is_good()).persist()
        log.write(pages.select("page_id", "url", "fetched_at"), "fetches", batch_id)
        log.write(ls.listing_rows(pages), "rows", batch_id)
        pages.unpersist()

    run_until_caught_up(read_stream(spark, root, "manager_pages", MANAGER_PAGES), key, handle)
    latest = (log.read("fetches", LISTING_FETCH_LOG).groupBy("url")
              .agg(F.max_by("page_id", latest_first()).alias("page_id")))
    rows = log.read("rows", LISTING_ROW_LOG).drop("batch_id")
    current = (rows.join(latest.select("page_id"), "page_id")
               .dropDuplicates(["page_id", "row_pos"]))
    return current.where(F.col("error").isNull()).select("url", "id", "fund")
