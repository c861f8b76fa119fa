"""Fetched pages: outcomes, request manifests, retries and crawl coverage.

A *request* is what the crawler asks for (one fund, side and page); a *fetch* is one
attempt, one ``page_id``. Identical repeated rows are the same fetch delivered twice.

Whether a fetch is usable depends on its status and on ``html`` being present, so these
scans read the html column once; the text is reduced to flags (usable? does it hold a
quarter section?) in the scan's own stage, and only ids, statuses, timestamps and flags
are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SECTION_MARKER = 'colspan="5"><b>'
SIDES = ("buy", "sell")
PAGES_PER_SIDE = 5
DEFAULT_BASE_URL = "https://managers.example.com"

REQUEST_KEYS = ["fund_code", "transaction_type", "page"]


def is_good() -> Column:
    """A usable fetch: status 200 with a page body."""
    return F.coalesce((F.col("status") == 200) & F.col("html").isNotNull(), F.lit(False))


def outcome() -> Column:
    """ok, empty_body (200 without body), http_error (other status) or no_response (no
    status)."""
    return (F.when(F.col("status").isNull(), F.lit("no_response"))
            .when(F.col("status") != 200, F.lit("http_error"))
            .when(F.col("html").isNull(), F.lit("empty_body"))
            .otherwise(F.lit("ok")))


def latest_first() -> Column:
    """Ordering of fetches: later ``fetched_at`` first, ties to the larger page_id."""
    return F.struct("fetched_at", "page_id")


def page_status_split(pages: DataFrame) -> DataFrame:
    """One row per fetch with its outcome (ok, empty_body, http_error, no_response)."""
    return (pages.select("page_id", "url", "fetched_at", "status", outcome().alias("outcome"))
            .dropDuplicates(["page_id"]))


#: Places of repeated rows that are sent to every task; more are joined by a shuffle.
BROADCAST_COPIES = 1_000_000


def without_copies(pages: DataFrame) -> DataFrame:
    """One row for each page_id; rows with the same one are equal.

    Only ids and places in files are compared. The page text stays where it is read, as only the
    few surplus rows are looked up there. Pages that come from no file are compared as a whole."""
    if not pages.inputFiles():
        return pages.dropDuplicates(["page_id"])
    place = F.struct("_metadata.file_path", "_metadata.row_index")
    places = pages.select("page_id", place.alias("place"))
    repeated = (places.groupBy("page_id").agg(F.min("place").alias("first"), F.count("*").alias("n"))
                .where("n > 1"))
    surplus = places.join(repeated, "page_id").where("place <> first").select("place")
    if surplus.count() <= BROADCAST_COPIES:
        surplus = F.broadcast(surplus)
    return (pages.withColumn("place", place).join(surplus, "place", "left_anti").drop("place"))


def request_grid(codes: DataFrame, sides=SIDES, pages: int = PAGES_PER_SIDE) -> DataFrame:
    """Every code x side x page 0..pages-1, by exploding a literal grid (no join)."""
    grid = F.array(*[F.struct(F.lit(s).alias("transaction_type"), F.lit(p).alias("page"))
                     for s in sides for p in range(pages)])
    return codes.select("fund_code", F.inline(grid))


def stored_fund_codes(funds: DataFrame) -> DataFrame:
    """Distinct non-NULL fund codes of the fund table, as stored."""
    return (funds.where(F.col("id").isNotNull())
            .select(F.col("id").alias("fund_code")).distinct())


def crawl_manifest(funds: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """The activity page requests for each stored fund code: both sides, pages 0-4."""
    grid = request_grid(stored_fund_codes(funds))
    url = F.concat(F.lit(base_url.rstrip("/") + "/m/m_activity.php?m="), F.col("fund_code"),
                   F.lit("&typ="), F.substring("transaction_type", 1, 1), F.lit("&L="),
                   F.col("page").cast("string"), F.lit("&o=a"))
    return grid.withColumn("url", url)


def request_stats(pages: DataFrame) -> DataFrame:
    """Per request: attempts, whether any fetch was good, and the latest attempt."""
    return (pages.select(*REQUEST_KEYS, "page_id", "status", "fetched_at",
                         is_good().alias("good"))
            .groupBy(*REQUEST_KEYS)
            .agg(F.count_distinct("page_id").alias("n_attempts"),
                 F.max("good").alias("any_good"),
                 F.max_by(F.struct("status", "fetched_at"), latest_first()).alias("last")))


def refetch_manifest(funds: DataFrame, pages: DataFrame) -> DataFrame:
    """Expected requests with no good fetch yet, with their last attempt."""
    expected = request_grid(stored_fund_codes(funds))
    stats = request_stats(pages)
    joined = expected.join(stats, REQUEST_KEYS, "left")
    return (joined.where(~F.coalesce(F.col("any_good"), F.lit(False)))
            .select(*REQUEST_KEYS,
                    F.coalesce(F.col("n_attempts"), F.lit(0)).alias("n_attempts"),
                    F.col("last.status").alias("last_status"),
                    F.col("last.fetched_at").alias("last_fetched_at")))


def crawl_coverage(pages: DataFrame, marker: str = SECTION_MARKER) -> DataFrame:
    """Per fund: fetches, requests fetched well, requests never fetched well, and
    requests whose latest good fetch holds a quarter section."""
    good = is_good()
    flags = pages.select(*REQUEST_KEYS, "page_id", "fetched_at", good.alias("good"),
                         (good & F.col("html").contains(marker)).alias("has_sections"))
    per_request = (flags.groupBy(*REQUEST_KEYS)
                   .agg(F.count_distinct("page_id").alias("n_fetches"),
                        F.max("good").alias("ok"),
                        F.max_by("has_sections",
                                 F.struct("good", "fetched_at", "page_id")).alias("sections")))
    return (per_request.groupBy("fund_code")
            .agg(F.sum("n_fetches").cast("bigint").alias("n_fetches"),
                 F.count_if("ok").alias("n_ok"),
                 F.count_if(~F.col("ok")).alias("n_failed"),
                 F.count_if(F.col("ok") & F.col("sections")).alias("n_with_sections")))
