"""Load jobs: pages to the three clean tables, written to the table store.

Each job takes ``(spark, root)`` with ``root`` the folder of the input tables, writes its
table(s) through :class:`fundscope.sources.storage.TableStore` (store root from
``spark.fundscope.store.dir``) and returns the rows it wrote, read back from storage.
"""

from __future__ import annotations

import hashlib
import uuid
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions.trades import valid_trades
from ..operators import activity as act
from ..operators.pages import PAGES_PER_SIDE
from ..operators.sections import judged_pages, kept_of, rejects_of
from ..session import checkpoint_dir
from ..sources import tables
from ..sources.ledger import FileLedger
from ..sources.storage import TableStore
from .crawl import LOAD_ACTIVITY_ROWS_CTE
from .common import VALID_TRADES_CTE

if TYPE_CHECKING:
    from ..sources.jdbc import DatabaseStore
    Store = TableStore | DatabaseStore

FACT_COLS = ["symbol", "share_change", "transaction_type", "quarter", "year", "fund_code"]


def load_activity(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Parse every stored fund's buy and sell pages into the typed trade fact.

    Uses the latest good fetch of each fund, side and page 0-4; drops each page's first
    bad section and all later ones (written with reasons to ``activity_rejects``);
    numbers rows 1..n by fund, side, page, section and position; replaces ``activity``.
    With ``strict``, rows breaking the declared lengths (symbol, side and fund code up
    to 10 characters) stop the load before the replace.
    """
    funds = tables.stored_funds(spark, root)
    pages = tables.activity_pages(spark, root)
    return load_activity_from(spark, funds, pages, TableStore(spark), strict)[1]


def load_activity_from(spark: SparkSession, funds: DataFrame, pages: DataFrame,
                       store: Store, strict: bool = False) -> tuple[int, DataFrame]:
    """Parse once, write rejects and the numbered fact; returns (rows, fact)."""
    return write_activity(spark, act.judged_to_load(funds, pages), store, strict)


def write_activity(spark: SparkSession, judged: DataFrame, store: Store,
                   strict: bool = False) -> tuple[int, DataFrame]:
    """Write the rejected sections and the numbered fact of judged pages.

    An empty fact keeps the old one. Returns (rows, fact)."""
    from ..operators.quality import constraint_report, require_no_violations
    judged = judged.persist()
    try:
        if strict:
            require_no_violations(constraint_report({"activity": kept_of(judged)}))
        store.replace(rejects_of(judged), "activity_rejects", allow_empty=True)
        n, path = store.replace(act.number_activity(kept_of(judged)), "activity")
    finally:
        judged.unpersist()
    if path is None:
        return 0, spark.createDataFrame([], schemas.ACTIVITY)
    return n, store.load(path)


LOAD_ACTIVITY_SQL = f"""
WITH {LOAD_ACTIVITY_ROWS_CTE}
SELECT row_number() OVER (ORDER BY fund_code, transaction_type, page, section_pos, row_pos)
         AS id,
       symbol, share_change, transaction_type, quarter, year, fund_code
FROM rows
"""


def resume_activity_load(spark: SparkSession, root: str, ledger: str | None = None,
                         max_batches: int = 16, min_bytes: int = 64 << 20,
                         stop_after: int | None = None) -> DataFrame:
    """The activity load, restartable at any point with the same final table.

    Pages are parsed in batches of input files, and each finished batch is committed to a
    :class:`~fundscope.sources.ledger.FileLedger`. After a stop, the next run parses only what
    is missing; after new pages arrived, only those. The activity table is then replaced, from
    all batches together, exactly as :func:`load_activity` would write it.

    ``ledger`` names the ledger's folder; by default it lies in the shared checkpoint folder,
    under a name derived from ``root``. Take a new one after a change of the parsing rules. A
    batch holds about ``min_bytes`` of files or, in large inputs, a ``max_batches``-th of what is
    new. ``stop_after`` stops after that many batches, for drills.
    """
    name = hashlib.sha256(root.encode()).hexdigest()[:16]
    batches = FileLedger(spark, ledger or f"{checkpoint_dir(spark)}/activity-ledger/{name}")
    pages = tables.read_table(spark, root, "activity_pages", [
        "page_id", "fund_code", "transaction_type", "page", "status", "fetched_at", "html"])

    def judge(part: DataFrame) -> DataFrame:
        return judged_pages(part.where(F.col("page").between(0, PAGES_PER_SIDE - 1)),
                            keep=("_file", "_modified"))

    judged = batches.process(pages, judge, "page_id", max_batches, min_bytes, stop_after)
    funds = tables.stored_funds(spark, root)
    return write_activity(spark, act.latest_judged(funds, judged), TableStore(spark))[1]


def load_trade_details(spark: SparkSession, root: str) -> DataFrame:
    """The activity load with all that a page says about a trade, as ``activity_details``.

    Rows and ids are those of :func:`load_activity`; see
    :func:`fundscope.operators.sections.detailed_trades` for the further columns."""
    rows = act.detailed_activity(tables.stored_funds(spark, root),
                                 tables.activity_pages(spark, root))
    store = TableStore(spark)
    _, path = store.replace(rows, "activity_details")
    return spark.createDataFrame([], rows.schema) if path is None else store.load(path)


def reconcile_activity(spark: SparkSession, root: str) -> DataFrame:
    """The trades that a reload of the activity pages would add, drop or revise."""
    fresh = act.activity_rows(tables.stored_funds(spark, root),
                              tables.activity_pages(spark, root))
    return act.reconcile(valid_trades(tables.stored_activity(spark, root)), fresh)


RECONCILE_ACTIVITY_SQL = f"""
WITH {LOAD_ACTIVITY_ROWS_CTE}, {VALID_TRADES_CTE},
f AS (SELECT fund_code, transaction_type, year, quarter, symbol, count(*) AS n,
             sum(abs(share_change)) AS shares, list_sort(list(abs(share_change))) AS each
      FROM rows GROUP BY ALL),
s AS (SELECT fund_code, transaction_type, year, quarter, symbol, count(*) AS n,
             sum(shares) AS shares, list_sort(list(shares)) AS each
      FROM valid SEMI JOIN f USING (fund_code, transaction_type, year, quarter) GROUP BY ALL)
SELECT fund_code, transaction_type, year, quarter, symbol, coalesce(s.n, 0) AS stored_rows,
       coalesce(f.n, 0) AS fresh_rows, CAST(coalesce(s.shares, 0) AS BIGINT) AS stored_shares,
       CAST(coalesce(f.shares, 0) AS BIGINT) AS fresh_shares,
       CASE WHEN s.n IS NULL THEN 'added' WHEN f.n IS NULL THEN 'dropped' ELSE 'revised' END
         AS change
FROM f FULL JOIN s USING (fund_code, transaction_type, year, quarter, symbol)
WHERE f.each IS DISTINCT FROM s.each
"""


def merge_companies(spark: SparkSession, root: str, lists: list[DataFrame] | None = None
                    ) -> DataFrame:
    """Bring the stored company table up to date with the index lists.

    ``lists`` are the indexes' member tables, by priority, each with its own column names (see
    :func:`fundscope.operators.listing.combine_lists`); by default those of the index pages.
    Companies that left the indexes are kept. Replaces ``companies`` by one row per symbol and
    returns it with ``change``: inserted, updated, unchanged or kept."""
    from ..operators import dimensions
    from ..operators import listing as ls
    if lists is None:
        latest = ls.latest_good_per(tables.index_pages(spark, root), "source_rank")
        checkpoint_dir(spark)
        lists = ls.member_lists(ls.promote_header(ls.index_table_rows(latest)).checkpoint())
    stored = dimensions.company_lookup(tables.stored_companies(spark, root))
    fresh = (best_companies(ls.combine_lists(lists)) if lists
             else spark.createDataFrame([], schemas.COMPANIES))
    store = TableStore(spark)
    _, path = store.replace(dimensions.merge_companies(fresh, stored), "companies_merge",
                            allow_empty=True)
    merged = store.load(path)
    store.replace(merged.drop("change"), "companies")
    return merged


def merge_activity(spark: SparkSession, root: str) -> DataFrame:
    """Upsert a fresh parse of the activity pages into the stored trades by slice.

    A slice is (fund, side, year, quarter). Every fresh row is kept; a stored row is
    kept only when the fresh crawl has no row in its slice. Stored rows that fail
    typing go to ``activity_quarantine``; the merged table is written to
    ``activity_merged``.
    """
    from ..functions.trades import classify_trades
    funds = tables.stored_funds(spark, root)
    pages = tables.activity_pages(spark, root)
    fresh = act.activity_rows(funds, pages).select(*FACT_COLS).withColumn(
        "source", F.lit("fresh"))
    stored_raw = tables.stored_activity(spark, root)
    stored = valid_trades(stored_raw).select(*FACT_COLS).withColumn("source", F.lit("stored"))
    slices = ["fund_code", "transaction_type", "year", "quarter"]
    fresh_slices = fresh.select(*slices).distinct()
    merged = fresh.unionByName(stored.join(fresh_slices, slices, "left_anti"))
    store = TableStore(spark)
    bad = classify_trades(stored_raw).where("NOT valid")
    store.replace(bad, "activity_quarantine", allow_empty=True)
    _, path = store.replace(merged, "activity_merged", allow_empty=True)
    return spark.read.parquet(path)


MERGE_ACTIVITY_SQL = f"""
WITH {LOAD_ACTIVITY_ROWS_CTE}, {VALID_TRADES_CTE},
fresh AS (SELECT symbol, share_change, transaction_type, quarter, year, fund_code,
                 'fresh' AS source FROM rows)
SELECT * FROM fresh
UNION ALL
SELECT symbol, share_change, transaction_type, quarter, year, fund_code, 'stored'
FROM valid AS v
WHERE NOT EXISTS (SELECT 1 FROM fresh AS f WHERE f.fund_code = v.fund_code
                  AND f.transaction_type = v.transaction_type AND f.year = v.year
                  AND f.quarter = v.quarter)
"""


def export_activity_partitioned(spark: SparkSession, root: str) -> DataFrame:
    """Write the valid, typed trades as Parquet with one sub-folder per year.

    Each export is a new version folder of ``activity_by_year`` (``year=YYYY`` inside),
    so readers of the previous export are never disturbed and nothing is appended to
    an older export. Returns the rows read back; filters on ``year`` prune folders.
    """
    typed = valid_trades(tables.stored_activity(spark, root)).select(*FACT_COLS)
    _, path = TableStore(spark).replace(typed, "activity_by_year", allow_empty=True,
                                        partition_by=["year"])
    return (spark.read.schema(typed.schema).parquet(path)
            .select("symbol", "share_change", "transaction_type", "quarter", "fund_code", "year"))


EXPORT_ACTIVITY_PARTITIONED_SQL = f"""
WITH {VALID_TRADES_CTE}
SELECT symbol, share_change, transaction_type, quarter, fund_code, year FROM valid
"""


# ---------------------------------------------------------------------------------------
# Fund and company dimensions from table pages


def fund_listing(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(funds, short_rows) from listing pages: the latest good fetch per url, header
    dropped; rows with fewer than three cells are set aside."""
    from ..operators.listing import fund_rows
    rows = fund_rows(pages)
    good = rows.where(F.col("error").isNull()).select("id", "fund")
    short = rows.where(F.col("error").isNotNull())
    return good, short


def load_funds(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Listing pages to the fund dimension (id, fund), replacing the ``funds`` table.

    An empty result keeps the old table. Rows with fewer than three cells go to
    ``funds_short_rows`` and names held by more than one row to ``funds_name_repeats``.
    With ``strict``, the declared limits (id up to 30 characters, fund up to 255, fund
    unique) are checked first and any violation stops the load before the replace.
    """
    return write_funds(spark, root, TableStore(spark), strict)[1]


def write_funds(spark: SparkSession, root: str, store: Store, strict: bool = False
                ) -> tuple[int, DataFrame]:
    """The steps of :func:`load_funds` with ``store`` as their target; returns (rows, funds)."""
    from ..operators.quality import constraint_report, require_no_violations
    funds, short = fund_listing(tables.manager_pages(spark, root))
    if strict:
        require_no_violations(constraint_report({"funds": funds}))
    n, path = store.replace(funds, "funds")
    store.replace(short, "funds_short_rows", allow_empty=True)
    if path is None:
        return 0, spark.createDataFrame([], schemas.FUNDS)
    written = store.load(path)
    repeats = (written.groupBy("fund").agg(F.count(F.lit(1)).alias("n_rows"))
               .where(F.col("n_rows") > 1))
    store.replace(repeats, "funds_name_repeats", allow_empty=True)
    return n, written


def company_rows(pages: DataFrame) -> DataFrame:
    """Index member pages to one company row per symbol with recoded sectors."""
    from .listing import index_member_rows
    return best_companies(index_member_rows(pages))


def best_companies(members: DataFrame) -> DataFrame:
    """One row per symbol of the index lists' member rows, from the first list that has it."""
    from ..operators.dimensions import recode_sectors
    from ..operators.listing import first_per_symbol
    rows = members.where(F.col("symbol").isNotNull())
    best = first_per_symbol(rows.select("symbol", "name", "industry", "sub_industry",
                                        "source_rank", "row_pos"))
    return recode_sectors(best).select("symbol", "name", "industry", "sub_industry")


def append_companies(spark: SparkSession, root: str, store: Store) -> tuple[int, DataFrame]:
    """Append the company rows of the index pages to ``companies``; returns their number and
    the appended rows."""
    n, path = store.append(company_rows(tables.index_pages(spark, root)), "companies")
    if path is None:
        return 0, spark.createDataFrame([], schemas.COMPANIES)
    return n, store.load(path)


def load_companies(spark: SparkSession, root: str) -> DataFrame:
    """Index member pages to company rows, appended to the ``companies`` table.

    Existing rows stay (no dedupe against them); returns the appended rows."""
    return append_companies(spark, root, TableStore(spark))[1]


def create_tables(spark: SparkSession, store: Store | None = None) -> dict[str, bool]:
    """Create the funds, companies and activity tables if missing; rows already stored
    stay. Returns which tables were created."""
    store = store or TableStore(spark)
    return {name: store.create(name, schema) for name, schema in
            (("funds", schemas.FUNDS), ("companies", schemas.COMPANIES),
             ("activity", schemas.ACTIVITY))}


def default_entry(spark: SparkSession, root: str) -> DataFrame:
    """The project's entry point: create the tables if missing, then append the
    company dimension loaded from the index pages; returns the appended rows."""
    store = TableStore(spark)
    create_tables(spark, store)
    return append_companies(spark, root, store)[1]


def refresh_all(spark: SparkSession, root: str) -> DataFrame:
    """Full refresh in order: funds from the listing, activity for those funds, then
    the company list appended. An empty step keeps its table; later steps still run.
    Returns one row per step: table_name, rows_written, replaced."""
    store = TableStore(spark)
    n_funds, _ = write_funds(spark, root, store)
    n_activity, _ = activity_of_stored_funds(spark, root, store)
    n_companies, _ = append_companies(spark, root, store)
    return spark.createDataFrame(
        [("funds", n_funds, n_funds > 0), ("activity", n_activity, n_activity > 0),
         ("companies", n_companies, False)],
        "table_name string, rows_written bigint, replaced boolean")


def activity_of_stored_funds(spark: SparkSession, root: str, store: Store
                             ) -> tuple[int, DataFrame]:
    """Load the activity of the funds that ``store`` holds; returns (rows, fact)."""
    funds = store.read("funds", schemas.FUNDS).select("fund", "id")
    return load_activity_from(spark, funds, tables.activity_pages(spark, root), store)


def refresh_database(spark: SparkSession, root: str, url: str | None = None,
                     properties: dict[str, str] | None = None) -> DataFrame:
    """Run all three loads with a SQL database as their store.

    Creates the tables companies, funds and activity if missing, appends the companies, replaces
    the funds, and replaces the activity by that of the fund codes read back from the database.
    A load without rows keeps its table. Rejected rows and sections go to tables beside them.
    See :func:`fundscope.sources.jdbc.connection` for ``url`` and ``properties``. Returns the
    activity table as the database has it."""
    from ..sources import jdbc
    store = jdbc.DatabaseStore(spark, *jdbc.connection(spark, url, properties))
    create_tables(spark, store)
    append_companies(spark, root, store)
    write_funds(spark, root, store)
    activity_of_stored_funds(spark, root, store)
    return store.read("activity", schemas.ACTIVITY)


def merge_funds(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the fresh listing into the stored funds by code.

    Fresh names overwrite stored ones; funds missing from the listing are kept. The
    merged (id, fund) replaces ``funds`` and ids whose name changed go to
    ``funds_renamed``. Returns id, fund and change (inserted, updated, unchanged, kept).
    """
    fresh, _ = fund_listing(tables.manager_pages(spark, root))
    stored = tables.stored_funds(spark, root)

    def by_id(df: DataFrame, name: str) -> DataFrame:
        return (df.where(F.col("id").isNotNull()).groupBy("id")
                .agg(F.min("fund").alias(name)))

    both = by_id(fresh, "fresh").join(by_id(stored, "stored"), "id", "full_outer")
    change = (F.when(F.col("stored").isNull() & F.col("fresh").isNotNull(), "inserted")
              .when(F.col("fresh").isNull() & F.col("stored").isNotNull(), "kept")
              .when(F.col("fresh") == F.col("stored"), "unchanged")
              .otherwise("updated"))
    merged = both.select("id", F.coalesce("fresh", "stored").alias("fund"),
                         change.alias("change"))
    # Presence decides the kind; names are never NULL for a present id.
    store = TableStore(spark)
    _, path = store.replace(merged, "funds_merge", allow_empty=True)
    result = spark.read.parquet(path)
    store.replace(result.select("id", "fund"), "funds")
    store.replace(result.where(F.col("change") == "updated"), "funds_renamed", allow_empty=True)
    return result


def publish_jdbc(spark: SparkSession, root: str, url: str | None = None,
                 properties: dict[str, str] | None = None) -> DataFrame:
    """Publish the stored funds, companies and activity tables over JDBC.

    Each table replaces the database table ``funds``, ``companies`` or ``activity`` and
    is read back and compared. See :func:`fundscope.sources.jdbc.connection` for ``url`` and
    ``properties`` (user, password, driver). Returns table_name, rows_published,
    rows_read_back.
    """
    from ..sources import jdbc
    url, props = jdbc.connection(spark, url, properties, f"publish_{uuid.uuid4().hex[:8]}")
    frames = {"funds": tables.stored_funds(spark, root),
              "companies": tables.stored_companies(spark, root),
              "activity": tables.stored_activity(spark, root)}
    report = jdbc.round_trip_report(spark, frames, url, props)
    bad = report.where("rows_differing > 0 OR rows_published <> rows_read_back").collect()
    if bad:
        raise RuntimeError(f"JDBC read-back differs: {bad}")
    return report.drop("rows_differing")
