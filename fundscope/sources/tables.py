"""Readers for the input tables.

Every table is one Parquet file (or folder) named ``<root>/<name>.parquet``. Readers
select columns right away so that the scan reads only what the job uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PAGE_PARTITIONS_CONF = "spark.fundscope.pages.partitions"

# The crawled pages and the tables an earlier load wrote.
PAGE_TABLES = ("manager_pages", "index_pages", "activity_pages")
STORED_TABLES = ("stored_funds", "stored_companies", "stored_activity")


def table_path(root: str, name: str) -> str:
    """Location of input table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str,
               columns: list[str] | tuple[str, ...] | None = None) -> DataFrame:
    """Read one input table, optionally pruned to ``columns``."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def stored_activity(spark: SparkSession, root: str) -> DataFrame:
    """The stored trade table, all six columns."""
    return read_table(spark, root, "stored_activity",
                      ["symbol", "share_change", "transaction_type", "quarter", "year",
                       "fund_code"])


def stored_funds(spark: SparkSession, root: str) -> DataFrame:
    """The stored fund table (fund, id)."""
    return read_table(spark, root, "stored_funds", ["fund", "id"])


def stored_companies(spark: SparkSession, root: str) -> DataFrame:
    """The stored company table."""
    return read_table(spark, root, "stored_companies",
                      ["symbol", "name", "industry", "sub_industry"])


def activity_pages(spark: SparkSession, root: str, with_html: bool = True) -> DataFrame:
    """Fetched activity pages; ``with_html=False`` leaves the page text unread.

    Pages are worked on where they are read. If few files hold them all, the setting
    ``spark.fundscope.pages.partitions`` deals them to that many tasks first, which shuffles
    the page text."""
    cols = ["page_id", "fund_code", "transaction_type", "page", "url", "status", "fetched_at"]
    if not with_html:
        return read_table(spark, root, "activity_pages", cols)
    pages = read_table(spark, root, "activity_pages", cols + ["html"])
    parts = spark.conf.get(PAGE_PARTITIONS_CONF, None)
    return pages.repartition(int(parts), "page_id") if parts else pages


def manager_pages(spark: SparkSession, root: str) -> DataFrame:
    """Fetched fund listing pages."""
    return read_table(spark, root, "manager_pages",
                      ["page_id", "url", "status", "fetched_at", "html"])


def index_pages(spark: SparkSession, root: str) -> DataFrame:
    """Fetched index member pages."""
    return read_table(spark, root, "index_pages",
                      ["page_id", "source_rank", "table_index", "url", "status", "fetched_at",
                       "html"])
