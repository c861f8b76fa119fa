"""Dimension cleanup and data-quality jobs over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.trades import classify_trades
from ..operators import dimensions as dims
from ..operators import quality
from ..operators.ids import assign_ids
from ..sources import tables
from ..sources.storage import TableStore


def activity_ids(spark: SparkSession, root: str) -> DataFrame:
    """Every stored trade row with a dense id in (fund, side, year, quarter, symbol,
    shares) order: the serial key the stored table lost."""
    stored = tables.stored_activity(spark, root)
    order = ["fund_code", "transaction_type", "year", "quarter", "symbol", "share_change"]
    return assign_ids(stored, order)


ACTIVITY_IDS_SQL = """
SELECT row_number() OVER (ORDER BY fund_code, transaction_type, year, quarter, symbol,
                                   share_change) AS id,
       symbol, share_change, transaction_type, quarter, year, fund_code
FROM stored_activity
"""


def activity_validation(spark: SparkSession, root: str) -> DataFrame:
    """Type every stored trade row and mark it valid or give the first failing rule.

    Valid rows go to the typed ``activity_typed`` table and invalid rows, with their
    reason, to ``activity_quarantine``; the result is read back from both.
    """
    classified = classify_trades(tables.stored_activity(spark, root))
    store = TableStore(spark)
    valid_cols = ["symbol", "share_change", "transaction_type", "quarter", "year", "fund_code"]
    _, good = store.replace(classified.where("valid").select(*valid_cols), "activity_typed",
                            allow_empty=True)
    _, bad = store.replace(classified.where("NOT valid"), "activity_quarantine",
                           allow_empty=True)
    typed = (spark.read.parquet(good)
             .withColumn("valid", F.lit(True)).withColumn("reason", F.lit(None).cast("string")))
    return typed.unionByName(spark.read.parquet(bad))


ACTIVITY_VALIDATION_SQL = """
WITH t AS (
  SELECT symbol,
         CASE WHEN isfinite(share_change) AND share_change = round(share_change)
                   AND abs(share_change) < 9.2e18
              THEN TRY_CAST(share_change AS BIGINT) END AS share_change,
         transaction_type,
         CASE WHEN quarter IN ('1', '2', '3', '4') THEN CAST(quarter AS INTEGER) END AS quarter,
         CASE WHEN regexp_full_match(year, '[0-9]{4}') THEN CAST(year AS INTEGER) END AS year,
         fund_code
  FROM stored_activity),
r AS (SELECT *, CASE WHEN quarter IS NULL THEN 'bad_quarter'
                     WHEN year IS NULL THEN 'bad_year'
                     WHEN share_change IS NULL THEN 'bad_share_change'
                     WHEN transaction_type IS NULL OR transaction_type NOT IN ('buy', 'sell')
                       THEN 'bad_side' END AS reason FROM t)
SELECT symbol, share_change, transaction_type, quarter, year, fund_code,
       reason IS NULL AS valid, reason FROM r
"""


def duplicate_trades(spark: SparkSession, root: str) -> DataFrame:
    """Stored trade rows that occur more than once, with their copy counts."""
    return quality.duplicate_rows(tables.stored_activity(spark, root))


DUPLICATE_TRADES_SQL = """
SELECT symbol, share_change, transaction_type, quarter, year, fund_code, count(*) AS n_copies
FROM stored_activity GROUP BY ALL HAVING count(*) > 1
"""


def constraint_report(spark: SparkSession, root: str) -> DataFrame:
    """Declared length limits and the unique fund name, violations per rule."""
    frames = {"companies": tables.stored_companies(spark, root),
              "funds": tables.stored_funds(spark, root),
              "activity": tables.stored_activity(spark, root)}
    names = {"companies": "stored_companies", "funds": "stored_funds",
             "activity": "stored_activity"}
    return quality.constraint_report(frames, table_names=names)


CONSTRAINT_REPORT_SQL = """
SELECT 'stored_companies' AS table_name, 'symbol' AS column_name, 'max_length_10' AS rule,
       count(*) FILTER (WHERE length(symbol) > 10) AS n_violations FROM stored_companies
UNION ALL SELECT 'stored_companies', 'name', 'max_length_255',
       count(*) FILTER (WHERE length(name) > 255) FROM stored_companies
UNION ALL SELECT 'stored_companies', 'industry', 'max_length_255',
       count(*) FILTER (WHERE length(industry) > 255) FROM stored_companies
UNION ALL SELECT 'stored_companies', 'sub_industry', 'max_length_255',
       count(*) FILTER (WHERE length(sub_industry) > 255) FROM stored_companies
UNION ALL SELECT 'stored_funds', 'id', 'max_length_30',
       count(*) FILTER (WHERE length(id) > 30) FROM stored_funds
UNION ALL SELECT 'stored_funds', 'fund', 'max_length_255',
       count(*) FILTER (WHERE length(fund) > 255) FROM stored_funds
UNION ALL SELECT 'stored_funds', 'fund', 'unique',
       count(fund) - count(DISTINCT fund) FROM stored_funds
UNION ALL SELECT 'stored_activity', 'symbol', 'max_length_10',
       count(*) FILTER (WHERE length(symbol) > 10) FROM stored_activity
UNION ALL SELECT 'stored_activity', 'transaction_type', 'max_length_10',
       count(*) FILTER (WHERE length(transaction_type) > 10) FROM stored_activity
UNION ALL SELECT 'stored_activity', 'fund_code', 'max_length_10',
       count(*) FILTER (WHERE length(fund_code) > 10) FROM stored_activity
"""


def company_dimension(spark: SparkSession, root: str) -> DataFrame:
    """One company row per symbol, the version most of its rows carry; written to the
    ``companies_dedup`` table and read back."""
    dim = dims.company_versions(tables.stored_companies(spark, root))
    _, path = TableStore(spark).replace(dim, "companies_dedup", allow_empty=True)
    return spark.read.parquet(path)


COMPANY_DIMENSION_SQL = """
WITH g AS (SELECT symbol, name, industry, sub_industry, count(*) AS cnt
           FROM stored_companies GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY cnt DESC, name ASC NULLS LAST,
                industry ASC NULLS LAST, sub_industry ASC NULLS LAST) AS rn,
             sum(cnt) OVER (PARTITION BY symbol) AS n_rows,
             count(*) OVER (PARTITION BY symbol) AS n_versions FROM g)
SELECT symbol, name, industry, sub_industry, CAST(n_rows AS BIGINT) AS n_rows, n_versions
FROM r WHERE rn = 1
"""


def fund_dimension(spark: SparkSession, root: str) -> DataFrame:
    """One fund row per code with a single display name; written to ``funds_dedup``."""
    dim = dims.fund_dimension(tables.stored_funds(spark, root))
    _, path = TableStore(spark).replace(dim, "funds_dedup", allow_empty=True)
    return spark.read.parquet(path)


FUND_DIMENSION_SQL = """
SELECT id, min(fund) AS fund, count(DISTINCT fund) AS n_names, count(*) AS n_rows
FROM stored_funds WHERE id IS NOT NULL GROUP BY id
"""


def recode_sectors(spark: SparkSession, root: str) -> DataFrame:
    """The company table with the five alternative sector spellings recoded."""
    return dims.recode_sectors(tables.stored_companies(spark, root))


RECODE_SECTORS_SQL = """
SELECT symbol, name,
       CASE industry WHEN 'Healthcare' THEN 'Health Care'
                     WHEN 'Consumer Cyclical' THEN 'Consumer Discretionary'
                     WHEN 'Financials' THEN 'Financial Services'
                     WHEN 'Consumer Staples' THEN 'Consumer Defensive'
                     WHEN 'Materials' THEN 'Basic Materials'
                     ELSE industry END AS industry,
       sub_industry
FROM stored_companies
"""


def distinct_sectors(spark: SparkSession, root: str) -> DataFrame:
    """Distinct sectors after recoding, NULL included, with symbols per sector."""
    return dims.distinct_sectors(tables.stored_companies(spark, root))


DISTINCT_SECTORS_SQL = f"""
SELECT industry, count(DISTINCT symbol) AS n_symbols FROM ({RECODE_SECTORS_SQL}) AS r
GROUP BY industry
"""


def company_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Symbols whose repeated company rows disagree."""
    return dims.company_conflicts(tables.stored_companies(spark, root))


COMPANY_CONFLICTS_SQL = """
WITH g AS (SELECT symbol, name, industry, sub_industry, count(*) AS cnt
           FROM stored_companies GROUP BY ALL)
SELECT symbol, CAST(sum(cnt) AS BIGINT) AS n_rows, count(*) AS n_versions
FROM g GROUP BY symbol HAVING count(*) > 1
"""


def fund_name_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Names used by several codes and codes carrying several names."""
    return dims.fund_name_conflicts(tables.stored_funds(spark, root))


FUND_NAME_CONFLICTS_SQL = """
WITH p AS (SELECT DISTINCT id, fund FROM stored_funds WHERE id IS NOT NULL)
SELECT 'name' AS kind, fund AS value, count(*) AS n_distinct, list_sort(list(id)) AS members
FROM p GROUP BY fund HAVING count(*) > 1
UNION ALL
SELECT 'id', id, count(*), list_sort(list(fund)) FROM p GROUP BY id HAVING count(*) > 1
"""
