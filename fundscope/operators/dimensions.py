"""Dimension cleanup: one row per fund code and per symbol, sector recoding, conflicts.

The stored fund and company tables were appended to repeatedly, so codes and symbols
repeat with differing names. These operators collapse them deterministically: every
choice is a total order on the values, never the row order of the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Alternative sector spellings some index sources use, and the names the company
# table stores instead (whole value, case-sensitive).
SECTOR_RECODES = {
    "Healthcare": "Health Care",
    "Consumer Cyclical": "Consumer Discretionary",
    "Financials": "Financial Services",
    "Consumer Staples": "Consumer Defensive",
    "Materials": "Basic Materials",
}

VERSION_COLS = ("name", "industry", "sub_industry")


def recode_column(col: str | Column, mapping: dict[str, str] | None = None) -> Column:
    """Whole-value recode; unmapped values (NULL included) pass through."""
    c = F.col(col) if isinstance(col, str) else col
    mapping = SECTOR_RECODES if mapping is None else mapping
    expr = None
    for old, new in mapping.items():
        expr = (F.when(c == old, F.lit(new)) if expr is None
                else expr.when(c == old, F.lit(new)))
    return c if expr is None else expr.otherwise(c)


def recode_sectors(companies: DataFrame, col: str = "industry",
                   mapping: dict[str, str] | None = None) -> DataFrame:
    """The frame with ``col`` recoded by whole value (the five sector spellings by default)."""
    return companies.withColumn(col, recode_column(col, mapping))


def _nulls_last_key(cols: tuple[str, ...]) -> list[Column]:
    out: list[Column] = []
    for c in cols:
        out += [F.col(c).isNull(), F.col(c)]
    return out


def company_versions(companies: DataFrame) -> DataFrame:
    """One row per symbol: the (name, industry, sub_industry) most of its rows carry.

    Ties go to the smallest version by name, industry, sub_industry (NULL after text).
    Also returns ``n_rows`` and ``n_versions``. Two aggregations, no window: the first
    collapses identical versions (map-side combined), the second keeps a min_by per
    symbol, so the plan is two hash aggregates whatever the table size.
    """
    counted = companies.groupBy("symbol", *VERSION_COLS).agg(F.count(F.lit(1)).alias("cnt"))
    order = F.struct(F.negative(F.col("cnt")), *_nulls_last_key(VERSION_COLS))
    best = F.min_by(F.struct(*VERSION_COLS), order)
    return (counted.groupBy("symbol")
            .agg(best.alias("v"), F.sum("cnt").alias("n_rows"),
                 F.count(F.lit(1)).alias("n_versions"))
            .select("symbol", "v.name", "v.industry", "v.sub_industry",
                    F.col("n_rows").cast("bigint").alias("n_rows"), "n_versions"))


def company_lookup(companies: DataFrame) -> DataFrame:
    """symbol -> name, industry, sub_industry from :func:`company_versions`."""
    return company_versions(companies).select("symbol", *VERSION_COLS)


def merge_companies(fresh: DataFrame, stored: DataFrame) -> DataFrame:
    """One row per symbol of two company tables that have one row per symbol each.

    The fresh row counts as a whole, NULLs included, else the stored one. ``change`` is inserted
    (fresh only), updated, unchanged or kept (stored only); NULL equals NULL."""
    version = F.struct(*VERSION_COLS)
    both = (fresh.select("symbol", version.alias("fresh"))
            .join(stored.select("symbol", version.alias("stored")), "symbol", "full_outer"))
    change = (F.when(F.col("stored").isNull(), "inserted").when(F.col("fresh").isNull(), "kept")
              .when(F.col("fresh").eqNullSafe(F.col("stored")), "unchanged").otherwise("updated"))
    return both.select("symbol", F.coalesce("fresh", "stored").alias("v"),
                       change.alias("change")).select("symbol", "v.*", "change")


def fund_dimension(funds: DataFrame) -> DataFrame:
    """One row per non-NULL id: smallest name, number of distinct names, row count."""
    return (funds.where(F.col("id").isNotNull())
            .groupBy("id")
            .agg(F.min("fund").alias("fund"), F.count_distinct("fund").alias("n_names"),
                 F.count(F.lit(1)).alias("n_rows")))


def fund_names(funds: DataFrame, codes: DataFrame | None = None) -> DataFrame:
    """fund_code -> display name (the smallest name stored for the code).

    With ``codes`` (a small frame of fund_code values whose size the caller bounds, such
    as a top-k result), the fund table is first cut to those codes by a broadcast
    semi-join, so only their rows are aggregated and nothing else is shuffled."""
    rows = funds.where(F.col("id").isNotNull())
    if codes is not None:
        wanted = F.broadcast(codes.select(F.col("fund_code").alias("id")).distinct())
        rows = rows.join(wanted, "id", "left_semi")
    return rows.groupBy(F.col("id").alias("fund_code")).agg(F.min("fund").alias("fund"))


def distinct_sectors(companies: DataFrame) -> DataFrame:
    """Distinct recoded sectors, NULL included, with the number of symbols carrying each."""
    return (recode_sectors(companies).groupBy("industry")
            .agg(F.count_distinct("symbol").alias("n_symbols")))


def company_conflicts(companies: DataFrame) -> DataFrame:
    """Symbols whose rows disagree on name, sector or sub-industry (NULL equals NULL)."""
    versions = companies.groupBy("symbol", *VERSION_COLS).agg(F.count(F.lit(1)).alias("cnt"))
    return (versions.groupBy("symbol")
            .agg(F.sum("cnt").cast("bigint").alias("n_rows"),
                 F.count(F.lit(1)).alias("n_versions"))
            .where(F.col("n_versions") > 1))


def fund_name_conflicts(funds: DataFrame) -> DataFrame:
    """Names held by several codes (kind ``name``) and codes with several names (``id``)."""
    pairs = funds.where(F.col("id").isNotNull()).select("id", "fund").distinct()

    def side(kind: str, key: str, other: str) -> DataFrame:
        return (pairs.groupBy(F.col(key).alias("value"))
                .agg(F.count(F.lit(1)).alias("n_distinct"),
                     F.array_sort(F.collect_list(other)).alias("members"))
                .where(F.col("n_distinct") > 1)
                .select(F.lit(kind).alias("kind"), "value", "n_distinct", "members"))

    return side("name", "fund", "id").unionByName(side("id", "id", "fund"))
