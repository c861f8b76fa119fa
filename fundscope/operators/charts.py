"""The data behind all charts in one pass: who trades how much, in what, and when."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.trades import side_sums
from .reports import QUARTER_KEYS, rank_within, top_k

#: Columns of every chart; those that a chart doesn't use are NULL.
CHART_COLS = ("panel", "series", *QUARTER_KEYS)


def quarter_sums(trades: DataFrame) -> DataFrame:
    """bought and sold per fund, symbol and quarter: all that the charts need of the trades."""
    return trades.groupBy("fund_code", "symbol", *QUARTER_KEYS).agg(*side_sums())


def chart_data(sums: DataFrame, companies: DataFrame, fund_codes: list[str] | None = None,
               symbols: list[str] | None = None, n_investors: int = 3, n_funds: int = 20
               ) -> DataFrame:
    """One row per chart, panel, series and quarter with the shares ``bought`` and ``sold``.

    ``sums`` comes from :func:`quarter_sums`; it is read several times, so pass a stored table.
    Charts: ``fund_quarters`` (chosen funds over time), ``industries`` (chosen funds by industry
    and sub-industry), ``top_investors`` (the largest funds in each chosen symbol over time) and
    ``top_funds``. Both rankings cover all funds and quarters; ties go to the smaller code."""
    def chosen(df: DataFrame, column: str, values: list[str] | None) -> DataFrame:
        return df if values is None else df.where(F.col(column).isin(list(values)))

    def chart(name: str, df: DataFrame, **columns: str) -> DataFrame:
        def column(c: str) -> Column:
            if c in columns:
                return F.col(columns[c])
            return F.lit(None).cast("int" if c in QUARTER_KEYS else "string")
        return (df.groupBy(*[column(c).alias(c) for c in CHART_COLS])
                .agg(F.sum("bought").alias("bought"), F.sum("sold").alias("sold"))
                .select(F.lit(name).alias("chart"), *CHART_COLS, "bought", "sold"))

    total = F.sum(F.col("bought") + F.col("sold")).alias("total")
    order = [F.desc("total"), F.asc("fund_code")]
    time = {c: c for c in QUARTER_KEYS}
    of_funds = chosen(sums, "fund_code", fund_codes)
    by_symbol = of_funds.groupBy("symbol").agg(F.sum("bought").alias("bought"),
                                               F.sum("sold").alias("sold"))
    of_symbols = chosen(sums, "symbol", symbols)
    investors = rank_within(of_symbols.groupBy("symbol", "fund_code").agg(total), ["symbol"],
                            order, n_investors).select("symbol", "fund_code")
    funds = top_k(sums.groupBy("fund_code").agg(total), order, n_funds).select("fund_code")
    return reduce(DataFrame.unionByName, [
        chart("fund_quarters", of_funds, series="fund_code", **time),
        chart("industries", by_symbol.join(companies, "symbol", "left"), panel="industry",
              series="sub_industry"),
        chart("top_investors", of_symbols.join(investors, ["symbol", "fund_code"], "left_semi"),
              panel="symbol", series="fund_code", **time),
        chart("top_funds", sums.join(F.broadcast(funds), "fund_code", "left_semi"),
              series="fund_code")])
