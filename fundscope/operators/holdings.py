"""What funds hold, as opposed to what they trade.

A fund's position in a stock is the shares it bought minus those it sold since the start of the
data; it holds the stock while that is above 0. Positions only change in quarters with trades,
so :func:`holding_changes` has one row for each fund, stock and quarter traded, with the position
before and after. Everything else follows from those rows: sums of changes over time give the
state at any quarter, without a row for every quarter in between.

Trades are those of :func:`fundscope.functions.trades.valid_trades`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.trades import quarter_index
from .reports import fund_quarter_net


def calendar(qidx: str = "qidx") -> list[Column]:
    """``year`` and ``quarter`` of a quarter index."""
    return [F.floor(F.col(qidx) / 4).cast("int").alias("year"),
            (F.col(qidx) % 4 + 1).cast("int").alias("quarter")]


def holding_changes(trades: DataFrame) -> DataFrame:
    """fund_code, symbol, qidx, before and after (shares held, 0 if none) and next_qidx, the
    fund's next quarter with trades in the stock (NULL for the last)."""
    net = fund_quarter_net(trades, ("fund_code", "symbol")).select(
        "fund_code", "symbol", "qidx", "net_shares")
    over_time = Window.partitionBy("fund_code", "symbol").orderBy("qidx")
    position = F.sum("net_shares").over(
        over_time.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (net.withColumn("position", position)
            .withColumn("next_qidx", F.lead("qidx").over(over_time))
            .select("fund_code", "symbol", "qidx", "next_qidx",
                    F.greatest(F.lit(0), F.col("position") - F.col("net_shares")).alias("before"),
                    F.greatest(F.lit(0), F.col("position")).alias("after")))


def stock_ownership(trades: DataFrame) -> DataFrame:
    """Per stock and quarter with trades: the funds holding it, the shares they hold, and how
    many funds came in or left since the quarter before."""
    held, was_held = F.col("after") > 0, F.col("before") > 0
    per_quarter = holding_changes(trades).groupBy("symbol", "qidx").agg(
        F.count_if(held & ~was_held).alias("n_entered"),
        F.count_if(was_held & ~held).alias("n_left"),
        F.sum(F.col("after") - F.col("before")).alias("more"))
    so_far = (Window.partitionBy("symbol").orderBy("qidx")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return per_quarter.select(
        "symbol", *calendar(),
        F.sum(F.col("n_entered") - F.col("n_left")).over(so_far).alias("n_holders"),
        F.sum("more").over(so_far).alias("held_shares"), "n_entered", "n_left")


def sector_allocation(trades: DataFrame, companies: DataFrame) -> DataFrame:
    """How each fund's holdings are spread over sectors and sub-industries, in every quarter in
    which it traded anything.

    Stocks without a company, sector or sub-industry form groups of their own. A group's
    holdings are carried forward over the fund's quarters until they change again."""
    group = ["fund_code", "industry", "sub_industry"]
    changes = (holding_changes(trades).join(companies, "symbol", "left")
               .groupBy(*group, "qidx")
               .agg(F.sum((F.col("after") > 0).cast("long") - (F.col("before") > 0).cast("long"))
                    .alias("more_symbols"),
                    F.sum(F.col("after") - F.col("before")).alias("more_shares")))
    over_time = Window.partitionBy(*group).orderBy("qidx")
    so_far = over_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = changes.select(
        *group, "qidx", F.lead("qidx").over(over_time).alias("next_qidx"),
        F.sum("more_symbols").over(so_far).alias("n_symbols"),
        F.sum("more_shares").over(so_far).alias("held_shares")).where("n_symbols > 0")
    # A fund's quarters are few, so they travel as one array.
    quarters = (trades.select("fund_code", quarter_index().alias("q"))
                .groupBy("fund_code").agg(F.collect_set("q").alias("quarters")))
    lasting = F.filter("quarters", lambda q: (q >= F.col("qidx")) & (
        F.col("next_qidx").isNull() | (q < F.col("next_qidx"))))
    held = states.join(quarters, "fund_code").select(
        *group, F.explode(lasting).alias("qidx"), "n_symbols", "held_shares")
    total = F.sum("held_shares").over(Window.partitionBy("fund_code", "qidx"))
    return held.select("fund_code", *calendar(), "industry", "sub_industry", "n_symbols",
                       "held_shares", (F.col("held_shares") / total).alias("fraction"))


def fund_turnover(trades: DataFrame) -> DataFrame:
    """Per fund and year with trades: the shares traded, the stocks held at the end of any of
    the year's quarters, and shares traded per stock held (NULL without any)."""
    per_year = trades.groupBy("fund_code", "year").agg(F.sum("shares").alias("total_shares"))
    years = per_year.groupBy("fund_code").agg(F.collect_set("year").alias("years"))
    lasting = F.filter("years", lambda y: (y * 4 + 3 >= F.col("qidx")) & (
        F.col("next_qidx").isNull() | (y * 4 < F.col("next_qidx"))))
    held = (holding_changes(trades).where("after > 0").join(years, "fund_code")
            .select("fund_code", "symbol", F.explode(lasting).alias("year")).distinct()
            .groupBy("fund_code", "year").agg(F.count("*").alias("n_held")))
    return (per_year.join(held, ["fund_code", "year"], "left")
            .select("fund_code", "year", "total_shares",
                    F.coalesce("n_held", F.lit(0)).cast("long").alias("n_held"),
                    (F.col("total_shares") / F.col("n_held")).alias("turnover")))


def lead_lag_funds(trades: DataFrame, quarters: int = 4) -> DataFrame:
    """Which funds buy stocks before others do.

    A fund enters a stock in its first quarter with a buy. Per fund: ``n_entries``,
    ``n_followers`` (other funds that entered the same stocks up to ``quarters`` quarters later),
    ``n_leaders`` (up to that many earlier) and the followers' fraction of both (NULL without
    any). Funds are never paired: each looks up how many entered around its own entry."""
    entries = (trades.where(F.col("transaction_type") == "buy")
               .groupBy("fund_code", "symbol").agg(F.min(quarter_index()).alias("qidx")))
    over_time = Window.partitionBy("symbol").orderBy("qidx")

    def entered(first: int, last: int) -> Column:
        return F.coalesce(F.sum("n").over(over_time.rangeBetween(first, last)), F.lit(0))

    around = (entries.groupBy("symbol", "qidx").agg(F.count("*").alias("n"))
              .select("symbol", "qidx", entered(1, quarters).alias("followers"),
                      entered(-quarters, -1).alias("leaders")))
    found = entries.join(around, ["symbol", "qidx"]).groupBy("fund_code").agg(
        F.count("*").alias("n_entries"), F.sum("followers").alias("n_followers"),
        F.sum("leaders").alias("n_leaders"))
    both = F.col("n_followers") + F.col("n_leaders")
    return found.withColumn("lead_fraction",
                            F.when(both > 0, F.col("n_followers") / both))
