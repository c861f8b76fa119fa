"""What trades were worth: portfolio values, realised gains and a test of a strategy.

All functions take the detailed trades of :func:`fundscope.operators.activity.detailed_activity`.
Quarters are numbered over those in which any fund traded (``q`` = 0, 1, ...), so "the quarter
before" is the one before in the data. There are few of them; prices are one row for each symbol
and quarter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .reports import QUARTER_KEYS, crowded_trades


def numbered_quarters(trades: DataFrame) -> tuple[DataFrame, int]:
    """(year, quarter and ``q`` of every quarter with trades, the last ``q``)."""
    found = sorted(map(tuple, trades.select(*QUARTER_KEYS).distinct().collect()))
    rows = [(*quarter, q) for q, quarter in enumerate(found)]
    return (F.broadcast(trades.sparkSession.createDataFrame(
        rows, "year int, quarter int, q int")), len(rows) - 1)


def _lasting(df: DataFrame, keys: list[str], last: int) -> DataFrame:
    """``df``, which has a row where something changes at ``q``, with a row for each quarter."""
    until = F.lead("q").over(Window.partitionBy(*keys).orderBy("q")) - 1
    return (df.withColumn("until", F.coalesce(until, F.lit(last)))
            .withColumn("q", F.explode(F.sequence("q", "until"))).drop("until"))


def quarter_prices(trades: DataFrame, quarters: DataFrame, last: int) -> DataFrame:
    """symbol, q and price, from the symbol's first price on.

    A quarter's price is the mean over all shares traded at a known price; a quarter without one
    has the price of the quarter before."""
    shares = F.sum(F.abs("share_change"))
    paid = (trades.where(F.col("price").isNotNull()).groupBy("symbol", *QUARTER_KEYS)
            .agg(F.when(shares > 0, F.sum("value") / shares).alias("price"))
            .where(F.col("price").isNotNull())
            .join(quarters, list(QUARTER_KEYS)).select("symbol", "q", "price"))
    return _lasting(paid, ["symbol"], last)


def fund_performance(trades: DataFrame) -> DataFrame:
    """Per fund and quarter, from its first trade on: the stocks it holds, their value, and how
    much the holdings of the quarter before have grown in price since.

    A holding is what the page of the fund's latest trade says is left. Only holdings with a price
    count. ``growth`` is NULL without holdings, or with worthless ones, the quarter before."""
    quarters, last = numbered_quarters(trades)
    numbered = trades.join(quarters, list(QUARTER_KEYS))
    held = (numbered.where(F.col("held_after").isNotNull()).groupBy("fund_code", "symbol", "q")
            .agg(F.max_by("held_after", "id").alias("held")))
    prices = quarter_prices(trades, quarters, last).withColumn(
        "next_price", F.lead("price").over(Window.partitionBy("symbol").orderBy("q")))
    worth = (_lasting(held, ["fund_code", "symbol"], last).where(F.col("held") > 0)
             .join(prices, ["symbol", "q"])
             .groupBy("fund_code", "q")
             .agg(F.count("*").alias("n_stocks"),
                  F.sum(F.col("held") * F.col("price")).alias("value"),
                  F.sum(F.col("held") * F.col("next_price")).alias("next_value")))
    first = numbered.groupBy("fund_code").agg(F.min("q").alias("q"))
    over_time = Window.partitionBy("fund_code").orderBy("q")
    before = F.lag("value").over(over_time)
    return (_lasting(first, ["fund_code"], last).join(worth, ["fund_code", "q"], "left")
            .withColumn("growth", F.when(before > 0, F.lag("next_value").over(over_time) / before))
            .join(quarters, "q")
            .select("fund_code", *QUARTER_KEYS,
                    F.coalesce("n_stocks", F.lit(0)).cast("long").alias("n_stocks"),
                    F.coalesce("value", F.lit(0.0)).alias("value"), "growth"))


def strategy_backtest(trades: DataFrame, n_picks: int = 10) -> DataFrame:
    """Buying, each quarter, the stocks that most funds had bought, against the whole market.

    Filings appear after a quarter's end: its picks are bought at the next quarter's prices and
    sold at those of the one after. Per quarter: the picks with a buying price above 0, their mean
    growth, the mean growth of all stocks priced in the quarter, and what 1 has become so far."""
    quarters, last = numbered_quarters(trades)
    prices = quarter_prices(trades, quarters, last)
    # Prices last from a symbol's first one on, so the row before q + 1 may be missing but q + 2
    # follows q + 1.
    grown = F.lead("price").over(Window.partitionBy("symbol").orderBy("q")) / F.col("price")
    growth = (prices.withColumn("growth", F.when(F.col("price") > 0, grown))
              .where(F.col("growth").isNotNull())
              .select("symbol", (F.col("q") - 1).alias("q"), "growth"))
    market = (prices.select("symbol", "q").join(growth, ["symbol", "q"])
              .groupBy("q").agg(F.avg("growth").alias("market_growth")))
    sided = trades.withColumn("shares", F.abs("share_change"))
    picks = (crowded_trades(sided, n_picks).join(quarters, list(QUARTER_KEYS))
             .select("symbol", "q"))
    chosen = (picks.join(growth, ["symbol", "q"], "left").groupBy("q")
              .agg(F.count("growth").alias("n_picks"), F.avg("growth").alias("picks_growth")))
    rows = (chosen.where(F.col("q") <= last - 2).join(market, "q", "left").join(quarters, "q"))
    # One row for each quarter of the data, so a single window over all is small.
    so_far = F.collect_list(F.coalesce("picks_growth", F.lit(1.0))).over(
        Window.orderBy("q").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return rows.select(*QUARTER_KEYS, "n_picks", "picks_growth", "market_growth",
                       F.aggregate(so_far, F.lit(1.0), lambda a, x: a * x).alias("wealth"))


def realised_gains(trades: DataFrame) -> DataFrame:
    """What each fund earned on the shares it sold, first bought, first sold.

    Per fund and symbol: shares sold that match an earlier purchase, shares sold without one
    (bought before the data starts), shares still open, and the cost and proceeds of the matched
    shares whose prices are both known.

    Shares are numbered in the order they are bought, and matched sales in the order they are
    sold; equal numbers belong together. How many sales stay unmatched is the largest lead that
    sales ever had over purchases. So each trade covers a range of numbers, and a pass over the
    sorted range starts pairs every purchase price with its selling price."""
    pair = ["fund_code", "symbol"]
    in_order = Window.partitionBy(*pair).orderBy(*QUARTER_KEYS, "id")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shares, buy = F.abs("share_change"), F.col("transaction_type") == "buy"
    none = F.lit(0).cast("long")
    sums = (trades.select(*pair, *QUARTER_KEYS, "id", "price", buy.alias("buy"),
                          F.when(buy, shares).otherwise(none).alias("b"),
                          F.when(buy, none).otherwise(shares).alias("s"))
            .withColumn("bought", F.sum("b").over(so_far))
            .withColumn("sold", F.sum("s").over(so_far))
            .withColumn("unmatched", F.greatest(none, F.max(F.col("sold") - F.col("bought"))
                                                .over(so_far)))
            .withColumn("matched", F.col("sold") - F.col("unmatched")))
    totals = sums.groupBy(*pair).agg(
        F.max("matched").alias("matched_shares"), F.max("unmatched").alias("unmatched_shares"),
        (F.max("bought") - F.max("matched")).alias("open_shares"))
    before = F.coalesce(F.lag("matched").over(in_order), none)
    starts = (sums.withColumn("start", F.when(F.col("buy"), F.col("bought") - F.col("b"))
                              .otherwise(before))
              .where(F.when(F.col("buy"), F.col("b") > 0)
                     .otherwise(F.col("matched") > F.col("start"))))
    by_start = Window.partitionBy(*pair).orderBy("start")
    # Rows with the same start count together: the default frame ends with the last of them.
    upto = by_start.rangeBetween(Window.unboundedPreceding, Window.currentRow)

    def price(side: Column) -> Column:
        return F.max_by(F.struct("price"), F.when(side, F.col("start"))).over(upto)["price"]

    parts = (starts.withColumns({"paid": price(F.col("buy")), "got": price(~F.col("buy"))})
             .groupBy(*pair, "start").agg(F.first("paid").alias("paid"), F.first("got").alias("got"))
             .join(totals.select(*pair, "matched_shares"), pair)
             .where("start < matched_shares")
             .withColumn("n", F.coalesce(F.lead("start").over(by_start), F.col("matched_shares"))
                         - F.col("start")))
    known = parts.where("paid IS NOT NULL AND got IS NOT NULL").groupBy(*pair).agg(
        F.sum(F.col("n") * F.col("paid")).alias("cost"),
        F.sum(F.col("n") * F.col("got")).alias("proceeds"))
    return (totals.join(known, pair, "left").na.fill(0.0, ["cost", "proceeds"])
            .withColumn("gain_ratio", F.when(F.col("cost") != 0,
                                             F.col("proceeds") / F.col("cost"))))
