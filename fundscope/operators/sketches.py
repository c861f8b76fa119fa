"""Bounded-error summaries of the trade fact: distinct counts, quantiles, heavy hitters.

All three run as one aggregation pass with per-key state of fixed size:

* distinct funds per symbol: HyperLogLog++ (``approx_count_distinct``), a few KB per
  symbol whatever the number of funds;
* trade-size quantiles: Greenwald-Khanna summaries (``percentile_approx``), merged
  across partitions, returning values that occur in the data;
* most-traded symbols: per-symbol counts with map-side combining (the symbol domain is
  what bounds the state), then a top-k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUANTILES = (0.5, 0.9, 0.99)


def approx_funds_per_symbol(trades: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per symbol, an estimate of its distinct fund codes (relative std. error ``rsd``)."""
    return trades.groupBy("symbol").agg(
        F.approx_count_distinct("fund_code", rsd).cast("bigint").alias("est_funds"))


def approx_share_quantiles(trades: DataFrame, quantiles=QUANTILES,
                           accuracy: int = 10_000) -> DataFrame:
    """Per side: exact row count and approximate quantiles of ``shares``.

    ``accuracy`` bounds the rank error by n / accuracy."""
    q = F.percentile_approx("shares", list(quantiles), accuracy)
    names = [f"p{round(x * 100)}" for x in quantiles]
    return (trades.groupBy("transaction_type")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("transaction_type", "n",
                    *[F.col("_q")[i].cast("bigint").alias(n) for i, n in enumerate(names)]))


def approx_top_symbols(trades: DataFrame, k: int = 20) -> DataFrame:
    """The k symbols with the most trades; counts are exact, ranks by count then symbol."""
    counts = trades.groupBy("symbol").agg(F.count(F.lit(1)).alias("est_trades"))
    order = [F.desc("est_trades"), F.asc("symbol")]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "symbol", "est_trades")
