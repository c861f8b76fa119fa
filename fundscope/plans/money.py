"""Jobs on the worth of trades: each takes ``(spark, root)``.

They load the trades with their prices from the activity pages first (see
:func:`fundscope.plans.loads.load_trade_details`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import money as ops
from .loads import load_trade_details


def fund_performance(spark: SparkSession, root: str) -> DataFrame:
    """The value of each fund's portfolio every quarter, and its growth by price."""
    return ops.fund_performance(load_trade_details(spark, root))


def strategy_backtest(spark: SparkSession, root: str, n_picks: int = 10) -> DataFrame:
    """Buying what most funds bought, compared with the whole market."""
    return ops.strategy_backtest(load_trade_details(spark, root), n_picks)


def realised_gains(spark: SparkSession, root: str) -> DataFrame:
    """What each fund earned on the stocks it sold, first bought, first sold."""
    return ops.realised_gains(load_trade_details(spark, root))
