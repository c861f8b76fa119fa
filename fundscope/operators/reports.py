"""Reports over the typed trade fact.

Every function takes the valid, typed trades of :func:`fundscope.functions.trades.valid_trades`
(``symbol, share_change, transaction_type, quarter, year, fund_code, shares``) and
returns an aggregate. Measures follow one convention: ``bought`` and ``sold`` sum the
absolute share counts of each side, ``total_shares = bought + sold`` and
``net_shares = bought - sold``.

Plans are aggregate-first: each report collapses the fact with a map-side combined hash
aggregate on its grouping key before anything else, so shuffles carry one row per key
and partition instead of one row per trade, and a hot symbol or fund costs no more
than any other key. Rankings use ``row_number`` over the already aggregated rows;
Spark plans a per-partition ``WindowGroupLimit`` before the window shuffle for the
"keep ranks 1..k" filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.trades import quarter_index, side_sums
from .dimensions import fund_names

QUARTER_KEYS = ("year", "quarter")


def rank_within(df: DataFrame, keys: list[str], order: list, k: int | None,
                 name: str = "rank") -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order) if keys else Window.orderBy(*order)
    ranked = df.withColumn(name, F.row_number().over(w))
    return ranked.where(F.col(name) <= k) if k is not None else ranked


def top_k(df: DataFrame, order: list, k: int) -> DataFrame:
    """Global top-k: a TakeOrderedAndProject, then ranks over the k survivors only."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def fund_totals(trades: DataFrame) -> DataFrame:
    """Shares traded per fund."""
    return trades.groupBy("fund_code").agg(F.sum("shares").alias("total_shares"))


def top_funds(trades: DataFrame, funds: DataFrame, k: int = 20) -> DataFrame:
    """The k funds with the most shares traded, ties by code, with display names.

    ``funds`` is the raw fund table (id, fund); only the k winners' names are looked
    up, through a broadcast of the k codes."""
    top = top_k(fund_totals(trades), [F.desc("total_shares"), F.asc("fund_code")], k)
    return (top.join(fund_names(funds, top), "fund_code", "left")
            .select(F.col("rank").cast("int"), "fund_code", "fund", "total_shares"))


def top_symbols(trades: DataFrame, k: int = 20) -> DataFrame:
    """The k symbols with the most shares traded, with the number of funds trading each."""
    per_symbol = trades.groupBy("symbol").agg(
        F.sum("shares").alias("total_shares"), F.count_distinct("fund_code").alias("n_funds"))
    top = top_k(per_symbol, [F.desc("total_shares"), F.asc("symbol")], k)
    return top.select(F.col("rank").cast("int"), "symbol", "total_shares", "n_funds")


def quarterly_activity(trades: DataFrame, fund_codes: list[str] | None = None) -> DataFrame:
    """Buying and selling per fund and quarter, optionally for chosen funds only."""
    if fund_codes is not None:
        trades = trades.where(F.col("fund_code").isin(list(fund_codes)))
    return (trades.groupBy("fund_code", *QUARTER_KEYS)
            .agg(*side_sums(), F.count(F.lit(1)).alias("n_trades"))
            .select("fund_code", "year", "quarter", "bought", "sold",
                    (F.col("bought") + F.col("sold")).alias("total_shares"), "n_trades"))


def most_active_funds(trades: DataFrame) -> DataFrame:
    """Per fund: trades, distinct symbols, distinct calendar quarters and shares traded.

    The trades are first collapsed to one row per (fund, symbol, quarter), so the two
    distinct counts work on that much smaller frame."""
    per = (trades.withColumn("qidx", quarter_index())
           .groupBy("fund_code", "symbol", "qidx")
           .agg(F.count(F.lit(1)).alias("n"), F.sum("shares").alias("s")))
    return (per.groupBy("fund_code")
            .agg(F.sum("n").alias("n_trades"),
                 F.count_distinct("symbol").alias("n_symbols"),
                 F.count_distinct("qidx").alias("n_quarters"),
                 F.sum("s").alias("total_shares")))


def buy_sell_balance(trades: DataFrame) -> DataFrame:
    """Per fund: shares bought, shares sold and the buying fraction (NULL when both are 0)."""
    bal = trades.groupBy("fund_code").agg(*side_sums())
    total = F.col("bought") + F.col("sold")
    return bal.withColumn(
        "buy_fraction", F.when(total > 0, F.col("bought") / total).cast("double"))


def trade_size_histogram(trades: DataFrame) -> DataFrame:
    """Trades and shares per side by the number of decimal digits of the share count."""
    digits = F.length(F.col("shares").cast("string")).cast("int")
    return (trades.groupBy("transaction_type", digits.alias("digits"))
            .agg(F.count(F.lit(1)).alias("n_trades"), F.sum("shares").alias("total_shares")))


def symbol_quarter_flows(trades: DataFrame) -> DataFrame:
    """Per symbol and quarter: shares bought and sold, distinct buying and selling funds,
    trades.

    Two aggregations instead of two distinct counts: first per (symbol, quarter, fund,
    side) -- keyed by fund as well, so a symbol traded by every fund spreads over many
    partitions -- then per (symbol, quarter), where each remaining row is one distinct
    buying or selling fund."""
    per = (trades.groupBy("symbol", *QUARTER_KEYS, "fund_code", "transaction_type")
           .agg(F.sum("shares").alias("shares"), F.count(F.lit(1)).alias("n")))
    buy = F.col("transaction_type") == "buy"
    return (per.groupBy("symbol", *QUARTER_KEYS)
            .agg(*side_sums(),
                 F.count_if(buy).alias("n_buyers"),
                 F.count_if(~buy).alias("n_sellers"),
                 F.sum("n").alias("n_trades")))


def fund_concentration(trades: DataFrame) -> DataFrame:
    """Herfindahl index of each fund's shares across symbols, and its top symbol."""
    per_symbol = trades.groupBy("fund_code", "symbol").agg(F.sum("shares").alias("s"))
    total = F.sum("s")
    s2 = F.sum(F.col("s").cast("double") * F.col("s").cast("double"))
    top = F.min_by(F.col("symbol"), F.struct(F.negative(F.col("s")), F.col("symbol")))
    return (per_symbol.groupBy("fund_code")
            .agg(total.alias("total_shares"), F.count(F.lit(1)).alias("n_symbols"),
                 s2.alias("s2"), top.alias("top_symbol"))
            .select("fund_code", "total_shares", "n_symbols",
                    F.when(F.col("total_shares") > 0,
                           F.col("s2") / (F.col("total_shares").cast("double") ** 2))
                    .alias("hhi"),
                    "top_symbol"))


def symbol_concentration(trades: DataFrame) -> DataFrame:
    """How concentrated each symbol's trading is across funds: Herfindahl index of the
    funds' shares in the symbol and the fund trading it most (ties by code)."""
    per_fund = trades.groupBy("symbol", "fund_code").agg(F.sum("shares").alias("s"))
    s2 = F.sum(F.col("s").cast("double") * F.col("s").cast("double"))
    top = F.min_by(F.col("fund_code"), F.struct(F.negative(F.col("s")), F.col("fund_code")))
    return (per_fund.groupBy("symbol")
            .agg(F.sum("s").alias("total_shares"), F.count(F.lit(1)).alias("n_funds"),
                 s2.alias("s2"), top.alias("top_fund"),
                 F.max("s").alias("top_shares"))
            .select("symbol", "total_shares", "n_funds",
                    F.when(F.col("total_shares") > 0,
                           F.col("s2") / (F.col("total_shares").cast("double") ** 2))
                    .alias("hhi"),
                    "top_fund",
                    F.when(F.col("total_shares") > 0,
                           F.col("top_shares") / F.col("total_shares")).alias("top_fraction")))


def fund_year_over_year(trades: DataFrame) -> DataFrame:
    """Each fund's shares per calendar year, the year before (NULL if no trades then) and
    the change in percent."""
    per_year = trades.groupBy("fund_code", "year").agg(F.sum("shares").alias("total_shares"))
    w = Window.partitionBy("fund_code").orderBy("year").rangeBetween(-1, -1)
    prev = F.max("total_shares").over(w)
    return (per_year.withColumn("prev_total", prev)
            .withColumn("change_pct",
                        F.when(F.col("prev_total") != 0,
                               (F.col("total_shares") - F.col("prev_total"))
                               / F.col("prev_total") * 100.0)))


def fund_quarter_net(trades: DataFrame, keys: tuple[str, ...] = ("fund_code",)) -> DataFrame:
    """net_shares per keys and calendar quarter, with the quarter index ``qidx``."""
    return (trades.groupBy(*keys, *QUARTER_KEYS).agg(*side_sums())
            .withColumn("net_shares", F.col("bought") - F.col("sold"))
            .withColumn("qidx", quarter_index()))


def quarterly_trend(trades: DataFrame) -> DataFrame:
    """Each fund's net buying per quarter against the immediately preceding calendar
    quarter."""
    net = fund_quarter_net(trades)
    w = Window.partitionBy("fund_code").orderBy("qidx").rangeBetween(-1, -1)
    return (net.withColumn("prev_net_shares", F.max("net_shares").over(w))
            .select("fund_code", "year", "quarter", "net_shares", "prev_net_shares",
                    (F.col("net_shares") - F.col("prev_net_shares")).alias("change")))


def position_history(trades: DataFrame) -> DataFrame:
    """Net shares per fund, symbol and quarter with the running total in calendar order."""
    net = fund_quarter_net(trades, ("fund_code", "symbol"))
    w = (Window.partitionBy("fund_code", "symbol").orderBy("qidx")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return net.select("fund_code", "symbol", "year", "quarter", "net_shares",
                      F.sum("net_shares").over(w).alias("cum_net_shares"), "qidx")


def position_exits(trades: DataFrame) -> DataFrame:
    """Quarters where a fund's running position in a symbol fell from above 0 to 0 or below."""
    hist = position_history(trades)
    w = Window.partitionBy("fund_code", "symbol").orderBy("qidx")
    return (hist.withColumn("cum_before", F.lag("cum_net_shares").over(w))
            .where((F.col("cum_before") > 0) & (F.col("cum_net_shares") <= 0))
            .select("fund_code", "symbol", "year", "quarter", "cum_before",
                    F.col("cum_net_shares").alias("cum_after")))


def buying_streaks(trades: DataFrame) -> DataFrame:
    """Maximal runs of consecutive quarters with positive net buying per fund and symbol.

    Gaps and islands: among positive quarters, ``qidx - row_number`` is constant exactly
    along a run of consecutive quarters.
    """
    pos = fund_quarter_net(trades, ("fund_code", "symbol")).where(F.col("net_shares") > 0)
    w = Window.partitionBy("fund_code", "symbol").orderBy("qidx")
    runs = pos.withColumn("grp", F.col("qidx") - F.row_number().over(w))
    agg = runs.groupBy("fund_code", "symbol", "grp").agg(
        F.min("qidx").alias("q0"), F.max("qidx").alias("q1"),
        F.count(F.lit(1)).cast("int").alias("n_quarters"),
        F.sum("net_shares").alias("total_net"))
    return agg.select(
        "fund_code", "symbol",
        F.floor(F.col("q0") / 4).cast("int").alias("start_year"),
        (F.col("q0") % 4 + 1).cast("int").alias("start_quarter"),
        F.floor(F.col("q1") / 4).cast("int").alias("end_year"),
        (F.col("q1") % 4 + 1).cast("int").alias("end_quarter"),
        "n_quarters", "total_net")


def new_positions(trades: DataFrame) -> DataFrame:
    """First quarter each fund traded each symbol, and whether that quarter held a buy."""
    per_q = (trades.withColumn("qidx", quarter_index())
             .groupBy("fund_code", "symbol", "qidx")
             .agg(F.max(F.col("transaction_type") == "buy").alias("has_buy")))
    first = per_q.groupBy("fund_code", "symbol").agg(
        F.min(F.struct("qidx", "has_buy")).alias("f"))
    return first.select(
        "fund_code", "symbol",
        F.floor(F.col("f.qidx") / 4).cast("int").alias("first_year"),
        (F.col("f.qidx") % 4 + 1).cast("int").alias("first_quarter"),
        F.col("f.has_buy").alias("opened_by_buy"))


def symbol_quarter_sides(trades: DataFrame) -> DataFrame:
    """Per (fund, symbol, quarter) net; per (symbol, quarter) counts of net buyers/sellers."""
    net = fund_quarter_net(trades, ("fund_code", "symbol"))
    counts = net.groupBy("symbol", *QUARTER_KEYS).agg(
        F.count_if(F.col("net_shares") > 0).alias("n_buyers"),
        F.count_if(F.col("net_shares") < 0).alias("n_sellers"))
    return net, counts


def crowded_trades(trades: DataFrame, k: int = 10) -> DataFrame:
    """Per quarter, the k symbols with the most net-buying funds (ties by symbol)."""
    _, counts = symbol_quarter_sides(trades)
    ranked = rank_within(counts.where(F.col("n_buyers") > 0), list(QUARTER_KEYS),
                          [F.desc("n_buyers"), F.asc("symbol")], k)
    return ranked.select("year", "quarter", F.col("rank").cast("int"), "symbol", "n_buyers")


def contrarian_trades(trades: DataFrame) -> DataFrame:
    """Trades against the majority direction of the symbol's quarter.

    The per-(symbol, quarter) counts are joined back on their key rather than computed
    with a window, so a symbol traded by every fund is a skewed join partition that
    adaptive execution can split, not one window partition in one task.
    """
    net, counts = symbol_quarter_sides(trades)
    majority = (F.when(F.col("n_buyers") > F.col("n_sellers"), F.lit("buy"))
                .when(F.col("n_sellers") > F.col("n_buyers"), F.lit("sell"))
                .otherwise(F.lit("none")))
    joined = net.join(counts.withColumn("majority", majority), ["symbol", *QUARTER_KEYS])
    against = (((F.col("majority") == "buy") & (F.col("net_shares") < 0))
               | ((F.col("majority") == "sell") & (F.col("net_shares") > 0)))
    return joined.where(against).select(
        "fund_code", "symbol", "year", "quarter", "net_shares", "majority",
        "n_buyers", "n_sellers")


def quarterly_fund_rank(trades: DataFrame, funds: DataFrame, k: int = 20) -> DataFrame:
    """Per quarter, the k funds with the most shares traded. ``funds`` is the raw fund
    table; names are looked up for the ranked codes only (k per quarter)."""
    per = trades.groupBy(*QUARTER_KEYS, "fund_code").agg(F.sum("shares").alias("total_shares"))
    ranked = rank_within(per, list(QUARTER_KEYS),
                          [F.desc("total_shares"), F.asc("fund_code")], k)
    return (ranked.join(fund_names(funds, ranked), "fund_code", "left")
            .select("year", "quarter", F.col("rank").cast("int"), "fund_code", "fund",
                    "total_shares"))


def top_investors(trades: DataFrame, symbols: list[str] | None = None,
                  k: int = 3) -> DataFrame:
    """The top k funds by shares traded in each (chosen) symbol, ties by fund code."""
    if symbols is not None:
        trades = trades.where(F.col("symbol").isin(list(symbols)))
    per = trades.groupBy("symbol", "fund_code").agg(F.sum("shares").alias("total_shares"))
    ranked = rank_within(per, ["symbol"], [F.desc("total_shares"), F.asc("fund_code")], k)
    return ranked.select("symbol", F.col("rank").cast("int"), "fund_code", "total_shares")


def top_investor_timeline(trades: DataFrame, symbols: list[str] | None = None,
                          k: int = 3) -> DataFrame:
    """Quarterly buying and selling of each (chosen) symbol's top k funds in it.

    One aggregation per (symbol, fund, quarter) feeds both the ranking (summed per
    symbol and fund) and the timeline, so the trades are read once."""
    if symbols is not None:
        trades = trades.where(F.col("symbol").isin(list(symbols)))
    per_quarter = trades.groupBy("symbol", "fund_code", *QUARTER_KEYS).agg(*side_sums())
    totals = (per_quarter.groupBy("symbol", "fund_code")
              .agg(F.sum(F.col("bought") + F.col("sold")).alias("total_shares")))
    top = rank_within(totals, ["symbol"], [F.desc("total_shares"), F.asc("fund_code")], k)
    return per_quarter.join(top.select("symbol", "fund_code"), ["symbol", "fund_code"],
                            "left_semi")


def with_company(trades: DataFrame, companies: DataFrame) -> DataFrame:
    """Left join of trades to the symbol's company version; unmatched trades stay.

    The lookup has one row per symbol. Adaptive execution broadcasts it when the
    measured side is small and otherwise keeps a sort-merge join, splitting the
    partition of a hot symbol.
    """
    return trades.join(companies, "symbol", "left")


def company_sums(trades: DataFrame, companies: DataFrame, *keys: str) -> DataFrame:
    """Shares summed per symbol and ``keys``, with the symbol's company.

    Summing first leaves the join one row per key instead of one per trade."""
    sums = trades.groupBy("symbol", *keys).agg(F.sum("shares").alias("shares"))
    return with_company(sums, companies)


def industry_activity(trades: DataFrame, companies: DataFrame) -> DataFrame:
    """Buying and selling per sector and sub-industry, with distinct funds; unmatched
    symbols form the NULL group."""
    return (company_sums(trades, companies, "fund_code", "transaction_type")
            .groupBy("industry", "sub_industry")
            .agg(*side_sums(), F.count_distinct("fund_code").alias("n_funds"))
            .select("industry", "sub_industry", "bought", "sold",
                    (F.col("bought") + F.col("sold")).alias("total_shares"), "n_funds"))


def sector_quarter_trend(trades: DataFrame, companies: DataFrame) -> DataFrame:
    """Shares and funds per sector and quarter, and the sector's share of the quarter's
    shares."""
    per = (company_sums(trades, companies, "fund_code", *QUARTER_KEYS)
           .groupBy("industry", *QUARTER_KEYS)
           .agg(F.sum("shares").alias("total_shares"),
                F.count_distinct("fund_code").alias("n_funds")))
    quarter_total = F.sum("total_shares").over(Window.partitionBy(*QUARTER_KEYS))
    return per.withColumn(
        "share_of_quarter",
        F.when(quarter_total != 0, F.col("total_shares") / quarter_total))


def fund_industry_focus(trades: DataFrame, companies: DataFrame) -> DataFrame:
    """Shares per fund and sector, the fraction of the fund's total and the rank within the
    fund."""
    per = (company_sums(trades, companies, "fund_code")
           .groupBy("fund_code", "industry").agg(F.sum("shares").alias("total_shares")))
    fund_total = F.sum("total_shares").over(Window.partitionBy("fund_code"))
    ranked = rank_within(per, ["fund_code"],
                          [F.desc("total_shares"), F.asc_nulls_last("industry")], None)
    return ranked.select(
        "fund_code", "industry", "total_shares",
        F.when(fund_total != 0, F.col("total_shares") / fund_total).alias("fraction"),
        F.col("rank").cast("int"))


def sub_industry_leaders(trades: DataFrame, companies: DataFrame, k: int = 3) -> DataFrame:
    """The k funds trading the most shares in each sector and sub-industry."""
    per = (company_sums(trades, companies, "fund_code")
           .groupBy("industry", "sub_industry", "fund_code")
           .agg(F.sum("shares").alias("total_shares")))
    ranked = rank_within(per, ["industry", "sub_industry"],
                          [F.desc("total_shares"), F.asc("fund_code")], k)
    return ranked.select("industry", "sub_industry", F.col("rank").cast("int"),
                         "fund_code", "total_shares")


def enriched_activity(trades: DataFrame, names: DataFrame, companies: DataFrame) -> DataFrame:
    """Each valid trade with its fund's display name and its company's name and sectors."""
    return (with_company(trades, companies).join(names, "fund_code", "left")
            .select("symbol", "share_change", "transaction_type", "quarter", "year",
                    "fund_code", "fund", "name", "industry", "sub_industry"))


def orphan_trades(trades: DataFrame, funds: DataFrame, companies: DataFrame) -> DataFrame:
    """Fund codes with no fund and symbols with no company, with rows and shares.

    The fact is first aggregated per value, so the anti joins compare one row per
    distinct code or symbol against the dimension keys.
    """
    fund_ids = funds.where(F.col("id").isNotNull()).select(F.col("id").alias("value")).distinct()
    symbols = companies.select(F.col("symbol").alias("value")).distinct()

    def side(kind: str, col: str, keys: DataFrame) -> DataFrame:
        per = trades.groupBy(F.col(col).alias("value")).agg(
            F.count(F.lit(1)).alias("n_rows"), F.sum("shares").alias("total_shares"))
        return (per.join(keys, "value", "left_anti")
                .select(F.lit(kind).alias("kind"), "value", "n_rows", "total_shares"))

    return side("fund", "fund_code", fund_ids).unionByName(side("symbol", "symbol", symbols))


def activity_pivot(trades: DataFrame) -> DataFrame:
    """Fund-by-quarter grid of total shares, one ``YYYYQn`` column per quarter present.

    The quarter labels are the distinct calendar quarters of the data: a small,
    bounded list (four per year) that Spark's pivot needs up front.
    """
    label = F.format_string("%04dQ%d", F.col("year"), F.col("quarter"))
    labelled = trades.select("fund_code", label.alias("q"), "shares")
    quarters = sorted(r.q for r in labelled.select("q").distinct().collect())
    return labelled.groupBy("fund_code").pivot("q", quarters).agg(F.sum("shares"))


def sector_rotation(trades: DataFrame, companies: DataFrame) -> DataFrame:
    """How each fund's trading shifts between sectors from one quarter to the next.

    Per fund, quarter and sector: the sector's share of the fund's shares that quarter,
    the same share in the preceding calendar quarter (0 when the fund traded then but
    not in this sector, NULL when the fund did not trade then), and the shift. A sector that
    the fund left since the preceding quarter has a row with 0 shares, so a fund's shifts in
    a quarter sum to 0.

    The fact is aggregated once to (fund, quarter, sector) and hash-partitioned by fund;
    the three windows (fund and quarter, fund and sector, fund) all cluster on the fund,
    so they run on that one partitioning. A fund holds at most quarters x sectors rows
    here, however many trades it made.
    """
    per = (company_sums(trades, companies, "fund_code", *QUARTER_KEYS)
           .withColumn("qidx", quarter_index())
           .groupBy("fund_code", "qidx", "industry").agg(F.sum("shares").alias("s"))
           .repartition("fund_code"))
    both = F.array(F.struct("qidx", "s", F.lit(True).alias("traded")),
                   F.struct((F.col("qidx") + 1).alias("qidx"),
                            F.lit(0).cast("long").alias("s"), F.lit(False).alias("traded")))
    per = (per.select("fund_code", "industry", F.inline(both))
           .groupBy("fund_code", "qidx", "industry")
           .agg(F.sum("s").alias("s"), F.max("traded").alias("traded")))
    quarter = Window.partitionBy("fund_code", "qidx")
    shares = (per.withColumn("t", F.sum("s").over(quarter))
              .withColumn("active", F.max("traded").over(quarter))
              .withColumn("share", F.when(F.col("t") > 0, F.col("s") / F.col("t"))))
    prev = F.max("share").over(
        Window.partitionBy("fund_code", "industry").orderBy("qidx").rangeBetween(-1, -1))
    prev_total = F.max("t").over(
        Window.partitionBy("fund_code").orderBy("qidx").rangeBetween(-1, -1))
    out = shares.withColumn("prev", prev).withColumn("prev_total", prev_total)
    prev_share = (F.when(F.coalesce(F.col("prev_total"), F.lit(0)) == 0,
                         F.lit(None).cast("double"))
                  .otherwise(F.coalesce("prev", F.lit(0.0))))
    return out.where("active").select(
        "fund_code", F.floor(F.col("qidx") / 4).cast("int").alias("year"),
        (F.col("qidx") % 4 + 1).cast("int").alias("quarter"), "industry",
        F.col("s").alias("total_shares"), F.col("share").alias("share_of_quarter"),
        prev_share.alias("prev_share"),
        (F.col("share") - prev_share).alias("shift"))
