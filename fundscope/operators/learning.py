"""Learned views of the trade fact: fund styles, next-quarter direction, missing sectors.

Features are built with DataFrame aggregates and windows; fitting uses Spark ML's
distributed estimators (k-means, logistic regression), whose model state is small
(k centres, one weight per feature) whatever the number of rows.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.trades import quarter_index
from .ids import assign_ids
from .reports import company_sums, fund_quarter_net

UNKNOWN_SECTOR = "(unknown)"


def sector_mix(trades: DataFrame, companies: DataFrame) -> tuple[DataFrame, list[str]]:
    """Per fund, the fraction of its shares in each sector (one column per sector).

    The sector list is the distinct sectors of the company lookup plus one for symbols
    without a sector: a small, bounded set that the pivot needs up front, read from the
    lookup rather than from the trades."""
    per = (company_sums(trades, companies, "fund_code")
           .withColumn("sector", F.coalesce("industry", F.lit(UNKNOWN_SECTOR)))
           .groupBy("fund_code", "sector").agg(F.sum("shares").alias("s")))
    known = companies.select(F.coalesce("industry", F.lit(UNKNOWN_SECTOR)).alias("sector"))
    sectors = sorted({r.sector for r in known.distinct().collect()} | {UNKNOWN_SECTOR})
    total = F.sum("s").over(Window.partitionBy("fund_code"))
    frac = per.withColumn("f", F.when(total > 0, F.col("s") / total).otherwise(F.lit(0.0)))
    mix = frac.groupBy("fund_code").pivot("sector", sectors).agg(F.first("f")).fillna(0.0)
    return mix, sectors


def fund_style_clusters(trades: DataFrame, companies: DataFrame, k: int = 5,
                        seed: int = 7) -> DataFrame:
    """Cluster funds by sector mix with k-means.

    Returns fund_code, style (cluster id), style_size (funds in the style), lead_sector
    (the sector with the largest weight in the style's centre) and the fund's own
    top_sector with its weight.
    """
    mix, sectors = sector_mix(trades, companies)
    slots = [f"s{i}" for i in range(len(sectors))]
    renamed = mix.select("fund_code", *[F.col(f"`{s}`").alias(c)
                                        for s, c in zip(sectors, slots)])
    features = (VectorAssembler(inputCols=slots, outputCol="features").transform(renamed)
                .checkpoint(eager=True))
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="style").fit(features)
    centres = model.clusterCenters()
    lead = F.create_map(*[x for i, c in enumerate(centres)
                          for x in (F.lit(i), F.lit(sectors[int(c.argmax())]))])
    assigned = model.transform(features).withColumn("w", vector_to_array("features"))
    top_i = F.array_position(F.col("w"), F.array_max("w")) - 1
    names = F.array(*[F.lit(s) for s in sectors])
    sizes = assigned.groupBy("style").agg(F.count(F.lit(1)).alias("style_size"))
    return (assigned.join(sizes, "style")
            .select("fund_code", F.col("style").cast("int"), "style_size",
                    lead[F.col("style")].alias("lead_sector"),
                    F.get(names, top_i.cast("int")).alias("top_sector"),
                    F.array_max("w").alias("top_weight")))


def direction_features(trades: DataFrame) -> DataFrame:
    """One row per fund, symbol and traded quarter with features known at that quarter
    and the label: whether the pair's next traded quarter is a net buy. Rows whose next
    quarter bought as much as it sold have no direction to learn and are left out."""
    net = fund_quarter_net(trades, ("fund_code", "symbol"))
    pair = Window.partitionBy("fund_code", "symbol").orderBy("qidx")
    past = pair.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    crowd = (net.groupBy("symbol", "qidx")
             .agg(F.avg((F.col("net_shares") > 0).cast("double")).alias("crowd_buy")))
    fund_q = (net.groupBy("fund_code", "qidx")
              .agg(F.avg((F.col("net_shares") > 0).cast("double")).alias("fund_buy")))
    return (net.join(crowd, ["symbol", "qidx"]).join(fund_q, ["fund_code", "qidx"])
            .withColumn("buy_now", (F.col("net_shares") > 0).cast("double"))
            .withColumn("buy_rate", F.avg("buy_now").over(past))
            .withColumn("n_seen", F.count(F.lit(1)).over(past).cast("double"))
            .withColumn("log_size", F.log1p(F.abs("net_shares").cast("double")))
            .withColumn("next_qidx", F.lead("qidx").over(pair))
            .withColumn("next_net", F.lead("net_shares").over(pair))
            .withColumn("label", F.when(F.col("next_net").isNotNull(),
                                        (F.col("next_net") > 0).cast("double")))
            .where("next_net IS NULL OR next_net <> 0"))


DIRECTION_FEATURES = ["buy_now", "buy_rate", "n_seen", "log_size", "crowd_buy", "fund_buy"]


def next_quarter_direction(trades: DataFrame, train_fraction: float = 0.8) -> DataFrame:
    """Predict, for each fund and symbol, whether its next traded quarter is a net buy.

    Rows whose next quarter falls in the first ``train_fraction`` of the calendar
    quarters train a logistic regression; later labelled rows are the held-out test;
    each pair's last quarter (no next trade yet) gets a forecast. Without rows to train on,
    every pair is expected to go on as it did.
    """
    feats = direction_features(trades)
    low, high = trades.agg(F.min(quarter_index()), F.max(quarter_index())).first()
    cutoff = 0 if low is None else low + int((high - low) * train_fraction)
    split = (F.when(F.col("label").isNull(), F.lit("forecast"))
             .when(F.col("next_qidx") <= cutoff, F.lit("train"))
             .otherwise(F.lit("test")))
    data = VectorAssembler(inputCols=DIRECTION_FEATURES, outputCol="features").transform(
        feats.withColumn("split", split)).checkpoint(eager=True)
    train = data.where(F.col("split") == "train").persist()
    if train.isEmpty():
        scored = (data.withColumn("prediction", F.col("buy_now"))
                  .withColumn("probability", F.array(1 - F.col("buy_rate"), F.col("buy_rate"))))
        p_buy = F.col("probability")[1]
    else:
        scored = LogisticRegression(featuresCol="features", labelCol="label", maxIter=25,
                                    regParam=0.01).fit(train).transform(data)
        p_buy = vector_to_array("probability")[1]
    train.unpersist()
    return scored.select(
        "fund_code", "symbol",
        F.floor(F.col("qidx") / 4).cast("int").alias("year"),
        (F.col("qidx") % 4 + 1).cast("int").alias("quarter"),
        "split",
        F.when(F.col("label") == 1.0, "buy").when(F.col("label") == 0.0, "sell")
        .alias("actual"),
        F.when(F.col("prediction") == 1.0, "buy").otherwise("sell").alias("predicted"),
        p_buy.alias("p_buy"))


def symbol_sector_scores(trades: DataFrame, labelled: DataFrame) -> DataFrame:
    """Per symbol and sector: the weighted vote of the funds trading the symbol.

    A fund's profile is the fraction of its shares in each sector over ``labelled``
    symbols (symbol, industry); a symbol's vote is the share-weighted average profile of
    its funds. Everything is a join on fund or symbol followed by an aggregate."""
    per = trades.groupBy("fund_code", "symbol").agg(F.sum("shares").alias("s"))
    known = per.join(labelled, "symbol")
    prof = known.groupBy("fund_code", "industry").agg(F.sum("s").alias("fs"))
    prof = prof.withColumn(
        "p", F.col("fs") / F.sum("fs").over(Window.partitionBy("fund_code")))
    totals = per.groupBy("symbol").agg(F.sum("s").alias("st"))
    weight = per.join(totals, "symbol").withColumn("w", F.col("s") / F.col("st"))
    return (weight.join(prof.select("fund_code", "industry", "p"), "fund_code")
            .groupBy("symbol", "industry").agg(F.sum(F.col("w") * F.col("p")).alias("score")))


def best_sector(scores: DataFrame) -> DataFrame:
    """Per symbol, the highest-scoring sector (ties by name) and its share of the scores."""
    best = F.min_by(F.struct("industry", "score"),
                    F.struct(F.negative("score"), F.col("industry")))
    return (scores.groupBy("symbol")
            .agg(best.alias("b"), F.sum("score").alias("total"))
            .select("symbol", F.col("b.industry").alias("industry"),
                    (F.col("b.score") / F.col("total")).alias("confidence")))


def symbol_sector_backfill(trades: DataFrame, companies: DataFrame,
                           holdout: float = 0.2, seed: int = 11) -> DataFrame:
    """Likely sector of traded symbols with no known sector, with held-out checks.

    Symbols with a known sector are split by a hash of the symbol: most train the fund
    profiles, the rest are scored as if unknown (``split`` = test, with ``actual``).
    Symbols without a sector get ``split`` = backfill.
    """
    traded = trades.select("symbol").distinct()
    known = companies.where(F.col("industry").isNotNull()).select("symbol", "industry")
    bucket = F.pmod(F.xxhash64(F.lit(seed), "symbol"), F.lit(1000)) < int(holdout * 1000)
    labelled = known.join(traded, "symbol", "left_semi").withColumn("held", bucket)
    train = labelled.where(~F.col("held")).select("symbol", "industry")
    preds = best_sector(symbol_sector_scores(trades, train))
    targets = (traded.join(known, "symbol", "left")
               .join(labelled.select("symbol", "held"), "symbol", "left")
               .where(F.col("industry").isNull() | F.col("held"))
               .select("symbol", F.col("industry").alias("actual"),
                       F.when(F.col("industry").isNull(), "backfill").otherwise("test")
                       .alias("split")))
    return (targets.join(preds, "symbol", "left")
            .select("symbol", "split", F.col("industry").alias("predicted_industry"),
                    "confidence", "actual"))


def stock_suggestions(trades: DataFrame, lists: DataFrame, k: int = 10, rank: int = 16,
                      seed: int = 5) -> DataFrame:
    """The ``k`` stocks that suit each list of stocks best, without those already on it.

    ``lists`` has ``owner`` and ``symbol``. Funds teach the taste: a fund prefers the stocks it
    bought, the more so the more quarters it bought them in. A factorisation of these preferences
    gives funds and stocks a few traits each; every list is fitted along as one more buyer. A
    list without any known stock gets no suggestions. Returns owner, rank, symbol and score."""
    bought = (trades.where(F.col("transaction_type") == "buy")
              .groupBy("fund_code", "symbol")
              .agg(F.count_distinct(quarter_index()).cast("float").alias("weight")))
    symbols = assign_ids(bought.select("symbol").distinct(), ["symbol"], "item")
    owned = lists.select("owner", "symbol").distinct().withColumn("weight", F.lit(1.0))
    buyers = (bought.select(F.lit(False).alias("asks"), F.col("fund_code").alias("buyer"),
                            "symbol", "weight")
              .unionByName(owned.select(F.lit(True).alias("asks"), F.col("owner").alias("buyer"),
                                        "symbol", "weight")))
    users = assign_ids(buyers.select("asks", "buyer").distinct(), ["asks", "buyer"], "user")
    ratings = (buyers.join(symbols, "symbol").join(users, ["asks", "buyer"])
               .select(F.col("user").cast("int"), F.col("item").cast("int"), "weight", "asks")
               .checkpoint())
    asking = ratings.where("asks").select("user", "item")
    if asking.isEmpty():
        return trades.sparkSession.createDataFrame(
            [], "owner string, rank int, symbol string, score float")
    model = ALS(rank=rank, maxIter=10, regParam=0.1, alpha=10.0, implicitPrefs=True, seed=seed,
                userCol="user", itemCol="item", ratingCol="weight").fit(ratings)
    longest = asking.groupBy("user").count().agg(F.max("count")).first()[0]
    found = (model.recommendForUserSubset(asking.select("user").distinct(), k + longest)
             .select("user", F.inline("recommendations"))
             .join(asking, ["user", "item"], "left_anti"))
    order = Window.partitionBy("user").orderBy(F.desc("rating"), "item")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .join(symbols, "item").join(users.where("asks"), "user")
            .select(F.col("buyer").alias("owner"), "rank", "symbol",
                    F.col("rating").alias("score")))
