"""Similarity between funds' symbol sets and co-occurrence of symbols in baskets.

Neither job lists the pairs of funds that share a popular symbol:

* similar fund pairs come from MinHash locality-sensitive hashing. Each fund's symbol set
  gets ``bands * rows`` min-hashes; funds whose signatures agree on a whole band share a
  bucket and become candidates; each candidate's Jaccard similarity is then computed
  exactly from the two sets and filtered on the threshold. The chance that a pair with
  similarity J shares a bucket is ``1 - (1 - J**rows)**bands``; bands and rows follow from
  the threshold, so that a pair just at it is missed once in a thousand.
* co-traded symbol pairs count support per pair the Apriori way: a pair can reach the
  minimum support only if both symbols do, so baskets are first cut to frequent symbols,
  and pairs are formed inside a basket (one fund's quarter, bounded by the symbols it
  traded), never inside a symbol. A very large basket is a skewed key of the basket
  self-join, which adaptive execution splits across tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_HASHES = 100
MISSED = 0.001


def band_shape(threshold: float) -> tuple[int, int]:
    """(bands, rows): the longest bands that miss a pair at ``threshold`` with a probability of
    at most ``MISSED``, using up to ``MAX_HASHES`` hashes; single rows where none do."""
    rows = 1
    while True:
        match = min(threshold ** rows, 1 - MISSED)
        bands = math.ceil(math.log(MISSED) / math.log1p(-match))
        if rows > 1 and (bands * rows > MAX_HASHES or rows > 10):
            return shape
        shape = bands, rows
        rows += 1


def fund_symbol_sets(trades: DataFrame) -> DataFrame:
    """Distinct (fund_code, symbol) pairs of the trades."""
    return trades.select("fund_code", "symbol").distinct()


def minhash_signatures(pairs: DataFrame, n_hashes: int, seed: int = 17) -> DataFrame:
    """fund_code -> array of ``n_hashes`` min-hashes of its symbols."""
    hashes = [F.xxhash64(F.lit(seed + i), F.col("symbol")) for i in range(n_hashes)]
    return (pairs.select("fund_code", *[h.alias(f"h{i}") for i, h in enumerate(hashes)])
            .groupBy("fund_code")
            .agg(F.array(*[F.min(f"h{i}") for i in range(n_hashes)]).alias("sig")))


def similar_fund_pairs(trades: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Fund pairs (fund_a < fund_b) whose symbol sets have Jaccard >= ``threshold``,
    found by MinHash LSH; ``est_jaccard`` is the exact similarity of the pair."""
    bands, rows = band_shape(threshold)
    pairs = fund_symbol_sets(trades)
    sigs = minhash_signatures(pairs, bands * rows)
    buckets = sigs.select(
        "fund_code",
        F.posexplode(F.array(*[F.xxhash64(F.slice("sig", b * rows + 1, rows))
                               for b in range(bands)])).alias("band", "bucket"))
    a = buckets.select(F.col("fund_code").alias("fund_a"), "band", "bucket")
    b = buckets.select(F.col("fund_code").alias("fund_b"), "band", "bucket")
    candidates = (a.join(b, ["band", "bucket"]).where(F.col("fund_a") < F.col("fund_b"))
                  .select("fund_a", "fund_b").distinct())
    sets = pairs.groupBy("fund_code").agg(F.array_sort(F.collect_set("symbol")).alias("s"))
    sa = sets.select(F.col("fund_code").alias("fund_a"), F.col("s").alias("sa"))
    sb = sets.select(F.col("fund_code").alias("fund_b"), F.col("s").alias("sb"))
    inter = F.size(F.array_intersect("sa", "sb"))
    scored = (candidates.join(sa, "fund_a").join(sb, "fund_b")
              .select("fund_a", "fund_b",
                      (inter / (F.size("sa") + F.size("sb") - inter)).alias("est_jaccard")))
    return scored.where(F.col("est_jaccard") >= threshold)


def co_traded_symbols(trades: DataFrame, min_support: int = 25) -> DataFrame:
    """Symbol pairs found together in at least ``min_support`` baskets, a basket being
    the distinct symbols of one fund's quarter; with confidence both ways."""
    baskets = trades.select("fund_code", "year", "quarter", "symbol").distinct()
    basket_keys = ["fund_code", "year", "quarter"]
    support1 = baskets.groupBy("symbol").agg(F.count(F.lit(1)).alias("n"))
    frequent = support1.where(F.col("n") >= min_support)
    kept = baskets.join(frequent.select("symbol"), "symbol", "left_semi")
    a = kept.select(*basket_keys, F.col("symbol").alias("symbol_a"))
    b = kept.select(*basket_keys, F.col("symbol").alias("symbol_b"))
    pair_support = (a.join(b, basket_keys).where(F.col("symbol_a") < F.col("symbol_b"))
                    .groupBy("symbol_a", "symbol_b").agg(F.count(F.lit(1)).alias("support"))
                    .where(F.col("support") >= min_support))
    na = frequent.select(F.col("symbol").alias("symbol_a"), F.col("n").alias("na"))
    nb = frequent.select(F.col("symbol").alias("symbol_b"), F.col("n").alias("nb"))
    return (pair_support.join(na, "symbol_a").join(nb, "symbol_b")
            .select("symbol_a", "symbol_b", "support",
                    (F.col("support") / F.col("na")).alias("conf_a_b"),
                    (F.col("support") / F.col("nb")).alias("conf_b_a")))
