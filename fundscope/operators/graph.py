"""Connected components of funds linked through shared (symbol, quarter) trading.

Two funds are linked when both traded the same symbol in the same quarter. Listing those
fund pairs would be quadratic in the funds of a popular symbol, so the graph is kept
bipartite -- funds on one side, (symbol, quarter) groups on the other -- and labels
propagate along fund-group edges only:

    group label = min(label of its funds);  fund label = min(own, labels of its groups)

Both steps are hash aggregates (map-side combined, so a group traded by every fund costs
one partial row per partition). Each round also jumps every fund to its candidate's own
label (pointer jumping), so chains collapse in about log(diameter) rounds, and labels
converge to the smallest fund code of each component. Each round's labels are
checkpointed to the shared checkpoint folder to cut lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir


def fund_group_edges(trades: DataFrame) -> DataFrame:
    """Distinct (fund_code, group) edges with group = (symbol, year, quarter)."""
    return (trades.select("fund_code", F.struct("symbol", "year", "quarter").alias("grp"))
            .distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """fund_code -> component (smallest fund code reachable) for a fund/group edge list."""
    checkpoint_dir(edges.sparkSession)
    edges = edges.checkpoint(eager=True)
    labels = (edges.select("fund_code").distinct()
              .withColumn("label", F.col("fund_code")).checkpoint(eager=True))
    while True:
        group_label = (edges.join(labels, "fund_code")
                       .groupBy("grp").agg(F.min("label").alias("glabel")))
        proposed = (edges.join(group_label, "grp")
                    .groupBy("fund_code").agg(F.min("glabel").alias("proposed")))
        candidate = (labels.join(proposed, "fund_code", "left")
                     .select("fund_code", F.col("label").alias("old"),
                             F.least("label", F.coalesce("proposed", "label")).alias("cand")))
        # Pointer jumping: take the candidate fund's own label, which is never larger,
        # so long chains shrink by half each round instead of by one hop.
        jumped = labels.select(F.col("fund_code").alias("cand"), F.col("label").alias("via"))
        new = (candidate.join(jumped, "cand", "left")
               .select("fund_code", F.least("cand", F.coalesce("via", "cand")).alias("label"),
                       "old")
               .withColumn("changed", F.col("label") < F.col("old"))
               .drop("old")
               .checkpoint(eager=True))
        labels = new.drop("changed")
        if new.where("changed").isEmpty():
            break
    return labels


def component_table(labels: DataFrame) -> DataFrame:
    """fund_code, component, component_size."""
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return (labels.join(sizes, "label")
            .select("fund_code", F.col("label").alias("component"), "component_size"))
