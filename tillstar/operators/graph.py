"""Connected components of a bipartite id-attribute graph, with DataFrame joins.

Each node starts with its own id as label.  Every round, an attribute takes
the smallest label of its nodes, a node takes the smallest label of its
attributes, and labels jump once along the label chain (a node takes its
label's label), which roughly halves the remaining distance.  Rounds repeat
until no label changes.  All steps are aggregations and joins on the
executors; each round's labels are checkpointed to the shared checkpoint
folder so the lineage stays short and a lost executor recomputes one round.
A hot attribute (one e-mail shared by many ids) is a plain grouping key: its
minimum is partially aggregated before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.session import shared_root


def connected_components(links: DataFrame, node: str, attribute: str, max_rounds: int = 100) -> DataFrame:
    """Label every node of ``links(node, attribute)`` with the smallest node of its component.

    Returns ``node`` and ``group_id``.  Raises ``RuntimeError`` when labels
    still change after ``max_rounds`` rounds, rather than return groups that
    are not final.
    """
    spark = links.sparkSession
    shared_root(spark)
    edges = links.select(F.col(node).alias("n"), F.col(attribute).alias("a")).distinct().checkpoint()
    labels = edges.select("n").distinct().withColumn("label", F.col("n")).checkpoint()
    for _ in range(max_rounds):
        attr_min = edges.join(labels, "n").groupBy("a").agg(F.min("label").alias("alabel"))
        proposal = edges.join(attr_min, "a").groupBy("n").agg(F.min("alabel").alias("plabel"))
        step = labels.join(proposal, "n", "left").select(
            "n", F.least("label", F.coalesce("plabel", "label")).alias("label"))
        jumped = step.alias("s").join(step.alias("t"), F.col("s.label") == F.col("t.n"), "left").select(
            F.col("s.n").alias("n"), F.least(F.col("s.label"), F.coalesce(F.col("t.label"), F.col("s.label"))).alias("label"))
        new_labels = jumped.checkpoint()
        changed = new_labels.join(labels.withColumnRenamed("label", "old"), "n").where(
            F.col("label") != F.col("old")).limit(1).count()
        labels = new_labels
        if changed == 0:
            break
    else:
        raise RuntimeError(f"connected components did not settle within {max_rounds} rounds")
    return labels.select(F.col("n").alias(node), F.col("label").alias("group_id"))
