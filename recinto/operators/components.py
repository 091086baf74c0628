"""Connected components of a bipartite node-key graph, as iterated DataFrame joins.

Nodes that share a key are linked. Instead of emitting every pair of nodes
under a key (quadratic in the key's size), each node keeps a label, each
key takes the smallest label of its nodes (a map-side combined min), and
each node takes the smallest label of its keys. A shortcut step then gives
each node the label of its label's node, which roughly halves the
remaining distance per round. Labels only decrease, and the loop stops
when a round changes none; at that point every component carries its
smallest node. Each round is written to the shared checkpoint folder,
so the lineage stays one round deep and a lost executor costs one round.

All joins are sort-merge joins. Broadcasts would collect a table in each round
on Spark's driver, whose memory would then have to grow with the graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recinto.session import stage


def connected_components(edges: DataFrame, node: str = "node", key: str = "key", max_rounds: int | None = None) -> DataFrame:
    """(node, key) edges -> (node, label): label is the smallest node of the component.

    Nodes must be comparable (any orderable type, structs included). Every
    node of ``edges`` gets a row. ``max_rounds`` only guards against a bug:
    exceeding it raises instead of returning a partial answer.
    """
    e = stage(edges.select(F.col(node).alias("node"), F.col(key).alias("key")).distinct(), "components-edges")
    labels = stage(e.select("node").distinct().withColumn("label", F.col("node")), "components-labels")
    rounds = 0
    while True:
        rounds += 1
        key_label = e.join(labels.hint("merge"), "node").groupBy("key").agg(F.min("label").alias("klabel"))
        via_keys = e.join(key_label.hint("merge"), "key").groupBy("node").agg(F.min("klabel").alias("nlabel"))
        # The old label rides along, so the round's change count reads the staged copy only.
        stepped = labels.join(via_keys.hint("merge"), "node", "left").select(
            "node", F.col("label").alias("old"), F.least("label", "nlabel").alias("label")
        )
        hop = stepped.select(F.col("node").alias("target"), F.col("label").alias("target_label"))
        compared = stepped.join(hop.hint("merge"), stepped["label"] == hop["target"], "left").select(
            "node", F.least(F.col("label"), F.col("target_label")).alias("label"), "old"
        ).select("node", "label", (F.col("label") != F.col("old")).alias("changed"))
        new_labels = stage(compared, "components-labels")
        changed = new_labels.where(F.col("changed")).limit(1).count()
        new_labels = new_labels.select("node", "label")
        labels = new_labels
        if changed == 0:
            return labels
        if max_rounds is not None and rounds >= max_rounds:
            raise RuntimeError(f"connected components did not settle in {max_rounds} rounds")
