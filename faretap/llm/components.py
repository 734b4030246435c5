"""Connected components of a graph too large for one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faretap.llm.common import materialise


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b), where a component
    is named after its smallest node.

    Every node takes the smallest label among itself and its neighbours, then
    the label of that label, so labels travel twice as far in each round.
    Minima combine before the shuffle, and each round is written out, so a node
    with very many edges is never gathered in one task. Self-loops and repeated
    edges are harmless; an empty table gives an empty result.
    """
    both = materialise(
        edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))), "edges")
    labels = both.groupBy("a").agg(F.min("b").alias("low")).select(
        F.col("a").alias("node"), F.least("a", "low").alias("component"))
    labels = materialise(labels, "labels")
    while True:
        offers = both.join(labels, F.col("a") == F.col("node")).select(F.col("b").alias("node"), "component")
        lowest = offers.union(labels).groupBy("node").agg(F.min("component").alias("component"))
        lowest = materialise(lowest, "labels")
        up = lowest.select(F.col("node").alias("__at"), F.col("component").alias("__up"))
        jumped = lowest.join(up, F.col("component") == F.col("__at")).select(
            "node", F.least("component", "__up").alias("component"))
        jumped = materialise(jumped, "labels")
        old = labels.select("node", F.col("component").alias("__old"))
        changed = jumped.join(old, "node").where("component != __old")
        labels = jumped
        if changed.isEmpty():
            return labels
