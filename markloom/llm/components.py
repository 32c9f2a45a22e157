"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node reachable from each node of ``links`` (a, b).

    Every round gives each node the smallest label among its neighbours, then
    the label of that label.  Labels only decrease and always name a node of
    the same component, so the loop ends with the component's minimum; the
    jump makes long chains settle in about the logarithm of their length.
    Both directions of a link are aggregated before they are shuffled, so a
    node with very many links is combined early.  Each round is written to
    the shared checkpoint folder.
    """
    both = (
        links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        .distinct().checkpoint(eager=True)
    )
    labels = both.groupBy("a").agg(F.min("b").alias("m")).select(
        F.col("a").alias("node"), F.least("a", "m").alias("label")
    ).checkpoint(eager=True)
    while True:
        offered = (
            both.join(labels, both["b"] == labels["node"])
            .groupBy("a").agg(F.min("label").alias("offer"))
        )
        nearer = labels.join(offered, labels["node"] == offered["a"], "left").select(
            "node", F.col("label").alias("old"),
            F.least("label", F.coalesce("offer", "label")).alias("label"),
        )
        targets = labels.select(F.col("node").alias("label"), F.col("label").alias("jump"))
        updated = nearer.join(targets, "label", "left").select(
            "node", F.least("label", F.coalesce("jump", "label")).alias("label"), "old"
        ).checkpoint(eager=True)
        moved = updated.filter("label < old").limit(1).count()
        labels = updated.select("node", "label")
        if not moved:
            return labels.withColumnRenamed("label", "component")
