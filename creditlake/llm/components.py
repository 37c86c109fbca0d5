"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links`` (columns ``a`` and ``b``, of type bigint); root: its component's smallest node.

    Every round gives a node the smallest label among its neighbours' and then its label's own label,
    so paths shorten by half; it ends when nothing changes.  A round's labels are checkpointed.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("root")).checkpoint()
    while True:
        near = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near"))
        hooked = labels.join(near, "node").select("node", F.col("root").alias("old"), F.least("root", "near").alias("root"))
        parent = labels.select(F.col("node").alias("root"), F.col("root").alias("above"))
        jumped = hooked.join(parent, "root", "left").select("node", "old", F.least("root", "above").alias("root")).checkpoint()
        if jumped.filter("root <> old").isEmpty():
            return jumped.select("node", "root")
        labels = jumped.select("node", "root")
