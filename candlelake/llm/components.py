"""Connected components of a graph that no single machine needs to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlelake.llm.common import written


def connected(pairs: DataFrame) -> DataFrame:
    """Give every node of the undirected ``pairs`` (a, b: long) the label of its component.

    Each step maps every node to the one of itself and its neighbours that comes first in
    an order drawn anew by hashing, and replaces the nodes in the pairs by what they were
    mapped to. Random orders shrink chains as fast as stars, so the steps grow with the
    logarithm of the largest component. Each step is written to the shared folder.
    """
    labels, edges, step = None, written(pairs, "links"), 0
    while labels is None or not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        order = lambda c: F.struct(F.xxhash64(F.lit(step), c), F.col(c).alias("to"))
        moved = written(both.groupBy("a").agg(F.least(order("a"), F.min(order("b")))["to"].alias("to"))
                        .withColumnRenamed("a", "from"), "moved")
        if labels is None:
            labels = moved.select(F.col("from").alias("node"), F.col("to").alias("label"))
        else:
            labels = labels.join(moved, F.col("label") == F.col("from"), "left").select(
                "node", F.coalesce("to", "label").alias("label"))
        labels = written(labels, "labels")
        edges = written(
            edges.join(moved, F.col("a") == F.col("from")).select(F.col("to").alias("a"), "b")
            .join(moved, F.col("b") == F.col("from")).select("a", F.col("to").alias("b"))
            .where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
        step += 1
    return labels
