"""Connected components of an undirected graph held as an edge DataFrame.

Each round every node takes the smallest label among itself and its
neighbours, then jumps to the label of its label (pointer jumping), which
shortens long chains quickly. Rounds are joins and aggregations, so no
component has to fit in one task; the labels are checkpointed each round to
keep the plan short. It ends with the first round that changes no label,
however many rounds the graph needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component) where component is the smallest node id of its component."""
    ends = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).filter("a is not null and b is not null")
    both = ends.unionByName(ends.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    labels = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("label")).select(
        F.col("a").alias("node"), "label"
    ).checkpoint()
    while True:
        around = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy("a").agg(F.min("label").alias("m"))
        step = labels.join(around.withColumnRenamed("a", "node"), "node").select(
            "node", F.col("label").alias("old"), F.least("label", "m").alias("label")
        )
        target = step.select(F.col("node").alias("t"), F.col("label").alias("jump"))
        jumped = step.join(target, F.col("label") == F.col("t")).select(
            "node", "old", F.least("label", "jump").alias("label")
        ).checkpoint()
        labels = jumped.select("node", "label")
        if jumped.filter("label != old").isEmpty():
            return labels.withColumnRenamed("label", "component")
