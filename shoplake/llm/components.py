"""Connected components of links between documents, computed by Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from shoplake.operators.joins import materialize, materialize_counted


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) of every node in ``links`` (``a``, ``b``).

    In each round a node takes the smallest label among its neighbours' and its own label's
    label, so labels travel ever longer ways; the rounds grow with the logarithm of the
    longest path. Each round is written, which also cuts the lineage.
    """
    edges = materialize(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = materialize(edges.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("component")), "labels")
    while True:
        known = labels.select(F.col("node").alias("b"), "component")
        offered = (edges.join(known, "b").select(F.col("a").alias("node"), "component", F.lit(None).cast("long").alias("before"))
                   .union(labels.withColumnRenamed("component", "b").join(known, "b").select("node", "component", F.lit(None).cast("long")))
                   .union(labels.select("node", "component", F.col("component"))))
        better = offered.groupBy("node").agg(F.min("component").alias("component"), F.max("before").alias("before"))
        labels, seen = materialize_counted(better, "labels", changed=F.count_if(F.col("component") < F.col("before")))
        labels = labels.drop("before")
        if not seen["changed"]:
            return labels
