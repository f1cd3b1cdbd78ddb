"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimsmith.llm.storage import written


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every end of a link (columns a and b).

    Each step hangs all neighbours of a node, and the node itself, on the smallest of them. The number of steps grows with the logarithm of the longest chain. Minima are taken
    before the shuffle, so a node with very many links is no burden to one task.
    """
    edges = written(links.select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u")).where("u < v").distinct(),
                    "links")
    while True:
        both = edges.union(edges.select(F.col("u").alias("v"), F.col("v").alias("u")))
        least = both.groupBy("v").agg(F.least(F.min("u"), F.col("v")).alias("m"))
        # Larger neighbours of a node, and the node itself, hang on the smallest of its neighbourhood.
        hung = edges.join(least.withColumnRenamed("v", "u"), "u").select("v", F.col("m").alias("u"))
        own = least.select("v", F.col("m").alias("u")).where("u < v")
        # So do its smaller neighbours, else a node between two others would leave them apart.
        joined = edges.join(least, "v").select(F.col("u").alias("v"), F.col("m").alias("u"))
        new = written(hung.union(own).union(joined).where("u < v").distinct(), "links")
        same = new.count() == edges.count() and new.exceptAll(edges).isEmpty()
        edges = new
        if same:
            break
    found = edges.groupBy("v").agg(F.min("u").alias("component")).withColumnRenamed("v", "node")
    roots = found.select(F.col("component").alias("node"), "component").distinct()
    return found.union(roots)
