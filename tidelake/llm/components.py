"""Connected components of links, as joins over a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.llm.storage import new_folder, stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every end of ``links`` (columns ``a`` and ``b``); the root is the component's smallest node.

    Each step points every node at the smallest one among its neighbours and links those
    to each other, which at least halves long chains. It ends when each node points straight at its root.
    """
    folder = new_folder(links.sparkSession, "components")
    links, step = stored(links.select("a", "b").where("a <> b"), folder, "links"), 0
    while True:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        # A node and all its neighbours go to its smallest neighbour.
        moved = both.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        moved = moved.unionAll(least.select("a", F.col("root").alias("b"))).where("a > b").distinct()
        step += 1
        links = stored(moved, folder, f"step-{step}")
        # Done when no node has two targets and no target points on.
        targets = links.groupBy("a").agg(F.count("*").alias("n"), F.min("b").alias("b"))
        onward = links.select(F.col("b").alias("a")).distinct().join(links, "a", "left_semi")
        if targets.where("n > 1").isEmpty() and onward.isEmpty():
            roots = links.select(F.col("b").alias("a"), "b").distinct()
            return links.unionAll(roots).select(F.col("a").alias("node"), F.col("b").alias("root"))
