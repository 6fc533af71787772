"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from avis.llm.storage import stored


def components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``.

    A component is named by its smallest node. Every round gives a node the
    smallest name among its own and its neighbours' and then that node's own
    name, which shortens chains, until no name changes. Edges of a node are
    combined before they are shuffled, so it may have any number of them.
    """
    both = stored(edges.select("a", "b").union(edges.select("b", "a")).where("a != b").distinct(), "edges")
    names = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b"))
                   .select("node", F.least("node", "b").alias("component")), "components")
    while True:
        near = both.join(names, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near"))
        named = names.join(near, F.col("node") == F.col("a")).select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("component"))
        heads = names.select(F.col("node").alias("head"), F.col("component").alias("name"))
        after = stored(named.join(heads, F.col("component") == F.col("head")).select(
            "node", F.least("component", "name").alias("component"), "old"), "components")
        if after.where("component != old").isEmpty():
            return after.drop("old")
        names = after.drop("old")
