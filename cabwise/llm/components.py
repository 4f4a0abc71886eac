"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabwise.llm.saved import saved


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node.

    ``links`` has the columns ``a`` and ``b``, in any order and number. Returns ``node, component`` for every
    node of a link. Each round hooks every link's two stars together at their smallest node and then halves the
    chains, so rounds grow with the logarithm of a component's width. A node with very many links costs one
    partial minimum per task.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    links = saved(links, "links")
    both = links.union(links.select("b", "a"))
    parents = saved(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), "nodes")
    while True:
        near = parents.select(F.col("node").alias("b"), F.col("component").alias("near"))
        seen = both.join(near, "b").groupBy(F.col("a").alias("node")).agg(F.min("near").alias("near"))
        joined = parents.join(seen, "node").select("node", "component", F.least("component", "near").alias("least"))
        # A parent also takes the least that any of its children has seen.
        hooks = joined.groupBy(F.col("component").alias("node")).agg(F.min("least").alias("hook"))
        hooked = joined.join(hooks, "node", "left").select(
            "node", "component", F.least("least", "hook").alias("least")
        )
        jump = hooked.select(F.col("node").alias("least"), F.col("least").alias("further"))
        moved = saved(
            hooked.join(jump, "least", "left").select(
                "node", F.least("least", "further").alias("next"), "component"
            ),
            "nodes",
        )
        parents = moved.select("node", F.col("next").alias("component"))
        if moved.where("next <> component").isEmpty():
            return parents
