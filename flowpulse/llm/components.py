"""Groups of linked rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowpulse.llm.tables import stored


def linked_groups(links: DataFrame) -> DataFrame:
    """node and component, the smallest node reachable, for every node of ``links`` (a, b; either order, repeats allowed).

    Each round a node takes the smallest group number among its neighbours and then that number's own group number, so
    chains halve and a few rounds do. Numbers are minimised before they are moved: a node with very many links is never
    gathered in one task. Every round is a table of its own.
    """
    both = stored(links.where("a <> b").select("a", "b").union(links.where("a <> b").select("b", "a")).distinct(), "links")
    groups = stored(both.groupBy("a").agg(F.least(F.min("b"), F.min("a")).alias("component")).withColumnRenamed("a", "node"), "groups")
    while True:
        near = both.join(groups, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near"))
        better = groups.join(near, F.col("node") == F.col("a")).select("node", F.col("component").alias("old"), F.least("component", "near").alias("new"))
        heads = groups.select(F.col("node").alias("head"), F.col("component").alias("of_head"))
        jumped = better.join(heads, F.col("new") == F.col("head"), "left").select("node", "old", F.least("new", F.coalesce("of_head", "new")).alias("component"))
        jumped = stored(jumped, "groups")
        groups = jumped.select("node", "component")
        if jumped.where("component <> old").isEmpty():
            return groups
