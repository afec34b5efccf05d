"""Connected components of a link table, kept distributed at every step."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kith.session import written


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``); a component is named by its least node.

    Every step gives a node the least name among its neighbours and itself, then
    follows that name once more, which halves the distance to go. Joins meet one
    row per name on one side, so adaptive execution can split a hub's rows.
    """
    both = written(links.select("a", "b").union(links.select("b", "a")).distinct(), "components")
    names = written(both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("node"), F.min("b")).alias("component")), "components")
    while True:
        near = (both.join(names, both.b == names.node).select(F.col("a").alias("node"), "component")
                .union(names).groupBy("node").agg(F.min("component").alias("component")))
        onward = names.select(F.col("node").alias("component"), F.col("component").alias("next"))
        moved = written(near.join(onward, "component").select("node", F.least("component", "next").alias("component"))
                        .join(names.withColumnRenamed("component", "was"), "node"), "components")
        changed = moved.where("component < was").limit(1).count()
        names = moved.drop("was")
        if not changed:
            return names
