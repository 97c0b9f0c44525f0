"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.storage import saved


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of ``links`` (a, b) can reach, as (node, component).

    Each round gives every node the smallest label among its own, its neighbours'
    and its label's label, until nothing changes.
    """
    both = saved(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = saved(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")), "labels")
    while True:
        near = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        far = labels.select(F.col("node").alias("component"), F.col("component").alias("far"))
        step = labels.join(near, "node").join(far, "component", "left")
        new = F.least("component", "near", F.coalesce("far", "component"))
        step = saved(step.select("node", new.alias("component"), (new < F.col("component")).alias("moved")), "labels")
        labels = step.select("node", "component")
        if step.where("moved").isEmpty():
            return labels
