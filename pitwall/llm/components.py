"""Connected components, inside a task and over a distributed list of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.storage import stored


def local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of n nodes, the smallest node that the links (a, b) connect it to."""
    first = np.arange(n)
    while True:
        least = np.minimum(first[a], first[b])
        new = first.copy()
        np.minimum.at(new, first[a], least)
        np.minimum.at(new, first[b], least)
        while not np.array_equal(new, jumped := new[new]):
            new = jumped
        if np.array_equal(new, first):
            return first
        first = new


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node in the links (a, b); root is the component's smallest node.

    Each round hands every node the smallest root among its neighbours and then follows that
    root's own root, so chains shorten by half or more. A round's table is written to the
    shared folder; the loop ends when no root changes. No links give no rows.
    """
    both = stored(links.union(links.select("b", "a")).toDF("node", "other").distinct(), "links")
    roots = both.groupBy("node").agg(F.least("node", F.min("other")).alias("root"))
    roots = stored(roots.withColumn("changed", F.lit(True)), "roots")
    while not roots.where("changed").isEmpty():
        heard = both.join(roots.select(F.col("node").alias("other"), "root"), "other").groupBy("node").agg(
            F.min("root").alias("heard"))
        lower = roots.join(heard, "node").select("node", "root", F.least("root", "heard").alias("lower"))
        above = roots.select(F.col("node").alias("lower"), F.col("root").alias("top"))
        roots = stored(lower.join(above, "lower").select(
            "node", F.least("lower", "top").alias("new"), "root").select(
            "node", F.col("new").alias("root"), (F.col("new") < F.col("root")).alias("changed")), "roots")
    return roots.select("node", "root")
