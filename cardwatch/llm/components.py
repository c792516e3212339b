"""Connected components of a graph, in a task (numpy) and over a whole cluster (DataFrames)."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.storage import JobTables


def local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0 .. n - 1 with links a[i] - b[i]: the smallest node of each node's component."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def connected_components(tables: JobTables, links: DataFrame) -> DataFrame:
    """(node, root): the smallest node of the component of every node that `links` (a, b) names.

    Each step takes the smallest label around a node, then follows that label once, so the steps
    grow with the logarithm of a component's width. Only aggregations and equi-joins run, and a
    node with very many links is summed up before the shuffle.
    """
    links = links.where("a <> b")
    links = tables.store(links.union(links.select("b", "a")).distinct())
    labels = tables.store(links.groupBy(F.col("a").alias("node"))
                          .agg(F.least(F.min("b"), F.col("a")).alias("root")))
    while True:
        around = (links.join(labels, F.col("b") == F.col("node"))
                  .groupBy("a").agg(F.min("root").alias("near")))
        hooked = (labels.join(around, F.col("node") == F.col("a"))
                  .select("node", F.col("root").alias("old"), F.least("root", "near").alias("root")))
        jump = labels.select(F.col("node").alias("via"), F.col("root").alias("further"))
        new = tables.store(hooked.join(jump, F.col("root") == F.col("via"), "left")
                           .select("node", "old", F.least("root", "further").alias("root")))
        labels = new.select("node", "root")
        if new.where("root <> old").isEmpty():
            return labels
