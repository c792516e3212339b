"""Groups of records that are connected, directly or through others, by values they share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_groups(pairs: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(id, group_id) for (id, value) pairs: the smallest id that can be reached over shared values.

    Each round joins every group with the smallest one it shares a value with, then looks up that
    group's own group, so the rounds grow with the logarithm of the longest chain. A value that very many records share
    is summed up before the shuffle. ``store`` writes a table and reads it back, which keeps plans short.
    """
    pairs = store(pairs.distinct())
    groups = store(pairs.select("id", F.col("id").alias("group_id")).distinct())
    while True:
        around = pairs.join(groups, "id").groupBy("value").agg(F.min("group_id").alias("least"))
        near = pairs.join(around, "value").groupBy("id").agg(F.min("least").alias("least"))
        touched = groups.join(near, "id").groupBy("group_id").agg(F.min("least").alias("least"))
        known = groups.select(F.col("id").alias("least"), F.col("group_id").alias("further"))
        new = store(groups.join(touched, "group_id").join(known, "least")
                    .select("id", F.col("group_id").alias("old"), F.least("least", "further").alias("group_id")))
        groups = new.select("id", "group_id")
        if new.where("group_id <> old").isEmpty():
            return groups
