"""Comparing a source table with the live versions of its history, by value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.constants import Dimension
from cardwatch.operators.scd2 import current_versions, renamed


def differences(source: DataFrame, history: DataFrame, changes: DataFrame, dim: Dimension) -> DataFrame:
    """(dimension, key_value, difference, changed_columns, next_load) of each key whose attributes differ.

    A key is ``new`` without a live version, ``removed`` without a source row, else ``changed``, with
    the attributes whose values differ. ``changes`` is what the next load extracts; ``next_load`` is
    false where it misses the difference. Text compares exactly, NULL equals NULL, and repeated
    rows count once.
    """
    def rows(df: DataFrame, live: bool) -> DataFrame:
        return df.select(dim.key, *dim.attributes, F.lit(live).alias("live"))

    both = (rows(renamed(source, dim), False).unionByName(rows(current_versions(history), True))
            .groupBy(dim.key, *dim.attributes).agg(F.count_if("live").alias("stored"), F.count_if(~F.col("live")).alias("sent")))

    def values(side: str, *columns: str) -> Column:
        return F.array_sort(F.collect_set(F.when(F.col(side) > 0, F.struct(*columns))))

    keys = both.groupBy(dim.key).agg(
        F.sum("stored").alias("n_stored"), F.sum("sent").alias("n_sent"), F.max((F.col("stored") > 0) != (F.col("sent") > 0)).alias("differs"),
        *[(values("stored", c) != values("sent", c)).alias(f"other_{c}") for c in dim.attributes]).filter("differs")
    kind = F.when(F.col("n_stored") == 0, "new").when(F.col("n_sent") == 0, "removed").otherwise("changed")
    columns = F.concat_ws(",", *[F.when(F.col(f"other_{c}"), F.lit(c)) for c in sorted(dim.attributes)])
    extracted = changes.select(dim.key).distinct().withColumn("extracted", F.lit(True))
    return (keys.withColumn("difference", kind).join(extracted, dim.key, "left")
            .select(F.lit(dim.name).alias("dimension"), F.col(dim.key).alias("key_value"), "difference",
                    F.when(F.col("difference") == "changed", columns).alias("changed_columns"),
                    ((F.col("difference") == "removed") | F.col("extracted").isNotNull()).alias("next_load")))
