"""Incremental extraction from source tables and the load watermarks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch import schemas
from cardwatch.constants import DWH, WATERMARK_SEED, WATERMARK_TABLES, Dimension
from cardwatch.functions import change_time, ts_literal


def init_watermarks(spark: SparkSession, tables=WATERMARK_TABLES) -> DataFrame:
    """The watermark table of a new warehouse: every table at 1900-01-01 00:00:00."""
    rows = [(DWH, t) for t in tables]
    return (spark.createDataFrame(rows, "dbname string, tablename string")
            .withColumn("last_update", ts_literal(WATERMARK_SEED)))


def watermark_lookup(meta: DataFrame, tablename: str) -> DataFrame:
    """Exactly one row: the watermark of ``tablename`` (exact text), NULL when there is none."""
    return meta.filter(F.col("tablename") == F.lit(tablename)).agg(
        F.max("last_update").alias("last_update"))


def changed_since(watermark) -> "F.Column":
    """Change time strictly later than ``watermark``, written so the filter pushes down to the scan.

    ``coalesce(update_dt, create_dt) > w`` is not pushed into parquet or JDBC sources; the
    equivalent form below is.
    """
    if watermark is None:
        return F.lit(False)
    w = ts_literal(watermark)
    return (F.col("update_dt") > w) | (F.col("update_dt").isNull() & (F.col("create_dt") > w))


def extract_changes(source: DataFrame, dim: Dimension, watermark) -> DataFrame:
    """Source rows created or changed strictly after ``watermark``, with all source columns.

    A change exactly at the watermark, or a row without change time, is not extracted; repeated
    rows stay repeated. Source columns are renamed to their history names (``account`` becomes
    ``account_num``).
    """
    out = source.filter(changed_since(watermark))
    for src, dst in dim.renames.items():
        out = out.withColumnRenamed(src, dst)
    return out


def max_change_time(changes: DataFrame) -> DataFrame:
    """One row: the latest change time of an extracted batch, NULL when it is empty."""
    return changes.agg(F.max(change_time()).alias("max_change"))


def advance_watermarks(meta: DataFrame, new_values: DataFrame) -> DataFrame:
    """Move each watermark to its batch's latest time, never backwards.

    ``new_values`` holds ``(tablename, new_update)``; a NULL or missing value (an empty batch)
    leaves the watermark unchanged.
    """
    nv = new_values.groupBy("tablename").agg(F.max("new_update").alias("new_update"))
    return (meta.join(nv, "tablename", "left")
            .select("dbname", "tablename",
                    F.greatest("last_update", "new_update").alias("last_update"))
            .to(schemas.META_LOADING))
