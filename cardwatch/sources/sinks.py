"""Writing tables: staging, append-only facts and the fraud mart.

Facts are partitioned by the day of the file that loaded them (``load_day``). Loading a day
overwrites that day's partition with the rows that no other day has stored, so a rerun,
or a restart after a failure halfway through a write, leaves the table as one clean run would.
The mart is partitioned by report day and each report day is replaced as a whole.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch import schemas
from cardwatch.functions import ts_literal
from cardwatch.session import path_exists


def overwrite(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def append(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)


def stage_overwrite(batch: DataFrame, path: str) -> None:
    """Replace the staging table's contents with ``batch``; staging is never appended to."""
    overwrite(batch, path)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    # The schema is given, since a load without rows leaves a folder without files.
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return schemas.empty(spark, schema)


def read_fact(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A fact table's rows in its fixed schema (empty when nothing was loaded yet)."""
    return read_or_empty(spark, path, schema).to(schema)


def stored_by_other_days(spark: SparkSession, path: str, schema: T.StructType, load_day) -> DataFrame:
    """Rows a fact holds from every file day but ``load_day``, earlier or later."""
    if not path_exists(spark, path):
        return schemas.empty(spark, schema)
    return spark.read.parquet(path).filter(F.col("load_day") != F.lit(load_day.date()))


def append_new_rows(spark: SparkSession, batch: DataFrame, path: str, schema: T.StructType, key: str,
                    load_day: _dt.datetime, order_by: str | None = None) -> None:
    """Write the rows of ``batch`` whose ``key`` no other day has stored, as partition ``load_day``.

    Columns are matched by name. Re-running the same day rewrites the same partition. With
    ``order_by``, each file is written sorted on that column, so its row-group statistics let
    range filters on it (a report window on ``trans_date``) skip most of the fact.
    """
    # The stored keys are first cut down to those of the batch, so the fact itself is not shuffled.
    existing = stored_by_other_days(spark, path, schema, load_day).select(key).join(batch.select(key), key, "left_semi")
    new = batch.to(schema).join(existing, key, "left_anti")
    if order_by:
        new = new.sortWithinPartitions(order_by)
    overwrite(new, f"{path}/load_day={load_day:%Y-%m-%d}")


def append_new_by_day(spark: SparkSession, batch: DataFrame, path: str, schema: T.StructType,
                      key: str, order_by: str | None = None) -> None:
    """Write a batch that carries ``file_day`` (one row per key, from its earliest file) into a
    fact partitioned by load day, in one job; ``order_by`` sorts each file as in
    :func:`append_new_rows` (the writer's sort on ``load_day`` comes first either way)."""
    existing = read_fact(spark, path, schema).select(key)
    new = batch.join(existing, key, "left_anti")
    out = new.select(*schema.fieldNames(), F.to_date("file_day").alias("load_day"))
    # Each day's rows meet in a few tasks of even size, so a day gets a few files, not one from every task.
    out = out.hint("rebalance", "load_day")
    if order_by:
        out = out.sortWithinPartitions("load_day", order_by)
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("load_day").parquet(path))


def write_report(rows: DataFrame, path: str) -> None:
    """Write report rows partitioned by report day, replacing the days they cover."""
    out = rows.to(schemas.REP_FRAUD).withColumn("report_day", F.to_date("report_dt")).hint("rebalance", "report_day")
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("report_day").parquet(path))


def replace_report_days(spark: SparkSession, rows: DataFrame, path: str, days: list[_dt.datetime],
                        staging: str) -> None:
    """Replace the mart rows of each of ``days`` with the given rows, also when a day has none.

    The rows are computed once into ``staging``; one dynamic partition overwrite then replaces
    the days that have rows, and a day whose hits all disappeared is overwritten empty rather
    than left stale.
    """
    overwrite(rows.to(schemas.REP_FRAUD), staging)
    staged = spark.read.parquet(staging)
    present = {r[0] for r in staged.select(F.to_date("report_dt")).distinct().collect()}
    write_report(staged, path)
    empty = schemas.empty(spark, schemas.REP_FRAUD)
    for d in days:
        if d.date() not in present:
            overwrite(empty, f"{path}/report_day={d:%Y-%m-%d}")


def read_report(spark: SparkSession, path: str) -> DataFrame:
    return read_or_empty(spark, path, schemas.REP_FRAUD).to(schemas.REP_FRAUD)
