"""Intermediate tables of a job, written to the cluster's shared folder so that a lost executor costs no rerun,
and samples that a rerun draws alike."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.session import new_job_folder


class JobTables:
    """Numbered Parquet tables in a folder of their own."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = new_job_folder(spark, job)
        self.count = 0

    def store(self, df: DataFrame) -> DataFrame:
        """Write df and return the written table."""
        path = f"{self.folder}/{self.count}"
        self.count += 1
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def in_share(hashed: Column, share: float | Column) -> Column:
    """Whether a 64-bit hash falls into this share (0 to 1) of all hashes; fine enough for any number of rows."""
    bound = share if isinstance(share, Column) else F.lit(float(share))
    return F.pmod(hashed, F.lit(1 << 62)) < (bound * float(1 << 62)).cast("long")
