"""Reading tables: parquet folders of the warehouse and the bank's source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cardwatch import schemas


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "bank_clients": schemas.BANK_CLIENTS,
    "bank_accounts": schemas.BANK_ACCOUNTS,
    "bank_cards": schemas.BANK_CARDS,
}


def range_predicates(key: str, bounds: list[str]) -> list[str]:
    """SQL conditions that cut a table into ranges of a text key; every row meets exactly one.

    ``bounds`` are the least keys of the ranges; the first range also takes what is below and rows
    without a key.
    """
    inner = ["'" + bound.replace("'", "''") + "'" for bound in sorted(set(bounds))[1:]]
    if not inner:
        return ["1 = 1"]
    return [f"{key} < {inner[0]} OR {key} IS NULL",
            *[f"{key} >= {low} AND {key} < {high}" for low, high in zip(inner, inner[1:])], f"{key} >= {inner[-1]}"]


def key_bounds_query(table: str, key: str, parts: int) -> str:
    """SQL by which a database finds the least keys of ``parts`` ranges with equally many rows."""
    ranked = f"SELECT {key} AS k, NTILE({parts}) OVER (ORDER BY {key}) AS part FROM {table} WHERE {key} IS NOT NULL"
    return f"SELECT MIN(k) AS bound FROM ({ranked}) ranges GROUP BY part"


def read_source_table(spark: SparkSession, location: str, table: str, *, split_key: str | None = None,
                      splits: int | None = None, jdbc_options: dict | None = None) -> DataFrame:
    """Scan a bank source table in full, in parallel, with timestamps as stored.

    ``location`` is either a JDBC URL (``jdbc:...``), read with ``preferTimestampNTZ`` so that
    times keep their wall-clock value whatever the session zone; or a folder of parquet tables.
    With ``split_key``, a text column, a database is read in ``splits`` ranges of equally many rows
    (by default one for each task the cluster runs at once). The result is conformed to the table's
    fixed schema.
    """
    if location.startswith("jdbc:"):
        options = {"preferTimestampNTZ": "true", **(jdbc_options or {})}
        predicates = ["1 = 1"]
        if split_key:
            parts = splits or spark.sparkContext.defaultParallelism
            bounds = (spark.read.format("jdbc").options(**options).option("url", location)
                      .option("query", key_bounds_query(table, split_key, parts)).load())
            predicates = range_predicates(split_key, [row[0] for row in bounds.collect()])
        df = spark.read.jdbc(location, table, predicates=predicates, properties=options)
        df = df.toDF(*[c.lower() for c in df.columns])
    else:
        df = read_table(spark, location, table)
    schema = SOURCE_SCHEMAS.get(table)
    return df.to(schema) if schema is not None else df
