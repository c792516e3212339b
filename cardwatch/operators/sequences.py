"""Neighbours and ranks within a key's time-ordered sequence, safe against hot keys.

A plain ``lead``/``lag``/``rank`` window partitioned by key sends every row of a key to one task;
one corporate card can carry a tenth of all transactions. Here the rows of a busy key are cut into time
buckets (five minutes by default): the window runs per key and bucket, and only one summary row per
bucket (its first or last row, or its row count) goes through a second, per-key window. All other keys
have a single bucket and need no summary, so their rows are shuffled once. Results equal the plain window's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions.columns import epoch_seconds
from cardwatch.operators.common import group_key

BUCKET_SECONDS = 300
# Bucket of rows without a timestamp: after every real bucket, so those rows come last.
_NULL_BUCKET = 2 ** 62


# Keys are counted in this many groups; those of a group with more than BUSY_ROWS rows are taken as busy.
KEY_GROUPS = 1 << 16
BUSY_ROWS = 20_000


def _bucketed(df: DataFrame, key: str, ts: str, bucket_seconds: int) -> DataFrame:
    """Adds ``_k``, the key, ``_busy``, true for busy keys and else NULL, and ``_b``, the bucket."""
    # ``_k`` stands for the key until :func:`_with_key` restores it, so that the key is shuffled once.
    keyed = df.withColumn("_k", group_key(key)).drop(key).withColumn("_g", F.pmod(F.hash("_k"), F.lit(KEY_GROUPS)))
    busy = (keyed.groupBy("_g").agg(F.count("*").alias("_n")).where(F.col("_n") > BUSY_ROWS)
            .select("_g", F.lit(True).alias("_busy")))
    bucket = F.coalesce(F.floor(epoch_seconds(ts) / F.lit(bucket_seconds)), F.lit(_NULL_BUCKET))
    return (keyed.join(F.broadcast(busy), "_g", "left").drop("_g")
            .withColumn("_b", F.when(F.col("_busy"), bucket).otherwise(F.lit(0))))


def _with_key(rows: DataFrame, df: DataFrame, key: str) -> DataFrame:
    """The rows with ``key`` as it is in ``df``."""
    text = F.when(F.col("_k") != "N", F.expr("substring(_k, 2)"))
    return rows.withColumn(key, text.cast(df.schema[key].dataType))


def add_neighbour(df: DataFrame, key: str, order: list[str], carry: list[str], direction: str,
                  prefix: str, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Adds ``prefix + c`` for each ``c`` in ``carry``: the values of the previous (``direction=
    "prev"``) or next (``"next"``) row of the same ``key`` in ascending ``order``.

    ``order[0]`` is the timestamp; later columns break ties and should make the order total.
    NULL keys form one group; rows with a NULL timestamp come last.
    """
    ts = order[0]
    prev = direction == "prev"
    b = _bucketed(df, key, ts, bucket_seconds)
    names = [*order, *[c for c in carry if c not in order]]
    row = F.struct(*[F.col(c).alias(f"_f{i}") for i, c in enumerate(names)])
    shift = F.lag if prev else F.lead
    w_in = Window.partitionBy("_k", "_b").orderBy(F.col(ts).asc_nulls_last(), *order[1:])
    # Column by column: a struct of them would be built before the shuffle and go through it as well.
    b = b.select("*", shift(F.lit(True), 1).over(w_in).alias("_found"),
                 *[shift(c, 1).over(w_in).alias(f"_in{i}") for i, c in enumerate(carry)])
    edge = (F.max if prev else F.min)(row).alias("_edge")
    summary = b.where("_busy").groupBy("_k", "_b").agg(edge)
    w_b = Window.partitionBy("_k").orderBy(F.col("_b").asc())
    summary = summary.select("_k", "_b", shift("_edge", 1).over(w_b).alias("_adj"))
    j = _with_key(_join_buckets(b, summary), df, key)
    return j.select(*df.columns, *[F.when(F.col("_found"), F.col(f"_in{i}")).otherwise(F.col("_adj")[f"_f{names.index(c)}"])
                                   .alias(prefix + c) for i, c in enumerate(carry)])


def _join_buckets(rows: DataFrame, summary: DataFrame) -> DataFrame:
    """Rows joined to their bucket's summary, on the keys the rows are already partitioned by."""
    return rows.join(summary, ["_k", "_b"], "left")


def add_rank(df: DataFrame, key: str, ts: str, out: str = "num",
             bucket_seconds: int = BUCKET_SECONDS, last: int | None = None) -> DataFrame:
    """Adds ``out``: 1 plus the number of rows of the same ``key`` with a strictly earlier ``ts``
    (SQL ``rank()`` ordered by ``ts``; equal times share a rank and the next rank skips).

    With ``last``, only the rows up to that rank are returned. Spark then leaves out all later ones before
    the shuffle, so a busy key needs no buckets and ``df`` is read once.
    """
    if last is not None:
        in_order = Window.partitionBy(key).orderBy(F.col(ts).asc_nulls_last())
        return df.withColumn(out, F.rank().over(in_order)).where(F.col(out) <= last)
    b = _bucketed(df, key, ts, bucket_seconds)
    b = b.withColumn("_r", F.rank().over(Window.partitionBy("_k", "_b").orderBy(F.col(ts).asc_nulls_last())))
    counts = b.where("_busy").groupBy("_k", "_b").agg(F.count(F.lit(1)).alias("_n"))
    w_b = (Window.partitionBy("_k").orderBy(F.col("_b").asc())
           .rowsBetween(Window.unboundedPreceding, -1))
    before = counts.select("_k", "_b", F.sum("_n").over(w_b).alias("_before"))
    j = _with_key(_join_buckets(b, before), df, key)
    return j.select(*df.columns, (F.coalesce("_before", F.lit(0)) + F.col("_r")).cast("int").alias(out))
