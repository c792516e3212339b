"""The bucketed neighbour and rank helpers equal plain windows, hot keys included."""

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cardwatch.operators import sequences
from cardwatch.operators.sequences import add_neighbour, add_rank
from tests.helpers import bag


@pytest.fixture(params=[100, 20_000], ids=["busy key in buckets", "no busy key"], autouse=True)
def busy_rows(request, monkeypatch):
    monkeypatch.setattr(sequences, "BUSY_ROWS", request.param)
    return request.param


def events(spark):
    rnd = random.Random(3)
    base = dt.datetime(2025, 2, 1)
    rows = []
    for i in range(400):
        key = "hot" if i % 3 else rnd.choice(["a", "b", None])
        t = base + dt.timedelta(seconds=rnd.randrange(0, 4 * 86400)) if i % 37 else None
        rows.append((f"{i:05d}", key, t, rnd.choice(["X", "Y", None])))
    rows.append(("99999", "hot", rows[1][2], "X"))  # a tie in time with another hot row
    return spark.createDataFrame(rows, "id string, k string, t timestamp_ntz, city string")


def test_neighbours_equal_plain_window(spark):
    df = events(spark)
    w = Window.partitionBy("k").orderBy(F.col("t").asc_nulls_last(), "id")
    plain = df.select("id", F.lag("city").over(w).alias("p"), F.lead("t").over(w).alias("n"))
    prev = add_neighbour(df, "k", ["t", "id"], ["city"], "prev", "prev_", bucket_seconds=1800)
    nxt = add_neighbour(prev, "k", ["t", "id"], ["t"], "next", "next_", bucket_seconds=1800)
    got = nxt.select("id", "prev_city", "next_t")
    assert bag(got.collect()) == bag(plain.collect())


def test_rank_equals_plain_rank(spark):
    df = events(spark)
    plain = df.select("id", F.rank().over(Window.partitionBy("k").orderBy(F.col("t").asc_nulls_last())).alias("r"))
    got = add_rank(df, "k", "t", bucket_seconds=3600).select("id", "num")
    assert bag(got.collect()) == bag(plain.collect())


def test_only_busy_keys_are_cut_into_buckets(spark, busy_rows):
    buckets = {r["_k"]: r["n"] for r in sequences._bucketed(events(spark), "k", "t", 1800).groupBy("_k")
               .agg(F.count_distinct("_b").alias("n")).collect()}
    assert {k for k, n in buckets.items() if n > 1} == ({"Vhot"} if busy_rows == 100 else set())
    assert set(buckets) == {"Va", "Vb", "Vhot", "N"}


def test_the_key_is_shuffled_once_and_keeps_its_type(spark):
    df = spark.createDataFrame([(1, 7), (2, 7), (3, None), (4, None)], "id int, k bigint").withColumn(
        "t", F.timestamp_add("SECOND", "id", F.lit(dt.datetime(2025, 2, 1)).cast("timestamp_ntz")))
    assert "k" not in sequences._bucketed(df, "k", "t", 300).columns
    for out in (add_rank(df, "k", "t"), add_neighbour(df, "k", ["t", "id"], ["id"], "prev", "prev_")):
        assert out.schema["k"].dataType == df.schema["k"].dataType
        assert bag(out.select("id", "k").collect()) == bag(df.select("id", "k").collect())


def test_each_column_is_shuffled_once_for_the_neighbours(spark):
    plan = add_neighbour(events(spark), "k", ["t", "id"], ["city", "t"], "prev", "prev_")._jdf.queryExecution().optimizedPlan().toString()
    assert "lag(city" in plan and "_w0" not in plan


def test_the_first_ranks_equal_plain_ranks_and_leave_the_rest_out_before_the_shuffle(spark):
    df = events(spark)
    plain = df.select("id", F.rank().over(Window.partitionBy("k").orderBy(F.col("t").asc_nulls_last())).alias("r")).where("r <= 3")
    got = add_rank(df, "k", "t", last=3)
    assert bag(got.select("id", "num").collect()) == bag(plain.collect())
    assert "WindowGroupLimit" in got._jdf.queryExecution().executedPlan().toString()
