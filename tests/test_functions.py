import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cardwatch.functions import (amount, day_start, file_day_or_null, full_name, gap_seconds, minute_field,
                                 text_time, trim_key, try_amount, try_text_time)


def test_amounts_round_half_away_from_zero(spark):
    df = spark.createDataFrame([("10,005",), ("-10,005",), ("500",), ("1046,40",), ("7.5",)], "a string")
    got = [r[0] for r in df.select(amount("a")).collect()]
    assert got == [Decimal("10.01"), Decimal("-10.01"), Decimal("500.00"), Decimal("1046.40"), Decimal("7.50")]


@pytest.mark.parametrize("bad", ["x", "1,2,3", "1000000000"])
def test_unreadable_amount_fails_and_try_gives_null(spark, bad):
    df = spark.createDataFrame([(bad,)], "a string")
    with pytest.raises(Exception):
        df.select(amount("a")).collect()
    assert df.select(try_amount("a")).collect()[0][0] is None


def test_times_are_zone_free_and_strict(spark):
    df = spark.createDataFrame([("2025-02-15 10:00:00", "2025-02-15 15:10:00")], "a string, b string")
    r = df.select(text_time("a").alias("a"), text_time("b").alias("b")).select(
        "a", gap_seconds("a", "b").alias("g"), minute_field("a", "b").alias("m"),
        day_start("b").alias("d")).collect()[0]
    assert r["a"] == dt.datetime(2025, 2, 15, 10, 0)
    assert (r["g"], r["m"]) == (18600, 10)
    assert r["d"] == dt.datetime(2025, 2, 15)
    with pytest.raises(Exception):
        spark.createDataFrame([("2025-02-30 10:00:00",)], "a string").select(text_time("a")).collect()


def test_file_day_or_null(spark):
    df = spark.createDataFrame([("terminals_15022025.xlsx",), ("terminals_31022025.xlsx",), ("readme.txt",)],
                               "n string")
    got = [r[0] for r in df.select(file_day_or_null("n")).collect()]
    assert got == [dt.datetime(2025, 2, 15), None, None]


def test_the_date_of_a_file_name_is_the_first_eight_digits_standing_alone(spark):
    names = ["a_123456789_01022025_02022025.txt", "2025-02-01", "", None]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    assert [r[0] for r in df.select(file_day_or_null("n")).collect()] == [dt.datetime(2025, 2, 1), None, None, None]


def test_try_text_time_takes_only_what_text_time_reads(spark):
    texts = ["2025-02-15 10:00:59", "2025-02-15 10:00:60", "2025-02-30 10:00:00", "2025-02-15", "2025-02-15 24:00:00", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(try_text_time("t")).collect()] == [dt.datetime(2025, 2, 15, 10, 0, 59), *[None] * 5]


def test_full_name_keeps_two_blanks_and_trim_key(spark):
    df = spark.createDataFrame([("A", "B", None, " 4276 0000 ")], "l string, f string, p string, c string")
    r = df.select(full_name("l", "f", "p"), trim_key("c")).collect()[0]
    assert r[0] == "A B "
    assert r[1] == "4276 0000"
    three_null = spark.createDataFrame([(None, None, None)], "l string, f string, p string")
    assert three_null.select(full_name("l", "f", "p")).collect()[0][0] == "  "


def test_whole_seconds_literal(spark):
    from cardwatch.functions import ts_literal
    assert spark.range(1).select(ts_literal("2999-12-31")).collect()[0][0] == dt.datetime(2999, 12, 31)
    assert spark.range(1).select(F.lit(1)).count() == 1
