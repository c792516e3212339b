"""Golden cases of the fraud rules, in both readings."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cardwatch.operators import fraud
from cardwatch.operators.joins import with_terminal_versions
from cardwatch.plans.inputs import TableInputs
from tests.helpers import bag, ts

D = dt.datetime(2025, 2, 10)
ENRICHED = ("trans_id string, trans_date timestamp_ntz, card_num string, account_num string, "
            "valid_to timestamp_ntz, client_id string, passport_num string, passport_valid_to timestamp_ntz, "
            "fio string, phone string, terminal string, terminal_city string")


def tx(spark, rows):
    """Rows: (id, time, passport, city, passport_valid_to, contract valid_to)."""
    full = [(i, ts(t), "c1", "a1", vt, "k1" if p else None, p, pv, "L F ", "+7", "T", city)
            for i, t, p, city, pv, vt in rows]
    return spark.createDataFrame(full, ENRICHED)


def times(df):
    return sorted(r["event_dt"].strftime("%H:%M") for r in df.collect())


def hops(spark, *rows):
    return times(fraud.city_hop_rule(tx(spark, [(f"{i}", t, "P1", c, None, None)
                                                  for i, (t, c) in enumerate(rows)]), D))


def test_city_hop_pairs_each_transaction_with_its_predecessor(spark):
    assert hops(spark, ("2025-02-10 10:00:00", "A"), ("2025-02-10 10:30:00", "B")) == ["10:30"]
    assert hops(spark, ("2025-02-10 10:00:00", "A"), ("2025-02-10 10:30:00", "B"),
                ("2025-02-10 10:50:00", "A")) == ["10:30", "10:50"]
    assert hops(spark, ("2025-02-10 10:00:00", "A"), ("2025-02-10 11:00:00", "B")) == []
    assert hops(spark, ("2025-02-09 23:50:00", "A"), ("2025-02-10 00:10:00", "B")) == ["00:10"]
    assert hops(spark, ("2025-02-10 10:00:00", "A"), ("2025-02-10 10:10:00", None),
                ("2025-02-10 10:20:00", "B")) == []
    assert hops(spark, ("2025-02-10 01:00:00", "A"), ("2025-02-10 06:00:00", "B"),
                ("2025-02-10 12:00:00", "A")) == []


def test_city_hops_reads_its_input_once_and_pairs_across_stretches(spark, tmp_path):
    rows = [("1", "2025-02-10 05:10:00", "P1", "A", None, None), ("2", "2025-02-10 05:50:00", "P1", "B", None, None),
            ("3", "2025-02-10 06:00:00", "P1", "A", None, None), ("4", "2025-02-10 06:40:00", "P1", "B", None, None),
            ("5", "2025-02-10 23:59:59", "P1", "A", None, None), ("6", "2025-02-11 00:59:58", "P1", "B", None, None),
            ("7", "2025-02-11 05:59:59", "P1", "A", None, None), ("8", "2025-02-11 06:59:59", "P1", "B", None, None)]
    tx(spark, rows).write.parquet(f"{tmp_path}/enriched")
    found = fraud.city_hops(spark.read.parquet(f"{tmp_path}/enriched"))
    pairs = sorted((r["trans_id"], r["prev_trans_id"], r["prev_city"]) for r in found.collect())
    assert pairs == [("2", "1", "A"), ("3", "2", "B"), ("4", "3", "A"), ("6", "5", "A")]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Relation") == 1


def test_passport_and_contract_boundaries(spark):
    rows = [("1", "2025-02-10 09:00:00", "P1", "A", D, None),                          # valid to D
            ("2", "2025-02-10 09:00:00", "P2", "A", D - dt.timedelta(days=1), None),   # expired
            ("3", "2025-02-10 09:00:00", "P3", "A", None, None),                       # never expires
            ("4", "2025-02-10 09:00:00", "P4", "A", None, D - dt.timedelta(days=1)),   # contract ended
            ("5", "2025-02-10 09:00:00", "P5", "A", None, D),                          # last valid day
            ("6", "2025-02-10 09:00:00", "P6", "A", D - dt.timedelta(days=1), None)]   # expired and listed
    e = tx(spark, rows)
    bl = spark.createDataFrame([(ts("2025-02-11"), "P3"), (ts("2025-01-01"), "P6")],
                               "entry_dt timestamp_ntz, passport_num string")
    assert sorted(r["passport"] for r in fraud.passport_rule(e, bl, D).collect()) == ["P2", "P6"]
    assert [r["passport"] for r in fraud.contract_rule(e, D).collect()] == ["P4"]
    ref = fraud.passport_rule_reference(e, bl, D)
    assert sorted(r["passport"] for r in ref.collect()) == ["P2", "P3", "P6"]


def test_reference_city_rule_reports_second_change_ever(spark):
    def ref(rows, day=D):
        chain = spark.createDataFrame(
            [("k1", "P1", None, "L F ", "+7", "a1", None, "c1", f"{i}", ts(t), f"T{c}")
             for i, (t, c) in enumerate(rows)],
            "client_id string, passport_num string, passport_valid_to timestamp_ntz, fio string, phone string, "
            "account_num string, valid_to timestamp_ntz, card_num string, trans_id string, "
            "trans_date timestamp_ntz, terminal string")
        terms = spark.createDataFrame([("TA", "A"), ("TB", "B")], "terminal_id string, terminal_city string")
        return times(fraud.city_hop_rule_reference(with_terminal_versions(chain, terms), day))

    assert ref([("2025-02-10 10:00:00", "A"), ("2025-02-10 10:30:00", "B"), ("2025-02-10 10:50:00", "A")]) \
        == ["10:30"]
    assert ref([("2025-02-10 01:00:00", "A"), ("2025-02-10 06:00:00", "B"), ("2025-02-10 12:00:00", "A")]) \
        == ["06:00"]
    assert ref([("2025-02-10 10:00:00", "A"), ("2025-02-10 10:30:00", "B")]) == []
    assert ref([("2025-02-09 10:00:00", "A"), ("2025-02-09 10:30:00", "B"), ("2025-02-09 10:50:00", "A"),
                ("2025-02-10 10:00:00", "A"), ("2025-02-10 10:30:00", "B"), ("2025-02-10 10:50:00", "A")]) == []


def test_day_report_from_its_window_equals_report_from_all_transactions(spark, small_tables):
    inputs = TableInputs(spark, small_tables)
    for day in (dt.datetime(2025, 2, 1), dt.datetime(2025, 2, 15)):
        whole = fraud.fraud_report(inputs.enriched(day), inputs.blacklist(day), day)
        window = fraud.fraud_report(inputs.report_input(day), inputs.blacklist(day), day)
        got = bag(window.collect())
        assert got == bag(whole.collect())
        assert got


def test_one_day_still_checks_the_lines_of_all_days(spark, small_tables):
    inputs = TableInputs(spark, small_tables)
    lines = inputs.table("feed_transactions")
    early = lines.filter("trans_date < '2025-02-05'").limit(1)
    # Made-up conflict: the line again, with another amount.
    inputs._tables["feed_transactions"] = lines.union(early.withColumn("amt", F.lit("1,11")))
    with pytest.raises(Exception, match="different lines with one trans_id"):
        inputs.transactions(between=(dt.datetime(2025, 3, 1), dt.datetime(2025, 3, 2)))
