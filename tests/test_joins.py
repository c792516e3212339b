"""The card timeline and the point-in-time join: gaps, missing links, and how often transactions are shuffled."""

import pytest

from cardwatch.operators.joins import card_timeline, join_point_in_time
from tests.helpers import ts

OPEN = "2999-12-31"


def history(spark, columns, rows):
    names = [c.split()[0] for c in columns.split(",")]
    schema = f"{columns}, effective_from timestamp_ntz, effective_to timestamp_ntz"
    return spark.createDataFrame([(*r[:-2], ts(r[-2]), ts(r[-1])) for r in rows], schema).select(*names, "effective_from", "effective_to")


@pytest.fixture(scope="module")
def histories(spark):
    """A card that changes its account, an account with a gap, a client that starts late; all made up."""
    cards = history(spark, "card_num string, account_num string", [
        ("1  ", "A", "2025-01-01", "2025-01-31 23:59:59"), ("1  ", "B", "2025-02-01", OPEN), ("2", "gone", "2025-01-01", OPEN),
        ("3", None, "2025-01-01", OPEN)])
    accounts = history(spark, "account_num string, valid_to timestamp_ntz, client string", [
        ("A", None, "x", "2025-01-10", "2025-01-14 23:59:59"), ("A", None, "y", "2025-01-20", OPEN), ("B", None, "x", "2024-01-01", OPEN)])
    clients = history(spark, "client_id string, last_name string, first_name string, patronymic string, passport_num string, "
                      "passport_valid_to timestamp_ntz, phone string", [
                          ("x", "X", None, None, "p1", None, None, "2025-01-12", "2025-02-09 23:59:59"),
                          ("x", "X", None, None, "p2", None, None, "2025-02-10", OPEN)])
    terminals = history(spark, "terminal_id string, terminal_city string", [("T", "Here", "2025-01-15", OPEN)])
    return cards, accounts, clients, terminals


def test_timeline_changes_when_anything_behind_the_card_does(histories):
    rows = sorted((r.card_num, r.start, r.end, r.account_num, r.passport_num) for r in card_timeline(*histories[:3]).where("card_num = '1'").collect())
    assert [(r[1], *r[3:]) for r in rows] == [
        (ts("2025-01-01"), None, None), (ts("2025-01-10"), "A", None), (ts("2025-01-12"), "A", "p1"), (ts("2025-01-15"), None, None),
        (ts("2025-01-20"), "A", None), (ts("2025-02-01"), "B", "p1"), (ts("2025-02-10"), "B", "p2")]
    assert all((b[1] - a[2]).total_seconds() == 1 for a, b in zip(rows, rows[1:])) and rows[-1][2] == ts(OPEN)


def test_each_transaction_gets_one_row(spark, histories):
    times = ["2024-12-31 23:59:59", "2025-01-01", "2025-01-12", "2025-01-14 23:59:59", "2025-01-15", "2025-02-10"]
    facts = [(f"{card}{i}", ts(t), card, "T") for card in ("1", "2", "3", "4", None) for i, t in enumerate(times)] + [("n", None, "1", None)]
    got = join_point_in_time(spark.createDataFrame(facts, "trans_id string, trans_date timestamp_ntz, card_num string, terminal string"),
                             *histories, card_found="found").collect()
    assert len(got) == len(facts)
    one = {r.trans_id: (r.found, r.account_num, r.passport_num, r.terminal_city) for r in got if r.trans_id[0] == "1"}
    assert one == {"10": (False, None, None, None), "11": (True, None, None, None), "12": (True, "A", "p1", None),
                   "13": (True, "A", "p1", None), "14": (True, None, None, "Here"), "15": (True, "B", "p2", "Here")}
    assert {r.card_num: r.found for r in got if r.trans_date == ts("2025-02-10")} == {"1": True, "2": True, "3": True, "4": False, None: False}


def test_transactions_are_shuffled_at_most_twice(spark, histories):
    facts = spark.createDataFrame([("a", ts("2025-01-12"), "1", "T")], "trans_id string, trans_date timestamp_ntz, card_num string, terminal string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = join_point_in_time(facts, *histories)
        plan = joined._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # Only joins whose left side holds transactions shuffle them.
    lines = plan.splitlines()
    assert sum("Join" in line and ("_card#" in line or "terminal#" in line) for line in lines) == 2
