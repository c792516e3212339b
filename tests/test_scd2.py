"""Golden cases and properties of the type-2 history operators."""

import datetime as dt
import random

import pytest

from cardwatch import schemas
from cardwatch.constants import CLIENTS, TERMINALS
from cardwatch.operators import scd2
from tests.helpers import bag, ts

OPEN = dt.datetime(2999, 12, 31)
CLIENT_SOURCE = ("client_id string, last_name string, first_name string, patronymic string, "
                 "date_of_birth timestamp_ntz, passport_num string, passport_valid_to timestamp_ntz, "
                 "phone string, create_dt timestamp_ntz, update_dt timestamp_ntz")


def client_hist(spark, rows):
    full = [(k, "L", "F", "P", None, "0000 000001", None, phone, f, t, flag) for k, phone, f, t, flag in rows]
    return spark.createDataFrame(full, schemas.DIM_CLIENTS_HIST)


def client_changes(spark, rows):
    full = [(k, "L", "F", "P", None, "0000 000001", None, phone, c, u) for k, phone, c, u in rows]
    return spark.createDataFrame(full, CLIENT_SOURCE)


def versions(df, key="client_id", attr="phone"):
    return sorted((r[key], r[attr], r["effective_from"], r["effective_to"], r["deleted_flg"]) for r in df.collect())


def test_change_closes_open_version_a_second_before(spark):
    h = client_hist(spark, [("1", "a", ts("2024-01-01"), OPEN, "N")])
    ch = client_changes(spark, [("1", "b", ts("2020-01-01"), ts("2025-02-01 10:00:00")),
                                ("2", "c", ts("2025-02-03 08:00:00"), None)])
    got = versions(scd2.apply_changes(h, ch, CLIENTS))
    assert got == [("1", "a", ts("2024-01-01"), ts("2025-02-01 09:59:59"), "N"),
                   ("1", "b", ts("2025-02-01 10:00:00"), OPEN, "N"),
                   ("2", "c", ts("2025-02-03 08:00:00"), OPEN, "N")]


def test_two_changes_chain_and_replay_changes_nothing(spark):
    h = client_hist(spark, [("1", "a", ts("2024-01-01"), OPEN, "N")])
    ch = client_changes(spark, [("1", "b", ts("2020-01-01"), ts("2025-02-01")),
                                ("1", "c", ts("2020-01-01"), ts("2025-02-05"))])
    once = scd2.apply_changes(h, ch, CLIENTS)
    assert versions(once) == [("1", "a", ts("2024-01-01"), ts("2025-01-31 23:59:59"), "N"),
                              ("1", "b", ts("2025-02-01"), ts("2025-02-04 23:59:59"), "N"),
                              ("1", "c", ts("2025-02-05"), OPEN, "N")]
    twice = scd2.apply_changes(once, ch, CLIENTS)
    assert versions(twice) == versions(once)


def test_conflicting_changes_fail(spark):
    h = client_hist(spark, [])
    ch = client_changes(spark, [("1", "b", ts("2020-01-01"), ts("2025-02-01")),
                                ("1", "c", ts("2020-01-01"), ts("2025-02-01"))])
    with pytest.raises(Exception):
        scd2.apply_changes(h, ch, CLIENTS).collect()


def test_missing_key_twice_gives_one_tombstone_and_return_closes_it(spark):
    h = client_hist(spark, [("1", "a", ts("2024-01-01"), OPEN, "N"), ("2", "x", ts("2024-01-01"), OPEN, "N")])
    live = spark.createDataFrame([("2",)], "client_id string")
    r1 = ts("2025-02-02 03:00:00")
    once = scd2.soft_delete_at_run(h, live, CLIENTS, r1)
    twice = scd2.soft_delete_at_run(once, live, CLIENTS, ts("2025-02-03 03:00:00"))
    expect = [("1", "a", ts("2024-01-01"), ts("2025-02-02 02:59:59"), "N"),
              ("1", "a", r1, OPEN, "Y"), ("2", "x", ts("2024-01-01"), OPEN, "N")]
    assert versions(once) == expect and versions(twice) == expect
    back = scd2.apply_changes(twice, client_changes(spark, [("1", "z", ts("2025-02-05"), None)]), CLIENTS)
    assert ("1", "a", r1, ts("2025-02-04 23:59:59"), "Y") in versions(back)
    assert ("1", "z", ts("2025-02-05"), OPEN, "N") in versions(back)


def snapshot(spark, rows):
    return spark.createDataFrame(rows, "terminal_id string, terminal_type string, terminal_city string, "
                                       "terminal_address string")


def replay(spark, snaps):
    """Apply snapshots one day at a time (the plain, loop form of the job)."""
    h = spark.createDataFrame([], schemas.DIM_TERMINALS_HIST)
    for day, rows in snaps:
        s = snapshot(spark, rows)
        h = scd2.snapshot_delete(scd2.apply_snapshot(h, s, TERMINALS, day), s, TERMINALS, day)
        h = spark.createDataFrame(h.collect(), schemas.DIM_TERMINALS_HIST)
    return h


def one_pass(spark, snaps):
    rows = [(t, ty, c, a, f"terminals_{day:%d%m%Y}.xlsx", day) for day, rs in snaps for t, ty, c, a in rs]
    df = spark.createDataFrame(rows, "terminal_id string, terminal_type string, terminal_city string, "
                                     "terminal_address string, file_name string, file_day timestamp_ntz")
    return scd2.history_from_snapshots(df, TERMINALS)


def term_versions(df):
    return versions(df, key="terminal_id", attr="terminal_city")


def test_snapshot_moves_removals_and_returns(spark):
    d1, d2, d3, d4 = (ts(f"2025-02-0{i}") for i in (1, 2, 3, 4))
    snaps = [(d1, [("T1", "POS", "A", None), ("T2", "ATM", "A", "x")]),
             (d2, [("T1", "POS", "B", None)]),
             (d3, [("T1", "POS", "A", None)]),
             (d4, [("T1", "POS", "A", None), ("T2", "ATM", "A", "x")])]
    got = term_versions(replay(spark, snaps))
    assert got == [("T1", "A", d1, ts("2025-02-01 23:59:59"), "N"),
                   ("T1", "A", d3, OPEN, "N"),
                   ("T1", "B", d2, ts("2025-02-02 23:59:59"), "N"),
                   ("T2", "A", d1, d2, "N"),
                   ("T2", "A", ts("2025-02-02 00:00:01"), ts("2025-02-03 23:59:59"), "Y"),
                   ("T2", "A", d4, OPEN, "N")]
    assert term_versions(one_pass(spark, snaps)) == got


def test_one_pass_history_equals_day_by_day_replay(spark):
    rnd = random.Random(7)
    days = [ts("2025-02-01") + dt.timedelta(days=i) for i in range(8)]
    snaps = []
    for d in days:
        rows = []
        for t in range(6):
            if rnd.random() < 0.75:
                rows.append((f"T{t}", "POS", rnd.choice(["A", "B"]), rnd.choice([None, "x"])))
        snaps.append((d, rows))
    assert bag(one_pass(spark, snaps).collect()) == bag(replay(spark, snaps).collect())
    problems = scd2.integrity_problems(one_pass(spark, snaps), TERMINALS).collect()
    assert problems == []


def test_integrity_check_reports_each_broken_rule(spark):
    h = client_hist(spark, [("1", "a", ts("2024-01-01"), ts("2024-06-01"), "N"),
                            ("1", "b", ts("2024-05-01"), OPEN, "N"),
                            ("2", "a", ts("2024-01-01"), ts("2024-02-01"), "N"),
                            ("2", "a", ts("2024-03-01"), OPEN, "Q"),
                            ("3", "a", ts("2024-01-01"), ts("2024-02-01"), "N")])
    got = {(r[0], r[1]) for r in scd2.integrity_problems(h, CLIENTS).collect()}
    assert got == {("1", "overlap"), ("2", "gap"), ("2", "bad_flag"), ("3", "no_open")}
