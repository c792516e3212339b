"""Jobs that write or stamp tables, against rows derived in plain ways from their input."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cardwatch.plans import jobs
from cardwatch.plans.inputs import TableInputs
from tests.helpers import bag, duckdb_rows

DIFFERENT_ROWS = "SELECT count(*) FROM (SELECT DISTINCT * FROM {})"


def test_staging_holds_only_the_last_day(spark, small_tables):
    want = duckdb_rows(small_tables, """SELECT trans_id, trans_date, amt, card_num, oper_type, oper_result, terminal
                                        FROM feed_transactions WHERE file_name = 'transactions_02032025.txt'""")
    assert bag(jobs.stage_overwrite(spark, small_tables).collect()) == bag(want)


def test_appending_day_by_day_equals_one_load(spark, small_tables):
    appended = jobs.append_sink(spark, small_tables, rerun_day="2025-02-10")
    assert bag(appended.collect()) == bag(jobs.load_fact_transactions(spark, small_tables).collect())


def test_replayed_snapshots_equal_the_one_pass_history(spark, small_tables):
    replayed = jobs.terminal_history_replay(spark, small_tables, last_day="2025-02-06")
    at_once = jobs.terminal_history(spark, small_tables, last_day="2025-02-06").select(*replayed.columns)
    assert bag(replayed.collect()) == bag(at_once.collect())


def test_watermarks_move_to_the_latest_loaded_time(spark, small_tables):
    want = {}
    for mark, source in (("CLIENTS", "clients"), ("ACCOUNTS", "accounts"), ("CARDS", "cards")):
        want[f"DIM_{mark}_HIST"] = f"SELECT max(coalesce(update_dt, create_dt)) FROM bank_{source}"
    want["DIM_TERMINALS_HIST"] = "SELECT TIMESTAMP '2025-03-02'"
    want["FACT_TRANSACTIONS"] = "SELECT date_trunc('day', max(trans_date::TIMESTAMP))::TIMESTAMP FROM feed_transactions"
    want["FACT_PASSPORT_BLACKLIST"] = """SELECT max(first) FROM (
        SELECT arg_min(entry_dt::TIMESTAMP, (right(file_name, 9)[1:4], file_name[-11:-10], file_name[-13:-12], entry_dt)) AS first
        FROM feed_blacklist WHERE passport_num IS NOT NULL GROUP BY passport_num)"""
    got = {r.tablename: r.last_update for r in jobs.watermark_advance(spark, small_tables).collect()}
    assert got == {name: duckdb_rows(small_tables, sql)[0][0] for name, sql in want.items()}


def test_bootstrap_copies_each_source_row_once(spark, small_tables):
    got = {r.table_name: r.row_count for r in jobs.warehouse_bootstrap(spark, small_tables).collect()}
    for name in ("clients", "accounts", "cards"):
        assert got[f"dim_{name}_hist"] == duckdb_rows(small_tables, DIFFERENT_ROWS.format(f"bank_{name}"))[0][0]
    assert got["meta_loading"] == 6
    assert {got[t] for t in ("fact_transactions", "fact_passport_blacklist", "dim_terminals_hist", "rep_fraud")} == {0}


def test_dates_survive_the_round_trip_through_text(spark, small_tables):
    rows = jobs.date_round_trip(spark, small_tables).collect()
    assert len(rows) == duckdb_rows(small_tables, "SELECT count(*) FROM dim_accounts_hist")[0][0]
    assert all(r.same and r.round_trip == r.effective_to for r in rows)


def test_only_tombstones_of_this_run_carry_its_time(spark, small_tables):
    before = dt.datetime.now().replace(microsecond=0)
    rows = jobs.run_timestamp(spark, small_tables).collect()
    gone = duckdb_rows(small_tables, """SELECT DISTINCT client_id FROM dim_clients_hist
        WHERE deleted_flg = 'N' AND effective_to = TIMESTAMP '2999-12-31'
          AND client_id NOT IN (SELECT client_id FROM bank_clients)""")
    assert sorted(r.client_id for r in rows) == sorted(k for k, in gone)
    assert len({r.effective_from for r in rows}) <= 1
    assert all(before <= r.effective_from <= dt.datetime.now() and r.effective_from.microsecond == 0 for r in rows)


def snapshot(small_tables, name):
    return duckdb_rows(small_tables, f"""SELECT terminal_id, terminal_type, terminal_city, terminal_address
                                         FROM feed_terminals WHERE file_name = '{name}'""")


def test_one_snapshot_continues_the_terminal_history(spark, small_tables):
    columns = ["terminal_id", "terminal_type", "terminal_city", "terminal_address", "effective_from", "effective_to", "deleted_flg"]
    through = bag(jobs.terminal_history(spark, small_tables, last_day="2025-02-15").select(*columns).collect())
    assert bag(jobs.scd2_snapshot_delete(spark, small_tables).select(*columns).collect()) == through
    # Without removals, terminals missing from the snapshot keep their open live version.
    applied = bag(jobs.scd2_apply_snapshot(spark, small_tables).select(*columns).collect())
    here = {row[0] for row in snapshot(small_tables, "terminals_15022025.xlsx")}
    assert {row[0] for row in applied - through}.isdisjoint(here)
    assert all(row[5] == dt.datetime(2999, 12, 31) and row[6] == "N" for row in applied - through)
    assert all(row[0] not in here for row in through - applied)


def test_unchanged_terminals_are_left_out(spark, small_tables):
    stored = {tuple(r) for r in jobs.terminal_history(spark, small_tables, last_day="2025-02-14").select(
        "terminal_id", "terminal_type", "terminal_city", "terminal_address").collect()}
    want = [row for row in snapshot(small_tables, "terminals_15022025.xlsx") if None in row or row not in stored]
    assert bag(jobs.anti_join_unchanged(spark, small_tables).collect()) == bag(want)


@pytest.mark.parametrize("dimension", ["clients", "accounts", "cards", "terminals"])
def test_histories_are_sound_after_a_run(spark, small_tables, dimension):
    assert jobs.scd2_integrity_check(spark, small_tables, dim=dimension).collect() == []


def test_reference_report_is_the_bag_of_its_rules(spark, small_tables):
    day = "2025-02-02"
    rules = (jobs.fraud_passport_reference, jobs.fraud_contract_reference, jobs.fraud_city_hop_reference)
    want = sum((bag(rule(spark, small_tables, day=day).collect()) for rule in rules), Counter())
    assert want and bag(jobs.fraud_report_reference(spark, small_tables, day=day).collect()) == want


def test_a_day_is_refused_if_lines_conflict_on_another(spark, small_tables):
    inputs = TableInputs(spark, small_tables)
    day = (dt.datetime(2025, 2, 14), dt.datetime(2025, 2, 15))
    assert inputs.transactions(between=day).count() > 0
    lines = inputs.table("feed_transactions")
    # Made-up fault: a line of another day that comes twice with different amounts.
    twice = lines.where("file_name = 'transactions_20022025.txt'").limit(1).withColumn("amt", F.lit("0,01"))
    faulty = TableInputs(spark, small_tables)
    faulty._tables["feed_transactions"] = lines.unionByName(twice)
    with pytest.raises(Exception, match="different lines with one trans_id"):
        faulty.transactions(between=day)


def test_transactions_are_joined_without_being_written_first(spark, small_tables):
    inputs = TableInputs(spark, small_tables)
    assert inputs.enriched().count() == duckdb_rows(small_tables, "SELECT count(DISTINCT trans_id) FROM feed_transactions")[0][0]
    assert not [key for key in inputs._derived if key[:2] == ("stored", "transactions")]
    # Made up for the test: an amount that is no number fails also where nobody asks for amounts.
    inputs._tables["feed_transactions"] = inputs.table("feed_transactions").withColumn("amt", F.lit("much"))
    with pytest.raises(Exception, match="unreadable amount"):
        inputs.enriched().select("trans_id").collect()


def test_appending_goes_through_the_feed_once(spark, small_tables, monkeypatch):
    read = []
    monkeypatch.setattr(TableInputs, "read_files", lambda self, kind, names, f=TableInputs.read_files: read.append(kind) or f(self, kind, names))
    jobs.append_sink(spark, small_tables)
    assert read == ["transactions"]
