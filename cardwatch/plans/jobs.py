"""Jobs over a folder of tables, one per report or load step.

Each job takes ``(spark, tables_dir, ...)`` with keyword parameters and returns a DataFrame.
Jobs whose purpose is to write a table (a history, a fact, the mart) write it into a fresh
folder under the session's shared storage root and return what they wrote.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch import schemas
from cardwatch.constants import (DIMENSIONS, SOURCE_DIMENSIONS, TERMINALS, WM_BLACKLIST,
                                 WM_TERMINALS, WM_TRANSACTIONS)
from cardwatch.functions import (amount, change_time, day_start, file_day, file_day_or_null, full_name,
                                 gap_seconds, minus_second, minute_field, open_end, plus_second,
                                 text_time, trim_key, ts_literal)
from cardwatch.operators import facts as fact_ops
from cardwatch.operators import fraud, incremental, scd2
from cardwatch.operators.joins import cards_as_of, join_client_chain, join_trimmed_key as trimmed_join
from cardwatch.operators.joins import with_terminal_versions
from cardwatch.operators.sequences import add_neighbour, add_rank
from cardwatch.plans.inputs import DEFAULT_RUN_TS, PLACED, TableInputs, as_day, as_time
from cardwatch.session import new_job_folder
from cardwatch.sources import sinks
from cardwatch.sources.feeds import feed_completeness as completeness
from cardwatch.sources.tables import read_source_table as source_scan

LAST_FEED_DAY = "2025-03-02"
MID_FEED_DAY = "2025-02-15"


def _dim(name: str):
    return DIMENSIONS[name]


# Scalar functions over the feeds and source tables ------------------------------------------------

def parse_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed times and file-name dates as timestamps without zone; malformed text fails."""
    t = TableInputs(spark, tables_dir).table("feed_transactions")
    return t.select("trans_id", "file_name", text_time("trans_date").alias("trans_ts"),
                    file_day("file_name").alias("file_day"))


def parse_decimal_comma(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amounts written with a decimal comma as exact two-decimal numbers."""
    t = TableInputs(spark, tables_dir).table("feed_transactions")
    return t.select("trans_id", "file_name", F.col("amt").alias("amt_text"), amount("amt").alias("amount"))


def coalesce_default(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change time falling back to creation time; a missing passport expiry meaning never."""
    c = TableInputs(spark, tables_dir).table("bank_clients")
    return c.select("client_id", change_time().alias("change_ts"),
                    F.coalesce("passport_valid_to", open_end()).alias("expiry"))


def full_name_of_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report's full name of each client row."""
    c = TableInputs(spark, tables_dir).table("bank_clients")
    return c.select("client_id", full_name().alias("fio"))


def trim_card_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card numbers as stored and without their blank padding."""
    c = TableInputs(spark, tables_dir).table("bank_cards")
    return c.select("card_num", trim_key("card_num").alias("card_key"))


def truncate_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each loaded transaction's day at midnight."""
    f = TableInputs(spark, tables_dir).transactions()
    return f.select("trans_id", day_start("trans_date").alias("trans_day"))


def shift_second(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Version boundaries shifted by one second either way."""
    h = TableInputs(spark, tables_dir).table("dim_accounts_hist")
    return h.select("account_num", "effective_from", minus_second("effective_from").alias("prev_end"),
                    plus_second("effective_to").alias("next_start"))


def date_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Version boundaries converted to text in the session's default format and back.

    Spark's default text form keeps the time of day and the four-digit year, so the round trip
    is exact (``same`` is true on every row), unlike a date-only format that would drop times.
    """
    h = TableInputs(spark, tables_dir).table("dim_accounts_hist")
    text = F.col("effective_to").cast("string")
    return h.select("account_num", "effective_to", text.alias("as_text"),
                    text.cast("timestamp_ntz").alias("round_trip"),
                    (text.cast("timestamp_ntz") == F.col("effective_to")).alias("same"))


def run_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clients removed at the source, as tombstones stamped with the wall-clock time of this run.

    All start at the same whole second; tombstones of earlier runs are not returned.
    """
    inputs = TableInputs(spark, tables_dir)
    dim = SOURCE_DIMENSIONS["clients"]
    now = ts_literal(_dt.datetime.now().replace(microsecond=0))
    live = scd2.renamed(inputs.source(dim), dim).select(dim.key)
    h = scd2.soft_delete(inputs.history_after_changes(dim), live, dim, minus_second(now), now)
    return (h.filter((F.col("deleted_flg") == "Y") & (F.col("effective_from") == now))
            .select(dim.key, "effective_from", "effective_to", F.lit(True).alias("stamped_now")))


# Projections, filters and lookups -----------------------------------------------------------------

def project_rename(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts in history shape: renamed key, change time as start, open end, live flag."""
    a = TableInputs(spark, tables_dir).table("bank_accounts")
    return a.select(F.col("account").alias("account_num"), "valid_to", "client",
                    change_time().alias("effective_from"), open_end().alias("effective_to"),
                    F.lit("N").alias("deleted_flg"))


def filter_predicates(spark: SparkSession, tables_dir: str, day: str = MID_FEED_DAY) -> DataFrame:
    """Accounts with a contract ended before ``day`` and no later update than creation, under
    three-valued logic."""
    a = TableInputs(spark, tables_dir).table("bank_accounts")
    d = ts_literal(as_day(day))
    return a.filter((F.col("valid_to") < d)
                    & (F.col("update_dt").isNull() | (F.col("update_dt") > F.col("create_dt"))))


def watermark_lookup(spark: SparkSession, tables_dir: str, name: str = WM_TRANSACTIONS) -> DataFrame:
    """The watermark of one table as a single row."""
    return incremental.watermark_lookup(TableInputs(spark, tables_dir).meta, name)


def report_day_filter(spark: SparkSession, tables_dir: str, day: str = "2025-02-14") -> DataFrame:
    """Loaded transactions that happened on ``day``, wherever the line arrived."""
    d = as_day(day)
    return TableInputs(spark, tables_dir).transactions(between=(d, d + _dt.timedelta(days=1)))


def current_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each card's current live version."""
    h = TableInputs(spark, tables_dir).table("dim_cards_hist")
    return scd2.current_versions(h).select("card_num", "account_num", "effective_from")


def conditional_update(spark: SparkSession, tables_dir: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """The account history with the open live versions of removed accounts ended at ``run_ts``
    minus one second; every other row, repeats included, unchanged."""
    inputs = TableInputs(spark, tables_dir)
    h = inputs.table("dim_accounts_hist")
    live = (inputs.table("bank_accounts").select(F.col("account").alias("account_num")).distinct()
            .withColumn("_live", F.lit(True)))
    r = ts_literal(as_time(run_ts))
    j = h.join(live, "account_num", "left")
    hit = scd2.is_open_live() & F.col("_live").isNull()
    return j.select("account_num", "valid_to", "client", "effective_from",
                    F.when(hit, minus_second(r)).otherwise(F.col("effective_to")).alias("effective_to"),
                    "deleted_flg")


# Incremental extraction and watermarks --------------------------------------------------------------

def incremental_extract(spark: SparkSession, tables_dir: str, dim: str = "clients") -> DataFrame:
    """Source rows changed strictly after the dimension's watermark."""
    return TableInputs(spark, tables_dir).changes(_dim(dim))


def max_change_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest change time of each source dimension's extracted batch."""
    inputs = TableInputs(spark, tables_dir)
    parts = [incremental.max_change_time(inputs.changes(d)).select(F.lit(d.watermark).alias("tablename"),
                                                                   "max_change")
             for d in SOURCE_DIMENSIONS.values()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def max_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest event time in each feed file: the day of the latest transaction, or the latest
    blacklist entry time."""
    inputs = TableInputs(spark, tables_dir)
    t = inputs.table("feed_transactions").groupBy("file_name").agg(
        day_start(F.max(text_time("trans_date"))).alias("max_time"))
    b = inputs.table("feed_blacklist").groupBy("file_name").agg(F.max(text_time("entry_dt")).alias("max_time"))
    return t.unionByName(b)


def batch_watermarks(inputs: TableInputs, transactions: DataFrame, new_blacklist: DataFrame,
                     terminal_days: DataFrame) -> DataFrame:
    """``(tablename, new_update)`` for one batch: latest change per source dimension, latest
    terminals file day, latest newly stored blacklist entry, and the day of the latest
    transaction."""
    parts = [incremental.max_change_time(inputs.changes(d))
             .select(F.lit(d.watermark).alias("tablename"), F.col("max_change").alias("new_update"))
             for d in SOURCE_DIMENSIONS.values()]
    parts.append(terminal_days.agg(F.max("file_day").alias("new_update"))
                 .select(F.lit(WM_TERMINALS).alias("tablename"), "new_update"))
    parts.append(new_blacklist.agg(F.max("entry_dt").alias("new_update"))
                 .select(F.lit(WM_BLACKLIST).alias("tablename"), "new_update"))
    parts.append(transactions.agg(day_start(F.max("trans_date")).alias("new_update"))
                 .select(F.lit(WM_TRANSACTIONS).alias("tablename"), "new_update"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def watermark_advance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watermarks after one batch holding every feed file and the source changes."""
    inputs = TableInputs(spark, tables_dir)
    stored = inputs.table("meta_loading").to(schemas.META_LOADING)
    facts = inputs.transactions()
    blacklist = inputs.blacklist()
    days = inputs.feed("terminals").select(file_day("file_name").alias("file_day")).distinct()
    out = incremental.advance_watermarks(stored, batch_watermarks(inputs, facts, blacklist, days))
    folder = new_job_folder(spark, "watermark_advance")
    sinks.overwrite(out, f"{folder}/meta_loading")
    return spark.read.parquet(f"{folder}/meta_loading")


# Facts -----------------------------------------------------------------------------------------

def load_fact_transactions(spark: SparkSession, tables_dir: str, last_day: str = LAST_FEED_DAY) -> DataFrame:
    """The transactions fact after loading every file up to ``last_day``, each file appended in
    day order; a file loaded again adds nothing."""
    inputs = TableInputs(spark, tables_dir)
    folder = new_job_folder(spark, "fact_transactions")
    batch = fact_ops.first_transactions(inputs.feed("transactions", last_day))
    sinks.append_new_by_day(spark, batch, f"{folder}/fact_transactions", schemas.FACT_TRANSACTIONS,
                            key="trans_id", order_by="trans_date")
    return sinks.read_fact(spark, f"{folder}/fact_transactions", schemas.FACT_TRANSACTIONS)


def load_fact_blacklist(spark: SparkSession, tables_dir: str, last_day: str = LAST_FEED_DAY) -> DataFrame:
    """The blacklist fact after loading every workbook up to ``last_day``: one row per passport
    with the first stored entry date."""
    inputs = TableInputs(spark, tables_dir)
    folder = new_job_folder(spark, "fact_passport_blacklist")
    batch = fact_ops.first_blacklist_entries(inputs.feed("blacklist", last_day))
    sinks.append_new_by_day(spark, batch, f"{folder}/fact_passport_blacklist",
                            schemas.FACT_PASSPORT_BLACKLIST, key="passport_num")
    return sinks.read_fact(spark, f"{folder}/fact_passport_blacklist", schemas.FACT_PASSPORT_BLACKLIST)


def validate_transactions_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction lines that would make the load fail or be ambiguous, with the reason, written
    to a quarantine table."""
    faults = fact_ops.transaction_faults(TableInputs(spark, tables_dir).table("feed_transactions"))
    folder = new_job_folder(spark, "quarantine")
    sinks.overwrite(faults, f"{folder}/quarantine_transactions")
    return spark.read.parquet(f"{folder}/quarantine_transactions")


def stage_overwrite(spark: SparkSession, tables_dir: str, day: str = LAST_FEED_DAY) -> DataFrame:
    """Staging after loading the file of the day before ``day`` and then the file of ``day``:
    only the latter's lines remain."""
    inputs = TableInputs(spark, tables_dir)
    folder = new_job_folder(spark, "stage")
    cols = schemas.TRANSACTION_LINE.fieldNames()
    d = as_day(day)
    for one in (d - _dt.timedelta(days=1), d):
        sinks.stage_overwrite(inputs.feed("transactions", day=one).select(*cols), f"{folder}/stg_transactions")
    return spark.read.parquet(f"{folder}/stg_transactions")


def append_sink(spark: SparkSession, tables_dir: str, rerun_day: str = LAST_FEED_DAY) -> DataFrame:
    """The transactions fact after appending each file's typed rows in day order, by column name,
    and then appending the ``rerun_day`` file again."""
    inputs = TableInputs(spark, tables_dir)
    folder = new_job_folder(spark, "append_sink")
    path = f"{folder}/fact_transactions"
    days = inputs.file_days("transactions")
    inputs.split_feeds(days, ("transactions",))
    for d in [*days, as_day(rerun_day)]:
        batch = fact_ops.first_transactions(inputs.feed("transactions", day=d))
        sinks.append_new_rows(spark, batch, path, schemas.FACT_TRANSACTIONS, key="trans_id",
                              load_day=d, order_by="trans_date")
    return sinks.read_fact(spark, path, schemas.FACT_TRANSACTIONS)


def load_fact_blacklist_before(inputs: TableInputs, day) -> DataFrame:
    return inputs.blacklist(as_day(day) - _dt.timedelta(days=1))


def anti_join_known_keys(spark: SparkSession, tables_dir: str, day: str = MID_FEED_DAY) -> DataFrame:
    """Rows of the day's blacklist file whose passport is not stored from earlier files."""
    inputs = TableInputs(spark, tables_dir)
    staged = inputs.feed("blacklist", day=day).select("entry_dt", "passport_num")
    return fact_ops.new_blacklist_entries(staged, load_fact_blacklist_before(inputs, day)) \
        .select("entry_dt", "passport_num")


# SCD2 -----------------------------------------------------------------------------------------

def _write_history(spark: SparkSession, df: DataFrame, name: str, dim) -> DataFrame:
    folder = new_job_folder(spark, name)
    sinks.overwrite(df.select(*scd2.history_columns(dim)), f"{folder}/{dim.history_table}")
    return spark.read.parquet(f"{folder}/{dim.history_table}")


def scd2_bootstrap(spark: SparkSession, tables_dir: str, dim: str = "clients") -> DataFrame:
    """First full load of a dimension from its source table, written as a new history."""
    d = _dim(dim)
    h = scd2.bootstrap(TableInputs(spark, tables_dir).source(d), d)
    return _write_history(spark, h, "scd2_bootstrap", d)


def scd2_apply_changes(spark: SparkSession, tables_dir: str, dim: str = "clients") -> DataFrame:
    """The history with the source changes since the watermark merged in, written anew."""
    d = _dim(dim)
    return _write_history(spark, TableInputs(spark, tables_dir).history_after_changes(d),
                          "scd2_apply_changes", d)


def scd2_soft_delete(spark: SparkSession, tables_dir: str, dim: str = "clients",
                     run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """The history after changes and the removals found at ``run_ts``, written anew."""
    d = _dim(dim)
    return _write_history(spark, TableInputs(spark, tables_dir).history_after_load(d, run_ts),
                          "scd2_soft_delete", d)


def capture_live_keys(spark: SparkSession, tables_dir: str, dim: str = "cards") -> DataFrame:
    """Every key present in the whole source table, exactly as stored."""
    d = _dim(dim)
    src = scd2.renamed(TableInputs(spark, tables_dir).source(d), d)
    out = src.select(d.key).filter(F.col(d.key).isNotNull()).distinct()
    return out.withColumnRenamed(d.key, d.source_key) if d.source_key != d.key else out


def anti_join_missing_keys(spark: SparkSession, tables_dir: str, dim: str = "accounts") -> DataFrame:
    """Open live versions whose key has left the source table."""
    d = _dim(dim)
    inputs = TableInputs(spark, tables_dir)
    live = scd2.renamed(inputs.source(d), d).select(d.key)
    gone = scd2.current_versions(inputs.table(d.history_table)).join(live, d.key, "left_anti")
    return gone.select(*d.columns, "effective_from")


def semi_join_in(spark: SparkSession, tables_dir: str, dim: str = "accounts") -> DataFrame:
    """History versions whose key has a change in the current extract."""
    d = _dim(dim)
    inputs = TableInputs(spark, tables_dir)
    keys = inputs.changes(d).select(d.key)
    return (inputs.table(d.history_table).select(*scd2.history_columns(d)).dropDuplicates()
            .join(keys, d.key, "left_semi"))


def merge_equi_theta(spark: SparkSession, tables_dir: str, dim: str = "accounts") -> DataFrame:
    """Update-only merge: open versions end a second before their key's first later change."""
    d = _dim(dim)
    inputs = TableInputs(spark, tables_dir)
    return scd2.close_before_changes(inputs.table(d.history_table), inputs.changes(d), d)


def terminal_history(spark: SparkSession, tables_dir: str, last_day: str | None = None) -> DataFrame:
    """The terminal history after every snapshot, or those up to ``last_day``, computed in one pass."""
    return TableInputs(spark, tables_dir).terminal_history(last_day)


def scd2_apply_snapshot(spark: SparkSession, tables_dir: str, day: str = MID_FEED_DAY) -> DataFrame:
    """The terminal history through the day before ``day`` with that day's snapshot applied."""
    inputs = TableInputs(spark, tables_dir)
    d = as_day(day)
    before = inputs.terminal_history(d - _dt.timedelta(days=1))
    return scd2.apply_snapshot(before, inputs.feed("terminals", day=d), TERMINALS, d)


def scd2_snapshot_delete(spark: SparkSession, tables_dir: str, day: str = MID_FEED_DAY) -> DataFrame:
    """:func:`scd2_apply_snapshot` followed by closing the terminals missing from the snapshot."""
    inputs = TableInputs(spark, tables_dir)
    d = as_day(day)
    applied = scd2_apply_snapshot(spark, tables_dir, day)
    return scd2.snapshot_delete(applied, inputs.feed("terminals", day=d), TERMINALS, d)


def terminal_history_replay(spark: SparkSession, tables_dir: str, last_day: str = LAST_FEED_DAY) -> DataFrame:
    """The terminal history built by applying each daily snapshot up to ``last_day`` in order,
    writing the history after each day (each day reads the previous day's table, so lineage
    stays one day long)."""
    inputs = TableInputs(spark, tables_dir)
    folder = new_job_folder(spark, "terminal_history_replay")
    days = [d for d in inputs.file_days("terminals") if d <= as_day(last_day)]
    history = schemas.empty(spark, schemas.DIM_TERMINALS_HIST)
    path = None
    for d in days:
        snap = inputs.feed("terminals", day=d)
        h = scd2.snapshot_delete(scd2.apply_snapshot(history, snap, TERMINALS, d), snap, TERMINALS, d)
        path = f"{folder}/day={d:%Y-%m-%d}/dim_terminals_hist"
        sinks.overwrite(h.select(*scd2.history_columns(TERMINALS)), path)
        history = spark.read.parquet(path)
    return history


def anti_join_unchanged(spark: SparkSession, tables_dir: str, day: str = MID_FEED_DAY) -> DataFrame:
    """Rows of the day's terminal snapshot equal (plainly, NULL never equal) to no stored version."""
    inputs = TableInputs(spark, tables_dir)
    d = as_day(day)
    stored = inputs.terminal_history(d - _dt.timedelta(days=1)).select(*TERMINALS.columns)
    snap = inputs.feed("terminals", day=d).select(*TERMINALS.columns)
    return snap.join(stored, TERMINALS.columns, "left_anti")


def compact_history(spark: SparkSession, tables_dir: str, dim: str = "cards",
                    run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """The history a run leaves, with consecutive versions that differ in nothing joined, written anew."""
    d = _dim(dim)
    h = TableInputs(spark, tables_dir).history_after_load(d, run_ts)
    return _write_history(spark, scd2.compact(h, d), "compact_history", d)


def scd2_integrity_check(spark: SparkSession, tables_dir: str, dim: str = "clients") -> DataFrame:
    """Violations of the type-2 rules in the history a run leaves (empty when it is sound)."""
    d = _dim(dim)
    inputs = TableInputs(spark, tables_dir)
    h = inputs.terminal_history() if d is TERMINALS else inputs.history_after_load(d, DEFAULT_RUN_TS)
    return scd2.integrity_problems(h, d)


def bank_as_of(spark: SparkSession, tables_dir: str, at: str = "2025-02-15 12:00:00") -> DataFrame:
    """The bank's cards with their accounts and holders as the histories know them for a past moment."""
    h = TableInputs(spark, tables_dir).histories_after_load(DEFAULT_RUN_TS)
    return cards_as_of(h["cards"], h["accounts"], h["clients"], as_time(at))


# Joins ----------------------------------------------------------------------------------------

def join_point_in_time(spark: SparkSession, tables_dir: str, last_day: str = LAST_FEED_DAY) -> DataFrame:
    """Each transaction with the card, account, client and terminal versions valid at its time."""
    return TableInputs(spark, tables_dir).enriched(last_day)


def _chain(inputs: TableInputs, last_day, run_ts=DEFAULT_RUN_TS, extra=None, facts=None) -> DataFrame:
    h = inputs.histories_after_load(run_ts)
    return join_client_chain(h["clients"], h["accounts"], h["cards"],
                             inputs.transactions(last_day) if facts is None else facts, extra=extra)


def _for_sequences(chain: DataFrame) -> DataFrame:
    """What the city rule as written needs of the chained transactions."""
    return chain.where("trans_date IS NOT NULL").drop("passport_valid_to", "valid_to", "card_num", "terminal")


def join_client_chain_of_tables(spark: SparkSession, tables_dir: str, last_day: str = LAST_FEED_DAY) -> DataFrame:
    """Every client, account and card version chained to the transactions by key alone."""
    return _chain(TableInputs(spark, tables_dir), last_day)


def join_trimmed_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card history rows paired with transactions on the card number without padding."""
    inputs = TableInputs(spark, tables_dir)
    return trimmed_join(inputs.table("dim_cards_hist").dropDuplicates(), inputs.transactions())


def existence_join_or(spark: SparkSession, tables_dir: str, day: str = MID_FEED_DAY) -> DataFrame:
    """Client versions whose passport is blacklisted or expired before ``day``, each once."""
    inputs = TableInputs(spark, tables_dir)
    listed = inputs.blacklist().select(F.col("passport_num").alias("_bl")).distinct() \
        .withColumn("_in", F.lit(True))
    h = inputs.table("dim_clients_hist").dropDuplicates()
    j = h.join(listed, F.col("passport_num") == F.col("_bl"), "left")
    blacklisted = F.col("_in").isNotNull()
    expired = F.coalesce("passport_valid_to", open_end()) < ts_literal(as_day(day))
    return j.filter(blacklisted | expired).select("client_id", "effective_from", "passport_num",
                                                  blacklisted.alias("blacklisted"))


# Sequences ------------------------------------------------------------------------------------

def _ordered(inputs: TableInputs) -> DataFrame:
    """What the sequences of a passport's transactions are made of, written once."""
    return inputs.stored(("sequence",), lambda: inputs.enriched().select("trans_id", "trans_date", "passport_num", "terminal_city"))


def lead_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each transaction, the city of the same passport's next transaction."""
    e = _ordered(TableInputs(spark, tables_dir))
    n = add_neighbour(e, "passport_num", ["trans_date", "trans_id"], ["terminal_city"], "next", "next_")
    return n.select("trans_id", "passport_num", "terminal_city", F.col("next_terminal_city").alias("next_city"))


def lead_time_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each transaction, the whole seconds until the same passport's next transaction."""
    e = _ordered(TableInputs(spark, tables_dir))
    n = add_neighbour(e, "passport_num", ["trans_date", "trans_id"], ["trans_date"], "next", "next_")
    return n.select("trans_id", "passport_num", gap_seconds("trans_date", "next_trans_date").alias("gap_seconds"))


def interval_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For consecutive transactions of a passport, the elapsed seconds and the interval's minute field."""
    e = _ordered(TableInputs(spark, tables_dir))
    n = add_neighbour(e, "passport_num", ["trans_date", "trans_id"], ["trans_date"], "next", "next_")
    return n.filter(F.col("next_trans_date").isNotNull()).select(
        "trans_id", gap_seconds("trans_date", "next_trans_date").alias("gap_seconds"),
        minute_field("trans_date", "next_trans_date").alias("minute_field"))


def _candidates(spark, tables_dir, last: int | None = None) -> DataFrame:
    inputs = TableInputs(spark, tables_dir)
    e = _ordered(inputs).filter(F.col("passport_num").isNotNull())
    n = add_neighbour(e, "passport_num", ["trans_date", "trans_id"], ["terminal_city", "trans_date"],
                      "next", "next_")
    keep = (F.col("terminal_city").isNotNull() & F.col("next_terminal_city").isNotNull()
            & (F.col("terminal_city") != F.col("next_terminal_city"))
            & (gap_seconds("trans_date", "next_trans_date") < 3600))
    found = n.filter(keep) if last else inputs.stored(("candidates",), lambda: n.filter(keep))
    return add_rank(found, "passport_num", "trans_date", last=last)


def rank_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each passport's city-change candidates ranked by time, ties sharing a rank."""
    return _candidates(spark, tables_dir).select("trans_id", "passport_num", "trans_date", "num")


def nth_per_group(spark: SparkSession, tables_dir: str, n: int = 2) -> DataFrame:
    """The candidates holding rank ``n`` within their passport."""
    return (_candidates(spark, tables_dir, last=n).filter(F.col("num") == n)
            .select("trans_id", "passport_num", "trans_date"))


# Fraud rules ----------------------------------------------------------------------------------

def fraud_passport(spark: SparkSession, tables_dir: str, day: str = LAST_FEED_DAY) -> DataFrame:
    """Rule 1 for ``day``: passport blacklisted by then, or expired."""
    inputs = TableInputs(spark, tables_dir)
    d = as_day(day)
    return fraud.passport_rule(inputs.report_input(d), inputs.blacklist(d), d)


def fraud_contract(spark: SparkSession, tables_dir: str, day: str = LAST_FEED_DAY) -> DataFrame:
    """Rule 2 for ``day``: contract ended before the day."""
    inputs = TableInputs(spark, tables_dir)
    d = as_day(day)
    return fraud.contract_rule(inputs.report_input(d), d)


def fraud_city_hop(spark: SparkSession, tables_dir: str, day: str = LAST_FEED_DAY) -> DataFrame:
    """Rule 3 for ``day``: another city less than an hour after the previous transaction."""
    inputs = TableInputs(spark, tables_dir)
    d = as_day(day)
    return fraud.city_hop_rule(inputs.report_input(d), d)


def union_rule_hits(spark: SparkSession, tables_dir: str, day: str = LAST_FEED_DAY) -> DataFrame:
    """The three rules' hits for ``day`` as one bag."""
    inputs = TableInputs(spark, tables_dir)
    d = as_day(day)
    return fraud.fraud_report(inputs.report_input(d), inputs.blacklist(d), d)


def fraud_report(spark: SparkSession, tables_dir: str, day: str = LAST_FEED_DAY) -> DataFrame:
    """The day's fraud report, replacing that report day in a fraud mart."""
    folder = new_job_folder(spark, "rep_fraud")
    rows = union_rule_hits(spark, tables_dir, day)
    sinks.replace_report_days(spark, rows, f"{folder}/rep_fraud", [as_day(day)], f"{folder}/staging")
    return sinks.read_report(spark, f"{folder}/rep_fraud")


def fraud_report_backfill(spark: SparkSession, tables_dir: str, first_day: str = "2025-02-01",
                          last_day: str = LAST_FEED_DAY) -> DataFrame:
    """The report of every day of the period from the complete data, in one pass, written to a
    mart partitioned by report day."""
    inputs = TableInputs(spark, tables_dir)
    f, l_ = as_day(first_day), as_day(last_day)
    rows = fraud.fraud_report(inputs.enriched_once(), inputs.blacklist(), f, l_)
    folder = new_job_folder(spark, "rep_fraud_backfill")
    sinks.write_report(rows, f"{folder}/rep_fraud")
    return sinks.read_report(spark, f"{folder}/rep_fraud")


def fraud_passport_reference(spark: SparkSession, tables_dir: str, day: str = LAST_FEED_DAY) -> DataFrame:
    """Rule 1 as the original SQL wrote it."""
    inputs = TableInputs(spark, tables_dir)
    d = as_day(day)
    return fraud.passport_rule_reference(_chain(inputs, d), inputs.blacklist(d), d)


def fraud_contract_reference(spark: SparkSession, tables_dir: str, day: str = LAST_FEED_DAY) -> DataFrame:
    """Rule 2 as the original SQL wrote it."""
    inputs = TableInputs(spark, tables_dir)
    d = as_day(day)
    return fraud.contract_rule_reference(_chain(inputs, d), d)


def fraud_city_hop_reference(spark: SparkSession, tables_dir: str, day: str = "2025-02-02") -> DataFrame:
    """Rule 3 as the original SQL wrote it."""
    inputs = TableInputs(spark, tables_dir)
    d = as_day(day)
    placed = with_terminal_versions(inputs.typed_transactions(d, PLACED), inputs.terminal_history(d))
    rows = inputs.stored(("chain", d), lambda: _for_sequences(_chain(inputs, d, extra=["terminal_city"], facts=placed)))
    return fraud.city_hop_rule_reference(rows, d)


def fraud_report_reference(spark: SparkSession, tables_dir: str, day: str = LAST_FEED_DAY) -> DataFrame:
    """The report as the original SQL computes it, appended to a fraud mart."""
    inputs = TableInputs(spark, tables_dir)
    d = as_day(day)
    facts = inputs.transactions(d, columns=PLACED)
    chain = inputs.stored(("day_chain", d), lambda: _chain(inputs, d, facts=facts.where(fraud.on_days(d, d))))
    # Cities are added before the clients' data, so that less goes through the shuffle by terminal.
    placed = with_terminal_versions(facts, inputs.terminal_history(d))
    sequences = inputs.stored(("chain", d), lambda: _for_sequences(_chain(inputs, d, extra=["terminal_city"], facts=placed)))
    rows = (fraud.passport_rule_reference(chain, inputs.blacklist(d), d)
            .unionByName(fraud.contract_rule_reference(chain, d))
            .unionByName(fraud.city_hop_rule_reference(sequences, d)))
    folder = new_job_folder(spark, "rep_fraud_reference")
    sinks.append(rows, f"{folder}/rep_fraud")
    return spark.read.parquet(f"{folder}/rep_fraud").to(schemas.REP_FRAUD)


def fraud_city_hop_success(spark: SparkSession, tables_dir: str, day: str = "2025-02-02",
                           run_ts: str = "2025-03-03 03:00:00") -> DataFrame:
    """The stand-alone city-change variant over the live source tables: only successful earlier
    transactions count, and the report is stamped with the run time."""
    inputs = TableInputs(spark, tables_dir)
    d = as_day(day)
    clients = inputs.table("bank_clients")
    accounts = inputs.table("bank_accounts").withColumnRenamed("account", "account_num")
    cards = inputs.table("bank_cards").withColumnRenamed("account", "account_num")
    placed = with_terminal_versions(inputs.typed_transactions(columns=[*PLACED, "oper_result"]), inputs.terminal_history())
    chain = join_client_chain(clients, accounts, cards, placed, extra=["oper_result", "terminal_city"])
    rows = inputs.stored(("chain",), lambda: _for_sequences(chain))
    return fraud.city_hop_rule_reference(rows, d, only_success=True, report_ts=as_time(run_ts))


# Sources ----------------------------------------------------------------------------------------

def read_source_table(spark: SparkSession, tables_dir: str, table: str = "bank_clients") -> DataFrame:
    """A bank source table scanned in full with its fixed schema."""
    return source_scan(spark, tables_dir, table)


def _file_names(inputs: TableInputs) -> DataFrame:
    parts = [inputs.table(t).select("file_name") for t in ("feed_transactions", "feed_blacklist", "feed_terminals")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).distinct()


def feed_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each feed and batch date, how many files arrived and whether exactly one did."""
    return completeness(_file_names(TableInputs(spark, tables_dir)))


def batch_date_from_filename(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The DDMMYYYY date each feed file carries in its name, NULL when it has none."""
    return _file_names(TableInputs(spark, tables_dir)).select(
        "file_name", file_day_or_null("file_name").alias("batch_date"))


# The daily job ----------------------------------------------------------------------------------

def warehouse_bootstrap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the warehouse, seed the watermarks and bootstrap the three source histories;
    returns each written table's row count."""
    from cardwatch.plans.warehouse import bootstrap_warehouse
    return bootstrap_warehouse(spark, TableInputs(spark, tables_dir), new_job_folder(spark, "warehouse"))


def daily_load(spark: SparkSession, tables_dir: str, day: str = "2025-02-01", run_ts: str | None = None) -> DataFrame:
    """One run of the incremental load for file day ``day``; returns the watermarks after it."""
    from cardwatch.plans.warehouse import Warehouse
    from cardwatch.plans.warehouse import daily_load as load
    inputs = TableInputs(spark, tables_dir)
    wh = Warehouse(spark, new_job_folder(spark, "warehouse"))
    meta = load(wh, inputs, as_day(day), as_time(run_ts) if run_ts else None)
    return inputs.meta if meta is None else meta


def daily_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole daily job over every file day in order; returns the final fraud mart."""
    from cardwatch.plans.warehouse import Warehouse
    from cardwatch.plans.warehouse import daily_run as run
    inputs = TableInputs(spark, tables_dir)
    return run(Warehouse(spark, new_job_folder(spark, "warehouse")), inputs)
