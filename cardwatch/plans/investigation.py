"""Jobs for the people who follow up the fraud report and check the warehouse: cases by client, blind spots, what
late lines changed, linked clients, corrected transactions, and differences from the source tables.

Each takes ``(spark, tables_dir)`` with keyword parameters, as the jobs in ``jobs.py`` do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.constants import EVENT_AMOUNT_GUESSING, EVENT_CITY_HOP, EVENT_CONTRACT, EVENT_PASSPORT, SOURCE_DIMENSIONS
from cardwatch.functions import day_start
from cardwatch.operators import facts, fraud
from cardwatch.operators.groups import connected_groups
from cardwatch.operators.reconcile import differences
from cardwatch.plans.inputs import DEFAULT_RUN_TS, PLACED, TableInputs, as_day
from cardwatch.session import new_job_folder
from cardwatch.sources import sinks

FIRST_FEED_DAY = "2025-02-01"
LAST_FEED_DAY = "2025-03-02"


def city_hop_by_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions in another city less than an hour after the same client's previous one.

    Clients are told apart by id: a shared passport number pairs nobody, and a new passport does
    not split a client.
    """
    hops = fraud.city_hops(TableInputs(spark, tables_dir).enriched_once(), key="client_id")
    return hops.select("trans_id", "client_id", F.col("trans_date").alias("event_dt"),
                       F.col("passport_num").alias("passport"), "fio", "phone",
                       F.lit(EVENT_CITY_HOP).alias("event_type"), day_start("trans_date").alias("report_dt"))


def fraud_cases(spark: SparkSession, tables_dir: str, first_day: str = FIRST_FEED_DAY,
                last_day: str = LAST_FEED_DAY) -> DataFrame:
    """Every client with flagged transactions in the period: hits by rule, money involved, first and last event.

    A transaction that several rules flag counts once in the number of transactions and in the amount.
    """
    inputs = TableInputs(spark, tables_dir)
    enriched = inputs.stored(("enriched_amounts",), lambda: inputs.enriched(extra=["amt"]))
    hits = fraud.flagged_transactions(enriched, inputs.blacklist(), as_day(first_day), as_day(last_day))
    kinds = {"passport_hits": EVENT_PASSPORT, "contract_hits": EVENT_CONTRACT, "city_hop_hits": EVENT_CITY_HOP}
    by_transaction = hits.groupBy("client_id", "trans_id").agg(
        *[F.count_if(F.col("event_type") == kind).alias(name) for name, kind in kinds.items()],
        F.first("amt").alias("amt"), F.first("trans_date").alias("trans_date"))
    return by_transaction.groupBy("client_id").agg(
        *[F.sum(name).alias(name) for name in kinds], F.count("*").alias("flagged_transactions"),
        F.sum("amt").alias("flagged_amt"), F.min("trans_date").alias("first_event"),
        F.max("trans_date").alias("last_event"))


def unresolved_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions that some fraud rule cannot judge, with the first thing that is unknown.

    In this order: the card, its account, the account's client, the client's passport, the terminal's city.
    """
    rows = TableInputs(spark, tables_dir).enriched(extra=["amt"], card_found="card_found")
    missing = (F.when(~F.col("card_found"), "card").when(F.col("account_num").isNull(), "account")
               .when(F.col("client_id").isNull(), "client").when(F.col("passport_num").isNull(), "passport")
               .when(F.col("terminal_city").isNull(), "terminal"))
    return (rows.select("trans_id", "trans_date", "card_num", "terminal", "amt", missing.alias("missing"))
            .filter(F.col("missing").isNotNull()))


def daily_report_changes(spark: SparkSession, tables_dir: str, first_day: str = FIRST_FEED_DAY,
                         last_day: str = LAST_FEED_DAY) -> DataFrame:
    """Report rows added or removed between each day's first report and its final one.

    Late transaction lines and later blacklist files are what makes them differ: terminal
    snapshots of later days say nothing about the time before them.
    """
    inputs = TableInputs(spark, tables_dir)
    first, last = as_day(first_day), as_day(last_day)
    enriched = inputs.stored(("dated_enriched",), lambda: inputs.enriched(
        run_ts=DEFAULT_RUN_TS, facts=facts.first_transactions(inputs.feed("transactions"), PLACED), extra=["file_day"]))
    blacklist = inputs.stored(("dated_blacklist",), lambda: facts.first_blacklist_entries(inputs.feed("blacklist")))
    return fraud.report_changes(fraud.first_fraud_report(enriched, blacklist, first, last),
                                fraud.fraud_report(enriched, blacklist, first, last))


def apply_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions that the bank sent again with other values, which an append-only load ignores.

    Writes the transactions fact with the newest values, and the rows they replace to a table of their own.
    """
    inputs = TableInputs(spark, tables_dir)
    folder = new_job_folder(spark, "apply_corrections")
    sinks.overwrite(facts.corrections(inputs.feed("transactions")), f"{folder}/corrections")
    changed = spark.read.parquet(f"{folder}/corrections")
    stored = inputs.transactions()
    sinks.overwrite(stored.join(changed.select("trans_id"), "trans_id", "left_semi"), f"{folder}/replaced_transactions")
    sinks.overwrite(stored.join(changed.select("trans_id"), "trans_id", "left_anti").unionByName(changed.select(*stored.columns)),
                    f"{folder}/fact_transactions")
    return changed


def reconcile_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys whose attributes differ between a source table and the live versions of its history, and
    whether the next load will notice."""
    inputs = TableInputs(spark, tables_dir)
    clients, accounts, cards = [differences(inputs.source(d), inputs.table(d.history_table), inputs.changes(d), d)
                                for d in SOURCE_DIMENSIONS.values()]
    return clients.unionByName(accounts).unionByName(cards)


def linked_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client records that may be one person or one ring: groups connected by a passport number or phone they ever had."""
    inputs = TableInputs(spark, tables_dir)
    folder = new_job_folder(spark, "linked_clients")
    tables = iter(range(1_000_000))

    def store(df: DataFrame) -> DataFrame:
        path = f"{folder}/{next(tables)}"
        sinks.overwrite(df, path)
        return spark.read.parquet(path)

    known = [inputs.table(t).select("client_id", "passport_num", "phone") for t in ("bank_clients", "dim_clients_hist")]
    kinds = F.array(*[F.struct(F.lit(c).alias("kind"), F.col(c).alias("text")) for c in ("passport_num", "phone")])
    pairs = (known[0].unionByName(known[1]).select(F.col("client_id").alias("id"), F.explode(kinds).alias("value"))
             .where(F.length(F.trim("value.text")) > 0))
    groups = connected_groups(pairs, store)
    sizes = groups.groupBy("group_id").agg(F.count("*").alias("group_size")).where("group_size > 1")
    return groups.join(sizes, "group_id").select(F.col("id").alias("client_id"), "group_id", "group_size")


def amount_guessing(inputs: TableInputs, transactions: DataFrame) -> DataFrame:
    """Type 4: a successful transaction after several rejected ones on its card with ever smaller amounts, as when
    someone guesses the available sum; only where the card, its account and its client are known."""
    hits = inputs.stored(("amount_guesses",), lambda: fraud.amount_guesses(transactions))
    rows = inputs.enriched(facts=hits, extra=["attempts"]).where("client_id IS NOT NULL")
    return rows.select("trans_id", F.col("trans_date").alias("event_dt"), F.col("passport_num").alias("passport"), "fio", "phone",
                       F.lit(EVENT_AMOUNT_GUESSING).alias("event_type"), day_start("trans_date").alias("report_dt"), "attempts")
