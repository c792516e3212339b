"""Joins of transactions with the client, account, card and terminal histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions import full_name, minus_second, plus_second, trim_key, ts_literal


def _valid_at(ts: str, start: str, end: str):
    return (F.col(ts) >= F.col(start)) & (F.col(ts) <= F.col(end))


def _all_time(versions: DataFrame, key: str) -> DataFrame:
    """Versions and, for each key, rows without attributes for the times at which none is valid.

    ``versions`` has ``key``, ``start``, ``end`` and ``found``, a struct that is NULL in the added rows.
    Times are in whole seconds.
    """
    in_order = Window.partitionBy(key).orderBy("start")
    placed = (versions.withColumn("last_end", F.coalesce(F.lag("end").over(in_order), F.lit(_BEFORE_ALL).cast("timestamp_ntz")))
              .withColumn("is_last", F.lead("start").over(in_order).isNull()))
    version = F.struct("start", "end", "found")
    before = F.struct(plus_second("last_end").alias("start"), minus_second("start").alias("end"), F.lit(None).alias("found"))
    after = F.struct(plus_second("end").alias("start"), F.lit(_AFTER_ALL).cast("timestamp_ntz").alias("end"), F.lit(None).alias("found"))
    pieces = F.array(before, version, F.when(F.col("is_last"), after))
    return (placed.select(key, F.explode(pieces).alias("piece"))
            .where("piece IS NOT NULL AND piece.start <= piece.end").select(key, "piece.*"))


_BEFORE_ALL, _AFTER_ALL = "0001-01-01 00:00:00", "9999-12-30 00:00:00"


def _cut(timeline: DataFrame, key: str, versions: DataFrame, added: str) -> DataFrame:
    """The timeline with each row cut where the versions of its ``key`` change, and what they hold as ``added``."""
    v = _all_time(versions, "_of").withColumnsRenamed({"start": "_start", "end": "_end", "found": added})
    overlap = (F.col("start") <= F.col("_end")) & (F.col("end") >= F.col("_start"))
    return (timeline.join(v, (F.col(key) == F.col("_of")) & overlap, "left")
            .withColumn("start", F.greatest("start", "_start")).withColumn("end", F.least("end", "_end"))
            .drop("_of", "_start", "_end"))


def card_timeline(cards: DataFrame, accounts: DataFrame, clients: DataFrame) -> DataFrame:
    """One row for each stretch of time in which a card, its account and its holder all stay the same.

    Columns: ``card_num`` without padding, ``start``, ``end`` (both inclusive), then what is known of
    the account (``account_num``, ``valid_to``) and of the client; NULL from the first thing on that
    has no version then. The stretches of a card do not overlap, and together they cover its versions.
    """
    def versions(history: DataFrame, key: str, *found) -> DataFrame:
        return history.select(F.col(key).alias("_of"), F.col("effective_from").alias("start"),
                              F.col("effective_to").alias("end"), F.struct(*found).alias("found"))

    c = cards.select(trim_key("card_num").alias("card_num"), F.col("account_num").alias("_account"),
                     F.col("effective_from").alias("start"), F.col("effective_to").alias("end"))
    with_account = _cut(c, "_account", versions(accounts, "account_num", "account_num", "valid_to", "client"), "account")
    with_client = _cut(with_account.withColumn("_client", F.col("account.client")), "_client", versions(
        clients, "client_id", "client_id", "passport_num", "passport_valid_to", full_name().alias("fio"), "phone"), "holder")
    return with_client.select("card_num", "start", "end", "account.account_num", "account.valid_to", "holder.*")


def join_point_in_time(facts: DataFrame, cards: DataFrame, accounts: DataFrame, clients: DataFrame,
                       terminals: DataFrame, extra: list[str] | None = None,
                       card_found: str | None = None) -> DataFrame:
    """Each transaction with the card, account, client and terminal versions valid at its time.

    Versions are matched on key equality plus ``effective_from <= trans_date <= effective_to``
    (tombstones count, so a removed card still resolves to its owner). Whatever is not found, and
    everything after it in the chain, is NULL. Histories must be free of overlapping versions,
    which keeps exactly one row per transaction.

    The three histories behind a card are joined first, into :func:`card_timeline`, so the
    transactions are shuffled at most twice: by terminal, and then by card, after which they carry the
    holder's data. Very busy cards and terminals are split by the adaptive skew-join handling because
    the transactions stay on the preserved side.

    ``extra`` names further transaction columns to keep; ``card_found`` names a column to add that
    tells a transaction without a card version from one whose card has no account version.
    """
    return join_timeline(facts, card_timeline(cards, accounts, clients), terminals, extra, card_found)


def join_timeline(facts: DataFrame, held: DataFrame, terminals: DataFrame, extra: list[str] | None = None,
                  card_found: str | None = None) -> DataFrame:
    """:func:`join_point_in_time` with ``held``, a :func:`card_timeline` made before or some columns of one."""
    extra = extra or []
    f = facts.select("trans_id", "trans_date", F.col("card_num").alias("_card"), "terminal", *extra)
    t = terminals.select(F.col("terminal_id").alias("_t_id"), "terminal_city",
                         F.col("effective_from").alias("_t_from"), F.col("effective_to").alias("_t_to"))
    found = [c for c in held.columns if c not in ("card_num", "start", "end")]
    j = f.join(t, (F.col("terminal") == F.col("_t_id")) & _valid_at("trans_date", "_t_from", "_t_to"), "left")
    j = j.join(held, (F.col("_card") == F.col("card_num")) & _valid_at("trans_date", "start", "end"), "left")
    return j.select("trans_id", "trans_date", F.col("_card").alias("card_num"), *found, "terminal", "terminal_city", *extra,
                    *([F.col("start").isNotNull().alias(card_found)] if card_found else []))


def cards_as_of(cards: DataFrame, accounts: DataFrame, clients: DataFrame, at) -> DataFrame:
    """Each card standing at the moment ``at`` with its account and holder as they stood then.

    A tombstone does not stand. A card keeps its row when its account or client does not stand;
    what would come from there is NULL.
    """
    t = ts_literal(at)

    def standing(history: DataFrame) -> DataFrame:
        return history.filter((F.col("effective_from") <= t) & (F.col("effective_to") >= t)
                              & (F.col("deleted_flg") == "N"))

    holder = ["last_name", "first_name", "patronymic", "passport_num", "passport_valid_to", "phone"]
    a = standing(accounts).select("account_num", "valid_to", F.col("client").alias("client_id"))
    return (standing(cards).select("card_num", "account_num")
            .join(a, "account_num", "left")
            .join(standing(clients).select("client_id", *holder), "client_id", "left")
            .select("card_num", "account_num", "valid_to", "client_id", *holder))


def client_chain(clients: DataFrame, accounts: DataFrame, cards: DataFrame) -> DataFrame:
    """Every client version with every version of its accounts and their cards, by plain key
    equality (validity intervals ignored), outer from clients on."""
    cl = clients.select("client_id", "passport_num", "passport_valid_to", full_name().alias("fio"), "phone")
    a = accounts.select("account_num", "valid_to", F.col("client").alias("_a_client"))
    c = cards.select(F.col("account_num").alias("_c_acc"), trim_key("card_num").alias("card_num"))
    j = cl.join(a, F.col("client_id") == F.col("_a_client"), "left")
    j = j.join(c, F.col("account_num") == F.col("_c_acc"), "left")
    return j.drop("_a_client", "_c_acc")


def join_client_chain(clients: DataFrame, accounts: DataFrame, cards: DataFrame, facts: DataFrame,
                      extra: list[str] | None = None) -> DataFrame:
    """The dimension chain joined to transactions on the trimmed card number.

    One row per combination, so rows multiply with versions; a client without accounts, an
    account without cards, or a card without transactions still gives one row. The large join is
    an inner one, so the transactions of a very busy card can be split over tasks; rows without
    transactions are found by an anti join on the distinct card numbers and added.
    """
    extra = extra or []
    chain = client_chain(clients, accounts, cards)
    f = facts.select(F.col("card_num").alias("_t_card"), "trans_id", "trans_date", "terminal", *extra)
    same_card = F.col("_t_card") == F.col("card_num")
    idle = chain.join(f.select("_t_card").distinct(), same_card, "left_anti")
    j = f.join(chain, same_card).unionByName(idle, allowMissingColumns=True)
    return j.select("client_id", "passport_num", "passport_valid_to", "fio", "phone", "account_num",
                    "valid_to", "card_num", "trans_id", "trans_date", "terminal", *extra)


def join_trimmed_key(cards: DataFrame, facts: DataFrame) -> DataFrame:
    """Card history rows paired with transactions whose card number equals the stored number
    without its blank padding; any version, any flag."""
    c = cards.select("card_num", "account_num", "effective_from", trim_key("card_num").alias("_key"))
    f = facts.select(F.col("card_num").alias("_t_card"), "trans_id")
    return (f.join(c, F.col("_t_card") == F.col("_key"), "inner")
            .select("card_num", "account_num", "effective_from", "trans_id"))


def with_terminal_versions(rows: DataFrame, terminals: DataFrame) -> DataFrame:
    """Each row joined to every version of its terminal (``terminal_id = terminal``), keeping a
    NULL city where none matches."""
    t = terminals.select(F.col("terminal_id").alias("_t_id"), "terminal_city")
    return rows.join(t, F.col("terminal") == F.col("_t_id"), "left").drop("_t_id")
