"""The three fraud rules and the report they feed.

Two readings of each rule are provided. The default (``semantics="corrected"``) judges each
transaction by the versions valid at its time (:func:`join_point_in_time`) and pairs it with
its immediate predecessor for the city rule. The ``reference`` forms reproduce the original
report SQL as written: every version of every dimension joined by key alone, any blacklist entry
counting whatever its date, and the city rule ranked over all history.

Rules take an inclusive range of report days ``first_day .. last_day`` (midnights); a
transaction is judged for the day it happened on, so one call can report a single day or
backfill a whole period.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch import schemas
from cardwatch.constants import (CITY_HOP_MAX_GAP_SECONDS, EVENT_CITY_HOP, EVENT_CONTRACT,
                                 EVENT_PASSPORT, RESULT_REJECT, RESULT_SUCCESS)
from cardwatch.functions import day_start, gap_seconds, minute_field, open_end, ts_literal
from cardwatch.functions.columns import epoch_seconds
from cardwatch.operators.sequences import add_neighbour, add_rank

REPORT_COLUMNS = schemas.REP_FRAUD.fieldNames()

# Length of the stretches that the city rule cuts sequences into; at least the largest gap it looks back over.
STRETCH_SECONDS = 6 * CITY_HOP_MAX_GAP_SECONDS


def _t(value) -> Column:
    return value if isinstance(value, Column) else ts_literal(value)


def on_days(first_day, last_day, ts: str = "trans_date") -> Column:
    """``ts`` falls on one of the days ``first_day .. last_day``."""
    return (F.col(ts) >= _t(first_day)) & (F.col(ts) < F.date_add(_t(last_day), 1).cast("timestamp_ntz"))


def needed_for(days: list[_dt.datetime], ts: str = "trans_date") -> Column:
    """``ts`` is on one of these report days or in the hour before one, which the city rule looks back to.

    Neighbouring days make one range, so the condition stays short and reaches the scan.
    """
    ranges: list[list[_dt.datetime]] = []
    for day in sorted(days):
        start, end = day - _dt.timedelta(seconds=CITY_HOP_MAX_GAP_SECONDS), day + _dt.timedelta(days=1)
        if ranges and start <= ranges[-1][1]:
            ranges[-1][1] = end
        else:
            ranges.append([start, end])
    found = F.lit(False)
    for start, end in ranges:
        found = found | ((F.col(ts) >= ts_literal(start)) & (F.col(ts) < ts_literal(end)))
    return found


def report_rows(rows: DataFrame, event_type: str, report_dt: Column | None = None) -> DataFrame:
    """Rows in report shape: the transaction time, the client's passport, name and phone."""
    rdt = day_start("trans_date") if report_dt is None else report_dt
    return rows.select(F.col("trans_date").alias("event_dt"), F.col("passport_num").alias("passport"),
                       "fio", "phone", F.lit(event_type).alias("event_type"), rdt.alias("report_dt"))


def _resolved(enriched: DataFrame) -> DataFrame:
    return enriched.filter(F.col("client_id").isNotNull())


def passport_hits(enriched: DataFrame, blacklist: DataFrame, first_day, last_day=None, known: Column | None = None) -> DataFrame:
    """Transactions whose client's passport is blacklisted by the end of the day, or expired before it.

    ``enriched`` comes from :func:`join_point_in_time`; ``blacklist`` has one row per passport
    with its first ``entry_dt``. Meeting both conditions gives one row. With ``known``, an entry counts
    only where that condition on it and the transaction holds; ``entry`` is the whole row of the blacklist.
    """
    last_day = first_day if last_day is None else last_day
    d = day_start("trans_date")
    bl = blacklist.select(F.col("passport_num").alias("_bl_passport"), F.col("entry_dt").alias("_bl_entry"),
                          *([F.struct("*").alias("entry")] if known is not None else []))
    e = _resolved(enriched).filter(on_days(first_day, last_day))
    j = e.join(bl, F.col("passport_num") == F.col("_bl_passport"), "left")
    listed = F.col("_bl_entry").isNotNull() & (F.col("_bl_entry") < F.date_add(d, 1).cast("timestamp_ntz"))
    if known is not None:
        listed = listed & known
    expired = F.coalesce(F.col("passport_valid_to") < d, F.lit(False))
    return j.filter(listed | expired).select(*enriched.columns)


def passport_rule(enriched: DataFrame, blacklist: DataFrame, first_day, last_day=None, known: Column | None = None) -> DataFrame:
    """Type 1: a transaction with a blacklisted or expired passport."""
    return report_rows(passport_hits(enriched, blacklist, first_day, last_day, known), EVENT_PASSPORT)


def contract_hits(enriched: DataFrame, first_day, last_day=None) -> DataFrame:
    """Transactions on an account version that ended its contract before that day."""
    last_day = first_day if last_day is None else last_day
    e = _resolved(enriched).filter(on_days(first_day, last_day))
    return e.filter(F.col("valid_to") < day_start("trans_date"))


def contract_rule(enriched: DataFrame, first_day, last_day=None) -> DataFrame:
    """Type 2: a transaction on an expired contract."""
    return report_rows(contract_hits(enriched, first_day, last_day), EVENT_CONTRACT)


def city_hops(enriched: DataFrame, first_day=None, last_day=None, key: str = "passport_num") -> DataFrame:
    """Transactions made in another city less than an hour after the same passport's previous one.

    ``key`` names the column whose equal values form one sequence; rows without it are left out.
    The predecessor is the immediately preceding transaction of the sequence in order of time,
    then ``trans_id``, possibly on an earlier day; both cities must be known and differ, so an
    unknown terminal in between breaks the pair. Only the report days and the hour before them
    are read. Adds ``prev_trans_id``, ``prev_trans_date`` and ``prev_city``.

    Sequences are cut into stretches of a few hours, so a very busy one is spread over many tasks. A
    stretch also gets the last hour of the one before, since no earlier predecessor counts.
    """
    e = _resolved(enriched).filter(F.col(key).isNotNull() & F.col("trans_date").isNotNull())
    if first_day is not None:
        last_day = first_day if last_day is None else last_day
        start = F.timestamp_add("SECOND", F.lit(-CITY_HOP_MAX_GAP_SECONDS), _t(first_day))
        end = F.date_add(_t(last_day), 1).cast("timestamp_ntz")
        e = e.filter((F.col("trans_date") >= start) & (F.col("trans_date") < end))
    own = F.floor(epoch_seconds("trans_date") / STRETCH_SECONDS)
    hour_later = F.floor((epoch_seconds("trans_date") + CITY_HOP_MAX_GAP_SECONDS) / STRETCH_SECONDS)
    placed = (e.withColumn("_own", own)
              .withColumn("_stretch", F.explode(F.when(hour_later > own, F.array(own, hour_later)).otherwise(F.array(own)))))
    in_order = Window.partitionBy(key, "_stretch").orderBy("trans_date", "trans_id")
    p = placed.select("*", *[F.lag(c).over(in_order).alias(name) for c, name in (
        ("trans_id", "prev_trans_id"), ("trans_date", "prev_trans_date"), ("terminal_city", "prev_city"))])
    hop = (F.col("terminal_city").isNotNull() & F.col("prev_city").isNotNull()
           & (F.col("terminal_city") != F.col("prev_city"))
           & (gap_seconds("prev_trans_date", "trans_date") < CITY_HOP_MAX_GAP_SECONDS))
    out = p.filter((F.col("_own") == F.col("_stretch")) & hop).drop("_own", "_stretch")
    return out if first_day is None else out.filter(on_days(first_day, last_day))


def city_hop_rule(enriched: DataFrame, first_day, last_day=None) -> DataFrame:
    """Type 3: a transaction in another city less than an hour after the passport's previous one."""
    return report_rows(city_hops(enriched, first_day, last_day), EVENT_CITY_HOP)


def fraud_report(enriched: DataFrame, blacklist: DataFrame, first_day, last_day=None, known: Column | None = None) -> DataFrame:
    """Bag union of the three rules: a transaction appears at most once under each type.

    ``known`` limits the blacklist entries that count, as in :func:`passport_hits`.
    """
    return (passport_rule(enriched, blacklist, first_day, last_day, known)
            .unionByName(contract_rule(enriched, first_day, last_day))
            .unionByName(city_hop_rule(enriched, first_day, last_day)))


def flagged_transactions(enriched: DataFrame, blacklist: DataFrame, first_day, last_day=None) -> DataFrame:
    """The rows of ``enriched`` behind the report's rows, one for each rule a transaction meets, with its ``event_type``."""
    hits = [(passport_hits(enriched, blacklist, first_day, last_day), EVENT_PASSPORT),
            (contract_hits(enriched, first_day, last_day), EVENT_CONTRACT),
            (city_hops(enriched, first_day, last_day), EVENT_CITY_HOP)]
    first, *others = [rows.select(*enriched.columns, F.lit(kind).alias("event_type")) for rows, kind in hits]
    for rows in others:
        first = first.unionByName(rows)
    return first


def first_fraud_report(enriched: DataFrame, blacklist: DataFrame, first_day, last_day) -> DataFrame:
    """Each day's report as it was first written, before later files brought late lines, for all days at once.

    ``enriched`` and ``blacklist`` carry ``file_day``, the day of the file that each row came with.
    A day's report knows the rows of files up to that day. For the city rule a transaction in the
    last hour of a day also takes part in the next day's sequence, where more may be known.
    """
    day = day_start("trans_date")
    known = enriched.filter(F.col("file_day") <= day)
    listed = (blacklist.filter(F.col("entry_dt").isNotNull())
              .select("passport_num", F.greatest("entry_dt", "file_day").alias("entry_dt")))
    next_day = F.date_add(day, 1).cast("timestamp_ntz")
    late_hour = gap_seconds("trans_date", next_day) <= CITY_HOP_MAX_GAP_SECONDS
    sequences = (enriched.withColumn("_day", F.explode(F.when(late_hour, F.array(day, next_day)).otherwise(F.array(day))))
                 .filter(F.col("file_day") <= F.col("_day"))
                 .withColumn("_sequence", F.concat(F.col("_day").cast("string"), F.lit(" "), F.col("passport_num"))))
    hops = city_hops(sequences, key="_sequence").filter((F.col("_day") == day) & on_days(first_day, last_day))
    return (passport_rule(known, listed, first_day, last_day)
            .unionByName(contract_rule(known, first_day, last_day))
            .unionByName(report_rows(hops, EVENT_CITY_HOP)))


def report_changes(first: DataFrame, final: DataFrame) -> DataFrame:
    """Rows that ``final`` has more often than ``first`` as ``added``, the opposite as ``removed``, each as often."""
    both = first.withColumn("_n", F.lit(-1)).unionByName(final.withColumn("_n", F.lit(1)))
    net = both.groupBy(*REPORT_COLUMNS).agg(F.sum("_n").alias("_n")).filter("_n <> 0")
    return (net.withColumn("change", F.when(F.col("_n") > 0, "added").otherwise("removed"))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.abs("_n").cast("int"))))
            .select(*REPORT_COLUMNS, "change"))


def amount_guesses(facts: DataFrame, least_attempts: int = 3, within_seconds: int = 1200) -> DataFrame:
    """Successful transactions right after several rejected ones on their card, with ever smaller amounts.

    Adds ``attempts``: the length of the unbroken run of rejected transactions directly before, none
    longer ago than ``within_seconds``, whose amounts strictly fall down to the successful one's. A
    card's transactions are cut into stretches of that length, each judged together with the one
    before it, so a very busy card is spread over many tasks.
    """
    rows = facts.filter(F.col("card_num").isNotNull() & F.col("trans_date").isNotNull()).withColumn("_at", epoch_seconds("trans_date"))
    own = F.floor(F.col("_at") / within_seconds)
    rows = rows.withColumn("_own", own).withColumn("_stretch", F.explode(F.array(own, own + 1)))
    in_order = Window.partitionBy("card_num", "_stretch").orderBy("_at", "trans_id")
    by_time = Window.partitionBy("card_num", "_stretch").orderBy("_at").rangeBetween(Window.unboundedPreceding, -within_seconds - 1)
    falls = F.coalesce((F.col("oper_result") == RESULT_REJECT) & (F.col("amt") > F.lead("amt").over(in_order)), F.lit(False))
    placed = rows.withColumn("_place", F.row_number().over(in_order)).withColumn("_falls", falls)
    last_other = F.max(F.when(~F.col("_falls"), F.col("_place"))).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    too_old = F.count("*").over(by_time)
    attempts = F.col("_place") - 1 - F.greatest(F.coalesce(last_other, F.lit(0)), too_old)
    return (placed.withColumn("attempts", attempts.cast("long"))
            .filter((F.col("_own") == F.col("_stretch")) & (F.col("oper_result") == RESULT_SUCCESS) & (F.col("attempts") >= least_attempts))
            .select(*facts.columns, "attempts"))


# Rules as the original report SQL wrote them.

def passport_rule_reference(chain: DataFrame, blacklist: DataFrame, day) -> DataFrame:
    """Type 1 as written: any blacklist entry counts regardless of its date, and every version
    combination of the chain gives its own row."""
    d = _t(day)
    listed = blacklist.select(F.col("passport_num").alias("_bl")).distinct().withColumn("_in", F.lit(True))
    rows = chain.filter(day_start("trans_date") == d)
    j = rows.join(listed, F.col("passport_num") == F.col("_bl"), "left")
    hit = F.col("_in").isNotNull() | (F.coalesce(F.col("passport_valid_to"), open_end()) < d)
    return report_rows(j.filter(hit), EVENT_PASSPORT, d)


def contract_rule_reference(chain: DataFrame, day) -> DataFrame:
    """Type 2 as written: every account version joined, so a superseded contract end still fires."""
    d = _t(day)
    rows = chain.filter((day_start("trans_date") == d) & (F.col("valid_to") < d))
    return report_rows(rows, EVENT_CONTRACT, d)


# Tie-breakers after the written order (time, trans_id, city): they only make the choice among
# otherwise equal rows deterministic.
_REFERENCE_ORDER = ["trans_date", "trans_id", "_city_null", "terminal_city", "fio", "phone",
                    "client_id", "account_num"]


def city_change_candidates(rows: DataFrame, only_success: bool = False) -> DataFrame:
    """Rows whose next row of the same passport (NULL passports form one group) is in another
    known city, with the minute field of the gap below 60 -- which, as written, any gap meets.

    ``rows`` carry ``terminal_city`` from every terminal version. Rows without a time can never
    be candidates nor make one, so they are left out before ordering.
    """
    r = rows.filter(F.col("trans_date").isNotNull()).withColumn("_city_null", F.col("terminal_city").isNull())
    n = add_neighbour(r, "passport_num", _REFERENCE_ORDER, ["terminal_city", "trans_date"], "next", "next_")
    keep = (F.col("terminal_city").isNotNull() & F.col("next_terminal_city").isNotNull()
            & (F.col("terminal_city") != F.col("next_terminal_city"))
            & (minute_field("trans_date", "next_trans_date") < 60))
    if only_success:
        keep = keep & (F.col("oper_result") == RESULT_SUCCESS)
    return n.filter(keep).drop("_city_null")


def city_hop_rule_reference(rows: DataFrame, day, only_success: bool = False,
                            report_ts=None) -> DataFrame:
    """Type 3 as written: each passport's second-ever city change, reported if it falls on ``day``."""
    d = _t(day)
    ranked = add_rank(city_change_candidates(rows, only_success), "passport_num", "trans_date", last=2)
    hits = ranked.filter((F.col("num") == 2) & (day_start("trans_date") == d))
    return report_rows(hits, EVENT_CITY_HOP, d if report_ts is None else _t(report_ts))
