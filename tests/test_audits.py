"""Corrections, reconciliation, linked clients and amount guessing against plain derivations."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from cardwatch.operators.fraud import amount_guesses
from cardwatch.operators.groups import connected_groups
from cardwatch.plans import investigation, jobs
from tests.helpers import bag, duckdb_rows

NEWEST = """
WITH sent AS (
    SELECT trans_id, trans_date::TIMESTAMP AS trans_date, card_num, oper_type,
           replace(amt, ',', '.')::DECIMAL(11, 2) AS amt, oper_result, terminal, file_name,
           strptime(regexp_extract(file_name, '_(\\d{8})', 1), '%d%m%Y') AS day
    FROM feed_transactions),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY trans_id ORDER BY day, file_name) AS first,
           row_number() OVER (PARTITION BY trans_id ORDER BY day DESC, file_name DESC) AS newest
    FROM sent)
SELECT n.trans_id, n.trans_date, n.card_num, n.oper_type, n.amt, n.oper_result, n.terminal, f.amt, n.file_name
FROM placed n JOIN placed f USING (trans_id)
WHERE n.newest = 1 AND f.first = 1
  AND (n.trans_date, n.card_num, n.oper_type, n.amt, n.oper_result, n.terminal)
      IS DISTINCT FROM (f.trans_date, f.card_num, f.oper_type, f.amt, f.oper_result, f.terminal)
"""


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_corrections_are_the_newest_values(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    got = bag(investigation.apply_corrections(spark, tables).collect())
    assert got == bag(duckdb_rows(tables, NEWEST))


def test_corrected_fact_keeps_every_transaction_once(spark, small_tables):
    changed = investigation.apply_corrections(spark, small_tables)
    folder = changed.inputFiles()[0].rsplit("/corrections/", 1)[0]
    fact, stored = spark.read.parquet(f"{folder}/fact_transactions"), jobs.load_fact_transactions(spark, small_tables)
    replaced = spark.read.parquet(f"{folder}/replaced_transactions")
    assert bag(fact.select("trans_id").collect()) == bag(stored.select("trans_id").collect())
    assert bag(stored.collect()) - bag(fact.collect()) == bag(replaced.collect())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_reconciliation_compares_values(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    want = set()
    marks = {name: at for name, at in duckdb_rows(tables, "SELECT tablename, last_update FROM meta_loading")}
    for name, key, columns, renamed in (
            ("clients", "client_id", ["last_name", "first_name", "patronymic", "date_of_birth", "passport_num", "passport_valid_to", "phone"], {}),
            ("accounts", "account_num", ["valid_to", "client"], {"account_num": "account"}), ("cards", "card_num", ["account_num"], {"account_num": "account"})):
        source, stored, extracted = defaultdict(set), defaultdict(set), set()
        for k, at, *values in duckdb_rows(tables, f"SELECT {', '.join(renamed.get(c, c) for c in (key,))}, coalesce(update_dt, create_dt), "
                                                  f"{', '.join(renamed.get(c, c) for c in columns)} FROM bank_{name}"):
            source[k].add(tuple(values))
            if at > marks[f"DIM_{name.upper()}_HIST"]:
                extracted.add(k)
        for k, *values in duckdb_rows(tables, f"SELECT {key}, {', '.join(columns)} FROM dim_{name}_hist "
                                              "WHERE deleted_flg = 'N' AND effective_to = TIMESTAMP '2999-12-31'"):
            stored[k].add(tuple(values))
        for k in source.keys() | stored.keys():
            a, b = source.get(k, set()), stored.get(k, set())
            if a != b:
                kind = "new" if not b else "removed" if not a else "changed"
                other = [c for i, c in enumerate(columns) if {v[i] for v in a} != {v[i] for v in b}]
                want.add((name, k, kind, ",".join(sorted(other)) if kind == "changed" else None, kind == "removed" or k in extracted))
    got = investigation.reconcile_sources(spark, tables).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def groups_of(pairs):
    group = {i: i for i, _ in pairs}
    by_value = defaultdict(list)
    for i, value in pairs:
        by_value[value].append(i)
    changed = True
    while changed:
        changed = False
        for members in by_value.values():
            least = min(group[i] for i in members)
            changed |= any(group[i] != least for i in members)
            group.update(dict.fromkeys(members, least))
    return group


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_linked_clients_share_values_directly_or_through_others(spark, data_root, scale):
    rows = duckdb_rows(f"{data_root}/{scale}", """SELECT client_id, passport_num, phone FROM bank_clients
                                                  UNION SELECT client_id, passport_num, phone FROM dim_clients_hist""")
    group = groups_of([(k, (kind, v)) for k, passport, phone in rows for kind, v in (("p", passport), ("t", phone)) if v and v.strip()])
    sizes = defaultdict(int)
    for g in group.values():
        sizes[g] += 1
    got = investigation.linked_clients(spark, f"{data_root}/{scale}").collect()
    assert sorted(map(tuple, got)) == sorted((k, g, sizes[g]) for k, g in group.items() if sizes[g] > 1)


def test_a_long_chain_is_one_group(spark):
    ids = [f"{i:04}" for i in random.Random(1).sample(range(1000), 200)]
    pairs = [(k, str(i)) for i, k in enumerate(ids)] + [(k, str(i + 1)) for i, k in enumerate(ids)]
    rounds = []

    def store(df):
        rounds.append(1)
        return spark.createDataFrame(df.collect(), df.schema)

    got = connected_groups(spark.createDataFrame(pairs, "id string, value string"), store).collect()
    assert {r.group_id for r in got} == {min(ids)} and len(got) == 200
    assert len(rounds) < 30


def test_amount_guesses_equal_a_plain_scan(spark):
    rng = random.Random(4)
    start = dt.datetime(2025, 2, 1)
    rows = [(f"{i:05}", start + dt.timedelta(seconds=60 * rng.randint(0, 3000)), rng.choice(["a", "b", None]),
             rng.choice([None, *[Decimal(n) for n in range(1, 9)]]), rng.choice(["REJECT", "REJECT", "REJECT", "SUCCESS"])) for i in range(6000)]
    want = {}
    for card in ("a", "b"):
        own = sorted((r for r in rows if r[2] == card), key=lambda r: (r[1], r[0]))
        for i, row in enumerate(own):
            n, last = 0, row
            while row[4] == "SUCCESS" and n < i:
                before = own[i - n - 1]
                if before[4] != "REJECT" or None in (before[3], last[3]) or before[3] <= last[3] or (row[1] - before[1]).total_seconds() > 1200:
                    break
                n, last = n + 1, before
            if n >= 3:
                want[row[0]] = n
    facts = spark.createDataFrame(rows, "trans_id string, trans_date timestamp_ntz, card_num string, amt decimal(11,2), oper_result string")
    assert want and {r.trans_id: r.attempts for r in amount_guesses(facts).collect()} == want
