"""Conversation repair against an exhaustive search. All messages are made up."""

import hashlib
import random

import pytest

from cardwatch.llm import conversation_repair

NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("a", "u"): "u", ("u", "a"): "a"}


def faults(rows):
    seen, found = set(), []
    for _, role, text in rows:
        said = text.rstrip(" \t\n\v\f\r")
        found.append("blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else "")
        seen.add((role, text))
    return found


def exhaustive(rows):
    """(cost, audit, messages) of the cheapest repair, trying every edit at every message."""
    best = {"": (0, "", ())}

    def reach(table, state, new):
        if state is not None and (state not in table or new[:2] < table[state][:2]):
            table[state] = new

    def insert():
        for _ in range(4):
            for state, (cost, audit, out) in list(best.items()):
                for role in ("user", "assistant"):
                    reach(best, NEXT.get((state, role[0])), (cost + 5, audit + "I", (*out, f"{role}:")))

    for (_, role, text), fault in zip(rows, faults(rows)):
        insert()
        after = {}
        for state, (cost, audit, out) in best.items():
            reach(after, state, (cost + 2, audit + "D", out))
            if fault not in ("blank", "duplicate"):
                stays = cost + 5 * (fault == "truncated")
                reach(after, NEXT.get((state, role[:1])), (stays, audit + "K", (*out, f"{role}:{text}")))
                for other in ("user", "assistant"):
                    reach(after, NEXT.get((state, other[0])), (stays + 1, audit + "R", (*out, f"{other}:{text}")))
        best = after
    insert()
    return min((best[s] for s in ("", "a") if s in best), key=lambda found: found[:2])


def dialogue(rng):
    return [(turn, rng.choice(["system", "user", "assistant", "tool"]), rng.choice(["", " \t", "x", "y.", "z! ", f"{turn}.", f"{turn}"]))
            for turn in range(rng.randint(1, 10)) if rng.random() < 0.9]


@pytest.mark.parametrize("block", [256, 3])
def test_repairs_equal_an_exhaustive_search(spark, monkeypatch, block):
    monkeypatch.setattr(conversation_repair, "BLOCK", block)
    rng = random.Random(3)
    talks = {i: rows for i in range(1500) if (rows := dialogue(rng))}
    table = spark.createDataFrame([(i, *row, "x", 0) for i, rows in talks.items() for row in rows],
                                  "conv_id long, turn int, role string, text string, dialogue string, step int")
    got = {r.conv_id: r for r in conversation_repair.repairs_with_digests(spark, table.repartition(7)).collect()}
    assert got.keys() == talks.keys()
    for i, rows in talks.items():
        cost, audit, out = exhaustive(rows)
        kinds, turns, r = faults(rows), [t for t, *_ in rows], got[i]
        assert (r.cost, r.audit, r.repaired_sha256) == (cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest())
        assert [r.blank, r.duplicate, r.truncated] == [kinds.count(k) for k in ("blank", "duplicate", "truncated")]
        assert r.gaps == max(turns) - min(turns) + 1 - len(turns)
        assert r.illegal == sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))


def test_a_long_conversation_over_many_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 700)
    try:
        rows = [(1, i, "user" if i % 2 == 0 else "assistant", f"message {i}.") for i in range(20_000)] + [(2, 0, "user", "hi.")]
        table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
        got = {r.conv_id: r for r in conversation_repair.repairs_with_digests(spark, table).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got[1].audit == "K" * 20_000 and got[2].audit == "D"
    assert got[1].repaired_sha256 == hashlib.sha256("\n".join(f"{r}:{t}" for _, _, r, t in rows[:-1]).encode()).hexdigest()


def test_odd_rows(spark):
    schema = "conv_id string, turn long, role string, text string"
    table = spark.createDataFrame([
        (None, None, None, None), ("a", None, "user", "first?"), ("a", 4, "assistant", "then."), ("a", 4, "assistant", "then."),
        ("b", None, "user", "x" * 500_000 + "."), ("b", 9, "tool", "é☃😀!")], schema)
    findings, messages = conversation_repair.repair(spark, table)
    assert {r.conv_id: (r.gaps, r.blank, r.duplicate, r.illegal, r.cost, r.audit) for r in findings.collect()} == {
        None: (0, 1, 0, 0, 2, "D"), "a": (0, 0, 1, 1, 2, "KKD"), "b": (0, 0, 0, 1, 1, "KR")}
    assert sorted((r.conv_id, r.step, r.role, r.text[-6:]) for r in messages.collect()) == [
        ("a", 1, "user", "first?"), ("a", 2, "assistant", "then."), ("b", 1, "user", "xxxxx."), ("b", 2, "assistant", "é☃😀!")]
    assert conversation_repair.repairs_with_digests(spark, table.limit(0)).count() == 0
