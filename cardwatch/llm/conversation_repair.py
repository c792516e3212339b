"""Repair of damaged dialogues by the cheapest edits.

A dialogue is well formed if it is empty, or has a user and an assistant taking turns, the user
first and the assistant last, after at most one system message. Each message may be kept, given the
role of user or assistant, or deleted; empty messages may be inserted. Blank and repeated messages
must go, and a truncated one costs extra if it stays.

The edits form a lattice: a node is the number of messages read and the last role written. A
Dijkstra search runs from each end, and both stop once no further meeting can be as cheap as the
best one. All the meetings of that cost are then compared, and the least string of edits wins.

Only short codes of the messages of one dialogue meet in a task, never their texts; a long dialogue
is searched in blocks whose results are joined.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.storage import JobTables
from cardwatch.operators.common import group_key

BLANKS = "\t\n\x0b\x0c\r "
RELABEL, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
BLOCK = 256

# What a message's code tells: its role's initial, if it must be deleted, if it is truncated.
INITIALS = "sua?"
MUST_GO, CUT_SHORT = 4, 8

# Last role written: none yet, system, user, assistant; and where a role's message leads from there.
NONE, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {(NONE, "s"): SYSTEM, (NONE, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
COMPLETE = (NONE, ASSISTANT)

Edits = tuple[int, str]


def _steps(code: int | None) -> Iterator[tuple[int, int, int, str]]:
    """(state, next state, cost, edit) of all edits at a message; without one, of all insertions."""
    for (state, role), after in NEXT.items():
        if code is None:
            if role != "s":
                yield state, after, INSERT, "I"
        elif not code & MUST_GO:
            stays = TRUNCATED if code & CUT_SHORT else 0
            if role == INITIALS[code & 3]:
                yield state, after, stays, "K"
            elif role != "s":
                yield state, after, stays + RELABEL, "R"
    if code is not None:
        for state in range(4):
            yield state, state, DELETE, "D"


STEPS = {code: tuple(_steps(code)) for code in [None, *range(16)]}


@lru_cache(maxsize=1 << 16)
def search(codes: bytes, begin: tuple[int, ...], end: tuple[int, ...]) -> Edits | None:
    """The cheapest edits that lead through these messages from a state of `begin` to one of `end`.

    Edits of the same cost at one node never extend one another, so comparing whole strings agrees
    with comparing their parts, and each node needs only its least string.
    """
    last = len(codes)
    known = [{(0, state): (0, "") for state in begin}, {(last, state): (0, "") for state in end}]
    # Free edits always pass a message; of equally cheap nodes, those nearer to the search's start come first.
    heaps = [[(0, 0, state) for state in begin], [(0, 0, state) for state in end]]
    done: list[set] = [set(), set()]
    best = min((0 for node in known[0] if node in known[1]), default=None)
    while heaps[0] and heaps[1] and (best is None or heaps[0][0][0] + heaps[1][0][0] <= best):
        back = heaps[1][0] < heaps[0][0]
        cost, passed, state = heappop(heaps[back])
        at = last - passed if back else passed
        if (at, state) in done[back]:
            continue
        done[back].add((at, state))
        edits = known[back][at, state][1]
        message = at - 1 if back else at
        for move, code in ((0, None), (1, codes[message] if 0 <= message < last else None)):
            if move and code is None:
                continue
            for source, target, price, edit in STEPS[code]:
                if (target if back else source) != state:
                    continue
                node = (at - move, source) if back else (at + move, target)
                new = (cost + price, edit + edits if back else edits + edit)
                if node not in known[back] or new < known[back][node]:
                    known[back][node] = new
                    heappush(heaps[back], (new[0], passed + move, node[1]))
                    if node in known[1 - back]:
                        total = new[0] + known[1 - back][node][0]
                        best = total if best is None else min(best, total)
    if best is None:
        return None
    return best, min(edits + known[1][node][1] for node, (cost, edits) in known[0].items()
                     if node in known[1] and cost + known[1][node][0] == best)


def cheapest_edits(codes: bytes) -> Edits:
    """The cost and the least string of edits (D, I, K, R) that make a dialogue well formed."""
    if len(codes) <= BLOCK:
        return search(codes, (NONE,), COMPLETE)
    tables = [{(a, b): found for a in range(4) for b in range(4) if (found := search(codes[i:i + BLOCK], (a,), (b,)))}
              for i in range(0, len(codes), BLOCK)]
    while len(tables) > 1:
        pairs = list(zip(tables[::2], tables[1::2]))
        tables = [_joined(*pair) for pair in pairs] + tables[2 * len(pairs):]
    return min(tables[0][NONE, state] for state in COMPLETE)


def _joined(left: dict, right: dict) -> dict:
    out: dict = {}
    for (a, middle), (cost, edits) in left.items():
        for (start, b), (more, further) in right.items():
            if start == middle:
                new = (cost + more, edits + further)
                out[a, b] = min(out.get((a, b), new), new)
    return out


def rewritten(codes: bytes, edits: str) -> tuple[list[int], list[str]]:
    """For each message the edits leave: which one it was (-1 if inserted), and its new role, empty if unchanged."""
    rows, roles = [], []
    row, state = 0, NONE
    for edit in edits:
        if edit != "D":
            role = INITIALS[codes[row] & 3] if edit == "K" else "a" if state == USER else "u"
            state = NEXT[state, role]
            rows.append(-1 if edit == "I" else row)
            roles.append("" if edit == "K" else "assistant" if role == "a" else "user")
        row += edit != "I"
    return rows, roles


def read_messages(conversations: DataFrame) -> DataFrame:
    """Messages with their code; `same` and `as_well` together tell those with the same role and text."""
    role, text = (F.coalesce(F.col(c), F.lit(" ")) for c in ("role", "text"))
    said = F.rtrim(text, F.lit(BLANKS))
    initial = F.coalesce(*[F.when(F.startswith(role, F.lit(letter)), i) for i, letter in enumerate(INITIALS[:3])], F.lit(3))
    state = (F.when(said == "", MUST_GO).when(~F.substring(said, -1, 1).isin(".", "!", "?"), CUT_SHORT).otherwise(0))
    return conversations.select(
        group_key("conv_id").alias("dialogue"), F.col("turn").isNotNull().alias("has_turn"),
        F.coalesce("turn", F.lit(0)).cast("long").alias("turn"), role.alias("role"), text.alias("text"),
        F.xxhash64(role, text).alias("same"), F.xxhash64(text, role).alias("as_well"),
        (initial + state).cast("int").alias("code"))


def whole_dialogues(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows sorted by dialogue, dealt anew so that no dialogue is split."""
    held: list[pd.DataFrame] = []
    for pdf in batches:
        if not len(pdf):
            continue
        last = int(np.argmax(pdf["dialogue"].to_numpy() == pdf["dialogue"].iat[-1]))
        if last or (held and held[-1]["dialogue"].iat[-1] != pdf["dialogue"].iat[0]):
            yield pd.concat([*held, pdf[:last]], ignore_index=True)
            held = []
        held.append(pdf[last:])
    if held:
        yield pd.concat(held, ignore_index=True)


FINDINGS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def plan_repairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each dialogue a row with step 0 that holds the findings, and a row for each message left."""
    for pdf in whole_dialogues(batches):
        dialogue, turn, has_turn = (pdf[c].to_numpy() for c in ("dialogue", "turn", "has_turn"))
        code = pdf["code"].to_numpy().astype(np.uint8)
        new = np.append(True, dialogue[1:] != dialogue[:-1])
        first = np.flatnonzero(new)
        blank = code & MUST_GO > 0
        duplicate = pdf.duplicated(["dialogue", "same", "as_well"]).to_numpy() & ~blank
        code = np.where(duplicate, code & 3 | MUST_GO, code).astype(np.uint8)
        role = code & 3
        legal = np.isin(4 * np.append(3, role[:-1]) + role, [1, 6, 9])
        next_turn = has_turn & (new | ~np.append(False, has_turn[:-1]) | (np.append(0, turn[:-1]) != turn))
        lowest = np.minimum.reduceat(np.where(has_turn, turn, np.iinfo(np.int64).max), first)
        highest = np.maximum.reduceat(np.where(has_turn, turn, np.iinfo(np.int64).min), first)
        turns = np.add.reduceat(next_turn, first, dtype=np.int64)
        edits = [cheapest_edits(code[a:b].tobytes()) for a, b in zip(first, [*first[1:], len(code)])]
        yield pd.DataFrame({
            "dialogue": dialogue[first], "step": 0, "role": "", "same": 0, "as_well": 0,
            "gaps": np.where(turns > 0, highest - lowest + 1 - turns, 0),
            "blank": np.add.reduceat(blank, first, dtype=np.int64),
            "duplicate": np.add.reduceat(duplicate, first, dtype=np.int64),
            "truncated": np.add.reduceat(code & CUT_SHORT > 0, first, dtype=np.int64),
            "illegal": np.add.reduceat(~legal & ~new, first, dtype=np.int64),
            "cost": [cost for cost, _ in edits], "audit": [letters for _, letters in edits]})
        left = [rewritten(code[a:b].tobytes(), letters) for a, b, (_, letters) in zip(first, [*first[1:], len(code)], edits)]
        sizes = np.array([len(rows) for rows, _ in left])
        row = np.concatenate([np.array(rows, dtype=np.int64) for rows, _ in left])
        if not len(row):
            continue
        source = row + np.repeat(first, sizes)
        yield pd.DataFrame({
            "dialogue": np.repeat(dialogue[first], sizes),
            "step": np.arange(1, len(row) + 1) - np.repeat(np.cumsum(sizes) - sizes, sizes),
            "role": [role for _, roles in left for role in roles],
            **{c: np.where(row < 0, 0, pdf[c].to_numpy()[source]) for c in ("same", "as_well")},
            **dict.fromkeys(FINDINGS, 0), "audit": ""})


def _conversation(like: DataFrame) -> Column:
    """The conv_id behind `dialogue`, in the type it has in the given rows."""
    return (F.when(F.startswith("dialogue", F.lit("V")), F.expr("substring(dialogue, 2)"))
            .cast(like.schema["conv_id"].dataType).alias("conv_id"))


class Repaired(NamedTuple):
    """What was wrong with each conversation and how it was mended, and the messages it then has."""

    findings: DataFrame
    messages: DataFrame


def repair(spark: SparkSession, conversations: DataFrame) -> Repaired:
    """Repair every conversation (conv_id, turn, role, text) by the cheapest edits.

    Findings: conv_id, gaps (turn numbers missing between the lowest and the highest), the number
    of messages whose first fault is to be blank, a duplicate (of an earlier message's role and text)
    or truncated (its last character that is not blank ends no sentence), the number of illegal
    neighbours, the cost of the repair, and its audit: a letter for each edit in order, (K)eep,
    (R)elabel, (D)elete or (I)nsert. Of equally cheap repairs, the one with the least audit is made.
    Messages: conv_id, step (from 1), role, text.

    Messages stand in order of turn, those without one first; those of one turn by role, then by a
    hash of role and text. A missing role or text counts as one blank. Rows without a conv_id form
    one conversation. Conversations that lose all their messages have findings only.
    """
    messages = read_messages(conversations)
    order = ["dialogue", "has_turn", "turn", "role", "same", "as_well"]
    # Texts stay behind: a task sees a few numbers for each message of its dialogues.
    plans = JobTables(spark, "conversation-repair").store(
        messages.select(*order, "code").repartition("dialogue").sortWithinPartitions(*order)
        .mapInPandas(plan_repairs, "dialogue string, step long, role string, same long, as_well long, "
                     + ", ".join(f"{c} long" for c in FINDINGS) + ", audit string"))
    conv_id = _conversation(conversations)
    texts = (messages.groupBy("dialogue", "same", "as_well")
             .agg(F.first("role").alias("old_role"), F.first("text").alias("text")))
    left = plans.where("step > 0").join(texts, ["dialogue", "same", "as_well"], "left").select(
        conv_id, "step", F.when(F.col("role") == "", F.col("old_role")).otherwise(F.col("role")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
    return Repaired(plans.where("step = 0").select(conv_id, *FINDINGS, "audit"), left)


def fingerprints(messages: DataFrame) -> DataFrame:
    """(conv_id, sha256) of each conversation's lines `role:text`, joined by line breaks.

    A hash needs its input in order, so one task reads a conversation from end to end, but it holds
    no more than a batch of it.
    """
    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = None, None
        for pdf in batches:
            done = []
            for dialogue, line in zip(pdf["dialogue"], pdf["line"]):
                if dialogue != current:
                    if state:
                        done.append((current, state.hexdigest()))
                    current, state = dialogue, hashlib.sha256(line.encode())
                else:
                    state.update(b"\n" + line.encode())
            if done:
                yield pd.DataFrame(done, columns=["dialogue", "sha256"])
        if state:
            yield pd.DataFrame([(current, state.hexdigest())], columns=["dialogue", "sha256"])

    lines = messages.select(group_key("conv_id").alias("dialogue"), "step", F.concat("role", F.lit(":"), "text").alias("line"))
    return (lines.repartition("dialogue").sortWithinPartitions("dialogue", "step")
            .mapInPandas(digest, "dialogue string, sha256 string").select(_conversation(messages), "sha256"))


def repairs_with_digests(spark: SparkSession, conversations: DataFrame) -> DataFrame:
    """The findings of :func:`repair` and `repaired_sha256`, which stands for the messages of the repaired conversation."""
    repaired = repair(spark, conversations)
    hashes = fingerprints(repaired.messages).withColumnRenamed("conv_id", "hashed")
    return (repaired.findings.join(hashes, F.col("conv_id").eqNullSafe(F.col("hashed")), "left")
            .select(*repaired.findings.columns, F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")))
