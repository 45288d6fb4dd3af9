"""Repair and prefix trie of small conversations, against plain restatements.

All turns here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from pyspark.sql import functions as F

from vitrine.llm.prefix_trie import prefix_trie
from vitrine.llm.repair import cheapest_edits, repair_conversations, repaired_texts
from vitrine.llm.turns import ordered_turns

SCHEMA = "conv_id long, turn long, role string, text string, position int, node string, mark int"


def conversations(spark, rows):
    """Turns with further columns named like the operators' own."""
    return spark.createDataFrame([(*r, 7, "x", 1) for r in rows], SCHEMA)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def every_repair(turns: bytes, inserted: int = 1):
    """(cost, audit) of all sound results with few insertions between turns."""

    def extend(at, roles, cost, audit, added):
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            yield cost, audit
        if added < inserted:
            for role in "ua":
                yield from extend(at, roles + role, cost + 5, audit + "I", added + 1)
        if at < len(turns):
            fault, role = divmod(turns[at], 4)
            yield from extend(at + 1, roles, cost + 2, audit + "D", 0)
            if fault < 2:
                stays = cost + 5 * fault
                if role < 3:
                    yield from extend(at + 1, roles + "sua"[role], stays, audit + "K", 0)
                for other in "ua":
                    yield from extend(at + 1, roles + other, stays + 1, audit + "R", 0)

    return extend(0, "", 0, "", 0)


def test_cheapest_edits_equal_all_tried():
    rng = random.Random(5)
    short = [bytes(t) for n in range(1, 3) for t in itertools.product(range(12), repeat=n)]
    longer = [bytes(rng.choices([0, 1, 2, 1, 2, 3, 5, 6, 9], k=n)) for n in (3, 3, 4) for _ in range(4)]
    for turns in short + longer:
        assert cheapest_edits(turns) == min(every_repair(turns)), turns


def test_long_conversation_is_searched_in_proportion():
    cost, audit = cheapest_edits(bytes([1, 1, 2] * 20_000))
    assert (cost, audit) == (30_000, "KRRRKK" * 10_000)


def test_repaired_turns_and_report(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi."), (1, 1, "user", "Hi."), (1, 4, "assistant", "Hello!"),
        (2, None, "user", "Is it?"), (2, 1, None, "  "), (2, 2, "tool", "Yes."),
        (3, 0, "user", None), (3, 0, "user", ""),
        (4, 5, "user", "cut o"), (4, 6, "assistant", "What?"),
        (5, 0, "user", "Why?"),
    ]
    report, repaired = repair_conversations(conversations(spark, rows))
    found = {r["conv_id"]: tuple(r)[1:] for r in report.select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit").collect()}
    assert found == {
        1: (2, 0, 1, 0, 1, 2, "KKDK"),
        2: (0, 1, 0, 0, 2, 3, "KDR"),
        3: (0, 2, 0, 0, 1, 4, "DD"),
        4: (0, 0, 0, 1, 0, 4, "DD"),
        5: (0, 0, 0, 0, 0, 2, "D"),
    }
    digests = dict(map(tuple, repaired_texts(repaired).collect()))
    assert digests == {
        1: sha256("system:Be brief.\nuser:Hi.\nassistant:Hello!"),
        2: sha256("user:Is it?\nassistant:Yes."),
    }


def test_inserted_turns_are_written(spark):
    kept = [(1, n, r, f"{r} {n}.") for n, r in enumerate(["user", "assistant"] * 2 + ["assistant", "user", "assistant"])]
    _, repaired = repair_conversations(conversations(spark, kept))
    assert [r["role"] for r in repaired.collect()] == ["user", "assistant"] * 3


def trie(rows, base, head):
    own = {}
    for conv_id, turn, role, text in rows:
        own.setdefault(conv_id, []).append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    rebuilt = {c: tuple(own.get(base(c), [])[: head(c)] + turns[head(c) :]) for c, turns in own.items()}
    members = {}
    for c, turns in rebuilt.items():
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(c)
    found = []
    for prefix, convs in members.items():
        below = [p for p in members if p[: len(prefix)] == prefix]
        inner = {p[:-1] for p in members if p}
        ends = sorted(c for c in convs if len(rebuilt[c]) == len(prefix))
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        found.append((
            min(convs), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(convs),
            sum(len(p) == len(prefix) + 1 for p in below), sum(p not in inner for p in below), saved,
            sha256(",".join(map(str, ends))),
        ))
    return sorted(found, key=str)


def test_trie_equals_rebuilt_texts(spark):
    rng = random.Random(3)
    rows = [
        (c, None if rng.random() < 0.1 else t, rng.choice(["user", "assistant", None]), rng.choice(["é", "b", "b", None]))
        for c in range(1, 60) for t in range(rng.randint(1, 6))
    ]
    rows += [(70, t, "user", "é") for t in range(40)]
    found = prefix_trie(conversations(spark, rows), F.col("conv_id") - F.col("conv_id") % 4, F.col("conv_id") % 3, 2)
    assert sorted(map(tuple, found.collect()), key=str) == trie(rows, lambda c: c - c % 4, lambda c: c % 3)


def test_conversation_longer_than_a_block(spark, monkeypatch):
    monkeypatch.setattr("vitrine.llm.prefix_trie.BLOCK", 3)
    rows = [(c, t, "user", "x" * (c == 2 and t == 17)) for c in (1, 2) for t in range(20)]
    found = prefix_trie(conversations(spark, rows), F.col("conv_id"), F.lit(0), 0)
    assert sorted(map(tuple, found.collect()), key=str) == trie(rows, lambda c: c, lambda c: 0)


def test_no_conversations(spark):
    empty = conversations(spark, [])
    assert prefix_trie(empty, F.col("conv_id"), F.lit(0), 0).count() == 0
    report, repaired = repair_conversations(empty)
    assert report.count() == repaired.count() == 0


def test_positions_follow_turns(spark):
    rows = [(2, 3, "b", "y"), (2, None, "z", "z"), (2, 3, "a", "z"), (2, 3, "b", "x"), (1, 9, "u", "u")]
    placed = ordered_turns(conversations(spark, rows)).orderBy("conv_id", "position").select("conv_id", "text", "position")
    assert [tuple(r) for r in placed.collect()] == [(1, "u", 1), (2, "z", 1), (2, "z", 2), (2, "x", 3), (2, "y", 4)]
