"""Mend conversations whose turns are lost, repeated, cut off or misattributed.

A sound conversation has an optional system turn and then pairs of a user's
and an assistant's turn.  Every turn can be kept, given the other role or
deleted, and empty turns can be inserted; each conversation gets the cheapest
set of such edits, found by depth-first branch-and-bound.

Turns are put in order by a sort that splits long conversations.  One task
then sees a conversation as one byte per turn, which is as much as the list of
its edits; texts only pass by when the edits are applied.

Defined results for odd rows: a null role or text counts as one blank; a null
turn comes first, and turns with the same number are ordered by role and text;
an empty table gives empty results.  Other columns are left out.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.line_dedup import BLANKS
from vitrine.llm.store import stored
from vitrine.llm.turns import ordered_turns, run_sha256

DELETE, INSERT, REROLE, CUT_OFF = 2, 5, 1, 5  # what an edit costs, and a cut-off turn that stays
ROLES = "sua"  # initials of system, user and assistant; any other role is number 3
SOUND, TRUNCATED, BLANK, DUPLICATE = range(4)
START, SYSTEM, USER, ASSISTANT = range(4)  # who spoke last
AFTER = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
REPLY = [USER, USER, ASSISTANT, USER]  # who an inserted or reattributed turn belongs to
NAMES = {USER: "user", ASSISTANT: "assistant"}


def moves(turn: int, state: int) -> list[tuple[str, int, int, int]]:
    """Edits for the next turn: initial, cost, turns used up and the state after it."""
    fault, role = divmod(turn, 4)
    found = [("D", DELETE, 1, state), ("I", INSERT, 0, REPLY[state])]
    if fault < BLANK:
        stays = CUT_OFF if fault == TRUNCATED else 0
        if role < 3 and ROLES[role] in AFTER[state]:
            found.append(("K", stays, 1, AFTER[state][ROLES[role]]))
        found.append(("R", REROLE + stays, 1, REPLY[state]))
    return found


MOVES = [[moves(turn, state) for state in range(4)] for turn in range(16)]
AT_END = [[], [("I", INSERT, 0, USER)], [("I", INSERT, 0, ASSISTANT)], []]


def suffix_bounds(turns: bytes) -> list[list[int]]:
    """For each place and state, the least that the turns from there on can cost."""
    bounds = [[0, 2 * INSERT, INSERT, 0]]
    for turn in reversed(turns):
        after = bounds[-1]
        here = [min(cost + after[to] for _, cost, used, to in MOVES[turn][state] if used) for state in range(4)]
        for _ in range(2):  # up to two insertions in a row can pay
            here = [min(least, INSERT + here[REPLY[state]]) for state, least in enumerate(here)]
        bounds.append(here)
    return bounds[::-1]


@functools.lru_cache(maxsize=1 << 14)
def cheapest_edits(turns: bytes) -> tuple[int, str]:
    """Cost and initials of the cheapest edits, of equally cheap ones the first in ASCII order.

    The search goes down the most promising prefix first and, among equally
    promising ones, in ASCII order.  So the first prefix that reaches a place
    and state at some cost comes first in ASCII order too, and the table of
    least costs rules out all later ones that aren't cheaper.
    """
    bounds = suffix_bounds(turns)
    reached = [[1 << 62] * 4 for _ in bounds]
    best, last_step = 1 << 62, None
    stack = [(0, START, 0, None)]
    while stack:
        at, state, cost, steps = stack.pop()
        if cost + bounds[at][state] > best or cost >= reached[at][state]:
            continue
        reached[at][state] = cost
        if at == len(turns) and state in (START, ASSISTANT):
            if cost < best:
                best, last_step = cost, steps
            continue
        edits = MOVES[turns[at]][state] if at < len(turns) else AT_END[state]
        options = sorted((cost + price + bounds[at + used][to], edit, price, used, to) for edit, price, used, to in edits)
        stack += [(at + used, to, cost + price, (steps, edit)) for _, edit, price, used, to in reversed(options)]
    audit = []
    while last_step:
        last_step, edit = last_step
        audit.append(edit)
    return best, "".join(reversed(audit))


def broken_pairs(turns: bytes) -> int:
    """Neighbours whose roles can't follow each other."""
    roles = [t % 4 for t in turns]
    return sum(pair not in ((0, 1), (1, 2), (2, 1)) for pair in zip(roles, roles[1:]))


def find_edits(marked: DataFrame) -> DataFrame:
    """Search every conversation; ``marked`` has conv_id, position and mark (fault and role)."""
    schema = pa.schema([("conv_id", pa.int64()), ("illegal", pa.int64()), ("cost", pa.int64()), ("audit", pa.string())])

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv_id, turns = None, bytearray()
        for batch in batches:
            done = []
            for here, mark in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if here != conv_id:
                    if turns:
                        done.append(result(conv_id, bytes(turns)))
                    conv_id, turns = here, bytearray()
                turns.append(mark)
            yield pa.RecordBatch.from_pylist(done, schema)
        if turns:
            yield pa.RecordBatch.from_pylist([result(conv_id, bytes(turns))], schema)

    def result(conv_id: int, turns: bytes) -> dict:
        cost, audit = cheapest_edits(turns)
        return {"conv_id": conv_id, "illegal": broken_pairs(turns), "cost": cost, "audit": audit}

    together = marked.repartition("conv_id").sortWithinPartitions("conv_id", "position")
    return together.select(F.col("conv_id").cast("long"), "mark").mapInArrow(solve, "conv_id long, illegal long, cost long, audit string")


def repair_conversations(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(report, repaired turns) of ``conversations`` (conv_id, turn, role, text).

    The report has one row per conversation: conv_id, gaps (turn numbers
    missing between the first and the last), blank, duplicate and truncated
    (turns with that as their first fault), illegal (neighbours whose roles
    can't follow each other), cost and audit (initials of the edits: keep,
    rerole, delete, insert).

    The repaired turns are conv_id, role and text.  Those of a conversation
    follow each other, in order, within one partition.
    """
    known = [F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")]
    turns = stored(ordered_turns(conversations.select("conv_id", "turn", *known)), "ordered-turns")
    # Two seeds: 128 bits keep unlike turns apart.
    same = ["conv_id", *[F.xxhash64(F.lit(seed), "role", "text").alias(f"hash_{seed}") for seed in range(2)]]
    first = turns.select(*same, "turn_id").groupBy("conv_id", "hash_0", "hash_1").agg(F.min("turn_id").alias("turn_id"))
    spoken = F.rtrim("text", F.lit(BLANKS))
    known_role = F.coalesce(*[F.when(F.col("role").startswith(r), i) for i, r in enumerate(ROLES)], F.lit(3))
    looks = F.when(spoken == "", BLANK).when(F.substring(spoken, -1, 1).isin(*".!?"), SOUND).otherwise(TRUNCATED)
    fault = F.when((F.col("looks") != BLANK) & F.col("first").isNull(), DUPLICATE).otherwise(F.col("looks"))
    marked = (
        turns.select("conv_id", "turn", "turn_id", "position", known_role.alias("known_role"), looks.alias("looks"))
        .join(first.select("turn_id", F.lit(True).alias("first")), "turn_id", "left")
        .select("conv_id", "turn", "position", "known_role", fault.alias("fault"))
        .withColumn("mark", F.col("fault") * 4 + F.col("known_role"))
    )
    marked = stored(marked, "marked-turns")
    missing = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    counts = marked.groupBy("conv_id").agg(
        F.coalesce(missing, F.lit(0)).alias("gaps"),
        *[F.count_if(F.col("fault") == f).alias(n) for f, n in ((BLANK, "blank"), (DUPLICATE, "duplicate"), (TRUNCATED, "truncated"))],
    )
    report = stored(counts.join(find_edits(marked), "conv_id"), "repairs")
    return report, apply_edits(turns, report)


def apply_edits(turns: DataFrame, report: DataFrame) -> DataFrame:
    """The turns that remain, each conversation's in order within one partition."""
    schema = pa.schema([("conv_id", pa.int64()), ("role", pa.string()), ("text", pa.string())])

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, audit, state = None, iter(""), START
        for batch in batches:
            kept = []
            for conv_id, position, role, text in zip(*[c.to_pylist() for c in batch.columns]):
                if position == 0:  # a conversation's edits come before its turns
                    kept += inserted_last(current, audit, state)
                    current, audit, state = conv_id, iter(text), START
                    continue
                for step in audit:
                    if step == "K":
                        state = AFTER[state][role[0]]
                        kept.append((conv_id, role, text))
                    elif step != "D":
                        state = REPLY[state]
                        kept.append((conv_id, NAMES[state], "" if step == "I" else text))
                    if step != "I":
                        break
            yield table(kept)
        yield table(inserted_last(current, audit, state))

    def inserted_last(conv_id: int, audit: Iterator[str], state: int) -> list[tuple]:
        added = []
        for _ in audit:
            state = REPLY[state]
            added.append((conv_id, NAMES[state], ""))
        return added

    def table(kept: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(schema.names, k)) for k in kept], schema)

    edits = report.select("conv_id", F.lit(0).cast("long").alias("position"), F.lit(None).cast("string").alias("role"), F.col("audit").alias("text"))
    together = edits.unionByName(turns.select(*edits.columns)).repartition("conv_id")
    together = together.select(F.col("conv_id").cast("long"), "position", "role", "text").sortWithinPartitions("conv_id", "position")
    return together.mapInArrow(edit, "conv_id long, role string, text string")


def repaired_texts(repaired: DataFrame) -> DataFrame:
    """(conv_id, sha256) of each conversation's remaining turns, as lines ``role:text``."""
    return run_sha256(repaired.select("conv_id", F.concat_ws(":", "role", "text")), "\n")
