"""Repair of conversations whose turns do not alternate between user and assistant.

A sound conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn.  Every turn of a damaged one is kept, given
another role or deleted, and turns without text are inserted, at the least
total cost; of equally cheap repairs the one whose edits come first in ASCII
order is taken.

The edits of one conversation follow from a table of least costs: for every
turn and every role that the repaired text can end on before it, the cost of
all edits from there on.  The table is filled backwards but only every n-th
row of it is stored, n being the square root of the number of turns.  Walking
forward, the rows between two stored ones are computed again, one block at a
time, and each step takes the first edit that keeps to the least cost.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
WHITE = r"\x20\x09-\x0D"

# What the repaired text ends on: nothing, the system turn, a user turn or an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
# The state after a new user or assistant turn, whichever may follow.
NEXT = (USER, USER, ASSISTANT, USER)
# The state after keeping a turn whose role starts with this letter; other turns cannot be kept there.
KEPT = {"s": {NOTHING: SYSTEM}, "u": {NOTHING: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
# The cost of what has to be inserted after the last turn.
ENDING = (0, 2 * INSERT_COST, INSERT_COST, 0)

# A turn as one byte: the place of its role's first letter, and its fault.
_LETTERS = ("", "s", "u", "a")
_FOLLOWS = {(1, 2), (2, 3), (3, 2)}
BLANK, TRUNCATED, DUPLICATE = 4, 8, 16
MUST_GO = BLANK | DUPLICATE

COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
AUDITS = "conv_id bigint, " + "".join(f"{c} bigint, " for c in COUNTS) + "audit string"
REPAIRED = "conv_id bigint, place bigint, edit string, turn bigint, role string, text string"


def _before(turn: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """The row of least costs before ``turn``, from the row after it."""
    kept, more = KEPT.get(_LETTERS[turn & 3], {}), TRUNCATED_COST if turn & TRUNCATED else 0
    costs = []
    for state in range(4):
        least = DELETE_COST + after[state]
        if not turn & MUST_GO:
            least = min(least, REROLE_COST + more + after[NEXT[state]])
            if state in kept:
                least = min(least, more + after[kept[state]])
        costs.append(least)
    return tuple(min(costs[state], INSERT_COST + costs[NEXT[state]], 2 * INSERT_COST + costs[NEXT[NEXT[state]]]) for state in range(4))


def cheapest_edits(turns: bytes) -> tuple[int, str]:
    """The least cost of a repair, and the first letters of its edits in order.

    Turns that are deleted, kept or given another role have one edit each; an
    inserted turn stands as an edit of its own before the turn that it precedes.
    """
    block = max(isqrt(len(turns)), 1)
    row, stored = ENDING, {len(turns): ENDING}
    for i in range(len(turns) - 1, -1, -1):
        row = _before(turns[i], row)
        if i % block == 0:
            stored[i] = row
    total, state, edits = row[NOTHING], NOTHING, []
    for begin in range(0, len(turns), block):
        end = min(begin + block, len(turns))
        rows = [stored[end]]
        for i in range(end - 1, begin - 1, -1):
            rows.append(_before(turns[i], rows[-1]))
        rows.reverse()
        for i in range(begin, end):
            here, after, turn = rows[i - begin], rows[i - begin + 1], turns[i]
            more = TRUNCATED_COST if turn & TRUNCATED else 0
            kept = KEPT.get(_LETTERS[turn & 3], {})
            while True:
                if here[state] == DELETE_COST + after[state]:
                    edits.append(DELETE)
                elif here[state] == INSERT_COST + here[NEXT[state]]:
                    edits.append(INSERT)
                    state = NEXT[state]
                    continue
                elif state in kept and here[state] == more + after[kept[state]]:
                    edits.append(KEEP)
                    state = kept[state]
                else:
                    edits.append(REROLE)
                    state = NEXT[state]
                break
    while ENDING[state]:
        edits.append(INSERT)
        state = NEXT[state]
    return total, "".join(edits)


def _in_order() -> list[Column]:
    """Turns by number, missing numbers first; turns that share one follow by role and text."""
    return [F.col("turn").asc_nulls_first(), F.col("role").asc(), F.col("start").asc(), F.col("digest").asc()]


def turn_faults(turns: DataFrame) -> DataFrame:
    """The place of every turn and its first ``fault``: blank, duplicate, truncated or null.

    A turn is blank without any character but white space, a duplicate if its
    role and text stand earlier in the conversation, and truncated if its last
    character but white space is none of ``.!?``.  Null roles and texts read
    as empty.  Texts are reduced to a digest and their first characters.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    ending = text.rlike(rf"[.!?][{WHITE}]*\z")
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role.alias("role"), F.substring(text, 1, 32).alias("start"),
        F.unhex(F.md5(text)).alias("digest"), (~text.rlike(rf"[^{WHITE}]")).alias("blank"), (~ending).alias("truncated"))
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy(F.col("turn").asc_nulls_first())) > 1
    fault = F.when(F.col("blank"), "blank").when(earlier, "duplicate").when(F.col("truncated"), "truncated")
    return rows.select("conv_id", "turn", "role", "start", "digest", fault.alias("fault"))


def _by_conversation(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, int, bytes]]:
    """Each conversation of sorted rows with the number of missing turns and its turns, one byte each."""
    current, held = None, None
    first = last = None
    seen = 0

    def whole():
        return current, 0 if first is None else last - first + 1 - seen, bytes(held)

    for batch in batches:
        for conv_id, turn, code in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if held is None or conv_id != current:
                if held is not None:
                    yield whole()
                current, held, first, last, seen = conv_id, bytearray(), None, None, 0
            held.append(code)
            if turn is not None and turn != last:
                first, last, seen = turn if first is None else first, turn, seen + 1
    if held is not None:
        yield whole()


def repair_audits(faults: DataFrame) -> DataFrame:
    """What is wrong with every conversation, and its cheapest repair, from the rows of :func:`turn_faults`.

    ``gaps`` counts the numbers missing between the first and the last turn,
    ``illegal`` the neighbours whose roles may not follow one another, and
    ``cost`` and ``audit`` are those of :func:`cheapest_edits`.  A task keeps
    one byte a turn of the conversation that it reads, and its edits.
    """
    letter, fault = F.substring("role", 1, 1), F.col("fault")
    code = F.when(letter == "s", 1).when(letter == "u", 2).when(letter == "a", 3).otherwise(0)
    code = code + F.when(fault == "blank", BLANK).when(fault == "duplicate", DUPLICATE).when(fault == "truncated", TRUNCATED).otherwise(0)
    rows = faults.select("*", code.alias("code")).repartition("conv_id")
    # Of equal turns the one that is no duplicate comes first.
    rows = rows.sortWithinPartitions("conv_id", *_in_order(), "code").select("conv_id", "turn", "code")

    def audits(batches):
        rows = []
        for conv_id, gaps, turns in _by_conversation(batches):
            faults = [sum(map(turns.count, (range(kind, kind + 4)))) for kind in (BLANK, DUPLICATE, TRUNCATED)]
            illegal = sum((a & 3, b & 3) not in _FOLLOWS for a, b in zip(turns, turns[1:], strict=False))
            rows.append((conv_id, gaps, *faults, illegal, *cheapest_edits(turns)))
            if len(rows) == 1000:
                yield _batch(rows, AUDITS)
                rows = []
        if rows:
            yield _batch(rows, AUDITS)

    return rows.mapInArrow(audits, AUDITS)


def _batch(rows: list[tuple], ddl: str) -> pa.RecordBatch:
    fields = [field.split() for field in ddl.split(", ")]
    kinds = {"bigint": pa.int64(), "string": pa.string()}
    columns = list(zip(*rows, strict=True))
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[kind]) for c, (_, kind) in zip(columns, fields, strict=True)], [name for name, _ in fields])


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """Every edit in order with the turn that it leaves: ``(conv_id, place, edit, turn, role, text)``.

    Deleted turns have null role and text; inserted ones have no number and an
    empty text.  ``audits`` are the rows of :func:`repair_audits` for the same
    turns.  Each conversation's audit goes ahead of its turns, so a task reads
    texts one by one and never holds a conversation; the rows of one stand
    together and in order.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(None).cast("string").alias("audit"), F.col("turn").cast("long").alias("turn"),
                        role.alias("role"), text.alias("text"), F.substring(text, 1, 32).alias("start"), F.unhex(F.md5(text)).alias("digest"))
    nothing = [F.lit(None).cast(t).alias(c) for c, t in (("turn", "long"), ("role", "string"), ("text", "string"), ("start", "string"), ("digest", "binary"))]
    both = audits.select("conv_id", "audit", *nothing).unionByName(rows).repartition("conv_id")
    both = both.sortWithinPartitions("conv_id", F.col("audit").isNull(), *_in_order()).select("conv_id", "audit", "turn", "role", "text")

    def edited(batches):
        audit, place, state = "", 0, NOTHING
        for batch in batches:
            out = []
            for conv_id, header, turn, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if header is not None:
                    audit, place, state = header, 0, NOTHING
                else:
                    edit = audit[place]
                    if edit == DELETE:
                        out.append((conv_id, place, edit, turn, None, None))
                    elif edit == KEEP:
                        state = KEPT[role[0]][state]
                        out.append((conv_id, place, edit, turn, role, text))
                    else:
                        state = NEXT[state]
                        out.append((conv_id, place, edit, turn, "user" if state == USER else "assistant", text))
                    place += 1
                # Turns that are inserted before the next row, or at the end.
                while place < len(audit) and audit[place] == INSERT:
                    state = NEXT[state]
                    out.append((conv_id, place, INSERT, None, "user" if state == USER else "assistant", ""))
                    place += 1
            if out:
                yield _batch(out, REPAIRED)

    return both.mapInArrow(edited, REPAIRED)
