"""Repairs equal the best of all edits of short conversations, and leave texts as they should."""

import itertools
import random
import re
from functools import cache

import pytest

from cinerank.llm.conversation_repair import BLANK, DUPLICATE, MUST_GO, TRUNCATED, cheapest_edits, repair_audits, repaired_turns, turn_faults

SOUND = re.compile(r"(s?(ua)+)?")


def _cheapest(turns):
    """The cheapest sound repair by trying every edit of every turn, with up to three turns inserted at each place."""

    @cache
    def edits(i):
        """(roles, cost, audit) of every way to edit the turns from ``i`` on."""
        inserts = [("".join(r), 2 * n, "I" * n) for n in range(4) for r in itertools.product("ua", repeat=n)]
        if i == len(turns):
            return inserts
        turn = turns[i]
        more = 1 if turn & TRUNCATED else 0
        own = [("", 3, "D")]
        if not turn & MUST_GO:
            own += [(role, 2 + more, "R") for role in "ua"] + [("?sua"[turn & 3], more, "K")]
        best = {}
        for (r1, c1, a1), (r2, c2, a2), (r3, c3, a3) in itertools.product(inserts, own, edits(i + 1)):
            found = (c1 + c2 + c3, a1 + a2 + a3)
            key = r1 + r2 + r3
            if len(key) < 9 and found < best.get(key, (99, "")):
                best[key] = found
        return [(roles, *found) for roles, found in best.items()]

    return min((cost, audit) for roles, cost, audit in edits(0) if SOUND.fullmatch(roles))


@pytest.mark.parametrize("seed", range(3))
def test_repairs_are_the_cheapest_and_first_in_ascii_order(seed):
    rng = random.Random(seed)
    for _ in range(12):
        turns = bytes(rng.randrange(4) | rng.choice([0, 0, 0, BLANK, DUPLICATE, TRUNCATED]) for _ in range(rng.randrange(5)))
        assert cheapest_edits(turns) == _cheapest(turns), turns


def test_blocks_of_any_length_give_one_repair():
    rng = random.Random(7)
    for n in (1, 2, 3, 8, 9, 10, 99, 1000):
        turns = bytes(rng.randrange(4) | rng.choice([0, 0, TRUNCATED, BLANK]) for _ in range(n))
        cost, audit = cheapest_edits(turns)
        assert sum(c != "I" for c in audit) == n
        edits = iter(audit)
        spent = 0
        for turn in turns:
            while (edit := next(edits)) == "I":
                spent += 2
            spent += {"D": 3, "R": 2, "K": 0}[edit] + (edit != "D" and bool(turn & TRUNCATED))
        assert spent + 2 * sum(1 for _ in edits) == cost


def test_faults_and_repaired_turns(spark):
    # Chat turns made up for the test, with missing and repeated numbers, null values and a clashing extra column.
    rows = [
        (1, 0, "user", "Hi.", 9), (1, 1, "assistant", "Hello!\n", 9), (1, 1, "assistant", "Hello!\n", 9), (1, 4, "user", "And", 9),
        (2, None, "tool", "ok.", 9), (2, 3, None, None, 9), (None, 0, "user", "Who?", 9), (3, 5, "system", "Be kind.", 9),
    ]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, digest int")
    faults = turn_faults(turns)
    audits = repair_audits(faults)
    got = {r.conv_id: tuple(r)[1:] for r in audits.collect()}
    assert got == {1: (2, 0, 1, 1, 1, 6, "KKDD"), 2: (0, 1, 0, 0, 1, 6, "DD"), 3: (0, 0, 0, 0, 0, 3, "D"), None: (0, 0, 0, 0, 0, 2, "KI")}
    left = sorted((r.conv_id or 0, r.place, r.edit, r.role, r.text) for r in repaired_turns(turns, audits).collect() if r.role)
    assert left == [(0, 0, "K", "user", "Who?"), (0, 1, "I", "assistant", ""), (1, 0, "K", "user", "Hi."), (1, 1, "K", "assistant", "Hello!\n")]
    empty = turns.limit(0)
    assert repaired_turns(empty, repair_audits(turn_faults(empty))).count() == 0
