"""Conversation repair against an exhaustive search over all edits, on small made-up conversations."""

from __future__ import annotations

import heapq
import re

import numpy as np
import pytest

from jsonstrata.llm.conversation_repair import Repair, plan_repairs, repair_conversations
from tests.conftest import spark

NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}


def cheapest(turns: list[tuple[str, str | None]]) -> tuple[int, str]:
    """Least cost and least edit letters, by a search that looks at every way in order of cost."""
    queue = [(0, "", 0, "")]
    seen = {}
    while queue:
        cost, edits, at, roles = heapq.heappop(queue)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits
        state = (at, roles[-1:])
        # The same state at the same cost can only be improved by letters that come first, which were popped first.
        if seen.setdefault(state, (cost, edits)) != (cost, edits):
            continue
        wanted = NEXT[roles[-1:]]
        heapq.heappush(queue, (cost + 5, edits + "I", at, roles + wanted))
        if at == len(turns):
            continue
        initial, fault = turns[at]
        heapq.heappush(queue, (cost + 2, edits + "D", at + 1, roles))
        if fault in ("blank", "duplicate"):
            continue
        more = 5 * (fault == "truncated")
        if initial == wanted or (initial == "s" and not roles):
            heapq.heappush(queue, (cost + more, edits + "K", at + 1, roles + initial))
        for role in "ua":
            if role == wanted and role != initial:
                heapq.heappush(queue, (cost + 1 + more, edits + "R", at + 1, roles + role))
    raise AssertionError


def test_cheapest_edits_equal_exhaustive_search():
    rng = np.random.default_rng(5)
    for _ in range(1500):
        n = int(rng.integers(0, 11))
        mix = rng.dirichlet(np.ones(4))
        turns = [
            (str(rng.choice(list("uasx"), p=mix)), [None, None, "blank", "duplicate", "truncated"][int(rng.integers(5))])
            for _ in range(n)
        ]
        repair = Repair()
        for turn, (initial, fault) in enumerate(turns):
            repair.add(turn, initial, fault)
        assert repair.result() == cheapest(turns), turns


def test_decided_edits_leave_the_tree():
    repair = Repair()
    for turn in range(20_000):
        repair.add(turn, "ua"[turn % 2], "truncated" if turn % 97 == 0 else None)
        assert repair._tree.undecided() < 50
    cost, audit = repair.result()
    assert len(audit) >= 20_000 and cost > 0


# Made up for the test: missing, blank, repeated and cut-off turns, unknown roles, and no turn number.
TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "What is a run?"), (1, 2, "assistant", "A stretch."),
    (2, 0, "user", "First."), (2, 1, "user", "Second."), (2, 4, "assistant", "Cut o"), (2, 5, "assistant", "Whole."),
    (3, 1, "assistant", " \t"), (3, None, "user", "No number."), (3, 2, "assistant", "An answer."), (3, 2, "assistant", "An answer."),
    (4, 0, None, None), (5, None, "tool", "Ran it."), (6, 7, "user", "日本。"),
]


def test_plans_and_repaired_turns(spark):
    turns = spark.createDataFrame([(*t, "kept out") for t in TURNS], "conv_id long, turn long, role string, text string, audit string")
    plans = plan_repairs(turns)
    found = {r.conv_id: tuple(r)[1:] for r in plans.collect()}
    assert found[1] == (0, 0, 0, 0, 0, 0, "KKK")
    assert found[2] == (2, 0, 0, 1, 2, 4, "DKDK")
    assert found[3] == (0, 1, 1, 0, 2, 4, "KDKD")
    assert found[4] == (0, 1, 0, 0, 0, 2, "D")
    assert found[5] == (0, 0, 0, 0, 0, 2, "D")
    assert found[6] == (0, 0, 0, 1, 0, 2, "D")
    rows = sorted(tuple(r) for r in repair_conversations(turns, plans).collect())
    assert rows == [
        (1, 0, "system", "Be brief."), (1, 1, "user", "What is a run?"), (1, 2, "assistant", "A stretch."),
        (2, 0, "user", "Second."), (2, 1, "assistant", "Whole."),
        (3, 0, "user", "No number."), (3, 1, "assistant", "An answer."),
    ]


def test_inserted_turns(spark):
    turns = spark.createDataFrame([(1, i, "user", f"Question {i}.") for i in range(2)], "conv_id int, turn int, role string, text string")
    plan = spark.createDataFrame([(1, "KIKI")], "conv_id int, audit string")
    assert [tuple(r)[1:] for r in repair_conversations(turns, plan).collect()] == [
        (0, "user", "Question 0."), (1, "assistant", ""), (2, "user", "Question 1."), (3, "assistant", ""),
    ]


def test_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    plans = plan_repairs(turns)
    assert plans.count() == 0 and repair_conversations(turns, plans).count() == 0
