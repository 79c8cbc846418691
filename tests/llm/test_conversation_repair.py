"""Repairs against every possible sequence of edits."""

import hashlib
import itertools
import re

import pytest

from casewise.llm.conversation_repair import PART, plan, plan_repairs, repair_conversations, repairs_report

COLUMNS = "conv_id long, turn long, role string, text string"


def cheapest(turns: str) -> tuple[int, str]:
    """Try all edits, with up to two insertions in each place."""
    found = []
    for kept in itertools.product("KRD", repeat=len(turns)):
        for inserted in itertools.product(["", "I", "II"], repeat=len(turns) + 1):
            roles, cost = "", 0
            for i, edit in enumerate([*kept, ""]):
                roles, cost = roles + "?" * len(inserted[i]), cost + 2 * len(inserted[i])
                if edit == "D":
                    cost += 3
                elif edit:
                    roles += turns[i].lower() if edit == "K" else "?"
                    cost += 2 * (edit == "R") + turns[i].isupper() + 99 * (turns[i] == "x")
            pairs = roles.removeprefix("s")
            pairs = "".join("ua"[i % 2] if c == "?" else c for i, c in enumerate(pairs))
            if re.fullmatch("(ua)*", pairs) and (pairs or not roles):
                found.append((cost, "".join(i + e for i, e in zip(inserted, [*kept, ""]))))
    return min(found)


@pytest.mark.parametrize("length", [0, 1, 2, 3])
def test_plans_against_all_edits(length):
    for turns in map("".join, itertools.product("suaoUAx" if length < 3 else "suAx", repeat=length)):
        assert plan(turns, {}) == cheapest(turns), turns


def test_long_conversations_are_planned_in_parts():
    turns = "ua" * PART + "u" + "ua" * PART + "x"
    assert plan(turns, {}) == (5, "K" * (2 * PART + 1) + "I" + "K" * (2 * PART) + "D")
    assert plan("s" + "ua" * 5000, {}) == (0, "K" * 10001)


def test_repaired_conversations(spark):
    # Made-up conversations: in order; with every fault; only one blank turn; nulls; a role that is none; numbers far apart.
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
            (2, 0, "user", "Why?"), (2, 1, "user", "Why?"), (2, 3, "user", "It is"), (2, 4, "assistant", " \t\n"), (2, None, "user", "First."),
            (3, 5, "user", "\x0b "), (4, 1, None, None), (4, None, "user", None), (5, 10**12, "tool", "7."), (5, 0, "user", "é?"), (None, 1, "user", "x.")]
    turns = spark.createDataFrame(rows, COLUMNS).repartition(3)
    plans = plan_repairs(turns)
    got = {r["conv_id"]: tuple(r)[1:] for r in plans.collect()}
    assert got[1] == (0, 0, 0, 0, 0, 0, "KKK")
    assert got[2][:5] == (1, 1, 1, 1, 3) and got[2][5] == cheapest("uuxUx")[0] and got[2][6] == cheapest("uuxUx")[1]
    assert got[3] == (0, 1, 0, 0, 0, 3, "D") and got[4] == (0, 2, 0, 0, 1, 6, "DD")
    assert got[5] == (10**12 - 1, 0, 0, 0, 1, 2, "KR")
    fixed = {}
    for r in repair_conversations(turns, plans).orderBy("conv_id", "position").collect():
        fixed.setdefault(r["conv_id"], []).append(f"{r['role']}:{r['text']}")
    assert fixed[5] == ["user:é?", "assistant:7."] and set(fixed) == {1, 2, 5}
    ids = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 5, 6, 6)], "conv_id long")
    report = {r["conv_id"]: r for r in repairs_report(turns, ids).collect()}
    assert len(report) == 6 and tuple(report[6])[1:8] == (0, 0, 0, 0, 0, 0, "")
    assert all(r["repaired_sha256"] == hashlib.sha256("\n".join(fixed.get(i, [])).encode()).hexdigest() for i, r in report.items())
    assert plan_repairs(turns.limit(0)).isEmpty() and repairs_report(turns.limit(0), ids).count() == 6
