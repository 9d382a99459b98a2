"""Repairs against trying every edit of every turn. All conversations are made up for the tests."""

from __future__ import annotations

import random
import re
from itertools import product

from leadflow.llm.conversation_repair import cheapest_repair, repair_conversations, repair_digests, repair_plans

SCHEMA = "conv_id long, turn long, role string, text string"


def tried_repairs(turns: str, inserts: int = 3) -> tuple[int, str]:
    """The least (cost, edits) of all edits with up to ``inserts`` new turns in each place."""
    found = []
    added = [[("I" * n, "".join(r), 2 * n) for n in range(inserts + 1) for r in product("ua", repeat=n)]] * (len(turns) + 1)
    own = [[("D", "", 3)] + ([] if t == "-" else [("K", t.lower(), t.isupper()), *(("R", r, 2 + t.isupper()) for r in "ua")]) for t in turns]
    for chosen in product(*(x for pair in zip(added, own) for x in pair), added[0]):
        edits, roles, costs = zip(*chosen)
        if re.fullmatch("(s?(ua)+)?", "".join(roles)):
            found.append((sum(costs), "".join(edits)))
    return min(found)


def test_cheapest_repair_matches_trying_all():
    for n in range(4):
        for turns in product("suaxUA-", repeat=n):
            assert cheapest_repair("".join(turns)) == tried_repairs("".join(turns), 1), turns
    assert cheapest_repair("s") == (3, "D") and cheapest_repair("uAs-") == tried_repairs("uAs-", 2)


def test_faults_and_repaired_turns(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 4, "user", "Hi?"), (1, 5, "assistant", "Hello. "), (1, 6, "user", " \n"),
            (2, None, "user", "no end"), (3, 0, None, None), (None, 0, "user", "a."), (None, 0, "assistant", "b."), (None, 1, "user", "c.")]
    plans = {r.conv_id: tuple(r)[1:] for r in repair_plans(spark.createDataFrame([(*r, 7) for r in rows], SCHEMA + ", digest int")).collect()}
    assert plans[1] == (2, 1, 1, 0, 1, 6, "KKDKD")
    assert plans[2] == (0, 0, 0, 1, 0, 3, "D") and plans[3] == (0, 1, 0, 0, 0, 3, "D")
    assert plans[None] == (0, 0, 0, 0, 1, 4, "IKKR")  # of equal turns, the assistant's comes first
    got = repair_conversations(spark.createDataFrame(rows, SCHEMA)).where("conv_id = 1").orderBy("turn").collect()
    assert [tuple(r)[1:] for r in got] == [(0, "system", "Be kind."), (1, "user", "Hi?"), (2, "assistant", "Hello. ")]
    assert repair_digests(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_long_conversation_and_many_short_ones(spark):
    draw = random.Random(9)
    rows = [(n % 300 if n % 3 else -1, n, draw.choice(["user", "assistant", "system", "tool"]), f"{draw.randrange(3000)}{draw.choice('.?! x')}") for n in range(30_000)]
    turns = spark.createDataFrame(rows, SCHEMA)
    repaired = repair_conversations(turns).orderBy("conv_id", "turn").collect()
    roles: dict[int, str] = {}
    for r in repaired:
        roles[r.conv_id] = roles.get(r.conv_id, "") + r.role[0]
    assert all(re.fullmatch("s?(ua)+", x) for x in roles.values()) and len(roles) == 201
    plans = {r.conv_id: r for r in repair_plans(turns).collect()}
    for conv_id, plan in plans.items():
        assert len(roles[conv_id]) == len(plan.audit) - plan.audit.count("D")
