"""Repair the turns of conversations at the least cost.

A good conversation has an optional system turn and then pairs of user and
assistant turns. Repairs are deduced from the last turn back: an edit of one
turn, joined with a finished repair of the turns after it, gives a repair from
that turn on. An agenda finishes repairs in order of (cost, turns covered,
edits). No deduction yields less than it was made from, so the first repair
taken for any item is its best one, and the search ends when the repair of the
whole conversation is taken.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What a turn of each role leads to: 0 nothing yet, 1 after the system's turn, 2 after the user's, 3 after the assistant's.
NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}
FINAL = (0, 3)
#: Costs of giving a turn another role, deleting it, adding an empty one, and of leaving one that is cut off.
REROLE, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1

#: Order of turns; those with equal numbers go by role and text.
ORDER = ["turn", "role", "head", "digest"]
PLAN = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


@lru_cache(maxsize=50_000)
def cheapest_repair(turns: str) -> tuple[int, str]:
    """Cost and edits of the cheapest repair; of several, the edits that sort first.

    Each letter of ``turns`` is a role's initial, upper case if the text is cut
    off, or ``-`` for a turn that must go. Edits are K (keep), R (another
    role), D (delete) and I (insert), in order.
    """
    # An item is (first turn covered, what was written before it).
    agenda = [(0, 0, "", len(turns), state, None) for state in FINAL]
    best: dict[tuple[int, int], tuple[str, tuple[int, int] | None]] = {}
    while agenda:
        cost, covered, edit, at, state, rest = heappop(agenda)
        if (at, state) in best:
            continue
        best[at, state] = edit, rest
        if (at, state) == (0, 0):
            break
        item = at, state
        for (before, role), after in NEXT.items():
            if after == state and role != "s":
                heappush(agenda, (cost + INSERT, covered, "I", at, before, item))
        if not at:
            continue
        heappush(agenda, (cost + DELETE, covered + 1, "D", at - 1, state, item))
        turn = turns[at - 1]
        if turn == "-":
            continue
        left = cost + CUT_OFF * turn.isupper()
        for (before, role), after in NEXT.items():
            if after == state and role == turn.lower():
                heappush(agenda, (left, covered + 1, "K", at - 1, before, item))
            elif after == state and role != "s":
                heappush(agenda, (left + REROLE, covered + 1, "R", at - 1, before, item))
    edits, item = [], (0, 0)
    while item:
        edit, item = best[item]
        edits.append(edit)
    return cost, "".join(edits)


def _plan(turns: list[int | None], roles: list[str], digests: list[bytes], ends: list[str]) -> tuple[int, int, int, int, int, int, str]:
    """Faults of one conversation's turns in order, and its repair."""
    seen, codes, faults = set(), [], [0, 0, 0]
    for role, digest, end in zip(roles, digests, ends, strict=True):
        fault = 0 if not end else 1 if (role, digest) in seen else 2 if end not in ".!?" else None
        seen.add((role, digest))
        initial = role[:1] if role[:1] in ("s", "u", "a") else "x"
        codes.append(initial if fault is None else initial.upper() if fault == 2 else "-")
        if fault is not None:
            faults[fault] += 1
    numbers = {t for t in turns if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[:1] + b[:1] not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
    return gaps, *faults, illegal, *cheapest_repair("".join(codes))


def _prepared(turns: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(" "))
    return turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.substring(text, 1, 64).alias("head"),
                        F.unhex(F.md5(text)).alias("digest"), text.alias("text"))


def repair_plans(turns: DataFrame) -> DataFrame:
    """Faults and the cheapest repair of each conversation of ``turns`` (conv_id, turn, role, text).

    ``gaps`` counts missing turn numbers. Of blank, duplicate (role and text
    seen earlier) and truncated turns (no full stop, question or exclamation
    mark at the end), only a turn's first fault counts. ``illegal`` counts
    neighbours whose roles don't follow each other. A null role or text is one
    space, and turns without a number come first. Turns without a conv_id make one
    conversation. Texts aren't collected; a turn takes about 100 bytes of
    the task that plans its conversation.
    """
    last = F.expr(r"right(trim(TRAILING ' \t\n\u000B\f\r' FROM text), 1)")
    facts = ["turn", "role", "digest", "last"]
    lists = _prepared(turns).withColumn("last", last).groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct(*ORDER, "last"))).alias("turns")).select("conv_id", *(F.col(f"turns.{c}").alias(c) for c in facts))

    def plan(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            if part.num_rows:
                columns = zip(*map(_plan, *(part.column(c).to_pylist() for c in facts)))
                yield pa.RecordBatch.from_arrays([part.column("conv_id"), *(pa.array(c, pa.string() if isinstance(c[0], str) else pa.int64()) for c in columns)],
                                                 ["conv_id", *(f.split()[0] for f in PLAN.split(", "))])
    return lists.mapInArrow(plan, f"conv_id long, {PLAN}")


def _edited(parts: Iterable[pa.RecordBatch], start: Callable[[int | None, dict], None], write: Callable[[str, str], None]) -> Iterator[None]:
    """Apply each conversation's edits to its turns, which follow its plan; yields after every batch."""
    edits, role = iter(""), ""

    def add(new: str | None, text: str) -> None:
        nonlocal role
        role = new or ("assistant" if role[:1] == "u" else "user")
        write(role, text)

    for part in parts:
        for conv_id, plan, own, text in zip(*(part.column(c).to_pylist() for c in ("conv_id", "plan", "role", "text")), strict=True):
            if plan:
                for _ in edits:  # turns added after the last one
                    add(None, "")
                start(conv_id, plan)
                edits, role = iter(plan["audit"]), ""
                continue
            while (edit := next(edits)) == "I":
                add(None, "")
            if edit != "D":
                add(own if edit == "K" else None, text)
        yield
    for _ in edits:
        add(None, "")
    yield


def _with_plans(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """Each conversation in one task, its plan before its turns, so that tasks read one turn at a time."""
    rows = _prepared(turns).withColumn("plan", F.lit(None).cast(f"struct<{PLAN.replace(' ', ':').replace(',:', ',')}>"))
    heads = plans.select("conv_id", F.struct(*(c for c in plans.columns if c != "conv_id")).alias("plan"))
    return rows.unionByName(heads, allowMissingColumns=True).repartition("conv_id") \
               .sortWithinPartitions("conv_id", F.col("plan").isNull(), *ORDER).select("conv_id", "plan", "role", "text")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role and text of the repaired conversations, with turns numbered from 0."""
    def apply(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple[int | None, int, str, str]] = []
        conversation, turn = None, 0

        def start(conv_id: int | None, plan: dict) -> None:
            nonlocal conversation, turn
            conversation, turn = conv_id, 0

        def write(role: str, text: str) -> None:
            nonlocal turn
            rows.append((conversation, turn, role, text))
            turn += 1

        for _ in _edited(parts, start, write):
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.string(), pa.string()))],
                                                 ["conv_id", "turn", "role", "text"])
                rows.clear()
    return _with_plans(turns, repair_plans(turns)).mapInArrow(apply, "conv_id long, turn long, role string, text string")


def repair_digests(turns: DataFrame) -> DataFrame:
    """The plan of each conversation, and the SHA-256 of its repaired turns as ``role:text`` lines."""
    def digest(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[dict] = []
        sha, begun = hashlib.sha256(), False

        def start(conv_id: int | None, plan: dict) -> None:
            nonlocal sha, begun
            finish()
            done.append({"conv_id": conv_id, **plan})
            sha, begun = hashlib.sha256(), False

        def write(role: str, text: str) -> None:
            nonlocal begun
            sha.update(("\n" * begun + f"{role}:{text}").encode("utf-8", "surrogatepass"))
            begun = True

        def finish() -> None:
            if done:
                done[-1]["repaired_sha256"] = sha.hexdigest()

        for _ in _edited(parts, start, write):
            if len(done) > 1:
                yield pa.RecordBatch.from_pylist(done[:-1], schema=schema)
                del done[:-1]
        finish()
        if done:
            yield pa.RecordBatch.from_pylist(done, schema=schema)

    names = [f.split() for f in f"conv_id long, {PLAN}, repaired_sha256 string".split(", ")]
    schema = pa.schema([(n, pa.int64() if t == "long" else pa.string()) for n, t in names])
    return _with_plans(turns, repair_plans(turns)).mapInArrow(digest, f"conv_id long, {PLAN}, repaired_sha256 string")
