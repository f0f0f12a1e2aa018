"""Repaired conversations against all edits of small ones. The chat turns are
made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

import pytest

from starload.llm.conversations import repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, audit string, cost int"
TEXTS = ["Hello.", "Yes!", "and then", " \n", "", None, "Hello.  "]


def _conversations() -> dict[int | None, list[tuple]]:
    draw = random.Random(8)
    made = {i: [(draw.choice([None, *range(5)]), draw.choice(["system", "user", "user", "assistant", "tool", None]),
                 draw.choice(TEXTS)) for _ in range(draw.randint(1, 4))] for i in range(120)}
    return made | {None: [(1, "user", "Hello."), (2, "assistant", "Yes!")]}


def _expected(rows: list[tuple]) -> tuple:
    rows = sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in rows),
                  key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, faults = set(), []
    for _, role, text in rows:
        bare = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else "")
        seen.add((role, text))
    best = None
    for inserts in product(range(3), repeat=len(rows) + 1):
        for edits in product("DKR", repeat=len(rows)):
            audit, roles, cost, lines = "I" * inserts[0], [], 5 * sum(inserts), []
            plan = [None] * inserts[0]
            for row, edit, fault, more in zip(rows, edits, faults, inserts[1:]):
                audit += edit + "I" * more
                if edit == "D":
                    cost += 2
                elif fault in ("blank", "duplicate"):
                    cost = 10 ** 6
                else:
                    cost += (edit == "R") + 5 * (fault == "truncated")
                    plan.append((row[1] if edit == "K" else None, row[2]))
                plan += [None] * more
            if cost >= 10 ** 6 or best and (cost, audit) >= best[:2]:
                continue
            for step in plan:  # roles that are free follow from the one before
                role = (step or (None,))[0] or ("assistant" if roles and roles[-1][0] == "u" else "user")
                roles.append(role)
                lines.append(f"{role}:{step[1] if step else ''}")
            if re.fullmatch("(s?(ua)+)?", "".join(r[0] for r in roles)):
                best = (cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())
    turns = {t for t, _, _ in rows if t is not None}
    illegal = sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *map(faults.count, ("blank", "duplicate", "truncated")),
            illegal, *best)


@pytest.fixture(scope="module")
def conversations():
    return _conversations()


def test_repairs_are_the_cheapest(spark, conversations):
    rows = [(k, *row, "clash", 1) for k, c in conversations.items() for row in c]
    random.Random(1).shuffle(rows)
    found = repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert len(found) == len(conversations)
    assert {r["conv_id"]: tuple(r)[1:] for r in found} == {k: _expected(c) for k, c in conversations.items()}


def test_long_conversation(spark):
    rows = [(1, i, "ua"[i % 2], f"Line {i}.", "", 0) for i in range(20000)] + [(1, 20000, "user", "More.", "", 0)]
    (row,) = repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()
    assert (row["audit"], row["cost"]) == ("K" * 20000 + "D", 2)


def test_conversations_without_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert repair_conversations(none).count() == 0
    known = spark.createDataFrame([(7,), (7,), (None,)], "conv_id long")
    rows = sorted(map(tuple, repair_conversations(none, known).collect()), key=str)
    assert rows == [(k, 0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest()) for k in (7, None)]
