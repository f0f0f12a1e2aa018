"""Repair the turn order of conversations at the least cost.

A sound conversation is an optional system message followed by user and
assistant messages in turn, or nothing at all. Each row has at most one fault:
it is *blank*, a *duplicate* of an earlier row, or *truncated*. Rows may be kept
(0), given the role user or assistant (1) or deleted (2), and empty messages may
be inserted (5); a truncated row that stays adds 5. Blank and duplicate rows
must go. Among the cheapest repairs, the one whose edit initials (Delete,
Insert, Keep, Rerole) come first in ASCII order is taken.

What a repair costs depends only on the rows' roles and faults, so each
conversation is reduced to a *signature* with one character a row, and few
signatures serve very many conversations. The distinct signatures are sorted by
their reversed text, which brings those with a common ending together: they
share the nodes of that ending in one suffix automaton. The cost to go and the
next edit are worked out once for each node and grammar state, and only the
nodes of the current signature are in memory.

Conversations are read as streams of sorted rows, never as one value, so a long
one takes no more memory than the digests of its rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from starload.session import work_root

KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 1, 2, 5, 5
#: Grammar states: nothing yet, after system, after user, after assistant. In
#: each, the role that must come next; a conversation may end in the first and last.
NEXT_ROLE = ("user", "user", "assistant", "user")
AFTER = {"s": 1, "u": 2, "a": 3}
ENDS = (0, 3)
#: A row that has to go; other rows are written as their role's initial (``x``
#: for any other role), in capitals when truncated.
GONE = "d"
ORDER = ["turn", "role", "text"]
FACTS = "gaps long, blank long, duplicate long, truncated long, illegal long, signature string"


def _sorted_rows(rows: DataFrame, *first: str) -> DataFrame:
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *first, *ORDER)


def _values(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _in_batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 4096) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _facts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation: its faults and its signature."""
    def read() -> Iterator[tuple]:
        for conv, rows in groupby(_values(batches), key=lambda r: r[0]):
            faults = {"blank": 0, "duplicate": 0, "truncated": 0}
            seen: set[bytes] = set()
            low = high = before = None
            turns = illegal = 0
            signature = bytearray()
            for _, turn, initial, digest, blank, cut in rows:
                if turn is not None and turn != high:  # rows come in the order of their turns
                    low, high, turns = turn if low is None else low, turn, turns + 1
                illegal += before is not None and before + initial not in ("su", "ua", "au")
                before = initial
                fault = "blank" if blank else "duplicate" if digest in seen else "truncated" if cut else None
                seen.add(digest)
                if fault:
                    faults[fault] += 1
                mark = initial if initial in AFTER else "x"
                signature += (GONE if fault in ("blank", "duplicate") else mark.upper() if cut else mark).encode()
            gaps = 0 if low is None else high - low + 1 - turns
            yield conv, gaps, *faults.values(), illegal, signature.decode()

    fields = [pa.field("conv_id", pa.int64()), *(pa.field(n, pa.int64()) for n in (
        "gaps", "blank", "duplicate", "truncated", "illegal")), pa.field("signature", pa.string())]
    return _in_batches(read(), pa.schema(fields))


def _node(mark: str | None, after: tuple | None) -> tuple:
    """A node of the automaton: for each grammar state the cost to go, the next
    edit and the state after it. ``mark`` is the row that the node stands for
    and ``after`` the node of the rows behind it; both are None at the end."""
    best: list[tuple] = []
    for state in range(4):
        options = []
        if mark is None:
            options = [(0, "", state)] if state in ENDS else []
        else:
            left = CUT_OFF if mark.isupper() else 0
            options.append((after[state][0] + DELETE, "D", state))
            if mark != GONE:
                role, new = mark.lower(), AFTER[NEXT_ROLE[state][0]]
                if role == NEXT_ROLE[state][0] or (role == "s" and state == 0):
                    options.append((after[AFTER[role]][0] + KEEP + left, "K", AFTER[role]))
                options.append((after[new][0] + REROLE + left, "R", new))
        best.append(min(options, default=(float("inf"), "", state)))
    for _ in range(3):  # an insertion leads to another state of the same node; more than two in a row never pay
        for state in range(4):
            new = AFTER[NEXT_ROLE[state][0]]
            best[state] = min(best[state], (best[new][0] + INSERT, "I", new))
    return tuple(best)


def _audits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The cheapest repair of each signature. Signatures come sorted from their ends."""
    def read() -> Iterator[tuple]:
        path, last = [_node(None, None)], ""  # the nodes of the last signature, from its end
        for signature, backwards in _values(batches):
            shared = 0
            while shared < min(len(last), len(backwards)) and last[shared] == backwards[shared]:
                shared += 1
            del path[shared + 1:]
            for mark in backwards[shared:]:
                path.append(_node(mark, path[-1]))
            last = backwards
            at, state, edits = len(signature), 0, []
            while path[at][state][1]:
                _, edit, state = path[at][state]
                edits.append(edit)
                at -= edit != "I"
            yield signature, path[len(signature)][0][0], "".join(edits)

    return _in_batches(read(), pa.schema([("signature", pa.string()), ("cost", pa.int64()), ("audit", pa.string())]))


def repair_audits(signatures: DataFrame) -> DataFrame:
    """``signature, cost, audit`` for every distinct value of ``signature``."""
    backwards = signatures.select("signature").distinct().withColumn("backwards", F.reverse("signature"))
    return (backwards.repartitionByRange("backwards").sortWithinPartitions("backwards")
            .mapInArrow(_audits, "signature string, cost long, audit string"))


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests of the repaired conversations. Each begins with the row of its audit."""
    def read() -> Iterator[tuple]:
        for conv, rows in groupby(_values(batches), key=lambda r: r[0]):
            digest, state, between = hashlib.sha256(), 0, ""
            edits = iter(next(rows)[1] or "")

            def say(role: str, text: str) -> None:
                nonlocal state, between
                digest.update(f"{between}{role}:{text}".encode())
                between, state = "\n", AFTER[role[0]]

            for _, _, role, text in rows:
                for edit in edits:
                    if edit != "I":
                        if edit != "D":
                            say(role if edit == "K" else NEXT_ROLE[state], text)
                        break
                    say(NEXT_ROLE[state], "")
            for _ in edits:  # insertions at the end
                say(NEXT_ROLE[state], "")
            yield conv, digest.hexdigest()

    return _in_batches(read(), pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())]))


def repair_conversations(rows: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Faults of every conversation in ``rows`` (``conv_id, turn, role, text``),
    its cheapest repair and a digest of the repaired text.

    Returns ``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit,
    repaired_sha256``: missing turn numbers, rows by their first fault,
    neighbours whose roles may not follow one another, the repair's cost and
    edit initials in order, and the SHA-256 of the repaired ``role:text`` lines.

    Rows are taken by turn, null turns first; rows of one turn by role, then
    text. Null roles and texts count as one space. Repeated rows are duplicates.
    Rows without a ``conv_id`` are one conversation. Only a role's first
    character counts, and a role that doesn't begin with ``s``, ``u`` or ``a``
    can't be kept. Other columns are ignored; an empty table gives an empty one.

    Every ``conv_id`` in ``known`` is returned too: without rows, it has no
    faults and an empty repair.
    """
    work_root(rows.sparkSession)
    own = rows.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit(" ")).alias("role"),
                      F.coalesce("text", F.lit(" ")).alias("text"))
    read = _sorted_rows(own).select(
        "conv_id", "turn", F.substring("role", 1, 1).alias("initial"), F.unhex(F.sha2(F.concat_ws(":", F.char_length("role"), "role", "text"), 256)).alias("digest"),
        (~F.col("text").rlike(r"[^\x20\x09-\x0D]")).alias("blank"),
        (~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")).alias("cut"))
    facts = read.mapInArrow(_facts, f"conv_id long, {FACTS}").checkpoint()
    audited = facts.join(repair_audits(facts), "signature").drop("signature").checkpoint()

    nothing = F.lit(None).cast("string")
    lines = own.select("conv_id", F.lit(1).alias("line"), "turn", nothing.alias("audit"), "role", "text")
    heads = audited.select("conv_id", F.lit(0).alias("line"), F.lit(None).cast("long").alias("turn"), "audit",
                           nothing.alias("role"), nothing.alias("text"))
    repaired = (_sorted_rows(heads.unionByName(lines), "line").select("conv_id", "audit", "role", "text")
                .mapInArrow(_repaired, "conv_id long, repaired_sha256 string"))
    report = audited.join(repaired, audited["conv_id"].eqNullSafe(repaired["conv_id"])).drop(repaired["conv_id"])
    if known is None:
        return report
    ids = known.select(F.col("conv_id").cast("long")).distinct()
    silent = ids.join(report.select(F.col("conv_id").alias("heard")), F.col("conv_id").eqNullSafe(F.col("heard")), "left_anti")
    none = {c: F.lit(0).cast("long") for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")}
    return report.unionByName(silent.withColumns(
        none | {"audit": F.lit(""), "repaired_sha256": F.sha2(F.lit("").cast("binary"), 256)}))
