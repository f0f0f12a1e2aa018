"""Pack tokenised documents into sequences of a fixed length.

A document that is longer than a sequence is cut into full sequences and one
shorter piece. Packing then needs only the number of pieces of each length, a
table no longer than a sequence however many documents there are. For each
length, longest first, the plan looks up single lengths, pairs and triples
whose sum is exactly the room that is left, and consumes them while both sides
last. What no exact complement fits is packed best fit. The plan's slots are
ranges of piece numbers, so pieces find their sequence through a join with a
small table, and no task sees more than its share of them.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from starload.llm.bpe import codec
from starload.operators.sequence import running_aggregate
from starload.session import work_root

SEQUENCE = 2048
END_OF_DOCUMENT = 0


@dataclass(frozen=True)
class Pattern:
    """``copies`` sequences that hold pieces of these lengths, in this order."""

    lengths: tuple[int, ...]
    copies: int


def plan_patterns(counts: dict[int, int], room: int = SEQUENCE) -> list[Pattern]:
    """Sequences for ``counts[length]`` pieces of each length up to ``room``."""
    left = np.zeros(room + 1, dtype=np.int64)
    for length, n in counts.items():
        left[length] = n
    spent = np.zeros(room + 1, dtype=bool)
    patterns: list[Pattern] = []

    def take(*lengths: int) -> bool:
        """Use up one combination: as many copies as its lengths allow."""
        copies = min(int(left[x]) // lengths.count(x) for x in set(lengths))
        if copies:
            patterns.append(Pattern(lengths, copies))
            for x in lengths:
                left[x] -= copies
        return copies > 0

    take(room)
    for longest in range(room - 1, 0, -1):
        while left[longest]:
            gap = room - longest
            if left[gap] and take(longest, gap):
                continue
            pair = _pair(left, gap, longest, spent)
            if pair and take(longest, *pair):
                continue
            triple = _triple(left, gap, longest, spent)
            if triple and take(longest, *triple):
                continue
            break
    return patterns + _best_fit(left, room)


def _pair(left: np.ndarray, total: int, used: int, spent: np.ndarray) -> tuple[int, int] | None:
    """Two lengths with this sum, the larger as large as can be, besides one
    piece of length ``used``. ``spent`` marks sums that no pair reaches any more."""
    if spent[total]:
        return None
    small = np.arange(1, total // 2 + 1)
    large = total - small
    fits = np.flatnonzero((left[small] > 0) & (left[large] > (small == large)))
    spent[total] = len(fits) == 0
    for k in fits.tolist():
        chosen = [int(large[k]), int(small[k]), used]
        if all(left[x] >= chosen.count(x) for x in chosen):
            return chosen[0], chosen[1]
    return None


def _triple(left: np.ndarray, total: int, used: int, spent: np.ndarray) -> tuple[int, int, int] | None:
    firsts = np.flatnonzero((left[:max(total - 1, 0)] > 0) & ~spent[total:1:-1][:max(total - 1, 0)])
    for first in firsts[::-1].tolist():
        if left[first] > (first == used):
            left[first] -= 1
            pair = _pair(left, total - first, used, spent)
            left[first] += 1
            if pair:
                return first, *pair
    return None


def _best_fit(left: np.ndarray, room: int) -> list[Pattern]:
    """Pack the rest, longest first, each into the fullest sequence that still
    has room. Sequences with equal contents are handled together."""
    open_by_room: dict[int, list[list]] = {}  # room left -> [lengths, copies]
    rooms: list[int] = []
    done: list[Pattern] = []

    def put(lengths: tuple[int, ...], copies: int) -> None:
        free = room - sum(lengths)
        if free == 0:
            done.append(Pattern(lengths, copies))
            return
        if free not in open_by_room:
            rooms.insert(bisect_right(rooms, free), free)
        open_by_room.setdefault(free, []).append([lengths, copies])

    for length in np.flatnonzero(left)[::-1].tolist():
        n = int(left[length])
        while n:
            at = bisect_right(rooms, length - 1)
            if at == len(rooms):
                each = min(room // length, n)
                put((length,) * each, n // each)
                n -= each * (n // each)
                continue
            group = open_by_room[rooms[at]]
            lengths, copies = group[-1]
            used = min(copies, n)
            group[-1][1] -= used
            if not group[-1][1]:
                group.pop()
            if not group:
                del open_by_room[rooms.pop(at)]
            put((*lengths, length), used)
            n -= used
    return done + [Pattern(lengths, copies) for group in open_by_room.values() for lengths, copies in group]


def slots(patterns: list[Pattern]) -> list[tuple[int, int, int, int, int]]:
    """``(length, first, last, sequence, offset)``: pieces ``first`` to ``last``
    of a length go, in order, to sequences from ``sequence`` on, at ``offset``."""
    used: dict[int, int] = {}
    out, sequence = [], 0
    for pattern in patterns:
        offset = 0
        for length in pattern.lengths:
            first = used.get(length, 0)
            out.append((length, first, first + pattern.copies - 1, sequence, offset))
            used[length] = first + pattern.copies
            offset += length
        sequence += pattern.copies
    return out


def cut_documents(docs: DataFrame, tokenizer: str, room: int = SEQUENCE, key: str = "doc_id", text: str = "text",
                  ids: bool = False) -> DataFrame:
    """One row per piece: ``key``, ``piece``, ``start``, ``length`` and
    ``ids_crc32``, and with ``ids`` the packed ids themselves. A document is its
    text's tokens and one closing id; a null text has the closing id alone. All
    pieces but the first are ``room`` ids long."""
    kind = "array<struct<piece int, start long, length long, ids_crc32 long" + ", ids binary" * ids + ">>"

    @F.arrow_udf(kind)
    def pieces(texts: pa.Array) -> pa.Array:
        own, rows = codec(tokenizer), []
        close = END_OF_DOCUMENT.to_bytes(4, "little")
        for value in texts:
            packed = own.encode(value.as_py() or "") + close
            document = []
            short = len(packed) % (4 * room)  # what fills no whole piece comes first
            for start in sorted({0, *range(short, len(packed), 4 * room)}):
                part = packed[start:short if start < short else start + 4 * room]
                document.append({"piece": len(document), "start": start // 4, "length": len(part) // 4,
                                 "ids_crc32": zlib.crc32(part)} | ({"ids": part} if ids else {}))
            rows.append(document)
        fields = [("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]
        return pa.array(rows, pa.list_(pa.struct(fields + [("ids", pa.binary())] * ids)))

    return docs.select(F.col(key), F.explode(pieces(F.col(text))).alias("_piece")).select(key, "_piece.*")


def pack_documents(docs: DataFrame, tokenizer: str, room: int = SEQUENCE, key: str = "doc_id", text: str = "text",
                   ids: bool = False) -> DataFrame:
    """Every piece of every document (see ``cut_documents``) with its
    ``sequence_id`` and ``offset``; sequences are filled gaplessly from 0.

    Rows with equal keys or texts are packed as documents of their own. Columns
    of ``docs`` other than the key and the text are ignored, whatever their
    names. An empty table gives no rows.
    """
    spark = docs.sparkSession
    work_root(spark)
    cut = cut_documents(docs, tokenizer, room, key, text, ids).checkpoint()
    counts = {r["length"]: r["count"] for r in cut.groupBy("length").count().collect()}  # one row per length at most
    plan = spark.createDataFrame(slots(plan_patterns(counts, room)),
                                 "length long, first long, last long, sequence long, offset long")
    numbered = running_aggregate(cut, ["length"], [key, "piece", "ids_crc32"], F.lit(1), "_number", how="sum")
    at = F.col("_number") - 1
    placed = numbered.join(F.broadcast(plan.groupBy("length").agg(
        F.sort_array(F.collect_list(F.struct("first", "last", "sequence", "offset"))).alias("_slots"))), "length")
    slot = F.filter("_slots", lambda s: at.between(s["first"], s["last"]))[0]
    return (placed.withColumn("_slot", slot)
            .withColumns({"sequence_id": F.col("_slot.sequence") + at - F.col("_slot.first"),
                          "offset": F.col("_slot.offset")})
            .select(*cut.columns, "sequence_id", "offset"))
