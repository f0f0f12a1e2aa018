"""Document fingerprints that add up.

A fingerprint is a sum of wide vectors, one hashed from each paragraph (a line
of text), modulo powers of two. The order of paragraphs therefore makes no
difference, and a paragraph is inserted or deleted by adding or subtracting its
vector. One part of the vector is a 256-bit digest of the paragraph and decides
equality. The other part counts the paragraph's eight-byte windows into signed
lanes; the squared length of the difference of two such sums estimates how many
windows the documents do not share, which gives their likeness.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from starload.operators.sequence import chunked

LANES = 128
WINDOW = 8
_SCATTER = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Fingerprint:
    digest: np.ndarray  # four sums modulo 2**64
    lanes: np.ndarray  # LANES sums modulo 2**32

    @staticmethod
    def of(text: str) -> Fingerprint:
        """The sum over all lines of ``text``. An empty text has none."""
        lines = text.split("\n") if text else []
        digests = b"".join(hashlib.blake2b(line.encode(), digest_size=32).digest() for line in lines)
        total = np.frombuffer(digests, "<u8").reshape(-1, 4).sum(axis=0, dtype=np.uint64)
        # Zeros between lines keep windows from reaching into the next.
        data = np.frombuffer((text.replace("\n", "\0" * WINDOW) + "\0" * WINDOW).encode(), np.uint8)
        windows = np.ndarray(len(data) - WINDOW + 1, "<u8", data, strides=(1,))
        starts = data[:len(windows)]
        counts = np.bincount((windows[starts != 0] * _SCATTER >> np.uint64(56)).astype(np.intp),
                             minlength=2 * LANES)
        return Fingerprint(total, (counts[::2] - counts[1::2]).astype(np.uint32))

    def __add__(self, other: Fingerprint) -> Fingerprint:
        return Fingerprint(self.digest + other.digest, self.lanes + other.lanes)

    def __sub__(self, other: Fingerprint) -> Fingerprint:
        return Fingerprint(self.digest - other.digest, self.lanes - other.lanes)

    def __str__(self) -> str:
        return base64.b64encode(self.digest.tobytes() + self.lanes.tobytes()).decode()

    def likeness(self, other: Fingerprint) -> float:
        """1 for equal documents, near 0 for unrelated ones."""
        if np.array_equal(self.digest, other.digest):
            return 1.0
        own, others, apart = (float(np.square(x.view(np.int32).astype(np.float64)).sum())
                              for x in (self.lanes, other.lanes, self.lanes - other.lanes))
        return min(1.0, max(0.0, 1 - apart / (own + others))) if own + others else 0.0


def revise(text: str, own: Fingerprint, keep: int, ending: str) -> tuple[str, Fingerprint]:
    """``text`` with what follows its first ``keep`` characters replaced, and
    its fingerprint, for which only the changed lines are hashed again."""
    revised = text[:keep] + ending
    line = text.rfind("\n", 0, keep) + 1
    if not line or line >= len(text) or line >= len(revised):
        return revised, Fingerprint.of(revised)
    return revised, own - Fingerprint.of(text[line:]) + Fingerprint.of(revised[line:])


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprint a sorted stream of documents; each is compared with the one after it."""
    held = None
    for batch in batches:
        rows = []
        for group, extra, key, text in zip(*(batch.column(i) for i in range(4))):
            group, extra, text = group.as_py(), extra.as_py(), text.as_py()
            own = Fingerprint.of(text)
            if held and held[0] == group:
                _, last_key, last_text, last = held
                n = len(last_text)
                revised, changed = revise(last_text, last, n - n // 4, text[:n // 4])
                rows.append({"key": last_key, "n_chars": n,
                             "edited_sha256": hashlib.sha256(revised.encode()).hexdigest(),
                             "fingerprint": str(last), "edited_fingerprint": str(changed),
                             "near_edited": last.likeness(changed), "near_next": last.likeness(own)})
            held = None if extra else (group, key.as_py(), text, own)
        yield pa.RecordBatch.from_pylist(rows, pa.schema([
            ("key", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
            ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64())]))


def compare_neighbours(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every text, and the text that results when its last quarter
    is replaced by as many characters from the start of the next document in
    key order (after the last comes the first).

    Returns ``key``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint`` and the likenesses ``near_edited`` and ``near_next``.
    Keys are integers; rows without one come first, and rows with equal keys
    follow the order of their texts. A null text counts as empty. Other columns
    are ignored. An empty table gives no rows.
    """
    starts = [r["low"] for r in chunked(docs.select(F.coalesce(F.col(key), F.lit(-(1 << 63))).alias("k")), [], ["k"])
              .groupBy("_chunk").agg(F.min("k").alias("low")).orderBy("low").collect()]  # one key per partition
    bounds = np.array(starts, dtype=np.int64)

    @F.arrow_udf("array<int>")
    def groups(keys: pa.Array) -> pa.Array:
        """A document's range of keys and, for the first of a range, the range before."""
        own = np.searchsorted(bounds, keys.to_numpy(zero_copy_only=False), side="right") - 1
        first = bounds[own] == keys.to_numpy(zero_copy_only=False)
        return pa.array([[g, (g - 1) % len(bounds)] if f else [g] for g, f in zip(own.tolist(), first.tolist())],
                        pa.list_(pa.int32()))

    place = F.coalesce(F.col(key), F.lit(-(1 << 63)))
    dealt = (docs.select(F.col(key).cast("long").alias("key"), place.alias("place"),
                         F.coalesce(F.col(text), F.lit("")).alias("text"), F.posexplode(groups(place)).alias("extra", "group"))
             .repartition(max(len(starts), 1), "group").sortWithinPartitions("group", "extra", "place", "text")
             .select("group", (F.col("extra") == 1).alias("extra"), "key", "text"))
    return dealt.mapInArrow(_compared, "key long, n_chars long, edited_sha256 string, fingerprint string, "
                            "edited_fingerprint string, near_edited double, near_next double").withColumnRenamed("key", key)
