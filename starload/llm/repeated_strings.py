"""Remove strings that occurred earlier in the corpus.

Every string of ``LENGTH`` bytes holds one *anchor*: the smallest hash among its
seeds of ``SEED`` bytes. Equal strings have equal anchors, so strings can only
recur where an anchor does, and all copies of a string meet when the text around
recurring anchors is dealt out by anchor. That leaves most of a corpus out of
the sort and spreads the rest evenly.

Each task orders the suffixes of its share with a difference cover (see
``suffix_order``) and compares the first ``LENGTH`` bytes of neighbours. Of each
group of equal strings the earliest stays, and the bytes that the others cover
are cut from their texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from starload.llm.suffix_order import LONGEST, suffix_ranks
from starload.llm.text_arrays import batches, prefix_hashes, span_hashes, text_buffer
from starload.session import shuffle_partitions, work_root

LENGTH = 100
SEED = 24
#: Bytes whose suffixes one sort orders, unless a single anchor has more.
BLOCK = 125_000
#: Text whose seeds are hashed at a time, which takes some 90 times its size in memory.
HASHED_BYTES = 1 << 17
#: Text whose anchors one task compares.
BUCKET_BYTES = 1 << 30
#: Stands for the documents of an anchor that have their marks already.
KNOWN = -(1 << 63)


def _least(values: np.ndarray, reach: int) -> np.ndarray:
    """The smallest of every ``reach`` neighbouring values."""
    span = 1
    while span * 2 <= reach:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:len(values) - (reach - span)], values[reach - span:])


def _contexts(part: pa.Array) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring strings with the same anchor: the anchor, the text's
    number, the first string's place in the text, how many strings, whether the
    anchor itself recurs in the run, and the run's place in the buffer, which comes last."""
    data, offsets = text_buffer(part)
    found = [(np.zeros(0, np.int64),) * 4 + (np.zeros(0, bool), np.zeros(0, np.int64))]
    for row, own in batches(part, HASHED_BYTES):
        ends = offsets[row:row + len(own) + 1]
        if ends[-1] - ends[0] >= LENGTH:
            anchor, text, place, strings, twice = _runs(data[ends[0]:ends[-1]], ends - ends[0])
            found.append((anchor, text + row, place, strings, twice, place + ends[text]))
    return *map(np.concatenate, zip(*found)), data


def _runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    sums = prefix_hashes(data)
    seeds = np.arange(len(data) - SEED + 1)
    hashes = span_hashes(sums, seeds, seeds + SEED)
    # The half hash decides, then the place, which is kept to see whether an anchor recurs.
    low = np.uint64((1 << 32) - 1)
    chosen = (_least(hashes & ~low | seeds.astype(np.uint64), LENGTH - SEED + 1) & low).astype(np.int64)
    counts = np.maximum(np.diff(offsets) - LENGTH + 1, 0)
    text = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    seed = chosen[place + offsets[text]]
    anchor = hashes[seed]
    new = np.ones(len(text), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    strings = np.diff(np.append(first, len(text)))
    twice = seed[first] != seed[first + strings - 1]
    return anchor[first].view(np.int64), text[first], place[first], strings, twice


def _dealt_anchors(buckets: int):
    """From ``id, text``: anchors and their documents, packed by bucket.

    An anchor that recurs within one batch is known to recur, so each document
    of the batch gets its mark at once (``known``), and the bucket is told with
    one entry. However common an anchor is, its bucket gets one entry a batch.
    """
    def deal(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for at, part in batches(batch["text"], 1 << 20):
                anchor, text, _, _, twice, *_ = _contexts(part)
                ids = batch["id"].slice(at, len(part)).to_numpy(zero_copy_only=False)[text]
                _, first, entry, counts = np.unique(anchor, return_index=True, return_inverse=True, return_counts=True)
                recurs = (counts > 1) | (np.bincount(entry, twice, len(counts)) > 0)
                known = recurs[entry]
                owner = np.where(recurs, KNOWN, ids[first])
                bucket = (anchor[first].view(np.uint64) % np.uint64(buckets)).astype(np.int32)
                order = np.argsort(bucket, kind="stable")
                ends = np.flatnonzero(np.append(np.diff(bucket[order]) != 0, True)) + 1 if len(order) else order
                packed = [(int(bucket[own[0]]), False, owner[own].tobytes(), anchor[first][own].tobytes())
                          for own in np.split(order, ends[:-1]) if len(own)]
                if known.any():
                    packed.append((at % buckets, True, ids[known].tobytes(), anchor[known].tobytes()))
                columns = list(zip(*packed)) or [()] * 4
                yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (
                    pa.int32(), pa.bool_(), pa.binary(), pa.binary()))], names=["bucket", "known", "ids", "anchors"])

    return deal


def _marks(table: pa.Table) -> pa.Table:
    """The documents of one bucket's recurring anchors."""
    def unpacked(known: bool) -> tuple[np.ndarray, np.ndarray]:
        own = table.filter(pc.equal(table["known"], known))
        return tuple(np.frombuffer(b"".join(own[c].to_pylist()), np.int64) for c in ("ids", "anchors"))

    ids, anchors = unpacked(False)
    order = np.argsort(anchors)
    ids, anchors = ids[order], anchors[order]
    twin = np.append(anchors[1:] == anchors[:-1], False)
    twin[1:] |= twin[:-1].copy() if len(twin) > 1 else False
    twin &= ids != KNOWN
    known_ids, known_anchors = unpacked(True)
    return pa.table({"id": np.concatenate([ids[twin], known_ids]),
                     "anchor": np.concatenate([anchors[twin], known_anchors])})


def _around_anchors(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From ``id, text, anchors``: the text around each of these anchors."""
    for batch in rows:
        for at, part in batches(batch["text"], 1 << 20):
            wanted = np.unique(batch["anchors"].slice(at, len(part)).flatten().to_numpy(zero_copy_only=False))
            anchor, text, place, strings, _, start, data = _contexts(part)
            chosen = np.isin(anchor, wanted)
            ids = batch["id"].slice(at, len(part)).to_numpy(zero_copy_only=False)
            sizes = strings[chosen] + LENGTH - 1
            ends = np.cumsum(sizes)
            letters = data[np.repeat(start[chosen] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]
            offsets = np.append(0, ends).astype(np.int32)
            context = pa.BinaryArray.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
            yield pa.record_batch({"anchor": anchor[chosen], "id": ids[text[chosen]].astype(np.int64),
                                   "start": place[chosen], "context": context})


def _recurring(table: pa.Table) -> pa.RecordBatch:
    """Spans of bytes that strings which occurred earlier cover, from all
    occurrences of some anchors."""
    table = table.sort_by([("id", "ascending"), ("start", "ascending")]).combine_chunks()
    ids, start = table["id"].to_numpy(), table["start"].to_numpy()
    coded = table["context"].combine_chunks().dictionary_encode()  # equal contexts, in order of their first occurrence
    if isinstance(coded, pa.ChunkedArray):
        coded = coded.combine_chunks()
    code = coded.indices.to_numpy()
    _, first = np.unique(code, return_index=True)
    data, offsets = text_buffer(coded.dictionary)
    counts = np.diff(offsets) - LENGTH + 1
    context = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(context)) - np.repeat(np.cumsum(counts) - counts, counts)
    recurs = np.zeros(len(context), bool)
    if len(counts) > 1 or counts.max(initial=0) > 1:
        at = place + offsets[context]
        strings = span_hashes(prefix_hashes(data), at, at + LENGTH)
        # One anchor with more text than the suffix order can number is ordered by hashes.
        order = np.argsort(suffix_ranks(data.astype(np.int64) + 1, LENGTH)[at] if len(data) < LONGEST else strings)
        strings = strings[order]
        groups = np.flatnonzero(np.append(True, strings[1:] != strings[:-1]))
        recurs[:] = True
        recurs[np.minimum.reduceat(order, groups)] = False  # places are numbered in corpus order
    # Contexts in order of first occurrence: a later copy of a context recurs as a whole.
    whole = np.ones(len(ids), bool)
    whole[first] = False
    edges = np.flatnonzero(recurs & ~np.concatenate([[False], recurs[:-1] & (context[1:] == context[:-1])]))
    last = np.flatnonzero(recurs & ~np.concatenate([recurs[1:] & (context[1:] == context[:-1]), [False]]))
    row = first[context[edges]]
    return pa.record_batch({
        "id": np.concatenate([ids[whole], ids[row]]),
        "start": np.concatenate([start[whole], start[row] + place[edges]]),
        "end": np.concatenate([start[whole] + counts[code[whole]] + LENGTH - 1, start[row] + place[last] + LENGTH])})


def _in_blocks(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort what is in ``rows``, ordered by anchor, a block of whole anchors at a time."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in rows:
        anchors = batch["anchor"].to_numpy()
        sizes = np.cumsum(pc.binary_length(batch["context"]).to_numpy())
        done = 0
        ends = np.append(np.flatnonzero(anchors[1:] != anchors[:-1]) + 1, len(anchors)) if len(anchors) else []
        if held and len(anchors) and held[-1]["anchor"][-1].as_py() != anchors[0] and size >= BLOCK:
            yield _recurring(pa.Table.from_batches(held))
            held, size = [], 0
        for end in ends[:-1]:
            taken = size + sizes[end - 1] - (sizes[done - 1] if done else 0)
            if taken >= BLOCK:
                yield _recurring(pa.Table.from_batches([*held, batch.slice(done, end - done)]))
                held, size, done = [], 0, end
        if done < len(anchors):
            held.append(batch.slice(done))
            size += int(sizes[-1] - (sizes[done - 1] if done else 0))
    if held:
        yield _recurring(pa.Table.from_batches(held))


def _cut(whole_characters: bool):
    """A column function: text, whether all of it recurs, and recurring spans,
    to what is left."""
    @F.arrow_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def cut(texts: pa.Array, copies: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for text, copy, own in zip(texts.cast(pa.binary()), copies, spans):
            text = text.as_py() or b""
            n = len(text)
            found = sorted((s["start"], min(s["end"], n)) for s in own.as_py() or () if s["start"] < n)
            if copy.as_py() and n >= LENGTH:
                found = [(0, n)]
            kept, at, runs = [], 0, 0
            for start, end in found:
                if start > at or not runs:
                    runs += 1
                    kept.append(text[at:start])
                at = max(at, end)
            kept.append(text[at:])
            removed = n - sum(map(len, kept))
            if whole_characters:
                kept = [part.decode("utf-8", "ignore").encode() for part in kept]
            rows.append((n, removed, runs, b"".join(kept)))
        kinds = [("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]
        columns = list(zip(*rows)) if rows else [()] * 4
        return pa.StructArray.from_arrays([pa.array(c, k) for c, (_, k) in zip(columns, kinds)], [n for n, _ in kinds])

    return cut


def remove_repeated_strings(docs: DataFrame, key: str = "doc_id", text: str = "text",
                            whole_characters: bool = False) -> DataFrame:
    """``docs`` without the bytes that a string of ``LENGTH`` bytes covers which
    also starts earlier: in a document with a smaller key, or earlier in the
    same one. Strings are judged on the input and never cross documents.

    The text is replaced by ``n_bytes``, ``n_removed``, ``n_spans`` (removed
    runs) and ``kept``, the remaining bytes. A cut may fall inside a character;
    with ``whole_characters`` the rest of that character goes too. Keys are
    integers. A null text counts as empty. Rows without a key match nothing and
    stay whole; rows with equal keys must have equal texts and count as one
    document. Other columns pass through.
    """
    work_root(docs.sparkSession)

    kept = [c for c in docs.columns if c not in (key, text, "n_bytes", "n_removed", "n_spans", "kept")]
    # The key is never null here, so that both joins below read the same shuffled texts.
    own = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(KNOWN)).alias("_id"), F.col(text).alias("_text"), *kept)
    keyed = own.select(F.col("_id").alias("id"), F.col("_text").alias("text")).filter(F.col("id") != KNOWN)
    read = keyed.select("id", F.octet_length("text").alias("size"), F.sha2(F.col("text").cast("binary"), 256).alias("digest")
                        ).checkpoint()
    buckets = max((read.agg(F.sum("size")).first()[0] or 0) // BUCKET_BYTES, 4 * shuffle_partitions(docs.sparkSession))
    firsts = read.groupBy("digest").agg(F.min("id").alias("first"))
    copies = read.join(firsts, "digest").filter("id != first").select("id").distinct().checkpoint()

    marks = (keyed.mapInArrow(_dealt_anchors(buckets), "bucket int, known boolean, ids binary, anchors binary")
             .groupBy("bucket").applyInArrow(_marks, "id long, anchor long"))
    marked = marks.groupBy("id").agg(F.collect_set("anchor").alias("anchors")).join(copies, "id", "left_anti")
    around = (own.select("_id", "_text").join(marked.withColumnRenamed("id", "_id"), "_id")
              .select(F.col("_id").alias("id"), F.col("_text").alias("text"), "anchors")
              .mapInArrow(_around_anchors, "anchor long, id long, start long, context binary"))
    spans = (around.repartition("anchor").sortWithinPartitions("anchor")
             .mapInArrow(_in_blocks, "id long, start long, end long")
             .groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("_spans")))
    found = spans.join(copies.withColumn("_copy", F.lit(True)), "id", "full").withColumnRenamed("id", "_id")
    cut = _cut(whole_characters)(F.coalesce("_text", F.lit("")), F.coalesce("_copy", F.lit(False)), F.col("_spans"))
    return (own.join(found, "_id", "left").select(F.nullif("_id", F.lit(KNOWN)).alias(key), *kept, cut.alias("_cut"))
            .select(key, *kept, "_cut.*"))
