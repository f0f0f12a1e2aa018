"""Near-duplicate texts: b-bit MinHash over word shingles, confirmed on full sets.

Each text becomes a set of hashed runs of words. From its minima under many
hash functions come band keys, which bring likely pairs together, and a packed
signature of the minima's low bits, from which a pair's similarity is
estimated by counting bits and correcting for chance agreement. Pairs that may
reach the threshold are confirmed on their whole sets.

Texts with equal sets are one class from the start. In a bucket of texts with a
common band key, each member is first compared with one pivot. Members that stay
apart after that are dealt into blocks, and blocks with likely pairs between them
meet in one task, which compares whole sets and returns only links that join two
groups. A block gives fewer links than it has members, so a large group of copies
costs no more than its size in rows, and no group is left apart.
"""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from starload.llm.text_arrays import batches, mix, prefix_hashes, span_hashes, text_buffer, word_spans
from starload.operators.components import connected_components
from starload.session import early_shuffle_cleanup, work_root

#: Hash functions, of whose minima the first ``BANDED`` make bands and all give low bits.
MINIMA = 512
BANDED = 128
LOW_BITS = 4
#: Most members of a block, and about the most word runs.
BLOCK = 256
BLOCK_RUNS = 1 << 20
#: Most chance that a pair just at the threshold shares no band.
MISSED = 1e-6
_A = np.random.default_rng(11).integers(0, 1 << 32, (2, MINIMA), dtype=np.uint32) | np.array([[1], [0]], np.uint32)


@dataclass(frozen=True)
class Likeness:
    """Texts are alike when ``100 * common >= percent * all`` of their runs of
    ``words`` words. Shorter texts are one run; texts without words match nothing."""

    words: int = 5
    percent: int = 80

    @property
    def band_rows(self) -> int:
        """The most minima a band can join while pairs are still missed rarely enough."""
        share = self.percent / 100
        good = [r for r in range(1, 9) if (1 - share ** r) ** (BANDED // r) <= MISSED]
        return max(good, default=1)

    @property
    def least_matches(self) -> int:
        """Agreeing low-bit minima below which a pair is no candidate: five
        standard deviations under what is expected at the threshold."""
        chance = 0.5 ** LOW_BITS
        p = self.percent / 100 * (1 - chance) + chance
        return math.floor(MINIMA * p - 5 * math.sqrt(MINIMA * p * (1 - p)))


def shingle_sets(part: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed word runs of each text end to end, in order within a
    text, and each text's first one. ASCII capitals count as small letters."""
    data, offsets = text_buffer(part)
    start, end, first = word_spans(data, offsets)
    hashes = span_hashes(prefix_hashes(data, fold_case=True), start, end)
    counts = np.diff(first)
    runs = np.zeros(len(hashes), np.uint64)
    for k in range(words):  # a run that would leave its text lacks the words beyond it
        own = np.arange(len(hashes)) + k
        inside = own < np.repeat(first[1:], counts)
        runs[inside] += hashes[own[inside]] * np.uint64(2 * k * 0x51ED270B + 0x9E3779B97F4A7C15 | 1)
    runs = mix(runs)
    keep = np.minimum(counts, np.maximum(counts - words + 1, 1))
    sets = [np.unique(runs[a:a + n]) for a, n in zip(first[:-1].tolist(), keep.tolist())]
    return (np.concatenate(sets) if sets else runs), np.cumsum([0, *map(len, sets)])


def sketches(like: Likeness):
    """A column function: text to its number of runs, a digest of the set, band
    keys and the packed signature (``LOW_BITS`` planes of one bit per minimum)."""
    rows = like.band_rows
    bands = BANDED // rows

    @F.arrow_udf("n_shingles long, digest binary, bands array<long>, signature array<long>")
    def sketch(texts: pa.Array) -> pa.Array:
        sizes, digests, keys, signatures = [], [], [], []
        for _, part in batches(texts):
            runs, first = shingle_sets(part, like.words)
            full = np.flatnonzero(np.diff(first))
            minima = np.zeros((len(part), MINIMA), np.uint32)
            if len(full):
                short = (runs >> np.uint64(32)).astype(np.uint32)
                for k in range(MINIMA):
                    drawn = (short ^ _A[1, k]) * _A[0, k]
                    drawn ^= drawn >> np.uint32(15)
                    drawn *= np.uint32(0x2C1B3C6D)
                    minima[full, k] = np.minimum.reduceat(drawn, first[full])
            key = np.zeros((len(part), bands), np.uint64) + np.arange(1, bands + 1, dtype=np.uint64)
            for r in range(rows):
                key = mix(key * np.uint64(0x9E3779B97F4A7C15) + minima[:, r:bands * rows:rows])
            low = mix(minima.astype(np.uint64)).astype(np.uint32)
            planes = np.stack([np.packbits((low >> b & 1).astype(np.uint8), axis=1) for b in range(LOW_BITS)], axis=1)
            packed = np.ascontiguousarray(planes).reshape(len(part), -1).view(np.int64)
            has = np.diff(first) > 0
            sizes += np.diff(first).tolist()
            digests += [hashlib.blake2b(runs[a:b].tobytes(), digest_size=16).digest() if b > a else None
                        for a, b in zip(first[:-1], first[1:])]
            keys += [k if h else [] for k, h in zip(key.view(np.int64), has)]
            signatures += list(packed)
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(keys, pa.list_(pa.int64())),
             pa.array(signatures, pa.list_(pa.int64()))], ["n_shingles", "digest", "bands", "signature"])

    return sketch


def matches(a: Column, b: Column) -> Column:
    """How many low-bit minima two signatures share."""
    words = MINIMA // 64
    differing = F.lit(0)
    for w in range(words):
        planes = None
        for plane in range(LOW_BITS):
            x = F.get(a, F.lit(plane * words + w)).bitwiseXOR(F.get(b, F.lit(plane * words + w)))
            planes = x if planes is None else planes.bitwiseOR(x)
        differing = differing + F.bit_count(planes)
    return F.lit(MINIMA) - differing


def alike(like: Likeness):
    """A column function on two texts: whether their full sets are alike."""
    @F.arrow_udf("boolean")
    def confirmed(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for at, part in batches(left):
            a, first_a = shingle_sets(part, like.words)
            b, first_b = shingle_sets(right.slice(at, len(part)), like.words)
            for i in range(len(first_a) - 1):
                x, y = a[first_a[i]:first_a[i + 1]], b[first_b[i]:first_b[i + 1]]
                both = len(x) + len(y) - len(np.union1d(x, y))
                out.append(both > 0 and 100 * both >= like.percent * (len(x) + len(y) - both))
        return pa.array(out, pa.bool_())

    return confirmed


def _confirmed(pairs: DataFrame, docs: DataFrame, like: Likeness) -> DataFrame:
    """The pairs ``a, b`` whose whole texts are alike."""
    left = docs.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    right = docs.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    joined = pairs.join(left, "a").join(right, "b")
    return joined.filter(alike(like)("text_a", "text_b")).select("a", "b").checkpoint()


def _planes(signatures: pa.ChunkedArray) -> np.ndarray:
    return np.array(signatures.to_pylist(), np.int64).view(np.uint64).reshape(len(signatures), LOW_BITS, -1)


def _likely(planes: np.ndarray, one: int, others: np.ndarray, like: Likeness) -> np.ndarray:
    """Those of ``others`` whose signatures let them be alike with ``one``."""
    differing = np.bitwise_or.reduce(planes[others] ^ planes[one], axis=1)
    return others[MINIMA - np.bitwise_count(differing).sum(axis=1, dtype=np.int64) >= like.least_matches]


def _sides(table: pa.Table, same: bool) -> tuple[np.ndarray, np.ndarray]:
    side = table["side"].to_numpy()
    return np.flatnonzero(side == 0), np.flatnonzero(side == (0 if same else 1))


def _meeting_homes(like: Likeness):
    """The home blocks that have a likely pair between two parts of one bucket."""
    def compare(table: pa.Table) -> pa.Table:
        home, group, planes = table["home"].to_numpy(), table["component"].to_numpy(), _planes(table["signature"])
        left, right = _sides(table, table["part"][0].as_py() == table["other"][0].as_py())
        met: set[tuple[int, int]] = set()
        for i in left:
            for h in np.unique(home[_likely(planes, i, right[group[right] != group[i]], like)]).tolist():
                met.add((min(h, int(home[i])), max(h, int(home[i]))))
        return pa.table({"x": pa.array([x for x, _ in met], pa.int64()), "y": pa.array([y for _, y in met], pa.int64())})

    return compare


def _joining_links(like: Likeness):
    """Links between alike texts of two home blocks, as few as join their groups."""
    def compare(table: pa.Table) -> pa.Table:
        ids, planes = table["id"].to_numpy(), _planes(table["signature"])
        runs, first = shingle_sets(table["text"].combine_chunks(), like.words)
        names, group = np.unique(table["component"].to_numpy(), return_inverse=True)
        left, right = _sides(table, same := table["x"][0].as_py() == table["y"][0].as_py())
        links = []
        for i in left:
            own = runs[first[i]:first[i + 1]]
            others = right[(group[right] != group[i]) & ((right > i) | (not same))]
            for j in _likely(planes, i, others, like):
                if group[i] == group[j]:
                    continue
                theirs = runs[first[j]:first[j + 1]]
                small, large = (own, theirs) if len(own) < len(theirs) else (theirs, own)
                both = np.count_nonzero(large[np.minimum(np.searchsorted(large, small), len(large) - 1)] == small)
                if 100 * both >= like.percent * (len(own) + len(theirs) - both):
                    links.append((ids[i], ids[j]))
                    group[group == group[j]] = group[i]
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return compare


def _links_apart(apart: DataFrame, classes: DataFrame, texts: DataFrame, like: Likeness) -> DataFrame:
    """Links between alike members of buckets that hold several groups. ``apart``
    has ``bucket, members, id, component``; ``classes`` has ``id, n_shingles, signature``."""
    mixed = (apart.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .filter("low < high").select("bucket"))
    rest = apart.join(mixed, "bucket").checkpoint()
    # Each text is at home in one block of its largest bucket, which bounds a block's members and their words.
    largest = rest.groupBy("id", "component").agg(F.max(F.struct("members", "bucket")).alias("top")).select(
        "id", "component", "top.bucket").join(classes, "id")
    room = largest.groupBy("bucket").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("n_shingles") / BLOCK_RUNS)).alias("blocks"))
    members = largest.join(room, "bucket").select(
        "id", "component", "signature", F.xxhash64("bucket", F.pmod(F.xxhash64("id"), "blocks")).alias("home")).checkpoint()

    parts = F.ceil(F.col("members") / BLOCK).cast("int")
    dealt = (rest.drop("component").join(members, "id").withColumn("part", F.pmod(F.xxhash64("id"), parts).cast("int"))
             .withColumn("with", F.explode(F.sequence(F.lit(0), parts - 1)))
             .select("bucket", F.least("part", "with").alias("part"), F.greatest("part", "with").alias("other"),
                     (F.col("part") > F.col("with")).cast("int").alias("side"), "home", "component", "signature"))
    meetings = dealt.groupBy("bucket", "part", "other").applyInArrow(_meeting_homes(like), "x long, y long").distinct()
    seats = meetings.select("x", "y", F.explode(F.when(F.col("x") == F.col("y"), F.array(F.lit(0)))
                                                .otherwise(F.array(F.lit(0), F.lit(1)))).alias("side"))
    return (seats.withColumn("home", F.when(F.col("side") == 0, F.col("x")).otherwise(F.col("y")))
            .join(members.join(texts, "id"), "home").select("x", "y", "side", "id", "component", "signature", "text")
            .groupBy("x", "y").applyInArrow(_joining_links(like), "a long, b long").checkpoint())


def _linked_classes(own: DataFrame, like: Likeness) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The sketches of all texts, the classes of equal sets, and the groups of classes that are alike."""
    drawn = own.select("id", sketches(like)("text").alias("s")).select("id", "s.*").checkpoint()
    classes = (drawn.filter("id is not null and digest is not null").groupBy("digest")
               .agg(F.min("id").alias("first"), F.first("n_shingles").alias("n_shingles"),
                    F.min_by("bands", "id").alias("bands"), F.min_by("signature", "id").alias("signature")).checkpoint())

    signed = classes.select(F.col("first").alias("id"), "n_shingles", "signature")
    # Most band keys are nobody else's, so signatures join only those that are shared.
    member = classes.select(F.col("first").alias("id"), F.explode("bands").alias("bucket"))
    sizes = member.groupBy("bucket").agg(F.count("*").alias("members")).filter("members > 1")
    shared = (member.join(sizes, "bucket").join(signed.drop("n_shingles"), "id")
              .select("bucket", "members", "id", "signature").checkpoint())
    # The original of many edited copies shares more bands than any copy does, so it makes the best pivot.
    popular = shared.groupBy("id").agg(F.sum("members").alias("popularity"))
    pivots = shared.join(popular, "id").groupBy("bucket").agg(F.max_by(
        F.struct("id", "signature"), F.struct("popularity", -F.col("id"))).alias("pivot"))
    stars = (shared.join(pivots, "bucket")
             .filter((F.col("id") != F.col("pivot.id"))
                     & (matches(F.col("signature"), F.col("pivot.signature")) >= like.least_matches))
             .select(F.least("pivot.id", "id").alias("a"), F.greatest("pivot.id", "id").alias("b")).distinct().checkpoint())
    texts = own.filter("id is not null")
    links = _confirmed(stars, texts, like)

    groups = connected_components(links)
    apart = (shared.select("bucket", "members", "id").join(groups.withColumnRenamed("node", "id"), "id", "left")
             .withColumn("component", F.coalesce("component", "id")))
    return drawn, classes, connected_components(links.unionByName(_links_apart(apart, signed, texts, like)))


def link_alike(docs: DataFrame, like: Likeness, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group the rows of ``docs`` whose texts are alike, directly or through others.

    Returns ``key``, ``n_shingles`` and ``component_id``, the smallest key of the
    group, for every row. Keys are integers. Null and empty texts, and texts of
    white space, have no shingles and stay alone. Rows with the same key are
    taken for the same document and share a group. Rows without a key stay
    alone, and their group is null. Other columns are ignored.
    """
    work_root(docs.sparkSession)
    own = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    with early_shuffle_cleanup(docs.sparkSession):
        drawn, classes, groups = _linked_classes(own, like)
    named = (classes.select("digest", "first").join(groups, F.col("first") == F.col("node"), "left")
             .select("digest", F.coalesce("component", "first").alias("component_id")))
    return (drawn.join(named, "digest", "left")
            .select(F.col("id").alias(key), "n_shingles",
                    F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id")))
