"""Frequent phrases of a corpus and how firmly their words hold together.

Phrases are mined as Toivonen proposed. A sample of the texts proposes words and
phrases. A pass over all texts then counts every phrase whose parts (the phrase
without its last and without its first word) were proposed: the proposals and
their border. A phrase in the border that turns out to be frequent was missed by
the sample, so longer phrases around it may have been missed too. It joins the
proposals, and another pass counts what that lets in. When no such phrase is
left, every frequent phrase has been seen; with phrases of three words that takes
three passes at most. These passes count phrases by hashes of 64 bits, which are
small and quickly summed. The last pass counts the frequent ones once more under
their own text, so hashes decide what is looked at and never what is returned.

Proposed and frequent phrases are each held as a table of bits of fixed size, in
which a phrase sets two. A phrase whose bits happen to be set is counted for
nothing and does no harm, so the table bounds memory and never the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, functions as F

from starload.llm.text_arrays import SPACE, batches, mix, prefix_hashes, span_hashes, text_buffer, word_spans
from starload.session import work_root

LONGEST = 3
#: Share of the texts that proposes phrases, and the share of the occurrences
#: expected there of a phrase that is just frequent which a proposal needs.
SAMPLE, LOWERED = 0.25, 0.8
#: Bits in a table of phrases, as a power of two.
TABLE_BITS = 26
SALTS = 64
#: Text whose bytes are hashed at a time. That takes some 30 times its size in
#: memory; the phrases of many such parts are then counted together.
HASHED_BYTES = 1 << 19
PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))
SMALL = np.arange(256, dtype=np.uint8)
SMALL[65:91] += 32
HASHED = pa.schema([("words", pa.int32()), ("hash", pa.int64()), ("a", pa.int64())])
NAMED = pa.schema([("lang", pa.string()), ("words", pa.int32()), ("phrase", pa.string()), ("a", pa.int64())])


def _has(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    own = np.uint64((1 << TABLE_BITS) - 1)
    first, second = (table[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)
                     for slot in (hashes & own, hashes >> np.uint64(32) & own))
    return (first & second).astype(bool)


class _Block:
    """The words of some texts of one language, and hashes of their phrases."""

    def __init__(self, lang: str, texts: pa.Array):
        self.data, offsets = text_buffer(texts)
        seed, pieces, found = np.frombuffer(lang.encode().ljust(8)[:8], np.uint64), 0, []
        for row, part in batches(texts, HASHED_BYTES):
            own = offsets[row:row + len(part) + 1]
            data = self.data[own[0]:own[-1]]
            start, end, first = word_spans(data, own - own[0], SPACE | PUNCTUATION)
            marks = np.cumsum(PUNCTUATION[data], dtype=np.int32)
            piece = marks[start] + np.repeat(np.arange(pieces, pieces + len(part), dtype=np.int32), np.diff(first))
            found.append((start + own[0], end + own[0], piece, span_hashes(prefix_hashes(data, fold_case=True), start, end)))
            pieces += len(part) + int(marks[-1:].sum())
        self.start, self.end, self.piece, words = map(np.concatenate, zip(*found))
        self.words = words ^ mix(seed)

    def phrases(self, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """For each length: the hash of the phrase at every word, whether it
        stays in one piece of text, and the hashes of all phrases one word shorter."""
        hashes = parts = self.words
        for n in range(1, min(longest, len(self.words)) + 1):
            if n > 1:
                parts = hashes
                hashes = mix(parts[:-1] * np.uint64(0x9E3779B97F4A7C15) + self.words[n - 1:])
            yield n, hashes, self.piece[:len(hashes)] == self.piece[n - 1:], parts

    def strings(self, at: np.ndarray, n: int) -> pa.Array:
        """The phrases of ``n`` words that begin at the words ``at``, with single spaces."""
        own = (at[:, None] + np.arange(n)).ravel()
        sizes = self.end[own] - self.start[own] + 1
        place = np.cumsum(sizes) - sizes
        source = np.arange(sizes.sum()) + np.repeat(self.start[own] - place, sizes)
        text = SMALL[self.data[np.minimum(source, len(self.data) - 1)]]
        text[place + sizes - 1] = 32
        offsets = np.append(place[::n], len(text)).astype(np.int32)
        return pc.utf8_rtrim(pa.StringArray.from_buffers(len(at), pa.py_buffer(offsets), pa.py_buffer(text)), " ")


def _blocks(parts: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, _Block]]:
    for batch in parts:
        for lang in batch["lang"].unique().to_pylist():
            for _, texts in batches(batch["text"].filter(pc.equal(batch["lang"], lang)), 4 << 20):
                yield lang, _Block(lang, texts)


def _hash_counter(longest: int, allowed=None, before=None):
    """Count phrases by hash, if their parts are in the table ``allowed`` and
    were not both in the table ``before``. Single words count without ``before``."""
    def let_in(table, parts: np.ndarray) -> np.ndarray:
        known = _has(table.value, parts)
        return known[:-1] & known[1:]

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, block in _blocks(parts):
            for n, hashes, counted, shorter in block.phrases(longest):
                if n == 1 and before is not None:
                    continue
                if n > 1 and allowed is not None:
                    counted &= let_in(allowed, shorter)
                    if before is not None:
                        counted &= ~let_in(before, shorter)
                different, times = np.unique(hashes[counted], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(times), n, np.int32)), pa.array(different.view(np.int64)),
                                                  pa.array(times)], schema=HASHED)

    return run


def _namer(longest: int, frequent):
    """Count the phrases in the table ``frequent`` by their text, and all words."""
    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, block in _blocks(parts):
            yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip((lang, 0, "", len(block.words)), NAMED)],
                                             schema=NAMED)
            for n, hashes, whole, _ in block.phrases(longest):
                at = np.flatnonzero(whole & _has(frequent.value, hashes))
                _, where, times = np.unique(hashes[at], return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(lang, len(where)), pa.array(np.full(len(where), n, np.int32)), block.strings(at[where], n),
                     pa.array(times)], schema=NAMED)

    return run


def _table(phrases: DataFrame) -> np.ndarray:
    """The bits that the column ``hash`` sets, gathered in the cluster."""
    own = (1 << TABLE_BITS) - 1
    slots = F.array(F.col("hash").bitwiseAND(own), F.shiftright("hash", 32).bitwiseAND(own))
    bits = F.expr("shiftleft(1L, cast(slot & 63 as int))")
    rows = (phrases.select(F.explode(slots).alias("slot")).groupBy(F.shiftright("slot", 6).alias("at"))
            .agg(F.bit_or(bits).alias("bits")).toArrow())
    table = np.zeros(1 << TABLE_BITS - 6, np.uint64)
    table[rows["at"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return table


def frequent_phrases(docs: DataFrame, least: int = 10, longest: int = LONGEST, sample: float = SAMPLE,
                     text: str = "text", lang: str = "lang") -> DataFrame:
    """``lang, words, phrase, a``: every phrase of up to ``longest`` words that
    occurs ``least`` times in the texts of its language, and how often. The row
    of no words has the number of all words of the language.

    Texts are taken in small ASCII letters and split into pieces at punctuation
    marks and line breaks; phrases never cross pieces. Null texts have no words,
    a null language counts as ``und``, and repeated rows count each time. The
    sample decides how many passes are needed, not what is found.
    """
    spark = docs.sparkSession
    work_root(spark)
    share = spark.sparkContext.broadcast
    own = docs.select(F.coalesce(lang, F.lit("und")).alias("lang"), F.col(text).alias("text"))

    def counted(rows: DataFrame, enough: int, *tables) -> DataFrame:
        hashed = rows.mapInArrow(_hash_counter(longest, *tables), "words int, hash long, a long")
        return hashed.groupBy("hash").agg(F.sum("a").alias("a"), F.max("words").alias("words")).filter(F.col("a") >= enough)

    proposed = share(_table(counted(own.sample(sample, 7), max(1, int(LOWERED * sample * least)))))
    before, frequent = None, np.zeros(1 << TABLE_BITS - 6, np.uint64)
    while True:
        passed = counted(own, least, proposed, before).checkpoint()
        frequent |= _table(passed)
        more = proposed.value | _table(passed.filter(F.col("words") < longest))
        if np.array_equal(more, proposed.value):
            break
        before, proposed = proposed, share(more)
    named = own.mapInArrow(_namer(longest, share(frequent)), "lang string, words int, phrase string, a long")
    return (named.groupBy("lang", "words", "phrase").agg(F.sum("a").alias("a"))
            .filter((F.col("a") >= least) | (F.col("words") == 0)).checkpoint())


def _parts(longest: int) -> Column:
    """All shorter phrases of two words and more inside ``phrase``, each once."""
    split = F.split("phrase", " ")
    inside = [F.when((F.col("words") >= at + n) & (F.col("words") > n), F.array_join(F.slice(split, at + 1, n), " "))
              for n in range(2, longest) for at in range(longest - n + 1)]
    return F.array_distinct(F.array_compact(F.array(F.lit(None).cast("string"), *inside)))


def _best(rows: DataFrame, most: int) -> DataFrame:
    """The first ``most`` rows of each language with their ``rank``. A language
    is cut down in parts first, so none has to fit one task."""
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    salted = rows.withColumn("salt", F.pmod(F.hash("phrase"), F.lit(SALTS)))
    few = salted.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "salt").orderBy(*order))).filter(
        F.col("rank") <= most).drop("salt")
    return few.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).filter(
        F.col("rank") <= most)


def collocations(docs: DataFrame, least: int = 10, longest: int = LONGEST, most: int = 2000,
                 sample: float = SAMPLE) -> DataFrame:
    """The ``most`` firmest phrases of each language in ``docs`` (``text, lang``).

    Returns ``lang, rank, phrase, a, l, r, n, score``. A phrase that occurs ``a``
    times is cut in two where its parts, with ``l`` and ``r`` occurrences, hold
    together least: ``score`` is the whole part of a million times ``a * a / (l *
    r)``. ``n`` is the number of words of the language. Phrases that stand in a
    longer one for at least half of their occurrences are left out. Equal scores
    are ordered by occurrences, then by the phrase. See ``frequent_phrases`` for
    odd texts; an empty table gives an empty one.
    """
    found = frequent_phrases(docs, least, longest, sample)
    phrases = found.filter("words > 1")
    counts = found.filter("words between 1 and " + str(longest - 1)).select("lang", "phrase", "a")
    cuts = (phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
            .withColumn("left", F.expr("substring_index(phrase, ' ', k)"))
            .withColumn("right", F.expr("substring(phrase, char_length(left) + 2)")))
    sides = (cuts.join(counts.toDF("lang", "left", "l"), ["lang", "left"])
             .join(counts.toDF("lang", "right", "r"), ["lang", "right"]))
    exact = {c: F.col(c).cast("decimal(19,0)") for c in "alr"}
    score = F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * exact["a"] * exact["a"], exact["l"] * exact["r"])
    weakest = (sides.withColumn("score", score).groupBy("lang", "phrase", "a")
               .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.*"))
    inside = (phrases.select("lang", F.explode(_parts(longest)).alias("phrase"), F.col("a").alias("longer"))
              .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    firm = weakest.join(inside, ["lang", "phrase"], "left").filter("longer is null or 100 * longer < 50 * a")
    total = found.filter("words = 0").select("lang", F.col("a").alias("n"))
    return _best(firm, most).join(total, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
