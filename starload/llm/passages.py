"""Find passages that recur across documents, wherever they stand in a text.

Texts are cut into short overlapping pieces at places that the words themselves
choose: a run of ``RUN`` words starts a piece when its hash is the smallest in
some window of ``WINDOW`` runs. Any ``LEAST_WORDS`` words that recur hold at
least one whole piece, so no such passage is missed, and two stretches of over
``LEAST_WORDS`` words that share 80 % of their runs always have that many words
in common in one place.

Pieces recur when the same words stand in two places. Neighbouring ones make a
stretch, which then grows word by word as long as the longer string recurs too.
So texts are cut into paragraphs where repetition begins and ends, also inside
long lines, and a phrase that is common to very many documents hides nothing.

Stretches with a few changed words between them may be one edited paragraph.
Paragraphs are compared by MinHash bands over their runs of words. Those that
collide are confirmed by their exact Jaccard similarity, and connected components
make the groups. A paragraph of several stretches that is like none elsewhere only
has parts from different places, and falls back into its stretches.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from starload.llm.near_sets import Likeness, link_alike
from starload.llm.text_arrays import batches, prefix_hashes, running_sums, span_hashes, text_buffer, word_spans
from starload.session import early_shuffle_cleanup, new_run_dir

RUN = 5
WINDOW = 8
#: Fewest words of a recurring passage. It holds two neighbouring windows, hence a whole piece.
LEAST_WORDS = 2 * WINDOW + RUN - 1


class _Pieces:
    """The pieces of a batch of texts: piece ``i`` has the words ``[head[i], tail[i])``
    of the batch, and text ``t`` has the pieces ``[first[t], first[t + 1])``."""

    def __init__(self, part: pa.Array) -> None:
        data, self.offsets = text_buffer(part)
        self.start, self.end, self.first_word = word_spans(data, self.offsets)
        self.sums = running_sums(span_hashes(prefix_hashes(data, fold_case=True), self.start, self.end))
        n = len(self.start)
        at = np.arange(max(n - RUN + 1, 0))
        runs = span_hashes(self.sums, at, at + RUN)
        least = np.lib.stride_tricks.sliding_window_view(runs, WINDOW).min(axis=1) if len(runs) >= WINDOW else runs[:0]
        text_end = np.repeat(self.first_word[1:], np.diff(self.first_word))
        least[np.arange(len(least)) + WINDOW + RUN - 1 > text_end[:len(least)]] = 0  # windows stay inside a text
        chosen = np.zeros(len(runs), bool)
        for k in range(WINDOW):
            chosen[k:k + len(least)] |= (runs[k:k + len(least)] == least) & (least > 0)
        cuts = np.flatnonzero(chosen)
        inside = text_end[cuts[:-1]] == text_end[cuts[1:]]
        self.head, self.tail = cuts[:-1][inside], cuts[1:][inside] + RUN
        self.first = np.searchsorted(self.head, self.first_word)
        self.text = np.repeat(np.arange(len(part)), np.diff(self.first))


def pieces(text: str) -> Column:
    """The pieces of a text column in order: a digest of the words, and whether
    they stood earlier in the text. Null and short texts have none."""
    kind = pa.struct([("digest", pa.int64()), ("again", pa.bool_())])

    @F.arrow_udf("array<struct<digest long, again boolean>>")
    def cut(texts: pa.Array) -> pa.Array:
        parts = [pa.array([], pa.list_(kind))]
        for _, part in batches(texts):
            p = _Pieces(part)
            digest = span_hashes(p.sums, p.head, p.tail).view(np.int64)
            order = np.lexsort((digest, p.text))
            again = np.zeros(len(order), bool)
            again[order[1:]] = (digest[order[1:]] == digest[order[:-1]]) & (p.text[order[1:]] == p.text[order[:-1]])
            rows = pa.StructArray.from_arrays([pa.array(digest), pa.array(again)], fields=list(kind))
            parts.append(pa.ListArray.from_arrays(pa.array(p.first.astype(np.int32)), rows).cast(pa.list_(kind)))
        return pa.concat_arrays(parts)

    return cut(text)


def _longer(text: str, wanted: str) -> Column:
    """Where pieces end, as they are and made longer by up to ``WINDOW - 1`` words, beyond which
    another piece would recur. ``wanted`` lists pieces as
    twice their number, plus 1 to grow at the end instead of the start. Pieces
    inside a stretch only bear witness and have the bitwise complement of that."""
    kind = pa.struct([("side", pa.int32()), ("word", pa.int32()), ("at", pa.int32()), ("digest", pa.int64())])

    @F.arrow_udf("array<struct<side int, word int, at int, digest long>>")
    def grow(texts: pa.Array, sides: pa.Array) -> pa.Array:
        parts = [pa.array([], pa.list_(kind))]
        for row, part in batches(texts):
            p, own = _Pieces(part), sides.slice(row, len(part))
            side = own.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            text_of = np.repeat(np.arange(len(part)), own.value_lengths().to_numpy(zero_copy_only=False))
            coded, side = side, np.where(side < 0, ~side, side)
            own_side = p.first[text_of] + side // 2 < p.first[text_of + 1]  # another text may have the same key
            coded, side, text_of = coded[own_side], side[own_side], text_of[own_side]
            coded, side, of = np.repeat(coded, WINDOW), np.repeat(side, WINDOW), np.repeat(text_of, WINDOW)
            by = np.tile(np.arange(WINDOW), len(text_of))
            piece, ahead = p.first[of] + side // 2, side % 2 == 1
            head, tail = p.head[piece] - by * ~ahead, p.tail[piece] + by * ahead
            fits = (head >= p.first_word[of]) & (tail <= p.first_word[of + 1])
            coded, of, head, tail, ahead = (x[fits] for x in (coded, of, head, tail, ahead))
            at = np.where(ahead, p.end[tail - 1], p.start[head]) - p.offsets[of]
            word = np.where(ahead, tail, head) - p.first_word[of]
            rows = pa.StructArray.from_arrays([*(pa.array(x.astype(np.int32)) for x in (coded, word, at)),
                                               pa.array(span_hashes(p.sums, head, tail).view(np.int64))], fields=list(kind))
            ends = np.append(0, np.cumsum(np.bincount(of, minlength=len(part)))).astype(np.int32)
            parts.append(pa.ListArray.from_arrays(pa.array(ends), rows).cast(pa.list_(kind)))
        return pa.concat_arrays(parts)

    return grow(text, wanted)


def _joined(stretches: str, percent: int) -> Column:
    """For each of a text's stretches in order, the number of its passage. The
    next stretch joins while ``percent`` of the passage's runs recur."""
    @F.arrow_udf("array<int>")
    def number(column: pa.Array) -> pa.Array:
        out = []
        for own in column:
            numbers, head, tail, lost = [], 0, 0, 0
            for stretch in own.as_py():
                gap = max(stretch["head"] - tail + RUN - 1, 0)
                end = max(tail, stretch["tail"])
                if numbers and 100 * (lost + gap) <= (100 - percent) * (end - head - RUN + 1):
                    numbers.append(numbers[-1])
                    tail, lost = end, lost + gap
                else:
                    numbers.append(numbers[-1] + 1 if numbers else 0)
                    head, tail, lost = stretch["head"], stretch["tail"], 0
            out.append(numbers)
        return pa.array(out, pa.list_(pa.int32()))

    return number(stretches)


def _stretches(own: DataFrame) -> DataFrame:
    """The longest strings of whole words that recur, by text: words ``[head, tail)``, bytes
    ``[start, end)``, the digests of their pieces, and whether all of these stood earlier."""
    cut = own.select("id", F.posexplode(pieces("text")).alias("number", "p")).select("id", "number", "p.*")
    same = Window.partitionBy("digest")
    found = (cut.withColumns({"first": F.min("id").over(same), "last": F.max("id").over(same),
                              "low": F.min("number").over(same), "high": F.max("number").over(same)})
             .filter("first != last or low != high")
             .select("id", "number", "digest", (F.col("again") | (F.col("id") != F.col("first"))).alias("earlier")))

    by_text = Window.partitionBy("id").orderBy("number")
    stretches = (found.withColumn("run", F.col("number") - F.dense_rank().over(by_text)).groupBy("id", "run").agg(
        F.min("number").alias("low"), F.max("number").alias("high"), F.bool_and("earlier").alias("removable"),
        F.array_sort(F.collect_set(F.struct("number", "digest"))).alias("pieces"))
        .select("id", "low", "high", "removable", F.col("pieces.digest").alias("components")).checkpoint())

    # A piece at the edge of a stretch in one text may stand inside a stretch in another, so all its places grow.
    edges = stretches.select(F.explode(F.array(
        F.struct(F.element_at("components", 1).alias("digest"), F.lit(0).alias("ahead")),
        F.struct(F.element_at("components", -1).alias("digest"), F.lit(1).alias("ahead")))).alias("e")).select("e.*").distinct()
    side = 2 * (F.col("low") + F.col("pos")) + F.col("ahead")
    at_edge = F.col("pos") == F.col("ahead") * (F.col("high") - F.col("low"))
    wanted = (stretches.select("id", "low", "high", F.posexplode("components").alias("pos", "digest")).join(edges, "digest").groupBy("id")
              .agg(F.collect_set(F.when(at_edge, side).otherwise(-side - 1).cast("int")).alias("wanted")))
    longer = (own.join(wanted, "id").select("id", F.explode(_longer("text", "wanted")).alias("g")).select("id", "g.*")
              .withColumns({"number": F.col("side"), "ahead": F.when(F.col("side") < 0, -F.col("side") - 1).otherwise(F.col("side")) % 2}))
    # Copies grow to the same strings, so counting these first sends far fewer rows than there are.
    repeated = (longer.groupBy("digest", "ahead").agg(F.min("id").alias("first"), F.max("id").alias("last"),
                                                      F.min("number").alias("low"), F.max("number").alias("high"))
                .filter("first != last or low != high").select("digest", "ahead"))
    grown = (longer.filter("side >= 0").join(repeated, ["digest", "ahead"]).groupBy("id", "side")
             .agg(F.min("word").alias("head"), F.max("word").alias("tail"), F.min("at").alias("start"), F.max("at").alias("end")))
    ends = stretches.select("id", "low", F.explode(F.array(2 * F.col("low"), 2 * F.col("high") + 1)).alias("side"))
    spans = (ends.join(grown, ["id", "side"]).groupBy("id", "low")
             .agg(F.min("head").alias("head"), F.max("tail").alias("tail"), F.min("start").alias("start"), F.max("end").alias("end"),
                  F.count("*").alias("sides")).filter("sides = 2"))
    return stretches.join(spans, ["id", "low"]).select("id", "head", "tail", "start", "end", "components", "removable")


def _paragraphs(stretches: DataFrame, percent: int) -> DataFrame:
    """Stretches joined over changed words, with the ``parts`` that were joined."""
    listed = stretches.groupBy("id").agg(F.array_sort(F.collect_list(F.struct(
        "head", "tail", "start", "end", "components", "removable"))).alias("s"))
    spans = F.transform("s", lambda s: F.struct(s["head"].alias("head"), s["tail"].alias("tail")))
    numbered = (listed.withColumn("spans", spans).withColumn("passage", _joined("spans", percent))
                .select("id", F.explode(F.arrays_zip("s", "passage")).alias("z")).select("id", "z.passage", "z.s.*"))
    part = F.struct("start", "end", (F.col("tail") - F.col("head")).alias("n_words"), "components", "removable")
    return (numbered.groupBy("id", "passage").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), (F.max("tail") - F.min("head")).alias("n_words"),
        F.array_sort(F.collect_list(part)).alias("parts"))
        .filter(F.col("n_words") >= LEAST_WORDS).drop("passage"))


def recurring_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 80) -> DataFrame:
    """One row per recurring passage: ``key``, byte span ``start`` and ``end``,
    ``n_words``, ``components`` (digests of its recurring pieces), ``removable``
    (false where one of the pieces stands for the first time), and ``group_id`` and
    ``group_start``, the key and place of the first passage in its group of alike ones
    (its own if it is only like parts of others).

    A passage has at least ``LEAST_WORDS`` words. Either all of it recurs word by word, or
    it shares ``percent`` of its runs of words with another passage. Keys are integers; rows
    without a key are left out, and rows with equal keys and texts are one document. Null,
    empty and unique texts give no rows. Other columns are ignored.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "passages")
    own = docs.filter(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    words = F.substring(F.col("text").cast("binary"), F.col("start") + 1, F.col("end") - F.col("start")).cast("string")
    with early_shuffle_cleanup(spark):
        # Nothing is checkpointed between the two uses of the whole texts, so both read one shuffle of them.
        (own.join(_paragraphs(_stretches(own), percent), "id").withColumns({"text": words, "number": F.monotonically_increasing_id()})
         .write.parquet(path, compression="zstd"))
    cut = spark.read.parquet(path)

    groups = link_alike(cut, Likeness(RUN, percent), key="number").select("number", "component_id")
    named = cut.drop("text").join(groups, "number")
    place = F.struct("id", "start")
    ends = named.groupBy("component_id").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    whole = F.struct("start", "end", "n_words", F.array_sort(F.array_distinct(F.flatten("parts.components"))).alias("components"),
                     F.forall("parts", lambda part: part["removable"]).alias("removable"))
    alike = F.col("first") != F.col("last")
    return (named.join(ends, "component_id")
            .select("id", F.when(alike, F.col("first")).alias("first"),
                    F.explode(F.when(alike, F.array(whole)).otherwise(F.col("parts"))).alias("p"))
            .select(F.col("id").alias(key), "p.*", F.coalesce("first.id", "id").alias("group_id"),
                    F.coalesce("first.start", "p.start").alias("group_start"))
            .filter(F.col("n_words") >= LEAST_WORDS).dropDuplicates([key, "start", "end"]))
