"""Corpus operators against brute force, on small texts made up for the tests:
nulls, empty texts, ties, copies, one long text and columns with clashing names."""

from __future__ import annotations

import hashlib
import random
import re
import time
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starload.llm import bpe, fingerprints, near_sets, packing, passages, quality, repeated_strings, sharding, toxicity
from starload.llm import token_totals as totals
from starload.llm.suffix_order import suffix_ranks

WORD = r"[^\x20\x09-\x0D]+"


def _texts() -> dict[int, str | None]:
    draw = random.Random(5)
    words = ["".join(draw.choice("abcdeéß") for _ in range(draw.randint(2, 8))) for _ in range(400)]

    def prose(n: int) -> str:
        return " ".join(draw.choice(words) + draw.choice(["", "", ".", "\n"]) for _ in range(n))

    passage, base = prose(70), prose(120)
    texts = [None, "", "  \n\t ", "one", "one", "ONE", base, base, base.replace(words[0], "other"), base[:-30] + "end",
             prose(30) + " " + passage + " " + prose(20), passage + prose(40), "ab " * 300, prose(6000),
             "x" * 3000, "a b c d e " * 5 + prose(30), "don't <|endoftext|> ΑΣ 12 é"]
    return dict(enumerate([*texts, *(prose(draw.randint(5, 90)) for _ in range(40))]))


@pytest.fixture(scope="module")
def texts():
    return _texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, "en", "a" if k % 3 else None, 7, "clash") for k, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, shard int, id string").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.filter("doc_id < 0")


def test_suffix_order():
    for text in (b"banana", b"aaaaaaa", b"abcabcabcab", b"z"):
        ranks = suffix_ranks(np.frombuffer(text, np.uint8).astype(np.int64) + 1, len(text))
        assert np.argsort(ranks).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def test_repeated_strings(docs, empty, texts):
    seen, expected = set(), {}
    for key, text in texts.items():
        data = (text or "").encode()
        covered = np.zeros(len(data), bool)
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                covered[i:i + 100] = True
            seen.add(data[i:i + 100])
        expected[key] = (int(covered.sum()), bytes(b for b, gone in zip(data, covered) if not gone))
    found = repeated_strings.remove_repeated_strings(docs).collect()
    assert {r["doc_id"]: (r["n_removed"], bytes(r["kept"])) for r in found} == expected
    assert repeated_strings.remove_repeated_strings(empty).count() == 0


@pytest.mark.parametrize("like", [near_sets.Likeness(3, 85), near_sets.Likeness(5, 80)])
def test_near_duplicates(docs, empty, texts, like):
    sets, group = {}, {k: k for k in texts}
    for key, text in texts.items():
        w = re.findall(WORD, re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets[key] = {tuple(w[i:i + like.words]) for i in range(max(1, len(w) - like.words + 1))} if w else set()
    for a in texts:
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= like.percent * len(sets[a] | sets[b]):
                old, new = sorted((group[a], group[b]))[::-1]
                group = {k: new if g == old else g for k, g in group.items()}
    found = near_sets.link_alike(docs, like).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {k: (len(sets[k]), group[k]) for k in texts}
    assert near_sets.link_alike(empty, like).count() == 0


def test_quality_counts(docs, texts):
    for r in quality.judge_quality(docs).collect():
        text = texts[r["doc_id"]] or ""
        w = re.findall(WORD, text)
        runs = [tuple(w[i:i + 5]) for i in range(len(w) - 4)]
        often = Counter(runs)
        covered = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(5)}
        lines = [x for x in text.split("\n") if re.search(WORD, x)]
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(covered))
        assert r["base_failed"] == (len(w) < 10 or 100 * len(covered) > 20 * len(w)) and not (r["base_failed"] and r["kept"])


def test_shards(docs, empty, texts):
    rows = sharding.shard_rows(docs, sharding.even_tree(24), sharding.even_tree(25)).collect()
    assert {r["doc_id"]: r["text_crc32"] for r in rows} == {k: zlib.crc32((t or "").encode()) for k, t in texts.items()}
    slots = {}
    for r in rows:
        slots.setdefault(r["shard"], []).append(r["slot"])
        assert r["grown_shard"] in (r["shard"], 24)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shard_rows(empty, sharding.even_tree(3)).count() == 0


def test_fingerprints(docs, texts):
    a, b = "first line\nsecond", "third"
    of = fingerprints.Fingerprint.of
    assert str(of(a) + of(b)) == str(of("third\nsecond\nfirst line")) and str(of(a + "\n" + b) - of(b)) == str(of(a))
    after = dict(zip(texts, [*list(texts)[1:], 0]))
    for r in fingerprints.compare_neighbours(docs).collect():
        own, following = texts[r["doc_id"]] or "", texts[after[r["doc_id"]]] or ""
        n = len(own)
        edited = own[:n - n // 4] + following[:n // 4]
        assert r["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert (r["fingerprint"], r["edited_fingerprint"]) == (str(of(own)), str(of(edited)))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_codec_equals_the_library(texts, name):
    own = bpe.codec(bpe.tokenizer_file(name))
    draw = random.Random(3)
    unsplit = ["".join(draw.choice("abcdefgh") for _ in range(n)) for n in (257, 5000, 20000)]
    for text in [*(t or "" for t in texts.values()), *unsplit, " " * 9000 + "a", " x\x1c y", "a\u0333\U0001133b b"]:
        ids = own.library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(own.encode(text), "<u4").tolist() == ids
        assert own.decode(own.encode(text)) == own.library.decode(ids, skip_special_tokens=False)


def test_packing(docs, empty, texts):
    path = bpe.tokenizer_file("byte_bpe_50k.json")
    rows = sorted(packing.pack_documents(docs, path, room=64, ids=True).collect(), key=lambda r: (r["sequence_id"], r["offset"]))
    filled: dict[int, int] = {}
    ids: dict[int, dict[int, bytes]] = {}
    for r in rows:
        assert r["offset"] == filled.get(r["sequence_id"], 0) and r["ids_crc32"] == zlib.crc32(r["ids"])
        filled[r["sequence_id"]] = r["offset"] + r["length"]
        ids.setdefault(r["doc_id"], {})[r["start"]] = bytes(r["ids"])
        assert r["length"] == 64 or r["piece"] == r["start"] == 0
    own = bpe.codec(path)
    assert {k: b"".join(p for _, p in sorted(v.items())) for k, v in ids.items()} == {
        k: own.encode(t or "") + b"\0\0\0\0" for k, t in texts.items()}
    assert max(filled.values()) <= 64 and len(filled) <= 1 + 1.02 * sum(filled.values()) / 64
    assert packing.pack_documents(empty, path).count() == 0


def test_token_totals(spark, docs, texts, scratch):
    from pyspark.sql import functions as F
    path = bpe.tokenizer_file("byte_bpe_50k.json")
    assert totals.commit_changes(f"{scratch}/t", 0, docs, path, "v1")
    assert not totals.commit_changes(f"{scratch}/t", 0, docs, path, "v1")  # sent twice, counted once
    gone = docs.filter("source is null")
    totals.commit_changes(f"{scratch}/t", 1, gone, path, "v1", F.lit(-1))
    (row,) = totals.token_totals(spark, f"{scratch}/t").collect()
    left = [t or "" for k, t in texts.items() if k % 3]
    own = bpe.codec(path)
    assert (row["source"], row["documents"], row["tokens"]) == ("a", len(left), sum(len(own.encode(t)) // 4 for t in left))


def test_passages(docs, empty):
    rows = passages.recurring_passages(docs).collect()
    assert {6, 7, 10, 11} <= {r["doc_id"] for r in rows} and not {0, 1, 2, 3, 20, 30} & {r["doc_id"] for r in rows}
    assert passages.recurring_passages(empty).count() == 0


def test_short_and_edited_passages(spark):
    draw = random.Random(3)  # made-up words
    unique = iter(range(10 ** 6))

    def prose(n: int) -> list[str]:
        return [f"{draw.choice('abcdefgh')}{next(unique)}" for _ in range(n)]

    rows, expected = [], {}
    for size, edited in [(20, False)] * 30 + [(51, False)] * 60 + [(60, True)] * 60:
        passage = prose(size)
        for copy in range(2):
            own = list(passage)
            if edited and copy:
                own[size // 2] = prose(1)[0]
            before = " ".join(prose(draw.randint(10, 40))) + " "
            expected[len(rows)] = (len(before), len(before) + len(" ".join(own)), size, copy == 1)
            rows.append((len(rows), before + " ".join(own + prose(draw.randint(10, 40)))))
    found = passages.recurring_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["start"], r["end"], r["n_words"], r["removable"]) for r in found} == expected
    assert len(found) == len(expected)


def test_passages_with_a_common_phrase(spark):
    """A phrase of many unlike documents hides no edited copy among them."""
    draw = random.Random(4)  # made-up words
    phrase = "all of these words stand in every one of them"

    def prose(n: int) -> str:
        return " ".join(f"w{draw.randrange(10 ** 9)}" for _ in range(n))

    rows = [(i, f"{prose(30)} {phrase} {prose(30)}") for i in range(60)]
    for i in range(20):
        a, b = prose(22), prose(22)
        rows += [(100 + 2 * i, f"{prose(9)} {a} {phrase} {b}"), (101 + 2 * i, f"{a} {phrase} {prose(1)} {b} {prose(9)}")]
    found = passages.recurring_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["removable"] for r in found} == {100 + i: i % 2 == 1 for i in range(40)}


def test_passages_are_like_another_as_a_whole(spark):
    """Neighbours from two different documents are two passages; an edited copy is one."""
    unique = iter(range(10 ** 6))

    def prose(n: int) -> str:
        return " ".join(f"w{next(unique)}" for _ in range(n))  # made-up words

    a, b, c, d = (prose(30) for _ in range(4))
    rows = [(0, f"{a} {prose(1)} {b}"), (1, f"{prose(9)} {a} {prose(9)}"), (2, f"{b} {prose(9)}"),
            (3, f"{c} {prose(1)} {d}"), (4, f"{c} {prose(1)} {d} {prose(9)}")]
    found = passages.recurring_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    first, second = rows[1][1].index(a), rows[0][1].index(b)
    assert sorted((r["doc_id"], r["n_words"], r["group_id"], r["group_start"]) for r in found) == [
        (0, 30, 0, 0), (0, 30, 0, second), (1, 30, 1, first), (2, 30, 2, 0), (3, 61, 3, 0), (4, 61, 3, 0)]


def test_passages_leave_no_shuffle_files(spark, docs):
    """The steps that find passages remove their shuffle files, which add up to several times the texts."""
    def files() -> set[str]:
        found = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().getAllFiles().mkString("\n").split("\n")
        return {f for f in found if "/shuffle_" in f}

    before = files()
    setting = spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
    found = passages.recurring_passages(docs)
    until = time.time() + 10  # files go in the background
    while (left := files() - before) and time.time() < until:
        time.sleep(0.2)
    assert not left
    assert spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled") == setting
    assert found.count() == len(found.collect()) > 0


def test_toxicity(spark):
    draw = random.Random(1)  # made-up insults stand for toxic words
    words = [f"w{i}" for i in range(300)]
    texts, marks = [], []
    for i in range(900):
        text = [draw.choice(words) for _ in range(30)]
        if i % 2:
            text[draw.randrange(30)] = draw.choice(["blorf", "snarg", "grubble"])
        texts.append(" ".join(text))
        marks.append(i % 2)
    network = toxicity.train(pa.array(texts[:700]), np.array(marks[:700]))
    rows = [(i, t) for i, t in enumerate([*texts[700:], None, ""])]
    scored = toxicity.score_toxicity(spark.createDataFrame(rows, "doc_id long, text string"), network).collect()
    assert np.mean([(r["toxicity"] >= 0.5) == marks[700 + r["doc_id"]] for r in scored[:200]]) > 0.95
    assert all(0 <= r["toxicity"] <= 1 for r in scored)


def test_long_texts_leave_the_training_sample_whole(spark):
    rows = [(i, f"word{i} " * (500 if i % 10 < 2 else 5), i % 2) for i in range(60)]  # made-up texts
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    labels, docs = docs.select("doc_id", "toxic"), docs.select("doc_id", "text")
    found = toxicity.training_texts(docs, labels, F.lit(True)).collect()
    assert sorted((r["text"], r["toxic"]) for r in found) == sorted((text, toxic) for _, text, toxic in rows)
    assert toxicity.fit_toxicity(docs, labels).weights.any()
    assert not toxicity.fit_toxicity(docs, labels.filter("toxic = 0")).weights.any()


def test_rules_learn_how_often_they_abstain(spark):
    draw = random.Random(5)  # made-up votes of three rules on 4,000 documents, a quarter of them junk
    chances = {"a": ((0.9, 0.08, 0.02), (0.1, 0.2, 0.7)), "b": ((0.0, 1.0, 0.0), (0.0, 0.5, 0.5)),
               "c": ((0.6, 0.39, 0.01), (0.05, 0.35, 0.6))}
    rows = [tuple(draw.choices((1, 0, -1), chances[r][i % 4 == 0])[0] for r in chances) for i in range(4000)]
    model = quality.fit_votes(spark.createDataFrame(rows, "a int, b int, c int"), list(chances))
    assert abs(model["clean"] - 0.75) < 0.03
    for rule, (clean, junk) in chances.items():
        for vote, on_clean, on_junk in zip((1, 0, -1), clean, junk):
            assert model[rule][vote] == pytest.approx((on_clean, on_junk), abs=0.06)


def test_quality_verdict(spark, empty):
    prose = "The river ran past the old mill while seven quiet children counted boats from a wooden bridge".split()
    draw = random.Random(6)  # made-up prose, and the same with every word wrapped in symbols
    rows = []
    for i in range(300):
        words = draw.sample(prose, len(prose))
        rows.append((i, " ".join(words) if i % 5 else " ".join(f"#{w}$*" for w in words)))
    judged = quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["kept"] for r in judged} == {i: i % 5 != 0 for i in range(300)}
    assert quality.judge_quality(empty).count() == 0


def test_every_labelled_document_trains(spark):
    """Words are counted in all labelled documents, however many there are."""
    clean, toxic = 3200, 3200  # made-up words
    rows = [(i, f"plain w{i % 50} text", 0) for i in range(clean)] + [(clean + i, f"blorf w{i % 50} text", 1) for i in range(toxic)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int").repartition(3)
    seen = []
    for step in toxicity.training_texts(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"), F.lit(True)).mapInArrow(
            lambda parts: toxicity._count_words(parts, 3), "slot long, n long").collect():
        if step["slot"] % (toxicity.BUCKETS + 1) == toxicity.BUCKETS:
            seen.append(step["n"])
    assert sum(seen) == clean + toxic


def test_networks_in_training_are_no_more_than_cores(spark, monkeypatch):
    """Texts in many files train no more copies of the network than there are cores."""
    rows = [(i, f"{'blorf' if i % 2 else 'plain'} w{i % 7} text", i % 2) for i in range(600)]  # made-up texts
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int").repartition(4 * spark.sparkContext.defaultParallelism)
    monkeypatch.setattr(toxicity, "training_texts", lambda *_, **__: docs.selectExpr("text", "toxic", "int(doc_id % 3) fold"))
    copies, improve = spark.sparkContext.accumulator(0), toxicity._improve

    def counted(parts, networks, rate):
        copies.add(1)
        return improve(parts, networks, rate)

    monkeypatch.setattr(toxicity, "_improve", counted)
    previous = spark.conf.get("spark.sql.files.openCostInBytes")
    spark.conf.set("spark.sql.files.openCostInBytes", "1g")  # each file is a part of its own
    try:
        toxicity.fit_toxicity(docs, docs, epochs=1)
    finally:
        spark.conf.set("spark.sql.files.openCostInBytes", previous)
    assert 0 < copies.value <= spark.sparkContext.defaultParallelism


def test_anchors_need_little_memory():
    texts = pa.array([" ".join(f"w{i * j}" for j in range(600)) for i in range(1, 240)])  # made-up words
    repeated_strings._contexts(texts)
    tracemalloc.start()
    repeated_strings._contexts(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40 * texts.nbytes
