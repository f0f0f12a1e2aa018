"""Phrases of small made-up texts against a plain count."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from starload.llm import phrases
from starload.llm.phrases import collocations

SCHEMA = "id long, text string, lang string, a int, phrase string"


def _texts() -> list[tuple[str | None, str | None]]:
    draw = random.Random(2)
    words = ["New", "york", "CITY", "é", "ßa", "of", "the", "a", "b c", *(f"w{i}" for i in range(30))]
    texts = [" ".join(draw.choice(words[:9] if draw.random() < 0.6 else words) + draw.choice(["", "", "", ",", "\t ", "\n", "."])
                      for _ in range(draw.randint(0, 60))) for _ in range(150)]
    texts += ["new york city hall"] * 12 + ["a a a a a"] * 4 + ["never sampled phrase " * 11, "", None, " ., ", None]
    return [(t, draw.choice(["en", "en", "fr", "und", None])) for t in texts]


def _expected(texts: list, least: int, most: int) -> list[tuple]:
    counts: dict = defaultdict(Counter)
    total: Counter = Counter()
    for text, lang in texts:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for n in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        rows = []
        for p, a in found.items():
            if any(100 * b >= 50 * a for q, b in found.items() if len(q) > len(p) and p in (q[:2], q[1:])):
                continue
            score, k = min((10 ** 6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:most], 1)]
    return sorted(out)


@pytest.mark.parametrize("sample, most", [(0.05, 2000), (1.0, 5)])
def test_collocations(spark, sample, most):
    texts = _texts()
    docs = spark.createDataFrame([(1, *t, 3, "clash") for t in texts], SCHEMA).repartition(4)
    found = collocations(docs, sample=sample, most=most).collect()
    assert sorted(map(tuple, found)) == _expected(texts, 10, most)


def test_no_texts(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert collocations(spark.createDataFrame([(1, None, None, 1, "")], SCHEMA)).count() == 0


def test_hashing_memory_is_bounded(monkeypatch):
    texts = pa.array([t or "" for t, _ in _texts()] * 400)
    phrases._Block("en", texts[:1000])
    tracemalloc.start()
    block = phrases._Block("en", texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 16 * len(block.data)
    monkeypatch.setattr(phrases, "HASHED_BYTES", len(block.data))
    whole = phrases._Block("en", texts)
    for name in ("start", "end", "piece", "words"):
        assert (getattr(block, name) == getattr(whole, name)).all()
