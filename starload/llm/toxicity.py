"""A small convolutional text classifier for toxic documents.

Words and their beginnings are hashed into buckets, each bucket has an embedding
that starts from its odds of being in a toxic text, filters of several
widths slide over the words, and the strongest response of each filter in the
whole text feeds a logistic output. Every labelled document takes part in the
training, which runs where the texts are: in each pass, each core improves its own
copy of the network on its share of them, and the copies are averaged. So what a pass
sends grows with the cluster and not with the texts. Scoring runs
in Arrow batches on the executors over whole texts of any length.

Each language has its own decision threshold, fitted by cross-validation on the
labelled rows, and scores are shifted so that 0.5 is that threshold. The
language is guessed from the commonest words of the text itself; no column
besides the text takes part in a score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from copy import deepcopy
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from starload.llm.text_arrays import batches, prefix_hashes, span_hashes, text_buffer, word_spans
from starload.session import new_run_dir

BUCKET_BITS = 17
BUCKETS = 1 << BUCKET_BITS
#: Lengths in bytes of the word beginnings that have an embedding besides the word's own.
STEMS = (4, 6, 8)
DIMENSIONS = 12
WIDTHS = (1, 2, 3)
FILTERS = 8
BLOCK_WORDS = 1 << 14
#: Logits are counted in steps of ``1 / FINE`` between ``-REACH`` and ``REACH``.
FINE, REACH = 256, 32
#: Fewest documents of each class from which a language gets a threshold of its own.
LANGUAGE_ROWS = 20
#: Frequent function words, by language.
COMMON_WORDS = {
    "en": "the of and to is that for with was this are",
    "fr": "le la les et des un une est que dans pour avec",
    "de": "der die das und ist nicht ein eine mit den auf",
    "es": "el los las y en que por con para una del",
}


def word_buckets(part: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets for each case-folded word of a batch, one for the word and one
    for each of its beginnings (``STEMS``), which related word forms share, and
    each text's first word. Punctuation at the ends of words is left out."""
    data, offsets = text_buffer(part)
    start, end, first = word_spans(data, offsets)
    if len(start):
        plain = np.ones(256, dtype=bool)
        plain[list(b".,;:!?\"'()[]#*$%&|<>")] = False
        for _ in range(3):
            end = end - ((end - start > 1) & ~plain[data[end - 1]])
            start = start + ((end - start > 1) & ~plain[data[start]])
    sums = prefix_hashes(data, fold_case=True)
    parts = [span_hashes(sums, start, end)]
    parts += [span_hashes(sums, start, np.minimum(end, start + n)) * np.uint64(2 * n + 1) for n in STEMS]
    return (np.stack(parts, axis=1) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32), first


def bucket_odds(seen: np.ndarray) -> np.ndarray:
    """How much likelier each bucket is in toxic than in clean documents, as a
    logarithm. ``seen`` has the number of documents with each bucket, and last of
    all documents, for clean and for toxic ones. Rare buckets lean towards clean."""
    return np.log((seen[1, :-1] + 1) / (seen[1, -1] + 2)) - np.log((seen[0, :-1] + 4) / (seen[0, -1] + 8))


@dataclass
class Network:
    embedding: np.ndarray
    filters: list[np.ndarray]  # by width: (width, DIMENSIONS, FILTERS)
    bias: np.ndarray
    weights: np.ndarray
    offset: float = 0.0
    thresholds: np.ndarray = field(default_factory=lambda: np.zeros(len(COMMON_WORDS) + 1))

    @staticmethod
    def fresh(rng: np.random.Generator) -> Network:
        return Network(rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32),
                       [rng.normal(0, 0.3, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS],
                       np.zeros(len(WIDTHS) * FILTERS, np.float32),
                       rng.normal(0, 0.3, len(WIDTHS) * FILTERS).astype(np.float32))

    @staticmethod
    def untrained() -> Network:
        """A network that calls every text clean."""
        network = Network.fresh(np.random.default_rng(0))
        network.weights[:] = 0
        network.thresholds[:] = 1
        return network

    def parameters(self) -> np.ndarray:
        """All that training changes, in rows of ``DIMENSIONS``: the embeddings, then the rest."""
        rest = np.concatenate([*(bank.ravel() for bank in self.filters), self.bias, self.weights, [self.offset]])
        return np.concatenate([self.embedding, np.resize(rest, (-(-len(rest) // DIMENSIONS), DIMENSIONS)).astype(np.float32)])

    def set_parameters(self, rows: np.ndarray) -> None:
        self.embedding, rest = rows[:BUCKETS].copy(), rows[BUCKETS:].ravel()
        sizes = [bank.size for bank in self.filters] + [self.bias.size, self.weights.size, 1]
        *banks, self.bias, self.weights, offset = (x.copy() for x in np.split(rest, np.cumsum(sizes))[:-1])
        self.filters = [new.reshape(old.shape) for new, old in zip(banks, self.filters)]
        self.offset = float(offset[0])

    def pooled(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's strongest response in one text, and where it is. The
        text is padded with one zero vector less than the widest filter, and read
        in blocks, so a long text needs no more memory than a block."""
        best = np.full(len(WIDTHS) * FILTERS, -np.inf, np.float32)
        at = np.zeros(len(WIDTHS) * FILTERS, np.int64)
        every = np.concatenate([part for bank in self.filters for part in bank], axis=1).T
        for a in range(0, len(words), BLOCK_WORDS):
            own = words[a:a + BLOCK_WORDS + max(WIDTHS) - 1]
            n = min(BLOCK_WORDS, len(words) - a)
            x = np.zeros((n + max(WIDTHS) - 1, DIMENSIONS), np.float32)
            for column in own.T:
                x[:len(own)] += self.embedding.take(column, axis=0)
            parts = iter((every @ x.T).reshape(-1, FILTERS, len(x)))
            response = np.concatenate([sum(next(parts)[:, k:k + n] for k in range(len(bank))) for bank in self.filters])
            peak = response.argmax(axis=1)
            value = response[np.arange(len(best)), peak]
            at = np.where(value > best, peak + a, at)
            best = np.maximum(best, value)
        return best + self.bias, at

    def logit(self, words: np.ndarray) -> float:
        if len(words) == 0:
            return float(self.offset)
        return float(self.pooled(words)[0] @ self.weights + self.offset)

    def learn(self, words: np.ndarray, target: float, rate: float) -> None:
        """One step of gradient descent on one text. Only the words under each
        filter's peak receive a gradient."""
        peaks, at = self.pooled(words)
        error = 1 / (1 + np.exp(-np.clip(peaks @ self.weights + self.offset, -30, 30))) - target
        back = error * self.weights
        self.weights -= rate * (error * peaks + 1e-4 * self.weights)
        self.offset -= rate * error
        self.bias -= rate * back
        for bank, peak, pull in zip(self.filters, at.reshape(-1, FILTERS), back.reshape(-1, FILTERS)):
            place = peak[:, None] + np.arange(len(bank))
            ids = words[np.minimum(place, len(words) - 1)]
            inside = (place < len(words))[:, :, None]
            seen = self.embedding[ids].sum(axis=2) * inside
            step = rate * pull[:, None, None] * bank.transpose(2, 0, 1) * inside
            np.subtract.at(self.embedding, ids, step[:, :, None])
            bank -= (rate * pull[:, None, None] * seen).transpose(1, 2, 0)


def _language_buckets() -> np.ndarray:
    """For each bucket, the number of the language whose common word it holds,
    or 0. Words of two languages count for neither."""
    table = np.zeros(BUCKETS, np.int8)
    lists = [set(words.split()) for words in COMMON_WORDS.values()]
    for i, words in enumerate(lists):
        own = sorted(words - set().union(*lists[:i], *lists[i + 1:]))
        table[word_buckets(pa.array(own))[0][:, 0]] = i + 1
    return table


def language(words: np.ndarray, table: np.ndarray) -> int:
    """The language most of whose common words occur, or 0 without any."""
    counts = np.bincount(table[words[:, 0]], minlength=len(COMMON_WORDS) + 1)
    counts[0] = 0
    return int(counts.argmax())


def _labelled(rows: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, int, int]]:
    """Words, label and fold of each row of ``text, toxic, fold``."""
    for batch in rows:
        toxic, fold = batch["toxic"].to_pylist(), batch["fold"].to_pylist()
        for at, part in batches(batch["text"]):
            words, first = word_buckets(part)
            for i in range(len(part)):
                yield words[first[i]:first[i + 1]], toxic[at + i], fold[at + i]


def _counted(seen: np.ndarray) -> pa.RecordBatch:
    at = np.flatnonzero(seen)
    return pa.record_batch({"slot": at.astype(np.int64), "n": seen.ravel()[at].astype(np.int64)})


def _count_words(rows: Iterator[pa.RecordBatch], folds: int) -> Iterator[pa.RecordBatch]:
    """In how many documents of each fold and class each bucket occurs (see ``bucket_odds``)."""
    seen = np.zeros((folds, 2, BUCKETS + 1), np.int32)
    for words, toxic, fold in _labelled(rows):
        seen[fold, toxic, np.unique(words)] += 1
        seen[fold, toxic, BUCKETS] += 1
    yield _counted(seen)


def _count_logits(rows: Iterator[pa.RecordBatch], networks: list[Network], unseen: bool) -> Iterator[pa.RecordBatch]:
    """How often each logit occurs, by language and class. Documents are read by the
    network that their fold is ``unseen`` by, or else, if they have words, by the last one."""
    table = _language_buckets()
    seen = np.zeros((len(COMMON_WORDS) + 1, 2, 2 * REACH * FINE), np.int32)
    for words, toxic, fold in _labelled(rows):
        if unseen or len(words):
            place = int((networks[fold if unseen else -1].logit(words) + REACH) * FINE)
            seen[language(words, table), toxic, min(max(place, 0), 2 * REACH * FINE - 1)] += 1
    yield _counted(seen)


def _improve(rows: Iterator[pa.RecordBatch], networks: list[Network], rate: float) -> Iterator[pa.RecordBatch]:
    """Train each network on the documents outside its fold. Returns the rows of its
    parameters that changed, with ``n`` to count the copies in which they did."""
    own = deepcopy(networks)
    for words, toxic, fold in _labelled(rows):
        for k, network in enumerate(own):
            if k != fold and len(words):
                network.learn(words, float(toxic), rate)
    for k, network in enumerate(own):
        now = network.parameters()
        at = np.flatnonzero((now != networks[k].parameters()).any(axis=1))
        yield pa.record_batch({"slot": at + k * len(now), "n": np.ones(len(at), np.int64)}
                              | {f"d{i}": now[at, i] for i in range(DIMENSIONS)})


def _fit(gather: Callable[..., pa.Table], epochs: int, folds: int, seed: int) -> Network:
    """Train on all rows that ``gather`` reaches: it runs a step over them and adds
    up what the step returns for each slot.

    One network learns from all rows. One more for each fold learns from the
    others, and its scores of that fold decide the thresholds. Networks start from
    the odds of single words, which the first filter reads, and learn the rest by
    gradient descent."""
    def counts(step: Callable, shape: tuple[int, ...], *given) -> np.ndarray:
        rows, out = gather(step, "n long", *given), np.zeros(shape, np.int64)
        out.ravel()[rows["slot"].to_numpy()] = rows["n"].to_numpy()
        return out

    seen = counts(_count_words, (folds, 2, BUCKETS + 1), folds)
    if not seen[:, :, -1].sum(axis=0).all():
        return Network.untrained()
    rng = np.random.default_rng(seed)
    networks = [Network.fresh(rng) for _ in range(folds + 1)]
    for k, network in enumerate(networks):
        network.embedding[:, 0] = bucket_odds(np.delete(seen, k, axis=0).sum(axis=0) if k < folds else seen.sum(axis=0)) / (1 + len(STEMS))
        network.filters[0][0, :, 0] = np.eye(DIMENSIONS, dtype=np.float32)[0]
        network.weights[0] = 1
    shape = (len(COMMON_WORDS) + 1, 2, 2 * REACH * FINE)
    logits = counts(_count_logits, shape, networks[-1:], False).sum(axis=(0, 1))
    for network in networks:
        network.offset = REACH - float(np.searchsorted(np.cumsum(logits), logits.sum() / 2)) / FINE if logits.any() else 0.0
    for epoch in range(epochs):
        kind = ", ".join(["n long", *(f"d{i} float" for i in range(DIMENSIONS))])
        changed = gather(_improve, kind, networks, 0.05 / (1 + epoch))
        now, copies = np.concatenate([network.parameters() for network in networks]), changed["n"].to_numpy()
        now[changed["slot"].to_numpy()] = np.stack([changed[f"d{i}"].to_numpy() / copies for i in range(DIMENSIONS)], axis=1)
        for network, rows in zip(networks, np.split(now, len(networks))):
            network.set_parameters(rows)
    logits = counts(_count_logits, shape, networks, True)
    thresholds = networks[-1].thresholds
    thresholds[:] = _threshold(logits.sum(axis=0))
    for k in range(1, len(thresholds)):
        if logits[k].sum(axis=1).min() >= LANGUAGE_ROWS:
            thresholds[k] = _threshold(logits[k])
    return networks[-1]


def _threshold(logits: np.ndarray, clean_share: float = 10.0) -> float:
    """The cut with the fewest wrong decisions, midway between its neighbours,
    in a corpus with ``clean_share`` clean documents for each toxic one.
    ``logits`` counts the clean and the toxic documents at each step."""
    clean, toxic = logits.sum(axis=1)
    if not clean or not toxic:
        return 0.0
    missed, passed = (np.append(0, np.cumsum(counts)) for counts in logits[::-1])
    cost = missed * clean + clean_share * toxic * (clean - passed)
    at = np.flatnonzero(logits.any(axis=0))
    near = np.arange(at[0], at[-1] + 2)
    best = near[cost[near] == cost[near].min()]
    return float(best[len(best) // 2] / FINE - REACH)


def train(texts: pa.Array, toxic: np.ndarray, epochs: int = 2, folds: int = 3, seed: int = 7) -> Network:
    """Fit a network on texts in memory (see ``fit_toxicity`` for tables)."""
    fold = np.random.default_rng(seed).permutation(len(texts)) % folds
    rows = pa.record_batch({"text": texts, "toxic": toxic.astype(np.int32), "fold": fold.astype(np.int32)})
    return _fit(lambda step, kind, *given: pa.Table.from_batches(step(iter([rows]), *given)), epochs, folds, seed)


def training_texts(docs: DataFrame, labels: DataFrame, eligible: Column, key: str = "doc_id", text: str = "text",
                   label: str = "toxic", folds: int = 3) -> DataFrame:
    """``text, toxic, fold`` of every labelled document that meets ``eligible``."""
    marked = labels.filter(F.col(label).isin(0, 1) & eligible).select(key, F.col(label).cast("int").alias("_toxic"))
    return docs.select(key, F.col(text).alias("_text")).join(marked, key).select(
        F.coalesce("_text", F.lit("")).alias("text"), F.col("_toxic").alias("toxic"),
        F.pmod(F.xxhash64(key), F.lit(folds)).cast("int").alias("fold"))


def training_shares(rows: DataFrame) -> DataFrame:
    """``rows`` in one part for each core at most, as each part trains a whole copy of the network."""
    return rows.coalesce(rows.sparkSession.sparkContext.defaultParallelism)


def fit_toxicity(docs: DataFrame, labels: DataFrame, eligible: Column | None = None, key: str = "doc_id",
                 label: str = "toxic", epochs: int = 2, folds: int = 3, seed: int = 7) -> Network:
    """Train on every labelled document that meets ``eligible``. Without a
    labelled document of each class the network stays untrained. Labels other
    than 0 and 1 are ignored. How the texts are dealt to tasks has a small
    influence on the scores."""
    spark = docs.sparkSession
    path = new_run_dir(spark, "labelled")
    training_texts(docs, labels, F.lit(True) if eligible is None else eligible, key=key, label=label, folds=folds).write.parquet(
        path, compression="zstd")
    rows = training_shares(spark.read.parquet(path))

    def gather(step: Callable, kind: str, *given) -> pa.Table:
        shared = spark.sparkContext.broadcast(given)
        found = rows.mapInArrow(lambda parts: step(parts, *shared.value), f"slot long, {kind}")
        merged = [F.sum(c).cast(t).alias(c) for c, t in found.dtypes[1:]]
        table = found.groupBy("slot").agg(*merged).toArrow()
        shared.destroy()
        return table

    return _fit(gather, epochs, folds, seed)


def toxicity_score(network: Network, spark: SparkSession):
    """A column function: text to a score between 0 and 1, at least 0.5 for
    toxic texts. Null and empty texts get the score of a text without words."""
    shared = spark.sparkContext.broadcast(network)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        model, table, out = shared.value, _language_buckets(), []
        for _, part in batches(texts):
            words, first = word_buckets(part)
            for a, b in zip(first[:-1], first[1:]):
                own = words[a:b]
                out.append(model.logit(own) - model.thresholds[language(own, table)])
        return pa.array(1 / (1 + np.exp(-np.clip(np.array(out, dtype=np.float64), -500, 500))))

    return score


def score_toxicity(docs: DataFrame, network: Network, text: str = "text") -> DataFrame:
    """``docs`` with ``toxicity`` (see ``toxicity_score``). A column of that name
    is replaced; all others pass through. An empty table gives no rows."""
    return docs.withColumn("toxicity", toxicity_score(network, docs.sparkSession)(F.col(text)))
