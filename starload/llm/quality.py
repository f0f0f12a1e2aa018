"""Weak supervision for document quality.

Instead of dropping a document when any rule fails, each rule votes for
"clean", votes for "junk" or abstains. Expectation-maximisation over the
table of vote patterns estimates how often each rule does each of the three on
clean and on junk documents, without labels, and every document gets the
posterior probability of being clean. All of it is built-in column functions and small
aggregates: ``m`` rules have at most ``3 ** m`` patterns, however many
documents there are.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, functions as F

from starload.session import work_root

GAP = r"[\x20\x09-\x0D]+"
NOT_GAP = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
#: The end of a word that closes with a letter, or a letter and a full stop or comma.
PLAIN_END = r"\p{L}[.,]?(?![^\x20\x09-\x0D])"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
#: First guess of how often a rule votes clean (1), abstains (0) and votes junk (-1): on clean, on junk documents.
START = {1: (0.3, 0.05), 0: (0.68, 0.65), -1: (0.02, 0.3)}
FEATURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "n_distinct_words", "n_plain_ends", "n_upper", "n_marks"]


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Words inside runs of ``WINDOW`` words that occur twice or more in the
    text. Runs are compared by 64-bit hashes; starts of repeated runs are put
    in order, and each covers the words up to the next start, five at most."""
    runs = F.transform(F.sequence(F.lit(0), F.size(words) - WINDOW),
                       lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]))

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda s, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - s,
                                                                                   F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda total, n: total + n)

    def repeats(placed: Column) -> Column:
        def start(run: Column, i: Column) -> Column:
            twin = (F.get(placed, i - 1)["hash"].eqNullSafe(run["hash"])
                    | F.get(placed, i + 1)["hash"].eqNullSafe(run["hash"]))
            return F.when(twin, run["start"])
        return _let(F.sort_array(F.array_compact(F.transform(placed, start))), covered)

    def count(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("start"))))
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), _let(placed, repeats)).otherwise(0)

    return F.when(F.size(words) > WINDOW, _let(runs, count)).otherwise(0)


def text_features(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without its text, plus the counts that rules vote on. A null
    text counts as empty. Columns of ``docs`` named like a feature are replaced."""
    body = F.coalesce(F.col(text), F.lit(""))
    kept = [c for c in docs.columns if c not in (text, *FEATURES)]
    split = docs.select(*kept, body.alias("_text"), F.array_remove(F.split(body, GAP), "").alias("_words"))
    lines = F.filter(F.split("_text", "\n"), lambda line: line.rlike(NOT_GAP))
    counts = {
        "n_words": F.size("_words"),
        "word_chars": F.char_length(F.array_join("_words", "")),
        "n_symbols": F.regexp_count("_text", F.lit(SYMBOLS)),
        "n_dup_lines": _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
        "n_repeat_words": _repeated_words(F.col("_words")),
        "n_distinct_words": F.size(F.array_distinct("_words")),
        "n_plain_ends": F.regexp_count("_text", F.lit(PLAIN_END)),
        "n_upper": F.regexp_count("_text", F.lit("[A-Z]")),
        "n_marks": F.regexp_count("_text", F.lit("[!?]")),
    }
    return split.select(*kept, *[c.cast("long").alias(name) for name, c in counts.items()])


def base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def votes() -> dict[str, Column]:
    """Each rule's vote: 1 for clean, -1 for junk, 0 to abstain.

    A rule for one kind of junk says nothing about a text without that kind, so
    it abstains there. Only the two rules about prose in general vote for clean.
    Every kind of junk meets two rules at least, which is what lets their
    accuracies be learnt from their agreement.
    """
    per_word = {c: F.col(c) / F.greatest(F.col("n_words"), F.lit(1)) for c in FEATURES}
    mean_length = per_word["word_chars"]

    def junk_if(junk: Column) -> Column:
        return F.when(junk, -1).otherwise(0)

    return {
        "plain_words": F.when(per_word["n_plain_ends"] < 0.7, -1).when(per_word["n_plain_ends"] > 0.9, 1).otherwise(0),
        "varied_words": (F.when(F.col("n_words") < MIN_WORDS, 0).when(per_word["n_repeat_words"] > 0.2, -1)
                         .when(per_word["n_repeat_words"] < 0.05, 1).otherwise(0)),
        "symbols": junk_if(per_word["n_symbols"] > 0.1),
        "capitals": junk_if(F.col("n_upper") > 0.3 * F.col("word_chars")),
        "marks": junk_if(per_word["n_marks"] > 0.3),
        "few_distinct_words": junk_if(per_word["n_distinct_words"] < F.when(F.col("n_words") < MIN_WORDS, 0.0)
                                      .when(F.col("n_words") < 100, 0.55).when(F.col("n_words") < 2000, 0.25)
                                      .otherwise(0.02)),
        "repeated_lines": junk_if((F.col("n_dup_lines") >= 3) & (per_word["n_dup_lines"] > 0.01)),
        "word_length": junk_if((mean_length < 2) | (mean_length > 15)),
    }


def _posterior(rules: list[str], model: dict) -> Column:
    """Probability that a document is clean, given what each rule did. A vote
    never counts against itself; an abstention counts for the class in which
    the rule abstains more often."""
    odds = F.lit(math.log(model["clean"] / (1 - model["clean"])))
    for r in rules:
        ratio = {vote: math.log(on_clean / on_junk) for vote, (on_clean, on_junk) in model[r].items()}
        odds = odds + (F.when(F.col(r) == 1, max(ratio[1], 0.0)).when(F.col(r) == -1, min(ratio[-1], 0.0))
                       .otherwise(ratio[0]))
    return 1 / (1 + F.exp(-odds))


def fit_votes(voted: DataFrame, rules: list[str], rounds: int = 50) -> dict:
    """Estimate the share of clean documents and, for each rule, how often it
    votes clean, abstains and votes junk on clean and on junk documents, by
    expectation-maximisation over vote patterns. One imagined document of each
    class and outcome keeps every chance above zero."""
    patterns = voted.groupBy(*rules).count().coalesce(1).checkpoint()
    model: dict = {"clean": 0.8} | {r: dict(START) for r in rules}
    clean, n = F.col("_clean"), F.col("count")

    def total(weight: Column) -> Column:
        return F.coalesce(F.sum(n * weight), F.lit(0.0))

    for _ in range(rounds):
        sums = (patterns.withColumn("_clean", _posterior(rules, model))
                .agg(total(clean).alias("clean"), total(1 - clean).alias("junk"),
                     *[total(F.when(F.col(r) == vote, weight)).alias(f"{r} {vote} {name}")
                       for r in rules for vote in START for name, weight in (("clean", clean), ("junk", 1 - clean))])
                .first())

        def chance(r: str, vote: int, name: str) -> float:
            return (sums[f"{r} {vote} {name}"] + 1) / (sums[name] + len(START))

        new: dict = {"clean": (sums["clean"] + 4) / (sums["clean"] + sums["junk"] + 5)}
        new |= {r: {vote: (chance(r, vote, "clean"), chance(r, vote, "junk")) for vote in START} for r in rules}
        moved = max(abs(a - b) for r in rules for vote in START for a, b in zip(new[r][vote], model[r][vote]))
        model = new
        if moved < 1e-3:
            break
    return model


def judge_quality(docs: DataFrame, text: str = "text", least: float = 0.5) -> DataFrame:
    """Every row of ``docs`` without its text, with its counts, ``base_failed``
    (too short or too repetitive), ``clean_probability`` and ``kept``.

    A document is kept when the base test passes and its posterior probability
    is at least ``least``. Null and empty texts have no words and fail the base
    test. Repeated rows are judged alike. An empty table gives no rows.
    """
    work_root(docs.sparkSession)
    rules = votes()
    names = [f"_vote_{r}" for r in rules]
    voted = (text_features(docs, text).withColumn("base_failed", base_failed())
             .withColumns(dict(zip(names, rules.values()))).checkpoint())
    model = fit_votes(voted, names)
    return (voted.withColumn("clean_probability", _posterior(names, model))
            .withColumn("kept", ~F.col("base_failed") & (F.col("clean_probability") >= least)).drop(*names))
