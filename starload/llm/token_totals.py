"""Token totals that are kept up to date by signed changes.

A batch of changes holds documents that came (+1) and went (-1); a revised
document is both. Each batch is counted, summed by source, language and
tokenizer version, and written once under its number: a batch that is sent again
after a crash or a retry adds nothing. The totals are the sums over all batches,
so past documents are never read again.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from starload.llm.bpe import codec
from starload.sources.topic_folder import read_batches, write_batch

SUMS = ["documents", "tokens", "bytes"]


def token_count(tokenizer: str):
    """A column function: text to its number of tokens. Null counts as empty."""
    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        own = codec(tokenizer)
        return pa.array([len(own.encode(t.as_py() or "")) // 4 for t in texts], pa.int64())

    return count


def signed_counts(changes: DataFrame, tokenizer: str, version: str, sign: Column | None = None) -> DataFrame:
    """What ``changes`` add to the totals, one row per source and language.

    ``changes`` has ``text``, ``source`` and ``lang``; ``sign`` is 1 for a
    document that came and -1 for one that went (all came, without it). Rows
    without a source or language are counted under null. Repeated rows count
    each time.
    """
    came = F.lit(1) if sign is None else sign
    return (changes.select("source", "lang", came.cast("long").alias("_sign"), token_count(tokenizer)("text").alias("_n"),
                           F.coalesce(F.octet_length("text"), F.lit(0)).alias("_bytes"))
            .groupBy("source", "lang").agg(F.sum("_sign").alias("documents"), F.sum(F.col("_sign") * F.col("_n")).alias("tokens"),
                                           F.sum(F.col("_sign") * F.col("_bytes")).alias("bytes"))
            .withColumn("tokenizer", F.lit(version)))


def commit_changes(table: str, batch: int, changes: DataFrame, tokenizer: str, version: str,
                   sign: Column | None = None) -> bool:
    """Add a numbered batch to the totals in folder ``table``. False, and
    nothing changes, when that batch has been committed before."""
    return write_batch(signed_counts(changes, tokenizer, version, sign).coalesce(1), table, batch)


def token_totals(spark: SparkSession, table: str) -> DataFrame:
    """``source, lang, tokenizer, documents, tokens, bytes`` over all committed
    batches. Groups whose documents have all gone are left out."""
    schema = "source string, lang string, documents long, tokens long, bytes long, tokenizer string"
    deltas = read_batches(spark, table, schema)
    if deltas is None:
        deltas = spark.createDataFrame([], schema)
    return (deltas.groupBy("source", "lang", "tokenizer").agg(*[F.sum(c).alias(c) for c in SUMS])
            .filter("documents != 0 or tokens != 0 or bytes != 0"))
