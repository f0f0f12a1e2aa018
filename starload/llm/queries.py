"""Corpus jobs over a folder of landed tables: each applies one operator of this
package to the whole ``documents`` table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from starload.llm.bpe import token_digests, tokenizer_file
from starload.llm.fingerprints import compare_neighbours
from starload.llm.near_sets import Likeness, link_alike
from starload.llm.packing import pack_documents
from starload.llm.passages import recurring_passages
from starload.llm.phrases import collocations
from starload.llm.quality import judge_quality
from starload.llm.repeated_strings import remove_repeated_strings
from starload.llm.sharding import even_tree, shard_rows
from starload.llm.toxicity import fit_toxicity, score_toxicity
from starload.llm.web_archives import base32_sha1, follow_revisits, read_records, write_archives
from starload.session import new_run_dir, send_small_batches
from starload.sources.landed import read_table

SHARDS = 24


def held_out(key: str) -> Column:
    """The fifth of the documents whose labels no training may see."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0


def without_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that occurred earlier."""
    cut = remove_repeated_strings(read_table(spark, folder, "documents").select("doc_id", "text"))
    return cut.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of four fifths."""
    docs = read_table(spark, folder, "documents")
    network = fit_toxicity(docs, read_table(spark, folder, "labels"), ~held_out("doc_id"))
    scored = score_toxicity(docs.select("doc_id", "text"), network)
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Documents as token sequences of 2,048 ids with as little room left as can be."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json", tokenizers))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document, compared with an edited copy and the next document."""
    return compare_neighbours(read_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word runs; the first of each is kept."""
    linked = link_alike(read_table(spark, folder, "documents"), Likeness(words=3, percent=85))
    return linked.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of every document and whether it is kept."""
    return judge_quality(read_table(spark, folder, "documents").select("doc_id", "text"))


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that recur in the documents."""
    return recurring_passages(read_table(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return token_digests(read_table(spark, folder, "documents").select("doc_id", "text"),
                         tokenizer_file("word_bpe_49k.json", tokenizers))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document among 24, and among 25. The document's key
    and the number of shards decide."""
    placed = shard_rows(read_table(spark, folder, "documents"), even_tree(SHARDS), even_tree(SHARDS + 1))
    return placed.withColumn("law", F.lit("key"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as read back from archives that keep equal payloads once."""
    path = new_run_dir(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), path)
    records = read_records(spark, path).withColumns(
        {"payload_bytes": F.octet_length("payload").cast("long"), "payload_digest": base32_sha1(F.col("payload"))})
    read = follow_revisits(records.drop("payload").checkpoint(), "payload_bytes", "payload_digest")
    number = {c: F.regexp_extract(c, r"(-?\d+)>$", 1).cast("long") for c in ("record_id", "refers_to")}
    return read.select(number["record_id"].alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                       number["refers_to"].alias("refers_to"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The firmest phrases of two and three words in each language."""
    send_small_batches(spark)
    return collocations(read_table(spark, folder, "documents").select("text", "lang"))
