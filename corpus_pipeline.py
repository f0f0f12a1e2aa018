"""Clean a corpus of documents and pack it for training.

Five stages run in order, each over everything its predecessor kept: toxic
documents go, documents of poor quality go, one document of each group of near
copies stays, strings that occurred earlier are cut out, and the rest is packed
into token sequences. Each stage's result is written as Parquet and read again
by the next, so a lost executor costs at most one stage's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from starload.llm.bpe import tokenizer_file
from starload.llm.near_sets import Likeness, link_alike
from starload.llm.packing import pack_documents
from starload.llm.quality import judge_quality
from starload.llm.repeated_strings import remove_repeated_strings
from starload.llm.toxicity import fit_toxicity, score_toxicity
from starload.session import new_run_dir, send_small_batches
from starload.sources.landed import read_table


#: Texts sent to a Python worker at a time. Both sides hold a batch in memory, and texts are long.
BATCH = 1000


def documents_in_batches(spark: SparkSession, docs: DataFrame) -> DataFrame:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH)
    send_small_batches(spark)
    return docs


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier, trained on the folder's labels, calls
    clean. Empty and null texts have no toxic words and stay."""
    docs = documents_in_batches(spark, docs)
    network = fit_toxicity(docs, read_table(spark, folder, "labels"))
    return score_toxicity(docs, network).filter("toxicity < 0.5").select(*docs.columns)


def drop_junk(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality votes keep. Documents without a key can't be
    matched with their verdict and go, as do empty texts."""
    kept = judge_quality(docs.select("doc_id", "text")).filter("kept").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each group of near copies. Documents without a key stay."""
    docs = documents_in_batches(spark, docs)
    copies = (link_alike(docs, Likeness(words=5, percent=80)).filter("doc_id != component_id")
              .select("doc_id").distinct())
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the strings of 100 bytes that occurred earlier.
    Documents of which nothing is left go."""
    docs = documents_in_batches(spark, docs)
    cut = remove_repeated_strings(docs, whole_characters=True).filter("n_removed = 0 or length(kept) > 0")
    text = F.col("kept").cast("string")
    return cut.withColumns({"text": text, "n_chars": F.char_length(text).cast(docs.schema["n_chars"].dataType)}).select(
        *docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' pieces and their places in sequences of 2,048 tokens."""
    return pack_documents(documents_in_batches(spark, docs), tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_junk),
    ("near_duplicates", drop_near_copies),
    ("repeated_strings", cut_repeated_strings),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = new_run_dir(spark, name)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
