"""Readers for landed data: API responses, the message topic folder and the
stored warehouse tables.

A landed table is one Parquet dataset per name inside a folder. Landing can
write a row twice; readers here remove those copies on the table's natural
key so every job sees each response or topic position once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from starload.schemas import PROFILE_TOPIC, RESPONSE_SCHEMA, TOPIC_SCHEMA, StarTable


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_stored(spark: SparkSession, folder: str, table: StarTable) -> DataFrame:
    """A stored star table (``dw_<name>``) with its declared column types."""
    df = read_table(spark, folder, table.stored_name)
    return df.select([F.col(c.name).cast(c.spark_type).alias(c.name) for c in table.columns])


def distinct_responses(responses: DataFrame) -> DataFrame:
    """Each response_id once; landed copies are equal in every column."""
    return responses.dropDuplicates(["response_id"])


def read_responses(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_responses(read_table(spark, folder, "api_responses"))


def distinct_positions(messages: DataFrame) -> DataFrame:
    """Each (topic, partition, offset) once; re-landed copies are equal."""
    return messages.dropDuplicates(["topic", "partition", "offset"])


def topic_messages(messages: DataFrame, topic: str = PROFILE_TOPIC) -> DataFrame:
    """Messages of one topic, each position once."""
    return distinct_positions(messages.filter(F.col("topic") == F.lit(topic)))


def read_deliveries(spark: SparkSession, folder: str, topic: str = PROFILE_TOPIC) -> DataFrame:
    """Messages of one topic as they landed, for loads that keep each position once themselves."""
    return read_table(spark, folder, "topic_messages").filter(F.col("topic") == F.lit(topic))


def read_topic(spark: SparkSession, folder: str, topic: str = PROFILE_TOPIC) -> DataFrame:
    return topic_messages(read_table(spark, folder, "topic_messages"), topic)


def _stream_parquet(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None) -> DataFrame:
    """A file stream over a landed dataset. A dataset that is a single file
    is streamed as its folder filtered to that file name."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fs.isFile(p):
        return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
    return reader.parquet(path)


def stream_topic(spark: SparkSession, path: str, topic: str = PROFILE_TOPIC,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to one topic of a landed topic dataset as a stream.

    The dataset is read from its earliest file. Rows of other topics are
    filtered out, and missing offsets do not matter: positions are data, not
    a cursor. ``max_files_per_trigger`` bounds the size of a micro-batch.
    """
    df = _stream_parquet(spark, path, TOPIC_SCHEMA, max_files_per_trigger)
    return df.filter(F.col("topic") == F.lit(topic))


def stream_responses(spark: SparkSession, path: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed API responses as a stream of ``response_id, fetched_at, body``."""
    return _stream_parquet(spark, path, RESPONSE_SCHEMA, max_files_per_trigger)


def kafka_topic_stream(spark: SparkSession, bootstrap_servers: str,
                       topic: str = PROFILE_TOPIC, **options: str) -> DataFrame:
    """The same topic read from a Kafka broker instead of a landed folder.

    Needs the ``spark-sql-kafka-0-10`` connector matching the Spark version on
    the class path. Starts at the earliest offset and tolerates lost offsets.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", "earliest")
              .option("failOnDataLoss", "false"))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()
