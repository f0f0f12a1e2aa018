"""Folder-backed sinks: a message topic stand-in and batch-tagged tables.

All writes are replay-safe. A micro-batch writes into its own
``batch_id=<n>`` sub-folder; a sub-folder that holds a committed write
(``_SUCCESS``) is never written again, so a batch replayed after a restart
adds nothing. Readers of "earlier batches" filter on ``batch_id`` and so
ignore whatever the current batch may already have written.

Many small batches can be folded into one (``fold_batches``). The folded version
lies in a hidden folder, and a manifest beside it switches readers to it and
names the batches it replaces. Those count as committed for ever, even when
their folders have been cleaned up.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from starload.schemas import TOPIC_SCHEMA
from starload.sources.versions import list_names, path_exists, read_manifest, write_manifest

BATCH_COLUMN = "batch_id"


def batch_path(table_path: str, batch_id: int) -> str:
    return f"{table_path.rstrip('/')}/{BATCH_COLUMN}={batch_id}"


def batch_committed(spark: SparkSession, table_path: str, batch_id: int) -> bool:
    return (path_exists(spark, f"{batch_path(table_path, batch_id)}/_SUCCESS")
            or _within(_folded(spark, table_path)[1], batch_id))


def _folded(spark: SparkSession, table_path: str) -> tuple[str | None, list[list[int]]]:
    """Path of the folded version and the runs of batch ids in it."""
    content = read_manifest(spark, f"{table_path.rstrip('/')}/_folded")[1]
    return content.get("version"), content.get("batches", [])


def _within(runs: list[list[int]], batch_id: int) -> bool:
    return any(first <= batch_id <= last for first, last in runs)


def _joined(runs: Iterable[list[int]]) -> list[list[int]]:
    """Runs of batch ids in order, with neighbouring ones made one."""
    out: list[list[int]] = []
    for first, last in sorted(runs):
        if out and first <= out[-1][1] + 1:
            out[-1][1] = max(last, out[-1][1])
        else:
            out.append([first, last])
    return out


def _batch_ids(spark: SparkSession, table_path: str) -> list[int]:
    return sorted(int(n.partition("=")[2]) for n in list_names(spark, table_path) if n.startswith(f"{BATCH_COLUMN}="))


def live_batches(spark: SparkSession, table_path: str) -> list[int]:
    """Ids of the committed batches that have not been folded, in order."""
    runs = _folded(spark, table_path)[1]
    return [n for n in _batch_ids(spark, table_path) if not _within(runs, n)
            and path_exists(spark, f"{batch_path(table_path, n)}/_SUCCESS")]


def missing_batches(spark: SparkSession, table_path: str, source: str) -> list[int]:
    """Committed batches of ``source`` that the table lacks."""
    runs, live = _folded(spark, table_path)[1], set(live_batches(spark, table_path))
    return [n for n in _batch_ids(spark, source)
            if n not in live and not _within(runs, n) and batch_committed(spark, source, n)]


def fold_batches(spark: SparkSession, table_path: str, batches: Iterable[int],
                 fold: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> bool:
    """Replace ``batches`` of a table, and what was folded before, by one version.

    ``fold`` gets their rows with ``batch_id`` and returns what is kept, in the
    same columns; without it every row is kept. Readers see the old batches until
    the new version is complete. False, and nothing changes, if none of the
    batches is live. Batches that are still being written must not be given.
    """
    chosen = sorted(set(batches) & set(live_batches(spark, table_path)))
    if not chosen:
        return False
    folder = f"{table_path.rstrip('/')}/_folded"
    number, content = read_manifest(spark, folder)
    runs = _joined([*content.get("batches", []), *([n, n] for n in chosen)])
    rows = read_batches(spark, table_path).withColumn(BATCH_COLUMN, F.col(BATCH_COLUMN).cast("long"))
    version = f"{table_path.rstrip('/')}/_versions/{uuid.uuid4().hex}"
    inside = reduce(Column.__or__, [F.col(BATCH_COLUMN).between(*run) for run in runs])
    fold(rows.filter(inside)).write.parquet(version)
    write_manifest(spark, folder, number, {"version": version, "batches": runs})
    return True


def write_batch(df: DataFrame, table_path: str, batch_id: int) -> bool:
    """Write one batch's rows into ``table_path/batch_id=<n>`` exactly once.

    Returns False when the batch was already committed (a replay). An
    uncommitted folder left by an interrupted attempt of the same batch is
    replaced.
    """
    spark = df.sparkSession
    if batch_committed(spark, table_path, batch_id):
        return False
    df.write.mode("overwrite").parquet(batch_path(table_path, batch_id))
    return True


def read_batches(spark: SparkSession, table_path: str, schema: str | None = None,
                 before: int | None = None) -> DataFrame | None:
    """Rows of a batch-tagged table, optionally only of batches before ``before``.

    Returns None when nothing has been written yet.
    """
    if not path_exists(spark, table_path):
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(f"{schema}, {BATCH_COLUMN} BIGINT")
    version, _ = _folded(spark, table_path)
    if version is None:
        df = reader.parquet(table_path)
    else:
        live = [batch_path(table_path, n) for n in live_batches(spark, table_path)]
        df = reader.parquet(version)
        if live:
            df = df.unionByName(reader.option("basePath", table_path).parquet(*live))
    if before is not None:
        df = df.filter(F.col(BATCH_COLUMN) < F.lit(before))
    return df


def to_topic_rows(values: DataFrame, topic: str, batch_id: int, key: str | None = None) -> DataFrame:
    """Shape message values as topic rows (Kafka's source columns).

    Each writing task acts as the producer of one topic partition: the
    partition is the task's partition index and offsets grow with the batch
    id, so offsets increase within a partition across batches (with gaps
    between batches, which consumers tolerate).
    """
    row_in_task = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    return values.select(
        (F.col(key).cast("binary") if key else F.lit(None).cast("binary")).alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        F.spark_partition_id().alias("partition"),
        (F.lit(batch_id).cast("bigint") * F.lit(1 << 33) + row_in_task).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


def read_topic_folder(spark: SparkSession, path: str) -> DataFrame:
    """All rows of a topic folder written by ``write_batch`` of topic rows."""
    return spark.read.schema(TOPIC_SCHEMA).parquet(path).select(*TOPIC_SCHEMA.fieldNames())
