"""Checkpointed load of the profile topic into the star warehouse.

One streaming query reads the topic; each micro-batch is handled by
``load_batch``:

1. Positions already archived by earlier batches are dropped and the rest
   are decoded once into the raw archive; all six tables read the decoded
   batch back from there.
2. For each table, the dimensions side by side and ``user`` after them:
   project, apply the constraints (``too_wide``, ``null_key``), keep the first
   arrival per new key, and write rejects, added rows and outcome counts. A
   batch without new messages, as in a replay, ends at the archive.
3. A failed table write is recorded with the rows it would have written in a
   ``failures`` folder; the other tables and the stream go on. Only if the
   failure cannot be recorded does the batch fail.

Every table is batch-tagged: rows written by batch ``n`` sit in
``batch_id=n``, and "already stored" means rows of earlier batches. A batch
replayed after a restart therefore recomputes exactly what it wrote before,
and a committed folder is never written twice. A new checkpoint on an
existing warehouse gets a new epoch, whose batch tags come after every
earlier one. Seed rows (the warehouse as stored before the first run) are
batch ``-1``.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, functions as F

from starload.operators import star
from starload.operators.messages import decode_values
from starload.schemas import DIMENSIONS, REPORT_ORDER, STAR_TABLES, USER, StarTable
from starload.session import new_run_dir
from starload.sources.landed import read_deliveries, read_stored, stream_topic, table_path
from starload.sources.topic_folder import (
    BATCH_COLUMN, batch_committed, batch_path, path_exists, read_batches, write_batch,
)
from starload.streaming.runner import run_available
from starload.streaming.topic_streams import new_positions

log = logging.getLogger(__name__)

POSITION = ("partition", "offset", "timestamp")
EPOCH_SPAN = 1_000_000_000
SEED_BATCH = -1


class Warehouse:
    """Folder layout of a batch-tagged star warehouse."""

    #: Tables that a batch is written to at the same time.
    writers = len(DIMENSIONS)

    def __init__(self, root: str, locations: dict[str, str] | None = None):
        self.root = root.rstrip("/")
        self.locations = dict(locations or {})

    def table(self, t: StarTable) -> str:
        return self.locations.get(t.name, f"{self.root}/tables/{t.name}")

    # Rejects, outcomes and failures are each one table, partitioned by
    # star table and batch (read the folder above ``table=`` as a whole).
    def rejects(self, t: StarTable) -> str:
        return f"{self.root}/rejects/table={t.name}"

    def outcomes(self, t: StarTable) -> str:
        return f"{self.root}/outcomes/table={t.name}"

    def failures(self, t: StarTable) -> str:
        return f"{self.root}/failures/table={t.name}"

    def reloads(self, t: StarTable) -> str:
        """Failed batches whose rows have been loaded since."""
        return f"{self.root}/reloads/table={t.name}"

    @property
    def archive(self) -> str:
        return f"{self.root}/archive"

    @property
    def epochs(self) -> str:
        return f"{self.root}/_epochs"

    def read(self, spark: SparkSession, t: StarTable) -> DataFrame:
        """Current rows of a table, in its declared layout."""
        return read_batches(spark, self.table(t), _ddl(t)).select(*t.column_names)

    def stored_keys(self, spark: SparkSession, t: StarTable, tag: int) -> DataFrame:
        """Keys that batches other than ``tag`` have stored."""
        stored = read_batches(spark, self.table(t), schema=_ddl(t))
        if stored is None:
            return spark.createDataFrame([], t.spark_schema).select(t.key)
        return stored.filter(F.col(BATCH_COLUMN) != tag).select(t.key)

    def add(self, rows: DataFrame, t: StarTable, tag: int) -> DataFrame:
        """Append a batch's new rows, once, and return them as written."""
        write_batch(rows, self.table(t), tag)
        return rows.sparkSession.read.schema(_ddl(t)).parquet(batch_path(self.table(t), tag))


def _ddl(t: StarTable) -> str:
    return ", ".join(f"`{c.name}` {c.spark_type.simpleString()}" for c in t.columns)


def create_warehouse(spark: SparkSession, wh: Warehouse, stored: dict[str, DataFrame] | None = None,
                     database: str | None = None, tables: tuple[StarTable, ...] = STAR_TABLES) -> None:
    """Create the six tables if absent, seeded with ``stored`` rows.

    With ``database``, the database and the tables are also declared in the
    Spark catalog (declared widths as ``VARCHAR``), over the same folders.
    """
    for t in tables:
        if not batch_committed(spark, wh.table(t), SEED_BATCH):
            seed = stored.get(t.name) if stored else None
            if seed is None:
                seed = spark.createDataFrame([], t.spark_schema)
            write_batch(seed.select(*t.column_names), wh.table(t), SEED_BATCH)
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{wh.root}/catalog'")
        for t in tables:
            cols = ", ".join(f"`{c.name}` {c.ddl_type}" for c in t.columns)
            spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{t.name}` ({cols}, {BATCH_COLUMN} BIGINT) "
                      f"USING parquet PARTITIONED BY ({BATCH_COLUMN}) LOCATION '{wh.table(t)}'")


def register_batches(spark: SparkSession, database: str, tables: tuple[StarTable, ...] = STAR_TABLES) -> None:
    """Make the catalog tables show every batch that has been written."""
    for t in tables:
        spark.sql(f"ALTER TABLE `{database}`.`{t.name}` RECOVER PARTITIONS")


def checkpoint_epoch(spark: SparkSession, wh: Warehouse, checkpoint: str) -> int:
    """Epoch of a checkpoint on this warehouse; a new checkpoint gets the next."""
    known = []
    if path_exists(spark, wh.epochs):
        known = spark.read.parquet(wh.epochs).collect()
    for row in known:
        if row["checkpoint"] == checkpoint:
            return int(row["epoch"])
    epoch = max([int(r["epoch"]) for r in known], default=0) + 1
    (spark.createDataFrame([(checkpoint, epoch)], "checkpoint STRING, epoch BIGINT")
     .coalesce(1).write.mode("append").parquet(wh.epochs))
    return epoch


def _archive_new(batch: DataFrame, wh: Warehouse, tag: int) -> DataFrame:
    spark = batch.sparkSession
    if not batch_committed(spark, wh.archive, tag):
        write_batch(decode_values(new_positions(batch, wh.archive), POSITION), wh.archive, tag)
    return spark.read.parquet(batch_path(wh.archive, tag))


def load_table_batch(decoded: DataFrame, wh: Warehouse, t: StarTable, tag: int) -> None:
    """Load decoded messages into one warehouse table as batch ``tag``:
    write the rejected rows with their reason, append the new keys, then the
    outcome counts (which mark the table done for this batch)."""
    projected = star.project(decoded, t)
    new = star.additions(projected, wh.stored_keys(decoded.sparkSession, t, tag), t)
    write_batch(star.rejected(projected, t).select(F.lit(t.name).alias("table_name"), "reason", "partition", "offset", "timestamp",
                               F.to_json(F.struct(*t.column_names)).alias("row")),
                wh.rejects(t), tag)
    added = wh.add(new.select(*t.column_names), t, tag)
    write_batch(star.outcome_counts(projected, added, t), wh.outcomes(t), tag)


def _record_failure(decoded: DataFrame, wh: Warehouse, t: StarTable, tag: int, error: Exception) -> None:
    """Keep the rows that the failed write would have added, with the whole error."""
    lost = star.additions(star.project(decoded, t), wh.stored_keys(decoded.sparkSession, t, tag), t)
    rows = lost.select(
        F.lit(t.name).alias("table_name"), F.lit(str(error).strip() or type(error).__name__).alias("error"),
        "_first_arrival.partition", "_first_arrival.offset", F.to_json(F.struct(*t.column_names)).alias("row"))
    write_batch(rows, wh.failures(t), tag)


def reload_failures(spark: SparkSession, wh: Warehouse, t: StarTable) -> None:
    """Load the rows of failed writes into their table, now that it can be
    written, oldest batch first. Keys stored since are left alone. A batch is
    marked as reloaded after its rows are in; if the write fails again, or the
    run stops, it stays due. Reloading again changes nothing."""
    failed = read_batches(spark, wh.failures(t))
    if failed is None:
        return
    for tag in sorted(r[0] for r in failed.select(BATCH_COLUMN).distinct().collect()):
        if batch_committed(spark, wh.reloads(t), tag):
            continue
        new_tag = checkpoint_epoch(spark, wh, f"reload {t.name} {tag}") * EPOCH_SPAN
        rows = (spark.read.parquet(batch_path(wh.failures(t), tag))
                .select(F.from_json("row", t.spark_schema).alias("row")).select("row.*"))
        added = wh.add(rows.join(wh.stored_keys(spark, t, new_tag), t.key, "left_anti").select(*t.column_names), t, new_tag)
        write_batch(added.agg(F.count("*").alias("added")), wh.reloads(t), tag)


def load_batch(batch: DataFrame, batch_id: int, wh: Warehouse, epoch: int,
               tables: tuple[StarTable, ...] = DIMENSIONS + (USER,)) -> None:
    """Load one micro-batch of topic rows into the warehouse tables,
    dimensions before ``user``."""
    tag = epoch * EPOCH_SPAN + batch_id
    load_archived(_archive_new(batch, wh, tag), wh, tag, tables)


def _unfinished(spark: SparkSession, wh: Warehouse, tag: int, tables: tuple[StarTable, ...]) -> list[StarTable]:
    return [t for t in tables
            if not (batch_committed(spark, wh.outcomes(t), tag) or batch_committed(spark, wh.failures(t), tag))]


def finish_archived(spark: SparkSession, wh: Warehouse, tables: tuple[StarTable, ...]) -> None:
    """Load archived batches that a stop kept from some table. A load from a
    fresh checkpoint passes over archived messages, so they are due first."""
    archived = read_batches(spark, wh.archive)
    if archived is None:
        return
    for tag in sorted(r[0] for r in archived.select(BATCH_COLUMN).distinct().collect()):
        if batch_committed(spark, wh.archive, tag) and _unfinished(spark, wh, tag, tables):
            load_archived(spark.read.parquet(batch_path(wh.archive, tag)), wh, tag, tables)


def load_archived(decoded: DataFrame, wh: Warehouse, tag: int, tables: tuple[StarTable, ...]) -> None:
    """Load one archived batch into each table that has neither its outcome nor
    its failure yet. ``user`` comes after the tables that it refers to."""
    spark = decoded.sparkSession

    def load(t: StarTable) -> None:
        try:
            load_table_batch(decoded, wh, t, tag)
        except Exception as error:  # a failed table must not stop the others
            log.error("write to table %s failed in batch %s: %s", t.name, tag, type(error).__name__)
            _record_failure(decoded, wh, t, tag, error)

    due = _unfinished(spark, wh, tag, tables)
    if not due or decoded.isEmpty():
        return
    decoded = decoded.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        with ThreadPoolExecutor(wh.writers) as pool:
            for group in ([t for t in due if t != USER], [t for t in due if t == USER]):
                for done in [pool.submit(inheritable_thread_target(spark)(load), t) for t in group]:
                    done.result()
    finally:
        decoded.unpersist()


def run_load(spark: SparkSession, topic_path: str | None, wh: Warehouse, checkpoint: str,
             max_files_per_trigger: int | None = None, stop_after_batches: int | None = None,
             tables: tuple[StarTable, ...] = DIMENSIONS + (USER,), source: DataFrame | None = None) -> None:
    """Run the topic load once over everything available, from a checkpoint.

    The topic is the landed folder at ``topic_path``, or any streaming
    ``source`` with Kafka's columns (for example ``kafka_topic_stream``).
    """
    epoch = checkpoint_epoch(spark, wh, checkpoint)
    finish_archived(spark, wh, tables)
    if source is None:
        source = stream_topic(spark, topic_path, max_files_per_trigger=max_files_per_trigger)
    writer = source.writeStream.foreachBatch(lambda df, b: load_batch(df, b, wh, epoch, tables))
    run_available(writer, checkpoint, stop_after_batches=stop_after_batches)


def outcome_totals(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Outcome counts per table, summed over all batches."""
    parts = []
    for t in REPORT_ORDER:
        counts = read_batches(spark, wh.outcomes(t))
        if counts is None:
            counts = spark.createDataFrame(
                [(t.name, 0, 0, 0, 0, 0)],
                "table_name STRING, input_rows BIGINT, too_wide BIGINT, null_key BIGINT, skipped BIGINT, added BIGINT")
        parts.append(counts.groupBy("table_name").agg(
            *[F.sum(c).cast("bigint").alias(c) for c in ("input_rows", "too_wide", "null_key", "skipped", "added")]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def seeded_warehouse(spark: SparkSession, folder: str, root: str, database: str | None = None) -> Warehouse:
    """A warehouse under ``root`` seeded with copies of the stored tables."""
    wh = Warehouse(f"{root}/warehouse")
    create_warehouse(spark, wh, {t.name: read_stored(spark, folder, t) for t in STAR_TABLES}, database=database)
    return wh


def run_database(root: str) -> str:
    """Catalog database name of the warehouse under ``root`` (stable per root,
    so a restart finds the same database)."""
    import hashlib
    return "starload_" + hashlib.md5(root.encode("utf-8")).hexdigest()[:12]


def topic_to_warehouse(spark: SparkSession, folder: str, root: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the landed topic into a warehouse seeded with the stored tables
    and return the outcome counts per table."""
    root = root or new_run_dir(spark, "topic-to-warehouse")
    wh = seeded_warehouse(spark, folder, root, database=run_database(root))
    run_load(spark, table_path(folder, "topic_messages"), wh, f"{root}/checkpoint", max_files_per_trigger)
    register_batches(spark, run_database(root))
    return outcome_totals(spark, wh)


def warehouse_state(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Rows and distinct keys per table."""
    parts = [wh.read(spark, t).agg(F.lit(t.name).alias("table_name"),
                                   F.count(F.lit(1)).alias("stored_rows"),
                                   F.countDistinct(t.key).alias("distinct_keys"))
             for t in REPORT_ORDER]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def warehouse_replay_restart(spark: SparkSession, folder: str, root: str | None = None,
                             stop_after_batches: int = 1, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Stop the load after ``stop_after_batches`` micro-batches, restart it from
    its checkpoint until the input is read, then replay the whole input with a
    fresh checkpoint. Returns rows and distinct keys per table at the end."""
    root = root or new_run_dir(spark, "replay-restart")
    wh = seeded_warehouse(spark, folder, root)
    topic = table_path(folder, "topic_messages")
    run_load(spark, topic, wh, f"{root}/checkpoint-1", max_files_per_trigger, stop_after_batches)
    run_load(spark, topic, wh, f"{root}/checkpoint-1", max_files_per_trigger)
    run_load(spark, topic, wh, f"{root}/checkpoint-2", max_files_per_trigger)
    return warehouse_state(spark, wh)


def _unusable_location(spark: SparkSession, root: str) -> str:
    """A plain file where a folder is needed: any write below it fails."""
    blocker = f"{root}/unusable-location"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(blocker)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path).close()
    return blocker


def dead_letter_reload(spark: SparkSession, folder: str, root: str | None = None, table: str = "contact",
                       outage_end: str = "2026-06-16T00:00:00Z") -> DataFrame:
    """Load the topic into one table that can't be written until ``outage_end``,
    reload the rows that failed until then, and return the table.

    Messages from before that time make the first batch, all others the second.
    """
    root = root or new_run_dir(spark, "reload")
    t = next(t for t in STAR_TABLES if t.name == table)
    wh = Warehouse(f"{root}/warehouse")
    create_warehouse(spark, wh, {t.name: read_stored(spark, folder, t)}, tables=(t,))
    out_of_order = Warehouse(wh.root, {t.name: f"{_unusable_location(spark, root)}/{t.name}"})
    epoch = checkpoint_epoch(spark, wh, root)
    messages, early = read_deliveries(spark, folder), F.col("timestamp") < F.lit(outage_end).cast("timestamp")
    load_batch(messages.filter(early), 0, out_of_order, epoch, (t,))
    load_batch(messages.filter(~F.coalesce(early, F.lit(False))), 1, wh, epoch, (t,))
    reload_failures(spark, wh, t)
    return wh.read(spark, t)


def sink_failure_isolation(spark: SparkSession, folder: str, root: str | None = None,
                           failing_table: str = "contact") -> DataFrame:
    """Load the topic while one table's storage location is unusable.

    The failing table's folder is occupied by a plain file (as a
    misconfigured location would be), so every write to it fails. The result
    shows, per table, whether its writes succeeded, how many rows it added
    and how many rows were recorded as failed, with the error.
    """
    root = root or new_run_dir(spark, "sink-failure")
    seeded = seeded_warehouse(spark, folder, root)
    wh = Warehouse(seeded.root, {failing_table: f"{_unusable_location(spark, root)}/{failing_table}"})
    run_load(spark, table_path(folder, "topic_messages"), wh, f"{root}/checkpoint")
    totals = outcome_totals(spark, wh)
    parts = []
    for t in REPORT_ORDER:
        failed = read_batches(spark, wh.failures(t))
        if failed is None:
            parts.append(spark.createDataFrame([(t.name, 0, None)], "table_name STRING, failed_rows BIGINT, error STRING"))
        else:
            parts.append(failed.groupBy("table_name").agg(F.count(F.lit(1)).alias("failed_rows"),
                                                         F.first("error").alias("error")))
    failures = parts[0]
    for p in parts[1:]:
        failures = failures.unionByName(p)
    return (totals.join(failures, "table_name", "left")
            .select("table_name",
                    F.when(F.col("failed_rows") > 0, F.lit("failed")).otherwise(F.lit("written")).alias("status"),
                    "input_rows", "added", F.coalesce("failed_rows", F.lit(0)).alias("failed_rows"), "error"))


def stream_fan_out(spark: SparkSession, folder: str, root: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """All six tables loaded from one decoded stream; rows and distinct keys
    per table at the end."""
    root = root or new_run_dir(spark, "fan-out")
    wh = seeded_warehouse(spark, folder, root)
    run_load(spark, table_path(folder, "topic_messages"), wh, f"{root}/checkpoint", max_files_per_trigger)
    return warehouse_state(spark, wh)


def stream_append(spark: SparkSession, folder: str, table: str = "user", root: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """One table loaded from the topic stream, each micro-batch appended with
    its new keys; returns the table's final rows."""
    root = root or new_run_dir(spark, f"stream-{table}")
    target = next(t for t in STAR_TABLES if t.name == table)
    wh = Warehouse(f"{root}/warehouse")
    create_warehouse(spark, wh, {target.name: read_stored(spark, folder, target)}, tables=(target,))
    run_load(spark, table_path(folder, "topic_messages"), wh, f"{root}/checkpoint", max_files_per_trigger,
             tables=(target,))
    return wh.read(spark, target)


def warehouse_create(spark: SparkSession, folder: str, root: str | None = None,
                     database: str | None = None) -> DataFrame:
    """Create the warehouse database and its six tables if absent, seeded
    with the stored tables, and list what the catalog holds: per table its
    declared columns and its rows."""
    import uuid
    root = root or new_run_dir(spark, "warehouse")
    database = database or f"starload_{uuid.uuid4().hex[:12]}"
    wh = seeded_warehouse(spark, folder, root)
    create_warehouse(spark, wh, database=database)
    parts = []
    for t in REPORT_ORDER:
        spark.sql(f"ALTER TABLE `{database}`.`{t.name}` RECOVER PARTITIONS")
        columns = ", ".join(f"{c.name} {c.ddl_type}" for c in t.columns)
        parts.append(spark.table(f"`{database}`.`{t.name}`").agg(
            F.lit(t.name).alias("table_name"), F.lit(columns).alias("columns"),
            F.count(F.lit(1)).alias("rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
