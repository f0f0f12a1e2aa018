"""Fold the many small batches of loaded tables into one version per table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from starload.operators.history import compact_latest, merge_latest, read_latest
from starload.schemas import REPORT_ORDER, STAR_TABLES, WIRE_FIELDS, StarTable
from starload.session import new_run_dir
from starload.sources.landed import read_deliveries
from starload.sources.topic_folder import batch_committed, batch_path, fold_batches, live_batches, read_batches
from starload.streaming.warehouse_load import (
    EPOCH_SPAN, SEED_BATCH, Warehouse, checkpoint_epoch, load_batch, seeded_warehouse,
)


def _finished(spark: SparkSession, wh: Warehouse, t: StarTable) -> list[int]:
    """Batches of a table that no load will touch again."""
    failed = read_batches(spark, wh.failures(t))
    tags = [] if failed is None else [r[0] for r in failed.select("batch_id").distinct().collect()]
    reloaded = {checkpoint_epoch(spark, wh, f"reload {t.name} {tag}") * EPOCH_SPAN
                for tag in tags if batch_committed(spark, wh.reloads(t), tag)}
    return [n for n in live_batches(spark, wh.table(t)) if n == SEED_BATCH or n in reloaded or n in tags
            or batch_committed(spark, wh.outcomes(t), n)]


def compact_warehouse(spark: SparkSession, wh: Warehouse, tables: tuple[StarTable, ...] = STAR_TABLES) -> list[str]:
    """Fold all finished batches of the tables and return the names of those
    that changed. Readers see each table whole at any moment. Loads go on
    afterwards, and a replayed batch still adds nothing. A table whose only
    batch is its compacted version is left as it is."""
    return [t.name for t in tables if fold_batches(spark, wh.table(t), _finished(spark, wh, t))]


def table_rows(rows: DataFrame, name: str, columns: list[str]) -> DataFrame:
    """``table_name, row_key, row_values``: any table's rows in one layout, values as text."""
    return rows.select(F.lit(name).alias("table_name"), F.col(columns[0]).alias("row_key"),
                       F.array(*[F.col(c).cast("string") for c in columns[1:]]).alias("row_values"))


def _arrival_part(messages: DataFrame, parts: int) -> Column:
    """Number of the part of ``parts`` that a message belongs to by its time."""
    time = F.unix_micros("timestamp")
    shares = [n / parts for n in range(1, parts)]
    bounds = messages.agg(F.percentile_approx(time, shares, 1000)).first()[0] or []
    return reduce(Column.__add__, [(time > b).cast("int") for b in bounds], F.lit(0))


def warehouse_compaction(spark: SparkSession, folder: str, root: str | None = None, parts: int = 3) -> DataFrame:
    """Load the topic into the stored warehouse and a table of current profiles,
    in ``parts`` batches by time, compact all seven tables and return their rows."""
    root = root or new_run_dir(spark, "compaction")
    wh, profiles = seeded_warehouse(spark, folder, root), f"{root}/profiles"
    epoch = checkpoint_epoch(spark, wh, root)
    messages = read_deliveries(spark, folder)
    part = _arrival_part(messages, parts)
    for n in range(parts):
        load_batch(messages.filter(part == n), n, wh, epoch)
        merge_latest(profiles, spark.read.parquet(batch_path(wh.archive, epoch * EPOCH_SPAN + n)), n)
    compact_warehouse(spark, wh)
    compact_latest(spark, profiles)
    tables = [table_rows(wh.read(spark, t), t.name, t.column_names) for t in REPORT_ORDER]
    return reduce(DataFrame.unionByName, [*tables, table_rows(read_latest(spark, profiles), "current_profile", list(WIRE_FIELDS))])
