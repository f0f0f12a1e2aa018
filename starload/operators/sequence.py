"""Ordered scans within groups that stay balanced when one group is huge.

A plain ``Window.partitionBy(group).orderBy(order)`` sends every row of a
group to one task; a stuck producer that sends a third of all messages, or a
busy topic partition, would then run in a single task. These operators split
each group's ordered sequence into *chunks* instead:

1. Rows are range-partitioned on ``(group, order)``. Range bounds are drawn
   from a sample, so a big group is cut across many partitions; each
   partition is one chunk and holds a contiguous run of the global order.
   The chunked rows are checkpointed, which fixes the chunk of every row
   and cuts the lineage.
2. Inside a chunk, an ordinary window function runs over ``(group, chunk)``,
   whose size is bounded by the chunk size.
3. What a chunk needs from earlier chunks of its group (the last row, or a
   running total) comes from a table with one row per ``(group, chunk)``,
   scanned by a window over ``group``: a hot group has at most one row per
   chunk there.

This is the classic two-level parallel prefix scan, built from range
partitioning, window functions, aggregates and an equi-join.
Group columns must be non-null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from starload.session import shuffle_partitions, work_root

CHUNK = "_chunk"


def chunked(df: DataFrame, group: list[str], order: list[str], chunks: int | None = None) -> DataFrame:
    """Rows range-partitioned on ``(group, order)``, tagged with their chunk."""
    spark = df.sparkSession
    work_root(spark)
    n = chunks or shuffle_partitions(spark)
    keys = [F.col(c).asc_nulls_first() for c in [*group, *order]]
    ranged = df.repartitionByRange(n, *keys).withColumn(CHUNK, F.spark_partition_id())
    return ranged.checkpoint(eager=True)


def _in_chunk(group: list[str], order: list[str]):
    return Window.partitionBy(*group, CHUNK).orderBy(*[F.col(c).asc_nulls_first() for c in order])


def with_previous(df: DataFrame, group: list[str], order: list[str], values: list[str],
                  chunks: int | None = None) -> DataFrame:
    """Add ``prev_<v>`` for each value column: the value on the previous row
    of the same group in ``order`` (null on a group's first row), and
    ``has_prev``. ``order`` must be a total order within each group."""
    base = chunked(df, group, order, chunks)
    w = _in_chunk(group, order)
    marker = F.struct(*[F.col(c) for c in order])
    rows = base.select(
        *base.columns,
        *[F.lag(F.col(v)).over(w).alias(f"_lag_{v}") for v in values],
        F.lag(marker).over(w).isNotNull().alias("_has_lag"),
    )
    tails = base.groupBy(*group, CHUNK).agg(
        F.max_by(F.struct(*[F.col(v) for v in values]), marker).alias("_tail"))
    prev_tail = tails.select(
        *group, CHUNK,
        F.lag("_tail").over(Window.partitionBy(*group).orderBy(CHUNK)).alias("_prev_tail"))
    joined = rows.join(prev_tail, [*group, CHUNK], "left")
    return joined.select(
        *df.columns,
        *[F.when(F.col("_has_lag"), F.col(f"_lag_{v}")).otherwise(F.col(f"_prev_tail.{v}")).alias(f"prev_{v}")
          for v in values],
        (F.col("_has_lag") | F.col("_prev_tail").isNotNull()).alias("has_prev"),
    )


def running_aggregate(df: DataFrame, group: list[str], order: list[str], value: Column, name: str,
                      how: str = "max", inclusive: bool = True, chunks: int | None = None) -> DataFrame:
    """Add column ``name``: the running ``max``, ``min`` or ``sum`` of ``value``
    over the group's rows up to this one (``inclusive``) or strictly before
    it. A group's first row gets null when the frame is empty."""
    agg = {"max": F.max, "min": F.min, "sum": F.sum}[how]
    base = chunked(df.withColumn("_value", value), group, order, chunks)
    end = Window.currentRow if inclusive else -1
    w = _in_chunk(group, order).rowsBetween(Window.unboundedPreceding, end)
    rows = base.withColumn("_local", agg("_value").over(w))
    totals = base.groupBy(*group, CHUNK).agg(agg("_value").alias("_chunk_total"))
    carry = totals.select(
        *group, CHUNK,
        agg("_chunk_total").over(
            Window.partitionBy(*group).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
        ).alias("_carry"))
    joined = rows.join(carry, [*group, CHUNK], "left")
    if how == "max":
        combined = F.greatest(F.col("_local"), F.col("_carry"))
    elif how == "min":
        combined = F.least(F.col("_local"), F.col("_carry"))
    else:
        combined = F.when(F.col("_local").isNull() & F.col("_carry").isNull(), F.lit(None)).otherwise(
            F.coalesce(F.col("_local"), F.lit(0)) + F.coalesce(F.col("_carry"), F.lit(0)))
    return joined.select(*df.columns, combined.alias(name))
