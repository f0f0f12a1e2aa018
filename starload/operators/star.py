"""Star-schema loading: project wire records into the six tables and apply
the table constraints before anything is stored.

Constraints run in this order for every projected row:

1. ``too_wide``: a text value is longer than its declared width (characters).
2. ``null_key``: the primary key is null.
3. Among the rest, the first arrival per key is the candidate; it is
   ``added`` only when the key is not already stored. Every other row is
   ``skipped``. Stored rows are never changed.

The first arrival is chosen with a ``min_by`` aggregate, which combines on
the map side before the shuffle, so a key carried by a large share of the
input (a stuck producer) reaches the reducer as one row per map task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from starload.functions import char_length, parse_stored_date
from starload.schemas import ARRIVAL_ORDER, REPORT_ORDER, StarTable

OUTCOMES: tuple[str, ...] = ("too_wide", "null_key", "skipped", "added")


def _stored_columns(table: StarTable) -> list[Column]:
    return [(parse_stored_date(F.col(c.name)) if c.kind == "date" else F.col(c.name).cast(c.spark_type)).alias(c.name)
            for c in table.columns]


def project(records: DataFrame, table: StarTable, order: tuple[str, ...] = ARRIVAL_ORDER) -> DataFrame:
    """The table's columns from wire records, plus the arrival-order columns.

    Registration and birth times are narrowed to the calendar day written
    in the text (1 to 3 fraction digits), else null.
    """
    return records.select(*_stored_columns(table), *order)


def too_wide(table: StarTable) -> Column:
    """True when any text column is longer than its width; nulls never are."""
    checks = [F.coalesce(char_length(c.name) > F.lit(c.width), F.lit(False)) for c in table.text_columns]
    return reduce(lambda a, b: a | b, checks)


def constraint_status(table: StarTable) -> Column:
    """``too_wide``, ``null_key`` or null (the row may be stored)."""
    return (F.when(too_wide(table), F.lit("too_wide"))
            .when(F.col(table.key).isNull(), F.lit("null_key")))


def unstorable_rows(records: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """The rows of all six tables that fail a constraint, from one pass over
    ``records``: ``table_name``, ``reason``, the ``keep`` columns and the row as JSON."""
    checks = [F.struct(F.lit(t.name).alias("table_name"), constraint_status(t).alias("reason"),
                       F.when(constraint_status(t).isNotNull(), F.to_json(F.struct(*_stored_columns(t)))).alias("row"))
              for t in REPORT_ORDER]
    return (records.select(*keep, F.inline(F.array(*checks))).filter(F.col("reason").isNotNull())
            .select("table_name", "reason", *keep, "row"))


def storable_keys(records: DataFrame, order: tuple[str, ...] = ARRIVAL_ORDER) -> DataFrame:
    """``table_name, key, first, rows`` for every key of the six tables whose
    rows pass the constraints, from one pass over ``records``. ``first`` is the
    place of the key's first arrival."""
    keys = [F.struct(F.lit(t.name).alias("table_name"), F.when(constraint_status(t).isNull(), F.col(t.key)).alias("key"))
            for t in REPORT_ORDER]
    return (records.select(*order, F.inline(F.array(*keys))).filter(F.col("key").isNotNull())
            .groupBy("table_name", "key").agg(F.min(F.struct(*order)).alias("first"), F.count(F.lit(1)).alias("rows")))


def first_arrivals(rows: DataFrame, table: StarTable, order: tuple[str, ...] = ARRIVAL_ORDER) -> DataFrame:
    """One row per key: the row with the smallest arrival order."""
    payload = F.struct(*[F.col(c) for c in table.column_names[1:]]) if len(table.columns) > 1 else None
    arrival = F.struct(*[F.col(c) for c in order])
    aggs = [F.min(arrival).alias("_first_arrival")]
    if payload is not None:
        aggs.append(F.min_by(payload, arrival).alias("_row"))
    firsts = rows.groupBy(table.key).agg(*aggs)
    extra = [F.col(f"_row.{c}").alias(c) for c in table.column_names[1:]]
    return firsts.select(table.key, *extra, "_first_arrival")


def additions(projected: DataFrame, stored: DataFrame, table: StarTable,
              order: tuple[str, ...] = ARRIVAL_ORDER) -> DataFrame:
    """The rows that a load adds: the first arrival of each valid key that is
    new to ``stored``, with its place in ``_first_arrival``."""
    candidates = projected.filter(constraint_status(table).isNull())
    stored_keys = stored.select(table.key).filter(F.col(table.key).isNotNull())
    return first_arrivals(candidates, table, order).join(stored_keys, table.key, "left_anti")


def rejected(projected: DataFrame, table: StarTable) -> DataFrame:
    """The projected rows that fail a constraint, with ``reason``."""
    return projected.withColumn("reason", constraint_status(table)).filter("reason is not null")


def outcome_counts(projected: DataFrame, added: DataFrame, table: StarTable) -> DataFrame:
    """One row with ``input_rows`` and a count per outcome, given the rows that were added."""
    tagged = (projected.select(constraint_status(table).alias("_o"), F.lit(1).alias("_input"))
              .unionByName(added.select(F.lit("added").alias("_o"), F.lit(0).alias("_input"))))
    return (tagged.agg(
                F.coalesce(F.sum("_input"), F.lit(0)).cast("bigint").alias("input_rows"),
                F.count(F.when(F.col("_o") == "too_wide", 1)).alias("too_wide"),
                F.count(F.when(F.col("_o") == "null_key", 1)).alias("null_key"),
                F.count(F.when(F.col("_o") == "added", 1)).alias("added"))
            .select(
                F.lit(table.name).alias("table_name"),
                "input_rows", "too_wide", "null_key",
                (F.col("input_rows") - F.col("too_wide") - F.col("null_key") - F.col("added")).alias("skipped"),
                "added",
            ))


def plan_load(projected: DataFrame, stored: DataFrame, table: StarTable,
              order: tuple[str, ...] = ARRIVAL_ORDER) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split projected rows into ``rejected`` rows, the rows to add in table
    layout (one per key that is new to ``stored``) and their ``outcome_counts``."""
    added = additions(projected, stored, table, order).select(*table.column_names)
    return rejected(projected, table), added, outcome_counts(projected, added, table)


def load_table(records: DataFrame, stored: DataFrame, table: StarTable,
               order: tuple[str, ...] = ARRIVAL_ORDER) -> DataFrame:
    """Final table: every stored row unchanged plus the added rows."""
    _, added, _ = plan_load(project(records, table, order), stored, table, order)
    return stored.select(*table.column_names).unionByName(added)


def load_outcomes(records: DataFrame, stored_tables: dict[str, DataFrame],
                  order: tuple[str, ...] = ARRIVAL_ORDER) -> DataFrame:
    """Outcome counts for all six tables, one row per table."""
    parts = []
    for table in REPORT_ORDER:
        _, _, counts = plan_load(project(records, table, order), stored_tables[table.name], table, order)
        parts.append(counts)
    return reduce(DataFrame.unionByName, parts)
