"""Warehouse loads as batch jobs.

``load_<table>`` shows the final state of one stored table after the profile
topic is loaded into it: stored rows untouched, plus the first arrival of
every new key. ``responses_to_warehouse`` runs the whole flow from landed
responses into an empty warehouse and writes all its outputs.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F

from starload.operators import star
from starload.plans import responses as response_jobs
from starload.plans.topic import decoded
from starload.schemas import (
    CONTACT, DATE_OF_BIRTH, LOCATION, LOGIN, REGISTER, STAR_TABLES, USER, StarTable,
)
from starload.session import new_run_dir
from starload.sources.landed import read_stored


def _load(spark: SparkSession, folder: str, table: StarTable, root: str | None = None) -> DataFrame:
    """Load the profile topic into a copy of the stored table as one batch:
    new keys are appended, rows not stored go to the table's rejects with
    their reason. Returns the table after the load."""
    from starload.streaming.warehouse_load import Warehouse, create_warehouse, load_table_batch
    wh = Warehouse(f"{root or new_run_dir(spark, f'load-{table.name}')}/warehouse")
    create_warehouse(spark, wh, {table.name: read_stored(spark, folder, table)}, tables=(table,))
    load_table_batch(decoded(spark, folder), wh, table, 0)
    return wh.read(spark, table)


def load_user(spark: SparkSession, folder: str) -> DataFrame:
    """Stored users plus the first arrival of each new user id."""
    return _load(spark, folder, USER)


def load_location(spark: SparkSession, folder: str) -> DataFrame:
    """Stored locations plus the first arrival of each new location key."""
    return _load(spark, folder, LOCATION)


def load_contact(spark: SparkSession, folder: str) -> DataFrame:
    """Stored contacts plus one row per new contact key."""
    return _load(spark, folder, CONTACT)


def load_login(spark: SparkSession, folder: str) -> DataFrame:
    """Stored logins plus the first arrival of each new login id."""
    return _load(spark, folder, LOGIN)


def load_register(spark: SparkSession, folder: str) -> DataFrame:
    """Stored registrations plus new ones, dates narrowed to days."""
    return _load(spark, folder, REGISTER)


def load_date_of_birth(spark: SparkSession, folder: str) -> DataFrame:
    """Stored birth dates plus new ones, dates narrowed to days."""
    return _load(spark, folder, DATE_OF_BIRTH)


def empty_table(spark: SparkSession, table: StarTable) -> DataFrame:
    return spark.createDataFrame([], table.spark_schema)


def responses_to_warehouse(spark: SparkSession, folder: str, as_of_year: int = response_jobs.AS_OF_YEAR,
                           target: str | None = None) -> DataFrame:
    """Landed responses to a fresh star warehouse in one batch.

    Writes under ``target`` (a fresh folder under the work root by default):
    ``rejected_responses`` (responses that failed validation, with reason),
    the six tables (dimensions first, ``user`` last) and ``table_rejects``
    (too-wide or null-key rows per table, with reason). Arrival order is the
    response id. Returns the stored user table read back.
    """
    root = (target or new_run_dir(spark, "responses-to-warehouse")).rstrip("/")
    checked = response_jobs._outcomes(spark, folder, as_of_year).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        (checked.filter(F.col("reject_reason").isNotNull())
         .select("response_id", "fetched_at", "reject_reason", "missing_fields", "body")
         .write.mode("errorifexists").parquet(f"{root}/rejected_responses"))
        valid = checked.filter(F.col("reject_reason").isNull())
        table_rejects = []
        for table in STAR_TABLES[1:] + STAR_TABLES[:1]:
            projected = star.project(valid, table, order=("response_id",))
            rejects, added, _ = star.plan_load(projected, empty_table(spark, table), table, order=("response_id",))
            table_rejects.append(rejects.select(F.lit(table.name).alias("table_name"), "reason", "response_id",
                                                F.to_json(F.struct(*table.column_names)).alias("row")))
            added.write.mode("errorifexists").parquet(f"{root}/{table.name}")
        reduce(DataFrame.unionByName, table_rejects).write.mode("errorifexists").parquet(f"{root}/table_rejects")
    finally:
        checked.unpersist()
    return spark.read.parquet(f"{root}/user").select(*USER.column_names)
