"""Jobs over landed API responses.

Every job takes a session and the folder holding the landed tables, and
returns a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from starload.functions import utc_day
from starload.operators import json_shape, quality, responses
from starload.schemas import REQUIRED_FIELDS, WIRE_FIELDS
from starload.sources.landed import read_responses

# Year that registration tenure is computed against.
AS_OF_YEAR = 2026


def response_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed response: does the body parse, how many profiles, any error."""
    return responses.scan_responses(read_responses(spark, folder))


def first_result(spark: SparkSession, folder: str) -> DataFrame:
    """First profile of each response; further profiles are only counted."""
    return responses.first_result(read_responses(spark, folder))


def flatten_profile(spark: SparkSession, folder: str, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """The 28-field wire record of each response's first profile."""
    flat = responses.flatten_profiles(read_responses(spark, folder), as_of_year)
    return responses.wire_columns(flat)


def validate_profiles(spark: SparkSession, folder: str, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """First failed quality rule (or null) for every landed response."""
    fields = responses.profile_fields(read_responses(spark, folder), as_of_year)
    return quality.validate_profiles(fields).select("response_id", "user_id", "reject_reason", "missing_fields")


def check_not_null(spark: SparkSession, folder: str, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Null fields of each flattened profile and whether it is complete."""
    return quality.check_not_null(responses.flatten_profiles(read_responses(spark, folder), as_of_year))


def check_coordinates(spark: SparkSession, folder: str, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Parsed coordinates of each flattened profile and their range check."""
    return quality.check_coordinates(responses.flatten_profiles(read_responses(spark, folder), as_of_year))


def rejects_report(spark: SparkSession, folder: str, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Every response that cannot become a message, with its reason and body."""
    fields = responses.profile_fields(read_responses(spark, folder), as_of_year)
    return (quality.validate_profiles(fields)
            .filter(F.col("reject_reason").isNotNull())
            .select("response_id", "fetched_at", "reject_reason", "missing_fields", "body"))


def missing_field_frequency(spark: SparkSession, folder: str, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """How often each field is null across the flattened responses.

    One aggregation pass counts every field at once (a count per field plus
    the total), then the counts are turned into rows; no per-field scan.
    """
    flat = responses.flatten_profiles(read_responses(spark, folder), as_of_year)
    counts = flat.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count(F.when(F.col(f).isNull(), 1)).alias(f) for f in REQUIRED_FIELDS],
    )
    stacked = counts.select(
        "_total",
        F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("nulls"))
                            for f in REQUIRED_FIELDS])).alias("c"),
    )
    return (stacked.select("c.field", "c.nulls", (F.col("c.nulls") / F.col("_total")).alias("share"))
            .filter(F.col("nulls") > 0))


def _outcomes(spark: SparkSession, folder: str, as_of_year: int) -> DataFrame:
    fields = responses.profile_fields(read_responses(spark, folder), as_of_year)
    return quality.with_reject_reason(fields)


def reject_reason_daily(spark: SparkSession, folder: str, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Responses per UTC day and validation outcome, with the outcome's share
    of that day. The share divides by a per-day total computed over the small
    day-by-outcome table, never over the rows themselves."""
    checked = _outcomes(spark, folder, as_of_year)
    per = (checked.groupBy(utc_day("fetched_at").alias("day"),
                           F.coalesce("reject_reason", F.lit("valid")).alias("outcome"))
           .agg(F.count(F.lit(1)).alias("responses")))
    day_total = F.sum("responses").over(Window.partitionBy("day"))
    return per.withColumn("share", F.col("responses") / day_total)


def reject_rate_by_nationality(spark: SparkSession, folder: str, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Share of flattened profiles rejected, per nationality code."""
    checked = _outcomes(spark, folder, as_of_year).filter(F.col("_flattened"))
    return (checked.groupBy("nationality")
            .agg(F.count(F.lit(1)).alias("responses"),
                 F.count("reject_reason").alias("rejected"))
            .withColumn("reject_share", F.col("rejected") / F.col("responses")))


def valid_profiles(spark: SparkSession, folder: str, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Valid responses as wire records (``response_id``, ``fetched_at`` and the
    28 fields)."""
    checked = _outcomes(spark, folder, as_of_year)
    return checked.filter(F.col("reject_reason").isNull()).select("response_id", "fetched_at", *WIRE_FIELDS)


def response_schema_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Every field path and JSON type in landed responses, with the number of
    responses that have it and when it was first and last seen. A path or type
    that appears or ends tells of a change in the API."""
    documents = json_shape.json_paths(responses.parse_documents(read_responses(spark, folder)).filter("is_object"),
                                      ["response_id", "fetched_at"])
    return documents.groupBy("path", "json_type").agg(
        F.count(F.lit(1)).alias("responses"), F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"))
