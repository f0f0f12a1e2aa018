"""Each step of the flow as its own job over the landed tables.

The end-to-end jobs compose these steps; exposing them one by one lets a
data team inspect any stage (a derived key, a parsed time, one table's
projection, one constraint) on real data without running the rest.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from starload.functions import (
    location_key, number_value, parse_registered, parse_stored_date, street_line, text_key,
)
from starload.operators import responses, star
from starload.operators.messages import encode_values
from starload.plans import responses as response_jobs
from starload.plans.responses import AS_OF_YEAR
from starload.plans.topic import decoded
from starload.schemas import (
    CONTACT, DATE_OF_BIRTH, LOCATION, LOGIN, PROFILE_TOPIC, REGISTER, REPORT_ORDER, USER, WIRE_FIELDS,
    StarTable,
)
from starload.session import new_run_dir
from starload.sources.landed import read_responses, read_stored, read_topic
from starload.sources.topic_folder import read_topic_folder, to_topic_rows, write_batch


def _first_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """First profile of each response as a variant (responses that have one)."""
    return (responses.with_first_result(read_responses(spark, folder))
            .filter(F.col("first_is_object")))


def _leaf(path: str) -> F.Column:
    return F.try_variant_get(F.col("first"), path, "string")


def _flat(spark: SparkSession, folder: str, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    return responses.flatten_profiles(read_responses(spark, folder), as_of_year)


# ------------------------------------------------------------ derived fields

def street_line_step(spark: SparkSession, folder: str) -> DataFrame:
    """Street number and name joined by a space (null if either is null)."""
    df = _first_profiles(spark, folder)
    number, name = _leaf("$.location.street.number"), _leaf("$.location.street.name")
    return df.select("response_id", number.alias("street_number"), name.alias("street_name"),
                     street_line(number, name).alias("street"))


def location_key_step(spark: SparkSession, folder: str) -> DataFrame:
    """Location key: MD5 of street line, a space and the postcode."""
    flat = _flat(spark, folder)
    return flat.select("response_id", "street", "postcode", location_key(F.col("street"), F.col("postcode"))
                       .alias("location_id"))


def dob_key_step(spark: SparkSession, folder: str) -> DataFrame:
    """Birth key: MD5 of the full birth time text."""
    flat = _flat(spark, folder)
    return flat.select("response_id", "dob", text_key("dob").alias("dob_id"))


def registered_key_step(spark: SparkSession, folder: str) -> DataFrame:
    """Registration key: MD5 of the full registration time text."""
    flat = _flat(spark, folder)
    return flat.select("response_id", "registered_date", text_key("registered_date").alias("registered_id"))


def contact_key_step(spark: SparkSession, folder: str) -> DataFrame:
    """Contact key: MD5 of the phone number as written."""
    flat = _flat(spark, folder)
    return flat.select("response_id", "phone", text_key("phone").alias("contact_id"))


def parse_registered_step(spark: SparkSession, folder: str) -> DataFrame:
    """Strictly parsed registration time (1 to 6 fraction digits), or null."""
    flat = _flat(spark, folder)
    return flat.select("response_id", "registered_date", parse_registered("registered_date").alias("registered_at"))


def years_since_registration_step(spark: SparkSession, folder: str, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Tenure: ``as_of_year`` minus the registration year (can be negative)."""
    flat = _flat(spark, folder, as_of_year)
    return flat.select("response_id", "registered_date", "years_since_registration")


def parse_coordinates_step(spark: SparkSession, folder: str) -> DataFrame:
    """Coordinate texts and their decimal values (null when not a number)."""
    flat = _flat(spark, folder)
    return flat.select("response_id", "coordinates_latitude",
                       number_value("coordinates_latitude").alias("latitude"),
                       "coordinates_longitude", number_value("coordinates_longitude").alias("longitude"))


# --------------------------------------------------------------- checks

def check_age_step(spark: SparkSession, folder: str) -> DataFrame:
    """Age check: ``passes`` is false for a negative age (zero passes, no upper
    bound; null when age is missing)."""
    flat = _flat(spark, folder)
    return flat.select("response_id", "age", (F.col("age") >= 0).alias("passes"))


def check_email_step(spark: SparkSession, folder: str) -> DataFrame:
    """Email check: ``passes`` when the email contains an ``@`` anywhere."""
    flat = _flat(spark, folder)
    return flat.select("response_id", "email", F.col("email").contains("@").alias("passes"))


def quarantine_errors_step(spark: SparkSession, folder: str, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Responses that cannot be read as a profile at all, kept with their raw
    body instead of stopping the run."""
    return (response_jobs.rejects_report(spark, folder, as_of_year)
            .filter(F.col("reject_reason") == "malformed_response")
            .select("response_id", "fetched_at", "reject_reason", "body"))


# ----------------------------------------------------------- messages

def payload_text_step(spark: SparkSession, folder: str) -> DataFrame:
    """Message values read as text (no UTF-8 validation, never fails)."""
    return read_topic(spark, folder).select("partition", "offset", F.col("value").cast("string").alias("text"))


def expand_record_step(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded wire records as top-level columns, Kafka metadata dropped
    except the arrival position."""
    return decoded(spark, folder).select("partition", "offset", *WIRE_FIELDS)


def parse_timestamps_step(spark: SparkSession, folder: str) -> DataFrame:
    """Registration and birth texts of each message narrowed to calendar
    dates for storage (1 to 3 fraction digits, else null)."""
    return decoded(spark, folder).select(
        "partition", "offset", "registered_date", parse_stored_date("registered_date").alias("registered_day"),
        "dob", parse_stored_date("dob").alias("dob_day"))


def topic_sink_step(spark: SparkSession, folder: str, target: str | None = None, topic: str = PROFILE_TOPIC,
                    as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Publish the valid landed profiles to a topic folder in one batch (null
    key, JSON value) and return the published topic rows. For a Kafka broker
    use ``publish_to_kafka``."""
    root = target or new_run_dir(spark, "topic")
    valid = response_jobs.valid_profiles(spark, folder, as_of_year)
    write_batch(to_topic_rows(encode_values(valid, keep=()), topic, 0), root, 0)
    return read_topic_folder(spark, root)


def publish_to_kafka(values: DataFrame, bootstrap_servers: str, topic: str = PROFILE_TOPIC) -> None:
    """Write a ``value`` column to a Kafka topic (needs the Kafka connector)."""
    (values.select(F.col("value").cast("binary"))
     .write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
     .option("topic", topic).save())


# -------------------------------------------------------- star tables

def _projection(spark: SparkSession, folder: str, table: StarTable) -> DataFrame:
    return star.project(decoded(spark, folder), table)


def table_user_step(spark: SparkSession, folder: str) -> DataFrame:
    """User projection of every decoded message, before any constraint."""
    return _projection(spark, folder, USER)


def table_location_step(spark: SparkSession, folder: str) -> DataFrame:
    """Location projection of every decoded message."""
    return _projection(spark, folder, LOCATION)


def table_contact_step(spark: SparkSession, folder: str) -> DataFrame:
    """Contact projection of every decoded message."""
    return _projection(spark, folder, CONTACT)


def table_login_step(spark: SparkSession, folder: str) -> DataFrame:
    """Login projection of every decoded message."""
    return _projection(spark, folder, LOGIN)


def table_register_step(spark: SparkSession, folder: str) -> DataFrame:
    """Registration projection (dates narrowed) of every decoded message."""
    return _projection(spark, folder, REGISTER)


def table_date_of_birth_step(spark: SparkSession, folder: str) -> DataFrame:
    """Birth-date projection (dates narrowed) of every decoded message."""
    return _projection(spark, folder, DATE_OF_BIRTH)


def enforce_widths_step(spark: SparkSession, folder: str) -> DataFrame:
    """Projected rows rejected because a text is longer than its width."""
    return star.unstorable_rows(decoded(spark, folder)).filter("reason = 'too_wide'").drop("reason")


def enforce_primary_key_step(spark: SparkSession, folder: str) -> DataFrame:
    """Per table and key among rows passing the other constraints: the first
    arrival, how many rows carried the key, whether it was already stored
    and whether the first arrival is added."""
    stored = reduce(DataFrame.unionByName, [
        read_stored(spark, folder, t).select(F.lit(t.name).alias("table_name"), F.col(t.key).alias("key"))
        for t in REPORT_ORDER]).withColumn("_stored", F.lit(True))
    return star.storable_keys(decoded(spark, folder)).join(stored, ["table_name", "key"], "left").select(
        "table_name", "key", F.col("first.partition").alias("first_partition"),
        F.col("first.offset").alias("first_offset"), "rows", F.coalesce("_stored", F.lit(False)).alias("already_stored"),
        F.col("_stored").isNull().alias("added"))


def narrow_to_date_step(spark: SparkSession, folder: str) -> DataFrame:
    """The registration and birth dates as they would be stored."""
    rows = decoded(spark, folder)
    return rows.select("partition", "offset", "registered_id",
                       parse_stored_date("registered_date").alias("registered_date"),
                       "dob_id", parse_stored_date("dob").alias("dob"))


def load_rejects_step(spark: SparkSession, folder: str) -> DataFrame:
    """Every projected topic row that no table will store, per table with its
    reason (``too_wide`` or ``null_key``) and the row as JSON."""
    return star.unstorable_rows(decoded(spark, folder))


def message_outcome_counts_step(spark: SparkSession, folder: str) -> DataFrame:
    """Topic messages per validation outcome when the profile rules are
    applied again on the consumer side (``malformed_response`` for
    undecodable messages)."""
    from starload.operators.quality import message_outcomes
    return (message_outcomes(decoded(spark, folder)).groupBy("outcome")
            .agg(F.count(F.lit(1)).alias("messages")))
