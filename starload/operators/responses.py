"""Landed API responses: scanning, first-profile extraction and flattening.

A response body is parsed once into a Spark VARIANT value. Every leaf of the
first profile is then read with a typed path lookup, which lets the jobs tell
a JSON string from a number, an object or a JSON null without any Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from starload.functions import location_key, parse_registered, street_line, text_key
from starload.schemas import WIRE_FIELDS

# Leaves of a profile that become wire fields, with their JSON paths inside
# the first element of ``results``.
PROFILE_LEAVES: dict[str, str] = {
    "gender": "$.gender",
    "nat": "$.nat",
    "email": "$.email",
    "phone": "$.phone",
    "cell": "$.cell",
    "street_number": "$.location.street.number",
    "street_name": "$.location.street.name",
    "city": "$.location.city",
    "state": "$.location.state",
    "country": "$.location.country",
    "postcode": "$.location.postcode",
    "latitude": "$.location.coordinates.latitude",
    "longitude": "$.location.coordinates.longitude",
    "uuid": "$.login.uuid",
    "username": "$.login.username",
    "password": "$.login.password",
    "salt": "$.login.salt",
    "md5": "$.login.md5",
    "sha1": "$.login.sha1",
    "sha256": "$.login.sha256",
    "dob_date": "$.dob.date",
    "dob_age": "$.dob.age",
    "registered_date": "$.registered.date",
}

INT32_MIN, INT32_MAX = -(2 ** 31), 2 ** 31 - 1


def _variant_type(v: Column) -> Column:
    """Type name of a variant value (``STRING``, ``BIGINT``, ``OBJECT<...>``,
    ``VOID`` for JSON null); null when the value is absent."""
    return F.schema_of_variant(v)


def _is_container(type_name: Column) -> Column:
    return type_name.startswith("OBJECT") | type_name.startswith("ARRAY")


def parse_documents(responses: DataFrame) -> DataFrame:
    """Add ``doc`` (the parsed body, null unless it is JSON) and ``is_object``."""
    # Objects may repeat a key; the last value counts.
    responses.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    doc = F.try_parse_json(F.col("body"))
    return (responses
            .withColumn("doc", doc)
            .withColumn("is_object", F.col("doc").isNotNull() & F.col("body").rlike(r"^\s*\{")))


def scan_responses(responses: DataFrame) -> DataFrame:
    """Per response: whether the body is a JSON object, how many profiles its
    ``results`` array holds and the top-level ``error`` text, if any."""
    parsed = parse_documents(responses)
    results = F.try_variant_get(F.col("doc"), "$.results", "array<variant>")
    error_v = F.try_variant_get(F.col("doc"), "$.error", "variant")
    obj = F.col("is_object")
    return parsed.select(
        "response_id",
        "fetched_at",
        obj.alias("parsed"),
        F.when(obj, F.size(results)).cast("int").alias("result_count"),
        F.when(obj & (_variant_type(error_v) == "STRING"),
               F.try_variant_get(F.col("doc"), "$.error", "string")).alias("error"),
    )


def _is_object(v: Column) -> Column:
    """True when a variant holds a JSON object: only objects cast to a struct.
    Much cheaper than building the value's schema."""
    return F.coalesce(F.try_variant_get(v, "$", "struct<>").isNotNull(), F.lit(False))


def with_first_result(responses: DataFrame) -> DataFrame:
    """Add ``result_count``, ``first`` (results[0] as a variant, null when
    there is no first element) and ``first_is_object``. Later elements are
    never looked at again."""
    parsed = parse_documents(responses)
    results = F.try_variant_get(F.col("doc"), "$.results", "array<variant>")
    return (parsed
            .withColumn("result_count", F.when(F.col("is_object"), F.size(results)).cast("int"))
            .withColumn("first", F.when(F.col("is_object"),
                                        F.try_variant_get(F.col("doc"), "$.results[0]", "variant")))
            .withColumn("first_is_object", _is_object(F.col("first"))))


def first_result(responses: DataFrame) -> DataFrame:
    """One row per response whose ``results`` array has a first element."""
    df = with_first_result(responses).filter(F.col("result_count") >= 1)
    uuid = F.when(F.col("first_is_object"), F.try_variant_get(F.col("first"), "$.login.uuid", "string"))
    return df.select(
        "response_id",
        "result_count",
        uuid.alias("uuid"),
        (F.col("result_count") - 1).cast("int").alias("dropped"),
    )


def _leaf_columns() -> list[Column]:
    cols = []
    for name, path in PROFILE_LEAVES.items():
        v = F.try_variant_get(F.col("first"), path, "variant")
        cols.append(_variant_type(v).alias(f"_t_{name}"))
        if name == "dob_age":
            cols.append(F.try_variant_get(F.col("first"), path, "bigint").alias(f"_v_{name}"))
        else:
            cols.append(F.try_variant_get(F.col("first"), path, "string").alias(f"_v_{name}"))
    return cols


def profile_fields(responses: DataFrame, as_of_year: int) -> DataFrame:
    """The 28 wire fields of every response's first profile, in one pass.

    Keeps every response. Helper columns drive validation: ``_flattened``
    (results[0] is a JSON object), ``_malformed`` (not flattened, a leaf holds
    an object or array, or age is not a 32-bit integer) and
    ``_registered_at`` (the strictly parsed registration time).
    """
    df = with_first_result(responses)
    df = df.select("response_id", "fetched_at", "body",
                   F.col("first_is_object").alias("_flattened"),
                   *_leaf_columns())

    def v(name: str) -> Column:
        return F.col(f"_v_{name}")

    age_type = F.col("_t_dob_age")
    age_is_int32 = (age_type == "BIGINT") & v("dob_age").between(INT32_MIN, INT32_MAX)
    age_malformed = age_type.isNotNull() & (age_type != "VOID") & ~age_is_int32
    leaf_malformed = F.lit(False)
    for name in PROFILE_LEAVES:
        leaf_malformed = leaf_malformed | F.coalesce(_is_container(F.col(f"_t_{name}")), F.lit(False))

    registered_at = parse_registered(v("registered_date"))
    street = street_line(v("street_number"), v("street_name"))
    fields = {
        "user_id": v("uuid"),
        "dob_id": text_key(v("dob_date")),
        "registered_id": text_key(v("registered_date")),
        "location_id": location_key(street, v("postcode")),
        "login_id": v("uuid"),
        "contact_id": text_key(v("phone")),
        "gender": v("gender"),
        "nationality": v("nat"),
        "street": street,
        "city": v("city"),
        "state": v("state"),
        "country": v("country"),
        "postcode": v("postcode"),
        "coordinates_latitude": v("latitude"),
        "coordinates_longitude": v("longitude"),
        "phone": v("phone"),
        "cell": v("cell"),
        "email": v("email"),
        "username": v("username"),
        "password": v("password"),
        "salt": v("salt"),
        "md5": v("md5"),
        "sha1": v("sha1"),
        "sha256": v("sha256"),
        "registered_date": v("registered_date"),
        "years_since_registration": (F.lit(as_of_year) - F.year(registered_at)).cast("int"),
        "dob": v("dob_date"),
        "age": F.when(age_is_int32, v("dob_age")).cast("int"),
    }
    return df.select(
        "response_id", "fetched_at", "body",
        *[fields[f].alias(f) for f in WIRE_FIELDS],
        "_flattened",
        (~F.col("_flattened") | leaf_malformed | age_malformed).alias("_malformed"),
        registered_at.alias("_registered_at"),
    )


def flatten_profiles(responses: DataFrame, as_of_year: int) -> DataFrame:
    """One row per response whose first result is a JSON object: its 28 wire
    fields (plus the helper columns of ``profile_fields``)."""
    return profile_fields(responses, as_of_year).filter(F.col("_flattened"))


def wire_columns(df: DataFrame, leading: tuple[str, ...] = ("response_id",)) -> DataFrame:
    """Keep only the leading columns and the 28 wire fields, in wire order."""
    return df.select(*leading, *WIRE_FIELDS)
