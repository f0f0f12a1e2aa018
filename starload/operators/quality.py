"""Profile quality rules.

The rules run in a fixed order and the first failure names the reject
reason. They are column expressions over the whole DataFrame, so one pass
classifies every profile; valid rows and rejects are two filters of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from starload.functions import in_range, number_value
from starload.operators.fence import fence
from starload.schemas import REQUIRED_FIELDS

# Reject reasons in rule order; the first that applies wins.
REJECT_REASONS: tuple[str, ...] = (
    "malformed_response",
    "bad_registered_date",
    "missing_field",
    "invalid_age",
    "bad_coordinates",
    "invalid_coordinates",
    "invalid_email",
)


def missing_fields(fields: tuple[str, ...] = REQUIRED_FIELDS) -> Column:
    """Names of the null fields, in the given order. Empty strings are not null."""
    return F.array_compact(F.array(*[F.when(F.col(f).isNull(), F.lit(f)) for f in fields]))


def coordinate_result(lat_text: Column, lon_text: Column) -> Column:
    """``ok``, ``bad_coordinates`` (not a number) or ``invalid_coordinates``
    (NaN or out of range); latitude is checked before longitude."""
    lat, lon = number_value(lat_text), number_value(lon_text)
    return (F.when(lat.isNull(), F.lit("bad_coordinates"))
            .when(~in_range(lat, 90.0), F.lit("invalid_coordinates"))
            .when(lon.isNull(), F.lit("bad_coordinates"))
            .when(~in_range(lon, 180.0), F.lit("invalid_coordinates"))
            .otherwise(F.lit("ok")))


def check_coordinates(flat: DataFrame) -> DataFrame:
    return flat.select(
        "response_id",
        number_value("coordinates_latitude").alias("latitude"),
        number_value("coordinates_longitude").alias("longitude"),
        coordinate_result(F.col("coordinates_latitude"), F.col("coordinates_longitude")).alias("result"),
    )


def check_not_null(flat: DataFrame) -> DataFrame:
    return (flat.select("response_id", missing_fields().alias("missing_fields"))
            .withColumn("complete", F.size("missing_fields") == 0))


def with_reject_reason(flat: DataFrame) -> DataFrame:
    """Add ``reject_reason`` (null when valid) and ``missing_fields`` (the null
    field names when the reason is ``missing_field``, else empty).

    ``flat`` is the output of ``profile_fields``: it carries the helper
    columns ``_malformed`` and ``_registered_at``. The null-field list and
    the parsed coordinates are computed once, behind a fence, and the rule
    chain reads them; a later filter on the reason cannot pull the chain
    back into the scan.
    """
    parts = fence(flat.select(
        "*",
        missing_fields().alias("_missing"),
        number_value("coordinates_latitude").alias("_lat"),
        number_value("coordinates_longitude").alias("_lon"),
    ))
    lat, lon = F.col("_lat"), F.col("_lon")
    coords = (F.when(lat.isNull(), F.lit("bad_coordinates"))
              .when(~in_range(lat, 90.0), F.lit("invalid_coordinates"))
              .when(lon.isNull(), F.lit("bad_coordinates"))
              .when(~in_range(lon, 180.0), F.lit("invalid_coordinates")))
    reason = (F.when(F.col("_malformed"), F.lit("malformed_response"))
              .when(F.col("_registered_at").isNull(), F.lit("bad_registered_date"))
              .when(F.size("_missing") > 0, F.lit("missing_field"))
              .when(F.col("age") < 0, F.lit("invalid_age"))
              .when(coords.isNotNull(), coords)
              .when(~F.col("email").contains("@"), F.lit("invalid_email")))
    checked = fence(parts.withColumn("reject_reason", reason))
    return (checked
            .withColumn("missing_fields",
                        F.when(F.col("reject_reason") == "missing_field", F.col("_missing"))
                        .otherwise(F.array().cast("array<string>")))
            .drop("_missing", "_lat", "_lon"))


def validate_profiles(fields: DataFrame) -> DataFrame:
    """Outcome of every response: ``response_id, fetched_at, body, user_id,
    reject_reason, missing_fields``.

    ``fields`` is ``profile_fields(responses)``, which keeps responses without
    a first profile object; those are ``malformed_response``.
    """
    return with_reject_reason(fields).select(
        "response_id", "fetched_at", "body", "user_id", "reject_reason", "missing_fields")


def message_outcomes(decoded: DataFrame) -> DataFrame:
    """Validation outcome of each decoded wire record under the profile rules.

    An undecodable message is ``malformed_response``; otherwise the rules run
    in their usual order on the decoded fields. ``valid`` when none applies.
    """
    from starload.functions import parse_registered
    checked = with_reject_reason(decoded.withColumn("_malformed", F.col("corrupt"))
                                 .withColumn("_registered_at", parse_registered(F.col("registered_date"))))
    return checked.withColumn("outcome", F.coalesce("reject_reason", F.lit("valid"))).drop(
        "_malformed", "_registered_at")
