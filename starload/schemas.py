"""Declarations shared by every job: the wire record, the six star tables and
the landed topic layout.

Each star table is declared once (name, key, columns, types, widths); the
projections, the DDL and the width checks are all derived from these
declarations, so the job logic works unchanged on other table layouts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The 28 fields of a flat profile record, in the order the producer builds
# them. This is also the order used when null fields are listed.
WIRE_FIELDS: tuple[str, ...] = (
    "user_id", "dob_id", "registered_id", "location_id", "login_id", "contact_id",
    "gender", "nationality",
    "street", "city", "state", "country", "postcode",
    "coordinates_latitude", "coordinates_longitude",
    "phone", "cell", "email",
    "username", "password", "salt", "md5", "sha1", "sha256",
    "registered_date", "years_since_registration",
    "dob", "age",
)

# Wire fields carried as 32-bit integers; every other wire field is text.
INT_FIELDS: frozenset[str] = frozenset({"years_since_registration", "age"})

# Keys derived by hashing other fields. They are left out of null checks.
HASHED_KEYS: frozenset[str] = frozenset({"dob_id", "registered_id", "location_id", "contact_id"})

# Fields that must be present for a profile to be valid, in wire order.
REQUIRED_FIELDS: tuple[str, ...] = tuple(f for f in WIRE_FIELDS if f not in HASHED_KEYS)

WIRE_SCHEMA = T.StructType(
    [T.StructField(f, T.IntegerType() if f in INT_FIELDS else T.StringType()) for f in WIRE_FIELDS]
)

CORRUPT_COLUMN = "_corrupt_record"

# Columns of a message topic as a Kafka source exposes them; the landed topic
# folder has exactly these columns.
TOPIC_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

RESPONSE_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

PROFILE_TOPIC = "profiles_created"

# Order that decides which message is first (or last) for a key.
ARRIVAL_ORDER: tuple[str, ...] = ("timestamp", "partition", "offset")


@dataclass(frozen=True)
class Column:
    name: str
    kind: str = "string"          # "string", "date" or "int"
    width: int | None = 255        # characters; None for non-text columns

    @property
    def spark_type(self) -> T.DataType:
        return {"string": T.StringType(), "date": T.DateType(), "int": T.IntegerType()}[self.kind]

    @property
    def ddl_type(self) -> str:
        if self.kind == "string":
            return f"VARCHAR({self.width})"
        return {"date": "DATE", "int": "INT"}[self.kind]


@dataclass(frozen=True)
class StarTable:
    name: str                      # short name: user, location, ...
    columns: tuple[Column, ...]

    @property
    def key(self) -> str:
        return self.columns[0].name

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def text_columns(self) -> list[Column]:
        return [c for c in self.columns if c.kind == "string"]

    @property
    def stored_name(self) -> str:
        """Name of the stored warehouse table."""
        return f"dw_{self.name}"

    @property
    def spark_schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.spark_type) for c in self.columns])


def _s(name: str, width: int = 255) -> Column:
    return Column(name, "string", width)


# Declared warehouse tables: first column is the primary key, numbers are
# VARCHAR widths in characters.
USER = StarTable("user", (
    _s("user_id", 36), _s("dob_id"), _s("registered_id"), _s("location_id"),
    _s("login_id", 36), _s("contact_id"), _s("gender", 10), _s("nationality", 50),
))
LOCATION = StarTable("location", (
    _s("location_id"), _s("street"), _s("city"), _s("state"), _s("country"),
    _s("postcode", 50), _s("coordinates_latitude"), _s("coordinates_longitude"),
))
CONTACT = StarTable("contact", (_s("contact_id"), _s("phone", 20), _s("cell", 20), _s("email")))
LOGIN = StarTable("login", (
    _s("login_id", 36), _s("username"), _s("password"), _s("salt"),
    _s("md5"), _s("sha1"), _s("sha256"),
))
REGISTER = StarTable("register", (
    _s("registered_id"), Column("registered_date", "date", None),
    Column("years_since_registration", "int", None),
))
DATE_OF_BIRTH = StarTable("date_of_birth", (
    _s("dob_id"), Column("dob", "date", None), Column("age", "int", None),
))

# Dimension tables first: when a load writes tables in this order the user
# row is written after the rows it points to.
DIMENSIONS: tuple[StarTable, ...] = (LOCATION, CONTACT, LOGIN, REGISTER, DATE_OF_BIRTH)
STAR_TABLES: tuple[StarTable, ...] = (USER,) + DIMENSIONS
# Reporting order used by per-table summaries.
REPORT_ORDER: tuple[StarTable, ...] = (USER, LOCATION, CONTACT, LOGIN, REGISTER, DATE_OF_BIRTH)
TABLES_BY_NAME = {t.name: t for t in STAR_TABLES}

# How each user reference column maps to its dimension table, with the name
# used for it in reports.
USER_REFERENCES: tuple[tuple[str, str, StarTable], ...] = (
    ("dob", "dob_id", DATE_OF_BIRTH),
    ("registered", "registered_id", REGISTER),
    ("location", "location_id", LOCATION),
    ("login", "login_id", LOGIN),
    ("contact", "contact_id", CONTACT),
)
