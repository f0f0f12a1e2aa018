"""Column expressions shared by the jobs.

Everything here returns a built-in Spark ``Column``: no Python runs per row,
so each expression stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# A decimal number after trimming: optional sign, digits with an optional
# point and fraction (or a point and digits), optional exponent; or the
# special values NaN, Infinity and Inf in any case, optionally signed.
_DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_SPECIAL = r"(?i)[+-]?(nan|inf|infinity)"
_TRIM = r"^\s+|\s+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def number_value(text: str | Column) -> Column:
    """Decimal value of a coordinate text, or null when it is not a number.

    Spark's own cast also accepts forms such as ``1d``, ``1f`` or ``0x1p3``;
    the regular expression guard rejects them so that only plain decimal
    notation counts as a number.
    """
    t = F.regexp_replace(_col(text), _TRIM, "")
    lowered = F.lower(t)
    special = (
        F.when(lowered.rlike(r"^[+-]?nan$"), F.lit(float("nan")))
        .when(lowered.rlike(r"^-inf(inity)?$"), F.lit(float("-inf")))
        .otherwise(F.lit(float("inf")))
    )
    return (
        F.when(t.rlike(f"^{_DECIMAL}$"), t.try_cast("double"))
        .when(t.rlike(f"^{_SPECIAL}$"), special)
    )


def in_range(value: Column, bound: float) -> Column:
    """True when ``value`` lies in [-bound, bound]; NaN and null are not."""
    return value.isNotNull() & ~F.isnan(value) & (value >= -bound) & (value <= bound)


# Registration times as the producer sends them: a literal T and Z, and one
# to six fraction digits.
_REGISTERED_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,6}Z$"
# Stored date columns accept one to three fraction digits only.
_STORED_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,3}Z$"


def parse_registered(text: str | Column) -> Column:
    """Strict parse of a registration time with 1 to 6 fraction digits.

    Returns null unless the text has exactly that shape and names a real
    date and time. ``Z`` is a literal, so the time is read as written.
    """
    t = _col(text)
    return F.when(
        t.rlike(_REGISTERED_SHAPE),
        F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")),
    )


def parse_stored_date(text: str | Column) -> Column:
    """Calendar date of a time text with 1 to 3 fraction digits, else null.

    The date is the one written in the text, whatever the session zone.
    """
    t = _col(text)
    return F.to_date(F.when(
        t.rlike(_STORED_SHAPE),
        F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")),
    ))


def text_key(text: str | Column) -> Column:
    """Stable key of a text: lower-case hex MD5 of its UTF-8 bytes; null stays null."""
    return F.md5(_col(text))


def street_line(number: str | Column, name: str | Column) -> Column:
    """Street number and name joined by a space; null when either is null."""
    return F.concat(_col(number), F.lit(" "), _col(name))


def location_key(street: str | Column, postcode: str | Column) -> Column:
    """Key of a location: hash of the street line, a space and the postcode."""
    return text_key(F.concat(_col(street), F.lit(" "), _col(postcode)))


def char_length(c: str | Column) -> Column:
    """Length in Unicode characters (not bytes)."""
    return F.char_length(_col(c))


def null_safe_differs(a: Column, b: Column) -> Column:
    """True when two values differ, treating null as a value of its own."""
    return ~a.eqNullSafe(b)


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded down."""
    micros = F.unix_micros(end) - F.unix_micros(start)
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")


_MICROS_PER_DAY = 86_400 * 1_000_000
_MICROS_PER_HOUR = 3_600 * 1_000_000


def utc_day(ts: str | Column) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: str | Column) -> Column:
    """The instant truncated to its UTC hour, whatever the session time zone."""
    return F.timestamp_micros(F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_HOUR)) * F.lit(_MICROS_PER_HOUR))


def utc_hour_of_day(ts: str | Column) -> Column:
    """Hour of the UTC day (0-23) of an instant."""
    return F.pmod(F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_HOUR)), F.lit(24)).cast("int")
