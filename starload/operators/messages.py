"""Message codec: topic values (UTF-8 JSON bytes) to and from wire records.

Decoding parses each value once, with the fixed 28-field schema in
permissive mode: a value that is not a JSON object, or whose integer fields
hold anything but 32-bit JSON integers, is kept as a row and flagged
``corrupt``. The parse sits inside a generator (``inline``) so that filters
pushed down from later steps cannot duplicate it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F, types as T

from starload.schemas import CORRUPT_COLUMN, WIRE_FIELDS, WIRE_SCHEMA

_DECODE_SCHEMA = T.StructType(WIRE_SCHEMA.fields + [T.StructField(CORRUPT_COLUMN, T.StringType())])


def decode_values(messages: DataFrame, keep: tuple[str, ...] = ("partition", "offset", "timestamp")) -> DataFrame:
    """Decode ``value`` into the wire fields.

    Returns the ``keep`` columns, the 28 wire fields and ``corrupt``. A null
    or empty value gives null fields and ``corrupt`` false.
    """
    parsed = F.from_json(F.col("value").cast("string"), _DECODE_SCHEMA,
                         {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_COLUMN})
    empty = F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in _DECODE_SCHEMA.fields])
    record = F.coalesce(parsed, empty)
    decoded = messages.select(*keep, F.inline(F.array(record)))
    return decoded.select(
        *keep,
        *WIRE_FIELDS,
        F.col(CORRUPT_COLUMN).isNotNull().alias("corrupt"),
    )


def encode_values(records: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Serialise the wire fields of each row as a UTF-8 JSON object.

    Null fields are omitted, which decodes back to null. Text stays raw
    UTF-8; the JSON writer escapes only what JSON requires.
    """
    value = F.to_json(F.struct(*WIRE_FIELDS)).cast("binary")
    return records.select(*keep, value.alias("value"))
