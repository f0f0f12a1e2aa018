"""Built-in column expressions for parsing, keys and checks."""

from starload.functions.columns import (
    char_length,
    in_range,
    location_key,
    null_safe_differs,
    number_value,
    parse_registered,
    parse_stored_date,
    street_line,
    text_key,
    utc_day,
    utc_hour,
    utc_hour_of_day,
    whole_seconds_between,
)

__all__ = [
    "char_length",
    "in_range",
    "location_key",
    "null_safe_differs",
    "number_value",
    "parse_registered",
    "parse_stored_date",
    "street_line",
    "text_key",
    "utc_day",
    "utc_hour",
    "utc_hour_of_day",
    "whole_seconds_between",
]
