"""Strict parsing of numbers and dates from strings. Invalid values parse to null, never raise."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    nullif,
    octet_length,
    regexp_extract,
    substring,
    when,
)

_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_DECIMAL_PATTERN = r"\A *([+-]?[0-9]+)(?:\.[0-9]+)? *\z"
_DATE_PATTERN = r"((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2})"
_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def is_integer(text: Column) -> Column:
    """Check whether the text is an integer that fits in 64 bits."""
    return text.rlike(_INTEGER_PATTERN) & text.try_cast("bigint").isNotNull()


def is_decimal(text: Column) -> Column:
    """Check whether the text is digits with an optional sign, fraction and surrounding spaces."""
    return text.rlike(_DECIMAL_PATTERN)


def extract_integer_part(text: Column | str) -> Column:
    """Return the integer part of a decimal, truncating before the cast to avoid rounding up."""
    # Fast path: nearly every rating is a single character and needs no regex.
    is_single_byte = octet_length(text) == 1
    digits = when(is_single_byte, substring(text, 1, 1)).otherwise(
        _extract_or_null(text, _DECIMAL_PATTERN)
    )
    return digits.try_cast("double")


def calendar_day(text: Column | str) -> Column:
    """Parse a valid date in the exact format ``yyyy-MM-dd``."""
    return _extract_or_null(text, rf"\A{_DATE_PATTERN}\z").try_cast("date")


def timestamp_day(text: Column | str) -> Column:
    """Extract the date from a valid timestamp in the exact format ``yyyy-MM-dd HH:mm:ss``.

    The text is never cast to a timestamp, so the result does not depend on the session time zone.
    """
    return _extract_or_null(text, rf"\A{_DATE_PATTERN} {_TIME_PATTERN}\z").try_cast(
        "date"
    )


def _extract_or_null(text: Column | str, pattern: str) -> Column:
    return nullif(regexp_extract(text, pattern, 1), lit(""))
