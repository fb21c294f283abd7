"""Strict parsers for string columns. Values that do not match the expected format become null."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    substring,
    translate,
    upper,
    when,
)

# (?U) makes \s match Unicode whitespace, including non-breaking spaces.
_PADDED_PATTERN = r"(?U)^\s*+({})\s*+$"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_TIMESTAMP_PATTERN = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]++)?"
)


def trim_whitespace(text: Column) -> Column:
    """Strip all leading and trailing whitespace; Spark's ``trim`` only removes spaces."""
    return regexp_extract(text, r"(?Us)\S(?:.*\S)?", 0)


def empty_to_null(text: Column) -> Column:
    return nullif(text, lit(""))


def lower_case(name: str) -> Column:
    return _translate_ascii_case(name, ascii_uppercase, ascii_lowercase).otherwise(
        lower(name)
    )


def upper_case(name: str) -> Column:
    return _translate_ascii_case(name, ascii_lowercase, ascii_uppercase).otherwise(
        upper(name)
    )


def _translate_ascii_case(name: str, from_chars: str, to_chars: str) -> Column:
    """Convert the case of ASCII-only values with ``translate``; return null for other values.

    This avoids Spark's case mapping, which takes seconds to initialize on each executor.
    """
    return when(
        octet_length(name) == length(name), translate(name, from_chars, to_chars)
    )


def matches(text: Column, pattern: str, group: int = 1) -> Column:
    """Return an array with the given capture group of every match of ``pattern``."""
    return regexp_extract_all(text, lit(pattern), group)


def words(text: Column) -> Column:
    return matches(text, r"(?U)\S++", 0)


def plain_decimal(text: Column) -> Column:
    """Parse a plain decimal like ``-66.75``. A bare cast would also accept ``NaN`` and ``25f``."""
    return regexp_extract(text, _PADDED_PATTERN.format(_DECIMAL_PATTERN), 1).try_cast(
        "double"
    )


def extract_time_text(text: Column) -> Column:
    """Return the trimmed value if formatted like ``2020-03-14 09:26:53.58``, else ``""``."""
    return regexp_extract(text, _PADDED_PATTERN.format(_TIMESTAMP_PATTERN), 1)


def parse_time(checked: Column) -> Column:
    """Parse an :func:`extract_time_text` result to whole seconds; invalid dates become null."""
    return substring(checked, 1, 19).try_cast("timestamp_ntz")


def time_digits(checked: Column) -> Column:
    """Return the digits of an :func:`extract_time_text` result, including fractional seconds."""
    return translate(checked, "- :.", "")
