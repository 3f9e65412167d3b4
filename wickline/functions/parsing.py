"""Strict parsing of strings into typed values.

A plain cast is too permissive for validation: it accepts ``NaN``, ``1d`` or a bare year. These
parsers check the format first and return null for malformed input instead of raising an error.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"T\d\d:\d\d:\d\d(?:\.\d{1,7})?Z"
_DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_INTEGER_PATTERN = r"[+-]?\d++"
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def _null_unless_matches(text: Column, pattern: str) -> Column:
    return F.when(text.rlike(rf"\A{pattern}\z"), text)


def parse_timestamp(text: Column) -> Column:
    """Parse a UTC timestamp like ``2026-03-09T08:00:00.1070000Z``, truncating to microseconds."""
    return _null_unless_matches(text, _DATE_PATTERN + _TIME_PATTERN).try_cast(
        "timestamp"
    )


def parse_instant_or_date(text: Column) -> Column:
    """Like ``parse_timestamp``, but also parse a date-only string as midnight UTC."""
    midnight = F.concat(
        _null_unless_matches(text, _DATE_PATTERN), F.lit("T00:00:00Z")
    ).try_cast("timestamp")
    return F.coalesce(parse_timestamp(text), midnight)


def null_if_infinite(value: Column) -> Column:
    """Return ``value``, or null if it overflowed to infinity."""
    return F.when(F.abs(value) < float("inf"), value)


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number, with an optional exponent, as a double."""
    return F.when(
        text.rlike(rf"\A{_DECIMAL_PATTERN}\z"),
        null_if_infinite(text.try_cast("double")),
    )


def parse_whole(text: Column) -> Column:
    """Parse an integer that fits in 64 bits."""
    return _null_unless_matches(text, _INTEGER_PATTERN).try_cast("long")


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into unquoted fields, or return null if its quoting is malformed."""
    terminated_line = F.concat(line, F.lit(","))
    fields = F.regexp_extract_all(terminated_line, F.lit(f"({_CSV_FIELD_PATTERN}),"), 1)
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        terminated_line.rlike(rf"\A(?:{_CSV_FIELD_PATTERN},)++\z"),
        F.transform(fields, _unquote),
    )
