"""Strict number and date parsers, and arithmetic that returns null instead of raising.

Spark's casts are too permissive for data feeds (`1d`, `0x1p3`, `NaN`, `2021-1`), so every parser
validates the format first. Input must already be stripped of whitespace.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    try_add,
    try_multiply,
    when,
)

INTEGER = r"[+-]?[0-9]++"
DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
ISO_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

EPSILON = 1e-9


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches the regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def to_double(text: Column) -> Column:
    """Parse a finite ASCII decimal with optional sign and exponent; null if invalid."""
    value = text.try_cast("double")
    return when(matches(text, DECIMAL) & (F.abs(value) < float("inf")), value)


def to_long(text: Column) -> Column:
    """Parse an optionally signed ASCII integer; null if it is invalid or overflows 64 bits."""
    return when(matches(text, INTEGER), text.try_cast("bigint"))


def to_whole_number(text: Column) -> Column:
    """Parse like `to_long`, but allow a trailing `.0`, `.00` etc., as in spreadsheet IDs."""
    return to_long(regexp_replace(text, r"\.0++\z", ""))


def to_date(text: Column) -> Column:
    """Parse a `yyyy-mm-dd` calendar date; null if invalid."""
    return when(matches(text, ISO_DATE), text.try_cast("date"))


def first_number(text: Column | str, pattern: str) -> Column:
    """Extract capture group 1 of the first match as a 32-bit integer, or null."""
    # A failed cast costs ten times as much as the regex search, so null out empty captures first.
    return nullif(regexp_extract(text, pattern, 1), lit("")).try_cast("int")


def weighted_sum(values: Sequence[Column], weights: Sequence[int]) -> Column:
    """Compute the dot product, truncated to the shorter input; null on a null value or overflow."""
    terms = [try_multiply(value, lit(weight)) for value, weight in zip(values, weights)]
    return reduce(try_add, terms)


def snap_to_zero(value: Column) -> Column:
    """Zero out values within `EPSILON` of zero so floating-point error can't affect sign checks."""
    return when(F.abs(value) <= EPSILON, 0.0).otherwise(value)


def round_for_comparison(value: Column | str) -> Column:
    """Round to nine decimal places so comparisons don't depend on summation order."""
    return F.round(value, 9)
