"""Conversions between `h:m:s` strings and seconds.

The parsers take the array returned by `split_clock`, so a plan splits each string only once.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    call_function,
    coalesce,
    concat,
    floor,
    format_string,
    get,
    lit,
    regexp_like,
    size,
    split,
    when,
)

from tallygrove.functions.numbers import INTEGER, matches, to_long, weighted_sum
from tallygrove.functions.strings import WHITESPACE, split_literal, strip

# Seconds per hour, minute and second, and each unit's maximum value in a valid time of day.
SECONDS_PER_UNIT = (3600, 60, 1)
MAX_VALUES = {"hour": 23, "minute": 59, "second": 59}


def split_clock(clock: Column | str) -> Column:
    """Split a clock string on colons and strip whitespace from each part."""
    stripped_parts = split(strip(clock), f"[{WHITESPACE}]*+:[{WHITESPACE}]*+")
    is_plain = ~regexp_like(clock, lit("[^0-9:]"))
    return when(is_plain, split_literal(clock, ":")).otherwise(stripped_parts)


def _all_integers(pieces: Column) -> Column:
    return matches(array_join(pieces, ":"), f"{INTEGER}(?::{INTEGER})*+")


def _parse_parts(pieces: Column) -> list[Column]:
    return [to_long(get(pieces, index)) for index in range(len(SECONDS_PER_UNIT))]


def clock_error(pieces: Column) -> Column:
    """Return a validation error code, or null if the parts form a valid time of day.

    Reports the first failed check, in order: `format`, `not_integer`, `hour`, `minute`, `second`.
    """
    error = when(pieces.isNull() | (size(pieces) != len(SECONDS_PER_UNIT)), "format")
    error = error.when(~_all_integers(pieces), "not_integer")
    for value, (unit, max_value) in zip(_parse_parts(pieces), MAX_VALUES.items()):
        # Integers that overflow 64 bits parse to null, so treat null as out of range.
        error = error.when(~coalesce(value, lit(-1)).between(0, max_value), unit)
    return error


def full_seconds(pieces: Column) -> Column:
    """Convert the first three parts to seconds without range checks, ignoring any extra parts."""
    return weighted_sum(_parse_parts(pieces), SECONDS_PER_UNIT)


def partial_seconds(pieces: Column) -> Column:
    """Convert to seconds, defaulting missing parts to zero; null if any part is not an integer."""
    padded = concat(pieces, array(lit("0"), lit("0")))
    return when(_all_integers(pieces), full_seconds(padded))


def format_duration(seconds: Column) -> Column:
    """Format non-negative seconds as `h:mm:ss`. Hours do not wrap at 24."""
    hours = call_function("div", seconds, lit(3600))
    return format_string(
        "%d:%02d:%02d", hours, floor(seconds % 3600 / 60), seconds % 60
    )
