"""Strict parsing of individual CSV lines.

Spark's CSV reader repairs stray quotes and pads short rows. Loads that quarantine malformed
lines need to detect those errors, so they split the raw line instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    when,
)

from tallygrove.functions.numbers import matches

# Possessive quantifiers keep matching linear and avoid stack overflows on very long lines.
_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'


def csv_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the line is malformed.

    A valid field either contains no quotes or is fully quoted with inner quotes doubled.
    """
    well_formed = matches(line, f"(?:{_FIELD})(?:,(?:{_FIELD}))*+")
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD}),"), 1)
    return when(~line.contains('"'), split(line, ",")).when(well_formed, raw_fields)


def unquote(field: Column) -> Column:
    """Remove the enclosing quotes from a `csv_fields` element and unescape doubled quotes."""
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
