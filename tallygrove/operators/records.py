"""Positional parsing of delimited records with a variable number of fields."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, get, inline, size, struct

from tallygrove.functions.numbers import to_double
from tallygrove.functions.strings import split_literal, strip


def with_columns_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like `withColumns`, without re-evaluating expensive expressions in later filters.

    Catalyst inlines a projected expression into every filter that it pushes below the projection.
    A single-row generator blocks that pushdown without breaking whole-stage code generation.
    """
    record = struct(*(column.alias(name) for name, column in columns.items()))
    passthrough_cols = [name for name in df.columns if name not in columns]
    return df.select(*passthrough_cols, inline(array(record)))


def split_records(lines: DataFrame, separator: str) -> DataFrame:
    """Split `line` on `separator` into a `fields` array. Quotes get no special handling."""
    return with_columns_once(lines, fields=split_literal("line", separator))


def field(position: int) -> Column:
    """Return the stripped field at a 0-based position, or null if the record is too short."""
    return strip(get("fields", position))


def select_fields(records: DataFrame, positions: Mapping[str, int]) -> DataFrame:
    """Add a named column for each field position."""
    return records.withColumns(
        {name: field(position) for name, position in positions.items()}
    )


def require_width(records: DataFrame, min_fields: int) -> DataFrame:
    """Keep the records that have at least `min_fields` fields."""
    return records.filter(size("fields") >= min_fields)


def drop_blank(df: DataFrame, *col_names: str) -> DataFrame:
    """Drop rows where any of the given columns is null or empty."""
    for name in col_names:
        df = df.filter(col(name) != "")
    return df


def keep_numeric(df: DataFrame, col_name: str) -> DataFrame:
    """Parse a string column as a double and drop the rows that fail to parse."""
    return with_columns_once(df, **{col_name: to_double(col(col_name))}).filter(
        col(col_name).isNotNull()
    )


def all_present(*col_names: str) -> Column:
    """Test that all given columns are non-null. Unlike `dropna`, this pushes down to Parquet."""
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in col_names))
