"""Strict and lenient conversion of clock string columns to seconds."""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, format_string, raise_error, when

from tallygrove.functions.clock import (
    clock_error,
    split_clock,
    full_seconds,
    partial_seconds,
)
from tallygrove.operators.records import with_columns_once


def clock_seconds(
    df: DataFrame, clock_col: str = "clock", on_error: Literal["flag", "raise"] = "flag"
) -> DataFrame:
    """Add `seconds` since midnight, or a validation `error` if the time of day is invalid.

    With `on_error="raise"`, an invalid string fails the job instead.
    """
    if on_error not in ("flag", "raise"):
        raise ValueError(f"on_error must be 'flag' or 'raise', not {on_error!r}")
    parts = col("_pieces")
    error = clock_error(parts)
    if on_error == "raise":
        message = format_string("Invalid clock '%s': %s", clock_col, error)
        error = when(error.isNotNull(), raise_error(message)).cast("string")
    return (
        with_columns_once(df, _pieces=split_clock(clock_col))
        .withColumn("error", error)
        .withColumn("seconds", when(col("error").isNull(), full_seconds(parts)))
        .select(*df.columns, "seconds", "error")
    )


def duration_seconds(
    df: DataFrame,
    clock_col: str = "clock",
    allow_partial: bool = True,
    name: str = "seconds",
) -> DataFrame:
    """Add the duration in seconds (null if unparseable). With no range check, `131:05:09` is valid.

    With `allow_partial`, `2:30` is two and a half hours but every part must be an integer.
    Without it, three parts are required and any extra parts are ignored.
    """
    to_seconds = partial_seconds if allow_partial else full_seconds
    split_df = with_columns_once(df, _pieces=split_clock(clock_col))
    return split_df.select(*df.columns, to_seconds(col("_pieces")).alias(name))


def with_duration_variants(df: DataFrame, clock_col: str = "clock") -> DataFrame:
    """Add `seconds_partial` and `seconds_full`, one for each parsing mode of `duration_seconds`."""
    partial_df = duration_seconds(
        df, clock_col, allow_partial=True, name="seconds_partial"
    )
    return duration_seconds(
        partial_df, clock_col, allow_partial=False, name="seconds_full"
    )
