"""Grouped aggregations that need more than a single built-in aggregate function."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, collect_list, count, sort_array

from tallygrove.functions.numbers import snap_to_zero
from tallygrove.functions.strings import sort_ignoring_case
from tallygrove.operators.joins import bounded_lookup, lookup


def count_by(
    df: DataFrame, keys: Sequence[str], min_count: int | None = None
) -> DataFrame:
    """Return the row `count` per group, optionally dropping groups below `min_count`."""
    counts_df = df.groupBy(*keys).count()
    return (
        counts_df if min_count is None else counts_df.filter(col("count") >= min_count)
    )


def sorted_set_by(
    df: DataFrame, key: str, value_col: str, output_col: str, ignore_case: bool = False
) -> DataFrame:
    """Collect each key's distinct values into a sorted array, for one-line display in reports.

    Deduplication is case-sensitive; `ignore_case` only affects the sort order. Rows are
    deduplicated by key and value first, so a hot key's task receives each value only once.
    """
    values = collect_list(value_col)
    sorted_values = sort_ignoring_case(values) if ignore_case else sort_array(values)
    return (
        df.select(key, value_col)
        .distinct()
        .groupBy(key)
        .agg(sorted_values.alias(output_col))
    )


def center_by_group(
    df: DataFrame,
    key: str,
    value_col: str,
    mean_col: str,
    residual_col: str,
    bounded: bool = False,
    reference_df: DataFrame | None = None,
) -> DataFrame:
    """Add the group mean (`mean_col`), residual (`residual_col`) and group size (`group_rows`).

    Rows with a null key are dropped. Set `bounded` to join with `bounded_lookup`. If `df` was
    filtered or derived from another table, pass it as `reference_df` to use its group statistics.
    """
    has_key = col(key).isNotNull()
    grouped = (
        (df if reference_df is None else reference_df).filter(has_key).groupBy(key)
    )
    means_df = grouped.agg(
        avg(value_col).alias(mean_col), count("*").alias("group_rows")
    )
    join_fn = bounded_lookup if bounded else lookup
    joined_df = join_fn(df.filter(has_key), means_df, [key], size="group_rows")
    return joined_df.withColumn(
        residual_col, snap_to_zero(col(value_col) - col(mean_col))
    )
