"""Row numbers, running aggregates and medians for data too large to sort in one task.

A plain window sorts each group, or the whole table, in a single task. These operators
range-partition the data, compute within each partition, and combine the per-partition aggregates.
"""

import json
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    from_json,
    greatest,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    zeroifnull,
)

from tallygrove.operators.joins import join_null_safe
from tallygrove.sources.workspace import checkpoint

# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_ROW_BITS = 33


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add consecutive row numbers starting at 1. The result is globally sorted by `order_by`."""
    # Range boundaries are sampled, so checkpoint to give both consumers the same partitions.
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumn("_id", monotonically_increasing_id())
    )
    partition_id = shiftright("_id", _ROW_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    preceding_sizes = (sizes.get(index, 0) for index in range(max(sizes, default=0)))
    offsets_json = json.dumps(list(accumulate(preceding_sizes, initial=1)))
    offset = from_json(lit(offsets_json), "array<bigint>")[partition_id]
    return sorted_df.withColumn(output_col, offset + col("_id") % 2**_ROW_BITS).drop(
        "_id"
    )


def sum_before(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the sum of `value_col` over the preceding rows in each group (0 for the first row)."""
    running_sum = zeroifnull("_carried") + zeroifnull("_local")
    return _with_running_aggregate(df, keys, order_by, value_col, F.sum).select(
        *df.columns, running_sum.alias(output_col)
    )


def median_by(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the exact median of each group, ignoring nulls.

    For an even count, the two middle values are averaged. Spark's `median` holds a group's distinct
    values in one task's memory; this uses cumulative counts, so it scales to groups of any size.
    """
    counts = df.filter(col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    count_below = zeroifnull("_carried") + zeroifnull("_local")
    is_middle = (col("_whole") / 2).between(count_below, count_below + col("count"))
    middle = _with_running_aggregate(counts, keys, [value_col], "count", F.sum).filter(
        is_middle
    )
    return middle.groupBy(*keys).agg(avg(value_col).alias(output_col))


def max_before(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the max of `value_col` over the preceding rows in each group (null for the first row)."""
    running_max = greatest("_carried", "_local")
    return _with_running_aggregate(df, keys, order_by, value_col, F.max).select(
        *df.columns, running_max.alias(output_col)
    )


def _with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    agg_func: Callable[[str], Column],
) -> DataFrame:
    """Add the partial results that make up each group's running aggregate.

    `_carried` covers the preceding partitions, `_local` the preceding rows in the current
    partition, and `_whole` the entire group.
    """

    def agg_preceding(partition_cols: Sequence[str], *order_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        return agg_func(value_col).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    partition_keys = ["_slice", *keys]
    partitioned = checkpoint(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    group_agg = agg_func(value_col).over(Window.partitionBy(*keys))
    partition_aggs = (
        partitioned.groupBy(partition_keys)
        .agg(agg_func(value_col).alias(value_col))
        .select(
            *partition_keys,
            agg_preceding(keys, "_slice").alias("_carried"),
            group_agg.alias("_whole")
        )
    )
    return join_null_safe(
        partitioned.withColumn("_local", agg_preceding(partition_keys, *order_by)),
        partition_aggs,
        partition_keys,
    )
