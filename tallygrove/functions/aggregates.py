"""Shared aggregate expressions. All of them support partial (map-side) aggregation."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    count,
    count_if,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sqrt,
    when,
)


def fraction_where(condition: Column) -> Column:
    """Return the fraction of a group's rows that satisfy `condition`, treating null as false."""
    return count_if(condition) / count("*")


def stddev_from_sums(n: Column, total: Column, sum_sq: Column) -> Column:
    """Compute the sample standard deviation from a count, sum and sum of squares; null if n < 2."""
    return when(n > 1, sqrt(greatest(sum_sq - total * total / n, lit(0.0)) / (n - 1)))


def distinct_sketch(values: Column | str) -> Column:
    """Build a HyperLogLog sketch with 2**14 registers (about 0.8% standard error)."""
    return hll_sketch_agg(values, 14)


def distinct_estimate(sketches: Column | str) -> Column:
    """Estimate a group's distinct count by merging its `distinct_sketch` values."""
    return hll_sketch_estimate(hll_union_agg(sketches, True))
