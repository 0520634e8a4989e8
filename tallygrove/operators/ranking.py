"""Top-N and argmax selection, globally or per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, max_by, row_number, struct

from tallygrove.operators.joins import lookup
from tallygrove.operators.records import all_present


def top_k(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the top `k` rows with a 1-based rank `rk`. Each task emits only its local top `k`."""
    top_rows = df.orderBy(*order_by).limit(k)
    return top_rows.withColumn("rk", row_number().over(Window.orderBy(*order_by)))


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top `n` rows per group with a 1-based rank `rk`. Ties beyond `n` are dropped.

    For `n` up to 1,000 Spark applies the limit before the shuffle too, so a hot group receives at
    most `n` rows from each task.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rk", rank).filter(col("rk") <= n)


def argmax_row(df: DataFrame, value_col: str, *tiebreakers: Column | str) -> DataFrame:
    """Return the single row with the highest non-null `value_col`, or no rows if there is none."""
    return (
        df.filter(col(value_col).isNotNull())
        .orderBy(desc(value_col), *tiebreakers)
        .limit(1)
    )


def greatest_per_key(
    df: DataFrame, keys: Sequence[str], *precedence: Column | str
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest `precedence`. Nulls rank lowest."""
    value_cols = [name for name in df.columns if name not in keys]
    max_row = max_by(struct(*value_cols), struct(*precedence))
    return df.groupBy(*keys).agg(max_row.alias("_row")).select(*keys, "_row.*")


def rows_at_group_max(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return all rows tied for the highest `value_col` in their group.

    `n_tied` is the number of tied rows and `n_rows` the group size. Null-key rows are dropped.
    """
    df = df.filter(all_present(*keys))
    maxima = (
        df.groupBy(*keys, value_col)
        .count()
        .groupBy(*keys)
        .agg(
            F.max(value_col).alias("_max"),
            max_by("count", value_col).alias("n_tied"),
            F.sum("count").alias("n_rows"),
        )
    )
    joined = lookup(df, maxima, keys, size="n_rows")
    return joined.filter(col(value_col) == col("_max")).drop("_max")
