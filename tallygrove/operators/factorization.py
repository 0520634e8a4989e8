"""Matrix factorization with biases, using alternating least squares (ALS).

MLlib's ALS collects all entries for a key in one task, supports only 32-bit IDs and fits no biases.
Here, each key's normal equations are plain sums, which Spark partially aggregates in every task.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import avg, count, expr, lit, xxhash64

from tallygrove.operators.matrix import SparseMatrix
from tallygrove.sources.workspace import checkpoint


@dataclass(frozen=True)
class Factorization:
    """A fitted model: `value = mean + row bias + column bias + row factors . column factors`.

    `rows` has the row key, the bias `r0` and the factors `r1`, `r2`, ...; `columns` has the column
    key and `c0`, `c1`, ... Entry counts per key are in `row_entries` and `column_entries`.
    """

    mean: float
    rank: int
    rows: DataFrame
    columns: DataFrame

    def estimate(self) -> Column:
        """Return the prediction for a DataFrame joined to `rows` and `columns`. Nulls count as 0."""
        terms = [
            "r0",
            "c0",
            *(f"r{index} * c{index}" for index in range(1, self.rank + 1)),
        ]
        return expr(" + ".join(f"coalesce({term}, 0)" for term in terms)) + self.mean


def factorize(
    entries: DataFrame,
    row: str,
    column: str,
    value: str,
    rank: int = 4,
    penalty: float = 3.0,
    sweeps: int = 4,
) -> Factorization:
    """Fit a bias and `rank` latent factors per key, all regularized by the L2 `penalty`."""
    with SparseMatrix(
        entries.select(row, column, value), row, column, wide=True
    ) as matrix:
        mean = matrix.entries.agg(avg(value)).first()[0] or 0.0
        centered_expr = f"{value} - {mean!r}D"
        initial_bias = expr(f"sum({centered_expr}) / (count(*) + {penalty!r}D)").alias(
            "c0"
        )
        initial_factors = [
            (xxhash64(column, lit(index)) / float(2**64)).alias(f"c{index}")
            for index in range(1, rank + 1)
        ]
        biases_df = matrix.by_column(matrix.entries).agg(initial_bias)

        def fit_factors(
            grouped: GroupedData, prefix: str, fixed_prefix: str
        ) -> DataFrame:
            features = [
                "1D",
                *(f"{fixed_prefix}{index}" for index in range(1, rank + 1)),
            ]
            return _ridge_by_key(
                grouped, features, f"{centered_expr} - {fixed_prefix}0", penalty, prefix
            )

        def fit_rows(column_factors_df: DataFrame, *derived_cols: Column) -> DataFrame:
            joined_df = matrix.join(column_factors_df.drop("n"), column).select(
                "*", *derived_cols
            )
            return fit_factors(matrix.by_row(joined_df), "r", "c")

        def fit_columns(row_factors_df: DataFrame) -> DataFrame:
            return fit_factors(
                matrix.by_column(matrix.join(row_factors_df.drop("n"), row)), "c", "r"
            )

        # Each task derives the initial factors from the key, so only the biases are transferred.
        row_factors_df, column_factors_df = fit_rows(
            biases_df, *initial_factors
        ), biases_df.select("*", *initial_factors)
        for _ in range(sweeps):
            column_factors_df = checkpoint(fit_columns(row_factors_df))
            row_factors_df = fit_rows(column_factors_df)
        row_factors_df = checkpoint(row_factors_df.drop("_part"))
    return Factorization(
        mean,
        rank,
        row_factors_df.withColumnRenamed("n", "row_entries"),
        column_factors_df.withColumnRenamed("n", "column_entries"),
    )


def _ridge_by_key(
    grouped: GroupedData, features: list[str], target: str, penalty: float, prefix: str
) -> DataFrame:
    """Fit a ridge regression per key, with row count `n`. Features and target are SQL strings."""
    num_features = len(features)
    terms = [*features, f"({target})"]
    upper_triangle = [
        (i, j) for i in range(num_features) for j in range(i, num_features + 1)
    ]
    agg_exprs = [
        expr(f"sum({terms[i]} * {terms[j]}) + {penalty * (i == j)!r}D AS a{i}_{j}")
        for i, j in upper_triangle
    ]
    equations_df = grouped.agg(count("*").alias("n"), *agg_exprs)
    passthrough_cols = equations_df.columns[: -len(agg_exprs)]

    # Gaussian elimination, one projection per pivot. The penalty keeps every pivot positive.
    for pivot in range(num_features - 1):
        elimination_exprs = [
            (
                f"a{i}_{j} - a{pivot}_{i} * a{pivot}_{j} / a{pivot}_{pivot} AS a{i}_{j}"
                if i > pivot
                else f"a{i}_{j}"
            )
            for i, j in upper_triangle
        ]
        equations_df = equations_df.selectExpr(*passthrough_cols, *elimination_exprs)
    for i in reversed(range(num_features)):
        solved_terms = "".join(
            f" - a{i}_{j} * {prefix}{j}" for j in range(i + 1, num_features)
        )
        equations_df = equations_df.selectExpr(
            "*", f"(a{i}_{num_features}{solved_terms}) / a{i}_{i} AS {prefix}{i}"
        )
    return equations_df.select(
        *passthrough_cols, *(f"{prefix}{i}" for i in range(num_features))
    )
