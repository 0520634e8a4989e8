"""Krylov solvers for vectors stored as DataFrames with one row per key.

The caller supplies the matrix as a function that maps a vector (`key`, `value`) to rows (`key`,
`term`) whose sum per key is the matrix-vector product. Each iteration runs one such product and one
checkpoint, and only a few dot products are collected to the driver.
"""

import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    max_by,
    signum,
    sqrt,
    xxhash64,
)

from tallygrove.sources.workspace import checkpoint_with_metrics

Product = Callable[[DataFrame], DataFrame]


def _with_product(
    state: DataFrame, key: str, vector_col: str, matvec: Product
) -> DataFrame:
    """Add the matrix-vector product as `product`.

    Uses a union because a join would square the plan's size estimate in every iteration.
    """
    terms = matvec(state.select(key, col(vector_col).alias("value")))
    sums = terms.groupBy(key).agg(F.sum("term").alias("product"))
    combined = state.unionByName(sums, allowMissingColumns=True)
    aggs = [
        expr(f"zeroifnull(max({name})) AS {name}")
        for name in combined.drop(key).columns
    ]
    return combined.groupBy(key).agg(*aggs)


def conjugate_gradient(
    system: DataFrame,
    key: str,
    coupling: Product,
    tolerance: float = 1e-8,
    max_iterations: int = 1_000,
) -> DataFrame:
    """Solve `(diagonal - coupling) x = target` for a symmetric, positive definite matrix.

    `system` has the columns `key`, `diagonal` and `target`; the result has `key` and `value`. Uses
    the diagonal as the preconditioner and stops once the relative residual is within `tolerance`.
    """
    x, r, p, q, d = (col(name) for name in ("x", "r", "p", "q", "diagonal"))
    state = system.selectExpr(
        key, "diagonal", "0D AS x", "target AS r", "target / diagonal AS p"
    )
    products = {"pq": p * q, "rr": r * r / d, "rq": r * q / d, "qq": q * q / d}
    metric_exprs = {name: F.sum(value) for name, value in products.items()}
    threshold = None
    for _ in range(max_iterations):
        state = _with_product(state, key, "p", coupling)
        state = state.withColumn("q", d * p - col("product")).drop("product")
        state, dot = checkpoint_with_metrics(state, **metric_exprs)
        if not dot["pq"]:
            return state.select(key, x.alias("value"))
        threshold = threshold or dot["rr"] * tolerance**2
        alpha = dot["rr"] / dot["pq"]
        next_rr = dot["rr"] - 2 * alpha * dot["rq"] + alpha**2 * dot["qq"]
        if abs(next_rr) <= threshold:
            return state.select(key, (x + alpha * p).alias("value"))
        residual = r - alpha * q
        state = state.select(
            key,
            d,
            (x + alpha * p).alias("x"),
            residual.alias("r"),
            (residual / d + next_rr / dot["rr"] * p).alias("p"),
        )
    raise ArithmeticError(f"No solution within {max_iterations} iterations.")


def leading_eigenvector(
    keys_df: DataFrame,
    key: str,
    matvec: Product,
    tolerance: float = 5e-4,
    steps_per_run: int = 60,
) -> DataFrame:
    """Compute the leading eigenvector of a positive semi-definite matrix by the Lanczos method.

    The result (`key`, `value`) has unit norm, and its largest-magnitude entry is positive. Each
    step adds a column, so the method restarts from its current estimate every `steps_per_run`
    steps, until the residual relative to the eigenvalue is within `tolerance`.
    """
    vector = _normalize(
        keys_df.select(key, (xxhash64(key) / float(2**63)).alias("value"))
    )
    converged = vector.isEmpty()
    while not converged:
        vector, converged = _lanczos_run(vector, key, matvec, tolerance, steps_per_run)
    return vector


def _normalize(vector: DataFrame) -> DataFrame:
    value = col("value")
    scale = sqrt(F.sum(value**2)) * signum(max_by(value, F.abs(value)))
    vector, metrics = checkpoint_with_metrics(vector, scale=coalesce(scale, lit(1.0)))
    if not math.isfinite(metrics["scale"]):
        raise ArithmeticError("The matrix has entries that are not finite.")
    return vector.withColumn("value", value / metrics["scale"])


def _lanczos_run(
    initial_vector: DataFrame,
    key: str,
    matvec: Product,
    tolerance: float,
    max_steps: int,
) -> tuple[DataFrame, bool]:
    """Run up to `max_steps` Lanczos steps and return the new estimate and whether it converged."""
    state = initial_vector.withColumnRenamed("value", "q0")
    projected = np.zeros((max_steps, max_steps))
    product = col("product")

    for size in range(1, max_steps + 1):
        basis = [f"q{index}" for index in range(size)]
        state, dot = checkpoint_with_metrics(
            _with_product(state, key, basis[-1], matvec),
            **{name: F.sum(product * col(name)) for name in (*basis, "product")},
        )
        coefficients = np.array([dot[name] for name in basis])
        projected[size - 1, :size] = coefficients
        eigenvalues, eigenvectors = np.linalg.eigh(projected[:size, :size])
        max_eigenvalue = eigenvalues[-1]
        weights = eigenvectors[:, -1]
        residual = product - _linear_combination(basis, coefficients)
        residual_norm = math.sqrt(
            max(dot["product"] - coefficients @ coefficients, 0.0)
        )
        if converged := residual_norm * abs(weights[-1]) <= tolerance * abs(
            max_eigenvalue
        ):
            break
        if size < max_steps:
            state = state.select(
                key, *basis, (residual / residual_norm).alias(f"q{size}")
            )

    vector = _linear_combination(basis, weights)
    if max_eigenvalue > 0:
        # This equals the matrix times the estimate: one more power iteration with no extra pass.
        vector = vector * float(max_eigenvalue) + residual * float(weights[-1])
    return _normalize(state.select(key, vector.alias("value"))), converged


def _linear_combination(col_names: list[str], weights: np.ndarray) -> Column:
    terms = (
        f"{name} * {weight!r}D" for name, weight in zip(col_names, weights.tolist())
    )
    return expr(" + ".join(terms))
