"""Iterative fitting of one small model per group, for groups of any size.

Groups that fit in a task are hashed into buckets, and one task runs all iterations for a bucket
with NumPy. Larger groups stay distributed: each iteration computes partial aggregates on the
existing partitions, and Spark merges them. Both paths use the same `GroupFit`.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    greatest,
    lit,
    pmod,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import DoubleType, StructField, StructType

from tallygrove.operators.joins import broadcast_if_small, lookup
from tallygrove.operators.partitioning import task_count
from tallygrove.sources.workspace import checkpoint_with_metrics, materialize

VALUES_PER_TASK = 1_000_000

Arrays = dict[str, np.ndarray]


class GroupFit(ABC):
    """A model with a small numeric state per group. Its methods are vectorized across groups."""

    # State field names. Must include `done`; a group is no longer updated once that is set.
    state: tuple[str, ...]
    # Maps each term returned by `measure` to its aggregate function: `sum`, `min` or `max`.
    terms: dict[str, str]

    @abstractmethod
    def start(self, n: np.ndarray, mean: np.ndarray, variance: np.ndarray) -> Arrays:
        """Return the initial state from each group's size, mean and population variance."""

    @abstractmethod
    def measure(
        self, state: Arrays, group: np.ndarray, x: np.ndarray, count: np.ndarray
    ) -> Arrays:
        """Compute the terms for each value `x`, given its `group` index and frequency `count`."""

    @abstractmethod
    def advance(self, state: Arrays, totals: Arrays) -> Arrays:
        """Return the state fields to update, given the terms aggregated over each whole group."""


def fit_groups(
    counts_df: DataFrame, keys: Sequence[str], value: str, model: GroupFit
) -> DataFrame:
    """Fit `model` to each group and return the group's size `n` and final state.

    `counts_df` is a materialized table of `count` by keys and value, none of which may be null.
    """
    keys = list(keys)
    counts_df = counts_df.select(
        *keys, col(value).alias("x"), col("count").cast("double")
    )
    sizes_df, metrics = checkpoint_with_metrics(
        counts_df.groupBy(keys).agg(F.count("*").alias("size")),
        values=zeroifnull(F.sum("size")),
        largest=zeroifnull(F.max("size")),
    )
    num_cores = counts_df.sparkSession.sparkContext.defaultParallelism
    num_buckets = max(num_cores, metrics["values"] // VALUES_PER_TASK)
    if metrics["largest"] <= VALUES_PER_TASK:
        fitted_df = _fit_in_bundles(counts_df, keys, model, num_buckets)
    else:
        with_sizes_df = materialize(lookup(counts_df, sizes_df, keys, size="size"))
        is_large = col("size") > VALUES_PER_TASK
        fitted_df = _fit_in_bundles(
            with_sizes_df.where(~is_large), keys, model, num_buckets
        ).union(
            _fit_across_tasks(
                materialize(with_sizes_df.where(is_large).drop("size")), keys, model
            )
        )
    return fitted_df.withColumn("n", col("n").cast("bigint")).drop("done")


def _fit_in_bundles(
    counts_df: DataFrame, keys: list[str], model: GroupFit, num_buckets: int
) -> DataFrame:
    def fit_bucket(pdf: pd.DataFrame) -> pd.DataFrame:
        keys_pdf, group, x, count = _unpack(pdf, keys)
        n = np.bincount(group, count)
        mean = np.bincount(group, count * x) / n
        state = _init_state(
            model, n, mean, np.bincount(group, count * (x - mean[group]) ** 2) / n
        )
        while not state["done"].all():
            state = _update_state(
                model, state, _compute_totals(model, state, group, x, count)
            )
            is_active = state["done"][group] == 0
            group = group[is_active]
            x = x[is_active]
            count = count[is_active]
        return keys_pdf.assign(**state)

    bucketed_df = counts_df.withColumn(
        "bundle", pmod(xxhash64(*keys), lit(num_buckets)).cast("int")
    )
    return (
        bucketed_df.repartitionById(
            task_count(counts_df.sparkSession, num_buckets), "bundle"
        )
        .groupBy("bundle")
        .applyInPandas(fit_bucket, _schema(counts_df, keys, ["n", *model.state]))
    )


def _fit_across_tasks(
    counts_df: DataFrame, keys: list[str], model: GroupFit
) -> DataFrame:
    state_cols = ["n", *model.state]

    def init_states(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield pdf[keys].assign(
                **_init_state(model, **_to_arrays(pdf, ["n", "mean", "variance"]))
            )

    def compute_partial_totals(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            keys_pdf, *arrays = _unpack(pdf, keys)
            state = _to_arrays(pdf.loc[keys_pdf.index], state_cols)
            yield keys_pdf.assign(**state, **_compute_totals(model, state, *arrays))

    def update_states(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield pdf[keys].assign(
                **_update_state(
                    model, _to_arrays(pdf, state_cols), _to_arrays(pdf, model.terms)
                )
            )

    mean = expr("sum(count * x) / sum(count)")
    variance = greatest(expr("sum(count * x * x) / sum(count)") - mean * mean, lit(0.0))
    moments = [
        F.sum("count").alias("n"),
        mean.alias("mean"),
        variance.alias("variance"),
    ]
    agg_exprs = [
        expr(f"{agg_func}({name}) AS {name}") for name, agg_func in model.terms.items()
    ]
    states_df = (
        counts_df.groupBy(keys)
        .agg(*moments)
        .mapInPandas(init_states, _schema(counts_df, keys, state_cols))
    )
    while True:
        states_df, metrics = checkpoint_with_metrics(
            states_df, groups=F.count("*"), running=count_if(col("done") == 0)
        )
        if not metrics["running"]:
            return states_df
        states_df = (
            counts_df.join(broadcast_if_small(states_df, metrics["groups"]), keys)
            .mapInPandas(
                compute_partial_totals,
                _schema(counts_df, keys, [*state_cols, *model.terms]),
            )
            .groupBy(*keys, *state_cols)
            .agg(*agg_exprs)
            .mapInPandas(update_states, states_df.schema)
        )


def _schema(
    counts_df: DataFrame, keys: list[str], numeric_cols: Sequence[str]
) -> StructType:
    fields = [StructField(name, DoubleType()) for name in numeric_cols]
    return StructType([*(counts_df.schema[key] for key in keys), *fields])


def _to_arrays(pdf: pd.DataFrame, names: Sequence[str]) -> Arrays:
    return {name: pdf[name].to_numpy() for name in names}


def _unpack(pdf: pd.DataFrame, keys: list[str]) -> tuple:
    """Return the distinct keys in first-seen order, and each row's group index, value and count."""
    group = pdf.groupby(keys, sort=False).ngroup().to_numpy()
    return (
        pdf[keys].drop_duplicates(),
        group,
        pdf["x"].to_numpy(),
        pdf["count"].to_numpy(),
    )


def _init_state(
    model: GroupFit, n: np.ndarray, mean: np.ndarray, variance: np.ndarray
) -> Arrays:
    with np.errstate(all="ignore"):
        state = model.start(n, mean, variance)
    return {
        "n": n,
        **{name: np.full(len(n), state[name], dtype=float) for name in model.state},
    }


def _compute_totals(
    model: GroupFit, state: Arrays, group: np.ndarray, x: np.ndarray, count: np.ndarray
) -> Arrays:
    reducers = {
        "sum": (np.add, 0.0),
        "min": (np.minimum, np.inf),
        "max": (np.maximum, -np.inf),
    }
    totals = {}
    with np.errstate(all="ignore"):
        for name, terms in model.measure(state, group, x, count).items():
            ufunc, identity = reducers[model.terms[name]]
            totals[name] = np.full(len(state["n"]), identity)
            ufunc.at(totals[name], group, terms)
    return totals


def _update_state(model: GroupFit, state: Arrays, totals: Arrays) -> Arrays:
    with np.errstate(all="ignore"):
        new_state = {**state, **model.advance(state, totals)}
    return {
        name: np.where(state["done"], state[name], new_state[name]) for name in state
    }
