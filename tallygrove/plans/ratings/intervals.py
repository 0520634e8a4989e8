"""Bootstrap confidence intervals for the controversy score."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    log1p,
    pandas_udf,
    signum,
    sort_array,
    struct,
    zeroifnull,
)

from tallygrove.functions.aggregates import stddev_from_sums
from tallygrove.operators.records import all_present
from tallygrove.plans.ratings.polarization import (
    DEFAULT_THRESHOLDS,
    Evidence,
    residuals,
    with_controversy_score,
)

BINS_PER_UNIT = 12


def score_intervals(
    ratings: DataFrame,
    confidence: float = 0.9,
    draws: int = 500,
    thresholds: Evidence = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Compute a bootstrap confidence interval (`low`, `high`) for each movie's score.

    Resampling n rows is equivalent to drawing multinomial counts over their values. Residuals are
    first aggregated into narrow bins that preserve their sign, sum and sum of squares, so the cost
    of resampling is independent of the number of ratings. Draws are seeded with the movie id.
    """
    resid = col("resid")
    bin_index = signum(resid) * ceil(log1p(F.abs(resid)) * BINS_PER_UNIT)
    bins = (
        residuals(ratings, bounded=True)
        .where(all_present("movie_id"))
        .groupBy("movie_id", bin_index.alias("bin"))
        .agg(
            count("*").alias("rows"),
            count(resid).alias("rated"),
            count_if(resid > 0).alias("positive"),
            zeroifnull(F.sum(resid)).alias("total"),
            zeroifnull(F.sum(resid * resid)).alias("squares"),
            F.min(resid).alias("min_resid"),
            F.max(resid).alias("max_resid"),
        )
    )
    bin_stats = array("rows", "rated", "positive", "total", "squares").alias("figures")
    stats = bins.groupBy("movie_id").agg(
        F.sum("rows").alias("n"),
        stddev_from_sums(F.sum("rated"), F.sum("total"), F.sum("squares")).alias(
            "resid_std"
        ),
        (F.sum("positive") / F.sum("rows")).alias("prop_pos"),
        F.min("min_resid").alias("min_resid"),
        F.max("max_resid").alias("max_resid"),
        sort_array(collect_list(struct("bin", bin_stats)))["figures"].alias("bins"),
    )
    scored = with_controversy_score(stats).where(thresholds.is_met())

    @pandas_udf("array<double>")
    def compute_bounds(movie_ids: pd.Series, histograms: pd.Series) -> pd.Series:
        quantiles = [(1 - confidence) / 2, (1 + confidence) / 2]
        samples = (
            _bootstrap_scores(np.stack(bins), draws, seed)
            for seed, bins in zip(movie_ids, histograms)
        )
        return pd.Series(
            [np.quantile(scores, quantiles) for scores in samples], dtype=object
        )

    # Rows are small but CPU-heavy. Repartition so Spark doesn't coalesce them into too few tasks.
    repartitioned_df = scored.repartition(
        ratings.sparkSession.sparkContext.defaultParallelism, "movie_id"
    )
    return repartitioned_df.withColumn(
        "bounds", compute_bounds("movie_id", "bins")
    ).selectExpr(
        "movie_id", "n", "controversy", "bounds[0] AS low", "bounds[1] AS high"
    )


def _bootstrap_scores(bins: np.ndarray, draws: int, seed: int) -> np.ndarray:
    """Return controversy scores for `draws` resamples of one movie's bins, or 0 where undefined."""
    bin_counts, n = bins[:, 0], int(bins[:, 0].sum())
    sampled_counts = np.random.default_rng(int(seed) % 2**64).multinomial(
        n, bin_counts / n, draws
    )
    n_rated, n_positive, resid_sum, sum_squares = (
        sampled_counts @ (bins[:, 1:] / bin_counts[:, None])
    ).T
    variance = (sum_squares - resid_sum**2 / np.maximum(n_rated, 1)) / np.maximum(
        n_rated - 1, 1
    )
    scores = np.sqrt(np.maximum(variance, 0)) * (1 - 2 * np.abs(n_positive / n - 0.5))
    return np.where(n_rated > 1, scores, 0)
