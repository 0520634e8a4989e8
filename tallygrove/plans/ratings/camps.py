"""Per-movie residual distributions: detect bimodality and measure the separation between camps."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrays_zip,
    avg,
    col,
    collect_list,
    explode_outer,
    inline,
    least,
    percentile_approx,
    signum,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from tallygrove.functions.catalog import genre_set
from tallygrove.functions.numbers import round_for_comparison, snap_to_zero
from tallygrove.operators.group_fits import GroupFit, fit_groups
from tallygrove.operators.grouping import count_by
from tallygrove.operators.joins import bounded_lookup, lookup
from tallygrove.operators.records import all_present
from tallygrove.plans.ratings.polarization import (
    DEFAULT_THRESHOLDS,
    Evidence,
    polarization_scores,
    residuals,
)
from tallygrove.plans.ratings.raters import residuals_with_genres
from tallygrove.sources.workspace import checkpoint

QUANTILES = {"p10": 0.1, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}


def movie_camps(
    ratings: DataFrame, thresholds: Evidence = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the count and mean of extreme positive and negative residuals per scored movie."""
    resid = col("resid")
    high_resid = when(resid > thresholds.extreme, resid)
    low_resid = when(resid < -thresholds.extreme, resid)
    extreme_count = F.count(high_resid) + F.count(low_resid)
    metrics = {
        "n_for": F.count(high_resid),
        "n_against": F.count(low_resid),
        "n_middle": F.count(resid) - extreme_count,
        "mean_for": avg(high_resid),
        "mean_against": avg(low_resid),
        "gap": avg(high_resid) - avg(low_resid),
        "camp_share": try_divide(extreme_count, F.count(resid)),
    }
    extra_aggs = [metric.alias(name) for name, metric in metrics.items()]
    scores = polarization_scores(ratings, thresholds, extra_aggs)
    return scores.filter(all_present("movie_id")).select("movie_id", *metrics)


def camp_tastes(
    ratings: DataFrame,
    movies: DataFrame,
    thresholds: Evidence = DEFAULT_THRESHOLDS,
    min_ratings: int = 5,
    min_users: int = 5,
) -> DataFrame:
    """Compare the genre preferences of each scored movie's two camps, excluding the movie itself.

    A user belongs to a camp if their absolute mean residual on the movie exceeds
    `thresholds.extreme`. A genre preference (`taste`) requires `min_ratings` ratings, and each camp
    requires `min_users` users with a preference. Genre totals are aggregated once per user and the
    movie's contribution is then subtracted, which avoids a self-join of each user's ratings.
    """
    residuals_df = residuals(ratings).filter(all_present("movie_id"))
    movie_stats = residuals_df.groupBy("movie_id").agg(
        F.count("*").alias("n"),
        F.min("resid").alias("min_resid"),
        F.max("resid").alias("max_resid"),
    )
    movie_stats = movie_stats.select(
        "movie_id", "n", thresholds.is_met().alias("scored")
    )
    user_movie_totals = (
        residuals_with_genres(ratings, movies, min_ratings)
        .groupBy("user_id", "user_rows", "movie_id", "genres")
        .agg(F.count("*").alias("own_n"), F.sum("resid").alias("own_sum"))
        .withColumn("own", genre_set("genres"))
    )
    # Don't filter before aggregating, so both uses of `user_movie_totals` reuse the same shuffle.
    is_eligible_genre = all_present("genre") & (col("n") >= min_ratings)
    eligible_genres = collect_list(
        when(is_eligible_genre, struct("genre", "n", "total"))
    )
    user_genre_totals = (
        user_movie_totals.withColumn("genre", explode_outer("own"))
        .groupBy("user_id", "user_rows", "genre")
        .agg(F.sum("own_n").alias("n"), F.sum("own_sum").alias("total"))
        .groupBy("user_id", "user_rows")
        .agg(sort_array(eligible_genres).alias("totals"))
    )

    def compute_leave_one_out_mean(genre_totals: Column) -> Column:
        is_movie_genre = array_contains("own", genre_totals["genre"])
        other_count = genre_totals["n"] - when(is_movie_genre, col("own_n")).otherwise(
            0
        )
        other_sum = genre_totals["total"] - when(
            is_movie_genre, col("own_sum")
        ).otherwise(0)
        return when(other_count >= min_ratings, other_sum / other_count)

    mean_resid = round_for_comparison(col("own_sum") / col("own_n"))
    members = user_movie_totals.filter(F.abs(mean_resid) > thresholds.extreme).drop(
        "user_rows"
    )
    profiles = lookup(members, user_genre_totals, ["user_id"], size="user_rows").select(
        "movie_id",
        signum("own_sum").alias("side"),
        col("totals.genre").alias("genre"),
        transform("totals", compute_leave_one_out_mean).alias("taste"),
    )
    taste = col("taste")
    taste_for = when(col("side") > 0, taste)
    taste_against = when(col("side") < 0, taste)
    # Shuffle by movie before exploding: each member stays one row, and each task aggregates the
    # genres of only a few movies.
    return (
        bounded_lookup(profiles, movie_stats, ["movie_id"], size="n")
        .filter("scored")
        .select("movie_id", "side", inline(arrays_zip("genre", "taste")))
        .filter(all_present("taste"))
        .groupBy("movie_id", "genre")
        .agg(
            F.count(taste_for).alias("n_for"),
            F.count(taste_against).alias("n_against"),
            snap_to_zero(avg(taste_for)).alias("taste_for"),
            snap_to_zero(avg(taste_against)).alias("taste_against"),
        )
        .filter(least("n_for", "n_against") >= min_users)
        .withColumn("gap", snap_to_zero(col("taste_for") - col("taste_against")))
    )


def residual_quantiles(ratings: DataFrame, min_n: int = 30) -> DataFrame:
    """Approximate each movie's residual quantiles with a mergeable sketch (0.2% rank error)."""
    estimates = percentile_approx("resid", list(QUANTILES.values()), accuracy=500)
    quantile_cols = [estimates[i].alias(name) for i, name in enumerate(QUANTILES)]
    residuals_df = residuals(ratings).filter(all_present("movie_id", "resid"))
    return (
        residuals_df.groupBy("movie_id")
        .agg(F.count("*").alias("n"), *quantile_cols)
        .filter(col("n") >= min_n)
    )


@dataclass(frozen=True)
class TwoGaussianMixture(GroupFit):
    """Expectation-maximization for a two-component Gaussian mixture with a shared variance."""

    steps: int = 20
    min_variance: float = 0.01

    state = ("mean", "overall", "low", "high", "share", "variance", "step", "done")
    terms = {"members": "sum", "total": "sum"}

    def start(self, n, mean, variance):
        stddev = np.sqrt(variance * n / (n - 1))
        return dict(
            mean=mean,
            overall=variance,
            low=mean - stddev,
            high=mean + stddev,
            share=0.5,
            variance=stddev**2 / 4,
            step=0,
            done=~(stddev > 0) | (self.steps == 0),
        )

    def measure(self, state, group, x, count):
        # With a shared variance, the high component's responsibility is a logistic function of x.
        slope = (state["high"] - state["low"]) / state["variance"]
        offset = slope * (state["high"] + state["low"]) / 2 + np.log(
            1 / state["share"] - 1
        )
        soft_counts = count / (1 + np.exp(offset[group] - slope[group] * x))
        return dict(members=soft_counts, total=soft_counts * x)

    def advance(self, state, totals):
        high_weight = totals["members"] / state["n"]
        high_mean = totals["total"] / totals["members"]
        low_mean = (state["mean"] - high_weight * high_mean) / (1 - high_weight)
        within_variance = (
            state["overall"]
            - high_weight * (1 - high_weight) * (high_mean - low_mean) ** 2
        )
        return dict(
            low=low_mean,
            high=high_mean,
            share=high_weight,
            variance=np.maximum(within_variance, self.min_variance),
            step=state["step"] + 1,
            done=state["step"] + 1 >= self.steps,
        )


def two_camp_mixture(
    ratings: DataFrame, thresholds: Evidence = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Fit a `TwoGaussianMixture` to each scored movie's residuals.

    Component means that are far apart relative to `spread` indicate bimodality.
    """
    residuals_df = residuals(ratings, bounded=True).filter(all_present("movie_id"))
    counts = checkpoint(count_by(residuals_df, ["movie_id", "resid"]))
    movie_stats = counts.groupBy("movie_id").agg(
        F.sum("count").alias("n"),
        F.min("resid").alias("min_resid"),
        F.max("resid").alias("max_resid"),
    )
    fitted = fit_groups(
        counts.filter(all_present("resid")), ["movie_id"], "resid", TwoGaussianMixture()
    )
    return fitted.join(
        movie_stats.filter(thresholds.is_met()), "movie_id", "left_semi"
    ).select(
        "movie_id",
        "n",
        snap_to_zero(col("low")).alias("low_mean"),
        snap_to_zero(col("high")).alias("high_mean"),
        col("share").alias("high_share"),
        sqrt("variance").alias("spread"),
    )
