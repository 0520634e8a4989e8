"""The controversy score, on which the other rating jobs build.

Raw rating variance mostly reflects user bias, since some users rate higher than others. Each rating
is therefore converted to a residual from its user's mean, and a movie scores high when its
residuals have a large standard deviation and are evenly split around zero.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, avg, col, count, desc, stddev_samp

from tallygrove.functions.aggregates import fraction_where
from tallygrove.functions.numbers import snap_to_zero
from tallygrove.functions.scores import balance, controversy
from tallygrove.operators.grouping import center_by_group
from tallygrove.operators.records import all_present

SCORES_SCHEMA = (
    "movie_id bigint, n bigint, resid_std double, min_resid double, max_resid double, "
    "mean_resid double, prop_pos double, balance double, controversy double"
)


@dataclass(frozen=True)
class Evidence:
    """Scoring eligibility criteria: a minimum rating count and an extreme residual of each sign."""

    min_n: int | Column = 30
    extreme: float | Column = 0.75

    def enough_ratings(self) -> Column:
        """Return whether a `compute_residual_stats` row has at least `min_n` ratings."""
        return col("n") >= self.min_n

    def has_low(self) -> Column:
        """Return whether the minimum residual is strictly below `-extreme`."""
        return col("min_resid") < -self.extreme

    def has_high(self) -> Column:
        """Return whether the maximum residual is strictly above `extreme`."""
        return col("max_resid") > self.extreme

    def is_met(self) -> Column:
        """Return whether the row meets all three criteria."""
        return self.enough_ratings() & self.has_low() & self.has_high()


DEFAULT_THRESHOLDS = Evidence()


def residuals(
    ratings: DataFrame, bounded: bool = False, among: DataFrame | None = None
) -> DataFrame:
    """Add `user_mean`, `resid` and the per-user count `user_rows`, dropping rows with a null user.

    Set `bounded` if a downstream aggregation has nearly as many groups as there are ratings. If
    `ratings` was filtered or derived from another table, pass that table as `among` to compute the
    per-user counts from it.
    """
    centered = center_by_group(
        ratings, "user_id", "rating", "user_mean", "resid", bounded, among
    )
    return centered.withColumnRenamed("group_rows", "user_rows")


def with_controversy_score(stats: DataFrame) -> DataFrame:
    """Add `balance` and `controversy` columns derived from `resid_std` and `prop_pos`."""
    balance_col = balance(col("prop_pos"))
    return stats.withColumns(
        {
            "balance": balance_col,
            "controversy": controversy(col("resid_std"), balance_col),
        }
    )


def compute_residual_stats(
    residuals_df: DataFrame, keys: Sequence[Column | str], *extra: Column
) -> DataFrame:
    """Compute `resid` statistics, the controversy score and any `extra` aggregates per group.

    Rows with a null residual are included in `n` and treated as non-positive.
    """
    stats = residuals_df.groupBy(*keys).agg(
        count("*").alias("n"),
        stddev_samp("resid").alias("resid_std"),
        F.min("resid").alias("min_resid"),
        F.max("resid").alias("max_resid"),
        snap_to_zero(avg("resid")).alias("mean_resid"),
        fraction_where(col("resid") > 0).alias("prop_pos"),
        *extra,
    )
    return with_controversy_score(stats)


def polarization_scores(
    ratings: DataFrame,
    thresholds: Evidence = DEFAULT_THRESHOLDS,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Compute residual statistics for movies meeting `thresholds`. Ratings are not deduplicated."""
    return score_residuals(residuals(ratings), thresholds, extra)


def score_residuals(
    residuals_df: DataFrame,
    thresholds: Evidence = DEFAULT_THRESHOLDS,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Score movies like `polarization_scores`, from precomputed `residuals`."""
    stats = compute_residual_stats(residuals_df, ["movie_id"], *extra)
    return stats.filter(thresholds.is_met() & all_present("resid_std"))


def ranking_order() -> list[Column]:
    """Return the sort order: most polarizing first, with the movie id as the final tiebreaker."""
    return [desc("controversy"), desc("resid_std"), desc("n"), asc("movie_id")]
