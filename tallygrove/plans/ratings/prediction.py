"""Predict future ratings with a matrix factorization model trained on earlier ratings."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    floor,
    greatest,
    least,
    lit,
    zeroifnull,
)

from tallygrove.operators.factorization import Factorization, factorize
from tallygrove.operators.joins import lookup
from tallygrove.operators.records import all_present
from tallygrove.plans.ratings.deliveries import RATING_SCALE
from tallygrove.plans.ratings.polarization import polarization_scores
from tallygrove.sources.workspace import checkpoint

TRAIN_CUTOFF_DATE = date(2024, 7, 1)
MIN_WARM_RATINGS = 10

# This logistic scale gives a standard deviation of about 0.65 stars, the model's error on warm pairs.
ERROR_SCALE = 0.36


def split_by_time(
    ratings: DataFrame, cutoff: date = TRAIN_CUTOFF_DATE
) -> tuple[DataFrame, DataFrame]:
    """Split complete ratings at `cutoff` into training rows and distinct user-movie test pairs."""
    complete = ratings.filter(all_present("user_id", "movie_id", "rating", "rated_at"))
    before_cutoff = col("rated_at") < lit(cutoff).cast("timestamp_ntz")
    test_pairs = (
        complete.filter(~before_cutoff).select("user_id", "movie_id").distinct()
    )
    return complete.filter(before_cutoff), test_pairs


def fit_tastes(training: DataFrame) -> Factorization:
    """Fit biases and latent factors for each user and movie."""
    return factorize(training, "user_id", "movie_id", "rating")


def probability_above(estimate: Column, threshold: Column | float) -> Column:
    """Return the probability that a rating on the half-star scale is strictly above `threshold`."""
    boundary = floor(lit(threshold) * 2) / 2 + 0.25
    return 1 / (1 + exp((boundary - estimate) / ERROR_SCALE))


def _join_model_params(
    pairs: DataFrame, users: DataFrame, movies: DataFrame
) -> DataFrame:
    pairs = checkpoint(pairs)

    def with_pair_counts(params: DataFrame, key: str) -> DataFrame:
        return (
            pairs.groupBy(key)
            .agg(count("*").alias(f"{key}_pairs"))
            .join(params, key, "left")
        )

    joined = lookup(
        pairs, with_pair_counts(users, "user_id"), ["user_id"], size="user_id_pairs"
    )
    return lookup(
        joined,
        with_pair_counts(movies, "movie_id"),
        ["movie_id"],
        size="movie_id_pairs",
    )


def predict_ratings(training: DataFrame, pairs: DataFrame) -> DataFrame:
    """Predict each pair's rating; `warm` means both user and movie have enough training ratings."""
    model = fit_tastes(training)
    min_rating = lit(min(RATING_SCALE))
    max_rating = lit(max(RATING_SCALE))
    clipped = least(greatest(model.estimate(), min_rating), max_rating)
    support = least(zeroifnull("row_entries"), zeroifnull("column_entries"))
    return _join_model_params(pairs, model.rows, model.columns).select(
        "user_id",
        "movie_id",
        (support >= MIN_WARM_RATINGS).alias("warm"),
        clipped.alias("predicted"),
    )


def predict_camps(training: DataFrame, pairs: DataFrame) -> DataFrame:
    """Predict the probability `p_for` that a warm user rates a polarizing movie above their mean."""
    model = fit_tastes(training)
    user_means = training.groupBy("user_id").agg(avg("rating").alias("user_mean"))
    users = model.rows.filter(col("row_entries") >= MIN_WARM_RATINGS).join(
        user_means, "user_id"
    )
    movies = checkpoint(
        model.columns.join(polarization_scores(training), "movie_id", "left_semi")
    )
    p_for = probability_above(model.estimate(), col("user_mean"))
    return (
        _join_model_params(pairs, users, movies)
        .filter(all_present("row_entries", "column_entries"))
        .select("user_id", "movie_id", "user_mean", p_for.alias("p_for"))
    )
