"""User-level analysis: rating profiles, genre affinities, movie offers and contrarian users."""

from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    bit_get,
    bit_or,
    col,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    posexplode,
    stddev_samp,
    when,
)

from tallygrove.functions.aggregates import fraction_where
from tallygrove.functions.catalog import genre_set
from tallygrove.functions.numbers import EPSILON, round_for_comparison, snap_to_zero
from tallygrove.operators.joins import bounded_lookup, lookup
from tallygrove.operators.ranking import top_k
from tallygrove.operators.records import all_present
from tallygrove.plans.ratings.polarization import residuals

MAX_OFFER_CANDIDATES = 63


def build_rating_profiles(ratings: DataFrame) -> DataFrame:
    """Compute each user's rating count, mean, spread and share of ratings above the global mean."""
    global_mean = ratings.agg(avg("rating")).scalar()
    user_ratings = ratings.filter(all_present("user_id")).select(
        "user_id", "movie_id", "rating"
    )
    # Counting distinct movies creates one group per user and movie, so nearly one per rating.
    return (
        bounded_lookup(
            user_ratings,
            user_ratings.groupBy("user_id").count(),
            ["user_id"],
            size="count",
        )
        .withColumn("above", col("rating") - global_mean > EPSILON)
        .groupBy("user_id")
        .agg(
            count("*").alias("n"),
            count_distinct("movie_id").alias("n_movies"),
            snap_to_zero(avg("rating")).alias("user_mean"),
            snap_to_zero(stddev_samp("rating")).alias("rating_std"),
            F.min("rating").alias("min_rating"),
            F.max("rating").alias("max_rating"),
            fraction_where(col("above")).alias("share_above"),
        )
    )


def residuals_with_genres(
    ratings: DataFrame, movies: DataFrame, min_user_rows: int
) -> DataFrame:
    """Return rating `residuals` with each movie's `genres`, ready to be grouped by user.

    Genres are joined first to preserve the partitioning by user from the residual computation.
    """
    valid_ratings = ratings.select("user_id", "movie_id", "rating")
    valid_ratings = valid_ratings.filter(all_present(*valid_ratings.columns))
    movie_genres = movies.select("movie_id", "genres")
    catalog = (
        valid_ratings.groupBy("movie_id").count().join(movie_genres, "movie_id", "left")
    )
    with_genres = bounded_lookup(
        valid_ratings, catalog, ["movie_id"], size="count"
    ).drop("count")
    rating_residuals = residuals(with_genres, bounded=True, among=ratings)
    return rating_residuals.filter(col("user_rows") >= min_user_rows)


def compute_genre_residuals(
    ratings: DataFrame, movies: DataFrame, min_user_rows: int
) -> DataFrame:
    """Return one (`user_id`, `genre`, `resid`) row per rating and distinct genre of its movie."""
    return residuals_with_genres(ratings, movies, min_user_rows).select(
        "user_id", explode(genre_set("genres")).alias("genre"), "resid"
    )


def compute_genre_affinity(
    ratings: DataFrame, movies: DataFrame, min_ratings: int = 5
) -> DataFrame:
    """Compute each user's affinity for each genre as their mean residual in that genre."""
    return (
        compute_genre_residuals(ratings, movies, min_ratings)
        .groupBy("user_id", "genre")
        .agg(
            count("*").alias("n"),
            snap_to_zero(avg("resid")).alias("affinity"),
            fraction_where(col("resid") > 0).alias("share_above"),
        )
        .filter(col("n") >= min_ratings)
    )


def recommend_offers(
    ratings: DataFrame,
    movies: DataFrame,
    candidates: DataFrame,
    min_ratings: int = 20,
    margin: float = 0.25,
) -> DataFrame:
    """Decide whether to offer each of a few candidate movies to each user who hasn't rated it.

    The decision uses the user's residuals on movies that share a genre with the candidate. Each
    candidate is one bit in a per-movie bitmask, so all candidates are aggregated in a single pass.
    """
    with_genres = candidates.filter(all_present("genres")).select(
        "movie_id", genre_set("genres")
    )
    candidate_genres = dict(with_genres.take(MAX_OFFER_CANDIDATES + 1))
    if len(candidate_genres) > MAX_OFFER_CANDIDATES:
        raise ValueError(
            f"Advice covers at most {MAX_OFFER_CANDIDATES} candidates at a time."
        )
    user_ratings = ratings.filter(all_present("user_id"))
    user_stats = user_ratings.groupBy("user_id").agg(
        count("*").alias("rows"),
        count("rating").alias("rated"),
        avg("rating").alias("user_mean"),
    )
    rating_values = user_ratings.select("user_id", "movie_id", "rating")
    with_masks = lookup(
        rating_values, _with_candidate_masks(movies, candidate_genres), ["movie_id"]
    )
    # Per-user aggregates are much wider than a rating row, so shuffle by user before aggregating.
    users = (
        bounded_lookup(with_masks, user_stats, ["user_id"], size="rows")
        .filter(col("rated") >= min_ratings)
        .groupBy("user_id", "user_mean")
        .agg(
            bit_or("own").alias("seen"),
            _aggregate_candidate_ratings(candidate_genres).alias("tallies"),
        )
    )
    affinity = snap_to_zero(expr("tally.total / tally.n - user_mean"))
    advice = (
        when(round_for_comparison("affinity") > margin, "offer")
        .when(round_for_comparison("affinity") < -margin, "avoid")
        .otherwise("neutral")
    )
    return (
        users.select(
            "user_id", "user_mean", "seen", posexplode("tallies").alias("bit", "tally")
        )
        .filter((col("tally.n") >= min_ratings) & (bit_get("seen", "bit") == 0))
        .select("user_id", "tally.movie_id", "tally.n", affinity.alias("affinity"))
        .withColumn("advice", advice)
    )


def _with_candidate_masks(
    movies: DataFrame, candidate_genres: dict[int, list[str]]
) -> DataFrame:
    """Return each movie's bitmasks of candidates matching by genre (`related`) and by ID (`own`)."""
    related_mask = own_mask = lit(0).cast("bigint")
    genre_masks: dict[str, int] = defaultdict(int)
    for bit, (movie_id, genres) in enumerate(candidate_genres.items()):
        own_mask += expr(f"if(movie_id = {movie_id}L, {1 << bit}L, 0)")
        for genre in genres:
            genre_masks[genre] |= 1 << bit
    for genre, mask in genre_masks.items():
        related_mask = related_mask.bitwiseOR(
            when(array_contains("genres", genre), mask).otherwise(0)
        )
    movie_genres = movies.withColumn("genres", genre_set("genres"))
    return movie_genres.select(
        "movie_id", related_mask.alias("related"), own_mask.alias("own")
    )


def _aggregate_candidate_ratings(candidate_ids: Iterable[int]) -> Column:
    """Build an aggregate expression that counts and sums related movies' ratings per candidate."""
    agg_exprs = []
    for bit, movie_id in enumerate(candidate_ids):
        rating = f"if((related & {1 << bit}L) != 0, rating, NULL)"
        agg_exprs.append(expr(f"({movie_id}L, count({rating}), sum({rating}))"))
    return array(*agg_exprs).cast(
        "array<struct<movie_id: bigint, n: bigint, total: double>>"
    )


def find_contrarian_users(
    ratings: DataFrame, k: int = 100, min_ratings: int = 20, min_other_ratings: int = 10
) -> DataFrame:
    """Return the `k` users whose residuals deviate most from other users' on the same movies."""
    is_valid = all_present("movie_id", "resid")
    by_movie = residuals(ratings).filter(is_valid).groupBy("movie_id")
    movie_stats = by_movie.agg(
        count("*").alias("all_n"), F.sum("resid").alias("all_sum")
    )
    # Duplicates are aggregated first, so each window partition has one row per rating value.
    user_movie_window = Window.partitionBy("user_id", "movie_id")
    residual_counts = (
        residuals(ratings, bounded=True)
        .filter(is_valid & (col("user_rows") >= min_ratings))
        .groupBy("user_id", "movie_id", "resid")
        .count()
        .withColumns(
            {
                "own_n": F.sum("count").over(user_movie_window),
                "own_sum": expr("sum(count * resid)").over(user_movie_window),
            }
        )
    )
    user_deviations = (
        bounded_lookup(residual_counts, movie_stats, ["movie_id"], size="all_n")
        .filter(expr("all_n - own_n") >= min_other_ratings)
        .withColumn("gap", expr("abs(resid - (all_sum - own_sum) / (all_n - own_n))"))
        .groupBy("user_id")
        .agg(
            F.sum("count").alias("n"), expr("sum(count * gap) / sum(count) AS mean_gap")
        )
        .filter(col("n") >= min_ratings)
    )
    ranked = top_k(
        user_deviations, [round_for_comparison("mean_gap").desc(), "user_id"], k
    )
    return ranked.select("rk", "user_id", "n", "mean_gap")
