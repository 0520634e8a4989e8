"""Movie relationships based on common raters: correlation, PCA and connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, sqrt, var_pop, when

from tallygrove.functions.aggregates import stddev_from_sums
from tallygrove.functions.numbers import round_for_comparison, snap_to_zero
from tallygrove.operators.components import connected_components
from tallygrove.operators.cooccurrence import shared_row_sums
from tallygrove.operators.joins import lookup
from tallygrove.operators.matrix import SparseMatrix
from tallygrove.operators.ranking import top_n_per_group
from tallygrove.operators.records import all_present
from tallygrove.operators.solvers import leading_eigenvector
from tallygrove.plans.ratings.polarization import (
    DEFAULT_THRESHOLDS,
    compute_residual_stats,
    residuals,
)
from tallygrove.sources.workspace import checkpoint, materialize

VARIATION_EPSILON = 1e-6


def _user_movie_residuals(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the mean residual per user and scored movie, and the statistics of those movies."""
    min_max_aggs = [
        F.min("min_resid").alias("min_resid"),
        F.max("max_resid").alias("max_resid"),
    ]
    residuals_df = residuals(ratings, bounded=True).filter(all_present("movie_id"))
    mean_residuals = materialize(
        compute_residual_stats(residuals_df, ["user_id", "movie_id"])
        .withColumnRenamed("mean_resid", "opinion")
        .select("user_id", "movie_id", "opinion", "n", "min_resid", "max_resid")
    )
    movie_stats = checkpoint(
        mean_residuals.groupBy("movie_id").agg(
            F.sum("n").alias("n"),
            *min_max_aggs,
            count("opinion").alias("n_users"),
            avg("opinion").alias("mean"),
            sqrt(var_pop("opinion") * count("opinion")).alias("length"),
        )
    )
    non_null_df = mean_residuals.filter(all_present("opinion")).select(
        "user_id", "movie_id", "opinion"
    )
    is_scored = DEFAULT_THRESHOLDS.is_met()
    return lookup(non_null_df, movie_stats, ["movie_id"], size="n_users").filter(
        is_scored
    ), movie_stats.filter(is_scored)


def same_divide_movies(
    ratings: DataFrame, k: int = 10, min_users: int = 20
) -> DataFrame:
    """Return each scored movie's top `k` neighbors by correlation of common raters' residuals."""
    mean_residuals, _ = _user_movie_residuals(ratings)
    pairs = shared_row_sums(mean_residuals, "user_id", "movie_id", "opinion", min_users)
    n = col("n")
    stddev_a = stddev_from_sums(n, col("sx"), col("sxx"))
    stddev_b = stddev_from_sums(n, col("sy"), col("syy"))
    covariance = expr("(sxy - sx * sy / n) / (n - 1)")
    symmetric_pairs = pairs.filter(
        (stddev_a > VARIATION_EPSILON) & (stddev_b > VARIATION_EPSILON)
    ).select(
        expr("stack(2, a, b, b, a) AS (movie_id, other_id)"),
        n.alias("n_users"),
        snap_to_zero(covariance / (stddev_a * stddev_b)).alias("correlation"),
    )
    top_k = top_n_per_group(
        symmetric_pairs,
        ["movie_id"],
        [round_for_comparison("correlation").desc(), "other_id"],
        k,
    )
    return top_k.select("movie_id", "rk", "other_id", "n_users", "correlation")


def main_divide_axis(ratings: DataFrame) -> DataFrame:
    """Return each scored movie's `loading` on the first principal component of user residuals."""
    mean_residuals, movie_stats = _user_movie_residuals(ratings)
    normalized_resid = when(
        col("length") >= VARIATION_EPSILON, expr("(opinion - mean) / length")
    ).otherwise(0.0)
    entries = materialize(
        mean_residuals.select("user_id", "movie_id", normalized_resid.alias("cell"))
    )
    with SparseMatrix(entries, "user_id", "movie_id") as matrix:

        def multiply_by_gram_matrix(loadings: DataFrame) -> DataFrame:
            by_user = matrix.by_row(matrix.join(loadings, "movie_id"))
            user_projections = by_user.agg(expr("sum(cell * value) AS leaning"))
            by_movie = matrix.by_column(matrix.join(user_projections, "user_id"))
            return by_movie.agg(expr("sum(cell * leaning) AS term"))

        eigenvector = leading_eigenvector(
            movie_stats, "movie_id", multiply_by_gram_matrix
        )
    loading = snap_to_zero(col("value")).alias("loading")
    return movie_stats.join(eigenvector, "movie_id").select(
        "movie_id", "n_users", loading
    )


def rating_components(ratings: DataFrame) -> DataFrame:
    """Find the connected components of movies linked by common raters.

    Scores are only comparable within a component.
    """
    user_movies = ratings.select("user_id", "movie_id").filter(
        all_present("user_id", "movie_id")
    )
    # Link each user's movies to their lowest movie id to connect them without generating all pairs.
    users = checkpoint(
        user_movies.groupBy("user_id").agg(
            F.min("movie_id").alias("node"), count("*").alias("rows")
        )
    )
    edges = lookup(user_movies, users, ["user_id"], size="rows").selectExpr(
        "movie_id AS a", "node AS b"
    )
    movie_components = checkpoint(
        connected_components(edges).join(users.groupBy("node").count(), "node", "left")
    )
    component_stats = movie_components.groupBy("component").agg(
        F.min("node").alias("component_id"),
        count("*").alias("n_movies"),
        F.sum("count").alias("n_users"),
    )
    return lookup(
        movie_components, component_stats, ["component"], size="n_movies"
    ).selectExpr("node AS movie_id", "component_id", "n_movies", "n_users")
