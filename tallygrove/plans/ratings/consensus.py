"""Joint estimation of movie quality and rater bias or reliability."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr

from tallygrove.operators.matrix import SparseMatrix
from tallygrove.operators.records import all_present
from tallygrove.operators.solvers import conjugate_gradient
from tallygrove.sources.workspace import checkpoint


def _rating_matrix(ratings: DataFrame) -> SparseMatrix:
    columns = ["user_id", "movie_id", "rating"]
    return SparseMatrix(
        ratings.select(columns).filter(all_present(*columns)), "user_id", "movie_id"
    )


def fit_biases(ratings: DataFrame, penalty: float = 10) -> DataFrame:
    """Estimate `level` for each user and movie: the global mean plus its ridge-regression bias.

    Given the movie biases, the optimal user biases have a closed form. Substituting it leaves a
    linear system in the movie biases only, which the conjugate gradient method solves in far fewer
    passes than alternating least squares.
    """
    with _rating_matrix(ratings) as matrix:
        global_mean = matrix.entries.agg(avg("rating")).first()[0] or 0.0
        centered = col("rating") - global_mean
        value = col("value")
        n = count("*")

        def compute_user_biases(df: DataFrame, residual: Column) -> DataFrame:
            bias = F.sum(residual) / (n + penalty)
            return matrix.by_row(df).agg(n.alias("n"), bias.alias("bias"))

        def sum_user_biases_by_movie(movie_values: DataFrame) -> DataFrame:
            user_biases = compute_user_biases(
                matrix.join(movie_values, "movie_id"), value
            )
            return matrix.by_column(matrix.join(user_biases, "user_id")).agg(
                F.sum("bias").alias("term")
            )

        ratings_with_bias = matrix.join(
            compute_user_biases(matrix.entries, centered), "user_id"
        )
        linear_system = checkpoint(
            matrix.by_column(ratings_with_bias).agg(
                n.alias("n"),
                (n + penalty).alias("diagonal"),
                F.sum(centered - col("bias")).alias("target"),
            )
        )
        movie_biases = conjugate_gradient(
            linear_system, "movie_id", sum_user_biases_by_movie
        )
        user_biases = checkpoint(
            compute_user_biases(matrix.join(movie_biases, "movie_id"), centered - value)
        )
    biases = user_biases.selectExpr(
        "'user' AS side", "user_id AS id", "n", "bias"
    ).union(
        linear_system.join(movie_biases, "movie_id").selectExpr(
            "'movie'", "movie_id", "n", "value"
        )
    )
    return biases.select("side", "id", "n", (col("bias") + global_mean).alias("level"))


def reputation_weighted_means(
    ratings: DataFrame, iterations: int = 10, smoothing: float = 0.25
) -> DataFrame:
    """Compute each movie's mean rating, iteratively reweighting raters by agreement with the means.

    A rater's weight is `1 / (smoothing + MSE)`, where MSE is measured against the current means.
    """
    with _rating_matrix(ratings) as matrix:
        unweighted_aggs = [count("*").alias("n"), avg("rating").alias("plain_mean")]
        movie_stats = checkpoint(matrix.by_column(matrix.entries).agg(*unweighted_aggs))
        scores = movie_stats.selectExpr("movie_id", "plain_mean AS score")
        weight = 1 / (smoothing + avg((col("rating") - col("score")) ** 2))
        weighted_mean = expr("try_divide(sum(weight * rating), sum(weight)) AS score")
        for _ in range(iterations):
            scored = matrix.join(scores, "movie_id")
            weighted = matrix.join(
                matrix.by_row(scored).agg(weight.alias("weight")), "user_id"
            )
            scores = checkpoint(matrix.by_column(weighted).agg(weighted_mean))
    return movie_stats.join(
        scores.withColumnRenamed("score", "weighted_mean"), "movie_id"
    )
