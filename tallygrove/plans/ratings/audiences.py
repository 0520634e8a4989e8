"""Audience size estimates per genre and user clustering by genre preference."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, explode, expr, lit, year

from tallygrove.functions.aggregates import distinct_estimate, distinct_sketch
from tallygrove.functions.catalog import genre_set
from tallygrove.operators import joins
from tallygrove.operators.joins import lookup
from tallygrove.operators.partitioning import task_count
from tallygrove.operators.records import all_present
from tallygrove.operators.vectors import sparse_vectors
from tallygrove.plans.ratings.raters import compute_genre_residuals
from tallygrove.sources.workspace import checkpoint, checkpoint_with_metrics
from tallygrove.sources.writers import write_table

_PRIOR_RATINGS = 5


def store_audience_sketches(
    ratings: DataFrame, movies: DataFrame, path: str
) -> DataFrame:
    """Write a distinct-count sketch of users per genre and year, and return the stored table."""
    valid_ratings = ratings.filter(all_present("user_id", "movie_id", "rated_at"))
    movie_genres = movies.select("movie_id", genre_set("genres").alias("genres"))
    sketches = (
        lookup(valid_ratings, movie_genres, ["movie_id"])
        .withColumn("genre", explode("genres"))
        .groupBy("genre", year("rated_at").alias("rating_year"))
        .agg(count("*").alias("n_ratings"), distinct_sketch("user_id").alias("users"))
    )
    return write_table(sketches, path)


def genre_audience(sketches: DataFrame) -> DataFrame:
    """Count ratings and estimate distinct users per genre and year; a null year means all years."""
    grouping_sets = [["genre", "rating_year"], ["genre"]]
    return sketches.groupingSets(grouping_sets, "genre", "rating_year").agg(
        F.sum("n_ratings").alias("n_ratings"),
        distinct_estimate("users").alias("est_users"),
    )


def taste_clusters(
    ratings: DataFrame, movies: DataFrame, k: int = 6, min_n: int = 20, seed: int = 1
) -> DataFrame:
    """Cluster users with at least `min_n` ratings by k-means on their debiased genre preferences.

    `distance` is the Euclidean distance over all genres to the centroid of the final cluster.
    """
    active_users = (
        ratings.filter(all_present("user_id", "rating"))
        .groupBy("user_id")
        .agg(count("*").alias("n"))
        .filter(col("n") >= min_n)
    )
    by_genre = compute_genre_residuals(ratings, movies, min_n).groupBy(
        "user_id", "genre"
    )
    preferences = by_genre.agg(
        (F.sum("resid") / (count("*") + _PRIOR_RATINGS)).alias("taste")
    )
    preferences, metrics = checkpoint_with_metrics(
        active_users.join(preferences, "user_id", "left"), n=count("*")
    )
    clusters = checkpoint(_assign_clusters(preferences, k, seed))
    num_partitions = task_count(
        ratings.sparkSession, metrics["n"] / joins.ROWS_PER_TASK
    )
    preferences, assignments = (
        df.repartition(num_partitions, "user_id") for df in (preferences, clusters)
    )
    return _centroid_distances(preferences.join(assignments, "user_id"), clusters)


def _assign_clusters(preferences: DataFrame, k: int, seed: int) -> DataFrame:
    """Fit k-means on vectors with one dimension per genre and return `user_id` and `cluster_id`."""
    vectors = sparse_vectors(preferences, "user_id", "genre", "taste")
    vectors = checkpoint(vectors.sortWithinPartitions("user_id"))
    if vectors.isEmpty():
        return vectors.select("user_id", lit(0).alias("cluster_id"))
    model = KMeans(
        k=k, seed=seed, maxIter=50, tol=0.01, predictionCol="cluster_id"
    ).fit(vectors)
    return model.transform(vectors).select("user_id", "cluster_id")


def _centroid_distances(preferences: DataFrame, clusters: DataFrame) -> DataFrame:
    """Compute the distance from each user's sparse vector to its cluster centroid.

    The squared distance is expanded as |centre|^2 + sum(taste * (taste - 2 * centre)).
    """
    # Both broadcast tables have only one row per cluster.
    cluster_sizes = broadcast(clusters.groupBy("cluster_id").count())
    centroids = checkpoint(
        preferences.groupBy("cluster_id", "genre")
        .agg(F.sum("taste").alias("total"), count("*").alias("users"))
        .join(cluster_sizes, "cluster_id")
        .selectExpr("cluster_id", "genre", "users", "total / count AS centre")
    )
    squared_norms = broadcast(
        centroids.groupBy("cluster_id").agg(expr("sum(centre * centre) AS base"))
    )
    return (
        lookup(
            preferences,
            centroids,
            ["cluster_id", "genre"],
            size="users",
            null_safe=True,
        )
        .groupBy("user_id", "n", "cluster_id")
        .agg(expr("zeroifnull(sum(taste * (taste - 2 * centre))) AS own"))
        .join(squared_norms, "cluster_id")
        .selectExpr(
            "user_id", "n", "cluster_id", "sqrt(greatest(base + own, 0)) AS distance"
        )
    )
