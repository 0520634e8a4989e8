"""Incremental ranking of polarizing movies without rescoring the full history."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from tallygrove.functions.aggregates import stddev_from_sums
from tallygrove.functions.numbers import snap_to_zero
from tallygrove.operators.joins import lookup
from tallygrove.operators.records import all_present
from tallygrove.plans.ratings.polarization import (
    DEFAULT_THRESHOLDS,
    Evidence,
    with_controversy_score,
)
from tallygrove.plans.ratings.rankings import TOP_OVERALL, top_polarizing
from tallygrove.sources.workspace import checkpoint
from tallygrove.sources.writers import run_concurrently
from tallygrove.streaming.job import sum_by_keys
from tallygrove.streaming.ratings import RatingJob


class TopPolarizing(RatingJob):
    """Overwrites the stored ranking after each micro-batch, always matching the batch job's result.

    A micro-batch only changes the mean ratings of its own users. Their previous ratings are
    retracted from the movie aggregates using the old mean and reapplied using the new one. Min and
    max cannot be retracted, so the aggregates count residuals beyond each extreme threshold instead.
    History is bucketed by user and filtered on read, so only the affected users' rows are shuffled.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        movies: DataFrame,
        thresholds: Evidence = DEFAULT_THRESHOLDS,
        k: int = TOP_OVERALL,
    ):
        super().__init__(spark, output)
        self.movies = movies
        self.evidence = thresholds
        self.k = k
        history_schema = "user_id bigint, movie_id bigint, rating double, count bigint"
        self.history = self.table("history", history_schema, "user_id")
        user_sums_schema = "user_id bigint, n bigint, rated bigint, total double"
        self.user_sums = self.table(
            "user_sums", user_sums_schema, "user_id", sum_by_keys("user_id")
        )
        self.movie_sums = self.table(
            "movie_sums",
            "movie_id bigint, n bigint, rated bigint, total double, squares double, "
            "positive bigint, low bigint, high bigint",
            "movie_id",
            sum_by_keys("movie_id"),
        )
        self.ranking = self.table(
            "ranking",
            "rk int, movie_id bigint, title string, n bigint, "
            "resid_std double, balance double, controversy double",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(all_present("user_id")).select(
            "user_id", "movie_id", "rating"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = checkpoint(batch_df.groupBy(batch_df.columns).count())
        user_deltas_df = checkpoint(
            batch_df.groupBy("user_id").agg(
                expr("sum(count) AS n"),
                expr("sum(if(rating IS NULL, 0, count)) AS rated"),
                expr("sum(count * rating) AS total"),
            )
        )
        run_concurrently(
            self.spark,
            lambda: self.movie_sums.merge(
                self._movie_changes(batch_df, user_deltas_df, batch_id), batch_id
            ),
            lambda: self.user_sums.merge(user_deltas_df, batch_id),
            lambda: self.history.append(batch_df, batch_id),
        )
        self.ranking.replace(
            top_polarizing(self._scores(), self.movies, self.k), batch_id
        )

    def result(self) -> DataFrame:
        return self.ranking.read()

    def _movie_changes(
        self, batch_df: DataFrame, user_deltas_df: DataFrame, batch_id: int
    ) -> DataFrame:
        def union_with_history(new_df: DataFrame, history_df: DataFrame) -> DataFrame:
            return history_df.selectExpr("*", "true AS old").union(
                new_df.selectExpr("*", "false")
            )

        previous_sums_df = self.user_sums.read_keys(user_deltas_df, batch_id).join(
            user_deltas_df, "user_id", "left_semi"
        )
        user_means_df = (
            union_with_history(user_deltas_df, previous_sums_df)
            .groupBy("user_id")
            .agg(
                F.sum("n").alias("user_rows"),
                expr(
                    "try_divide(sum(if(old, total, 0)), sum(if(old, rated, 0))) AS old_mean"
                ),
                expr("try_divide(sum(total), sum(rated)) AS new_mean"),
            )
        )
        ratings_df = union_with_history(
            batch_df, self.history.read_keys(user_deltas_df, batch_id)
        )
        changelog_df = (
            lookup(ratings_df, user_means_df, ["user_id"], size="user_rows")
            .filter(all_present("user_rows"))
            .selectExpr(
                "*", "stack(2, count, new_mean, -count, old_mean) AS (times, mean)"
            )
            .filter("old OR times > 0")
        )
        residual = snap_to_zero(col("rating") - col("mean"))

        def signed_count_if(condition: Column) -> Column:
            return when(condition, col("times")).otherwise(0)

        return changelog_df.select(
            "movie_id",
            col("times").alias("n"),
            signed_count_if(residual.isNotNull()).alias("rated"),
            (col("times") * residual).alias("total"),
            (col("times") * residual * residual).alias("squares"),
            signed_count_if(residual > 0).alias("positive"),
            signed_count_if(residual < -self.evidence.extreme).alias("low"),
            signed_count_if(residual > self.evidence.extreme).alias("high"),
        )

    def _scores(self) -> DataFrame:
        residual_stddev = stddev_from_sums(col("rated"), col("total"), col("squares"))
        return with_controversy_score(
            self.movie_sums.read()
            .filter(
                self.evidence.enough_ratings()
                & expr("low > 0 AND high > 0 AND rated > 1")
            )
            .withColumns(
                {"resid_std": residual_stddev, "prop_pos": col("positive") / col("n")}
            )
        )
