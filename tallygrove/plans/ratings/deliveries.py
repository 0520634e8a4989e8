"""Incremental rating ingestion, handling invalid, duplicate, updated and late-arriving rows."""

from datetime import date
from itertools import pairwise
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    datediff,
    expr,
    isnull,
    lit,
    trunc,
    unix_date,
    when,
)

from tallygrove.operators.joins import join_null_safe
from tallygrove.operators.ranking import greatest_per_key
from tallygrove.operators.records import all_present
from tallygrove.plans.ratings.polarization import (
    SCORES_SCHEMA,
    DEFAULT_THRESHOLDS,
    Evidence,
    polarization_scores,
)
from tallygrove.sources.stored import (
    StoredTable,
    compute_batch_names,
    content_fingerprint,
)
from tallygrove.sources.tables import RATINGS_SCHEMA
from tallygrove.sources.writers import run_concurrently

RATING_SCALE = [half_stars / 2 for half_stars in range(1, 11)]
GRACE_DAYS = 7


def is_late() -> Column:
    """Return whether a rating arrived more than `GRACE_DAYS` days after its `rated_at` date."""
    return datediff("arrived_on", "rated_at") > GRACE_DAYS


def quality_audit(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Count the rows that would distort scores, by arrival month and data quality issue."""
    month = trunc("arrived_on", "month").alias("month_start")
    checks = {
        "n_rows": lit(True),
        "n_null_user": isnull("user_id"),
        "n_null_movie": isnull("movie_id"),
        "n_null_rating": isnull("rating"),
        "n_null_time": isnull("rated_at"),
        "n_off_scale": ~col("rating").isin(RATING_SCALE),
        "n_late": is_late(),
    }
    counts_by_movie = ratings.groupBy(month, "movie_id").agg(
        *(count_if(condition).alias(name) for name, condition in checks.items())
    )
    unmatched_count = expr(
        "sum(if(movie_id IS NOT NULL AND listed IS NULL, n_rows, 0))"
    )
    monthly_totals = (
        counts_by_movie.join(
            movies.selectExpr("movie_id", "true AS listed"), "movie_id", "left"
        )
        .groupBy("month_start")
        .agg(
            *(F.sum(name).alias(name) for name in checks),
            unmatched_count.alias("n_unknown_movie"),
        )
    )
    deduplicated_counts = (
        ratings.groupBy("user_id", "movie_id", "rating", "rated_at")
        .agg(F.min("arrived_on").alias("arrived_on"))
        .groupBy(month)
        .count()
    )
    return monthly_totals.join(deduplicated_counts, "month_start", "left").selectExpr(
        "* EXCEPT (n_late, count)", "n_late", "n_rows - zeroifnull(count) AS n_repeats"
    )


def current_ratings(rows: DataFrame) -> DataFrame:
    """Return the latest rating per user and movie.

    Ties are broken by highest rating, then earliest arrival.
    """
    return greatest_per_key(
        rows, ["user_id", "movie_id"], "rated_at", "rating", -unix_date("arrived_on")
    )


def filter_by_arrival_year(deliveries: DataFrame, year: int) -> DataFrame:
    """Filter to one arrival year, using a date range to allow Parquet predicate pushdown."""
    return deliveries.filter(
        col("arrived_on").between(date(year, 1, 1), date(year, 12, 31))
    )


def _deduplicate_counts(counted: DataFrame) -> DataFrame:
    """Keep the maximum count for each distinct row.

    Identical rows share an arrival date and therefore a batch, so a second count is a duplicate.
    """
    return counted.groupBy(counted.drop("count").columns).agg(
        F.max("count").alias("count")
    )


class RatingStore:
    """A persisted table of `current_ratings`. Batches may be out of order, late or replayed."""

    def __init__(self, spark: SparkSession, path: str):
        key = "user_id, movie_id"
        self.ratings = StoredTable(
            spark, f"{path}/ratings", RATINGS_SCHEMA, key, current_ratings
        )
        self.quarantine = StoredTable(
            spark,
            f"{path}/quarantine",
            f"{RATINGS_SCHEMA}, count bigint",
            key,
            _deduplicate_counts,
        )

    def merge(self, batch_df: DataFrame, batch_name: str) -> None:
        """Upsert one batch. Rows with a null user, movie or rating are counted and quarantined."""
        is_complete = all_present("user_id", "movie_id", "rating")
        rejected = batch_df.filter(~is_complete).groupBy(batch_df.columns).count()
        run_concurrently(
            batch_df.sparkSession,
            lambda: self.ratings.merge(
                batch_df.filter(is_complete), batch_name, mostly_distinct=True
            ),
            lambda: self.quarantine.merge(rejected, batch_name),
        )

    def merge_years(self, deliveries: DataFrame) -> DataFrame:
        """Backfill one batch per arrival year, resuming where an interrupted run left off."""
        for year, batch_name in compute_batch_names(
            deliveries, F.year("arrived_on")
        ).items():
            self.merge(filter_by_arrival_year(deliveries, year), batch_name)
        return self.ratings.read()


class ScoreStore:
    """A persisted table of polarization scores, with one version per snapshot of the ratings."""

    def __init__(
        self, spark: SparkSession, path: str, thresholds: Evidence = DEFAULT_THRESHOLDS
    ):
        self.scores = StoredTable(spark, path, SCORES_SCHEMA)
        self._evidence = thresholds

    def refresh(
        self, ratings: DataFrame, arrived_before: date | None = None
    ) -> DataFrame:
        """Recompute the table from `ratings` and return the change for each movie.

        New ratings shift their users' means, and therefore the residuals of every movie those users
        have rated. This affects nearly all scored movies, so all are rescored in one pass, and a
        single new version applies the inserts, updates and deletes.

        Version names include a fingerprint of the ratings and the thresholds. Rerunning the latest
        refresh, or any refresh with a cutoff date, is idempotent: it adds no version and returns
        that refresh's changes.
        """
        if arrived_before:
            ratings = ratings.filter(col("arrived_on") < arrived_before)
        score_inputs = ratings.select("user_id", "movie_id", "rating")
        fingerprint = score_inputs.agg(content_fingerprint(score_inputs)).first()[0]
        suffix = f"_{fingerprint}_{self._evidence.min_n}_{self._evidence.extreme}"
        versions = self.scores.batches()
        matches = [
            name
            for name in versions[0 if arrived_before else -1 :]
            if name.endswith(suffix)
        ]
        version = matches[-1] if matches else uuid4().hex[:8] + suffix
        self.scores.replace(polarization_scores(ratings, self._evidence), version)
        next_version = dict(pairwise(versions)).get(version)
        return score_changes(
            self.scores.read(before=version), self.scores.read(before=next_version)
        )


def score_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Label each movie in either table `entered`, `left` or `stayed`, with old and new metrics."""
    old = old.selectExpr("movie_id", "n AS old_n", "controversy AS old_controversy")
    new = new.selectExpr("movie_id", "n AS new_n", "controversy AS new_controversy")
    change = when(isnull("old_n"), "entered").when(isnull("new_n"), "left")
    return join_null_safe(old, new, ["movie_id"], "full").select(
        "movie_id",
        change.otherwise("stayed").alias("change"),
        *old.columns[1:],
        *new.columns[1:],
    )
