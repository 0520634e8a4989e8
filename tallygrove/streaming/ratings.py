"""Streaming jobs for ratings: daily statistics, a deduplicated feed, running residuals and sessions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    count_if,
    expr,
    try_divide,
    when,
    zeroifnull,
)

from tallygrove.functions.aggregates import stddev_from_sums
from tallygrove.functions.numbers import snap_to_zero
from tallygrove.operators.joins import lookup, prefilter
from tallygrove.operators.records import all_present
from tallygrove.plans.ratings.deliveries import is_late
from tallygrove.sources.tables import RATINGS_SCHEMA
from tallygrove.sources.workspace import checkpoint
from tallygrove.sources.writers import run_concurrently
from tallygrove.streaming.job import StatefulJob, StreamJob, sum_by_keys

SESSION_GAP = "INTERVAL 30 MINUTES"


class RatingJob(StreamJob):
    """Base class for jobs that consume the ratings stream."""

    source_schema = RATINGS_SCHEMA
    arrival_order = "unix_date(arrived_on)"


class DailyRatings(RatingJob):
    """Maintains statistics per rating date, routing late and undated rows to a side table.

    Lateness is based on each row's own arrival date. A watermark would make it depend on the
    rows in earlier batches, and would drop late rows silently.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        schema = "rated_on date, n bigint, n_late bigint, rated bigint, total double, squares double"
        self.days = self.table("days", schema, "rated_on", sum_by_keys("rated_on"))
        self.set_aside = self.table("set_aside", RATINGS_SCHEMA)

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        flagged = rows.withColumn("late", is_late())
        increments = flagged.filter(all_present("rated_at")).selectExpr(
            "date(rated_at) AS rated_on",
            "int(NOT late) AS n",
            "int(late) AS n_late",
            "int(NOT late AND rating IS NOT NULL) AS rated",
            "if(late, NULL, rating) AS total",
            "if(late, NULL, rating * rating) AS squares",
        )
        run_concurrently(
            self.spark,
            lambda: self.days.merge(increments, batch_id),
            lambda: self.set_aside.append(
                flagged.filter("late OR rated_at IS NULL"), batch_id
            ),
        )

    def result(self) -> DataFrame:
        stddev = stddev_from_sums(col("rated"), col("total"), col("squares"))
        return self.days.read().select(
            "rated_on",
            "n",
            "n_late",
            try_divide("total", "rated").alias("mean_rating"),
            stddev.alias("rating_std"),
        )


class RatingFeed(RatingJob, StatefulJob):
    """Deduplicates ratings and appends them to the feed with their movie's title and genres.

    Duplicates are detected using the job's state, so a batch never reads the feed, however late
    its rows are. Files must arrive in `arrived_on` order.
    """

    EVENT = ["user_id", "movie_id", "rated_at", "rating"]

    def __init__(self, spark: SparkSession, output: str, movies: DataFrame):
        super().__init__(spark, output)
        self.movies = movies
        self.feed = self.table(
            "feed",
            "user_id bigint, movie_id bigint, rated_at timestamp_ntz, rating double, "
            "arrived_on date, title string, genres string",
        )
        self.quarantine = self.table("quarantine", RATINGS_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        # Incomplete rows are also keyed by arrival date and batch, so they are always emitted.
        incomplete_key = when(
            ~all_present(*self.EVENT), expr("(arrived_on, now() AS batch)")
        )
        aggregates = F.min("arrived_on").alias("arrived_on"), count("*").alias("copies")
        keys = [*self.EVENT, "stray"]
        return self.first_arrivals(
            stream.withColumn("stray", incomplete_key), keys, *aggregates
        )

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        rows = checkpoint(rows)
        events = rows.filter("stray IS NULL")
        incomplete_rows = rows.filter("stray IS NOT NULL").selectExpr(
            "*", "explode(sequence(1, copies))"
        )
        rating_counts = events.groupBy("movie_id").count()
        movie_lookup = rating_counts.join(
            prefilter(self.movies, events, ["movie_id"]), "movie_id", "left"
        )
        run_concurrently(
            self.spark,
            lambda: self.feed.append(
                lookup(events, movie_lookup, ["movie_id"], size="count"), batch_id
            ),
            lambda: self.quarantine.append(incomplete_rows, batch_id),
        )

    def result(self) -> DataFrame:
        return self.feed.read()


def _compact_past_days(tallies: DataFrame) -> DataFrame:
    """Compact to two rows per user: the latest arrival date (possibly still open) and all earlier dates."""
    arrival_date = col("arrived_on")
    # Rows are aggregated by day, so each user's window is bounded by the number of days.
    is_latest = arrival_date == F.max(arrival_date).over(Window.partitionBy("user_id"))
    return sum_by_keys("user_id", "arrived_on")(
        tallies.withColumn("arrived_on", when(is_latest, arrival_date))
    )


class RunningResiduals(RatingJob):
    """Appends each rating with its residual from the user's mean over earlier arrival dates.

    Files must arrive in `arrived_on` order. One day's rows may span several batches.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        schema = "user_id bigint, arrived_on date, n bigint, total double"
        self.tallies = self.table("tallies", schema, "user_id", _compact_past_days)
        self.residuals = self.table(
            "residuals",
            "user_id bigint, movie_id bigint, rating double, arrived_on date, "
            "prior_n bigint, prior_mean double, resid double",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter(all_present("user_id", "rating")).drop("rated_at")

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        user_day_keys = ["user_id", "arrived_on"]
        batch_totals = checkpoint(
            rows.groupBy(user_day_keys).agg(
                count("*").alias("n"), F.sum("rating").alias("total")
            )
        )
        user_window = Window.partitionBy("user_id").orderBy(
            asc_nulls_first("arrived_on")
        )
        prior_window = user_window.rowsBetween(Window.unboundedPreceding, -1)
        stored_totals = self.tallies.read_keys(batch_totals, batch_id).join(
            batch_totals, "user_id", "left_semi"
        )
        daily_totals = sum_by_keys(*user_day_keys)(
            batch_totals.unionByName(stored_totals).repartition("user_id")
        )
        prior_stats = daily_totals.select(
            *user_day_keys,
            "n",
            zeroifnull(F.sum("n").over(prior_window)).alias("prior_n"),
            (F.sum("total").over(prior_window) / F.sum("n").over(prior_window)).alias(
                "prior_mean"
            ),
        )
        resid = snap_to_zero(col("rating") - col("prior_mean"))
        residuals = lookup(rows, prior_stats, user_day_keys, size="n").withColumn(
            "resid", resid
        )
        run_concurrently(
            self.spark,
            lambda: self.residuals.append(residuals, batch_id),
            lambda: self.tallies.merge(batch_totals, batch_id),
        )

    def result(self) -> DataFrame:
        return self.residuals.read()


def merge_sittings(spans: DataFrame) -> DataFrame:
    """Merge each user's activity intervals into sessions when they are at most `SESSION_GAP` apart."""
    aggregates = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        *(F.sum(name).alias(name) for name in ("n", "rated", "total")),
    ]
    # Intervals that start in the same gap-sized bucket share a session. Pre-aggregating them bounds
    # each user's window by the number of buckets, however many ratings the user sends.
    time_bucket = expr(f"(started_at - TIMESTAMP_NTZ '0001-01-01') DIV {SESSION_GAP}")
    user_window = Window.partitionBy("user_id").orderBy("started_at")
    previous_end = F.max("ended_at").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.groupBy("user_id", time_bucket)
        .agg(*aggregates)
        .withColumn("opens", col("started_at") > previous_end + expr(SESSION_GAP))
        .withColumn("sitting", count_if("opens").over(user_window))
        .groupBy("user_id", "sitting")
        .agg(*aggregates)
        .drop("sitting")
    )


class RatingSittings(RatingJob):
    """Maintains each user's rating sessions. A late rating can extend a session or merge two."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.sittings = self.table(
            "sittings",
            "user_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz, "
            "n bigint, rated bigint, total double",
            "user_id",
            merge_sittings,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter(all_present("user_id", "rated_at")).selectExpr(
            "user_id",
            "rated_at AS started_at",
            "rated_at AS ended_at",
            "1 AS n",
            "int(rating IS NOT NULL) AS rated",
            "rating AS total",
        )

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        self.sittings.merge(rows, batch_id)

    def result(self) -> DataFrame:
        return self.sittings.read().selectExpr(
            "user_id",
            "started_at",
            "ended_at",
            "n",
            "try_divide(total, rated) AS mean_rating",
        )
