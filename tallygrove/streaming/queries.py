"""Streaming queries, each backfilled from a directory of tables in several micro-batches."""

from pyspark.sql import DataFrame, SparkSession

from tallygrove.sources.tables import read_table
from tallygrove.sources.workspace import new_scratch_path
from tallygrove.streaming.clocks import ClockValidation
from tallygrove.streaming.polarization import TopPolarizing
from tallygrove.streaming.ratings import (
    DailyRatings,
    RatingFeed,
    RatingSittings,
    RunningResiduals,
)
from tallygrove.streaming.text import WordCounts
from tallygrove.streaming.trees import HeightRecords, NewSpecies, ThickestTrees


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word's running count and the line where it first appeared."""
    return WordCounts(spark, new_scratch_path(spark)).backfill(
        read_table(spark, data_dir, "text_lines")
    )


def stream_height_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert for each new maximum tree height in a district."""
    return HeightRecords(spark, new_scratch_path(spark)).backfill(
        read_table(spark, data_dir, "tree_lines")
    )


def stream_thickest_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trees with the largest circumference so far in each district."""
    return ThickestTrees(spark, new_scratch_path(spark)).backfill(
        read_table(spark, data_dir, "tree_lines")
    )


def stream_new_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first occurrence of each species, flagging whether its genus is also new."""
    return NewSpecies(spark, new_scratch_path(spark)).backfill(
        read_table(spark, data_dir, "tree_lines")
    )


def stream_top_polarizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 most polarizing movies, matching the batch ranking after every micro-batch."""
    job = TopPolarizing(
        spark, new_scratch_path(spark), read_table(spark, data_dir, "movies")
    )
    return job.backfill(read_table(spark, data_dir, "ratings"))


def stream_daily_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily rating counts, means and standard deviations, which are final after a week."""
    return DailyRatings(spark, new_scratch_path(spark)).backfill(
        read_table(spark, data_dir, "ratings")
    )


def stream_rating_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete ratings, deduplicated and enriched with movie details for downstream use."""
    job = RatingFeed(
        spark, new_scratch_path(spark), read_table(spark, data_dir, "movies")
    )
    return job.backfill(read_table(spark, data_dir, "ratings"))


def stream_running_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return residuals from each user's mean as of the previous day, so they never need updating."""
    return RunningResiduals(spark, new_scratch_path(spark)).backfill(
        read_table(spark, data_dir, "ratings")
    )


def stream_rating_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's ratings with a 30-minute gap. Long sessions suggest bulk entry."""
    return RatingSittings(spark, new_scratch_path(spark)).backfill(
        read_table(spark, data_dir, "ratings")
    )


def stream_clock_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store clock entries by validity and return daily counts of valid entries and each error type."""
    job = ClockValidation(spark, new_scratch_path(spark))
    return job.backfill(read_table(spark, data_dir, "clock_entries"))
