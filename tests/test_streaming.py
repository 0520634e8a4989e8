"""Test that streaming results are unaffected by crashes and micro-batch boundaries."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from functools import partial
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallygrove.sources.tables import RATINGS_SCHEMA, read_table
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
from tests.helpers import assert_matches_statement, assert_rows_equal, stated

JOBS = {
    "stream_word_count": (WordCounts, "text_lines"),
    "stream_height_records": (HeightRecords, "tree_lines"),
    "stream_thickest_by_district": (ThickestTrees, "tree_lines"),
    "stream_new_species": (NewSpecies, "tree_lines"),
    "stream_top_polarizing": (TopPolarizing, "ratings", "movies"),
    "stream_daily_ratings": (DailyRatings, "ratings"),
    "stream_rating_feed": (RatingFeed, "ratings", "movies"),
    "stream_running_residuals": (RunningResiduals, "ratings"),
    "stream_rating_sessions": (RatingSittings, "ratings"),
    "stream_clock_errors": (ClockValidation, "clock_entries"),
}


@contextmanager
def crash_after_a_write(job):
    """Simulate a crash after the job's first table commits a batch, but before any other does."""
    original_commit = job.tables[0]._commit

    def crash(*args):
        raise OSError("made-up crash")

    for table in job.tables:
        table._commit = crash
    job.tables[0]._commit = lambda *args: crash(original_commit(*args))
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        yield


def assert_side_tables(job, data_dir: str) -> None:
    """Assert that rows routed to the job's side output tables are written exactly once."""
    ratings_df = read_table(job.spark, data_dir, "ratings")
    if isinstance(job, DailyRatings):
        late_or_undated = "rated_at IS NULL OR arrived_on > date(rated_at) + 7"
        assert_rows_equal(job.set_aside.read(), ratings_df.filter(late_or_undated))
    if isinstance(job, RatingFeed):
        assert_rows_equal(
            job.quarantine.read(), ratings_df.exceptAll(ratings_df.dropna())
        )
    if isinstance(job, ClockValidation):
        readings = stated(data_dir, "clock_readings").drop_duplicates("entry_id")
        for table, column in ((job.entries, "seconds"), (job.quarantine, "error")):
            expected = readings[["entry_id", column]].dropna().astype(object).to_numpy()
            assert_rows_equal(table.read().select("entry_id", column), expected)


def run_with_a_crash(spark, awkward_dir, tmp_path, name):
    job_class, source_table, *static_tables = JOBS[name]
    job_args = [
        str(tmp_path / "output"),
        *(read_table(spark, awkward_dir, t) for t in static_tables),
    ]
    rows = pq.read_table(f"{awkward_dir}/{source_table}.parquet")
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    batch_boundaries = [0, 1, len(rows) * 3 // 4, len(rows)]
    for batch_id, (start, end) in enumerate(pairwise(batch_boundaries)):
        pq.write_table(rows[start:end], landing_dir / f"{batch_id}.parquet")
        if batch_id == 1:
            with crash_after_a_write(failing_job := job_class(spark, *job_args)):
                failing_job.catch_up(str(landing_dir))
        job = job_class(spark, *job_args)
        job.catch_up(str(landing_dir))
    return job


@pytest.fixture(scope="module")
def crashed_runs(spark, awkward_dir, tmp_path_factory):
    """Run all jobs concurrently over three uneven batches, crashing once on the second batch."""
    run_job = partial(run_with_a_crash, spark, awkward_dir)
    with ThreadPoolExecutor(5) as pool:
        return {
            name: pool.submit(run_job, tmp_path_factory.mktemp(name), name)
            for name in JOBS
        }


@pytest.mark.parametrize("name", JOBS)
def test_results_unaffected_by_crash_and_uneven_batches(
    crashed_runs, awkward_dir, name
):
    job = crashed_runs[name].result()
    assert_matches_statement(job.result(), awkward_dir, name)
    assert_side_tables(job, awkward_dir)


def test_backfill_resumes_after_crash_and_is_idempotent(spark, awkward_dir, tmp_path):
    lines_df = read_table(spark, awkward_dir, "text_lines")
    job = WordCounts(spark, str(tmp_path))
    with crash_after_a_write(job):
        job.backfill(lines_df)
    for _ in range(2):
        counts_df = WordCounts(spark, str(tmp_path)).backfill(lines_df)
        assert_matches_statement(counts_df, awkward_dir, "stream_word_count")


def ingest_ratings(job, landing_dir, *ratings: tuple) -> None:
    job.spark.createDataFrame(list(ratings), RATINGS_SCHEMA).write.mode(
        "append"
    ).parquet(str(landing_dir))
    job.catch_up(str(landing_dir))


def test_late_rating_merges_two_sessions(spark, tmp_path):
    noon = datetime(2024, 1, 1, 12)
    day = date(2024, 1, 1)
    first_ts, middle_ts, last_ts = (
        noon + timedelta(minutes=minutes) for minutes in (0, 30, 60)
    )
    job = RatingSittings(spark, str(tmp_path / "output"))
    ingest_ratings(
        job, tmp_path / "landing", (1, 1, 1.0, first_ts, day), (1, 2, 4.0, last_ts, day)
    )
    assert job.result().count() == 2
    ingest_ratings(
        job, tmp_path / "landing", (1, 3, None, middle_ts, date(2024, 12, 31))
    )
    assert_rows_equal(job.result(), [(1, first_ts, last_ts, 3, 2.5)])
    assert spark.read.parquet(*job.sittings.live_folders()).count() == 1


def test_feed_deduplicates_without_scanning_output_table(
    spark, awkward_dir, tmp_path, monkeypatch
):
    old_rating, new_rating = (
        (1, 1, 4.0, datetime(year, 1, 1)) for year in (2021, 2024)
    )
    job = RatingFeed(
        spark, str(tmp_path / "output"), read_table(spark, awkward_dir, "movies")
    )
    ingest_ratings(job, tmp_path / "landing", (*old_rating, date(2021, 1, 1)))
    with monkeypatch.context() as patch:
        patch.setattr(job.feed, "_scan", None)
        ingest_ratings(
            job,
            tmp_path / "landing",
            (*old_rating, date(2024, 1, 1)),
            (*new_rating, date(2024, 1, 1)),
        )
    assert_rows_equal(job.result().selectExpr("year(arrived_on)"), [(2021,), (2024,)])


def test_prior_stats_exclude_same_day_rows_across_batches(spark, tmp_path):
    job = RunningResiduals(spark, str(tmp_path / "output"))
    for rating, day in ((1.0, 1), (2.0, 2), (3.0, 2), (4.0, 3)):
        ingest_ratings(
            job, tmp_path / "landing", (1, 1, rating, None, date(2024, 1, day))
        )
    expected = [(1.0, 0, None), (2.0, 1, 1.0), (3.0, 1, 1.0), (4.0, 3, 2.0)]
    assert_rows_equal(job.result().select("rating", "prior_n", "prior_mean"), expected)


def test_feed_state_writes_skip_row_count_lookups(spark, awkward_dir, tmp_path):
    job = RatingFeed(
        spark, str(tmp_path / "output"), read_table(spark, awkward_dir, "movies")
    )
    rows = [
        (user_id, 1, 4.0, datetime(2024, 1, 1), date(2024, 1, 1))
        for user_id in range(100)
    ]
    spark.createDataFrame(rows, RATINGS_SCHEMA).write.parquet(str(tmp_path / "landing"))
    query = job.start(str(tmp_path / "landing"), availableNow=True)
    query.awaitTermination()
    lookup_count = (
        query.recentProgress[0].stateOperators[0].customMetrics["rocksdbGetCount"]
    )
    assert job.result().count() == 100 and lookup_count < 150
