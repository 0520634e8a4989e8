"""Test the physical plan properties that queries need to scale to large tables."""

import os
import re
from pathlib import Path

import pytest

from tallygrove.operators import joins
from tallygrove.plans.clocks.conversion import clock_seconds
from tallygrove.plans.ratings import campaigns, csv_feeds, deliveries, rankings
from tallygrove.plans.ratings.polarization import polarization_scores
from tallygrove.plans.text.counts import word_count
from tallygrove.plans.trees import inventory, register, reports, stock
from tallygrove.sources.tables import read_table
from tallygrove.streaming.polarization import TopPolarizing
from tests.helpers import NO_AUTOMATIC_BROADCASTS, settings


@pytest.fixture
def table(spark):
    data_dir = str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))
    with settings(spark, NO_AUTOMATIC_BROADCASTS):
        yield lambda name: read_table(spark, data_dir, name)


@pytest.fixture
def plan(capsys):
    """Return a function that gets the executed plan and asserts no Python step or cross join."""

    def get_executed_plan(df) -> str:
        df.collect()
        df.explain()
        plan_text = capsys.readouterr().out.split("== Initial Plan ==")[0]
        assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan_text)
        return plan_text

    return get_executed_plan


def test_word_count_partially_aggregates_before_single_shuffle(table, plan):
    plan_text = plan(word_count(table("text_lines"), min_count=5))
    assert plan_text.count("Exchange") == 1 and "partial_count" in plan_text
    assert "ReadSchema: struct<line:string>" in plan_text


def test_clock_conversion_avoids_shuffle(table, plan):
    assert "Exchange" not in plan(clock_seconds(table("clock_entries")))


def test_tallest_tree_avoids_global_sort_and_splits_each_line_once(table, plan):
    plan_text = plan(reports.tallest_tree(table("tree_lines")))
    assert "TakeOrderedAndProject" in plan_text and "Exchange" not in plan_text
    assert plan_text.count("split(") == 1


def test_thickest_by_district_uses_broadcast_join(table, plan):
    plan_text = plan(reports.thickest_by_district(table("tree_lines")))
    assert "BroadcastHashJoin" in plan_text and "SortMergeJoin" not in plan_text


def test_csv_parsing_avoids_hash_shuffle(table, plan):
    plan_text = plan(csv_feeds.parse_ratings(table("rating_csv_lines")))
    assert "Exchange hashpartitioning" not in plan_text


def test_scores_prune_scan_and_compute_user_means_once(table, plan, monkeypatch):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 100)
    plan_text = plan(polarization_scores(table("ratings")))
    assert (
        "rated_at" not in plan_text
        and "PushedFilters: [IsNotNull(user_id)]" in plan_text
    )
    assert (
        re.search(r"ReusedExchange .*hashpartitioning\(user_id", plan_text)
        and "Window" not in plan_text
    )
    assert plan_text.count("FileScan") == 2


def test_group_rankings_are_limited_before_shuffle(table, plan):
    by_genre = rankings.top_by_genre(
        polarization_scores(table("ratings")), table("movies")
    )
    for ranking in (by_genre, stock.tallest_per_genus(table("tree_lines"))):
        assert re.search(r"WindowGroupLimit .*, 5, Partial", plan(ranking))


def test_rating_bursts_apply_window_to_daily_aggregates(table, plan):
    plan_text = plan(campaigns.rating_bursts(table("ratings")))
    assert plan_text.index("Window") < plan_text.index("partial_count")


def test_arrival_year_filter_is_pushed_down_to_parquet(table, plan):
    plan_text = plan(
        deliveries.filter_by_arrival_year(table("ratings"), 2021).groupBy().count()
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(arrived_on,2021-01-01\), Less", plan_text
    )


def test_history_is_filtered_to_batch_users_before_shuffle(
    spark, table, plan, tmp_path
):
    job = TopPolarizing(spark, str(tmp_path), table("movies"))
    history = spark.range(1_000).selectExpr(
        "id AS user_id", "1L movie_id", "3D rating", "1L count"
    )
    job.history.append(history, 0)
    batch = history.where("user_id < 3")
    user_totals = batch.selectExpr("user_id", "1L AS n", "1L AS rated", "3D AS total")
    plan_nodes = plan(job._movie_changes(batch, user_totals, 1)).splitlines()
    scan_index = next(
        index for index, node in enumerate(plan_nodes) if "FileScan" in node
    )
    scan_consumer = next(
        node for node in plan_nodes[scan_index::-1] if re.search("Join|Exchange", node)
    )
    assert re.search("BroadcastHashJoin.*LeftSemi", scan_consumer)


LINE_JOBS = {
    "thickest": (
        "tree_lines",
        lambda lines, _: reports.thickest_by_district(lines).collect(),
    ),
    "inventory": ("tree_lines", inventory.load_inventory),
    "ratings": ("rating_csv_lines", csv_feeds.load_ratings),
    "movies": ("movie_csv_lines", csv_feeds.load_movies),
    "register": (
        "tree_lines",
        lambda lines, path: register.TreeRegister(lines.sparkSession, path).merge_lines(
            lines
        ),
    ),
}


@pytest.mark.parametrize("name", LINE_JOBS)
def test_raw_lines_are_scanned_once(spark, awkward_dir, tmp_path, name):
    source, job = LINE_JOBS[name]
    lines = read_table(spark, awkward_dir, source).selectExpr("*", "line_id AS line_no")
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    job(lines.mapInArrow(count_rows, lines.schema), str(tmp_path))
    assert rows_scanned.value == lines.count()
