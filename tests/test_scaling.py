"""Test each job's total shuffle volume and maximum per-task load."""

from functools import partial

import pytest

from tallygrove.operators import bands, cooccurrence, joins, matrix
from tallygrove.operators.factorization import factorize
from tallygrove.plans.ratings import (
    audiences,
    camps,
    consensus,
    deliveries,
    divides,
    intervals,
    prediction,
    raters,
    recommendation,
)
from tallygrove.plans.trees.district_model import impute_districts
from tallygrove.sources.stored import StoredTable
from tallygrove.streaming.job import sum_by_keys
from tests.helpers import NO_AUTOMATIC_BROADCASTS, assert_rows_equal, settings
from tests.traffic import measure_traffic

NUM_ROWS = 48_000
NUM_MOVIES = 400


@pytest.fixture
def ratings(spark):
    """Synthetic ratings of randomly chosen movies, 120 per user."""
    return spark.range(0, NUM_ROWS, 1, 4).selectExpr(
        "id div 120 AS user_id",
        f"pmod(xxhash64(id), {NUM_MOVIES}) AS movie_id",
        "(1 + pmod(hash(id), 10)) / 2 AS rating",
    )


@pytest.fixture
def sparse_ratings(ratings):
    """The same ratings spread over more movies, so that each movie has about 30."""
    return ratings.withColumn("movie_id", ratings.movie_id * 4 + ratings.user_id % 4)


@pytest.fixture
def movies(spark):
    genres = "concat_ws('|', 'a' || id % 5, 'b' || id % 7) AS genres"
    return spark.range(NUM_MOVIES).selectExpr("id AS movie_id", genres)


@pytest.fixture
def many_tasks(spark):
    """Use many uncoalesced shuffle partitions to simulate joins on large tables."""
    uncoalesced = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with settings(spark, {"spark.sql.shuffle.partitions": "48", **uncoalesced}):
        yield


@pytest.fixture
def traffic(spark, tmp_path_factory, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", NUM_ROWS // 16)
    monkeypatch.setattr(matrix, "ENTRIES_PER_TASK", NUM_ROWS // 32)
    with settings(spark, NO_AUTOMATIC_BROADCASTS):
        yield partial(measure_traffic, spark, tmp_path_factory.mktemp("events"))


def test_correlations_avoid_shuffling_rating_pairs(ratings, traffic, monkeypatch):
    monkeypatch.setattr(cooccurrence, "PRODUCTS_PER_TASK", 50_000)
    metrics = traffic(
        lambda: divides.same_divide_movies(ratings, min_users=40).collect()
    )
    assert metrics.size < 150 * NUM_ROWS


def test_band_and_stripe_strategies_produce_same_sums(spark, monkeypatch):
    column_expr = f"if(id % 12 < 2, id % 12, pmod(hash(id), 60) - {2**40})"
    cells = (
        spark.range(3_600)
        .selectExpr("id div 12 AS r", f"{column_expr} AS c")
        .distinct()
    )
    cells = cells.filter("c >= 0 OR r < 150").selectExpr("*", "hash(r, c) / 1e9 AS v")
    pairs = (
        cells.toDF("r", "a", "x").join(cells.toDF("r", "b", "y"), "r").filter("a < b")
    )
    terms = pairs.selectExpr(
        "a", "b", "1 n", "x", "y", "x * x xx", "y * y yy", "x * y xy"
    )
    expected = (
        terms.groupBy("a", "b")
        .sum(*terms.columns[2:])
        .filter("`sum(n)` >= 5")
        .collect()
    )
    with monkeypatch.context() as patch:
        patch.setattr(bands, "PRODUCTS_PER_STEP", 100)
        patch.setattr(cooccurrence, "_multiply", None)
        assert_rows_equal(
            cooccurrence.shared_row_sums(cells, "r", "c", "v", 5), expected
        )
    monkeypatch.setattr(bands, "CELLS_PER_BAND", 10)
    monkeypatch.setattr(cooccurrence, "PRODUCTS_PER_TASK", 400)
    monkeypatch.setattr(cooccurrence, "CELLS_PER_PIECE", 8)
    monkeypatch.setattr(cooccurrence, "_multiply_in_bands", None)
    assert_rows_equal(cooccurrence.shared_row_sums(cells, "r", "c", "v", 5), expected)


def test_offers_avoid_shuffling_wide_aggregates(ratings, movies, traffic, many_tasks):
    metrics = traffic(
        lambda: raters.recommend_offers(
            ratings, movies, movies.filter("movie_id < 40")
        ).collect()
    )
    assert metrics.size < 40 * NUM_ROWS


def test_recommendations_shuffle_each_rating_only_a_few_times(sparse_ratings, traffic):
    assert (
        traffic(lambda: recommendation.recommend(sparse_ratings).collect()).rows
        < 4.7 * NUM_ROWS
    )


def test_factors_are_unchanged_when_columns_exceed_broadcast_limit(
    sparse_ratings, traffic, monkeypatch
):
    fit = partial(factorize, sparse_ratings, *sparse_ratings.columns, rank=2, sweeps=2)
    models = [fit()]
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 1)
    monkeypatch.setattr(matrix, "COLUMNS_PER_SCAN", 600)
    assert traffic(lambda: models.append(fit())).rows < 4 * NUM_ROWS
    assert_rows_equal(models[1].rows, models[0].rows)
    assert_rows_equal(models[1].columns, models[0].columns)


def test_matrix_join_adds_no_duplicates_when_row_has_more_shards_than_tasks(
    spark, as_if_huge
):
    entries = spark.range(2_000).selectExpr("1L AS user", "id AS item")
    with matrix.SparseMatrix(entries, "user", "item") as sparse:
        assert sparse.join(entries.groupBy("user").count(), "user").count() == 2_000


def test_camp_prediction_aggregates_equations_before_shuffle(sparse_ratings, traffic):
    pairs = sparse_ratings.filter("user_id = 0").drop("rating")
    metrics = traffic(lambda: prediction.predict_camps(sparse_ratings, pairs).collect())
    assert metrics.size < 170 * NUM_ROWS


def test_task_group_shuffles_equations_once_per_movie(
    sparse_ratings, traffic, monkeypatch
):
    fit = partial(factorize, sparse_ratings, *sparse_ratings.columns, sweeps=1)
    models = []
    assert traffic(lambda: models.append(fit())).size < 26 * NUM_ROWS
    monkeypatch.setattr(matrix, "ENTRIES_PER_TASK", NUM_ROWS)
    ungrouped_model = fit()
    assert_rows_equal(models[0].rows, ungrouped_model.rows)
    assert_rows_equal(models[0].columns, ungrouped_model.columns)


def test_rating_prediction_aggregates_equations_before_shuffle(sparse_ratings, traffic):
    pairs = sparse_ratings.filter("user_id = 0").drop("rating")
    metrics = traffic(
        lambda: prediction.predict_ratings(sparse_ratings, pairs).collect()
    )
    assert metrics.size < 150 * NUM_ROWS


def test_factor_replication_is_bounded_above_broadcast_limit(
    sparse_ratings, traffic, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 1)
    metrics = traffic(
        lambda: factorize(sparse_ratings, *sparse_ratings.columns, sweeps=1)
    )
    assert metrics.rows < 2.3 * NUM_ROWS and metrics.size < 54 * NUM_ROWS


def test_main_axis_iteration_shuffles_few_rows(sparse_ratings, traffic, monkeypatch):
    metrics = []

    def measure_one_iteration(movies, key, product):
        ones = movies.selectExpr(key, "1D AS value")
        metrics.append(
            traffic(lambda: product(ones).groupBy(key).sum("term").collect())
        )
        return ones

    monkeypatch.setattr(divides, "leading_eigenvector", measure_one_iteration)
    divides.main_divide_axis(sparse_ratings)
    assert metrics[0].rows < NUM_ROWS / 8


def test_genre_affinity_avoids_shuffling_exploded_genres(
    ratings, movies, traffic, many_tasks
):
    assert (
        traffic(lambda: raters.compute_genre_affinity(ratings, movies).collect()).rows
        < 2.2 * NUM_ROWS
    )


def test_camp_tastes_avoid_shuffling_member_genre_pairs(
    ratings, movies, traffic, many_tasks
):
    assert (
        traffic(lambda: camps.camp_tastes(ratings, movies).collect()).rows
        < 5 * NUM_ROWS
    )


def test_district_imputation_skips_coarse_grid_near_known_trees(spark, traffic):
    # Synthetic survey lines. Every tenth is training data; the rest are about 110 m away.
    line_expr = (
        "format_string('%.6f, %.6f;%d;;VALMORNE %dE ARRDT;;;;100;10;;;Acer;rubrum;%d-01-01', "
        "if(id % 10 = 0, 46, 46.001) + hash(id) / 2e13, 3 + hash(-id) / 2e13, "
        "id, 2 + id % 9, if(id % 10 = 0, 2023, 2024))"
    )
    lines = spark.range(1_000).selectExpr(
        "id AS line_id", "'a' AS file_name", f"{line_expr} AS line"
    )
    predictions = []
    metrics = traffic(lambda: predictions.extend(impute_districts(lines).collect()))
    assert len(predictions) == 900 and all(row.predicted for row in predictions)
    assert metrics.rows < 110 * 900


def test_taste_clusters_avoid_shuffling_exploded_genres(
    ratings, movies, traffic, many_tasks, monkeypatch
):
    def assign_single_cluster(tastes, k, seed):
        return tastes.selectExpr("user_id", "0 AS cluster_id").distinct()

    monkeypatch.setattr(audiences, "_assign_clusters", assign_single_cluster)
    assert (
        traffic(lambda: audiences.taste_clusters(ratings, movies)).rows < 2.5 * NUM_ROWS
    )


def test_taste_clusters_have_bounded_shuffle_read_per_task(ratings, movies, traffic):
    metrics = traffic(lambda: audiences.taste_clusters(ratings, movies, k=2).collect())
    assert metrics.most_received < NUM_ROWS / 7


def test_upsert_shuffles_each_row_once(spark, ratings, traffic, tmp_path):
    df = ratings.selectExpr(
        "*", "TIMESTAMP_NTZ '2024' rated_at", "DATE '2024' arrived_on"
    )
    store = deliveries.RatingStore(spark, str(tmp_path))
    store.merge(df.filter("rating < 3"), "low")
    assert (
        traffic(lambda: store.merge(df.filter("rating >= 3"), "high")).rows
        < 1.1 * NUM_ROWS
    )
    assert_rows_equal(store.ratings.read(), deliveries.current_ratings(df))
    assert len(store.ratings.read().inputFiles()) == len(store.ratings.live_folders())


def test_merge_aggregates_hot_key_before_shuffle(spark, traffic, tmp_path, monkeypatch):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 100)
    table = StoredTable(
        spark, str(tmp_path), "id bigint, n bigint", "id", sum_by_keys("id")
    )
    hot_key_df = spark.range(NUM_ROWS).selectExpr("7L AS id", "1L AS n")
    assert (
        traffic(lambda: table.merge(hot_key_df, 1, mostly_distinct=True)).most_received
        < 100
    )
    assert_rows_equal(table.read(), [(7, NUM_ROWS)])


def test_merge_preserves_existing_bucket_hash_function(spark, tmp_path):
    df = spark.range(50).selectExpr("id", "1L AS n")
    bucketed_df = df.selectExpr("*", "pmod(xxhash64(id), 3) || 'of3' AS bucket")
    bucketed_df.write.partitionBy("bucket").parquet(str(tmp_path / "000000001-full-0"))
    table = StoredTable(
        spark, str(tmp_path), "id bigint, n bigint", "id", sum_by_keys("id")
    )
    table.merge(df.filter("id < 2"), 1)
    assert_rows_equal(table.read(), [(key, 1 + (key < 2)) for key in range(50)])


def test_contrarian_detection_has_bounded_task_output(ratings, traffic):
    assert (
        traffic(lambda: raters.find_contrarian_users(ratings).collect()).most_passed_on
        < NUM_ROWS / 7
    )


def test_mixture_residual_counts_have_bounded_task_output(ratings, traffic):
    assert (
        traffic(lambda: camps.two_camp_mixture(ratings).collect()).most_passed_on
        < NUM_ROWS / 7
    )


def test_reputation_iterations_shuffle_only_aggregated_scores(sparse_ratings, traffic):
    metrics = traffic(
        lambda: consensus.reputation_weighted_means(sparse_ratings, 4).collect()
    )
    assert metrics.rows < 2.2 * NUM_ROWS and metrics.size < 40 * NUM_ROWS


def test_distinct_movie_counts_have_bounded_shuffle_read_per_task(ratings, traffic):
    assert (
        traffic(lambda: raters.build_rating_profiles(ratings).collect()).most_received
        < NUM_ROWS / 7
    )


def test_interval_residual_binning_has_bounded_task_output(ratings, traffic):
    metrics = traffic(lambda: intervals.score_intervals(ratings, draws=10).collect())
    assert metrics.most_passed_on < NUM_ROWS / 10
