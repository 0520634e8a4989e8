"""Test properties of the rating jobs that comparing final results does not cover."""

from datetime import date, datetime, timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, xxhash64

from tallygrove.operators.factorization import Factorization
from tallygrove.plans.ratings import (
    audiences,
    campaigns,
    prediction,
    raters,
    recommendation,
)
from tallygrove.plans.ratings.deliveries import RatingStore, ScoreStore
from tallygrove.plans.ratings.polarization import Evidence, polarization_scores
from tallygrove.sources.tables import RATINGS_SCHEMA, read_table
from tests.helpers import assert_matches_statement, assert_rows_equal


@pytest.fixture
def ratings(spark, awkward_dir):
    return read_table(spark, awkward_dir, "ratings")


def test_scores_are_invariant_to_user_bias_and_partitioning(ratings):
    shifted = ratings.withColumn(
        "rating", expr("rating + user_id % 7 / 10")
    ).repartition(9)
    thresholds = Evidence(extreme=0.7501)
    assert_rows_equal(
        polarization_scores(shifted, thresholds),
        polarization_scores(ratings, thresholds),
    )


def test_upsert_is_order_independent_and_idempotent(
    spark, ratings, awkward_dir, tmp_path
):
    store = RatingStore(spark, str(tmp_path))
    for name, parity in (("odd", 1), ("even", 0), ("odd again", 1)):
        store.merge(ratings.where(F.day("arrived_on") % 2 == parity), name)
    assert_matches_statement(store.ratings.read(), awkward_dir, "ratings_upsert")
    rejected = ratings.exceptAll(
        ratings.dropna(subset=["user_id", "movie_id", "rating"])
    )
    assert_rows_equal(
        store.quarantine.read(), rejected.groupBy(ratings.columns).count()
    )


def test_refresh_inserts_updates_and_deletes_once(spark, tmp_path):
    early, late = date(2024, 1, 1), date(2024, 6, 1)
    rows = [(1, 10, 5.0), (1, 20, 3.0), (2, 10, 1.0), (2, 20, 5.0)]
    rows = [(*row, None, early) for row in rows]
    # User 1's mean rises to 4.5, so movie 10 loses its only high residual without a new rating.
    new_rows = [
        (1, 30, 5.0),
        (1, 30, 5.0),
        (3, 40, 1.0),
        (3, 50, 5.0),
        (4, 40, 5.0),
        (4, 60, 1.0),
    ]
    deliveries = spark.createDataFrame(
        rows + [(*row, None, late) for row in new_rows], RATINGS_SCHEMA
    )
    store = ScoreStore(spark, str(tmp_path), Evidence(min_n=2))
    store.refresh(deliveries, arrived_before=late)
    for _ in range(2):
        changes = store.refresh(deliveries).select("movie_id", "change")
        assert_rows_equal(changes, [(10, "left"), (20, "stayed"), (40, "entered")])
    assert_rows_equal(
        store.scores.read(), polarization_scores(deliveries, Evidence(min_n=2))
    )
    assert len(list(tmp_path.iterdir())) == 2


def test_refresh_applies_corrections_and_replays_original_changes(spark, tmp_path):
    early = date(2024, 1, 1)
    late = date(2024, 6, 1)
    thresholds = Evidence(min_n=2)
    rows = [
        (1, 10, 5.0, early),
        (1, 20, 3.0, early),
        (2, 10, 1.0, early),
        (2, 20, 5.0, early),
    ]
    rows = [(*row[:3], None, row[3]) for row in [*rows, (3, 10, 2.0, late)]]
    original = spark.createDataFrame(rows, RATINGS_SCHEMA)
    store = ScoreStore(spark, str(tmp_path), thresholds)
    first_changes = store.refresh(original, arrived_before=late).collect()
    for deliveries in (original, original.replace(3.0, 0.5, "rating"), original):
        store.refresh(deliveries)
        assert_rows_equal(
            store.scores.read(), polarization_scores(deliveries, thresholds)
        )
    assert_rows_equal(store.refresh(original, arrived_before=late), first_changes)
    assert len(store.scores.batches()) == 4
    strict_changes = ScoreStore(spark, str(tmp_path), Evidence(min_n=3)).refresh(
        original
    )
    assert_rows_equal(
        strict_changes.select("movie_id", "change"), [(10, "stayed"), (20, "left")]
    )


@pytest.mark.parametrize("audience", ["30L", "3000 div (id + 1)"])
def test_recommendations_match_brute_force_scoring(spark, monkeypatch, audience):
    def make_factors(size: int, key: str, prefix: str, count_expr: str):
        factor_exprs = [
            f"hash(id, '{prefix}{i}') / 3e9 AS {prefix}{i}" for i in range(3)
        ]
        return spark.range(size).selectExpr(f"id AS {key}", count_expr, *factor_exprs)

    users = make_factors(200, "user_id", "r", "20L AS row_entries")
    movies = make_factors(300, "movie_id", "c", f"{audience} AS column_entries")
    # User 0 has rated all but the last four movies; every other user has rated about 10%.
    pairs = spark.range(60_000).selectExpr(
        "id div 300 user_id", "id % 300 movie_id", "3D rating"
    )
    training = pairs.where(
        "if(user_id = 0, movie_id < 296, hash(user_id, movie_id) % 10 = 0)"
    )
    original_visit = recommendation._visit
    captured_dfs = []

    def spy_visit(*args, **kwargs):
        captured_dfs.append(original_visit(*args, **kwargs).cache())
        return captured_dfs[-1]

    model = Factorization(3.4, 2, users, movies)
    monkeypatch.setattr(recommendation, "fit_tastes", lambda _: model)
    monkeypatch.setattr(recommendation, "MOVIES_PER_BLOCK", 75)
    monkeypatch.setattr(recommendation, "USERS_PER_SHARD", 64)
    monkeypatch.setattr(recommendation, "_visit", spy_visit)
    recs_by_user = (
        recommendation.recommend(training)
        .toPandas()
        .sort_values("rk")
        .groupby("user_id")
    )
    assert (
        sum(df.count() for df in captured_dfs) <= 200 * 4 * 10
        and len(recs_by_user) == 200
    )

    user_factors = users.toPandas()
    movie_factors = movies.toPandas()
    seen = training.toPandas().groupby("user_id").movie_id
    for user, user_recs in recs_by_user:
        bias, *factors = user_factors.loc[user, ["r0", "r1", "r2"]]
        estimate = 3.4 + bias + movie_factors[["c0", "c1", "c2"]] @ [1, *factors]
        scores = movie_factors.column_entries / (
            1 + np.exp((3.75 - estimate) / prediction.ERROR_SCALE)
        )
        assert list(user_recs.movie_id) == list(
            scores.drop(seen.get_group(user)).nlargest(10).index
        )


def test_users_are_assigned_to_nearest_centroid_with_thousands_of_genres(spark):
    rng = np.random.default_rng(0)
    movie_ids = np.array([rng.choice(2_000, 25, replace=False) for _ in range(1_000)])
    stars = rng.integers(1, 11, movie_ids.shape) / 2
    rows = [
        (index[0], int(movie), float(stars[index]))
        for index, movie in np.ndenumerate(movie_ids)
    ]
    ratings = spark.createDataFrame(
        rows, "user_id bigint, movie_id bigint, rating double"
    )
    movies = spark.range(2_000).selectExpr("id AS movie_id", "'genre' || id AS genres")
    clusters = (
        audiences.taste_clusters(ratings, movies)
        .orderBy("user_id")
        .toPandas()
        .cluster_id
    )

    features = np.zeros((1_000, 2_000))
    np.put_along_axis(
        features, movie_ids, (stars - stars.mean(axis=1, keepdims=True)) / 6, axis=1
    )
    centroids = (features[clusters == cluster].mean(axis=0) for cluster in range(6))
    nearest = np.argmin(
        [((features - centroid) ** 2).sum(axis=1) for centroid in centroids], axis=0
    )
    assert (nearest == clusters).mean() >= 0.95


def test_distinguishes_campaigns_from_organic_bursts_and_genuine_polarization(spark):
    rng, start = Random(1), datetime(2023, 1, 1)

    def make_row(user, movie, stars, day=None):
        rated_at = start + timedelta(days=rng.randrange(700) if day is None else day)
        return user, movie, float(stars), rated_at, rated_at.date()

    # Synthetic accounts: movie 1 is polarizing, 2 and 3 are not, and 4 has a release-day burst.
    rows = []
    for user in range(100):
        rows += [
            make_row(user, 1, 1 + user % 2 * 4),
            make_row(user, 2, 3),
            make_row(user, 3, 3),
        ]
        rows += [make_row(user, 4, 4.5, day=50), make_row(user, 5, 1.5)]
    for user in range(1_000, 1_020):
        rows += [make_row(user, 2, 0.5, day=100), make_row(user, 3, 5, day=101)]
    for user in range(2_000, 2_010):
        rows += [make_row(user, 2, 5, day=200), make_row(user, 6, 1, day=200)]
    ratings = spark.createDataFrame([*rows, make_row(1_000, 1, 3)], RATINGS_SCHEMA)

    groups = campaigns.coordinated_groups(ratings)
    group_stats = groups.groupBy("group_id").agg(
        F.min("user_id"), F.max("user_id"), count("*")
    )
    assert_rows_equal(
        group_stats.drop("group_id"), [(1_000, 1_019, 20), (2_000, 2_009, 10)]
    )
    burst_hash = xxhash64("movie_id", "arrived_on", col("rating") == 5)
    min_hashes = (
        ratings.where("user_id IN (1001, 2001)")
        .groupBy("user_id")
        .agg(F.min(burst_hash))
    )
    assert_rows_equal(group_stats.select("group_id"), min_hashes.drop("user_id"))
    verdicts = campaigns.rescore_without(ratings, groups).select("movie_id", "verdict")
    assert_rows_equal(verdicts, [(1, "genuine"), (2, "manufactured")])


def test_rescoring_classifies_each_effect_of_suspect_accounts(spark):
    # One movie per expected verdict: (ratings from legitimate users, ratings from suspects).
    cases = {
        "untouched": ([1, 5] * 20, []),
        "genuine": ([1, 5] * 20, [1, 5]),
        "manufactured": ([3] * 40, [1, 5] * 5),
        "inflated": ([1] * 5 + [5] * 35, [1] * 30),
        "masked": ([1, 5] * 20, [5] * 40),
    }
    rows = []
    for movie, (legitimate, suspect) in enumerate(cases.values()):
        for sign, stars in [*((1, n) for n in legitimate), *((-1, n) for n in suspect)]:
            # A second rating with a null movie_id brings every user's mean to 3.
            user = sign * (len(rows) + 1)
            rows += [(user, movie, float(stars)), (user, None, 6.0 - stars)]
    ratings = spark.createDataFrame(
        rows, "user_id bigint, movie_id bigint, rating double"
    )
    verdicts = campaigns.rescore_without(ratings, ratings.where("user_id < 0"))
    assert_rows_equal(verdicts.select("movie_id", "verdict"), enumerate(cases))


def test_recommend_offers_rejects_too_many_candidates(spark, ratings):
    movies = spark.range(raters.MAX_OFFER_CANDIDATES + 1).selectExpr(
        "id AS movie_id", "'Drama' AS genres"
    )
    with pytest.raises(ValueError, match="candidates"):
        raters.recommend_offers(ratings, movies, movies)
