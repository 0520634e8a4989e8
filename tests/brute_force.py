"""Single-machine reference checks for queries that SQL can't express, each named after its query.

Each check takes the query result and a function that loads an input table or SQL result by name,
all as pandas DataFrames. It either recomputes the expected result by brute force or measures
model accuracy on held-out rows.
"""

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pandas as pd

from tests.helpers import assert_rows_equal

TRAIN_CUTOFF_DATE = pd.Timestamp("2024-07-01")
USER_MOVIE_KEYS = ["user_id", "movie_id"]


def _rows(df: pd.DataFrame) -> list[tuple]:
    return list(df.astype(object).itertuples(index=False, name=None))


def _rmse(predicted, actual) -> float:
    return float(np.sqrt(np.mean((predicted - actual) ** 2)))


def find_connected_components(edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    component_ids = {}
    for start in sorted(neighbours):
        frontier = [start]
        while frontier:
            node = frontier.pop()
            if node not in component_ids:
                component_ids[node] = start
                frontier.extend(neighbours[node])
    return component_ids


def clip(heights: np.ndarray) -> tuple[np.ndarray, int]:
    """Return the heights left by iterative 3-sigma clipping and the number of passes that removed any."""
    n_passes = 0
    while len(heights) > 1:
        is_inlier = np.abs(heights - heights.mean()) <= 3 * heights.std(ddof=1) + 1e-9
        if is_inlier.all():
            break
        heights = heights[is_inlier]
        n_passes = n_passes + 1
    return heights, n_passes


def _load_words(load_table) -> pd.DataFrame:
    return load_table("text_pieces").query("word != ''")


def _load_scored_residuals(load_table) -> pd.DataFrame:
    scored_movies = load_table("polarization_scores")[["movie_id"]].dropna()
    return load_table("rating_residuals").merge(scored_movies, on="movie_id")


def _load_complete_ratings(load_table) -> pd.DataFrame:
    return load_table("ratings").dropna(subset=[*USER_MOVIE_KEYS, "rating"])


def _split_ratings(load_table) -> tuple[pd.DataFrame, pd.DataFrame]:
    ratings = load_table("ratings").dropna()
    return (
        ratings[ratings.rated_at < TRAIN_CUTOFF_DATE],
        ratings[ratings.rated_at >= TRAIN_CUTOFF_DATE],
    )


def _assert_close_count(estimate: int, expected: int) -> None:
    assert abs(estimate - expected) <= max(0.05 * expected, 2)


def approx_vocabulary_size(result, load_table):
    words = _load_words(load_table)
    assert Counter(result.file_name) == Counter(
        {*load_table("text_lines").file_name, None}
    )
    for file_name, n_words, estimate in _rows(result):
        file_words = words if file_name is None else words[words.file_name == file_name]
        assert n_words == len(file_words)
        _assert_close_count(estimate, file_words.word.nunique())


def approx_frequent_words(result, load_table):
    counts = Counter(_load_words(load_table).word)
    total = counts.total()
    assert {word for word, n in counts.items() if n >= total / 1000} <= set(result.word)
    for word, estimate, n_words in _rows(result):
        assert n_words == total and counts[word] >= total / 2000
        assert abs(estimate - counts[word]) <= total / 2000


def approx_genre_audience(result, load_table):
    ratings = (
        load_table("ratings")
        .dropna(subset=[*USER_MOVIE_KEYS, "rated_at"])
        .merge(load_table("movie_genres"))
    )
    groups = dict(list(ratings.groupby(["genre", ratings.rated_at.dt.year]).user_id))
    groups |= {(genre, 0): users for genre, users in ratings.groupby("genre").user_id}
    assert len(result) == len(groups)
    for genre, year, n_ratings, estimate in _rows(result.fillna({"rating_year": 0})):
        assert n_ratings == len(groups[genre, year])
        _assert_close_count(estimate, groups[genre, year].nunique())


def approx_residual_quantiles(result, load_table):
    by_movie = (
        load_table("rating_residuals").dropna(subset="resid").groupby("movie_id").resid
    )
    residuals = {movie: np.sort(group) for movie, group in by_movie if len(group) >= 30}
    assert len(result) == len(residuals)
    for movie, n, *estimates in _rows(result):
        assert n == len(residuals[movie])
        for q, estimate in zip((0.1, 0.25, 0.5, 0.75, 0.9), estimates, strict=True):
            ranks = 1 + np.flatnonzero(np.abs(residuals[movie] - estimate) <= 1e-9)
            assert np.abs(ranks - q * n).min() <= 0.01 * n + 1


def species_spelling_variants(result, load_table):
    def is_within_one_edit(a: str, b: str) -> bool:
        first_mismatch = next(
            (i for i, pair in enumerate(zip(a, b)) if len(set(pair)) > 1), None
        )
        i = min(len(a), len(b)) if first_mismatch is None else first_mismatch
        return a[i + 1 :] in (b[i:], b[i + 1 :]) or a[i:] == b[i + 1 :]

    lines = _rows(load_table("tree_fields")[["genus", "species"]])
    name_counts = Counter(
        f"{genus} {species}" for genus, species in lines if genus and species
    )
    ranked_names = sorted(name_counts, key=lambda name: (-name_counts[name], name))
    expected = []
    for name, n in name_counts.items():
        candidates = (other for other in ranked_names if name_counts[other] >= 5 * n)
        if best := next(
            (
                other
                for other in candidates
                if is_within_one_edit(name.lower(), other.lower())
            ),
            None,
        ):
            expected.append(
                (name, n, best, name_counts[best], int(name.lower() != best.lower()))
            )
    assert_rows_equal(_rows(result), expected)


def tree_groves(result, load_table):
    trees = load_table("tree_register_merge").dropna(subset="lat")
    edges = load_table("tree_neighbours").query("metres <= 10")[
        ["line_id", "other_line"]
    ]
    grove_ids = find_connected_components(
        [*_rows(edges), *zip(trees.line_id, trees.line_id)]
    )
    sizes, tallest = Counter(grove_ids.values()), {}
    measured = trees.dropna(subset="height_m")
    for _, line_id in sorted(zip(-measured.height_m, measured.line_id)):
        tallest.setdefault(grove_ids[line_id], line_id)
    expected = [
        (
            tree_no,
            int(grove_ids[line_id]),
            sizes[grove_ids[line_id]],
            bool(tallest.get(grove_ids[line_id]) == line_id),
        )
        for tree_no, line_id in zip(trees.tree_no, trees.line_id)
    ]
    assert_rows_equal(_rows(result), expected)


def clipped_species_heights(result, load_table):
    expected = []
    inventory = load_table("tree_inventory_load").query("height_m > 0")
    for species_key, heights in inventory.groupby(["genus", "species"]).height_m:
        inliers, n_passes = clip(heights.to_numpy())
        expected.append(
            (
                *species_key,
                len(heights),
                len(inliers),
                inliers.mean(),
                inliers.max(),
                n_passes,
            )
        )
    assert_rows_equal(_rows(result), expected)


def tree_height_corrections(result, load_table):
    expected = []
    inventory = load_table("tree_inventory_load").query("height_m > 0")
    for species_key, group in inventory.groupby(["genus", "species"]):
        inliers, _ = clip(group.height_m.to_numpy())
        for line_id, height in _rows(
            group[~group.height_m.isin(inliers)][["line_id", "height_m"]]
        ):
            corrections = [
                h
                for h in (height / 10, height * 10)
                if inliers.min() <= h <= inliers.max()
            ]
            expected.append(
                (
                    line_id,
                    *species_key,
                    height,
                    inliers.mean(),
                    next(iter(corrections), -1.0),
                )
            )
    assert_rows_equal(_rows(result.fillna({"suggested_m": -1})), expected)


def tree_height_imputation(result, load_table):
    inventory = load_table("tree_inventory_load").query("circumference > 0")
    is_training = (inventory.height_m > 0) & (inventory.surveyed_on < "2024-01-01")
    assert sorted(result.line_id) == sorted(inventory.line_id[~is_training])
    assert (np.isfinite(result.predicted_m) & (result.predicted_m > 0)).all()
    holdout = result.dropna()
    mae = (holdout.predicted_m - holdout.height_m).abs().mean()
    baseline_mae = (
        (inventory.height_m[is_training].median() - holdout.height_m).abs().mean()
    )
    assert len(holdout) < 50 or mae < baseline_mae
    assert len(holdout) < 500 or mae <= 0.6 * baseline_mae


def district_imputation(result, load_table):
    inventory = load_table("tree_inventory_load").dropna(subset="lat")
    is_training = inventory.district.notna() & (inventory.surveyed_on < "2024-01-01")
    assert sorted(result.line_id) == sorted(inventory.line_id[~is_training])
    assert set(result.predicted) <= set(inventory.district[is_training])
    with_coordinates = result.merge(inventory[["line_id", "lat", "lon"]])
    assert (with_coordinates.groupby(["lat", "lon"]).predicted.nunique() == 1).all()
    holdout = result.dropna()
    assert len(holdout) < 50 or (holdout.district == holdout.predicted).mean() >= 0.85


def two_camp_mixture(result, load_table):
    expected = []
    for movie, group in (
        _load_scored_residuals(load_table).dropna(subset="resid").groupby("movie_id")
    ):
        x = group.resid.to_numpy()[:, None]
        means = x.mean() + np.array([-1, 1]) * x.std(ddof=1)
        weights = np.array([0.5, 0.5])
        variance = x.var(ddof=1) / 4
        for _ in range(20):
            log_probs = np.log(weights) - (x - means) ** 2 / (2 * variance)
            posteriors = np.exp(
                log_probs - np.logaddexp.reduce(log_probs, axis=1, keepdims=True)
            )
            weights = posteriors.mean(0)
            means = (posteriors * x).sum(0) / posteriors.sum(0)
            variance = max((posteriors * (x - means) ** 2).sum() / len(x), 0.01)
        expected.append((int(movie), len(x), *means, weights[1], np.sqrt(variance)))
    assert_rows_equal(_rows(result), expected)


def polarization_intervals(result, load_table):
    scores = load_table("polarization_scores").dropna()[
        ["movie_id", "n", "controversy"]
    ]
    assert_rows_equal(_rows(result[scores.columns]), _rows(scores))
    assert ((0 <= result.low) & (result.low <= result.high)).all()
    residuals = dict(list(_load_scored_residuals(load_table).groupby("movie_id").resid))
    rng = np.random.default_rng(0)
    n_within_tolerance = 0
    for movie, n, _, *bounds in _rows(result):
        resamples = rng.choice(residuals[movie].to_numpy(), (2_000, n))
        balance = 1 - 2 * np.abs((resamples > 0).mean(1) - 0.5)
        expected_bounds = np.quantile(
            np.nanstd(resamples, axis=1, ddof=1) * balance, [0.05, 0.95]
        )
        n_within_tolerance += (
            np.abs(bounds - expected_bounds).max() <= np.ptp(expected_bounds) / 5
        )
    assert n_within_tolerance >= int(0.95 * len(result))


def main_divide_axis(result, load_table):
    residuals = (
        _load_scored_residuals(load_table)
        .groupby(USER_MOVIE_KEYS)
        .resid.mean()
        .unstack()
    )
    assert_rows_equal(
        _rows(result[["movie_id", "n_users"]]), _rows(residuals.count().reset_index())
    )
    if len(result):
        matrix = (
            (residuals - residuals.mean()).fillna(0)[list(result.movie_id)].to_numpy()
        )
        norms = np.linalg.norm(matrix, axis=0)
        matrix /= np.where(norms < 1e-6, np.inf, norms)
        loadings = result.loading.to_numpy()
        assert (
            abs(loadings @ loadings - 1) <= 1e-6
            and loadings[np.abs(loadings).argmax()] > 0
        )
        assert (
            np.sum((matrix @ loadings) ** 2)
            >= 0.99 * np.linalg.eigvalsh(matrix.T @ matrix)[-1]
        )


def rating_graph_components(result, load_table):
    pairs = _rows(load_table("ratings")[USER_MOVIE_KEYS].dropna())
    component_ids = find_connected_components(
        (("user", user), ("movie", movie)) for user, movie in pairs
    )
    sizes = Counter((node_type, root) for (node_type, _), root in component_ids.items())
    expected = [
        (node_id, root[1], sizes["movie", root], sizes["user", root])
        for (node_type, node_id), root in component_ids.items()
        if node_type == "movie"
    ]
    assert_rows_equal(_rows(result), expected)


def user_movie_bias_fit(result, load_table):
    ratings = _load_complete_ratings(load_table).assign(user=0.0, movie=0.0)
    global_mean, expected = ratings.rating.mean(), []
    for side, other_side in [("user", "movie"), ("movie", "user")] * 1_000:
        residuals = (ratings.rating - global_mean - ratings[other_side]).groupby(
            ratings[f"{side}_id"]
        )
        bias = residuals.transform("sum") / (residuals.transform("size") + 10)
        if np.allclose(bias, ratings[side], rtol=0, atol=1e-12):
            break
        ratings[side] = bias
    for side in ("user", "movie"):
        biases = ratings.groupby(f"{side}_id")[side].agg(n="size", bias="first")
        expected.append(biases.rename_axis("id").reset_index().assign(side=side))
    joined = result.merge(pd.concat(expected), on=["side", "id", "n"], how="outer")
    assert np.allclose(joined.level, global_mean + joined.bias, rtol=0, atol=1e-7)


def reputation_weighted_ratings(result, load_table):
    ratings = _load_complete_ratings(load_table)
    ratings = ratings.assign(score=ratings.groupby("movie_id").rating.transform("mean"))
    for _ in range(10):
        squared_errors = (ratings.rating - ratings.score) ** 2
        weight = 1 / (0.25 + squared_errors.groupby(ratings.user_id).transform("mean"))
        weighted_sum = (
            (weight * ratings.rating).groupby(ratings.movie_id).transform("sum")
        )
        ratings["score"] = weighted_sum / weight.groupby(ratings.movie_id).transform(
            "sum"
        )
    expected = ratings.groupby("movie_id").agg(
        {"rating": ["size", "mean"], "score": "first"}
    )
    assert_rows_equal(_rows(result), _rows(expected.reset_index()))


def user_taste_clusters(result, load_table):
    residuals = load_table("rating_residuals").dropna(subset="resid")
    counts = residuals.groupby("user_id").size()
    assert_rows_equal(
        _rows(result[["user_id", "n"]]), _rows(counts[counts >= 20].reset_index())
    )
    if len(result):
        by_genre = (
            residuals.merge(load_table("movie_genres"))
            .groupby(["user_id", "genre"])
            .resid
        )
        preferences = by_genre.sum() / (by_genre.size() + 5)
        vectors = preferences.unstack().reindex(result.user_id).fillna(0)
        centroids = vectors.groupby(result.cluster_id.to_numpy()).mean()
        distances = np.linalg.norm(
            vectors.to_numpy()[:, None] - centroids.to_numpy(), axis=2
        )
        assignments = centroids.index.get_indexer(result.cluster_id)
        assert np.allclose(
            result.distance,
            distances[np.arange(len(assignments)), assignments],
            rtol=0,
            atol=1e-6,
        )
    if len(result) >= 100:
        assert (
            list(centroids.index) == list(range(6))
            and (distances.argmin(1) == assignments).mean() >= 0.95
        )
        assert (result.distance**2).sum() <= 0.75 * (
            (vectors - vectors.mean()) ** 2
        ).sum().sum()


def rating_prediction(result, load_table):
    training, test = _split_ratings(load_table)
    assert_rows_equal(
        _rows(result[USER_MOVIE_KEYS]), _rows(test[USER_MOVIE_KEYS].drop_duplicates())
    )
    assert result.predicted.between(0.5, 5).all()
    test = test.merge(result, on=USER_MOVIE_KEYS)
    is_warm = [
        test[key].map(training[key].value_counts()).fillna(0) >= 10
        for key in USER_MOVIE_KEYS
    ]
    assert (test.warm == (is_warm[0] & is_warm[1])).all()
    user_means = training.groupby("user_id").rating.mean()
    test["baseline"] = test.user_id.map(user_means).fillna(training.rating.mean())
    for subset, max_ratio in ((test, 0.95), (test[test.warm], 0.8)):
        if len(subset) >= 300:
            assert _rmse(subset.predicted, subset.rating) <= max_ratio * _rmse(
                subset.baseline, subset.rating
            )


def camp_prediction(result, load_table):
    training, test = _split_ratings(load_table)
    user_stats = training.groupby("user_id").rating.agg(["size", "mean"])
    residuals = training.rating - training.user_id.map(user_stats["mean"])
    movie_stats = residuals.groupby(training.movie_id).agg(
        n="size", low="min", high="max"
    )
    scored_movies = movie_stats.query("n >= 30 and low < -0.75 and high > 0.75").index
    test = test[
        test.movie_id.isin(scored_movies)
        & test.user_id.isin(user_stats.index[user_stats["size"] >= 10])
    ]
    expected = (
        test[USER_MOVIE_KEYS].drop_duplicates().merge(user_stats["mean"], on="user_id")
    )
    assert_rows_equal(_rows(result[[*USER_MOVIE_KEYS, "user_mean"]]), _rows(expected))
    assert result.p_for.between(0, 1).all()
    test = test.merge(result, on=USER_MOVIE_KEYS)
    labels = (test.rating > test.user_mean).astype(float)
    assert len(test) < 300 or _rmse(test.p_for, labels) ** 2 <= 0.85 * labels.var(
        ddof=0
    )


def movie_recommendations(result, load_table):
    training, test = _split_ratings(load_table)
    seen = {user: set(movies) for user, movies in training.groupby("user_id").movie_id}
    popularity = Counter(movie for movies in seen.values() for movie in movies)
    ranked_movies = sorted(popularity, key=lambda movie: (-popularity[movie], movie))
    unseen = {
        user: [movie for movie in ranked_movies if movie not in movies]
        for user, movies in seen.items()
        if 20 <= len(movies) < len(ranked_movies)
    }
    assert set(result.user_id) == set(unseen)
    for user, recommendations in result.sort_values("rk").groupby("user_id"):
        assert list(recommendations.rk) == list(
            range(1, min(10, len(unseen[user])) + 1)
        )
        assert recommendations.movie_id.is_unique and set(
            recommendations.movie_id
        ) <= set(unseen[user])
        assert recommendations.score.is_monotonic_decreasing
    liked = set(_rows(test[test.rating >= 4][USER_MOVIE_KEYS]))
    baseline_hits = sum(
        (user, movie) in liked for user in unseen for movie in unseen[user][:10]
    )
    assert (
        baseline_hits < 100
        or len(liked & set(_rows(result[USER_MOVIE_KEYS]))) >= 1.1 * baseline_hits
    )


def controversy_forecast(result, load_table):
    movies = load_table("polarization_scores").merge(load_table("movies"))
    is_recent = movies.title.str.extract(r"\(([0-9]{4})\) *\Z")[0].astype(float) >= 2015
    columns = ["movie_id", "controversy"]
    assert_rows_equal(_rows(result[columns]), _rows(movies[is_recent][columns]))
    assert (result.predicted >= 0).all()
    if len(result) >= 50:
        baseline_rmse = _rmse(movies.controversy[~is_recent].mean(), result.controversy)
        assert _rmse(result.predicted, result.controversy) <= 0.9 * baseline_rmse


def _find_coordinated_groups(load_table) -> list[dict]:
    """Return, for each coordinated group, the number of rating bursts each member took part in."""
    extreme_ratings = (
        load_table("ratings").dropna().query("rating <= 1 or rating >= 4.5")
    )
    raters = extreme_ratings.groupby(
        ["movie_id", extreme_ratings.rated_at.dt.floor("D"), extreme_ratings.rating > 1]
    ).user_id
    burst_ratings = extreme_ratings[raters.transform("nunique") >= 5]
    bursts = [set(users) for _, users in burst_ratings.user_id.groupby(raters.ngroup())]
    group_ids = find_connected_components(
        (a, b)
        for a, b in combinations(range(len(bursts)), 2)
        if len(bursts[a] & bursts[b]) >= max(5, min(len(bursts[a]), len(bursts[b])) / 2)
    )
    burst_counts = defaultdict(Counter)
    for burst_id, group_id in group_ids.items():
        burst_counts[group_id].update(bursts[burst_id])
    return [
        {user: n for user, n in counts.items() if n > 1}
        for counts in burst_counts.values()
    ]


def coordinated_rater_groups(result, load_table):
    actual = [
        sorted(zip(group.user_id, group.n_pushes))
        for _, group in result.groupby("group_id")
    ]
    assert sorted(actual) == sorted(
        sorted(group.items()) for group in _find_coordinated_groups(load_table)
    )


def coordinated_rater_detection(result, load_table):
    flagged_users = set().union(*_find_coordinated_groups(load_table))
    scores = dict(
        _rows(load_table("polarization_scores")[["movie_id", "controversy"]].dropna())
    )
    expected = []
    for movie, group in _load_scored_residuals(load_table).groupby("movie_id"):
        clean_residuals = group.resid[~group.user_id.isin(flagged_users)]
        is_eligible = (
            len(clean_residuals) >= 30
            and clean_residuals.min() < -0.75
            and clean_residuals.max() > 0.75
        )
        clean_score = (
            clean_residuals.std() * (1 - 2 * abs((clean_residuals > 0).mean() - 0.5))
            if is_eligible
            else -1.0
        )
        expected.append(
            (
                int(movie),
                len(group),
                len(group) - len(clean_residuals),
                scores[movie],
                clean_score,
            )
        )
    assert_rows_equal(
        _rows(result.drop(columns="verdict").fillna({"clean_controversy": -1})),
        expected,
    )
