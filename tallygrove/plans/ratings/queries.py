"""Rating jobs that read tables from a data directory and write files to the shared workspace."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallygrove.plans.ratings import (
    audiences,
    campaigns,
    camps,
    consensus,
    csv_feeds,
    deliveries,
    diagnostics,
    divides,
    forecast,
    intervals,
    polarization,
    prediction,
    rankings,
    raters,
    recommendation,
)
from tallygrove.sources.tables import read_table
from tallygrove.sources.workspace import new_scratch_path

LAST_QUARTER_START = date(2024, 10, 1)


def _read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings")


def _read_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movies")


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return polarization.polarization_scores(_read_ratings(spark, data_dir))


def rating_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Center each rating on its user's mean so that ratings are comparable across users."""
    return polarization.residuals(_read_ratings(spark, data_dir)).drop(
        "arrived_on", "user_rows"
    )


def polarization_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the controversy score and its components for movies that meet the thresholds."""
    return _scores(spark, data_dir)


def top_polarizing_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print the 25 most polarizing movies with their titles and write them to CSV."""
    scores = _scores(spark, data_dir)
    movies = _read_movies(spark, data_dir)
    return rankings.publish_overall(scores, movies, new_scratch_path(spark))


def top_polarizing_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print the five most polarizing movies per genre and write them to CSV."""
    scores = _scores(spark, data_dir)
    movies = _read_movies(spark, data_dir)
    return rankings.publish_by_genre(scores, movies, new_scratch_path(spark))


def top_polarizing_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most polarizing movies per decade, parsing the year from the title."""
    return rankings.top_by_decade(
        _scores(spark, data_dir), _read_movies(spark, data_dir)
    )


def scored_catalog_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one CSV row per movie and genre, with its score if any, and read the export back."""
    scores = _scores(spark, data_dir)
    movies = _read_movies(spark, data_dir)
    return rankings.export_catalog(scores, movies, new_scratch_path(spark))


def polarizing_reports_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and publish the overall and per-genre rankings from raw CSV feed lines."""
    ratings = csv_feeds.accepted_ratings(
        read_table(spark, data_dir, "rating_csv_lines")
    )
    movies = csv_feeds.accepted_movies(read_table(spark, data_dir, "movie_csv_lines"))
    return rankings.publish_rankings(ratings, movies, new_scratch_path(spark))


def ratings_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store accepted and rejected ratings feed lines separately and return each line's status."""
    return csv_feeds.load_ratings(
        read_table(spark, data_dir, "rating_csv_lines"), new_scratch_path(spark)
    )


def movies_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the first valid catalog feed line per movie ID and return each line's status."""
    return csv_feeds.load_movies(
        read_table(spark, data_dir, "movie_csv_lines"), new_scratch_path(spark)
    )


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each CSV file to detect schema drift."""
    ratings = csv_feeds.infer_types(read_table(spark, data_dir, "rating_csv_lines"))
    movies = csv_feeds.infer_types(read_table(spark, data_dir, "movie_csv_lines"))
    return ratings.selectExpr("'ratings' AS feed", "*").union(
        movies.selectExpr("'movies'", "*")
    )


def ratings_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, invalid ratings, unknown movies, late arrivals and redeliveries per month."""
    return deliveries.quality_audit(
        _read_ratings(spark, data_dir), _read_movies(spark, data_dir)
    )


def ratings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all yearly batches and return the current rating for each user and movie."""
    return deliveries.RatingStore(spark, new_scratch_path(spark)).merge_years(
        _read_ratings(spark, data_dir)
    )


def polarization_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh stored scores with the last quarter and report added, removed and retained movies."""
    store = deliveries.ScoreStore(spark, new_scratch_path(spark))
    store.refresh(_read_ratings(spark, data_dir), arrived_before=LAST_QUARTER_START)
    return store.refresh(_read_ratings(spark, data_dir))


def movie_evidence_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which eligibility check each movie failed, if any, to explain missing scores."""
    return diagnostics.evidence_status(
        _read_ratings(spark, data_dir), _read_movies(spark, data_dir)
    )


def polarization_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ranking's size, top movie and stability for 16 threshold combinations."""
    return diagnostics.threshold_sweep(_read_ratings(spark, data_dir))


def debiasing_rank_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's rank change relative to a baseline ranking by raw rating spread."""
    return diagnostics.rank_shift(_read_ratings(spark, data_dir))


def genre_polarization_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each genre's share of scored movies and their typical controversy score."""
    return diagnostics.genre_summary(
        _scores(spark, data_dir), _read_movies(spark, data_dir)
    )


def polarization_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each year of ratings separately to track polarization over time."""
    return diagnostics.scores_by_year(_read_ratings(spark, data_dir))


def movie_camps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and mean residuals for each scored movie's positive and negative raters."""
    return camps.movie_camps(_read_ratings(spark, data_dir))


def camp_taste_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the genre preferences of each scored movie's two camps from their other ratings."""
    return camps.camp_tastes(
        _read_ratings(spark, data_dir), _read_movies(spark, data_dir)
    )


def approx_residual_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate five residual percentiles per movie as an outlier-robust measure of spread."""
    return camps.residual_quantiles(_read_ratings(spark, data_dir))


def two_camp_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a mixture of two Gaussians per scored movie; clear separation indicates bimodality."""
    return camps.two_camp_mixture(_read_ratings(spark, data_dir))


def polarization_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 90% confidence interval per score. Where they overlap, rank order may be noise."""
    return intervals.score_intervals(_read_ratings(spark, data_dir))


def same_divide_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each scored movie's ten nearest neighbors, liked and disliked by the same users."""
    return divides.same_divide_movies(_read_ratings(spark, data_dir))


def main_divide_axis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scored movie's position on the principal axis of disagreement among users."""
    return divides.main_divide_axis(_read_ratings(spark, data_dir))


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the rating graph's connected components, which share no raters and thus no scale."""
    return divides.rating_components(_read_ratings(spark, data_dir))


def user_movie_bias_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit user and movie biases jointly so that movie quality isn't mistaken for user leniency."""
    return consensus.fit_biases(_read_ratings(spark, data_dir))


def reputation_weighted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute movie means that down-weight unreliable raters, alongside the unweighted means."""
    return consensus.reputation_weighted_means(_read_ratings(spark, data_dir))


def user_rating_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the count, mean and spread of each user's ratings."""
    return raters.build_rating_profiles(_read_ratings(spark, data_dir))


def user_genre_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's genre affinities relative to their own mean rating."""
    return raters.compute_genre_affinity(
        _read_ratings(spark, data_dir), _read_movies(spark, data_dir)
    )


def polarizing_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the users to target or avoid for each of the 25 most polarizing movies."""
    movies = _read_movies(spark, data_dir)
    candidates = rankings.top_polarizing(_scores(spark, data_dir), movies)
    return raters.recommend_offers(_read_ratings(spark, data_dir), movies, candidates)


def contrarian_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 active users who deviate most from other raters of the same movies."""
    return raters.find_contrarian_users(_read_ratings(spark, data_dir))


def approx_genre_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yearly and all-time distinct raters per genre from stored sketches."""
    ratings = _read_ratings(spark, data_dir)
    movies = _read_movies(spark, data_dir)
    sketches = audiences.store_audience_sketches(
        ratings, movies, new_scratch_path(spark)
    )
    return audiences.genre_audience(sketches)


def user_taste_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign active users to six clusters by genre preference and report how well each fits."""
    return audiences.taste_clusters(
        _read_ratings(spark, data_dir), _read_movies(spark, data_dir)
    )


def rating_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict ratings from July 2024 onward with a model trained on earlier ratings."""
    return prediction.predict_ratings(
        *prediction.split_by_time(_read_ratings(spark, data_dir))
    )


def camp_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict how likely users are to rate polarizing movies above their mean from July 2024 on."""
    return prediction.predict_camps(
        *prediction.split_by_time(_read_ratings(spark, data_dir))
    )


def movie_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unseen movies to each active user, using ratings from before July 2024."""
    training, _ = prediction.split_by_time(_read_ratings(spark, data_dir))
    return recommendation.recommend(training)


def controversy_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an early score forecast and the actual score for each movie from 2015 onward."""
    return forecast.forecast_controversy(
        _read_ratings(spark, data_dir), _read_movies(spark, data_dir)
    )


def rating_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days when a movie's rating volume spiked to ten times its trailing four-week rate."""
    return campaigns.rating_bursts(_read_ratings(spark, data_dir))


def coordinated_rater_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of accounts that give the same movies extreme ratings on the same days."""
    return campaigns.coordinated_groups(_read_ratings(spark, data_dir))


def coordinated_rater_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score with and without coordinated accounts to detect inflated or masked polarization."""
    ratings = _read_ratings(spark, data_dir)
    return campaigns.rescore_without(ratings, campaigns.coordinated_groups(ratings))
