"""Ranking diagnostics: eligibility, threshold sensitivity, de-biasing and genre/year breakdowns."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    stddev_samp,
    struct,
    when,
    year,
    zeroifnull,
)

from tallygrove.functions.catalog import genre_set
from tallygrove.functions.numbers import round_for_comparison
from tallygrove.operators.ordering import median_by, number_rows
from tallygrove.operators.ranking import top_n_per_group
from tallygrove.operators.records import all_present
from tallygrove.plans.ratings.polarization import (
    DEFAULT_THRESHOLDS,
    Evidence,
    polarization_scores,
    ranking_order,
    compute_residual_stats,
    residuals,
)
from tallygrove.plans.ratings.rankings import TOP_OVERALL
from tallygrove.sources.workspace import checkpoint


def evidence_status(
    ratings: DataFrame, movies: DataFrame, thresholds: Evidence = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Label each cataloged or rated movie with its first failed eligibility check, or `scored`."""
    combined_df = (
        residuals(ratings)
        .select("movie_id", "user_id", "resid")
        .unionByName(
            ratings.filter("user_id IS NULL").select("movie_id"),
            allowMissingColumns=True,
        )
        .unionByName(
            movies.selectExpr("movie_id", "true AS listed"), allowMissingColumns=True
        )
    )
    status = (
        when(col("n") == 0, "unrated")
        .when(~thresholds.enough_ratings(), "too_few")
        .when(thresholds.has_low() & thresholds.has_high(), "scored")
        .when(thresholds.has_low(), "no_high")
        .otherwise("no_low")
    )
    return (
        combined_df.filter(all_present("movie_id"))
        .groupBy("movie_id")
        .agg(
            (count("listed") > 0).alias("in_catalog"),
            count("user_id").alias("n"),
            F.min("resid").alias("min_resid"),
            F.max("resid").alias("max_resid"),
        )
        .withColumn("status", status)
    )


def threshold_sweep(
    ratings: DataFrame,
    min_n_values: Sequence[int] = (10, 30, 100, 300),
    extreme_values: Sequence[float] = (0.5, 0.75, 1.5, 2.5),
    k: int = TOP_OVERALL,
) -> DataFrame:
    """Return each threshold pair's movie count, top movie and overlap with the default top `k`."""
    param_cols = ["min_n", "extreme"]
    pairs_sql = ", ".join(
        f"({int(n)}, {float(extreme)}D)"
        for n, extreme in product(min_n_values, extreme_values)
    )
    grid = expr(f"inline(array({pairs_sql})) AS (min_n, extreme)")
    stats = checkpoint(compute_residual_stats(residuals(ratings), ["movie_id"]))
    baseline_top_k = (
        stats.filter(DEFAULT_THRESHOLDS.is_met()).orderBy(ranking_order()).limit(k)
    )
    baseline_ids = baseline_top_k.agg(collect_list(struct("movie_id"))).scalar()

    eligible_df = stats.select("*", grid).filter(
        Evidence(*map(col, param_cols)).is_met()
    )
    is_top_ranked = col("rk") == 1
    top_k_summary = (
        top_n_per_group(eligible_df, param_cols, ranking_order(), k)
        .withColumn("shared", array_contains(baseline_ids, struct("movie_id")))
        .groupBy(param_cols)
        .agg(
            F.max(when(is_top_ranked, col("movie_id"))).alias("top_movie_id"),
            F.max(when(is_top_ranked, col("controversy"))).alias("top_controversy"),
            count_if("shared").cast("int").alias("n_shared"),
        )
    )
    movie_counts = eligible_df.groupBy(param_cols).agg(count("*").alias("n_movies"))
    grid_df = ratings.sparkSession.range(1).select(grid)
    results = grid_df.join(movie_counts, param_cols, "left").join(
        top_k_summary, param_cols, "left"
    )
    return results.fillna(0, ["n_movies", "n_shared"])


def rank_shift(ratings: DataFrame) -> DataFrame:
    """Compare each scored movie's rank by controversy and by raw rating standard deviation."""
    ranked = polarization_scores(
        ratings, extra=[stddev_samp("rating").alias("raw_std")]
    )
    ranked = ranked.select("movie_id", "controversy", "raw_std")
    for metric_col, rank_col in (
        ("raw_std", "raw_rank"),
        ("controversy", "score_rank"),
    ):
        ranked = number_rows(
            ranked, [round_for_comparison(metric_col).desc(), "movie_id"], rank_col
        )
    return ranked.withColumn("shift", col("raw_rank") - col("score_rank"))


def genre_summary(scores: DataFrame, movies: DataFrame) -> DataFrame:
    """Return movie and rating counts, and the mean and median controversy, for each genre."""
    genre_scores = checkpoint(
        movies.join(scores, "movie_id", "left").select(
            explode(genre_set("genres")).alias("genre"), "n", "controversy"
        )
    )
    genre_stats = genre_scores.groupBy("genre").agg(
        count("*").alias("n_movies"),
        count("n").alias("n_scored"),
        zeroifnull(F.sum("n")).alias("n_ratings"),
        avg("controversy").alias("mean_controversy"),
    )
    medians = median_by(genre_scores, ["genre"], "controversy", "median_controversy")
    return genre_stats.join(medians, "genre", "left")


def scores_by_year(
    ratings: DataFrame, thresholds: Evidence = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return each movie's score per rating year, along with the previous year's score."""
    residuals_df = residuals(ratings).filter(all_present("movie_id", "rated_at"))
    yearly_stats = compute_residual_stats(
        residuals_df, ["movie_id", year("rated_at").alias("rating_year")]
    )
    prev_year_window = (
        Window.partitionBy("movie_id").orderBy("rating_year").rangeBetween(-1, -1)
    )
    return yearly_stats.filter(thresholds.is_met()).select(
        "movie_id",
        "rating_year",
        "n",
        "resid_std",
        "balance",
        "controversy",
        F.max("controversy").over(prev_year_window).alias("prev_controversy"),
    )
