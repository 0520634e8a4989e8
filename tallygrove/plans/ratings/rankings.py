"""Rank the most polarizing movies, overall and by category, and publish CSV reports."""

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    explode,
    lit,
    posexplode,
    to_json,
)

from tallygrove.functions.catalog import genre_list, release_year
from tallygrove.operators.ranking import top_k, top_n_per_group
from tallygrove.plans.ratings.polarization import (
    DEFAULT_THRESHOLDS,
    Evidence,
    polarization_scores,
    ranking_order,
)
from tallygrove.sources.workspace import checkpoint, checkpoint_with_metrics
from tallygrove.sources.writers import (
    export_csv,
    materialize_sorted_report,
    print_rows,
    run_concurrently,
    write_csv_file,
)

TOP_OVERALL = 25
TOP_PER_GROUP = 5


@dataclass(frozen=True)
class RankingReportSpec:
    """The file name, heading, columns and sort order of a ranking report."""

    name: str
    heading: str
    columns: list[str]
    order: list[str]

    def write(self, ranking: DataFrame, output_dir: str) -> DataFrame:
        """Overwrite the CSV file in `output_dir` and return its rows, including the sort columns."""
        selected_cols = dict.fromkeys([*self.order, *self.columns])
        ranking = materialize_sorted_report(ranking.select(*selected_cols), self.order)
        csv_rows = ranking.select(self.columns).withColumnRenamed("movie_id", "movieId")
        write_csv_file(csv_rows, f"{output_dir}/{self.name}")
        return ranking

    def show(self, ranking: DataFrame, output_dir: str) -> DataFrame:
        """Print the result of `write` under the heading and file path, and return it."""
        print_rows(ranking, f"{self.heading}, written to {output_dir}/{self.name}")
        return ranking


# Downstream consumers of both reports depend on these file names and columns.
OVERALL_REPORT = RankingReportSpec(
    "top_global.csv",
    "Most polarizing movies",
    columns=[
        "movie_id",
        "title",
        "n",
        "resid_std",
        "prop_pos",
        "balance",
        "controversy",
        "mean_resid",
        "min_resid",
        "max_resid",
        "genres",
    ],
    order=["rk"],
)
GENRE_REPORT = RankingReportSpec(
    "top5_by_genre.csv",
    "Most polarizing movies by genre",
    columns=[
        "genre",
        "rk",
        "movie_id",
        "title",
        "n",
        "resid_std",
        "balance",
        "controversy",
    ],
    order=["genre", "rk"],
)


def top_polarizing(
    scores: DataFrame, movies: DataFrame, k: int = TOP_OVERALL
) -> DataFrame:
    """Return the top `k` scores with rank `rk`, title and genres. Unknown movies keep their rank."""
    top_scores, metrics = checkpoint_with_metrics(
        top_k(scores, ranking_order(), k), ids=to_json(collect_list("movie_id"))
    )
    # This filter is pushed down to the Parquet scan and matches at most k movies.
    details = broadcast(movies.filter(col("movie_id").isin(json.loads(metrics["ids"]))))
    return top_scores.join(details, "movie_id", "left").sortWithinPartitions("rk")


def top_by_genre(
    scores: DataFrame, movies: DataFrame, k: int = TOP_PER_GROUP
) -> DataFrame:
    """Return the top `k` scores per genre. A movie is ranked once per entry in its genre list.

    Movies that are unknown or have no genres are ranked under a null genre, with a null title.
    """
    movie_genres = movies.select(
        "movie_id", "title", explode(genre_list("genres")).alias("genre")
    )
    genre_scores = scores.join(movie_genres, "movie_id", "left")
    return top_n_per_group(genre_scores, ["genre"], ranking_order(), k).select(
        GENRE_REPORT.columns
    )


def top_by_decade(
    scores: DataFrame, movies: DataFrame, k: int = TOP_PER_GROUP
) -> DataFrame:
    """Return the top `k` scores per release decade; titles without a year get a null decade."""
    year = col("release_year")
    decade_scores = (
        scores.join(movies, "movie_id", "left")
        .withColumn("release_year", release_year("title"))
        .withColumn("decade", year - year % 10)
    )
    return top_n_per_group(decade_scores, ["decade"], ranking_order(), k).select(
        "decade", "rk", "movie_id", "title", "release_year", "n", "controversy"
    )


def publish_overall(
    scores: DataFrame, movies: DataFrame, output_dir: str, k: int = TOP_OVERALL
) -> DataFrame:
    """Print and return the overall ranking, overwriting its CSV file in `output_dir`."""
    return OVERALL_REPORT.show(
        OVERALL_REPORT.write(top_polarizing(scores, movies, k), output_dir), output_dir
    )


def publish_by_genre(
    scores: DataFrame, movies: DataFrame, output_dir: str
) -> DataFrame:
    """Print and return the per-genre ranking, overwriting its CSV file in `output_dir`."""
    return GENRE_REPORT.show(
        GENRE_REPORT.write(top_by_genre(scores, movies), output_dir), output_dir
    )


def publish_rankings(
    ratings: DataFrame,
    movies: DataFrame,
    output_dir: str,
    thresholds: Evidence = DEFAULT_THRESHOLDS,
    k: int = TOP_OVERALL,
) -> DataFrame:
    """Compute scores once, publish both rankings, and return their union labeled by `report`."""
    spark = ratings.sparkSession
    scores, catalog = run_concurrently(
        spark,
        lambda: checkpoint(polarization_scores(ratings, thresholds)),
        lambda: checkpoint(movies),
    )
    overall, by_genre = run_concurrently(
        spark,
        lambda: OVERALL_REPORT.write(top_polarizing(scores, catalog, k), output_dir),
        lambda: GENRE_REPORT.write(top_by_genre(scores, catalog), output_dir),
    )
    overall = OVERALL_REPORT.show(overall, output_dir).withColumn("genre", lit(None))
    return overall.selectExpr("'global' AS report", *GENRE_REPORT.columns).union(
        GENRE_REPORT.show(by_genre, output_dir).selectExpr(
            "'genre'", *GENRE_REPORT.columns
        )
    )


def export_catalog(scores: DataFrame, movies: DataFrame, path: str) -> DataFrame:
    """Overwrite the scored catalog CSV with one row per movie and genre, and read it back."""
    export_rows = (
        movies.join(scores, "movie_id", "left")
        .select("*", posexplode(genre_list("genres")).alias("place", "genre"))
        .selectExpr(
            "movie_id", "place + 1 AS genre_no", "genre", "title", "n", "controversy"
        )
    )
    return export_csv(export_rows, path)
