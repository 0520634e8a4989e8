"""Forecast the controversy scores of recent movies from their earliest ratings."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    lit,
    stddev_pop,
    when,
)

from tallygrove.functions.catalog import genre_set, release_year
from tallygrove.operators.ranking import top_n_per_group
from tallygrove.operators.records import all_present
from tallygrove.operators.vectors import sparse_vectors
from tallygrove.plans.ratings.polarization import (
    compute_residual_stats,
    residuals,
    score_residuals,
)
from tallygrove.sources.workspace import (
    checkpoint,
    checkpoint_with_metrics,
    materialize,
)

_RIDGE_PENALTY = 1.0


def forecast_controversy(
    ratings: DataFrame, movies: DataFrame, cutoff_year: int = 2015, first_n: int = 10
) -> DataFrame:
    """Return actual and `predicted` controversy for scored movies released since `cutoff_year`.

    A ridge regression is trained on the older movies to predict the final score from their genres
    and the statistics of their first `first_n` residuals.
    """
    arrival_order = ["arrived_on", "user_id", "rating"]
    residuals_df = materialize(
        residuals(ratings).select("movie_id", "resid", *arrival_order)
    )
    early_residuals = top_n_per_group(
        residuals_df.filter(all_present("resid")), ["movie_id"], arrival_order, first_n
    )
    early_features = compute_residual_stats(
        early_residuals, ["movie_id"], avg(F.abs("resid")).alias("strength")
    ).selectExpr(
        "movie_id",
        "zeroifnull(resid_std) AS spread",
        "balance",
        "zeroifnull(controversy) AS early_score",
        "mean_resid",
        "abs(mean_resid) AS tilt",
        "strength",
    )
    is_recent = coalesce(release_year("title") >= cutoff_year, lit(False))
    dataset, metrics = checkpoint_with_metrics(
        score_residuals(residuals_df)
        .select("movie_id", "controversy")
        .join(early_features, "movie_id")
        .join(movies, "movie_id")
        .withColumns(
            {"recent": is_recent, "genres": coalesce(genre_set("genres"), array())}
        )
        .drop("title"),
        older=count_if(~col("recent")),
        variation=stddev_pop(when(~col("recent"), col("controversy"))),
    )
    if not metrics["variation"]:
        # Fall back to the early score if the training set is empty or its labels are constant.
        forecasts = dataset.filter("recent")
        return forecasts.selectExpr(
            "movie_id", "controversy", "early_score AS predicted"
        )

    genre_features = dataset.selectExpr(
        "movie_id", "explode_outer(genres) AS genre", "1D AS present"
    )
    genre_features = sparse_vectors(
        genre_features, "movie_id", "genre", "present"
    ).toDF("movie_id", "tags")
    assembler = VectorAssembler(
        inputCols=[*early_features.columns[1:], "tags"], outputCol="features"
    )
    dataset = assembler.transform(checkpoint(dataset.join(genre_features, "movie_id")))
    regression = LinearRegression(
        labelCol="controversy",
        regParam=_RIDGE_PENALTY / metrics["older"],
        standardization=False,
    )
    forecasts = regression.fit(dataset.filter("NOT recent")).transform(
        dataset.filter("recent")
    )
    return forecasts.selectExpr(
        "movie_id", "controversy", "greatest(prediction, 0) AS predicted"
    )
