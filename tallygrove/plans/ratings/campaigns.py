"""Detection of rating bursts and coordinated campaigns that can inflate controversy scores."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    least,
    lit,
    to_date,
    try_divide,
    unix_date,
    when,
    xxhash64,
    zeroifnull,
)

from tallygrove.operators.components import connected_components
from tallygrove.operators.cooccurrence import shared_row_sums
from tallygrove.operators.joins import lookup
from tallygrove.operators.records import all_present
from tallygrove.plans.ratings.polarization import (
    DEFAULT_THRESHOLDS,
    compute_residual_stats,
    residuals,
)
from tallygrove.sources.workspace import checkpoint

MAX_NEGATIVE_RATING = 1.0
MIN_POSITIVE_RATING = 4.5


def rating_bursts(
    ratings: DataFrame, min_n: int = 10, factor: int = 10, lookback_days: int = 28
) -> DataFrame:
    """Find days when a movie's rating count is at least `factor` times its trailing daily average.

    The average covers the previous `lookback_days`. Days with under `min_n` ratings are omitted.
    """
    daily = (
        ratings.filter(all_present("movie_id", "rated_at"))
        .groupBy("movie_id", to_date("rated_at").alias("rated_on"))
        .agg(
            count("*").alias("n"),
            count("rating").alias("rated"),
            F.sum("rating").alias("total"),
        )
    )
    # With one row per movie and day, the date range bounds the size of each window partition.
    window = (
        Window.partitionBy("movie_id")
        .orderBy(unix_date("rated_on"))
        .rangeBetween(-lookback_days, -1)
    )
    with_baseline = daily.select(
        "movie_id",
        "rated_on",
        "n",
        zeroifnull(F.sum("n").over(window)).alias("prior_n"),
        try_divide("total", "rated").alias("mean_rating"),
        try_divide(F.sum("total").over(window), F.sum("rated").over(window)).alias(
            "prior_mean"
        ),
    )
    return with_baseline.filter(
        (col("n") >= min_n) & (lookback_days * col("n") >= factor * col("prior_n"))
    )


def coordinated_groups(
    ratings: DataFrame, min_accounts: int = 5, min_overlap: float = 0.5
) -> DataFrame:
    """Detect coordinated accounts, returning one row per group and member with its `n_pushes`.

    A `push` is an event in which at least `min_accounts` accounts rate one movie on one day, all
    very low or all very high. A single event may be due to chance or publicity. Two events are
    linked if they share at least `min_accounts` accounts, making up at least `min_overlap` of the
    smaller event. Each connected component is a campaign, and its group is the accounts that took
    part in at least two of its events. `group_id` is the lowest event hash in the campaign.
    """
    rating = col("rating")
    event_id = xxhash64("movie_id", to_date("rated_at"), rating >= MIN_POSITIVE_RATING)
    votes = (
        ratings.filter(all_present("user_id", "movie_id", "rated_at"))
        .filter((rating <= MAX_NEGATIVE_RATING) | (rating >= MIN_POSITIVE_RATING))
        .select("user_id", event_id.alias("push"))
        .distinct()
    )
    events = checkpoint(
        votes.groupBy("push").count().filter(col("count") >= min_accounts)
    )
    votes = checkpoint(
        lookup(votes, events, ["push"], size="count").filter(all_present("count"))
    )
    # With each event's size as the cell value, sx / n and sy / n are the sizes of the two events.
    overlaps = shared_row_sums(votes, "user_id", "push", "count", min_accounts)
    edges = overlaps.filter(col("n") >= min_overlap * least("sx", "sy") / col("n"))
    components = connected_components(edges).withColumnRenamed("node", "push")
    group_ids = components.groupBy("component").agg(
        F.min("push").alias("group_id"), count("*").alias("n")
    )
    event_groups = lookup(components, group_ids, ["component"], size="n").select(
        "push", "group_id"
    )
    campaigns = checkpoint(events.join(event_groups, "push", "left"))
    return (
        lookup(votes.drop("count"), campaigns, ["push"], size="count")
        .filter(all_present("group_id"))
        .groupBy("group_id", "user_id")
        .agg(count("*").alias("n_pushes"))
        .filter("n_pushes > 1")
    )


def rescore_without(
    ratings: DataFrame, accounts: DataFrame, tolerance: float = 0.05
) -> DataFrame:
    """Compare each scored movie's controversy with and without ratings from the given `user_id`s.

    `verdict` is `untouched` if they didn't rate it, `manufactured` if it has no score without them,
    `inflated` or `masked` if they raise or lower it by more than `tolerance`, otherwise `genuine`.
    """
    flagged_users = accounts.select("user_id", lit(True).alias("suspect")).distinct()
    residuals_df = residuals(lookup(ratings, checkpoint(flagged_users), ["user_id"]))
    # Excluding whole accounts leaves other users' means intact, so both scenarios share residuals.
    scenarios = residuals_df.filter(all_present("movie_id")).withColumn(
        "clean", explode(expr("if(suspect, array(false), array(false, true))"))
    )
    stats = compute_residual_stats(scenarios, ["movie_id", "clean"]).withColumn(
        "score", when(DEFAULT_THRESHOLDS.is_met(), col("controversy"))
    )
    scores = stats.groupBy("movie_id").agg(
        F.max("n").alias("n"),
        expr("sum(if(clean, -n, n)) AS n_coordinated"),
        expr("max(score) FILTER (WHERE NOT clean) AS controversy"),
        expr("max(score) FILTER (WHERE clean) AS clean_controversy"),
    )
    score_delta = col("controversy") - col("clean_controversy")
    category = (
        when(col("n_coordinated") == 0, "untouched")
        .when(score_delta.isNull(), "manufactured")
        .when(score_delta > tolerance, "inflated")
        .when(score_delta < -tolerance, "masked")
        .otherwise("genuine")
    )
    return scores.filter(all_present("controversy")).withColumn("verdict", category)
