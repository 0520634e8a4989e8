"""Each regular user's best unseen movies, exact under the model.

A movie's score for a user is its audience, which says how likely anyone is to watch it, times the
chance that this user likes it. The movies are cut into blocks by audience. The first block gives
each user a score to beat; any other is visited only if a bound on its scores, from its audiences,
biases and factors, reaches that. A visit is scored inside its task and yields at most `k` rows.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    expr,
    floor,
    inline,
    log,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)

from tallygrove.operators.factorization import Factorization
from tallygrove.operators.joins import lookup, prefilter
from tallygrove.operators.ordering import number_rows
from tallygrove.operators.partitioning import task_count
from tallygrove.operators.ranking import top_n_per_group
from tallygrove.plans.ratings.prediction import (
    ERROR_SCALE,
    probability_above,
    fit_tastes,
)
from tallygrove.sources.workspace import (
    checkpoint,
    checkpoint_with_metrics,
    materialize,
)

LIKE_THRESHOLD = 3.5
MOVIES_PER_BLOCK = 1_024
USERS_PER_SHARD = 4_096


def recommend(training: DataFrame, k: int = 10, min_movies: int = 20) -> DataFrame:
    """The `k` best-scoring unseen movies, with place `rk`, of users who rated `min_movies`."""
    seen = materialize(
        training.groupBy("user_id", "movie_id").agg(avg("rating").alias("rating"))
    )
    model = fit_tastes(seen)
    users = model.rows.filter(col("row_entries") >= min_movies).drop("row_entries")
    chart = number_rows(
        model.columns, [desc("column_entries"), "movie_id"], "place"
    ).withColumns(
        {
            "block": expr(f"(place - 1) div {MOVIES_PER_BLOCK}"),
            "place": (col("place") - 1) % MOVIES_PER_BLOCK,
        }
    )
    shards = max(1, math.ceil(users.count() / USERS_PER_SHARD))
    visit = partial(_visit, chart=chart, seen=seen, model=model, k=k, shards=shards)

    def best(scored: DataFrame) -> DataFrame:
        return top_n_per_group(scored, ["user_id"], [desc("score"), "movie_id"], k)

    leaders = checkpoint(visit(users.selectExpr("*", "0L AS block")))
    bars = leaders.groupBy("user_id").agg(
        expr(f"if(count(*) = {k}, min(score), 0) AS bar")
    )
    hopeful = users.join(bars, "user_id", "left").withColumn("bar", zeroifnull("bar"))
    challengers = visit(
        _select_candidate_blocks(hopeful, chart.filter("block > 0"), model)
    )
    return best(leaders.union(challengers)).select("user_id", "rk", "movie_id", "score")


def _select_candidate_blocks(
    users: DataFrame, chart: DataFrame, model: Factorization
) -> DataFrame:
    """Each user with every `block` whose bound reaches the user's `bar`.

    Blocks share a bound in tiers that grow by a fifth each, so there are under 250 to broadcast.
    """
    factors = range(1, model.rank + 1)
    extremes = [
        expr(f"{end}({name}) AS {end}_{name}")
        for name in ("block", "column_entries", "c0", *(f"c{i}" for i in factors))
        for end in ("min", "max")
    ]
    tiers = chart.groupBy(floor(log(1.2, "block")).alias("tier")).agg(*extremes)
    all_tiers = tiers.agg(collect_list(struct("*"))).scalar()
    best_terms = (f"greatest(r{i} * min_c{i}, r{i} * max_c{i})" for i in factors)
    best_estimate = expr(" + ".join(["r0", "max_c0", *best_terms])) + model.mean
    bound = col("max_column_entries") * probability_above(best_estimate, LIKE_THRESHOLD)
    return (
        users.withColumn("tiers", all_tiers)
        .select(*users.columns, inline("tiers"))
        .filter(bound * (1 + 1e-9) >= col("bar"))
        .select(
            *users.drop("bar").columns,
            expr("explode(sequence(min_block, max_block)) block"),
        )
    )


def _visit(
    visits: DataFrame,
    chart: DataFrame,
    seen: DataFrame,
    model: Factorization,
    k: int,
    shards: int,
) -> DataFrame:
    """Bring each block together with bounded shards of its visitors, and keep their best picks."""
    meeting = ["block", "shard"]
    mean = model.mean
    rank = model.rank
    visits, figures = checkpoint_with_metrics(
        visits.withColumn("shard", pmod(xxhash64("user_id"), shards)), n=count("*")
    )
    wanted = visits.groupBy("block").agg(collect_set("shard").alias("shards"))
    blocks = chart.groupBy("block").agg(collect_list(struct("*")).alias("movies"))
    copies = blocks.join(wanted, "block").select(
        "block", "movies", expr("explode(shards) shard")
    )
    places = _get_seen_positions(seen, visits, chart.join(wanted, "block", "left_semi"))
    visits = visits.join(places, ["user_id", "block"], "left")

    def score(users: pa.Table, block: pa.Table) -> pa.Table:
        movies = pa.Table.from_struct_array(block["movies"][0].values)
        return _top_k_in_block(users, movies.sort_by("movie_id"), mean, rank, k)

    tasks = task_count(visits.sparkSession, figures["n"] / USERS_PER_SHARD)
    left, right = (
        side.repartition(tasks, *meeting).groupBy(meeting) for side in (visits, copies)
    )
    return left.cogroup(right).applyInArrow(
        score, "user_id bigint, movie_id bigint, score double"
    )


def _get_seen_positions(
    seen: DataFrame, visits: DataFrame, chart: DataFrame
) -> DataFrame:
    """The places in each block of `chart` that a visitor has `seen`. Other ratings barely move."""
    places = checkpoint(chart.select("movie_id", "block", "place", "column_entries"))
    relevant = prefilter(prefilter(seen, places, ["movie_id"]), visits, ["user_id"])
    return (
        lookup(relevant, places, ["movie_id"], size="column_entries")
        .filter("block IS NOT NULL")
        .groupBy("user_id", "block")
        .agg(collect_list("place").alias("seen"))
    )


def _top_k_in_block(
    users: pa.Table, movies: pa.Table, mean: float, rank: int, k: int
) -> pa.Table:
    """Each user's `k` best unseen movies. Those are sorted by id, and the first of a tie wins."""
    tastes = np.column_stack([users[f"r{i}"] for i in range(rank + 1)])
    traits = np.column_stack([movies[f"c{i}"] for i in range(rank + 1)])
    estimates = mean + tastes[:, :1] + traits[:, 0] + tastes[:, 1:] @ traits[:, 1:].T
    odds_against = np.exp((LIKE_THRESHOLD + 0.25 - estimates) / ERROR_SCALE)
    scores = movies["column_entries"].to_numpy() / (1 + odds_against)

    seen = users["seen"].combine_chunks()
    column_of = np.argsort(movies["place"].to_numpy())
    scores[
        seen.value_parent_indices().to_numpy(), column_of[seen.flatten().to_numpy()]
    ] = -1
    last = min(k, len(movies))
    cutoff = np.partition(scores, -last, axis=1)[:, [-last]]
    above, tied = scores > cutoff, scores == cutoff
    picked = above | (
        tied & (tied.cumsum(axis=1) <= last - above.sum(axis=1, keepdims=True))
    )
    rows, columns = np.nonzero(picked & (scores >= 0))
    picks = [
        users["user_id"].take(rows),
        movies["movie_id"].take(columns),
        scores[rows, columns],
    ]
    return pa.table(picks, names=["user_id", "movie_id", "score"])
