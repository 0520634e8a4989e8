"""Impute districts from coordinates for lines whose commune has no parseable district."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    expr,
    lit,
    sqrt,
    struct,
    when,
)

from tallygrove.functions.geo import AXES, grid_cell_id, neighbor_cell_ids, to_cartesian
from tallygrove.operators.joins import bounded_lookup, lookup
from tallygrove.operators.records import all_present
from tallygrove.plans.trees.inventory import parse_valid_visits
from tallygrove.sources.workspace import checkpoint

# Grid cell sizes in metres. At the coarsest level, the eight cells around any point cover the globe.
_GRID_CELL_SIZES_M = [40.0 * 4**level for level in range(11)]
_SOFTENING_M = 15.0


def impute_districts(
    lines: DataFrame, train_before: date = date(2024, 1, 1)
) -> DataFrame:
    """Predict the district for every line with coordinates, excluding the training rows.

    Training rows are aggregated to one centroid per district and grid cell. Nearby centroids vote,
    weighted by tree count and inverse distance, so occasional mislabelled rows have little effect.
    The few positions with no nearby centroid fall back to progressively coarser grids.
    """
    is_training = all_present("district", "surveyed_on") & (
        col("surveyed_on") < train_before
    )
    visits = checkpoint(
        parse_valid_visits(lines)
        .filter(all_present("lat"))
        .select(
            "line_id",
            "district",
            is_training.alias("known"),
            *to_cartesian("lat", "lon"),
        )
    )
    targets = visits.filter("NOT known")
    positions = targets.groupBy(*AXES).agg(count("*").alias("lines"))
    centroids = checkpoint(
        _compute_centroids(
            visits.filter("known").withColumn("trees", lit(1)), _GRID_CELL_SIZES_M[:1]
        )
    )
    pass_predictions = predictions = checkpoint(
        _predict_by_vote(positions, centroids, _GRID_CELL_SIZES_M[:1])
    )
    # Coarse cells contain many districts each, so use them only for unresolved positions.
    for cell_sizes in (_GRID_CELL_SIZES_M[1:3], _GRID_CELL_SIZES_M[3:]):
        unresolved = pass_predictions.filter("predicted IS NULL").drop("predicted")
        pass_predictions = checkpoint(
            _predict_by_vote(
                unresolved, _compute_centroids(centroids, cell_sizes), cell_sizes
            )
        )
        predictions = predictions.filter("predicted IS NOT NULL").unionByName(
            pass_predictions
        )
    imputed = lookup(targets, predictions, AXES, size="lines")
    return imputed.select("line_id", "district", "predicted")


def _compute_centroids(points: DataFrame, cell_sizes: list[float]) -> DataFrame:
    """Compute the tree count and weighted centroid per grid cell and district at each cell size."""
    weighted_means = [
        expr(f"sum({axis} * trees) / sum(trees) AS {axis}") for axis in AXES
    ]
    return (
        points.withColumn("side", explode(lit(cell_sizes)))
        .groupBy(grid_cell_id(col("side")).alias("cube"), "district")
        .agg(*weighted_means, F.sum("trees").alias("trees"))
    )


def _predict_by_vote(
    positions: DataFrame, centroids: DataFrame, cell_sizes: list[float]
) -> DataFrame:
    """Add the `predicted` district from the finest grid with a nearby centroid, or null if none."""
    centroids_by_cell = centroids.groupBy("cube").agg(
        collect_list(struct("district", "trees", *AXES)).alias("centres")
    )
    probes = positions.withColumn("side", explode(lit(cell_sizes)))
    probes = probes.withColumn("cube", explode(neighbor_cell_ids(col("side"))))
    probed_cells = (
        probes.groupBy("cube").count().join(centroids_by_cell, "cube", "left")
    )
    distance = sqrt(
        expr(" + ".join(f"pow({axis} - centre.{axis}, 2)" for axis in AXES))
    )
    votes = (
        bounded_lookup(probes, probed_cells, ["cube"], size="count")
        .withColumn("centre", explode_outer("centres"))
        .groupBy(*positions.columns, "side", "centre.district")
        .agg(F.sum(col("centre.trees") / (distance + _SOFTENING_M) ** 4).alias("votes"))
    )
    sort_key = when(all_present("district"), struct("side", -col("votes"), "district"))
    return votes.groupBy(positions.columns).agg(
        F.min(sort_key)["district"].alias("predicted")
    )
