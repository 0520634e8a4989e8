"""District validation and grove clustering based on spatial proximity."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, max_by, struct, when

from tallygrove.functions.geo import AXES, chord_length, grid_cell_index, to_cartesian
from tallygrove.operators.joins import lookup
from tallygrove.operators.proximity import cluster_labels, count_within_radius
from tallygrove.operators.records import all_present
from tallygrove.plans.trees.register import get_current_trees
from tallygrove.sources.workspace import checkpoint

_SITE_KEYS = [*AXES, "label"]


def find_district_mismatches(
    lines: DataFrame, radius_m: float = 30, min_neighbours: int = 5
) -> DataFrame:
    """Find trees with more than two thirds of their neighbours in a single other district."""
    trees = checkpoint(
        get_current_trees(lines, "lat", "lon", "district")
        .filter(all_present("lat", "district"))
        .select("tree_no", col("district").alias("label"), *to_cartesian("lat", "lon"))
    )
    mismatch_weight = when(col("other") != col("label"), col("weight"))
    mismatched_sites = (
        count_within_radius(trees, radius_m, _prune_settled_sites)
        .groupBy(_SITE_KEYS)
        .agg(
            max_by("other", mismatch_weight).alias("likely_district"),
            (F.sum("weight") - 1).alias("n_neighbours"),
            F.max(mismatch_weight).alias("n_agreeing"),
        )
        .filter(col("n_neighbours") >= min_neighbours)
        .filter("3 * n_agreeing > 2 * n_neighbours")
    )
    flagged = lookup(trees, checkpoint(mismatched_sites), _SITE_KEYS).filter(
        all_present("likely_district")
    )
    return flagged.drop(*AXES).withColumnRenamed("label", "district")


def _prune_settled_sites(undecided: DataFrame, settled: DataFrame) -> DataFrame:
    """Prune sites whose own district is already guaranteed at least a third of the votes."""
    votes = settled.withColumn("sure", col("weight")).unionByName(
        undecided, allowMissingColumns=True
    )
    candidate_sites = (
        votes.groupBy(_SITE_KEYS)
        .agg(
            expr("sum(weight) FILTER (WHERE other != label) AS against"),
            expr("zeroifnull(sum(sure) FILTER (WHERE other = label)) - 1 AS own"),
        )
        .filter("against > 2 * own")
    )
    return undecided.join(candidate_sites, _SITE_KEYS, "left_semi")


def cluster_groves(lines: DataFrame, radius_m: float = 10) -> DataFrame:
    """Find connected components of trees linked within `radius_m`, and flag the tallest in each."""
    # The cell diagonal is under the radius, so a cell's trees are all connected and form one node.
    cell_columns = dict(
        zip(
            ("i", "j", "k"),
            grid_cell_index(0.999 * chord_length(radius_m) / math.sqrt(3)),
        )
    )
    trees = checkpoint(
        get_current_trees(lines, "lat", "lon", "height_m")
        .filter(all_present("lat"))
        .select("tree_no", "line_id", "height_m", *to_cartesian("lat", "lon"))
        .withColumns(cell_columns)
    )
    height_sort_key = when(all_present("height_m"), struct(-col("height_m"), "line_id"))
    cells = trees.groupBy(*cell_columns).agg(
        F.min("line_id").alias("label"), count("*").alias("size")
    )
    trees = checkpoint(
        lookup(trees, cells, list(cell_columns), size="size").drop(
            *cell_columns, "size"
        )
    )
    members = checkpoint(
        lookup(trees.drop(*AXES), cluster_labels(trees, radius_m), ["label"])
    )
    grove_stats = members.groupBy("component").agg(
        F.min("line_id").alias("grove_id"),
        count("*").alias("n_trees"),
        F.min(height_sort_key)["line_id"].alias("tallest"),
    )
    return lookup(members, grove_stats, ["component"], size="n_trees").selectExpr(
        "tree_no", "grove_id", "n_trees", "line_id <=> tallest AS is_tallest"
    )
