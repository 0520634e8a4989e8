"""Exact radius search on an adaptive grid that stays efficient in dense regions.

Each site probes its neighboring grid cells. In a sparse cell, it is compared with every site. In a
dense cell, it is compared with the bounding boxes of the subcells: boxes fully inside the radius
are counted in bulk, those fully outside are pruned, and only partial overlaps are refined further.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from tallygrove.functions.geo import AXES, chord_length, grid_cell_id, neighbor_cell_ids
from tallygrove.operators.components import connected_components
from tallygrove.operators.joins import lookup
from tallygrove.operators.partitioning import task_count
from tallygrove.sources.workspace import (
    checkpoint,
    checkpoint_with_metrics,
    materialize,
)

SITES_PER_CUBE = 256
TESTS_PER_SHARD = 200_000
_TESTS_PER_TASK = 20_000_000
_CELL_SHRINK_FACTOR = 4
_SITE_COLUMNS = [*AXES, "label"]

Pruning = Callable[[DataFrame, DataFrame], DataFrame]


def count_within_radius(
    points: DataFrame, radius_m: float, prune: Pruning | None = None
) -> DataFrame:
    """Count the points of each label within a great-circle radius of every site.

    `points` has `x`, `y`, `z` and `label`; a site is a distinct combination of these. The result
    has one row per site and `other` label, whose `weight` includes the site's own points.

    `prune(pending, resolved)` may drop pending rows that can no longer affect the caller's result.
    Both DataFrames have the output columns; a pending weight is an upper bound.
    """
    radius = chord_length(radius_m)
    cell_size = 2 * radius
    sites = checkpoint(points.groupBy(_SITE_COLUMNS).agg(count("*").alias("weight")))
    probes = sites.select(
        *_SITE_COLUMNS, explode(neighbor_cell_ids(cell_size)).alias("cube")
    )
    cell_sites = sites.withColumn("cube", grid_cell_id(cell_size))
    resolved_dfs = []
    while True:
        cell_counts = cell_sites.groupBy("cube").count()
        dense_cells, metrics = checkpoint_with_metrics(
            cell_counts.filter(col("count") > SITES_PER_CUBE), n=count("*")
        )
        if not metrics["n"]:
            boxes = _point_boxes(cell_sites)
            # If no cell was ever dense, none receives many probes, so a plain join has no skew.
            candidates = (
                _join_probes_to_boxes(probes, boxes)
                if resolved_dfs
                else probes.join(boxes, "cube")
            )
            resolved_dfs.append(_filter_intersecting_boxes(candidates, radius))
            break
        cell_size /= _CELL_SHRINK_FACTOR
        cell_sites = materialize(
            lookup(cell_sites, dense_cells, ["cube"], size="count")
        )
        sparse_sites = cell_sites.filter(col("count").isNull())
        dense_sites = cell_sites.filter(col("count").isNotNull())
        dense_sites = dense_sites.withColumn(
            "inner", xxhash64(grid_cell_id(cell_size), "label")
        )
        boxes = _point_boxes(sparse_sites).unionByName(_bounding_boxes(dense_sites))
        matches = materialize(
            _sum_weights(
                _filter_intersecting_boxes(
                    _join_probes_to_boxes(probes, boxes), radius
                ),
                "cube",
            )
        )
        resolved_dfs.append(matches.filter(col("cube").isNull()))
        pending = matches.filter(col("cube").isNotNull())
        if prune:
            pending = prune(pending, reduce(DataFrame.unionByName, resolved_dfs))
        probes = materialize(pending.select(*_SITE_COLUMNS, "cube"))
        probed_cells = probes.groupBy(col("cube").alias("inner")).agg(
            count("*").alias("probes")
        )
        cell_sites = lookup(dense_sites, probed_cells, ["inner"]).filter(
            col("probes").isNotNull()
        )
        cell_sites = cell_sites.select(
            *_SITE_COLUMNS, "weight", col("inner").alias("cube")
        )
    return _sum_weights(reduce(DataFrame.unionByName, resolved_dfs))


def cluster_labels(points: DataFrame, radius_m: float) -> DataFrame:
    """Assign each `label` a connected `component`, linking labels with points within the radius."""

    def prune_linked_pairs(pending: DataFrame, resolved: DataFrame) -> DataFrame:
        linked_pairs = resolved.groupBy("label", "other").count()
        candidates = pending.filter("label < other")
        return lookup(candidates, linked_pairs, ["label", "other"]).filter(
            col("count").isNull()
        )

    edges = count_within_radius(points, radius_m, prune_linked_pairs).filter(
        "label <= other"
    )
    return connected_components(edges.selectExpr("label AS a", "other AS b")).toDF(
        "label", "component"
    )


def _sum_weights(matches: DataFrame, *extra_keys: str) -> DataFrame:
    return matches.groupBy(*_SITE_COLUMNS, "other", *extra_keys).agg(
        F.sum("weight").alias("weight")
    )


def _point_boxes(sites: DataFrame) -> DataFrame:
    bounds = [f"{axis} AS {bound}_{axis}" for axis in AXES for bound in ("min", "max")]
    return sites.selectExpr(
        "cube", "bigint(NULL) AS `inner`", "label AS other", "weight", *bounds
    )


def _bounding_boxes(sites: DataFrame) -> DataFrame:
    bounds = [
        expr(f"{bound}({axis}) AS {bound}_{axis}")
        for axis in AXES
        for bound in ("min", "max")
    ]
    grouped = sites.groupBy("cube", "inner", col("label").alias("other"))
    return grouped.agg(F.sum("weight").alias("weight"), *bounds)


def _squared_length(template: str) -> Column:
    return expr(
        " + ".join(f"{template} * {template}".format(axis=axis) for axis in AXES)
    )


def _join_probes_to_boxes(probes: DataFrame, boxes: DataFrame) -> DataFrame:
    """Join each probe to the few boxes in its cell, salting hot cells to reduce skew."""
    probe_counts = probes.groupBy("cube").agg(count("*").alias("probes"))
    cell_stats, metrics = checkpoint_with_metrics(
        probe_counts.join(boxes.groupBy("cube").count(), "cube", "left").withColumn(
            "shards", ceil(col("probes") * col("count") / TESTS_PER_SHARD)
        ),
        tests=zeroifnull(F.sum(col("probes") * col("count"))),
    )
    num_partitions = task_count(probes.sparkSession, metrics["tests"] / _TESTS_PER_TASK)
    salted_probes = (
        lookup(probes, cell_stats, ["cube"], size="probes")
        .filter("shards IS NOT NULL")
        .select(
            *probes.columns, pmod(xxhash64(*_SITE_COLUMNS), "shards").alias("shard")
        )
        .repartition(num_partitions, "cube", "shard")
    )
    replicated_boxes = boxes.join(cell_stats, "cube").select(
        *boxes.columns, explode(sequence(lit(0), col("shards") - 1)).alias("shard")
    )
    return salted_probes.join(replicated_boxes, ["cube", "shard"])


def _filter_intersecting_boxes(candidates: DataFrame, radius: float) -> DataFrame:
    """Keep the boxes that intersect each probe's search radius.

    `cube` is the next cell to search, or null if the box is fully inside the radius.
    """
    min_dist_sq = _squared_length(
        "greatest(min_{axis} - {axis}, {axis} - max_{axis}, 0)"
    )
    max_dist_sq = _squared_length("greatest({axis} - min_{axis}, max_{axis} - {axis})")
    next_cell = when(max_dist_sq > radius**2, col("inner")).alias("cube")
    return candidates.filter(min_dist_sq <= radius**2).select(
        *_SITE_COLUMNS, "other", "weight", next_cell
    )
