"""Partition documents into shards of similar byte size, clustered by metadata.

A k-d tree (Bentley, CACM 1975) splits each node at the byte-weighted median of its widest
dimension until every leaf is one shard. Readers that filter by language, source or length can then
skip most shards. All nodes of a level are split together, using histograms of a narrow table, so
the texts are shuffled only once.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    col,
    expr,
    from_json,
    inline,
    lit,
    octet_length,
    pmod,
    row_number,
    shiftleft,
    shiftright,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from tallygrove.llm.corpus import evaluate_once, unique_column_name, with_sampling_hash
from tallygrove.llm.spans import let
from tallygrove.operators.joins import broadcast_if_small
from tallygrove.sources.workspace import materialize

# Total histogram bins shared by all searches in a pass, and the minimum bins per search.
HISTOGRAM_CELLS, _FEWEST_CELLS = 16_384, 8
SLICE_BYTES = 64 * 2**20
# A position on an axis is a scaled coordinate, followed by sampling hash bits that break ties.
_COORDINATE_BITS, _TICKET_BITS = 24, 38
# Duplicate rows stay together unless they exceed 1 / _MIN_HOT_KEY_ROWS of a shard's rows.
_MIN_HOT_KEY_ROWS = 20


@dataclass
class _TreeNode:
    """A k-d tree node. Positions <= `cut` on `axis` go to node `left`, the rest to `left + 1`."""

    first_shard: int
    shards: int
    axis: int | None = None
    cut: int | None = None
    left: int | None = None


@dataclass
class _MedianSearch:
    """Search state for a weighted median in [`low`, `high`] on `axis`, `wanted` bytes past `low`."""

    axis: int
    low: int
    high: int
    wanted: int


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[Column | str] = ("source", "lang"),
    target_bytes: int = 2**30,
    shards: int | None = None,
) -> DataFrame:
    """Add `size` (UTF-8 text bytes + 1), `shard` and `slot` (gapless 0-based index in the shard).

    The shard count is `shards` if given, otherwise derived from `target_bytes`. Every split is
    within half a document of its weighted median, even when most rows tie. Numeric and temporal
    dimensions are min-max scaled; others are categorical and ordered by hash. Slots order a
    shard's rows pseudo-randomly, based only on the rows' contents.

    A null text has size 1. Null or infinite coordinates are treated as the minimum, and ids may be
    null. Duplicate rows get distinct slots. Small inputs may leave some shards empty. Existing
    columns with the same names as the output columns are overwritten.
    """
    data_types = [field.dataType for field in docs.select(*dimensions).schema]
    columns = [col(dim) if isinstance(dim, str) else dim for dim in dimensions]
    coordinates = array(*map(_coordinate, columns, data_types))
    size = zeroifnull(octet_length("text")).cast("bigint") + 1
    shards = shards or math.ceil((docs.agg(F.sum(size)).first()[0] or 1) / target_bytes)

    tmp_col = unique_column_name(docs, "point")
    point = struct(
        col(tmp_col).alias("ticket"), coordinates.alias("at"), size.alias("size")
    )
    docs = with_sampling_hash(
        docs, tmp_col, columns, _MIN_HOT_KEY_ROWS * shards
    ).withColumn(tmp_col, point)
    points = materialize(docs.select(col(tmp_col).alias("point")))

    extents = _extents(col("point.at"), len(columns))
    total_bytes, ranges = points.agg(zeroifnull(F.sum("point.size")), extents).first()
    scaled = points.select(
        "point.size", _positions(col("point"), ranges).alias("positions")
    )
    tree = _build_tree(materialize(scaled), len(columns), shards)

    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slice_bits = math.ceil(
        max(total_bytes / SLICE_BYTES, 8 * n_partitions) / shards
    ).bit_length()
    slice_col = unique_column_name(docs, "slice")

    def with_shard(df: DataFrame, point: Column) -> DataFrame:
        leaf = _find_leaf(tree, _positions(point, ranges))
        shard = _node_lookup_array([node.first_shard for node in tree], "int")[leaf]
        slice_id = shiftright(point["ticket"], 64 - slice_bits)
        return df.withColumns(
            {"size": point["size"], "shard": shard, slice_col: slice_id}
        )

    counts = with_shard(points, col("point")).groupBy("shard", slice_col).count()
    sharded = _with_slots(
        with_shard(docs, col(tmp_col)), counts, slice_col, col(tmp_col)["ticket"]
    )
    return sharded.drop(tmp_col, slice_col)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write `assign_shards` output as Parquet partitioned by shard, without another shuffle."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _coordinate(value: Column, kind: DataType) -> Column:
    if isinstance(kind, (DateType, TimestampType, TimestampNTZType)):
        return value.cast("timestamp").cast("double")
    number = (value if isinstance(kind, NumericType) else xxhash64(value)).cast(
        "double"
    )
    return when(value.isNotNull() & (F.abs(number) < math.inf), number)


def _extents(vector: Column, n_axes: int) -> Column:
    return array(
        *(array(F.min(vector[axis]), F.max(vector[axis])) for axis in range(n_axes))
    )


def _positions(point: Column, ranges: Sequence[Sequence[float | None]]) -> Column:
    """Return the point's integer position on each axis."""
    tie_break = pmod(point["ticket"], 2**_TICKET_BITS)
    positions = []
    for axis, (low, high) in enumerate(ranges):
        # Halve before subtracting so that the widest range of doubles doesn't overflow.
        value = point["at"][axis] / 2
        normalized = (value - low / 2) / (high / 2 - low / 2) if low != high else lit(0)
        scaled = zeroifnull((normalized * (2**_COORDINATE_BITS - 1)).cast("bigint"))
        positions.append(shiftleft(scaled, _TICKET_BITS) + tie_break)
    return array(*positions)


def _node_lookup_array(entries: list, kind: str) -> Column:
    """Build a constant array with one entry per node, so at most two per shard."""
    return from_json(lit(json.dumps(entries, default=asdict)), f"array<{kind}>")


def _find_leaf(tree: list[_TreeNode], positions: Column) -> Column:
    """Return the id of the leaf node that contains the point."""
    nodes = _node_lookup_array(tree, "struct<axis:int,cut:bigint,left:int>")
    levels = array_repeat(lit(0), (tree[0].shards - 1).bit_length())

    def traverse(point: Column) -> Column:
        def select_child(node: Column) -> Column:
            return node["left"] + (point[node["axis"]] > node["cut"]).cast("int")

        def descend(node_id: Column, _: Column) -> Column:
            return coalesce(let(nodes[node_id], select_child), node_id)

        return aggregate(levels, lit(0), descend)

    return let(positions, traverse)


def _build_tree(points: DataFrame, n_axes: int, shards: int) -> list[_TreeNode]:
    """Build the tree level by level, splitting each non-empty node that spans multiple shards."""
    tree = [_TreeNode(0, shards)]
    extents = _extents(col("positions"), n_axes)
    for _ in range((shards - 1).bit_length()):
        assigned = points.withColumn(
            "node", evaluate_once(_find_leaf(tree, col("positions")))
        )
        searches: list[_MedianSearch | None] = [None] * len(tree)
        for node_id, size, bounds in (
            assigned.groupBy("node").agg(F.sum("size"), extents).collect()
        ):
            if (count := tree[node_id].shards) > 1:
                widths = [
                    (high >> _TICKET_BITS) - (low >> _TICKET_BITS)
                    for low, high in bounds
                ]
                axis = widths.index(max(widths))
                searches[node_id] = _MedianSearch(
                    axis, *bounds[axis], max(1, size * (count // 2) // count)
                )
        for node_id, (axis, threshold) in sorted(
            _find_medians(assigned, searches).items()
        ):
            node = tree[node_id]
            half = tree[node_id].shards // 2
            node.axis, node.cut, node.left = axis, threshold, len(tree)
            tree += [
                _TreeNode(node.first_shard, half),
                _TreeNode(node.first_shard + half, node.shards - half),
            ]
    return tree


def _find_medians(
    points: DataFrame, searches: list[_MedianSearch | None]
) -> dict[int, tuple[int, int]]:
    """Return each node's axis and exact split point. Each pass narrows every search to one bin."""
    searches, splits = list(searches), {}
    while any(searches):
        for node_id, bins in groupby(
            _compute_histograms(points, searches), key=itemgetter("node")
        ):
            axis = searches[node_id].axis
            remaining = searches[node_id].wanted
            for bin_ in bins:
                if remaining <= bin_.size:
                    break
                remaining -= bin_.size
            if bin_.low < bin_.high:
                searches[node_id] = _MedianSearch(axis, bin_.low, bin_.high, remaining)
            else:
                searches[node_id] = None
                splits[node_id] = axis, (
                    bin_.low if 2 * remaining >= bin_.size else bin_.low - 1
                )
    return splits


def _compute_histograms(
    points: DataFrame, searches: list[_MedianSearch | None]
) -> list[Row]:
    """Return each search's non-empty bins as sorted (`node`, `low`, `high`, byte `size`) rows."""
    n_bins = max(_FEWEST_CELLS, HISTOGRAM_CELLS // sum(map(bool, searches)))
    search = _node_lookup_array(searches, "struct<axis:int,low:bigint,high:bigint>")[
        col("node")
    ]
    histograms = (
        points.select("*", inline(array(search)))
        .withColumn("position", expr("positions[axis]"))
        .filter("position BETWEEN low AND high")
        .groupBy(
            "node",
            expr(f"(position - low) div ((high - low) div {n_bins} + 1) AS cell"),
        )
        .agg(F.min("position"), F.max("position"), F.sum("size"))
    )
    return sorted(histograms.drop("cell").toDF("node", "low", "high", "size").collect())


def _with_slots(
    docs: DataFrame, counts: DataFrame, slice_col: str, sort_key: Column
) -> DataFrame:
    """Add `slot` by numbering a shard's slices in parallel, offset by earlier slices' `counts`."""
    prior_rows = F.sum("count").over(
        Window.partitionBy("shard").orderBy(slice_col)
    ) - col("count")
    tmp_cols = [
        unique_column_name(docs, name) for name in ("its_shard", "its_slice", "offset")
    ]
    offsets = broadcast_if_small(
        counts.select("shard", slice_col, prior_rows).toDF(*tmp_cols)
    )
    shard_key, slice_key, offset = map(col, tmp_cols)
    joined = docs.join(
        offsets, [col("shard") == shard_key, col(slice_col) == slice_key], "left"
    )
    row_index = (
        row_number().over(Window.partitionBy("shard", slice_col).orderBy(sort_key)) - 1
    )
    return joined.withColumn("slot", offset + row_index).drop(*tmp_cols)
