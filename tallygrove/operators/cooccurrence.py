"""Exact pairwise column statistics for a sparse matrix, computed by block multiplication.

A self-join would shuffle one record per pair of entries in a matrix row. Instead, the matrix is
stored once in column bands (see `bands`), provided there are fewer bands than the average number
of cells that each cell shares a row with.

For sparser matrices, reading every band pair would cost more, so columns are hashed into blocks.
A short row emits one stripe per block it touches, and thus never more stripes than it has cells.
A long row is first split into segments, and the segment pairs are distributed across all tasks.
Each block is multiplied with NumPy and emits only the pairs with enough shared rows.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    desc,
    expr,
    map_from_entries,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import IntegralType

from tallygrove.operators.bands import band_count, multiply_bands
from tallygrove.operators.joins import lookup
from tallygrove.operators.partitioning import task_count
from tallygrove.sources.workspace import checkpoint, checkpoint_with_metrics

PRODUCTS_PER_TASK = 2_000_000
CELLS_PER_PIECE = 500
LONG_ROW_ENTRIES = 5_000

# Expressions summed over the shared rows, with x from column `a` and y from column `b`.
_SUMS = {
    "n": "1L",
    "sx": "x",
    "sy": "y",
    "sxx": "x * x",
    "syy": "y * y",
    "sxy": "x * y",
}
_SCHEMA = "a bigint, b bigint, n bigint, sx double, sy double, sxx double, syy double, sxy double"
_SEGMENTS = ["a", "x", "b", "y"]


def shared_row_sums(
    cells: DataFrame, row_key: str, column_key: str, value: str, min_shared: int
) -> DataFrame:
    """Return one row per column pair `a` < `b` that co-occurs in at least `min_shared` rows.

    `n` counts the shared rows, and `sx`, `sy`, `sxx`, `syy` and `sxy` sum the values, squares and
    products over them. Column IDs must be 64-bit integers, with at most one cell per (row, column).
    """
    cells = cells.selectExpr(
        f"{row_key} AS r", f"{column_key} AS c", f"double({value}) AS v"
    )
    cells, cell_metrics = checkpoint_with_metrics(
        cells.filter("r IS NOT NULL"), cells=count("*")
    )
    row_lengths_df, row_metrics = checkpoint_with_metrics(
        cells.groupBy("r").count().filter("count > 1"),
        squares=zeroifnull(F.sum(col("count") ** 2)),
        longest=zeroifnull(F.max("count")),
    )
    # Exclude the longest rows from the multiplication: there are too few for a pair to qualify on
    # them alone. They are added back afterwards to the pairs that can still reach `min_shared`.
    long_rows = {}
    if row_metrics["longest"] > LONG_ROW_ENTRIES:
        ranked_df = row_lengths_df.filter(col("count") > LONG_ROW_ENTRIES).orderBy(
            desc("count"), "r"
        )
        long_rows = dict(ranked_df.take(min_shared // 2))
    num_products = (
        row_metrics["squares"] - sum(length**2 for length in long_rows.values())
    ) / 2
    is_long = col("r").isin(list(long_rows))
    threshold = min_shared - len(long_rows)
    num_bands = band_count(cells.sparkSession, cell_metrics["cells"])
    has_integer_row_ids = isinstance(cells.schema["r"].dataType, IntegralType)
    if has_integer_row_ids and num_bands * cell_metrics["cells"] < 2 * num_products:
        pairs_df = _multiply_in_bands(
            cells.filter(~is_long), cell_metrics["cells"], num_bands, threshold
        )
    else:
        with_lengths_df = lookup(
            cells.filter(~is_long), row_lengths_df, ["r"], size="count"
        ).filter("count > 1")
        pairs_df = _multiply(with_lengths_df, num_products, threshold)
    if long_rows:
        pairs_df = _add_rows(checkpoint(pairs_df), cells.filter(is_long))
    return pairs_df.filter(col("n") >= min_shared)


def _multiply_in_bands(
    cells: DataFrame, size: int, num_bands: int, min_shared: int
) -> DataFrame:
    """Compute pairwise sums over approximately `size` cells using band multiplication.

    Hot columns, which would fill over half a band, are joined on the row key instead. There are
    fewer than two such columns per band, so the join has a bounded fan-out.
    """
    hot_columns_df = (
        cells.groupBy("c").count().filter(col("count") > size / num_bands / 2)
    )
    hot_ids = [record.c for record in hot_columns_df.collect()]
    pairs_df = multiply_bands(
        cells.filter(~col("c").isin(hot_ids)), num_bands, min_shared
    )
    if hot_ids:
        hot_cells_df = cells.filter(col("c").isin(hot_ids)).toDF("r", "b", "y")
        pairs_df = pairs_df.union(
            cells.toDF("r", "a", "x")
            .join(hot_cells_df.hint("merge"), "r")
            .filter(~col("a").isin(hot_ids) | (col("a") < col("b")))
            .groupBy("a", "b")
            .agg(*(expr(f"sum({term}) AS {name}") for name, term in _SUMS.items()))
            .filter(col("n") >= min_shared)
        )
    return _normalize_pair_order(pairs_df)


def _multiply(cells: DataFrame, num_products: float, min_shared: int) -> DataFrame:
    """Compute pairwise sums by block multiplication. `cells` must have the row length in `count`."""
    num_tasks = task_count(cells.sparkSession, num_products / PRODUCTS_PER_TASK)
    num_blocks = math.ceil(max(num_products, 0) / PRODUCTS_PER_TASK) | 1
    totals_df = (
        _build_stripes(_pieces(cells, num_blocks), num_blocks, num_tasks, min_shared)
        .repartition(num_tasks, "block", "shard")
        .groupBy("block", "shard")
        .applyInArrow(_multiply_block, _SCHEMA)
        .groupBy("a", "b")
        .agg(*(F.sum(name).alias(name) for name in _SUMS))
    )
    return _normalize_pair_order(totals_df.filter(col("n") >= min_shared))


def _normalize_pair_order(pairs_df: DataFrame) -> DataFrame:
    """Swap each pair's IDs and sums where needed so that `a` < `b`."""
    swap_map = {"a": "b", "b": "a", "sx": "sy", "sy": "sx", "sxx": "syy", "syy": "sxx"}
    ordered_cols = {
        name: expr(f"if(a < b, {name}, {swapped})")
        for name, swapped in swap_map.items()
    }
    return pairs_df.withColumns(ordered_cols)


def _pieces(cells: DataFrame, num_blocks: int) -> DataFrame:
    """Split each matrix row into `parts` segments of bounded length, each with a `cells` array.

    Blocks with a hot column are split into `shards`, based on the row lengths of their cells.
    """
    cells = checkpoint(cells.withColumn("block", pmod(xxhash64("c"), num_blocks)))
    block_stats_df = cells.groupBy("block").agg(
        ceil(F.sum("count") / (4 * PRODUCTS_PER_TASK)).alias("shards"),
        count("*").alias("n"),
    )
    return (
        lookup(cells, block_stats_df, ["block"], size="n")
        .withColumn("parts", ceil(col("count") / CELLS_PER_PIECE))
        .groupBy("r", "parts", pmod(F.hash("c"), "parts").alias("part"))
        .agg(collect_list(struct("block", "shards", "c", "v")).alias("cells"))
    )


def _build_stripes(
    segments_df: DataFrame, num_blocks: int, tasks: int, min_shared: int
) -> DataFrame:
    """Pair a segment's cells (`a`, `x`) in each block with their co-occurring cells (`b`, `y`).

    `num_blocks` must be odd. Each block is paired with itself and the next `num_blocks // 2`
    blocks, wrapping around, so that every block pair is covered exactly once.
    """
    segments_df = checkpoint(segments_df)
    join_keys = ["r", "part", "other"]
    left_df = segments_df.filter("parts > 1").selectExpr(
        "*", "explode(sequence(0, parts - 1)) AS other"
    )
    right_df = left_df.selectExpr(
        "r", "other AS part", "part AS other", "cells AS partners"
    )
    multi_segment_df = left_df.repartition(tasks, *join_keys).join(
        right_df.repartition(tasks, *join_keys), join_keys
    )
    single_segment_df = segments_df.filter("parts = 1").selectExpr(
        "r", "cells", "cells AS partners"
    )
    return (
        single_segment_df.union(multi_segment_df.select("r", "cells", "partners"))
        .selectExpr("*", "explode(array_distinct(cells.block)) AS block")
        .selectExpr(
            "r",
            "block",
            "filter(cells, cell -> cell.block = block) AS own",
            f"filter(partners, cell -> pmod(cell.block - block, {num_blocks}) <= {num_blocks // 2}) AS met",
        )
        .selectExpr(
            "block",
            "pmod(xxhash64(r), own[0].shards) AS shard",
            # Shards of a block only see partial counts, so they can't apply the threshold locally.
            f"if(own[0].shards = 1, {min_shared}, 1) AS minimum",
            *("own.c AS a", "own.v AS x", "met.c AS b", "met.v AS y"),
        )
    )


def _add_rows(pairs_df: DataFrame, cells: DataFrame) -> DataFrame:
    """Add the contributions of a small number of matrix rows to the existing pairwise sums."""
    column_maps_df = cells.groupBy("c").agg(
        map_from_entries(collect_list(struct("r", "v")))
    )
    pairs_df = lookup(pairs_df, column_maps_df.toDF("a", "xs"), ["a"])
    pairs_df = lookup(pairs_df, column_maps_df.toDF("b", "ys"), ["b"])
    zipped_expr = (
        "map_values(map_zip_with(xs, ys, (r, x, y) -> named_struct('x', x, 'y', y)))"
    )
    shared_expr = (
        f"filter({zipped_expr}, cell -> cell.x IS NOT NULL AND cell.y IS NOT NULL)"
    )
    agg_exprs = [
        expr(f"any_value({name}) + sum(if(x IS NULL, 0, {term})) AS {name}")
        for name, term in _SUMS.items()
    ]
    return (
        pairs_df.selectExpr("*", f"inline_outer({shared_expr})")
        .groupBy("a", "b")
        .agg(*agg_exprs)
    )


def _multiply_block(block: pa.Table) -> pa.Table:
    """Sum the sparse outer products of each row's cells (`a`, `x`) and (`b`, `y`)."""
    a, x, b, y = (pc.list_flatten(block[name]).to_numpy() for name in _SEGMENTS)
    left_idx, right_idx = _outer_positions(
        pc.list_value_length(block["a"]).to_numpy(),
        pc.list_value_length(block["b"]).to_numpy(),
    )
    # Deduplicate: pairs with both columns in this block appear in both orders.
    is_canonical = (a[left_idx] < b[right_idx]) | ~np.isin(b, a)[right_idx]
    left_idx = left_idx[is_canonical]
    right_idx = right_idx[is_canonical]

    # Filter on the shared row count before summing, as most pairs fall below the threshold.
    a_ids, a_codes = np.unique(a, return_inverse=True)
    b_ids, b_codes = np.unique(b, return_inverse=True)
    pair_codes = a_codes[left_idx] * len(b_ids) + b_codes[right_idx]
    unique_codes, pair_idx, counts = np.unique(
        pair_codes, return_inverse=True, return_counts=True
    )
    is_frequent = counts >= block["minimum"][0].as_py()
    mask = is_frequent[pair_idx]

    x, y, output_idx = (
        x[left_idx[mask]],
        y[right_idx[mask]],
        (np.cumsum(is_frequent) - 1)[pair_idx[mask]],
    )
    sums = [
        np.bincount(output_idx, term).astype(float)
        for term in (x, y, x * x, y * y, x * y)
    ]
    a_codes, b_codes = np.divmod(unique_codes[is_frequent], len(b_ids))
    return pa.table(
        [a_ids[a_codes], b_ids[b_codes], counts[is_frequent], *sums],
        names=["a", "b", *_SUMS],
    )


def _outer_positions(
    a_lengths: np.ndarray, b_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices into two flattened list columns that form each row's outer product."""
    match_counts = np.repeat(b_lengths, a_lengths)
    match_starts = np.repeat(np.cumsum(b_lengths) - b_lengths, a_lengths)
    output_offsets = np.cumsum(match_counts) - match_counts
    left_idx = np.repeat(np.arange(len(match_counts)), match_counts)
    return (
        left_idx,
        np.arange(len(left_idx)) + (match_starts - output_offsets)[left_idx],
    )
