"""Pairwise column statistics for a sparse matrix, stored once and partitioned by column into bands.

Each pair of bands is processed in a single task. That task sees all rows shared by their columns,
so it can filter out low-overlap pairs locally, without shuffling or writing intermediate products.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, pmod, xxhash64

from tallygrove.sources.workspace import checkpoint

CELLS_PER_BAND = 10_000_000
PRODUCTS_PER_STEP = 500_000
# Each band is serialized into this many records to keep individual records small.
CHUNKS = 64

# `r`, `code` and `v` are sorted by row, `order` sorts them by column, and `ids` maps codes to IDs.
_ARRAY_DTYPES = {
    "r": np.int64,
    "code": np.int32,
    "v": np.float64,
    "order": np.int32,
    "ids": np.int64,
}
_SCHEMA = "a bigint, b bigint, n bigint, sx double, sy double, sxx double, syy double, sxy double"
_COLUMN_NAMES = [field.split()[0] for field in _SCHEMA.split(", ")]

Band = dict[str, np.ndarray]
Batches = Iterator[pa.RecordBatch]


def band_count(spark: SparkSession, cells: int) -> int:
    """Return the number of bands needed to fit two per task and give every core a band pair."""
    num_cores = spark.sparkContext.defaultParallelism
    return math.ceil(max(cells / CELLS_PER_BAND, 2 * math.sqrt(num_cores)))


def multiply_bands(cells: DataFrame, num_bands: int, min_shared: int) -> DataFrame:
    """Compute the sums for each column pair that shares at least `min_shared` rows.

    Each pair appears once, in either order. `cells` has integer row and column IDs `r` and `c`
    and the value `v`. Every column must fit within one band.
    """
    packed_df = checkpoint(
        cells.selectExpr("bigint(r) AS r", "bigint(c) AS c", "v")
        .repartitionById(num_bands, pmod(xxhash64("c"), num_bands).cast("int"))
        .mapInArrow(
            _pack_band,
            ", ".join(
                ["band bigint, chunk int", *map("{} binary".format, _ARRAY_DTYPES)]
            ),
        )
    )
    left_df, right_df = (
        packed_df.toDF(*(f"{side}_{name}" for name in packed_df.columns))
        for side in "ab"
    )
    # Each band is one partition, and a shuffle-replicate join runs one task per partition pair.
    join_condition = expr("a_band <= b_band AND a_chunk = b_chunk")
    band_pairs_df = left_df.join(right_df.hint("shuffle_replicate_nl"), join_condition)
    multiply_fn = partial(
        _multiply_band_pairs, min_shared=max(min_shared, 1), step=PRODUCTS_PER_STEP
    )
    return band_pairs_df.mapInArrow(multiply_fn, _SCHEMA)


def _pack_band(batches: Batches) -> Batches:
    """Index one band and serialize it in chunks, using its minimum column ID as the band ID."""
    if not (batches := list(batches)):
        return
    cells = pa.Table.from_batches(batches).sort_by("r")
    batches.clear()
    encoded_columns = pa.concat_arrays(cells["c"].chunks).dictionary_encode()
    codes = encoded_columns.indices.to_numpy()
    ids = encoded_columns.dictionary.to_numpy()
    band = dict(
        r=cells["r"], code=codes, v=cells["v"], order=np.argsort(codes), ids=ids
    )
    splits = [
        np.array_split(np.asarray(band[name], dtype), CHUNKS)
        for name, dtype in _ARRAY_DTYPES.items()
    ]
    for chunk_id, arrays in enumerate(zip(*splits)):
        values = [ids.min(), np.int32(chunk_id), *(array.tobytes() for array in arrays)]
        yield pa.record_batch(
            [[value] for value in values], names=["band", "chunk", *_ARRAY_DTYPES]
        )


def _multiply_band_pairs(batches: Batches, min_shared: int, step: int) -> Batches:
    """Reassemble two bands from their chunks, which must arrive in order, and multiply them."""
    buffers, chunk_ids = defaultdict(bytearray), []
    for batch in batches:
        chunk_ids += batch["a_chunk"].to_pylist()
        for name in (f"{side}_{name}" for side in "ab" for name in _ARRAY_DTYPES):
            for value in batch[name]:
                buffers[name] += memoryview(value.as_buffer())
    if not chunk_ids:
        return
    if chunk_ids != list(range(CHUNKS)):
        raise RuntimeError("A task must receive exactly two whole bands.")
    left_band, right_band = (
        {
            name: np.frombuffer(buffers[f"{side}_{name}"], dtype)
            for name, dtype in _ARRAY_DTYPES.items()
        }
        for side in "ab"
    )
    for left_idx, right_idx in _iter_cell_pairs(left_band, right_band, step):
        yield _aggregate_pairs(left_band, right_band, left_idx, right_idx, min_shared)


def _iter_cell_pairs(
    left_band: Band, right_band: Band, step: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of cell pairs that share a row, batched by whole columns of `left_band`."""
    match_starts, match_counts = (
        np.searchsorted(right_band["r"], left_band["r"], side).astype(np.int32)[
            left_band["order"]
        ]
        for side in ("left", "right")
    )
    match_counts -= match_starts
    column_sizes = np.bincount(left_band["code"])
    column_offsets = np.cumsum(column_sizes) - column_sizes
    product_counts = np.add.reduceat(match_counts, column_offsets, dtype=np.int64)
    _, batch_starts = np.unique(
        (np.cumsum(product_counts) - product_counts) // step, return_index=True
    )
    for start, end in pairwise([*column_offsets[batch_starts], len(match_counts)]):
        n = match_counts[start:end]
        left_idx = np.repeat(left_band["order"][start:end], n)
        right_idx = np.arange(len(left_idx)) + np.repeat(
            match_starts[start:end] - (np.cumsum(n) - n), n
        )
        if left_band["ids"][0] == right_band["ids"][0]:
            # Deduplicate: pairing a band with itself produces each cell pair in both orders.
            is_canonical = left_band["code"][left_idx] < right_band["code"][right_idx]
            left_idx = left_idx[is_canonical]
            right_idx = right_idx[is_canonical]
        yield left_idx, right_idx


def _aggregate_pairs(
    left_band: Band,
    right_band: Band,
    left_idx: np.ndarray,
    right_idx: np.ndarray,
    min_shared: int,
) -> pa.RecordBatch:
    """Compute sums per column pair, filtering on `min_shared` first as most pairs fall below it."""
    num_right_columns = len(right_band["ids"])
    right_codes = right_band["code"][right_idx]
    pair_codes = (
        left_band["code"][left_idx].astype(np.int64) * num_right_columns + right_codes
    )
    sorted_codes = np.sort(pair_codes)
    shifted_codes = sorted_codes[min_shared - 1 :]
    frequent_codes = np.unique(
        shifted_codes[shifted_codes == sorted_codes[: len(shifted_codes)]]
    )
    a, b = np.divmod(frequent_codes, num_right_columns)

    candidates = np.flatnonzero(np.isin(right_codes, b))
    pair_idx = np.searchsorted(frequent_codes, pair_codes[candidates])
    mask = frequent_codes.take(pair_idx, mode="clip") == pair_codes[candidates]
    x, y, pair_idx = (
        left_band["v"][left_idx[candidates[mask]]],
        right_band["v"][right_idx[candidates[mask]]],
        pair_idx[mask],
    )
    sums = [
        np.bincount(pair_idx, term).astype(float)
        for term in (x, y, x * x, y * y, x * y)
    ]
    return pa.record_batch(
        [left_band["ids"][a], right_band["ids"][b], np.bincount(pair_idx), *sums],
        names=_COLUMN_NAMES,
    )
