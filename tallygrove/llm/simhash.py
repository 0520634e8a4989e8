"""Near-duplicate detection using SimHash fingerprints and pivot distance tables.

Each distinct fingerprint gets a row of Hamming distances to fixed *pivots*. By the triangle
inequality, two fingerprints within d bits differ by at most d in every coordinate, so other pairs
are pruned and only the remaining candidates are verified (Micó, Oncina and Vidal, "LAESA", 1994).

That filter alone would still need an all-pairs comparison. The pivots are therefore grouped into
d + 3 families, and pivots in a family differ only in that family's subset of the 64 bits. A close
pair agrees on the subsets of at least three families, and within each of those, its coordinates
differ by a constant offset. Rows are thus compared only within buckets whose coordinates are equal
up to that offset, with no false negatives.
"""

import random
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, count, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    xxhash64,
)

from tallygrove.llm.corpus import document_key, join_with_prefilter, unique_column_name
from tallygrove.operators.components import connected_components, lowest_reachable
from tallygrove.operators.joins import lookup
from tallygrove.sources.workspace import materialize

SEED = 42
PIVOTS_PER_FAMILY = 10
AGREEING_FAMILIES = 3
# Larger buckets are hashed into parts of about this many rows; each pair of parts forms a tile.
ROWS_PER_PART = 256
_ROWS_PER_SWEEP = 16_384
_SHINGLES_PER_STEP = 65_536


def near_duplicate_classes(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Cluster near duplicates and return only `doc_id`, `fingerprint` and `component_id` per row.

    Fingerprints are connected if they differ in at most `max_distance` bits. The component id is
    the lowest `doc_id` in the connected component, or null if all its ids are null. Null texts and
    texts without words have fingerprint 0 and are matched as usual. Duplicate rows are preserved.
    """
    classes = _assign_classes(docs, shingle_words, max_distance)
    return classes.select(
        "key.doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep one row per `near_duplicate_classes` component, with all columns unchanged.

    The row with the lowest id is kept, with null ids sorted last and ties broken by a hash of the
    text. If both are equal, an arbitrary one of the tied rows is kept.
    """
    classes = materialize(_assign_classes(docs, shingle_words, max_distance))
    key = unique_column_name(docs, "key")
    key_counts = classes.groupBy(
        col("key").alias(key), expr("key = first AS stays")
    ).count()
    duplicate_keys = materialize(key_counts.filter("NOT stays OR count > 1"))
    keyed = docs.withColumn(key, document_key())
    deduped = keyed.join(duplicate_keys, key, "left_anti")
    if not (tied_keys := duplicate_keys.filter("stays")).isEmpty():
        deduped = deduped.unionByName(
            keyed.join(tied_keys, key, "left_semi").dropDuplicates([key])
        )
    return deduped.drop(key)


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash of a text (Charikar, STOC 2002) as a signed 64-bit integer.

    A bit is 1 if it is set in over half of the XXH64 hashes of the text's shingles. Words are
    split on ASCII whitespace, with A to Z lowercased. A text with fewer than `shingle_words` words
    forms a single shingle.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        fingerprints = b"".join(
            _fingerprint(text.as_py() or b"", shingle_words) for text in texts
        )
        return pa.array(np.frombuffer(fingerprints, np.int64))

    return arrow_udf(fingerprint_batch, "bigint")(text.cast("binary"))


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    bit_counts = np.zeros(64, np.uint32)
    for start in range(0, len(hashes), _SHINGLES_PER_STEP):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_STEP].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint32)
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()


def _assign_classes(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `key` and `fingerprint`, and the minimum key of its class as `first`."""
    simhash = fingerprint(col("text"), shingle_words).alias("fingerprint")
    fingerprints = materialize(docs.select(document_key().alias("key"), simhash))
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("key").alias("key"), F.count("*").alias("rows")
        )
    )
    edges = spanning_links(distinct.select("fingerprint"), max_distance)
    labels = connected_components(edges).withColumnRenamed("node", "fingerprint")
    labelled = distinct.join(labels, "fingerprint", "left").withColumn(
        "component", coalesce("component", "fingerprint")
    )
    min_keys = labelled.groupBy("component").agg(
        F.min("key").alias("first"), F.count("*").alias("n")
    )
    members = lookup(labelled, min_keys, ["component"], size="n")
    members = materialize(members.select("fingerprint", "first", "rows"))
    return lookup(fingerprints, members, ["fingerprint"], size="rows").drop("rows")


def pivot_families(max_distance: int) -> np.ndarray:
    """Generate the pivots, one row per family. The 64 bits are assigned to families round-robin."""
    n_families = max_distance + AGREEING_FAMILIES
    rng = random.Random(SEED)
    pivots = []
    for family in range(n_families):
        family_mask = sum(1 << bit for bit in range(family, 64, n_families))
        base = rng.getrandbits(64)
        flips = (rng.getrandbits(64) & family_mask for _ in range(PIVOTS_PER_FAMILY))
        pivots.append([base ^ flip for flip in flips])
    return np.array(pivots, np.uint64).view(np.int64)


def spanning_links(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges (`a`, `b`) between distinct fingerprints.

    The edges form the same connected components as the set of all pairs within `max_distance`.
    """
    pivots = pivot_families(max_distance)
    distances = fingerprints.withColumns(
        {
            f"d{family}_{i}": expr(f"bit_count(fingerprint ^ bigint('{pivot}'))")
            for (family, i), pivot in np.ndenumerate(pivots)
        }
    )

    def compute_signature(family: int) -> Column:
        deltas = (
            expr(f"d{family}_{i} - d{family}_0") for i in range(1, PIVOTS_PER_FAMILY)
        )
        return xxhash64(lit(family), *deltas)

    signatures = {
        f"shape{family}": compute_signature(family) for family in range(len(pivots))
    }
    buckets = array(
        *(xxhash64(*cols) for cols in combinations(signatures, AGREEING_FAMILIES))
    )
    bucketed = distances.withColumns(signatures).select(
        "fingerprint", explode(buckets).alias("cell")
    )
    candidate_buckets = bucketed.groupBy("cell").count().filter("count > 1")
    tiles = (
        join_with_prefilter(bucketed, candidate_buckets, "cell", "count")
        .withColumn("parts", ceil(col("count") / ROWS_PER_PART))
        .withColumn("part", pmod(xxhash64("fingerprint"), "parts"))
        .withColumn("other", expr("explode(sequence(0, parts - 1))"))
        .filter("other != part OR parts = 1")
        .groupBy("cell", least("part", "other"), greatest("part", "other"))
        .agg(collect_list("fingerprint").alias("members"))
    )
    find_edges = partial(_link_tiles, pivots=pivots.ravel(), max_distance=max_distance)
    return materialize(
        tiles.select("members").mapInArrow(find_edges, "a bigint, b bigint")
    )


def _link_tiles(
    batches: Iterable[pa.RecordBatch], pivots: np.ndarray, max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Connect the near duplicates in each tile, emitting at most one edge per member."""
    for batch in batches:
        tiles = batch["members"]
        sweep_ids = tiles.offsets.to_numpy()[:-1] // _ROWS_PER_SWEEP
        starts = np.unique(sweep_ids, return_index=True)[1]
        for start, stop in zip(starts, [*starts[1:], len(tiles)]):
            nodes, roots = lowest_reachable(
                *_close_pairs(tiles[start:stop], pivots, max_distance)
            )
            yield pa.record_batch(
                {"a": nodes[nodes != roots], "b": roots[nodes != roots]}
            )


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64)).astype(np.int8)


def _close_pairs(
    tiles: pa.ListArray, pivots: np.ndarray, max_distance: int
) -> np.ndarray:
    """Sweep each tile by distance to the first pivot, prune by the others and verify candidates."""
    members = tiles.flatten().to_numpy()
    tile_ids = tiles.value_parent_indices().to_numpy()
    members = members[np.lexsort((_distance(members, pivots[0]), tile_ids))]
    dists = _distance(members[:, None], pivots)
    pairs = [np.empty((2, 0), np.int64)]
    left = np.arange(len(members))
    for step in count(1):
        left = left[left + step < len(members)]
        in_range = dists[left + step, 0] - dists[left, 0] <= max_distance
        left = left[in_range & (tile_ids[left] == tile_ids[left + step])]
        if not len(left):
            return np.concatenate(pairs, axis=1)
        candidates = left[
            np.abs(dists[left] - dists[left + step]).max(axis=1) <= max_distance
        ]
        candidate_pairs = np.stack([members[candidates], members[candidates + step]])
        pairs.append(candidate_pairs[:, _distance(*candidate_pairs) <= max_distance])
